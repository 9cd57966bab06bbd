"""Read and validate training workbooks, and reshape their three sheets into long-format tables.

``decode_workbooks`` returns *blocks* of sheet rows that include their workbook's headers and status, so
each block can be validated and reshaped independently, without a join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_position,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    get,
    inline,
    inline_outer,
    least,
    lit,
    pmod,
    posexplode,
    rint,
    shiftleft,
    size,
    unix_seconds,
    when,
    xxhash64,
    zip_with,
)

from panelcast.functions.clock import from_spreadsheet_days, parse_wall_clock
from panelcast.sources import files
from panelcast.sources.xlsx import decode_sheets

# The required sheets of a training workbook, and the text columns of the groups sheet.
GROUPS, CONSUMPTION, PRICES = SHEETS = (
    "groups",
    "training_consumption",
    "training_prices",
)
GROUP_ATTRIBUTES = ("group_label", "region", "segment", "product")

_NAME_HASH_BITS = 30


def unpack_workbooks(workbooks: DataFrame, folder: str) -> str:
    """Write each workbook to ``folder`` as an XLSX file whose name is prefixed with its id."""
    file_name = files.build_numbered_file_name(
        col("workbook_id"), col("file_name"), lit(".xlsx")
    )
    files.write_files(workbooks.select(file_name.alias("file_name"), "content"), folder)
    return folder


def assign_workbook_ids(source_files: DataFrame) -> DataFrame:
    """Assign each file a ``workbook_id`` that increases with delivery order.

    The id is the numeric prefix of a name like ``17__march.xlsx``. Other files are ordered by modification time.
    """
    mtime_bits = shiftleft(unix_seconds("modificationTime"), _NAME_HASH_BITS)
    fallback_id = mtime_bits + pmod(xxhash64("file_name"), lit(2**_NAME_HASH_BITS))
    workbook_id = coalesce(files.parse_file_number(col("file_name")), fallback_id)
    return source_files.select(workbook_id.alias("workbook_id"), "file_name", "content")


def read_workbook_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read every file in a folder, including empty files, as ``(workbook_id, file_name, content)``."""
    source_files = files.read_files(spark, folder)
    return assign_workbook_ids(
        source_files.unionByName(
            files.list_empty_files(spark, folder), allowMissingColumns=True
        )
    )


def decode_workbooks(workbooks: DataFrame, sheets: Sequence[str] = SHEETS) -> DataFrame:
    """Decode the given sheets into blocks with each workbook's validation status. Invalid files never raise.

    Decoding and downstream processing are parallelized across all cores, even for a single large workbook.
    """
    headers = col("headers")
    blocks = decode_sheets(
        workbooks, SHEETS, sheets, files.get_num_decode_tasks(workbooks)
    )
    labels = headers[CONSUMPTION]
    label_count = size(array_compact(labels["texts"])) + size(
        array_compact(labels["numbers"])
    )
    distinct_group_count = size(array_distinct(array_compact("group_ids")))
    required_indices = [
        _find_column_index(CONSUMPTION, "measured_at"),
        _find_column_index(PRICES, "measured_at"),
        _find_column_index(PRICES, "eur_per_mwh"),
    ]
    status = (
        when(headers.isNull(), "unreadable")
        .when(
            headers[GROUPS].isNull() | labels.isNull() | headers[PRICES].isNull(),
            "missing_sheet",
        )
        .when(least(*required_indices) < 0, "missing_column")
        .when(distinct_group_count != label_count - 1, "bad_label")
        .otherwise("ok")
    )
    group_ids = zip_with(labels["texts"], labels["numbers"], _parse_integer)
    return blocks.withColumn("group_ids", group_ids).withColumn("status", status)


def extract_cells(blocks: DataFrame) -> DataFrame:
    """Return one row per numeric or text cell in every readable workbook, including header cells."""
    rows = blocks.select("workbook_id", "sheet", inline("rows"))
    return (
        rows.select("*", posexplode("texts").alias("place", "text_value"))
        .select(
            "workbook_id",
            "sheet",
            "row_no",
            (col("place") + 1).alias("col_no"),
            "text_value",
            get("numbers", "place").alias("number_value"),
        )
        .dropna(how="all", subset=["text_value", "number_value"])
    )


def audit_workbooks(blocks: DataFrame) -> DataFrame:
    """Return one row per workbook with its status and, if valid, summary statistics for its consumption sheet."""
    is_valid = col("status") == "ok"
    rows = blocks.select(
        "workbook_id",
        "status",
        when(is_valid, size(array_compact("group_ids"))).alias("group_columns"),
        _find_column_index(CONSUMPTION, "measured_at").alias("time_place"),
        inline_outer(when(is_valid & (col("sheet") == CONSUMPTION), col("rows"))),
    )
    is_data_row = col("row_no") > 1
    measured_at = col("measured_at")
    return (
        rows.withColumn("measured_at", when(is_data_row, _parse_row_timestamp()))
        .groupBy("workbook_id", "status", "group_columns")
        .agg(
            when(is_valid, count_if(is_data_row)).alias("data_rows"),
            when(is_valid, count_if(is_data_row) - count(measured_at)).alias(
                "bad_times"
            ),
            when(is_valid, count(measured_at) - count_distinct(measured_at)).alias(
                "repeated_times"
            ),
            F.min(measured_at).alias("first_time"),
            F.max(measured_at).alias("last_time"),
        )
    )


def extract_consumption_rows(blocks: DataFrame) -> DataFrame:
    """Unpivot consumption from valid workbooks to one row per timestamped row and group, keeping duplicates."""
    return (
        _extract_timestamped_rows(blocks, CONSUMPTION, col("group_ids"))
        .where(col("measured_at").isNotNull())
        .select("*", posexplode("group_ids").alias("place", "group_id"))
        .where(col("group_id").isNotNull())
        .select(
            "group_id",
            "measured_at",
            get("numbers", "place").alias("consumption"),
            "workbook_id",
            "row_no",
        )
    )


def extract_price_rows(blocks: DataFrame) -> DataFrame:
    """Return the timestamped price rows of valid workbooks; non-numeric prices become null."""
    rows = _extract_timestamped_rows(
        blocks, PRICES, _find_column_index(PRICES, "eur_per_mwh").alias("place")
    )
    price = get("numbers", "place").alias("eur_per_mwh")
    return rows.where(col("measured_at").isNotNull()).select(
        "measured_at", price, "workbook_id", "row_no"
    )


def extract_group_rows(blocks: DataFrame) -> DataFrame:
    """Return the group rows of valid workbooks; ``group_id`` is null if it cannot be parsed."""
    column_indices = [
        _find_column_index(GROUPS, name).alias(name)
        for name in ("group_id", *GROUP_ATTRIBUTES)
    ]
    return _explode_data_rows(blocks, GROUPS, *column_indices).select(
        _parse_integer(get("texts", "group_id"), get("numbers", "group_id")).alias(
            "group_id"
        ),
        *(get("texts", name).alias(name) for name in GROUP_ATTRIBUTES),
        "workbook_id",
        "file_name",
        "sheet",
        "row_no",
    )


def rejected_workbooks(blocks: DataFrame) -> DataFrame:
    """Return the workbooks that failed validation, with their status as the ``reason``."""
    rejected = blocks.where(col("sheet").isNull() & (col("status") != "ok"))
    return rejected.select("workbook_id", "file_name", col("status").alias("reason"))


def quarantine(blocks: DataFrame, sheets: Sequence[str] = SHEETS) -> DataFrame:
    """Return rejected workbooks and rows with a ``reason``. Workbook entries have an empty sheet name and row 0."""
    quarantined = rejected_workbooks(blocks).withColumns(
        {"sheet": lit(""), "row_no": lit(0)}
    )
    for sheet in sheets:
        if sheet == GROUPS:
            invalid_rows = extract_group_rows(blocks).where("group_id IS NULL")
            reason = "bad_group_id"
        else:
            invalid_rows = _extract_timestamped_rows(blocks, sheet).where(
                "measured_at IS NULL"
            )
            reason = "bad_time"
        quarantined = quarantined.union(
            invalid_rows.withColumn("reason", lit(reason)).select(quarantined.columns)
        )
    return quarantined


def _find_column_index(sheet: str, header: str) -> Column:
    """Return the 0-based index of the first column whose header matches exactly, or -1 if there is none."""
    return (array_position(col("headers")[sheet]["texts"], header) - 1).cast("int")


def _parse_integer(text: Column, number: Column) -> Column:
    return coalesce(
        when(text.rlike(r"\A[0-9]+\z"), text.try_cast("bigint")),
        when(number == rint(number), number.try_cast("bigint")),
    )


def _parse_row_timestamp() -> Column:
    text = get("texts", "time_place")
    serial_date = get("numbers", "time_place")
    return coalesce(parse_wall_clock(text), from_spreadsheet_days(serial_date))


def _explode_data_rows(
    blocks: DataFrame, sheet: str, *passthrough_cols: Column
) -> DataFrame:
    valid_blocks = blocks.where((col("sheet") == sheet) & (col("status") == "ok"))
    projected = valid_blocks.select(
        "workbook_id", "file_name", "sheet", *passthrough_cols, "rows"
    )
    return projected.select("*", inline("rows")).drop("rows").where(col("row_no") > 1)


def _extract_timestamped_rows(
    blocks: DataFrame, sheet: str, *passthrough_cols: Column
) -> DataFrame:
    rows = _explode_data_rows(
        blocks,
        sheet,
        _find_column_index(sheet, "measured_at").alias("time_place"),
        *passthrough_cols,
    )
    return rows.withColumn("measured_at", _parse_row_timestamp())
