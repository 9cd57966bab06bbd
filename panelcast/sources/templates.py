"""Submission templates. Only the header is used: it defines the columns of a forecast file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    lower,
    posexplode,
    regexp_extract,
    size,
    when,
    xxhash64,
)

from panelcast.functions.text import header_labels, label_group_id
from panelcast.sources import files


def assign_template_file_names(templates: DataFrame) -> DataFrame:
    """Assign each template a unique, sanitized file name that includes its id and grain."""
    suffix = concat(lit("."), col("grain"), lit(".csv"))
    return templates.withColumn(
        "file_name",
        files.build_numbered_file_name(col("template_id"), col("file_name"), suffix),
    )


def unpack_templates(named_templates: DataFrame, folder: str) -> str:
    """Write the output of ``assign_template_file_names`` to ``folder``, one file per template."""
    files.write_files(named_templates.select("file_name", "content"), folder)
    return folder


def read_template_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read files whose name contains ``hourly`` or ``monthly`` (case-insensitive) as templates.

    The id is the numeric prefix of a name like ``17__north_hourly.csv``, falling back to a hash of the name.
    """
    return _as_templates(files.read_files(spark, folder)).where(col("grain") != "")


def skipped_templates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``file_name`` and ``reason`` (no_grain or no_header) of each file that is not a valid template."""
    source_files = files.read_files(spark, folder).unionByName(
        files.list_empty_files(spark, folder), allowMissingColumns=True
    )
    has_header = coalesce(size(header_labels(col("content"))) > 0, lit(False))
    reason = when(col("grain") == "", "no_grain").when(~has_header, "no_header")
    return (
        _as_templates(source_files).select("file_name", reason.alias("reason")).dropna()
    )


def _as_templates(source_files: DataFrame) -> DataFrame:
    file_name = col("file_name")
    return source_files.select(
        coalesce(files.parse_file_number(file_name), xxhash64(file_name)).alias(
            "template_id"
        ),
        regexp_extract(lower(file_name), r".*(hourly|monthly)", 1).alias("grain"),
        file_name,
        col("content").cast("string"),
    )


def parse_template_labels(templates: DataFrame) -> DataFrame:
    """Return one row per header field, with its 1-based ``position``, ``label`` and parsed ``group_id``."""
    fields = templates.select(
        "*", posexplode(header_labels(col("content"))).alias("place", "label")
    )
    return fields.select(
        "template_id",
        "file_name",
        "grain",
        (col("place") + 1).alias("position"),
        "label",
        label_group_id(col("label")).alias("group_id"),
    )
