"""Helpers that build small test inputs: DataFrames, models and xlsx files."""

import io
import random
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from xml.sax.saxutils import escape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelcast.feature_sets import FeatureSet
from panelcast.models.ensemble import Node, TreeEnsemble
from panelcast.sources.schemas import SCHEMAS, get_schema_ddl

NAN = float("nan")
START = datetime(2024, 3, 20)
PANEL_SCHEMA = "group_id bigint, measured_at timestamp_ntz, consumption double"
PRICES_SCHEMA = "measured_at timestamp_ntz, eur_per_mwh double"
ERROR_CELL = object()

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_THRESHOLD_RANGES = {
    "group_id": (0, 12),
    "hour": (0, 23),
    "dayofweek": (0, 6),
    "month": (1, 12),
    "year": (2022, 2025),
    "ym_index": (202301, 202412),
    "is_weekend": (0, 1),
    "hour_sin": (-1, 1),
    "hour_cos": (-1, 1),
    "rolling_24h_std": (0, 4),
    "lag_1m": (0, 400),
    "lag_12m": (0, 400),
}


def hour(offset: int) -> datetime:
    return START + timedelta(hours=offset)


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from rows. ``schema`` is a DDL string or the name of an input table."""
    spark_schema = StructType.fromDDL(
        get_schema_ddl(schema) if schema in SCHEMAS else schema
    )
    table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(table, spark_schema)


def make_panel_rows(
    group_id: int, values: Iterable[float | None], first_hour: int = 0
) -> list[tuple]:
    """Build panel rows for consecutive hours."""
    return [
        (group_id, hour(offset), value)
        for offset, value in enumerate(values, start=first_hour)
    ]


def make_meter_readings(spark: SparkSession, groups: range, hours: range) -> DataFrame:
    """Generate one reading per group and hour offset from ``START``, each received an hour after measurement."""
    grid_df = spark.range(len(groups) * len(hours), numPartitions=4).selectExpr(
        f"{groups.start} + id % {len(groups)} AS group_id",
        f"{hours.start} + id div {len(groups)} * {hours.step} AS at",
    )
    return grid_df.selectExpr(
        "xxhash64(group_id, at) AS reading_id",
        "group_id",
        "group_id AS meter_id",
        f"timestampadd(HOUR, at, timestamp_ntz'{START}') AS measured_at",
        "pmod(xxhash64(at, group_id), 100) / 4 AS consumption",
        f"timestampadd(HOUR, at + 1, timestamp_ntz'{START}') AS received_at",
    )


def make_random_tree(
    rng: random.Random, features: FeatureSet, num_leaves: int
) -> list[Node]:
    """Build an unbalanced tree that splits on randomly chosen features."""
    tree = [Node(leaf_value=1.0)]
    for _ in range(num_leaves - 1):
        leaf_index = rng.choice(
            [i for i, node in enumerate(tree) if node.feature is None]
        )
        feature_name = rng.choice(features.names)
        threshold = rng.uniform(*_THRESHOLD_RANGES.get(feature_name, (0, 25)))
        tree[leaf_index] = Node(feature_name, threshold, len(tree), len(tree) + 1)
        tree += [Node(leaf_value=round(rng.uniform(-1, 4), 6)) for _ in range(2)]
    return tree


def make_random_model(
    features: FeatureSet, leaf_counts: Sequence[int] = (30,) * 8, seed: int = 3
) -> TreeEnsemble:
    rng = random.Random(seed)
    trees = [make_random_tree(rng, features, num_leaves) for num_leaves in leaf_counts]
    return TreeEnsemble(features, trees, list(range(1, len(trees) + 1)))


def make_passthrough_model(
    features: FeatureSet, feature_name: str, plus: float = 0.0
) -> TreeEnsemble:
    """Build a model that predicts the named feature plus a constant, for integer values from 0 to 200."""
    stumps = [
        [Node(feature_name, i + 0.5, 1, 2), Node(leaf_value=0.0), Node(leaf_value=1.0)]
        for i in range(200)
    ]
    return TreeEnsemble(
        features, [[Node(leaf_value=plus)], *stumps], list(range(1, 202))
    )


def reference_predict(
    trees: Sequence[Sequence[Node]], row: Mapping[str, float | None]
) -> float:
    """Compute a reference prediction by traversing each tree in pure Python."""
    total = 0.0
    for tree in trees:
        node = tree[0]
        while node.feature:
            node = tree[
                (
                    node.left_child
                    if (row[node.feature] or 0) <= node.threshold
                    else node.right_child
                )
            ]
        total += node.leaf_value
    return total


def make_xlsx(
    sheets: Mapping[str, Sequence[Sequence]], shared_strings: bool = False
) -> bytes:
    """Build an xlsx workbook from the given sheets, omitting ``None`` cells and empty rows."""
    string_table: dict[str, int] = {}

    def render_text(value: str) -> str:
        return f'<t xml:space="preserve">{escape(value)}</t>'

    def render_cell(row_no: int, col_no: int, value: object) -> str:
        quotient, remainder = divmod(col_no, 26)
        tag_prefix = f'<c r="{chr(64 + quotient) if quotient else ""}{chr(65 + remainder)}{row_no}"'
        if value is ERROR_CELL:
            return f'{tag_prefix} t="e"><v>#N/A</v></c>'
        if not isinstance(value, str):
            return f"{tag_prefix}><v>{value}</v></c>"
        if shared_strings:
            return f'{tag_prefix} t="s"><v>{string_table.setdefault(value, len(string_table))}</v></c>'
        return f'{tag_prefix} t="inlineStr"><is>{render_text(value)}</is></c>'

    def render_row(row_no: int, values: Sequence) -> str:
        cells_xml = "".join(
            render_cell(row_no, col_no, value)
            for col_no, value in enumerate(values)
            if value is not None
        )
        return f'<row r="{row_no}">{cells_xml}</row>' if values else ""

    parts, sheets_xml, rels_xml = {}, "", ""
    for sheet_id, (name, rows) in zip(range(len(sheets), 0, -1), sheets.items()):
        rows_xml = "".join(
            render_row(row_no, values) for row_no, values in enumerate(rows, start=1)
        )
        target = f"worksheets/sheet{sheet_id}.xml"
        parts[target] = (
            f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
        )
        sheets_xml += (
            f'<sheet name="{name}" sheetId="{sheet_id}" r:id="link{sheet_id}"/>'
        )
        rels_xml += f'<Relationship Id="link{sheet_id}" Type="{_RELATIONSHIPS_NS}/worksheet" Target="{target}"/>'
    if string_table:
        parts["strings.xml"] = (
            f'<sst xmlns="{_SPREADSHEET_NS}">{"".join(f"<si>{render_text(s)}</si>" for s in string_table)}</sst>'
        )
        rels_xml += f'<Relationship Id="strings" Type="{_RELATIONSHIPS_NS}/sharedStrings" Target="/xl/strings.xml"/>'
    parts["workbook.xml"] = (
        f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>'
    )
    parts["_rels/workbook.xml.rels"] = f"<Relationships>{rels_xml}</Relationships>"
    return make_zip({f"xl/{name}": content for name, content in parts.items()})


def make_zip(parts: Mapping[str, str | bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in parts.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def make_training_workbook(
    consumption: Sequence[Sequence],
    prices: Sequence[Sequence] = (("measured_at", "eur_per_mwh"),),
    groups: Sequence[Sequence] = (),
    shared_strings: bool = False,
) -> bytes:
    sheets = {
        "training_prices": prices,
        "groups": groups,
        "training_consumption": consumption,
    }
    return make_xlsx(sheets, shared_strings)
