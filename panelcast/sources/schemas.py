"""Input table schemas and schema validation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

TREE_NODES = "array<struct<feature:string,threshold:double,left_child:int,right_child:int,leaf_value:double>>"

SCHEMAS = {
    "meter_readings": {
        "reading_id": "bigint",
        "group_id": "bigint",
        "meter_id": "bigint",
        "measured_at": "timestamp_ntz",
        "consumption": "double",
        "received_at": "timestamp_ntz",
    },
    "spot_prices": {
        "price_id": "bigint",
        "measured_at": "timestamp_ntz",
        "eur_per_mwh": "double",
    },
    "customer_groups": {
        "group_id": "bigint",
        "group_label": "string",
        "region": "string",
        "segment": "string",
        "product": "string",
    },
    "workbooks": {"workbook_id": "bigint", "file_name": "string", "content": "binary"},
    "wide_consumption": {
        "row_id": "bigint",
        "sheet_id": "bigint",
        "measured_at": "string",
    },
    "panel_corrections": {
        "correction_id": "bigint",
        "issued_at": "timestamp_ntz",
        "group_id": "bigint",
        "measured_at": "timestamp_ntz",
        "consumption": "double",
    },
    "forecast_log": {
        "forecast_id": "bigint",
        "grain": "string",
        "origin_at": "timestamp_ntz",
        "group_id": "bigint",
        "measured_at": "timestamp_ntz",
        "prediction": "double",
    },
    "submission_templates": {
        "template_id": "bigint",
        "grain": "string",
        "file_name": "string",
        "content": "string",
    },
    "submission_files": {
        "file_id": "bigint",
        "template_id": "bigint",
        "file_name": "string",
        "content": "string",
    },
    "model_trees": {
        "tree_id": "bigint",
        "grain": "string",
        "round_no": "int",
        "nodes": TREE_NODES,
    },
}

_LOSSLESS_CASTS = {
    ("smallint", "bigint"),
    ("int", "bigint"),
    ("int", "double"),
    ("float", "double"),
}


class SchemaError(ValueError):
    """Raised when a required input column is missing or cannot be losslessly cast to the expected type."""


def get_schema_ddl(table_name: str) -> str:
    """Return the table's schema as a DDL string for Spark readers."""
    return ", ".join(
        f"{column} {dtype}" for column, dtype in SCHEMAS[table_name].items()
    )


def enforce_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Validate ``df`` against the named schema and upcast narrower types. Extra columns are preserved."""
    actual_types = dict(df.dtypes)
    mismatches = {
        column: dtype
        for column, dtype in SCHEMAS[table_name].items()
        if actual_types.get(column) != dtype
    }
    errors = [
        f"{column} should be {dtype} but is {actual_types.get(column, 'missing')}"
        for column, dtype in mismatches.items()
        if (actual_types.get(column), dtype) not in _LOSSLESS_CASTS
    ]
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")
    return df.withColumns(
        {column: col(column).cast(dtype) for column, dtype in mismatches.items()}
    )


def read_input(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read a Parquet file or folder and validate it against the named schema."""
    return enforce_schema(spark.read.parquet(path), table_name)
