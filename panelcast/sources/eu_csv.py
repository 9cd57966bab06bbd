"""Write European CSV: UTF-8, semicolon delimiters, decimal commas and nine decimal places."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat, lit, posexplode, size, split
from pyspark.sql.types import IntegralType, NumericType, TimestampNTZType

from panelcast.functions.clock import format_iso_timestamp
from panelcast.functions.numbers import decimal_comma, integer_decimal_comma
from panelcast.functions.text import CRLF, SEPARATOR
from panelcast.sources.file_sets import publish_files
from panelcast.sources.files import read_files


def format_eu_columns(df: DataFrame) -> list[Column]:
    """Return every column of ``df`` formatted for European CSV output."""
    formatted_cols = []
    for field in df.schema:
        column = col("`" + field.name.replace("`", "``") + "`")
        if isinstance(field.dataType, IntegralType):
            column = integer_decimal_comma(column)
        elif isinstance(field.dataType, NumericType):
            column = decimal_comma(column)
        elif isinstance(field.dataType, TimestampNTZType):
            column = format_iso_timestamp(column)
        formatted_cols.append(column.alias(field.name))
    return formatted_cols


def write_eu_csv(df: DataFrame, output_dir: str, line_sep: str = CRLF) -> None:
    """Write a DataFrame of any size to a new directory: one file per partition, each with a header."""
    df.select(format_eu_columns(df)).write.csv(
        output_dir,
        sep=SEPARATOR,
        header=True,
        lineSep=line_sep,
        encoding="UTF-8",
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_line_files(
    files_df: DataFrame, output_dir: str, line_sep: str = CRLF
) -> DataFrame:
    """Publish each row's ``lines`` as ``file_name`` in an all-or-nothing commit, and return the other columns."""
    content = concat(array_join("lines", line_sep), lit(line_sep))
    return publish_files(
        files_df.withColumn("content", content).drop("lines"), output_dir
    )


def read_line_files(
    listing_df: DataFrame, source_dir: str, line_sep: str = CRLF
) -> DataFrame:
    """Read the listed files and return the listing's columns plus ``line_no`` (0 for the header) and ``line``."""
    parts = split(col("content").cast("string"), line_sep)
    files_df = read_files(listing_df.sparkSession, source_dir).select(
        "file_name", parts.alias("parts")
    )
    lines = posexplode(F.slice("parts", 1, size("parts") - 1)).alias("line_no", "line")
    return files_df.join(listing_df, "file_name").select(*listing_df.columns, lines)
