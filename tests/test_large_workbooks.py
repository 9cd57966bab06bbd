"""Decoding a sheet in chunks across multiple tasks must return the same rows as decoding it in one pass."""

import io
import re
import tracemalloc
import zipfile

import pytest
from pyspark.sql.functions import spark_partition_id

from panelcast.sources import workbooks
from tests.builders import create_df, hour, make_training_workbook, make_xlsx

SHEET_ROWS = [
    [f"name {index % 40}", index, None, "</row><row> é"] if index % 9 else []
    for index in range(1, 200)
]
SHEET_PATH = "xl/worksheets/sheet1.xml"


XML_VARIANTS = {
    "plain": lambda xml: xml,
    "prefixed": lambda xml: re.sub(r"<(/?)", r"<\1x:", xml).replace(
        "xmlns=", "xmlns:x="
    ),
    "indented": lambda xml: xml.replace('t="s"', "t = 's'")
    .replace("<row", "\n <row")
    .replace("<v>", "\n<v >"),
    "commented": lambda xml: xml.replace("</c>", '</c><!-- </row><row r="1"> -->'),
    "quoted": lambda xml: xml.replace("<v>", "<v><![CDATA[").replace("</v>", "]]></v>"),
    "anchored": lambda xml: xml.replace(
        "</sheetData>", "</sheetData>" + '<a><row xmlns="drawing">1</row></a>' * 50
    ),
    "utf-16": lambda xml: f'<?xml version="1.0" encoding="UTF-16"?>{xml}'.encode(
        "utf-16"
    ),
}


@pytest.fixture(scope="module")
def large():
    rows = (
        [str(hour(offset)), *(offset + group_id / 128 for group_id in range(112))]
        for offset in range(3000)
    )
    return make_training_workbook(
        [["measured_at", *range(112)], *rows], shared_strings=True
    )


def test_single_workbook_is_distributed_across_tasks_without_skew(spark, large):
    blocks_df = workbooks.decode_workbooks(
        create_df(spark, "workbooks", [(1, "large.xlsx", large)])
    )
    pdf = (
        workbooks.extract_consumption_rows(blocks_df)
        .withColumn("task", spark_partition_id())
        .toPandas()
    )
    task_shares = pdf.task.value_counts(normalize=True)
    assert len(task_shares) >= min(
        spark.sparkContext.defaultParallelism, 8
    ) and task_shares.max() < 2.5 / len(task_shares)
    assert (
        len(pdf) == len(pdf.drop_duplicates(["group_id", "measured_at"])) == 112 * 3000
    )
    assert (
        pdf.consumption
        == (pdf.measured_at - hour(0)).dt.total_seconds() / 3600 + pdf.group_id / 128
    ).all()
