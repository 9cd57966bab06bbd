from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from panelcast.plans import exchange
from panelcast.sources import buckets as buckets_module
from panelcast.sources import table as table_module
from panelcast.sources.buckets import BucketSpec
from panelcast.sources.eu_csv import write_eu_csv
from panelcast.sources.files import write_files
from panelcast.sources.schemas import SchemaError, enforce_schema
from panelcast.sources.scratch import get_scratch_root
from panelcast.sources.table import Table, VersionedFolder
from tests.builders import NAN, PANEL_SCHEMA, create_df, hour
from tests.compare import to_sorted_tuples


@pytest.fixture(params=[None, BucketSpec(["id"], 4)], ids=["plain", "bucketed"])
def table(spark, tmp_path, request):
    return Table(spark, str(tmp_path / "a table"), key=["id"], buckets=request.param)


def items(spark, *rows):
    return create_df(spark, "id bigint, name string", rows)


def make_failing_df(spark):
    """Return a DataFrame whose last partition raises an error, simulating an interrupted job."""
    name_col = when(col("id") < 3, "partial").otherwise(raise_error("stopped"))
    return spark.range(4, numPartitions=4).withColumn("name", name_col)


def test_upsert_inserts_updates_and_deletes_with_snapshot_isolation(spark, table):
    initial_df = table.replace(items(spark, (1, "a"), (2, "b"), (3, "c")), owner="me")
    table.upsert(
        items(spark, (2, "B"), (3, "gone"), (4, None)),
        delete_where=col("name") == "gone",
    )
    assert to_sorted_tuples(table.read()) == [(1, "a"), (2, "B"), (4, None)]
    table.upsert(items(spark, (2, "BB"), (3, "back")).select("name", "id"))
    assert to_sorted_tuples(Table(spark, table.path).read()) == [
        (1, "a"),
        (2, "BB"),
        (3, "back"),
        (4, None),
    ]
    assert to_sorted_tuples(table.read(spark.range(3))) == [(1, "a"), (2, "BB")]
    assert to_sorted_tuples(initial_df) == [(1, "a"), (2, "b"), (3, "c")]
    assert table.properties() == {"owner": "me"}


@pytest.mark.parametrize("write", [Table.replace, Table.upsert])
def test_failed_write_leaves_table_unchanged(spark, table, write):
    table.replace(items(spark, (1, "a")))
    with pytest.raises(Exception, match="stopped"):
        write(table, make_failing_df(spark))
    assert to_sorted_tuples(table.read()) == [(1, "a")]
    write(table, items(spark, (1, "b")))
    assert to_sorted_tuples(table.read()) == [(1, "b")]


@pytest.mark.parametrize(("stored_rows", "is_rewritten"), [(5, True), (50_000, False)])
def test_compaction_rewrites_snapshot_only_for_relatively_large_change_sets(
    spark, table, monkeypatch, stored_rows, is_rewritten
):
    monkeypatch.setattr(table_module, "MAX_CHANGE_SETS", 3)
    table.replace(spark.range(stored_rows).withColumn("name", lit("old")))
    snapshot_dir = table.current_folder()
    for row in [(0, None), (1, "x"), (1, "y"), (2, "z")]:
        table.upsert(items(spark, row), delete_where=col("name").isNull())
    assert to_sorted_tuples(table.read().where("id < 4")) == [
        (1, "y"),
        (2, "z"),
        (3, "old"),
    ]
    assert table.read().count() == stored_rows - 1
    assert (snapshot_dir in table.superseded_folders()) == is_rewritten
    assert len(table.superseded_folders()) == 3 + is_rewritten


def test_append_commits_rows_and_properties_atomically(spark, tmp_path):
    log_table = Table(
        spark, str(tmp_path), buckets=BucketSpec(["id"], 2), max_change_sets=2
    )
    log_table.append(spark.range(10, 50_000).withColumn("name", lit("old")), entries=0)
    for entry_count in (1, 2, 3):
        log_table.append(items(spark, (1, "a")), entries=entry_count)
    with pytest.raises(Exception, match="stopped"):
        log_table.append(make_failing_df(spark), entries=4)
    assert to_sorted_tuples(log_table.read().where("id < 10")) == [
        (1, "a")
    ] * 3 and log_table.properties() == {"entries": 3}


def test_growing_table_is_rebucketed_without_changing_session_state(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(buckets_module, "BYTES_PER_BUCKET", 1000)
    bucketed_table = Table(
        spark,
        str(tmp_path / "it's 100%"),
        ["id"],
        buckets=BucketSpec(["id"], 2),
        max_change_sets=1,
    )
    for start_id in (0, 1000, 1500):
        bucketed_table.upsert(
            bucketed_table.with_stored(spark.range(start_id, start_id + 1000)).drop(
                "stored"
            )
        )
    assert to_sorted_tuples(bucketed_table.read()) == [
        (row_id,) for row_id in range(2500)
    ]
    assert len(list(Path(bucketed_table.current_folder()).glob("*.parquet"))) >= 16
    assert (
        spark.conf.get("spark.sql.requireAllClusterKeysForCoPartition") == "true"
        and not spark.catalog.listTables()
    )


def test_table_is_rebuilt_only_when_fingerprint_changes(spark, table):
    assert to_sorted_tuples(
        table.build_once("monday", lambda: items(spark, (1, "a")))
    ) == [(1, "a")]
    assert to_sorted_tuples(
        table.build_once("monday", lambda: make_failing_df(spark))
    ) == [(1, "a")]
    assert to_sorted_tuples(
        table.build_once("tuesday", lambda: items(spark, (2, "b")))
    ) == [(2, "b")]


def test_write_files_is_idempotent_and_preserves_unrelated_files(spark, tmp_path):
    def write(*rows):
        return to_sorted_tuples(
            write_files(
                create_df(spark, "file_name string, content string", rows),
                str(output_dir),
            )
        )

    output_dir = tmp_path / "out box"
    assert write(("a.csv", "ä"), ("b.csv", "1")) == [("a.csv", True), ("b.csv", True)]
    (output_dir / "notes.txt").write_text("mine")
    assert write(("a.csv", "ä"), ("b.csv", "2"), ("c.gz", None)) == [
        ("a.csv", False),
        ("b.csv", True),
        ("c.gz", True),
    ]
    actual = {path.name: path.read_text("utf-8") for path in output_dir.iterdir()}
    assert actual == {"a.csv": "ä", "b.csv": "2", "c.gz": "", "notes.txt": "mine"}
    with pytest.raises(Exception, match="not a plain file name"):
        write(("../escaped.csv", "x"))
    assert list(tmp_path.iterdir()) == [output_dir]


@pytest.mark.parametrize("line_end", ["\r\n", "\n"])
def test_eu_csv_output_matches_expected_bytes(spark, tmp_path, line_end):
    df = create_df(spark, PANEL_SCHEMA, [(7, hour(0), 1234.5), (8, hour(1), NAN)]).toDF(
        "id.no", "measured_at", "Σ"
    )
    write_eu_csv(df.coalesce(1), str(tmp_path / "csv"), line_end)
    expected_lines = [
        "id.no;measured_at;Σ",
        "7,000000000;2024-03-20T00:00:00.000Z;1234,500000000",
        "8,000000000;2024-03-20T01:00:00.000Z;nan",
        "",
    ]
    assert [path.read_bytes() for path in tmp_path.glob("csv/*.csv")] == [
        line_end.join(expected_lines).encode()
    ]


def test_rerun_replaces_published_csv_folder(spark, odd_tables, small_tables, tmp_path):
    exchange.eu_csv_sink(spark, odd_tables, str(tmp_path))
    result_df = exchange.eu_csv_sink(spark, small_tables, str(tmp_path))
    output_dir = Path(
        VersionedFolder(spark, str(tmp_path / "forecast_log_csv")).current_folder()
    )
    lines_per_file = [
        path.read_bytes().decode().split("\r\n") for path in output_dir.glob("*.csv")
    ]
    assert {lines[0] for lines in lines_per_file} == {
        "grain;origin_at;group_id;measured_at;prediction"
    }
    assert sorted(
        (line,) for lines in lines_per_file for line in lines[1:-1]
    ) == to_sorted_tuples(result_df, "line")


def test_enforce_schema_widens_types_and_rejects_incompatible_input(spark):
    narrow_df = create_df(
        spark,
        "price_id int, measured_at timestamp_ntz, eur_per_mwh float, note string",
        [],
    )
    widened_df = enforce_schema(narrow_df, "spot_prices")
    assert [data_type for _, data_type in widened_df.dtypes] == [
        "bigint",
        "timestamp_ntz",
        "double",
        "string",
    ]
    with pytest.raises(
        SchemaError,
        match="measured_at should be timestamp_ntz but is timestamp;.* is missing",
    ):
        enforce_schema(
            create_df(spark, "price_id bigint, measured_at timestamp", []),
            "spot_prices",
        )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_root_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=spark_context, conf={}))
