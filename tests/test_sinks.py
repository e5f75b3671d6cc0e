"""Tests for table failure recovery, CSV exports and the scratch directory."""

import csv
from datetime import date
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from loanlens.filesystem import Location
from loanlens.operators.joins import upsert_by_key
from loanlens.schemas import LONG, DATE, STRING, build_schema
from loanlens.scratch import scratch_scope, resolve_checkpoint_dir, stage
from loanlens.session import run_concurrently
from loanlens.sinks import tables
from loanlens.sinks.export import export_csv, sanitize_dir_name, read_export
from loanlens.sinks.tables import BatchTable, PartitionedTable, Partitioning, Table
from tests.support import assert_same_rows, make_df

SCHEMA = build_schema(key=STRING, day=DATE)
JANUARY = date(2022, 1, 5)
FEBRUARY = date(2022, 2, 5)
MARCH = date(2022, 3, 5)
STORED_ROWS = [
    ("a", JANUARY),
    ("b", FEBRUARY),
    ("b", FEBRUARY),
    ("c", MARCH),
    (None, None),
]
ROWS_AFTER_MOVE = [("a", FEBRUARY), *STORED_ROWS[1:]]


@pytest.fixture
def open_table(spark, tmp_path):
    def _open_table() -> PartitionedTable:
        by_month = Partitioning.by_month("month", "day")
        return PartitionedTable(spark, tmp_path / "table", SCHEMA, by_month).open()

    return _open_table


@pytest.fixture
def table(spark, open_table) -> PartitionedTable:
    return open_table().seed(make_df(spark, STORED_ROWS, SCHEMA))


def test_open_creates_table_with_schema_and_preserves_existing_data(spark, tmp_path):
    table = Table(spark, tmp_path / "table", SCHEMA).open()
    assert spark.read.parquet(table.path).schema == SCHEMA
    table.overwrite(make_df(spark, STORED_ROWS, SCHEMA))
    assert_same_rows(table.open().read(), STORED_ROWS)


def move_first_row(table: PartitionedTable, day: date) -> None:
    months = ["2022-01", "2022-02"]
    updates_df = make_df(table.spark, [("a", day)], SCHEMA)
    table.replace_partitions(
        months, upsert_by_key(table.read(months), updates_df, "key")
    )


def test_moving_a_row_rewrites_only_affected_partitions(table):
    march_files = sorted(Path(table.path).glob("month=2022-03/*"))
    move_first_row(table, FEBRUARY)
    assert_same_rows(table.read(), ROWS_AFTER_MOVE)
    assert sorted(Path(table.path).glob("month=2022-03/*")) == march_files
    assert list(Path(table.path, "_pending").iterdir()) == []


def test_seed_skips_already_seeded_table(spark, table):
    assert_same_rows(
        table.seed(make_df(spark, [("z", MARCH)], SCHEMA)).read(), STORED_ROWS
    )


def test_seed_reruns_after_partial_write(spark, open_table):
    table = open_table()
    with pytest.raises(Exception, match="bad row"):
        table.seed(
            make_df(spark, STORED_ROWS, SCHEMA).withColumn(
                "key", raise_error("bad row")
            )
        )
    table.append(make_df(spark, STORED_ROWS[:1], SCHEMA))
    assert_same_rows(
        open_table().seed(make_df(spark, STORED_ROWS, SCHEMA)).read(), STORED_ROWS
    )


def test_failed_partition_overwrite_preserves_data(table, open_table):
    failing_df = table.read().withColumn("key", raise_error("bad row"))
    with pytest.raises(Exception, match="bad row"):
        table.replace_partitions(["2022-01"], failing_df)
    assert_same_rows(open_table().read(), STORED_ROWS)


def test_crash_before_commit_leaves_table_unchanged(table, open_table, stop_at):
    with stop_at(tables, "_note_unpublished"):
        move_first_row(table, FEBRUARY)
    assert_same_rows(open_table().read(), STORED_ROWS)


def test_interrupted_partition_swap_is_recovered_exactly_once(
    table, open_table, stop_at
):
    with stop_at(PartitionedTable, "_publish"):
        move_first_row(table, FEBRUARY)
    # Simulate a crash between dropping a partition and moving its replacement into place.
    for file in Path(table.path).glob("month=2022-02/*.parquet"):
        file.unlink()
    assert_same_rows(open_table().read(), ROWS_AFTER_MOVE)

    move_first_row(table, JANUARY)
    assert_same_rows(open_table().read(), STORED_ROWS)


@pytest.mark.parametrize("split_by", [None, "day"])
def test_open_rejects_mismatched_partitioning(spark, tmp_path, open_table, split_by):
    make_df(spark, STORED_ROWS, SCHEMA).write.parquet(
        str(tmp_path / "table"), partitionBy=split_by
    )
    with pytest.raises(ValueError, match="not split by month"):
        open_table()


def test_write_batch_is_idempotent(spark, tmp_path):
    batch_table = BatchTable(spark, tmp_path / "log", SCHEMA).open()
    for batch_id, rows in [
        (0, STORED_ROWS[:2]),
        (1, STORED_ROWS[2:]),
        (1, STORED_ROWS[2:]),
    ]:
        batch_table.write_batch(make_df(spark, rows, SCHEMA), batch_id)
    assert_same_rows(batch_table.read(), STORED_ROWS)
    assert_same_rows(batch_table.read(before_batch=1), STORED_ROWS[:2])


def test_csv_export_round_trips_arbitrary_text(spark, tmp_path):
    texts = [
        "".join(text)
        for size in range(5)
        for text in product('é,"\\ \r\n#', repeat=size)
    ]
    rows = [
        (text, number, text)
        for number, text in enumerate([*texts, None, "007", "null"])
    ]
    schema = build_schema(first=STRING, number=LONG, last=STRING)
    export_csv(make_df(spark, rows, schema), tmp_path)
    assert_same_rows(read_export(spark, tmp_path, schema), rows)


def test_export_limits_rows_per_file_and_removes_stale_partitions(
    spark, settings, tmp_path
):
    def export(labels: list[str]) -> None:
        df = make_df(spark, [(label,) for label in labels], "label string")
        export_csv(
            df.withColumn("area", sanitize_dir_name("label")),
            tmp_path,
            "area",
            rows_per_file=4,
        )

    with settings({"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        export(["stale"])
        export(["north east"] * 7 + ["a/b", "a\\b", "é" * 500])
    folders = [folder.name for folder in tmp_path.glob("area=*")]
    assert len(folders) == 4 and "area=north east" in folders
    files = [
        list(csv.reader(file.open(encoding="utf-8")))
        for file in tmp_path.glob("*/*.csv")
    ]
    assert sorted(len(file) for file in files) == [2, 2, 2, 2, 4, 4]
    assert all(file[0] == ["label"] for file in files)


@pytest.mark.parametrize("write", [export_csv, tables.store])
@pytest.mark.parametrize("name", ["notes.csv", "loans.parquet"])
def test_directory_with_unrelated_files_is_not_overwritten(
    spark, tmp_path, write, name
):
    (tmp_path / name).write_text("not written by a job")
    with pytest.raises(FileExistsError, match=name):
        write(spark.range(1), tmp_path)
    assert (tmp_path / name).exists()


def test_stage_writes_to_configured_checkpoint_dir(spark):
    (file,) = stage(spark.range(3).coalesce(1), "numbers").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    unscoped_df = stage(spark.range(3), "numbers")
    with scratch_scope():
        (scoped_df,) = run_concurrently(
            spark, [lambda: stage(spark.range(3), "numbers")]
        )
    assert not any(Location(spark, file).exists() for file in scoped_df.inputFiles())
    assert unscoped_df.count() == 3


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_shared_checkpoint_dir(master):
    assert resolve_checkpoint_dir("hdfs:///shared", master) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        resolve_checkpoint_dir(None, master)
