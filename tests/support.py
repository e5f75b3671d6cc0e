"""Helpers for building small tables and comparing results."""

import io
import json
import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loanlens import schemas
from loanlens.queries.catalog import sql_definition
from loanlens.sources.landing import LandingZone

SCHEMAS = {
    **{name: table.schema for name, table in schemas.LOAN_TABLES.items()},
    "payment_feed": schemas.PAYMENT_FEED,
    "source_files": schemas.SOURCE_FILES,
    "fx_responses": schemas.FX_RESPONSES,
    "rates": schemas.RATES,
    "payment_reviews": schemas.PAYMENT_REVIEWS,
    "loan_losses": schemas.LOAN_LOSSES,
}


def at(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC timestamp."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_fx_response(
    response_id: int, fetched_at: str, **units_per_usd: float
) -> tuple:
    """Build an ``fx_responses`` row with quotes for the given currencies."""
    quotes = [
        {"currency": code, "units_per_usd": rate, "usd_per_unit": 1 / rate}
        for code, rate in units_per_usd.items()
    ]
    return response_id, at(fetched_at), json.dumps({"from": "USD", "to": quotes})


def make_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def append_rows(folder: Path, name: str, rows: Iterable[Sequence]) -> None:
    """Append ``rows`` to a table in ``folder`` as a new Parquet file."""
    table_dir = folder / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_file = table_dir / f"part-{len(list(table_dir.iterdir())):05}.parquet"
    pq.write_table(make_arrow_table(rows, SCHEMAS[name]), part_file)


def write_tables(folder: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write all tables to ``folder``; any missing from ``tables`` are written empty."""
    for name in SCHEMAS:
        append_rows(folder, name, tables.get(name, []))
    return str(folder)


def write_landing_files(folder: Path, files: Mapping[str, bytes]) -> LandingZone:
    """Write ``files`` to ``folder`` and return it as a landing zone."""
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return LandingZone(str(folder), "files")


def write_landing_table(
    folder: Path, name: str, rows: Iterable[Sequence]
) -> LandingZone:
    """Write ``rows`` to a table and return it as a landing zone."""
    return LandingZone.table(write_tables(folder, {name: rows}), name)


def arrow_to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def read_stored_rows(folder: str, name: str) -> list[tuple]:
    return arrow_to_tuples(
        pq.read_table(Path(folder) / f"{name}.parquet", columns=SCHEMAS[name].names)
    )


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as tuples with timezone-aware timestamps."""
    return arrow_to_tuples(df.toArrow())


def get_final_plan(df: DataFrame) -> str:
    """Execute a query and return its final physical plan."""
    df.collect()
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue().partition("== Initial Plan ==")[0]


def get_max_partition_rows(df: DataFrame) -> int:
    """Return the row count of the largest partition."""
    partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    return max(Counter(partition_ids.to_pylist()).values())


@contextmanager
def measured(spark: SparkSession) -> Iterator[Counter]:
    """Collect metrics for the block's Spark jobs: rows ``read`` from and ``written`` to files.

    Also records rows ``shuffled`` and ``task_memory``, the highest per-stage mean of peak task memory in bytes.
    """
    context = spark.sparkContext._jsc.sc()
    metrics = Counter()
    first_job_id = context.dagScheduler().numTotalJobs()
    yield metrics
    context.listenerBus().waitUntilEmpty()
    job_ids = range(first_job_id, context.dagScheduler().numTotalJobs())
    tracker = spark.sparkContext.statusTracker()
    for stage_id in {
        sid for job_id in job_ids for sid in tracker.getJobInfo(job_id).stageIds
    }:
        stage = context.statusStore().lastStageAttempt(stage_id)
        metrics.update(read=stage.inputRecords(), written=stage.outputRecords())
        metrics.update(shuffled=stage.shuffleWriteRecords())
        memory_per_task = stage.peakExecutionMemory() // max(stage.numTasks(), 1)
        metrics["task_memory"] = max(metrics["task_memory"], memory_per_task)


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so that floating-point error can't misalign the compared rows."""
    exact = [
        (0, 0) if value is None or isinstance(value, float) else (1, value)
        for value in row
    ]
    floats = [f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row]
    return exact, floats


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> int:
    """Assert that the rows match in any order, with a tolerance for floats. Return the row count."""
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual, expected):
        matches = len(row) == len(expected_row) and (
            row == expected_row or all(map(_values_match, row, expected_row))
        )
        assert matches, f"got {row}\nwanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"
    return len(actual)


def connect_duckdb(folder: str | Path):
    """Open an in-process DuckDB connection with a view for each table in ``folder``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(folder) / f"{name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def run_sql_definition(name: str, folder: str | Path) -> pa.Table:
    """Run a query's SQL definition in DuckDB against the tables in ``folder``."""
    return connect_duckdb(folder).sql(sql_definition(name)).to_arrow_table()


def assert_matches_definition(
    result: DataFrame | pa.Table, name: str, folder: str | Path
) -> int:
    """Assert that ``result`` matches the output of a query's SQL definition. Return the row count."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql_definition(name, folder)
    assert actual.column_names == expected.column_names
    return assert_same_rows(arrow_to_tuples(actual), arrow_to_tuples(expected))
