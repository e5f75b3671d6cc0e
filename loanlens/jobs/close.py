"""Daily close: merge all landed data into a new snapshot of the loan book."""

from datetime import UTC, date, datetime, time
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, isnull, lit

from loanlens.filesystem import Location
from loanlens.functions.clock import utc_today
from loanlens.functions.columns import ratio
from loanlens.jobs.ingest import OUTPUT_SCHEMAS, build_output_table
from loanlens.jobs.reports import export_loan_report
from loanlens.operators.frames import conform, union_all
from loanlens.operators.joins import upsert_by_key, upsert_batch
from loanlens.plans import feed as feed_plans
from loanlens.plans.fx_quotes import closing_quotes, upsert_daily_snapshots
from loanlens.plans.fx_series import fx_rate_calendar
from loanlens.plans.intake import filter_to_latest_file, stage_decoded
from loanlens.plans.master import distinct_loan_ids
from loanlens.plans.portfolio import aged_loans
from loanlens.plans.valuation import BOOK_CURRENCY
from loanlens.schemas import LOAN_PAYMENTS, LOAN_TABLES
from loanlens.scratch import scratch_scope, stage
from loanlens.session import run_concurrently
from loanlens.sinks.tables import store
from loanlens.sources.landing import (
    LandingZone,
    landed_feed,
    read_landed_files,
    landed_responses,
)
from loanlens.sources.tables import TableReader, get_version_journal, table_path

# As-of time of day for the daily close report.
REPORT_TIME = time(12, tzinfo=UTC)


def _split_latest_deliveries(
    decoded: DataFrame, name: str
) -> tuple[DataFrame, DataFrame]:
    """Return the rows from the latest file for each key, and the rows with a missing key.

    Schedules are delivered in full for each loan, so they are keyed by ``loan_id``.
    """
    key = "loan_id" if name == "payment_schedules" else LOAN_TABLES[name].key
    columns = LOAN_TABLES[name].schema.names
    incoming_df = stage(build_output_table(decoded, name), "delivered")
    has_key = coalesce(key, lit("")) != ""
    missing_key_df = incoming_df.where(~has_key).select(
        "file_id",
        lit(name).alias("target_table"),
        lit(f"no_{key}").alias("reason"),
        array([col(column).cast("string") for column in columns]).alias("cells"),
    )
    latest_df = filter_to_latest_file(incoming_df.where(has_key), key)
    return stage(latest_df.select(columns), "newest"), missing_key_df


def _write_snapshot(
    current: TableReader, landing: LandingZone, snapshot_dir: str
) -> None:
    spark = current.spark
    feed = landed_feed(current.spark, landing.part("payment_feed"))
    decoded, quotes, feed_df = run_concurrently(
        spark,
        [
            partial(
                stage_decoded, read_landed_files(spark, landing.part("source_files"))
            ),
            partial(
                closing_quotes, landed_responses(spark, landing.part("fx_responses"))
            ),
            partial(
                stage,
                conform(feed_plans.current_versions(feed), LOAN_PAYMENTS),
                "versions",
            ),
        ],
    )
    splits = run_concurrently(
        spark,
        [partial(_split_latest_deliveries, decoded, name) for name in LOAN_TABLES],
    )
    latest_dfs, missing_key_dfs = zip(*splits)
    book = current.book
    updates = dict(zip(LOAN_TABLES, latest_dfs))
    payments = stage(
        upsert_by_key(updates["loan_payments"], feed_df, "payment_id"), "payments"
    )
    rejected_files = build_output_table(decoded, "rejected_files")
    tables = {
        "borrowers": upsert_by_key(book.borrowers, updates["borrowers"], "borrower_id"),
        "loans": upsert_by_key(book.loans, updates["loans"], "loan_id"),
        "payment_schedules": upsert_batch(
            book.schedules, updates["payment_schedules"], "loan_id"
        ),
        "loan_payments": upsert_batch(book.payments, payments, "payment_id"),
        "rates": upsert_daily_snapshots(current.rates, quotes),
        "rejected_files": conform(rejected_files, OUTPUT_SCHEMAS["rejected_files"]),
        "rejected_rows": union_all(
            [build_output_table(decoded, "rejected_rows"), *missing_key_dfs]
        ),
        "rejected_feed": feed_plans.rejected_records(feed),
    }
    run_concurrently(
        spark,
        [
            partial(store, df, table_path(snapshot_dir, name))
            for name, df in tables.items()
        ],
    )


def _compute_closing_arrears(
    opening: TableReader, closing: TableReader, day: date
) -> DataFrame:
    fx_rate = (
        fx_rate_calendar(closing.rates, day)
        .where((col("currency_to") == BOOK_CURRENCY) & (col("rate_date") == day))
        .select("usd_to_currency_rate")
        .scalar()
    )
    existing_loan_ids = distinct_loan_ids(opening.loans).withColumn(
        "was_known", lit(True)
    )
    return (
        aged_loans(closing.book, day)
        .join(existing_loan_ids, "loan_id", "left")
        .select(
            "loan_id",
            "borrower_id",
            "state",
            "credit_band",
            "total_due",
            "total_paid",
            "arrears_amount",
            "outstanding",
            "aging_bucket",
            ratio("arrears_amount", fx_rate).alias("arrears_usd"),
            isnull("was_known").alias("is_new"),
        )
    )


@scratch_scope()
def close_business_day(
    spark: SparkSession,
    landing: LandingZone,
    tables: str,
    target: str,
    output: str,
    day: date | None = None,
) -> DataFrame:
    """Merge landed files, the payment feed and FX rates into the loan book and publish atomically.

    ``landing`` is a directory containing the ``source_files``, ``payment_feed`` and
    ``fx_responses`` landing zones. The loan book in ``target`` is initialized from ``tables``. Rows
    from the latest file for each key are upserted first, followed by the payment feed. Each day's
    latest FX snapshot replaces that day's rates. Rejected input and rows with a missing key are
    quarantined.

    The five tables are written to a new snapshot directory in ``target`` and committed with a
    single journal entry. Readers see either the old or the new snapshot, and a run that fails
    before the commit has no effect. Reruns are idempotent. The new snapshot's risk report
    overwrites the export at ``output``.

    Returns each loan's position as of ``day`` (default: today), including its arrears in USD.
    ``is_new`` flags loans that are not in ``tables``.
    """
    day = day or utc_today()
    opening = TableReader(spark, tables)
    journal = get_version_journal(spark, target)
    current = TableReader(spark, target) if journal.latest() else opening
    snapshot_dir = Location(spark, str(target)).new_work_folder(f"close-{day}")
    try:
        _write_snapshot(current, landing, snapshot_dir.path)
    except Exception:
        snapshot_dir.remove()
        raise
    journal.append(
        {"name": snapshot_dir.path.rpartition("/")[2], "day": day.isoformat()}
    )
    export_loan_report(spark, target, output, datetime.combine(day, REPORT_TIME))
    return _compute_closing_arrears(opening, TableReader(spark, target), day)
