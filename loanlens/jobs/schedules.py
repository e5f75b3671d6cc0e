"""Upsert delivered workbooks into the payment schedules table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct

from loanlens.operators.joins import lookup_join, upsert_by_key
from loanlens.plans.rescheduling import newest_schedules
from loanlens.schemas import LONG, DELIVERED_SCHEDULES, TIMESTAMP, extend_schema
from loanlens.scratch import scratch_scope
from loanlens.sinks.keyed import KeyedTable
from loanlens.sources.landing import LandingZone, read_landed_files
from loanlens.sources.tables import TableReader, table_path

MERGED_SCHEDULES = extend_schema(DELIVERED_SCHEDULES, file_id=LONG, landed_at=TIMESTAMP)


@scratch_scope()
def replace_loan_schedules(
    spark: SparkSession, tables: str, landing: LandingZone, target: str
) -> DataFrame:
    """Replace each loan's entire schedule with the one in the latest workbook containing that loan.

    The table in ``target`` is seeded from ``tables``, which is not modified. Replaying a file or
    applying an outdated one has no effect. Returns the table read back from storage.
    """
    path = table_path(target, "payment_schedules")
    table = KeyedTable(spark, path, MERGED_SCHEDULES, "loan_id").open()
    incoming_df = newest_schedules(read_landed_files(spark, landing))
    if table.is_new():
        defaults = {"file_id": lit(None), "landed_at": lit(None)}
        original_df = TableReader(spark, tables).schedules.withColumns(defaults)
        table.seed(
            upsert_by_key(original_df, incoming_df, "loan_id"), sized_like=original_df
        )
    else:
        version_key = struct("landed_at", "file_id")
        applied_df = (
            table.find(incoming_df)
            .groupBy("loan_id")
            .agg(F.max(version_key).alias("applied"))
        )
        is_newer = isnull("applied") | (version_key > col("applied"))
        table.merge(lookup_join(incoming_df, applied_df, "loan_id").where(is_newer))
    return table.read()
