"""Deduplicate loans and borrowers to avoid double counting in portfolio metrics.

When an id has multiple rows, the one that sorts first across all columns is kept. The result is
independent of input order and includes each id's row count before deduplication.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, floor, lit, when

from loanlens.functions.columns import first_row
from loanlens.functions.notation import UNKNOWN, parse_number, normalize_place_name
from loanlens.operators.joins import lookup_join
from loanlens.schemas import BORROWERS, LOANS

MIN_CREDIT_SCORE = 300
MAX_CREDIT_SCORE = 850
CREDIT_BAND_WIDTH = 100


def _deduplicate_by_key(
    df: DataFrame, key: str, columns: list[str], count_alias: str
) -> DataFrame:
    value_columns = [name for name in columns if name != key]
    return (
        df.where(col(key).isNotNull())
        .groupBy(key)
        .agg(first_row(*value_columns).alias("chosen"), count("*").alias(count_alias))
        .select(key, *[f"chosen.{name}" for name in value_columns], count_alias)
    )


def distinct_loan_ids(loans: DataFrame) -> DataFrame:
    """Return the distinct non-null loan ids."""
    return loans.select("loan_id").where(col("loan_id").isNotNull()).distinct()


def deduplicate_loans(loans: DataFrame) -> DataFrame:
    """Return one row per loan, with its source row count as ``loan_rows``."""
    return _deduplicate_by_key(loans, "loan_id", LOANS.names, "loan_rows")


def deduplicate_borrowers(borrowers: DataFrame) -> DataFrame:
    """Return one row per borrower, with their source row count as ``borrower_rows``."""
    return _deduplicate_by_key(
        borrowers, "borrower_id", BORROWERS.names, "borrower_rows"
    )


def loan_master(borrowers: DataFrame, loans: DataFrame) -> DataFrame:
    """Return one row per loan with its borrower's cleaned state, city, credit score and band."""
    score = parse_number("borrower_credit_score")
    in_range = score.between(MIN_CREDIT_SCORE, MAX_CREDIT_SCORE)
    band = floor(col("credit_score") / CREDIT_BAND_WIDTH) * CREDIT_BAND_WIDTH
    scored_borrowers = deduplicate_borrowers(borrowers).withColumn(
        "credit_score", when(in_range, score)
    )
    return lookup_join(
        deduplicate_loans(loans), scored_borrowers, "borrower_id"
    ).select(
        "loan_id",
        "borrower_id",
        "date_of_release",
        "term",
        "interest_rate",
        "loan_amount",
        "down_payment",
        "maturity_date",
        normalize_place_name("state").alias("state"),
        normalize_place_name("city").alias("city"),
        "credit_score",
        coalesce(band.cast("string"), lit(UNKNOWN)).alias("credit_band"),
        "loan_rows",
        coalesce("borrower_rows", lit(0)).alias("borrower_rows"),
    )
