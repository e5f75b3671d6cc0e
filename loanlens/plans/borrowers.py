"""Borrower history (SCD Type 2) and groups of linked borrowers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull

from loanlens.functions.columns import first_row
from loanlens.functions.money import sum_or_zero
from loanlens.operators.components import connected_components
from loanlens.operators.frames import union_all
from loanlens.operators.joins import lookup_join
from loanlens.operators.ordered import (
    Scan,
    lead_value,
    position,
    lag_value,
    route_by_key_size,
)
from loanlens.schemas import LONG, BOOLEAN, TIMESTAMP, STRING, build_schema
from loanlens.scratch import stage

TRACKED_COLUMNS = ("state", "city", "zip_code", "borrower_credit_score")

HISTORY_SCHEMA = build_schema(
    borrower_id=STRING,
    version_num=LONG,
    **dict.fromkeys(TRACKED_COLUMNS, STRING),
    valid_from=TIMESTAMP,
    valid_to=TIMESTAMP,
    is_current=BOOLEAN,
)


def _build_versions(observations: DataFrame, scan: Scan) -> DataFrame:
    keys, order_by = ["borrower_id"], ["valid_from"]
    with_previous = scan(
        observations, keys, order_by, details_before=lag_value("details")
    )
    changes = with_previous.where(~col("details").eqNullSafe(col("details_before")))
    return scan(
        changes,
        keys,
        order_by,
        version_num=position(),
        valid_to=lead_value("valid_from"),
    )


def borrower_history(borrowers: DataFrame, updates: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each borrower's address and score, in ``HISTORY_SCHEMA``.

    The stored ``borrowers`` come first, with a null ``valid_from``; sheet rows in ``updates`` take
    effect at their ``landed_at``. A new version starts whenever a tracked column changes.
    """
    observations = stage(
        union_all([borrowers, updates])
        .where(col("borrower_id") != "")
        .groupBy("borrower_id", col("landed_at").alias("valid_from"))
        .agg(first_row(*TRACKED_COLUMNS).alias("details")),
        "observations",
    )
    return (
        route_by_key_size(observations, ["borrower_id"], _build_versions)
        .select("*", "details.*", isnull("valid_to").alias("is_current"))
        .select(HISTORY_SCHEMA.names)
    )


def linked_borrower_groups(loans: DataFrame) -> DataFrame:
    """Assign each borrower to a group linked directly or transitively by joint loans.

    ``group_id`` is the group's smallest borrower id. Each loan is counted once, at its maximum
    ``loan_amount``.
    """
    valid_loans = loans.where((col("borrower_id") != "") & (col("loan_id") != ""))
    # An edge from each borrower to the loan's first borrower avoids generating all pairs.
    per_loan = valid_loans.groupBy("loan_id").agg(
        F.min("borrower_id").alias("first_borrower"),
        F.max("loan_amount").alias("principal"),
    )
    components = connected_components(
        lookup_join(valid_loans, per_loan, "loan_id"), "borrower_id", "first_borrower"
    ).withColumnRenamed("node", "borrower_id")
    per_borrower = (
        union_all(
            [
                valid_loans.select("borrower_id"),
                per_loan.withColumnRenamed("first_borrower", "borrower_id"),
            ]
        )
        .groupBy("borrower_id")
        .agg(count("loan_id").alias("loans"), F.sum("principal").alias("principal"))
    )
    members = stage(
        per_borrower.join(components, "borrower_id", "left").withColumn(
            "group_id", coalesce("component", "borrower_id")
        ),
        "members",
    )
    groups = members.groupBy("group_id").agg(
        count("*").alias("group_borrowers"),
        F.sum("loans").alias("group_loans"),
        sum_or_zero("principal").alias("group_principal"),
    )
    return lookup_join(members, groups, "group_id").select(
        "borrower_id", *groups.columns
    )
