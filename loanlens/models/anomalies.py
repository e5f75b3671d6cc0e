"""How unusual each payment is, for fraud and posting-error review.

A payment is measured in two ways: its *size*, the log of its amount over the loan's usual
instalment, and its *timing*, a compressed distance from the nearest due date. Each is compared
with the loan's other payments and with similar loans, as a number of standard deviations. All
baselines are sums and sums of squares, so they aggregate on the map side.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    avg,
    coalesce,
    col,
    count_if,
    desc,
    floor,
    greatest,
    hypot,
    isnotnull,
    least,
    lit,
    log,
    max_by,
    sqrt,
    struct,
    unix_date,
    when,
)

from loanlens.functions.clock import days_between
from loanlens.functions.columns import ratio
from loanlens.operators.frames import union_all
from loanlens.operators.grouping import repartition_by_row_count
from loanlens.operators.joins import lookup_join
from loanlens.operators.ordered import (
    Scan,
    lead_value,
    last_non_null,
    lag_value,
    route_by_key_size,
    so_far,
    unbounded_frame,
)
from loanlens.plans.entries import instalment_entries, payment_entries
from loanlens.plans.master import deduplicate_loans
from loanlens.scratch import stage

MEASURES = ("size", "timing")

# A payment is put up for review from this score on.
REVIEW_SCORE = 4.0
# Reversals and equal postings on one day are often honest, so they need a second signal.
_REVERSAL_SCORE = 3.0
_REPEATED_POSTING_SCORE = 2.5
# Scores from this one on are not told apart when their yield is measured.
_MAX_SCORE = 10

# A loan's own baseline is blended with this many typical payments of its peers.
_PEER_WEIGHT = 3
# Among perfectly regular payments, a deviation of this much counts as one standard deviation.
_MIN_SPREAD = 0.1


def _log_amount() -> Column:
    return log(F.abs("amount"))


def _scaled_timing() -> Column:
    """Close to the weeks from the due date while that is near, and growing slowly after."""
    return asinh(col("days_from_due") / 7)


def _compare_with_adjacent_entries(entries: DataFrame, scan: Scan) -> DataFrame:
    """The payments among ``entries``, each compared with the due dates and postings around it."""
    due_day = when(~col("is_payment"), col("day"))
    order = ["day", "is_payment", "amount"]
    posting = struct(*order)
    has_twin = posting.eqNullSafe(col("before")) | posting.eqNullSafe(col("after"))
    forwards = scan(
        entries,
        ["loan_id"],
        order,
        last_due=last_non_null(due_day),
        before=lag_value(posting),
        after=lead_value(posting),
    ).select(
        *entries.columns,
        "last_due",
        (has_twin & isnotnull("loan_id") & isnotnull("amount")).alias("is_repeated"),
        (-unix_date("day")).alias("days_back"),
    )
    both_ways = scan(
        forwards, ["loan_id"], ["days_back"], next_due=last_non_null(due_day)
    )
    since_last = days_between("last_due", "day")
    since_next = days_between("next_due", "day")
    is_early = since_last.isNull() | (-since_next < since_last)
    return both_ways.where("is_payment").select(
        *entries.columns,
        "is_repeated",
        when(is_early, since_next).otherwise(since_last).alias("days_from_due"),
    )


def _build_payment_features(instalments: DataFrame, payments: DataFrame) -> DataFrame:
    """Each payment's entry with its days from the nearest due date, and if it ``is_repeated``."""
    entries = union_all([payment_entries(payments), instalments])

    def of_ordinary_loans(part: DataFrame, scan: Scan) -> DataFrame:
        return _compare_with_adjacent_entries(
            repartition_by_row_count(part, "loan_id", entries.count()), scan
        )

    return route_by_key_size(
        entries, ["loan_id"], of_ordinary_loans, _compare_with_adjacent_entries
    )


def _moments(count: Column, mean: Column, mean_square: Column) -> Column:
    return struct(
        count.alias("n"), mean.alias("mean"), mean_square.alias("mean_square")
    )


def _compute_loan_moments(entries: DataFrame) -> DataFrame:
    """Per loan, the log of its usual instalment and the moments of its payments' measures."""
    is_payment = col("is_payment")

    def mean(value: Column, side: Column = is_payment) -> Column:
        return avg(when(side, value))

    def count(value: Column) -> Column:
        return F.count(when(is_payment, value))

    log_mean = mean(_log_amount())
    log_usual = coalesce(mean(_log_amount(), ~is_payment), log_mean)
    size_square = mean(_log_amount() ** 2) - log_usual * (2 * log_mean - log_usual)
    return entries.groupBy("loan_id").agg(
        log_usual.alias("log_usual"),
        _moments(count(_log_amount()), log_mean - log_usual, size_square).alias(
            "loan_size"
        ),
        _moments(
            count(_scaled_timing()), mean(_scaled_timing()), mean(_scaled_timing() ** 2)
        ).alias("loan_timing"),
    )


def _add_peer_baselines(entries: DataFrame, loans: DataFrame) -> DataFrame:
    """Add the moments of each loan's peers: loans paid as often and of about the same amount.

    Each loan weighs the same among its peers, so a pooled account does not set the norm.
    """
    peer_group = struct(F.round("payment_frequency"), floor(log(4.0, "loan_amount")))
    per_loan = stage(
        _compute_loan_moments(entries.where(isnotnull("loan_id")))
        .join(deduplicate_loans(loans), "loan_id", "left")
        .select(
            "loan_id",
            "date_of_release",
            "log_usual",
            *[f"loan_{measure}" for measure in MEASURES],
            isnotnull("loan_rows").alias("is_listed"),
            peer_group.alias("peer_group"),
        ),
        "baselines",
    )
    peers = per_loan.groupBy("peer_group").agg(
        *[
            _moments(
                lit(_PEER_WEIGHT),
                avg(f"loan_{measure}.mean"),
                avg(f"loan_{measure}.mean_square"),
            ).alias(f"peer_{measure}")
            for measure in MEASURES
        ]
    )
    return lookup_join(per_loan, peers, "peer_group").drop("peer_group")


def _z_scores(measure: str) -> dict[str, Column]:
    """A measure's distance from the loan's other payments, and from the peers' payments."""
    value = col(measure)
    loan = col(f"loan_{measure}")
    peer = col(f"peer_{measure}")

    def standardized(mean: Column, mean_square: Column) -> Column:
        return (value - mean) / sqrt(
            greatest(mean_square - mean**2, lit(_MIN_SPREAD**2))
        )

    # The payment is left out of its own baseline, or a large outlier would hide itself.
    def blended(moment: str, own: Column) -> Column:
        return (loan.n * loan[moment] - own + peer.n * peer[moment]) / (
            loan.n - 1 + peer.n
        )

    own_baseline = blended("mean", value), blended("mean_square", value**2)
    return {
        f"{measure}_vs_loan": standardized(*own_baseline),
        f"{measure}_vs_peers": standardized(peer.mean, peer.mean_square),
    }


def _anomaly_signals(today: date) -> dict[str, Column]:
    """Each reason for a second look, with its strength on the scale of standard deviations."""
    day, amount = col("day"), col("amount")

    def unusual(measure: str) -> Column:
        return hypot(f"{measure}_vs_loan", f"{measure}_vs_peers") / 2**0.5

    return {
        "unusual_amount": unusual("size"),
        "unusual_timing": unusual("timing"),
        "future_date": when(day > today, REVIEW_SCORE),
        "before_release": when(day < col("date_of_release"), REVIEW_SCORE),
        "unknown_loan": when(~col("is_listed").eqNullSafe(True), REVIEW_SCORE),
        "incomplete": when(
            day.isNull() | amount.isNull() | (amount == 0), REVIEW_SCORE
        ),
        "reversal": when(amount < 0, _REVERSAL_SCORE),
        "repeated_posting": when(col("is_repeated"), _REPEATED_POSTING_SCORE),
    }


def payment_anomalies(
    loans: DataFrame, schedules: DataFrame, payments: DataFrame, today: date
) -> DataFrame:
    """Every payment with its four deviations, an overall score and the main reason for it.

    The score is the root of the sum of the squared signals, so one strong signal or several
    weaker ones put a payment up for review. A deviation is null where it can't be measured.
    """
    instalments = (
        instalment_entries(schedules).where(isnotnull("loan_id")).drop("entry_id")
    )
    placed = stage(_build_payment_features(instalments, payments), "payments")
    baselines = _add_peer_baselines(union_all([placed, instalments]), loans)
    deviations = _z_scores("size") | _z_scores("timing")
    signals = {
        name: coalesce(value, lit(0.0))
        for name, value in _anomaly_signals(today).items()
    }
    score = sqrt(sum(col(name) * col(name) for name in signals))
    main_reason = coalesce(
        *[when(col(name) == col("strongest"), name) for name in signals]
    )
    # A task hashes its loans' baselines, and so need not hold and sort their payments.
    return (
        lookup_join(placed, baselines.hint("shuffle_hash"), "loan_id")
        .withColumns(
            {"size": _log_amount() - col("log_usual"), "timing": _scaled_timing()}
        )
        .withColumns(deviations)
        .withColumns(signals)
        .withColumn("strongest", greatest(*signals))
        .select(
            "loan_id",
            col("entry_id").alias("payment_id"),
            col("day").alias("date_paid"),
            col("amount").alias("amount_paid"),
            "days_from_due",
            "is_repeated",
            *deviations,
            score.alias("anomaly_score"),
            main_reason.alias("main_reason"),
            (score >= REVIEW_SCORE).alias("needs_review"),
        )
    )


def anomaly_review_yield(scored: DataFrame, reviews: DataFrame) -> DataFrame:
    """What putting payments up for review from each whole score on would cost and find.

    ``scored`` is the result of ``payment_anomalies``. A payment id counts once, with its highest
    score, and its last decided review says whether it is faulty. ``precision`` and ``recall`` are
    among the decided ones, which are no random sample of the book.
    """
    is_faulty = col("verdict") != "genuine"
    verdicts = (
        reviews.where(col("verdict").isin("genuine", "posting_error", "fraud"))
        .groupBy("payment_id")
        .agg(max_by(is_faulty, struct("reviewed_at", "review_id")).alias("is_faulty"))
    )
    counts = {
        "payments": F.count("*"),
        "decided": F.count("is_faulty"),
        "faulty": count_if("is_faulty"),
    }
    # Whole scores compress in the shuffle, which exact ones don't.
    whole_score = floor("anomaly_score")
    # There is one row per whole score, so a single window is safe.
    falling = Window.orderBy(desc("min_score"))
    return (
        scored.where(isnotnull("payment_id"))
        .groupBy("payment_id")
        .agg(least(F.max(whole_score), lit(_MAX_SCORE)).alias("min_score"))
        .join(verdicts, "payment_id", "left")
        .groupBy("min_score")
        .agg(*[count.alias(name) for name, count in counts.items()])
        .withColumns({name: F.sum(name).over(so_far(falling)) for name in counts})
        .withColumns(
            {
                "share_of_book": ratio(
                    "payments", F.max("payments").over(unbounded_frame(falling))
                ),
                "precision": ratio("faulty", "decided"),
                "recall": ratio(
                    "faulty", F.max("faulty").over(unbounded_frame(falling))
                ),
            }
        )
    )
