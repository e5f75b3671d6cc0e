"""Repayment behavior features, loan clustering and credit score imputation."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_if,
    get,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    xxhash64,
)

from loanlens.functions.columns import clamp
from loanlens.models.features import term_features
from loanlens.models.regression import (
    SAFETY_LIMIT,
    fit_prediction,
    check_iteration_limit,
)
from loanlens.plans.master import MAX_CREDIT_SCORE, MIN_CREDIT_SCORE, loan_master
from loanlens.plans.settlement import instalment_settlement
from loanlens.scratch import stage
from loanlens.session import run_concurrently
from loanlens.sources.tables import LoanBook

BEHAVIOR_FEATURES = ("late_share", "early_share", "unsettled_share", "delay_index")

# Delays are capped at this many days; longer ones are treated as equally severe.
MAX_DELAY_DAYS = 90

_KMEANS_RESTARTS = 4


def build_behavior_features(settlement: DataFrame) -> DataFrame:
    """Compute each loan's ``BEHAVIOR_FEATURES`` over its due dates so far, all in [0, 1]."""

    def share_of(condition: Column) -> Column:
        return count_if(condition) / count("*")

    return settlement.groupBy("loan_id").agg(
        share_of(col("days_late") > 0).alias("late_share"),
        share_of(col("settled_date") < col("due_date")).alias("early_share"),
        share_of(isnull("settled_date")).alias("unsettled_share"),
        (avg(least("days_late", lit(MAX_DELAY_DAYS))) / MAX_DELAY_DAYS).alias(
            "delay_index"
        ),
    )


def _find_best_centroids(
    loan_behavior: DataFrame, segments: int
) -> list[Sequence[float]]:
    """Return the centroids of the lowest-cost k-means restart, sorted by ascending delay.

    Identical feature vectors are deduplicated into one point, weighted by loan count. If there are
    no more points than segments, the points themselves are the centroids.
    """
    points = stage(
        loan_behavior.groupBy(array(*BEHAVIOR_FEATURES).alias("point")).count(),
        "points",
    )
    centroids = [row.point for row in points.take(segments + 1)]
    if len(centroids) > segments:
        examples = points.withColumn("features", array_to_vector("point"))
        fit_tasks = [
            partial(_fit_kmeans, examples, segments, seed)
            for seed in range(_KMEANS_RESTARTS)
        ]
        _, centroids = min(run_concurrently(loan_behavior.sparkSession, fit_tasks))
    return sorted(
        centroids,
        key=lambda centroid: (
            centroid[BEHAVIOR_FEATURES.index("delay_index")],
            centroid,
        ),
    )


def _fit_kmeans(
    examples: DataFrame, segments: int, seed: int
) -> tuple[float, list[list[float]]]:
    """Fit k-means to convergence from one seed and return the training cost and centroids."""
    model = KMeans(
        k=segments, weightCol="count", initSteps=5, maxIter=SAFETY_LIMIT, seed=seed
    ).fit(examples)
    check_iteration_limit("The segments", model.summary.numIter)
    return model.summary.trainingCost, [
        centroid.tolist() for centroid in model.clusterCenters()
    ]


def repayment_segments(settlement: DataFrame, segments: int = 5) -> DataFrame:
    """Return each loan's behavior features and segment, numbered from 0 by ascending delay."""
    loan_behavior = stage(build_behavior_features(settlement), "habits")
    if loan_behavior.isEmpty():
        return loan_behavior.withColumn("segment", lit(0).cast("long"))
    distances = array(
        [
            sum(
                (col(name) - coord) ** 2
                for name, coord in zip(BEHAVIOR_FEATURES, centroid)
            )
            for centroid in _find_best_centroids(loan_behavior, segments)
        ]
    )
    return loan_behavior.withColumn(
        "segment", array_position(distances, array_min(distances)) - 1
    )


def impute_credit_scores(book: LoanBook, today: date, folds: int = 4) -> DataFrame:
    """Predict every borrower's credit score from loan terms and behavior, and impute missing ones.

    Borrowers are split into ``folds``, each scored by a model trained on the others. Out-of-fold
    prediction avoids target leakage, so the error on known scores is an out-of-sample estimate.
    """
    term_exprs = term_features()
    features = [*term_exprs, *BEHAVIOR_FEATURES]
    loan_behavior = build_behavior_features(
        instalment_settlement(book.schedules, book.payments, today)
    )
    borrowers = stage(
        loan_master(book.borrowers, book.loans)
        .where(isnotnull("borrower_id"))
        .withColumns(term_exprs)
        .join(loan_behavior, "loan_id", "left")
        .groupBy("borrower_id", "credit_score")
        .agg(*[avg(name).alias(name) for name in features]),
        "borrowers",
    )
    fold = pmod(xxhash64("borrower_id"), lit(folds)).cast("int")
    fallback_score = (MIN_CREDIT_SCORE + MAX_CREDIT_SCORE) / 2

    def fit_fold(holdout_fold: int) -> Column:
        training_data = borrowers.where(fold != holdout_fold)
        return fit_prediction(
            training_data, features, "credit_score", "gaussian", fallback_score
        )

    fit_tasks = [partial(fit_fold, holdout_fold) for holdout_fold in range(folds)]
    prediction = get(array(run_concurrently(borrowers.sparkSession, fit_tasks)), fold)
    predicted_score = clamp("prediction", MIN_CREDIT_SCORE, MAX_CREDIT_SCORE)
    return borrowers.withColumn("prediction", prediction).select(
        "borrower_id",
        "credit_score",
        predicted_score.alias("predicted_score"),
        coalesce("credit_score", predicted_score).alias("filled_score"),
        isnull("credit_score").alias("is_imputed"),
    )
