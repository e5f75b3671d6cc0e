"""Backtest the default risk model and store its scores and evaluation metrics."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loanlens.models.credit_risk import default_model_quality, default_risk_model
from loanlens.scratch import scratch_scope
from loanlens.sinks.tables import store
from loanlens.sources.tables import TableReader, table_path

logger = logging.getLogger(__name__)


@scratch_scope()
def backtest_default_model(
    spark: SparkSession, tables: str, target: str, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Score loans as of ``cutoff`` and evaluate against outcomes over the next six months.

    Writes and returns the ``default_scores`` and ``default_model_quality`` tables.
    """
    predictions = default_risk_model(TableReader(spark, tables).book, cutoff)
    scores = store(predictions, table_path(target, "default_scores"))
    metrics = store(
        default_model_quality(scores), table_path(target, "default_model_quality")
    )
    logger.info("Default model at %s: %s", cutoff, metrics.first().asDict())
    return scores, metrics
