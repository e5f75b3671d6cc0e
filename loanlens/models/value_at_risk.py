"""Value at risk of the defaulted balance, by Monte Carlo simulation of a one-factor Gaussian model.

Each loan has a standard normal latent variable, driven partly by a systematic factor that all loans
share, and defaults if it falls below a threshold. Loans are conditionally independent given the
factor. Every loan is therefore simulated in a block of bounded size, all blocks use the same factor
scenarios, and a group's amount in a scenario is the sum over its blocks.
"""

import math
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    ceil,
    col,
    collect_list,
    equal_null,
    explode,
    isnotnull,
    lit,
    pmod,
    row_number,
    sort_array,
    when,
    xxhash64,
    zeroifnull,
)

from loanlens.functions.money import sum_money
from loanlens.operators.frames import partition_by
from loanlens.plans.aging import OPEN_BUCKETS
from loanlens.scratch import stage
from loanlens.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Pairwise correlation of the loans' latent variables.
CORRELATION = 0.15
# Approximate number of distinct exposures per simulation block.
LOANS_PER_BLOCK = 4096
# Keeps the standard error of the tail probability at the estimated 99% quantile below 0.0006.
NUM_SCENARIOS = 32_768

_QUANTILES = {"defaulted_95": 0.95, "defaulted_99": 0.99}


def _conditional_default_probability(
    factor: np.ndarray, default_prob: float
) -> np.ndarray:
    """Return a loan's default probability for each value of the systematic factor."""
    if not 0 < default_prob < 1:
        return np.full(len(factor), default_prob)
    distance = math.sqrt(CORRELATION) * factor - NormalDist().inv_cdf(default_prob)
    return np.vectorize(math.erfc)(distance / math.sqrt(2 * (1 - CORRELATION))) / 2


def _simulate_block(key: tuple, loans: pa.Table) -> pa.Table:
    """Simulate a block's defaulted balance per scenario. Identical loans use one binomial draw."""
    state, seed = key
    rng = np.random.default_rng(seed.as_py() % 2**64)
    factor = np.array(
        [NormalDist().inv_cdf((n + 0.5) / NUM_SCENARIOS) for n in range(NUM_SCENARIOS)]
    )
    conditional_probs = {
        p: _conditional_default_probability(factor, p)
        for p in loans["chance"].unique().to_pylist()
    }
    defaulted_cents = np.zeros(NUM_SCENARIOS)
    for loan in loans.sort_by(
        [("chance", "ascending"), ("outstanding", "ascending")]
    ).to_pylist():
        count = loan["loan_count"]
        probs = conditional_probs[loan["chance"]]
        defaults = (
            rng.binomial(count, probs)
            if count > 1
            else rng.random(NUM_SCENARIOS) < probs
        )
        defaulted_cents += float(100 * loan["outstanding"]) * defaults
    columns = [
        pa.repeat(state, NUM_SCENARIOS),
        np.arange(NUM_SCENARIOS),
        defaulted_cents / 100,
    ]
    return pa.table(columns, ["state", "scenario", "defaulted"])


def _add_all_states_group(df: DataFrame) -> DataFrame:
    return df.withColumn("state", explode(array("state", lit("ALL"))))


def _simulate_quantiles(exposures: DataFrame) -> DataFrame:
    """Estimate the defaulted balance quantiles for each group with exposure at risk.

    Blocks and seeds are derived from the loans' values, and block results are summed as decimals,
    so the output does not depend on row order or partitioning.
    """
    at_risk = exposures.where("chance > 0 AND outstanding != 0")
    num_blocks = ceil(F.count("*") / LOANS_PER_BLOCK).alias("blocks")
    block_counts = broadcast(
        at_risk.groupBy(col("state").alias("sized")).agg(num_blocks)
    )
    seed = xxhash64("state", pmod(xxhash64("chance", "outstanding"), "blocks"))
    seeded = at_risk.join(block_counts, equal_null("state", "sized")).withColumn(
        "seed", seed
    )
    simulated = (
        partition_by(seeded, "state", "seed")
        .groupBy("state", "seed")
        .applyInArrow(_simulate_block, "state string, scenario long, defaulted double")
    )
    amount = F.sum(col("defaulted").cast("decimal(28, 2)")).cast("decimal(28, 2)")
    scenarios = (
        _add_all_states_group(simulated)
        .groupBy("state", "scenario")
        .agg(amount.alias("amount"))
    )
    # Each window partition has one row per scenario, regardless of the number of loans.
    amount_window = Window.partitionBy("state").orderBy("amount")
    quantile_aggs = [
        F.max(
            when(col("place") == math.ceil(level * NUM_SCENARIOS), col("amount"))
        ).alias(name)
        for name, level in _QUANTILES.items()
    ]
    ranked = scenarios.withColumn("place", row_number().over(amount_window))
    return ranked.groupBy("state").agg(*quantile_aggs)


def default_value_at_risk(aged_loans: DataFrame, default_probs: DataFrame) -> DataFrame:
    """Return the mean and 95% and 99% quantiles of the defaulted balance per state and for ``ALL``.

    ``aged_loans`` holds each loan's state, credit band, aging bucket and outstanding balance.
    Closed and already defaulted loans are excluded. ``default_probs`` provides
    ``default_within_12`` by band and bucket, with missing values treated as 0. Results are
    deterministic for a given portfolio.
    """
    join_keys = ["credit_band", "aging_bucket"]
    # Safe to broadcast: at most one row per credit band and aging bucket.
    loans = aged_loans.where(col("aging_bucket").isin(*OPEN_BUCKETS)).join(
        broadcast(stage(default_probs, "odds")), join_keys, "left"
    )
    default_prob = zeroifnull("default_within_12").alias("chance")
    grouped = loans.select("state", "outstanding", default_prob).groupBy(
        "state", "chance", "outstanding"
    )
    exposures = stage(grouped.agg(F.count("*").alias("loan_count")), "exposures")
    balances = exposures.withColumn(
        "outstanding", col("outstanding") * col("loan_count").cast("decimal(19, 0)")
    )
    sums = [
        F.sum("loan_count").alias("loan_count"),
        sum_money("outstanding").alias("outstanding"),
    ]
    risk_classes = _add_all_states_group(balances).groupBy("state", "chance").agg(*sums)
    # Sort before summing so that floating-point rounding is deterministic.
    terms = sort_array(collect_list(col("chance") * col("outstanding")))
    mean = aggregate(terms, lit(0.0), lambda total, term: total + term)
    return (
        risk_classes.groupBy("state")
        .agg(*sums, mean.alias("mean_defaulted"))
        .where(isnotnull("state"))
        .join(_simulate_quantiles(exposures), "state", "left")
        .withColumns({name: zeroifnull(name) for name in _QUANTILES})
    )
