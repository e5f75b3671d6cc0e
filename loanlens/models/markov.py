"""Default probabilities from a Markov chain of monthly transitions between aging buckets."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from loanlens.plans.aging import BUCKETS_BEST_FIRST, DEFAULTED, OPEN_BUCKETS
from loanlens.plans.cohorts import monthly_moves
from loanlens.schemas import LONG, DOUBLE, STRING, build_schema
from loanlens.session import register_pickle_by_value

register_pickle_by_value(__name__)

_DEFAULT_ODDS_SCHEMA = build_schema(
    credit_band=STRING,
    aging_bucket=STRING,
    moves=LONG,
    default_within_12=DOUBLE,
    default_ever=DOUBLE,
)


def _solve_chain(band: pd.DataFrame) -> pd.DataFrame:
    """Solve one credit band's Markov chain from its transition counts (at most 36 rows)."""
    buckets = list(OPEN_BUCKETS)
    transition_counts = (
        band.pivot(index="from_bucket", columns="to_bucket", values="moves")
        .reindex(index=buckets, columns=BUCKETS_BEST_FIRST)
        .fillna(0)
    )
    row_totals = transition_counts.sum(axis="columns")
    transition_probs = transition_counts.div(row_totals.clip(lower=1), axis="index")
    transient_matrix = transition_probs[buckets].to_numpy()
    default_prob_1m = transition_probs[DEFAULTED].to_numpy()

    default_prob_12m = np.zeros(len(buckets))
    for _ in range(12):
        default_prob_12m = default_prob_1m + transient_matrix @ default_prob_12m
    # Exclude buckets from which default is unreachable, which also keeps the matrix non-singular.
    can_default = default_prob_12m > 0
    default_prob_lifetime = np.zeros(len(buckets))
    default_prob_lifetime[can_default] = np.linalg.solve(
        np.eye(can_default.sum()) - transient_matrix[np.ix_(can_default, can_default)],
        default_prob_1m[can_default],
    )
    default_prob_lifetime = np.minimum(default_prob_lifetime, 1)
    result = pd.DataFrame(
        {
            "credit_band": band["credit_band"].iloc[0],
            "aging_bucket": buckets,
            "moves": row_totals.to_numpy("int64"),
            "default_within_12": np.minimum(default_prob_12m, default_prob_lifetime),
            "default_ever": default_prob_lifetime,
        }
    )
    return result[result["moves"] > 0]


def eventual_default_odds(positions: DataFrame) -> DataFrame:
    """Compute 12-month and lifetime default probabilities per credit band and open bucket.

    Transitions are pooled across all months. Default and closure are treated as absorbing states,
    even if transitions out of them were observed.
    """
    return (
        monthly_moves(positions)
        .groupBy("credit_band", "from_bucket", "to_bucket")
        .agg(count("*").alias("moves"))
        .groupBy("credit_band")
        .applyInPandas(_solve_chain, _DEFAULT_ODDS_SCHEMA)
    )
