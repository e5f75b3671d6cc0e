"""Test simulated default VaR quantiles against the exact loss distribution."""

from decimal import Decimal
from random import Random
from statistics import NormalDist

import numpy as np
import pytest

from loanlens.models.value_at_risk import default_value_at_risk
from tests.support import make_df, collect_rows

LOAN_SCHEMA = (
    "state string, credit_band string, aging_bucket string, outstanding decimal(28, 2)"
)
DEFAULT_PROBABILITY_SCHEMA = (
    "credit_band string, aging_bucket string, default_within_12 double"
)
DEFAULT_PROBABILITIES = {"current": 0.02, "1_30": 0.3, "61_90": 1.0}


def compute_exact_loss_cdf(loans: list[tuple]) -> np.ndarray:
    """Compute the CDF of integer losses by convolution, integrating over the systematic factor."""
    factor_grid = np.linspace(-6, 6, 241)
    normal = NormalDist()
    conditional_probs = {
        bucket: [
            normal.cdf((normal.inv_cdf(p) - 0.15**0.5 * z) / 0.85**0.5)
            for z in factor_grid
        ]
        for bucket, p in DEFAULT_PROBABILITIES.items()
        if p < 1
    }
    loss_pmf = np.ones((len(factor_grid), 1))
    for *_, bucket, balance in loans:
        prob = np.reshape(
            conditional_probs.get(bucket, DEFAULT_PROBABILITIES.get(bucket, 0.0)),
            (-1, 1),
        )
        padding = np.zeros((len(factor_grid), int(balance)))
        loss_pmf = np.hstack([loss_pmf * (1 - prob), padding]) + np.hstack(
            [padding, loss_pmf * prob]
        )
    return np.average(loss_pmf, axis=0, weights=np.exp(-(factor_grid**2) / 2)).cumsum()


def test_quantiles_match_exact_distribution_across_portfolio_sizes(spark):
    rng = Random(1)
    buckets = ["current"] * 6 + ["1_30"] * 3 + ["31_60", "61_90"]
    loans = [
        ("lone", "600", "current", Decimal(7)),
        ("many", "600", "current", Decimal(400)),
    ]
    for state, count in [("few", 8), ("many", 1000)]:
        samples = [
            (rng.choice(buckets), Decimal(rng.randint(1, 4))) for _ in range(count)
        ]
        loans += [(state, "600", *sample) for sample in samples]
    excluded_loans = [
        ("gone", "600", bucket, Decimal(9)) for bucket in ("closed", "over_90")
    ]
    default_probs_df = make_df(
        spark,
        [("600", *item) for item in DEFAULT_PROBABILITIES.items()],
        DEFAULT_PROBABILITY_SCHEMA,
    )

    def estimate_var(num_partitions: int) -> list[tuple]:
        aging_df = make_df(spark, loans + excluded_loans, LOAN_SCHEMA).repartition(
            num_partitions
        )
        return sorted(collect_rows(default_value_at_risk(aging_df, default_probs_df)))

    estimates = estimate_var(1)
    assert [row[0] for row in estimates] == ["ALL", "few", "lone", "many"]
    assert estimate_var(5) == estimates
    for state, count, outstanding, mean, var_95, var_99 in estimates:
        state_loans = [loan for loan in loans if state in ("ALL", loan[0])]
        bounds = (
            compute_exact_loss_cdf(state_loans)
            .searchsorted([0.94, 0.96, 0.985, 0.995])
            .tolist()
        )
        assert (count, outstanding) == (
            len(state_loans),
            sum(loan[3] for loan in state_loans),
        )
        assert mean == pytest.approx(
            sum(
                DEFAULT_PROBABILITIES.get(loan[2], 0) * int(loan[3])
                for loan in state_loans
            )
        )
        assert bounds[0] <= var_95 <= bounds[1] and bounds[2] <= var_99 <= bounds[3]


def test_small_loan_in_large_portfolio_never_partially_defaults(spark):
    defaulting_loans = [("big", "600", "61_90", Decimal(1000 + n)) for n in range(5000)]
    loans = [
        *defaulting_loans,
        ("big", "600", "current", Decimal(900)),
        ("safe", "600", "31_60", Decimal(5)),
    ]
    default_probs_df = make_df(
        spark,
        [("600", *item) for item in DEFAULT_PROBABILITIES.items()],
        DEFAULT_PROBABILITY_SCHEMA,
    )
    result_df = default_value_at_risk(
        make_df(spark, loans, LOAN_SCHEMA), default_probs_df
    )
    certain_loss = sum(loan[3] for loan in defaulting_loans)
    assert [dtype for _, dtype in result_df.dtypes].count("decimal(28,2)") == 3
    assert sorted(
        collect_rows(result_df.select("state", "defaulted_95", "defaulted_99"))
    ) == [
        ("ALL", certain_loss, certain_loss + 900),
        ("big", certain_loss, certain_loss + 900),
        ("safe", 0, 0),
    ]
