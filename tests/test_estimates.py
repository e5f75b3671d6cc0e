"""Tests for approximate aggregations and numerical solvers against exact results."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest

from loanlens.functions.discounting import annual_factor
from loanlens.queries import AS_OF, balances, forecasts, summaries
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    make_df,
    collect_rows,
    read_stored_rows,
)

TODAY = AS_OF.date()


def test_lateness_quantile_rank_error_is_within_half_a_percent(spark, folder):
    instalments_by_month = defaultdict(list)
    for instalment in run_sql_definition("instalment_settlement", folder).to_pylist():
        instalments_by_month[instalment["due_date"].replace(day=1)].append(instalment)
    rows = collect_rows(summaries.approx_lateness_quantiles(spark, folder))
    assert len(rows) == len(instalments_by_month)
    for month, count, unsettled, *estimates in rows:
        days_late = sorted(
            instalment["days_late"] for instalment in instalments_by_month[month]
        )
        assert count == len(days_late)
        assert unsettled == sum(
            instalment["settled_date"] is None
            for instalment in instalments_by_month[month]
        )
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            assert (
                estimate
                in days_late[min_rank - 1 : math.ceil((quantile + 0.005) * count)]
            )


def test_approx_paying_loan_counts_are_within_five_percent(spark, folder):
    loan_ids_by_day = defaultdict(list)
    for loan_id, _, day, amount in read_stored_rows(folder, "loan_payments"):
        if loan_id is not None and (day or TODAY) < TODAY and (amount or 0) > 0:
            loan_ids_by_day[day].append(loan_id)
    rows = collect_rows(summaries.approx_paying_loans(spark, folder))
    assert_same_rows(
        [row[:2] for row in rows],
        [(day, len(ids)) for day, ids in loan_ids_by_day.items()],
    )
    for day, _, *estimates in rows:
        for window_days, estimate in zip((1, 30, 90), estimates):
            daily_ids = [
                loan_ids_by_day.get(day - timedelta(days=lag), [])
                for lag in range(window_days)
            ]
            assert estimate == pytest.approx(
                len(set().union(*daily_ids)), rel=0.05, abs=2
            )


def test_approx_busiest_loans_finds_all_heavy_hitters(spark, folder):
    keys = [
        (day.replace(day=1), loan_id)
        for loan_id, _, day, _ in read_stored_rows(folder, "loan_payments")
        if day and loan_id is not None
    ]
    counts = Counter(keys)
    monthly_totals = Counter(month for month, _ in keys)
    rows = collect_rows(summaries.approx_busiest_loans(spark, folder))
    heavy_hitters = {
        key for key, count in counts.items() if count >= 0.002 * monthly_totals[key[0]]
    }
    assert heavy_hitters <= {row[:2] for row in rows}
    for month, loan_id, total, estimate in rows:
        assert total == monthly_totals[month]
        assert counts[month, loan_id] >= 0.001 * total
        assert abs(estimate - counts[month, loan_id]) <= 0.001 * total


def test_yield_discounts_instalments_to_principal(spark, folder):
    instalments = defaultdict(list)
    for loan_id, _, day, amount in read_stored_rows(folder, "payment_schedules"):
        if day and (amount or 0) >= Decimal("0.005"):
            instalments[loan_id].append(
                (day, amount.quantize(Decimal("0.01"), ROUND_HALF_UP))
            )
    yields_by_loan = {
        row.loan_id: row
        for row in balances.loan_effective_yield(spark, folder).collect()
    }
    loans = run_sql_definition("loan_master", folder).to_pylist()
    assert len(yields_by_loan) == len(loans)

    def present_value(cash_flows: list[tuple], factor: float) -> float:
        return sum(
            float(amount) / factor ** (days / 365) for days, amount in cash_flows
        )

    for loan in loans:
        row, release_date = (
            yields_by_loan[loan["loan_id"]],
            loan["date_of_release"] or date.max,
        )
        schedule = instalments[row.loan_id]
        cash_flows = [
            ((day - release_date).days, amount)
            for day, amount in schedule
            if day > release_date
        ]
        principal = float(loan["loan_amount"] or 0)
        assert row.instalments == len(cash_flows)
        assert row.total_scheduled == sum(amount for _, amount in cash_flows)
        if principal > 0 and present_value(
            cash_flows, 11
        ) <= principal <= present_value(cash_flows, 0.01):
            assert present_value(cash_flows, row.annual_factor) == pytest.approx(
                principal, rel=1e-10
            )
        else:
            assert row.annual_factor is None


def test_annual_factor_for_known_and_extreme_cash_flows(spark):
    cases = [
        ([(1.0, 110.0)], 100.0, 1.1),
        ([(2.0, 25.0)], 100.0, 0.5),
        ([(1.0, 110.0), (7_000.0, 1.0)], 100.0, 1.1),
        ([(1.0, 1_200.0)], 100.0, None),
        ([], 100.0, None),
        ([(1.0, 110.0)], None, None),
    ]
    schema = "flows array<struct<years: double, amount: double>>, lent double, expected double"
    df = make_df(spark, cases, schema).withColumn(
        "factor", annual_factor("flows", "lent")
    )
    for row in df.collect():
        assert row.factor == pytest.approx(row.expected)


def test_default_odds_match_iterated_markov_chain(spark, folder):
    buckets = ["current", "1_30", "31_60", "61_90", "over_90", "closed"]
    loans = run_sql_definition("loan_master", folder).to_pylist()
    credit_bands = {loan["loan_id"]: loan["credit_band"] for loan in loans}
    states = {
        (row["loan_id"], row["months_on_book"]): buckets.index(row["aging_bucket"])
        for row in run_sql_definition("monthly_positions", folder).to_pylist()
    }
    transition_counts = defaultdict(lambda: np.zeros((6, 6)))
    for (loan_id, months_on_book), state in states.items():
        if state < 4 and (loan_id, months_on_book + 1) in states:
            transition_counts[credit_bands[loan_id]][
                state, states[loan_id, months_on_book + 1]
            ] += 1

    expected = []
    for band, counts in transition_counts.items():
        totals = counts.sum(axis=1)
        transition_matrix = counts / np.maximum(totals, 1)[:, None] + np.diag(
            totals == 0
        )
        pd_12m, pd_lifetime = (
            np.linalg.matrix_power(transition_matrix, months)[:, 4]
            for months in (12, 2**20)
        )
        expected += [
            (
                band,
                buckets[state],
                int(totals[state]),
                float(pd_12m[state]),
                float(pd_lifetime[state]),
            )
            for state in np.flatnonzero(totals)
        ]
    assert (
        assert_same_rows(forecasts.eventual_default_odds(spark, folder), expected) > 0
    )
