"""Tests for the generic operators, against brute-force results and on skewed data."""

from collections import Counter, defaultdict
from random import Random

import pytest
from hypothesis import given
from hypothesis import settings as search_settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from loanlens.operators import components, frequent, ordered
from loanlens.operators.joins import upsert_by_key
from loanlens.operators.spans import explode_ranges, overlay_spans
from tests.support import (
    assert_same_rows,
    make_df,
    get_max_partition_rows,
    collect_rows,
)


def test_sliced_scan_matches_single_window_scan(spark, settings):
    rng = Random(0)
    df = make_df(
        spark,
        [
            (
                (
                    rng.choice(["hot", "hot", None, f"k{position % 40}"]),
                    position,
                    rng.choice([1, 5]),
                )
                if position % 97 < 30
                else (rng.choice(["hot", None]), position, None)
            )
            for position in range(600)
        ],
        "key string, place long, value long",
    )
    window_functions = {
        "number": ordered.position(),
        "so_far": ordered.running_sum("value"),
        "total": ordered.key_total("value"),
        "size": ordered.key_row_count(),
        "known": ordered.last_non_null("value"),
        "before": ordered.lag_value("place"),
        "after": ordered.lead_value("place"),
    }
    expected_df = ordered.window_scan(df, ["key"], ["place"], **window_functions)
    with settings({ordered.HOT_KEY_ROWS_SETTING: "10"}):
        sliced_df = ordered.scan_in_order(df, ["key"], ["place"], **window_functions)
    assert sliced_df.dtypes == expected_df.dtypes
    assert_same_rows(sliced_df, collect_rows(expected_df))


@pytest.mark.parametrize("order", ["id", "copy"])
def test_hot_key_is_split_across_partitions(spark, settings, order):
    df = spark.range(0, 40_000, numPartitions=16).select(
        lit("hot").alias("key"), col("id") if order == "id" else lit(0).alias("copy")
    )
    with settings({ordered.HOT_KEY_ROWS_SETTING: "1000"}):
        numbered_df = ordered.scan_in_order(
            df, ["key"], [order], number=ordered.position()
        )
    assert sorted(row[-1] for row in collect_rows(numbered_df)) == list(
        range(1, 40_001)
    )
    assert get_max_partition_rows(numbered_df) <= 5_000


def test_upsert_by_key_preserves_duplicates_and_null_keys(spark):
    schema = "value long, key string"
    target_df = make_df(
        spark, [(1, "a"), (2, "a"), (3, "b"), (3, "b"), (4, None)], schema
    )
    result_df = upsert_by_key(
        target_df, make_df(spark, [(7, "a"), (8, "c"), (8, "c")], schema), "key"
    )
    assert_same_rows(
        result_df, [(7, "a"), (3, "b"), (3, "b"), (8, "c"), (8, "c"), (4, None)]
    )


LENGTHS_STRATEGY = st.lists(st.integers(1, 4), max_size=6)


@search_settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    sequences=st.lists(
        st.tuples(LENGTHS_STRATEGY, LENGTHS_STRATEGY), min_size=10, max_size=20
    )
)
def test_overlay_spans_matches_brute_force(spark, sequences):
    spans, expected = [], []
    for key, sides in enumerate(sequences):
        span_ids = [[], []]
        for side, lengths in enumerate(sides):
            for index, length in enumerate(lengths):
                span_ids[side] += [index] * length
                spans.append(
                    (
                        key,
                        len(span_ids[side]),
                        *((None, index) if side else (index, None)),
                    )
                )
        for unit in range(max(map(len, span_ids))):
            covering_ids = [ids[unit] if unit < len(ids) else None for ids in span_ids]
            expected.append((key, unit + 1, *covering_ids))
    segments_df = overlay_spans(
        make_df(spark, spans, "key int, end long, a int, b int"), "key", "a", "b"
    )
    units_df = explode_ranges(segments_df.where("start < end"), "key", "unit")
    assert_same_rows(units_df.select("key", "unit", "a", "b"), expected)


def test_long_range_is_exploded_across_partitions(spark):
    range_df = make_df(spark, [("k", 5, 200_005)], "key string, start long, end long")
    exploded_df = explode_ranges(range_df, "key", "number")
    assert sorted(collect_rows(exploded_df.select("number"))) == [
        (n,) for n in range(6, 200_006)
    ]
    assert get_max_partition_rows(exploded_df) < 50_000


@pytest.mark.parametrize("nodes_in_memory", [500_000, 3])
def test_components_of_chain_star_and_random_graphs(
    spark, settings, monkeypatch, nodes_in_memory
):
    rng = Random(1)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((400, leaf) for leaf in range(300, 500)),
        *((rng.randrange(600, 800), rng.randrange(600, 800)) for _ in range(120)),
        (900, None),
    ]
    groups = defaultdict(set)
    for src, dst in edges[:-1]:
        merged = groups[src] | groups[dst] | {src, dst}
        groups.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(group)) for node, group in groups.items() if node != min(group)
    ]

    monkeypatch.setattr(components, "_NODES_IN_MEMORY", nodes_in_memory)
    with settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "4",
        }
    ):
        result_df = components.connected_components(
            make_df(spark, edges, "a long, b long"), "a", "b"
        )
    assert_same_rows(result_df, expected)


def test_frequent_items_error_bounds_hold_after_counter_eviction(
    spark, settings, monkeypatch
):
    rng = Random(2)
    rows = [
        (rng.choice("xxy"), int(rng.paretovariate(0.3)) % 9973) for _ in range(30_000)
    ]
    counts = Counter(rows)
    sizes = Counter(group for group, _ in rows)
    monkeypatch.setattr(frequent, "_ROWS_IN_MEMORY", 700)
    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "250"}):
        items_df = make_df(
            spark, [*rows, ("x", None), (None, 1)], "kind string, item long"
        )
        result = collect_rows(
            frequent.frequent_items(items_df, "kind", "item", share=0.02)
        )

    heavy_hitters = {
        key for key, count in counts.items() if count >= 0.02 * sizes[key[0]]
    }
    assert heavy_hitters and heavy_hitters <= {
        (group, item) for group, item, *_ in result
    }
    assert any(estimate < counts[group, item] for group, item, _, estimate in result)
    for group, item, size, estimate in result:
        assert size == sizes[group]
        assert counts[group, item] >= 0.01 * size
        assert 0 <= counts[group, item] - estimate <= 0.01 * size
