"""Tests for source mixing: per-source targets, block scheduling and output texts."""

import re
from collections import Counter, defaultdict
from itertools import cycle
from random import Random

import pytest

from loanlens.llm.mixing import mix_sources
from tests.llm.support import generate_prose, split_words, with_clashing_columns
from tests.support import assert_same_rows, get_final_plan, make_df, collect_rows

BLOCK_WORDS = 32


def make_corpus_df(spark, rows):
    return with_clashing_columns(
        make_df(spark, rows, "doc_id long, text string, source string")
    )


def allocate_capped_shares(sizes: dict, weights: dict) -> dict:
    """Allocate 150% of the corpus size by weight, redistributing any excess over a source's cap."""
    capped = {}
    while True:
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        remaining = 1.5 * sum(sizes.values()) - sum(capped.values())
        targets = {
            name: remaining * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        newly_capped = {
            name: 2.0 * sizes[name]
            for name in uncapped
            if targets[name] > 2 * sizes[name]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = Random(1)
    sources = ["web"] * 6 + ["Books", "Books", "", "é", "\uffff", "😀", None, None]
    base_rows = [
        (n, generate_prose(rng, rng.randint(1, 12)), rng.choice(sources))
        for n in range(300)
    ]
    return [
        *base_rows,
        (300, None, "web"),
        (301, " \t", "blank"),
        (302, generate_prose(rng, 900), "web"),
    ]


@pytest.fixture(scope="module")
def mix(spark, rows):
    docs_df = make_corpus_df(spark, [*rows, rows[0], (None, "lost", "x")])
    return mix_sources(docs_df, block_words=BLOCK_WORDS)


def test_each_source_meets_its_target_word_count(rows, mix):
    sizes, sampled_words = Counter(), Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    source_names = [*sorted(name for name in sizes if name is not None), None]
    targets = allocate_capped_shares(sizes, dict(zip(source_names, cycle([3, 1, 2]))))
    usage = mix.usage().collect()
    assert_same_rows(
        [row[:4] for row in usage],
        [
            (n, len(split_words(text)), sizes[name], targets[name])
            for n, text, name in rows
        ],
    )
    for row in usage:
        sampled_words[row.source] += row.taken
        assert 0 <= row.taken <= 2 * row.size
    assert all(abs(sampled_words[name] - targets[name]) <= 0.5 for name in source_names)


def test_blocks_are_full_and_every_prefix_preserves_source_proportions(mix):
    slots = collect_rows(
        mix.pieces.groupBy("slot", "source").sum("words").orderBy("slot")
    )
    totals = Counter(source for _, source, _ in slots)
    seen = Counter()
    assert len({slot for slot, *_ in slots}) == len(slots) > 1000
    for prefix_len, (_, source, word_count) in enumerate(slots, 1):
        seen[source] += 1
        assert word_count == BLOCK_WORDS or seen[source] == totals[source]
        assert all(
            abs(seen[name] - prefix_len * totals[name] / len(slots)) < 5
            for name in totals
        )


def test_concatenated_pieces_reconstruct_documents(rows, mix):
    reconstructed = defaultdict(str)
    slot_offsets = Counter()
    for piece in mix.texts().orderBy("slot", "position").collect():
        assert (
            piece.position == slot_offsets[piece.slot]
            and len(split_words(piece.text)) == piece.words
        )
        slot_offsets[piece.slot] += piece.words
        reconstructed[piece.doc_id, piece.epoch] += piece.text
    truncated_sources = [
        rows[doc_id][2]
        for (doc_id, _), text in reconstructed.items()
        if text != rows[doc_id][1]
    ]
    assert all(
        rows[doc_id][1].startswith(text) for (doc_id, _), text in reconstructed.items()
    )
    assert len(truncated_sources) == len(set(truncated_sources))


def test_mix_depends_only_on_rows_and_seed(spark, rows, mix):
    docs_df = make_corpus_df(spark, rows[::-1]).repartition(5)
    pieces = set(collect_rows(mix.pieces))
    assert (
        set(collect_rows(mix_sources(docs_df, block_words=BLOCK_WORDS).pieces))
        == pieces
    )
    assert (
        set(collect_rows(mix_sources(docs_df, block_words=BLOCK_WORDS, seed=1).pieces))
        != pieces
    )


def test_plan_avoids_python_udfs_cross_joins_and_single_partition(mix):
    plan = get_final_plan(mix.usage())
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)


def test_explicit_weights_exclude_unlisted_sources(spark):
    docs_df = make_corpus_df(
        spark, [(n, "w " * 100, name) for n, name in enumerate(["a", None, "c"])]
    )
    usage_df = mix_sources(
        docs_df, {"a": 1, None: 4}, budget=0.5, max_repeats=1.1
    ).usage()
    assert_same_rows(
        usage_df.select("source", "taken"), [("a", 40), (None, 110), ("c", 0)]
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_corpus_without_words_returns_empty_mix(spark, rows):
    mix = mix_sources(make_corpus_df(spark, rows))
    assert_same_rows(mix.usage(), [(1, 0, 0, 0.0, 0, None)] * len(rows))
    assert mix.texts().count() == 0
