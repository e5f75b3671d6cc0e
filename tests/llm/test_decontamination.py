"""Test greedy string tiling and benchmark contamination detection against brute-force references."""

import re
from itertools import product
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanlens.llm.arrays import random_uint64
from loanlens.llm.decontamination import find_leaks, flag_contaminated
from loanlens.llm.tiling import greedy_tiles
from tests.llm.support import (
    documents,
    replace_random_words,
    generate_prose,
    with_clashing_columns,
)
from tests.support import assert_same_rows, make_df


def naive_greedy_tiling(item: list, doc: list, min_length: int) -> list[tuple]:
    """Repeatedly tile the longest common run of unmarked tokens until none reaches ``min_length``."""
    item, doc, tiles = [*item, "end of item"], [*doc, "end of text"], []

    def get_match_length(item_pos: int, doc_pos: int) -> int:
        return next(
            n for n in range(len(item)) if item[item_pos + n] != doc[doc_pos + n]
        )

    while True:
        item_pos, doc_pos = max(
            product(range(len(item)), range(len(doc))),
            key=lambda pair: get_match_length(*pair),
        )
        if (size := get_match_length(item_pos, doc_pos)) < min_length:
            return sorted(tiles)
        item[item_pos : item_pos + size], doc[doc_pos : doc_pos + size] = [
            item[-1]
        ] * size, [doc[-1]] * size
        tiles.append((item_pos, doc_pos, size))


def make_benchmark_df(spark, rows):
    return with_clashing_columns(make_df(spark, rows, "item_id long, text string"))


TOKEN_RUNS = [
    [0],
    [1],
    [2],
    [0, 1, 0, 1],
    [0] * 9,
    list(range(3, 40)),
    list(range(20, 45)),
]
TOKENS_STRATEGY = st.lists(st.sampled_from(TOKEN_RUNS), max_size=8).map(
    lambda runs: sum(runs, [])
)


@settings(deadline=None, max_examples=300)
@given(TOKENS_STRATEGY, TOKENS_STRATEGY, st.integers(1, 5))
def test_greedy_tiles_matches_naive_algorithm(item, doc, min_length):
    hashes = random_uint64(45)
    assert greedy_tiles(hashes[item], hashes[doc], min_length) == naive_greedy_tiling(
        item, doc, min_length
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 700])
def test_find_leaks_matches_brute_force(spark, block_bytes):
    rng = Random(1)
    items = dict(enumerate(generate_prose(rng, 4) for _ in range(6)))
    items[6] = items[0][:120]

    def generate_passage() -> str:
        item = rng.choice(list(items.values()))
        reordered = ". ".join(reversed(item.split(". ")))
        edited = replace_random_words(rng, item, rng.randint(1, 12))
        return rng.choice(
            [item.upper(), reordered, edited, item[: rng.randrange(200)], ""]
        )

    texts = dict(
        enumerate(
            f"{generate_passage()} {generate_prose(rng, 2)}\n{generate_passage()}"
            for _ in range(40)
        )
    )
    expected = []
    for (doc_id, text), (item_id, item) in product(texts.items(), items.items()):
        item_tokens, doc_tokens = (
            re.findall(r"\w+", content.lower()) for content in (item, text)
        )
        coverage = sum(
            size for *_, size in naive_greedy_tiling(item_tokens, doc_tokens, 4)
        ) / len(item_tokens)
        expected += [(doc_id, item_id, coverage)] * (coverage >= 0.5)
    leaks_df = find_leaks(
        documents(spark, texts.items()),
        make_benchmark_df(spark, items.items()),
        block_bytes=block_bytes,
    )
    assert assert_same_rows(leaks_df.drop("tiles"), expected) > 40


def test_flag_contaminated_handles_edge_cases(spark):
    item = "Which river is the longest? It is the one in the south."
    reordered = "It is the one in the south, so: which river is the longest"
    items = [
        (7, item),
        (7, item),
        (8, item),
        (1, None),
        (2, " "),
        (3, "Yes"),
        (None, "a b c d"),
    ]
    docs = [
        (1, f"{generate_prose(Random(2), 20_000)} {reordered}"),
        *[(2, reordered)] * 2,
        (3, "Which river is the longest? " * 5),
        (4, "Yes, and more."),
        (5, "yes"),
        (6, "a b c d e"),
        (7, None),
        (8, ""),
        (None, item),
    ]
    flagged_df = flag_contaminated(
        documents(spark, docs), make_benchmark_df(spark, items)
    )
    assert_same_rows(
        flagged_df.drop("tiles"),
        [
            (1, True, 2, 7, 1.0),
            (2, True, 2, 7, 1.0),
            (5, True, 1, 3, 1.0),
            (6, True, 1, None, 1.0),
        ]
        + [(doc_id, False, 0, None, None) for doc_id in (3, 4, 7, 8)],
    )
    assert flagged_df.where("doc_id = 2").first().tiles == [(0, 8, 5), (5, 0, 7)]


def test_empty_input_returns_no_rows(spark):
    rows = [(1, "a b c d")]
    assert (
        flag_contaminated(documents(spark, []), make_benchmark_df(spark, rows)).count()
        == 0
    )
    assert find_leaks(documents(spark, rows), make_benchmark_df(spark, [])).count() == 0
