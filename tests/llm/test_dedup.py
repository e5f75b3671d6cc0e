"""Test near-duplicate detection for documents and lines against an all-pairs comparison."""

from collections import defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import (
    col,
    collect_list,
    explode_outer,
    expr,
    length,
    sort_array,
)

from loanlens.llm import corpus, line_dedup, linking
from loanlens.llm.buckets import Sketches, find_shared_buckets
from loanlens.llm.line_dedup import dedup_lines
from loanlens.llm.near_dedup import near_duplicates
from loanlens.llm.similarity import WordSimilarity
from loanlens.llm.texts import text_digest
from tests.llm.support import (
    documents,
    replace_random_words,
    find_components_brute_force,
    lower_ascii,
    generate_prose,
    make_shingles,
    word_shingles,
    words,
)
from tests.support import assert_same_rows, make_df


def make_edge_case_texts() -> list[str | None]:
    """Generate duplicates, near-threshold edits, a long overlap chain, boilerplate and degenerate texts."""
    rng = Random(5)
    base_text = generate_prose(rng, 12)
    chain_words = words(rng, 400)
    boilerplate = generate_prose(rng, 10)
    unique_words = [f"w{index}" for index in range(200)]
    texts = [
        *[base_text] * 40,
        *[replace_random_words(rng, base_text, rng.randint(1, 6)) for _ in range(60)],
        *[" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)],
        *[
            f"{boilerplate} {' '.join(words(rng, rng.randint(14, 60)))}"
            for _ in range(60)
        ],
        # Sharing 30 of 40 shingles exactly meets the 75% threshold; 29 of 39 falls below it.
        *[
            " ".join(unique_words[start:end])
            for start, end in [(0, 44), (0, 34), (100, 143), (100, 133)]
        ],
        *[
            None,
            None,
            "",
            "",
            " \t\n",
            "One two",
            "one\ttwo ",
            "one two three",
            "É",
            "é",
        ],
    ]
    rng.shuffle(texts)
    return texts


def expected_groups(texts: dict[int, str | None]) -> list[tuple]:
    labels = find_components_brute_force(texts, word_shingles, 75)
    return [
        (key, len(word_shingles(texts[key])), labels[key], labels[key] == key)
        for key in texts
    ]


def test_near_duplicate_groups_match_brute_force(spark):
    rng = Random(1)
    long_text = generate_prose(rng, 20_000)
    texts = dict(
        enumerate(
            [
                *make_edge_case_texts(),
                long_text,
                replace_random_words(rng, long_text, 2000),
            ],
            -5,
        )
    )
    rows = [*texts.items(), (3, texts[3]), (4, None), (None, texts[0])]
    assert_same_rows(near_duplicates(documents(spark, rows)), expected_groups(texts))


def test_finds_all_duplicates_when_one_bucket_spans_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(linking, "BLOCK_TEXTS", [4])
    texts = {
        key: text
        for key, text in enumerate(make_edge_case_texts())
        if word_shingles(text)
    }
    docs_df = make_df(spark, texts.items(), "doc_id long, text string")
    docs_df = docs_df.select("*", length("text").alias("key"), text_digest("text"))
    shared_buckets_df = docs_df.selectExpr("key", "array(0L) AS buckets").distinct()
    components = linking.link_texts(docs_df, shared_buckets_df, WordSimilarity(5, 75))
    labels = find_components_brute_force(texts, word_shingles, 75)
    assert_same_rows(
        linking.find_duplicates(docs_df, components, col("doc_id")).select(
            "doc_id", "first"
        ),
        [(key, labels[key]) for key in texts if labels[key] != key],
    )


def test_finds_shared_buckets_and_duplicates_within_and_across_partitions(spark):
    rng = Random(2)
    bucket_ids = [
        -(2**63),
        2**63 - 1,
        *(rng.getrandbits(64) - 2**63 for _ in range(4000)),
    ]
    rows = [
        (
            key,
            [
                rng.choice(bucket_ids[2:2000]),
                rng.choice([*bucket_ids[:2] * 300, *bucket_ids[2000:]]),
            ],
        )
        for key in range(900)
    ]
    keys_by_bucket = defaultdict(set)
    for key, buckets in rows:
        for bucket in buckets:
            keys_by_bucket[bucket].add(key)
    shared_groups = [sorted(keys) for keys in keys_by_bucket.values() if len(keys) > 1]
    duplicate_only_keys = sorted(set(range(300)).difference(*shared_groups))

    def build_sketches(batch):
        keys = batch["key"].to_numpy()
        buckets = batch["buckets"].flatten().to_numpy()
        yield Sketches(keys, buckets.reshape(-1, 2), keys.astype(np.uint64) + 1)

    sketches_df = make_df(
        spark, rows + rows[:300], "key long, buckets array<long>"
    ).repartition(5)
    result_df = find_shared_buckets(sketches_df, build_sketches, 1).withColumn(
        "bucket", explode_outer("buckets")
    )
    assert_same_rows(
        result_df.groupBy("bucket").agg(sort_array(collect_list("key"))).drop("bucket"),
        [(keys,) for keys in [*shared_groups, duplicate_only_keys]],
    )


def test_prunes_keys_by_hamming_distance_except_in_large_buckets(spark):
    small_bucket_rows = [
        (1, 10, 0b1),
        (2, 10, 0b1111_0000),
        (3, 10, 0b11),
        (4, 20, 0b1),
        (5, 20, 0b1110),
    ]
    large_bucket_rows = [(key, 30, 0b1111 << key) for key in range(10, 50, 5)]

    def build_sketches(batch):
        keys, buckets, bits = (column.to_numpy() for column in batch.columns)
        yield Sketches(keys, buckets[:, None], bits.view(np.uint64))

    df = make_df(
        spark, small_bucket_rows + large_bucket_rows, "key long, bucket long, bits long"
    )
    result_df = find_shared_buckets(
        df.repartitionById(2, expr("int(key > 10)")), build_sketches, 1, tolerance=2
    )
    assert_same_rows(
        result_df.select("key"),
        [(1,), (3,), *[(key,) for key, *_ in large_bucket_rows]],
    )


def test_dedup_lines_keeps_first_line_of_each_component(spark, monkeypatch):
    monkeypatch.setattr(corpus, "BROADCAST_BYTES", 0)
    rng = Random(3)
    base_lines = [generate_prose(rng, 3) for _ in range(6)]

    def generate_line() -> str:
        base_line = rng.choice(base_lines)
        variants = [
            replace_random_words(rng, base_line, 1),
            f" {base_line}\r",
            base_line.title(),
        ]
        return rng.choice(
            [generate_prose(rng, 1), base_line, *variants, "", " ", "ok", "OK", "😀"]
        )

    texts = {
        key: "\n".join(generate_line() for _ in range(rng.randint(1, 8)))
        for key in range(70)
    }
    long_line = generate_prose(rng, 4000)
    texts |= {70: f"{long_line}\n{long_line} end", 71: base_lines[0], 72: ""}
    lines = {
        (key, line_no): line
        for key in texts
        for line_no, line in enumerate(texts[key].split("\n"))
    }
    labels = find_components_brute_force(
        lines, lambda line: make_shingles(lower_ascii(line.strip(" \t\r")), 5), 80
    )
    expected = [(73, None, 0, 0)]
    for key, text in texts.items():
        retained_lines = [
            line
            for line_id, line in lines.items()
            if line_id[0] == key and labels[line_id] == line_id
        ]
        line_count = text.count("\n") + 1
        expected.append(
            (
                key,
                "\n".join(retained_lines),
                line_count,
                line_count - len(retained_lines),
            )
        )
    rows = [*texts.items(), (73, None), (0, texts[0]), (None, texts[1])]
    assert_same_rows(dedup_lines(documents(spark, rows)), expected)


def test_task_sizing_counts_all_lines_when_leading_documents_are_short(spark):
    rows = [("one line",)] * 1500 + [("é\n" * 50_000,), ("",)]
    assert (
        line_dedup._count_lines(make_df(spark, rows, "text string"))
        == 1500 + 50_001 + 1
    )


def test_dedup_lines_removes_duplicates_and_preserves_carry_columns(spark):
    rows = [
        (2, "Accept all cookies to continue reading!\nNew here\n\nNew here", "b"),
        (1, "Welcome\nAccept all cookies to continue reading.", "a"),
    ]
    docs_df = make_df(spark, rows, "doc_id long, text string, numbers string")
    assert_same_rows(
        dedup_lines(docs_df, carry=("numbers",)),
        [(1, rows[1][1], 2, 0, "a"), (2, "New here\n", 4, 2, "b")],
    )


@pytest.mark.parametrize("operator", [near_duplicates, dedup_lines])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(documents(spark, [])).count() == 0
