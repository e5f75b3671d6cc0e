"""Test Kneser-Ney models against the textbook definition and toxicity scoring on held-out data."""

from collections import Counter
from random import Random

import pyarrow as pa
import pytest

from loanlens.llm.kneser_ney import (
    character_ngrams,
    build_symbol_table,
    with_probabilities,
)
from loanlens.llm.toxicity import count_ngrams, train_toxicity
from tests.llm.support import (
    documents,
    replace_random_words,
    add_insults,
    generate_prose,
)
from tests.support import assert_same_rows, make_df, collect_rows

LABEL_SCHEMA = "doc_id long, toxic int"


def as_number(ngram: str) -> int:
    return sum(
        ord(symbol) << 9 * position for position, symbol in enumerate(reversed(ngram))
    )


def extract_ngrams(text: str, order: int) -> list[str]:
    padded = "\0" * (order - 1) + f" {text} "
    return [padded[start : start + order] for start in range(len(text) + 2)]


def kneser_ney(ngram: str, class_counts: Counter, pooled_counts: Counter) -> float:
    if not ngram:
        return 1 / 512
    class_continuations, pooled_continuations = (
        Counter(gram[1:] for gram in counts) for counts in (class_counts, pooled_counts)
    )
    backoff = kneser_ney(ngram[1:], class_continuations, pooled_continuations)
    counts = class_counts if len(ngram) > 2 else pooled_counts
    context_counts = [
        count for gram, count in counts.items() if gram[:-1] == ngram[:-1]
    ]
    if not context_counts:
        return backoff
    return (max(counts[ngram] - 0.75, 0) + 0.75 * len(context_counts) * backoff) / sum(
        context_counts
    )


def test_ngrams_ignore_case_and_punctuation_and_respect_document_boundaries():
    actual = character_ngrams(pa.array(["Ab,  É!", "", "c"]), 3, build_symbol_table())
    expected = [extract_ngrams("ab é", 3), ["\0\0 "], extract_ngrams("c", 3)]
    assert [row.tolist() for row in actual] == [
        list(map(as_number, row)) for row in expected
    ]


def test_probabilities_match_reference_kneser_ney(spark):
    rng = Random(1)
    rows = [("".join(rng.choices("abcd"[toxic:], k=12)), toxic) for toxic in [0, 1] * 8]
    toxic_counts, ordinary_counts = (
        Counter(
            ngram
            for text, label in rows
            if label == target_label
            for ngram in extract_ngrams(text, 4)
        )
        for target_label in (1, 0)
    )
    counts_df = count_ngrams(
        make_df(spark, rows, "text string, toxic int").repartition(3), 4
    )
    model_df = with_probabilities(counts_df, ["toxic", "ordinary"], 4)
    pooled_counts = toxic_counts + ordinary_counts
    assert_same_rows(
        model_df.select("ngram", "toxic", "p_toxic", "p_ordinary"),
        [
            (as_number(ngram), toxic_counts[ngram])
            + (
                kneser_ney(ngram, toxic_counts, pooled_counts),
                kneser_ney(ngram, ordinary_counts, pooled_counts),
            )
            for ngram in pooled_counts
        ],
    )


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    """Return (doc_id, text, toxic) rows. A third of the first 450 duplicate one toxic document."""
    rng = Random(2)
    duplicate_text = add_insults(rng, generate_prose(rng, 30))
    texts = [generate_prose(rng, rng.randint(3, 30)) for _ in range(500)]
    unique_rows = [
        (text, 0) if n % 5 else (add_insults(rng, text), 1)
        for n, text in enumerate(texts)
    ]
    return [
        (doc_id, *row)
        for doc_id, row in enumerate([(duplicate_text, 1)] * 150 + unique_rows)
    ]


@pytest.fixture(scope="module")
def training_tables(spark, corpus):
    docs = [(doc_id, text) for doc_id, text, _ in corpus] + [
        (None, "a"),
        (-1, None),
        (-1, ""),
    ]
    labels = [(doc_id, toxic) for doc_id, _, toxic in corpus[:450]]
    labels += [(None, 1), (151, None), (150, 0), (-1, 0), (-2, 1)]
    return documents(spark, docs), make_df(spark, labels, LABEL_SCHEMA)


@pytest.fixture(scope="module")
def model(training_tables):
    return train_toxicity(*training_tables)


def test_accuracy_on_held_out_documents(spark, corpus, model):
    held_out = corpus[450:]
    scored_df = model.score(documents(spark, [row[:2] for row in held_out]))
    predictions = dict(collect_rows(scored_df.select("doc_id", "predicted")))
    assert sum(
        predictions[doc_id] == toxic for doc_id, _, toxic in held_out
    ) >= 0.98 * len(held_out)


@pytest.fixture(scope="module")
def rarer_insults() -> list[tuple]:
    """Return (doc_id, text, toxic) rows. Every fifth contains one of eight synthetic insults."""
    rng = Random(4)
    insults = ["".join(rng.choices("wxyzrk", k=9)) for _ in range(8)]
    texts = [generate_prose(rng, 5) for _ in range(800)]
    return [
        (n, text, 0) if n % 5 else (n, f"{text} {insults[n // 5 % 8]}", 1)
        for n, text in enumerate(texts)
    ]


def score_holdout(spark, rows: list[tuple], extra_toxic_texts: list[str]):
    """Train on the first 600 rows plus `extra_toxic_texts`, then score the remaining rows."""
    train_rows = rows[:600] + [
        (-n, text, 1) for n, text in enumerate(extra_toxic_texts, 1)
    ]
    labels_df = make_df(
        spark, [(doc_id, toxic) for doc_id, _, toxic in train_rows], LABEL_SCHEMA
    )
    model = train_toxicity(documents(spark, [row[:2] for row in train_rows]), labels_df)
    return model.score(documents(spark, [row[:2] for row in rows[600:]]))


def test_duplicates_of_long_document_do_not_change_scores(spark, rarer_insults):
    long_text = add_insults(Random(5), generate_prose(Random(5), 100))
    scored_df = score_holdout(spark, rarer_insults, [long_text] * 300)
    expected = [(doc_id, toxic) for doc_id, _, toxic in rarer_insults[600:]]
    assert_same_rows(scored_df.select("doc_id", "predicted"), expected)
    assert_same_rows(
        scored_df, collect_rows(score_holdout(spark, rarer_insults, [long_text]))
    )


def test_near_duplicates_of_long_document_do_not_mask_rare_insults(
    spark, rarer_insults
):
    rng = Random(5)
    long_text = add_insults(rng, generate_prose(rng, 100))
    scored_df = score_holdout(
        spark,
        rarer_insults,
        [replace_random_words(rng, long_text, 2) for _ in range(300)],
    )
    expected = [(doc_id, toxic) for doc_id, _, toxic in rarer_insults[600:]]
    assert_same_rows(scored_df.select("doc_id", "predicted"), expected)


def test_learns_insult_that_always_appears_in_same_context(spark):
    rng = Random(6)
    # The synthetic insult always appears at the start of the text.
    rows = [
        (n, "zwyx " * (n % 5 == 0) + generate_prose(rng, 5), int(n % 5 == 0))
        for n in range(600)
    ]
    ordinary_text = generate_prose(rng, 5)
    scored_df = score_holdout(
        spark, [*rows, (600, ordinary_text), (601, f"zwyx {ordinary_text}")], []
    )
    assert_same_rows(scored_df.select("doc_id", "predicted"), [(600, 0), (601, 1)])


def test_near_duplicate_group_counts_once_and_keeps_all_ngrams(spark):
    rows = [("abc abc", 1, 7), ("abc xyz", 1, 7), ("abc", 0, 7), ("abc", 1, None)]
    counts_df = count_ngrams(
        make_df(spark, rows, "text string, toxic int, family long"), 3
    )
    counts_by_ngram = {ngram: counts for ngram, *counts in collect_rows(counts_df)}
    assert counts_by_ngram[as_number("abc")] == [3, 1, 2, 1]
    assert counts_by_ngram[as_number("xyz")] == [1, 0, 1, 0]


def test_unseen_spelling_backs_off_to_lower_order_ngrams(spark, model):
    # The input misspells a synthetic insult and shares only three characters with it.
    ((log_ratio,),) = collect_rows(
        model.score(documents(spark, [(1, "0zwi0")])).select("log_ratio")
    )
    assert log_ratio > 0


def test_non_toxic_and_mildly_toxic_words_contribute_to_log_ratio(spark):
    rng = Random(7)
    # Both words are synthetic. "zwyx" appears in all toxic texts and half of the non-toxic ones.
    suffixes = ["zwyx", "zwyx", "kryw", "zwyx"]
    rows = [
        (n, f"{generate_prose(rng, 3)} {suffixes[n % 4]}", n % 2) for n in range(600)
    ]
    scored_df = score_holdout(spark, [*rows, (600, "kryw"), (601, "zwyx")], [])
    log_ratios = dict(collect_rows(scored_df.select("doc_id", "log_ratio")))
    assert log_ratios[600] < 0 < log_ratios[601]


def test_scores_edge_case_rows_by_text_only(spark, model):
    rng = Random(3)
    long_text = generate_prose(rng, 20_000)
    rows = [
        (1, None),
        (2, ""),
        (2, ""),
        (None, "😀"),
        (3, long_text),
        (4, add_insults(rng, long_text)),
    ]
    scored_df = model.score(documents(spark, rows))
    assert_same_rows(
        scored_df.select("doc_id", "predicted"), [(n, int(n == 4)) for n, _ in rows]
    )
    assert all(0 <= score <= 1 for (score,) in collect_rows(scored_df.select("score")))


def test_multi_block_model_matches_single_block_scores(
    spark, corpus, training_tables, model
):
    multi_block_model = train_toxicity(*training_tables, block_ngrams=30)
    assert model.ratio.blocks == 1 < multi_block_model.ratio.blocks
    edge_cases = [(-1, None), (-2, ""), (-2, ""), (None, corpus[0][1])]
    docs_df = documents(spark, [row[:2] for row in corpus] + edge_cases)
    assert_same_rows(
        multi_block_model.score(docs_df), collect_rows(model.score(docs_df))
    )


@pytest.mark.parametrize("labels", [[], [(1, 0)]])
def test_predicts_non_toxic_without_toxic_training_examples(spark, labels):
    docs_df = documents(spark, [(1, "some text")] * len(labels))
    model = train_toxicity(docs_df, make_df(spark, labels, LABEL_SCHEMA))
    assert collect_rows(
        model.score(documents(spark, [(2, "zrobwyx")])).select("predicted")
    ) == [(0,)]
