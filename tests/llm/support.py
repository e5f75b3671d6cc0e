"""Synthetic text, edge-case rows and brute-force reference implementations for the corpus tests."""

import re
from collections.abc import Callable, Iterable, Mapping
from itertools import combinations
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.support import make_df

_SYLLABLES = "an be chi do el fa gu hi jo ka lé mi no pa qui ro su ta ün ve".split()

# Column names that the operators use internally.
CLASHING_COLUMNS = """all block bucket buckets cell cells component count coverage epoch first found key
kept line_no log_ratio lot n_removed node numbers offset original part pieces predicted rank row
score sha1 size sketch spans taken target toxic verdict votes weight""".split()


def words(rng: Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_prose(rng: Random, num_sentences: int) -> str:
    sentences = (" ".join(words(rng, rng.randint(5, 14))) for _ in range(num_sentences))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def replace_random_words(rng: Random, text: str, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = f"x{rng.randrange(1000)}"
    return " ".join(tokens)


def add_insults(rng: Random, text: str) -> str:
    """Insert about one insult per twenty words. The insults are made up for the tests."""
    tokens = text.split(" ")
    for _ in range(len(tokens) // 20 + 1):
        stem = rng.choice(["zrobwyx", "wyzzkrat", "xozzwimp"])
        tokens.insert(rng.randrange(len(tokens)), stem + rng.choice(["", "s", "ish"]))
    return " ".join(tokens)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add map columns whose names collide with the operators' internal columns.

    Maps can't be sorted or compared, so accidentally using these columns would fail.
    """
    return df.withColumns(dict.fromkeys(CLASHING_COLUMNS, create_map(lit("a"), lit(1))))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition (doc_id, text) DataFrame with extra columns to test name collisions."""
    return with_clashing_columns(
        make_df(spark, rows, "doc_id long, text string").repartition(3)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text)


def make_shingles(tokens, width: int) -> set:
    if len(tokens) < width:
        return {tuple(tokens)} if tokens else set()
    return {
        tuple(tokens[start : start + width]) for start in range(len(tokens) - width + 1)
    }


def word_shingles(text: str | None) -> set:
    return make_shingles(split_words(lower_ascii(text or "")), 5)


def find_components_brute_force(
    texts: Mapping, shingle_fn: Callable[[str], set], threshold_pct: int
) -> dict:
    """Map each key to the smallest key in its connected component, by all-pairs Jaccard similarity."""
    shingle_sets = {key: shingle_fn(text) for key, text in texts.items()}
    labels = {key: key for key in texts}
    for (left_key, left_shingles), (right_key, right_shingles) in combinations(
        shingle_sets.items(), 2
    ):
        if labels[left_key] != labels[right_key] and left_shingles:
            overlap = len(left_shingles & right_shingles)
            if 100 * overlap >= threshold_pct * (
                len(left_shingles) + len(right_shingles) - overlap
            ):
                min_label, max_label = sorted((labels[left_key], labels[right_key]))
                labels = {
                    key: min_label if label == max_label else label
                    for key, label in labels.items()
                }
    return labels
