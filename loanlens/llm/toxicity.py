"""Score toxicity by the per-character log-likelihood ratio of two Kneser-Ney language models.

One model is trained on toxic documents and the other on non-toxic ("ordinary") ones. Character
n-grams, unlike words, generalize to inflections, compounds and misspellings, and need no tokenizer.

N-gram counts cover all distinct examples and stay distributed in Spark. The models are then pruned
jointly: an n-gram of any length keeps its per-class probabilities if its frequency differs
significantly between the classes, in either direction. Each character is scored by the longest
retained n-gram ending at it. All others back off to counts shared by both classes, which cancel in
the ratio, so noise from rare expressions can't outweigh a few toxic ones. The model size is not
capped: all retained n-grams are sent to the executors in bounded blocks, and scoring never
shuffles the text.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    exp,
    explode,
    isnotnull,
    isnull,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    shiftright,
    signum,
    sqrt,
    struct,
    try_divide,
    xxhash64,
    zeroifnull,
)

from loanlens.llm.arrays import KeyIndex, Ragged, run_offsets, sigmoid
from loanlens.llm.corpus import broadcast_if_small, materialize
from loanlens.llm.kneser_ney import (
    MAX_ORDER,
    SHARED_ORDER,
    SYMBOL_BITS,
    character_ngrams,
    continuation_counts,
    build_symbol_table,
    with_probabilities,
)
from loanlens.llm.near_dedup import near_duplicates
from loanlens.llm.texts import map_texts, null_to_empty, chunk_slices, text_digest
from loanlens.operators.frames import column_or_default, union_all
from loanlens.operators.joins import lookup_join

# Occurrence counts and document frequencies for each n-gram, by class.
_COUNT_COLUMNS = ("toxic", "ordinary", "toxic_docs", "ordinary_docs")
_FAMILY_COUNTS_DDL = "family long, toxic int, ngram long, n long"
# Number of n-grams a task buffers before merging their counts. Also limits the output batch size.
_MAX_BUFFERED_NGRAMS = 1 << 20
# Added to the text length so that a single expression can't flag a very short text as toxic.
_LENGTH_PRIOR = 300

NgramCounts = dict[str, np.ndarray]


def _merge_counts(partial_counts: list[NgramCounts]) -> NgramCounts:
    ngrams = np.concatenate([counts["ngram"] for counts in partial_counts])
    sort_idx = np.argsort(ngrams, kind="stable")
    starts = run_offsets(ngrams[sort_idx])[:-1]
    return {"ngram": ngrams[sort_idx[starts]]} | {
        name: np.add.reduceat(
            np.concatenate([counts[name] for counts in partial_counts])[sort_idx],
            starts,
        )
        for name in _COUNT_COLUMNS
    }


def _count_class_ngrams(ngrams: Ragged, is_toxic: bool) -> NgramCounts:
    """Compute n-gram counts and document frequencies for documents of a single class."""
    unique_ngrams, counts = np.unique(ngrams.values, return_counts=True)
    _, doc_counts = np.unique(ngrams.distinct().values, return_counts=True)
    zero_counts = {"ngram": unique_ngrams.view(np.int64)} | dict.fromkeys(
        _COUNT_COLUMNS, np.zeros_like(counts)
    )
    class_name = "toxic" if is_toxic else "ordinary"
    return zero_counts | {class_name: counts, f"{class_name}_docs": doc_counts}


def _count_in_partition(
    order: int, symbols: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    partial_counts = []
    for batch in batches:
        for is_toxic in (False, True):
            texts = batch["text"].filter(batch["toxic"].to_numpy() == is_toxic)
            for chunk in chunk_slices(texts):
                partial_counts.append(
                    _count_class_ngrams(
                        character_ngrams(texts[chunk], order, symbols), is_toxic
                    )
                )
                if (
                    sum(len(counts["ngram"]) for counts in partial_counts)
                    > _MAX_BUFFERED_NGRAMS
                ):
                    partial_counts = [_merge_counts(partial_counts)]
                    if len(partial_counts[0]["ngram"]) > _MAX_BUFFERED_NGRAMS // 2:
                        yield pa.record_batch(partial_counts.pop())
    if partial_counts:
        yield pa.record_batch(_merge_counts(partial_counts))


def _count_by_family(
    order: int, symbols: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield batches with one (family, toxic, ngram, n) row per distinct n-gram in each text."""
    for batch in batches:
        for chunk in chunk_slices(batch["text"]):
            ngrams = character_ngrams(batch["text"][chunk], order, symbols)
            unique_ngrams, counts = zip(*map(np.unique_counts, ngrams))
            row_indices = np.repeat(np.arange(len(ngrams)), list(map(len, counts)))
            yield pa.record_batch(
                {
                    name: batch[name][chunk].take(row_indices)
                    for name in ("family", "toxic")
                }
                | {
                    "ngram": np.concatenate(unique_ngrams).view(np.int64),
                    "n": np.concatenate(counts),
                }
            )


def count_ngrams(examples: DataFrame, order: int) -> DataFrame:
    """Aggregate per-class counts for each n-gram in ``examples`` (text, toxic, optional family).

    Texts with the same family (near-duplicate cluster) and label count as one document, in which
    each n-gram has its maximum count across those texts.
    """
    symbols = build_symbol_table()
    family = column_or_default(examples, "family", None).cast("long")
    schema = ", ".join(f"{name} long" for name in ["ngram", *_COUNT_COLUMNS])
    singletons = examples.where(isnull(family)).select("text", "toxic")
    clustered = examples.where(isnotnull(family)).select(
        "text", "toxic", family.alias("family")
    )
    singleton_counts = singletons.mapInArrow(
        partial(_count_in_partition, order, symbols), schema
    )
    cluster_counts = (
        clustered.mapInArrow(
            partial(_count_by_family, order, symbols), _FAMILY_COUNTS_DDL
        )
        .groupBy("family", "toxic", "ngram")
        .agg(F.max("n").alias("n"))
        .selectExpr("ngram", "n * toxic", "n * (1 - toxic)", "toxic", "1 - toxic")
        .toDF("ngram", *_COUNT_COLUMNS)
    )
    counts = singleton_counts.unionByName(cluster_counts)
    return counts.groupBy("ngram").agg(
        *[F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    )


def _g_statistic(toxic_fraction: float) -> Column:
    """Return the G-test statistic for the null hypothesis of equal n-gram rates in both classes."""
    toxic = col("toxic_docs")
    ordinary = col("ordinary_docs")

    def g_term(count: Column, fraction: float) -> Column:
        return zeroifnull(count * log(try_divide(count, fraction * (toxic + ordinary))))

    return 2 * (g_term(toxic, toxic_fraction) + g_term(ordinary, 1 - toxic_fraction))


def _select_informative_ngrams(examples: DataFrame, order: int) -> DataFrame:
    """Select n-grams that warrant per-class probabilities by the Bayesian information criterion."""
    classes = ["toxic", "ordinary"]
    counts = None
    informative_dfs = []
    for length in range(order, SHARED_ORDER, -1):
        raw_counts = materialize(count_ngrams(examples, length), "ngrams")
        counts = (
            raw_counts
            if counts is None
            else continuation_counts(counts, classes, length + 1)
        )
        totals = raw_counts.groupBy().sum("toxic_docs", "ordinary_docs").first()
        n_toxic, n_ordinary = (n or 0 for n in totals)
        n_total = max(n_toxic + n_ordinary, 1)
        significant = raw_counts.where(
            _g_statistic(n_toxic / n_total) > math.log(n_total)
        )
        informative_dfs.append(
            with_probabilities(counts, classes, length)
            .join(significant, "ngram", "left_semi")
            .select(lit(length).alias("length"), "ngram", "p_toxic", "p_ordinary")
        )
    return union_all(informative_dfs)


class _ModelBlock:
    """A model shard that computes the partial log-likelihood ratio for a subset of contexts.

    Each symbol uses the ratio of the longest informative n-gram ending at it. For a full-length
    context, pruned symbols share the remaining probability mass. Both classes distribute that mass
    identically, so a symbol with no informative n-gram uses the ratio of the two backoff masses.
    """

    def __init__(self, ngram_table: pa.Table, order: int):
        self._order = order
        self._symbols = build_symbol_table()
        self._levels = []
        lengths, *columns = (
            column.to_numpy() for column in ngram_table.sort_by("ngram").columns
        )
        for length in range(SHARED_ORDER + 1, order + 1):
            ngrams, p_toxic, p_ordinary = (
                column[lengths == length] for column in columns
            )
            mask = np.uint64((1 << SYMBOL_BITS * length) - 1)
            self._levels.append(
                (mask, KeyIndex(ngrams.view(np.uint64)), np.log(p_toxic / p_ordinary))
            )
        max_order_ngrams, *class_probs = (
            column[lengths == order] for column in columns
        )
        contexts = max_order_ngrams.view(np.uint64) >> np.uint64(SYMBOL_BITS)
        context_groups = Ragged(contexts, run_offsets(contexts))
        self._contexts = KeyIndex(contexts[context_groups.starts])
        backoff_mass = [
            np.maximum(1 - context_groups.sum(probs), 1e-15) for probs in class_probs
        ]
        self._of_context = np.log(backoff_mass[0] / backoff_mass[1])

    def share(self, texts: pa.Array) -> pa.Array:
        ngrams = character_ngrams(texts, self._order, self._symbols)
        log_ratios = np.zeros(len(ngrams.values))
        positions, context_indices = self._contexts.find(
            ngrams.values >> np.uint64(SYMBOL_BITS)
        )
        log_ratios[positions] = self._of_context[context_indices]
        for mask, ngram_lookup, ngram_log_ratios in self._levels:
            positions, ngram_indices = ngram_lookup.find(ngrams.values & mask)
            log_ratios[positions] = ngram_log_ratios[ngram_indices]
        return pa.array(ngrams.sum(log_ratios) / (ngrams.sizes + _LENGTH_PRIOR))


class LikelihoodRatio:
    """Per-character log P(text | toxic) - log P(text | ordinary) under the pruned models.

    The log ratio is a sum over contexts, so the models are partitioned by context into blocks of
    up to roughly ``block_ngrams`` n-grams. Contexts with the same suffix share a block, which
    co-locates each n-gram with its backoff n-grams. The texts are scanned once per block.
    """

    def __init__(self, informative_ngrams: DataFrame, order: int, block_ngrams: int):
        self._telling = materialize(informative_ngrams, "model")
        self._order = order
        self.blocks = max(math.ceil(self._telling.count() / block_ngrams), 1)

    def _share(self, block_id: int) -> Column:
        context = shiftright("ngram", SYMBOL_BITS)
        suffix_hash = xxhash64(
            context.bitwiseAND((1 << SYMBOL_BITS * SHARED_ORDER) - 1)
        )
        ngram_table = self._telling.where(
            pmod(suffix_hash, lit(self.blocks)) == block_id
        ).toArrow()
        return map_texts(_ModelBlock(ngram_table, self._order).share, "double", "text")

    def rate(self, df: DataFrame, id_col: str) -> DataFrame:
        """Return ``id_col`` and the text's ``log_ratio`` for each row."""
        if self.blocks == 1:
            return df.select(id_col, self._share(0).alias("log_ratio"))
        digest = text_digest(null_to_empty("text"))
        block_scores = []
        for block_id in range(self.blocks):
            grouped = df.select(digest, self._share(block_id).alias("share")).groupBy(
                "digest"
            )
            block_scores.append(
                materialize(grouped.agg(F.min("share").alias("share")), "shares")
            )
        totals = (
            union_all(block_scores)
            .groupBy("digest")
            .agg(F.sum("share").alias("log_ratio"))
        )
        return lookup_join(df.select(id_col, digest), totals, "digest").drop("digest")


def _signed_sqrt(ratio: Column) -> Column:
    """Apply a signed square root so that outliers don't dominate the calibration."""
    return signum(ratio) * sqrt(F.abs(ratio))


def _calibrate(ratios: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept using Newton's method with step halving."""
    scale = (ratios.std() if len(ratios) else 0.0) + 1e-6
    features = np.stack([ratios / scale, np.ones(len(ratios))], axis=1)
    ridge = 0.1

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            np.logaddexp(0, logits) - labels * logits
        ).sum() + ridge * weights @ weights / 2

    weights = np.zeros(2)
    while True:
        probs = sigmoid(features @ weights)
        hessian = features.T * (probs * (1 - probs)) @ features + ridge * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (labels - probs) - ridge * weights)
        while np.abs(step).max() > 1e-8 and loss(weights + step) >= loss(weights):
            step /= 2
        if not np.abs(step).max() > 1e-8:
            return float(weights[0] / scale), float(weights[1])
        weights += step


@dataclass(frozen=True)
class ToxicityModel:
    """A likelihood ratio model with Platt scaling to convert its output to a probability."""

    ratio: LikelihoodRatio
    slope: float
    intercept: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Return doc_id, ``score`` in [0, 1], ``predicted`` (1 if score >= 0.5) and ``log_ratio``.

        Rows are scored independently on their text alone, even if doc_id is null or duplicated.
        Null text is treated as empty and has a log ratio of 0, like any uninformative text.
        """
        logit = self.slope * _signed_sqrt(col("log_ratio")) + self.intercept
        score = 1 / (1 + exp(-logit))
        predicted = (score >= 0.5).cast("int")
        return self.ratio.rate(docs, "doc_id").select(
            "doc_id", score.alias("score"), predicted.alias("predicted"), "log_ratio"
        )


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return distinct labelled (text, toxic) rows, broadcasting at most ``max_examples`` labels."""
    valid_labels = labels.where(isnotnull("doc_id") & isnotnull("toxic"))
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max((col("toxic").cast("int") > 0).cast("int")).alias("toxic")
    )
    sample = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    labelled = docs.select("doc_id", "text").join(
        broadcast(materialize(sample, "labels")), "doc_id"
    )
    return labelled.select(null_to_empty("text").alias("text"), "toxic").distinct()


def _with_families(examples: DataFrame) -> DataFrame:
    """Add a generated doc_id and a near-duplicate cluster ID, ``family`` (null for singletons)."""
    examples = materialize(
        examples.withColumn("doc_id", monotonically_increasing_id()), "examples"
    )
    duplicates = (
        near_duplicates(examples)
        .where("NOT kept")
        .withColumnRenamed("component_id", "family")
    )
    members = duplicates.select(
        explode(array("doc_id", "family")).alias("doc_id"), "family"
    )
    members = materialize(members.distinct(), "families")
    return examples.join(broadcast_if_small(members), "doc_id", "left")


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    order: int = 5,
    max_examples: int = 1_000_000,
    block_ngrams: int = 500_000,
) -> ToxicityModel:
    """Train a toxicity model on ``docs`` (doc_id, text) joined to ``labels`` (doc_id, toxic).

    If more than ``max_examples`` documents are labelled, that many are sampled by doc_id hash.
    ``block_ngrams`` bounds memory usage during scoring and does not affect the scores.

    Labels with null fields or no matching document are ignored. A document with multiple labels is
    toxic if any label is toxic. Each text with a duplicate doc_id is a separate example, while
    exact or near duplicates with the same label count as one observation. Calibration adds one
    empty, non-toxic example, so a model trained on no data predicts nothing as toxic.
    """
    if not SHARED_ORDER < order <= MAX_ORDER:
        raise ValueError(f"The order must be from {SHARED_ORDER + 1} to {MAX_ORDER}.")
    examples = _with_families(_build_training_examples(docs, labels, max_examples))
    ratio = LikelihoodRatio(
        _select_informative_ngrams(examples, order), order, block_ngrams
    )
    group_key = struct(coalesce("family", "doc_id").alias("id"), "toxic")
    scored = ratio.rate(examples.withColumn("witness", group_key), "witness")
    means = scored.groupBy("witness").agg(
        avg(_signed_sqrt(col("log_ratio"))).alias("ratio")
    )
    calibration_data = (
        means.select("ratio", "witness.toxic").limit(max_examples).toArrow()
    )
    return ToxicityModel(
        ratio,
        *_calibrate(*(np.append(column, 0) for column in calibration_data.columns)),
    )
