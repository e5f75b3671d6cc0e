"""A text quality classifier trained with weak supervision.

Heuristic labelling functions vote on every document. A label model estimates their accuracies from
the votes across the corpus. Its posteriors are the soft labels for a logistic regression on hashed
words and word shapes, which can also score texts where the labelling functions abstain or disagree.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    octet_length,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from loanlens.llm.arrays import (
    Ragged,
    matrix_to_list_array,
    mix_bits,
    sizes_to_offsets,
    sigmoid,
)
from loanlens.llm.heuristics import (
    LABELLING_FUNCTIONS,
    Reading,
    apply_labelling_functions,
)
from loanlens.llm.label_model import LabelModel, fit_label_model
from loanlens.llm.texts import map_texts, null_to_empty, chunk_slices

_FEATURE_BITS = 16
# One weight per feature, followed by the intercept.
_NUM_WEIGHTS = (1 << _FEATURE_BITS) + 1
# Approximate bytes of training text per task. Each task fits a model and the weights are averaged.
_SHARD_BYTES = 4 << 20
_RIDGE = 1e-4
_GRADIENT_TOLERANCE = 2e-4


def _extract_features(parsed: Reading) -> tuple[Ragged, np.ndarray]:
    """Return each text's hashed feature indices and values (sqrt of frequency, unit L2 norm).

    Each word yields three features: the word itself, its shape combined with whether it repeats
    the previous word, and the bigram of the previous and current shapes.
    """
    shapes = parsed.shapes
    hashes = (
        parsed.words.values,
        mix_bits(shapes.values + parsed.is_repeat),
        mix_bits(shapes.lagged()) ^ shapes.values,
    )
    rows = parsed.words.owners() << _FEATURE_BITS
    flat_indices = [
        rows | (values >> np.uint64(64 - _FEATURE_BITS)).view(np.int64)
        for values in hashes
    ]
    flat_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    rows, features = np.divmod(flat_indices, 1 << _FEATURE_BITS)
    values = np.sqrt(counts / (len(hashes) * parsed.words.sizes[rows]))
    return Ragged(features, np.searchsorted(rows, np.arange(len(shapes) + 1))), values


def _predict_proba(
    weights: np.ndarray, features: Ragged, values: np.ndarray
) -> np.ndarray:
    return sigmoid(features.sum(weights[features.values] * values) + weights[-1])


def _fit_logistic(
    features: Ragged, values: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Fit a ridge logistic regression to soft labels using Nesterov's accelerated gradient.

    Unit-norm rows and the intercept bound the curvature above by 1/2, and the ridge penalty bounds
    it below, so this step size and momentum converge at a known linear rate.
    """
    step_size = 1 / (0.5 + _RIDGE)
    momentum = (1 - math.sqrt(_RIDGE * step_size)) / (1 + math.sqrt(_RIDGE * step_size))
    weights = lookahead = np.zeros(_NUM_WEIGHTS)
    while True:
        errors = (_predict_proba(lookahead, features, values) - labels) / len(labels)
        gradient_terms = np.repeat(errors, features.sizes) * values
        gradient = (
            np.bincount(features.values, gradient_terms, _NUM_WEIGHTS)
            + _RIDGE * lookahead
        )
        gradient[-1] += errors.sum()
        if not np.linalg.norm(gradient) > _GRADIENT_TOLERANCE:
            return lookahead
        weights, prev_weights = lookahead - step_size * gradient, weights
        lookahead = weights + momentum * (weights - prev_weights)


def _fit_shard(label_model: LabelModel, max_examples: int, shard: pa.Table) -> pa.Table:
    texts = shard.sort_by("lot")["text"][:max_examples].combine_chunks()
    batches = []
    for chunk in chunk_slices(texts):
        parsed = Reading.of(texts[chunk])
        features, values = _extract_features(parsed)
        labels = label_model.posterior(apply_labelling_functions(parsed))
        batches.append((features.values, features.sizes, values, labels))
    features, sizes, values, labels = map(np.concatenate, zip(*batches))
    weights = _fit_logistic(Ragged(features, sizes_to_offsets(sizes)), values, labels)
    return pa.table({"feature": np.arange(_NUM_WEIGHTS), "weight": weights})


@dataclass(frozen=True)
class QualityModel:
    labeller: LabelModel
    weights: np.ndarray

    def accuracies(self) -> dict[str, float]:
        """Return the estimated accuracy of each labelling function."""
        return dict(zip(LABELLING_FUNCTIONS, self.labeller.accuracies().tolist()))

    def _judge(self, texts: pa.Array) -> pa.Array:
        parsed = Reading.of(texts)
        votes = apply_labelling_functions(parsed)
        scores = np.where(
            parsed.words.sizes > 0,
            _predict_proba(self.weights, *_extract_features(parsed)),
            0.0,
        )
        columns = [scores, self.labeller.posterior(votes), matrix_to_list_array(votes)]
        return pa.StructArray.from_arrays(columns, ["score", "weak_label", "votes"])

    def score(self, docs: DataFrame) -> DataFrame:
        """Return doc_id, ``score`` from 0 to 1 (best), ``keep`` (score >= 0.5), the label model's
        ``weak_label``, and the labelling functions' ``votes`` (-1 negative, 1 positive, 0 abstain).

        Rows are scored independently, including those with a null or duplicate doc_id. Null or
        blank texts score 0.
        """
        prediction = map_texts(
            self._judge, "score double, weak_label double, votes array<tinyint>", "text"
        )
        return docs.select("doc_id", prediction.alias("verdict")).select(
            "doc_id",
            "verdict.score",
            (col("verdict.score") >= 0.5).alias("keep"),
            "verdict.weak_label",
            "verdict.votes",
        )


def _count_vote_patterns(texts: DataFrame) -> pa.Table:
    """Count documents and bytes per vote pattern (at most 3^n rows for n labelling functions)."""
    votes = map_texts(
        lambda batch: matrix_to_list_array(
            apply_labelling_functions(Reading.of(batch))
        ),
        "array<tinyint>",
        "text",
    )
    return (
        texts.select(votes.alias("votes"), octet_length("text").alias("bytes"))
        .groupBy("votes")
        .agg(count("*").alias("documents"), F.sum("bytes").alias("bytes"))
        .toArrow()
    )


def train_quality(docs: DataFrame, *, max_examples: int = 20_000) -> QualityModel:
    """Train a classifier to separate prose from junk, using only the ``text`` column of ``docs``.

    The label model is fitted on the votes for all rows. The classifier is fitted on at most
    ``max_examples`` deduplicated texts, sampled by hash. Null texts are treated as empty. A model
    trained on empty input scores every non-blank text 0.5.
    """
    texts = docs.select(null_to_empty("text").alias("text"))
    pattern_counts = _count_vote_patterns(texts)
    patterns = (
        pc.list_flatten(pattern_counts["votes"])
        .to_numpy()
        .reshape(-1, len(LABELLING_FUNCTIONS))
    )
    order = np.lexsort(patterns.T)
    doc_counts = pattern_counts["documents"].to_numpy()
    label_model = fit_label_model(patterns[order], doc_counts[order])

    sample_fraction = min(1.0, max_examples / max(int(doc_counts.sum()), 1))
    sampled_bytes = sample_fraction * pattern_counts["bytes"].to_numpy().sum()
    num_shards = int(np.clip(math.ceil(sampled_bytes / _SHARD_BYTES), 1, max_examples))
    avg_weights = (
        texts.withColumn("lot", xxhash64("text"))
        .where(shiftrightunsigned("lot", 32) < sample_fraction * 2**32)
        .distinct()
        .withColumn("shard", pmod("lot", lit(num_shards)).cast("int"))
        .repartitionById(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _fit_shard(label_model, max_examples // num_shards, shard),
            "feature long, weight double",
        )
        .groupBy("feature")
        .agg(avg(col("weight").cast("decimal(18, 9)")).cast("double").alias("weight"))
        .toArrow()
    )
    weights = np.zeros(_NUM_WEIGHTS)
    weights[avg_weights["feature"].to_numpy()] = avg_weights["weight"].to_numpy()
    return QualityModel(label_model, weights)
