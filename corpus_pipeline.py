"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the directory of the corpus tables, and
processes the previous stage's output. All stages but the last return the ``documents`` columns.

Every stage ignores extra columns, drops rows without a doc_id, and deduplicates by doc_id, keeping
the row whose text sorts first. Null and blank texts pass through but contribute no words to the
mix. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from loanlens.filesystem import join_path
from loanlens.llm.corpus import (
    DOCUMENT_COLUMNS,
    Corpus,
    as_one_step,
    broadcast_if_small,
    deduplicate_by_key,
    materialize,
)
from loanlens.llm.decontamination import find_leaks
from loanlens.llm.line_dedup import dedup_lines
from loanlens.llm.mixing import mix_sources
from loanlens.llm.near_dedup import near_duplicates
from loanlens.llm.texts import WORD_PATTERN
from loanlens.llm.toxicity import train_toxicity
from loanlens.scratch import create_scratch_dir, scratch_scope


def _exclude_docs(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    excluded_ids = materialize(excluded_docs.select("doc_id"), "unwanted")
    return docs.join(broadcast_if_small(excluded_ids), "doc_id", "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the corpus ``labels`` and drop documents predicted to be toxic."""
    docs = deduplicate_by_key(docs, *DOCUMENT_COLUMNS)
    with as_one_step(spark):
        model = train_toxicity(docs, Corpus(spark, sf_dir).labels)
    return _exclude_docs(docs, model.score(docs).where("predicted = 1"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first, and drop documents left with no words as a result."""
    deduped_df = dedup_lines(docs, carry=("lang", "source", "n_chars"))
    is_unchanged = col("n_removed") == 0
    n_chars = when(is_unchanged, col("n_chars")).otherwise(length("text"))
    filtered_df = deduped_df.where(is_unchanged | col("text").rlike(WORD_PATTERN))
    return filtered_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of near-duplicates."""
    docs = deduplicate_by_key(docs, *DOCUMENT_COLUMNS)
    return _exclude_docs(docs, near_duplicates(docs).where("NOT kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the corpus ``benchmark``."""
    docs = deduplicate_by_key(docs, *DOCUMENT_COLUMNS)
    return _exclude_docs(docs, find_leaks(docs, Corpus(spark, sf_dir).benchmark))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the text chunks of the training mix, to be read in (slot, position) order."""
    return mix_sources(docs).texts()


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on ``documents``.

    Each stage's output is written to Parquet and read back, and its scratch tables are deleted.
    """
    docs = Corpus(spark, sf_dir).documents
    output_dir = create_scratch_dir(spark, "pipeline")
    for stage_name, stage_fn in STAGES:
        with scratch_scope(), as_one_step(spark):
            stage_fn(spark, docs, sf_dir).write.parquet(
                join_path(output_dir, stage_name)
            )
        docs = spark.read.parquet(join_path(output_dir, stage_name))
    return docs
