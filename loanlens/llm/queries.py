"""Queries that run each corpus operator with default parameters on the tables in a folder."""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from loanlens.filesystem import join_path
from loanlens.llm import pii, secret_scan
from loanlens.llm.corpus import Corpus
from loanlens.llm.decontamination import flag_contaminated
from loanlens.llm.line_dedup import dedup_lines
from loanlens.llm.mixing import mix_sources
from loanlens.llm.near_dedup import near_duplicates
from loanlens.llm.neighbours import nearest_neighbours
from loanlens.llm.quality import train_quality
from loanlens.llm.spans import summarise
from loanlens.llm.toxicity import train_toxicity
from loanlens.llm.warc import read_warc, write_warc
from loanlens.operators.frames import ensure_parallelism
from loanlens.scratch import create_scratch_dir


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return ensure_parallelism(Corpus(spark, folder).documents)


def _is_held_out() -> Column:
    """Flag a deterministic 20% of the documents as the held-out test set."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document with exact and near duplicates of earlier lines removed."""
    return dedup_lines(_read_documents(spark, folder))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a weakly supervised classifier trained on the corpus."""
    docs = _read_documents(spark, folder)
    return train_quality(docs).score(docs)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest neighbours of each embedding whose id is divisible by 20."""
    vectors = Corpus(spark, folder).embeddings
    return nearest_neighbours(vectors, vectors.where(col("vec_id") % 20 == 0), k=20)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the PII spans found in each document."""
    return summarise(
        pii.find_personal_data(_read_documents(spark, folder)), pii.BASE_KINDS
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the ``held_out`` labels."""
    docs = _read_documents(spark, folder)
    model = train_toxicity(docs, Corpus(spark, folder).labels.where(~_is_held_out()))
    return model.score(docs).select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted", "log_ratio"
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep."""
    return near_duplicates(_read_documents(spark, folder))


def leaked_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the credential spans found in each document."""
    return summarise(
        secret_scan.find_secrets(_read_documents(spark, folder)), secret_scan.BASE_KINDS
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives and read them back."""
    path = join_path(create_scratch_dir(spark, "warc"), "archives")
    write_warc(Corpus(spark, folder).pages, path)
    return read_warc(spark, path).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "problem",
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag the documents that contain a benchmark item."""
    return flag_contaminated(
        _read_documents(spark, folder), Corpus(spark, folder).benchmark
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the source mix."""
    return mix_sources(Corpus(spark, folder).documents).usage()


def sql_definition(name: str) -> str | None:
    """Return the DuckDB SQL equivalent of query ``name``, or None if SQL can't express it."""
    file = resources.files("loanlens.llm") / "sql" / f"{name}.sql"
    return file.read_text("utf-8") if file.is_file() else None
