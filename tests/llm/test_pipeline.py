"""Test the pipeline on a synthetic corpus and the named queries on the sample corpus."""

from pathlib import Path
from random import Random

import duckdb
import pytest

import corpus_pipeline
from loanlens.llm import queries
from loanlens.llm.corpus import Corpus
from tests.llm.support import add_insults, generate_prose, with_clashing_columns
from tests.support import assert_same_rows, make_df, collect_rows, arrow_to_tuples

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
TOXIC = set(range(0, 200, 5))
COPY = 200
REWRAPPED = 201
LEAKED = 202
FOOTED = 203


def write_corpus(
    spark, corpus_dir: Path, docs: list, labels: list, benchmark_items: list
) -> str:
    tables = {
        "documents": with_clashing_columns(make_df(spark, docs, DOCUMENT_SCHEMA)),
        "labels": make_df(spark, labels, "doc_id long, toxic int"),
        "benchmark": make_df(spark, benchmark_items, "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rng = Random(1)
    texts = {n: generate_prose(rng, 8) for n in range(200)}
    texts |= {n: add_insults(rng, texts[n]) for n in TOXIC}
    benchmark_text = generate_prose(rng, 4)
    unique_line = generate_prose(rng, 3)
    texts |= {
        COPY: texts[1],
        REWRAPPED: texts[2].replace(". ", ".\n"),
        LEAKED: f"{generate_prose(rng, 5)} {benchmark_text}",
        FOOTED: f"{unique_line}\n{texts[3]}",
        204: None,
        205: "",
        206: generate_prose(rng, 10_000),
    }
    rows = [(n, text, None, [None, "a", "b"][n % 3], None) for n, text in texts.items()]
    edge_cases = [rows[7], (None, "No id.", "en", "a", 6)]
    labels = [(n, int(n in TOXIC)) for n in range(160)]
    corpus_dir = write_corpus(
        spark, tmp_path, rows + edge_cases, labels, [(1, benchmark_text)]
    )

    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for (name, stage), removed_ids in zip(
        filter_stages, [TOXIC, {COPY}, {REWRAPPED}, {LEAKED}], strict=True
    ):
        docs_df = make_df(spark, rows + edge_cases, DOCUMENT_SCHEMA)
        result_df = stage(spark, with_clashing_columns(docs_df), corpus_dir)
        input_rows, rows = rows, collect_rows(result_df)
        assert result_df.dtypes == docs_df.dtypes, name
        assert sorted(row[0] for row in rows) == sorted(
            {row[0] for row in input_rows} - removed_ids
        ), name
    assert (FOOTED, unique_line, None, "b", len(unique_line)) in rows
    assert all(text == texts[doc_id] for doc_id, text, *_ in rows if doc_id != FOOTED)

    pieces = collect_rows(
        mix_stage(
            spark,
            with_clashing_columns(make_df(spark, rows + edge_cases, DOCUMENT_SCHEMA)),
            corpus_dir,
        )
    )
    word_count = sum(len((row[1] or "").split()) for row in rows)
    assert sum(len(piece[-1].split()) for piece in pieces) == pytest.approx(
        1.5 * word_count, abs=2
    )
    assert_same_rows(corpus_pipeline.run(spark, corpus_dir), pieces)


def test_empty_corpus_returns_empty_mix(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], [])).count()
        == 0
    )


@pytest.mark.parametrize(
    "query", [queries.near_duplicate_groups, queries.archived_pages]
)
def test_query_matches_sql_definition(spark, sample_folder, query):
    connection = duckdb.connect()
    for name in ("documents", "pages"):
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{sample_folder}/{name}.parquet'"
        )
    expected = connection.sql(queries.sql_definition(query.__name__)).to_arrow_table()
    result_df = query(spark, sample_folder)
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, arrow_to_tuples(expected))


def test_classifier_accuracy_on_held_out_labels(spark, sample_folder):
    labels_df = Corpus(spark, sample_folder).labels
    quality_df = queries.quality_scores(spark, sample_folder).join(labels_df, "doc_id")
    toxicity_df = queries.toxicity_scores(spark, sample_folder).join(
        labels_df, "doc_id"
    )
    assert quality_df.selectExpr("avg(int(keep = (quality = 1)))").first()[0] > 0.97
    assert (
        toxicity_df.where("held_out")
        .selectExpr("avg(int(predicted = toxic))")
        .first()[0]
        > 0.9
    )
