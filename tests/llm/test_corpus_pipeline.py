"""Tests for the pipeline stages on injected records and edge cases, and for every query on empty tables."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from cardlens.llm import chat, queries
from tests.llm.support import documents, read_table_rows, with_conflicting_columns
from tests.support import assert_same_rows, simulate_executor_loss

# Fake credential for testing.
CREDENTIAL = "7c1e9b4f0a6d3285e7b9"


@pytest.fixture(scope="module")
def empty_corpus(tmp_path_factory, small_dir):
    corpus_dir = tmp_path_factory.mktemp("empty-corpus")
    for name in ("documents", "embeddings", "pages", "benchmark", "conversations"):
        pq.write_table(
            pq.read_table(Path(small_dir, f"{name}.parquet")).slice(0, 0),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)


def test_each_stage_handles_injected_cases_and_preserves_other_rows(
    spark, small_dir, data_dir, tmp_path
):
    rows = [tuple(row.values())[:4] for row in read_table_rows(small_dir, "documents")]
    english_text = " ".join(
        row["text"]
        for row in read_table_rows(data_dir, "conversations")
        if " the " in row["text"]
    )
    words = [word for word in english_text.split() if word.isalpha()]
    original_text, contaminated_text, secret_text, null_id_text = (
        " ".join(words[i::4]) for i in range(4)
    )
    rows += [
        (1000, None, None, None),
        (1001, ""),
        (1002, "Совсем другой язык и совсем другие буквы", None),
    ]
    rows += [
        *2 * [(1003, original_text)],
        (1004, original_text.upper()),
        (1005, f"{original_text} the"),
        (None, null_id_text, None, None),
    ]
    rows += [
        (
            1006,
            f"{contaminated_text} {read_table_rows(small_dir, 'benchmark')[0]['text']}",
        )
    ]
    rows += [(1007, f"{secret_text} token={CREDENTIAL}")]
    docs = with_conflicting_columns(documents(spark, rows))
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, small_dir)
        assert result.dtypes == docs.dtypes or stage is corpus_pipeline.pack_sequences
        result.write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        stage_outputs.append(
            docs.where("doc_id >= 1000 OR doc_id IS NULL").orderBy("doc_id").collect()
        )

    language_filtered, deduplicated, decontaminated, redacted, packed = stage_outputs
    assert [row.doc_id for row in language_filtered] == [
        None,
        1003,
        1003,
        1004,
        1005,
        1006,
        1007,
    ]
    assert [row.doc_id for row in deduplicated] == [None, 1003, 1006, 1007]
    assert [row.doc_id for row in decontaminated] == [None, 1003, 1007]
    assert [row.text for row in redacted] == [
        null_id_text,
        original_text,
        f"{secret_text} token=[REDACTED]",
    ]
    assert all(row.n_chars == len(row.text) for row in redacted)
    assert {row.doc_id for row in packed} == {None, 1003, 1007}


def test_pipeline_recovers_from_executor_loss(spark, small_dir, monkeypatch):
    expected = corpus_pipeline.run(spark, small_dir).toArrow()
    simulate_executor_loss(spark, monkeypatch)
    assert_same_rows(corpus_pipeline.run(spark, small_dir).toArrow(), expected)


@pytest.mark.parametrize(
    "query",
    [
        queries.embedding_duplicates,
        queries.document_languages,
        queries.url_verdicts,
        queries.benchmark_overlap,
        queries.pseudo_likelihood_scores,
        queries.simhash_groups,
        queries.packed_pieces,
        queries.page_texts,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_produce_empty_results(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


def test_empty_event_log_produces_no_transcripts(spark, empty_corpus):
    events = chat.events_from_turns(
        queries.read_table(spark, empty_corpus, "conversations")
    )
    assert queries.transcript_digests(events).collect() == []
