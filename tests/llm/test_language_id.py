"""Tests for language identification: held-out accuracy and rejection of unrecognised text."""

import zlib

import numpy as np
import pytest

from cardlens.llm import queries
from cardlens.llm.language_id import _sample_per_language, fit_languages
from tests.llm.support import (
    documents,
    sort_rows,
    read_table_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model(spark, data_dir):
    return fit_languages(
        queries.read_table(spark, data_dir, "documents").where("lang != 'de'")
    )


def test_identifies_held_out_documents_with_low_rejection_rate(spark, data_dir):
    lang_by_doc_id = {
        row["doc_id"]: row["lang"] for row in read_table_rows(data_dir, "documents")
    }
    rows = queries.document_languages(spark, data_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(lang_by_doc_id)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert (
        np.mean(
            [
                row.lang_pred == lang_by_doc_id[row.doc_id]
                for row in rows
                if row.held_out
            ]
        )
        > 0.97
    )
    assert np.mean([row.rejected for row in rows]) < 0.01


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (i, f"text {i}", "leak" if zlib.crc32(str(i).encode()) % 4 == 2 else "en")
        for i in range(40)
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert {
        row.lang_pred
        for row in queries.document_languages(spark, str(tmp_path)).collect()
    } == {"en"}


def test_each_language_has_multiple_unit_norm_centroids(model):
    assert all(model.languages.count(language) > 1 for language in ("en", "es", "fr"))
    assert np.linalg.norm(model.centroids, axis=0) == pytest.approx(1, abs=1e-4)


def test_unseen_scripts_and_noise_are_rejected(model):
    # Synthetic noise: random letters.
    noise = "".join(
        np.random.default_rng(0).choice(list("abcdefghijklmnopqrstuvwxyz   "), 2000)
    )
    for text in [
        "Совсем другой язык и другие буквы",
        "전혀 다른 언어로 쓴 글입니다",
        noise,
    ]:
        language, _, rejected = model.judge(text.encode())
        assert rejected and language in model.languages


def test_unseen_language_is_mostly_rejected(model, data_dir):
    texts = [
        row["text"].encode()
        for row in read_table_rows(data_dir, "documents")
        if row["lang"] == "de"
    ]
    assert np.mean([model.judge(text)[2] for text in texts]) > 0.8


def test_identification_handles_edge_cases(spark, model, data_dir):
    text_by_lang = {lang: "" for lang in ("en", "fr", "de", "es")}
    for row in read_table_rows(data_dir, "documents"):
        text_by_lang[row["lang"]] += row["text"]
    mostly_french = text_by_lang["en"][:2000] + text_by_lang["fr"]
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 = 15 😀"),
        (None, text_by_lang["es"][:500]),
        *2 * [(4, mostly_french, None, None)],
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    predictions = model.identify(docs_df).collect()
    assert list(map(tuple, predictions[:3])) == [
        (doc_id, "und", 0.0, True) for doc_id in (1, 2, 3)
    ]
    assert [(row.doc_id, row.language) for row in predictions[3:]] == [
        (None, "es"),
        (4, "fr"),
        (4, "fr"),
    ]
    assert sort_rows(model.keep_recognised(docs_df).collect()) == sort_rows(
        docs_df.collect()[3:]
    )


def test_predicts_undetermined_without_usable_training_data(spark):
    docs_df = documents(spark, [(1, "some words", None), (2, "123", "en")])
    assert [
        row.language for row in fit_languages(docs_df).identify(docs_df).collect()
    ] == ["und", "und"]


def test_per_language_sample_is_capped_and_deduplicated(spark):
    rows = [(i, f"text {i % 300}", "many") for i in range(900)] + [
        (i, "copy", "one") for i in range(900)
    ]
    assert dict(
        _sample_per_language(documents(spark, rows), 20, seed=1)
        .groupBy("lang")
        .count()
        .collect()
    ) == {"many": 20, "one": 1}
