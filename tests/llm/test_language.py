"""Test language identification on held-out texts, using synthetic languages with different alphabets."""

import zlib

import numpy as np
import pytest

from tests.llm import corpus
from tickloom.llm import language, queries
from tickloom.llm.language import LanguageModel

LANGUAGE_ALPHABETS = [
    ("aa", "aeiklmn"),
    ("bb", "aouprst"),
    ("cc", "bdegiuz"),
    ("cc", "бдегиуз"),
]


def make_language_rows(seed, rows_per_alphabet):
    return [
        {
            "doc_id": n,
            "lang": lang,
            "text": corpus.random_text(20 + n, (seed, alphabet, n), alphabet),
        }
        for lang, alphabet in LANGUAGE_ALPHABETS
        for n in range(rows_per_alphabet)
    ]


@pytest.fixture(scope="module")
def model(spark):
    mislabelled = [
        {**row, "lang": "bb"}
        for row in make_language_rows("wrong", 8)
        if row["lang"] == "aa"
    ]
    non_alphabetic = [{"lang": "zz", "text": text} for text in (None, "", "123")]
    rows = corpus.with_edge_case_rows(
        [*make_language_rows("train", 120), *mislabelled, *non_alphabetic]
    )
    return LanguageModel.fit(corpus.make_documents_df(spark, rows), sample_size=100)


def test_identifies_language_of_held_out_texts_across_scripts(spark, model):
    rows = make_language_rows("test", 40)
    actual = corpus.collect_in_row_order(
        model.identify(
            corpus.make_documents_df(
                spark, [{"text": row["text"].upper()} for row in rows]
            )
        )
    )
    assert [row["nearest_language"] for row in actual] == [row["lang"] for row in rows]
    assert np.mean([row["rejected"] for row in actual]) < 0.05
    assert all(0 < row["score"] <= 1 for row in actual)
    assert set(model.languages) == {"aa", "bb", "cc"}


def test_handles_non_alphabetic_unknown_script_and_long_texts(spark, model):
    long_text = f"{corpus.random_text(20, 0, 'aeiklmn')} {'1 ' * 100_000}{corpus.random_text(50_000, 0, 'aouprst')}"
    texts = [
        None,
        "",
        "12 -- 🙂",
        corpus.random_text(80, 0, "αβγδεζη"),
        long_text,
        long_text,
    ]
    actual = corpus.collect_in_row_order(
        model.identify(
            corpus.make_documents_df(spark, corpus.make_document_rows(texts))
        )
    )
    assert [(row["nearest_language"], row["score"]) for row in actual[:3]] == [
        ("und", 0)
    ] * 3
    assert (
        actual[3]["rejected"]
        and actual[3]["language"] == "und" != actual[3]["nearest_language"]
    )
    assert [row["nearest_language"] for row in actual[4:]] == ["bb", "bb"]


@pytest.mark.parametrize("piece_chars", [1, 2, 3, 50])
def test_chunking_preserves_ngram_counts(monkeypatch, piece_chars):
    texts = [
        (text or "").encode()
        for text in [
            *corpus.EDGE_CASE_TEXTS,
            corpus.random_text(80, 0).replace("a", " 1 "),
        ]
    ]

    def count_ngrams():
        return [
            np.stack(language._count_ngrams(text, language._letter_table())).tolist()
            for text in texts
        ]

    expected = count_ngrams()
    monkeypatch.setattr(language, "_CHARS_AT_ONCE", piece_chars)
    assert count_ngrams() == expected


def test_model_fitted_on_empty_input_predicts_undetermined(spark):
    empty_df = corpus.make_documents_df(spark, [])
    empty_model = LanguageModel.fit(empty_df)
    assert empty_model.identify(empty_df).collect() == []
    assert (
        empty_model.identify(
            corpus.make_documents_df(spark, corpus.make_document_rows(["word"]))
        )
        .first()
        .language
        == "und"
    )


def test_fit_raises_when_max_languages_is_exceeded(spark):
    with pytest.raises(ValueError, match="3 languages"):
        LanguageModel.fit(
            corpus.make_documents_df(spark, make_language_rows(0, 1)), max_languages=2
        )


def test_report_is_accurate_on_held_out_split(spark, sample):
    rows = corpus.read_sorted_rows(sample, "documents")
    actual = corpus.collect_sorted_by_id(queries.language_predictions(spark, sample))
    assert [row["held_out"] for row in actual] == [
        zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1 for row in rows
    ]
    assert (
        np.mean(
            [
                pred["lang_pred"] == row["lang"]
                for row, pred in zip(rows, actual)
                if pred["held_out"]
            ]
        )
        > 0.95
    )
