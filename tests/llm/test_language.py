"""Tests for language identification on held-out documents and synthetic languages."""

import random
from itertools import pairwise, product

import numpy as np
import pytest

from jetwake.llm import language
from jetwake.llm.queries import document_languages, read_table
from tests.llm.corpus import random_text, table

ALPHABETS = {"aa": "aeklmn", "bb": "ourstn", "cc": "абвгде"}
LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(6)
    rows = [
        (1, random_text(rng, 3000, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
    ]
    return language.train_language_model(
        table(spark, [*rows, (2, "ignored", None), (3, None, "aa")], LABELLED_SCHEMA)
    )


def test_accuracy_on_held_out_documents(spark, data_dirs):
    labels_df = read_table(spark, data_dirs["sf0.01"], "documents").select(
        "doc_id", "lang"
    )
    predictions = (
        document_languages(spark, data_dirs["sf0.01"])
        .join(labels_df, "doc_id")
        .collect()
    )
    assert len(predictions) == labels_df.count() and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert (
        np.mean([row.lang_pred == row.lang for row in predictions if row.held_out])
        >= 0.99
    )


def test_viterbi_matches_brute_force():
    word_counts = np.array([4, 0, 7, 1, 6, 7])
    scores = np.random.default_rng(7).normal(size=(word_counts.sum(), 3))
    labels = language.viterbi(scores.copy(), word_counts, 0.8)
    for doc_scores, doc_labels in zip(
        *(np.split(values, word_counts.cumsum()[:-1]) for values in (scores, labels))
    ):
        path_scores = {
            path: sum(
                word_scores[label] for word_scores, label in zip(doc_scores, path)
            )
            - 0.8 * sum(a != b for a, b in pairwise(path))
            for path in product(range(3), repeat=len(doc_scores))
        }
        assert tuple(doc_labels) == max(path_scores, key=path_scores.get)


def test_detects_spans_in_mixed_language_text(spark, model):
    rng = random.Random(8)
    segments = [
        (lang, random_text(rng, num_words, ALPHABETS[lang]))
        for lang, num_words in (("aa", 20), ("bb", 50), ("cc", 1))
    ]
    text = "😀 " + ", 42 ".join(segment for _, segment in segments) + "."
    prediction = language.identify_languages(table(spark, [(1, text)]), model).first()
    assert [
        (span.lang, text[span.start : span.end]) for span in prediction.spans
    ] == segments
    assert prediction.lang_pred == "bb" and 0.6 < prediction.score < 0.8


def test_switch_penalty_suppresses_span_for_short_foreign_word(spark, model):
    prediction = language.identify_languages(
        table(spark, [(1, "kale mane leak to lame name elk")]), model
    ).first()
    assert [span.lang for span in prediction.spans] == ["aa"]


def test_handles_edge_case_texts(spark, model):
    long_text = random_text(random.Random(9), 30_000, ALPHABETS["bb"])
    rows = [(1, None), (2, ""), (3, "12 ?!"), (4, "kale " + "世界" * 8)]
    rows += [(5, "KALE"), (5, "KALE"), (6, "İ где-то где"), (None, long_text)]
    documents_df = table(spark, rows)
    predictions = language.identify_languages(documents_df, model).collect()
    assert [row.lang_pred for row in predictions] == [
        "und",
        "und",
        "und",
        "aa",
        "aa",
        "aa",
        "cc",
        "bb",
    ]
    assert [row.score for row in predictions[:4]] == [
        0,
        0,
        0,
        pytest.approx(0.2, abs=0.01),
    ]
    assert predictions[-1].spans == [(0, len(long_text), "bb")]

    filtered_df = language.keep_identified(documents_df, model)
    assert filtered_df.columns == documents_df.columns and [
        row.doc_id for row in filtered_df.collect()
    ] == [5, 5, 6, None]


def test_handles_empty_training_and_inference_input(spark, model):
    untrained_model = language.train_language_model(table(spark, [], LABELLED_SCHEMA))
    assert language.identify_languages(
        table(spark, [(1, "word")]), untrained_model
    ).collect() == [(1, "und", 0, [])]
    assert language.identify_languages(table(spark, []), model).collect() == []


def test_training_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 1 languages"):
        language.train_language_model(
            table(spark, [(1, "a", "aa"), (2, "b", "bb")], LABELLED_SCHEMA),
            max_languages=1,
        )
