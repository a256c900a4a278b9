"""Word-level language identification for mixed-language text.

A word's script determines its candidate languages. Each candidate scores the word by its character n-grams, and the
Viterbi algorithm finds the label sequence that maximizes the total score minus a penalty per language switch.
Consecutive words with the same label form a span. The model is trained on all labelled texts and has a fixed size per
language.
"""

import sys
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from jetwake.llm.batches import slice_by_bytes, split_batches

UNDETERMINED = "und"

# The main Unicode blocks of each script, as inclusive code point ranges. All other letters map to a fallback script.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02AF), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
_NO_LETTER, _OTHER_SCRIPT = 0, 1
_NUM_SCRIPTS = len(SCRIPT_RANGES) + 2

_MAX_NGRAM_LENGTH = 5
_NGRAM_HASH_BITS = 17
_NUM_NGRAM_BUCKETS = 2**_NGRAM_HASH_BITS
_UNSEEN_NGRAM_PROB = 1e-7
_EXCLUDED_SCORE = -1e4
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

_PREDICTION_SCHEMA = "struct<lang_pred: string, score: double, spans: array<struct<start: bigint, end: bigint, lang: string>>>"


class LanguageModel(NamedTuple):
    """Character n-gram model for language identification.

    ``weights[ngram, language]`` holds the scaled log probabilities of hashed n-grams. ``writes[script, language]`` is
    true if the language is a candidate for the script.
    """

    languages: list[str]
    weights: np.ndarray
    writes: np.ndarray


class _TokenizedTexts(NamedTuple):
    """Tokens for a batch of texts. Each has a ``text`` index, an offset, a length and an index into unique ``forms``."""

    text: np.ndarray
    start: np.ndarray
    length: np.ndarray
    form: np.ndarray
    forms: pa.Array
    form_script: np.ndarray


def train_language_model(
    labelled_df: DataFrame, min_script_share: float = 0.01, max_languages: int = 256
) -> LanguageModel:
    """Train a model from the n-gram and script counts of all rows that have both ``text`` and ``lang``.

    A language is a candidate for each script that makes up at least ``min_script_share`` of its letters. Raises
    ``ValueError`` if there are more than ``max_languages`` labels, to limit the size of the model sent to tasks.
    """
    training_df = labelled_df.selectExpr(
        "string(text) AS text", "string(lang) AS lang"
    ).filter("lang IS NOT NULL")
    if training_df.select("lang").distinct().count() > max_languages:
        raise ValueError(f"The labels name more than {max_languages} languages")
    feature_counts = (
        training_df.mapInArrow(
            _count_ngrams_and_scripts, "lang string, cell long, n long"
        )
        .groupBy("lang", "cell")
        .sum("n")
        .toArrow()
    )

    languages = sorted(feature_counts["lang"].unique().to_pylist())
    language_idx = pc.index_in(feature_counts["lang"], pa.array(languages, pa.string()))
    counts = np.zeros((_NUM_NGRAM_BUCKETS + _NUM_SCRIPTS, len(languages)))
    counts[feature_counts["cell"].to_numpy(), language_idx.to_numpy()] = feature_counts[
        "sum(n)"
    ].to_numpy()
    ngram_probs, script_shares = (
        part / part.sum(axis=0) for part in np.split(counts, [_NUM_NGRAM_BUCKETS])
    )
    # Each letter appears in n-grams of every length, so scale the weights to avoid overcounting it.
    weights = np.log(ngram_probs + _UNSEEN_NGRAM_PROB) / _MAX_NGRAM_LENGTH
    return LanguageModel(
        languages, weights.astype(np.float32), script_shares >= min_script_share
    )


def predict_language(
    text: Column | str, model: LanguageModel, switch_penalty: float = 12.0
) -> Column:
    """Predict the language of a text column, returning a struct of ``lang_pred``, ``score`` and ``spans``.

    Each span has a ``lang`` and code point offsets ``[start, end)``. The score is the fraction of letters in spans of
    the predicted language, with each span weighted by its label probability. If the text is null or has no letters, or
    the model has no languages, the result is ``und`` with score 0 and no spans. Letters in a script with no candidate
    language count towards no language. Ties go to the first language in sort order. Long texts are not truncated.
    """

    @arrow_udf(_PREDICTION_SCHEMA)
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        script_table = _build_script_table()
        for texts in batches:
            yield pa.concat_arrays(
                [
                    _predict(texts[chunk], script_table, model, switch_penalty)
                    for chunk in slice_by_bytes(texts)
                ]
            )

    return predict((col(text) if isinstance(text, str) else text).cast("string"))


def identify_languages(
    documents_df: DataFrame, model: LanguageModel, switch_penalty: float = 12.0
) -> DataFrame:
    """Return ``doc_id`` and the ``predict_language`` fields for every row, including duplicates and null ids.

    Predictions depend only on the text, and other columns are ignored. Empty input returns no rows.
    """
    predictions_df = documents_df.select(
        "doc_id", predict_language("text", model, switch_penalty).alias("found")
    )
    return predictions_df.select("doc_id", "found.*")


def keep_identified(
    documents_df: DataFrame, model: LanguageModel, min_score: float = 0.3
) -> DataFrame:
    """Keep documents in a known language with a score of at least ``min_score``, preserving all columns."""
    prediction = predict_language("text", model)
    return documents_df.filter(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def viterbi(
    scores: np.ndarray, word_counts: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Decode the best label for each row of ``scores[word, label]``, given consecutive texts of ``word_counts`` words.

    Decoding is vectorized across texts, one word position per step. ``scores`` is overwritten with each label's path
    score relative to the best label. If the gap exceeds the penalty, switching from the best label scores higher.
    """
    longest_first = np.argsort(-word_counts)
    text_starts = (np.cumsum(word_counts) - word_counts)[longest_first]
    active_counts = np.searchsorted(
        -word_counts[longest_first], -np.arange(word_counts.max(initial=0))
    ).tolist()
    path_scores = np.zeros((len(word_counts), scores.shape[1]), scores.dtype)
    for step, num_active in enumerate(active_counts):
        word_idx = text_starts[:num_active] + step
        path_scores = (
            np.maximum(path_scores[:num_active], -switch_penalty) + scores[word_idx]
        )
        path_scores -= path_scores.max(axis=1, keepdims=True)
        scores[word_idx] = path_scores

    labels = scores.argmax(axis=1)
    for step in reversed(range(1, len(active_counts))):
        prev_idx = text_starts[: active_counts[step]] + (step - 1)
        next_labels = labels[prev_idx + 1]
        labels[prev_idx] = np.where(
            scores[prev_idx, next_labels] >= -switch_penalty,
            next_labels,
            labels[prev_idx],
        )
    return labels


def _build_script_table() -> np.ndarray:
    script_table = np.full(sys.maxunicode + 1, _OTHER_SCRIPT, np.uint8)
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), _OTHER_SCRIPT + 1):
        for first, last in ranges:
            script_table[first : last + 1] = script_id
    return script_table * np.char.isalpha(
        np.arange(len(script_table), dtype=np.uint32).view("U1")
    )


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _tokenize(texts: pa.Array, script_table: np.ndarray) -> _TokenizedTexts:
    """Split texts into words, defined as runs of letters in the same script."""
    strings = texts.fill_null("").to_pylist()
    text_starts = np.cumsum([1, *(len(string) + 1 for string in strings)])
    code_points = _code_points(" ".join(["", *strings, ""]))
    script_ids = script_table[code_points]
    boundaries = np.concatenate(
        [[0], np.flatnonzero(script_ids[1:] != script_ids[:-1]) + 1]
    )
    is_word = script_ids[boundaries[:-1]] != _NO_LETTER
    word_starts = boundaries[:-1][is_word]

    buffers = [
        None,
        pa.py_buffer(boundaries * code_points.itemsize),
        pa.py_buffer(code_points),
    ]
    encoded = (
        pa.Array.from_buffers(pa.large_binary(), len(is_word), buffers)
        .filter(is_word)
        .dictionary_encode()
    )
    form_idx = encoded.indices.to_numpy()
    form_script = np.zeros(len(encoded.dictionary), np.uint8)
    form_script[form_idx] = script_ids[word_starts]
    text_idx = np.repeat(
        np.arange(len(strings)), np.diff(np.searchsorted(word_starts, text_starts))
    )
    return _TokenizedTexts(
        text_idx,
        word_starts - text_starts[text_idx],
        np.diff(boundaries)[is_word],
        form_idx,
        encoded.dictionary,
        form_script,
    )


def _hash_ngrams(forms: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield form indices and n-gram hashes for each n-gram length. Forms are lowercased and padded with spaces."""
    padded_text = (
        " ".encode("utf-32-le").join([b"", *forms.to_pylist(), b""]).decode("utf-32-le")
    )
    code_points = _code_points(padded_text.lower())
    form_idx = np.cumsum(code_points == ord(" ")) - 1
    hashes = np.zeros(len(code_points) + 1, np.uint64)
    for length in range(1, min(_MAX_NGRAM_LENGTH, len(code_points)) + 1):
        hashes = (hashes[:-1] + code_points[length - 1 :]) * _GOLDEN_RATIO
        ngram_form_idx = form_idx[: len(hashes)]
        is_within_word = (
            code_points != ord(" ")
            if length == 1
            else ngram_form_idx == form_idx[length - 2 : -1]
        )
        yield ngram_form_idx[is_within_word], (
            hashes[is_within_word] >> (64 - _NGRAM_HASH_BITS)
        ).astype(np.int64)


def _count_ngrams_and_scripts(batches) -> Iterator[pa.RecordBatch]:
    script_table = _build_script_table()
    counts_by_language = defaultdict(
        lambda: np.zeros(_NUM_NGRAM_BUCKETS + _NUM_SCRIPTS)
    )
    for batch in split_batches(batches, "text"):
        for language in batch["lang"].unique():
            tokens = _tokenize(
                batch["text"].filter(pc.equal(batch["lang"], language)), script_table
            )
            counts = counts_by_language[language.as_py()]
            form_counts = np.bincount(tokens.form)
            counts[_NUM_NGRAM_BUCKETS:] += np.bincount(
                tokens.form_script[tokens.form], tokens.length, _NUM_SCRIPTS
            )
            for form_idx, ngram_hashes in _hash_ngrams(tokens.forms):
                counts[:_NUM_NGRAM_BUCKETS] += np.bincount(
                    ngram_hashes, form_counts[form_idx], _NUM_NGRAM_BUCKETS
                )
    for language, counts in counts_by_language.items():
        feature_idx = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(feature_idx)),
                "cell": feature_idx,
                "n": counts[feature_idx].astype(np.int64),
            }
        )


def _score_word_forms(tokens: _TokenizedTexts, model: LanguageModel) -> np.ndarray:
    scores = np.zeros((len(tokens.forms), len(model.languages)), np.float32)
    for form_idx, ngram_hashes in _hash_ngrams(tokens.forms):
        form_starts = np.flatnonzero(np.diff(form_idx, prepend=-1))
        scores[form_idx[form_starts]] += np.add.reduceat(
            model.weights.take(ngram_hashes, axis=0), form_starts
        )
    is_candidate = model.writes[tokens.form_script]
    return np.where(
        is_candidate,
        scores,
        np.float32(_EXCLUDED_SCORE) * is_candidate.any(axis=1, keepdims=True),
    )


def _predict(
    texts: pa.Array,
    script_table: np.ndarray,
    model: LanguageModel,
    switch_penalty: float,
) -> pa.Array:
    if not model.languages:
        texts = pa.nulls(len(texts), pa.string())
        model = LanguageModel(
            [UNDETERMINED],
            np.zeros((_NUM_NGRAM_BUCKETS, 1), np.float32),
            np.ones((_NUM_SCRIPTS, 1), bool),
        )
    tokens = _tokenize(texts, script_table)
    scores = _score_word_forms(tokens, model).take(tokens.form, axis=0)
    labels = viterbi(
        scores.copy(), np.bincount(tokens.text, minlength=len(texts)), switch_penalty
    )

    boundaries = np.flatnonzero(
        np.diff(labels, prepend=-1, append=-1)
        | np.diff(tokens.text, prepend=-1, append=-1)
    )
    span_starts = boundaries[:-1]
    span_ends = boundaries[1:] - 1
    text_idx = tokens.text[span_starts]
    span_labels = labels[span_starts]
    letter_counts = np.add.reduceat(
        tokens.length * model.writes[tokens.form_script[tokens.form], labels],
        span_starts,
    )
    span_scores = np.add.reduceat(scores, span_starts).astype(np.float64)
    likelihoods = np.exp(span_scores - span_scores.max(axis=1, keepdims=True))
    language_scores = np.zeros((len(texts), len(model.languages)))
    np.add.at(
        language_scores,
        (text_idx, span_labels),
        letter_counts
        * (
            likelihoods[np.arange(len(span_labels)), span_labels]
            / likelihoods.sum(axis=1)
        ),
    )
    total_letters = np.bincount(
        text_idx, np.add.reduceat(tokens.length, span_starts), len(texts)
    )

    language_codes = pa.array([*model.languages, UNDETERMINED])
    spans = [
        tokens.start[span_starts],
        tokens.start[span_ends] + tokens.length[span_ends],
        language_codes.take(span_labels),
    ]
    fields = {
        "lang_pred": language_codes.take(
            np.where(
                total_letters > 0, language_scores.argmax(axis=1), len(model.languages)
            )
        ),
        "score": language_scores.max(axis=1) / np.maximum(total_letters, 1),
        "spans": pa.ListArray.from_arrays(
            np.searchsorted(text_idx, np.arange(len(texts) + 1)),
            pa.StructArray.from_arrays(spans, ["start", "end", "lang"]),
        ),
    }
    return pa.StructArray.from_arrays(fields.values(), list(fields))
