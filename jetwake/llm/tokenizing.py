"""Tokenize text within a Spark task, caching token ids per word to avoid repeated tokenizer calls.

Byte-level and word-level BPE never merge across the start of whitespace or between a letter and a punctuation mark.
Texts are split at these boundaries, and the token ids of each segment are cached and concatenated. The result matches
tokenizing the full text and is several times faster.
"""

import os
import string
from array import array
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

_WORD_CACHE_SCHEMA = pa.schema({"word": pa.large_string(), "ids": pa.large_binary()})
_MEMO_BYTES = 24 * 2**20
_WORDS_PER_CALL = 256
_PROBE_TEXT = "It's one, two.  Three!?\n\n 4.5 café \u00a0 x\ty: (z); 世界 end. "


def _build_byte_mask(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


_SPACE = _build_byte_mask(" \n")
_LETTER = _build_byte_mask(string.ascii_letters)
_PUNCTUATION = _build_byte_mask(".,;:!?")
_FULL_STOP = _build_byte_mask(".!?")


class EncodedBatch(NamedTuple):
    """Concatenated token ids for a batch of texts, with exclusive end offsets for each text and sentence."""

    ids: np.ndarray
    text_ends: np.ndarray
    sentence_ends: np.ndarray

    def per_text(self) -> list[np.ndarray]:
        """Split the token ids into one array per text."""
        return np.split(self.ids, self.text_ends[:-1])


class Encoder:
    """Encodes text without special tokens, truncation or padding, and appends ``end_id`` to each text.

    ``tokenizer_json`` is the content of a ``tokenizers`` JSON file. If word-by-word and full-text encoding differ on a
    probe text, the encoder falls back to full-text encoding and reports no sentence boundaries.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        # A task has one core, but by default the library starts a thread, with its own cache, per machine core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self._memo = _WORD_CACHE_SCHEMA.empty_table()
        self._uses = np.zeros(0, np.uint32)
        self._by_words = True
        expected_ids = self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        self._by_words = (
            self.encode(pa.array([_PROBE_TEXT])).ids[:-1].tolist() == expected_ids
        )

    def encode(self, texts: pa.Array) -> EncodedBatch:
        """Encode texts as little-endian unsigned 32-bit token ids. Null text is treated as empty."""
        texts = texts.fill_null("").cast(pa.large_string())
        offsets, data = _get_offsets_and_data(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        if self._by_words:
            is_boundary[_find_word_starts(data)] = True
        boundaries = np.flatnonzero(is_boundary)

        segments = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        segments = segments.dictionary_encode()
        id_offsets, id_bytes = _get_offsets_and_data(
            self._ids_of(segments.dictionary).take(segments.indices)
        )
        text_ends = id_offsets[np.searchsorted(boundaries, offsets[1:])] // 4

        split_points = boundaries[1:-1]
        sentence_ends = (
            id_offsets[1:-1][
                _FULL_STOP[data[split_points - 1]] | (data[split_points] == ord("\n"))
            ]
            // 4
        )
        return EncodedBatch(
            np.insert(id_bytes.view(np.uint32), text_ends, self._end_id).astype(
                "<u4", copy=False
            ),
            text_ends + np.arange(1, len(text_ends) + 1),
            sentence_ends + np.searchsorted(text_ends, sentence_ends, side="right"),
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if self._memo.nbytes > _MEMO_BYTES:
            self._forget_rare_words()
        word_indices = pc.index_in(self._memo["word"], words)
        self._uses += word_indices.is_valid().to_numpy()
        hit_indices = word_indices.drop_null().to_numpy()
        cached_ids = self._memo["ids"].filter(word_indices.is_valid())
        miss_indices = np.setdiff1d(
            np.arange(len(words)), hit_indices, assume_unique=True
        )
        new_words, new_ids = words.take(miss_indices), []
        for start in range(0, len(new_words), _WORDS_PER_CALL):
            batch = (
                new_words[start : start + _WORDS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            new_ids += [array("I", encoding.ids).tobytes() for encoding in encodings]
        new_entries = pa.table([new_words, new_ids], schema=_WORD_CACHE_SCHEMA)
        self._memo = pa.concat_tables([self._memo, new_entries])
        self._uses = np.pad(self._uses, (0, len(new_words)))
        all_ids = pa.concat_arrays([*cached_ids.chunks, *new_entries["ids"].chunks])
        return all_ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _forget_rare_words(self) -> None:
        """Shrink the cache to half its limit by repeatedly evicting words with no hits and halving other hit counts."""
        while self._memo.nbytes > _MEMO_BYTES // 2:
            has_hits = self._uses > 0
            self._memo, self._uses = (
                self._memo.filter(has_hits),
                self._uses[has_hits] // 2,
            )


def broadcast_encoder(
    spark: SparkSession, tokenizer_json: str, end_id: int
) -> Callable[[], Encoder]:
    """Return a function that tasks call to get their worker's encoder, so the word cache is reused across shards.

    The encoder is cached in a broadcast variable, which a worker retains only while its tasks keep using it.
    """
    return partial(
        _get_cached_encoder,
        spark.sparkContext.broadcast({"arguments": (tokenizer_json, end_id)}),
    )


def _get_cached_encoder(shared: Broadcast) -> Encoder:
    if "encoder" not in shared.value:
        shared.value["encoder"] = Encoder(*shared.value["arguments"])
    return shared.value["encoder"]


def _get_offsets_and_data(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets, rebased to zero, and the data bytes of an Arrow large string or large binary array."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return the UTF-8 byte offsets where a whitespace run starts or a punctuation mark follows a letter."""
    offsets = np.flatnonzero(data[3:] < ord("A")) + 3
    current = data[offsets]
    prev = data[offsets - 1]
    third_prev = data[offsets - 3]
    # Non-ASCII whitespace is encoded as two bytes with lead byte 0xC2, or three bytes with lead byte 0xE1 to 0xE3.
    maybe_after_space = (
        (prev <= ord(" "))
        | (data[offsets - 2] == 0xC2)
        | ((third_prev >= 0xE1) & (third_prev <= 0xE3))
    )
    return offsets[
        (_SPACE[current] & ~maybe_after_space) | (_PUNCTUATION[current] & _LETTER[prev])
    ]
