"""Tests for sequence packing: optimal split points and lossless token ID round trips."""

import random
import tracemalloc
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from jetwake.llm.packing import (
    TruncationPenalties,
    _pack_shard,
    find_optimal_splits,
    pack_documents,
    build_padded_sequences,
)
from jetwake.llm.tokenizing import Encoder
from tests.llm.corpus import random_text, table, tokenizer_file

TOKENIZER = tokenizer_file("word_bpe_49k.json")


def deserialize_token_ids(serialized: bytes) -> list[int]:
    return np.frombuffer(serialized, "<u4").tolist()


def test_splits_minimize_total_cost():
    rng = random.Random(19)
    for _ in range(200):
        positions = np.cumsum([0, *(rng.randint(1, 20) for _ in range(30))]).tolist()
        penalties = {position: rng.choice([0, 3, 30]) for position in positions}
        min_costs = {0: 0}
        for end in positions[1:]:
            min_costs[end] = penalties[end] + min(
                cost + 20 - (end - start)
                for start, cost in min_costs.items()
                if end - start <= 20
            )
        splits = find_optimal_splits(positions, list(penalties.values()), 20)
        assert (
            splits[0] == 0
            and splits[-1] == positions[-1]
            and max(np.diff(splits)) <= 20
        )
        assert (
            sum(20 - (end - start) + penalties[end] for start, end in pairwise(splits))
            == min_costs[positions[-1]]
        )


def test_shard_peak_memory_per_candidate_split_is_bounded():
    encoder = Encoder(Tokenizer.from_file(TOKENIZER).to_str(), 1)
    batches = [
        pa.record_batch({"doc_id": [doc_id], "text": ["a. " * 2000], "shard": [0]})
        for doc_id in range(50)
    ]
    list(_pack_shard(batches[:1], lambda: encoder, 2048, TruncationPenalties()))
    tracemalloc.start()
    try:
        next(_pack_shard(batches, lambda: encoder, 2048, TruncationPenalties()))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 36 * 50 * 2000


def test_packs_every_token_once_in_order_with_little_padding(spark):
    rng = random.Random(20)
    tokenizer = Tokenizer.from_file(TOKENIZER)
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (4, random_text(rng, 8000)),
    ]
    rows += [
        (n, ". ".join(random_text(rng, 6) for _ in range(rng.randint(1, 60))))
        for n in range(10, 300)
    ]
    chunks_df = pack_documents(
        table(spark, rows[::-1]), TOKENIZER, 1, 512, shard_bytes=150_000
    ).orderBy("sequence_id", "offset")

    documents, sequence_lengths = [], {}
    for chunk in chunks_df.collect():
        if not chunk.start:
            documents.append((chunk.doc_id, chunk.doc_tokens, []))
        assert (chunk.start, chunk.offset) == (
            len(documents[-1][2]),
            sequence_lengths.get(chunk.sequence_id, 0),
        )
        documents[-1][2].extend(deserialize_token_ids(chunk.ids))
        sequence_lengths[chunk.sequence_id] = chunk.offset + chunk.length
    expected = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids + [1])
        for doc_id, text in rows
    ]
    assert documents == [(doc_id, len(ids), ids) for doc_id, ids in expected]
    assert max(sequence_lengths.values()) <= 512 and sum(
        sequence_lengths.values()
    ) >= 0.96 * 512 * len(sequence_lengths)
    assert len({sequence_id >> 32 for sequence_id in sequence_lengths}) > 2


def test_splits_prefer_document_then_sentence_boundaries(spark):
    rows = [(1, "a b c d e f"), (2, "a b c d. e f g h i."), (3, "a b c d e f g")]
    chunks_df = pack_documents(
        table(spark, rows),
        TOKENIZER,
        1,
        8,
        TruncationPenalties(between_sentences=2, inside_sentence=20, stride=1),
    )
    actual = chunks_df.select("sequence_id", "doc_id", "start", "length").collect()
    assert actual == [(0, 1, 0, 7), (1, 2, 0, 5), (2, 2, 5, 7), (3, 3, 0, 8)]


def test_pads_sequences_unless_length_is_power_of_two(spark):
    chunks = [(0, 2, [7]), (0, 0, [5, 6]), (1, 0, [5, 6, 7, 8])]
    rows = [
        (sequence_id, offset, len(ids), np.array(ids, "<u4").tobytes())
        for sequence_id, offset, ids in chunks
    ]
    schema = "sequence_id long, offset long, length long, ids binary"
    sequences_df = build_padded_sequences(
        spark.createDataFrame(rows, schema), pad_id=300, window=6
    )
    assert [
        deserialize_token_ids(row.ids) for row in sorted(sequences_df.collect())
    ] == [[5, 6, 7, 300, 300, 300], [5, 6, 7, 8]]


def test_handles_empty_input(spark):
    assert pack_documents(table(spark, []), TOKENIZER, 1).collect() == []
