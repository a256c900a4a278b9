"""Pack documents into fixed-length training sequences, preserving document order.

The token ids of all documents form one stream, and dynamic programming chooses where to split it into windows. A
window's cost is its padding plus a penalty for the split at its end: zero between documents, low between sentences and
higher inside a sentence. The stream is first partitioned into shards of whole documents, each packed optimally and
independently. Sharding costs at most one partially filled window per shard.
"""

from array import array
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from jetwake.functions import exprs
from jetwake.llm.batches import split_batches
from jetwake.llm.shards import SHARD_BYTES, partition_into_shards
from jetwake.llm.tokenizing import EncodedBatch, broadcast_encoder

_CHUNK_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


@dataclass(frozen=True)
class TruncationPenalties:
    """Penalties for truncating a document, measured in padding tokens.

    A sentence may be split every ``stride`` tokens, so long sentences neither waste nor overflow a window.
    """

    between_sentences: int = 16
    inside_sentence: int = 96
    stride: int = 64


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    window: int = 2048,
    penalties: TruncationPenalties = TruncationPenalties(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id`` and pack the tokens into sequences, returning one row per chunk.

    Each chunk has a ``doc_id``, a ``start`` and ``length`` within the document's ``doc_tokens`` tokens, a
    ``sequence_id`` and an ``offset`` within that sequence, and token ``ids`` as little-endian unsigned 32-bit integers.
    Sequence ids increase with ``doc_id`` and have gaps between shards.

    Null or empty text encodes to just ``end_id``, and long text spans as many sequences as needed. Every row is packed,
    including duplicates. Null document ids sort first, and equal ids are ordered by text. Ties between splits go to the
    later position. Empty input produces empty output. Other columns are ignored.
    """
    get_encoder = broadcast_encoder(
        documents.sparkSession, Path(tokenizer_file).read_text(encoding="utf-8"), end_id
    )
    texts = documents.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
    pack_shard = partial(
        _pack_shard, get_encoder=get_encoder, window=window, penalties=penalties
    )
    return partition_into_shards(texts, "doc_id", "text", shard_bytes).mapInArrow(
        pack_shard, _CHUNK_SCHEMA
    )


def build_padded_sequences(
    chunks: DataFrame, pad_id: int, window: int = 2048
) -> DataFrame:
    """Return ``n_tokens`` and ``ids`` per sequence, padding ``ids`` to ``window`` unless the count is a power of two."""
    sequences = chunks.groupBy("sequence_id").agg(
        *exprs(
            "sum(length) AS n_tokens",
            "listagg(ids) WITHIN GROUP (ORDER BY offset) AS ids",
        )
    )
    pad_length = f"int(if(bit_count(n_tokens) = 1, 0, {window} - n_tokens))"
    padding = f"unhex(repeat('{pad_id.to_bytes(4, 'little').hex()}', {pad_length}))"
    return sequences.withColumn("ids", expr(f"concat(ids, {padding})"))


def find_optimal_splits(
    positions: Sequence[int], penalties: Sequence[int], window: int
) -> list[int]:
    """Return the split positions that minimise padding plus penalties, including the first and last positions.

    A window from ``i`` to ``j`` costs ``window - (j - i) + penalty(j)``, so the best start for ``j`` is the position
    within one window of it that minimises ``cost(i) + i``. A monotonic queue provides that minimum in constant time.
    """
    queue = deque([(positions[0], positions[0], 0)])
    predecessors = array("q", [0]) * len(positions)
    for index in range(1, len(positions)):
        position = positions[index]
        while queue[0][1] < position - window:
            queue.popleft()
        min_score, _, predecessors[index] = queue[0]
        score = min_score + window + penalties[index]
        while queue and queue[-1][0] >= score:
            queue.pop()
        queue.append((score, position, index))

    split_indices = [len(positions) - 1]
    while split_indices[-1]:
        split_indices.append(predecessors[split_indices[-1]])
    return [positions[index] for index in reversed(split_indices)]


def _find_candidate_splits(
    encoded: EncodedBatch, window: int, penalties: TruncationPenalties
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate split positions in an encoded batch and the penalty for each."""
    costs = np.full(len(encoded.ids) + 1, -1, np.int32)
    costs[encoded.sentence_ends] = penalties.between_sentences
    costs[encoded.text_ends] = costs[0] = 0
    stride = min(penalties.stride, window)
    boundaries = np.flatnonzero(costs >= 0)
    for long_sentence in np.flatnonzero(np.diff(boundaries) > stride):
        costs[
            boundaries[long_sentence] + stride : boundaries[long_sentence + 1] : stride
        ] = penalties.inside_sentence
    positions = np.flatnonzero(costs >= 0)[1:]
    return positions, costs[positions]


def _pack_shard(
    batches, get_encoder, window: int, penalties: TruncationPenalties
) -> Iterator[pa.RecordBatch]:
    encoder = get_encoder()
    # Every sentence adds a candidate split, so use typed arrays to avoid storing a Python object for each.
    encoded_batches = []
    positions = array("q", [0])
    costs = array("i", [0])
    for batch in split_batches(batches, "text"):
        encoded = encoder.encode(batch["text"])
        batch_offset = positions[-1]
        # Copy the ids so that the text sharing the batch's memory can be freed.
        doc_ids = pa.concat_arrays([batch["doc_id"]])
        downcast = encoded._replace(
            ids=encoded.ids.astype(np.min_scalar_type(encoded.ids.max())),
            sentence_ends=None,
        )
        encoded_batches.append(
            (doc_ids, downcast, batch_offset, batch["shard"][0].as_py())
        )
        batch_positions, batch_costs = _find_candidate_splits(
            encoded, window, penalties
        )
        positions.frombytes(
            (batch_offset + batch_positions).astype(np.longlong).tobytes()
        )
        costs.frombytes(batch_costs.astype(np.intc).tobytes())

    splits = np.array(find_optimal_splits(positions, costs, window))
    for doc_ids, encoded, batch_offset, shard in encoded_batches:
        yield _build_chunk_batch(doc_ids, encoded, splits - batch_offset, shard << 32)


def _build_chunk_batch(
    doc_ids: pa.Array, encoded: EncodedBatch, splits: np.ndarray, first_sequence_id: int
) -> pa.RecordBatch:
    doc_offsets = np.concatenate([[0], encoded.text_ends])
    chunk_offsets = np.union1d(
        doc_offsets, splits[(splits > 0) & (splits < doc_offsets[-1])]
    )
    starts = chunk_offsets[:-1]
    doc_indices = np.searchsorted(doc_offsets, starts, side="right") - 1
    sequence_indices = np.searchsorted(splits, starts, side="right") - 1
    buffers = [
        None,
        pa.py_buffer((chunk_offsets * 4).astype(np.int32)),
        pa.py_buffer(encoded.ids.astype("<u4")),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts - doc_offsets[doc_indices],
            "length": np.diff(chunk_offsets),
            "doc_tokens": np.diff(doc_offsets)[doc_indices],
            "sequence_id": first_sequence_id + sequence_indices,
            "offset": starts - splits[sequence_indices],
            "ids": pa.Array.from_buffers(pa.binary(), len(starts), buffers),
        }
    )
