"""Compressed on-disk storage for token ids, with random access by document.

Short documents compress poorly on their own, so all documents share a zstandard dictionary trained on serialized id
arrays. A store is a directory containing:

- ``tokens-<shard>-<digest>.bin``: the dictionary's SHA-256, followed by one zstandard frame per document in ascending
  ``doc_id`` order. Frames contain little-endian 16-bit ids, or 32-bit ids if the vocabulary requires them.
- ``dictionary-<digest>.zdict``: the compression dictionary.
- ``index-<run>/``: a Parquet table with each document's ``file``, ``byte_offset``, ``byte_length``, ``n_tokens`` and
  ``start`` (its global token offset).
- ``manifest.json``: the dictionary and index names, the id dtype, and the dictionary and tokenizer hashes.
"""

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from jetwake.llm.batches import SLICE_BYTES, slice_by_bytes, split_batches
from jetwake.llm.outputs import (
    StagedFile,
    commit,
    new_table_name,
    open_file,
    read_manifest,
    get_uncommitted_folder,
)
from jetwake.llm.shards import SHARD_BYTES, partition_into_shards
from jetwake.llm.tokenizing import Encoder, broadcast_encoder
from jetwake.operators.lookup import Lookup
from jetwake.sources.files import Folder
from jetwake.sources.scratch import materialize

_INDEX_SCHEMA = "doc_id long, shard long, file string, byte_offset long, byte_length long, n_tokens long, start long"


class TokenStore:
    """Reader for a committed token store. Validates the dictionary checksum against the manifest when opened."""

    def __init__(self, spark: SparkSession, path: str):
        folder = Folder(spark, path)
        self.manifest = read_manifest(folder)
        self.index = spark.read.parquet(f"{folder.path}/{self.manifest['index']}")
        self._uri = folder.uri()
        with open_file(self._uri, self.manifest["dictionary"]) as file:
            self._dictionary = file.read()
        if (
            hashlib.sha256(self._dictionary).hexdigest()
            != self.manifest["dictionary_sha256"]
        ):
            raise ValueError(
                f"The dictionary in {path} is not the one that the store was written with"
            )

    def read(self, condition: str = "true") -> DataFrame:
        """Read each document's ``doc_id``, ``start`` and ``ids`` (packed little-endian unsigned 32-bit integers).

        ``condition`` filters the index, e.g. ``doc_id = 7``, so only the frames of matching documents are read.
        """
        entries = (
            self.index.filter(condition)
            .repartition("file")
            .sortWithinPartitions("file", "byte_offset")
        )
        read_partition = partial(
            _read_frames,
            uri=self._uri,
            dictionary=self._dictionary,
            id_type=self.manifest["id_type"],
        )
        return entries.mapInArrow(read_partition, "doc_id long, start long, ids binary")


def write_token_store(
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    dictionary_bytes: int = 112 * 1024,
    sample_bytes: int = 8 * 2**20,
    level: int = 3,
    shard_bytes: int = SHARD_BYTES,
) -> TokenStore:
    """Tokenize each ``text``, append ``end_id``, and write the token ids in ascending ``doc_id`` order.

    The dictionary is trained on a hash-based sample of whole documents, totalling at most ``sample_bytes`` of text. The
    sample affects only the compression ratio; if it is too small to train on, the dictionary is empty.

    Null or empty text is stored as just ``end_id``, and long text is not truncated. Duplicate rows are preserved. Null
    document ids sort first, and ties are broken by text. Empty input produces an empty store. Other columns are
    ignored.
    """
    spark = documents.sparkSession
    folder = get_uncommitted_folder(spark, path)
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    id_type = (
        "<u2"
        if max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()) < 2**16
        else "<u4"
    )
    get_encoder = broadcast_encoder(spark, tokenizer_json, end_id)
    texts = documents.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")

    encoder = Encoder(tokenizer_json, end_id)
    sampled_texts = _sample_texts(texts, sample_bytes)
    samples = (
        ids
        for batch_slice in slice_by_bytes(sampled_texts)
        for ids in encoder.encode(sampled_texts[batch_slice]).per_text()
    )
    dictionary = _train_dictionary(
        [ids.astype(id_type).tobytes() for ids in samples], dictionary_bytes, level
    )
    dictionary_file = StagedFile(folder.uri())
    dictionary_file.append(dictionary)
    dictionary_name = dictionary_file.publish("dictionary", ".zdict")

    write_partition = partial(
        _write_shard,
        uri=folder.uri(),
        get_encoder=get_encoder,
        dictionary=dictionary,
        id_type=id_type,
        level=level,
    )
    entries = materialize(
        partition_into_shards(texts, "doc_id", "text", shard_bytes).mapInArrow(
            write_partition, _INDEX_SCHEMA
        )
    )
    index_name = new_table_name("index")
    _to_global_offsets(entries).write.parquet(f"{folder.path}/{index_name}")
    commit(
        folder,
        index=index_name,
        dictionary=dictionary_name,
        dictionary_sha256=dictionary_file.digest.hexdigest(),
        tokenizer_sha256=hashlib.sha256(tokenizer_json.encode()).hexdigest(),
        id_type=id_type,
        end_id=end_id,
    )
    return TokenStore(spark, path)


def _sample_texts(texts: DataFrame, max_bytes: int) -> pa.Array:
    """Sample whole texts in hash order, up to ``max_bytes``. A prefilter limits the sort to about twice that size."""
    hashed = texts.selectExpr(
        "text", "octet_length(text) AS bytes", "xxhash64(doc_id, text) AS lot"
    )
    eligible = hashed.filter(f"bytes BETWEEN 1 AND {max_bytes}")
    fraction = 2 * max_bytes / (eligible.selectExpr("sum(bytes)").first()[0] or 1)
    candidates = eligible.filter(f"lot / {2**64}D + 0.5 <= {fraction}D").distinct()
    sampled = candidates.selectExpr(
        "*", "sum(bytes) OVER (ORDER BY lot) AS so_far"
    ).filter(f"so_far <= {max_bytes}")
    return sampled.orderBy("lot").toArrow()["text"].combine_chunks()


def _train_dictionary(samples: list[bytes], dictionary_bytes: int, level: int) -> bytes:
    try:
        return zstandard.train_dictionary(
            dictionary_bytes, samples, k=256, d=6, level=level
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _to_global_offsets(entries: DataFrame) -> DataFrame:
    """Convert shard-local ``start`` offsets to global ones. The unpartitioned window has only one row per shard."""
    shard_totals = entries.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    shard_offsets = shard_totals.selectExpr(
        "shard", "sum(total) OVER (ORDER BY shard) - total AS base"
    )
    return (
        Lookup(shard_offsets, ["shard"])
        .join(entries)
        .selectExpr("* EXCEPT (shard, base, start)", "base + start AS start")
    )


def _write_shard(
    batches, uri: str, get_encoder, dictionary: bytes, id_type: str, level: int
):
    compressor = zstandard.ZstdCompressor(
        level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
    )
    encoder = get_encoder()
    for shard, shard_batches in groupby(
        split_batches(batches, "text"), lambda batch: batch["shard"][0].as_py()
    ):
        file = StagedFile(uri)
        file.append(hashlib.sha256(dictionary).digest())
        doc_ids, frame_metadata = [], []
        for batch in shard_batches:
            doc_ids += batch["doc_id"].to_pylist()
            for ids in encoder.encode(batch["text"]).per_text():
                frame = compressor.compress(ids.astype(id_type).tobytes())
                frame_metadata.append((file.append(frame), len(frame), len(ids)))
        offsets, lengths, token_counts = np.array(frame_metadata, np.int64).T
        yield pa.record_batch(
            {
                "doc_id": pa.array(doc_ids, pa.int64()),
                "shard": pa.repeat(shard, len(frame_metadata)),
                "file": pa.repeat(
                    file.publish(f"tokens-{shard:07d}", ".bin"), len(frame_metadata)
                ),
                "byte_offset": offsets,
                "byte_length": lengths,
                "n_tokens": token_counts,
                "start": np.cumsum(token_counts) - token_counts,
            }
        )


def _read_frames(
    batches, uri: str, dictionary: bytes, id_type: str
) -> Iterator[pa.RecordBatch]:
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    expected_header = hashlib.sha256(dictionary).digest()
    schema = pa.schema({"doc_id": pa.int64(), "start": pa.int64(), "ids": pa.binary()})
    for file_name, entries in groupby(
        (entry for batch in batches for entry in batch.to_pylist()), itemgetter("file")
    ):
        with open_file(uri, file_name) as file:
            if file.read(len(expected_header)) != expected_header:
                raise ValueError(f"{file_name} was compressed with another dictionary")
            # Coalesce nearby frames into a single range read.
            for _, range_entries in groupby(
                entries, lambda entry: 4 * entry["start"] // SLICE_BYTES
            ):
                range_entries = list(range_entries)
                range_start = range_entries[0]["byte_offset"]
                buffer = file.read_at(
                    range_entries[-1]["byte_offset"]
                    + range_entries[-1]["byte_length"]
                    - range_start,
                    range_start,
                )
                for entry in range_entries:
                    offset = entry["byte_offset"] - range_start
                    serialized = decompressor.decompress(
                        buffer[offset : offset + entry["byte_length"]]
                    )
                    entry["ids"] = (
                        np.frombuffer(serialized, id_type).astype("<u4").tobytes()
                    )
                yield pa.RecordBatch.from_pylist(range_entries, schema)
