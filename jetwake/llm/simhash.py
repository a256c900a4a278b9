"""Detect near-duplicate documents with SimHash and the generalised pigeonhole principle.

If the 64 bits are split into ``m`` partitions whose thresholds sum to ``d - m + 1``, any two fingerprints within
Hamming distance ``d`` are within the threshold of at least one partition; a threshold of -1 skips that partition (Qin
et al., "GPH: Similarity Search in Hamming Space", 2018). Correlated bits are grouped to confine bucket skew to fewer
partitions. Thresholds are then allocated per fingerprint to minimise its expected candidates. The estimates affect only
performance: every matching pair is found.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, repeat
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from jetwake.functions import exprs
from jetwake.llm.components import find_component_roots
from jetwake.llm.documents import KEY_COLUMNS, ROW_KEY, anti_join_on_row_key
from jetwake.llm.expressions import long_array
from jetwake.llm.tiles import TILE_SIDE, assign_tiles, build_verified_edges
from jetwake.operators.lookup import Lookup
from jetwake.sources.scratch import materialize

BITS = 64
_SEED = 42
_HASHES_PER_BATCH = 2**15
_HISTOGRAM_BITS = 11
# Relative cost of a probe: each probe shuffles a row, while a candidate needs only one XOR within a task.
_CANDIDATES_PER_PROBE = 16


class BitPartition(NamedTuple):
    """A subset of bit positions and the distribution of fingerprints over them.

    ``pieces`` splits the bits into sub-partitions. For each one, ``shares[value, d]`` is the fraction of fingerprints
    whose bits in that sub-partition are at Hamming distance exactly ``d`` from ``value``.
    """

    bits: list[int]
    pieces: list[np.ndarray]
    shares: list[np.ndarray]


def cluster_by_simhash(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id`` (the smallest id in its cluster).

    Words are split on ASCII whitespace, and only A-Z are lowercased. A fingerprint bit is set if it is set in more than
    half of the shingles' XXH64 hashes, so ties give 0. Text shorter than ``shingle_words`` forms a single shingle, and
    long text is not truncated. Null or blank text has fingerprint 0 and is matched like any other.

    Duplicate rows are preserved, and rows with the same id belong to the same component. Rows with a null id match
    nothing and have a null component. Empty input returns no rows. Other columns are ignored.
    """
    return hamming_components(
        _fingerprint_documents(documents, shingle_words), max_distance
    ).drop(*ROW_KEY)


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the rows with the smallest ``doc_id`` in each ``cluster_by_simhash`` cluster, preserving all columns.

    Rows with a null id are kept.
    """
    clusters = hamming_components(
        _fingerprint_documents(documents, shingle_words), max_distance
    )
    return anti_join_on_row_key(documents, clusters.filter("doc_id != component_id"))


def hamming_components(
    rows: DataFrame, max_distance: int, tile_side: int = TILE_SIDE
) -> DataFrame:
    """Add ``component_id`` to rows with ``doc_id`` and ``fingerprint``, searching each distinct fingerprint once."""
    rows = materialize(rows)
    fingerprints = materialize(
        rows.filter("doc_id IS NOT NULL")
        .groupBy("fingerprint")
        .agg(*exprs("bigint(min(doc_id)) AS id", "count(*) AS weight"))
    )
    tiles = assign_tiles(
        _build_entries_and_probes(fingerprints, max_distance), tile_side
    )
    roots = find_component_roots(
        build_verified_edges(
            tiles, partial(_make_hamming_verifier, max_distance=max_distance)
        )
    )
    duplicate_roots = (
        roots.join(fingerprints.withColumnRenamed("id", "node"), how="left")
        .filter("root IS NOT NULL OR weight > 1")
        .selectExpr("fingerprint", "nvl(root, node) AS root")
    )
    return (
        Lookup(duplicate_roots, ["fingerprint"])
        .join(rows, spread_by=["doc_id"], how="left")
        .selectExpr(
            *rows.columns, "nvl2(doc_id, nvl(root, doc_id), NULL) AS component_id"
        )
    )


def partition_correlated_bits(
    cooccurrence: np.ndarray, total: int, count: int
) -> list[list[int]]:
    """Split the bits into ``count`` equal-width partitions by greedily grouping the most correlated bits.

    ``cooccurrence[i, j]`` is the number of fingerprints, out of ``total``, with both bits set.
    """
    joint_prob = cooccurrence / max(total, 1)
    covariance = joint_prob - np.outer(joint_prob.diagonal(), joint_prob.diagonal())
    stddev = np.sqrt(covariance.diagonal().clip(1e-12))
    correlation = np.abs(covariance) / np.outer(stddev, stddev)
    np.fill_diagonal(correlation, 0)
    unassigned, partitions = list(range(BITS)), []
    for width in map(len, np.array_split(unassigned, count)):
        selected = []
        while len(selected) < width:
            selected.append(
                unassigned.pop(
                    correlation[np.ix_(unassigned, selected or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        partitions.append(selected)
    return partitions


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the minimum-cost thresholds for each fingerprint, given ``costs[fingerprint, partition, threshold + 1]``.

    The pigeonhole principle requires ``d + 1`` units in total, where each partition uses ``threshold + 1`` units.
    """
    num_fingerprints, num_partitions, num_options = costs.shape
    min_costs, backpointers = costs[:, 0], []
    for partition in range(1, num_partitions):
        total_costs = np.full((num_fingerprints, num_options, num_options), np.inf)
        for units in range(num_options):
            total_costs[:, units:, units] = (
                min_costs[:, : num_options - units] + costs[:, partition, units, None]
            )
        min_costs = total_costs.min(axis=2)
        backpointers.append(total_costs.argmin(axis=2))

    remaining = np.full(num_fingerprints, num_options - 1)
    allocations = []
    for best_units in reversed(backpointers):
        allocations.append(best_units[np.arange(num_fingerprints), remaining])
        remaining = remaining - allocations[-1]
    return np.column_stack([remaining, *reversed(allocations)]) - 1


def _fingerprint_documents(documents: DataFrame, shingle_words: int) -> DataFrame:
    @arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(text.as_py() or b"", shingle_words) for text in texts],
            pa.int64(),
        )

    text_bytes = col("text").cast("binary")
    return documents.select(
        "doc_id", *exprs(*KEY_COLUMNS), simhash_udf(text_bytes).alias("fingerprint")
    )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_BATCH):
        bit_counts += _unpack_bits(hashes[start : start + _HASHES_PER_BATCH]).sum(
            axis=0, dtype=np.uint16
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little"),
        "little",
        signed=True,
    )


def _unpack_bits(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(values.view(np.uint8), bitorder="little").reshape(-1, BITS)


def _pack_bits(bits: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return bits[:, positions] @ (1 << np.arange(len(positions)))


def _count_probes(width: int, threshold: int) -> int:
    return sum(comb(width, distance) for distance in range(threshold + 1))


def _partition_count(total: int, max_distance: int) -> int:
    """Return the partition count with the lowest estimated cost. Larger inputs favour fewer, wider partitions."""

    def estimate_cost(count: int) -> float:
        width = BITS // count
        allocations = map(len, np.array_split(range(max_distance + 1), count))
        return sum(_count_probes(width, units - 1) for units in allocations) * (
            _CANDIDATES_PER_PROBE + total / 2**width
        )

    return min(range(2, max(max_distance, 2) + 1), key=estimate_cost)


def _sum_bit_counts(fingerprints: DataFrame, count_fn, size: int) -> np.ndarray:
    """Apply ``count_fn`` to each batch's bit matrix and sum the resulting ``size`` counts across all batches."""

    def aggregate_partition(batches) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            counts += (
                count_fn(_unpack_bits(batch["fingerprint"].to_numpy()))
                .astype(np.int64)
                .ravel()
            )
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    cell_counts = (
        fingerprints.select("fingerprint")
        .mapInArrow(aggregate_partition, "cell long, count long")
        .groupBy("cell")
        .sum("count")
    )
    cell, count = cell_counts.toArrow().columns
    return np.bincount(cell.to_numpy(), count.to_numpy(), size)


def _build_bit_partitions(
    fingerprints: DataFrame, total: int, max_distance: int
) -> list[BitPartition]:
    cooccurrence = _sum_bit_counts(
        fingerprints, lambda bits: bits.T.astype(float) @ bits, BITS**2
    ).reshape(BITS, BITS)
    bit_groups = partition_correlated_bits(
        cooccurrence, total, _partition_count(total, max_distance)
    )
    pieces_by_group = [
        np.array_split(bits, -(-len(bits) // _HISTOGRAM_BITS)) for bits in bit_groups
    ]
    all_pieces = [piece for pieces in pieces_by_group for piece in pieces]
    values = np.arange(2**_HISTOGRAM_BITS, dtype=np.uint16)

    def compute_histograms(bits: np.ndarray) -> np.ndarray:
        return np.stack(
            [
                np.bincount(_pack_bits(bits, piece), minlength=len(values))
                for piece in all_pieces
            ]
        )

    counts = _sum_bit_counts(
        fingerprints, compute_histograms, len(all_pieces) * len(values)
    ).reshape(-1, len(values))
    distances = np.bitwise_count(values[:, None] ^ values)
    distributions = iter(
        np.stack([counts @ (distances == d) for d in range(max_distance + 1)], axis=2)
        / max(total, 1)
    )
    return [
        BitPartition(bits, pieces, [next(distributions) for _ in pieces])
        for bits, pieces in zip(bit_groups, pieces_by_group)
    ]


def _estimate_threshold_costs(
    bits: np.ndarray, partition: BitPartition, total: int
) -> np.ndarray:
    """Estimate candidate plus probe cost for each threshold from -1 up, assuming independent sub-partitions."""

    def convolve(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [
                (left[:, : d + 1] * right[:, d::-1]).sum(axis=1)
                for d in range(left.shape[1])
            ]
        )

    distributions = (
        fractions[_pack_bits(bits, piece)]
        for piece, fractions in zip(partition.pieces, partition.shares)
    )
    expected_candidates = total * reduce(convolve, distributions).cumsum(axis=1)
    probe_counts = np.array(
        [
            _count_probes(len(partition.bits), threshold)
            for threshold in range(expected_candidates.shape[1])
        ]
    )
    return np.pad(
        expected_candidates + _CANDIDATES_PER_PROBE * probe_counts, ((0, 0), (1, 0))
    )


def _build_bitmask(bits) -> int:
    return sum(-(1 << bit) if bit == BITS - 1 else 1 << bit for bit in bits)


def _build_entries_and_probes(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Emit one index entry per fingerprint and bit partition, plus a probe for each value within its threshold."""
    total = fingerprints.count()
    partitions = _build_bit_partitions(fingerprints, total, max_distance)

    @arrow_udf("array<bigint>")
    def thresholds_udf(fingerprint_batch: pa.Array) -> pa.Array:
        bits = _unpack_bits(fingerprint_batch.to_numpy())
        thresholds = allocate_thresholds(
            np.stack(
                [
                    _estimate_threshold_costs(bits, partition, total)
                    for partition in partitions
                ],
                axis=1,
            )
        )
        return pa.FixedSizeListArray.from_arrays(
            thresholds.ravel(), len(partitions)
        ).cast(pa.list_(pa.int64()))

    with_thresholds = materialize(
        fingerprints.withColumn("thresholds", thresholds_udf("fingerprint"))
    )
    max_threshold = with_thresholds.selectExpr(
        "nvl(max(array_max(thresholds)), 0)"
    ).first()[0]
    partition_dfs = []
    for partition_idx, (bits, _, _) in enumerate(partitions):
        flip_masks = long_array(
            _build_bitmask(flipped)
            for distance in range(max_threshold + 1)
            for flipped in combinations(bits, distance)
        )
        probe_counts = long_array(
            _count_probes(len(bits), threshold)
            for threshold in range(-1, max_threshold + 1)
        )
        probe_masks = f"slice({flip_masks}, 1, int({probe_counts}[int(thresholds[{partition_idx}] + 1)]))"
        exploded = with_thresholds.selectExpr(
            "*", f"posexplode(array_prepend({probe_masks}, 0L)) AS (visit, flip)"
        )
        bucket_expr = f"xxhash64({partition_idx}, (fingerprint & {_build_bitmask(bits)}L) ^ flip) AS bucket"
        partition_dfs.append(
            exploded.selectExpr(
                bucket_expr, "visit > 0 AS probing", "id", "fingerprint", "weight"
            )
        )
    return reduce(DataFrame.union, partition_dfs)


def _make_hamming_verifier(tiles: pa.Table, max_distance: int):
    fingerprints = tiles["fingerprint"].to_numpy().view(np.uint64)
    return (
        lambda probes, entries: np.bitwise_count(
            fingerprints[probes, None] ^ fingerprints[entries]
        )
        <= max_distance
    )
