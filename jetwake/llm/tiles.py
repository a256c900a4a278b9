"""Verify candidate pairs from a hash index without materialising a row per pair.

The index stores *entries* in buckets, and *probes* query those buckets. Each bucket's probes and entries are split into
blocks, and each (probe block, entry block) pair forms a tile of bounded size. This distributes skewed buckets across
the cluster while comparing each probe with each entry exactly once. A task evaluates a tile as one matrix operation and
reduces the matching edges to a count and a local component root per node.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from jetwake.functions import exprs
from jetwake.operators.lookup import Lookup

TILE_SIDE = 1024
_MIN_TILE_SIDE = 64
_MAX_BUFFERED_EDGES = 500_000

# Takes a table of complete tiles and returns a function mapping a tile's probe and entry slices to a match matrix.
Verifier = Callable[[pa.Table], Callable[[slice, slice], np.ndarray]]


def assign_tiles(df: DataFrame, max_tile_side: int = TILE_SIDE) -> DataFrame:
    """Replicate rows with ``bucket``, ``id`` and ``probing`` to each of their tiles, replacing ``bucket`` by ``tile``.

    Probes only match entries with larger ids, so buckets with no such pair are dropped. The tile side scales with the
    square root of the bucket size, which parallelises moderately large buckets and limits replication in huge ones.
    """
    tile_side_expr = (
        f"least(greatest(4 * sqrt(count(*) / 2), {_MIN_TILE_SIDE}), {max_tile_side})"
    )
    block_counts = df.groupBy("bucket").agg(
        *exprs(
            f"ceil(count_if(probing) / {tile_side_expr}) AS probe_blocks",
            f"ceil(count_if(NOT probing) / {tile_side_expr}) AS entry_blocks",
            "min(id) FILTER (WHERE probing) < max(id) FILTER (WHERE NOT probing) AS has_pairs",
        )
    )
    return (
        Lookup(block_counts.filter("has_pairs").drop("has_pairs"), ["bucket"])
        .join(df, spread_by=["id"])
        .selectExpr(
            "* EXCEPT (probe_blocks, entry_blocks)",
            "pmod(xxhash64(id), if(probing, probe_blocks, entry_blocks)) AS own",
            "explode(sequence(0L, if(probing, entry_blocks, probe_blocks) - 1)) AS other",
        )
        .selectExpr(
            "* EXCEPT (bucket, own, other)",
            "if(probing, xxhash64(bucket, own, other), xxhash64(bucket, other, own)) AS tile",
        )
    )


def build_verified_edges(tiles: DataFrame, verifier: Verifier) -> DataFrame:
    """Return edges (``node``, ``neighbour``, ``linked``) with the same connected components as the matching pairs.

    ``tiles`` must have a ``weight`` column. Summing ``linked`` per node gives the total weight of its matches across
    all tiles.
    """
    sorted_tiles = tiles.repartition("tile").sortWithinPartitions("tile", "probing")
    return sorted_tiles.mapInArrow(
        partial(_verify_tiles, verifier=verifier),
        "node long, neighbour long, linked long",
    )


def _iter_complete_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    pending_batches = []
    for batch in batches:
        table = pa.Table.from_batches([*pending_batches, batch])
        tile_ids = table["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tile_ids, tile_ids[-1]))
        if last_tile_start:
            yield table.slice(0, last_tile_start)
        pending_batches = table.slice(last_tile_start).to_batches()
    if pending_batches:
        yield pa.Table.from_batches(pending_batches)


def _verify_tiles(
    batches: Iterable[pa.RecordBatch], verifier: Verifier
) -> Iterator[pa.RecordBatch]:
    for table in _iter_complete_tiles(batches):
        ids, weights, is_probe = (
            table[column].to_numpy() for column in ("id", "weight", "probing")
        )
        tile_starts = np.unique(table["tile"].to_numpy(), return_index=True)[1]
        tile_ends = np.append(tile_starts[1:], len(ids))
        probe_starts = tile_ends - np.add.reduceat(
            is_probe, tile_starts, dtype=np.int64
        )
        match_fn = verifier(table)
        pairs = []
        num_buffered = 0
        for start, probe_start, end in zip(
            tile_starts.tolist(), probe_starts.tolist(), tile_ends.tolist()
        ):
            probe_indices, entry_indices = match_fn(
                slice(probe_start, end), slice(start, probe_start)
            ).nonzero()
            if len(probe_indices):
                pairs.append((probe_indices + probe_start, entry_indices + start))
                num_buffered += len(probe_indices)
            if pairs and (num_buffered >= _MAX_BUFFERED_EDGES or end == len(ids)):
                yield _summarize_components(np.concatenate(pairs, axis=1), ids, weights)
                pairs, num_buffered = [], 0


def _summarize_components(
    pairs: np.ndarray, ids: np.ndarray, weights: np.ndarray
) -> pa.RecordBatch:
    """Reduce row-index pairs to one row per id, with its component's smallest id and its matches' total weight."""
    pairs = pairs[:, ids[pairs[0]] < ids[pairs[1]]]
    nodes, endpoints = np.unique(ids[pairs].ravel(), return_inverse=True)
    match_weights = np.bincount(
        endpoints, weights[pairs[::-1]].ravel(), len(nodes)
    ).astype(np.int64)
    root = np.arange(len(nodes))
    endpoints = endpoints.reshape(pairs.shape)
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.record_batch(
        {"node": nodes, "neighbour": nodes[root], "linked": match_weights}
    )
