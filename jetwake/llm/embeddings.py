"""Near-duplicate detection with cross-polytope LSH (Andoni et al., "Practical and Optimal LSH for Angular Distance").

Each hash applies a pseudo-random rotation (three rounds of random sign flips and a fast Hadamard transform) and returns
the index and sign of the largest-magnitude coordinate. Several hashes are combined into a bucket key. In each table, a
vector is indexed in its primary bucket and also probes the nearest alternatives (multi-probe LSH). Only ids are
shuffled until a bucket is known to contain a candidate pair, and every pair is verified by exact cosine similarity.
"""

from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from jetwake.functions import exprs
from jetwake.llm.components import find_component_roots
from jetwake.llm.tiles import TILE_SIDE, assign_tiles, build_verified_edges
from jetwake.operators.lookup import Lookup
from jetwake.sources.scratch import materialize

# Each hash uses a fixed number of rotated coordinates, so that recall does not depend on the dimension.
_NUM_AXES = 64
_NUM_ROTATIONS = 3
_NUM_ALTERNATE_AXES = 3
_MAX_VALUES_PER_BATCH = 2**19

_IS_VALID_VECTOR = """vec_id IS NOT NULL AND label IS NOT NULL AND exists(embedding, x -> x != 0)
    AND forall(embedding, x -> abs(x) < double('inf'))"""


@dataclass(frozen=True)
class CrossPolytopeIndex:
    """LSH index parameters. The defaults give over 99.9% recall at a cosine similarity of 0.98 or higher.

    Each of the ``hashes`` multiplies the number of buckets per table by 128. ``probes`` includes the primary bucket.
    """

    tables: int = 8
    hashes: int = 3
    probes: int = 6
    seed: int = 7

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket keys to probe, indexed by ``[vector, table, probe]``, with the primary bucket first."""
        rotated = self._rotated(vectors)
        top_axes = np.argsort(-np.abs(rotated), axis=-1, kind="stable")[
            ..., :_NUM_ALTERNATE_AXES
        ]
        top_values = np.take_along_axis(rotated, top_axes, axis=-1)
        vertices = 2 * top_axes + (top_values < 0)
        costs = (np.abs(top_values[..., :1]) - np.abs(top_values)) ** 2

        hash_idx = np.arange(self.hashes)
        ranks = np.array(list(product(range(_NUM_ALTERNATE_AXES), repeat=self.hashes)))
        best_probes = np.argsort(
            costs[..., hash_idx, ranks].sum(axis=-1), axis=-1, kind="stable"
        )[..., : self.probes]
        return np.take_along_axis(
            vertices[..., hash_idx, ranks] @ (2 * _NUM_AXES) ** hash_idx,
            best_probes,
            axis=-1,
        )

    def _rotated(self, vectors: np.ndarray) -> np.ndarray:
        num_vectors, dimension = vectors.shape
        padded_dim = max(_NUM_AXES, 1 << (dimension - 1).bit_length())
        signs = np.random.default_rng(self.seed).choice(
            [-1, 1], (_NUM_ROTATIONS, padded_dim, 1, self.tables, self.hashes)
        )
        values = np.zeros(
            (padded_dim, num_vectors, self.tables, self.hashes), np.float32
        )
        values[:dimension] = (vectors / np.abs(vectors).max(axis=1, keepdims=True)).T[
            ..., None, None
        ]
        for sign_flips in signs.astype(np.float32):
            values *= sign_flips
            hadamard(values)
        return np.moveaxis(values[:_NUM_AXES], 0, -1)


def hadamard(values: np.ndarray) -> None:
    """Apply the unnormalized fast Walsh-Hadamard transform in place along the first axis of a contiguous array."""
    for stage in range(len(values).bit_length() - 1):
        halves = values.reshape(2**stage, 2, -1)
        halves[:, 0], halves[:, 1] = (
            halves[:, 0] + halves[:, 1],
            halves[:, 0] - halves[:, 1],
        )


def cluster_embeddings(
    vectors_df: DataFrame,
    min_cosine: float = 0.98,
    index: CrossPolytopeIndex = CrossPolytopeIndex(),
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Cluster near-duplicates by linking rows with the same label and a cosine similarity of at least ``min_cosine``.

    Expects ``vec_id``, ``embedding`` and ``label`` columns. Returns each row's ``vec_id``, ``n_links`` (the number of
    other rows it links to), ``component_id`` (the smallest id in its connected component) and ``kept`` (true for that
    smallest id). Identical vectors are deduplicated for the search, but every occurrence is counted.

    A row has no links if its id or label is null, or if its vector is null, empty, all zeros, or contains a null or
    non-finite value. Vectors of different dimensions are never linked. Duplicate rows are treated like any other
    identical vectors and are preserved in the output. Empty input returns no rows. Other columns are ignored.
    """
    input_df = vectors_df.selectExpr("bigint(vec_id) AS vec_id", "label", "embedding")
    grouped_df = (
        input_df.filter(_IS_VALID_VECTOR)
        .groupBy("label", "embedding")
        .agg(*exprs("min(vec_id) AS id", "count(*) AS weight"))
    )

    @arrow_udf("array<bigint>")
    def compute_buckets(embeddings: pa.Array) -> pa.Array:
        return _compute_lsh_buckets(embeddings, index)

    distinct_df = materialize(
        grouped_df.select(
            "*",
            compute_buckets("embedding").alias("buckets"),
            F.hash("label", "embedding").alias("version"),
        )
    )
    tiles_df = assign_tiles(
        _build_entries_and_probes(distinct_df, index), tile_side
    ).join(distinct_df.drop("label"), ["id", "version"])
    edges_df = materialize(
        build_verified_edges(
            tiles_df,
            partial(_make_cosine_verifier, min_cosine=min_cosine, tables=index.tables),
        )
    )
    components_df = find_component_roots(edges_df).join(
        edges_df.groupBy("node").agg(F.sum("linked").alias("linked")), how="left"
    )

    duplicate_lookup = Lookup(
        distinct_df.filter("weight > 1").select("label", "embedding", "id", "weight"),
        ["label", "embedding"],
    )
    members_df = duplicate_lookup.join(
        input_df, spread_by=["vec_id"], how="left"
    ).selectExpr(
        "vec_id",
        f"if({_IS_VALID_VECTOR}, nvl(id, vec_id), NULL) AS node",
        "nvl2(vec_id, weight - 1, NULL) AS copies",
    )
    return (
        Lookup(components_df, ["node"])
        .join(members_df, spread_by=["vec_id"], how="left")
        .selectExpr(
            "vec_id",
            "nvl(copies, 0) + nvl(linked, 0) AS n_links",
            "coalesce(root, node, vec_id) AS component_id",
        )
        .selectExpr("*", "vec_id <=> component_id AS kept")
    )


def _compute_lsh_buckets(embeddings: pa.Array, index: CrossPolytopeIndex) -> pa.Array:
    dimensions = embeddings.value_lengths().to_numpy()
    buckets = np.empty((len(embeddings), index.tables, index.probes), np.int64)
    for dimension in np.unique(dimensions).tolist():
        row_idx = np.flatnonzero(dimensions == dimension)
        batch_size = max(
            _MAX_VALUES_PER_BATCH
            // (max(dimension, _NUM_AXES) * index.tables * index.hashes),
            1,
        )
        for batch_idx in np.split(row_idx, range(batch_size, len(row_idx), batch_size)):
            buckets[batch_idx] = index.buckets(
                embeddings.take(batch_idx).flatten().to_numpy().reshape(-1, dimension)
            )
    return pa.FixedSizeListArray.from_arrays(
        buckets.ravel(), index.tables * index.probes
    ).cast(pa.list_(pa.int64()))


def _build_entries_and_probes(
    distinct_df: DataFrame, index: CrossPolytopeIndex
) -> DataFrame:
    exploded_df = distinct_df.selectExpr(
        "id", "version", "label", "size(embedding) AS dimension", "buckets"
    ).selectExpr("* EXCEPT (buckets)", "posexplode(buckets) AS (place, code)")
    return exploded_df.selectExpr(
        "id",
        "version",
        f"place DIV {index.probes} AS table",
        f"xxhash64(label, dimension, place DIV {index.probes}, code) AS bucket",
        f"explode(if(place % {index.probes} = 0, array(false, true), array(true))) AS probing",
    )


def _make_cosine_verifier(tiles: pa.Table, min_cosine: float, tables: int):
    """Return a function that verifies candidate pairs by exact cosine similarity.

    A pair may collide in several tables. It only matches in the first, to avoid double counting.
    """
    embeddings = tiles["embedding"].combine_chunks()
    offsets, values = (
        embeddings.offsets.to_numpy(),
        embeddings.flatten().to_numpy().astype(np.float64),
    )
    offsets = offsets - offsets[0]
    norms = np.sqrt(np.add.reduceat(values * values, offsets[:-1]))
    buckets = (
        tiles["buckets"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(tiles), tables, -1)
    )
    table_ids = tiles["table"].to_numpy()

    def get_vectors(rows: slice) -> np.ndarray:
        return values[offsets[rows.start] : offsets[rows.stop]].reshape(
            rows.stop - rows.start, -1
        )

    def verify_pairs(probes: slice, entries: slice) -> np.ndarray:
        is_match = (
            get_vectors(probes)
            @ get_vectors(entries).T
            / (norms[probes, None] * norms[entries])
            >= min_cosine
        )
        for prev_table in range(table_ids[probes.start]):
            probe_idx, entry_idx = is_match.nonzero()
            if not len(probe_idx):
                break
            is_match[probe_idx, entry_idx] = (
                buckets[probes, prev_table][probe_idx]
                != buckets[entries, prev_table, :1][entry_idx]
            ).all(axis=1)
        return is_match

    return verify_pairs
