"""Test SimHash clustering against a brute-force reference."""

import random
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest
import xxhash

from jetwake.llm import simhash
from tests.llm.corpus import (
    mutate_text,
    random_text,
    reference_connected_components,
    table,
)


def reference_simhash(text: str | None) -> int:
    normalized = "".join(
        c.lower() if "A" <= c <= "Z" else " " if c in "\t\n\v\f\r" else c
        for c in text or ""
    )
    words = [word for word in normalized.split(" ") if word]
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_duplicate_clusters(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    pairs = combinations(fingerprints.items(), 2)
    return reference_connected_components(
        fingerprints,
        ((a, b) for (a, x), (b, y) in pairs if (x ^ y).bit_count() <= max_distance),
    )


def test_fingerprints_and_clusters_match_brute_force(spark):
    rng = random.Random(2)
    originals = [random_text(rng, 500) for _ in range(8)]
    texts = [
        mutate_text(rng, rng.choice(originals), rng.randrange(4)) for _ in range(90)
    ]
    texts += [
        None,
        "",
        " \t\n",
        "One",
        "one",
        "one two",
        "É a b",
        "é a b",
        "a\xa0b c",
        "a b c d",
    ]
    texts.append(random_text(rng, 40_000))
    rows = [*enumerate(texts), (3, texts[3]), (None, texts[0])]
    fingerprints = {
        doc_id: reference_simhash(text) for doc_id, text in enumerate(texts)
    }
    clusters = reference_duplicate_clusters(fingerprints, 3)
    assert len(set(clusters.values())) < len(set(fingerprints.values()))

    actual = simhash.cluster_by_simhash(table(spark, rows)).collect()
    expected = [
        (doc_id, fingerprints[doc_id or 0], clusters.get(doc_id)) for doc_id, _ in rows
    ]
    assert Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ) == Counter(expected)


@pytest.mark.parametrize(("distance", "partitions"), [(3, 2), (3, 3), (5, 4)])
def test_components_match_brute_force_with_skew_and_small_tiles(
    spark, monkeypatch, distance, partitions
):
    monkeypatch.setattr(simhash, "_partition_count", lambda *_: partitions)
    rng = random.Random(distance)
    fingerprints = [rng.getrandbits(64) & ~0xFFFFFFF0 for _ in range(60)]
    for _ in range(500):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(8)))
        )
    rows = [
        (doc_id, value - (value >> 63 << 64))
        for doc_id, value in enumerate(fingerprints)
    ]
    components_df = simhash.hamming_components(
        spark.createDataFrame(rows, "doc_id long, fingerprint long"), distance, 8
    )
    assert {
        row.doc_id: row.component_id for row in components_df.collect()
    } == reference_duplicate_clusters(dict(enumerate(fingerprints)), distance)


def test_thresholds_minimize_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(3).random((50, 3, 5)).cumsum(axis=2)
    valid_allocations = [
        allocation
        for allocation in product(range(-1, 4), repeat=3)
        if sum(allocation) == 3 - 3 + 1
    ]
    for row_costs, thresholds in zip(costs, simhash.allocate_thresholds(costs)):
        assert tuple(thresholds) == min(
            valid_allocations,
            key=lambda allocation: row_costs[range(3), np.add(allocation, 1)].sum(),
        )


def test_correlated_bits_share_a_partition():
    bits = np.random.default_rng(4).integers(0, 2, (2000, 64))
    bits[:, 5::7] = bits[:, [5]]
    partitions = simhash.partition_correlated_bits(bits.T @ bits, len(bits), 3)
    assert sorted(sum(partitions, [])) == list(range(64))
    assert set(range(5, 64, 7)) <= set(partitions[0])


def test_deduplication_keeps_one_document_per_cluster_and_preserves_schema(
    spark, nothing_broadcast
):
    rows = [
        *((doc_id, "the same three words") for doc_id in range(5, 30)),
        (40, "other"),
        (None, "other"),
    ]
    documents_df = table(spark, rows)
    deduplicated_df = simhash.drop_near_duplicates(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [5, 40, None]
    )


def test_empty_input(spark):
    assert simhash.cluster_by_simhash(table(spark, [])).collect() == []
