"""Tests comparing fuzzy line deduplication with brute force."""

import random
import re
import time
from itertools import combinations
from pathlib import Path
from unittest import mock

import duckdb
import pytest
import xxhash

from jetwake.llm.edit_distance import within_edit_distance
from jetwake.llm.lines import (
    SimilarityConfig,
    _build_bucket_blocks,
    _find_similar_fingerprints,
    _texts,
    _verified,
    deduplicate_lines,
    drop_repeated_lines,
)
from jetwake.sources.scratch import materialize, shuffles_released
from tests.llm.corpus import (
    mutate_text,
    reference_tokenize,
    random_text,
    reference_connected_components,
    table,
)


def reference_simhash(line: str) -> int:
    hashes = [xxhash.xxh64_intdigest(word.encode(), 42) for word in set(line.split())]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_deduplicate_lines(
    texts: list[str], config: SimilarityConfig
) -> list[str]:
    normalized = {
        line: " ".join(reference_tokenize(line))
        for text in texts
        for line in text.split("\n")
    }
    fingerprints = {
        line: reference_simhash(line) for line in normalized.values() if line
    }

    def is_near_duplicate(left: str, right: str) -> bool:
        if (fingerprints[left] ^ fingerprints[right]).bit_count() > config.max_distance:
            return False
        distance = duckdb.execute("SELECT levenshtein(?, ?)", [left, right]).fetchall()[
            0
        ][0]
        return (
            1 - distance / max(len(left), len(right)) >= config.min_similarity - 1e-12
        )

    cluster_ids = reference_connected_components(
        fingerprints,
        (pair for pair in combinations(fingerprints, 2) if is_near_duplicate(*pair)),
    )
    first_occurrences = {}
    return [
        "\n".join(
            line
            for line_index, line in enumerate(text.split("\n"))
            if not normalized[line]
            or first_occurrences.setdefault(
                cluster_ids[normalized[line]], (doc_id, line_index)
            )
            == (doc_id, line_index)
        )
        for doc_id, text in enumerate(texts)
    ]


def test_deduplication_matches_brute_force(spark, written_plans):
    rng = random.Random(10)
    lines = [random_text(rng, rng.randint(12, 70)) for _ in range(25)]
    for _ in range(500):
        words = mutate_text(rng, rng.choice(lines), rng.randrange(3)).split()
        words.insert(rng.randrange(len(words)), rng.choice(["", "", "new"]))
        lines.append(
            " ".join(rng.sample(words, len(words)) if rng.random() < 0.08 else words)
        )
    texts = ["\n".join(rng.choices([*lines, "", "---"], k=8)) for _ in range(90)]
    expected = reference_deduplicate_lines(texts, SimilarityConfig())
    assert (
        sum(map(len, expected))
        < sum(
            map(
                len,
                reference_deduplicate_lines(texts, SimilarityConfig(min_similarity=1)),
            )
        )
        * 0.7
    )

    actual = (
        materialize(deduplicate_lines(table(spark, enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in actual] == expected
    assert {row.lines_kept + row.lines_removed for row in actual} == {8}
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", "".join(written_plans)
    )


@pytest.mark.parametrize("lines", [0, 10**6, 10**7, 10**8, 10**10])
@pytest.mark.parametrize("distance", [0, 3, 10, 17, 64])
def test_fingerprints_within_hamming_distance_match_under_some_mask(distance, lines):
    rng = random.Random(23)
    masks = SimilarityConfig(max_distance=distance).masks(lines)
    for _ in range(2000):
        differing_bits = sum(1 << bit for bit in rng.sample(range(64), distance))
        assert not all(differing_bits & mask for mask in masks)


def test_recall_against_edit_similarity_baseline(spark):
    rng = random.Random(24)
    originals = [random_text(rng, rng.randint(30, 60)) for _ in range(40)]
    texts = originals + [
        mutate_text(rng, line, rng.randint(1, 2)) for line in originals
    ]
    baseline = reference_deduplicate_lines(texts, SimilarityConfig(max_distance=64))
    duplicate_ids = {doc_id for doc_id, text in enumerate(baseline) if not text}
    actual = [
        row.text
        for row in deduplicate_lines(table(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    ]
    removed_ids = {doc_id for doc_id, text in enumerate(actual) if not text}
    assert (
        len(duplicate_ids) == 40
        and removed_ids <= duplicate_ids
        and len(removed_ids) >= 0.9 * len(duplicate_ids)
    )
    assert actual == reference_deduplicate_lines(texts, SimilarityConfig())


def test_tiled_multi_pass_search_misses_no_matches(spark, monkeypatch):
    monkeypatch.setattr("jetwake.llm.lines._TILE_SIDE", 4)
    monkeypatch.setattr("jetwake.llm.lines._FEW_PAIRS", 1)
    rng = random.Random(25)
    base_text, *originals = (random_text(rng, 40) for _ in range(31))
    texts = [mutate_text(rng, base_text, 1) for _ in range(80)] + originals
    # Repeating words preserves the fingerprint while giving lengths on both sides of the similarity threshold.
    texts += [
        " ".join([line, *line.split()[: 7 + i % 6]]) for i, line in enumerate(originals)
    ]
    actual = (
        deduplicate_lines(table(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    assert [row.text for row in actual] == reference_deduplicate_lines(
        texts, SimilarityConfig()
    )


def test_verifies_few_pairs_per_line_in_near_duplicate_cluster(spark):
    rng = random.Random(27)
    base_text = random_text(rng, 120)
    texts = [base_text, *(mutate_text(rng, base_text, 1) for _ in range(1500))]
    with mock.patch("jetwake.llm.lines._verified", wraps=_verified) as verify_spy:
        actual = (
            deduplicate_lines(table(spark, enumerate(texts)))
            .where("lines_kept > 0")
            .collect()
        )
    assert [row.text for row in actual] == [base_text]
    assert sum(call.args[0].count() for call in verify_spy.call_args_list) <= 4 * len(
        texts
    )


def test_false_positive_candidates_are_not_paired_with_every_cluster_member(spark):
    rng = random.Random(29)
    base_text = random_text(rng, 40)
    # Permuting the words gives lines that share the cluster's fingerprint but match none of its members.
    permuted_lines = [" ".join(rng.sample(base_text.split(), 40)) for _ in range(12)]
    texts = [
        base_text,
        *(mutate_text(rng, base_text, 1) for _ in range(300)),
        *permuted_lines,
    ]
    with mock.patch("jetwake.llm.lines._texts", wraps=_texts) as texts_spy:
        actual = (
            deduplicate_lines(table(spark, enumerate(texts)))
            .where("lines_kept > 0")
            .orderBy("doc_id")
            .collect()
        )
    assert [row.text for row in actual] == [base_text, *permuted_lines]
    assert sum(call.args[0].count() for call in texts_spy.call_args_list) <= 4 * len(
        texts
    )


@pytest.mark.parametrize("broadcast", [True, False])
def test_line_is_added_to_cluster_when_it_matches_any_member(
    spark, monkeypatch, request, broadcast
):
    monkeypatch.setattr("jetwake.llm.lines._MEMBERS_PER_PART", 8)
    if not broadcast:
        request.getfixturevalue("nothing_broadcast")
    rng = random.Random(30)
    words = random_text(rng, 60).split()
    base_text = " ".join(words)
    # Repeating words preserves the fingerprint. The last three lines are too long to match any member but bridge_line.
    bridge_line = mutate_text(rng, " ".join(words + words[:6]), 2)
    longer_lines = [
        " ".join(line)
        for line in (words + words[:19], words[20:40] + words, words[::-1] + words[:19])
    ]
    texts = [
        base_text,
        *(mutate_text(rng, base_text, 1) for _ in range(30)),
        bridge_line,
        *longer_lines,
    ]
    members_df = spark.createDataFrame(
        [(text, base_text) for text in texts[1:-3]], "line string, leader string"
    )
    leader_edges_df = members_df.selectExpr(
        "xxhash64(line) AS node", "xxhash64(leader) AS neighbour"
    )
    monkeypatch.setattr("jetwake.llm.lines._with_leaders", lambda *_: leader_edges_df)
    actual = [
        row.text
        for row in deduplicate_lines(table(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    ]
    assert actual == reference_deduplicate_lines(texts, SimilarityConfig())
    assert actual[-3:] == ["", *longer_lines[1:]]
    assert (
        reference_deduplicate_lines(
            [text for text in texts if text != bridge_line], SimilarityConfig()
        )[-3:]
        == longer_lines
    )


def test_search_skips_intra_cluster_pairs_and_shuffles_blocks_once(spark):
    fingerprints = [1 << bit for bit in range(60)]
    schema = "band long, family long, tile long, fingerprints array<long>"
    tiles_df = materialize(
        spark.createDataFrame([(50, 7, 0, fingerprints), (51, 0, 0, [0])], schema)
    )
    candidates_df = _find_similar_fingerprints(
        _build_bucket_blocks(tiles_df, SimilarityConfig().masks(10**6)),
        SimilarityConfig(),
    )
    assert len(candidates_df.collect()) == 1
    assert (
        "ReusedExchange"
        in candidates_df._jdf.queryExecution().executedPlan().toString()
    )


def test_blocks_group_fingerprints_by_masked_bits(spark):
    rng, mask = random.Random(34), -(2**63) | 0b10110
    tile_fingerprints = [
        [rng.getrandbits(64) - 2**63 for _ in range(size)]
        for size in (*range(1, 20), 500)
    ]
    schema = "band long, family long, tile long, fingerprints array<long>"
    tiles_df = spark.createDataFrame(
        [(50, 0, tile, values) for tile, values in enumerate(tile_fingerprints)], schema
    )
    blocks = _build_bucket_blocks(tiles_df, [mask]).collect()
    assert sorted((row.tile, row.block) for row in blocks) == sorted(
        (tile, [value for value in values if value & mask == masked_bits])
        for tile, values in enumerate(tile_fingerprints)
        for masked_bits in {value & mask for value in values}
    )
    assert (
        len({(row.bucket, row.block[0] & mask) for row in blocks})
        == len({row.bucket for row in blocks})
        == 16
    )


def test_shuffle_files_are_cleaned_up_after_step(spark):
    local_dirs = [
        Path(local_dir.getPath())
        for local_dir in spark._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirs()
    ]

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in local_dir.glob("*/shuffle_*.data")
        }

    original_conf = spark.conf.getAll
    existing_files = list_shuffle_files()
    deadline = time.monotonic() + 30
    with shuffles_released(spark):
        materialize(spark.range(1000).repartition(3, "id"))
    while list_shuffle_files() - existing_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - existing_files
    assert spark.conf.getAll == original_conf


def test_edit_distance_fast_paths_match_levenshtein(spark):
    rng, pairs = random.Random(12), []
    for _ in range(1500):
        vocabulary = random_text(rng, 4).split() + ["a", "é"]
        original = rng.choices(vocabulary, k=rng.randint(1, 20))
        edited = [
            new_word
            for word in original
            for new_word in rng.choice(
                [[word]] * 9 + [[], rng.choices(vocabulary, k=2)]
            )
        ]
        pairs.append((" ".join(original), " ".join(edited) or "a"))
    distances_df = spark.createDataFrame(pairs, "one string, other string").selectExpr(
        "*", "levenshtein(one, other) AS d"
    )
    predicates = (
        within_edit_distance("one", "other", max_edits) for max_edits in ("d", "d - 1")
    )
    assert distances_df.where("d > 0").selectExpr(*predicates).distinct().collect() == [
        (True, False)
    ]


def test_skips_word_alignment_for_unrelated_lines(spark, monkeypatch):
    monkeypatch.setattr(
        "jetwake.llm.edit_distance._edits_with_shifts",
        lambda *_: "int(raise_error('aligned'))",
    )
    rng = random.Random(28)
    pairs_df = spark.createDataFrame(
        [(random_text(rng, 60), random_text(rng, 60)) for _ in range(20)],
        ["one", "other"],
    )
    assert pairs_df.where(within_edit_distance("one", "other", "70")).collect() == []


def test_skips_exact_distance_for_unrelated_and_lengthened_lines(spark, monkeypatch):
    monkeypatch.setattr(
        "jetwake.llm.edit_distance._exactly",
        lambda *_: "boolean(raise_error('measured'))",
    )
    rng = random.Random(31)
    unrelated_pairs = [
        (random_text(rng, 60), random_text(rng, 60, "abcdéfghïjklmñop"), False)
        for _ in range(20)
    ]
    line = random_text(rng, 600)
    lengthened = f"{random_text(rng, 100)} {mutate_text(rng, line, 5)}"
    pairs_df = spark.createDataFrame(
        [*unrelated_pairs, (line, lengthened, True)], ["one", "other", "similar"]
    )
    predicate = within_edit_distance(
        "one", "other", SimilarityConfig().allowed_edits("length(one)", "length(other)")
    )
    assert pairs_df.selectExpr(f"similar = {predicate}").distinct().collect() == [
        (True,)
    ]


def test_skips_exact_distance_for_long_lines_with_typo_in_every_word(
    spark, monkeypatch
):
    monkeypatch.setattr(
        "jetwake.llm.edit_distance._exactly",
        lambda *_: "boolean(raise_error('measured'))",
    )
    line = random_text(random.Random(35), 400, "abcdéfghïjklmñop")
    misspelt = " ".join(f"{word[:-1]}z" for word in line.split())
    pairs_df = spark.createDataFrame([(line, misspelt)], ["one", "other"])
    assert pairs_df.selectExpr(
        within_edit_distance("one", "other", "400")
    ).collect() == [(True,)]
    monkeypatch.undo()
    assert pairs_df.selectExpr(
        within_edit_distance("one", "other", "399")
    ).collect() == [(False,)]


def test_skips_exact_distance_for_long_lines_with_consecutive_lengthened_words(
    spark, monkeypatch
):
    monkeypatch.setattr(
        "jetwake.llm.edit_distance._exactly",
        lambda *_: "boolean(raise_error('measured'))",
    )
    words = random_text(random.Random(36), 800).split()
    lengthened = [
        *(f"{word}xyz" for word in words[:350]),
        *words[350:-1],
        f"{words[-1]}x",
    ]
    pairs_df = spark.createDataFrame(
        [(" ".join(words), " ".join(lengthened))], ["one", "other"]
    )
    assert pairs_df.selectExpr(
        within_edit_distance("one", "other", "1051")
    ).collect() == [(True,)]
    monkeypatch.undo()
    assert pairs_df.selectExpr(
        within_edit_distance("one", "other", "1050")
    ).collect() == [(False,)]


def test_skips_exact_distance_for_lines_sharing_only_one_passage(spark, monkeypatch):
    monkeypatch.setattr(
        "jetwake.llm.edit_distance._exactly",
        lambda *_: "boolean(raise_error('measured'))",
    )
    rng = random.Random(37)
    passage = random_text(rng, 60, "abcdéfghïjklmñop")
    lines = [
        f"{random_text(rng, 18)} {passage} {random_text(rng, 18)}" for _ in range(6)
    ]
    pairs_df = spark.createDataFrame(list(combinations(lines, 2)), ["one", "other"])
    predicate = within_edit_distance(
        "one", "other", SimilarityConfig().allowed_edits("length(one)", "length(other)")
    )
    assert pairs_df.selectExpr(predicate).distinct().collect() == [(False,)]


def test_edit_distance_bounds_hold_for_moved_and_repeated_passages(spark):
    rng, pairs = random.Random(38), []
    for _ in range(600):
        alphabet = rng.choice(["ab", "abcdefghijklmnop", "abcdefghijklmnopqrstéñ世𐐨"])
        passage = random_text(rng, rng.choice([2, 8, 40]), alphabet)
        segments = [
            passage,
            passage,
            *(random_text(rng, rng.choice([1, 4, 15]), alphabet) for _ in range(3)),
        ]
        pairs.append(
            [" ".join(rng.choices(segments, k=rng.randint(2, 5))) for _ in range(2)]
        )
    distances_df = spark.createDataFrame(pairs, "one string, other string").selectExpr(
        "*", "levenshtein(one, other) AS d"
    )
    predicates = (
        within_edit_distance("one", "other", max_edits) for max_edits in ("d", "d - 1")
    )
    assert distances_df.where("d > 0").selectExpr(*predicates).distinct().collect() == [
        (True, False)
    ]


def test_edit_distance_bounds_hold_for_single_character_edits(spark):
    rng = random.Random(32)
    alphabet = "abcdefghijklmnopqrstéñ世𐐨"
    pairs = []
    for _ in range(400):
        original = random_text(rng, rng.choice([1, 3, 10, 30, 100]), alphabet)
        edited = [
            new_char
            for char in original
            for new_char in rng.choice([char] * 10 + ["", "z", f"{char}x"])
        ]
        pairs.append(
            (original, " ".join("".join(edited[rng.randrange(9) :]).split()) or "a")
        )
    distances_df = spark.createDataFrame(pairs, "one string, other string").selectExpr(
        "*", "levenshtein(one, other) AS d"
    )
    predicates = (
        within_edit_distance("one", "other", max_edits) for max_edits in ("d", "d - 1")
    )
    assert distances_df.where("d > 0").selectExpr(*predicates).distinct().collect() == [
        (True, False)
    ]


def test_masks_have_low_collision_rate_for_random_pairs():
    masks = SimilarityConfig().masks(2 * 10**6)
    assert sum(0.5 ** (mask % 2**64).bit_count() for mask in masks) < 0.037


def test_handles_edge_case_rows(spark):
    long_text = random_text(random.Random(11), 20_000)
    rows = [
        (None, "All rights reserved.\nAll rights reserved."),
        (1, None),
        (2, ""),
        (3, "All rights reserved.\n\n***\nÜber uns\nALL RIGHTS -- RESERVED"),
        (3, "All rights reserved.\n\n***\nÜber uns\nALL RIGHTS -- RESERVED"),
        (4, "über  uns\r\n***\nOwn words"),
        (5, "all rights reserved"),
        (6, long_text),
        (7, f"{long_text} more"),
    ]
    assert deduplicate_lines(table(spark, rows)).orderBy("doc_id").collect() == [
        (None, rows[0][1], 2, 0),
        (1, None, 0, 0),
        (2, "", 1, 0),
        *[(3, "All rights reserved.\n\n***\nÜber uns", 4, 1)] * 2,
        (4, "***\nOwn words", 2, 1),
        (5, "", 0, 1),
        (6, long_text, 1, 0),
        (7, "", 0, 1),
    ]


def test_drop_repeated_lines_preserves_rows_and_schema(spark, nothing_broadcast):
    rows = [
        (1, "Home\nOne", 8),
        (2, "Two\nhome", 8),
        (3, None, None),
        *((n, "HOME\n", 5) for n in range(4, 30)),
    ]
    documents_df = table(spark, rows, "doc_id long, text string, n_chars long")
    deduplicated_df = drop_repeated_lines(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    emptied_rows = [(doc_id, "", 0) for doc_id in range(4, 30)]
    assert sorted(row[:3] for row in deduplicated_df.collect()) == [
        (1, "Home\nOne", 8),
        (2, "Two", 3),
        (3, None, None),
        *emptied_rows,
    ]


def test_handles_empty_input(spark):
    assert deduplicate_lines(table(spark, [])).collect() == []
