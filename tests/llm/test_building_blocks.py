"""Tests for connected components, sharding, staged files and word-level tokenization."""

import random
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer, models

from jetwake.llm.components import find_component_roots
from jetwake.llm.outputs import StagedFile
from jetwake.llm.shards import partition_into_shards
from jetwake.llm.tokenizing import Encoder
from tests.llm.corpus import random_text, reference_connected_components, tokenizer_file

FRAGMENTS = [
    *"ab É ß İ Σ 7 42 ' 's . , ! ?? ; < 世 😀 <|endoftext|>".split(),
    *" \n\t\r\x0b\x1c\x85\xa0  \u3000\u0301\ufeff",
    " ",
    "  ",
]


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(300, 400)),
        (7000, 7000),
    ]
    edges += [(rng.randrange(-300, 0), rng.randrange(-300, 0)) for _ in range(140)]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    roots = find_component_roots(
        spark.createDataFrame(edges, "node long, neighbour long")
    ).table.collect()
    assert sorted(roots) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_shards_are_ordered_balanced_and_independent_of_input_partitioning(spark):
    input_df = spark.range(-50, 250).selectExpr(
        "nullif(id, 7) AS id", "repeat('x', int(abs(id))) AS text"
    )
    rows, repartitioned_rows = (
        partition_into_shards(df, "id", "text", 5000).collect()
        for df in (input_df, input_df.repartition(7))
    )
    assert rows == repartitioned_rows
    assert [row.id for row in rows] == [
        None,
        *(row_id for row_id in range(-50, 250) if row_id != 7),
    ]
    assert sorted({row.shard for row in rows}) == list(range(15))
    assert all(
        sum(len(row.text) for row in rows if row.shard == shard) <= 5000
        for shard in range(15)
    )


def test_publish_is_idempotent_across_retries(tmp_path):
    attempts = [StagedFile(tmp_path.as_uri()) for _ in range(2)]
    for attempt in attempts:
        attempt.append(b"content")
    assert {attempt.publish("part", ".bin") for attempt in attempts} == {
        file.name for file in tmp_path.iterdir()
    }
    assert [file.read_bytes() for file in tmp_path.iterdir()] == [b"content"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_level_encoding_matches_full_text_encoding(name):
    encoder = Encoder(Path(tokenizer_file(name)).read_text(), 2)
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    text_strategy = strategies.none() | strategies.lists(
        strategies.sampled_from(FRAGMENTS), max_size=30
    ).map("".join)

    @settings(max_examples=500, deadline=None, database=None, derandomize=True)
    @given(strategies.lists(text_strategy, min_size=1, max_size=5))
    def assert_encodings_match(texts):
        actual = encoder.encode(
            pa.array(["skipped", *texts], pa.string())[1:]
        ).per_text()
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
            for text in texts
        ]
        assert [ids.tolist() for ids in actual] == expected

    assert_encodings_match()
    assert encoder.encode(
        pa.array(["one", "It is. So, yes\nno"])
    ).sentence_ends.tolist() == [5, 8]


def test_full_cache_evicts_rare_words_and_keeps_frequent_words(monkeypatch):
    monkeypatch.setattr("jetwake.llm.tokenizing._MEMO_BYTES", 20_000)
    rng = random.Random(36)
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    encoder = Encoder(tokenizer.to_str(), 1)
    encoder._tokenizer = mock.Mock(wraps=encoder._tokenizer)
    for _ in range(40):
        text = f"{random_text(rng, 100)} usual"
        assert encoder.encode(pa.array([text])).ids.tolist() == [
            *tokenizer.encode(text).ids,
            1,
        ]
        assert encoder._memo.nbytes < 25_000
    assert (
        sum(
            call.args[0].count(" usual")
            for call in encoder._tokenizer.encode_batch_fast.call_args_list
        )
        == 1
    )


def test_falls_back_to_full_text_when_tokenizer_merges_across_spaces():
    tokenizer = Tokenizer(
        models.BPE({"s": 0, " ": 1, "s ": 2, "?": 3}, [("s", " ")], unk_token="?")
    )
    assert Encoder(tokenizer.to_str(), 9).encode(pa.array(["ssss s"])).ids.tolist() == [
        0,
        0,
        0,
        2,
        0,
        9,
    ]
