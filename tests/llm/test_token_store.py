"""Round-trip tests for the compressed token store."""

import hashlib
import random

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from jetwake.llm.token_store import TokenStore, _sample_texts, write_token_store
from tests.llm.corpus import random_text, table, tokenizer_file

TOKENIZER_PATH = tokenizer_file("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(18)
    sentences = [random_text(rng, 8) for _ in range(30)]
    regular_rows = [
        (doc_id, ". ".join(rng.sample(sentences, 3))) for doc_id in range(10, 400)
    ]
    edge_case_rows = [
        (None, "no id"),
        (-1, None),
        (2, ""),
        (3, "a"),
        (3, "a"),
        (3, "b 😀"),
        (4, random_text(rng, 20_000)),
    ]
    return edge_case_rows + regular_rows


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    store_dir = tmp_path_factory.mktemp("stores") / "token ids"
    write_token_store(
        table(spark, rows[::-1]),
        str(store_dir),
        TOKENIZER_PATH,
        end_id=2,
        shard_bytes=30_000,
    )
    return store_dir


def test_round_trip_preserves_tokens_and_offsets(spark, rows, folder):
    tokenizer = Tokenizer.from_file(TOKENIZER_PATH)
    expected = []
    start = 0
    for doc_id, text in rows:
        token_ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        expected.append((doc_id, start, np.array(token_ids, "<u4").tobytes()))
        start += len(token_ids)
    store = TokenStore(spark, str(folder))
    assert store.read().orderBy("start").collect() == expected
    assert store.read("doc_id IN (12, 399)").orderBy("start").collect() == [
        expected[9],
        expected[-1],
    ]
    assert len(list(folder.glob("tokens-*.bin"))) > 3


def test_frame_decompresses_independently_and_dictionary_improves_compression(
    spark, folder
):
    store = TokenStore(spark, str(folder))
    entry = store.index.filter("doc_id = 200").first()
    dictionary = (folder / store.manifest["dictionary"]).read_bytes()
    shard = (folder / entry.file).read_bytes()
    frame = shard[entry.byte_offset :][: entry.byte_length]
    serialized = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(dictionary)
    ).decompress(frame)
    assert (
        shard.startswith(hashlib.sha256(dictionary).digest())
        and len(serialized) == 2 * entry.n_tokens
    )
    assert len(frame) < len(zstandard.compress(serialized)) / 2


def test_dictionary_training_includes_suffixes_of_long_documents(spark, tmp_path):
    suffix = random_text(random.Random(28), 300)
    rows = [(doc_id, f"{doc_id} {'and so on ' * 500}{suffix}") for doc_id in range(60)]
    store = write_token_store(
        table(spark, rows), str(tmp_path), TOKENIZER_PATH, end_id=2
    )
    compressed_suffix = zstandard.compress(
        np.array(
            Tokenizer.from_file(TOKENIZER_PATH).encode(suffix).ids, "<u2"
        ).tobytes()
    )
    assert (
        store.index.selectExpr("max(byte_length)").first()[0]
        < len(compressed_suffix) / 2
    )


def test_sample_fills_size_budget_with_whole_documents(spark):
    rng = random.Random(29)
    texts = [random_text(rng, 1000) for _ in range(200)]
    sample = _sample_texts(table(spark, enumerate(texts)), 200_000).to_pylist()
    assert set(sample) < set(texts) and 190_000 < sum(map(len, sample)) <= 200_000


def test_rejects_overwrite_missing_store_and_corrupt_dictionary(
    spark, folder, tmp_path
):
    with pytest.raises(FileExistsError):
        write_token_store(table(spark, []), str(folder), TOKENIZER_PATH, end_id=2)
    with pytest.raises(FileNotFoundError):
        TokenStore(spark, str(tmp_path))
    (tmp_path / "manifest.json").write_text((folder / "manifest.json").read_text())
    manifest = TokenStore(spark, str(folder)).manifest
    (tmp_path / manifest["index"]).symlink_to(folder / manifest["index"])
    (tmp_path / manifest["dictionary"]).write_bytes(b"deliberately wrong")
    with pytest.raises(ValueError, match="dictionary"):
        TokenStore(spark, str(tmp_path))


def test_handles_insufficient_dictionary_samples_and_token_ids_over_16_bits(
    spark, tmp_path
):
    store = write_token_store(
        table(spark, [(1, None)]), str(tmp_path), TOKENIZER_PATH, end_id=70_000
    )
    assert store.read().collect() == [(1, 0, (70_000).to_bytes(4, "little"))]


def test_empty_input(spark, tmp_path):
    assert (
        write_token_store(table(spark, []), str(tmp_path), TOKENIZER_PATH, end_id=2)
        .read()
        .collect()
        == []
    )
