"""End-to-end pipeline tests on a synthetic corpus that exercises every filtering stage."""

import random

import pyarrow as pa
import pytest

import corpus_pipeline
from jetwake.llm.batches import SLICE_BYTES, limit_arrow_batch_size
from jetwake.sources.scratch import materialize
from tests.llm.corpus import mutate_text, random_text, table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_corpus_dir(spark, corpus_dir, texts: dict, benchmark_items: list[str]) -> str:
    rows = [
        (doc_id, text, "aa", None, text and len(text) or None)
        for doc_id, text in texts.items()
    ]
    table(spark, rows, SCHEMA).write.parquet(f"{corpus_dir}/documents.parquet")
    table(spark, enumerate(benchmark_items), "item_id long, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_each_stage_removes_expected_content(spark, tmp_path):
    rng = random.Random(22)
    article = random_text(rng, 600)
    benchmark_item = random_text(rng, 20)
    footer = random_text(rng, 9)
    texts = {
        1: article,
        2: "12345 !!!",
        3: None,
        4: article,
        5: "\n".join(
            " ".join(article.split()[start : start + 100])
            for start in range(0, 600, 100)
        ),
        6: f"{random_text(rng, 300)} {benchmark_item}",
        7: f"{random_text(rng, 50)}\n{footer}",
        8: f"{footer}\nown words",
        9: footer,
    }
    corpus_dir = write_corpus_dir(spark, tmp_path, texts, [benchmark_item])
    input_df = documents_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert documents_df.dtypes == input_df.dtypes
        documents_df = materialize(stage(spark, documents_df, corpus_dir))
        stage_outputs[name] = {row.doc_id: row for row in documents_df.collect()}
    assert {name: sorted(rows) for name, rows in stage_outputs.items()} == {
        "language_id": [1, 4, 5, 6, 7, 8, 9],
        "line_dedup": [1, 4, 5, 6, 7, 8, 9],
        "simhash_near_dedup": [1, 4, 6, 7, 8],
        "benchmark_decontamination": [1, 4, 7, 8],
        "packing": [1, 4, 7, 8],
    }
    # The two emptied documents form one duplicate cluster, so only the first is kept.
    assert (
        stage_outputs["line_dedup"][4].text == stage_outputs["line_dedup"][9].text == ""
    )
    deduplicated_row = stage_outputs["line_dedup"][8]
    assert (
        deduplicated_row.text,
        deduplicated_row.n_chars,
        stage_outputs["packing"][8].doc_tokens,
    ) == ("own words", 9, 3)


def test_near_duplicate_with_edits_in_every_line_is_emptied_or_dropped(spark, tmp_path):
    rng = random.Random(26)
    lines = [random_text(rng, 90) for _ in range(12)]
    texts = {
        1: "\n".join(lines),
        2: "\n".join(mutate_text(rng, line, rng.randint(1, 2)) for line in lines),
    }
    corpus_dir = write_corpus_dir(spark, tmp_path, texts, [])
    stages = dict(corpus_pipeline.STAGES)
    documents_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    for name in ("line_dedup", "simhash_near_dedup"):
        documents_df = materialize(stages[name](spark, documents_df, corpus_dir))
    assert {row.doc_id: row.text for row in documents_df.collect() if row.text} == {
        1: texts[1]
    }


def test_handles_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus_dir(spark, tmp_path, {}, [])).collect()
        == []
    )


@pytest.mark.parametrize("stage", ["language_id", "simhash_near_dedup", "packing"])
def test_python_stages_limit_arrow_batch_size(spark, monkeypatch, stage):
    def collect_batch_sizes(df, *_, **__):
        sizes_df = df.mapInArrow(
            lambda batches: (pa.record_batch({"n": [b.nbytes]}) for b in batches),
            "n long",
        )
        return [row.n for row in sizes_df.collect()]

    # Patch targets must match corpus_pipeline's imports. Note that keep_identified and packed_pieces
    # are now defined as keep_identified and packed_pieces.
    for operator_name in ("keep_identified", "drop_near_duplicates", "packed_pieces"):
        monkeypatch.setattr(corpus_pipeline, operator_name, collect_batch_sizes)
    for training_step in ("read_table", "train_language_model"):
        monkeypatch.setattr(corpus_pipeline, training_step, lambda *_: None)
    session = spark.newSession()
    documents_df = session.range(0, 1000, 1, 1).selectExpr(
        "id AS doc_id", "repeat('word ', 4000) AS text"
    )
    batch_sizes = dict(corpus_pipeline.STAGES)[stage](session, documents_df, "")
    assert sum(batch_sizes) >= 20_000_000 and max(batch_sizes) <= SLICE_BYTES


def test_preserves_configured_arrow_batch_limit(spark):
    session = spark.newSession()
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    session.conf.set(config_key, "9m")
    limit_arrow_batch_size(session)
    assert session.conf.get(config_key) == "9m"
