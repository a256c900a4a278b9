"""Tests comparing the containment search with brute force on synthetic benchmark items."""

import random
import re

import duckdb
import pyarrow.parquet as pq
import pytest

from jetwake.llm.__main__ import main
from jetwake.llm.decontamination import drop_contaminated, find_leaks
from jetwake.llm.queries import BENCHMARK_LEAKS_SQL
from jetwake.sources.scratch import materialize
from tests.comparison import assert_same_rows
from tests.llm.corpus import mutate_text, reference_tokenize, random_text, table

ITEMS_SCHEMA = "item_id long, text string"


def shingles(text: str) -> set[tuple]:
    words = reference_tokenize(text)
    return set(zip(*(words[offset:] for offset in range(5))))


def test_leaks_match_brute_force(spark, written_plans):
    rng = random.Random(12)
    items = [
        random_text(rng, size)
        for size in (5, 6, 9, 14, 14, 20, 24, 37, 68, 69, 150, 400)
    ]
    texts = [
        f"{random_text(rng, rng.choice([0, 10, 3000]))} {mutate_text(rng, item, num_edits)[offset:].upper()}, and so on"
        for item in items
        for num_edits in range(4)
        for offset in (0, 9, len(item) // 6)
    ]
    benchmark_shingles = list(map(shingles, items))
    expected = [
        (doc_id, item_id, len(item_shingles & doc_shingles) / len(item_shingles))
        for doc_id, doc_shingles in enumerate(map(shingles, texts))
        for item_id, item_shingles in enumerate(benchmark_shingles)
        if 5 * len(item_shingles & doc_shingles) >= 4 * len(item_shingles)
    ]
    assert {0.8, 1} < {containment for _, _, containment in expected} and len(
        expected
    ) < len(texts) / 2

    leaks_df = materialize(
        find_leaks(
            table(spark, enumerate(texts)), table(spark, enumerate(items), ITEMS_SCHEMA)
        )
    )
    assert sorted(leaks_df.collect()) == expected
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", "".join(written_plans)
    )


def test_cli_output_matches_reference_sql(spark, data_dirs, tmp_path):
    main(["benchmark_leaks", data_dirs["sf0.01"], str(tmp_path / "leaks")])
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(
                f"{data_dirs['sf0.01']}/{name}.parquet"
            ).create_view(name)
        expected = connection.sql(BENCHMARK_LEAKS_SQL).to_arrow_table()
    assert expected.num_rows
    assert_same_rows(pq.read_table(tmp_path / "leaks"), expected)


def test_handles_edge_case_rows(spark, nothing_broadcast):
    question = "what is the airspeed of an unladen swallow"
    items_df = table(
        spark,
        [
            (1, question),
            (1, question),
            (None, "Red herring?"),
            (3, None),
            (4, ""),
            (5, "?!"),
        ],
        ITEMS_SCHEMA,
    )
    long_text = f"{random_text(random.Random(13), 60_000)} {question}"
    rows = [
        (1, None),
        (2, ""),
        (3, question),
        (3, question),
        (4, "a red herring"),
        (5, "red or herring"),
        (6, long_text),
    ]
    documents_df = table(
        spark, [*rows, (None, question), (None, "clean"), (4, "same id, but clean")]
    )
    actual = find_leaks(documents_df, items_df).orderBy("doc_id").collect()
    assert actual == [(None, 1, 1), (3, 1, 1), (4, None, 1), (6, 1, 1)]

    clean_df = drop_contaminated(documents_df, items_df)
    assert clean_df.dtypes == documents_df.dtypes
    assert {row.text for row in clean_df.collect()} == {
        None,
        "",
        "red or herring",
        "clean",
        "same id, but clean",
    }


@pytest.mark.parametrize(
    ("documents", "items"), [([], [(1, "some words")]), ([(1, "some words")], [])]
)
def test_handles_empty_input(spark, documents, items):
    assert (
        find_leaks(table(spark, documents), table(spark, items, ITEMS_SCHEMA)).collect()
        == []
    )
