"""Round-trip tests for WARC archives."""

import gzip
import hashlib
import random
import re
import shutil

import duckdb
import pytest
from pyspark.errors import PythonException

from jetwake.llm.queries import ARCHIVED_PAGES_SQL, archived_pages
from jetwake.llm.warc import list_archive_files, read_archives, write_archives
from tests.comparison import assert_same_rows
from tests.llm.corpus import random_text, table

PAGE_SCHEMA = "page_id long, url string, html string"
SIZE_LIMITS = {"file_bytes": 6000, "shard_bytes": 30_000}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(21)
    # Synthetic adversarial input: a payload that mimics a WARC record and a URL that attempts header injection.
    adversarial_rows = [
        (
            8,
            "http://a.example/é\r\nWARC-Type: x",
            "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n",
        )
    ]
    edge_case_payloads = [
        None,
        "",
        "x" * 99,
        "x" * 99,
        "é" * 50,
        "é" * 50,
        random_text(rng, 20_000),
    ]
    payloads = [random_text(rng, 150) for _ in range(80)]
    payloads += payloads[:1] * 40
    regular_rows = [
        (page_id, f"http://a.example/{page_id}", rng.choice(payloads))
        for page_id in range(10, 150)
    ]
    return [
        *((page_id, None, html) for page_id, html in enumerate(edge_case_payloads)),
        *adversarial_rows,
        *regular_rows,
        *regular_rows[:2],
    ]


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archives")
    write_archives(table(spark, rows, PAGE_SCHEMA), str(archive_dir), **SIZE_LIMITS)
    return archive_dir


def test_records_match_reference_sql_and_payloads_round_trip(spark, rows, folder):
    pages = spark.createDataFrame(rows, PAGE_SCHEMA).toArrow()
    expected = (
        duckdb.from_arrow(pages).query("pages", ARCHIVED_PAGES_SQL).to_arrow_table()
    )
    actual = read_archives(spark, str(folder)).toArrow()
    assert_same_rows(actual.select(expected.column_names), expected)

    records = {record["page_id"]: record for record in actual.to_pylist()}
    for page_id, _, html in rows:
        payload_page_id = (
            page_id
            if records[page_id]["refers_to"] is None
            else records[page_id]["refers_to"]
        )
        assert records[payload_page_id]["payload"] == (html or "").encode()
    assert records[8]["url"] == "http://a.example/%C3%A9%0D%0AWARC-Type:%20x"


def test_archived_pages_match_reference_sql_on_sample_data(spark, data_dirs):
    pages = duckdb.read_parquet(f"{data_dirs['sf0.01']}/pages.parquet")
    expected = pages.query("pages", ARCHIVED_PAGES_SQL).to_arrow_table()
    assert_same_rows(archived_pages(spark, data_dirs["sf0.01"]).toArrow(), expected)


def test_files_are_sorted_rolled_over_by_size_and_listed(spark, rows, folder):
    file_entries = list_archive_files(spark, str(folder)).orderBy("file").collect()
    file_contents = [(folder / entry.file).read_bytes() for entry in file_entries]
    assert [
        (len(content), hashlib.sha256(content).hexdigest()) for content in file_contents
    ] == [entry[-2:] for entry in file_entries]
    assert len(file_entries) > 10 and all(
        entry.bytes <= SIZE_LIMITS["file_bytes"] or entry.records == 1
        for entry in file_entries
    )

    archive = gzip.decompress(b"".join(file_contents)).decode()
    assert list(map(int, re.findall(r"\nPage-ID: (\d+)", archive))) == sorted(
        row[0] for row in rows
    )
    record_ids = re.findall(r"WARC-Record-ID: (\S+)", archive)
    assert len(set(record_ids)) == len(rows) + len(file_entries)
    assert set(re.findall(r"WARC-Refers-To: (\S+)", archive)) < set(record_ids)


def test_rerun_after_interruption_is_byte_identical_with_repartitioned_input(
    spark, rows, folder, tmp_path
):
    shutil.copy(next(folder.glob("*.warc.gz")), tmp_path)
    (tmp_path / "_draft-left-behind").write_bytes(b"half a file")
    write_archives(
        table(spark, rows[::-1], PAGE_SCHEMA).repartition(5),
        str(tmp_path),
        **SIZE_LIMITS,
    )
    expected, actual = (
        {path.name: path.read_bytes() for path in run_dir.glob("*.warc.gz")}
        for run_dir in (folder, tmp_path)
    )
    assert expected == actual
    with pytest.raises(FileExistsError):
        write_archives(table(spark, rows, PAGE_SCHEMA), str(tmp_path))


def test_detects_corrupt_payload(spark, tmp_path):
    write_archives(
        table(spark, [(None, None, "no id" * 30)] * 2, PAGE_SCHEMA), str(tmp_path)
    )
    assert (
        read_archives(spark, str(tmp_path)).select("page_id", "record_type").collect()
        == [(None, "response")] * 2
    )
    archive_path = next(tmp_path.glob("*.warc.gz"))
    # Deliberately corrupt the payload.
    archive_path.write_bytes(
        gzip.compress(
            gzip.decompress(archive_path.read_bytes()).replace(b"no id", b"my id")
        )
    )
    with pytest.raises(PythonException, match="does not match"):
        read_archives(spark, str(tmp_path)).collect()


def test_empty_input(spark, tmp_path):
    assert write_archives(table(spark, [], PAGE_SCHEMA), str(tmp_path)).collect() == []
    assert read_archives(spark, str(tmp_path)).collect() == []
