import logging
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from jetwake.schemas import REQUIRED_EXPORT_COLUMNS
from jetwake.sources import export, merges
from jetwake.sources.export import MissingColumnsError, read_export
from jetwake.sources.merges import merge_aggregates, insert_new, upsert
from jetwake.sources.scratch import materialize, new_scratch_path, get_materialized_size
from jetwake.sources.store import Store, Table, read_table
from tests.rows import to_arrow_table, make_flight, values, write_export_file

COUNTS_TABLE = Table(
    "counts", {"name": "string", "amount": "bigint", "day": "date"}, ("name",), "day"
)


@pytest.fixture
def counts(spark):
    """Return a DataFrame factory for ``COUNTS_TABLE``. Each row's day of month is the length of its name."""

    def make_counts_df(**amounts: int):
        rows = [
            (name, amount, date(2025, 1, len(name))) for name, amount in amounts.items()
        ]
        return spark.createDataFrame(rows, list(COUNTS_TABLE.columns))

    return make_counts_df


@pytest.fixture(params=[1, 100], ids=["many files", "few files"])
def either_way(request, monkeypatch):
    monkeypatch.setattr(export, "FOOTERS_PER_TASK", request.param)


@pytest.mark.usefixtures("either_way")
def test_read_export_resolves_columns_by_name_across_schemas(spark, tmp_path, caplog):
    write_export_file(
        tmp_path / "b c+1%.snappy.parquet",
        [make_flight("b0"), make_flight("b1")],
        without=["serials"],
    )
    write_export_file(
        tmp_path / "ignored.parquet", [make_flight("no")], without=["track"]
    )
    reordered_table = to_arrow_table([make_flight("a0", row_id=77)])
    reordered_table = reordered_table.select(
        reordered_table.column_names[::-1]
    ).rename_columns({"firstseen": "firstSeen"})
    pq.write_table(reordered_table, tmp_path / "añ.snappy.parquet")

    with caplog.at_level(logging.INFO, "jetwake"):
        export_df = read_export(spark, str(tmp_path))
    assert export_df.columns == ["row_id", "source_file", *REQUIRED_EXPORT_COLUMNS]
    assert values(
        export_df.filter("firstseen > 0"), "icao24", "source_file", "row_id"
    ) == [
        ("a0", "añ.snappy.parquet", 0),
        ("b0", "b c+1%.snappy.parquet", 2**36),
        ("b1", "b c+1%.snappy.parquet", 2**36 + 1),
    ]
    assert "2 files with 3 rows" in caplog.text


def test_read_export_raises_when_no_files_match(spark, tmp_path):
    write_export_file(tmp_path / "other.parquet", [make_flight()])
    for export_dir in (tmp_path, tmp_path / "absent"):
        with pytest.raises(FileNotFoundError, match=str(export_dir)):
            read_export(spark, str(export_dir))


def test_read_export_rejects_duplicate_file_names(spark, tmp_path):
    for day in (1, 2):
        write_export_file(
            tmp_path / f"day={day}" / "part.snappy.parquet", [make_flight()]
        )
    with pytest.raises(ValueError, match="repeat a file name"):
        read_export(spark, str(tmp_path))


@pytest.mark.usefixtures("either_way")
def test_read_export_raises_when_any_file_lacks_required_columns(spark, tmp_path):
    write_export_file(tmp_path / "a.snappy.parquet", [make_flight()])
    write_export_file(tmp_path / "b.snappy.parquet", [], without=["callsign"])
    write_export_file(tmp_path / "c.snappy.parquet", [make_flight()])
    with pytest.raises(MissingColumnsError, match="b.snappy.parquet lacks .* callsign"):
        read_export(spark, str(tmp_path))


def test_writes_are_visible_to_readers_only_after_commit(spark, tmp_path, counts):
    writer = Store(spark, tmp_path)
    writer.replace(COUNTS_TABLE, counts(a=1))
    with pytest.raises(FileNotFoundError):
        read_table(spark, tmp_path, COUNTS_TABLE)
    writer.commit()
    snapshot_df = read_table(spark, tmp_path, COUNTS_TABLE)
    concurrent_writer = Store(spark, tmp_path)

    writer.replace(COUNTS_TABLE, counts(bb=2))
    assert values(read_table(spark, tmp_path, COUNTS_TABLE), "name") == ["a"]
    writer.commit()
    assert values(read_table(spark, tmp_path, COUNTS_TABLE), "name") == ["bb"]
    assert values(snapshot_df, "name") == ["a"]
    with pytest.raises(FileExistsError):
        concurrent_writer.commit()


def test_merges_rewrite_only_affected_partitions(spark, tmp_path, counts):
    store = Store(spark, tmp_path)
    store.replace(COUNTS_TABLE, counts(a=1, b=2, ccc=3))
    day1_dir, day3_dir = store.folders(COUNTS_TABLE.name)

    assert values(insert_new(store, COUNTS_TABLE, counts(a=9, dd=4)), "name") == ["dd"]
    upsert(store, COUNTS_TABLE, counts(b=20, e=5))
    merge_aggregates(
        store,
        COUNTS_TABLE,
        counts(a=-1, e=1, f=7),
        {"amount": "sum"},
        keep="amount > 0",
    )

    assert dict(values(store.read(COUNTS_TABLE), "name", "amount")) == {
        "b": 20,
        "ccc": 3,
        "dd": 4,
        "e": 6,
        "f": 7,
    }
    assert day3_dir in store.folders(COUNTS_TABLE.name)
    superseded = store.superseded()
    assert day1_dir in superseded and len(superseded) == 2
    assert all(Path(folder).exists() for folder in superseded)


def test_repeated_appends_trigger_partition_compaction(
    spark, tmp_path, counts, monkeypatch
):
    monkeypatch.setattr(merges, "MAX_FOLDERS_PER_PARTITION", 3)
    store = Store(spark, tmp_path)
    for name in "abcd":
        insert_new(store, COUNTS_TABLE, counts(**{name: 1}))
    assert values(store.read(COUNTS_TABLE), "name") == list("abcd")
    assert len(store.folders(COUNTS_TABLE.name)) == 2


def test_materialize_writes_to_checkpoint_dir(spark):
    (file,) = materialize(spark.range(0, 1, 1, 1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


@pytest.mark.parametrize("files", [1, 12])
def test_materialized_size_reports_rows_and_bytes(spark, files):
    size = get_materialized_size(
        materialize(spark.range(0, 1200, 1, files).selectExpr("xxhash64(id) AS noise"))
    )
    assert size.rows == 1200 and 8 * 1200 <= size.stored_bytes <= 16 * 1200


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "rows")
