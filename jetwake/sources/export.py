"""Read a directory of raw export files into a single DataFrame."""

import logging
import math
import sys
from collections.abc import Iterable, Iterator
from string import punctuation
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from jetwake.functions import exprs
from jetwake.operators.lookup import broadcast_if_small
from jetwake.schemas import DELIVERY_ORDER, REQUIRED_EXPORT_COLUMNS, to_ddl
from jetwake.settings import EXPORT_FILE_PATTERN
from jetwake.sources.files import Folder

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

log = logging.getLogger(__name__)

FOOTERS_PER_TASK = 100
FILE_NAME = "url_decode(replace(_metadata.file_name, '+', '%2B'))"

_IDS_PER_FILE = 2**36


class MissingColumnsError(ValueError):
    """Raised when a file is missing required columns."""


def read_export(
    spark: SparkSession,
    raw_dir: str,
    pattern: str = EXPORT_FILE_PATTERN,
    own_row_ids: bool = False,
    all_columns: bool = False,
) -> DataFrame:
    """Read the required columns of every matching file, adding ``source_file`` and ``row_id`` to each row.

    The generated ID is unique within the directory and increases with file name, then row index. With ``own_row_ids``
    it is read from the files instead. ``all_columns`` also includes any other columns, with lowercase names.
    Raises ``FileNotFoundError`` if no file matches and ``MissingColumnsError`` if any file lacks a required column.
    """
    if not Folder(spark, raw_dir).exists():
        raise FileNotFoundError(f"The export folder {raw_dir} does not exist")
    required_columns = (
        {"row_id": "bigint", **REQUIRED_EXPORT_COLUMNS}
        if own_row_ids
        else REQUIRED_EXPORT_COLUMNS
    )
    df = spark.read.schema(to_ddl(required_columns)).parquet(
        str(raw_dir), pathGlobFilter=pattern
    )
    files = df.inputFiles()
    file_names = sorted({unquote(file.rpartition("/")[2]) for file in files})
    if not files:
        raise FileNotFoundError(f"No file in {raw_dir} matches {pattern}")
    if len(file_names) < len(files):
        raise ValueError(
            f"Subfolders of {raw_dir} repeat a file name, so their rows could not be told apart"
        )

    file_schemas = _collect_distinct_schemas(spark, files)
    for file_schema in file_schemas:
        require_columns(file_schema.example, file_schema.names, required_columns)
    log.info(
        "Extract: %d files with %d rows in %s",
        len(files),
        sum(file_schema.rows for file_schema in file_schemas),
        raw_dir,
    )

    output_columns = list(REQUIRED_EXPORT_COLUMNS)
    if all_columns:
        schema = df.select(*required_columns).schema
        for field in (
            field
            for file_schema in file_schemas
            for field in spark.read.parquet(unquote(file_schema.example)).schema
        ):
            if field.name.lower() not in (*output_columns, *DELIVERY_ORDER):
                output_columns.append(field.name.lower())
                schema.add(output_columns[-1], field.dataType)
        df = spark.read.schema(schema).parquet(str(raw_dir), pathGlobFilter=pattern)

    file_numbers = spark.createDataFrame(
        pa.table({"source_file": file_names, "_file_number": range(len(file_names))})
    )
    return (
        df.selectExpr(
            "*", f"{FILE_NAME} AS source_file", "_metadata.row_index AS _place"
        )
        .join(broadcast_if_small(file_numbers, len(file_names)), "source_file", "left")
        .selectExpr(
            (
                "row_id"
                if own_row_ids
                else f"_file_number * {_IDS_PER_FILE} + _place AS row_id"
            ),
            "source_file",
            *(f"`{name}`" for name in output_columns),
        )
    )


def read_footer(uri: str) -> tuple[list[str], int]:
    """Read the lowercase column names and row count from a Parquet file's footer."""
    # Arrow accepts only ASCII URIs and uses the s3 scheme instead of Hadoop's s3a.
    footer = pq.read_metadata(
        quote(uri, safe=punctuation).replace("s3a://", "s3://", 1)
    )
    return [
        name.lower() for name in footer.schema.to_arrow_schema().names
    ], footer.num_rows


def require_columns(uri: str, file_columns: list[str], required: Iterable[str]) -> None:
    """Raise ``MissingColumnsError`` if a file lacks required columns, which a scan would silently fill with nulls."""
    missing = [name for name in required if name not in file_columns]
    if missing:
        raise MissingColumnsError(
            f"{uri} lacks the required columns {', '.join(missing)}"
        )


def _collect_distinct_schemas(spark: SparkSession, files: list[str]) -> list:
    """Collect each distinct list of column ``names``, with its total ``rows`` and its first file as an ``example``."""

    def read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column_names, row_counts = zip(*map(read_footer, batch["uri"].to_pylist()))
            yield pa.record_batch(
                {
                    "uri": batch["uri"],
                    "names": list(column_names),
                    "rows": list(row_counts),
                }
            )

    uris = spark.createDataFrame(pa.table({"uri": files})).repartition(
        math.ceil(len(files) / FOOTERS_PER_TASK)
    )
    footers = uris.mapInArrow(
        read_footers, "uri string, names array<string>, rows bigint"
    )
    file_schemas = footers.groupBy("names").agg(
        *exprs("min(uri) AS example", "sum(rows) AS rows")
    )
    return sorted(file_schemas.collect(), key=lambda file_schema: file_schema.example)
