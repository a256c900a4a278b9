"""Streaming Parquet file sources with explicit schemas.

A file with a missing column fails its micro-batch with a ``MissingColumnsError``, so none of that batch is committed.
"""

from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from jetwake import schemas
from jetwake.settings import EXPORT_FILE_PATTERN
from jetwake.sources.export import FILE_NAME, read_footer, require_columns


def export_files(
    spark: SparkSession, raw_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the supplier's raw export files, adding each row's source file name and index within that file."""
    df = _read_file_stream(
        spark,
        raw_dir,
        schemas.REQUIRED_EXPORT_COLUMNS,
        EXPORT_FILE_PATTERN,
        files_per_batch,
    )
    return df.selectExpr(
        "_place AS row_id", "_file AS source_file", *schemas.REQUIRED_EXPORT_COLUMNS
    )


def read_delivery_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream export rows that already have ``source_file`` and ``row_id`` columns, like the ``raw_flights`` table."""
    columns = {
        "source_file": "string",
        "row_id": "bigint",
        **schemas.REQUIRED_EXPORT_COLUMNS,
    }
    return _read_file_stream(
        spark, folder, columns, "*.parquet", files_per_batch
    ).select(*columns)


def position_reports(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream individual position reports from the live feed."""
    columns = schemas.POSITION_REPORT_COLUMNS
    return _read_file_stream(
        spark, folder, columns, "*.parquet", files_per_batch
    ).select(*columns)


def _read_file_stream(
    spark: SparkSession,
    folder: str,
    columns: Mapping[str, str],
    pattern: str,
    files_per_batch: int | None,
) -> DataFrame:
    reader = spark.readStream.schema(schemas.to_ddl(columns)).option(
        "pathGlobFilter", pattern
    )
    # By default Spark ignores files modified over a week before the newest one, which could skip late-arriving files.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    source_df = reader.parquet(str(folder))
    records_df = source_df.selectExpr(
        *columns, f"{FILE_NAME} AS _file", "_metadata.row_index AS _place"
    )

    def validate_file_schemas(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch["uri"].to_pylist()):
            require_columns(uri, read_footer(uri)[0], columns)
        return iter(())

    # The validation branch sees the same files in each micro-batch. It reads no data columns and emits no rows.
    file_uris_df = source_df.filter("_metadata.row_index = 0").selectExpr(
        "_metadata.file_path AS uri"
    )
    return records_df.union(
        file_uris_df.mapInArrow(validate_file_schemas, records_df.schema)
    )
