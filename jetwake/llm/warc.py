"""Write pages to byte-for-byte reproducible WARC 1.1 archives and read them back.

Records are range-partitioned into shards and sorted by ``page_id``. Each task writes one gzip member per record and
rolls over to a new file when the next member would exceed the size limit. Headers, IDs and digests are derived
deterministically from the rows. A committed folder contains the ``.warc.gz`` files, a Parquet table listing their sizes
and digests, and a ``manifest.json`` that points to that table.
"""

import gzip
import hashlib
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from jetwake.functions import exprs
from jetwake.llm.batches import SLICE_BYTES, split_batches
from jetwake.llm.outputs import (
    StagedFile,
    commit,
    new_table_name,
    open_file,
    read_manifest,
    get_uncommitted_folder,
)
from jetwake.llm.shards import SHARD_BYTES, partition_into_shards
from jetwake.operators.lookup import Lookup
from jetwake.sources.files import Folder

_PLACEHOLDER_URL = "about:blank"
_URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_WARCINFO_BLOCK = b"software: jetwake\r\nformat: WARC File Format 1.1\r\n"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

_FILE_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "records": pa.int64(),
        "first_page_id": pa.int64(),
        "last_page_id": pa.int64(),
        "bytes": pa.int64(),
        "sha256": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "file": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 100,
    file_bytes: int = 8 * 2**20,
    shard_bytes: int = SHARD_BYTES,
    level: int = 4,
) -> DataFrame:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row and return the file listing.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the lowest ``page_id`` is written as a
    response record and the rest as revisit records. A file exceeds ``file_bytes`` only if a single record does.

    A null ``html`` becomes an empty payload, a null ``url`` becomes ``about:blank``, and invalid URI characters are
    percent-encoded. Rows with a null ID sort first and are always responses. Duplicate rows each get a record of the
    same type with a unique record ID. Empty input produces a manifest with no files. Extra columns are ignored.
    """
    folder = get_uncommitted_folder(pages.sparkSession, path)
    write_shard = partial(
        _write_shard,
        uri=folder.uri(),
        date=captured_at,
        file_bytes=file_bytes,
        level=level,
    )
    records = partition_into_shards(
        _plan_records(pages, min_revisit_bytes), "page_id", "payload", shard_bytes
    )
    files_table = new_table_name("files")
    records.mapInArrow(write_shard, from_arrow_schema(_FILE_SCHEMA)).write.parquet(
        f"{folder.path}/{files_table}"
    )
    commit(folder, files=files_table, captured_at=captured_at)
    return list_archive_files(pages.sparkSession, path)


def list_archive_files(spark: SparkSession, path: str) -> DataFrame:
    """Return each committed file with its record count, first and last page ID, size and SHA-256 digest."""
    folder = Folder(spark, path)
    return spark.read.schema(from_arrow_schema(_FILE_SCHEMA)).parquet(
        f"{path}/{read_manifest(folder)['files']}"
    )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read all page records from the committed files. A digest mismatch or missing record fails the job.

    ``payload_bytes`` and ``payload_digest`` always describe the full payload. For revisit records, ``payload`` is null
    and ``refers_to`` is the ``page_id`` of the record that stores it.
    """
    files = list_archive_files(spark, path)
    read_files = partial(_read_files, uri=Folder(spark, path).uri())
    return files.repartitionByRange(max(files.count(), 1), "file").mapInArrow(
        read_files, from_arrow_schema(_RECORD_SCHEMA)
    )


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Identify revisit records by digest so that duplicate payloads are dropped before the sort."""
    payloads = pages.selectExpr(
        "bigint(page_id) AS page_id",
        f"nvl(url, '{_PLACEHOLDER_URL}') AS url",
        "binary(nvl(html, '')) AS payload",
    ).selectExpr(
        "*", "length(payload) AS payload_bytes", "sha2(payload, 256) AS digest"
    )
    originals = (
        payloads.where(f"payload_bytes >= {min_revisit_bytes} AND page_id IS NOT NULL")
        .groupBy("digest")
        .agg(*exprs("min(struct(page_id, url)) AS first", "max(page_id) AS last_id"))
        .where("first.page_id < last_id")
        .drop("last_id")
    )
    return (
        Lookup(originals, ["digest"])
        .join(payloads, spread_by=["page_id"], how="left")
        .selectExpr(
            "page_id",
            "url",
            "digest",
            "payload_bytes",
            "if(first.page_id < page_id, first, NULL) AS original",
            "if(first.page_id < page_id, X'', payload) AS payload",
        )
    )


def _record_id(*key_parts) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, '/'.join(map(str, key_parts))).urn}>"


def _build_gzip_member(headers: dict, block: bytes, date: str, level: int) -> bytes:
    """Serialize a record as a gzip member with no timestamp, omitting headers whose value is ``None``."""
    headers = headers | {
        "WARC-Date": date,
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Length": len(block),
    }
    header_text = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return gzip.compress(
        b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header_text.encode(), block), level, mtime=0
    )


def _build_page_records(rows: Iterable[dict]) -> Iterator[tuple[dict, bytes]]:
    """Yield the WARC headers and content block for each row."""
    for page_id, page_rows in groupby(rows, itemgetter("page_id")):
        digest_counts = Counter()
        for row in page_rows:
            digest, original = row["digest"], row["original"]
            headers = {
                "WARC-Type": "revisit" if original else "response",
                "WARC-Record-ID": _record_id(page_id, digest, digest_counts[digest]),
                "WARC-Target-URI": quote(row["url"], _URL_SAFE_CHARS),
                "WARC-Payload-Digest": f"sha256:{digest}",
                "Content-Type": "application/http; msgtype=response",
                "Page-ID": page_id,
            }
            if original:
                headers |= {
                    "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                    "WARC-Refers-To": _record_id(original["page_id"], digest, 0),
                    "WARC-Refers-To-Target-URI": quote(
                        original["url"], _URL_SAFE_CHARS
                    ),
                    "Refers-To-Page-ID": original["page_id"],
                }
            digest_counts[digest] += 1
            yield headers, _HTTP_HEADER_TEMPLATE % row["payload_bytes"] + row["payload"]


def _write_shard(
    batches, uri: str, date: str, file_bytes: int, level: int
) -> Iterator[pa.RecordBatch]:
    rows = (
        row for batch in split_batches(batches, "payload") for row in batch.to_pylist()
    )
    for shard, shard_rows in groupby(rows, itemgetter("shard")):
        members = (
            (headers, _build_gzip_member(headers, block, date, level))
            for headers, block in _build_page_records(shard_rows)
        )
        headers, member = next(members)
        file_entries = []
        while member:
            file, page_ids = StagedFile(uri), []
            warcinfo_headers = {
                "WARC-Type": "warcinfo",
                "WARC-Record-ID": _record_id("before", headers["WARC-Record-ID"]),
                "Content-Type": "application/warc-fields",
            }
            file.append(
                _build_gzip_member(warcinfo_headers, _WARCINFO_BLOCK, date, level)
            )
            while member and (not page_ids or file.size + len(member) <= file_bytes):
                file.append(member)
                page_ids.append(headers["Page-ID"])
                headers, member = next(members, (None, None))
            file_name = file.publish(
                f"pages-{shard:07d}-{len(file_entries):05d}", ".warc.gz"
            )
            file_stats = (
                file_name,
                len(page_ids),
                page_ids[0],
                page_ids[-1],
                file.size,
                file.digest.hexdigest(),
            )
            file_entries.append(dict(zip(_FILE_SCHEMA.names, file_stats)))
        yield pa.RecordBatch.from_pylist(file_entries, _FILE_SCHEMA)


def _parse_records(stream: BinaryIO) -> Iterator[tuple[dict, bytes]]:
    while stream.readline():
        headers = dict(
            line.decode().removesuffix("\r\n").split(": ", 1)
            for line in iter(stream.readline, b"\r\n")
        )
        block = stream.read(int(headers["Content-Length"]))
        if (
            headers["WARC-Block-Digest"]
            != f"sha256:{hashlib.sha256(block).hexdigest()}"
        ):
            raise ValueError(
                f"Record {headers['WARC-Record-ID']} does not match its block digest"
            )
        stream.read(len(b"\r\n\r\n"))
        if headers["WARC-Type"] != "warcinfo":
            yield headers, block


def _record_to_row(headers: dict, block: bytes) -> dict:
    http_headers, _, payload = block.partition(b"\r\n\r\n")
    page_id = headers.get("Page-ID")
    refers_to = headers.get("Refers-To-Page-ID")
    digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
    if not refers_to and digest != hashlib.sha256(payload).hexdigest():
        raise ValueError(
            f"Record {headers['WARC-Record-ID']} does not match its payload digest"
        )
    return {
        "page_id": page_id and int(page_id),
        "url": headers["WARC-Target-URI"],
        "record_type": headers["WARC-Type"],
        "refers_to": refers_to and int(refers_to),
        "payload_bytes": (
            int(http_headers.rpartition(b"Content-Length: ")[2])
            if refers_to
            else len(payload)
        ),
        "payload_digest": digest,
        "payload": None if refers_to else payload,
    }


def _read_files(batches, uri: str) -> Iterator[pa.RecordBatch]:
    for file_entry in (row for batch in batches for row in batch.to_pylist()):
        rows, buffered_bytes, record_count = [], 0, 0
        with open_file(uri, file_entry["file"]) as file, gzip.open(file) as stream:
            for record_count, (headers, block) in enumerate(_parse_records(stream), 1):
                rows.append(
                    _record_to_row(headers, block) | {"file": file_entry["file"]}
                )
                buffered_bytes += len(block)
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
        if record_count != file_entry["records"]:
            raise ValueError(
                f"{file_entry['file']} holds {record_count} of its {file_entry['records']} records"
            )
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
