"""Query entry points that run the LLM operators given a SparkSession and a data directory.

The directory contains ``documents``, ``benchmark``, ``conversations``, ``embeddings`` and ``pages`` as
``<table>.parquet``. Tokenizers are loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment
variable.
"""

import os

from pyspark.sql import DataFrame, SparkSession

from jetwake.llm.decontamination import find_leaks
from jetwake.llm.embeddings import cluster_embeddings
from jetwake.llm.extraction import extract_main_text
from jetwake.llm.language import identify_languages, train_language_model
from jetwake.llm.lines import deduplicate_lines
from jetwake.llm.packing import pack_documents
from jetwake.llm.quotations import thread_conversations
from jetwake.llm.simhash import cluster_by_simhash
from jetwake.llm.token_store import write_token_store
from jetwake.llm.warc import read_archives, write_archives
from jetwake.sources.scratch import new_scratch_path

IS_HELD_OUT = "nvl(crc32(string(doc_id)) % 5 = 0, false)"

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), originals AS (
    SELECT *, CASE WHEN payload_bytes >= 100
                   THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM originals
"""

BENCHMARK_LEAKS_SQL = r"""
WITH worded AS (
    SELECT is_item, id, regexp_extract_all(lower(text), '[\pL\p{Nd}]+') AS words
    FROM (SELECT true AS is_item, item_id AS id, text FROM benchmark UNION SELECT false, doc_id, text FROM documents)
), shingled AS (
    SELECT is_item, id,
           list_distinct([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, len(words) - 3)]) AS shingles
    FROM worded
), shingles AS (
    SELECT is_item, id, len(shingles) AS total, unnest(shingles) AS shingle FROM shingled
)
SELECT document.id AS doc_id, item.id AS item_id, count(*) / item.total AS containment
FROM shingles document JOIN shingles item USING (shingle)
WHERE item.is_item AND NOT document.is_item
GROUP BY document.id, item.id, item.total HAVING 5 * count(*) >= 4 * item.total
"""


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and near-duplicate cluster."""
    clusters = cluster_by_simhash(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )
    return clusters.selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and language spans, holding out 20% of the documents from training."""
    documents = read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        documents, train_language_model(documents.filter(f"NOT {IS_HELD_OUT}"))
    )
    return predictions.selectExpr(
        "doc_id", f"{IS_HELD_OUT} AS held_out", "lang_pred", "score", "spans"
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    return deduplicate_lines(read_table(spark, data_dir, "documents"))


def threaded_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all messages with quoted text removed, numbered in reply order."""
    return thread_conversations(read_table(spark, data_dir, "conversations"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contaminated documents paired with the benchmark items they contain."""
    return find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's cluster and its count of near duplicates with the same label."""
    return cluster_embeddings(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.98
    )


def stored_token_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to a token store and read back each one's offset, token count and checksum."""
    documents = read_table(spark, data_dir, "documents")
    tokenizer_file = _tokenizer(tokenizer_dir, "byte_bpe_50k.json")
    store = write_token_store(
        documents, new_scratch_path(spark, "tokens"), tokenizer_file, end_id=2
    )
    return store.read().selectExpr(
        "doc_id", "start", "length(ids) DIV 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and read back each record's metadata."""
    path = new_scratch_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), path, min_revisit_bytes=100)
    return read_archives(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens."""
    return packed_pieces(read_table(spark, data_dir, "documents"), tokenizer_dir)


def packed_pieces(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack the documents into sequences of 2,048 tokens and return each chunk's position and checksum."""
    chunks = pack_documents(
        documents, _tokenizer(tokenizer_dir, "word_bpe_49k.json"), end_id=1, window=2048
    )
    return chunks.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def _tokenizer(tokenizer_dir: str | None, file_name: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], file_name)
