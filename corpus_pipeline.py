"""Corpus preprocessing pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages except the last
preserve the input columns. See each stage's operator for how it handles null and malformed rows.

The stages share executors, whose heaps stay full after the first shuffles. Stages that send text to Python workers
therefore limit the session's Arrow batch size.
"""

from pyspark.sql import DataFrame, SparkSession

from jetwake.llm.batches import limit_arrow_batch_size
from jetwake.llm.decontamination import drop_contaminated
from jetwake.llm.language import keep_identified, train_language_model
from jetwake.llm.lines import drop_repeated_lines
from jetwake.llm.queries import packed_pieces, read_table
from jetwake.llm.simhash import drop_near_duplicates
from jetwake.sources.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language ID model on the labelled documents in ``sf_dir`` and drop documents in unknown languages."""
    limit_arrow_batch_size(spark)
    return keep_identified(
        docs, train_language_model(read_table(spark, sf_dir, "documents"))
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines. Documents left empty are kept and form one duplicate group in the next stage."""
    return drop_repeated_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate group (SimHash Hamming distance of at most 3)."""
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into 2,048-token sequences and return the resulting chunks."""
    limit_arrow_batch_size(spark)
    return packed_pieces(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing each as Parquet in the shared checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
