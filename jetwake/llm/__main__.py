"""CLI entry point for ``python -m jetwake.llm``: run one operator on a data directory and write the result."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from jetwake.llm import queries
from jetwake.session import build_session

_JOBS = {
    job.__name__: job
    for job in (
        queries.page_texts,
        queries.document_languages,
        queries.documents_without_repeated_lines,
        queries.near_duplicate_documents,
        queries.near_duplicate_embeddings,
        queries.benchmark_leaks,
        queries.threaded_conversations,
        queries.packed_documents,
        queries.stored_token_ids,
        queries.archived_pages,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and write its output as Parquet."""
    parser = argparse.ArgumentParser(
        prog="python -m jetwake.llm",
        description="Prepare a text corpus on Apache Spark.",
    )
    parser.add_argument(
        "--master", help="the Spark master, if not given to spark-submit"
    )
    parser.add_argument("job", choices=_JOBS, metavar="job", help=", ".join(_JOBS))
    parser.add_argument("data_dir")
    parser.add_argument("out", help="a new folder for the result")
    options = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(options.master)
    _JOBS[options.job](spark, options.data_dir).write.parquet(options.out)


if __name__ == "__main__":
    main()
