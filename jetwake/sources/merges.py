"""Merge a batch of rows into a stored table, reading and rewriting only the affected partitions."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame

from jetwake.functions import exprs
from jetwake.sources.store import Store, Table

MAX_FOLDERS_PER_PARTITION = 24


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the context. Lost blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def get_affected_partitions(table: Table, rows: DataFrame) -> list | None:
    """Collect the rows' distinct partition values (at most one per hour), or return None if unpartitioned."""
    if not table.partition_by:
        return None
    return [row[0] for row in rows.selectExpr(table.partition_by).distinct().collect()]


def compact(store: Store, table: Table) -> None:
    """Compact partitions fragmented by repeated appends."""
    folder_counts = store.folders_per_partition(table)
    fragmented = [
        partition
        for partition in folder_counts
        if folder_counts[partition] >= MAX_FOLDERS_PER_PARTITION
    ]
    if fragmented:
        store.replace(table, store.read(table, fragmented), fragmented)


def insert_new(store: Store, table: Table, rows: DataFrame) -> DataFrame:
    """Append and return the rows whose key is not already in the table. Input keys must be unique."""
    if not store.has(table):
        return store.append(table, rows)
    compact(store, table)
    with cached(table.conform(rows)) as rows:
        existing_df = store.read(table, get_affected_partitions(table, rows))
        return store.append(table, rows.join(existing_df, list(table.key), "left_anti"))


def upsert(store: Store, table: Table, rows: DataFrame) -> None:
    """Insert rows, replacing existing rows with the same key. Input keys must be unique."""
    if not store.has(table):
        store.append(table, rows)
        return
    with cached(table.conform(rows)) as rows:
        affected_partitions = get_affected_partitions(table, rows)
        unchanged_df = store.read(table, affected_partitions).join(
            rows, list(table.key), "left_anti"
        )
        store.replace(table, unchanged_df.unionByName(rows), affected_partitions)


def merge_aggregates(
    store: Store,
    table: Table,
    updates_df: DataFrame,
    agg_functions: Mapping[str, str],
    keep: str = "true",
) -> DataFrame:
    """Merge partial aggregates into the stored aggregates and return the rows of the rewritten partitions.

    ``agg_functions`` maps each measure to its aggregate function. Merged rows that fail the ``keep`` predicate are
    removed from the table.
    """
    if not store.has(table):
        return store.append(table, updates_df.filter(keep))
    with cached(table.conform(updates_df)) as updates_df:
        affected_partitions = get_affected_partitions(table, updates_df)
        merged_df = (
            store.read(table, affected_partitions)
            .unionByName(updates_df)
            .groupBy(*(name for name in table.columns if name not in agg_functions))
            .agg(
                *exprs(
                    *(
                        f"{function}({name}) AS {name}"
                        for name, function in agg_functions.items()
                    )
                )
            )
        )
        return store.replace(table, merged_df.filter(keep), affected_partitions)
