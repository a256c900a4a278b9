"""Full and incremental warehouse loads. Each writes its tables, validates the written data, then commits them together."""

import logging
import time

from pyspark.sql import DataFrame, SparkSession

from jetwake.session import run_concurrently
from jetwake.sources.export import read_export
from jetwake.sources.scratch import (
    materialize,
    materialize_with_metrics,
    get_materialized_size,
)
from jetwake.sources.store import Store
from jetwake.warehouse import star
from jetwake.warehouse.constraints import enforce_constraints
from jetwake.warehouse.staging import enrich, write_staging
from jetwake.warehouse.tables import AIRPORTS, DATES, FACTS, STAGING

log = logging.getLogger(__name__)


def run_batch(
    spark: SparkSession,
    raw_dir: str,
    staging_dir: str,
    warehouse_dir: str,
    language: str = "es",
) -> None:
    """Run a full refresh: extract, clean, enrich, stage and load all export files in ``raw_dir``."""
    start_time = time.monotonic()
    staged = write_staging(read_export(spark, raw_dir), staging_dir)
    load_star(staged, warehouse_dir, language)
    log.info("Batch finished in %.1f s", time.monotonic() - start_time)


def load_star(staged: DataFrame, warehouse_dir: str, language: str = "es") -> None:
    """Create or replace the fact table and both dimensions from the stored staging table."""
    store = Store(staged.sparkSession, warehouse_dir)
    tables = _replace_dimensions(
        store,
        star.build_date_dimension(staged, language),
        star.build_airport_dimension(staged),
    )
    tables[FACTS.name] = store.replace(FACTS, star.fact_rows(staged), clustered=True)
    enforce_constraints(tables)
    store.commit()


def add_delivery(delivery: DataFrame, warehouse_dir: str, language: str = "es") -> int:
    """Incrementally load the new flights from a raw delivery and return the number inserted.

    Only the affected date partitions are read, and existing facts are never rewritten or assigned new IDs. The load
    is idempotent: adding the same delivery again is a no-op.
    """
    store = star.open_store(delivery.sparkSession, warehouse_dir)
    date_ids_expr = f"collect_set({star.date_id('fecha_vuelo')})"
    staged, date_ids = materialize_with_metrics(
        STAGING.conform(enrich(delivery)), date_ids_expr
    )
    existing_facts = store.read(FACTS, date_ids)
    new_flights = materialize(staged.join(existing_facts, list(FACTS.key), "left_anti"))
    new_count = get_materialized_size(new_flights).rows
    log.info("Delivery: %d new flights on %d days", new_count, len(date_ids))
    if not new_count:
        return 0

    existing_dates = store.read(DATES)
    tables = _replace_dimensions(
        store,
        existing_dates.unionByName(
            star.build_date_dimension(new_flights, language).join(
                existing_dates, "fecha", "left_anti"
            )
        ),
        star.merge_airport_dimensions(
            store.read(AIRPORTS), star.build_airport_dimension(new_flights)
        ),
    )
    (next_serial,) = existing_facts.selectExpr(
        f"coalesce(max(vuelo_id % {star.MAX_IDS_PER_DAY}) + 1, 0)"
    ).first()
    store.append(FACTS, star.fact_rows(new_flights, next_serial), clustered=True)
    # Flight IDs are prefixed with the date, so collisions can only occur within the affected partitions.
    enforce_constraints({**tables, FACTS.name: store.read(FACTS, date_ids)})
    store.commit()
    return new_count


def _replace_dimensions(
    store: Store, dates: DataFrame, airports: DataFrame
) -> dict[str, DataFrame]:
    stored = run_concurrently(
        store.spark,
        lambda: store.replace(DATES, dates),
        lambda: store.replace(AIRPORTS, airports),
    )
    return dict(zip((DATES.name, AIRPORTS.name), stored))
