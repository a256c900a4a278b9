"""The ``jetwake`` command: load and maintain a warehouse, query it, and run any plan or stream."""

import argparse
from collections.abc import Sequence
from functools import partial
from inspect import signature

from pyspark.sql import DataFrame, SparkSession

from jetwake.operators.spatial import SectorIndex
from jetwake.plans.catalog import get_all_plans
from jetwake.quality.audit import check_delivery
from jetwake.quality.review import profile_export
from jetwake.session import build_session, log_to_console
from jetwake.sources import datasets
from jetwake.sources.export import read_export
from jetwake.sources.store import Store
from jetwake.streaming import feeds, flights, positions, sessions
from jetwake.warehouse.constraints import build_integrity_report
from jetwake.warehouse.corrections import apply_corrections
from jetwake.warehouse.dashboard import refresh_dashboard
from jetwake.warehouse.kpis import KPIS, run_kpi
from jetwake.warehouse.load import add_delivery, load_star, run_batch
from jetwake.warehouse.staging import read_staging
from jetwake.warehouse.star import StoredStar

# Each stream's feed and job.
_STREAM_JOBS = {
    "ingest": (feeds.export_files, flights.ingest),
    "movements": (feeds.export_files, flights.count_movements),
    "saturation": (feeds.export_files, flights.watch_saturation),
    "delays": (feeds.export_files, flights.score_delays),
    "flights": (feeds.position_reports, sessions.rebuild_flights),
    "aircraft": (feeds.position_reports, positions.track_aircraft),
    "occupancy": (feeds.position_reports, positions.count_sector_occupancy),
    "latency": (feeds.position_reports, positions.monitor_latency),
}
_STREAM_SETUP_JOBS = {
    "saturation": flights.prepare_saturation_watch,
    "delays": flights.prepare_delay_scoring,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and show its result or write it to ``--out``."""
    options = _build_parser().parse_args(argv)
    log_to_console()
    result = options.command(
        SparkSession.getActiveSession() or build_session(options.master), options
    )
    if result is not None and options.out:
        result.write.save(options.out, options.format, header=True)
    elif result is not None:
        result.show(options.show, truncate=False)


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild staging and the warehouse from all export files of a folder."""
    run_batch(spark, options.raw_dir, options.staging_dir, options.warehouse_dir)


def _review(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Store all profiles of a folder of export files, and give the figures of each file."""
    return profile_export(spark, options.raw_dir, options.reports_dir)["files"].orderBy(
        "archivo_origen"
    )


def _gather(spark: SparkSession, options: argparse.Namespace) -> None:
    """Gather a folder of export files into a new table of a data folder, on which plans can then run."""
    read_export(spark, options.raw_dir, all_columns=True).write.parquet(
        f"{options.data_dir}/{options.name}.parquet"
    )


def _check(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Count the rows of new export files that break the warehouse's rules."""
    return check_delivery(
        read_export(spark, options.raw_dir), StoredStar(spark, options.warehouse_dir)
    )


def _add(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add the flights of new export files that the warehouse lacks."""
    add_delivery(read_export(spark, options.raw_dir), options.warehouse_dir)


def _correct(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Merge new export files into staging, their versions winning."""
    return (
        apply_corrections(read_export(spark, options.raw_dir), options.staging_dir)
        .groupBy("action")
        .count()
    )


def _rebuild(spark: SparkSession, options: argparse.Namespace) -> None:
    """Reload the warehouse from staging, after corrections or streamed flights."""
    load_star(read_staging(spark, options.staging_dir), options.warehouse_dir)


def _audit(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Check the stored warehouse against all its rules."""
    return build_integrity_report(StoredStar(spark, options.warehouse_dir).tables())


def _kpi(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Answer one KPI from the warehouse."""
    if options.top is not None and "k" not in signature(KPIS[options.name]).parameters:
        raise SystemExit(f"{options.name} is not a ranking, so --top does not apply")
    parameters = {} if options.top is None else {"k": options.top}
    return run_kpi(options.name, StoredStar(spark, options.warehouse_dir), **parameters)


def _sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a statement on fact_vuelo, dim_fecha and dim_aeropuerto."""
    StoredStar(spark, options.warehouse_dir).register_views()
    return spark.sql(options.statement)


def _dashboard(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Refresh the stored panels of the dashboard."""
    return refresh_dashboard(spark, options.warehouse_dir, options.dashboard_dir)


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a ready-made plan on a data folder."""
    return get_all_plans()[options.name](spark, options.data_dir)


def _prepare(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fix a stream's capacities or baselines from the history in a data folder."""
    _STREAM_SETUP_JOBS[options.name](
        datasets.raw_flights(spark, options.data_dir), options.folder
    )


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Work off the files that have arrived in an inbox, once or every so often."""
    feed, job = _STREAM_JOBS[options.name]
    if options.name == "occupancy":
        if not options.data_dir:
            raise SystemExit("The occupancy stream needs --data-dir for its sectors")
        job = partial(
            job, sectors=SectorIndex(datasets.read_sectors(spark, options.data_dir))
        )
    job(
        feed(spark, options.inbox, options.files_per_batch),
        options.folder,
        every=options.every,
    ).awaitTermination()


def _superseded(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the paths within a warehouse, staging or stream folder that are no longer in use."""
    for path in Store(spark, options.folder).superseded():
        print(path)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="jetwake", description="Air traffic flow analytics on Apache Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, if not given to spark-submit"
    )
    parser.add_argument("--out", help="a new folder for the result")
    parser.add_argument(
        "--format",
        default="parquet",
        choices=["parquet", "csv", "json", "orc"],
        help="of that folder",
    )
    parser.add_argument(
        "--show", type=int, default=50, help="how many rows to print without --out"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def register(
        command, *arguments: str, names: Sequence[str] = ()
    ) -> argparse.ArgumentParser:
        own = commands.add_parser(
            command.__name__.lstrip("_"),
            help=command.__doc__,
            description=command.__doc__,
        )
        own.set_defaults(command=command)
        if names:
            own.add_argument(
                "name", choices=names, metavar="name", help=", ".join(names)
            )
        for argument in arguments:
            own.add_argument(argument)
        return own

    register(_load, "raw_dir", "staging_dir", "warehouse_dir")
    register(_review, "raw_dir", "reports_dir")
    register(_gather, "raw_dir", "data_dir", names=["raw_flights", "new_flights"])
    register(_check, "raw_dir", "warehouse_dir")
    register(_add, "raw_dir", "warehouse_dir")
    register(_correct, "raw_dir", "staging_dir")
    register(_rebuild, "staging_dir", "warehouse_dir")
    register(_audit, "warehouse_dir")
    register(_kpi, "warehouse_dir", names=list(KPIS)).add_argument(
        "--top", type=int, help="the length of a ranking"
    )
    register(_sql, "warehouse_dir", "statement")
    register(_dashboard, "warehouse_dir", "dashboard_dir")
    register(_run, "data_dir", names=sorted(get_all_plans()))
    register(_prepare, "data_dir", "folder", names=list(_STREAM_SETUP_JOBS))
    stream = register(_stream, "inbox", "folder", names=list(_STREAM_JOBS))
    stream.add_argument(
        "--every", help='keep running at this interval, such as "1 minute"'
    )
    stream.add_argument("--files-per-batch", type=int)
    stream.add_argument("--data-dir", help="the data folder that holds the sectors")
    register(_superseded, "folder")
    return parser
