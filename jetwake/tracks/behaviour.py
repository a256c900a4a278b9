"""Per-flight track analysis: distance, data quality, flight phases and holding patterns."""

from pyspark.sql import DataFrame

from jetwake.functions import exprs, track
from jetwake.functions.geo import km_between, wrap_degrees
from jetwake.functions.labels import all_airports_known
from jetwake.functions.numbers import double, is_finite
from jetwake.operators.cleaning import join_clean_flights, filter_valid_rows
from jetwake.operators.trajectory import explode_track_legs, compute_track_metrics
from jetwake.settings import JUMP_KMH

# Maximum absolute vertical rate that counts as level flight.
LEVEL_M_PER_S = 1.5


def trajectory_metrics(raw: DataFrame) -> DataFrame:
    """Return each flight's point count, travelled and direct distance, altitude statistics and endpoints."""
    return join_clean_flights(compute_track_metrics(raw).drop("all_on_globe"), raw)


def build_quality_report(
    raw: DataFrame, gap_s: int = 600, jump_kmh: float = JUMP_KMH
) -> DataFrame:
    """Report each flight's valid points, out-of-order timestamps, gaps, position jumps and distance excluding jumps."""
    out_of_order_flags = f"zip_with(track.time, {track.array_tail('track.time')}, (earlier, later) -> later < earlier)"
    legs = explode_track_legs(
        raw,
        carry=[
            f"{track.length('time')} AS entries",
            f"coalesce(array_size(filter({out_of_order_flags}, back -> back)), 0) AS backward_steps",
        ],
    ).selectExpr(
        "*",
        "bigint(next.time) - point.time AS seconds",
        f"{km_between('point', 'next')} AS km",
    )
    is_jump = f"km * 3600 > {double(jump_kmh)} * seconds"
    quality_metrics = legs.groupBy("row_id").agg(
        *exprs(
            "max(entries) AS entries",
            "CAST(count(point.time) AS INT) AS usable_points",
            "max(backward_steps) AS backward_steps",
            f"CAST(count_if(seconds > {gap_s}) AS INT) AS gaps",
            f"CAST(count_if({is_jump}) AS INT) AS jumps",
            f"coalesce(sum(if({is_jump}, 0, km)), 0) AS plausible_km",
        )
    )
    return join_clean_flights(quality_metrics, raw)


def compute_phase_times(
    raw: DataFrame, level_m_per_s: float = LEVEL_M_PER_S
) -> DataFrame:
    """Compute each flight's seconds in the ground, climb, level and descent phases, and its level-offs in descent."""
    return join_clean_flights(_aggregate_phases(raw, level_m_per_s), raw)


def count_continuous_descents(
    raw: DataFrame, max_step_s: int = 120, min_steps: int = 5
) -> DataFrame:
    """Count well-sampled descents per known airport and the share that are continuous (no level-off, saving fuel).

    Sparse sampling can hide a level-off, so a flight is included only if, from its first descending step to its
    last, it has at least ``min_steps`` steps and none longer than ``max_step_s``.
    """
    step = f"""struct(bigint(b.time) - a.time AS seconds,
        (b.altitude - a.altitude) / (bigint(b.time) - a.time) < {double(-LEVEL_M_PER_S)} AS sinking)"""
    first_pos, reverse_pos = (
        f"int(array_position({order}(steps.sinking), true))"
        for order in ("", "reverse")
    )
    descent_durations = f"if({first_pos} > 0, slice(steps.seconds, {first_pos}, size(steps) + 2 - {first_pos} - {reverse_pos}), array())"
    is_well_sampled = f"""forall(transform(array(zip_with(samples, {track.array_tail("samples")}, (a, b) -> {step})),
        steps -> {descent_durations}), descent -> size(descent) >= {min_steps} AND array_max(descent) <= {max_step_s})"""
    phases = _aggregate_phases(raw, LEVEL_M_PER_S, is_well_sampled).filter(
        "descent_s > 0"
    )
    descents = join_clean_flights(phases, raw, "destination AS airport")
    return (
        descents.filter(all_airports_known("airport"))
        .groupBy("airport")
        .agg(
            *exprs(
                "count(*) AS arrivals",
                "count_if(level_offs = 0) / count(*) AS continuous_share",
                "avg(level_offs) AS mean_level_offs",
            )
        )
    )


def detect_holding(
    raw: DataFrame, min_turn_degrees: float = 330, window_s: int = 420
) -> DataFrame:
    """Detect holding patterns: flights that turn through at least ``min_turn_degrees`` within ``window_s``."""
    # If the headings span less than 180 degrees, the cumulative turn cannot exceed that span.
    is_candidate = f"array_max(track.heading) >= array_min(track.heading) + {double(min(min_turn_degrees, 180))}"
    airborne_samples = track.sorted_track_entries(
        ["heading", "onground"],
        "entry.heading BETWEEN 0 AND 360 AND entry.onground IS NOT TRUE",
    )
    heading_delta = wrap_degrees(
        "(double(sample.heading) - get(samples, place - 1).heading)"
    )
    turns = f"transform(samples, (sample, place) -> struct(sample.time, coalesce({heading_delta}, 0) AS turn))"
    # Few flights reach the threshold even over the whole track, so prefilter before the shuffle and window functions.
    meets_turn_threshold = f"""aggregate(turns, named_struct('total', 0D, 'low', 0D, 'high', 0D),
        (so_far, it) -> named_struct('total', so_far.total + it.turn,
                                     'low', least(so_far.low, so_far.total + it.turn),
                                     'high', greatest(so_far.high, so_far.total + it.turn)),
        swing -> swing.high - swing.low >= {min_turn_degrees})"""
    rolling_window = f"(PARTITION BY row_id ORDER BY second RANGE BETWEEN {window_s} PRECEDING AND CURRENT ROW)"
    holding_stats = (
        filter_valid_rows(raw)
        .selectExpr(
            "row_id", f"if({is_candidate}, {airborne_samples}, NULL) AS samples"
        )
        .selectExpr("row_id", f"{turns} AS turns")
        .selectExpr("row_id", f"inline(if({meets_turn_threshold}, turns, NULL))")
        .selectExpr("*", "bigint(time) AS second")
        .selectExpr(
            "*", "sum(turn) OVER (PARTITION BY row_id ORDER BY second) AS turned"
        )
        .selectExpr(
            "*",
            f"greatest(turned - min(turned) OVER {rolling_window}, max(turned) OVER {rolling_window} - turned) AS swing",
        )
        .filter(f"swing >= {min_turn_degrees}")
        .groupBy("row_id")
        .agg(
            *exprs(
                "int(count(*)) AS closing_samples",
                "min(time) AS first_closed",
                "max(time) AS last_closed",
            )
        )
    )
    return join_clean_flights(holding_stats, raw, "destination").selectExpr(
        "row_id", "destination", "closing_samples", "first_closed", "last_closed"
    )


def _aggregate_phases(
    raw: DataFrame, level_m_per_s: float, predicate: str = "true"
) -> DataFrame:
    """Aggregate phase durations and level-offs for the rows whose ``samples`` satisfy ``predicate``.

    Only samples at phase transitions are shuffled. The last sample counts as a transition and has a null phase.
    """

    def classify_phase(start: str, end: str) -> str:
        vertical_rate = (
            f"({end}.altitude - {start}.altitude) / (bigint({end}.time) - {start}.time)"
        )
        return f"""CASE WHEN {start} IS NULL OR {end} IS NULL THEN NULL
                        WHEN {start}.onground AND {end}.onground THEN 'ground'
                        WHEN {vertical_rate} > {double(level_m_per_s)} THEN 'climb'
                        WHEN {vertical_rate} < {double(-level_m_per_s)} THEN 'descent'
                        ELSE 'level' END"""

    with_neighbours = f"arrays_zip(array_prepend(samples, NULL), samples, {track.array_tail('samples')})"
    window = "OVER (PARTITION BY row_id ORDER BY time)"
    runs = (
        filter_valid_rows(raw)
        .selectExpr(
            "row_id",
            f"{track.sorted_track_entries(['altitude', 'onground'], is_finite('entry.altitude'))} AS samples",
        )
        .selectExpr(
            "row_id",
            f"inline(if({predicate}, {with_neighbours}, NULL)) AS (previous, sample, next)",
        )
        .filter(
            f"{classify_phase('previous', 'sample')} IS DISTINCT FROM {classify_phase('sample', 'next')}"
        )
        .selectExpr(
            "row_id",
            "bigint(sample.time) AS time",
            f"{classify_phase('sample', 'next')} AS phase",
        )
        .selectExpr(
            "*",
            f"lead(time) {window} - time AS seconds",
            f"lag(phase) {window} = 'descent' AND lead(phase) {window} = 'descent' AS between_descents",
        )
    )
    grouped_runs = runs.filter("phase IS NOT NULL").groupBy("row_id")
    totals = (
        f"sum(if(phase = '{name}', seconds, 0)) AS {name}_s"
        for name in ("ground", "climb", "level", "descent")
    )
    level_offs = "int(count_if(phase = 'level' AND between_descents)) AS level_offs"
    return grouped_runs.agg(*exprs(*totals, level_offs))
