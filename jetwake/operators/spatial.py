"""Spatial joins implemented as equi-joins on grid cells."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from jetwake.functions import exprs, track
from jetwake.functions.geo import cartesian, haversine_km
from jetwake.functions.numbers import clamp, double, is_finite
from jetwake.operators.lookup import Lookup
from jetwake.operators.register import filter_airports_with_position

GRID_CELL_KEY = ("cube_x", "cube_y", "cube_z")

_SECTOR_CELL_DEGREES = 1.5


def explode_nearby_cells(
    df: DataFrame, cell_col: str, coord_expr: str, radius: float, cell_size: float
) -> DataFrame:
    """Explode each row into one row per grid cell within ``radius`` of its coordinate along one axis."""
    min_cell, max_cell = (
        f"floor(({coord_expr} {sign} {double(radius)}) / {double(cell_size)})"
        for sign in "-+"
    )
    return df.selectExpr(
        "*", f"explode(sequence({min_cell}, {max_cell})) AS {cell_col}"
    )


def with_nearby_airports(
    positions: DataFrame, airports: DataFrame, radius_km: float
) -> DataFrame:
    """Add a ``nearby`` array of the airports within ``radius_km`` of each row's ``latitude`` and ``longitude``.

    Elements are structs of ``distance_km``, ``airport_code`` and ``elevation_m``, sorted nearest first. Each airport
    is indexed in the 3D grid cells that its search radius overlaps (at most eight), so each position joins to a single
    cell and no rows are duplicated.
    """
    cell_size = 4 * radius_km
    airport_cells = filter_airports_with_position(airports)
    for cell_col, coord_expr in zip(GRID_CELL_KEY, cartesian().values()):
        airport_cells = explode_nearby_cells(
            airport_cells, cell_col, coord_expr, radius_km, cell_size
        )
    airports_by_cell = airport_cells.groupBy(*GRID_CELL_KEY).agg(
        expr(
            "collect_list(struct(airport_code, elevation_m, latitude, longitude)) AS listed"
        )
    )

    distance = haversine_km("latitude", "longitude", "it.latitude", "it.longitude")
    candidates = f"transform(listed, it -> struct({distance} AS distance_km, it.airport_code, it.elevation_m))"
    cell_key_exprs = (
        f"floor({coord_expr} / {double(cell_size)}) AS {cell_col}"
        for cell_col, coord_expr in zip(GRID_CELL_KEY, cartesian().values())
    )
    return (
        Lookup(airports_by_cell, GRID_CELL_KEY)
        .join(
            positions.selectExpr("*", *cell_key_exprs),
            ["latitude", "longitude"],
            "left",
        )
        .selectExpr(
            *positions.columns,
            f"coalesce(sort_array(filter({candidates}, it -> it.distance_km <= {double(radius_km)})), array()) AS nearby",
        )
    )


class SectorIndex:
    """Spatial index for finding the airspace sectors that contain a position.

    Each sector is decomposed into trapezoids, which are indexed by the grid cells they cover. A point-in-polygon test
    then takes one lookup and a few comparisons in generated code, regardless of boundary complexity.
    """

    def __init__(self, sectors: DataFrame):
        min_longitude, max_longitude = (
            f"{sql_func}({_interpolate_longitude(edge, 'south')}, {_interpolate_longitude(edge, 'north')})"
            for sql_func, edge in (("least", "west"), ("greatest", "east"))
        )
        cells = (
            _decompose_into_trapezoids(sectors)
            .selectExpr(
                "*",
                f"explode(sequence({_grid_cell_index('south')}, {_grid_cell_index('north')})) AS cell_row",
            )
            .selectExpr(
                "*",
                f"explode(sequence({_grid_cell_index(min_longitude)}, {_grid_cell_index(max_longitude)})) AS cell_column",
            )
        )
        self._cells = Lookup(cells, ["cell_row", "cell_column"])

    def locate(self, positions: DataFrame, distribute_by: Sequence[str]) -> DataFrame:
        """Return one row per position and ``sector_id`` containing its ``latitude``, ``longitude`` and ``altitude``."""
        positions_with_cell = _with_grid_cell(
            positions.filter(is_finite("latitude + longitude + altitude"))
        )
        return (
            self._cells.join(positions_with_cell, distribute_by)
            .filter(_is_inside_trapezoid())
            .selectExpr(*positions.columns, "sector_id")
        )

    def outside(
        self, positions: DataFrame, sector_col: str, distribute_by: Sequence[str]
    ) -> DataFrame:
        """Return the rows whose position is missing or outside the sector identified by ``sector_col``."""
        join_condition = f"sector_id = {sector_col} AND {_is_inside_trapezoid()}"
        return self._cells.join(
            _with_grid_cell(positions), distribute_by, "left_anti", join_condition
        ).selectExpr(*positions.columns)


def _with_grid_cell(positions: DataFrame) -> DataFrame:
    return positions.selectExpr(
        "*",
        f"{_grid_cell_index('latitude')} AS cell_row",
        f"{_grid_cell_index('longitude')} AS cell_column",
    )


def _is_inside_trapezoid() -> str:
    return f"""latitude >= south AND latitude < north AND altitude >= floor_m AND altitude < ceiling_m
        AND longitude >= {_interpolate_longitude("west", "latitude")} AND longitude < {_interpolate_longitude("east", "latitude")}"""


def _decompose_into_trapezoids(sectors: DataFrame) -> DataFrame:
    """Decompose each complete boundary into trapezoids bounded by ``south``, ``north`` and ``west``/``east`` edges.

    The polygon is sliced at the latitude of every vertex and self-intersection. Edge order is constant within a slice,
    so by the even-odd rule the interior lies between the first and second edges, the third and fourth, and so on.
    """
    intersection_latitude = f"low + try_divide({_interpolate_longitude('b', 'low')} - {_interpolate_longitude('a', 'low')}, a.slope - b.slope)"
    intersections = f"flatten(transform(edges, a -> transform(edges, b -> {intersection_latitude})))"
    split_latitudes = f"sort_array(array_union(array(low, high), filter({intersections}, cut -> cut > low AND cut < high)))"
    edges_west_to_east = f"sort_array(transform(edges, edge -> struct({_interpolate_longitude('edge', '(south + north) / 2')}, edge)))"
    edges_by_parity = ", ".join(
        f"filter(ordered, (edge, place) -> place % 2 = {parity})" for parity in (0, 1)
    )
    return (
        _split_into_latitude_bands(sectors)
        .selectExpr("*", f"{split_latitudes} AS cuts")
        .selectExpr(
            "*",
            f"inline(arrays_zip(cuts, {track.array_tail('cuts')})) AS (south, north)",
        )
        .filter("south < north")
        .selectExpr("*", f"{edges_west_to_east}.edge AS ordered")
        .selectExpr("*", f"inline(arrays_zip({edges_by_parity})) AS (west, east)")
        .selectExpr(
            "sector_id", "floor_m", "ceiling_m", "south", "north", "west", "east"
        )
    )


def _split_into_latitude_bands(sectors: DataFrame) -> DataFrame:
    """Collect the ``edges`` that span each band between consecutive vertex latitudes ``low`` and ``high``."""
    all_vertices_finite = (
        f"forall(boundary, corner -> {is_finite('corner.latitude + corner.longitude')})"
    )
    next_vertices = f"concat({track.array_tail('boundary')}, slice(boundary, 1, 1))"
    start_index, end_index = (
        f"int(array_position(levels, {sql_func}(a.latitude, b.latitude)))"
        for sql_func in ("least", "greatest")
    )
    edge = "struct(a.latitude, a.longitude, (b.longitude - a.longitude) / (b.latitude - a.latitude) AS slope)"
    return (
        sectors.filter(all_vertices_finite)
        .selectExpr("*", "sort_array(array_distinct(boundary.latitude)) AS levels")
        .selectExpr("*", f"inline(arrays_zip(boundary, {next_vertices})) AS (a, b)")
        .filter("a.latitude <> b.latitude")
        .selectExpr("*", f"explode(sequence({start_index}, {end_index} - 1)) AS band")
        .groupBy(
            *exprs(
                "sector_id",
                "floor_m",
                "ceiling_m",
                "levels[band - 1] AS low",
                "levels[band] AS high",
            )
        )
        .agg(expr(f"collect_list({edge}) AS edges"))
    )


def _interpolate_longitude(edge: str, latitude: str) -> str:
    return f"({edge}.longitude + {edge}.slope * ({latitude} - {edge}.latitude))"


def _grid_cell_index(degrees: str) -> str:
    """Build the cell index expression, clamping out-of-range coordinates to the outermost cells to bound the grid."""
    return f"int(floor({clamp(degrees, -180, 180)} / {double(_SECTOR_CELL_DEGREES)}))"
