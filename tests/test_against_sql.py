"""Check that every plan expressible in SQL exactly matches its DuckDB reference query."""

import pyarrow.compute as pc
import pytest

from jetwake.crosscheck import load_sql_statements
from jetwake.plans.catalog import get_all_plans
from tests.comparison import assert_same_rows, run_duckdb_query

SQL_STATEMENTS = load_sql_statements()
PLANS_WITH_FULL_SQL = [
    name for name in SQL_STATEMENTS if not name.endswith("_without_ids")
]
GENERATED_ID_COLUMNS = {
    "airport_dimension_load": "aeropuerto_id",
    "airport_dimension_merge": "aeropuerto_id",
    "flight_fact_load": "vuelo_id",
    "incremental_load": "vuelo_id",
}
PLANS_WITHOUT_SQL = sorted(
    set(get_all_plans()) - set(PLANS_WITH_FULL_SQL) - set(GENERATED_ID_COLUMNS)
)
# In the smaller datasets, no airport has enough traffic for a closure to be detected.
DATASET_OVERRIDES = {"ground_stop_episodes": "sf0.1"}


@pytest.mark.parametrize(
    ("plan", "data"),
    [
        (plan, data)
        for plan in PLANS_WITH_FULL_SQL
        for data in (DATASET_OVERRIDES.get(plan, "sf0.01"), "awkward", "empty")
    ],
)
def test_plan_matches_reference_sql(result, plan, data, data_dirs):
    assert_same_rows(result, run_duckdb_query(SQL_STATEMENTS[plan], data_dirs[data]))
    assert result.num_rows or data == "empty"


@pytest.mark.parametrize("data", ["sf0.01", "awkward", "empty"])
@pytest.mark.parametrize("plan", GENERATED_ID_COLUMNS)
def test_load_matches_reference_sql_and_has_unique_surrogate_keys(
    result, plan, data, data_dirs
):
    expected = run_duckdb_query(SQL_STATEMENTS[f"{plan}_without_ids"], data_dirs[data])
    assert_same_rows(result.select(expected.column_names), expected)
    assert (
        pc.count_distinct(result[GENERATED_ID_COLUMNS[plan]]).as_py() == result.num_rows
    )


@pytest.mark.parametrize(("plan", "data"), [("airport_dimension_merge", "sf0.01")])
def test_airport_merge_preserves_existing_surrogate_keys(result):
    for row in result.to_pylist():
        already_existed = row["added_ends"] < row["num_vuelos_observados"]
        assert row["previous_id"] == (row["aeropuerto_id"] if already_existed else None)


@pytest.mark.parametrize(("plan", "data"), [("warehouse_integrity_report", "awkward")])
def test_loaded_warehouse_passes_all_integrity_checks(result):
    assert result.num_rows == 23
    assert set(result["violations"].to_pylist()) == {0}
    assert min(result["checked"].to_pylist()) > 0


@pytest.mark.parametrize("data", ["sf0.01"])
@pytest.mark.parametrize(
    ("plan", "order"),
    [
        ("top_airports", lambda row: (-row["total_operaciones"], row["codigo_icao"])),
        ("top_routes", lambda row: (-row["num_vuelos"], row["origen"], row["destino"])),
        ("hourly_demand", lambda row: row["hora_del_dia"]),
        ("weekday_demand", lambda row: row["dia_semana"]),
        (
            "capacity_saturation",
            lambda row: (
                -row["indice_saturacion"],
                row["aeropuerto"],
                row["franja_horaria"],
            ),
        ),
        ("relative_delay", lambda row: -abs(row["retraso_relativo_minutos"])),
        ("null_profile", lambda row: -row["nulos"]),
    ],
)
def test_rankings_are_sorted(result, order):
    rows = result.to_pylist()
    assert rows == sorted(rows, key=order)


@pytest.mark.parametrize("data", ["empty"])
@pytest.mark.parametrize("plan", PLANS_WITHOUT_SQL)
def test_plans_without_reference_sql_handle_empty_input(result, plan):
    assert result.num_rows == (23 if plan == "warehouse_integrity_report" else 0)
