"""Reference SQL (DuckDB dialect) for the replayed layers and their reports.

Each ``sql/<name>.sql`` holds the final SELECT of one query; the shared
``sql/replay_layers.sql`` holds the common table expressions for the
processed and presentation layers after every delivery. The SQL runs over
the raw tables registered as views under their dataset names, and states
independently what the Spark jobs must return, so tests compare the two.
"""

from __future__ import annotations

from importlib import resources

_PACKAGE = "paddock.plans"


def _read(filename: str) -> str:
    return resources.files(_PACKAGE).joinpath("sql", filename).read_text(encoding="utf-8")


# Query name -> reference SQL file, where the name of the SQL differs.
QUERY_SQL = {
    "replace_results_by_race": "results_replaced_by_last_delivery",
    "overwrite_result_partitions": "results_replaced_by_last_delivery",
    "rescore_top_ten": "results_rescored_top_ten",
    "delete_top_ten": "results_without_top_ten",
    "results_as_of_version": "results_after_second_version",
    "results_as_of_time": "results_after_second_version",
    "results_history": "results_versions",
    "results_by_team_partitions": "results_rows_per_team_second_delivery",
    "register_raw_tables": "raw_rows_of_last_results_delivery",
    "stream_pit_stops_per_delivery": "pit_stops_per_delivery",
    "stream_results_upsert": "ingest_results",
    "stream_lap_times_upsert": "ingest_lap_times",
    "stream_driver_standings": "driver_standings",
    "create_results_table_once": "ingest_results",
    "external_results_table": "ingest_results",
    "rebuild_layers": "table_sizes_after_every_delivery",
    "run_deliveries": "table_sizes_after_each_delivery",
    "ingest_delivery": "load_status_of_last_delivery",
    "driver_merge_days": "drivers_after_three_day_merge",
    "copy_merged_drivers": "driver_copy_after_three_day_merge",
    "adopt_driver_copy": "driver_copy_after_three_day_merge",
    "inferred_results_json": "results_of_first_delivery_as_inferred_json",
    "untyped_circuits_csv": "circuits_of_first_delivery_as_untyped_csv",
}


def for_queries() -> dict[str, str]:
    """Query name -> name of its reference SQL, for every query that has one."""
    own = {n: n for n in available() if n not in set(QUERY_SQL.values()) - {"ingest_results", "ingest_lap_times",
                                                                                "driver_standings"}}
    return {**own, **QUERY_SQL}


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    names = [p.name[:-4] for p in resources.files(_PACKAGE).joinpath("sql").iterdir() if p.name.endswith(".sql")]
    return sorted(n for n in names if n != "replay_layers")


def with_layers(select: str) -> str:
    """Any SELECT over the shared layers (for checks without a named query)."""
    layers = "\n".join(line for line in _read("replay_layers.sql").splitlines() if not line.startswith("--"))
    return f"WITH\n{layers}\n{select}"


def reference_sql(name: str) -> str:
    """The full statement for one query: shared layers, then its SELECT."""
    layers = "\n".join(line for line in _read("replay_layers.sql").splitlines() if not line.startswith("--"))
    return f"WITH\n{layers}\n{_read(f'{name}.sql')}"
