"""Per-dataset rules of the processed layer.

For each raw dataset: how a delivery's rows become processed rows (renames
to snake_case, derived columns, dropped columns), the merge key, the
partition column and the load mode. One cleaning function serves the weekly
incremental job (one delivery) and the closed-form replay (all deliveries
at once): ``file_date`` is always the row's own delivery.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.columns import full_name, race_timestamp, run_time
from paddock.operators.keyed import conflicting_versions, drop_versions, latest_per_key, lowest_per_key, split_conflicts

STAMP_COLUMNS = ("data_source", "file_date", "ingestion_date")


def _c(name: str) -> Callable[[], Column]:
    return lambda: F.col(name)


@dataclass(frozen=True)
class Dataset:
    """How one raw dataset is loaded into the processed layer."""

    name: str
    columns: tuple[tuple[str, Callable[[], Column]], ...]
    mode: str  # "snapshot": replaced whole per delivery; "upsert": merged by key
    keys: tuple[str, ...] = ()
    partition: str | None = None
    batch_rule: str = "distinct"  # "distinct" rejects conflicting keys; "lowest_result" dedupes
    required: tuple[str, ...] = field(default=())  # rows with a NULL here are set aside

    @property
    def output_columns(self) -> list[str]:
        return [name for name, _ in self.columns] + list(STAMP_COLUMNS)

    def project(self, raw: DataFrame) -> DataFrame:
        """Rename and derive the processed columns; keeps the row's ``file_date``."""
        return raw.select(*[expr().alias(name) for name, expr in self.columns], F.col("file_date"))


CIRCUITS = Dataset(
    "circuits",
    (
        ("circuit_id", _c("circuitId")),
        ("circuit_ref", _c("circuitRef")),
        ("name", _c("name")),
        ("location", _c("location")),
        ("country", _c("country")),
        ("latitude", _c("lat")),
        ("longitude", _c("lng")),
        ("altitude", _c("alt")),
    ),
    mode="snapshot",
    keys=("circuit_id",),
)

RACES = Dataset(
    "races",
    (
        ("race_id", _c("raceId")),
        ("race_year", _c("year")),
        ("round", _c("round")),
        ("circuit_id", _c("circuitId")),
        ("name", _c("name")),
        ("race_timestamp", lambda: race_timestamp("date", "time")),
    ),
    mode="snapshot",
    keys=("race_id",),
)

CONSTRUCTORS = Dataset(
    "constructors",
    (
        ("constructor_id", _c("constructorId")),
        ("constructor_ref", _c("constructorRef")),
        ("name", _c("name")),
        ("nationality", _c("nationality")),
    ),
    mode="snapshot",
    keys=("constructor_id",),
)

DRIVERS = Dataset(
    "drivers",
    (
        ("driver_id", _c("driverId")),
        ("driver_ref", _c("driverRef")),
        ("number", _c("number")),
        ("code", _c("code")),
        ("name", lambda: full_name(F.col("name.forename"), F.col("name.surname"))),
        ("dob", _c("dob")),
        ("nationality", _c("nationality")),
    ),
    mode="snapshot",
    keys=("driver_id",),
)

RESULTS = Dataset(
    "results",
    (
        ("result_id", _c("resultId")),
        ("race_id", _c("raceId")),
        ("driver_id", _c("driverId")),
        ("constructor_id", _c("constructorId")),
        ("number", _c("number")),
        ("grid", _c("grid")),
        ("position", _c("position")),
        ("position_text", _c("positionText")),
        ("position_order", _c("positionOrder")),
        ("points", _c("points")),
        ("laps", _c("laps")),
        ("time", _c("time")),
        ("milliseconds", _c("milliseconds")),
        ("fastest_lap", _c("fastestLap")),
        ("rank", _c("rank")),
        ("fastest_lap_time", _c("fastestLapTime")),
        ("fastest_lap_speed", _c("fastestLapSpeed")),
    ),
    mode="upsert",
    keys=("result_id", "race_id"),
    partition="race_id",
    batch_rule="lowest_result",
)

PIT_STOPS = Dataset(
    "pit_stops",
    (
        ("race_id", _c("raceId")),
        ("driver_id", _c("driverId")),
        ("stop", _c("stop")),
        ("lap", _c("lap")),
        ("time", _c("time")),
        ("duration", _c("duration")),
        ("milliseconds", _c("milliseconds")),
    ),
    mode="upsert",
    keys=("race_id", "driver_id", "stop"),
    partition="race_id",
)

LAP_TIMES = Dataset(
    "lap_times",
    (
        ("race_id", _c("raceId")),
        ("driver_id", _c("driverId")),
        ("lap", _c("lap")),
        ("position", _c("position")),
        ("time", _c("time")),
        ("milliseconds", _c("milliseconds")),
    ),
    mode="upsert",
    keys=("race_id", "driver_id", "lap"),
    partition="race_id",
)

QUALIFYING = Dataset(
    "qualifying",
    (
        ("qualify_id", _c("qualifyId")),
        ("race_id", _c("raceId")),
        ("driver_id", _c("driverId")),
        ("constructor_id", _c("constructorId")),
        ("number", _c("number")),
        ("position", _c("position")),
        ("q1", _c("q1")),
        ("q2", _c("q2")),
        ("q3", _c("q3")),
    ),
    mode="upsert",
    keys=("qualify_id", "race_id"),
    partition="race_id",
    required=("qualify_id", "race_id"),
)

DATASETS: dict[str, Dataset] = {
    d.name: d for d in (CIRCUITS, RACES, CONSTRUCTORS, DRIVERS, RESULTS, PIT_STOPS, LAP_TIMES, QUALIFYING)
}


#: The most folders of a stored table that is partitioned by race. Races grow with the data, and folders cost
#: more than rows to write and list, so beyond this number consecutive races share one.
RACE_FOLDERS = {"race_id": 200, "result_race_id": 200}


def stamp(df: DataFrame, spec: Dataset, data_source: str, now: _dt.datetime | None = None) -> DataFrame:
    """Add the lineage columns and put columns in processed order."""
    stamped = df.withColumns({"data_source": F.lit(data_source), "ingestion_date": run_time(now)})
    return stamped.select(*spec.output_columns)


def quarantined(spec: Dataset, projected: DataFrame) -> DataFrame:
    """Rows set aside because a required key column is NULL."""
    if not spec.required:
        return projected.limit(0)
    cond = None
    for c in spec.required:
        term = F.col(c).isNull()
        cond = term if cond is None else cond | term
    return projected.where(cond)


def set_aside_rows(spec: Dataset, raw: DataFrame) -> DataFrame | None:
    """Rows of a delivery that its load leaves out though no equal row is loaded; None where the rules leave none.

    These are rows without a required key, and results of a race that share
    their result id with the result of another driver that is loaded.
    """
    if spec.required:
        return quarantined(spec, spec.project(raw))
    if spec.batch_rule != "lowest_result":
        return None
    per_driver = lowest_per_key(_keyed_rows(spec, raw), ["race_id", "driver_id", "file_date"], ["result_id"])
    same_id = [*spec.keys, "file_date"]
    # In the order by which a load picks one of them.
    order = [F.desc(c) for c in per_driver.columns if c not in same_id]
    place = F.row_number().over(Window.partitionBy(*same_id).orderBy(*order))
    return per_driver.withColumn("_place", place).where(F.col("_place") > 1).drop("_place")


def _keyed_rows(spec: Dataset, raw: DataFrame) -> DataFrame:
    """Processed rows that have their required keys, with those of a race together.

    Every grouping of a load (per delivery and key, then per key) and the
    per-race work downstream contains the race, so one hash shuffle on it
    serves them all instead of one shuffle per aggregation.
    """
    projected = spec.project(raw)
    for c in spec.required:
        projected = projected.where(F.col(c).isNotNull())
    return projected.repartition(spec.partition) if spec.partition else projected


def accepted_rows(spec: Dataset, raw: DataFrame) -> DataFrame:
    """Every version of every merge key that the loads of many deliveries write, before stamping.

    These are the rows of :func:`clean_batches`, but a delivery may repeat
    them. Where the newest or first row per key is picked next, repeats
    needn't be collapsed first.
    """
    rows = _keyed_rows(spec, raw)
    if spec.batch_rule == "lowest_result":
        return lowest_per_key(rows, ["race_id", "driver_id", "file_date"], ["result_id"])
    return drop_versions(rows, conflicting_versions(rows, spec.keys))


def clean_batches(spec: Dataset, raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cleaned upsert batches of one or many deliveries, before stamping.

    Returns ``(rows, rejected)``. Results keep one row per (delivery, race,
    driver), the lowest ``result_id``, then one row per merge key. Other facts collapse exact repeats;
    a delivery holding two different rows for one key is listed in
    ``rejected`` and none of its rows are returned. Rows with a NULL merge
    key are set aside first.
    """
    projected = _keyed_rows(spec, raw)
    if spec.batch_rule == "lowest_result":
        rows = lowest_per_key(projected, ["race_id", "driver_id", "file_date"], ["result_id"])
        # One delivery can reuse a result id for two drivers of a race; the
        # merge key then keeps one of them, the same one the replay keeps.
        rows = latest_per_key(rows, [*spec.keys, "file_date"], "file_date")
        rejected = rows.select("file_date").limit(0)
        return rows, rejected
    rows, rejected = split_conflicts(projected, spec.keys, "file_date")
    return drop_versions(rows, rejected), rejected
