"""Declared schemas of the eight raw datasets of the racing feed.

Field names keep the feed's camelCase. Every raw row carries ``file_date``,
the weekly delivery folder (``yyyy-MM-dd``) it came in.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Raw column names and types, in feed order.
_ID, _INT, _STR, _DBL, _FLT, _DATE = LongType(), IntegerType(), StringType(), DoubleType(), FloatType(), DateType()


def _fields(*pairs) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in pairs] + [StructField("file_date", _STR, True)])


RAW_SCHEMAS: dict[str, StructType] = {
    "circuits": _fields(
        ("circuitId", _ID), ("circuitRef", _STR), ("name", _STR), ("location", _STR), ("country", _STR),
        ("lat", _DBL), ("lng", _DBL), ("alt", _INT), ("url", _STR),
    ),
    "races": _fields(
        ("raceId", _ID), ("year", _INT), ("round", _INT), ("circuitId", _ID), ("name", _STR), ("date", _STR),
        ("time", _STR), ("url", _STR),
    ),
    "constructors": _fields(
        ("constructorId", _ID), ("constructorRef", _STR), ("name", _STR), ("nationality", _STR), ("url", _STR),
    ),
    "drivers": _fields(
        ("driverId", _ID), ("driverRef", _STR), ("number", _INT), ("code", _STR),
        ("name", StructType([StructField("forename", _STR, True), StructField("surname", _STR, True)])),
        ("dob", _DATE), ("nationality", _STR), ("url", _STR),
    ),
    "results": _fields(
        ("resultId", _ID), ("raceId", _ID), ("driverId", _ID), ("constructorId", _ID), ("number", _INT),
        ("grid", _INT), ("position", _INT), ("positionText", _STR), ("positionOrder", _INT), ("points", _FLT),
        ("laps", _INT), ("time", _STR), ("milliseconds", _INT), ("fastestLap", _INT), ("rank", _INT),
        ("fastestLapTime", _STR), ("fastestLapSpeed", _STR), ("statusId", _ID),
    ),
    "pit_stops": _fields(
        ("raceId", _ID), ("driverId", _ID), ("stop", _INT), ("lap", _INT), ("time", _STR), ("duration", _STR),
        ("milliseconds", _INT),
    ),
    "lap_times": _fields(
        ("raceId", _ID), ("driverId", _ID), ("lap", _INT), ("position", _INT), ("time", _STR),
        ("milliseconds", _INT),
    ),
    "qualifying": _fields(
        ("qualifyId", _ID), ("raceId", _ID), ("driverId", _ID), ("constructorId", _ID), ("number", _INT),
        ("position", _INT), ("q1", _STR), ("q2", _STR), ("q3", _STR),
    ),
}

# The order in which one delivery is loaded: dimensions first, then facts.
DATASETS = (
    "circuits",
    "races",
    "constructors",
    "drivers",
    "results",
    "pit_stops",
    "lap_times",
    "qualifying",
)

DIMENSIONS = ("circuits", "races", "constructors", "drivers")
FACTS = ("results", "pit_stops", "lap_times", "qualifying")



def raw_schema(name: str, with_file_date: bool = True) -> StructType:
    """The declared schema of one raw dataset, optionally without ``file_date``."""
    schema = RAW_SCHEMAS[name]
    if with_file_date:
        return schema
    return StructType([f for f in schema.fields if f.name != "file_date"])
