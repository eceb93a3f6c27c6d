"""Scalar column expressions used across ingestion, presentation and reports.

All are built-in Spark expressions, so they stay inside whole-stage code
generation; none is a Python UDF.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Race start is the delivery's date and time read together in this pattern.
RACE_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Minutes, seconds and thousandths of a lap; the text ends there, without a line break.
LAP_TIME_PATTERN = r"\A([0-9]+):([0-5][0-9])\.([0-9]{3})\z"


def full_name(forename: Column | str, surname: Column | str) -> Column:
    """Forename, one space, surname; NULL when either part is NULL.

    ``concat`` (not ``concat_ws``) keeps the NULL-in, NULL-out rule.
    """
    return F.concat(F.col(forename) if isinstance(forename, str) else forename, F.lit(" "),
                    F.col(surname) if isinstance(surname, str) else surname)


def race_timestamp(date: Column | str, time: Column | str) -> Column:
    """Date and time text read as one wall-clock timestamp.

    Unparseable or out-of-range times (``\\N``, ``TBC``, ``12:00``,
    ``25:30:00``) give NULL instead of failing the load.
    """
    d = F.col(date) if isinstance(date, str) else date
    t = F.col(time) if isinstance(time, str) else time
    return F.try_to_timestamp(F.concat(d, F.lit(" "), t), F.lit(RACE_TIMESTAMP_FORMAT))


def lap_text_ms(text: Column | str) -> Column:
    """Milliseconds of a time written ``m:ss.mmm``; NULL for any other text."""
    t = F.col(text) if isinstance(text, str) else text
    part = lambda i: F.regexp_extract(t, LAP_TIME_PATTERN, i).try_cast("int").cast("bigint")
    return part(1) * 60_000 + part(2) * 1_000 + part(3)


def position_score(position: Column | str) -> Column:
    """Points of the scored-results table: 11 minus the finishing position."""
    p = F.col(position) if isinstance(position, str) else position
    return (F.lit(11) - p).cast("int")


def wins_count(position: Column | str = "position") -> Column:
    """Aggregate: rows with position 1, 0 when there are none."""
    p = F.col(position) if isinstance(position, str) else position
    return F.count(F.when(p == 1, F.lit(1))).cast("bigint")


def upper_case(column: Column | str) -> Column:
    """Full Unicode upper case; NULL stays NULL."""
    return F.upper(F.col(column) if isinstance(column, str) else column)


def stamp_lineage(df: DataFrame, data_source: str, file_date: str | Column | None = None) -> DataFrame:
    """Add ``data_source`` and ``file_date``; keep a row's own date when None."""
    cols = {"data_source": F.lit(data_source)}
    if file_date is not None:
        cols["file_date"] = file_date if isinstance(file_date, Column) else F.lit(file_date)
    return df.withColumns(cols)


def run_time(now: _dt.datetime | None = None) -> Column:
    """The run-time stamp: an injected instant, or the query's current time."""
    return F.current_timestamp() if now is None else F.lit(now).cast("timestamp")


def stamp_ingestion_time(df: DataFrame, now: _dt.datetime | None = None) -> DataFrame:
    """Add ``ingestion_date``: the run time, or an injected instant for tests."""
    return df.withColumn("ingestion_date", run_time(now))
