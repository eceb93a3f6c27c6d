"""File readers: untyped CSV, inferred JSON, declared schemas and raw-table registration."""

from pyspark.sql import functions as F

from paddock.sources.catalog import register_raw_tables
from paddock.sources.schemas import raw_schema


def test_register_raw_tables_is_idempotent(spark, tmp_path):
    folder = tmp_path / "d"
    spark.createDataFrame([(1, "r", "n", "l", "c", 1.0, 2.0, 3, "u")], raw_schema("circuits", False)).coalesce(
        1).write.option("header", "true").csv(str(folder / "circuits.csv"))
    for ds in ("races", "lap_times"):
        spark.createDataFrame([], raw_schema(ds, False)).write.csv(str(folder / (f"{ds}.csv" if ds == "races" else ds)))
    for ds, rel in (("constructors", "constructors.json"), ("drivers", "drivers.json"), ("results", "results.json"),
                    ("pit_stops", "pit_stops.json"), ("qualifying", "qualifying")):
        spark.createDataFrame([], raw_schema(ds, False)).write.json(str(folder / rel))
    first = {r.table_name: r.row_count for r in register_raw_tables(spark, str(folder), "raw_test").collect()}
    second = {r.table_name: r.row_count for r in register_raw_tables(spark, str(folder), "raw_test").collect()}
    assert first == second
    assert first["circuits"] == 1 and first["results"] == 0
    assert spark.table("raw_test.races").schema["date"].dataType.simpleString() == "date"
    assert spark.table("raw_test.circuits").where(F.col("circuitId") == 1).count() == 1
