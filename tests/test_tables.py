"""Keyed changes to partitioned tables on small made-up rows."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from paddock.operators.tables import BatchError, TableStore, list_partitions
from paddock.operators.versions import VersionedTable, VersionError, with_ops

SCHEMA = "id bigint, race_id bigint, position int, points float"


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


def rows(store, name):
    return sorted(tuple(r) for r in store.read(name).collect())


def files_of(store, name, value):
    folder = os.path.join(store.path(name), f"race_id={value}")
    return sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))


def seed(spark, store):
    df = spark.createDataFrame([(1, 10, 1, 25.0), (2, 10, 2, 18.0), (3, 20, 1, 25.0), (4, 30, None, 0.0)], SCHEMA)
    store.create(df, "results", partition="race_id")


def test_upsert_replaces_inserts_and_keeps_untouched_partitions(spark, store):
    seed(spark, store)
    before = files_of(store, "results", 20)
    batch = spark.createDataFrame([(2, 10, 3, 15.0), (5, 10, 4, 12.0)], SCHEMA)
    stats = store.upsert(batch, "results", ["id", "race_id"], "race_id")
    assert (stats.rows_inserted, stats.rows_updated) == (1, 1)
    assert rows(store, "results") == [
        (1, 10, 1, 25.0), (2, 10, 3, 15.0), (3, 20, 1, 25.0), (4, 30, None, 0.0), (5, 10, 4, 12.0)
    ]
    assert files_of(store, "results", 20) == before


def test_upsert_rejects_repeated_or_null_keys_before_writing(spark, store):
    seed(spark, store)
    dup = spark.createDataFrame([(2, 10, 3, 15.0), (2, 10, 4, 12.0)], SCHEMA)
    with pytest.raises(BatchError):
        store.upsert(dup, "results", ["id", "race_id"], "race_id")
    null_key = spark.createDataFrame([(None, 10, 3, 15.0)], SCHEMA)
    with pytest.raises(BatchError):
        store.upsert(null_key, "results", ["id", "race_id"], "race_id")
    assert len(rows(store, "results")) == 4


def test_replace_by_key_drops_rows_missing_from_the_new_batch(spark, store):
    seed(spark, store)
    batch = spark.createDataFrame([(7, 10, 1, 25.0)], SCHEMA)
    store.replace_by_key(batch, "results", "race_id")
    assert rows(store, "results") == [(3, 20, 1, 25.0), (4, 30, None, 0.0), (7, 10, 1, 25.0)]


def test_update_where_leaves_null_conditions_alone(spark, store):
    seed(spark, store)
    before = files_of(store, "results", 30)
    store.update_where("results", F.col("position") <= 10, {"points": F.lit(11) - F.col("position")})
    assert rows(store, "results") == [(1, 10, 1, 10.0), (2, 10, 2, 9.0), (3, 20, 1, 10.0), (4, 30, None, 0.0)]
    assert files_of(store, "results", 30) == before


def test_delete_where_keeps_null_and_empties_partitions(spark, store):
    seed(spark, store)
    stats = store.delete_where("results", F.col("position") <= 1)
    assert stats.rows_deleted == 2
    assert rows(store, "results") == [(2, 10, 2, 18.0), (4, 30, None, 0.0)]
    assert "20" not in {r[0] for r in store.read("results").select(F.col("race_id").cast("string")).collect()}
    assert set(list_partitions(spark, store.path("results"), "race_id")) >= {"10", "30"}


def test_versions_record_history_and_read_past_states(spark, store):
    table = VersionedTable(store, "results", ["id", "race_id"])
    first = spark.createDataFrame([(1, 10, 1, 25.0), (2, 10, 2, 18.0)], SCHEMA)
    store.create(first, "results", partition="race_id")
    from paddock.operators.tables import WriteStats

    table.record(first, first.withColumn("_op", F.lit("insert")), "d1", "CREATE", WriteStats(rows_inserted=2),
                 dt.datetime(2024, 1, 1))
    second = spark.createDataFrame([(2, 10, 5, 6.0), (3, 10, 1, 25.0)], SCHEMA)
    ops = with_ops(second, store.read("results"), ["id", "race_id"])
    ops = spark.createDataFrame(ops.collect(), ops.schema)
    stats = store.upsert(second, "results", ["id", "race_id"], "race_id")
    table.record(second, ops, "d2", "MERGE", stats, dt.datetime(2024, 1, 8))
    hist = [(r.version, r.operation, r.rows_inserted, r.rows_updated) for r in table.history().orderBy("version").collect()]
    assert hist == [(0, "CREATE", 2, 0), (1, "MERGE", 1, 1)]
    v0 = sorted(tuple(r) for r in table.as_of_version(0).collect())
    assert v0 == [(1, 10, 1, 25.0), (2, 10, 2, 18.0)]
    v1 = sorted(tuple(r) for r in table.as_of_version(1).collect())
    assert v1 == rows(store, "results")
    at = sorted(tuple(r) for r in table.as_of_timestamp(dt.datetime(2024, 1, 5)).collect())
    assert at == v0
    with pytest.raises(VersionError):
        table.as_of_version(2)
    with pytest.raises(VersionError):
        table.as_of_timestamp(dt.datetime(2023, 1, 1))


def test_block_layout_gives_the_same_rows_as_one_partition_per_race(spark, tmp_path):
    plain = TableStore(spark, str(tmp_path / "plain"))
    blocked = TableStore(spark, str(tmp_path / "blocked"), blocks={"race_id": 25})
    first = spark.createDataFrame(
        [(1, 10, 1, 25.0), (2, 10, 2, 18.0), (3, 20, 1, 25.0), (4, 30, None, 0.0), (5, 31, 3, 15.0)], SCHEMA
    )
    steps = [
        lambda s: s.upsert(spark.createDataFrame([(2, 10, 3, 15.0), (6, 20, 4, 12.0)], SCHEMA),
                           "results", ["id", "race_id"], "race_id"),
        lambda s: s.replace_partitions(spark.createDataFrame([(7, 20, 1, 25.0)], SCHEMA), "results"),
        lambda s: s.update_where("results", F.col("position") <= 2, {"points": F.lit(11) - F.col("position")}),
        lambda s: s.delete_where("results", F.col("position") <= 1),
    ]
    for store in (plain, blocked):
        store.create(first, "results", partition="race_id")
    assert rows(plain, "results") == rows(blocked, "results")
    for step in steps:
        step(plain)
        step(blocked)
        assert rows(plain, "results") == rows(blocked, "results")
    assert set(list_partitions(spark, blocked.path("results"), "race_id_block")) == {"0", "1"}
    assert blocked.read("results").columns == ["id", "race_id", "position", "points"]


def test_replacing_a_partitioned_table_drops_its_old_partitions(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "tables"))
    rows = lambda *races: spark.createDataFrame([(r, 1.0) for r in races], "race_id long, points double")
    store.replace(rows(1, 2, 3), "results", "race_id")
    store.replace(rows(3, 4), "results", "race_id")
    assert sorted(r["race_id"] for r in store.read("results").collect()) == [3, 4]
    store.replace(rows(), "results", "race_id")
    assert store.read("results").isEmpty()


def test_many_races_share_a_bounded_number_of_folders(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "tables"), folders={"race_id": 4})
    races = [1, 2, 3, 40, 41, 42, 43, 9_000_000]  # with gaps
    table = lambda ids, points: spark.createDataFrame([(r, points) for r in ids], "race_id long, points double")
    store.create(table(races[:3], 1.0), "few", "race_id")
    assert list_partitions(spark, store.path("few"), "race_id") == ["1", "2", "3"]
    store.create(table(races, 1.0), "many", "race_id")
    assert len(list_partitions(spark, store.path("many"), "race_id_block")) <= 4
    # Race 3 is listed but has no new row, and the last race's folder loses its only row.
    store.replace_listed(table([2], 5.0), "many", table([2, 3, 9_000_000], 0.0))
    assert sorted(map(tuple, store.read("many").collect())) == [(1, 1.0), (2, 5.0), (40, 1.0), (41, 1.0), (42, 1.0), (43, 1.0)]


def test_an_emptied_table_takes_a_layout_that_suits_its_new_rows(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "tables"), folders={"race_id": 4})
    table = lambda n: spark.range(n).selectExpr("id AS race_id", "1.0D AS points")
    store.create(table(0), "results", "race_id")
    store.upsert(table(50), "results", ["race_id"], "race_id")
    assert store.read("results").count() == 50
    assert len(list_partitions(spark, store.path("results"), "race_id_block")) <= 4
