"""Published names show every stored row, also those of later deliveries."""

import os

import pytest
from paddock.plans.ingest import Warehouse
from paddock.plans.publishing import publish_tables


def test_a_table_with_its_own_data_is_left_alone(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    rows = spark.createDataFrame([(1,)], "circuit_id bigint")
    wh.processed.create(rows, "circuits")
    spark.sql("CREATE DATABASE IF NOT EXISTS processed")
    spark.sql("DROP TABLE IF EXISTS processed.circuits")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS processed_own LOCATION '{tmp_path}/own'")
    rows.write.saveAsTable("processed_own.circuits")
    wh.processed.database = "processed_own"
    with pytest.raises(FileExistsError):
        publish_tables(wh)
    assert spark.table("processed_own.circuits").count() == 1
