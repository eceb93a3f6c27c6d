"""Versions of the results written for many deliveries at once."""

import os

from pyspark.sql import functions as F

from paddock.plans.ingest import Warehouse
from paddock.plans.replay import Replay
from paddock.plans.storage_jobs import versioned_results
from paddock.sources.raw import RawFeed


def test_each_version_has_its_own_moment_and_rows(spark, data_dir, tmp_path):
    feed = RawFeed(spark, os.path.join(data_dir, "sf0.001"))
    dates = feed.dates_of("results")
    table = versioned_results(Warehouse(spark, str(tmp_path / "wh")), feed)
    commits = table.history().orderBy("version").collect()
    assert [(c.version, c.file_date) for c in commits] == list(enumerate(dates))
    assert [c.operation for c in commits] == ["CREATE"] + ["MERGE"] * (len(dates) - 1)
    assert all(a.committed_at < b.committed_at for a, b in zip(commits, commits[1:]))
    for version in (1, len(dates) - 1):
        got = table.as_of_timestamp(commits[version].committed_at).drop("ingestion_date")
        want = Replay(feed, upto=dates[version]).fact("results").select(*got.columns)
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    # Every load adds to the table's keys what its version says it inserted.
    assert table.history().agg(F.sum("rows_inserted")).first()[0] == table.as_of_version(len(dates) - 1).count()
