"""The layers as they stand after applying deliveries up to a date.

Applying weekly deliveries one after another (replace the dimensions, upsert
the facts, upsert the presentation tables) has a closed form: every table is
a last-write-wins selection over the cleaned batches of all deliveries.
:class:`Replay` builds that form as one declarative plan per table, so a
backfill over any number of deliveries costs a few shuffles instead of one
job per delivery. The incremental jobs in :mod:`paddock.plans.ingest` and
:mod:`paddock.plans.pipeline` give the same tables one delivery at a time.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.operators.keyed import drop_versions, latest_per_key
from paddock.plans import presentation as P
from paddock.plans.datasets import DATASETS, accepted_rows, clean_batches, stamp
from paddock.sources.raw import RawFeed, last_delivery

DEFAULT_SOURCE = "racing-feed"


def fact_state_for_races(spec_name: str, raw: DataFrame, races: DataFrame, data_source: str) -> DataFrame:
    """Processed rows of the given races from every given delivery.

    A delivery rejected for conflicting rows is judged on all of its
    rows, not only those of the recomputed races.
    """
    spec = DATASETS[spec_name]
    rows = raw.join(races, "raceId", "left_semi")
    accepted, _ = clean_batches(spec, rows)
    if spec.batch_rule != "lowest_result":
        deliveries = rows.select("file_date").distinct()
        _, rejected = clean_batches(spec, raw.join(deliveries, "file_date", "left_semi"))
        accepted = drop_versions(accepted, rejected)
    return stamp(latest_per_key(accepted, spec.keys, "file_date"), spec, data_source)


@dataclass
class Replay:
    """Processed and presentation tables after deliveries up to ``upto``.

    ``upto=None`` means every delivery. ``now`` pins the run-time stamps.
    ``enriched`` holds a stored copy of :meth:`enriched_results`, where several
    tables are built from them.
    """

    feed: RawFeed
    upto: str | None = None
    data_source: str = DEFAULT_SOURCE
    now: _dt.datetime | None = None
    enriched: DataFrame | None = None

    # -- processed layer -------------------------------------------------
    def raw(self, name: str) -> DataFrame:
        return self.feed.upto(name, self.upto)

    def snapshot_date(self, name: str) -> Column:
        """The delivery whose snapshot a dimension holds after the replay."""
        if self.upto is not None:
            return F.lit(self.upto)
        return last_delivery(self.feed.table(name))

    def dimension_snapshots(self, name: str) -> DataFrame:
        """Every delivery's processed snapshot of a dimension (unstamped)."""
        return DATASETS[name].project(self.raw(name))

    def dimension(self, name: str) -> DataFrame:
        """The processed dimension table: the snapshot of the last delivery."""
        spec = DATASETS[name]
        rows = spec.project(self.feed.delivery(name, self.snapshot_date(name)))
        return stamp(rows, spec, self.data_source, self.now)

    def fact_batches(self, name: str) -> DataFrame:
        """Accepted cleaned batches of every delivery (unstamped)."""
        return clean_batches(DATASETS[name], self.raw(name))[0]

    def rejected_deliveries(self, name: str) -> DataFrame:
        return clean_batches(DATASETS[name], self.raw(name))[1]

    def fact(self, name: str) -> DataFrame:
        """The processed fact table after upserting every delivery in order."""
        spec = DATASETS[name]
        state = latest_per_key(accepted_rows(spec, self.raw(name)), spec.keys, "file_date")
        return stamp(state, spec, self.data_source, self.now)

    def processed(self, name: str) -> DataFrame:
        return self.fact(name) if DATASETS[name].mode == "upsert" else self.dimension(name)

    # -- presentation layer ----------------------------------------------
    def enriched_results(self) -> DataFrame:
        if self.enriched is not None:
            return self.enriched
        return P.enrich_results(
            self.fact_batches("results"),
            self.dimension_snapshots("races"),
            self.dimension_snapshots("circuits"),
            self.dimension_snapshots("drivers"),
            self.dimension_snapshots("constructors"),
        )

    def race_results(self) -> DataFrame:
        return P.race_results_state(self.enriched_results())

    def driver_standings(self) -> DataFrame:
        return P.driver_standings(self.race_results())

    def constructor_standings(self) -> DataFrame:
        return P.constructor_standings(self.race_results())

    def calculated_race_results(self) -> DataFrame:
        scored = P.scored_rows(
            self.fact_batches("results"),
            self.dimension_snapshots("races"),
            self.dimension_snapshots("drivers"),
            self.dimension_snapshots("constructors"),
        )
        return P.calculated_race_results_state(scored, self.now)
