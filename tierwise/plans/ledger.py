"""Loads that remember what they decided, so that each landed response is decoded and decided once.

Two tables of the warehouse keep the record: ``decided_responses``, with the fate of every response that
a catalog entry requested, and ``decided_runs``, the catalog runs checked so far. Both are written just
before a load's games. Their rows count once those games are stored, or at once if the load stored none;
after a stop in between, the next load decides the same responses again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.plans import load as L
from tierwise.plans.warehouse import Warehouse
from tierwise.session import stored
from tierwise.sources import catalog as cat

RESPONSES = "decided_responses"
RUNS = "decided_runs"


def recorded(warehouse: Warehouse, name: str) -> DataFrame | None:
    """The rows of a record table whose load was completed; None before the first load."""
    rows = warehouse.appended(name)
    if rows is None:
        return None
    loads = warehouse.table("games").select("load_id").distinct()
    return rows.filter(~F.col("stores_games")).unionByName(
        rows.filter("stores_games").join(loads, "load_id", "left_semi"))


def _without(df: DataFrame, known: DataFrame | None, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` isn't in ``known``.

    Only keys go through the join that compares them. The open ones are stored, so that Spark knows their
    size and, where few are open, sends them to the bodies instead of shuffling all bodies.
    """
    if known is None:
        return df
    return df.join(stored(df.select(key).join(known, key, "left_anti").distinct(), f"open-{key}"), key, "left_semi")


def load_new_responses(spark: SparkSession, catalog_fetches: DataFrame, detail_responses: DataFrame,
                       warehouse: Warehouse, load_ts: dt.datetime | None = None) -> DataFrame:
    """Load the games of responses that no earlier load decided, and record the fate of each.

    Catalog entries without a response stay open, and so do responses that no valid entry has requested
    yet. Returns one row for each response decided now: ``response_id``, ``fetch_id``, ``pos``,
    ``game_id`` (null when the body has none), ``outcome`` and ``reason``.
    """
    responses = _without(detail_responses, recorded(warehouse, RESPONSES), "response_id")
    runs = catalog_fetches.join(responses.select("fetch_id").distinct(), "fetch_id", "left_semi")
    new_runs = _without(catalog_fetches, recorded(warehouse, RUNS), "fetch_id")

    def record(result: L.LoadResult) -> None:
        mark = {"load_id": F.lit(result.load_id), "stores_games": F.lit(not result.loaded.isEmpty())}
        fates = result.decision.entry_outcomes().drop("violations")
        warehouse.append(RESPONSES, fates.withColumns(mark))
        warehouse.append(RUNS, new_runs.select("fetch_id").withColumns(mark))

    result = L.run_load(spark, runs, responses, warehouse, load_ts, landed_only=True,
                        rejected_runs=cat.catalog_rejects(new_runs), before_commit=record)
    return warehouse.appended(RESPONSES).filter(F.col("load_id") == result.load_id).drop("load_id", "stores_games")
