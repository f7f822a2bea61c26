"""Bring stored games up to date from the newest usable details.

A load never touches a game that is stored, so names, prices and prize counts age. This job takes each
game's newest detail that breaks no rule and, if it is newer than what is stored, gives the game its values
and exactly its tiers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwise import schemas
from tierwise.operators import analytics
from tierwise.operators import constraints as C
from tierwise.plans import load as L
from tierwise.plans.warehouse import Warehouse
from tierwise.session import stored
from tierwise.sources import details as det

#: Refreshed game columns and the key of a detail that each is read from.
REFRESHED = {"game_name": "gameName", "start_date": "startDate", "ticket_cost": "ticketCost", "odds": "odds",
             "amount_printed": "amountPrinted"}


def last_changes(games: DataFrame, visible: DataFrame) -> DataFrame:
    """For each ``game_id``, the latest ``updated_at`` of the game and its committed tiers."""
    times = games.select("game_id", "updated_at").unionByName(visible.select("game_id", "updated_at"))
    known = times.groupBy("game_id").agg(F.max("updated_at").alias("known_at"))
    return known.join(games.select("game_id"), "game_id", "left_semi")


def newest_details(detail_responses: DataFrame, known: DataFrame) -> DataFrame:
    """The newest usable detail of each game in ``known``, where it is later than ``known_at``.

    Details fetched before the oldest ``known_at`` can't refresh anything, so the scan skips them.
    """
    oldest = known.agg(F.min(F.unix_micros("known_at"))).first()[0]
    if oldest is None:
        return _usable(detail_responses.limit(0)).join(known, "game_id")
    landed = detail_responses.filter(F.col("fetched_at") > F.timestamp_micros(F.lit(oldest)))
    usable = _usable(landed)
    values = [c for c in usable.columns if c not in ("game_id", "fetched_at", "response_id")]
    newest = usable.groupBy("game_id").agg(F.max(F.struct("fetched_at", "response_id")).alias("at"),
                                           F.max_by(F.struct(*values), F.struct("fetched_at", "response_id")).alias("d"))
    return newest.select("game_id", "at.*", "d.*").join(known, "game_id").filter(F.col("fetched_at") > F.col("known_at"))


def _usable(responses: DataFrame) -> DataFrame:
    """Accepted details that break no rule; values that a detail doesn't give are null."""
    accepted = det.accepted_details(responses.filter(det.is_success(F.col("status"))), keep=["fetched_at"])
    usable = C.local_violations(accepted).filter(F.size("local_violations") == 0)
    usable = L.stored_values(usable)
    # A print run found in the text counts although the detail lacks the key.
    given = {c: F.col("present")[k] for c, k in REFRESHED.items()}
    given["amount_printed"] = given["amount_printed"] | (F.col("amount_printed") != 0)
    return usable.select("game_id", "fetched_at", "response_id", "tiers",
                         *[F.when(g, F.col(c)).alias(c) for c, g in given.items()])


def _differ(columns: list[str], old: str, new: str) -> Column:
    out = F.lit(False)
    for c in columns:
        out = out | ~F.col(f"{old}.{c}").eqNullSafe(F.col(f"{new}.{c}"))
    return out


def refreshed_tables(games: DataFrame, tiers: DataFrame, newest: DataFrame,
                     load_ts: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """All stored games and tiers after the refresh.

    Rows that keep their values keep ``updated_at`` too. A tier is known by its number: the one with that
    number keeps its id, numbers not seen before get new ids, and tiers the detail doesn't list go. Rows of
    loads that were never completed stay as they are.
    """
    now = F.lit(load_ts).cast("timestamp")
    values = [*REFRESHED]
    g = games.alias("g").join(newest.select("game_id", *values).alias("n"), "game_id", "left")
    taken = {c: F.coalesce(F.col(f"n.{c}"), F.col(f"g.{c}")) for c in values}
    changed = F.lit(False)
    for c, value in taken.items():
        changed = changed | ~value.eqNullSafe(F.col(f"g.{c}"))
    new_games = g.select(*[(F.when(changed, now).otherwise(F.col("g.updated_at")) if c == "updated_at"
                            else taken.get(c, F.col("game_id") if c == "game_id" else F.col(f"g.{c}"))).alias(c)
                           for c in games.columns])

    visible = analytics.visible_prize_tiers(games, tiers).join(newest.select("game_id"), "game_id", "left_semi")
    same = visible.groupBy("game_id", "tier_number").agg(F.min_by(F.struct(*tiers.columns), "prize_tier_id").alias("old"))
    listed = newest.select("game_id", F.inline("tiers")).alias("t").join(
        games.select("game_id", "load_id"), "game_id").join(same, ["game_id", "tier_number"], "left")
    fields = [c for c in schemas.TIER_FIELDS if c != "tier_number"]
    changed = F.col("old").isNull() | _differ(fields, "old", "t")
    listed = stored(listed.select(
        F.col("old.prize_tier_id").alias("prize_tier_id"), "game_id", "tier_number", *[f"t.{c}" for c in fields],
        F.coalesce("old.created_at", now).alias("created_at"),
        F.when(changed, now).otherwise(F.col("old.updated_at")).alias("updated_at"), "load_id"), "refreshed-tiers")
    last_id = tiers.agg(F.max("prize_tier_id")).first()[0] or 0
    added = L.number_in_order(listed.filter("prize_tier_id is null"), ["game_id", "tier_number"], last_id) \
        .withColumn("prize_tier_id", F.col("seq"))
    others = tiers.join(visible.select("prize_tier_id"), "prize_tier_id", "left_anti")
    new_tiers = others.unionByName(listed.filter("prize_tier_id is not null")).unionByName(added.drop("seq"))
    return new_games, new_tiers


def refresh_stored_games(detail_responses: DataFrame, warehouse: Warehouse, load_ts: dt.datetime) -> DataFrame:
    """Refresh the warehouse's games and tiers together; return the tiers of each refreshed game.

    Each row has the game's and the tier's values as stored afterwards and the ``response_id`` they come
    from. ``game_identifier`` never changes, and no game is added or removed. A second run changes nothing.
    """
    games, tiers = warehouse.table("games"), warehouse.table("prize_tiers")
    known = last_changes(games, analytics.visible_prize_tiers(games, tiers))
    newest = stored(newest_details(detail_responses, known), "newest-details")
    if not newest.isEmpty():
        warehouse.replace(*refreshed_tables(games, tiers, newest, load_ts))
    after = warehouse.table("games")
    rows = analytics.visible_prize_tiers(after, warehouse.table("prize_tiers"))
    return (newest.select("game_id", "response_id").join(after.select("game_id", *REFRESHED), "game_id")
            .join(rows.select("game_id", *schemas.TIER_FIELDS), "game_id")
            .select("game_id", "tier_number", "response_id", *REFRESHED,
                    *[c for c in schemas.TIER_FIELDS if c != "tier_number"]))
