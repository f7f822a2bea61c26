"""Decode landed catalog responses into ordered entries.

A catalog run is usable when its status is 2xx and its body is a JSON array
of objects (or nulls) whose id key, ``massGameID`` in any letter case, is
absent or a 32-bit JSON integer. Unusable runs yield no entries and one
reject; ``[]`` and ``null`` catalogs are their own reject reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.functions import jsonfields as J

ID_KEY = "massGameID"

BAD_CATALOG = "bad_catalog"
EMPTY_CATALOG = "empty_catalog"


def decode_runs(catalog_fetches: DataFrame) -> DataFrame:
    """One row per run: its decoded entries (or null) and its reject reason (or null).

    Entries are ``array<struct<pos, game_id>>`` in array order. Runs are small
    on disk and costly to decode, so they are spread over all tasks first,
    however few parts the landed files can be read in.
    """
    v, maps, ids = F.col("_v"), F.col("_maps"), F.col("_ids")
    staged = J.with_parsed(catalog_fetches.repartition("fetch_id"), "_v").select(
        "fetch_id", "fetched_at", "status", "_v", F.try_variant_get(v, "$", "array<map<string,variant>>").alias("_maps"))
    looked = F.transform(F.transform(maps, J.members), lambda of: F.when(of.isNotNull(), F.struct(
        J.repeats(of, [ID_KEY]).alias("repeats"), J.member(of, ID_KEY).alias("id"))))
    staged = staged.withColumn("_ids", F.transform(looked, lambda x: F.when(x.isNotNull(), F.struct(
        F.when(~x["repeats"], J.int32(x["id"], F.lit(0))).cast("long").alias("game_id")))))
    # An element that is no object has no map either; only a JSON null may lack one.
    all_ok = F.forall(ids, lambda x: x.isNull() | x["game_id"].isNotNull()) & (
        ~F.exists(maps, lambda m: m.isNull()) | F.forall(J.as_array(v), lambda el: F.is_variant_null(el) | J.is_object(el)))
    reason = (F.when(~F.col("status").between(200, 299) | v.isNull(), F.lit(BAD_CATALOG))
              .when(F.is_variant_null(v) | (F.size(maps) == 0), F.lit(EMPTY_CATALOG))
              .when(maps.isNull() | ~all_ok, F.lit(BAD_CATALOG)))
    staged = staged.withColumn("reject_reason", J.kept_apart(reason))
    return staged.select(
        "fetch_id", "fetched_at", "status", "reject_reason",
        F.when(F.col("reject_reason").isNull(), F.transform(ids, lambda x, i: F.struct(
            i.alias("pos"), x["game_id"].alias("game_id")))).alias("entries"))


def catalog_scan(catalog_fetches: DataFrame) -> DataFrame:
    """One row per element of every usable run's catalog, nulls included."""
    runs = decode_runs(catalog_fetches).filter(F.col("reject_reason").isNull())
    return runs.select("fetch_id", "fetched_at", F.inline("entries"))


def catalog_rejects(catalog_fetches: DataFrame) -> DataFrame:
    """Runs that yield no entries, with ``bad_catalog`` or ``empty_catalog``."""
    return decode_runs(catalog_fetches).filter(F.col("reject_reason").isNotNull()) \
        .select("fetch_id", "fetched_at", "reject_reason")


def valid_catalog_entries(catalog_fetches: DataFrame) -> DataFrame:
    """Entries that warrant a detail request: not null and id not 0 (negatives pass)."""
    return catalog_scan(catalog_fetches).filter(
        F.col("game_id").isNotNull() & (F.col("game_id") != 0))


def listing_changes(catalog_fetches: DataFrame) -> DataFrame:
    """Games added to or dropped from the catalog between consecutive usable runs.

    Each usable run is paired with the previous usable run over ranges of time,
    so that a long history of runs is sorted by many tasks, then listed ids are
    compared with one full outer join on (run, id). The first usable run lists
    all its ids as added.
    """
    from tierwise.operators.history import with_previous

    runs = catalog_scan(catalog_fetches).select("fetch_id", "fetched_at").distinct()
    prev = with_previous(runs, [], ["fetched_at", "fetch_id"], ["fetch_id"]).select("fetch_id", "prev_fetch_id")
    listed = valid_catalog_entries(catalog_fetches).select("fetch_id", "game_id").distinct()
    now = listed.join(prev, "fetch_id")
    before = listed.withColumnRenamed("fetch_id", "prev_fetch_id") \
        .join(prev.filter(F.col("prev_fetch_id").isNotNull()), "prev_fetch_id")
    joined = now.alias("n").join(
        before.alias("b"),
        (F.col("n.fetch_id") == F.col("b.fetch_id")) & (F.col("n.game_id") == F.col("b.game_id")),
        "full_outer")
    return joined.select(
        F.coalesce(F.col("n.fetch_id"), F.col("b.fetch_id")).alias("fetch_id"),
        F.coalesce(F.col("n.game_id"), F.col("b.game_id")).alias("game_id"),
        F.when(F.col("b.game_id").isNull(), F.lit("added"))
         .when(F.col("n.game_id").isNull(), F.lit("dropped")).alias("change"),
    ).filter(F.col("change").isNotNull())
