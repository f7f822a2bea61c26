"""Named jobs: each reads its tables from ``data_dir`` and returns a DataFrame.

These are the entry points a scheduler or notebook calls; the operators they
wire together take and return DataFrames and can be reused on any input.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.operators import analytics, constraints, history, prints, profile
from tierwise.plans import appends
from tierwise.plans import maintenance
from tierwise.plans import ledger, refresh, repair
from tierwise.plans import load as load_plan
from tierwise.plans.warehouse import Warehouse
from tierwise.session import new_run_dir, stored
from tierwise.sources import catalog, details
from tierwise.sources.tables import Tables
from tierwise.streaming import jobs as streams


def _games_tiers(spark: SparkSession, data_dir: str):
    t = Tables(spark, data_dir)
    return t.games, t.prize_tiers


# --- stored-table analytics -------------------------------------------------

def estimated_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.estimated_odds(*_games_tiers(spark, data_dir))


def best_odds_game(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.best_odds_game(*_games_tiers(spark, data_dir))


def prize_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.prize_totals(*_games_tiers(spark, data_dir))


def percent_tickets_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.percent_tickets_sold(*_games_tiers(spark, data_dir))


def estimated_tickets_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.estimated_tickets_sold(*_games_tiers(spark, data_dir))


def remaining_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.remaining_tickets(*_games_tiers(spark, data_dir))


def estimated_new_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.estimated_new_odds(*_games_tiers(spark, data_dir))


def percent_remaining(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.percent_remaining(*_games_tiers(spark, data_dir))


def game_prize_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.game_prize_summary(*_games_tiers(spark, data_dir))


def summary_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.summary_preview(*_games_tiers(spark, data_dir))


def mostly_unclaimed_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.mostly_unclaimed_tiers(*_games_tiers(spark, data_dir))


def top_prizes_remaining(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_prizes_remaining(*_games_tiers(spark, data_dir))


def most_printed_game(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.most_printed_game(Tables(spark, data_dir).games)


def games_by_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.games_by_cost(Tables(spark, data_dir).games)


def odds_as_decimal(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.odds_values(Tables(spark, data_dir).games)


def ticket_cost_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.ticket_cost_stats(Tables(spark, data_dir).games)


def remaining_prize_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.remaining_prize_value(*_games_tiers(spark, data_dir))


def approx_odds_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_odds_quantiles(*_games_tiers(spark, data_dir))


def games_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).games


def visible_prize_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.visible_prize_tiers(*_games_tiers(spark, data_dir))


def join_games_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.join_games_tiers(*_games_tiers(spark, data_dir))


def games_without_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.games_without_tiers(*_games_tiers(spark, data_dir))


# --- landed feed: catalog and details ------------------------------------------

def catalog_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.catalog_scan(Tables(spark, data_dir).catalog_fetches).drop("fetched_at")


def valid_catalog_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.valid_catalog_entries(Tables(spark, data_dir).catalog_fetches).drop("fetched_at")


def catalog_listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.listing_changes(Tables(spark, data_dir).catalog_fetches)


def successful_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return details.successful_responses(Tables(spark, data_dir).detail_responses)


def lookup_details(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return details.lookup_details(catalog.valid_catalog_entries(t.catalog_fetches), t.detail_responses)


def json_fields_any_case(spark: SparkSession, data_dir: str) -> DataFrame:
    return details.json_fields_any_case(Tables(spark, data_dir).detail_responses)


def detail_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return details.detail_scan(Tables(spark, data_dir).detail_responses)


def field_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    return details.field_defaults(Tables(spark, data_dir).detail_responses)


def parse_start_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return details.start_dates(Tables(spark, data_dir).detail_responses)


def require_prize_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return details.require_prize_tiers(Tables(spark, data_dir).detail_responses)


def rich_text_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return details.rich_text_nodes(Tables(spark, data_dir).detail_responses)


def first_printed_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return details.first_printed_count(Tables(spark, data_dir).detail_responses)


def project_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return details.project_games(Tables(spark, data_dir).detail_responses)


def flatten_prize_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return details.flatten_prize_tiers(Tables(spark, data_dir).detail_responses)


def extract_printed_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return prints.extract_printed(Tables(spark, data_dir).prize_notes)


def extract_printed_tickets_loose(spark: SparkSession, data_dir: str) -> DataFrame:
    return prints.extract_printed(Tables(spark, data_dir).prize_notes, loose=True)


def fill_missing_print_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return prints.fill_missing_print_runs(t.games, t.prize_notes)


def approx_distinct_games_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    ok = details.successful_responses(Tables(spark, data_dir).detail_responses)
    day = F.date_from_unix_date(F.floor(F.unix_micros("fetched_at") / 86_400_000_000).cast("int"))
    return ok.groupBy(day.alias("day")).agg(F.approx_count_distinct("requested_id", 0.01).alias("games"))


def profile_detail_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_detail_schema(Tables(spark, data_dir).detail_responses)


# --- integrity checks ----------------------------------------------------------

def _accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return details.accepted_details(details.successful_responses(t.detail_responses), keep=[])


def _entry_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return load_plan.candidates_of(load_plan.entry_details(t.catalog_fetches, t.detail_responses))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return constraints.check_not_null(_accepted(spark, data_dir))


def check_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    return constraints.check_lengths(_accepted(spark, data_dir))


def check_prize_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return constraints.check_prize_counts(details.flatten_tiers(_accepted(spark, data_dir)))


def check_unique_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    return constraints.check_unique_tier(_accepted(spark, data_dir))


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return constraints.check_primary_keys(_entry_candidates(spark, data_dir), Tables(spark, data_dir).games)


def check_unique_identifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return constraints.check_unique_identifier(_entry_candidates(spark, data_dir), Tables(spark, data_dir).games)


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return constraints.check_foreign_key(*_games_tiers(spark, data_dir))


def stored_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return constraints.stored_integrity_audit(*_games_tiers(spark, data_dir))


def repair_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return repair.repair_stored_tables(_warehouse(spark, data_dir, "repair"))


# --- the incremental load --------------------------------------------------------

def _warehouse(spark: SparkSession, data_dir: str, label: str) -> Warehouse:
    return Warehouse(spark, new_run_dir(spark, label), seed_dir=data_dir)


def _run_load(spark: SparkSession, data_dir: str, label: str = "load", **kw):
    t = Tables(spark, data_dir)
    wh = _warehouse(spark, data_dir, label)
    return wh, load_plan.run_load(spark, t.catalog_fetches, t.detail_responses, wh, **kw)


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    _, result = _run_load(spark, data_dir)
    return result.loaded.select("game_id", "game_name", "game_identifier", "start_date", "ticket_cost",
                                "odds", "amount_printed", "fetch_id", "pos", "tier_count")


def load_new_responses(spark: SparkSession, data_dir: str,
                       since: dt.datetime = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """What a load decides about the responses landed from ``since`` on, after a load of the earlier ones."""
    t = Tables(spark, data_dir)
    wh = _warehouse(spark, data_dir, "load-new")
    earlier = t.detail_responses.filter(F.col("landed_at") < F.lit(since))
    ledger.load_new_responses(spark, t.catalog_fetches, earlier, wh)
    return ledger.load_new_responses(spark, t.catalog_fetches, t.detail_responses, wh)


def refresh_stored_games(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _warehouse(spark, data_dir, "refresh")
    return refresh.refresh_stored_games(Tables(spark, data_dir).detail_responses, wh, _load_ts())


def catalog_entry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return load_plan.plan_load(t.catalog_fetches, t.detail_responses, t.games).outcomes()


def reject_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return appends.reject_reason_counts(catalog_entry_outcomes(spark, data_dir))


def quarantine_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    entries = load_plan.entry_details(t.catalog_fetches, t.detail_responses)
    runs = catalog.catalog_rejects(t.catalog_fetches).select(
        "fetch_id", F.lit(None).cast("int").alias("pos"), F.lit(None).cast("long").alias("requested_id"),
        "reject_reason", F.lit(None).cast("string").alias("body"))
    failed = entries.filter(F.col("reason").isNotNull()).select(
        "fetch_id", "pos", "requested_id", F.col("reason").alias("reject_reason"), "body")
    wh = _warehouse(spark, data_dir, "quarantine")
    return wh.write("quarantine", runs.unionByName(failed))


def new_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return appends.new_games(_entry_candidates(spark, data_dir), Tables(spark, data_dir).games)


def game_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    return appends.game_exists(_accepted(spark, data_dir), Tables(spark, data_dir).games)


def load_games_atomic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a load that stops between its tier and game writes, rerun it, and report visibility."""
    t = Tables(spark, data_dir)
    wh = _warehouse(spark, data_dir, "atomic")
    try:
        load_plan.run_load(spark, t.catalog_fetches, t.detail_responses, wh, stop_after_tiers=True)
    except load_plan.LoadInterrupted:
        pass
    result = load_plan.run_load(spark, t.catalog_fetches, t.detail_responses, wh)
    return appends.load_visibility(result, wh)


def assign_tier_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    _, result = _run_load(spark, data_dir)
    return result.tiers.select("game_id", "tier_number", "prize_tier_id")


def stamp_audit_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    _, result = _run_load(spark, data_dir)
    return appends.audit_stamps(result)


def append_games(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _warehouse(spark, data_dir, "append-games")
    return appends.append_games(spark, _entry_candidates(spark, data_dir), wh)


def append_prize_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _warehouse(spark, data_dir, "append-tiers")
    return appends.append_prize_tiers(spark, _entry_candidates(spark, data_dir), wh)


# --- fetch history ----------------------------------------------------------------

def tier_snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    snaps = history.snapshots(Tables(spark, data_dir).detail_responses)
    return history.append_snapshots(snaps, new_run_dir(spark, "snapshots"))


def latest_detail_per_game(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.latest_detail_per_game(Tables(spark, data_dir).detail_responses)


def prizes_claimed_between_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.prizes_claimed_between_snapshots(Tables(spark, data_dir).detail_responses)


def daily_claims_per_game(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.daily_claims_per_game(Tables(spark, data_dir).detail_responses)


def snapshot_count_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.snapshot_count_regressions(Tables(spark, data_dir).detail_responses)


def top_prize_claimed_out(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.top_prize_claimed_out(Tables(spark, data_dir).detail_responses)


def forecast_prizes_remaining(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return history.forecast_prizes_remaining(t.detail_responses, t.games)


def claims_per_ticket_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.claims_per_ticket_price(Tables(spark, data_dir).detail_responses)


def tier_history_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    snaps = history.snapshots(Tables(spark, data_dir).detail_responses, unique_tiers_only=True)
    return stored(history.compacted_history(snaps), "compacted-history")


def monthly_prize_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.monthly_prize_history(Tables(spark, data_dir).detail_responses)


def stale_games(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return history.stale_games(t.catalog_fetches, t.detail_responses, t.games)


def expected_return_per_dollar(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return analytics.expected_return_per_dollar(t.games, t.prize_tiers)


def reconcile_tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return history.reconcile_tier_counts(t.detail_responses, t.tier_updates)


def daily_odds_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return history.daily_odds_ranking(t.catalog_fetches, t.detail_responses)


# --- maintenance ----------------------------------------------------------------------

def _load_ts() -> dt.datetime:
    """One timestamp for every row a maintenance run touches."""
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)


def latest_tier_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return maintenance.latest_tier_updates(t.games, t.prize_tiers, t.tier_updates)


def touch_updated_at(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return maintenance.touch_updated_at(t.games, t.prize_tiers, t.tier_updates, _load_ts())


def upsert_tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    wh = Warehouse(spark, new_run_dir(spark, "upsert"))
    return maintenance.upsert_tier_counts(t.games, t.prize_tiers, t.tier_updates, _load_ts(), wh)


def cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    removed, games_left, tiers_left = maintenance.cascade_delete(
        t.games, t.prize_tiers, t.maintenance_requests)
    wh = Warehouse(spark, new_run_dir(spark, "delete"))
    wh.write("removed", removed)
    wh.write("games", games_left)
    wh.write("prize_tiers", tiers_left)
    return wh.spark.read.parquet(wh.path("removed"))


def resolve_rekey_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    return maintenance.resolve_rekey_chains(Tables(spark, data_dir).maintenance_requests)


def cascade_rekey(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    applied = maintenance.cascade_rekey(t.games, t.prize_tiers, t.maintenance_requests)
    wh = Warehouse(spark, new_run_dir(spark, "rekey"))
    applied = maintenance.write_tables(applied, wh, "rekeyed")
    return maintenance.moved_games(applied, t.prize_tiers)


def apply_maintenance_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    applied = maintenance.apply_requests(t.games, t.prize_tiers, t.maintenance_requests)
    wh = Warehouse(spark, new_run_dir(spark, "maintenance"))
    applied = maintenance.write_tables(applied, wh, "maintained")
    return applied.fates


# --- streaming --------------------------------------------------------------------------

def _landed(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def stream_latest_tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_run_dir(spark, "latest-counts")
    streams.stream_latest_tier_counts(spark, _landed(data_dir, "tier_updates"), root)
    return streams.latest_tier_counts(spark, root)


def stream_daily_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_run_dir(spark, "daily-claims")
    streams.stream_daily_claims(spark, _landed(data_dir, "detail_responses"), root)
    return streams.daily_claims_table(spark, root)


def stream_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _warehouse(spark, data_dir, "stream-load")
    streams.stream_incremental_load(spark, Tables(spark, data_dir).catalog_fetches,
                                    _landed(data_dir, "detail_responses"), wh)
    return streams.streamed_loads(wh)
