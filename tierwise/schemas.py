"""Fixed schemas and column rules of the landed feed and the stored warehouse.

Landed responses and stored tables are always read through these schemas, so
a file with extra or reordered columns cannot change what a job sees.
"""

from __future__ import annotations

from pyspark.sql import types as T

CATALOG_FETCHES = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

DETAIL_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("fetch_id", T.LongType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("requested_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

GAMES = T.StructType([
    T.StructField("game_id", T.LongType()),
    T.StructField("game_name", T.StringType()),
    T.StructField("game_identifier", T.StringType()),
    T.StructField("start_date", T.TimestampNTZType()),
    T.StructField("ticket_cost", T.IntegerType()),
    T.StructField("odds", T.StringType()),
    T.StructField("amount_printed", T.IntegerType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("load_id", T.StringType()),
])

PRIZE_TIERS = T.StructType([
    T.StructField("prize_tier_id", T.LongType()),
    T.StructField("game_id", T.LongType()),
    T.StructField("tier_number", T.IntegerType()),
    T.StructField("prize_amount", T.IntegerType()),
    T.StructField("total_prizes", T.IntegerType()),
    T.StructField("paid_prizes", T.IntegerType()),
    T.StructField("prizes_remaining", T.IntegerType()),
    T.StructField("prize_description", T.StringType()),
    T.StructField("type_of_win", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("load_id", T.StringType()),
])

TIER_UPDATES = T.StructType([
    T.StructField("update_id", T.LongType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("game_id", T.LongType()),
    T.StructField("tier_number", T.IntegerType()),
    T.StructField("total_prizes", T.IntegerType()),
    T.StructField("paid_prizes", T.IntegerType()),
    T.StructField("prizes_remaining", T.IntegerType()),
])

MAINTENANCE_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("action", T.StringType()),
    T.StructField("game_id", T.LongType()),
    T.StructField("new_game_id", T.LongType()),
])

PRIZE_NOTES = T.StructType([
    T.StructField("note_id", T.LongType()),
    T.StructField("game_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("text", T.StringType()),
])

TABLES = {
    "catalog_fetches": CATALOG_FETCHES,
    "detail_responses": DETAIL_RESPONSES,
    "games": GAMES,
    "prize_tiers": PRIZE_TIERS,
    "tier_updates": TIER_UPDATES,
    "maintenance_requests": MAINTENANCE_REQUESTS,
    "prize_notes": PRIZE_NOTES,
}

# The nested tier record of a decoded detail document.
TIER_STRUCT = T.StructType([
    T.StructField("tier_number", T.IntegerType()),
    T.StructField("prize_amount", T.IntegerType()),
    T.StructField("total_prizes", T.IntegerType()),
    T.StructField("paid_prizes", T.IntegerType()),
    T.StructField("prizes_remaining", T.IntegerType()),
    T.StructField("prize_description", T.StringType()),
    T.StructField("type_of_win", T.StringType()),
])

# The seven game scalars that the stored games table keeps from a detail.
GAME_SCALARS = ["game_id", "game_name", "game_identifier", "start_date",
                "ticket_cost", "odds", "amount_printed"]
TIER_FIELDS = [f.name for f in TIER_STRUCT.fields]

# Columns the stored tables declare NOT NULL (odds and amount_printed may be null).
REQUIRED_GAME_COLUMNS = ["game_id", "game_name", "game_identifier", "start_date", "ticket_cost"]
REQUIRED_TIER_COLUMNS = ["tier_number", "prize_amount", "total_prizes", "paid_prizes",
                         "prizes_remaining", "prize_description", "type_of_win"]

# Declared VARCHAR limits, in characters.
GAME_LENGTH_LIMITS = {"game_name": 100, "game_identifier": 100, "odds": 50}
TIER_LENGTH_LIMITS = {"prize_description": 100, "type_of_win": 50}
