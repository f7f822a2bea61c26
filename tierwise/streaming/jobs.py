"""Streaming jobs: keep results current as landed files arrive.

Each job reads a landed table as a file stream and handles every
micro-batch with ``foreachBatch``. A batch writes its output into its own
folder keyed by the batch id (overwriting it), and readers combine the
folders, so a batch replayed after a failure replaces its own output
instead of adding to it. Progress is recorded in the stream's checkpoint
folder: a restarted job continues after the last committed batch.

All jobs can run continuously or, with ``available_now=True``, process
what has landed and stop.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise import schemas
from tierwise.operators import history as H
from tierwise.plans import load as load_plan
from tierwise.plans.maintenance import COUNTS, latest_of
from tierwise.plans.warehouse import Warehouse
from tierwise.session import stored


def _as_glob(path: str) -> str:
    """``path`` as a glob matching only itself, so a single landed file can be streamed.

    The file stream source takes a folder or a glob; a glob also covers a
    folder of landed files, whose files are all listed.
    """
    if any(ch in path for ch in "*?[{"):
        return path
    head, tail = os.path.split(path.rstrip("/"))
    return os.path.join(head, f"[{tail[0]}]{tail[1:]}")


def landed_stream(spark: SparkSession, path: str, table: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over the landed Parquet files of ``table`` at ``path``, in its fixed schema.

    The files' own schema is taken from what has landed so far, and every
    column is cast to the table's schema, as the batch readers do.
    """
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.parquet(_as_glob(path))
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.TABLES[table].fields])


def _run(stream_writer, checkpoint: str, available_now: bool):
    w = stream_writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    query = w.start()
    if available_now:
        query.awaitTermination()
    return query


def _batch_dir(root: str, name: str, batch_id: int) -> str:
    return os.path.join(root, name, f"batch_id={batch_id}")


def _read_batches(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    try:
        return spark.read.parquet(os.path.join(root, name))
    except AnalysisException:
        return None


# --- latest reported tier counts -------------------------------------------------------

def stream_latest_tier_counts(spark: SparkSession, source: str, root: str,
                              available_now: bool = True, max_files_per_trigger: int | None = None):
    """Keep the latest report per (game_id, tier_number) as tier updates land.

    The stream keeps a running ``max`` of (updated_at, update_id, counts)
    per tier in its state store; in update mode each batch emits the tiers
    whose latest report changed. A late report never wins over one with a
    later time, and a repeated row changes nothing.
    """
    updates = landed_stream(spark, source, "tier_updates", max_files_per_trigger)
    running = updates.groupBy("game_id", "tier_number").agg(
        F.max(F.struct("updated_at", "update_id", *COUNTS)).alias("l"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.select("game_id", "tier_number", "l.update_id", "l.updated_at",
                     *[F.col(f"l.{c}") for c in COUNTS]) \
            .write.mode("overwrite").parquet(_batch_dir(root, "changes", batch_id))

    return _run(running.writeStream.outputMode("update").foreachBatch(write_batch),
                os.path.join(root, "_checkpoint"), available_now)


def latest_tier_counts(spark: SparkSession, root: str) -> DataFrame:
    """The latest-counts table written by :func:`stream_latest_tier_counts`."""
    changes = _read_batches(spark, root, "changes")
    if changes is None:
        return spark.createDataFrame([], schemas.TIER_UPDATES).select(
            "game_id", "tier_number", "update_id", "updated_at", *COUNTS)
    return latest_of(changes.drop("batch_id"))


# --- daily claims ----------------------------------------------------------------------

def stream_daily_claims(spark: SparkSession, source: str, root: str,
                        available_now: bool = True, max_files_per_trigger: int | None = None):
    """Keep daily prize claims per game current as detail responses land.

    Each batch appends its snapshots to a history table (keyed, so a replay
    adds nothing twice), then recomputes the daily claims of the games it
    touched from their whole history: a late response is placed by its
    fetch time and changes the claims of the snapshot after it. The batch
    writes the touched games and their recomputed days; readers take each
    game's days from the last batch that touched it.
    """
    responses = landed_stream(spark, source, "detail_responses", max_files_per_trigger)
    history_path = os.path.join(root, "snapshots")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Three steps read the snapshots; stored, their details are decoded once.
        snaps = stored(H.snapshots(batch, unique_tiers_only=True), "landed-snapshots")
        touched = snaps.select("game_id").distinct()
        history = H.append_snapshots(snaps, history_path)
        claims = H.daily_claims(H.claims_between_snapshots(
            history.join(touched, "game_id", "left_semi")))
        touched.write.mode("overwrite").parquet(_batch_dir(root, "touched", batch_id))
        claims.write.mode("overwrite").parquet(_batch_dir(root, "daily", batch_id))

    return _run(responses.writeStream.foreachBatch(write_batch),
                os.path.join(root, "_checkpoint"), available_now)


def daily_claims_table(spark: SparkSession, root: str) -> DataFrame:
    """Daily claims written by :func:`stream_daily_claims`, each game from its last batch."""
    touched = _read_batches(spark, root, "touched")
    daily = _read_batches(spark, root, "daily")
    if touched is None or daily is None:
        return spark.createDataFrame([], "game_id bigint, day date, claimed bigint")
    last = touched.groupBy("game_id").agg(F.max("batch_id").alias("batch_id"))
    return daily.join(last, ["game_id", "batch_id"], "left_semi").select("game_id", "day", "claimed")


# --- incremental load ------------------------------------------------------------------

def stream_incremental_load(spark: SparkSession, catalog_fetches: DataFrame, source: str,
                            warehouse: Warehouse, available_now: bool = True,
                            max_files_per_trigger: int | None = None):
    """Run the incremental load on each batch of landed detail responses.

    Responses in a batch are decided in landed order against everything
    stored before, including earlier batches. The load itself is
    insert-only and safe to rerun (stored ids are skipped and tiers only
    become visible with their game row), so a replayed batch neither
    repeats nor loses a game.
    """
    responses = landed_stream(spark, source, "detail_responses", max_files_per_trigger)

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        load_plan.run_load(spark, catalog_fetches, batch, warehouse,
                           order_fields=load_plan.LANDED_ORDER, landed_only=True)

    return _run(responses.writeStream.foreachBatch(load_batch),
                os.path.join(warehouse.root, "_stream_checkpoint"), available_now)


LOADED_SCHEMA = ("game_id bigint, game_name string, game_identifier string, start_date timestamp_ntz, "
                 "ticket_cost int, odds string, amount_printed int, response_id bigint, tier_count int")


def streamed_loads(warehouse: Warehouse) -> DataFrame:
    """Every game committed by the streamed loads, with the response it came from."""
    spark = warehouse.spark
    committed = warehouse.appended("games")
    try:
        staged = spark.read.parquet(warehouse.path("_staging/*/games"))
    except AnalysisException:
        staged = None
    if staged is None or committed is None:
        return spark.createDataFrame([], LOADED_SCHEMA)
    return staged.join(committed.select("game_id", "load_id"), ["game_id", "load_id"], "left_semi") \
        .select(*schemas.GAME_SCALARS, "response_id", "tier_count")
