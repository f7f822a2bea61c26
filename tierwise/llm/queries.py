"""The corpus jobs over a folder of tables, with the settings used in production.

Each takes the session and a folder with one Parquet table for each name, and covers whole tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.llm.exact_dedup import copy_groups
from tierwise.llm.licenses import find_notices
from tierwise.llm.line_dedup import drop_repeated_lines
from tierwise.llm.mixing import mix_sources
from tierwise.llm.near_dedup import near_groups
from tierwise.llm.packing import encode_pieces, place_pieces
from tierwise.llm.passage_dedup import remove_repeated_passages
from tierwise.llm.sharding import shard_by_bytes
from tierwise.llm.topk import top_k
from tierwise.llm.toxicity import fit_toxicity, score_toxicity
from tierwise.llm.wavelet import read_token_files, write_token_files

#: Documents at or above this score are rejected.
TOXIC = 0.3
#: Phrases whose places the licence scan counts.
COUNTED = ["mit license", "apache license", "general public license"]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file() -> str:
    """The byte-level BPE in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _held_out(doc_id: str = "doc_id") -> F.Column:
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    pieces = encode_pieces(_table(spark, data_dir, "documents"), tokenizer_file())
    return place_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of each document and its place there, for 40 shards of nearly equal bytes."""
    placed = shard_by_bytes(_table(spark, data_dir, "documents"))
    return placed.select("doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
                         F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates of each document, on shingles of four words."""
    return near_groups(_table(spark, data_dir, "documents"), words=4)


def toxicity_model(spark: SparkSession, docs: DataFrame, data_dir: str):
    """A model fitted on the labelled documents that aren't held out."""
    return fit_toxicity(docs, _table(spark, data_dir, "labels").where(~_held_out()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for each document, and whether its label was held out from fitting."""
    docs = _table(spark, data_dir, "documents")
    scored = score_toxicity(docs.select("doc_id", "text"), toxicity_model(spark, docs, data_dir))
    return scored.select("doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of the sources takes."""
    mixed = mix_sources(_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "source", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).cast("long").alias("taken"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts of each document and the one that stays."""
    groups = copy_groups(_table(spark, data_dir, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
                         "text_sha256")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten vectors with the highest inner product for every hundredth vector."""
    return top_k(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 50 bytes that an earlier one has."""
    left = remove_repeated_passages(_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
                       F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document without runs of three or more lines, or 50 or more words, that occur earlier."""
    return drop_repeated_lines(_table(spark, data_dir, "documents"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the token files of all documents hold for each of them."""
    return read_token_files(write_token_files(_table(spark, data_dir, "documents"), tokenizer_file()))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document names, and where the plainest phrases for them stand."""
    found = find_notices(_table(spark, data_dir, "documents"))
    plain = F.filter("spans", lambda s: s["phrase"].isin(COUNTED))
    starts = F.transform("plain", lambda s: s["begin"].cast("long"))
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    return found.withColumn("plain", plain).select(
        "doc_id", "n_words", F.size("plain").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels("plain").alias("base_labels"), labels("spans").alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["share"])), F.lit(0.0)).alias("score"))
