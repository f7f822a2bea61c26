"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that the stage before it kept, and the folder of tables.
Its result is written as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.llm import queries
from tierwise.llm.exact_dedup import distinct_texts
from tierwise.llm.mixing import mix_sources
from tierwise.llm.near_dedup import without_near_copies
from tierwise.llm.packing import encode_pieces, place_pieces
from tierwise.llm.toxicity import score_toxicity
from tierwise.session import stored


def _wrapped(docs: DataFrame, *needed: str) -> DataFrame:
    """The columns that a stage needs, and all others in one, so that no name of theirs meets one of the stage's."""
    return docs.select(*needed, F.struct("doc_id", *(c for c in docs.columns if c not in needed and c != "doc_id")).alias("others"))


def _unwrapped(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The documents' own columns in their order."""
    others = docs.schema["others"].dataType.names
    return docs.select([F.col("others")[c].alias(c) if c in others else F.col(c) for c in columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject."""
    scored = score_toxicity(_wrapped(docs, "text"), queries.toxicity_model(spark, docs, sf_dir))
    return _unwrapped(scored.where(F.col("score") < queries.TOXIC), docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return _unwrapped(distinct_texts(_wrapped(docs, "doc_id", "text")), docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return without_near_copies(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """As many copies of each document as the mix of sources takes."""
    copies = mix_sources(_wrapped(docs, "doc_id", "text", "source")).where("copies > 0")
    return _unwrapped(copies.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))), docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids, each piece with its place in a training sequence."""
    return place_pieces(encode_pieces(docs, queries.tokenizer_file()))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
