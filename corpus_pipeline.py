"""From raw documents to shuffled training shards, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns what it keeps. ``run`` stores the result of
each stage as Parquet below the shared checkpoint folder and reads it back for the next one, so a stage
starts from stable input and a lost executor costs no more than the stage it was working on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystream.llm import contamination, language, mixing, near_duplicates, sharding
from paystream.session import materialize
from paystream.sources import read_table

SHARDS = 40
#: Texts that share four fifths of their runs of five words count as one.
LEAST_SIMILARITY = (80, 100)


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language can be told; the languages are learned from the labelled documents."""
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"), "text")  # so that no names clash
    found = language.identify_language(whole, language.learn_dictionaries(docs))
    return found.where("not lang_rejected").select("_row.*")


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    return near_duplicates.drop_near_duplicates(docs, least_similarity=LEAST_SIMILARITY)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return contamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them; a repeated document is a repeated row."""
    return mixing.mix(docs)


def sharded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents in random order, with their shard and their slot in it."""
    return sharding.shuffle_into_shards(docs, SHARDS)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("decontamination", without_benchmarks),
    ("mixing", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training corpus made from the table ``documents`` below ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
