"""Prepare a training corpus, stage by stage.

Each stage takes what the one before has kept and returns it in the same
columns; the last also says in which shard and slot each row goes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchwire.llm.decontaminate import without_leaks
from pitchwire.llm.kd_shards import kd_shards
from pitchwire.llm.language import in_taught_languages
from pitchwire.llm.mixing import mixed_rows
from pitchwire.llm.near_dups import without_near_duplicates
from pitchwire.llm.texts import read_documents
from pitchwire.session import materialize
from pitchwire.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; other languages
    and texts without letters go. All stay if none is labelled."""
    return in_taught_languages(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sources at their target weights: documents left out, or repeated."""
    return mixed_rows(docs)


def deal_into_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Eight shards of nearly equal bytes, alike inside."""
    return kd_shards(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_to_weights),
    ("shards", deal_into_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents; each result is stored before the next
    stage reads it."""
    docs = read_documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
