"""Turns a table of raw documents into packed training sequences, stage by stage.

Each stage takes (spark, docs, tables folder) and returns what it keeps. ``run`` writes each
stage's result as Parquet to the shared folder and hands what it reads back to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartsignal.llm.encoding import share_vocabulary
from cartsignal.llm.grading import select_by_grade
from cartsignal.llm.mixing import mix
from cartsignal.llm.packing import pack
from cartsignal.llm.pseudonyms import pseudonymise_documents
from cartsignal.llm.queries import END_ID, pseudonym_key
from cartsignal.llm.simhash import drop_near_duplicates
from cartsignal.session import stored


def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the labels' model doesn't reject."""
    return select_by_grade(docs, spark.read.parquet(f"{tables}/labels.parquet")).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs, shingle=3, radius=2)


def hide_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, with pseudonyms for personal data."""
    return pseudonymise_documents(docs, pseudonym_key())


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents once, twice or not at all, so that sources meet their shares."""
    return mix(docs, weights=(3, 1, 2), share=1.5, most_copies=2)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The place of every piece of every document in sequences of 1,024 tokens."""
    return pack(docs, share_vocabulary(spark), 1024, END_ID)


STAGES = [
    ("quality", keep_good),
    ("near-duplicates", keep_one_of_each_group),
    ("personal data", hide_personal_data),
    ("mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
