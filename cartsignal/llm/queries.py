"""The jobs over the tables of a folder, each with its usual parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartsignal.llm.encoding import share_vocabulary
from cartsignal.llm.grading import select_by_grade
from cartsignal.llm.license_scan import scan_licenses
from cartsignal.llm.mixing import mix_sizes
from cartsignal.llm.neighbours import nearest
from cartsignal.llm.packing import pack
from cartsignal.llm.page_text import extract_pages
from cartsignal.llm.phrases import collocations
from cartsignal.llm.pseudonyms import pseudonymise_documents
from cartsignal.llm.simhash import near_duplicates
from cartsignal.llm.token_files import read_token_files, write_token_files
from cartsignal.session import scratch_path

END_ID = 2


def pseudonym_key() -> str:
    """The secret behind all pseudonyms: PSEUDONYM_KEY. Its default is for trials only."""
    return os.environ.get("PSEUDONYM_KEY", "trial key")


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def token_files(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents' token ids to seekable files; report what the files hold."""
    path = scratch_path(spark, "tokens")
    write_token_files(_table(spark, tables, "documents"), path, share_vocabulary(spark), END_ID)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = near_duplicates(_table(spark, tables, "documents"), shingle=3, radius=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def pseudonymised_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents, with pseudonyms for the personal data in their texts."""
    return pseudonymise_documents(_table(spark, tables, "documents"), pseudonym_key())


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of each document stands in training sequences of 1,024 tokens."""
    return pack(_table(spark, tables, "documents"), share_vocabulary(spark), 1024, END_ID)


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The five nearest rows of every fiftieth vector."""
    return nearest(_table(spark, tables, "embeddings"), F.coalesce(F.col("vec_id") % 50 == 0, F.lit(False)), 5)


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page."""
    return extract_pages(_table(spark, tables, "pages"))


def license_statements(spark: SparkSession, tables: str) -> DataFrame:
    """Licence phrases and detected licences of every document."""
    return scan_licenses(_table(spark, tables, "documents"))


def mixed_sizes(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document a mix takes that weighs sources 3, 1 and 2 in turn."""
    return mix_sizes(_table(spark, tables, "documents"), weights=(3, 1, 2), share=1.5, most_copies=2)


def good_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that are probably of the highest grade, and how sure that is."""
    chosen = select_by_grade(_table(spark, tables, "documents").select("doc_id", "text"), _table(spark, tables, "labels"))
    return chosen.select("doc_id", "grading.expected_grade", "grading.tail_probability")


def phrase_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The 2,000 phrases of two or three words in each language whose words most belong together."""
    return collocations(_table(spark, tables, "documents"), least=10, longest=3, inside_percent=50, top=2000)
