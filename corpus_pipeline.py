"""From raw documents to training sequences.

Five stages, each over everything the one before it kept: drop low-quality
documents, drop exact copies, keep one document of each group of near copies,
mix the sources to their target weights, and pack the result into sequences.
Every stage's output is written as Parquet before the next one reads it, so a
lost executor repeats part of one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.llm.exact_dedup import drop_exact_copies
from marketlens.llm.mixing import mixed_documents
from marketlens.llm.near_copies import drop_near_copies
from marketlens.llm.packing import default_tokenizer, pack_documents
from marketlens.llm.quality import good_documents
from marketlens.llm.tables import keep, read_corpus


def quality_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the line classifier accepts."""
    return good_documents(docs, read_corpus(spark, sf_dir, "labels"))


def exact_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_copies(docs)


def near_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs)


def mixing_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources meet their weights."""
    return mixed_documents(docs)


def packing_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of token ids, none longer than 4096."""
    return pack_documents(docs, default_tokenizer(), end_token=2)


STAGES = [
    ("quality classifier", quality_stage),
    ("exact dedup", exact_stage),
    ("near duplicates", near_stage),
    ("mixing", mixing_stage),
    ("packing", packing_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
