"""From raw documents to packed training sequences.

The stages are applied in order, each to all that the one before it kept. Every
result is written to the shared checkpoint folder and read again, so that a lost
executor never reaches back over a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from outpace.llm.decontamination import drop_contaminated
from outpace.llm.exact_duplicates import drop_exact_duplicates
from outpace.llm.languages import keep_known_languages
from outpace.llm.near_duplicates import drop_near_duplicates
from outpace.llm.packing import pack
from outpace.llm.tables import written


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without text in one of the corpus's languages go."""
    return keep_known_languages(docs)


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of equal texts, the one with the largest doc_id stays."""
    return drop_exact_duplicates(docs)


def dissimilar_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of near duplicates, one document stays."""
    return drop_near_duplicates(docs)


def clean_of_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold a passage of the benchmark go."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the remaining documents, placed in training sequences."""
    return pack(docs)


STAGES = [
    ("language identification", known_languages),
    ("exact duplicates", distinct_texts),
    ("near duplicates", dissimilar_texts),
    ("benchmark decontamination", clean_of_benchmark),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
