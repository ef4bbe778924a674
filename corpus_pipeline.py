"""From raw documents to packed training sequences.

Each stage works on all that its predecessor kept. ``run`` writes every stage's
result to shared storage, so a lost executor never costs an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm import decontaminate, near_duplicates, packing, pii, quality
from mercato.llm.queries import tokenizer_file
from mercato.llm.tables import read_table, staged


def keep_good_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality.kept_documents(docs)


def keep_one_of_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.one_per_group(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontaminate.clean_documents(docs, read_table(spark, base_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace personal data by labels; ``n_chars`` follows the new text."""
    hidden = docs.withColumn("text", pii.redact(F.col("text")))
    if "n_chars" in docs.columns:
        hidden = hidden.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return hidden


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut the documents into training sequences of 2048 tokens."""
    return packing.pack(docs, tokenizer_file())


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_copies),
    ("benchmark decontamination", drop_benchmark_texts),
    ("personal data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed pieces."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
