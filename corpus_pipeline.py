"""Turns raw documents into packed training sequences, stage by stage.

Each stage takes what the one before it kept. Run it with
``run(spark, folder)``, where the folder holds the tables ``documents`` and
``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickledger.llm import benchmark_leaks, line_cleaning, near_duplicates, packing, secret_spans
from tickledger.llm.tables import open_table, stored


def keep_good_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without their bad lines; those that fail as a whole, or lose too much, go."""
    judged = line_cleaning.clean_lines(docs.select(F.struct(*docs.columns).alias("whole_row"), "text")).where("kept")
    new = {"text": F.col("clean_text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length("clean_text").cast(docs.schema["n_chars"].dataType)
    return judged.select(*[new.get(c, F.col("whole_row")[c]).alias(c) for c in docs.columns])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the first in the order of the table."""
    # Numbers depend on how Spark splits the files, so they are written down before they are used twice.
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row_number"), F.struct(*docs.columns).alias("doc")), "numbered-documents")
    groups = near_duplicates.group_documents(rows.select(F.col("row_number").alias("doc_id"), F.col("doc.text").alias("text")))
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("row_number"))
    return rows.join(first, "row_number", "left_semi").select("doc.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return benchmark_leaks.without_leaks(docs, open_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, their secrets replaced by a mark."""
    return secret_spans.without_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scans", mask_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written before the next reads it."""
    docs = open_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
