"""Prepare a training corpus from raw documents in five stages.

Each stage takes the documents that the one before it kept, judges all of them,
and its result is written before the next one starts, so a lost executor costs
at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.decontamination import find_benchmark_passages
from strata.llm.near_duplicates import near_duplicate_classes
from strata.llm.piece_tokens import default_model_path, encode_pieces, Vocabulary
from strata.llm.quality_classifier import quality_score, statistics_column
from strata.llm.runs import fitted_quality_model, GOOD_QUALITY, read_table
from strata.llm.secret_scan import redact_secrets
from strata.session import fresh_name, work_root


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    work_root(spark)
    statistics = docs.select("doc_id", statistics_column(F.col("text")).alias("statistics"))
    model = fitted_quality_model(statistics.checkpoint(), read_table(spark, folder, "labels"))
    return docs.where(quality_score(statistics_column(F.col("text")), model) >= GOOD_QUALITY)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the least id of every near-duplicate class."""
    work_root(spark)
    dropped = near_duplicate_classes(docs).where("class_id <> doc_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    found = find_benchmark_passages(docs, read_table(spark, folder, "benchmark")).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts and count their characters anew."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the vocabulary pieces of every text."""
    return encode_pieces(docs, Vocabulary.load(default_model_path()))


STAGES = [
    ("quality", keep_good_quality),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", hide_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; each result lies in the shared work folder."""
    docs = read_table(spark, sf_dir, "documents")
    target = f"{work_root(spark)}/{fresh_name('corpus')}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs
