"""The corpus operators applied to a folder of tables.

Every function takes a session and a folder with ``documents`` and the other
tables as Parquet, and returns one row per document unless it says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.collocations import collocations
from strata.llm.decontamination import find_benchmark_passages
from strata.llm.licenses import joined_labels, license_spans, PHRASES
from strata.llm.near_duplicates import near_duplicate_classes
from strata.llm.piece_tokens import decode_pieces, default_model_path, encode_pieces, Vocabulary
from strata.llm.quality_classifier import quality_score, QualityModel, statistics_column, train_quality_model
from strata.llm.quality_rules import quality_verdicts
from strata.llm.repeated_bytes import remove_repeated_bytes
from strata.llm.repeated_words import remove_repeated_words
from strata.llm.secret_scan import BASE_RULES, secret_spans
from strata.llm.toxicity import toxicity_score, train_toxicity_model
from strata.session import work_root

GOOD_QUALITY = 0.7
TOXIC = 0.5


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    work_root(spark)  # operators checkpoint to the shared folder
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _remainder(key: str, divisor: int) -> Column:
    """Splits documents into training and held-out ones, the same in every run."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % divisor


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, one row per document and item."""
    return find_benchmark_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and whether a document passes the limits and the outlier test."""
    return quality_verdicts(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"
    )


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets per document: counts of the basic kinds, all spans, and a digest of the basic ones."""
    found = read_table(spark, folder, "documents").select("doc_id", secret_spans(F.col("text")).alias("found"))
    base = [r.kind for r in BASE_RULES]
    number = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id",
        *[number(kind).alias(f"n_{kind}") for kind in base],
        F.sha2(joined(F.filter("found", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        joined(F.col("found")).alias("spans"),
    )


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document by a model that never saw the held-out fifth."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = train_toxicity_model(docs, labels.where(_remainder("doc_id", 5) != 0), label="toxic")
    scored = docs.select("doc_id", (_remainder("doc_id", 5) == 0).alias("held_out"), toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of every document and its number of links."""
    return near_duplicate_classes(read_table(spark, folder, "documents"))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without strings that earlier documents hold."""
    return remove_repeated_bytes(read_table(spark, folder, "documents")).drop("kept")


def repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without word runs that occur elsewhere."""
    return remove_repeated_words(read_table(spark, folder, "documents")).drop("kept_text")


def fitted_quality_model(statistics: DataFrame, labels: DataFrame) -> QualityModel:
    """Trained on the labelled documents outside the held-out quarter."""
    known = labels.where(_remainder("doc_id", 4) != 2).select("doc_id", F.col("quality").alias("label"))
    return train_quality_model(statistics.join(known, "doc_id"))


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document by a model that never saw the held-out quarter."""
    docs = read_table(spark, folder, "documents")
    # A dozen numbers per document serve training and scoring; texts are read once.
    rows = docs.select("doc_id", statistics_column(F.col("text")).alias("statistics")).checkpoint()
    model = fitted_quality_model(rows, read_table(spark, folder, "labels"))
    scored = rows.select("doc_id", (_remainder("doc_id", 4) == 2).alias("held_out"), quality_score(F.col("statistics"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_QUALITY).cast("int"))


def pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Vocabulary pieces of every document, their number and the text decoded from them."""
    vocabulary = Vocabulary.load(default_model_path())
    encoded = encode_pieces(read_table(spark, folder, "documents").select("doc_id", "text"), vocabulary).drop("text")
    return decode_pieces(encoded, vocabulary).withColumn("n_tokens", F.size("token_ids").cast("long"))


def phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words of every language."""
    return collocations(read_table(spark, folder, "documents"))


def licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices per document: number and first and last place of the
    phrases, their labels, all labels, and how well the best notice fits."""
    found = license_spans(read_table(spark, folder, "documents"))
    base = found.withColumn("base", F.filter("found", lambda m: m["notice"].isin(*PHRASES)))
    start = F.transform("base", lambda m: m["start"])
    return base.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"), F.array_min(start).alias("first_word"),
        F.array_max(start).alias("last_word"), joined_labels(F.col("base")).alias("base_labels"), joined_labels(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda m: m["similarity"])), F.lit(0.0)).alias("score"),
    )
