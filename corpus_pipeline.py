"""From raw documents to training shards, one stage after another.

Each stage works on everything its predecessor kept: low-quality documents go,
one document of each near-duplicate group stays, documents with benchmark
passages go, the sources are mixed to their weights, and the mix is dealt into
shards of bounded size. Every stage's result is written as Parquet under the
checkpoint folder and read again, so a lost executor never costs more than the
running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.fingerprints import near_duplicates
from tallyloom.llm.hash_shards import shard_documents
from tallyloom.llm.mixing import mix_sources, mixed_documents
from tallyloom.llm.passages import find_passages
from tallyloom.llm.quality import quality_scores
from tallyloom.llm.queries import MAX_BITS, NEAR_WORDS, PASSAGE_WORDS, SHARD_LIMIT, SHINGLE_WORDS, held_out
from tallyloom.session import scratch_path
from tallyloom.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality score accepts."""
    scored = quality_scores(docs, read_table(spark, sf_dir, "labels"), ~held_out(), score="_score")
    return scored.where("_score >= 0.5").drop("_score")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each near-duplicate group: one with its smallest id, or any if none has an id."""
    path = scratch_path(spark, "rows")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)  # so that each row keeps its number
    docs = spark.read.parquet(path)
    ids = docs.select(F.col("_row").alias("id"), "doc_id")
    rows = near_duplicates(docs, SHINGLE_WORDS, MAX_BITS, "_row").join(ids, "id")
    kept = rows.groupBy("component").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "id")).alias("kept"))
    others = rows.select("id").join(kept.select("kept.id"), "id", "left_anti").select(F.col("id").alias("_row"))
    return docs.join(others, "_row", "left_anti").drop("_row")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of any benchmark item, reworded passages included."""
    found = find_passages(docs, read_table(spark, sf_dir, "benchmark"), PASSAGE_WORDS, NEAR_WORDS, marks="_marks")
    return found.where((F.size("_marks.places") == 0) & (F.size("_marks.near_items") == 0)).drop("_marks")


def mix_by_weight(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix of all sources, each document as often and as far as it is taken."""
    mixed = mixed_documents(docs, *mix_sources(docs))
    return mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with the shard each belongs to."""
    return shard_documents(docs, SHARD_LIMIT)


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mixing", mix_by_weight),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``sf_dir``."""
    docs, root = read_table(spark, sf_dir, "documents"), scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
