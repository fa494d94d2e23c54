"""The corpus operators applied to whole tables, with their production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.fingerprints import near_duplicates
from tallyloom.llm.hash_shards import shard_documents
from tallyloom.llm.identifiers import KINDS, find_identifiers, marks
from tallyloom.llm.language import predict_languages
from tallyloom.llm.mixing import mix_sources, taken_words
from tallyloom.llm.page_text import extract_text
from tallyloom.llm.passages import search_index, store_index
from tallyloom.llm.pseudo_likelihood import likelihood_scores
from tallyloom.llm.quality import quality_scores
from tallyloom.llm.vector_search import nearest
from tallyloom.session import scratch_path
from tallyloom.sources.tables import read_table

#: Words per shingle and largest bit distance of near-duplicate documents.
SHINGLE_WORDS, MAX_BITS = 4, 4
#: Consecutive words that make a passage, and words that may differ in a near one.
PASSAGE_WORDS, NEAR_WORDS = 10, 2
SHARD_LIMIT = 16 << 20


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the third of all ids whose labels no score may learn from."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def joined_digest(items: Column) -> Column:
    """SHA-256 of the items as text, sorted and joined by commas."""
    return F.sha2(F.array_join(F.array_sort(items), ","), 256)


def personal_identifiers(spark: SparkSession, tables: str) -> DataFrame:
    """Personal identifiers in every document: how many of each format, and where."""
    found = find_identifiers(read_table(spark, tables, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    return found.select(F.col("id").alias("doc_id"), *[count(k.name).alias(f"n_{k.name}") for k in KINDS],
                        F.sha2(marks(F.col("base")), 256).alias("base_sha256"), marks(F.col("spans")).alias("spans"))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = read_table(spark, tables, "embeddings")
    best = nearest(vectors.where("vec_id % 50 = 0"), vectors, 5)
    return best.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's fingerprint and the smallest id of its near-duplicate group."""
    found = near_duplicates(read_table(spark, tables, "documents"), SHINGLE_WORDS, MAX_BITS)
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    layout, taken = mix_sources(read_table(spark, tables, "documents"))
    return taken_words(layout, taken).select("doc_id", "size", "source_size", "target", "taken")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every web page."""
    found = extract_text(read_table(spark, tables, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def benchmark_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents contain passages of benchmark items, and how much of them."""
    docs = read_table(spark, tables, "documents").select(F.col("doc_id").alias("key"), "text")
    found = search_index(store_index(docs, scratch_path(spark, "postings")), read_table(spark, tables, "benchmark"),
                         PASSAGE_WORDS, NEAR_WORDS)
    hits = F.size("places").cast("long")
    return found.select(
        F.col("key").alias("doc_id"), F.col("words").alias("n_words"), hits.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        joined_digest(F.transform("items", lambda i: i.cast("string"))).alias("items_sha256"),
        (hits > 0).alias("contaminated"), F.size("near_items").cast("long").alias("n_near_items"))


def document_likelihoods(spark: SparkSession, tables: str) -> DataFrame:
    """How well the words of each document fit their surroundings, by a model of all documents."""
    scored = likelihood_scores(read_table(spark, tables, "documents").select("doc_id", "text"))
    words, total = F.col("likelihood.words"), F.col("likelihood.log_likelihood")
    return scored.select("doc_id", words.alias("n_words"), total.alias("log_likelihood"),
                         F.exp(-total / F.greatest(words, F.lit(1))).alias("pseudo_perplexity"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """A quality score for every document, taught by the labels not held out."""
    scored = quality_scores(read_table(spark, tables, "documents").select("doc_id", "text"),
                            read_table(spark, tables, "labels"), ~held_out())
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """The shard of every document, none above the byte limit."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    docs = read_table(spark, tables, "documents").select("doc_id", "text", size.alias("n_bytes"))
    return shard_documents(docs, SHARD_LIMIT).select("doc_id", "n_bytes", "shard", "shard_bytes")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, taught by the languages of three quarters of them."""
    kept_back = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = predict_languages(read_table(spark, tables, "documents").select("doc_id", "text", "lang"), ~kept_back)
    return found.select("doc_id", kept_back.alias("held_out"), F.col("language.lang").alias("lang_pred"),
                        F.col("language.score").alias("score"))
