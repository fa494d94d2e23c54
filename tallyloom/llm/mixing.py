"""Mixing document sources to target weights.

The words of each source are packed, end to end, into blocks of fixed length.
Every output shard draws how many blocks it takes from each source; the draws
of one source are numbered through all shards, and a pseudorandom permutation
of the source's block numbers turns each number into a block. All of it is
arithmetic over small tables; only the last join touches one row per block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.session import checkpoint_root

#: Words in a block, and blocks in an output shard.
BLOCK_WORDS, SHARD_BLOCKS = 32, 4096
#: A source's words are taken at most this many times.
MAX_EPOCHS = 2
#: Documents of one source laid out in one task, on average.
RUN = 1 << 12
BLANK = r" \t\n\x0B\f\r"
#: Rounds of the block permutations.
SHUFFLE_ROUNDS = 24


def word_count(text: str | Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    bare = F.btrim(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), F.lit(" \t\n\x0b\f\r"))
    return F.when(bare == "", 0).otherwise(F.size(F.split(bare, f"[{BLANK}]+"))).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float) -> DataFrame:
    """One row per source: its number, words, weight, and target words.

    Sources in code-point order, null last, take ``weights`` in turn. Their
    targets share ``share`` times all words by weight; none exceeds
    ``MAX_EPOCHS`` times its source, and what a source cannot take is shared
    out among the others by weight. With the sources ordered by the level at
    which they fill up, the common level follows from running sums.
    """
    cap = F.lit(float(MAX_EPOCHS)) * F.col("source_size")
    by_level = Window.orderBy(F.col("cap") / F.col("weight"), "source_no")
    everyone = Window.partitionBy()
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    table = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("docs"))
             .withColumn("source_no", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1)
             .withColumn("weight", F.get(cycle, F.pmod("source_no", F.lit(len(weights)))))
             .withColumn("cap", cap))
    before = F.coalesce(F.sum("cap").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    onward = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    total = F.lit(float(share)) * F.sum("source_size").over(everyone)
    table = table.withColumn("level", (total - before) / onward)
    table = table.withColumn("full", F.row_number().over(by_level))
    fits = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.struct("full", "level"))
    common = F.min(fits).over(everyone)["level"]
    return (table.withColumn("target", F.coalesce(F.least(common * F.col("weight"), "cap"), "cap"))
            .drop("level", "full"))


def block_layout(sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """``sizes`` with ``source_no`` and ``begin``, each text's first word in its source.

    A large source is laid out in runs of documents with like id hashes:
    positions within a run come from one task, the runs' own starts from
    their sums.
    """
    joined = sizes.join(sources.select(F.col("source").alias("_source"), "source_no", "docs"),
                        F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    runs = joined.withColumn("run", F.pmod(F.xxhash64("doc_id", "text_hash"), F.ceil(F.col("docs") / RUN)))
    inside = Window.partitionBy("source_no", "run").orderBy("doc_id", "size", "text_hash")
    placed = runs.withColumn("begin", F.sum("size").over(
        inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
    in_order = Window.partitionBy("source_no").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = (runs.groupBy("source_no", "run").agg(F.sum("size").alias("words"))
              .withColumn("shift", F.coalesce(F.sum("words").over(in_order), F.lit(0))).drop("words"))
    return (placed.join(starts, ["source_no", "run"])
            .withColumn("begin", F.col("begin") + F.col("shift")).drop("run", "shift", "docs"))


def permuted(number: Column, size: Column, *key: Column) -> Column:
    """Where a pseudorandom permutation of 0 to ``size`` - 1, chosen by ``key``, puts ``number``.

    A swap-or-not shuffle: each round pairs the numbers off, and a hash of the
    pair decides whether its two numbers change places. This permutes any
    ``size`` and needs no table.
    """
    def swap(x: Column, turn: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(turn, *key), size) - x, size)
        return F.when(F.xxhash64(F.greatest(x, other), turn, *key) % 2 == 0, x).otherwise(other)

    return F.aggregate(F.sequence(F.lit(1), F.lit(SHUFFLE_ROUNDS)), number.cast("long"), swap)


def draw_blocks(sources: DataFrame, seed: int) -> DataFrame:
    """(shard, source_no, epoch, block): the blocks that each output shard takes.

    Every slot of a shard draws its source with a chance in proportion to the
    sources' targets. Draws beyond a source's target are void, and a last
    shard takes what the draws left below target, so that each source gives
    its target to within a block.
    """
    spark = sources.sparkSession
    blocks = F.ceil(F.col("source_size") / F.lit(BLOCK_WORDS))
    quotas = (sources.withColumn("blocks", blocks)
              .withColumn("quota", F.least(F.round(F.col("target") / BLOCK_WORDS).cast("long"),
                                           F.col("blocks") * MAX_EPOCHS))
              .withColumn("quota", F.greatest("quota", F.least(F.col("blocks"), F.lit(1))))
              .where("quota > 0")
              .withColumn("last", F.sum("quota").over(Window.orderBy("source_no")))
              .select("source_no", "blocks", "quota", "last"))
    slots = quotas.agg(F.sum("quota")).first()[0] or 0
    shards, bin_width = -(-slots // SHARD_BLOCKS), max(1, slots // 4096)
    bins = quotas.select("source_no", (F.col("last") - F.col("quota")).alias("from"), "last", F.explode(F.sequence(
        F.floor((F.col("last") - F.col("quota")) / bin_width), F.floor((F.col("last") - 1) / bin_width))).alias("bin"))
    drawn = (spark.range(slots).select(F.floor(F.col("id") / SHARD_BLOCKS).alias("shard"),
                                       F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(max(1, slots))).alias("at"))
             .withColumn("bin", F.floor(F.col("at") / bin_width)).join(bins, "bin")
             .where("at >= from and at < last").groupBy("source_no", "shard").agg(F.count(F.lit(1)).alias("n")))
    settled = drawn.unionByName(quotas.select("source_no", F.lit(shards).alias("shard"), F.col("quota").alias("n")))
    so_far = Window.partitionBy("source_no").orderBy("shard")
    numbers = (settled.withColumn("end", F.sum("n").over(so_far)).join(quotas, "source_no")
               .withColumn("first", F.least(F.col("end") - F.col("n"), "quota"))
               .withColumn("end", F.least("end", "quota")).where("end > first")
               # A source has one row per shard up to here; its blocks must not stay in one task.
               .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "shard", "source_no")
               .select("shard", "source_no", "blocks", F.explode(
                   F.sequence(F.col("first"), F.col("end") - 1)).alias("number"))
               .withColumn("epoch", F.floor(F.col("number") / F.col("blocks"))))
    at = permuted(F.col("number") % F.col("blocks"), F.col("blocks"), F.col("source_no"), F.col("epoch"), F.lit(seed))
    return numbers.select("shard", "source_no", "epoch", at.alias("block"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """The documents' layout, and the pieces of them that the mix takes.

    The first table has a row per document: ``doc_id``, ``source``, ``size``
    (words), ``source_no``, ``source_size``, ``target`` and ``begin``. The
    second has a row per taken piece: ``shard``, ``epoch``, ``block``,
    ``source_no``, the document's ``begin``, and the piece's ``start`` (first
    word in the text) and ``words``. Reruns give the same mix.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; others are ignored. A
    null or blank text has no words and is never taken. A null source is a
    source of its own. Repeated rows are documents of their own. Without any
    words the mix is empty.
    """
    checkpoint_root(docs.sparkSession)
    sizes = docs.select("doc_id", "source", word_count("text").alias("size"),
                        F.xxhash64("text").alias("text_hash")).checkpoint()
    sources = source_targets(sizes, weights, share).checkpoint()
    layout = block_layout(sizes, sources).checkpoint()
    begin, end = F.col("begin"), F.col("begin") + F.col("size")
    pieces = (layout.where("size > 0").select("source_no", "begin", "size", F.explode(F.sequence(
        F.floor(begin / BLOCK_WORDS), F.floor((end - 1) / BLOCK_WORDS))).alias("block"))
        .withColumn("start", F.greatest(F.col("block") * BLOCK_WORDS - begin, F.lit(0)))
        .withColumn("words", F.least((F.col("block") + 1) * BLOCK_WORDS, end) - begin - F.col("start")).drop("size"))
    # Both sides unfold few rows into very many, which Spark's size estimate misses; it would broadcast them.
    taken = draw_blocks(sources, seed).join(pieces.hint("merge"), ["source_no", "block"])
    whole = layout.join(sources.select("source_no", "source_size", "target"), "source_no")
    return whole, taken


def taken_words(layout: DataFrame, taken: DataFrame) -> DataFrame:
    """``layout`` with ``taken``, the words that the mix takes of each document."""
    sums = taken.groupBy("source_no", "begin").agg(F.sum("words").alias("_taken"))
    found = F.when(F.col("size") > 0, F.coalesce("_taken", F.lit(0))).otherwise(0)
    return layout.join(sums.hint("merge"), ["source_no", "begin"], "left").withColumn("taken", found).drop("_taken")


def mixed_documents(docs: DataFrame, layout: DataFrame, taken: DataFrame) -> DataFrame:
    """The mix as documents: a row for each document and epoch with taken words.

    The text holds the taken pieces in their order, or is the whole text
    where every word of it is taken; other columns are the document's own.
    """
    row = F.struct("doc_id", "source", F.xxhash64("text").alias("text_hash"))
    named = layout.where("size > 0").select(
        "source_no", "begin", "size", F.struct("doc_id", "source", "text_hash").alias("_row"))
    parts = (taken.groupBy("source_no", "begin", "epoch")
             .agg(F.sum("words").alias("_words"),
                  F.sort_array(F.collect_list(F.struct("start", "words"))).alias("_parts"))
             .join(named.hint("merge"), ["source_no", "begin"])
             .select("_row", (F.col("_words") == F.col("size")).alias("_whole"), "_parts"))
    # Rows equal in id, source and text are one row here, as each has pieces of its own.
    distinct = docs.withColumn("_row", row).dropDuplicates(["_row"])
    token = F.regexp_extract_all("text", F.lit(f"[{BLANK}]*[^{BLANK}]+"), F.lit(0))
    cut = F.ltrim(F.array_join(F.transform("_parts", lambda p: F.array_join(
        F.slice("_tokens", p["start"].cast("int") + 1, p["words"].cast("int")), "")), ""))
    return (distinct.join(parts.hint("merge"), "_row")
            .withColumn("_tokens", F.when(~F.col("_whole"), token))
            .withColumn("text", F.when(F.col("_whole"), F.col("text")).otherwise(cut))
            .select(*docs.columns))
