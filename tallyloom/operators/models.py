"""Learned models over the tables, trained with Spark ML.

Train and test rows are split by a hash of a stable key, so a split is the
same on every run and independent of partitioning.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import BisectingKMeans
from pyspark.ml.feature import IDF, Normalizer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import SparseVector, Vectors, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.graph import shared_on_edges
from tallyloom.session import checkpoint_root, scratch_path


def fitted(pipeline: Pipeline, data: DataFrame) -> PipelineModel:
    """Fit, then store the model under the checkpoint root and load it back.

    The stored model is the artifact to reuse, and the loaded copy carries no
    training summary (which would otherwise drag the training DataFrame
    into every task that applies the model).
    """
    path = scratch_path(data.sparkSession, "model")
    pipeline.fit(data).write().save(path)
    return PipelineModel.load(path)


def holdout(df: DataFrame, key: F.Column, test_share: float = 0.2, seed: int = 11) -> F.Column:
    """True for rows in the held-out test share (a hash of ``key`` and ``seed``)."""
    return F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1000)) < int(test_share * 1000)


def log_loss(scored: DataFrame, label: str) -> float:
    """Mean binary log loss of ``probability`` against a 0/1 label column."""
    p = F.least(F.greatest(vector_to_array("probability")[1], F.lit(1e-12)), F.lit(1 - 1e-12))
    y = F.col(label)
    return scored.agg(F.avg(-(y * F.log(p) + (1 - y) * F.log(1 - p)))).first()[0]


def win_probability_model(games: DataFrame, test_share: float = 0.2,
                          regularization: tuple[float, ...] = (0.003, 0.03, 0.3)) -> DataFrame:
    """(line_id, name, hour, weekday, won, p_win, split) for every accepted game.

    A logistic regression on the hero and the UTC hour and weekday of play
    predicts whether a game is won (outcome of 1 or more). It is fitted on
    the training share only; ``split`` tells which rows were held out.
    """
    rows = games.select(
        "line_id", "name",
        (F.floor(F.unix_micros("played_at") / F.lit(3_600_000_000)) % 24).cast("int").alias("hour"),
        ((F.floor(F.unix_micros("played_at") / F.lit(86_400_000_000)) + 3) % 7).cast("int").alias("weekday"),
        (F.col("outcome") >= 1).cast("double").alias("won"),
    ).withColumn("split", F.when(holdout(games, F.col("line_id"), test_share), "test").otherwise("train"))
    train = rows.where(F.col("split") == "train")
    # Encoders keep no training summary, so they are used as fitted.
    encoder = Pipeline(stages=[
        StringIndexer(inputCol="name", outputCol="hero_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["hero_ix", "hour", "weekday"],
                      outputCols=["hero_vec", "hour_vec", "weekday_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=["hero_vec", "hour_vec", "weekday_vec"], outputCol="features"),
    ]).fit(train)
    encoded = encoder.transform(rows).select("line_id", "name", "hour", "weekday", "won",
                                             "split", "features")

    def classifier(reg: float) -> Pipeline:
        return Pipeline(stages=[LogisticRegression(featuresCol="features", labelCol="won",
                                                   maxIter=25, regParam=reg)])

    # The regularization strength is chosen by log loss on a validation part
    # of the training share, so a weak signal is not over-fitted; then the
    # model is refitted on the whole training share.
    enc_train = encoded.where(F.col("split") == "train")
    fit_part = enc_train.where(~holdout(enc_train, F.col("line_id"), 0.25, seed=3))
    check_part = enc_train.where(holdout(enc_train, F.col("line_id"), 0.25, seed=3))
    best = min(regularization, key=lambda reg: log_loss(
        fitted(classifier(reg), fit_part).transform(check_part), "won"))
    model = fitted(classifier(best), enc_train)
    scored = model.transform(encoded)
    return scored.select("line_id", "name", "hour", "weekday", "won",
                         vector_to_array("probability")[1].alias("p_win"), "split")


def follow_back_features(simple: DataFrame) -> DataFrame:
    """(src, dst, follows_back, u_out, u_in, v_out, v_in, shared) per follow edge u -> v.

    The counts use only the graph without the edge's reverse: if v follows u,
    that follow is taken off v's followees and u's followers. ``shared`` is
    the number of accounts both follow.
    """
    checkpoint_root(simple.sparkSession)
    simple = simple.checkpoint()  # many steps read the edges
    reverse = simple.select(F.col("dst").alias("src"), F.col("src").alias("dst"), F.lit(1).alias("follows_back"))
    labelled = simple.join(reverse.hint("merge"), ["src", "dst"], "left").fillna(0, ["follows_back"])
    outs = simple.groupBy(F.col("src").alias("user")).agg(F.count(F.lit(1)).alias("out_deg"))
    ins = simple.groupBy(F.col("dst").alias("user")).agg(F.count(F.lit(1)).alias("in_deg"))
    deg = outs.join(ins, "user", "full").fillna(0)
    du = deg.select(F.col("user").alias("src"), F.col("out_deg").alias("u_out"), F.col("in_deg").alias("u_in"))
    dv = deg.select(F.col("user").alias("dst"), F.col("out_deg").alias("v_out"), F.col("in_deg").alias("v_in"))
    back = F.col("follows_back")
    # Edge tables look small to Spark, as their lines are packed; it would broadcast them.
    shared = shared_on_edges(simple).hint("merge")
    return (labelled.join(du, "src").join(dv, "dst").join(shared, ["src", "dst"], "left").fillna(0, ["shared"])
            .select("src", "dst", "follows_back", "u_out", (F.col("u_in") - back).alias("u_in"),
                    (F.col("v_out") - back).alias("v_out"), "v_in", "shared"))


def follow_back_model(simple: DataFrame, test_share: float = 0.2) -> DataFrame:
    """(src, dst, follows_back, p_follow_back, split) for every follow edge.

    A logistic regression over ``follow_back_features`` learns from the
    training share of pairs which follows are returned; both directions of a
    pair share one split.
    """
    counts = ["u_out", "u_in", "v_out", "v_in", "shared"]
    rows = follow_back_features(simple).select(
        "src", "dst", F.col("follows_back").cast("double").alias("follows_back"), *[F.log1p(c).alias(c) for c in counts])
    rows = rows.withColumn("split", F.when(holdout(rows, F.concat_ws("\u0000", F.least("src", "dst"),
                                                                       F.greatest("src", "dst")), test_share),
                                           "test").otherwise("train")).checkpoint()
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=counts, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="follows_back", maxIter=100),
    ])
    model = fitted(pipeline, rows.where(F.col("split") == "train"))
    return model.transform(rows).select(
        "src", "dst", "follows_back", vector_to_array("probability")[1].alias("p_follow_back"), "split")


def word_vectors(words: DataFrame, features: int) -> DataFrame:
    """(file, tf): hashed lower-case word counts of each file as a sparse vector.

    Words are counted before a file's counts are gathered, so a row holds at
    most ``features`` entries, whatever the size of the file.
    """
    @F.udf(VectorUDT())
    def vector(counts: list) -> SparseVector:
        return Vectors.sparse(features, [(c.place, float(c.n)) for c in counts])

    place = F.pmod(F.xxhash64(F.lower("word")), F.lit(features)).cast("int")
    counted = words.groupBy("file", place.alias("place")).agg(F.count(F.lit(1)).alias("n"))
    return counted.groupBy("file").agg(vector(F.array_sort(F.collect_list(F.struct("place", "n")))).alias("tf"))


def file_clusters(words: DataFrame, k: int = 8, features: int = 1 << 16, seed: int = 5) -> DataFrame:
    """(file, cluster): files grouped by their TF-IDF word profiles.

    Counts are weighted by inverse document frequency and normalized, so the
    distance between files is that of their word shares. Bisecting k-means
    then splits the files top-down, which keeps a few odd files (junk, other
    scripts) from taking whole clusters. A file with only words that every
    file has is placed like any other.
    """
    docs = word_vectors(words, features)
    pipeline = Pipeline(stages=[
        IDF(inputCol="tf", outputCol="tfidf"),
        Normalizer(inputCol="tfidf", outputCol="features"),
        BisectingKMeans(featuresCol="features", k=k, seed=seed, minDivisibleClusterSize=2),
    ])
    model = fitted(pipeline, docs)
    return model.transform(docs).select("file", F.col("prediction").cast("int").alias("cluster"))
