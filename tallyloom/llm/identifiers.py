"""Personal identifiers in text, by format and by learned context.

Formats find e-mail addresses, IP addresses, payment cards and phone numbers.
These seeds then teach the words that come before such identifiers: over
rounds, a context gains confidence from the identifiers seen after it, and an
identifier-like token of no known format gains it from its contexts. Tokens
that end up confident are identifiers too.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.session import checkpoint_root

#: Rounds of scoring; different seeds a context must precede; least confidence
#: of a context and of a discovered identifier.
ROUNDS, SUPPORT, CONFIDENCE = 3, 3, 0.6
#: Code points before a token in which its context words are looked for.
REACH = 64


class Kind(NamedTuple):
    """A format: what any text with it contains, its pattern, and the check of a match."""

    name: str
    hint: str
    pattern: str
    valid: Callable[[Column], Column]


def _digits(span: Column) -> Column:
    return F.regexp_replace(span["value"], "[^0-9]", "")


# Repetitions are possessive and start where a run starts, which finds the same
# matches in time linear in the text.
KINDS = (
    Kind("email", "@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda s: F.lit(True)),
    Kind("ip", r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
         lambda s: s["value"].rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|$)){4}$")),
    Kind("card", r"[0-9][\x20-]?[0-9]", r"[0-9](?:[\x20-]?[0-9])++",
         lambda s: F.length(_digits(s)).between(16, 19) & F.call_function("luhn_check", _digits(s))),
    Kind("phone", r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]",
         lambda s: F.length(_digits(s)).between(8, 15)),
)
#: Tokens that may be identifiers: runs of identifier characters with a digit or @.
TOKEN = r"(?<![A-Za-z0-9@._%+/-])[A-Za-z._%+/-]*+[0-9@][A-Za-z0-9@._%+/-]*+"
SPANS = "array<struct<start:int,end:int,value:string>>"


def matches(text: Column, hint: str, pattern: str) -> Column:
    """Spans of all matches of ``pattern``: code points, end exclusive.

    The lengths of the matches and of the text between them give their places.
    """
    none = F.array().cast(SPANS)
    both = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"))

    def step(done: Column, x: Column) -> Column:
        start = done["at"] + F.length(x["gap"])
        end = start + F.coalesce(F.length(x["hit"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), x["hit"].alias("value"))
        return F.struct(end.alias("at"), F.when(x["hit"].isNull(), done["found"]).otherwise(
            F.array_append(done["found"], span)).alias("found"))

    walked = F.aggregate(both, F.struct(F.lit(0).alias("at"), none.alias("found")), step, lambda a: a["found"])
    return F.when(text.rlike(hint), walked).otherwise(none)


def format_spans(text: Column) -> Column:
    """All spans of known formats, each with its ``kind``."""
    def named(kind: Kind) -> Column:
        return F.transform(F.filter(matches(text, kind.hint, kind.pattern), kind.valid), lambda s: F.struct(
            F.lit(kind.name).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value")))

    return F.concat(*map(named, KINDS))


def marks(spans: Column) -> Column:
    """Spans as text, ``kind:start:end`` by kind and start, joined by commas."""
    order = F.array(*[F.lit(k.name) for k in KINDS])
    ranked = F.array_sort(F.transform(spans, lambda s: F.struct(
        F.array_position(order, s["kind"]).alias("rank"), s["start"], s["end"], s["kind"])))
    return F.array_join(F.transform(ranked, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def confident(sightings: DataFrame, rounds: int = ROUNDS, support: int = SUPPORT,
              confidence: float = CONFIDENCE) -> DataFrame:
    """(kind, value): tokens that their contexts show to be identifiers.

    ``sightings`` has a row per token or seed: its ``context``, ``value``, and
    ``kind`` (null for tokens of no known format). A context's confidence in a
    kind is the mean score of the different values seen after it, with one
    value of score 0 added; a token's score is its mean over the token's
    contexts. Only contexts of at least ``support`` different seeds of a kind
    count. The graph holds one row per context and value, so repeated copies
    of a text add nothing, and all sums are taken before rows are moved.
    """
    edges = sightings.where("context != ''").groupBy("context", "value").agg(F.max("kind").alias("seed"))
    taught = (edges.where("seed is not null").groupBy("context", F.col("seed").alias("kind"))
              .agg(F.count(F.lit(1)).alias("seeds")).where(F.col("seeds") >= support).select("context", "kind"))
    graph = (edges.join(taught, "context")
             .withColumn("score", F.when(F.col("seed") == F.col("kind"), 1.0).otherwise(0.0)).checkpoint())
    for _ in range(rounds):
        contexts = graph.groupBy("context", "kind").agg(
            (F.sum("score") / (F.count(F.lit(1)) + 1)).alias("trust"))
        values = (graph.where("seed is null").select("context", "kind", "value").join(contexts, ["context", "kind"])
                  .groupBy("kind", "value").agg(F.avg("trust").alias("learnt")))
        graph = (graph.join(values, ["kind", "value"], "left")
                 .withColumn("score", F.when(F.col("seed").isNull(), F.coalesce("learnt", "score"))
                             .otherwise(F.col("score"))).drop("learnt").checkpoint())
    best = graph.where(F.col("seed").isNull() & (F.col("score") >= confidence))
    return best.groupBy("value").agg(F.max_by("kind", F.struct("score", "kind")).alias("kind"))


def find_identifiers(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, base, spans): personal identifiers of each whole text.

    ``base`` holds the spans of known formats, leftmost and without overlap
    per kind; ``spans`` adds tokens outside them whose contexts, learnt from
    all documents, mark them as identifiers. Each span has its ``kind``,
    ``start``, ``end`` (code points, end exclusive) and ``value``. Null and
    empty texts have no spans, repeated rows are kept and ids may be null;
    other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    text = F.coalesce(text_col, F.lit(""))
    tokens = F.transform(matches(text, "[0-9@]", TOKEN), lambda t: F.struct(
        F.lit(None).cast("string").alias("kind"), t["start"].alias("start"), t["end"].alias("end"),
        F.lower(F.rtrim(t["value"], F.lit(".%+-/_"))).alias("value")))
    spotted = docs.select(F.col(id_col).alias("id"), text.alias("text")).withColumn("base", format_spans(F.col("text")))
    fresh = F.filter(tokens, lambda t: (F.length(t["value"]) > 4) & ~F.exists(
        "base", lambda b: (b["start"] < t["end"]) & (t["start"] < b["end"])))
    before = lambda t: F.lower(F.regexp_extract(
        F.substring(F.col("text"), F.greatest(t["start"] - REACH, F.lit(0)) + 1, F.least(t["start"], F.lit(REACH))),
        r"(\S+\s+\S+)\s+$", 1))
    spotted = spotted.withColumn("tokens", F.transform(F.concat("base", fresh), lambda t: F.struct(
        t["kind"].alias("kind"), t["start"].alias("start"), t["end"].alias("end"), t["value"].alias("value"),
        before(t).alias("context")))).select(
        F.monotonically_increasing_id().alias("row"), "id", "base", "tokens").checkpoint()
    seen = spotted.select("row", F.explode("tokens").alias("t")).select("row", "t.*")
    learnt = (seen.where("kind is null").drop("kind", "context").join(confident(seen), "value")
              .groupBy("row").agg(F.collect_list(F.struct("kind", "start", "end", "value")).alias("more")))
    return spotted.join(learnt, "row", "left").select(
        "id", "base", F.when(F.col("more").isNull(), F.col("base")).otherwise(F.concat("base", "more")).alias("spans"))
