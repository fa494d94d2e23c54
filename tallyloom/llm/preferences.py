"""Training examples from pairs of preferred and rejected conversations.

Both conversations of a pair begin alike. The turns they share are rendered
once, as the prompt; what each goes on with is its completion, with a mask
that leaves only the assistant's words to be learnt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Marks around a turn. Text that holds an opening mark gets a blank inside it,
#: so no text can pass for a turn.
OPEN, CLOSE, END = "<|", "|>", "<|end|>"
LEARNT_ROLE = "assistant"


def turns_of(conversations: DataFrame, id_col: str, name: str) -> DataFrame:
    """One row per conversation with its turns, in order, as an array."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return (conversations.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id"))
            .agg(F.array_sort(F.collect_set(turn)).alias(name)))


def _header(turn: Column) -> Column:
    return F.concat(F.lit(OPEN), F.replace(turn["role"], F.lit(CLOSE), F.lit("| >")), F.lit(CLOSE + "\n"))


def _body(turn: Column) -> Column:
    return F.concat(F.replace(turn["text"], F.lit(OPEN), F.lit("< |")), F.lit(END))


def render(turns: Column) -> Column:
    """Turns as one text."""
    return F.array_join(F.transform(turns, lambda t: F.concat(_header(t), _body(t), F.lit("\n"))), "")


def learnt_spans(turns: Column) -> Column:
    """Spans of the rendered turns that are learnt: the assistant's texts and
    their end marks, in code points, end exclusive."""
    spans = "array<struct<start:int,end:int>>"

    def step(done: Column, turn: Column) -> Column:
        start = done["at"] + F.length(_header(turn))
        end = start + F.length(_body(turn))
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct((end + 1).alias("at"), F.when(turn["role"] == LEARNT_ROLE, F.concat(done["spans"], span))
                        .otherwise(done["spans"]).alias("spans"))

    return F.aggregate(turns, F.struct(F.lit(0).alias("at"), F.array().cast(spans).alias("spans")), step,
                       lambda done: done["spans"])


def preference_examples(chosen: DataFrame, rejected: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """(id, shared_turns, prompt, chosen, chosen_mask, rejected, rejected_mask).

    Both tables hold turns (``id_col``, ``turn``, ``role``, ``text``); equal ids
    make a pair, and a conversation without a partner makes no example. A
    turn is shared if role and text are equal and all turns before it are. A
    completion is empty if its conversation ends with the shared turns. Turns
    with equal numbers are ordered by role and text, and repeated rows count
    once; null roles and texts are empty, rows without an id are ignored.
    Masks list the spans of a completion to learn. Other columns are ignored.
    """
    pairs = turns_of(chosen, id_col, "a").join(turns_of(rejected, id_col, "b"), "id")
    same = F.zip_with("a", "b", lambda x, y: F.coalesce(
        (x["role"] == y["role"]) & (x["text"] == y["text"]), F.lit(False)))
    first = F.array_position(same, False).cast("int")
    pairs = pairs.withColumn("shared", F.when(first > 0, first - 1).otherwise(F.size("a")))
    rest = lambda name: F.slice(name, F.col("shared") + 1, F.size(name))
    return pairs.select(
        "id", F.col("shared").alias("shared_turns"), render(F.slice("a", F.lit(1), F.col("shared"))).alias("prompt"),
        render(rest("a")).alias("chosen"), learnt_spans(rest("a")).alias("chosen_mask"),
        render(rest("b")).alias("rejected"), learnt_spans(rest("b")).alias("rejected_mask"))
