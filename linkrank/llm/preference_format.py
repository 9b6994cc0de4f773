"""Formatting of preference pairs: one shared prompt, two masked completions.

A pair is a chosen and a rejected conversation under the same id.  The turns that both
begin with are rendered once as the prompt.  What follows is rendered for each side, in
pieces that say whether the loss counts them.

Defined results: a null role reads as ``user`` and a null text as empty.  Rows without a
conversation or turn number take no part.  Of several rows for one turn the smallest role
and text count.  A conversation that one side lacks has an empty completion there, and
equal conversations have two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How a turn is written: before the role, between role and text, and after the text.
TURN_MARKS = ("<|im_start|>", "\n", "<|im_end|>\n")
LEARNED_ROLE = "assistant"


def format_preferences(chosen: DataFrame, rejected: DataFrame, marks: tuple[str, str, str] = TURN_MARKS) -> DataFrame:
    """Return conv_id, n_shared_turns, prompt, chosen and rejected for every conversation.

    Both inputs have conv_id, turn, role and text.  The completions are arrays of
    (text, learned); joined, their texts follow the prompt.  Only the text and end
    mark of the assistant's turns are learned.
    """
    before, between, after = (F.lit(mark) for mark in marks)

    def turns(frame: DataFrame, side: str) -> DataFrame:
        said = F.struct(F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
        none = F.lit(None).cast("struct<role:string,text:string>")
        sides = [said.alias(name) if name == side else none.alias(name) for name in ("chosen", "rejected")]
        return frame.where("conv_id is not null and turn is not null").select("conv_id", "turn", *sides)

    # One row per turn first: copies of a conversation are merged before its turns meet.
    both = turns(chosen, "chosen").unionByName(turns(rejected, "rejected"))
    both = both.groupBy("conv_id", "turn").agg(F.min("chosen").alias("chosen"), F.min("rejected").alias("rejected"))
    differs = ~F.col("chosen").eqNullSafe(F.col("rejected"))
    whole = both.groupBy("conv_id").agg(
        F.min(F.when(differs, F.col("turn"))).alias("parting"),
        F.sort_array(F.collect_list(F.struct("turn", "chosen", "rejected"))).alias("turns"),
    )

    def completion(side: str) -> Column:
        own = F.filter("turns", lambda t: (t["turn"] >= F.col("parting")) & t[side].isNotNull())
        pieces = F.transform(own, lambda t: F.array(
            F.struct(F.concat(before, t[side]["role"], between).alias("text"), F.lit(False).alias("learned")),
            F.struct(F.concat(t[side]["text"], after).alias("text"), (t[side]["role"] == LEARNED_ROLE).alias("learned")),
        ))
        return F.coalesce(F.flatten(pieces), F.array().cast("array<struct<text:string,learned:boolean>>"))

    shared = F.filter("turns", lambda t: F.col("parting").isNull() | (t["turn"] < F.col("parting")))
    rendered = F.transform(shared, lambda t: F.concat(before, t["chosen"]["role"], between, t["chosen"]["text"], after))
    return whole.select(
        "conv_id",
        F.size(shared).alias("n_shared_turns"),
        F.array_join(rendered, "").alias("prompt"),
        completion("chosen").alias("chosen"),
        completion("rejected").alias("rejected"),
    )
