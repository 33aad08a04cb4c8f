"""Training examples from pairs of a chosen and a rejected conversation.

The turns that both conversations begin with are rendered once as the
prompt.  The rest becomes two completions, each a list of text segments that
say whether they are trained on: an assistant's words are, headers and other
roles are not.  Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.plans.ordering import number_within, running_totals

# Turns put together first; the slices of a conversation are then joined.
SLICE_TURNS = 64
TRAINED_ROLE = "assistant"
HEADER = "<|%s|>\n"
END = "<|end|>\n"


def _header(role: str) -> Column:
    return F.format_string(HEADER, F.coalesce(role, F.lit("unknown")))


def _body(text: str) -> Column:
    return F.concat(F.coalesce(text, F.lit("")), F.lit(END))


def _segments(present: str, role: str, text: str) -> Column:
    """Header and body of a completion's turn; null where the conversation has ended."""
    trained = F.coalesce(F.col(role) == TRAINED_ROLE, F.lit(False))
    return F.when(F.col(present), F.array(
        F.struct(_header(role).alias("text"), F.lit(False).alias("trained")),
        F.struct(_body(text).alias("text"), trained.alias("trained"))))


def _turns(conversations: DataFrame, side: str, id_col: str) -> DataFrame:
    rows = conversations.select(F.col(id_col).alias("_id"), F.col("turn").alias("_turn"),
                                F.col("role").alias(f"{side}_role"), F.col("text").alias(f"{side}_text"))
    numbered = number_within(rows, ["_id"], ["_turn", f"{side}_role", f"{side}_text"], "position")
    return numbered.drop("_turn").withColumn(f"in_{side}", F.lit(True))


def format_preferences(chosen: DataFrame, rejected: DataFrame, id_col: str = "conv_id",
                       slice_turns: int = SLICE_TURNS) -> DataFrame:
    """id, prompt, chosen, rejected: one row per pair, however long.

    Both tables have columns ``id_col``, turn, role and text; equal ids make
    a pair.  Turns follow (turn, role, text), nulls first.  Two turns are
    equal if role and text are, null being equal to null.  Equal
    conversations have empty completions; a missing one has an empty
    completion and the prompt is empty.
    """
    c, r = _turns(chosen, "chosen", id_col), _turns(rejected, "rejected", id_col)
    same_id = c["_id"].eqNullSafe(r["_id"])
    turns = (c.join(r, same_id & (c["position"] == r["position"]), "full")
             .select(F.when(F.col("in_chosen"), c["_id"]).otherwise(r["_id"]).alias("_id"),
                     F.coalesce(c["position"], r["position"]).alias("position"),
                     "in_chosen", "chosen_role", "chosen_text", "in_rejected", "rejected_role", "rejected_text"))
    same = (F.col("in_chosen").eqNullSafe(F.col("in_rejected"))
            & F.col("chosen_role").eqNullSafe(F.col("rejected_role"))
            & F.col("chosen_text").eqNullSafe(F.col("rejected_text")))
    counted = running_totals(turns, ["_id"], ["position"], {"_apart": F.when(same, 0).otherwise(1)})
    shared = F.col("_apart") == 0
    parts = counted.select(
        "_id", F.floor((F.col("position") - 1) / slice_turns).alias("slice"), F.struct(
            "position",
            F.when(shared, F.concat(_header("chosen_role"), _body("chosen_text"))).alias("prompt"),
            F.when(~shared, _segments("in_chosen", "chosen_role", "chosen_text")).alias("chosen"),
            F.when(~shared, _segments("in_rejected", "rejected_role", "rejected_text")).alias("rejected")).alias("_t"))
    slices = parts.groupBy("_id", "slice").agg(F.array_sort(F.collect_list("_t"), _by_position).alias("_t"))

    def completion(side: str) -> Column:
        return F.flatten(F.filter(F.transform("_t", lambda t: t[side]), F.isnotnull)).alias(side)

    joined = slices.select("_id", F.struct("slice", F.array_join(F.transform("_t", lambda t: t["prompt"]), "").alias("prompt"),
                                           completion("chosen"), completion("rejected")).alias("_s"))
    whole = joined.groupBy("_id").agg(F.array_sort(F.collect_list("_s"), _by_slice).alias("_s"))
    return whole.select(F.col("_id").alias(id_col), F.array_join("_s.prompt", "").alias("prompt"),
                        F.flatten("_s.chosen").alias("chosen"), F.flatten("_s.rejected").alias("rejected"))


def _by_position(a: Column, b: Column) -> Column:
    return (a["position"] - b["position"]).cast("int")


def _by_slice(a: Column, b: Column) -> Column:
    return (a["slice"] - b["slice"]).cast("int")
