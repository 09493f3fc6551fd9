"""Chat formatting: collapse cumulative snapshots, then render conversations.

Chat logs often hold the same conversation several times, saved after each
turn.  A rolling hash over the turns identifies every beginning of every
conversation; one whose whole content is the beginning of a longer one is
dropped, and of equal ones the first stays.  What is left is rendered as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwright.session import materialize

TURN = "<|im_start|>{role}\n{text}<|im_end|>\n"
HASH = ["at", "first_hash", "second_hash"]


def filled(template: str, role: Column, text: Column) -> Column:
    before, _, rest = template.partition("{role}")
    between, _, after = rest.partition("{text}")
    return F.concat(F.lit(before), role, F.lit(between), text, F.lit(after))


def maximal_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                          text_col: str = "text", template: str = TURN) -> DataFrame:
    """(id, n_turns, text): one row per conversation that begins no longer one.

    Turns are read by number, then role and text; null numbers come last.
    Repeated rows count once.  A null role is rendered as ``unknown``, a null
    text as nothing, and both differ from the written-out values when
    conversations are compared.  Nothing tells which turns without an id belong
    together, so each is a conversation of its own.  A conversation without turns cannot occur.  The strings ``<|im_start|>`` and
    ``<|im_end|>`` within a text lose their bars, so no text can fake a turn.

    The hash of a beginning is the exclusive or of its turns' hashes, each taken
    with its position; two 64-bit hashes with different seeds must agree.
    """
    turns = turns.select(F.col(id_col).alias("id"), F.col(turn_col).alias("turn"), F.col(role_col).alias("role"),
                        F.col(text_col).alias("text"))
    rows = turns.where("id is not null").distinct()
    order = Window.partitionBy("id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    content = [F.col("at"), F.col("role").isNull(), F.coalesce("role", F.lit("")), F.col("text").isNull(), F.coalesce("text", F.lit(""))]
    rows = rows.withColumn("at", F.row_number().over(order))
    upto = Window.partitionBy("id").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    turn_hashes = [F.xxhash64(F.lit(i), *content).alias(c) for i, c in enumerate(HASH[1:])]
    hashed = rows.select("id", "at", *turn_hashes)
    hashed = hashed.select("id", "at", *[F.bit_xor(c).over(upto).alias(c) for c in HASH[1:]])
    hashed = materialize(hashed, "prefixes")

    ends = hashed.groupBy("id").agg(F.max(F.struct(*HASH)).alias("end"))
    whole = ends.select("id", "end.*")
    begun = hashed.join(ends, hashed["id"].eqNullSafe(ends["id"])).where(F.col("at") < F.col("end.at"))
    # Equal conversations become one row before the join, so a very common one is no hot key.
    kept = whole.groupBy(*HASH).agg(F.min("id").alias("kept"))
    kept = kept.join(begun.select(*HASH).distinct(), HASH, "left_anti").select(F.col("at").alias("n_turns"), "kept")

    marks = r"<\|(im_start|im_end)\|>"
    line = filled(template, F.coalesce("role", F.lit("unknown")), F.coalesce(F.regexp_replace("text", marks, "<$1>"), F.lit("")))
    chosen = rows.join(kept, rows["id"].eqNullSafe(kept["kept"]))
    lines = chosen.groupBy("id", "n_turns").agg(F.array_sort(F.collect_list(F.struct("at", line.alias("line")))).alias("lines"))
    texts = lines.select("id", "n_turns", F.array_join("lines.line", "").alias("text"))

    # A turn without an id goes if a conversation begins with it; of equal ones a single one stays.
    lone = turns.where("id is null").withColumn("at", F.lit(1)).select("id", F.col("at").alias("n_turns"), line.alias("text"), *turn_hashes)
    first = hashed.where("at = 1").select(*HASH[1:]).distinct()
    return texts.unionByName(lone.distinct().join(first, HASH[1:], "left_anti").select("id", "n_turns", "text"))
