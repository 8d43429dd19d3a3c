"""Multi-party chat formatting: one training view of a dialogue per participant.

In the view of participant P the turns of P are the assistant's, every other
participant speaks as a named user, and only P's words are trained on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.llm.common import read

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def _harmless(text: Column) -> Column:
    """Text that cannot be taken for a turn marker: ``<|`` gets a space in between."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |"))


def rotate_perspectives(turns: DataFrame, system_role: str = "system") -> DataFrame:
    """Render every dialogue once for each of its participants.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored.
    A row of the result is one turn as ``perspective`` sees it: ``rendered``
    with its markers, and the half-open character span ``mask_start`` to
    ``mask_end`` of it to train on.  The span covers the speaker's words and
    the end marker in P's own turns and is empty elsewhere.  A view's text is its
    ``rendered`` values joined in the order of ``turn, role, copy``.

    The result stays at one row per turn, so a dialogue of any length is spread
    over many tasks.

    * System turns are shown in every view and never trained on; a dialogue
      with system turns only has no participants and so no rows.
    * A turn without a role (null or blank) is shown as a user named
      ``unknown``, who gets no view.  A null text is an empty one.
    * Repeated rows are rendered once with their number in ``copies``.
    * Rows without ``conv_id`` belong to no dialogue and are left out.
    """
    said = (
        turns.where(F.col("conv_id").isNotNull())
        .select("conv_id", "turn", F.nullif(F.trim("role"), F.lit("")).alias("role"), _harmless(F.col("text")).alias("text"))
        .groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("copies"))
    )
    speakers = (
        turns.select("conv_id", F.nullif(F.trim("role"), F.lit("")).alias("perspective"))
        .where(F.col("perspective") != system_role)
        .distinct()
    )
    own = F.coalesce(F.col("role") == F.col("perspective"), F.lit(False))
    name = F.regexp_replace(F.coalesce("role", F.lit("unknown")), r'[\s"<>|]+', "_")
    header = F.concat(
        F.lit(TURN_START),
        F.when(own, "assistant").when(F.col("role") == system_role, "system").otherwise(F.concat(F.lit("user name="), name)),
        F.lit("\n"),
    )
    rendered = F.concat(header, "text", F.lit(TURN_END + "\n"))
    end = F.length(rendered) - 1
    return said.join(speakers, "conv_id").select(
        "conv_id", "perspective", "turn", "role", rendered.alias("rendered"),
        F.when(own, F.length(header)).otherwise(end).cast("long").alias("mask_start"),
        end.cast("long").alias("mask_end"), own.alias("trained"), "copies",
    )


def conversation_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation from the view of each of its participants."""
    return rotate_perspectives(read(spark, tables_dir, "conversations"))
