"""Renders logged conversations for training, once each, from their most complete snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.common import source_table


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Conversations that no longer one begins with: ``conv_id`` and ``turns`` (role and text, in order).

    A chat service that logs the whole exchange after each turn stores every
    conversation many times, each snapshot a prefix of the next.  A rolling
    digest names each prefix of a conversation; a conversation whose full
    digest is a shorter prefix of another is dropped by an anti-join.  Of equal
    conversations the one with the smallest ``conv_id`` stays.

    A turn logged twice counts once.  Turns that share a number are ordered by
    role and text.  A null role or text differs from an empty one; a null turn
    number comes first.  Turns without a ``conv_id`` belong to no conversation
    and are left out.  Columns other than the four read are ignored.
    """
    turn = F.struct("turn", "role", "text")
    talks = turns.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_set(turn)).alias("turns"))
    part = lambda c: F.coalesce(F.concat(F.length(c), F.lit(":"), c), F.lit("-"))
    link = lambda done, t: F.array_append(done, F.md5(F.concat(
        F.coalesce(F.try_element_at(done, F.lit(-1)), F.lit("")), part(t["role"]), part(t["text"])).cast("binary")))
    talks = talks.withColumn("prefixes", F.aggregate("turns", F.array().cast("array<string>"), link))
    named = talks.withColumn("digest", F.element_at("prefixes", -1))
    shorter = named.select(F.explode(F.slice("prefixes", 1, F.size("prefixes") - 1)).alias("digest")).distinct()
    kept = named.groupBy("digest").agg(F.min("conv_id").alias("conv_id")).join(shorter, "digest", "left_anti")
    return talks.select("conv_id", "turns").join(kept.select("conv_id"), "conv_id", "left_semi")


def render_chat(talks: DataFrame, start: str = "<|im_start|>", end: str = "<|im_end|>") -> DataFrame:
    """``conv_id``, ``n_turns`` and ``chat``: each turn as start mark, role, line break, text, end mark, line break.

    Marks written inside a role or text get a space after their first
    character, so that no text can pose as a turn.  Nulls are rendered empty.
    """
    def clean(value):
        value = F.coalesce(value, F.lit(""))
        for mark in (start, end):
            value = F.replace(value, F.lit(mark), F.lit(f"{mark[0]} {mark[1:]}"))
        return value

    lines = F.transform("turns", lambda t: F.concat(F.lit(start), clean(t["role"]), F.lit("\n"), clean(t["text"]), F.lit(f"{end}\n")))
    return talks.select("conv_id", F.size("turns").alias("n_turns"), F.array_join(lines, "").alias("chat"))


def training_chats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every maximal logged conversation, rendered for training."""
    return render_chat(maximal_conversations(source_table(spark, source_dir, "conversations")))
