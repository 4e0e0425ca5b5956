"""The trie of all beginnings that conversations share, with what sharing them saves."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from starforge.session import cut_lineage

#: Bytes that name one turn in a path.
_TURN = 16
#: Turns held at once while a stretch of sorted paths is made into a forest.
_STRETCH_TURNS = 200_000
_NODE = ("name binary, parent binary, shared boolean, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, "
         "n_leaves long, saved_tokens long, ends binary")
_NODE_TYPES = [pa.binary(), pa.binary(), pa.bool_(), *[pa.int64()] * 7, pa.binary()]


def _common_turns(a: bytes, b: bytes) -> int:
    """Number of turns with which both paths begin."""
    most = min(len(a), len(b)) // _TURN
    if a[:most * _TURN] == b[:most * _TURN]:
        return most
    low, high = 0, most
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if a[low * _TURN:middle * _TURN] == b[low * _TURN:middle * _TURN] else (low, middle)
    return low


def _names(path: bytes, depth: int) -> list[bytes]:
    """Digests of the first 0 to ``depth`` turns."""
    running, names = hashlib.md5(), []
    for begin in range(0, (depth + 1) * _TURN, _TURN):
        names.append(running.digest())
        running.update(path[begin:begin + _TURN])
    return names


class _Tree:
    """A set of neighbouring paths below one open node, which has not been given out yet."""

    __slots__ = ("row", "depth", "convs", "conv_id", "ends", "children", "leaves", "saved", "below", "head", "tail")

    def __init__(self, row: int, depth: int, convs: int, conv_id: int, ends: bytes, head: bool, tail: bool) -> None:
        self.row, self.depth, self.convs, self.conv_id, self.ends = row, depth, convs, conv_id, ends
        self.children = self.leaves = self.saved = 0
        self.below: list[int] = []
        self.head, self.tail = head, tail


class _Stretch:
    """Neighbouring distinct paths in sorted order, made into a forest once the next stretch is known to begin."""

    def __init__(self, left: int) -> None:
        self.left, self.common, self.rows, self.turns = left, [left], [], 0

    def add(self, row: tuple, common: int) -> None:
        if self.rows:
            self.common.append(common)
        self.rows.append(row)
        self.turns += len(row[0]) // _TURN + 1

    def nodes(self, right: int) -> pa.RecordBatch:
        """All nodes on these paths.

        Paths that are neighbours share their first ``common`` turns.  In
        descending order of that number, both neighbours' trees are closed down
        to it and united: their open node there branches.  ``left`` and
        ``right`` tell how many turns the stretches before and after share
        (-1: there is none).  Nodes that deep are marked shared and carry only
        what this stretch adds, so that equal names can simply be added up.
        """
        left, last = self.left, len(self.rows) - 1
        heads, tails = _names(self.rows[0][0], max(left, 0)), _names(self.rows[last][0], max(right, 0))
        out: list[list] = []
        trees = [_Tree(i, len(path) // _TURN, convs, conv_id, ends, i == 0, i == last)
                 for i, (path, _, convs, conv_id, ends) in enumerate(self.rows)]
        united = list(range(len(trees)))

        def find(i: int) -> int:
            while united[i] != i:
                united[i] = i = united[united[i]]
            return i

        def close(tree: _Tree) -> None:
            depth, begun, goes_on = tree.depth, tree.head and tree.depth <= left, tree.tail and tree.depth <= right
            words = self.rows[tree.row][1][depth - 1] if depth else 0
            leaves = tree.leaves if tree.below else int(not goes_on)
            saved = tree.saved + words * (tree.convs - (not begun))
            shared = begun or goes_on
            name = (heads if begun else tails)[depth] if shared else None
            for child in tree.below:
                if shared:
                    out[child][1] = name
                else:
                    out[child][5] = tree.conv_id
            out.append([name, None, shared, depth, tree.conv_id, None, tree.convs, tree.children, leaves, saved, tree.ends])
            tree.depth, tree.children, tree.leaves, tree.saved = depth - 1, int(not begun), leaves, saved
            tree.below, tree.ends = [len(out) - 1], None

        for i in sorted(range(1, len(trees)), key=self.common.__getitem__, reverse=True):
            a, b = find(i - 1), find(i)
            one, two = trees[a], trees[b]
            for tree in (one, two):
                while tree.depth > self.common[i]:
                    close(tree)
            if len(one.below) < len(two.below):
                one.below, two.below = two.below, one.below
            one.below += two.below
            one.convs, one.conv_id, one.ends = one.convs + two.convs, min(one.conv_id, two.conv_id), one.ends or two.ends
            one.children, one.leaves, one.saved = one.children + two.children, one.leaves + two.leaves, one.saved + two.saved
            one.head, one.tail = one.head or two.head, one.tail or two.tail
            united[b] = a
        top = trees[find(0)]
        while top.depth >= 0:
            close(top)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), _NODE_TYPES, strict=True)],
                                          [f.split()[0] for f in _NODE.split(", ")])


def _grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Forests of a task's sorted paths, stretch by stretch."""
    stretch = path = None
    right = -1
    for batch in batches:
        for left, right, *row in zip(*[c.to_pylist() for c in batch.columns], strict=True):
            common = left if path is None else _common_turns(path, row[0])
            if stretch is None or stretch.turns > _STRETCH_TURNS:
                if stretch:
                    yield stretch.nodes(common)
                stretch = _Stretch(common)
            stretch.add(tuple(row), common)
            path = row[0]
    if stretch:
        yield stretch.nodes(right)


def _digest_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each path's list of conversations, whose pieces come in order."""
    path = total = None
    for batch in batches:
        done = []
        for name, piece in zip(*[c.to_pylist() for c in batch.columns], strict=True):
            if name != path:
                if total:
                    done.append((path, total.digest()))
                path, total = name, hashlib.sha256(piece.encode())
            else:
                total.update(b"," + piece.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], ["path_name", "ends"])
    if total:
        yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([total.digest()])], ["path_name", "ends"])


def _distinct_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row for each distinct sequence of turns: its path, words by turn, conversations, the smallest of them, and their list's digest."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turn = F.struct("turn", F.md5(F.concat(F.length(role), F.lit(":"), role, text).cast("binary")).alias("name"),
                    F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"))
    ids = F.col("conv_id").cast("long").alias("conv_id")
    talks = turns.where("conv_id IS NOT NULL").groupBy(ids).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    if conversations is not None:
        silent = conversations.select(ids).where("conv_id IS NOT NULL").distinct().join(talks.select("conv_id"), "conv_id", "left_anti")
        talks = talks.unionByName(silent.select("conv_id", F.array().cast(talks.schema["turns"].dataType).alias("turns")))
    talks = talks.select("conv_id", F.unhex(F.array_join("turns.name", "")).alias("path"), F.col("turns.words").alias("words"))
    talks = talks.withColumn("path_name", F.md5("path"))
    # The list of a very common sequence is joined from pieces of bounded length that many tasks make.
    piece = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    pieces = talks.groupBy("path_name", F.shiftright("conv_id", 16).alias("block")).agg(piece.alias("piece"))
    ends = pieces.repartition("path_name").sortWithinPartitions("path_name", "block").select("path_name", "piece").mapInArrow(
        _digest_lists, "path_name string, ends binary")
    paths = talks.groupBy("path_name").agg(F.min("path").alias("path"), F.min("words").alias("words"), F.count(F.lit(1)).alias("convs"),
                                           F.min("conv_id").alias("conv_id"))
    return paths.join(ends, "path_name").drop("path_name")


@F.pandas_udf(LongType())
def _common(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([-1 if x is None or y is None else _common_turns(x, y) for x, y in zip(a, b, strict=True)], dtype="int64")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns`` (``conv_id, turn, role, text``).

    A node stands for the first ``depth`` turns (role and text) of its
    ``n_convs`` conversations, of which ``conv_id`` is the smallest; the root
    has depth 0.  ``n_children`` beginnings are one turn longer, ``n_leaves``
    childless nodes lie below (a childless node counts itself), and
    ``saved_tokens`` words need not be processed again below or at the node
    when a shared turn is processed once.  ``ends`` is the SHA-256 of the
    ascending, comma-joined numbers of the conversations that end here.

    Distinct turn sequences are sorted over all tasks; the turns that
    neighbours share unite them into trees, deepest first, task by task.  Only
    nodes on the seams between tasks are then added up.

    Conversations are numbered by whole numbers.  ``conversations`` may add
    some without turns (column ``conv_id``), which end at the root.  Turns are
    ordered by ``turn``, null first, equal numbers by content; repeated rows
    are turns of their own.  A null role or text is empty; turns without
    ``conv_id`` are left out, as are other columns.  No conversations give no
    nodes.  One conversation must fit a task's memory, at 40 bytes a turn.
    """
    spark = turns.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    paths = _distinct_paths(turns, conversations).repartitionByRange(parts, "path").sortWithinPartitions("path")
    paths = cut_lineage(paths.withColumn("part", F.spark_partition_id()))
    # One row for each task: how many turns its first and last path share with the tasks beside it.
    in_order = Window.orderBy("part")
    seams = paths.groupBy("part").agg(F.min("path").alias("low"), F.max("path").alias("high"))
    seams = seams.select("part", _common(F.lag("high").over(in_order), "low").alias("left"))
    seams = seams.select("part", "left", F.lead("left", 1, -1).over(in_order).alias("right"))
    nodes = paths.join(F.broadcast(seams), "part").select("left", "right", "path", "words", "convs", "conv_id", "ends").mapInArrow(_grow, _NODE)
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    shared = cut_lineage(nodes.where("shared").groupBy("name").agg(
        F.max("parent").alias("parent"), F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        F.lit(None).cast("long").alias("parent_conv_id"), *sums, F.max("ends").alias("ends")))
    everything = nodes.where("NOT shared").drop("shared").unionByName(shared)
    above = shared.select(F.col("name").alias("parent"), F.col("conv_id").alias("_above"))
    return everything.join(above, "parent", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "_above").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce(F.lower(F.hex("ends")), F.sha2(F.lit(""), 256)).alias("ends_sha256"))
