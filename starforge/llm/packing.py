"""Packs tokenized documents into fixed-length training sequences by hierarchical best fit."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.common import source_table, text_slices
from starforge.llm.token_counts import tokenizer_file
from starforge.llm.token_machine import machine
from starforge.session import cut_lineage

PIECES = "doc_id long, piece int, start long, length long, ids binary"


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Tokenize whole texts, close each with ``end_id`` and cut those longer than ``capacity``.

    Gives ``doc_id``, ``piece`` (from 0), ``start`` (the document's ids before
    it), ``length`` and ``ids`` (little-endian unsigned 32-bit).  Of a cut
    document every piece is full except the first.  A null or empty text is
    the end id alone.  Repeated rows and null ids are documents of their own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = machine(tokenizer)
        for batch in batches:
            doc_ids = batch.column("doc_id").to_pylist()
            for first, texts in text_slices(batch, "text"):
                rows: list[tuple] = []
                for doc_id, ids in zip(doc_ids[first:], encoder.encode(texts), strict=False):
                    n, data = len(ids) + 1, np.append(ids, end_id).astype("<u4").tobytes()
                    cut = (n - 1) % capacity + 1
                    for piece, start in enumerate([0, *range(cut, n, capacity)]):
                        end = start + (capacity if piece else cut)
                        rows.append((doc_id, piece, start, end - start, data[4 * start:4 * end]))
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)],
                                                 ["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECES)


def best_fit(items: np.ndarray, sizes: np.ndarray, capacity: int) -> pd.DataFrame:
    """Place items, largest first, each into the fullest bin that still takes it.

    A bin is named by its first item.  Ties go to the smaller item id, so equal
    input gives equal bins.
    """
    order = np.lexsort((items, -sizes))
    rooms: list[list[int]] = [[] for _ in range(capacity + 1)]  # bins by the room they have left
    open_rooms = 0  # bit r is set while a bin has r left
    names, offsets = np.empty(len(items), np.int64), np.empty(len(items), np.int64)
    fills: dict[int, int] = {}
    for i in order.tolist():
        item, size = int(items[i]), int(sizes[i])
        fitting = open_rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            name = rooms[room].pop()
            if not rooms[room]:
                open_rooms ^= 1 << room
        else:
            name, room = item, capacity
        names[i], offsets[i] = name, capacity - room
        fills[name] = capacity - room + size
        if room > size:
            rooms[room - size].append(name)
            open_rooms |= 1 << (room - size)
    return pd.DataFrame({"item": items, "bin": names, "offset": offsets, "fill": [fills[n] for n in names.tolist()]})


def plan_bins(items: DataFrame, capacity: int = 2048, nearly_full: float = 0.99, fan_in: int = 8,
              group_items: int = 200_000) -> DataFrame:
    """Assign ``(item, size)`` rows with unique items to bins: ``item``, ``bin``, ``offset``.

    Every partition packs its own items.  Bins at least ``nearly_full`` are
    final; the others go on as items of the next round, in which one task
    packs those of ``fan_in`` partitions, and so on up the tree.  A task takes
    about ``group_items`` bins at most: where more stay underfull, the tree
    stops at that many tasks instead of gathering them in one.
    """

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [(b["item"].to_numpy(), b["size"].to_numpy()) for b in batches]
        if parts:
            yield best_fit(np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts]), capacity)

    schema = "item long, bin long, offset long, fill long"
    packed = cut_lineage(items.select("item", "size").mapInPandas(pack, schema))
    plan, groups = packed.select("item", "bin", "offset"), items.rdd.getNumPartitions()
    while groups > 1:
        underfull = packed.where((F.col("offset") == 0) & (F.col("fill") < nearly_full * capacity))
        underfull = underfull.select(F.col("bin").alias("item"), F.col("fill").alias("size"))
        fewer = max(math.ceil(groups / fan_in), math.ceil(underfull.count() / group_items))
        if fewer >= groups:
            break
        groups = fewer
        packed = cut_lineage(underfull.repartition(groups, "item").mapInPandas(pack, schema))
        moved = packed.select(F.col("item").alias("bin"), F.col("bin").alias("_to"), F.col("offset").alias("_by"))
        plan = plan.join(moved, "bin", "left").select(
            "item", F.coalesce("_to", "bin").alias("bin"), (F.col("offset") + F.coalesce("_by", F.lit(0))).alias("offset"))
    return plan


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Give each piece its ``sequence_id`` and its ``offset`` there; other columns stay.

    ``pieces`` needs a ``length`` from 1 to ``capacity``.  They are written once
    to the checkpoint folder, so that a piece keeps its number if an executor
    is lost.  A full piece is a sequence of its own.
    """
    own = [c for c in pieces.columns if c not in ("sequence_id", "offset", "item")]
    pieces = cut_lineage(pieces.select(*own, F.monotonically_increasing_id().alias("item")))
    plan = plan_bins(pieces.where(F.col("length") < capacity).select("item", F.col("length").alias("size")), capacity)
    return pieces.join(plan, "item", "left").select(
        *own, F.coalesce("bin", "item").alias("sequence_id"), F.coalesce("offset", F.lit(0)).cast("long").alias("offset"))


def training_sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves: ``sequence_id``, ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit).

    ``packed`` is the result of :func:`pack_pieces` with the pieces' ``ids``.
    One group holds one sequence, so it never exceeds the capacity.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", F.hex("ids").alias("ids"))))
    joined = F.unhex(F.array_join(F.transform(parts, lambda p: p["ids"]), ""))
    return packed.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), joined.alias("ids"))


def packed_documents(spark: SparkSession, source_dir: str, tokenizer: str | None = None,
                     capacity: int = 2048) -> DataFrame:
    """Where every piece of every document lies in the training sequences, with a checksum of its ids."""
    return pack_documents(source_table(spark, source_dir, "documents"), tokenizer_file(tokenizer), capacity)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048) -> DataFrame:
    """Tokenize and pack ``docs``; one row per piece, its ids given by their CRC-32."""
    pieces = token_pieces(docs, tokenizer, capacity)
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack_pieces(digests, capacity)
