"""Near-duplicate embeddings by spherical-cap filters with a random product code."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.common import source_table
from starforge.operators.components import link_components
from starforge.session import cut_lineage

#: Independent codes: a pair at a cosine of 0.98 shares a filter of one with a
#: chance of about 0.6, so that six together miss fewer than one in a hundred.
CODES = 6


class ProductCode:
    """``words ** 4`` filter directions, each joining one of ``words`` random directions from every quarter of the space.

    A vector passes the filters in whose cap it lies: those with a cosine of at
    least ``cap`` standard deviations of a random direction's.  The sums of two
    quarters bound what the other two can add, so only few of the directions
    are looked at to list them all.
    """

    def __init__(self, dimensions: int, words: int = 32, cap: float = 3.9, seed: int = 7):
        rng = np.random.default_rng([seed, dimensions])
        self.turn = np.linalg.qr(rng.standard_normal((dimensions, dimensions)))[0]
        self.parts = np.array_split(np.arange(dimensions), 4)
        self.books = []
        for part in self.parts:
            book = rng.standard_normal((words, max(1, len(part))))[:, :len(part)]
            self.books.append(book / np.maximum(np.linalg.norm(book, axis=1, keepdims=True), 1e-12))
        self.cap, self.words = 2 * cap / np.sqrt(dimensions), words

    def decode(self, vector: np.ndarray) -> np.ndarray:
        """Numbers of all filters that a unit vector passes; of the best one if it passes none."""
        turned = vector @ self.turn
        a, b, c, d = (book @ turned[part] for book, part in zip(self.books, self.parts, strict=True))
        left, right = np.add.outer(a, b).ravel(), np.add.outer(c, d).ravel()
        cap = min(self.cap, left.max() + right.max())
        rows, columns = np.flatnonzero(left >= cap - right.max()), np.flatnonzero(right >= cap - left.max())
        i, j = np.nonzero(np.add.outer(left[rows], right[columns]) >= cap)
        return rows[i] * self.words ** 2 + columns[j]


def _vector(column: str) -> Column:
    """Doubles of a vector that can be compared; null for one that is null, zero or not finite throughout."""
    values = F.col(column).cast("array<double>")
    fit = ~F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists(values, lambda x: x != 0)
    return F.when(fit, values)


def embedding_links(vectors: DataFrame, cosine: float = 0.98) -> tuple[DataFrame, DataFrame]:
    """Distinct comparable vectors (``node, label, vector``) and their links ``a, b``.

    Vectors link only within a label and a length.  Candidates share a filter;
    each is confirmed by its cosine in double precision.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes: dict[int, list[ProductCode]] = {}
        for batch in batches:
            nodes, filters = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for node, values in zip(batch.column("node").to_pylist(), batch.column("vector"), strict=True):
                vector = values.values.to_numpy(zero_copy_only=False)
                vector = vector / np.abs(vector).max()
                if len(vector) not in codes:
                    codes[len(vector)] = [ProductCode(len(vector), seed=i) for i in range(CODES)]
                unit = vector / np.linalg.norm(vector)
                filters.append(np.concatenate([c.decode(unit) + i * c.words ** 4 for i, c in enumerate(codes[len(vector)])]))
                nodes.append(np.full(len(filters[-1]), node))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(nodes)), pa.array(np.concatenate(filters), pa.int64())], ["node", "filter"])

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column("left"), batch.column("right"), strict=True):
                x, y = (v.values.to_numpy(zero_copy_only=False) for v in (left, right))
                x, y = x / np.abs(x).max(), y / np.abs(y).max()
                keep.append(bool(x @ y >= cosine * np.sqrt((x @ x) * (y @ y))))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    distinct = vectors.groupBy("node").agg(F.first("label").alias("label"), F.first("vector").alias("vector"))
    distinct = cut_lineage(distinct)
    passed = distinct.select("node", "vector").mapInArrow(decode, "node long, filter long")
    passed = cut_lineage(passed.join(distinct.select("node", "label", F.size("vector").alias("length")), "node"))
    keys = ["filter", "label", "length"]
    pairs = passed.select(*keys, F.col("node").alias("a")).join(passed.select(*keys, F.col("node").alias("b")), keys)
    pairs = pairs.where("a < b").select("a", "b").distinct()
    pairs = pairs.join(distinct.select(F.col("node").alias("a"), F.col("vector").alias("left")), "a")
    pairs = pairs.join(distinct.select(F.col("node").alias("b"), F.col("vector").alias("right")), "b")
    return distinct, cut_lineage(pairs.select("a", "b", "left", "right").mapInArrow(confirm, "a long, b long"))


def label_near_vectors(embeddings: DataFrame, cosine: float = 0.98) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row.

    ``n_links`` counts the other rows linked directly, copies included, and
    ``component_id`` is the smallest ``vec_id`` reachable by links.  Equal
    vectors of a label are searched once and counted by their number, so a very
    common vector makes no pairs.  Vectors that are null, zero or hold nulls or
    non-finite values, and rows with a null label, link with nothing.  Only
    ``vec_id``, ``embedding`` and ``label`` are read.
    """
    rows = embeddings.select(F.col("vec_id").cast("long"), "label", _vector("embedding").alias("vector"))
    node = F.when(F.col("vector").isNotNull() & F.col("label").isNotNull(), F.xxhash64("label", "vector"))
    rows = rows.withColumn("node", node)
    known = rows.where("node IS NOT NULL")
    _, links = embedding_links(known, cosine)
    copies = known.groupBy("node").agg(F.count("*").alias("copies"), F.min("vec_id").alias("first"))
    both = links.union(links.select(F.col("b"), F.col("a"))).toDF("node", "other")
    near = both.join(copies.select(F.col("node").alias("other"), "copies"), "other").groupBy("node").agg(F.sum("copies").alias("near"))
    classes = copies.join(link_components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    named = classes.groupBy("component").agg(F.min("first").alias("component_id"))
    found = classes.join(named, "component").join(near, "node", "left").select(
        "node", "component_id", (F.col("copies") - 1 + F.coalesce("near", F.lit(0))).alias("n_links"))
    component = F.when(F.col("node").isNotNull(), F.col("component_id")).otherwise(F.col("vec_id"))
    return rows.select("vec_id", "node").join(found, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(False)).alias("kept"))


def near_duplicate_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding with its near duplicates' count and class."""
    return label_near_vectors(source_table(spark, source_dir, "embeddings"))
