"""Finds benchmark passages in a corpus by spaced-seed hashing, tolerating substituted words."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.common import source_table
from starforge.session import cut_lineage

#: Which words a seed reads (1) and ignores (0).  Any 14 words with two
#: substitutions, wherever they fall, still hold an intact seed of one mask.
MASKS = ("11111", "1110011", "10011011")
#: Letters of scripts that put no spaces between words; each counts as a word.
_UNSPACED = r"([\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}])"
#: All those scripts lie outside these ranges, so most texts need no closer look.
_MAY_BE_UNSPACED = r"[^\x{0}-\x{DFF}\x{1E00}-\x{2DFF}]"


def word_hashes(text: Column) -> Column:
    """Hashes of a text's words: runs of letters and digits, in lower case, and single letters of scripts without spaces."""
    lower = F.lower(F.coalesce(text, F.lit("")))
    spaced = F.when(text.rlike(_MAY_BE_UNSPACED), F.regexp_replace(lower, _UNSPACED, " $1 ")).otherwise(lower)
    words = F.array_remove(F.split(spaced, r"[^\p{L}\p{N}]+"), "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _seeds(texts: DataFrame, masks: Sequence[str] = MASKS) -> DataFrame:
    """Add every seed of ``words``: ``seed``, and ``at``, its first word.

    The generators, the hashes and the join that follows compile to one loop
    over each text, so the words are never copied for a seed.  The outer form
    keeps Spark from adding a filter that would hash every text twice.
    """
    placed = texts.select("*", F.posexplode_outer("words").alias("at", "_word"))
    word = lambda i: F.get("words", F.col("at") + i)
    seeds = [F.when(word(len(mask) - 1).isNotNull(),
                    F.xxhash64(F.lit(mask), *[word(i) for i, read in enumerate(mask) if read == "1"]))
             for mask in masks]
    return placed.select("*", F.explode(F.array(*seeds)).alias("seed")).drop("_word").where("seed IS NOT NULL")


def find_passages(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", window: int = 20,
                  min_match: float = 0.8, block_seeds: int = 200_000) -> DataFrame:
    """Benchmark items that occur in documents: ``key``, ``item_id``, ``match`` and ``word``.

    Around each shared seed the item and the document are laid side by side
    over ``window`` words (the whole item if it is shorter).  They overlap if
    at least ``min_match`` of the words agree in place.  ``match`` is the best
    agreement of the pair and ``word`` the document's first word of an overlap.

    Letter case and punctuation don't matter.  Items of fewer than five words
    are found where all their words follow each other.  Null and empty texts
    match nothing.  Rows that share a key share their
    result; a null key is kept as one.  Other columns are not read.

    No text is shuffled.  The benchmark's seeds are broadcast with the words
    around them, at most ``block_seeds`` (about 50 MB) at a time; a larger
    benchmark is split into such blocks, with a pass over the corpus each.  A
    text is hashed once a pass, and each shared seed costs one window of words,
    so the work grows in proportion to the text.
    """
    items = benchmark.select("item_id", word_hashes(F.col("text")).alias("words")).withColumn("n_words", F.size("words"))
    start = F.greatest(F.lit(0), F.least(F.col("at") - (window - 7) // 2, F.col("n_words") - window))
    short = {r["n_words"]: "1" * r["n_words"] for r in items.where("n_words BETWEEN 1 AND 4").select("n_words").distinct().collect()}
    seeds = reduce(DataFrame.union, [_seeds(items), *[_seeds(items.where(F.col("n_words") == n), [mask]) for n, mask in short.items()]])
    seeds = seeds.select("seed", "item_id", (F.col("at") - start).alias("before"), F.slice("words", start + 1, window).alias("passage")).distinct()
    blocks = max(1, math.ceil(seeds.count() / block_seeds))
    corpus = _seeds(docs.select(F.col(key).alias("_key"), word_hashes(F.col("text")).alias("words")), [*MASKS, *short.values()])
    found = []
    for block in range(blocks):
        part = seeds.where(F.pmod("seed", F.lit(blocks)) == block)
        hits = corpus.join(F.broadcast(part), "seed").withColumn("word", F.col("at") - F.col("before")).where("word >= 0")
        # As a generator, the slice is cut inside the loop over the text, which is never copied for a hit.
        beside = F.explode(F.array(F.slice("words", F.col("word") + 1, F.size("passage"))))
        found.append(hits.select("_key", "item_id", "word", "passage", beside.alias("beside")))
    agree = F.size(F.array_compact(F.zip_with("passage", "beside", lambda a, b: F.when(a == b, 1))))
    overlaps = reduce(DataFrame.union, found).select(F.col("_key").alias(key), "item_id", "word", (agree / F.size("passage")).alias("match"))
    return overlaps.where(F.col("match") >= min_match).groupBy(key, "item_id").agg(F.max("match").alias("match"), F.min("word").alias("word"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, least_words: int = 5, small: int = 500_000) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark passage, with all their columns.

    Items of fewer than ``least_words`` words, such as a one-word answer, occur
    in clean text too and remove nothing; :func:`find_passages` reports them.
    Rows are judged by their text alone, so copies go together and null or
    repeated ids do no harm.  The digests of up to ``small`` texts with a
    passage are broadcast; more are joined by a shuffle.
    """
    telling = benchmark.where(F.size(word_hashes(F.col("text"))) >= least_words)
    digest = F.md5(F.coalesce("text", F.lit("")).cast("binary"))
    leaked = cut_lineage(find_passages(docs.select("text", digest.alias("digest")), telling, key="digest").select("digest").distinct())
    listed = F.broadcast(leaked) if leaked.count() <= small else leaked
    return docs.join(listed, digest == leaked["digest"], "left_anti")


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document that holds a passage of the benchmark, with the item it comes from."""
    return find_passages(source_table(spark, source_dir, "documents"), source_table(spark, source_dir, "benchmark"))
