"""Near-duplicate documents by the Jaccard similarity of their word shingles, found exactly.

The join indexes token combinations from document prefixes.  All shingles get
one global order, rare ones first.  Two documents similar enough share many
shingles, so the first few of each must share some too; *how* many grows as
the prefixes are extended.  A rare shingle in the prefix is indexed alone.
Frequent ones (a licence, a footer) would give long posting lists, so they are
spread over classes and indexed as pairs within a class: prefixes are extended
until two similar documents that share no rare shingle must share two of one
class.  Documents that share an index entry are then compared in full.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.llm.common import source_table, text_slices
from starforge.llm.hashing import SpanHasher, mix
from starforge.operators.components import link_components
from starforge.session import cut_lineage

#: Shingles and words are counted in 2 ** CLASS_BITS hash classes each: 8 MB a table, whatever the corpus.
CLASS_BITS = 20
#: 64-bit words of a set's parity sketch.
SKETCH_WORDS = 16
SKETCH = [f"s{i}" for i in range(SKETCH_WORDS)]
#: Entries of a text by which pairs are kept from being made again.
FIRST_ENTRIES = 8
#: Members of a class that a round offers to texts of other classes as partners.
OFFERED = 16
#: Up to this many pairs of numbers are broadcast to a join; more are joined by a shuffle.
BROADCAST_PAIRS = 1_000_000
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_WHITE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_hashes = SpanHasher()


def shingles(texts: list[str], width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text the hashes of its shingles in text order, and those of its words.

    Words are runs of anything but ASCII white space, A-Z in lower case.  A text
    with fewer words than ``width`` has its whole sequence as one shingle.
    """
    coded = [t.encode() for t in texts]
    symbols = np.frombuffer((b" ".join(coded) + b" ").translate(_LOWER), np.uint8)
    inside = ~_WHITE[symbols]
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    begins, ends = edges[::2], edges[1::2]
    words = _hashes(symbols, begins, ends - begins)
    chained = np.zeros(len(words), np.uint64)
    for i in range(min(width, len(words))):
        chained[:len(words) - i] = mix(chained[:len(words) - i] * np.uint64(3) + words[i:])
    upto = np.searchsorted(begins, np.cumsum([len(c) + 1 for c in coded])).tolist()
    for first, last in zip([0, *upto], upto, strict=False):
        if last - first >= width or first == last:
            yield chained[first:max(first, last - width + 1)], words[first:last]
        else:
            whole = np.zeros(1, np.uint64)
            for word in words[first:last]:
                whole = mix(whole * np.uint64(5) + word)
            yield whole, words[first:last]


def sorted_set(tokens: np.ndarray) -> np.ndarray:
    """Distinct values in ascending order."""
    tokens = np.sort(tokens)
    return tokens[np.concatenate([[True], tokens[1:] != tokens[:-1]])] if len(tokens) else tokens


def parity_sketch(tokens: np.ndarray) -> np.ndarray:
    """Each token flips one bit, so two sets differ in at least as many tokens as their sketches in bits."""
    flips = np.bincount((tokens & np.uint64(64 * SKETCH_WORDS - 1)).astype(np.int64), minlength=64 * SKETCH_WORDS)
    return np.packbits((flips & 1).astype(np.uint8)).view(np.int64)


def text_key(text: Column) -> Column:
    """Name of a distinct text: a 64-bit hash, null read as empty."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def _distinct_texts(batch: pa.RecordBatch, seen: set[int]) -> Iterator[tuple[list[int], list[str]]]:
    """The texts of a batch that the task hasn't met yet, in slices, with their keys."""
    keys = batch.column("node").to_pylist()
    for first, texts in text_slices(batch, "text"):
        new = {k: t for k, t in zip(keys[first:], texts, strict=False) if k not in seen}
        seen.update(new)
        if new:
            yield list(new), list(new.values())


def _measure(docs: DataFrame, width: int) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """Set size and sketch of each distinct text; counts of shingle and word classes over the corpus."""
    size, block = 1 << CLASS_BITS, 1 << 17
    schema = pa.schema([("node", pa.int64()), ("size", pa.int64()), *[(c, pa.int64()) for c in SKETCH], ("block", pa.int32()), ("counts", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        counts = np.zeros((2, size), np.uint32)
        for batch in batches:
            for keys, texts in _distinct_texts(batch, seen):
                sketches, tokens, words = [], [], []
                for chain, own in shingles(texts, width):
                    tokens.append(sorted_set(chain))
                    words.append(own)
                    sketches.append(parity_sketch(tokens[-1]))
                for row, values in zip(counts, (tokens, words), strict=True):
                    row += np.bincount((np.concatenate(values) >> np.uint64(64 - CLASS_BITS)).astype(np.int64), minlength=size).astype(np.uint32)
                columns = [keys, list(map(len, tokens)), *np.stack(sketches, axis=1), [None] * len(keys), [None] * len(keys)]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)
        parts = counts.reshape(-1, block)
        columns = [*[[None] * len(parts)] * (2 + SKETCH_WORDS), range(len(parts)), [zlib.compress(p.tobytes(), 1) for p in parts]]
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, packed in zip(batch["block"], batch["counts"], strict=True):
                total[at] = total.get(at, 0) + np.frombuffer(zlib.decompress(packed), np.uint32)
        if total:
            yield pd.DataFrame({"block": list(total), "counts": [zlib.compress(t.tobytes(), 1) for t in total.values()]})

    kinds = ", ".join(f"{c} long" for c in ("node", "size", *SKETCH))
    measured = cut_lineage(docs.mapInArrow(run, f"{kinds}, block int, counts binary"))
    tallies = measured.where("block IS NOT NULL").select("block", "counts")
    tables = np.zeros((2 * size // block, block), np.int64)
    for row in tallies.repartition("block").mapInPandas(add, "block int, counts binary").collect():
        tables[row["block"]] += np.frombuffer(zlib.decompress(row["counts"]), np.uint32)
    return measured.where("node IS NOT NULL").drop("block", "counts").dropDuplicates(["node"]), *tables.reshape(2, size)


def size_bands(percent: int, longest: int = 1 << 40) -> list[int]:
    """First size of each band: documents similar enough lie in one band or in two neighbouring ones."""
    edges = [1]
    while edges[-1] < longest:
        edges.append(edges[-1] * 100 // percent + 1)
    return edges


def index_entries(tokens: np.ndarray, frequent: np.ndarray, percent: int, bands: list[int]) -> np.ndarray:
    """Index entries of a set whose ``tokens`` come in the global order.

    A pair of documents meets in the band of the smaller one, so each document
    serves its own band and the one below.
    """
    n, own = len(tokens), bisect_right(bands, len(tokens)) - 1
    slack = n - (percent * n + 99) // 100
    entries, longest = [], 0
    for band in {max(own - 1, 0), own}:
        # Classes of about six prefix tokens each keep the number of pairs in proportion to the prefix.
        classes = max(1, bands[band] * (100 - percent) // 600)
        prefix = min(n, slack + 1 + classes)
        longest = max(longest, prefix)
        often = tokens[:prefix][frequent[:prefix]]
        if not len(often):
            continue
        if (percent * bands[band] + 99) // 100 <= classes:  # too few tokens to share two of a class
            entries.append(often)
            continue
        groups: dict[int, list[int]] = {}
        for token in often.tolist():
            groups.setdefault((token >> 7) % classes, []).append(token)
        pairs = [p for group in groups.values() for p in combinations(sorted(group), 2)]
        if pairs:
            both = np.array(pairs, np.uint64)
            entries.append(mix(mix(both[:, 0] + np.uint64(band + 1)) * np.uint64(3) + both[:, 1]))
    return np.concatenate([tokens[:longest][~frequent[:longest]], *entries])


def _index(docs: DataFrame, width: int, percent: int, tokens: np.ndarray, words: np.ndarray) -> DataFrame:
    """Index entries shared by two or more distinct texts: ``entry, node``.

    Similar texts share many entries, so entries found in exactly the same
    texts, told by sums of hashes, are kept as one.
    """
    bands = size_bands(percent)
    mean = tokens.mean()
    often = tokens > mean + 6 * np.sqrt(mean) + 20
    rarity = np.log2(words + 1).astype(np.float32)
    tables = docs.sparkSession.sparkContext.broadcast((often, rarity))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often, rarity = tables.value
        seen: set[int] = set()
        shift = np.uint64(64 - CLASS_BITS)
        for batch in batches:
            for keys, texts in _distinct_texts(batch, seen):
                entries, owners = [np.empty(0, np.uint64)], []
                for key, (chain, own) in zip(keys, shingles(texts, width), strict=True):
                    if not len(chain):
                        owners.append(np.empty(0, np.int64))
                        continue
                    # A shingle of common words is likelier to recur by chance, so it comes later.  The weight
                    # follows from the words alone, so it is the same in every document.
                    common = rarity[(own >> shift).astype(np.int64)]
                    weight = sum((common[i:len(common) - width + 1 + i] for i in range(width)), np.float32(0)) if len(own) >= width else np.zeros(1, np.float32)
                    distinct, at = np.unique(chain, return_index=True)
                    frequent = often[(distinct >> shift).astype(np.int64)]
                    order = np.lexsort((distinct, weight[at], frequent))
                    found = index_entries(distinct[order], frequent[order], percent, bands)
                    entries.append(found)
                    owners.append(np.full(len(found), key, np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(entries).view(np.int64)), pa.array(np.concatenate(owners))], ["entry", "node"])

    entries = docs.mapInArrow(run, "entry long, node long")
    same = Window.partitionBy("entry")
    # Each text adds all its entries equally often, so repeated texts change the sums of all alike.  31 bits a
    # hash keep a sum in range for four billion rows.
    bits = F.xxhash64("node")
    owners = [F.min("node"), F.max("node"), F.sum(F.shiftrightunsigned(bits, 33)), F.sum(bits.bitwiseAND(F.lit((1 << 31) - 1)))]
    shared = entries.select("node", *[o.over(same).alias(f"o{i}") for i, o in enumerate(owners)]).where("o0 <> o1")
    return shared.select(F.xxhash64("o0", "o1", "o2", "o3").alias("entry"), "node").distinct()


def _packed(rows: DataFrame) -> tuple[DataFrame, int]:
    """Store ``rows`` of a few numbers in as few partitions as they need; returns them and how many they are."""
    rows = cut_lineage(rows)
    count = rows.count()
    return rows.coalesce(1 + count // 100_000), count


def _stored(pairs: DataFrame) -> tuple[DataFrame, int]:
    """Store pairs of numbers, far fewer than the texts; returns them and how many they are.

    Joined by broadcast, they spare the many tasks of shuffles that move next to nothing.
    """
    pairs, count = _packed(pairs)
    return _joined_whole(pairs, count), count


def _joined_whole(pairs: DataFrame, count: int) -> DataFrame:
    """The ``pairs``, marked to be broadcast if they are few."""
    return F.broadcast(pairs) if count <= BROADCAST_PAIRS else pairs


def _paired_texts(pairs: DataFrame, count: int, docs: DataFrame) -> DataFrame:
    """``node, text`` of the texts in the pairs ``a, b``, whose names are broadcast to find them unless they are too many."""
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node"))
    if count > BROADCAST_PAIRS:
        nodes = cut_lineage(nodes.distinct())
        nodes = _joined_whole(nodes, nodes.count() // 2)
    return docs.join(nodes, "node", "left_semi").dropDuplicates(["node"])


def _sided(pairs: DataFrame, values: DataFrame, column: str) -> DataFrame:
    """The pairs ``a, b`` with ``column`` of both, as ``left`` and ``right``."""
    sided = pairs.join(values.select(F.col("node").alias("a"), F.col(column).alias("left")), "a")
    return sided.join(values.select(F.col("node").alias("b"), F.col(column).alias("right")), "b").select("a", "b", "left", "right")


def _kept(batch: pa.RecordBatch, keep: list[bool]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _confirm(pairs: DataFrame, count: int, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` of texts whose shingle sets are similar enough.  Only texts that are in a pair move."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for first, texts in text_slices(batch, "left"):
                others = batch.column("right").slice(first, len(texts)).to_pylist()
                for (x, _), (y, _) in zip(shingles(texts, width), shingles(others, width), strict=True):
                    x, y = sorted_set(x), sorted_set(y)
                    merged = np.sort(np.concatenate([x, y]))
                    both = int(np.count_nonzero(merged[1:] == merged[:-1]))
                    keep.append(100 * both >= percent * (len(merged) - both))
            yield _kept(batch, keep)

    return _sided(pairs, _paired_texts(pairs, count, docs), "text").mapInArrow(run, "a long, b long")


def outline(tokens: np.ndarray) -> bytes:
    """The size of a set and a parity sketch that grows with it: four bits or more a token, a tenth of the text."""
    bits = max(1024, 1 << (4 * len(tokens)).bit_length())
    flips = np.bincount((tokens & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return len(tokens).to_bytes(8, "little") + np.packbits((flips & 1).astype(np.uint8)).tobytes()


def outlines_allow(x: bytes, y: bytes, percent: int) -> bool:
    """Whether two outlined sets can be similar enough; never false for a link."""
    a, b = sorted((np.frombuffer(o, np.uint8, offset=8) for o in (x, y)), key=len)
    # Folding a sketch gives the sketch with fewer bits.
    differ = int(np.bitwise_count(np.bitwise_xor.reduce(b.reshape(-1, len(a)), axis=0) ^ a).sum())
    return differ * (100 + percent) <= sum(int.from_bytes(o[:8], "little") for o in (x, y)) * (100 - percent)


def _likely(pairs: DataFrame, count: int, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs that the outlines of their sets don't rule out, so that few whole texts need to move."""

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            drawn = [outline(sorted_set(chain)) for _, texts in text_slices(batch, "text") for chain, _ in shingles(texts, width)]
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(drawn, pa.binary())], ["node", "outline"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _kept(batch, [outlines_allow(x.as_py(), y.as_py(), percent) for x, y in zip(batch.column("left"), batch.column("right"), strict=True)])

    drawn = _paired_texts(pairs, count, docs).mapInArrow(draw, "node long, outline binary")
    return _sided(pairs, drawn, "outline").mapInArrow(run, "a long, b long")


def _differing() -> Column:
    """Bits in which the sketches of ``x`` and ``y`` differ."""
    return sum((F.bit_count(F.col(f"x.{c}").bitwiseXOR(F.col(f"y.{c}"))) for c in SKETCH), F.lit(0))


def _may_link(percent: int) -> Column:
    """Whether sizes and sketches of ``x`` and ``y`` leave room for the similarity; never false for a link."""
    x, y = F.col("x.size"), F.col("y.size")
    return (100 * x >= percent * y) & (100 * y >= percent * x) & (_differing() * (100 + percent) <= (x + y) * (100 - percent))


def _placed(nodes: DataFrame, moved: DataFrame | None) -> DataFrame:
    """Add the ``class`` of every ``node``: that in ``moved``, else the node itself."""
    if moved is None:
        return nodes.withColumn("class", F.col("node"))
    return nodes.join(moved, "node", "left").withColumn("class", F.coalesce("class", "node"))


def _untried(pairs: DataFrame, tried: list[tuple[DataFrame, int]]) -> DataFrame:
    """The ``pairs`` of ``node`` and ``other`` that were not compared before, in either order."""
    if not tried:
        return pairs
    known = reduce(DataFrame.union, [t for t, _ in tried]).select(F.col("a").alias("_a"), F.col("b").alias("_b"))
    known = _joined_whole(known, sum(count for _, count in tried))
    return pairs.join(known, (F.least("node", "other") == F.col("_a")) & (F.greatest("node", "other") == F.col("_b")), "left_anti")


def _merge(links: DataFrame, moved: DataFrame | None) -> DataFrame:
    """Classes after the links ``a, b``: ``node, class`` of every node that isn't its own class.

    Every linked class hangs on its smallest neighbour and moves up to four
    steps from there.  One that doesn't reach an end of its chain stays as it
    is; finer classes cost comparisons later, but never a link.
    """
    ends = _placed(_placed(links.withColumnRenamed("a", "node"), moved).select(F.col("class").alias("x"), F.col("b").alias("node")), moved)
    joined = ends.select(F.greatest("x", "class").alias("n"), F.least("x", "class").alias("up")).where("n <> up")
    hung, _ = _stored(joined.groupBy("n").agg(F.min("up").alias("up")))
    steps = hung
    for _ in range(2):
        further = steps.select(F.col("n").alias("up"), F.col("up").alias("next"))
        steps = steps.join(further, "up", "left").select("n", F.coalesce("next", "up").alias("up"))
    steps = steps.join(hung.select(F.col("n").alias("up")), "up", "left_anti")
    if moved is None:
        return _stored(steps.select(F.col("n").alias("node"), F.col("up").alias("class")))[0]
    steps, _ = _stored(steps)
    carried = moved.join(steps.withColumnRenamed("n", "class"), "class", "left").select("node", F.coalesce("up", "class").alias("class"))
    return _stored(carried.union(steps.select("n", "up")))[0]


def _between(pairs: DataFrame, moved: DataFrame | None) -> DataFrame:
    """The pairs ``a, b`` whose classes, ``one`` and ``two`` in ascending order, differ."""
    ends = _placed(pairs.withColumnRenamed("a", "node"), moved).select(F.col("node").alias("a"), F.col("class").alias("x"), F.col("b").alias("node"))
    ends = _placed(ends, moved).where("x <> class")
    return ends.select("a", F.col("node").alias("b"), F.least("x", "class").alias("one"), F.greatest("x", "class").alias("two"))


def similar_texts(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Classes of similar distinct texts: ``node`` (see :func:`text_key`), ``size`` of its set, ``component``.

    Two texts link when ``100 * intersection >= percent * union`` of their sets
    of ``width``-word shingles; classes follow links.  In each round every text
    is compared with one partner from another class, the one with the most
    similar sketch; this joins large groups of copies by few comparisons each.
    When a round finds no more than a fifth of the links so far, all pairs that share an
    index entry and are still in different classes are compared, first one
    between each two classes, so no link between classes is missed.  Texts without words link with nothing.
    """
    docs = docs.select(text_key(F.col("text")).alias("node"), "text")
    sizes, tokens, words = _measure(docs, width)
    index, _ = _packed(_index(docs, width, percent, tokens, words))
    measured, _ = _packed(sizes.join(index.select("node"), "node", "left_semi"))

    tried, links, total, moved = [], [], 0, None
    while True:
        placed = _placed(index, moved)
        # A text may be too far from one member of a class and near to others, so entries offer different members.
        here = F.struct("class", F.xxhash64("node", F.pmod("entry", F.lit(OFFERED))).alias("turn"), "node")
        ends = placed.groupBy("entry").agg(F.min(here).alias("lo"), F.max(here).alias("hi")).where("lo.class <> hi.class")
        far = F.when(F.col("class") == F.col("lo.class"), F.col("hi.node")).otherwise(F.col("lo.node"))
        offers = _untried(placed.join(ends, "entry").select("node", far.alias("other")).repartition("node").distinct(), tried)
        offers = offers.join(measured, "node").alias("x")
        offers = offers.join(measured.alias("y"), F.col("x.other") == F.col("y.node")).where(_may_link(percent))
        nearest = offers.groupBy("x.node").agg(F.min(F.struct(_differing(), "x.other")).alias("best"))
        tried.append(_stored(nearest.select(F.least("node", "best.other").alias("a"), F.greatest("node", "best.other").alias("b")).distinct()))
        found, added = _stored(_confirm(*tried[-1], docs, width, percent))
        links.append(found)
        total += added
        if added:
            moved = _merge(found, moved)
        if 5 * added <= total:
            break

    placed = _placed(index, moved)
    mixed = placed.groupBy("entry").agg(F.min("class").alias("lo"), F.max("class").alias("hi")).where("lo <> hi")
    # Most texts of a large group are in the entry's smallest class by now.  Only the others look for partners.
    entry = F.struct("entry", (F.col("class") != F.col("lo")).alias("outside"))
    owned = placed.join(mixed, "entry").groupBy("node").agg(F.max("class").alias("class"), F.sort_array(F.collect_set(entry)).alias("entries"))
    owned = owned.join(measured, "node").select("node", "class", "size", *SKETCH, F.slice("entries.entry", 1, FIRST_ENTRIES).alias("first"),
                                                F.inline("entries"))
    # Similar texts share most entries.  A pair that shares one of its first entries is made there and nowhere else.
    once = F.array_min(F.array_intersect("x.first", "y.first"))
    apart = (F.col("x.class") != F.col("y.class")) & (~F.col("y.outside") | (F.col("x.class") < F.col("y.class")))
    rest = owned.where("outside").alias("x").join(owned.alias("y"), (F.col("x.entry") == F.col("y.entry")) & apart & _may_link(percent)
                                                  & F.coalesce(once == F.col("x.entry"), F.lit(True)))
    rest = rest.select(F.least("x.node", "y.node").alias("node"), F.greatest("x.node", "y.node").alias("other")).distinct()
    rest = _likely(*_stored(_untried(rest, tried).toDF("a", "b")), docs, width, percent)
    # One link joins two classes.  Only where the first pair between them doesn't link are the others compared.
    rest, _ = _stored(_between(rest, moved))
    firsts, count = _stored(rest.groupBy("one", "two").agg(F.min(F.struct("a", "b")).alias("pair")).select("pair.*"))
    found, added = _stored(_confirm(firsts, count, docs, width, percent))
    links.append(found)
    if added:
        moved = _merge(found, moved)
    others = _between(rest.select("a", "b").join(firsts, ["a", "b"], "left_anti"), moved).select("a", "b")
    links.append(_stored(_confirm(*_stored(others), docs, width, percent))[0])
    # Classes without a link to another are components.
    apart, left = _stored(_between(reduce(DataFrame.union, links), moved))
    before = 2 * left
    while left and 2 * left <= before:
        moved = _merge(apart.select("a", "b"), moved)
        before = left
        apart, left = _stored(_between(apart.select("a", "b"), moved))
    named = _placed(sizes.select("node", "size"), moved)
    if not left:
        return named.select("node", "size", F.col("class").alias("component"))
    # Only chains much longer than a merge follows are left to link.
    classes = link_components(apart, "one", "two")
    return named.join(classes.withColumnRenamed("node", "class"), "class", "left").select("node", "size", F.coalesce("component", "class").alias("component"))


def label_similar(docs: DataFrame, width: int = 3, percent: int = 90) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` reachable by links, for every row.

    Rows with equal texts are linked.  Null, empty and white texts have no
    shingles and keep their own id.  Repeated rows stay; null ids take part but
    name a class only if it has no other.  Only ``doc_id`` and ``text`` are read.
    """
    rows = docs.select(F.col("doc_id").cast("long"), text_key(F.col("text")).alias("node"))
    classes = cut_lineage(similar_texts(docs, width, percent))
    named = rows.join(classes, "node").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    known = classes.join(named, "component").select("node", "size", "component_id")
    return rows.join(known, "node").select(
        "doc_id", F.col("size").alias("n_shingles"), F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row of each class of similar documents, with all its columns: that with the smallest ``doc_id``.

    Of rows alike in id and text one stays.  Texts without words are all kept.
    """
    node = text_key(F.col("text"))
    classes = cut_lineage(similar_texts(docs, width, percent).where("size > 0"))
    rows = docs.select("doc_id", node.alias("node")).join(classes, "node")
    best = rows.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "node")).alias("best"))
    kept = best.select(F.col("best.node").alias("_node"), F.col("best.doc_id").alias("_doc"))
    copies = rows.groupBy("doc_id", "node").agg((F.count("*") > 1).alias("_repeated"))
    kept = kept.join(copies, (F.col("_node") == F.col("node")) & F.col("_doc").eqNullSafe(F.col("doc_id"))).select("_node", "_doc", "_repeated")
    chosen = docs.join(kept, (node == F.col("_node")) & F.col("doc_id").eqNullSafe(F.col("_doc")))
    once = chosen.where("NOT _repeated").union(chosen.where("_repeated").dropDuplicates(["_node"])).select(*docs.columns)
    wordless = docs.where(F.coalesce(F.col("text"), F.lit("")).rlike(r"^[\x20\x09-\x0D]*$"))
    return once.union(wordless.select(*docs.columns))


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the class of documents that share nine tenths of its three-word shingles."""
    return label_similar(source_table(spark, source_dir, "documents"))
