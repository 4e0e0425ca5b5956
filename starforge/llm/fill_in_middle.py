"""Reorders documents for infilling: a middle cut out at line ends is moved behind prefix and suffix."""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.common import source_table, text_slices

#: Marks before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


class RankIndex:
    """Gives the offset of every boundary by its rank, from few straight lines and one small residual each.

    ``offsets`` never fall.  A line is extended for as long as some slope
    passes within ``ERROR`` of all its offsets; the rest, what a line's
    prediction misses, fits 16 bits and makes every answer exact.
    """

    ERROR = (1 << 15) - 2

    def __init__(self, offsets: np.ndarray) -> None:
        starts, slopes = [], []
        start = 0
        while start < len(offsets):
            low, high, end, window = 0.0, np.inf, start + 1, 64
            while end < len(offsets):
                run = np.arange(end, min(end + window, len(offsets)))
                rise = offsets[run] - offsets[start]
                lows = np.maximum.accumulate(np.maximum((rise - self.ERROR) / (run - start), low))
                highs = np.minimum.accumulate(np.minimum((rise + self.ERROR) / (run - start), high))
                fits = int(np.searchsorted(lows > highs, True))
                if fits:
                    low, high = lows[fits - 1], highs[fits - 1]
                end += fits
                if fits < len(run):
                    break
                window *= 2
            starts.append(start)
            slopes.append((low + high) / 2 if end > start + 1 else 0.0)
            start = end
        self.starts, self.slopes = np.array(starts), np.array(slopes)
        self.bases = offsets[self.starts]
        self.rest = np.zeros(len(offsets), np.int16)
        self.rest[:] = offsets - self.offsets(np.arange(len(offsets)))

    def offsets(self, ranks: np.ndarray) -> np.ndarray:
        """Exact offsets of the boundaries with these ranks."""
        line = np.searchsorted(self.starts, ranks, "right") - 1
        guess = self.bases[line] + np.rint(self.slopes[line] * (ranks - self.starts[line])).astype(np.int64)
        return guess + self.rest[ranks]


def _line_ends(symbols: np.ndarray, text_ends: np.ndarray) -> np.ndarray:
    """Zero and the offset after each line of texts that lie one after another; a text's end ends its line."""
    return np.unique(np.concatenate([[0], np.flatnonzero(symbols == 10) + 1, text_ends]))


def _characters(symbols: np.ndarray) -> int:
    return int(np.count_nonzero((symbols & 0xC0) != 0x80))


def _rearranger(seed: int, infill_percent: int, suffix_first_percent: int):
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]
    before, after, inside = marks

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_slices(batch, "text"):
                ids = batch.column("doc_id").slice(first, len(texts))
                parts = [t.encode() for t in texts]
                whole = b"".join(parts)
                symbols = np.frombuffer(whole, np.uint8)
                ends = np.cumsum([len(p) for p in parts])
                begins = ends - [len(p) for p in parts]
                bounds = _line_ends(symbols, ends)
                index = RankIndex(bounds)
                ranks = np.searchsorted(bounds, begins)
                lines = np.searchsorted(bounds, ends) - ranks
                draws = np.array([struct.unpack(">4I", hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).digest()[:16])
                                  for i in ids.to_pylist()], np.int64)
                picks = np.sort(draws[:, :2] % (lines[:, None] + 1), axis=1)
                cuts = index.offsets(ranks[:, None] + picks)
                rows = []
                for i, text in enumerate(parts):
                    if not text or draws[i, 2] % 100 >= infill_percent or any(m in text for m in marks):
                        rows.append((lines[i], "plain", None, None, text))
                        continue
                    begin, end, (one, two) = begins[i], ends[i], cuts[i]
                    prefix, middle, suffix = whole[begin:one], whole[one:two], whole[two:end]
                    if draws[i, 3] % 100 < suffix_first_percent:
                        form, out = "spm", b"".join([after, suffix, before, prefix, inside, middle])
                    else:
                        form, out = "psm", b"".join([before, prefix, after, suffix, inside, middle])
                    rows.append((lines[i], form, _characters(symbols[begin:one]), _characters(symbols[one:two]), out))
                n, form, prefix_chars, middle_chars, output = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(n, pa.int64()), pa.array(form), pa.array(prefix_chars, pa.int64()),
                     pa.array(middle_chars, pa.int64()), pa.array(output, pa.binary()).cast(pa.string())],
                    ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return rearrange


def fill_in_middle(docs: DataFrame, seed: int, infill_percent: int = 90, suffix_first_percent: int = 50) -> DataFrame:
    """Rearrange each text for infilling: ``doc_id, n, form, prefix_chars, middle_chars, output``.

    A text of ``n`` lines is cut after two of its lines (or before the first),
    drawn from the hash of ``seed`` and ``doc_id``, so a rerun cuts alike.
    Form ``psm`` puts prefix, suffix and middle behind their marks in this
    order, ``spm`` the suffix first.  ``infill_percent`` of the texts are
    rearranged, ``suffix_first_percent`` of these as ``spm``; the others, empty
    or null texts and texts that hold a mark stay as they are, form ``plain``,
    without lengths.  A null ``doc_id`` draws like an empty one, repeated rows
    alike.  Columns other than ``doc_id`` and ``text`` are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _rearranger(seed, infill_percent, suffix_first_percent),
        f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string")


def original_text(output: Column | str, form: Column | str) -> Column:
    """The text that :func:`fill_in_middle` rearranged into ``output``."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (F.when(F.col(form) == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(F.col(form) == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(F.col(output)))


def infilled_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document rearranged for infilling, with digests of the result and of the text rebuilt from it."""
    done = fill_in_middle(source_table(spark, source_dir, "documents"), seed=7, infill_percent=100)
    return done.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(original_text("output", "form"), 256).alias("restored_sha256"))
