"""Scores text quality by how much better a dictionary of good text compresses it than one of bad text."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.common import source_table, text_slices

#: Texts are compressed in blocks of this many bytes, each against the fresh
#: dictionary, so that a long text is judged as evenly as a short one.
BLOCK = 2048
DICTIONARY_BYTES = 110_000


def _blocks(text: str) -> list[bytes]:
    data = text.encode()
    return [data[i:i + BLOCK] for i in range(0, len(data), BLOCK)]


def _dictionary(texts: list[str]) -> bytes:
    """A dictionary for zstandard from the blocks of ``texts``; of few texts, their own content."""
    samples = [b for t in texts for b in _blocks(t)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES]


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of good and bad text, and the logistic curve from their difference to a score.

    ``prior`` is the log-odds of good text among the labels, towards which short texts lean.
    """

    good: bytes
    bad: bytes
    slope: float = 0.0
    offset: float = 0.0
    prior: float = 0.0

    def differences(self, texts: list[str]) -> np.ndarray:
        """Compressed size with the bad dictionary minus that with the good one, per byte of text."""
        sizes = []
        for content in (self.good, self.bad):
            options = {"dict_data": zstandard.ZstdCompressionDict(content)} if content else {}
            pack = zstandard.ZstdCompressor(level=3, write_content_size=False, write_dict_id=False, **options).compress
            sizes.append([sum(len(pack(b)) for b in _blocks(t)) for t in texts])
        lengths = np.array([max(1, len(t.encode())) for t in texts])
        return (np.array(sizes[1], float) - np.array(sizes[0], float)) / lengths

    def scores(self, texts: list[str]) -> np.ndarray:
        """Likelihood that each text is good, from 0 to 1."""
        trust = _trust(texts)
        odds = trust * (self.slope * self.differences(texts) + self.offset) + (1 - trust) * self.prior
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def _trust(texts: list[str]) -> np.ndarray:
    """How far compressed sizes tell anything: near 0 for a few characters, near 1 from some hundred on."""
    lengths = np.array([len(t) for t in texts], float)
    return lengths / (lengths + 50)


def _calibrate(x: np.ndarray, y: np.ndarray, weight: np.ndarray, trust: np.ndarray, prior: float) -> tuple[float, float]:
    """Slope and offset of the logistic curve, by Newton steps with a light penalty."""
    scale = x.std() or 1.0
    design = np.stack([trust * x / scale, trust], axis=1)
    curve = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ curve + (1 - trust) * prior, -30, 30)))
        slope = design.T @ (weight * (p - y)) + np.array([0.05, 0.001]) * curve
        bend = (design * (weight * p * (1 - p))[:, None]).T @ design + np.diag([0.05, 0.001])
        curve = curve - np.linalg.solve(bend, slope)
    return float(curve[0] / scale), float(curve[1])


def fit_quality_model(samples: dict[int, list[str]], totals: dict[int, int]) -> QualityModel:
    """Fit a model to sample texts by label (1 good, 0 bad), of which there are ``totals`` in all.

    Half of each label's texts make the dictionaries and half the calibration,
    in which a label weighs as much as it has rows.  Without one of the labels
    every text scores alike.
    """
    model = QualityModel(_dictionary(samples[1][::2]), _dictionary(samples[0][::2]))
    held = [t for q in (0, 1) for t in samples[q][1::2]]
    y = np.repeat([0.0, 1.0], [len(samples[q][1::2]) for q in (0, 1)])
    if len(set(y.tolist())) < 2:
        even = 1.0 if len(samples[1]) >= len(samples[0]) else -1.0
        return QualityModel(b"", b"", 0.0, even, even)
    weight = np.where(y == 1, totals[1] / y.sum(), totals[0] / (len(y) - y.sum()))
    prior = float(np.log(totals[1] / totals[0]))
    slope, offset = _calibrate(model.differences(held), y, weight / weight.mean(), _trust(held), prior)
    return QualityModel(model.good, model.bad, slope, offset, prior)


def score_quality(docs: DataFrame, model: QualityModel, column: str = "score") -> DataFrame:
    """Add the score of every row's whole text; an existing column of that name is replaced.

    Null and empty texts score as the share of good text among the labels.
    """
    docs = docs.drop(column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.scores(texts) for _, texts in text_slices(batch, "text")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(scores) if scores else [], pa.float64())], [*batch.schema.names, column])

    kinds = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return docs.mapInArrow(run, f"{kinds}, `{column}` double")


def _held_out(doc_id: Column) -> Column:
    """Rows whose labels are never learned from; a null id is held out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(True))


def corpus_quality_model(docs: DataFrame, labels: DataFrame, sample_rows: int = 400) -> QualityModel:
    """The model of the labelled documents that are not held out.

    At most ``sample_rows`` documents of each label are read, chosen by a hash
    of their id; these few ids are all that is joined to the documents.  Labels
    that are null or belong to no text are ignored.
    """
    learned = labels.where(~_held_out(F.col("doc_id")) & F.col("quality").isin(0, 1)).select("doc_id", "quality").distinct()
    totals = {r["quality"]: r["count"] for r in learned.groupBy("quality").count().collect()}
    drawn = [learned.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows) for q in (0, 1)]
    chosen = docs.where("text IS NOT NULL").join(F.broadcast(drawn[0].union(drawn[1])), "doc_id")
    rows = chosen.groupBy("doc_id", "quality").agg(F.min("text").alias("text")).orderBy("doc_id").collect()
    return fit_quality_model({q: [r["text"] for r in rows if r["quality"] == q] for q in (0, 1)}, totals)


def reject_low_quality(docs: DataFrame, labels: DataFrame, corpus: DataFrame | None = None) -> DataFrame:
    """The rows of ``docs`` with a score of at least one half, with their own columns.

    The model is fitted to the labelled rows of ``corpus``, by default ``docs``.
    """
    model = corpus_quality_model(docs if corpus is None else corpus, labels)
    return score_quality(docs, model, "_score").where("_score >= 0.5").select(*docs.columns)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled documents that are not held out."""
    docs = source_table(spark, source_dir, "documents").select("doc_id", "text")
    model = corpus_quality_model(docs, source_table(spark, source_dir, "labels"))
    return score_quality(docs, model).select(
        F.col("doc_id").cast("long"), _held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
