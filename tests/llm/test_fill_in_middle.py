"""Infilling: exact cuts for any lines, and every text comes back."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from starforge.llm.fill_in_middle import RankIndex, fill_in_middle, infilled_documents, original_text


def rearranged(doc_id, text: str) -> tuple:
    """The definition, applied to one text with plain string functions."""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 80:
        return len(lines), "plain", None, None, text
    one, two = sorted((h1 % (len(lines) + 1), h2 % (len(lines) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (lines[:one], lines[one:two], lines[two:]))
    if h4 % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_every_offset_is_exact_for_any_spacing():
    rng = np.random.default_rng(4)
    for steps in (np.ones(9), [0], [0, 0, 0], rng.integers(0, 9, 5000), rng.integers(0, 90_000, 3000), rng.pareto(0.6, 4000).astype(int) % 10**9,
                  np.repeat([3, 70_000, 1], 2000)):
        offsets = np.cumsum(steps).astype(np.int64)
        index = RankIndex(offsets)
        assert (index.offsets(np.arange(len(offsets))) == offsets).all()
    assert len(RankIndex(np.arange(0, 10**6, 10)).starts) == 1


def test_texts_are_cut_and_rebuilt_as_defined(spark):
    rng = random.Random(8)
    texts = [None, "", "\n", "\n\n\n", "one line", "a\nb", "last\n", "holds <S> itself\nx", "é漢\n😀😀\r\n\x85z\n" * 9, "long line " * 150_000 + "\n" + "x\n" * 60_000]
    texts += ["\n".join("w" * rng.randint(0, 30) for _ in range(rng.randint(1, 40))) for _ in range(150)]
    rows = [(i if i != 5 else None, t, "clash") for i, t in enumerate(texts)] + [(6, "last\n", "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string").repartition(3)
    done = fill_in_middle(docs, seed=7, infill_percent=80)
    got = done.select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output", original_text("output", "form")).collect()
    order = lambda r: (r[0] is None, r[0] or 0)
    assert sorted(map(tuple, got), key=order) == sorted(((i, *rearranged(i, t or ""), t or "") for i, t, _ in rows), key=order)
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.limit(0), seed=7).count() == 0


def test_all_given_documents_come_back(spark, data_root):
    got = infilled_documents(spark, f"{data_root}/odd")
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet").select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("restored_sha256"))
    assert sorted(map(tuple, got.select("doc_id", "restored_sha256").collect())) == sorted(map(tuple, docs.collect()))
