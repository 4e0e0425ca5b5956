"""The prefix trie against a plain count of all beginnings, for any split of the work."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from starforge.llm import prefix_trie as module
from starforge.llm.prefix_trie import _STRETCH_TURNS, _Stretch, prefix_trie

TURNS = "conv_id long, turn long, role string, text string, n_convs string"


def all_beginnings(talks: dict[int, tuple]) -> list[tuple]:
    members, below = defaultdict(list), defaultdict(list)
    for number, turns in talks.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(number)
    for beginning in members:
        if beginning:
            below[beginning[:-1]].append(beginning)
    rows, sums = [], {}
    for beginning in sorted(members, key=len, reverse=True):
        convs = members[beginning]
        words = len(beginning[-1][1].split()) if beginning else 0
        leaves = sum(sums[b][0] for b in below[beginning]) or 1
        saved = (len(convs) - 1) * words + sum(sums[b][1] for b in below[beginning])
        sums[beginning] = leaves, saved
        ends = ",".join(str(c) for c in sorted(convs) if len(talks[c]) == len(beginning))
        rows.append((len(beginning), min(convs), min(members[beginning[:-1]]) if beginning else -1, len(convs), len(below[beginning]), leaves, saved,
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows)


def trie_rows(trie) -> list[tuple]:
    return sorted((r.depth, r.conv_id, -1 if r.parent_conv_id is None else r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens,
                   r.ends_sha256) for r in trie.collect())


@pytest.fixture(scope="module")
def talks() -> dict[int, tuple]:
    # Made-up turns over few words, so that beginnings are shared; one talk is very common, one very long.
    rng = random.Random(2)
    turn = lambda: (rng.choice(["user", "", "bot"]), " ".join(rng.choices("ab", k=rng.randint(0, 2))))
    made = {i: tuple(turn() for _ in range(rng.randint(0, 6))) for i in range(300)}
    made |= {i: (("user", "hello you"), ("bot", "yes")) for i in range(70_000, 70_000 + 200, 2)}
    return made | {-5: made[0], 2**40: tuple(("user", str(i)) for i in range(3000)), 2**40 + 1: tuple(("user", str(i)) for i in range(2500))}


def rows_of(talks: dict[int, tuple]) -> list[tuple]:
    rows = [(c, None if i == 0 else i, role or None, text or None, "clash") for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    return rows


@pytest.mark.parametrize("parts", [1, 7])
def test_trie_matches_a_plain_count(spark, talks, parts):
    turns = spark.createDataFrame([*rows_of(talks), (None, 1, "user", "lost", "")], TURNS).repartition(4)
    ids = spark.createDataFrame([(c,) for c in [*talks, *list(talks)[:9], None]], "conv_id long")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    try:
        assert trie_rows(prefix_trie(turns, ids)) == all_beginnings(talks)
        assert trie_rows(prefix_trie(turns)) == all_beginnings({c: t for c, t in talks.items() if t})
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_forests_of_short_stretches_add_up(talks):
    turns = sorted({t for talk in talks.values() for t in talk})
    names = {t: i.to_bytes(16, "big") for i, t in enumerate(turns)}
    paths = defaultdict(list)
    for number, talk in talks.items():
        paths[b"".join(names[t] for t in talk)].append((number, talk))
    ordered = sorted(paths)
    sums: dict[bytes, list[int]] = defaultdict(lambda: [0, 0, 0, 0])
    closed, stretch = [], None
    for i, path in enumerate(ordered):
        common = -1 if i == 0 else module._common_turns(ordered[i - 1], path)
        if stretch is None or len(stretch.rows) == 3:
            closed += stretch.nodes(common).to_pylist() if stretch else []
            stretch = _Stretch(common)
        found = paths[path]
        stretch.add((path, [len(t[1].split()) for t in found[0][1]], len(found), min(f[0] for f in found), None), common)
    closed += stretch.nodes(-1).to_pylist()
    values = lambda r: [r["n_convs"], r["n_children"], r["n_leaves"], r["saved_tokens"]]
    for node in closed:
        if node["shared"]:
            sums[node["name"]] = [a + b for a, b in zip(sums[node["name"]], values(node), strict=True)]
    got = sorted([values(r) for r in closed if not r["shared"]] + list(sums.values()))
    assert got == sorted(list(r[3:7]) for r in all_beginnings(talks)) and _STRETCH_TURNS > 1000


def test_no_conversations_give_no_nodes(spark):
    assert prefix_trie(spark.createDataFrame([], TURNS)).count() == 0
    only = prefix_trie(spark.createDataFrame([], TURNS), spark.createDataFrame([(4,), (3,)], "conv_id long")).collect()
    assert [(r.conv_id, r.depth, r.parent_conv_id, r.n_convs, r.n_leaves) for r in only] == [(3, 0, None, 2, 1)]
