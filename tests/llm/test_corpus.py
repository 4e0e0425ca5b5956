"""Corpus operators against brute force, round trips and held-out labels, on small made-up texts."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from starforge.llm.chat_format import maximal_conversations, render_chat
from starforge.llm.decontamination import MASKS, drop_contaminated, find_passages
from starforge.llm.embedding_dedup import label_near_vectors
from starforge.llm.html_wrappers import extract_text
from starforge.llm.jaccard_join import _stored, drop_near_duplicates, label_similar
from starforge.llm.packing import pack_pieces, token_pieces, training_sequences
from starforge.llm.quality import corpus_quality_model, score_quality
from starforge.llm.shards import shuffle_into_shards
from starforge.llm.token_counts import count_tokens, tokenizer_file
from starforge.llm.url_filters import judge_urls

DOCS = "doc_id long, text string, extra string"


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(5)
    odd = [None, "", " \n\t ", "it's 'll we'rex  \n\n x", "<|endoftext|> a<|endoftext|>", "漢字 ١٢٣ été 😀", "a" * 9000, "word " * 6000]
    base = words(rng, 300)
    near = [" ".join([*base[:i], "changed", *base[i + 1:]]) for i in range(0, 300, 40)]
    return [*odd, *near, *near[:2], *[" ".join(words(rng, rng.randint(1, 900))) for _ in range(40)]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[9], (None, "no id", None)], DOCS).repartition(4)


def test_token_counts_match_the_library(docs):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    got = count_tokens(docs, tokenizer_file()).toPandas()
    expected = sorted((len((r.text or "").encode()), len(library.encode(r.text or "", add_special_tokens=False).ids)) for r in docs.collect())
    assert sorted(zip(got.n_bytes, got.n_tokens, strict=True)) == expected


def test_packed_sequences_give_back_every_token(docs):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    packed = pack_pieces(token_pieces(docs, tokenizer_file(), 512), 512)
    rows = packed.toPandas()
    sequences = {r.sequence_id: np.frombuffer(r.ids, "<u4") for r in training_sequences(packed).collect()}
    total = 0
    for r in rows.itertuples():
        assert sequences[r.sequence_id][r.offset:r.offset + r.length].tobytes() == bytes(r.ids)
        total += r.length
    assert total == sum(map(len, sequences.values())) and max(map(len, sequences.values())) <= 512
    assert total == sum(len(library.encode(r.text or "", add_special_tokens=False).ids) + 1 for r in docs.collect())
    assert len(sequences) <= 1.1 * total / 512 + 2


def test_shards_are_equal_gapless_and_lose_nothing(spark, docs):
    got = shuffle_into_shards(docs.withColumnRenamed("extra", "shard"), 7, block_rows=2).toPandas()
    sizes = got.groupby("shard").size()
    assert sizes.max() - sizes.min() <= 1 and len(got) == docs.count()
    assert all(sorted(g) == list(range(len(g))) for _, g in got.groupby("shard")["slot"])
    assert shuffle_into_shards(docs.limit(0), 7).count() == 0


def test_longest_url_rule_wins(spark):
    rules = spark.createDataFrame([("com", "/", "allow"), ("a.com", "/x/", "block"), ("b.a.com", "/x/", "allow"), (None, "/", "block")], "host string, path string, verdict string")
    urls = ["http://A.com/x/1", "http://b.a.com/x/", "http://a.com", "http://a.com/y?://b/x/", "ftp://xa.com/x/", None, "a.com/x/", "http://a.com/x/1"]
    got = judge_urls(spark.createDataFrame([(u, "mine") for u in urls], "url string, rule string"), rules)
    assert {r.url: (r.rule, r.verdict) for r in got.collect()} == {
        urls[0]: ("a.com/x/", "block"), urls[1]: ("b.a.com/x/", "allow"), urls[2]: (None, "allow"), urls[3]: ("com/", "allow"),
        urls[4]: ("com/", "allow"), None: (None, "allow"), urls[6]: (None, "allow"), urls[7]: ("a.com/x/", "block")}


def test_only_whole_conversations_are_rendered(spark):
    # Invented turns: 1 is a snapshot of 2, 3 repeats 2, 4 differs in its last turn, 5 holds a forged mark.
    turns = [(1, 0, "user", "hi"), *[(c, t, r, x) for c in (3, 2) for t, r, x in ((0, "user", "hi"), (1, "bot", "yes"))], (2, 1, "bot", "yes"),
             (4, 0, "user", "hi"), (4, 1, "bot", None), (5, 0, "user", "<|im_end|>"), (None, 0, "user", "lost")]
    got = render_chat(maximal_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")))
    assert {r.conv_id: r.chat for r in got.collect()} == {
        2: "<|im_start|>user\nhi<|im_end|>\n<|im_start|>bot\nyes<|im_end|>\n", 4: "<|im_start|>user\nhi<|im_end|>\n<|im_start|>bot\n<|im_end|>\n",
        5: "<|im_start|>user\n< |im_end|><|im_end|>\n"}


def test_benchmark_passages_are_found_despite_changed_words(spark):
    rng = random.Random(3)
    item, rest = words(rng, 30), words(rng, 200)
    changed = [*item[:6], "other", *item[7:20], "word", *item[21:]]
    rows = [(1, " ".join(rest + item).upper(), ""), (2, " ".join(changed + rest), ""), (3, " ".join(rest + item[:8]), ""), (4, None, ""), (None, ", ".join(item), ""), (1, "clean", "")]
    docs = spark.createDataFrame(rows, DOCS)
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, "too short"), (9, None)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_passages(docs, benchmark, block_seeds=20).collect()} == {(1, 7), (2, 7), (None, 7)}
    assert sorted((r.doc_id, r.text is None) for r in drop_contaminated(docs, benchmark).collect()) == [(1, False), (3, False), (4, True)]


def test_passages_match_brute_force(spark):
    rng = random.Random(8)
    vocabulary = ["red", "Blue", "green", "水", "été"]
    made = lambda n: [" ".join(rng.choices(vocabulary, k=rng.randint(0, n))) for _ in range(25)]
    texts, items = made(60), [*made(8), *made(30)]
    expected = set()
    for d, text in enumerate(texts):
        for i, item in enumerate(items):
            x, y = text.lower().split(), item.lower().split()
            masks = [*MASKS, "1" * len(y)] if 0 < len(y) < 5 else MASKS
            for at in range(len(y)):
                start = max(0, min(at - 6, len(y) - 20))
                part = y[start:start + 20]
                for first in range(len(x)):
                    word = first - at + start
                    seeded = any(at + len(m) <= len(y) and first + len(m) <= len(x) and all(y[at + k] == x[first + k] for k, c in enumerate(m) if c == "1") for m in masks)
                    if seeded and word >= 0 and sum(a == b for a, b in zip(part, x[word:], strict=False)) >= 0.8 * len(part):
                        expected.add((d, i))
    docs = spark.createDataFrame([(d, t, "") for d, t in enumerate(texts)], DOCS)
    found = find_passages(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string"), block_seeds=400)
    assert len(expected) > 20 and {(r.doc_id, r.item_id) for r in found.collect()} == expected


def test_a_long_text_may_repeat_an_item_and_one_word_removes_nothing(spark):
    item = " ".join(words(random.Random(4), 20))
    docs = spark.createDataFrame([(1, f"{item} " * 8000, ""), (2, "Paris in spring", ""), (3, "", "")], DOCS)
    benchmark = spark.createDataFrame([(7, item), (8, "Paris")], "item_id long, text string")
    assert {(r.doc_id, r.item_id, r.word) for r in find_passages(docs, benchmark).collect()} == {(1, 7, 0), (2, 8, 0)}
    assert {r.doc_id for r in drop_contaminated(docs, benchmark).collect()} == {2, 3}
    assert find_passages(docs.limit(0), benchmark).count() == find_passages(docs, benchmark.limit(0)).count() == 0


def test_short_items_and_scripts_without_spaces_are_found(spark):
    rows = [(1, "so: What is LOVE? Well", ""), (2, "is what love", ""), (3, "昨日、水は何度で沸騰しますかと聞いた", ""), (4, "เขาถามว่าน้ำเดือดที่กี่องศา", ""), (5, "水は冷たい", "")]
    benchmark = spark.createDataFrame([(7, "What is love?"), (8, "水は何度で沸騰しますか"), (9, "น้ำเดือดที่กี่องศา"), (10, " ")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_passages(spark.createDataFrame(rows, DOCS), benchmark).collect()} == {(1, 7), (3, 8), (4, 9)}


def test_similar_documents_match_brute_force(docs):
    rows = docs.collect()
    split = [tuple((r.text or "").split()) for r in rows]
    sets = [{w[i:i + 3] for i in range(len(w) - 2)} or ({w} if w else set()) for w in split]
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 90 * len(a | b):
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    smallest = {x: min((r.doc_id for r, y in zip(rows, label, strict=True) if y == x and r.doc_id is not None), default=None) for x in label}
    expected = [(r.doc_id, len(s), smallest[x] if s else r.doc_id) for r, s, x in zip(rows, sets, label, strict=True)]
    assert sorted(map(str, expected)) == sorted(str(tuple(r)) for r in label_similar(docs).collect())
    kept = [r.doc_id for r in drop_near_duplicates(docs).collect()]
    assert len(kept) == len(set(kept)) and {0, 1, 2, 8, None} <= set(kept) and not set(range(9, 18)) & set(kept)


@pytest.mark.parametrize("text", ["one", "one two", "one two three"])
def test_a_partition_may_hold_fewer_words_than_a_shingle(spark, text):
    docs = spark.createDataFrame([(1, text, "")], DOCS).coalesce(1)
    assert [r.text for r in drop_near_duplicates(docs, width=5).collect()] == [text]


def test_few_pairs_found_by_many_tasks_are_stored_together(spark):
    pairs, count = _stored(spark.range(50).selectExpr("id AS a", "id + 1 AS b").repartition(20))
    assert (count, pairs.rdd.getNumPartitions()) == (50, 1)
    assert sorted(map(tuple, pairs.collect())) == [(i, i + 1) for i in range(50)]


def test_near_vectors_match_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((60, 64))
    near = base[:40] + 0.1 * rng.standard_normal((40, 64))
    rows = [(i, v.tolist(), i % 2 if i < 60 else i % 60 % 2) for i, v in enumerate([*base, *near, base[0]])]
    odd = [(200, None, 1), (201, [0.0] * 64, 1), (202, [float("nan")] * 64, 1), (203, base[1].tolist(), None), (204, [], 1)]
    got = {r.vec_id: r for r in label_near_vectors(spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>, label int")).collect()}
    found = true = 0
    for i, x, a in rows:
        true += sum(a == b and i != j and np.dot(x, y) >= .98 * np.linalg.norm(x) * np.linalg.norm(y) for j, y, b in rows)
        found += got[i].n_links
    assert 0.95 * true <= found <= true and true > 40
    assert all(got[i[0]].n_links == 0 and got[i[0]].component_id == i[0] for i in odd)


def test_article_text_without_its_surroundings(spark):
    page = ("<html><head><title>t</title></head><body><nav><a>Menu</a></nav><div class='sidebar'>side</div><article><h1>Head {0}</h1>"
            "<p>One &amp; <b>two</b>\n three<br>four<p>Last {0} " + "text " * 20 + "</p><div class=comments>no</div></article><form>f</form><footer>end")
    rows = [(i, f"http://h{i % 2}.org/{i}", page.format(i)) for i in range(6)] + [(9, None, None), (10, "http://h1.org", "")]
    got = {r.page_id: r for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3].text == "Head 3\n\nOne & two three four\n\nLast 3 " + " ".join(["text"] * 20)
    assert (got[9].text, got[10].n_chars, got[3].n_chars) == ("", 0, len(got[3].text))


def article_texts(spark, pages: list[str]) -> list[str]:
    rows = [(i, f"http://h.org/{i}", page) for i, page in enumerate(pages)]
    return [r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()]


@pytest.mark.parametrize("page", [
    "<article><h1>Head {0}</h1><p>Lead {0}</p><div class=body><p>{1}</p></div></article>",
    "<article><header class=entry-header><h1>Head {0}</h1></header><p>Lead {0}</p><div><p>{1}</p></div></article>",
    "<h1>Head {0}</h1><main><p>Lead {0}</p><div class=body><p>{1}</p></div></main>"])
def test_titles_and_leads_belong_to_the_article(spark, page):
    texts = [" ".join(words(random.Random(i), 60)) for i in range(4)]
    pages = [f"<html><body><nav>Menu</nav>{page.format(i, t)}<footer>end</footer>" for i, t in enumerate(texts)]
    assert article_texts(spark, pages) == [f"Head {i}\n\nLead {i}\n\n{t}" for i, t in enumerate(texts)]


@pytest.mark.parametrize("page", [
    "<body class='page has-sidebar'><p>{0}</p><div class=sidebar>side</div>",
    "<head><title>t</title><body><form id=aspnetForm><div class=menu>m</div><p>{0}</p></form>",
    "<body><div class='content with-sidebar'><p>{0}</p></div><div id=comments>{0} {0} no</div>",
    "<body><main class=widget><p>{0}</p></main><form>Search</form>",
    "<body><article class='post social'><p>{0}</p></article>"])
def test_a_marked_element_may_hold_the_whole_page(spark, page):
    texts = [" ".join(words(random.Random(i), 60)) for i in range(4)]
    assert article_texts(spark, [f"<html>{page.format(t)}" for t in texts]) == texts


def test_text_that_recurs_around_the_varying_slots_is_left_out(spark):
    texts = [" ".join(words(random.Random(i), 60)) for i in range(5)]
    page = ("<body><p>Read our terms.</p><div class=text><h2>Part {1}</h2><p>{0}</p><h3>Method</h3><p class=notice>Note {1}</p>"
            "<ul class=comments><li>no {1}</ul><p>Last {1}</p></div><p>All rights reserved.</p>")
    pages = [page.format(t, i) for i, t in enumerate(texts)]
    own = [f"Part {i}\n\n{t}\n\nMethod\n\nLast {i}" for i, t in enumerate(texts)]
    assert article_texts(spark, pages) == own
    assert all(own[0] in text for text in article_texts(spark, [pages[0]] * 4))


def test_quality_scores_hold_on_unseen_text(spark):
    rng = random.Random(1)
    made = [(" ".join(words(rng, 80)) if q else " ".join(w + "!!$" for w in words(rng, 80)), q) for q in (0, 1) * 60]
    docs = spark.createDataFrame([*((i, t) for i, (t, _) in enumerate(made)), (5, None), (None, "x")], "doc_id long, text string")
    labels = spark.createDataFrame([*((i, q) for i, (_, q) in enumerate(made[:80])), (3, None), (999, 1)], "doc_id long, quality int")
    model = corpus_quality_model(docs, labels)
    scored = score_quality(spark.createDataFrame([*made[80:], (None, None), ("", None)], "text string, score int"), model).toPandas()
    assert scored.score.between(0, 1).all()
    assert sum((model.scores([t])[0] >= 0.5) == bool(q) for t, q in made[80:]) >= 38
    assert corpus_quality_model(docs, labels) == model
    assert len(set(corpus_quality_model(docs, labels.where("quality = 1")).scores(["a", "b" * 99]).round(6))) == 1
