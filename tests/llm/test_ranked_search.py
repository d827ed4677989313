"""Ranked search against the score of every document for every item, one by one."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablescope.llm.ranked_search import item_scores, ranked_documents, shared_sets, term_counts

WORDS = "the a of Ünï river stone 7 blue cat runs over hill dark wood fire água x9 old".split()


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items, k):
    held = [(i, Counter(terms(t))) for i, t in docs]
    held = [(i, c) for i, c in held if c]
    n, length = len(held), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    asked = {}
    for i, t in items:
        asked.setdefault(i, set()).update(terms(t))
    out = []
    for item, ts in asked.items():
        scored = []
        for doc, c in held:
            m = 100 - 90 + (90 * c.total() * n) // length
            s = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * ((1_000_000_000 * c[t]) // (1000 * c[t] + 8 * m)) for t in ts if t in c)
            scored += [(-s, doc)] if s > 0 and doc is not None else []
        out += [(item, r, doc, -s) for r, (s, doc) in enumerate(sorted(scored)[:k], 1) if item is not None]
    return sorted(out)


@pytest.fixture(scope="module")
def docs():
    made = [(i, " ".join(WORDS[(i * 7 + j * j * (i % 5 + 1)) % len(WORDS)].upper() if j % 3 else WORDS[(i + j) % 9] for j in range(i % 23))) for i in range(150)]
    copies = [(i, "The old river, the STONE!\nblue_cat\x00runs") for i in range(200, 240)]
    return [*made, *copies, copies[0], (500, None), (501, ""), (502, "?! --"), (503, "river " * 5000), (None, "old river cat")]


ITEMS = [(i, " ".join(WORDS[(i * 3 + j) % len(WORDS)] for j in range(i % 7 + 2))) for i in range(25)]
ODD = [(3, "extra fire"), (30, None), (31, ""), (32, "unseen words"), (33, "cat cat CAT"), (None, "river")]


@pytest.mark.parametrize("block_terms", [100_000, 20])
def test_equals_brute_force(spark, docs, block_terms):
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("item", F.lit(1)).withColumn("n", F.lit("x")).repartition(5)
    items = spark.createDataFrame(ITEMS + ODD, "item_id int, text string").withColumn("term", F.lit(0))
    got = ranked_documents(table, items, k=6, block_terms=block_terms)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == expected(docs, ITEMS + ODD, 6)


def test_empty_tables(spark, docs):
    table = spark.createDataFrame(docs[:5], "doc_id long, text string")
    items = spark.createDataFrame(ITEMS, "item_id int, text string")
    assert ranked_documents(table.limit(0), items).count() == 0
    assert ranked_documents(table, items.limit(0)).count() == 0


def test_sets_that_items_share_are_summed_once():
    items = [[0, 1, 2, 3, 9], [0, 1, 2, 3], [1, 2, 3, 4], [5], [0, 1, 2, 3, 5, 6]]
    graph = shared_sets(items, 10)
    additions = sum(len(a) for a, _ in graph.levels) + len(graph.parts) - len(items)
    assert additions < sum(map(len, items)) - len(items)
    scores = item_scores(graph, list(range(10)), [0] * 10, [10**t for t in range(10)], 1)
    assert scores[:, 0].tolist() == [sum(10**t for t in item) for item in items]


def test_long_texts_are_counted_piece_by_piece(monkeypatch):
    monkeypatch.setattr("tablescope.llm.ranked_search._PIECE", 50)
    text = "Zoë's old-river 42 " * 90 + "y" * 300 + " end"
    assert term_counts(text.encode()) == Counter(t.encode() for t in terms(text))
