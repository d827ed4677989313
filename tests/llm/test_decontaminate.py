"""The pattern search against a plain scan of every window."""

import random
import re

import pytest

from tablescope.llm.decontaminate import find_items

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def scan(text, items, window):
    have, hit, names = words(text), set(), set()
    for item, t in items:
        w = words(t)
        n = min(len(w), window)
        runs = {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if n else set()
        for i in range(len(have) - n + 1):
            if n and tuple(have[i:i + n]) in runs:
                hit.update(range(i, i + n))
                names.add(str(item))
    return len(have), len(hit), sorted(names)


@pytest.mark.parametrize("pass_bytes", [1 << 20, 400])
def test_equals_plain_scan(spark, pass_bytes):
    rng = random.Random(5)
    vocabulary = ["a", "b", "Ça", "d4", "É", "ß", "zz"]
    make = lambda n: rng.choice([" ", ", ", "\n"]).join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, make(rng.choice([1, 2, 5, 9, 10, 14, 30]))) for i in range(20) if i != 3]
    items += [(3, None), (21, ""), (22, "..."), (5, items[5][1]), (1000, make(12))]
    docs, texts = [], [t for _, t in items if t]
    for _ in range(60):
        docs.append(make(rng.randrange(1, 40)) + " - " + rng.choice(texts) + "! " + make(9))
    docs += [None, "", "!!", docs[0], make(9000)]
    frame = spark.createDataFrame([(i, t, [0]) for i, t in enumerate(docs)], "doc_id long, text string, spans array<int>")
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = find_items(frame, bench, window=10, pass_bytes=pass_bytes).collect()
    assert len(got) == len(docs)
    for r in got:
        assert (r.n_words, sum(b - a for a, b in r.spans), list(r["items"])) == scan(docs[r.doc_id], items, 10)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    bench = spark.createDataFrame([], "item_id long, text string")
    assert find_items(docs, bench).first().spans == []
    assert find_items(docs.limit(0), bench).count() == 0
