"""Cut passages against a plain scan of every window."""

import random

import numpy as np
import pytest

from tablescope.llm.repeats import cut_repeats, later_copies, remove_repeats


def scan(docs, length):
    seen, out = set(), {}
    for key, text in sorted(docs):
        b = (text or "").encode()
        gone = [False] * len(b)
        for i in range(len(b) - length + 1):
            if b[i:i + length] in seen:
                gone[i:i + length] = [True] * length
            seen.add(b[i:i + length])
        edges = [i for i in range(len(b) + 1) if (i < len(b) and gone[i]) != (i > 0 and gone[i - 1])]
        out[key] = (len(b), list(zip(edges[::2], edges[1::2])), bytes(x for x, g in zip(b, gone) if not g))
    return out


@pytest.mark.parametrize("length, crowded", [(100, 2000), (20, 2000), (20, 1)])
def test_equals_plain_scan(spark, length, crowded):
    rng = random.Random(1)
    words = lambda n: " ".join(rng.choice(["ab", "é", "the", "xyz", "of", ""]) for _ in range(n))
    shared = [words(60) for _ in range(5)]
    docs = [(i, words(rng.randrange(40)) + rng.choice(shared)[rng.randrange(30):] + rng.choice(shared)) for i in range(120)]
    docs += [(900, ""), (901, "a" * 1000), (902, "a" * 99), (903, "abc" * 300), (-5, shared[0])]
    frame = spark.createDataFrame([(i, t, i) for i, t in docs] + [(904, None, 1)], "doc_id long, text string, spans long").repartition(7)
    got = remove_repeats(frame, length=length, crowded=crowded, group_bytes=3000).collect()
    want = scan([*docs, (904, "")], length)
    assert {r.doc_id: (r.n_bytes, [tuple(s) for s in r.spans], bytes(r.text)) for r in got} == want


def test_documents_keep_their_columns(spark):
    text = "é" * 100
    docs = spark.createDataFrame([(1, text, "x", 100), (2, "b" + text, None, 101), (3, None, "y", None)], "doc_id long, text string, lang string, n_chars int")
    got = cut_repeats(docs)
    assert got.columns == docs.columns
    assert sorted(map(tuple, got.collect()))[1:] == [(2, "b", None, 1), (3, "", "y", 0)]
    assert cut_repeats(docs.limit(0)).count() == 0


def test_windows_with_equal_hashes_are_told_apart_by_their_bytes(monkeypatch):
    data = np.frombuffer(b"abcdefgh" * 3 + b"xabcdefgx" + bytes(range(40)), np.uint8)
    starts = np.arange(len(data) - 7)
    want = [i for i in starts.tolist() if data[i:i + 8].tobytes() in {data[j:j + 8].tobytes() for j in range(i)}]
    assert sorted(later_copies(data, starts, 8).tolist()) == want
    monkeypatch.setattr("tablescope.llm.repeats.string_hashes", lambda d, n: (d[: len(d) - n + 1] % 3).astype(np.uint64))
    assert sorted(later_copies(data, starts, 8).tolist()) == want
