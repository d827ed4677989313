"""Fingerprints and their groups against a plain comparison of all pairs."""

import random

from xxhash import xxh64_intdigest

from tablescope.llm.components import components
from tablescope.llm.simhash import connect, keep_one_of_each, near_duplicates


def plain(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints, distance):
    root = {k: k for k in prints}

    def find(k):
        return k if root[k] == k else find(root[k])

    for a in prints:
        for b in prints:
            if b < a and (prints[a] ^ prints[b]).bit_count() <= distance:
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {k: find(k) for k in prints}


def test_equals_all_pairs(spark):
    rng = random.Random(2)
    base = [[f"w{rng.randrange(400)}É" for _ in range(120)] for _ in range(8)]
    docs = []
    for i in range(160):
        words = list(rng.choice(base))
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = "Changed"
        docs.append((i + 7, " \t".join(words)))
    docs += [(1, None), (2, ""), (3, "two words"), (4, "Two\nWORDS"), (5, "x " * 50_000)]
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, f string")
    prints = {k: plain(t) for k, t in docs}
    want = groups(prints, 4)
    got = near_duplicates(frame).collect()
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in got} == {k: (prints[k], want[k]) for k in prints}
    kept = keep_one_of_each(frame.unionByName(frame.limit(5)))
    assert kept.columns == frame.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))
    assert near_duplicates(frame.limit(0)).count() == 0


def test_different_texts_under_one_key_stay(spark):
    rng = random.Random(5)
    a, b, c = (" ".join(f"w{rng.randrange(10**6)}" for _ in range(60)) for _ in range(3))
    rows = [(1, a, "x"), (1, b, "x"), (1, b, "y"), (1, b, "y"), (2, a, "x"), (3, c, "x"), (None, a, "x")]
    kept = [keep_one_of_each(spark.createDataFrame(r, "doc_id long, text string, source string").repartition(3)).collect() for r in (rows, rows[::-1])]
    assert sorted((r.doc_id or 0, r.text) for r in kept[0]) == sorted([(0, a), (1, a), (1, b), (3, c)])
    assert set(kept[0]) == set(kept[1])


def test_a_list_is_connected_with_few_links():
    import numpy as np

    members = np.array([0, 1, 3, 7, 15, 0xFF], np.uint64)
    assert len(connect(members, 1)) == 4


def test_components_of_a_chain(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, 99), (99, 101), (7, 7), (None, 3)]
    got = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.root for r in got} == {**{i: 0 for i in range(51)}, 99: 99, 100: 99, 101: 99}
