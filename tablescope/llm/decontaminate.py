"""Finding benchmark passages in documents with Wu-Manber multi-pattern search.

The symbols of the search are words.  Every run of ``window`` consecutive words
of a benchmark item is a pattern.  A shift table, addressed by the hash of a
block of two words, says how far the search may move on from a position without
missing a pattern; where it says zero, the bucket of patterns with this last
block is searched for the hash of all the words there, and what is found is
compared byte by byte.  All texts of a slice advance together, so each step is
a few numpy operations on thousands of positions.

Patterns are held as places in the text of the items, with their hashes, so
that megabytes of items take a task little memory and time.  They go to the
tasks in blocks of bounded size; a larger benchmark takes more passes over the
documents.
"""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescope.llm.batches import map_texts, number_of, numbered, renamed_as
from tablescope.operators.stage import materialize
from tablescope.sources.tables import read_table

#: Consecutive item words that count as an occurrence.
WINDOW = 10
#: Bytes of benchmark text searched in one pass over the documents.
PASS_BYTES = 8 << 20
#: A long text is searched in pieces of this many words that overlap by a pattern.
PIECE = 2048
#: Bytes whose words are found and hashed at a time.
_PART = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BLOCK = np.uint64(0xD6E8FEB86659FD93)
_TABLE_BITS = 20

#: Bytes of words: digits, letters (capitals are lowered first) and everything beyond ASCII.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.zeros(256, bool)
_IN_WORD[48:58] = _IN_WORD[97:123] = _IN_WORD[128:] = True
_GAP = re.compile(rb"[^0-9A-Za-z\x80-\xff]")


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2**64, and of its inverse."""
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    up, down = np.full(n, _BASE, np.uint64), np.full(n, inverse, np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * _BLOCK
    return h ^ (h >> np.uint64(29))


def _words_in(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin, end and hash of every word; the last byte is none of a word."""
    inside = np.concatenate([[False], _IN_WORD[data]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = edges[::2], edges[1::2]
    up, down = _powers(len(data) + 1)
    up[:-1] *= data.astype(np.uint64) + np.uint64(1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(up[:-1])])
    return start, end, _mix((sums[end] - sums[start]) * down[start])


class Words:
    """The words of many texts: ``hashes`` of all, ``first`` word of each text, and their bytes."""

    def __init__(self, texts: list[bytes]):
        joined = b"\n".join(texts) + b"\n"
        self.data = _LOWER[np.frombuffer(joined, np.uint8)]
        found, at = [], 0
        while at < len(joined):  # part by part, each up to the end of a word
            gap = _GAP.search(joined, min(at + _PART, len(joined) - 1))
            start, end, hashes = _words_in(self.data[at:gap.end()])
            found.append((start + at, end + at, hashes))
            at = gap.end()
        self.start, self.end, self.hashes = map(np.concatenate, zip(*found))
        lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
        begins = np.concatenate([[0], np.cumsum(lengths)])
        self.first = np.searchsorted(self.start, begins)

    def text(self, i: int, n: int) -> bytes:
        """Words ``i`` to ``i + n``, joined by spaces."""
        raw = self.data
        return b" ".join(raw[a:b].tobytes() for a, b in zip(self.start[i:i + n].tolist(), self.end[i:i + n].tolist()))

    def runs(self, at: np.ndarray, n: int) -> np.ndarray:
        """Hashes of the ``n`` words from every place in ``at``."""
        out = np.zeros(len(at), np.uint64)
        for i in range(n):
            out = out * _BASE + self.hashes[at + i]
        return _mix(out)


class Search:
    """Patterns of one length, with their shift table and suffix buckets.

    ``starts`` are their first words among the ``words`` of the items, and
    ``owners`` the items they belong to.
    """

    def __init__(self, words: Words, length: int, starts: np.ndarray, owners: np.ndarray):
        self.words, self.length, self.block = words, length, min(2, length)
        last = length - self.block
        self.shift = np.full(1 << _TABLE_BITS, last + 1, np.int32)
        for at in range(last + 1):  # later blocks allow the smaller shifts
            self.shift[self._slots(words, starts + at)] = last - at
        slots, hashes = self._slots(words, starts + last), words.runs(starts, length)
        order = np.lexsort((hashes, slots))
        self.starts, self.owners, self.hashes = starts[order], owners[order], hashes[order]
        self.bucket = np.searchsorted(slots[order], np.arange((1 << _TABLE_BITS) + 1)).astype(np.int32)
        self.known: dict[int, dict[bytes, list[int]]] = {}

    def _slots(self, words: Words, at: np.ndarray) -> np.ndarray:
        """Place in the tables of the block that begins at every word in ``at``."""
        h = words.hashes[at]
        if self.block == 2:
            h = _mix(h * _BASE + words.hashes[at + 1])
        return (h >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)

    def _first_equal(self, slots: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """The first pattern of each bucket that has the hash; the bucket's end or a pattern with another hash if none has."""
        low, high = self.bucket[slots].astype(np.int64), self.bucket[slots + 1].astype(np.int64)
        while (open_ := low < high).any():
            middle = (low + high) // 2
            less = open_ & (self.hashes[np.minimum(middle, len(self.hashes) - 1)] < hashes)
            low, high = np.where(less, middle + 1, low), np.where(open_ & ~less, middle, high)
        return low

    def items_at(self, pattern: int, text: bytes) -> list[int]:
        """The items that hold ``text``, among the patterns with the hash of ``pattern``, the first of them."""
        if pattern not in self.known:
            found: dict[bytes, list[int]] = defaultdict(list)
            end = pattern
            while end < len(self.hashes) and self.hashes[end] == self.hashes[pattern]:
                owners = found[self.words.text(self.starts[end], self.length)]
                if self.owners[end] not in owners[-1:]:
                    owners.append(int(self.owners[end]))
                end += 1
            self.known[pattern] = dict(found)
        return self.known[pattern].get(text, [])

    def find(self, words: Words) -> list[tuple[int, list[int]]]:
        """``(first word, items)`` of every occurrence; none crosses two texts."""
        begin, end = words.first[:-1], words.first[1:]
        pieces = np.maximum(0, -(-(end - begin - self.length + 1) // PIECE))
        text = np.repeat(np.arange(len(pieces)), pieces)
        nth = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        # ``at`` is the start of the last block of a possible occurrence.
        ahead = self.length - self.block
        at = begin[text] + nth * PIECE + ahead
        stop = np.minimum(at + PIECE, end[text] - self.block + 1)
        found = []
        while len(at):
            slots = self._slots(words, at)
            shift = self.shift[slots]
            there, slots = at[shift == 0] - ahead, slots[shift == 0]
            hashes = words.runs(there, self.length)
            pattern = self._first_equal(slots, hashes)
            equal = (pattern < self.bucket[slots + 1]) & (self.hashes[np.minimum(pattern, len(self.hashes) - 1)] == hashes)
            for i, p in zip(there[equal].tolist(), pattern[equal].tolist()):
                items = self.items_at(p, words.text(i, self.length))
                if items:
                    found.append((i, items))
            at = at + np.maximum(shift, 1)
            left = at < stop
            at, stop = at[left], stop[left]
        return found


def searches(texts: list[bytes], window: int = WINDOW) -> list[Search]:
    """One search for each pattern length; items shorter than ``window`` are a pattern of their own."""
    words = Words(texts)
    held = np.diff(words.first)
    out = []
    for length in np.unique(np.minimum(held, window)).tolist():
        if length:
            mine = np.flatnonzero(np.minimum(held, window) == length)
            runs = held[mine] - length + 1
            first = np.repeat(words.first[mine] - np.cumsum(runs) + runs, runs) + np.arange(runs.sum())
            out.append(Search(words, length, first, np.repeat(mine, runs)))
    return out


def _merge(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], b))
        else:
            out.append((a, b))
    return out


_SPANS = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))


def _search_pass(df: DataFrame, items: list[tuple[object, bytes]], text: str, window: int, keep: bool) -> DataFrame:
    names = [str(i) for i, _ in items]

    def make():
        tables = searches([t for _, t in items], window)

        def work(texts):
            words = Words(texts)
            spans: list[list] = [[] for _ in texts]
            hit: list[set] = [set() for _ in texts]
            for table in tables:
                for at, owners in table.find(words):
                    k = int(np.searchsorted(words.first, at, "right")) - 1
                    at -= int(words.first[k])
                    spans[k].append((at, at + table.length))
                    hit[k].update(owners)
            merged = [[{"start": a, "end": b} for a, b in _merge(s)] for s in spans]
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            return [
                pa.array(np.diff(words.first), pa.int64()),
                pa.array(merged, kind),
                pa.array([sorted({names[i] for i in h}) for h in hit], pa.list_(pa.string())),
            ]

        return work

    fields = [T.StructField("n_words", T.LongType()), T.StructField("spans", _SPANS), T.StructField("items", T.ArrayType(T.StringType()))]
    return map_texts(df, text, fields, make, keep)


def _merged(spans: Column) -> Column:
    """Spans of different passes may overlap: walk them in order and join what touches."""
    return F.aggregate(
        F.array_sort(spans), F.array().cast(_SPANS),
        lambda out, s: F.when(
            (F.size(out) > 0) & (s["start"] <= F.element_at(out, -1)["end"]),
            F.concat(
                F.slice(out, 1, F.size(out) - 1),
                F.array(F.struct(F.element_at(out, -1)["start"].alias("start"),
                                 F.greatest(F.element_at(out, -1)["end"], s["end"]).alias("end"))),
            ),
        ).otherwise(F.concat(out, F.array(s))),
    )


def find_items(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text",
    window: int = WINDOW, pass_bytes: int = PASS_BYTES, keep_text: bool = False,
) -> DataFrame:
    """``docs`` with the benchmark items that occur in ``text`` in its place, or beside it.

    Adds ``n_words``, ``spans`` (word positions covered by occurrences, merged)
    and ``items`` (their ids as sorted strings), in place of columns with these
    names.  Null texts have no words; items without words occur nowhere;
    repeated items count once.  Items with the same id act as one item with
    several texts.
    """
    items = benchmark.select(F.col(item).alias("i"), F.col(item_text).cast("binary").alias("t")).dropna().distinct()
    size = items.agg(F.sum(F.length("t"))).first()[0] or 0
    passes = max(1, -(-size // pass_bytes))
    if passes == 1:
        return _search_pass(docs, [(r.i, bytes(r.t)) for r in items.collect()], text, window, keep_text)
    items = materialize(items.withColumn("k", F.pmod(F.xxhash64("i", "t"), F.lit(passes))), "benchmark")
    rows = materialize(numbered(docs).withColumn("row", F.monotonically_increasing_id()), "searched")
    texts, found = rows.select("row", F.col(number_of(docs, text)).alias("text")), None
    for k in range(passes):  # only what is found is kept of a pass
        part = [(r.i, bytes(r.t)) for r in items.filter(F.col("k") == k).select("i", "t").collect()]
        one = _search_pass(texts, part, "text", window, False)
        found = found.unionByName(one.filter(F.size("spans") > 0)) if k else one
    every = found.groupBy("row").agg(F.max("n_words").alias("n"), F.flatten(F.collect_list("spans")).alias("s"), F.flatten(F.collect_list("items")).alias("i"))
    joined = rows.join(every, "row")
    made = {"n_words": F.col("n"), "spans": _merged(F.col("s")), "items": F.array_sort(F.array_distinct("i"))}
    others = [c for c in docs.columns if c not in made and (keep_text or c != text)]
    return joined.select(*[F.col(number_of(docs, c)).alias(c) for c in others], *[c.alias(name) for name, c in made.items()])


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document are words of benchmark items, and which items."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_items(docs, read_table(spark, folder, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents in which no benchmark item occurs, unchanged, whatever their columns are called.

    A null text holds no item and stays; repeated rows all stay or all go.
    """
    found = find_items(numbered(docs), benchmark, number_of(docs, "text"), keep_text=True)
    return renamed_as(found.filter(F.size("spans") == 0), docs)
