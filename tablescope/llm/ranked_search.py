"""Ranked lexical search of many items at once, sharing the work they have in common.

The score of a document for an item is the sum of what each term of the item
adds.  Sets of terms that several items hold are therefore found first, pair by
pair: the two terms or sets that most items share become one new set, which may
be part of others.  Each task then works out, for the documents it reads, what
every term adds, sums every shared set once, and combines these sums along the
graph of sets into the scores of all items.  Only the best documents of a task
leave it.

Items are taken in blocks of a bounded number of terms, each of which reads the
documents once, so that neither the driver nor a task ever holds all of them.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescope.llm.batches import map_texts
from tablescope.llm.vectors import best_of
from tablescope.operators.stage import materialize
from tablescope.sources.tables import read_table

#: Terms of all items in a block, repeated where items share them.
BLOCK_TERMS = 100_000
#: Bytes of a text whose words are counted at a time, and numbers held for the documents that a task scores together.
_PIECE, _NUMBERS = 1 << 20, 4 << 20
#: Most widely shared terms of an item among which sets are looked for; this bounds the search for them, not the terms that count.
_MINED = 32
#: Tasks whose best documents are merged before those of all tasks.
_MERGED = 256
#: Letters and digits, A-Z in lower case, and all bytes beyond ASCII stay; any other byte becomes a space.
_PLAIN = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())
_GAP = re.compile(rb"[^0-9A-Za-z\x80-\xff]")


class Graph(NamedTuple):
    """Sets of terms as nodes: terms come first, then each level of sets that join two earlier nodes."""

    levels: list[tuple[np.ndarray, np.ndarray]]
    parts: np.ndarray  # nodes whose sums make up the items, item by item
    starts: np.ndarray  # where in ``parts`` each item begins
    size: int


def term_counts(text: bytes) -> Counter[bytes]:
    """How often each term stands in a text: runs of letters, digits and characters beyond ASCII, A-Z in lower case."""
    found: Counter[bytes] = Counter()
    start = 0
    while start < len(text):
        gap = _GAP.search(text, start + _PIECE)
        end = gap.start() if gap else len(text)
        found.update(text[start:end].translate(_PLAIN).split())
        start = end
    return found


def shared_sets(items: list[list[int]], terms: int) -> Graph:
    """The graph that sums the ``terms`` of every item, none of them empty, with sets that several items hold summed once."""
    left = [set(item) for item in items]
    holders = Counter(t for item in left for t in item)
    mined = [set(sorted((t for t in item if holders[t] > 1), key=lambda t: (-holders[t], t))[:_MINED]) for item in left]
    size, levels = terms, []
    while True:
        pairs = Counter(p for item in mined for p in combinations(sorted(item), 2))
        most = max(pairs.values(), default=0)
        widely = sorted((p for p, n in pairs.items() if n > 1 and 2 * n >= most), key=lambda p: (-pairs[p], p))
        joined: dict[int, tuple[int, int]] = {}
        for a, b in widely:
            if a not in joined and b not in joined:  # sets of one level don't overlap
                joined[a] = joined[b] = (a, b)
        if not joined:
            break
        names = {p: size + i for i, p in enumerate(sorted(set(joined.values())))}
        for item, seen in zip(left, mined):
            for a, b in {joined[t] for t in seen if t in joined}:
                if a in seen and b in seen:
                    for held in (item, seen):
                        held -= {a, b}
                        held.add(names[a, b])
        levels.append(tuple(np.array(side) for side in zip(*names)))
        size += len(names)
    lengths = [len(item) for item in left]
    return Graph(levels, np.array([t for item in left for t in sorted(item)]), np.cumsum([0, *lengths[:-1]]), size)


def item_scores(graph: Graph, terms: np.ndarray, places: np.ndarray, added: np.ndarray, documents: int) -> np.ndarray:
    """Scores, items by documents, where term ``terms[i]`` adds ``added[i]`` to document ``places[i]``."""
    sums = np.zeros((graph.size, documents), np.int64)
    sums[terms, places] = added
    at = graph.size - sum(len(a) for a, _ in graph.levels)
    for a, b in graph.levels:
        np.add(sums[a], sums[b], out=sums[at:at + len(a)])
        at += len(a)
    return np.add.reduceat(sums[graph.parts], graph.starts, axis=0)


def _search(graph: Graph, ids: pa.Array, weights: np.ndarray, documents: int, words: int, k: int):
    """A function over batches of (doc, n, terms, times) that returns the best documents of every item."""
    together = max(1, _NUMBERS // (graph.size + len(graph.parts)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = (np.empty(0, np.int64),) * 3
        floor = np.ones(len(ids), np.int64)  # what a document must reach to count
        for batch in batches:
            for at in range(0, len(batch), together):
                part = batch.slice(at, together)
                doc, n = part.column(0).to_numpy(), part.column(1).to_numpy()
                held = np.diff(part.column(2).offsets.to_numpy())
                places = np.repeat(np.arange(len(part)), held)
                terms, times = (part.column(c).flatten().to_numpy().astype(np.int64) for c in (2, 3))
                damping = np.array([10 + 90 * int(x) * documents // words for x in n], np.int64)
                added = weights[terms] * (1_000_000_000 * times // (1000 * times + 8 * damping[places]))
                scores = item_scores(graph, terms, places, added, len(part))
                item, place = np.nonzero(scores >= floor[:, None])
                if len(item):
                    new = (item, doc[place], scores[item, place])
                    best = best_of(*(np.concatenate(x) for x in zip(best, new)), k)
                    full = np.flatnonzero(np.bincount(best[0], minlength=len(ids)) == k)
                    floor[full] = best[2][np.searchsorted(best[0], full, "right") - 1]
        yield pa.RecordBatch.from_arrays([ids.take(pa.array(best[0])), *map(pa.array, best[1:])], names=["item", "doc", "score"])

    return run


def _item_terms(items: DataFrame, item: str, text: str) -> DataFrame:
    """``(item, term)`` once for every term of an item."""

    def make():
        return lambda texts: [pa.array([list(term_counts(t)) for t in texts], pa.list_(pa.binary()))]

    rows = items.select(F.col(f"`{item}`").alias("item"), F.col(f"`{text}`").alias("text")).filter("item is not null")
    listed = map_texts(rows, "text", [T.StructField("terms", T.ArrayType(T.BinaryType()))], make)
    return listed.select("item", F.explode("terms").alias("term")).distinct()


def _occurrences(docs: DataFrame, known: dict[bytes, int]) -> DataFrame:
    """``(doc, n, terms, times)``: the number of all terms of each document, and which ``known`` ones stand in it how often."""

    def count(texts: list[bytes]) -> list[pa.Array]:
        n, terms, times = [], [], []
        for text in texts:
            found = term_counts(text)
            n.append(found.total())
            held = [(known[t], c) for t, c in found.items() if t in known]
            terms.append([t for t, _ in held])
            times.append([c for _, c in held])
        return [pa.array(n, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int32()))]

    whole = T.ArrayType(T.IntegerType(), False)
    return map_texts(docs, "text", [T.StructField("n", T.LongType()), T.StructField("terms", whole), T.StructField("times", whole)], lambda: count)


def ranked_documents(
    docs: DataFrame, items: DataFrame, k: int = 10, key: str = "doc_id", text: str = "text",
    item: str = "item_id", item_text: str = "text", block_terms: int = BLOCK_TERMS,
) -> DataFrame:
    """``(item, rank, key, score)``: the ``k`` documents that fit each item best, among those sharing a term with it.

    A term counts for more the fewer documents hold it, and less the more often
    it already stands in a document or the longer that document is.  All
    arithmetic is in whole numbers, so equal scores are exactly equal; they rank
    by the smaller key.  Rows that repeat an item's id make up one item with the
    terms of all; a term that an item repeats counts once.  Rows that repeat a
    document are documents of their own.  Null texts have no terms.  Items
    without an id are left out; documents without a key, a whole number, count
    in the statistics but aren't returned.
    """
    spark = docs.sparkSession
    asked = materialize(_item_terms(items, item, item_text), "item-terms")
    blocks = -(-asked.count() // block_terms)
    texts = docs.select(F.col(f"`{key}`").cast("long").alias("doc"), F.col(f"`{text}`").alias("text"))
    made = T.StructType([asked.schema["item"], T.StructField("doc", T.LongType()), T.StructField("score", T.LongType())])
    found = spark.createDataFrame([], made)
    for block in range(blocks):
        part = asked.filter(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).orderBy("item", "term").toArrow().combine_chunks()
        if not len(part):
            continue
        ids = part.column("item").combine_chunks().dictionary_encode()
        ids = ids.chunk(0) if isinstance(ids, pa.ChunkedArray) else ids
        known = {t: i for i, t in enumerate(sorted(set(part.column("term").to_pylist())))}
        held: list[list[int]] = [[] for _ in ids.dictionary]
        for i, t in zip(ids.indices.to_pylist(), part.column("term").to_pylist()):
            held[i].append(known[t])
        rows = materialize(_occurrences(texts, known), "occurrences")
        documents, words = rows.filter("n > 0").agg(F.count(F.lit(1)), F.sum("n")).first()
        if not documents:
            break
        weights = np.zeros(len(known), np.int64)
        for t, n in rows.select(F.explode("terms").alias("t")).groupBy("t").count().toArrow().to_pandas().itertuples(index=False):
            weights[t] = math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1)))
        search = _search(shared_sets(held, len(known)), ids.dictionary, weights, documents, words, k)
        found = found.unionByName(rows.filter("doc is not null and size(terms) > 0").mapInArrow(search, made))
    for group in (["item", "tasks"], ["item"]):  # an item's best documents of very many tasks are merged in two steps
        if "tasks" in group:
            found = found.withColumn("tasks", F.floor(F.spark_partition_id() / _MERGED))
        ranked = F.row_number().over(Window.partitionBy(*group).orderBy(F.desc("score"), "doc"))
        found = found.withColumn("rank", ranked).filter(F.col("rank") <= k)
    return found.select(F.col("item").alias(item), "rank", F.col("doc").alias(key), "score")


def benchmark_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that fit every benchmark item best."""
    return ranked_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
