"""SimHash fingerprints of documents and the groups of near-duplicates they form.

Fingerprints of 64 bits that differ in at most ``distance`` bits agree in at
least ``8 - distance`` of their eight bytes.  An inverted index lists every
fingerprint under each choice of one position fewer, with the bytes found there.
For fingerprints that meet in a list the bytes they share in all positions are
tallied: pairs below the guaranteed number are dropped, the others verified by
counting their differing bits.

Equal fingerprints count as one throughout, and a list yields just enough links
to connect its members, never all their pairs, so that thousands of copies cost
no more than their number.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescope.llm.batches import map_texts, number_of, numbered, renamed_as
from tablescope.llm.components import components
from tablescope.operators.stage import materialize
from tablescope.sources.tables import read_table

#: Words in a shingle, and the most bits in which linked fingerprints differ.
SHINGLE, DISTANCE = 4, 4
SEED = 42
#: Shingles whose bits are counted at a time.
_BLOCK = 1 << 15


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """The SimHash of a text; 0 for a text without words.

    Words are what white space separates, with A-Z in lower case; a text
    shorter than a shingle is one shingle.
    """
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    last = ends[shingle - 1:] - 1 if len(words) > shingle else ends[-1:] - 1
    first = np.concatenate([[0], ends])[: len(last)]
    hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in zip(first.tolist(), last.tolist())], np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), _BLOCK):
        part = hashes[i:i + _BLOCK].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, text: str = "text", out: str = "fingerprint", shingle: int = SHINGLE) -> DataFrame:
    """``docs`` with the 64-bit SimHash of ``text``, as a long, in its place.  Null texts have no words."""

    def make():
        return lambda texts: [pa.array(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))]

    return map_texts(docs, text, [T.StructField(out, T.LongType())], make)


def _near(one: np.uint64, others: np.ndarray, distance: int) -> np.ndarray:
    """Which of ``others`` share enough positional bytes with ``one`` and differ in ``distance`` bits at most."""
    differing = others ^ one
    shared = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
    near = shared >= 8 - distance
    near[near] = np.bitwise_count(differing[near]) <= distance
    return near


def connect(members: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect whatever members are connected by links of ``distance`` bits at most."""
    links, left = [], members
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            one = reached.pop()
            near = _near(one, left, distance)
            if near.any():
                found = left[near]
                links += [(one, other) for other in found]
                reached.extend(found)
                left = left[~near]
    return links


def _links(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Links from lists that arrive sorted by their key; a list may span batches."""
    keys, members = np.empty(0, np.int64), np.empty(0, np.uint64)

    def found(keys, members):
        edges = np.flatnonzero(np.diff(keys)) + 1
        begin, end = np.concatenate([[0], edges]), np.concatenate([edges, [len(keys)]])
        several = end - begin > 1
        links = [x for a, b in zip(begin[several], end[several]) for x in connect(members[a:b], distance)]
        ends = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(ends[:, 0].copy()), pa.array(ends[:, 1].copy())], names=["a", "b"])

    for batch in batches:
        keys = np.concatenate([keys, batch.column(0).to_numpy()])
        members = np.concatenate([members, batch.column(1).to_numpy().view(np.uint64)])
        last = np.searchsorted(keys, keys[-1]) if len(keys) else 0
        if last:
            yield found(keys[:last], members[:last])
            keys, members = keys[last:], members[last:]
    if len(keys):
        yield found(keys, members)


def near_links(prints: DataFrame, fingerprint: str = "fingerprint", distance: int = DISTANCE) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints within ``distance`` bits, directly or by way of others."""
    if not 0 <= distance < 8:
        raise ValueError("distance must be below 8: fingerprints have eight bytes")
    one = F.col(fingerprint)
    masks = [sum(0xFF << 8 * p for p in chosen) for chosen in combinations(range(8), max(1, 7 - distance))]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    lists = F.array(*[F.xxhash64(F.lit(k), one.bitwiseAND(F.lit(m))) for k, m in enumerate(signed)])
    index = prints.select(one).distinct().select(F.explode(lists).alias("k"), one.alias("f"))
    dealt = index.repartition("k").sortWithinPartitions("k")
    return dealt.mapInArrow(lambda batches: _links(batches, distance), "a long, b long").distinct()


def near_duplicates(
    docs: DataFrame, text: str = "text", key: str = "doc_id", shingle: int = SHINGLE, distance: int = DISTANCE
) -> DataFrame:
    """Per document its ``key``, ``fingerprint`` and ``component_id``: the smallest key in its group of near-duplicates.

    Repeated rows stay repeated.  A row with a null key takes the component of
    its fingerprint, which is null if no row there has a key.
    """
    found = _grouped(docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")), shingle, distance)
    return found.select(F.col("_key").alias(key), F.col("f").alias("fingerprint"), "component_id")


def _grouped(rows: DataFrame, shingle: int, distance: int) -> DataFrame:
    """``rows`` with their fingerprint f, the root of their group and its component_id in place of ``_text``."""
    prints = materialize(fingerprints(rows, "_text", "f", shingle), "prints")
    least = prints.groupBy("f").agg(F.min("_key").alias("least"))
    roots = components(near_links(prints, "f", distance)).withColumnRenamed("node", "f")
    rooted = materialize(least.join(roots, "f", "left").withColumn("root", F.coalesce("root", "f")), "groups")
    groups = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    return prints.join(rooted.join(groups, "root").select("f", "root", "component_id"), "f")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint, in hexadecimal digits, and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """The document with the smallest key of every near-duplicate group, unchanged; the others go.

    Where rows of one group repeat that key, the one with the smallest hash of
    its columns stays; rows of other groups stay beside it.  Rows without a key
    can't be told apart and all stay.
    """
    rows = numbered(docs)
    own, words = number_of(docs, key), number_of(docs, text)
    hashed = [f.name for f in rows.schema if "map<" not in f.dataType.simpleString()]
    keyed = rows.filter(F.col(own).isNotNull()).withColumn("row", F.xxhash64(*hashed))
    grouped = _grouped(keyed.select(F.col(own).alias("_key"), "row", F.col(words).alias("_text")), shingle, distance)
    first = grouped.groupBy("root").agg(F.min(F.struct("_key", "row")).alias("m"))
    kept = keyed.join(first.select(F.col("m._key").alias(own), "m.row"), [own, "row"], "left_semi").dropDuplicates([own, "row"])
    return renamed_as(kept.drop("row").unionByName(rows.filter(F.col(own).isNull())), docs)
