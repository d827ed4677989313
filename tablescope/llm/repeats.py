"""Removing text that already stands earlier in the corpus, to the byte.

Suffixes of all texts are sorted only as deep as the shortest repeat that
counts, by most-significant-digit radix passes.  What falls into one group after
the last pass are the repeated windows; all but the earliest of a group go.

The first digit is the one Spark deals the work out by.  It must be equal for
equal windows and seldom otherwise: it is the smallest hash of any 32 bytes in
the window, which neighbouring windows mostly share.  A pass over these digits
alone finds the few that occur more than once; only windows with such a digit
are sent on, neighbours together, and sorted by their further digits.

Texts travel in packs of some megabytes, held as compressed Arrow tables.
Windows that repeat within a pack are settled there.  A digit shared by very many
packs no longer deals out a window; a hash of the whole window does.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescope.llm.batches import number_of, numbered, renamed_as, slices
from tablescope.operators.stage import materialize
from tablescope.sources.tables import read_table

#: Bytes of the shortest repeat that is removed.
LENGTH = 100
#: Bytes of text for each group of digits that a task sorts.
GROUP_BYTES = 2 << 20
#: Packs that may share a digit before its windows are dealt out one by one.
CROWDED = 2000
#: Windows handled at a time.
_SLICE = 1 << 18
#: Windows whose bytes are compared at a time.
_COMPARED = 1 << 15
#: Bytes of text in a pack.
PACK_BYTES = 4 << 20

_BASE, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_LAST = np.uint64(2**64 - 1)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(29))


def string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all strings of ``length`` bytes in ``data``, put together from strings half as long, and so on."""
    if len(data) < length:
        return np.empty(0, np.uint64)
    part, n = data.astype(np.uint64) + np.uint64(1), 1  # hashes of strings of n bytes
    out, done = np.zeros(len(data) + 1, np.uint64), 0  # and of those that make up the rest of ``length``
    while True:
        if length & n:
            size = len(data) + 1 - done - n
            out, done = part[:size] * np.uint64(pow(int(_BASE), done, 1 << 64)) + out[n:n + size], done + n
        if done == length:
            return _mix(out)
        part, n = part[:-n] * np.uint64(pow(int(_BASE), n, 1 << 64)) + part[n:], 2 * n


def hashes_at(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hashes of the strings of ``length`` bytes at ``starts``, worked out a slice of ``data`` at a time."""
    out, part = np.zeros(len(starts), np.uint64), starts // _SLICE
    for k in np.unique(part).tolist():
        mine = np.flatnonzero(part == k)
        out[mine] = string_hashes(data[k * _SLICE:(k + 1) * _SLICE + length - 1], length)[starts[mine] - k * _SLICE]
    return out


def _extreme(of: np.ufunc, h: np.ndarray, width: int) -> np.ndarray:
    """``of``, minimum or maximum, over every ``width`` neighbours."""
    n = 1
    while 2 * n <= width:
        h, n = of(h[:-n], h[n:]), 2 * n
    return of(h[: len(h) - width + n], h[width - n:]) if n < width else h


def first_digits(data: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """The first digit of the window at every byte; the largest number where no window fits into the text."""
    gram = max(1, length // 3)
    out = np.full(len(data), _LAST)
    for i in range(0, max(0, len(data) - length + 1), _SLICE):
        part = data[i:i + _SLICE + length - 1]
        found = _extreme(np.minimum, string_hashes(part, gram), length - gram + 1)
        out[i:i + len(found)] = np.minimum(found, _LAST - np.uint64(1))
    begin = np.concatenate([[0], ends[:-1]])
    outside = np.maximum(ends - length + 1, begin)
    edges = np.zeros(len(data) + 1, np.int32)
    np.add.at(edges, outside, 1)
    np.add.at(edges, ends, -1)
    out[np.cumsum(edges[:-1]) > 0] = _LAST
    return out


def _digit_strings(data: np.ndarray, digits: np.ndarray, length: int) -> np.ndarray:
    """The digits, sorted, once for every string that gives a window its digit."""
    gram = max(1, length // 3)
    reach, found = length - gram, []  # a string may give its digit to windows that begin up to ``reach`` bytes before it
    for i in range(0, len(data) - length + 1 + reach if len(data) >= length else 0, _SLICE):
        h = np.minimum(string_hashes(data[i:i + _SLICE + gram - 1], gram), _LAST - np.uint64(1))
        around = digits[max(0, i - reach):i + len(h)]
        around = np.concatenate([np.zeros(len(h) + reach - len(around), np.uint64), np.where(around == _LAST, np.uint64(0), around)])
        found.append(h[_extreme(np.maximum, around, reach + 1) == h])
    return np.sort(np.concatenate(found)) if found else np.empty(0, np.uint64)


def later_copies(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Places in ``starts`` of windows that equal one named before them.

    Each pass sorts by the next digit, half a window, within the groups so far
    and drops windows that are alone in their group.  The digits are hashes, so
    the bytes of neighbours in the last groups are compared.
    """
    left, group = np.arange(len(starts)), np.zeros(len(starts), np.uint64)
    half, order, same = -(-length // 2), np.empty(0, np.int64), np.empty(0, bool)
    for offset in (0, length - half):
        group = _mix(group * _BASE + hashes_at(data, starts[left] + offset, half))
        order = np.argsort(group, kind="stable")
        same = group[order[1:]] == group[order[:-1]]
        if not offset and length > half:
            alone = np.ones(len(left), bool)
            alone[order[1:][same]] = alone[order[:-1][same]] = False
            left, group = left[~alone], group[~alone]
    later = np.flatnonzero(same) + 1
    wrong = later[~_equal(data, starts[left[order[later]]], starts[left[order[later - 1]]], length)]
    if len(wrong):  # different windows in one group: go by their bytes
        mixed = np.flatnonzero(np.isin(group[order], group[order[wrong]]))
        seen: set[bytes] = set()
        for i in mixed.tolist():
            at = int(starts[left[order[i]]])
            window = data[at:at + length].tobytes()
            if i:
                same[i - 1] = window in seen
            seen.add(window)
    return left[order[1:][same]]


def _equal(data: np.ndarray, one: np.ndarray, other: np.ndarray, length: int) -> np.ndarray:
    """Whether the windows at ``one`` and ``other`` have the same bytes."""
    out = np.ones(len(one), bool)
    if len(one):
        windows = np.lib.stride_tricks.sliding_window_view(data, length)
        for i in range(0, len(one), _COMPARED):
            part = slice(i, i + _COMPARED)
            out[part] = (windows[one[part]] == windows[other[part]]).all(axis=1)
    return out


def _runs(joined: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of runs, where ``joined`` says which items belong with the one before."""
    begin = np.flatnonzero(~joined)
    return begin, np.append(begin[1:], len(joined))


def _ranges(begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All numbers of the ranges that begin at ``begin``."""
    total = int(size.sum())
    return np.repeat(begin - np.cumsum(size) + size, size) + np.arange(total)


def _spans(starts: np.ndarray) -> bytes:
    """Sorted window starts as pairs of first and last."""
    begin, end = _runs(np.diff(starts, prepend=-2) == 1)
    return np.column_stack([starts[begin], starts[end - 1]]).astype(np.int32).tobytes() if len(starts) else b""


class Pack:
    """Rows with their texts, as sent between tasks; ordered by key, so that earlier windows come first."""

    def __init__(self, blob: bytes):
        self.rows = pa.ipc.open_stream(blob).read_all().combine_chunks().to_batches()[0]
        text = self.rows.column("_text")
        offsets = np.frombuffer(text.buffers()[1], np.int32)[text.offset: text.offset + len(text) + 1]
        self.data = np.frombuffer(text.buffers()[2] or b"", np.uint8)[offsets[0]: offsets[-1]]
        self.begin, self.end = offsets[:-1] - offsets[0], offsets[1:] - offsets[0]

    @staticmethod
    def make(rows: pa.RecordBatch) -> bytes:
        rows = rows.take(pc.sort_indices(rows.column("_key"), null_placement="at_start"))
        out = pa.BufferOutputStream()
        with pa.ipc.new_stream(out, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as w:
            w.write_batch(rows)
        return out.getvalue().to_pybytes()


_LINES = "digit_group int, pack long, numbers binary"


def _deal(route: np.ndarray, groups: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order by group, and where each group that occurs begins and ends."""
    group = (route % np.uint64(groups)).astype(np.int64)
    order = np.argsort(group, kind="stable")
    begin, end = _runs(np.diff(group[order], prepend=-1) == 0)
    return order, begin, end


def _digits(batches: Iterator[pa.RecordBatch], length: int, groups: int) -> Iterator[pa.RecordBatch]:
    """The digits of each pack, by group; one that occurs again in the pack is named twice."""
    for batch in batches:
        for pack, blob in zip(batch.column("pack").to_pylist(), batch.column("blob")):
            p = Pack(blob.as_buffer())
            d = _digit_strings(p.data, first_digits(p.data, p.end, length), length)
            d = d[np.concatenate([[True, True], d[2:] != d[:-2]])[: len(d)]]
            order, begin, end = _deal(d, groups)
            rows = [(int(d[order[a]] % np.uint64(groups)), pack, d[order[a:b]].tobytes()) for a, b in zip(begin, end)]
            yield _batch(rows, ("digit_group", pa.int32()), ("pack", pa.int64()), ("numbers", pa.binary()))


def _batch(rows: list[tuple], *fields: tuple[str, pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, fields)], names=[n for n, _ in fields])


def _repeated(lines: pa.Table, crowded: int) -> pa.Table:
    """To each pack those of its digits that occur more than once, and of these the crowded ones."""
    held = [np.frombuffer(b.as_buffer(), np.uint64) for b in lines.column("numbers").combine_chunks()]
    digits, counts = np.unique(np.concatenate(held), return_counts=True)
    digits, counts = digits[counts > 1], counts[counts > 1]
    many = digits[counts > crowded]
    rows = []
    for pack, mine in zip(lines.column("pack").to_pylist(), held):
        mine = np.unique(mine)
        known = mine[np.isin(mine, digits, assume_unique=True)]
        if len(known):
            rows.append((pack, known.tobytes(), known[np.isin(known, many, assume_unique=True)].tobytes()))
    return pa.Table.from_batches([_batch(rows, ("pack", pa.int64()), ("digits", pa.binary()), ("many", pa.binary()))])


def _joined(blobs: list | None, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(blobs or []), kind)


#: Windows that stand next to each other: key of their text, its pack, place in the text, place in the pack, number.
_RUN = np.dtype([("key", np.int64), ("pack", np.int64), ("start", np.int64), ("at", np.int32), ("n", np.int32)])


def _windows(batches: Iterator[pa.RecordBatch], length: int, groups: int) -> Iterator[pa.RecordBatch]:
    """The windows of each pack whose digit is repeated, by group, with their bytes; and what repeats within the pack."""
    for batch in batches:
        for row in zip(batch.column("pack").to_pylist(), batch.column("blob"), batch.column("digits").to_pylist(), batch.column("many").to_pylist()):
            pack, p = row[0], Pack(row[1].as_buffer())
            route = first_digits(p.data, p.end, length)
            digits = np.append(np.sort(_joined(row[2], np.uint64)), _LAST)
            at = np.flatnonzero((digits[np.searchsorted(digits, route)] == route) & (route != _LAST))
            again = later_copies(p.data, at, length)
            done, at = np.sort(at[again]), np.delete(at, again)
            route = route[at]
            many = np.isin(route, _joined(row[3], np.uint64))
            if many.any():
                route[many] = hashes_at(p.data, at[many], length)
            begin, end = _runs((np.diff(at, prepend=-2) == 1) & (np.diff(route, prepend=_LAST) == 0))
            text = np.searchsorted(p.end, at[begin], "right")
            keys = pc.fill_null(p.rows.column("_key"), -(2**63)).to_numpy()
            runs = np.zeros(len(begin), _RUN)
            runs["key"], runs["pack"], runs["start"] = keys[text], pack, at[begin] - p.begin[text]
            runs["at"], runs["n"] = at[begin], end - begin
            order, first, last = _deal(route[begin], groups)
            rows = [(pack % groups, pack, b"", b"", _spans(done))] if len(done) else []
            for a, b in zip(first, last):
                part = runs[order[a:b]]
                data = p.data[_ranges(part["at"].astype(np.int64), part["n"] + np.int64(length - 1))]
                rows.append((int(route[begin[order[a]]] % np.uint64(groups)), pack, part.tobytes(), data.tobytes(), b""))
            for i in range(0, len(rows), 200):
                yield _batch(rows[i:i + 200], ("digit_group", pa.int32()), ("pack", pa.int64()), ("runs", pa.binary()), ("data", pa.binary()), ("done", pa.binary()))


def _sorted_out(lines: pa.Table, length: int) -> pa.Table:
    """To each pack the windows of one group that stand earlier elsewhere."""
    lines = lines.combine_chunks()
    out = [(p, d) for p, d in zip(lines.column("pack").to_pylist(), lines.column("done").to_pylist()) if d]
    runs = _joined(lines.column("runs").to_pylist(), _RUN)
    data = _joined(lines.column("data").to_pylist(), np.uint8)
    if len(runs):
        size = runs["n"] + np.int64(length - 1)
        place = np.cumsum(size) - size
        order = np.lexsort((runs["at"], runs["pack"], runs["start"], runs["key"]))
        runs, place = runs[order], place[order]
        n = runs["n"].astype(np.int64)
        again = later_copies(data, _ranges(place, n), length)
        pack, at = np.repeat(runs["pack"], n)[again], _ranges(runs["at"].astype(np.int64), n)[again]
        order = np.lexsort((at, pack))
        pack, at = pack[order], at[order]
        begin, end = _runs(np.diff(pack, prepend=pack[:1] - 1) == 0)
        out += [(int(pack[a]), _spans(at[a:b])) for a, b in zip(begin, end)]
    return pa.Table.from_batches([_batch(out, ("pack", pa.int64()), ("spans", pa.binary()))])


def remove_repeats(
    docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH,
    group_bytes: int = GROUP_BYTES, crowded: int = CROWDED, as_string: bool = False,
) -> DataFrame:
    """``docs`` with ``text`` as bytes, less every byte in a window of ``length`` bytes that also starts earlier.

    Earlier is in a text with a smaller key, or further ahead in the same text.
    Adds ``n_bytes`` and ``spans``: first byte and end of every removed run in
    the UTF-8 text.  With ``as_string`` the text stays a string, and parts of a
    character that a cut leaves behind go with it.  Null texts are empty.  Rows without a key count as the
    earliest; rows that repeat a key keep what repeats in one of them only.
    """
    spark = docs.sparkSession
    others = [c for c in docs.columns if c not in (text, "n_bytes", "spans")]
    kinds = T.StructType([docs.schema[c] for c in others])
    rows = docs.select(
        *[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(others)], F.col(key).cast("long").alias("_key"),
        F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("_text"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for start, n in slices(b.column("_text"), PACK_BYTES):
                part = b.slice(start, n)
                size = pc.sum(pc.binary_length(part.column("_text"))).as_py()
                yield _batch([(size, Pack.make(part))], ("size", pa.int64()), ("blob", pa.binary()))

    packs = rows.mapInArrow(pack, "size long, blob binary").withColumn("pack", F.monotonically_increasing_id())
    packs = materialize(packs, "packs")
    groups = 1 + (packs.agg(F.sum("size")).first()[0] or 0) // group_bytes
    digits = packs.select("pack", "blob").mapInArrow(lambda b: _digits(b, length, groups), _LINES)
    repeated = digits.groupBy("digit_group").applyInArrow(lambda t: _repeated(t, crowded), "pack long, digits binary, many binary")
    of_pack = repeated.groupBy("pack").agg(F.collect_list("digits").alias("digits"), F.collect_list("many").alias("many"))
    windows = packs.select("pack", "blob").join(of_pack, "pack").mapInArrow(
        lambda b: _windows(b, length, groups), "digit_group int, pack long, runs binary, data binary, done binary")
    found = windows.groupBy("digit_group").applyInArrow(lambda t: _sorted_out(t, length), "pack long, spans binary")
    spans = materialize(found.groupBy("pack").agg(F.collect_list("spans").alias("spans")), "spans")

    span = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))
    made = [T.StructField(text, T.StringType() if as_string else T.BinaryType()), T.StructField("n_bytes", T.LongType()), T.StructField("spans", span)]
    names = [*others, *(f.name for f in made)]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for blob, found in zip(b.column("blob"), b.column("spans").to_pylist()):
                p = Pack(blob.as_buffer())
                cover = np.zeros(len(p.data) + 1, np.int32)
                pairs = _joined(found, np.int32).reshape(-1, 2)
                np.add.at(cover, pairs[:, 0], 1)
                np.add.at(cover, pairs[:, 1] + length, -1)
                gone = np.cumsum(cover[:-1]) > 0
                kept, cuts = [], []
                for a, z in zip(p.begin.tolist(), p.end.tolist()):
                    mine = gone[a:z]
                    edges = np.flatnonzero(np.diff(np.concatenate([[False], mine, [False]]).astype(np.int8))).tolist()
                    cuts.append([{"start": x, "end": y} for x, y in zip(edges[::2], edges[1::2])])
                    kept.append(p.data[a:z][~mine].tobytes() if edges else p.data[a:z].tobytes())
                kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
                if as_string:
                    kept = [k.decode("utf-8", "ignore") for k in kept]
                columns = [pa.array(kept, pa.string() if as_string else pa.binary()), pa.array((p.end - p.begin).astype(np.int64)), pa.array(cuts, kind)]
                yield pa.RecordBatch.from_arrays([*p.rows.columns[: len(others)], *columns], names=names)

    return packs.select("pack", "blob").join(spans, "pack", "left").mapInArrow(cut, T.StructType([*kinds, *made]))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands earlier already, and a digest of the rest."""
    found = remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    gone = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id", "n_bytes", gone.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("text", 256).alias("kept_sha256"))


def cut_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and ``n_chars`` counted anew; other columns stay, whatever they are called.

    A null text becomes an empty one.  Of rows that repeat a document, one keeps
    its text.
    """
    text = number_of(docs, "text")
    cut = remove_repeats(numbered(docs), number_of(docs, "doc_id"), text, as_string=True)
    if "n_chars" in docs.columns:
        cut = cut.withColumn(number_of(docs, "n_chars"), F.length(text).cast(docs.schema["n_chars"].dataType))
    return renamed_as(cut, docs)
