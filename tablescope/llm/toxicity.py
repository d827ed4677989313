"""Toxicity of texts by how well two zstandard dictionaries compress them.

One dictionary is made from toxic texts and one from ordinary texts, each of the
strings that set its texts apart.  A window that the first compresses to fewer
bytes than the second has toxic marks in it.  How the savings of a text's
windows make a score between 0 and 1 is fitted on labelled texts that the
dictionaries were not made from.

Both are learned from a bounded sample of labelled rows; every text is scored
whole.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescope.llm.batches import map_texts, number_of, numbered, renamed_as
from tablescope.sources.tables import read_table

#: Labelled texts of either kind that are learned from, each whole, and the characters that they may have together.
SAMPLE, SAMPLE_CHARS = 2000, 8 << 20
#: Bytes of text compressed at a time.
WINDOW = 256
#: Bytes of the strings that dictionaries are made of.
_SHORTEST, _LONGEST = 5, 8
#: A string grows by a byte that this share of its texts have beside it, to at most so many bytes.
_MOST, _WORD = 0.7, 32
#: Begins every window: zstandard stores a short text as it is unless something in it packs well.
_RUN = b"\0" * 32
#: A byte that texts lack, so that no string begins in one mark and ends in the next.
_BETWEEN = b"\0"
#: A string must add this share of its kind's texts; its share of the other kind's counts against it so many times.
_LEAST, _PENALTY = 0.005, 3
#: Standard deviations by which a count is taken to be off.
_DOUBT = 1
#: What a text with a mark still needs of the next one.
_STILL = 0.8


class Model(NamedTuple):
    ordinary: bytes
    toxic: bytes
    weights: tuple[float, ...]


def _strings(text: bytes) -> np.ndarray:
    """All strings of 5 to 8 bytes of a text that lie in a word or begin with the space before it, as numbers."""
    b = np.frombuffer(b" " + text.lower() + b" ", np.uint8)
    spaces = np.concatenate([[0], np.cumsum(b <= 32)])
    found, code = [], np.zeros(len(b), np.uint64)
    for j in range(_LONGEST):
        n = max(0, len(b) - j)
        code = (code[:n] << np.uint64(8)) | b[j:j + n]
        if j + 1 >= _SHORTEST and n:
            found.append(code[spaces[j + 1:j + 1 + n] == spaces[1:1 + n]])
    return np.unique(np.concatenate(found)) if found else np.empty(0, np.uint64)


def _count(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Strings that occur in several texts, with the number of these texts."""
    keys, counts = np.empty(0, np.uint64), np.empty(0, np.int64)
    for i in range(0, len(texts), 250):
        more, n = np.unique(np.concatenate([_strings(t) for t in texts[i:i + 250]]), return_counts=True)
        keys, place = np.unique(np.concatenate([keys, more]), return_inverse=True)
        counts = np.bincount(place, np.concatenate([counts, n]), len(keys)).astype(np.int64)
    return keys[counts > 2], counts[counts > 2]


def _choose(own: Sequence[bytes], other: Sequence[bytes]) -> bytes:
    """Strings that together occur in as many of ``own`` texts as possible, and seldom in ``other``; the best come last.

    They are taken until no other one adds enough.  Parts of one word mark the
    same texts, so a string that overlaps a chosen one is left out.
    """
    keys, counts = _count(own)
    elsewhere = np.zeros(len(keys))
    for text in other:
        there = _strings(text)
        at = np.minimum(np.searchsorted(keys, there), max(0, len(keys) - 1))
        if len(keys):
            elsewhere[at[keys[at] == there]] += 1
    # Few texts prove little: of either count the less favourable end of what chance allows is taken.
    gain = (counts - _DOUBT * np.sqrt(counts)) / max(1, len(own)) - _PENALTY * (elsewhere + _DOUBT * np.sqrt(elsewhere)) / max(1, len(other))
    # What a string adds only shrinks as others are chosen.
    counts, keys, gain = (x[gain > _LEAST] for x in (counts, keys, gain))
    names = [_bytes(k) for k in keys]
    # A compressor finds parts of a string too, so these must set texts apart as well.
    often = dict(zip(names, counts.tolist()))
    gain[[not all(map(often.__contains__, _parts(name))) for name in names]] = -np.inf
    parts: dict[bytes, list[int]] = {}
    for i, name in enumerate(names):
        for part in _parts(name):
            parts.setdefault(part, []).append(i)
    holds = [np.flatnonzero(np.isin(keys, _strings(t), assume_unique=True)).astype(np.int32) for t in own]
    ends = np.cumsum([0, *map(len, holds)])
    held = np.concatenate([*holds, np.empty(0, np.int32)])
    by_key = np.repeat(np.arange(len(own), dtype=np.int32), np.diff(ends))[np.argsort(held, kind="stable")]
    starts = np.cumsum([0, *np.bincount(held, minlength=len(keys))])
    need, out = np.ones(len(own)), []
    while len(keys):
        i = int(gain.argmax())
        if gain[i] <= _LEAST:
            break
        out.append(_extended(names[i], often))
        for text in by_key[starts[i]:starts[i + 1]]:
            gain[holds[text]] -= (1 - _STILL) * need[text] / len(own)
            need[text] *= _STILL
        for part in _parts(out[-1]):
            gain[parts.get(part, [])] = -np.inf
    return _BETWEEN.join(out[::-1])


def _bytes(key: int) -> bytes:
    return int(key).to_bytes(8, "big").lstrip(b"\0")


def _parts(string: bytes) -> set[bytes]:
    """The shortest strings in a string; two strings overlap if they share one."""
    return {string[i:i + _SHORTEST] for i in range(len(string) - _SHORTEST + 1)}


def _extended(string: bytes, often: dict[bytes, int]) -> bytes:
    """A string with the bytes before and after it that most texts with it have there too, up to the whole word."""
    for end in (True, False):
        while len(string) < _WORD:
            known = string[1 - _LONGEST:] if end else string[:_LONGEST - 1]
            longer = [known + bytes([c]) if end else bytes([c]) + known for c in range(1, 256)]
            best = max(longer, key=lambda x: often.get(x, 0))
            new = best[-_SHORTEST:] if end else best[:_SHORTEST]
            if new not in often or often.get(best, 0) < _MOST * often.get(known, 0):
                break
            string = string + best[-1:] if end else best[:1] + string
    return string


def _compressor(dictionary: bytes):
    import zstandard as z

    how = z.ZstdCompressionParameters(
        window_log=15, chain_log=14, hash_log=14, search_log=4, min_match=_SHORTEST, target_length=16,
        strategy=z.STRATEGY_LAZY2, format=z.FORMAT_ZSTD1_MAGICLESS, write_content_size=0, write_checksum=0, write_dict_id=0)
    held = z.ZstdCompressionDict(dictionary.ljust(8), dict_type=z.DICT_TYPE_RAWCONTENT)
    held.precompute_compress(compression_params=how)
    return z.ZstdCompressor(dict_data=held, compression_params=how).compress


class Scorer:
    def __init__(self, model: Model):
        self.packers = [_compressor(d) for d in (b"", model.toxic, model.ordinary)]
        self.weights = np.array(model.weights)

    def features(self, text: bytes) -> tuple[float, ...]:
        """Of the bytes that the toxic dictionary saves in each window: their mean, the most, and the shares of windows with one or more and with two or more."""
        text = text.lower()
        windows = [_RUN + text[i:i + WINDOW] for i in range(0, len(text), WINDOW)] or [_RUN]
        plain, toxic, ordinary = (np.array([len(pack(w)) for w in windows], float) for pack in self.packers)
        saved = np.maximum(np.minimum(plain, ordinary) - toxic, 0)
        return saved.mean(), min(saved.max(), 20.0), (saved > 0).mean(), (saved > 1).mean()

    def score(self, text: bytes) -> float:
        z = self.weights[0] + self.weights[1:] @ np.array(self.features(text))
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2) -> tuple[float, ...]:
    """Weights, the constant first, by Newton's method."""
    scale = x.std(axis=0) + 1e-9
    a = np.column_stack([np.ones(len(x)), x / scale])
    w, keep = np.zeros(a.shape[1]), ridge * len(x) * np.diag([1e-3, *[1e-2] * x.shape[1]])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        w = w - np.linalg.solve(a.T @ (a * (p * (1 - p))[:, None]) + keep + 1e-9 * np.eye(len(w)), a.T @ (p - y) + keep @ w)
    return (float(w[0]), *(w[1:] / scale).tolist())


def train(toxic: Sequence[bytes], ordinary: Sequence[bytes], share: float | None = None) -> Model:
    """Learns from texts of both kinds; every third one fits the score.

    ``share`` is the share of toxic texts to expect.  Without texts of both
    kinds the score is that share for every text.
    """
    toxic, ordinary = list(dict.fromkeys(toxic)), list(dict.fromkeys(ordinary))
    share = len(toxic) / max(1, len(toxic) + len(ordinary)) if share is None else share
    odds = float(np.log(max(share, 1e-6) / max(1 - share, 1e-6)))
    if len(toxic) < 3 or len(ordinary) < 3:
        return Model(b"", b"", (odds, 0.0, 0.0, 0.0, 0.0))
    a, b = ([t for i, t in enumerate(texts) if i % 3] for texts in (toxic, ordinary))
    model = Model(_choose(b, a), _choose(a, b), ())
    scorer = Scorer(model)
    a, b = toxic[::3], ordinary[::3]
    w = _logistic(np.array([scorer.features(t) for t in a + b]), np.repeat([1.0, 0.0], [len(a), len(b)]))
    return model._replace(weights=(w[0] + odds - float(np.log(len(a) / len(b))), *w[1:]))


def learn(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", sample: int = SAMPLE) -> Model:
    """The model of at most ``sample`` labelled documents of either kind, the same ones whenever it is called.

    Texts are learned from whole; where they are so long that memory would not hold them, from fewer."""
    known = labels.filter(F.col(label).isin(0, 1) & F.col(key).isNotNull()).select(F.col(key).alias("k"), F.col(label).alias("y"))
    shares = {r.y: r.n for r in known.groupBy("y").agg(F.count(F.lit(1)).alias("n")).collect()}
    chosen = [known.filter(F.col("y") == y).orderBy(F.xxhash64("k"), "k").limit(sample) for y in (0, 1)]
    texts = docs.select(F.col(key).alias("k"), F.col(text).alias("t")).filter(F.length("t") <= SAMPLE_CHARS)
    rows = texts.join(F.broadcast(chosen[0].unionByName(chosen[1])), "k").orderBy(F.xxhash64("k"), "k", "t")
    kinds, left = ([], []), [SAMPLE_CHARS] * 2
    for r in rows.toLocalIterator():
        if len(r.t) <= left[r.y]:
            left[r.y] -= len(r.t)
            kinds[r.y].append(r.t.encode())
    return train(kinds[1], kinds[0], shares.get(1, 0) / max(1, sum(shares.values())))


@lru_cache(maxsize=2)
def _scorer(model: Model) -> Scorer:
    return Scorer(model)


def score(df: DataFrame, model: Model, text: str = "text", out: str = "score", keep_text: bool = False) -> DataFrame:
    """``df`` with the toxicity of ``text``, 0 to 1, in its place or beside it.  A null text counts as empty."""

    def make():
        s = _scorer(model)
        return lambda texts: [pa.array([s.score(t) for t in texts], pa.float64())]

    return map_texts(df, text, [T.StructField(out, T.DoubleType())], make, keep_text)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of them; ``held_out`` marks the others."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scored = score(docs.select("doc_id", "text"), learn(docs, labels.filter(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents that are not found toxic, unchanged, whatever their columns are called.

    A null text is scored as an empty one; repeated rows all stay or all go.
    """
    scored = score(numbered(docs), learn(docs, labels), number_of(docs, "text"), keep_text=True)
    return renamed_as(scored.filter(F.col("score") < 0.5), docs)
