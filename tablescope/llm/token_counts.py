"""Counting SentencePiece BPE tokens without producing them.

The symbols of a text form a linked list and every adjacent pair that the
vocabulary can join lies in a heap, best piece first.  Each merge removes one
symbol, so the count is the number of initial symbols minus the merges.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from heapq import heapify, heappop, heappush
from operator import add

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescope.llm.batches import map_texts
from tablescope.sources.tables import read_table

#: Words whose counts a worker remembers before it starts afresh.
MEMORY = 500_000
_PLACE = (1 << 32) - 1


def read_vocabulary(path: str) -> tuple[str, ...]:
    """The pieces of a SentencePiece BPE model that texts can produce, best first."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = [
        i for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
    ]
    return tuple(model.id_to_piece(i) for i in sorted(ids, key=lambda i: (-model.get_score(i), i)))


class Counter:
    """Token counts under one vocabulary, remembering the words it has seen."""

    def __init__(self, pieces: tuple[str, ...]):
        self.rank = {p.replace("▁", " "): r for r, p in enumerate(pieces)}
        if any(" " in p.lstrip(" ") for p in self.rank):
            raise ValueError("the vocabulary joins words; texts can't be counted word by word")
        if not {c for p in self.rank for c in p} | set(map(chr, range(32, 127))) <= self.rank.keys():
            raise ValueError("the vocabulary lacks characters of its pieces or of ASCII")
        # No piece holds a line feed, or a space after another character: no merge crosses these places.
        stop = "" if any("\n" in p for p in self.rank) else "\\n"
        self.words = re.compile(f" +[^ {stop}]*|[^ {stop}]+" + (f"|{stop}+" if stop else "")).findall
        self.seen: dict[str, int] = {}

    def count_word(self, word: str) -> int:
        get, n = self.rank.get, len(word)
        part = list(word)
        heap = [r << 32 | i for i, r in enumerate(map(get, map(add, word, word[1:]))) if r is not None]
        total = n if word.isascii() and word.isprintable() else sum(1 if c in self.rank else len(c.encode()) for c in word)
        if not heap:
            return total
        heapify(heap)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while heap:
            best = heappop(heap)
            i = best & _PLACE
            j = after[i]
            if j == n or not part[i]:
                continue
            joined = part[i] + part[j]
            if get(joined) != best >> 32:
                continue  # one side has been merged since
            total -= 1
            part[i], part[j] = joined, ""
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                r = get(joined + part[k])
                if r is not None:
                    heappush(heap, r << 32 | i)
            h = before[i]
            if h >= 0:
                r = get(part[h] + joined)
                if r is not None:
                    heappush(heap, r << 32 | h)
        return total

    def count(self, text: str) -> int:
        if not text:
            return 0
        seen, total = self.seen, 0
        for word in self.words(" " + text.replace("▁", " ")):
            n = seen.get(word)
            if n is None:
                n = self.count_word(word)
                if len(word) <= 64:
                    if len(seen) >= MEMORY:
                        seen.clear()
                    seen[word] = n
            total += n
        return total


@lru_cache(maxsize=2)
def _counter(pieces: tuple[str, ...]) -> Counter:
    return Counter(pieces)


def count_tokens(df: DataFrame, pieces: tuple[str, ...], text: str = "text", out: str = "n_tokens") -> DataFrame:
    """``df`` with the token count of ``text`` in its place.

    No begin or end token is counted.  A null or empty text has 0 tokens; bytes
    that aren't UTF-8 count as the replacement character.
    """

    def make():
        counter = _counter(pieces)
        return lambda texts: [pa.array([counter.count(t.decode("utf-8", "replace")) for t in texts], pa.int64())]

    return map_texts(df, text, [T.StructField(out, T.LongType())], make)


def document_token_counts(spark: SparkSession, folder: str, model: str | None = None, limit: int = 4096) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    pieces = read_vocabulary(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = read_table(spark, folder, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    return count_tokens(docs, pieces).withColumn("over_limit", F.col("n_tokens") > limit)
