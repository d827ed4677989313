"""Byte-pair encoding and decoding of a text column.

The ranks of all adjacent pairs of a word lie in the leaves of a segment tree.
Its root names the leftmost pair of lowest rank; merging that pair changes at
most three leaves, each in logarithmic time, so that even a word of a hundred
thousand letters is encoded quickly.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescope.llm.batches import map_texts
from tablescope.sources.tables import read_table

#: Words whose ids a worker remembers before it starts afresh.
MEMORY = 300_000
_LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+").fullmatch
_NONE = 1 << 62
_PLACE = (1 << 32) - 1


class Codec:
    """A tokenizer file of the ``tokenizers`` library: its own normalizer and
    word splitter, with the merges done here."""

    def __init__(self, definition: str):
        import regex
        from tokenizers import Tokenizer

        spec = json.loads(definition)
        model = spec["model"]
        if model["type"] != "BPE" or spec.get("decoder") or spec.get("post_processor"):
            raise ValueError("only BPE files without decoder and post-processor are supported")
        library = Tokenizer.from_str(definition)
        self.normalizer, self.splitter = library.normalizer, library.pre_tokenizer
        self.suffix = model.get("end_of_word_suffix") or ""
        self.vocab: dict[str, int] = model["vocab"]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        ids = self.vocab
        self.merges = {(ids[a], ids[b]): (rank << 32, ids[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names = {i: t for t, i in chain(ids.items(), self.special.items())}
        longest_first = sorted(self.special, key=len, reverse=True)
        self.find_special = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if self.special else None
        letters = [c for c in map(chr, range(192, 256)) if c.isalpha()]
        self.spelled = {ord(c): "".join(self._split(c)) for c in letters if c.islower()}
        self.lowers = self._split("Aé") == ["a" + self.spelled[ord("é")]] and self._split("a.") == ["a", "."]
        self.seen: dict[str, tuple[int, ...]] = {}
        self.seen_words: dict[str, tuple[int, ...]] = {}

    def merge(self, word: str) -> tuple[int, ...]:
        """The ids of one word of the splitter."""
        parts = [*word[:-1], word[-1] + self.suffix]
        ids = [self.vocab[p] for p in parts if p in self.vocab]
        n = len(ids)
        if n < 2:
            return tuple(ids)
        merges = self.merges
        leaves = 1 << (n - 2).bit_length() if n > 2 else 1
        tree = [_NONE] * (2 * leaves)
        for i in range(n - 1):
            found = merges.get((ids[i], ids[i + 1]))
            if found:
                tree[leaves + i] = found[0] | i
        for p in range(leaves - 1, 0, -1):
            a, b = tree[2 * p], tree[2 * p + 1]
            tree[p] = a if a < b else b
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))

        get = merges.get
        while tree[1] != _NONE:
            i = tree[1] & _PLACE
            j, h = after[i], before[i]
            left = ids[i] = get((ids[i], ids[j]))[1]
            ids[j] = -1
            k = after[i] = after[j]
            found = None
            if k < n:
                before[k] = i
                found = get((left, ids[k]))
            changed = [(i, found[0] | i if found else _NONE)]
            if j < n - 1:
                changed.append((j, _NONE))
            if h >= 0:
                found = get((ids[h], left))
                changed.append((h, found[0] | h if found else _NONE))
            for p, value in changed:
                p += leaves
                if tree[p] == value:
                    continue
                tree[p] = value
                while p > 1:
                    beside = tree[p ^ 1]
                    p >>= 1
                    if beside < value:
                        value = beside
                    if tree[p] == value:
                        break
                    tree[p] = value
        return tuple(i for i in ids if i >= 0)

    def _split(self, chunk: str) -> list[str]:
        return [w for w, _ in self.splitter.pre_tokenize_str(self.normalizer.normalize_str(chunk))]

    def _chunk(self, chunk: str) -> tuple[int, ...]:
        ids: list[int] = []
        words = self.seen_words
        # Most chunks are western European letters with a comma or stop, or without; these need no general splitter.
        end = chunk[-1] if chunk[-1] in ".," else ""
        start = chunk[:-1] if end else chunk
        plain = _LETTERS(start) and self.lowers
        for word in (start.lower().translate(self.spelled), end) if plain else self._split(chunk):
            if word:
                got = words.get(word)
                if got is None:
                    got = self.merge(word)
                    if len(word) <= 64:
                        if len(words) >= MEMORY:
                            words.clear()
                        words[word] = got
                ids.extend(got)
        return tuple(ids)

    def _plain(self, text: str) -> list[int]:
        # Words never hold white space, so texts are cut at the common kinds of it first.
        seen, out = self.seen, []
        for chunk in text.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" "):
            got = seen.get(chunk)
            if got is None:
                got = self._chunk(chunk) if chunk else ()
                if len(chunk) <= 64:
                    if len(seen) >= MEMORY:
                        seen.clear()
                    seen[chunk] = got
            out.extend(got)
        return out

    def encode(self, text: str) -> list[int]:
        """Ids of a text; the strings of special tokens in it become these tokens."""
        if not self.find_special or not any(s in text for s in self.special):
            return self._plain(text)
        out: list[int] = []
        for part in self.find_special.split(text):
            out.extend([self.special[part]] if part in self.special else self._plain(part))
        return out

    def decode(self, ids) -> str:
        """Tokens joined by spaces, as the library does for a file without decoder."""
        return " ".join(map(self.names.__getitem__, ids))


@lru_cache(maxsize=2)
def codec(definition: str) -> Codec:
    return Codec(definition)


def encode(df: DataFrame, definition: str, text: str = "text", ids: str = "ids", decoded: str | None = None) -> DataFrame:
    """``df`` with the token ids of ``text`` in its place and, if ``decoded``
    names a column, the ids decoded again.

    ``definition`` is the content of a tokenizer file.  Null and empty texts have no ids.
    """
    fields = [T.StructField(ids, T.ArrayType(T.IntegerType(), False))]
    if decoded:
        fields.append(T.StructField(decoded, T.StringType()))

    def make():
        c = codec(definition)

        def work(texts):
            got = [np.array(c.encode(t.decode("utf-8", "replace")), np.int32) for t in texts]
            ends = np.cumsum([0, *map(len, got)], dtype=np.int32)
            item = pa.field("element", pa.int32(), nullable=False)
            made = [pa.ListArray.from_arrays(ends, np.concatenate(got) if got else np.empty(0, np.int32), type=pa.list_(item))]
            return made + [pa.array([c.decode(g.tolist()) for g in got], pa.string())] if decoded else made

        return work

    return map_texts(df, text, fields, make)


def read_definition(path: str | None = None) -> str:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def document_token_ids(docs: DataFrame, definition: str) -> DataFrame:
    """Per document the number of tokens and digests of its ids and of the decoded text."""
    coded = encode(docs.select("doc_id", "text"), definition, decoded="decoded")
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_encoding(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Encode and decode every document; see ``document_token_ids``."""
    return document_token_ids(read_table(spark, folder, "documents"), read_definition(tokenizer))
