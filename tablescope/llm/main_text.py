"""Extracting the main text of web pages with a recurrent block labeller.

A page is read as its blocks: stretches of text between block-level tags, each
with the path of elements around it.  A bidirectional LSTM sees all of them, as
hashed path and word vectors, and labels each block with the whole page in view.

The labeller is trained on a bounded sample of the pages at hand.  Elements that
say what they hold, such as ``article``, ``nav`` or ``class="comments"``, give the
labels.  In training such names are often hidden and known kinds of furniture are
put among the blocks, so that the labeller also learns from text and surroundings.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections.abc import Sequence
from functools import lru_cache
from html import unescape
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescope.llm.batches import map_texts
from tablescope.sources.tables import read_table

#: Pages in the training sample, each whole, and the characters that they may have together.
SAMPLE, SAMPLE_CHARS = 400, 20_000_000
#: Blocks, with padding, that are learned from at a time.
_STEP_BLOCKS = 100_000
_PATHS, _WORDS, _HIDDEN = 128, 32, 16
_SIZE = _PATHS + _WORDS + 4

_TAG = re.compile(r"""<(?:!--.*?(?:-->|\Z)|(/?)([a-zA-Z][^\s/>]*)((?:[^"'>]++|"[^"]*+"|'[^']*+')*+)>|/?[a-zA-Z!?][^>]*+>)""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
#: Elements whose content is no text of the page.
_UNSEEN = frozenset("script style title textarea noscript template iframe svg select".split())
_EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo br cite code data dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_APART = "table td th caption article aside blockquote footer form header main nav section"
#: Elements that may lack an end tag: what such an element ends by beginning, and the elements that it doesn't look beyond.
_ENDS = {name: (old.split(), within.split()) for names, old, within in (
    ("li", "li", f"ul ol menu {_APART}"),
    ("dt dd", "dt dd", f"dl {_APART}"),
    ("td th", "td th caption", "tr table"),
    ("tr", "tr caption colgroup", "table"),
    ("tbody thead tfoot", "tbody thead tfoot tr caption colgroup", "table"),
    ("option", "option", "select datalist optgroup"),
    ("optgroup", "option optgroup", "select datalist"),
) for name in names.split()}
#: Elements that end an open paragraph by beginning, and those that a paragraph's end isn't looked for beyond.
_ENDS_P = frozenset((
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hgroup hr li main menu nav ol p pre search section summary table ul").split())
_HOLDS_P = "td th caption table button object marquee".split()
#: What the element of an end tag isn't looked for beyond: its table for parts of one, nothing for these three, and the cell for all others.
_WITHIN = {**dict.fromkeys("tbody thead tfoot tr td th caption".split(), ("table",)), **dict.fromkeys(("table", "body", "html"), ())}
_CELL = ("td", "th", "caption", "table")
#: How an element is named; what else stands between angle brackets, such as a mail address, is none.
_ELEMENT = re.compile("[a-z][a-z0-9-]*").fullmatch
#: Names of elements, classes and ids that tell what is inside.
_MAIN = frozenset("article main".split())
_FURNITURE = (
    "nav menu navbar breadcrumb header masthead footer copyright aside sidebar widget related form search login newsletter subscribe "
    "notice cookie cookies consent banner popup ad ads advert advertisement sponsored promo comment comments reply replies social share"
).split()
_OTHER = frozenset(_FURNITURE)


class Block(NamedTuple):
    """A text, the names of the elements around it, each once and the innermost last, and the share of it in links."""

    text: str
    path: tuple[str, ...]
    linked: float


def blocks(html: str) -> list[Block]:
    """The text blocks of a page in order; broken markup is read as far as it goes."""
    out: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    places: dict[str, list[int]] = {}
    parts: list[str] = []
    at = in_link = linked = 0
    hidden = None

    def close() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            out.append(Block(text, stack[-1][1] if stack else (), min(1.0, linked / len(text))))
        parts.clear()
        linked = 0

    def last(*names: str) -> int:
        """The place of the innermost open element of these names, or -1."""
        return max((places[n][-1] for n in names if places.get(n)), default=-1)

    def end(place: int) -> None:
        while len(stack) > place:
            places[stack.pop()[0]].pop()

    for m in _TAG.finditer(html):
        if m.start() < at:
            continue
        if m.start() > at and not hidden:
            piece = html[at:m.start()]
            piece = unescape(piece) if "&" in piece else piece
            parts.append(piece)
            linked += len(piece) if in_link else 0
        at, name = m.end(), m[2]
        if not name:
            continue
        name, ends = name.lower(), m[1]
        if name in _UNSEEN:
            if not ends and not m[3].endswith("/"):
                over = re.compile(rf"</{name}\b[^>]*>", re.I).search(html, at)
                at = over.end() if over else len(html)
            continue
        if name == "a":
            in_link = not ends
        if name in _INLINE or not _ELEMENT(name):
            if name == "br":
                parts.append(" ")
            continue
        close()
        if ends:
            place = last(name)
            if place > last(*_WITHIN.get(name, _CELL)):
                end(place)
            continue
        if name in _ENDS_P and (place := last("p")) > last(*_HOLDS_P):
            end(place)
        if name in _ENDS:
            old, within = _ENDS[name]
            beyond = last(*within)
            open_ones = [places[n][bisect(places[n], beyond)] for n in old if places.get(n) and places[n][-1] > beyond]
            if open_ones:
                end(min(open_ones))
        if name in _EMPTY:
            continue
        said = " ".join(_NAMES.findall(m[3])).lower() if m[3] else ""
        own = dict.fromkeys((name, *re.findall(r"[a-z]+", said)))
        around = stack[-1][1] if stack else ()
        places.setdefault(name, []).append(len(stack))
        stack.append((name, (*(n for n in around if n not in own), *own)))
    if at < len(html):
        piece = html[at:]
        parts.append(unescape(piece))
    close()
    return out


def known_label(path: Sequence[str]) -> float | None:
    """1 in an article, 0 in page furniture, by the innermost element that tells; else None."""
    for name in reversed(path):
        if name in _MAIN:
            return 1.0
        if name in _OTHER and not (name == "header" and _MAIN & set(path)):
            return 0.0
    return None


def features(page: Sequence[Block]) -> np.ndarray:
    """A vector for each block: its path and its words, hashed, and its length, links and end."""
    x = np.zeros((len(page), _SIZE), np.float32)
    for row, block in zip(x, page):
        for name in block.path:
            row[crc32(name.encode()) % _PATHS] += 1
        words = [crc32(w) % _WORDS for w in block.text.lower().encode("utf-8", "replace").split()]
        row[_PATHS:_PATHS + _WORDS] = np.bincount(words, minlength=_WORDS) / (1 + len(words)) * 4
        row[-4:] = np.log1p(len(words)) / 3, block.linked, block.text[-1:] in ".!?:;\"'”»", 1
    return x


class Labeller:
    """Two LSTMs, one in each direction, and a logistic unit over both."""

    def __init__(self, weights: Sequence[np.ndarray] | None = None, seed: int = 7):
        r = np.random.default_rng(seed)
        new = lambda *shape: (r.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.weights = list(weights) if weights else [
            *(new(_SIZE + _HIDDEN, 4 * _HIDDEN) for _ in range(2)), new(2 * _HIDDEN + 1, 1)]

    @staticmethod
    def _turned(x: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Each sequence backwards, with its padding still at the end."""
        t = np.arange(x.shape[0])[:, None]
        return np.take_along_axis(x, np.where(t < size, size - 1 - t, t)[..., None], axis=0)

    @staticmethod
    def _run(x: np.ndarray, w: np.ndarray) -> tuple[np.ndarray, list]:
        h = c = np.zeros((x.shape[1], _HIDDEN), np.float32)
        out, kept = np.empty((*x.shape[:2], _HIDDEN), np.float32), []
        given = x @ w[:_SIZE]
        for t in range(len(x)):
            z = given[t] + h @ w[_SIZE:]
            gates, new = 1 / (1 + np.exp(-z[:, : 3 * _HIDDEN])), np.tanh(z[:, 3 * _HIDDEN:])
            i, f, o = np.split(gates, 3, axis=1)
            before, last = c, h
            c = f * c + i * new
            h = o * np.tanh(c)
            out[t] = h
            kept.append((i, f, o, new, before, c, last))
        return out, kept

    @staticmethod
    def _back(x: np.ndarray, w: np.ndarray, kept: list, d_out: np.ndarray) -> np.ndarray:
        grad, dh, dc = np.zeros_like(w), 0, 0
        for t in range(len(x) - 1, -1, -1):
            i, f, o, new, before, c, last = kept[t]
            dh = dh + d_out[t]
            tc = np.tanh(c)
            dc = dc + dh * o * (1 - tc * tc)
            dz = np.concatenate([dc * new * i * (1 - i), dc * before * f * (1 - f), dh * tc * o * (1 - o), dc * i * (1 - new * new)], axis=1)
            grad[:_SIZE] += x[t].T @ dz
            grad[_SIZE:] += last.T @ dz
            dh, dc = dz @ w[_SIZE:].T, dc * f
        return grad

    def _all(self, pages: Sequence[np.ndarray]):
        size = np.array([len(p) for p in pages])
        x = np.zeros((size.max(), len(pages), _SIZE), np.float32)
        for i, p in enumerate(pages):
            x[: len(p), i] = p
        y = self._turned(x, size)
        (a, ka), (b, kb) = self._run(x, self.weights[0]), self._run(y, self.weights[1])
        both = np.concatenate([a, self._turned(b, size), np.ones((*a.shape[:2], 1), np.float32)], axis=2)
        return size, x, y, ka, kb, both, 1 / (1 + np.exp(-np.clip((both @ self.weights[2])[..., 0], -30, 30)))

    def label(self, pages: Sequence[np.ndarray]) -> list[np.ndarray]:
        """The chance of each block to be main text; pages of similar length are read together."""
        out: list[np.ndarray] = [np.empty(0)] * len(pages)
        order = sorted((i for i in range(len(pages)) if len(pages[i])), key=lambda i: len(pages[i]))
        while order:
            n = max(1, min(256, 20_000 // len(pages[order[-1]])))
            group, order = order[-n:], order[:-n]
            found = self._all([pages[i] for i in group])[-1]
            for k, i in enumerate(group):
                out[i] = found[: len(pages[i]), k]
        return out

    def train(self, pages: Sequence[np.ndarray], labels: Sequence[np.ndarray], rate: float = 0.02) -> None:
        """One round of Adam steps; blocks with a label that is not a number don't count."""
        m, v = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        i = step = 0
        while i < len(pages):
            n = 32
            while n > 1 and n * max(map(len, pages[i:i + n])) > _STEP_BLOCKS:
                n //= 2
            part, known_labels = pages[i:i + n], labels[i:i + n]
            i, step = i + n, step + 1
            size, x, y, ka, kb, both, p = self._all(part)
            want = np.full(p.shape, np.nan)
            for k, known in enumerate(known_labels):
                want[: len(known), k] = known
            d = np.nan_to_num(p - want).astype(np.float32)[..., None] / max(1, np.isfinite(want).sum()) * 32
            d_both = d @ self.weights[2][:-1].T
            grads = [
                self._back(x, self.weights[0], ka, d_both[..., :_HIDDEN]),
                self._back(y, self.weights[1], kb, self._turned(np.ascontiguousarray(d_both[..., _HIDDEN:]), size)),
                np.einsum("tbk,tbo->ko", both, d)]
            for k, g in enumerate(grads):
                m[k] = 0.9 * m[k] + 0.1 * g
                v[k] = 0.99 * v[k] + 0.01 * g * g
                self.weights[k] -= (rate * m[k] / (1 - 0.9**step) / (np.sqrt(v[k] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)


def _varied(page: list[Block], texts: list[str], r: np.random.Generator) -> list[tuple[Block, float | None]]:
    """A page for training: names that tell are hidden at random, and furniture is put in."""
    hide_main, hide_other = r.random(2) < (0.4, 0.3)
    kind = ("article", "main", "main")[r.integers(3)]
    out = []
    for b in page:
        label = known_label(b.path)
        names = {**dict.fromkeys(_MAIN, "div" if hide_main else kind), **(dict.fromkeys(_OTHER, "div") if hide_other else {})}
        out.append((b._replace(path=tuple(names.get(n, n) for n in b.path)), label))
    for _ in range(r.integers(0, 3)):
        name = _FURNITURE[r.integers(len(_FURNITURE))]
        at = int(r.integers(len(out) + 1))
        # Furniture in an article too, such as adverts between its paragraphs.
        around = out[at - 1][0].path[:-1] if at and r.random() < 0.5 else ("html", "body")
        few = [Block(texts[r.integers(len(texts))], (*around, "div", name, "p"), 0.0) for _ in range(r.integers(1, 5))]
        out[at:at] = [(b, 0.0) for b in few]
    return out


def train(pages: Sequence[str], rounds: int = 8) -> list[np.ndarray] | None:
    """Weights learned from pages; None if no page tells its main text from the rest."""
    read = [p for p in map(blocks, pages) if {known_label(b.path) for b in p} >= {0.0, 1.0}]
    if not read:
        return None
    texts = [b.text for p in read for b in p if known_label(b.path)]
    r, model = np.random.default_rng(3), Labeller()
    for k in range(rounds):
        made = [_varied(read[i], texts, r) for i in r.permutation(max(len(read), 256)) % len(read)]
        labels = [np.array([np.nan if y is None else y for _, y in p]) for p in made]
        model.train([features([b for b, _ in p]) for p in made], labels, 0.02 / (1 + k / 2))
    return model.weights


def learn(pages: DataFrame, html: str = "html", sample: int = SAMPLE) -> list[np.ndarray] | None:
    """Weights learned from at most ``sample`` whole pages, the same ones whenever it is called.

    Where memory would not hold them all, the longest are left out.
    """
    part = pages.select(F.col(html).alias("h")).dropna().orderBy(F.xxhash64("h")).limit(sample)
    so_far = F.sum(F.length("h")).over(Window.orderBy(F.length("h"), "h").rowsBetween(Window.unboundedPreceding, 0))
    return train([r.h for r in part.withColumn("n", so_far).filter(F.col("n") <= SAMPLE_CHARS).orderBy(F.xxhash64("h")).collect()])


def extract(df: DataFrame, weights: list[np.ndarray] | None, html: str = "html", out: str = "text") -> DataFrame:
    """``df`` with the main text of ``html`` in its place, blocks joined by an empty line.

    Pages without main text, empty and null ones have an empty text.  Without
    weights only blocks in furniture that is named as such are left out.
    """

    def make():
        model = Labeller(weights) if weights else None

        def work(pages):
            read = [blocks(p.decode("utf-8", "replace")) for p in pages]
            if model:
                chances = model.label([features(p) for p in read])
                kept = [[b.text for b, c in zip(p, found) if c >= 0.5] for p, found in zip(read, chances)]
            else:
                kept = [[b.text for b in p if known_label(b.path) != 0] for p in read]
            return [pa.array(["\n\n".join(k) for k in kept], pa.string())]

        return work

    return map_texts(df, html, [T.StructField(out, T.StringType())], make)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return extract(pages, learn(pages)).withColumn("n_chars", F.length("text").cast("long"))
