"""A plain-Python reader of uploaded files, written independently of the
Spark parser: decode, sniff the dialect, then walk the text one character at
a time.  Used only to check the distributed parser on small inputs."""

from __future__ import annotations

import re
from collections import Counter

MISSING = {"", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null", "None", "NaN", "nan",
           "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"}
DELIMS = [",", "\t", ";", "|"]


def file_bytes(rows):
    """rows: (line_no, raw bytes); repeated rows count once."""
    seen = {}
    for ln, raw in rows:
        seen[ln] = bytes(raw)
    return [(ln, seen[ln]) for ln in sorted(seen)]


def decode(lines):
    data = b"".join(raw + b"\n" for _, raw in lines)
    try:
        return data.decode("utf-8"), "utf-8"
    except UnicodeDecodeError:
        return data.decode("latin-1"), "latin-1"


def sniff(text, limit=50000):
    lines, pos = [], 0
    for line in text.split("\n")[:-1]:
        if pos + len(line) <= limit and pos < limit:
            lines.append(line)
        pos += len(line) + 1
    lines = [l for l in lines if l.count('"') % 2 == 0 and l.count("'") % 2 == 0]
    if not lines:
        return ",", '"'

    def outside(line, q):
        """The line without its fields in quote q, and how many there are."""
        line, out, i, n = line.removesuffix("\r"), [], 0, 0
        while i < len(line):
            end = None
            if line[i] == q and (i == 0 or line[i - 1] in DELIMS):
                j = i + 1
                while j < len(line) and end is None:
                    if line[j] == q and (j + 1 == len(line) or line[j + 1] in DELIMS):
                        end = j + 1
                    elif line[j] == q and line[j + 1] == q:
                        j += 1
                    j += 1
            if end is None:
                out.append(line[i])
                i += 1
            else:
                i, n = end, n + 1
        return "".join(out), n

    found = {q: any(outside(l, q)[1] for l in lines) for q in "\"'"}
    quote = "'" if found["'"] and not found['"'] else '"'
    best = None
    for pref, d in enumerate(DELIMS):
        counts = Counter(outside(l, quote)[0].count(d) for l in lines)
        nz = [(k, c) for c, k in counts.items() if c > 0]
        if not nz:
            continue
        share = max(nz)[0] / len(lines)
        if share >= 0.9 and (best is None or share > best[0]):
            best = (share, d)
    if best is None:
        return ",", '"'
    return best[1], quote


def records(text, d, q):
    """List of (fields, start line index) in file order."""
    out, i, n, line = [], 0, len(text), 0
    while i < n:
        if text[i] == "\n" or (text[i] == "\r" and i + 1 < n and text[i + 1] == "\n"):
            i += 2 if text[i] == "\r" else 1
            line += 1
            continue
        start_line = line
        fields, ended = [], False
        while not ended:
            buf = []
            if i < n and text[i] == q:
                i += 1
                while i < n:
                    if text[i] == q:
                        if i + 1 < n and text[i + 1] == q:
                            buf.append(q)
                            i += 2
                            continue
                        i += 1
                        break
                    if text[i] == "\n":
                        line += 1
                    buf.append(text[i])
                    i += 1
            while i < n and text[i] not in (d, "\n"):
                buf.append(text[i])
                i += 1
            if i < n and text[i] == d:
                fields.append("".join(buf))
                i += 1
                continue
            f = "".join(buf)
            if f.endswith("\r"):
                f = f[:-1]
            fields.append(f)
            ended = True
            if i < n:
                i += 1
                line += 1
        out.append((fields, start_line))
    return out


def names(header):
    out = []
    for i, h in enumerate(header):
        if h == "":
            out.append(f"Unnamed: {i}")
        elif h in out:
            k = 1
            while f"{h}.{k}" in out:
                k += 1
            out.append(f"{h}.{k}")
        else:
            out.append(h)
    return out


def parse(rows):
    lines = file_bytes(rows)
    text, enc = decode(lines)
    d, q = sniff(text)
    recs = records(text, d, q)
    line_nos = [ln for ln, _ in lines]
    return enc, d, q, [(f, line_nos[s]) for f, s in recs]


def infer_type(cells):
    vals = [c for c in cells if c is not None and c not in MISSING]
    if not vals:
        return "double"
    if all(re.fullmatch(r"[+-]?\d+", v) for v in vals):
        return "bigint"
    if all(re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", v) for v in vals):
        return "double"
    if all(v in ("True", "False", "TRUE", "FALSE", "true", "false") for v in vals):
        return "boolean"
    return "string"
