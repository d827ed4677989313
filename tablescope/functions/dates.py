"""Date recognition in text: a fixed list of formats, each a full-value pattern
plus a calendar check (a value must name a real date and time)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations, January to December.
MONTHS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")

# (format name, pattern, group order of year, month, day, hour, minute, second).
# M and d take one or two digits; MMM is a month abbreviation in any case.
DATE_FORMATS = (
    ("yyyy-MM-dd", r"\A(\d{4})-(\d{2})-(\d{2})\z", ("y", "m", "d")),
    ("yyyy-MM-dd HH:mm:ss", r"\A(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})\z", ("y", "m", "d", "H", "M", "S")),
    ("yyyy/M/d", r"\A(\d{4})/(\d{1,2})/(\d{1,2})\z", ("y", "m", "d")),
    ("M/d/yyyy", r"\A(\d{1,2})/(\d{1,2})/(\d{4})\z", ("m", "d", "y")),
    ("d/M/yyyy", r"\A(\d{1,2})/(\d{1,2})/(\d{4})\z", ("d", "m", "y")),
    ("d.M.yyyy", r"\A(\d{1,2})\.(\d{1,2})\.(\d{4})\z", ("d", "m", "y")),
    ("MMM d, yyyy", r"\A([A-Za-z]{3}) (\d{1,2}), (\d{4})\z", ("b", "d", "y")),
    ("d MMM yyyy", r"\A(\d{1,2}) ([A-Za-z]{3}) (\d{4})\z", ("d", "b", "y")),
)

FORMAT_NAMES = [f[0] for f in DATE_FORMATS]


def read(text: Column, fmt_index: int) -> Column:
    """The date-time that the trimmed text names in the format; NULL if it doesn't match or there is no such time."""
    _, pat, order = DATE_FORMATS[fmt_index]
    t = F.trim(text)
    parts = {name: F.regexp_extract(t, pat, i + 1) for i, name in enumerate(order)}
    if "b" in parts:
        month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.lower(parts["b"]))
    else:
        month = parts["m"].try_cast("int")
    fields = [
        parts["y"].try_cast("int"), month, parts["d"].try_cast("int"),
        parts["H"].try_cast("int") if "H" in parts else F.lit(0),
        parts["M"].try_cast("int") if "M" in parts else F.lit(0),
        parts["S"].try_cast("int") if "S" in parts else F.lit(0),
    ]
    norm = F.format_string("%04d-%02d-%02d %02d:%02d:%02d", *fields)
    return F.when(t.rlike(pat) & (month > 0), F.try_to_timestamp(norm, F.lit("yyyy-MM-dd HH:mm:ss")))


def parses(text: Column, fmt_index: int) -> Column:
    """True when the trimmed text matches the format and is a valid date-time."""
    return read(text, fmt_index).isNotNull()


def read_any(text: Column, fmt: Column) -> Column:
    """The date-time in the format named ``fmt``; if it doesn't parse in it, in the first format in which it does."""
    own = [F.when(fmt == name, read(text, i)) for i, name in enumerate(FORMAT_NAMES)]
    return F.coalesce(*own, *[read(text, i) for i in range(len(FORMAT_NAMES))])
