"""Uploaded CSV files, stored as raw lines, parsed into records and cells.

Input ``upload_lines(upload_id, line_no, raw binary)``: a file is its distinct
lines in ``line_no`` order, each followed by a line feed.  Lines arrive in any
order and one file may hold a large share of all lines, so nothing here
orders a whole file in one task:

1. Encoding per file: UTF-8 when every line is valid UTF-8, else Latin-1
   (a multi-byte sequence never spans a line feed, so lines can be checked
   independently, as one aggregate).
2. Lines are put in order once, in blocks of ``line_block`` line numbers.  Each is
   written with its text and with the characters and the lines with text up to
   it in its block; the totals of earlier blocks are a small table.
3. Dialect per file from its first ``dialect_sample_chars`` characters.
4. Where no line of a file can leave a quoted field open, every line with text is a
   record, and step 2 has its number.
5. In other files the state at the end of every line is computed for both
   possible start states (outside / inside a quoted field) with a regular
   expression.  Composing those transitions along the file is a running
   aggregate (last line that resets the state, plus the parity of lines that
   flip it), again blocked.  A line that starts outside quotes and is not blank
   starts a record; only lines of multi-line records are grouped by record.
6. Fields are split at the delimiter; only records that hold a quote need a
   dialect-specific pattern and are unquoted.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablescope.functions import values as V
from tablescope.operators.ordered import running
from tablescope.operators.stage import materialize
from tablescope.options import DEFAULT, MISSING_TOKENS, ProfileOptions

DELIMITERS = (",", "\t", ";", "|")  # tie order when two delimiters score the same
QUOTES = ('"', "'")


def _esc(ch: str) -> str:
    return {"\t": r"\t", "|": r"\|", "'": "'", '"': '"', ",": ",", ";": ";"}[ch]


def _field(d: str, q: str) -> str:
    d, q = _esc(d), _esc(q)
    quoted = f"{q}[^{q}]*+(?:{q}{q}[^{q}]*+)*+{q}[^{d}]*+"
    plain = f"[^{q}{d}][^{d}]*+"
    return f"(?:{quoted}|{plain}|)"


def _ends_outside(d: str, q: str) -> str:
    """A line that starts outside quotes and ends outside them."""
    f = _field(d, q)
    return rf"\A(?:{f}{_esc(d)})*+{f}\z"


def _ends_outside_from_inside(d: str, q: str) -> str:
    """A line that starts inside a quoted field and ends outside quotes."""
    f = _field(d, q)
    dq, qq = _esc(d), _esc(q)
    return rf"\A[^{qq}]*+(?:{qq}{qq}[^{qq}]*+)*+{qq}[^{dq}]*+(?:{dq}{f})*+\z"


def _split_pattern(d: str, q: str) -> str:
    dq, qq = _esc(d), _esc(q)
    return rf"{dq}({qq}[^{qq}]*+(?:{qq}{qq}[^{qq}]*+)*+{qq}[^{dq}]*+|{qq}(?s:.*+)|[^{dq}]*+)"


def _by_dialect(build) -> Column:
    """CASE over the 8 dialects, each branch with literal patterns."""
    expr = None
    for d in DELIMITERS:
        for q in QUOTES:
            cond = (F.col("delimiter") == d) & (F.col("quote") == q)
            expr = F.when(cond, build(d, q)) if expr is None else expr.when(cond, build(d, q))
    return expr


def encodings(lines: DataFrame, uploads: DataFrame | None = None) -> DataFrame:
    """upload_id, encoding: 'utf-8' when every line decodes strictly, else 'latin-1'."""
    valid = lines.groupBy("upload_id").agg(
        F.bool_and(F.is_valid_utf8(F.col("raw").cast("string"))).alias("ok")
    )
    ids = lines.select("upload_id")
    if uploads is not None:
        ids = ids.unionByName(uploads.select("upload_id"))
    ids = ids.distinct()
    return ids.join(valid, "upload_id", "left").select(
        "upload_id", F.when(F.col("ok") == F.lit(False), F.lit("latin-1")).otherwise(F.lit("utf-8")).alias("encoding")
    )


def text_lines(upload_lines: DataFrame, enc: DataFrame, block: int = DEFAULT.line_block) -> DataFrame:
    """upload_id, line_no, text, blank, block, chars, filled: each line once, decoded with its file's encoding.

    ``chars`` and ``filled`` count the characters (line feeds included) and the
    lines with text from the start of the line's block to its end.  Repeated
    deliveries of a line are copies, which meet in its block."""
    text = F.when(F.col("encoding") == "latin-1", F.decode("raw", "ISO-8859-1")).otherwise(F.col("raw").cast("string"))  # valid UTF-8 is text as it is
    found = upload_lines.join(enc, "upload_id").select(
        "upload_id", "line_no", text.alias("text"), F.floor(F.col("line_no") / block).alias("block"))
    w = Window.partitionBy("upload_id", "block").orderBy("line_no")
    once = found.withColumn("_copy", F.lag("line_no").over(w).eqNullSafe(F.col("line_no"))).filter("not _copy").drop("_copy")
    once = once.withColumn("blank", F.col("text").isin("", "\r", "\r\r"))
    so_far = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return once.select(
        "*", F.sum(F.length("text") + 1).over(so_far).alias("chars"), F.sum((~F.col("blank")).cast("long")).over(so_far).alias("filled"))


def line_blocks(lines: DataFrame) -> DataFrame:
    """upload_id, block, chars_before, filled_before: what the earlier blocks of a file hold."""
    totals = lines.groupBy("upload_id", "block").agg(F.max("chars").alias("chars"), F.max("filled").alias("filled"))
    earlier = Window.partitionBy("upload_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    return totals.select("upload_id", "block", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("chars", "filled")])


def _quoted_field(q: str) -> str:
    """A quoted field of a line whose delimiter isn't known yet.

    It opens at the line's start or after any candidate and closes before any
    candidate or the line's end; other quotes inside it are text."""
    edge, q = "[" + "".join(map(_esc, DELIMITERS)) + "]", _esc(q)
    close = rf"(?={edge}|\r?\z)"
    return rf"(?:\A|(?<={edge})){q}[^{q}]*+(?:{q}(?!{edge}|\r?\z){q}?+[^{q}]*+)*+{q}{close}"


def _times(text: Column, ch: str) -> Column:
    """How often an ASCII character occurs."""
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(ch), F.lit("")))


def dialects(lines: DataFrame, blocks: DataFrame, options: ProfileOptions = DEFAULT) -> DataFrame:
    """upload_id, delimiter, quote for every file that has lines.

    Sample: the whole lines within the first ``dialect_sample_chars`` characters
    of each file, leaving out those with an odd number of either quote.  The
    quote is the single quote when sample fields are wrapped in it but none in
    the double quote.  Every candidate is counted outside fields in that quote;
    it qualifies when one nonzero per-line count is shared by 90% of sample
    lines.  The largest share wins, ties in the order , TAB ; |.

    Lines are counted by how often they hold each candidate, outside fields in
    either quote; all else follows from these counts.
    """
    end = options.dialect_sample_chars + 1
    text = F.col("text")
    sample = lines.filter(F.col("chars") <= end).join(blocks.filter(F.col("chars_before") < end), ["upload_id", "block"])
    sample = sample.filter(F.col("chars_before") + F.col("chars") <= end)
    for q in QUOTES:
        sample = sample.filter(_times(text, q) % 2 == 0)
    names = ("double", "single")

    def held_by(line: Column) -> Column:
        return F.array(*[_times(line, d) for d in DELIMITERS])

    shapes = sample.select(
        "upload_id", *[(text.contains(q) & text.rlike(_quoted_field(q))).alias(n) for q, n in zip(QUOTES, names)],
        held_by(text).alias("plain"),
        *[F.when(text.contains(q), F.regexp_replace("text", _quoted_field(q), "")).alias(f"outside_{n}") for q, n in zip(QUOTES, names)],
    ).select("upload_id", *names, *[
        F.when(F.col(f"outside_{n}").isNotNull(), held_by(F.col(f"outside_{n}"))).otherwise(F.col("plain")).alias(f"by_{n}") for n in names])
    shapes = materialize(shapes.groupBy(*shapes.columns).agg(F.count(F.lit(1)).alias("n")), "line_shapes")
    per_file = shapes.groupBy("upload_id").agg(F.sum("n").alias("n_lines"), *[F.bool_or(n).alias(n) for n in names])
    quote = F.when(F.col("single") & ~F.col("double"), F.lit("'")).otherwise(F.lit('"'))
    per_file = per_file.select("upload_id", "n_lines", quote.alias("quote"))
    held = F.when(F.col("quote") == "'", F.col("by_single")).otherwise(F.col("by_double"))
    counts = shapes.join(per_file, "upload_id").select("upload_id", "n_lines", "n", F.posexplode(held).alias("pref", "cnt"))
    votes = (
        counts.filter(F.col("cnt") > 0)
        .groupBy("upload_id", "n_lines", "pref", "cnt")
        .agg((F.sum("n") / F.col("n_lines")).alias("share"))
        .filter(F.col("share") >= 0.9)
    )
    best = votes.groupBy("upload_id").agg(F.min(F.struct(-F.col("share"), F.col("pref")))["pref"].alias("pref"))
    out = blocks.select("upload_id").distinct().join(per_file, "upload_id", "left").join(best, "upload_id", "left")
    return out.select(
        "upload_id",
        F.coalesce(F.get(F.array(*map(F.lit, DELIMITERS)), F.col("pref")), F.lit(",")).alias("delimiter"),
        F.when(F.col("pref").isNotNull(), F.col("quote")).otherwise(F.lit('"')).alias("quote"),
    )


class ParsedUploads:
    """Uploaded files, parsed as far as is asked for.

    Each stage is worked out when it is first used, and written to the session's
    checkpoint folder where later ones read it more than once.  The lines are
    shuffled once, to put them in order; after that only files with quoted fields
    that may span lines need more than their small tables.  Headers split the first
    record of each file.  Only ``records`` splits every record, and writes the result."""

    def __init__(self, upload_lines: DataFrame, uploads: DataFrame | None = None, options: ProfileOptions = DEFAULT):
        self._given, self._uploads, self._options = upload_lines.select("upload_id", "line_no", "raw"), uploads, options

    @cached_property
    def encodings(self) -> DataFrame:
        """upload_id, encoding."""
        return materialize(encodings(self._given, self._uploads), "encodings")

    @cached_property
    def lines(self) -> DataFrame:
        """Every line once, as ``text_lines``."""
        return materialize(text_lines(self._given, self.encodings, self._options.line_block), "lines")

    @cached_property
    def _blocks(self) -> DataFrame:
        return materialize(line_blocks(self.lines), "line_blocks")

    @cached_property
    def dialects(self) -> DataFrame:
        """upload_id, delimiter, quote."""
        return materialize(dialects(self.lines, self._blocks, self._options), "dialects")

    @cached_property
    def _open_files(self) -> DataFrame:
        """upload_id of the files in which a line may leave a quoted field open."""
        quoted = self.lines.filter(F.col("text").contains('"') | F.col("text").contains("'")).join(self.dialects, "upload_id")
        return materialize(quoted.filter(~ends_outside()).select("upload_id").distinct(), "open_files")

    @cached_property
    def _open_lines(self) -> DataFrame:
        """``record_lines`` of those files."""
        text = self.lines.join(self._open_files, "upload_id", "left_semi").select("upload_id", "line_no", "text", "blank")
        return materialize(line_states(text, self.dialects, self._options.line_block), "record_lines")

    @cached_property
    def _plain_lines(self) -> DataFrame:
        """``record_lines`` of all other files, with their text."""
        plain = self.lines.filter("not blank").join(self._open_files, "upload_id", "left_anti").join(self._blocks, ["upload_id", "block"])
        return plain.select("upload_id", "line_no", (F.col("filled_before") + F.col("filled") - 1).alias("record_no"),
                            F.lit(True).alias("is_start"), F.lit(False).alias("end_inside"), "text")

    @property
    def record_lines(self) -> DataFrame:
        """upload_id, line_no, record_no (0 = header), is_start, end_inside for every line of a record."""
        return self._plain_lines.drop("text").unionByName(self._open_lines)

    @cached_property
    def record_starts(self) -> DataFrame:
        """upload_id, record_no, first_line_no."""
        return self.record_lines.filter("is_start").select("upload_id", "record_no", F.col("line_no").alias("first_line_no"))

    def _split(self, wanted: str = "true") -> DataFrame:
        """The records that the lines ``wanted`` make up, with their fields."""
        t = self.lines.select("upload_id", "line_no", "text").join(self._open_lines.filter(wanted), ["upload_id", "line_no"])
        one_line = F.col("is_start") & ~F.col("end_inside")
        single = self._plain_lines.filter(wanted).unionByName(t.filter(one_line)).select(
            "upload_id", "record_no", F.col("line_no").alias("first_line_no"), F.col("text").alias("record")
        )
        in_order = F.array_sort(F.collect_list(F.struct("line_no", "text")))
        multi = t.filter(~one_line).groupBy("upload_id", "record_no").agg(
            F.min("line_no").alias("first_line_no"), F.array_join(F.transform(in_order, lambda x: x["text"]), "\n").alias("record"))
        recs = single.unionByName(multi).join(self.dialects, "upload_id")
        record = F.col("record")
        recs = recs.withColumn("record", F.when(record.endswith("\r"), F.regexp_replace(record, "\r\\z", "")).otherwise(record))
        return recs.select("upload_id", "record_no", "first_line_no", split_fields(record).alias("fields")).withColumn("n_fields", F.size("fields"))

    @cached_property
    def records(self) -> DataFrame:
        """upload_id, record_no (0 = header), first_line_no, fields (unquoted texts), n_fields."""
        return materialize(self._split(), "records")

    @cached_property
    def headers(self) -> DataFrame:
        """upload_id, raw_names, names (unique, resolved), n_cols."""
        first = self.records.filter("record_no = 0") if "records" in self.__dict__ else self._split("record_no = 0")
        return materialize(first.select(
            "upload_id", F.col("fields").alias("raw_names"), resolve_names(F.col("fields")).alias("names"), F.col("n_fields").alias("n_cols"),
        ), "headers")


def _unquote(f: Column, q: str) -> Column:
    qq = _esc(q)
    full = rf"(?s)\A{qq}([^{qq}]*+(?:{qq}{qq}[^{qq}]*+)*+){qq}(.*)\z"
    open_ = rf"(?s)\A{qq}(.*)\z"
    body = F.regexp_extract(f, full, 1)
    rest = F.regexp_extract(f, full, 2)
    return (
        F.when(~f.startswith(q), f)
        .when(f.rlike(full), F.concat(F.replace(body, F.lit(q + q), F.lit(q)), rest))
        .otherwise(F.replace(F.regexp_extract(f, open_, 1), F.lit(q + q), F.lit(q)))
    )


def split_fields(record: Column) -> Column:
    """Fields of a record text under the row's ``delimiter`` and ``quote``."""
    quoted = _by_dialect(
        lambda d, q: F.transform(
            F.regexp_extract_all(F.concat(F.lit(d), record), F.lit(_split_pattern(d, q)), 1),
            lambda f: _unquote(f, q),
        )
    )
    delimiter = F.when(F.col("delimiter") == "|", F.lit(r"\|")).otherwise(F.col("delimiter"))
    return F.when(F.contains(record, F.col("quote")), quoted).otherwise(F.split(record, delimiter))


def resolve_names(raw: Column) -> Column:
    """Unique column names: empty -> 'Unnamed: <ordinal>'; a name used by an
    earlier column gets '.<k>' with the smallest free k (case counts)."""

    def step(acc, x):
        name = x["name"]
        i = x["i"]
        cands = F.transform(F.sequence(F.lit(1), F.size(acc) + 1), lambda k: F.concat(name, F.lit("."), k.cast("string")))
        free = F.filter(cands, lambda c: ~F.array_contains(acc, c))
        chosen = (
            F.when(name == "", F.concat(F.lit("Unnamed: "), i.cast("string")))
            .when(F.array_contains(acc, name), free[0])
            .otherwise(name)
        )
        return F.concat(acc, F.array(chosen))

    indexed = F.transform(raw, lambda n, i: F.struct(n.alias("name"), i.alias("i")))
    return F.aggregate(indexed, F.array().cast("array<string>"), step)


def ends_outside() -> Column:
    """Whether a line that starts outside quotes ends outside them."""
    return ~F.contains(F.col("text"), F.col("quote")) | _by_dialect(lambda d, q: F.col("text").rlike(_ends_outside(d, q)))


def line_states(text: DataFrame, dia: DataFrame, block: int = DEFAULT.line_block) -> DataFrame:
    """upload_id, line_no, record_no, is_start, end_inside for every line that
    belongs to a record (blank lines outside quotes are dropped), from distinct
    lines (upload_id, line_no, text, blank).

    Each line maps the state at its start (outside or inside a quoted field)
    to the state at its end.  Lines whose end state does not depend on the
    start "reset" it; the others keep or flip it.  The state before line j is
    (g of the last reset before j + flips before j) mod 2, where a reset's g
    is (its end state + flips before it) mod 2, starting outside quotes.
    """
    t = text.join(dia, "upload_id")
    from_inside = F.contains(F.col("text"), F.col("quote")) & _by_dialect(lambda d, q: F.col("text").rlike(_ends_outside_from_inside(d, q)))
    q = materialize(t.select(
        "upload_id", "line_no", F.when(ends_outside(), 0).otherwise(1).alias("f_out"), F.when(from_inside, 0).otherwise(1).alias("f_in"), "blank",
    ), "line_moves")
    is_reset = F.col("f_out") == F.col("f_in")
    flip = ((F.col("f_out") == 1) & (F.col("f_in") == 0)).cast("long")
    q = materialize(running(q, ["upload_id"], "line_no", sums={"flips": flip}, block=block), "line_flips")
    g = (F.col("f_out") + F.col("flips_before")) % 2
    q = running(q, ["upload_id"], "line_no", maxes={"reset": F.when(is_reset, F.struct(F.col("line_no"), g.alias("g")))},
                block=block)
    inside = ((F.coalesce(F.col("reset_before")["g"], F.lit(0)) + F.col("flips_before")) % 2) == 1
    q = q.withColumn("inside", inside)
    end_inside = F.when(is_reset, F.col("f_out") == 1).otherwise(
        F.when(F.col("inside"), F.col("f_in") == 1).otherwise(F.col("f_out") == 1)
    )
    q = q.withColumn("end_inside", end_inside).select("upload_id", "line_no", "blank", "inside", "end_inside")
    q = q.withColumn("is_start", ~F.col("inside") & ~F.col("blank")).filter(F.col("is_start") | F.col("inside"))
    r = running(materialize(q, "line_states"), ["upload_id"], "line_no", sums={"starts": F.col("is_start").cast("long")}, block=block)
    return r.select(
        "upload_id", "line_no", (F.col("starts_before") + F.col("is_start").cast("long") - 1).alias("record_no"),
        "is_start", "end_inside",
    )


def parse_uploads(upload_lines: DataFrame, uploads: DataFrame | None = None, options: ProfileOptions = DEFAULT) -> ParsedUploads:
    """The given files; nothing is read before a part of the result is used."""
    return ParsedUploads(upload_lines, uploads, options)


def cells(parsed: ParsedUploads) -> DataFrame:
    """upload_id, record_no, ordinal, column_name, cell: one row per data
    record and header column; fields past the header are not returned and
    missing trailing fields are NULL."""
    r = parsed.records.filter(F.col("record_no") >= 1).join(parsed.headers, "upload_id")
    return r.select(
        "upload_id", "record_no",
        F.posexplode(F.col("names")).alias("ordinal", "column_name"),
        "fields",
    ).select(
        "upload_id", "record_no", F.col("ordinal").cast("int").alias("ordinal"), "column_name",
        F.try_element_at(F.col("fields"), F.col("ordinal") + 1).alias("cell"),
    )


def is_missing_cell(cell: Column) -> Column:
    return cell.isNull() | cell.isin(*MISSING_TOKENS)


def column_types(cell_df: DataFrame, headers: DataFrame) -> DataFrame:
    """upload_id, ordinal, column_name, inferred_type, n_missing for every header column."""
    c = F.col("cell")
    present = ~is_missing_cell(c)
    agg = cell_df.groupBy("upload_id", "ordinal").agg(
        F.sum(F.when(present, 0).otherwise(1)).alias("n_missing"),
        F.sum(present.cast("int")).alias("n_present"),
        F.bool_and(F.when(present, c.rlike(V.INTEGER_PATTERN))).alias("all_int"),
        F.bool_and(F.when(present, c.rlike(V.NUMBER_PATTERN))).alias("all_num"),
        F.bool_and(F.when(present, V.is_boolean_token(c))).alias("all_bool"),
    )
    cols = headers.select("upload_id", F.posexplode("names").alias("ordinal", "column_name"))
    out = cols.join(agg, ["upload_id", "ordinal"], "left")
    n_present = F.coalesce(F.col("n_present"), F.lit(0))
    typ = (
        F.when(n_present == 0, F.lit("double"))
        .when(F.col("all_int"), F.lit("bigint"))
        .when(F.col("all_num"), F.lit("double"))
        .when(F.col("all_bool"), F.lit("boolean"))
        .otherwise(F.lit("string"))
    )
    return out.select(
        "upload_id", F.col("ordinal").cast("int").alias("ordinal"), "column_name", typ.alias("inferred_type"),
        F.coalesce(F.col("n_missing"), F.lit(0)).cast("bigint").alias("n_missing"),
    )
