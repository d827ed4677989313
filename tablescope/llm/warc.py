"""Writing pages as WARC archives and reading them back.

A page becomes a ``response`` record that holds an HTTP message in chunked
transfer coding; equal pages become ``revisit`` records that refer to one of
them.  Long messages are cut into segments: the record itself and numbered
``continuation`` records that name it as their origin.  The reader groups
segments by origin, puts them in order, checks the total length and undoes the
chunked framing.

Spark's text source writes and reads the archives.  It parts them where a record's
first words stand; a record in which they occur again is put together by its
length, and the writer never produces them inside a record.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.operators.stage import materialize, scratch_path
from tablescope.sources.tables import read_table

#: Bytes of an HTTP message in one record, and of content in one chunk.
SEGMENT, CHUNK = 32 << 10, 8 << 10
#: Shorter payloads are stored again rather than referred to.
REVISIT_FROM = 1000

_VERSION, _END, _MARK = b"WARC/1.1", b"\r\n\r\n", b"WARC/1."
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_SAME = b"http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def chunked(content: bytes, size: int = CHUNK) -> bytes:
    """``content`` in chunked transfer coding, cut also within what would read as the start of a record."""
    cuts = {*range(0, len(content), size), len(content)}
    at = content.find(_MARK)
    while at >= 0:
        cuts.add(at + 4)
        at = content.find(_MARK, at + 1)
    places = sorted(cuts)
    parts = (b"%x\r\n%b\r\n" % (b - a, content[a:b]) for a, b in zip(places, places[1:]))
    return b"".join(parts) + b"0\r\n\r\n"


def dechunked(body: bytes) -> bytes:
    """The content of a chunked body; chunk extensions and trailers are skipped."""
    out, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(out)
        at = end + 2
        if body[at + size:at + size + 2] != b"\r\n":
            raise ValueError("a chunk is shorter or longer than its size says")
        out.append(body[at:at + size])
        at += size + 2


def payload(message: bytes) -> bytes:
    """The content of an HTTP message."""
    head, _, body = message.partition(_END)
    fields = head.lower().split(b"\r\n")[1:]
    coding = [f.split(b":", 1)[1].strip() for f in fields if f.startswith(b"transfer-encoding:")]
    return dechunked(body) if coding and coding[-1].endswith(b"chunked") else body


def _record(fields: list[tuple[bytes, object]], block: bytes) -> bytes:
    lines = [_VERSION, *(b"%b: %b" % (k, v if isinstance(v, bytes) else str(v).encode()) for k, v in fields if v is not None)]
    return b"\r\n".join([*lines, b"Content-Length: %d" % len(block)]) + _END + block


def _identifier(key: int | None, digest: str) -> bytes:
    """The same for the same page and content, so that a repeated write makes the same archive."""
    x = f"{(key or 0) & (1 << 64) - 1:016x}{digest[:16]}"
    return f"<urn:uuid:{x[:8]}-{x[8:12]}-{x[12:16]}-{x[16:20]}-{x[20:]}>".encode()


def page_records(key: int | None, url: str | None, html: bytes, digest: str, response: int | None, segment: int = SEGMENT) -> Iterator[bytes]:
    """The records of a page, without the line that ends each."""
    # A url that can't stand in a header line is left out.
    uri = url.encode() if url and url.isprintable() else None
    own = _identifier(key, digest)
    common = [(b"WARC-Record-ID", own), (b"WARC-Target-URI", uri), (b"X-Page-ID", key), (b"WARC-Payload-Digest", f"sha1:{digest}")]
    if response is not None and response != key:
        refers = [(b"WARC-Refers-To", _identifier(response, digest)), (b"WARC-Profile", _SAME)]
        yield _record([(b"WARC-Type", b"revisit"), *common, *refers], _HTTP)
        return
    message = _HTTP + chunked(html)
    parts = [message[i:i + segment] for i in range(0, len(message), segment)]
    yield _record([(b"WARC-Type", b"response"), *common, (b"WARC-Segment-Number", 1 if len(parts) > 1 else None)], parts[0])
    for n, part in enumerate(parts[1:], 2):
        total = len(message) if n == len(parts) else None
        follow = _identifier(key, f"{n:08x}{digest[8:]}")
        origin = [(b"WARC-Segment-Origin-ID", own), (b"WARC-Segment-Number", n), (b"WARC-Segment-Total-Length", total)]
        yield _record([(b"WARC-Type", b"continuation"), (b"WARC-Record-ID", follow), *origin], part)


def write_archives(
    pages: DataFrame, path: str, key: str = "page_id", url: str = "url", html: str = "html",
    revisit_from: int = REVISIT_FROM, segment: int = SEGMENT, compression: str = "gzip",
) -> None:
    """Writes all pages to archives in the new folder ``path``.

    Of pages with equal content of ``revisit_from`` bytes or more, that with the
    largest key is the response that the others refer to.  Null content is empty.
    """
    body = F.coalesce(F.col(html).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(key).cast("long").alias("key"), F.col(url).alias("url"), body.alias("body")).withColumn("digest", F.sha1("body"))
    least = rows.filter(F.length("body") >= revisit_from).groupBy("digest").agg(F.max("key").alias("response"), F.count(F.lit(1)).alias("n"))
    marked = rows.join(least.filter("n > 1").drop("n"), "digest", "left").select("key", "url", "body", "digest", "response")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 500):
                rows = zip(*(c.to_pylist() for c in batch.slice(i, 500).columns))
                yield pa.RecordBatch.from_arrays([pa.array([x for r in rows for x in page_records(*r, segment)], pa.binary())], names=["value"])

    records = marked.mapInArrow(run, "value binary").select(F.col("value").cast("string"))
    records.write.text(path, compression=compression, lineSep=_END.decode())


def _parsed(pieces: Iterator[bytes]) -> Iterator[tuple[dict[bytes, bytes], bytes]]:
    """Header fields and block of every record, from what stands between first words."""
    for piece in pieces:
        if not piece.strip():
            continue

        def more() -> bytes:
            following = next(pieces, None)
            if following is None:
                raise ValueError(f"a record is shorter than its length says: {piece[:200]!r}")
            return _MARK + following

        while _END not in piece:
            piece += more()
        head, _, block = piece.partition(_END)
        fields = {k.lower(): v.strip() for k, _, v in (f.partition(b":") for f in head.split(b"\r\n")[1:])}
        size = int(fields[b"content-length"])
        while len(block) < size:
            block += more()
        yield fields, block[:size]


_PAGE = "record_id string, record_type string, page_id long, url string, refers_to string, digest string, payload binary"


def _page(fields: dict[bytes, bytes], message: bytes) -> tuple:
    text = [fields[k].decode() if k in fields else None for k in (b"warc-record-id", b"warc-type", b"x-page-id", b"warc-target-uri", b"warc-refers-to", b"warc-payload-digest")]
    text[2] = None if text[2] is None else int(text[2])
    return (*text, payload(message))


def _table(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * len(schema), schema)], schema=schema)


_PAGES = pa.schema([
    ("record_id", pa.string()), ("record_type", pa.string()), ("page_id", pa.int64()), ("url", pa.string()),
    ("refers_to", pa.string()), ("digest", pa.string()), ("payload", pa.binary())])
_PARTS = pa.schema([("origin", pa.string()), ("n", pa.int32()), ("total", pa.int64()), ("head", pa.binary()), ("block", pa.binary())])


def _join_segments(parts: pa.Table) -> pa.Table:
    """The page of one group of segments, once for every copy of its first record."""
    by_number: dict[int, list[dict]] = {}
    for row in parts.to_pylist():
        by_number.setdefault(row["n"], []).append(row)
    ordered = [by_number[n][0] for n in sorted(by_number)]
    message = b"".join(r["block"] for r in ordered)
    if sorted(by_number) != list(range(1, len(by_number) + 1)) or ordered[-1]["total"] != len(message):
        raise ValueError(f"segments of {ordered[0]['origin']} are missing")
    fields = dict(f.split(b": ", 1) for f in ordered[0]["head"].split(b"\r\n"))
    return pa.Table.from_batches([_table([_page(fields, message)] * len(by_number[1]), _PAGES)])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """``(record_id, record_type, page_id, url, refers_to, digest, payload)`` of every response and revisit in ``path``.

    ``payload`` is the decoded content; a revisit has none of its own.  Missing
    segments and wrong lengths are errors.
    """
    lines = spark.read.text(path, lineSep=_MARK.decode()).select(F.col("value").cast("binary"))

    def read(segmented: bool, schema: pa.Schema):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows, size = [], 0
            for fields, block in _parsed(x for b in batches for i in range(0, len(b), 500) for x in b.column(0).slice(i, 500).to_pylist()):
                number = fields.get(b"warc-segment-number")
                if (number is not None) != segmented:
                    continue
                if segmented:
                    origin = fields.get(b"warc-segment-origin-id", fields[b"warc-record-id"]).decode()
                    total = fields.get(b"warc-segment-total-length")
                    head = b"\r\n".join(b"%b: %b" % f for f in fields.items())
                    rows.append((origin, int(number), total and int(total), head, block))
                elif fields[b"warc-type"] in (b"response", b"revisit"):
                    rows.append(_page(fields, block if fields[b"warc-type"] == b"response" else b""))
                size += len(block)
                if size > 4 << 20:
                    yield _table(rows, schema)
                    rows, size = [], 0
            yield _table(rows, schema)

        return run

    whole = lines.mapInArrow(read(False, _PAGES), _PAGE)
    parts = lines.mapInArrow(read(True, _PARTS), "origin string, n int, total long, head binary, block binary")
    return whole.unionByName(parts.groupBy("origin").applyInArrow(_join_segments, _PAGE))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages to archives, reads these back and tells how each page was stored, with the digest of its content."""
    path = scratch_path(spark, "warc")
    write_archives(read_table(spark, folder, "pages"), path)
    found = materialize(read_archives(spark, path).select(
        "record_id", "record_type", "page_id", "refers_to", F.length("payload").cast("long").alias("n"), F.sha1("payload").alias("sha1")), "records")
    stored = materialize(found.filter("record_type = 'response'").dropDuplicates(["record_id"]).select(
        F.col("record_id").alias("refers_to"), F.col("page_id").alias("to"), F.col("n").alias("to_n"), F.col("sha1").alias("to_sha1")), "responses")
    return found.join(stored, "refers_to", "left").select(
        "page_id", F.when(F.col("record_type") == "revisit", F.col("to_n")).otherwise(F.col("n")).alias("payload_bytes"),
        F.when(F.col("record_type") == "revisit", F.col("to_sha1")).otherwise(F.col("sha1")).alias("payload_digest"),
        "record_type", F.col("to").alias("refers_to"))
