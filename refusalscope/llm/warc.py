"""Web archives: writing WARC files with revisits, and reading them despite damage.

Records are written by Spark's text writer with the record separator of the
format, so a task that runs again replaces its own file. Pages that repeat the
content of another become ``revisit`` records that name it.

The reader salvages. A record must have a version line, readable headers, all of
its bytes, the separator behind them and, where it has a SHA-1, a matching one. After a failed check
the reader looks for the next version line (or gzip member) that starts a valid
record, goes on from there, and reports the bytes between as a gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import tempfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from refusalscope.llm.exact import exact_duplicates
from refusalscope.llm.rows import ROW, numbered, stored

SEPARATOR = "\r\n\r\n"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n\r\n"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
READ_BYTES = 1 << 20
#: Compressed bytes unpacked at a time.
PACKED_BYTES = 1 << 16

_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_BLANK_LINE = re.compile(rb"\r\n\r\n")
#: Where reading can go on after damage: a version line or a gzip member.
_START = re.compile(_VERSION.pattern + rb"|\x1f\x8b\x08")


def base32_sha1(text: Column) -> Column:
    """The SHA-1 of a text's UTF-8 bytes in base32."""
    hexed = F.sha1(text.cast("binary"))

    def letters(i: Column) -> Column:  # five hex digits are four letters
        bits = F.conv(F.substring(hexed, i * 5 + 1, F.lit(5)), 16, 10).cast("int")
        return F.concat(
            *[F.substring(F.lit(BASE32), F.shiftright(bits, s).bitwiseAND(F.lit(31)) + 1, F.lit(1)) for s in (15, 10, 5, 0)]
        )

    return F.array_join(F.transform(F.sequence(F.lit(0), F.lit(7)), letters), "")


def write_archives(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    least_revisit_bytes: int = 0,
) -> None:
    """Write one record per row of a stored table to new WARC files in ``folder``.

    Of rows with the same content of ``least_revisit_bytes`` or more, the one with
    the smallest identifier becomes a response, and the others revisit it. NULL
    content counts as empty; a NULL URL is left out of the headers, and white
    space in URLs is written as %20. Repeated rows give a record each. Other
    columns are ignored.
    """
    source = numbered(
        pages.select(
            F.col(f"`{id_col}`").alias("id"),
            F.col(f"`{url_col}`").alias("url"),
            F.coalesce(F.col(f"`{html_col}`"), F.lit("")).alias("html"),
        )
    )
    again = exact_duplicates(pages.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{html_col}`").alias("html")), "id", "html")
    # Stored first: where repeats are few, Spark sees it and leaves the pages in place.
    again = stored(again.where("not kept").select(ROW, F.col("keep_id").alias("first_id"), F.lit(True).alias("again")), "repeated-pages")
    rows = source.join(again, ROW, "left").withColumn("size", F.octet_length("html"))
    revisit = F.coalesce("again", F.lit(False)) & (F.col("size") >= least_revisit_bytes)
    body = F.concat(F.lit(HTTP_HEAD), F.when(revisit, F.lit("")).otherwise(F.col("html")))

    def urn(page_id: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(page_id).cast("string"), F.lit("")), F.lit(">"))

    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value)

    headers = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        line("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        line("WARC-Record-ID", urn("id")),
        line("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", F.regexp_replace("url", r"\s", "%20")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), base32_sha1(F.col("html")))),
        line("X-Payload-Length", F.col("size").cast("string")),
        F.when(revisit, line("WARC-Refers-To", urn("first_id"))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.lit("Content-Type: application/http; msgtype=response"),
        line("Content-Length", F.octet_length(body).cast("string")),
    )
    rows.select(F.concat(headers, F.lit(SEPARATOR), body).alias("value")).write.option("lineSep", SEPARATOR).text(folder)


class _Bytes:
    """Parts of a file, read when needed."""

    def __init__(self, file, size: int):
        self._file, self.size = file, size

    def __call__(self, at: int, n: int) -> bytes:
        self._file.seek(at)
        return self._file.read(max(0, min(n, self.size - at)))

    def find(self, pattern: re.Pattern, at: int) -> int:
        """Where the pattern next occurs, or the end of the file."""
        while at < self.size:
            if found := pattern.search(data := self(at, READ_BYTES)):
                return at + found.start()
            at += max(1, len(data) - 16) if at + len(data) < self.size else len(data)
        return self.size


def _runs_into_another(head: bytes) -> bool:
    """Headers break off, and those of another record follow.

    A version text alone doesn't show it, as a URL may end in one: the line must
    hold no header before it, or headers must come twice.
    """

    def names(part: bytes) -> set[bytes]:
        return {line.partition(b":")[0].lower() for line in part.split(b"\r\n") if b":" in line} - {b"warc-concurrent-to"}

    for version in _VERSION.finditer(head, 1):
        before, after = head[: version.start()], head[version.end() :]
        if b":" not in before.rpartition(b"\n")[2] or names(before) & names(after):
            return True
    return False


def parse_record(read, at: int, end: int) -> tuple[dict, int] | str:
    """The record at an offset and where it ends, or what is wrong with it."""
    if not _VERSION.match(read(at, 16)):
        return "no version line"
    stop = read.find(_BLANK_LINE, at) - at
    if at + stop >= end:
        return "headers do not end"
    head = read(at, stop + 2)
    if _runs_into_another(head):
        return "headers are cut off"
    lines = head[:stop].decode("utf-8", "replace").split("\r\n")[1:]
    headers = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
    if not re.fullmatch(r"[0-9]{1,18}", headers.get("content-length", "")):
        return "no content length"
    if not headers.get("warc-record-id"):
        return "no record id"
    start, size = at + stop + 4, int(headers["content-length"])
    if start + size > end:
        return "content is cut off"
    if read(start + size, 4) != b"\r\n\r\n":
        return "no separator after the content"
    body = read(start, size)
    payload = body.partition(b"\r\n\r\n")[2] if headers.get("content-type", "").startswith("application/http") else body
    digest = headers.get("warc-payload-digest", "")
    checked, digest = digest.startswith("sha1:"), digest.removeprefix("sha1:")
    revisit = headers.get("warc-type") == "revisit"
    if checked and not revisit and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        return "digest does not match"
    length = headers.get("x-payload-length", "") if revisit else str(len(payload))
    record = {
        "record_id": headers.get("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "url": headers.get("warc-target-uri"),
        "refers_to": headers.get("warc-refers-to"),
        "payload_digest": digest or None,
        "payload_bytes": int(length) if length.isdigit() else None,
        "payload": None if revisit else payload,
    }
    return record, start + size + 4


def _member(read: _Bytes, at: int) -> tuple[_Bytes, int, str]:
    """The content of a gzip member as far as it can be read, where reading ended, and what is wrong with the member.

    Large contents are kept in a temporary file.
    """
    unpacked, content, damage = zlib.decompressobj(31), tempfile.SpooledTemporaryFile(16 * READ_BYTES), ""
    try:
        while not unpacked.eof and at < read.size:
            data = read(at, PACKED_BYTES)
            at += len(data)
            content.write(unpacked.decompress(data))
        damage = "" if unpacked.eof else "gzip member is cut off"
    except zlib.error:
        damage = "gzip member is damaged"
    return _Bytes(content, content.tell()), at - len(unpacked.unused_data), damage


def _salvage(read: _Bytes) -> Iterator[dict]:
    at, gap, damage = 0, None, ""
    while at < read.size:
        if read(at, 3) == b"\x1f\x8b\x08":
            content, end, wrong = _member(read, at)
            # Where a damaged member ends is unknown.
            end = read.find(_START, at + 1) if wrong else end
            found = _salvage(content)
        else:
            parsed = parse_record(read, at, read.size)
            wrong = parsed if isinstance(parsed, str) else ""
            end = read.find(_START, at + 1) if wrong else parsed[1]
            found = [] if wrong else [parsed[0]]
        unsure = wrong == "gzip member is damaged"
        for item in found:
            if "damage" in item:
                wrong = wrong or item["damage"]
            elif not unsure or (item["payload_digest"] and item["payload"] is not None):
                if gap is not None:
                    yield {"offset": gap, "length": at - gap, "damage": damage}
                    gap = None
                yield item | {"offset": at, "length": end - at}
        if wrong and gap is None:
            gap, damage = at, wrong
        elif not wrong and gap is not None:
            yield {"offset": gap, "length": at - gap, "damage": damage}
            gap = None
        at = end
    if gap is not None:
        yield {"offset": gap, "length": read.size - gap, "damage": damage}


def salvage(file) -> Iterator[dict]:
    """All valid records of an open archive in order, and the gaps between them.

    Every item has its ``offset`` and ``length`` in the file; a gap has a
    ``damage`` and nothing else. Records in a gzip member have the place of the
    member. If more than valid records is in it, the member is a gap as well, after
    its records. Of a damaged member, records count if their digest confirms them.
    """
    return _salvage(_Bytes(file, file.size()))


ARCHIVE_SCHEMA = """path string, offset long, length long, damage string, record_id string, record_type string, url string,
    refers_to string, payload_digest string, payload_bytes long, payload binary"""


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """The records of all archives in a folder, plain or gzipped, record by record or as a whole.

    Damaged stretches are rows too: ``damage`` says what was wrong at their
    start, and only ``path``, ``offset`` and ``length`` are set besides. Each
    archive is read by one task, a record at a time. The folder must be in a
    store that Arrow's file systems reach. Empty files have no rows.
    """
    schema = to_arrow_schema(StructType.fromDDL(ARCHIVE_SCHEMA))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                store, inner = fs.FileSystem.from_uri(path)
                held, size = [], 0
                with store.open_input_file(inner) as file:
                    for item in salvage(file):
                        item["path"] = path
                        size += 1000 + len(item.get("payload") or b"")
                        if not with_payload:
                            item["payload"] = None
                        held.append(item)
                        if size > READ_BYTES:
                            yield pa.RecordBatch.from_pylist(held, schema)
                            held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_pylist(held, schema)

    files = spark.read.format("binaryFile").load(folder).select(F.regexp_replace("path", "^file:/+", "file:///").alias("path"))
    return files.mapInArrow(read, ARCHIVE_SCHEMA)
