"""Archives that are packed as a whole, or deliberately damaged for the tests."""

from __future__ import annotations

import gzip
import io
import random

import pyarrow as pa
import pytest

from refusalscope.llm.warc import salvage
from tests.llm.test_content import record


def read(data: bytes) -> tuple[list[str], list[tuple[int, int]]]:
    """The identifiers of the records found, and the gaps."""
    items = list(salvage(pa.PythonFile(io.BytesIO(data), mode="r")))
    return [i["record_id"] for i in items if "damage" not in i], [(i["offset"], i["length"]) for i in items if "damage" in i]


@pytest.mark.parametrize("stray", [b"", b"stray"])
def test_reader_finds_the_next_member_after_a_lost_magic(stray):
    parts = [gzip.compress(record(n)) for n in range(4)]
    if not stray:
        parts[1] = b"\x00" + parts[1][1:]
    ids, gaps = read(parts[0] + stray + b"".join(parts[1:]))
    assert ids == (["0", "1", "2", "3"] if stray else ["0", "2", "3"])
    assert gaps == [(len(parts[0]), len(stray or parts[1]))]


def test_reader_takes_all_records_of_a_member():
    records = [record(n) for n in range(4)]
    whole = gzip.compress(b"".join(records))
    assert read(whole) == (["0", "1", "2", "3"], [])
    left_over = gzip.compress(records[0] + b"left over" + records[1] + records[2][:-9])
    assert read(left_over + whole) == (["0", "1", "0", "1", "2", "3"], [(0, len(left_over))])


def test_reader_takes_the_records_before_the_damage_in_a_member():
    noise = random.Random(8)
    records = [record(n).replace(b"WARC-Record-ID", b"X-Noise: %d\r\nWARC-Record-ID" % noise.getrandbits(4000)) for n in range(200)]
    whole = gzip.compress(b"".join(records))
    ids, gaps = read(whole[: len(whole) // 2])
    assert ids == [str(n) for n in range(len(ids))] and 90 < len(ids) < 110
    assert gaps == [(0, len(whole) // 2)]


def test_digests_of_other_kinds_are_not_checked():
    other = record(1).replace(b"sha1:", b"sha256:")
    assert read(record(0) + other) == (["0", "1"], [])


def test_version_text_in_a_header_is_told_from_lost_bytes():
    url = b"WARC-Target-URI: http://example.com/WARC/1.1\r\nWARC-Record-ID"
    named = record(1).replace(b"WARC-Record-ID", url)
    assert read(record(0) + named + record(2)) == (["0", "1", "2"], [])
    # Bytes are lost inside the URL, where the next record begins.
    cut = named[: named.index(b"example")]
    assert read(record(0) + cut + named) == (["0", "1"], [(len(record(0)), len(cut))])
