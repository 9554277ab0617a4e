"""Calendar and text helpers on edge inputs, against Python's own arithmetic."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone
from zoneinfo import ZoneInfo

from refusalscope.functions.text import canonical_payment_method, is_order_id, parse_double, parse_int
from refusalscope.functions.time import (
    iso_weekday,
    local_hour,
    parse_iso_timestamp,
    utc_date,
    utc_month,
    utc_year,
    whole_seconds_between,
)


def test_calendar_helpers_match_python(spark):
    instants = [
        datetime(1969, 12, 31, 23, 59, 59, 999999, tzinfo=timezone.utc),  # negative epoch micros
        datetime(1960, 2, 29, 12, 0, tzinfo=timezone.utc),
        datetime(2025, 1, 1, 2, 30, tzinfo=timezone.utc),  # still 31 December in Sao Paulo
        datetime(2025, 12, 31, 23, 59, 59, tzinfo=timezone.utc),
        datetime(2026, 3, 31, 0, 0, tzinfo=timezone.utc),
    ]
    df = spark.createDataFrame([(t,) for t in instants], "t timestamp")
    rows = df.select(
        "t", utc_date("t").alias("d"), utc_month("t").alias("m"), utc_year("t").alias("y"),
        local_hour("t", "America/Sao_Paulo").alias("h"), iso_weekday("t", "America/Sao_Paulo").alias("w"),
    ).collect()
    sp = ZoneInfo("America/Sao_Paulo")
    for r in rows:
        t = r.t.replace(tzinfo=timezone.utc)
        assert r.d == t.date() and r.m == date(t.year, t.month, 1) and r.y == t.year
        local = t.astimezone(sp)
        assert (r.h, r.w) == (local.hour, local.isoweekday())


def test_whole_seconds_round_down(spark):
    a = datetime(2025, 1, 1, tzinfo=timezone.utc)
    df = spark.createDataFrame([(a + timedelta(microseconds=1_999_999), a)], "later timestamp, earlier timestamp")
    assert df.select(whole_seconds_between("later", "earlier")).first()[0] == 1


def test_text_parsers(spark):
    # Made-up field texts for the test.
    df = spark.createDataFrame(
        [("12.50", "2", "2025-01-01T10:00:00Z", "8ef7e99c-eed7-5971-a1bf-6ccfc2320936", " Pix "),
         ("12,50", "2.0", "01/01/2025 10:00:00", "8EF7E99C-EED7-5971-A1BF-6CCFC2320936", "DEBITO"),
         ("-1", "2147483648", "2025-01-01 10:00:00.1234567", "8ef7e99c-eed7-5971-a1bf-6ccfc2320936 ", "cartão crédito")],
        "price string, qty string, ts string, id string, method string",
    )
    rows = df.select(
        parse_double("price"), parse_int("qty"), parse_iso_timestamp("ts"), is_order_id("id"), canonical_payment_method("method")
    ).collect()
    assert tuple(rows[0]) == (12.5, 2, datetime(2025, 1, 1, 10, 0), True, "PIX")
    assert tuple(rows[1]) == (None, None, None, False, None)
    assert tuple(rows[2]) == (-1.0, None, datetime(2025, 1, 1, 10, 0, 0, 123456), False, "CARTAO_CREDITO")
