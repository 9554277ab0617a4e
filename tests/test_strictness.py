"""Odd values that the readers, checks and sinks must neither lose nor let pass. All rows are made up."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from refusalscope.functions.text import canonical_payment_method, is_order_id
from refusalscope.functions.time import parse_iso_timestamp
from refusalscope.operators.estimates import stratified_sample
from refusalscope.operators.quality import csv_row_errors, latest_status
from refusalscope.schemas import REPORT
from refusalscope.sources import sinks, workspace
from refusalscope.sources.parsing import decode_payment_lines, malformed_payment_lines

ORDER_ID = "01234567-89ab-cdef-0123-456789abcdef"


@pytest.mark.parametrize(
    "line, id_pedido, valor",
    [
        ('{"id_pedido": "x", "valor_pagamento": 2.5}', "x", 2.5),
        ('{"id_pedido": 123, "valor_pagamento": 2}', None, 2.0),
        ('{"id_pedido": {"a": 1}, "valor_pagamento": "NaN"}', None, None),
        ('{"id_pedido": "á \\" ]", "other": [1]}', 'á " ]', None),
    ],
)
def test_values_of_the_wrong_json_type_are_null(spark, line, id_pedido, valor):
    lines = spark.createDataFrame([(line,)], "line string")
    row = decode_payment_lines(lines).first()
    assert (row.id_pedido, row.valor_pagamento) == (id_pedido, valor)
    assert malformed_payment_lines(lines).count() == 0


@pytest.mark.parametrize(
    "line",
    [
        "{'id_pedido': 'x'}", '{"valor_pagamento": NaN}', '{"id_pedido": "x"}]', '{"id_pedido": "x"} {"id_pedido": "y"}',
        '{"id_pedido": "x"},{"id_pedido": "y"}', '{"id_pedido": "x"', "null", "[]", "7",
    ],
)
def test_lines_that_are_not_one_json_object(spark, line):
    assert malformed_payment_lines(spark.createDataFrame([(line,)], "line string")).count() == 1


@pytest.mark.parametrize("end", ["\n", "\r", "\u2028", "\u0085"])
def test_no_line_break_after_ids_and_times(spark, end):
    row = spark.range(1).select(
        is_order_id(F.lit(ORDER_ID)), is_order_id(F.lit(ORDER_ID + end)),
        parse_iso_timestamp(F.lit("2025-02-01 10:00:00")).isNotNull(), parse_iso_timestamp(F.lit("2025-02-01 10:00:00" + end)).isNotNull(),
    ).first()
    assert tuple(row) == (True, False, True, False)


def test_combining_accents_are_folded(spark):
    assert spark.range(1).select(canonical_payment_method(F.lit("CARTA\u0303O_CREDITO"))).first()[0] == "CARTAO_CREDITO"


def test_csv_quotes_and_times(spark):
    good = "id;{};1.5;2;2025-02-01 10:00:00;SP;7"
    rows = {
        2: good.format("plain"),
        3: good.format('"' + "long; " * 10_000 + '"'),
        4: good.format('TV 32" and S"P'),
        5: good.format('"a ""quoted""; name"'),
        6: good.format("plain").replace("02-01 10", "02-31 25"),
        7: good.format('TV 32"; "x'),
        8: good.format('""' * 20_000),
    }
    lines = spark.createDataFrame([("f", n, text) for n, text in rows.items()], "file_name string, line_no long, line string")
    found = {r.line_no: r.reasons for r in csv_row_errors(lines).collect()}
    assert found.pop(7)[0] == "field_count"
    assert found == {6: ["bad_time"]}


def test_line_breaks_survive_the_csv_export(spark, scratch_dir):
    row = ("a\nb", "S;P", 'say "x", y', 1.5, datetime(2025, 1, 1, tzinfo=timezone.utc))
    sinks.sink_csv(spark.createDataFrame([row, row], REPORT), f"{scratch_dir}/csv")
    back = sinks.read_csv_export(spark, f"{scratch_dir}/csv", REPORT).collect()
    assert [tuple(r)[:4] for r in back] == [row[:4]] * 2


def test_repeated_rows_draw_one_by_one(spark):
    rows = spark.range(4000).select(F.lit("SP").alias("uf"), F.lit(1).alias("x"))
    assert 300 < stratified_sample(rows, "uf", 0.1).count() < 500


def test_tied_attempts_do_not_depend_on_row_order(spark):
    schema = "id_pedido string, forma_pagamento string, valor_pagamento double, status boolean, data_processamento timestamp, fraude boolean, score double"
    t = datetime(2025, 1, 1, tzinfo=timezone.utc)
    tied = [("a", m, v, True, t, None, None) for m, v in (("PIX", 1.0), ("BOLETO", 2.0), (None, 3.0), ("PIX", None))]
    results = set()
    for rows in (tied, tied[::-1], tied[2:] + tied[:2]):
        arrivals = spark.createDataFrame(rows, schema).coalesce(1)
        once = latest_status(arrivals.limit(0), arrivals)
        results |= {tuple(once.first()), tuple(latest_status(once, arrivals).first())}
    assert len(results) == 1


def test_a_cluster_needs_a_shared_folder():
    class Session:
        class sparkContext:
            master = "spark://host:7077"

            @staticmethod
            def getCheckpointDir():
                return None

            @staticmethod
            def getConf():
                return {}

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_dir(Session)


def test_files_read_with_the_callers_schema(spark, scratch_dir):
    """Another supplier's made-up files: other columns, separator and a broken row."""
    from refusalscope.sources import files

    rows = [(" á|b ", 5_000_000_000, 0.1), ('say "x"\nand y', None, None), ("", 1, -2.5)]
    made = spark.createDataFrame(rows, "name string, n bigint, price double")
    keep = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "escape": '"'}
    made.coalesce(1).write.options(sep="|", header="true", compression="gzip", **keep).csv(f"{scratch_dir}/csv")
    back = files.read_csv(spark, f"{scratch_dir}/csv", made.schema, separator="|")
    assert [(r.name or "", r.n, r.price) for r in back.collect()] == rows
    made.coalesce(1).write.option("compression", "gzip").json(f"{scratch_dir}/json")
    assert files.read_json(spark, f"{scratch_dir}/json", "n bigint").agg(F.sum("n")).first()[0] == 5_000_000_001
    wrong = files.read_csv(spark, f"{scratch_dir}/csv", "name int, n int, price double", "|", {"mode": "FAILFAST"})
    with pytest.raises(Exception, match="MALFORMED"):
        wrong.collect()
