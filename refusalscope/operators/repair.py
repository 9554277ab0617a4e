"""Lenient reading of delivery lines: values that the strict read loses are saved where their meaning is plain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refusalscope.functions.text import canonical_payment_method, normalized_order_id
from refusalscope.functions.time import parse_iso_timestamp
from refusalscope.schemas import ORDER_LINE_COLUMNS
from refusalscope.sources.parsing import is_blank, order_csv_fields, payment_record, type_order_fields

JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
DAY_FIRST = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}:[0-9]{2}:[0-9]{2})\z"


def strip(text: Column) -> Column:
    """The text without outer white space."""
    return F.regexp_replace(text, r"^\s+|\s+\z", "")


def iso_time(text: Column) -> Column:
    """Day-first times rewritten as ISO text; others unchanged."""
    return F.regexp_replace(text, DAY_FIRST, "$3-$2-$1 $4")


def _reasons(rules: dict[str, Column]) -> Column:
    """The names of the rules that hold, NULL if none does."""
    names = F.array_compact(F.array(*[F.when(rule, name) for name, rule in rules.items()]))
    return F.when(F.size(names) > 0, F.array_join(names, ","))


def repair_order_lines(lines: DataFrame) -> DataFrame:
    """Order lines of raw CSV text with ``file_name``, ``line_no``, ``line`` and ``reason``.

    Decimal commas, whole quantities written as ``2.0`` and day-first times are
    read. ``reason`` names what is still missing for an order's total, NULL for
    usable rows. The first line of each file is its header.
    """
    fields = order_csv_fields("line")
    text = lines.where("line_no != 1").select(
        "file_name", "line_no", "line", *[fields[f"f{i + 1}"].alias(c) for i, c in enumerate(ORDER_LINE_COLUMNS)]
    )
    stripped = text.withColumns({c: strip(F.col(c)) for c in ORDER_LINE_COLUMNS if c != "PRODUTO"})
    plain = stripped.withColumns(
        {
            "VALOR_UNITARIO": F.regexp_replace("VALOR_UNITARIO", r"^([+-]?[0-9]*),([0-9]+)\z", "$1.$2"),
            "QUANTIDADE": F.regexp_replace("QUANTIDADE", r"^([+-]?[0-9]+)\.0+\z", "$1"),
            "DATA_CRIACAO": iso_time(F.col("DATA_CRIACAO")),
            "ID_PEDIDO": F.lower("ID_PEDIDO"),
            "UF": F.upper("UF"),
        }
    )
    typed = type_order_fields(plain, keep=("file_name", "line_no", "line"))
    needed = {"missing_id": "ID_PEDIDO", "bad_price": "VALOR_UNITARIO", "bad_quantity": "QUANTIDADE", "bad_time": "DATA_CRIACAO"}
    return typed.withColumn("reason", _reasons({name: F.col(c).isNull() for name, c in needed.items()}))


def _field(record: Column, name: str) -> Column:
    """A field of a JSON object by its exact name, or else by its name in any case."""
    other = F.get(F.map_values(F.map_filter(record, lambda k, v: F.lower(k) == name)), F.lit(0))
    return F.coalesce(F.element_at(record, name), other)


def _text(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def _boolean(value: Column) -> Column:
    word = F.lower(strip(_text(value)))
    plain = F.when(F.schema_of_variant(value) == "BOOLEAN", F.try_variant_get(value, "$", "boolean"))
    return F.coalesce(plain, F.when(word == "true", True).when(word == "false", False))


def _number(value: Column) -> Column:
    word = strip(_text(value))
    plain = F.when(F.schema_of_variant(value).rlike("^(BIGINT|DOUBLE|DECIMAL.*)$"), F.try_variant_get(value, "$", "double"))
    return F.coalesce(plain, F.when(word.rlike(JSON_NUMBER), word.try_cast("double")))


def repair_payment_lines(lines: DataFrame) -> DataFrame:
    """Payments of raw JSON text with ``file_name``, ``line_no``, ``line`` and ``reason``.

    Field names in another case, quoted booleans and numbers and day-first times
    are read; ids and methods are normalised. ``reason`` names why a line can't be
    used, NULL for usable ones. Blank lines are left out.
    """
    written = lines.where(~is_blank("line"))
    objects = "map<string, variant>"
    rows = written.select(
        "file_name", "line_no", "line",
        payment_record("line").isNull().alias("malformed"),
        F.from_json("line", objects).alias("record"),
    ).withColumn("verdict", F.try_variant_get(_field(F.col("record"), "avaliacao_fraude"), "$", objects))
    record, verdict = F.when(~F.col("malformed"), F.col("record")), F.when(~F.col("malformed"), F.col("verdict"))
    order_id, method = normalized_order_id(_text(_field(record, "id_pedido"))), _text(_field(record, "forma_pagamento"))
    read = rows.select(
        "file_name", "line_no", "line", "malformed",
        F.when(order_id != "", order_id).alias("id_pedido"),
        F.coalesce(canonical_payment_method(method), method).alias("forma_pagamento"),
        _number(_field(record, "valor_pagamento")).alias("valor_pagamento"),
        _boolean(_field(record, "status")).alias("status"),
        parse_iso_timestamp(iso_time(_text(_field(record, "data_processamento")))).alias("data_processamento"),
        _boolean(_field(verdict, "fraude")).alias("fraude"),
        _number(_field(verdict, "score")).alias("score"),
    )
    missing = {"missing_id": "id_pedido", "missing_status": "status", "missing_time": "data_processamento"}
    reason = F.when(F.col("malformed"), "malformed").otherwise(_reasons({n: F.col(c).isNull() for n, c in missing.items()}))
    return read.withColumn("reason", reason).drop("malformed")
