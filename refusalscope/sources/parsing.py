"""Decoding of delivery text into typed rows.

The same decoders serve gzip file scans, tables of raw lines and file
streams, so every path applies one set of rules:

* A payment line is one JSON object. Keys bind case-sensitively, unknown keys
  are ignored, and a value of the wrong JSON type nulls only its own field. A
  line that is not exactly one object (truncated, trailing text, several
  objects, an array) gives a row of all NULLs.
* An order line is ``;``-separated with optional double quotes (``""`` is a
  quote). Fields bind by position; a field that is not a literal of its type
  is NULL on its own.
* Times are ISO-8601 with ``T`` or a space, an optional fraction and an
  optional zone; no zone means UTC.

Everything runs as built-in JVM expressions (one JSON parse per line).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from refusalscope.functions.text import parse_double, parse_int
from refusalscope.functions.time import parse_iso_timestamp
from refusalscope.schemas import ORDER_LINE_COLUMNS, PAYMENT_JSON

# Text fields are read as variants, which keep the JSON type of their value.
_WRAPPED_PAYMENT = T.ArrayType(
    T.StructType([T.StructField(f.name, T.VariantType() if isinstance(f.dataType, T.StringType) else f.dataType) for f in PAYMENT_JSON])
)
_STRICT_JSON = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}
#: An element put behind the record, to see that the line ended where the record did.
_END = "\u0001end"


def payment_record(line: Column | str) -> Column:
    """The decoded payment struct of a JSON line, NULL when the line is malformed.

    The line is parsed as the first of two elements of an array. Only a single
    well-formed object leaves exactly that object and the known second element;
    trailing text, several objects or a stray bracket do not. A text field whose
    value is not a JSON string is NULL.
    """
    line = F.col(line) if isinstance(line, str) else line
    end = f',{{"id_pedido":"\\u0001{_END[1:]}"}}]'
    wrapped = F.from_json(F.concat(F.lit("["), line, F.lit(end)), _WRAPPED_PAYMENT, _STRICT_JSON)

    def text(value: Column) -> Column:
        return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))

    record = F.get(wrapped, F.lit(0))
    fields = [
        (text(record[f.name]) if isinstance(f.dataType, T.StringType) else record[f.name]).alias(f.name) for f in PAYMENT_JSON
    ]
    whole = (F.size(wrapped) == 2) & record.isNotNull() & (text(F.get(wrapped, F.lit(1))["id_pedido"]) == _END)
    return F.when(whole, F.struct(*fields))


def is_blank(line: Column | str) -> Column:
    """The line holds nothing but white space."""
    line = F.col(line) if isinstance(line, str) else line
    return F.trim(F.regexp_replace(line, r"\s", " ")) == ""


def decode_payment_lines(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed payment rows, one per non-blank line; malformed lines give all-NULL rows.

    ``keep`` names columns of ``lines`` (such as ``file_name``) carried along.
    """
    rec = "__payment"
    decoded = lines.where(~is_blank(line_col)).select(*keep, payment_record(line_col).alias(rec))
    return decoded.select(
        *keep,
        F.col(f"{rec}.id_pedido").alias("id_pedido"),
        F.col(f"{rec}.forma_pagamento").alias("forma_pagamento"),
        F.col(f"{rec}.valor_pagamento").alias("valor_pagamento"),
        F.col(f"{rec}.status").alias("status"),
        parse_iso_timestamp(F.col(f"{rec}.data_processamento")).alias("data_processamento"),
        F.col(f"{rec}.avaliacao_fraude").alias("avaliacao_fraude"),
    )


def malformed_payment_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Non-blank lines that are not exactly one well-formed JSON object."""
    return lines.where(~is_blank(line_col) & payment_record(line_col).isNull())


def type_order_fields(text_rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed order lines from the seven positional text fields.

    Empty text is NULL; numbers must be plain literals (``12,50`` and ``2.0`` as
    a quantity are NULL); times follow the ISO rule.
    """
    def nonempty(name: str) -> Column:
        c = F.col(name)
        return F.when(c != "", c)

    return text_rows.select(
        *keep,
        nonempty("ID_PEDIDO").alias("ID_PEDIDO"),
        nonempty("PRODUTO").alias("PRODUTO"),
        parse_double(nonempty("VALOR_UNITARIO")).alias("VALOR_UNITARIO"),
        parse_int(nonempty("QUANTIDADE")).alias("QUANTIDADE"),
        parse_iso_timestamp(nonempty("DATA_CRIACAO")).alias("DATA_CRIACAO"),
        nonempty("UF").alias("UF"),
        parse_int(nonempty("ID_CLIENTE")).alias("ID_CLIENTE"),
    )


# Options of the order CSV dialect shared by file reads and line decoding.
ORDER_CSV_OPTIONS = {"sep": ";", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}

# Number of text fields parsed per CSV line when counting fields: one more
# than the schema, so that an extra field is visible.
_FIELD_PROBE_WIDTH = len(ORDER_LINE_COLUMNS) + 1
_MISSING = "\u0000missing"


def order_csv_field_count(line: Column | str) -> Column:
    """Number of ``;``-separated fields of a CSV line, separators inside quotes excluded."""
    line = F.col(line) if isinstance(line, str) else line
    # Only a quote that opens a field quotes; a doubled quote inside continues it.
    outside_quotes = F.regexp_replace(line, r'(^|;)(?:"[^"]*+")++', "$1")
    return F.length(outside_quotes) - F.length(F.regexp_replace(outside_quotes, ";", "")) + 1


def order_csv_fields(line: Column | str) -> Column:
    """Positional text fields of one CSV line, as a struct ``f1..f8``.

    Missing and empty fields are both NULL; use ``order_csv_field_count`` to
    tell how many fields a line has.
    """
    line = F.col(line) if isinstance(line, str) else line
    schema = T.StructType([T.StructField(f"f{i}", T.StringType(), True) for i in range(1, _FIELD_PROBE_WIDTH + 1)])
    opts = dict(ORDER_CSV_OPTIONS, nullValue=_MISSING, emptyValue="")
    return F.from_csv(line, schema.simpleString(), opts)
