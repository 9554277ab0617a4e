"""Fixed schemas of the inputs and of the report.

Files are always read with these schemas, never inferred. Every field is
nullable: file readers cannot enforce non-null, and real deliveries carry
NULLs in every column.
"""

from __future__ import annotations

from pyspark.sql import types as T

FRAUD_ASSESSMENT = T.StructType(
    [
        T.StructField("fraude", T.BooleanType(), True),
        T.StructField("score", T.DoubleType(), True),
    ]
)

PAYMENT = T.StructType(
    [
        T.StructField("id_pedido", T.StringType(), True),
        T.StructField("forma_pagamento", T.StringType(), True),
        T.StructField("valor_pagamento", T.DoubleType(), True),
        T.StructField("status", T.BooleanType(), True),
        T.StructField("data_processamento", T.TimestampType(), True),
        T.StructField("avaliacao_fraude", FRAUD_ASSESSMENT, True),
    ]
)

# The payment record as it is decoded from JSON text: the processing time is
# kept as text so that only the ISO-8601 forms the feed promises are accepted.
PAYMENT_JSON = T.StructType(
    [
        f if f.name != "data_processamento" else T.StructField(f.name, T.StringType(), True)
        for f in PAYMENT.fields
    ]
)

PAYMENT_COLUMNS = [f.name for f in PAYMENT.fields]

ORDER_LINE = T.StructType(
    [
        T.StructField("ID_PEDIDO", T.StringType(), True),
        T.StructField("PRODUTO", T.StringType(), True),
        T.StructField("VALOR_UNITARIO", T.DoubleType(), True),
        T.StructField("QUANTIDADE", T.IntegerType(), True),
        T.StructField("DATA_CRIACAO", T.TimestampType(), True),
        T.StructField("UF", T.StringType(), True),
        T.StructField("ID_CLIENTE", T.IntegerType(), True),
    ]
)

ORDER_LINE_COLUMNS = [f.name for f in ORDER_LINE.fields]

# CSV fields bind by position; they are read as text and typed afterwards so
# that a malformed literal nulls only its own field.
ORDER_LINE_TEXT = T.StructType([T.StructField(c, T.StringType(), True) for c in ORDER_LINE_COLUMNS])

REPORT = T.StructType(
    [
        T.StructField("id_pedido", T.StringType(), True),
        T.StructField("uf", T.StringType(), True),
        T.StructField("forma_pagamento", T.StringType(), True),
        T.StructField("valor_total_pedido", T.DoubleType(), True),
        T.StructField("data_pedido", T.TimestampType(), True),
    ]
)

REPORT_COLUMNS = [f.name for f in REPORT.fields]

# Header line of every order CSV file.
ORDER_CSV_HEADER = "ID_PEDIDO;PRODUTO;VALOR_UNITARIO;QUANTIDADE;DATA_CRIACAO;UF;ID_CLIENTE"

# The three payment methods of the marketplace, in canonical spelling.
PAYMENT_METHODS = ("PIX", "CARTAO_CREDITO", "BOLETO")

# The 27 Brazilian federative units (26 states and the Federal District).
BRAZIL_STATES = (
    "AC", "AL", "AP", "AM", "BA", "CE", "DF", "ES", "GO", "MA", "MT", "MS", "MG", "PA",
    "PB", "PR", "PE", "PI", "RJ", "RN", "RS", "RO", "RR", "SC", "SP", "SE", "TO",
)
