"""Jobs on order outcomes, repaired deliveries and customer behaviour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refusalscope.operators import outcomes, repair
from refusalscope.schemas import ORDER_LINE_COLUMNS
from refusalscope.sources.sinks import read_parquet_or_empty
from refusalscope.sources.tables import read_order_csv_lines, read_order_lines, read_payment_json_lines, read_payments
from refusalscope.sources.workspace import fresh_dir

REPAIRED_PAYMENT_COLUMNS = ["id_pedido", "forma_pagamento", "valor_pagamento", "status", "data_processamento", "fraude", "score"]


def order_outcomes(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the order table, replacing the previous one, and read it back."""
    out = output_dir or fresh_dir(spark, "order-outcomes")
    table = outcomes.order_outcomes(read_payments(spark, data_dir), read_order_lines(spark, data_dir))
    table.write.mode("overwrite").parquet(out)
    return spark.read.schema(table.schema).parquet(out)


def return_after_false_decline(spark: SparkSession, data_dir: str, days: int = 90) -> DataFrame:
    """Whether customers buy again after a false decline, compared with other outcomes."""
    return outcomes.return_after_false_decline(read_payments(spark, data_dir), read_order_lines(spark, data_dir), days)


def payment_velocity_features(spark: SparkSession, data_dir: str, hours: int = 24) -> DataFrame:
    """What each payment's customer attempted in the hours before."""
    return outcomes.payment_velocity_features(read_payments(spark, data_dir), read_order_lines(spark, data_dir), hours)


def unreported_false_declines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refused but legitimate payments that appear in no year's report, and why."""
    return outcomes.unreported_false_declines(read_payments(spark, data_dir), read_order_lines(spark, data_dir))


def split_repaired(spark: SparkSession, repaired: DataFrame, columns: list[str], output_dir: str) -> DataFrame:
    """Write usable rows and lines set aside in one pass; return the usable rows read back.

    They go to ``table=clean`` and ``table=set_aside``, the latter with file, line
    number, text and reason, so that both together hold every line.
    """
    table = F.when(F.col("reason").isNull(), "clean").otherwise("set_aside")
    repaired.withColumn("table", table).write.mode("overwrite").partitionBy("table").parquet(output_dir)
    return read_parquet_or_empty(spark, f"{output_dir}/table=clean", repaired.select(*columns).schema)


def repair_payment_files(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """A clean payments table from the raw payment lines."""
    repaired = repair.repair_payment_lines(read_payment_json_lines(spark, data_dir))
    return split_repaired(spark, repaired, REPAIRED_PAYMENT_COLUMNS, output_dir or fresh_dir(spark, "repaired-payments"))


def repair_order_files(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """A clean order-lines table from the raw order lines."""
    repaired = repair.repair_order_lines(read_order_csv_lines(spark, data_dir))
    return split_repaired(spark, repaired, ORDER_LINE_COLUMNS, output_dir or fresh_dir(spark, "repaired-orders"))


# --------------------------------------------------------------------------
# The same results stated in SQL (DuckDB dialect)

ORDER_OUTCOMES_SQL = """
SELECT o.*, coalesce(p.attempts, 0) AS attempts, coalesce(p.refused, 0) AS refused, p.paid_at,
       CASE WHEN p.id IS NULL THEN 'unpaid' WHEN p.paid THEN 'paid' WHEN p.legitimate THEN 'false_decline'
            WHEN p.fraud THEN 'fraud_decline' ELSE 'unclear' END AS outcome
FROM (
  SELECT ID_PEDIDO, min(DATA_CRIACAO) AS created_at,
         CASE WHEN count(DISTINCT UF) = 1 THEN any_value(UF) END AS UF,
         CASE WHEN count(DISTINCT ID_CLIENTE) = 1 THEN any_value(ID_CLIENTE) END AS ID_CLIENTE,
         count(*) AS lines, sum(VALOR_UNITARIO * QUANTIDADE) AS total
  FROM order_lines WHERE ID_PEDIDO IS NOT NULL GROUP BY ID_PEDIDO
) o LEFT JOIN (
  SELECT id_pedido AS id, count(*) AS attempts, count(*) FILTER (status = false) AS refused,
         min(data_processamento) FILTER (status) AS paid_at,
         coalesce(bool_or(status), false) AS paid,
         coalesce(bool_or(status = false AND avaliacao_fraude.fraude = false), false) AS legitimate,
         coalesce(bool_or(status = false AND avaliacao_fraude.fraude), false) AS fraud
  FROM (SELECT DISTINCT * FROM payments) WHERE id_pedido IS NOT NULL GROUP BY id_pedido
) p ON o.ID_PEDIDO = p.id
"""

RETURN_AFTER_FALSE_DECLINE_SQL = f"""
WITH orders AS (SELECT * FROM ({ORDER_OUTCOMES_SQL}) WHERE created_at IS NOT NULL),
owned AS (
  SELECT DISTINCT o.ID_PEDIDO, o.created_at, o.outcome, l.ID_CLIENTE AS owner
  FROM orders o JOIN order_lines l ON o.ID_PEDIDO = l.ID_PEDIDO WHERE l.ID_CLIENTE IS NOT NULL
), pairs AS (
  SELECT a.*, EXISTS (
    SELECT 1 FROM owned b WHERE b.owner = a.owner AND b.created_at > a.created_at
      AND b.created_at <= a.created_at + INTERVAL 2160 HOUR
  ) AS returned
  FROM owned a WHERE a.created_at + INTERVAL 2160 HOUR <= (SELECT max(created_at) FROM orders)
)
SELECT CAST(date_trunc('month', created_at AT TIME ZONE 'UTC') AS DATE) AS month, outcome, count(*) AS orders,
       count(*) FILTER (returned) AS returned, count(*) FILTER (returned) / count(*) AS return_rate
FROM pairs GROUP BY 1, 2
"""

PAYMENT_VELOCITY_FEATURES_SQL = """
WITH owned AS (
  SELECT l.ID_CLIENTE, p.* FROM (SELECT DISTINCT * FROM payments) p
  JOIN (SELECT DISTINCT ID_PEDIDO, ID_CLIENTE FROM order_lines WHERE ID_CLIENTE IS NOT NULL) l ON p.id_pedido = l.ID_PEDIDO
  WHERE p.data_processamento IS NOT NULL
)
SELECT ID_CLIENTE, id_pedido, forma_pagamento, valor_pagamento, data_processamento,
       count(*) OVER w AS attempts_before, count(*) FILTER (status = false) OVER w AS refused_before,
       coalesce(sum(valor_pagamento) OVER w, 0) AS amount_before
FROM owned
WINDOW w AS (PARTITION BY ID_CLIENTE ORDER BY data_processamento
             RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
"""

UNREPORTED_FALSE_DECLINES_SQL = """
WITH lines AS (SELECT ID_PEDIDO AS id, year(DATA_CRIACAO AT TIME ZONE 'UTC') AS y FROM order_lines WHERE ID_PEDIDO IS NOT NULL),
declined AS (SELECT * FROM payments WHERE status = false AND avaliacao_fraude.fraude = false),
clean AS (SELECT DISTINCT lower(regexp_replace(id, '^\\s+|\\s+$', '', 'g')) AS id FROM lines)
SELECT id_pedido, forma_pagamento, valor_pagamento, data_processamento,
       CASE WHEN id_pedido IS NULL THEN 'missing_id'
            WHEN data_processamento IS NULL THEN 'missing_time'
            WHEN id_pedido NOT IN (SELECT id FROM lines)
              THEN CASE WHEN lower(regexp_replace(id_pedido, '^\\s+|\\s+$', '', 'g')) IN (SELECT id FROM clean)
                        THEN 'id_spelling' ELSE 'unknown_order' END
            WHEN id_pedido NOT IN (SELECT id FROM lines WHERE y IS NOT NULL) THEN 'undated_order'
            ELSE 'other_year' END AS reason
FROM declined d
WHERE NOT EXISTS (SELECT 1 FROM lines l WHERE l.id = d.id_pedido AND l.y = year(d.data_processamento AT TIME ZONE 'UTC'))
"""
