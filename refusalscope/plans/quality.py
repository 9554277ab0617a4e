"""Data-quality jobs over the tables of a data folder.

Jobs that keep a result (clean and quarantine tables, the current-status
table) write it under ``output_dir`` (a fresh folder in the shared
checkpoint folder when not given) and return what they wrote, read back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refusalscope.operators import quality as q
from refusalscope.operators.report import flatten_payment
from refusalscope.sources import workspace
from refusalscope.sources.parsing import decode_payment_lines
from refusalscope.sources.sinks import read_parquet_or_empty
from refusalscope.sources.tables import (
    read_order_csv_lines,
    read_order_lines,
    read_payment_json_lines,
    read_payments,
)


def _out(spark: SparkSession, output_dir: str | None, label: str) -> str:
    return output_dir or workspace.fresh_dir(spark, label)


def validate_payments(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write clean and quarantined payments; return the quarantine with its reasons."""
    tagged = q.validate_payments(read_payments(spark, data_dir))
    _, quarantine = q.split_write(tagged, _out(spark, output_dir, "payments-validated"))
    return read_parquet_or_empty(spark, quarantine, tagged.schema)


def validate_order_lines(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write clean and quarantined order lines; return the quarantine with its reasons."""
    tagged = q.validate_order_lines(read_order_lines(spark, data_dir))
    _, quarantine = q.split_write(tagged, _out(spark, output_dir, "order-lines-validated"))
    return read_parquet_or_empty(spark, quarantine, tagged.schema)


def malformed_json_lines(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Quarantine unreadable payment lines into one folder per delivery file."""
    bad = q.malformed_json_lines(read_payment_json_lines(spark, data_dir))
    target = _out(spark, output_dir, "malformed-payment-lines")
    bad.write.mode("overwrite").partitionBy("file_name").parquet(target)
    return read_parquet_or_empty(spark, target, bad.schema)


def csv_row_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order CSV rows whose fields do not fit the schema, with every problem named."""
    return q.csv_row_errors(read_order_csv_lines(spark, data_dir))


def file_year_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment rows filed under a year other than the UTC year they were processed in."""
    decoded = decode_payment_lines(read_payment_json_lines(spark, data_dir), keep=("file_name",))
    return q.file_year_mismatch(decoded)


def duplicate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment records that arrived more than once, with their number of copies."""
    return q.duplicate_payments(read_payments(spark, data_dir))


def dedup_payments(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the distinct payments as a clean table and return it."""
    target = _out(spark, output_dir, "payments-deduplicated")
    q.dedup_payments(read_payments(spark, data_dir)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def dedup_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct order line once."""
    return q.dedup_order_lines(read_order_lines(spark, data_dir))


def normalize_payment_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payment-method spelling with its canonical method and use count."""
    return q.normalize_payment_methods(read_payments(spark, data_dir))


def orphan_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments naming an order id that no order line has."""
    return q.orphan_payments(read_payments(spark, data_dir), read_order_lines(spark, data_dir))


def unpaid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with lines but no payment attempt."""
    return q.unpaid_orders(read_payments(spark, data_dir), read_order_lines(spark, data_dir))


def order_line_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose lines disagree on state or creation time."""
    return q.order_line_conflicts(read_order_lines(spark, data_dir))


def payment_amount_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments whose amount differs from their order's total by more than a cent."""
    return q.payment_amount_mismatch(read_payments(spark, data_dir), read_order_lines(spark, data_dir))


def payments_before_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments processed before their order was created."""
    return q.payments_before_order(read_payments(spark, data_dir), read_order_lines(spark, data_dir))


def id_case_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids that match only when case and outer spaces are ignored."""
    return q.id_case_mismatches(read_payments(spark, data_dir), read_order_lines(spark, data_dir))


def payment_attempts_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts, refusals, approvals and the final status of each order."""
    return q.payment_attempts_per_order(read_payments(spark, data_dir))


def recovered_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders first refused and later approved, with the time to recover."""
    return q.recovered_orders(read_payments(spark, data_dir))


# --------------------------------------------------------------------------
# Current-status table with restart-safe upserts

STATUS_COLUMNS = ["id_pedido", "forma_pagamento", "valor_pagamento", "status", "data_processamento", "fraude", "score"]


def _committed(spark: SparkSession, table_dir: str, kind: str) -> list[int]:
    """Numbers of the ``<kind>=<number>`` folders whose write was finished."""
    numbers = [n.removeprefix(f"{kind}=") for n in workspace.list_dir(spark, table_dir) if n.startswith(f"{kind}=")]
    return sorted(int(n) for n in numbers if n.isdigit() and workspace.is_committed(spark, f"{table_dir}/{kind}={n}"))


def current_version(spark: SparkSession, table_dir: str) -> int | None:
    """The newest version whose write committed (a stopped write is ignored)."""
    return max(_committed(spark, table_dir, "version") + _committed(spark, table_dir, "snapshot"), default=None)


def read_status_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The latest attempt of every order: the newest snapshot with all later versions on top."""
    snapshot = max(_committed(spark, table_dir, "snapshot"), default=0)
    later = [f"{table_dir}/version={v}" for v in _committed(spark, table_dir, "version") if v > snapshot]
    if not snapshot and not later:
        raise FileNotFoundError(f"no committed version in {table_dir}")
    parts = []
    if snapshot:
        parts.append(spark.read.parquet(f"{table_dir}/snapshot={snapshot}").withColumn("version", F.lit(snapshot)))
    if later:
        parts.append(spark.read.option("basePath", table_dir).parquet(*later))
    if bool(snapshot) + len(later) == 1:
        return parts[0].select(*STATUS_COLUMNS)
    return q.latest_attempts(reduce(DataFrame.unionByName, parts), newer="version")


def seed_status(spark: SparkSession, table_dir: str, payments: DataFrame) -> DataFrame:
    """Create version 1 of the status table: the latest attempt per order of ``payments``."""
    return _write_version(spark, table_dir, 1, flatten_payment(payments))


def upsert_status(spark: SparkSession, table_dir: str, arrivals: DataFrame) -> DataFrame:
    """Merge flattened ``arrivals`` into the status table as a new committed version.

    A version holds only the orders that its arrivals touch, so a merge neither reads
    nor rewrites the rest of the table; reading puts the versions together. A merge
    stopped mid-way leaves an uncommitted folder that the rerun overwrites, so a rerun
    gives the same table, and merging the same arrivals again changes nothing.
    """
    v = current_version(spark, table_dir)
    if v is None:
        raise FileNotFoundError(f"status table {table_dir} has no committed version")
    return _write_version(spark, table_dir, v + 1, arrivals)


def _write_version(spark: SparkSession, table_dir: str, version: int, arrivals: DataFrame) -> DataFrame:
    q.latest_attempts(arrivals).write.mode("overwrite").parquet(f"{table_dir}/version={version}")
    return read_status_table(spark, table_dir)


def snapshot_status(spark: SparkSession, table_dir: str) -> DataFrame:
    """Write the whole status table as one snapshot, so that reading no longer puts its versions together.

    Run it now and then, for instance weekly where files are merged daily. The versions up to it
    and older snapshots are no longer read and may be deleted.
    """
    rows, version = read_status_table(spark, table_dir), current_version(spark, table_dir)
    if version not in _committed(spark, table_dir, "snapshot"):
        rows.write.mode("overwrite").parquet(f"{table_dir}/snapshot={version}")
    return read_status_table(spark, table_dir)


def payment_status_upsert(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Status table seeded from payments, then updated with the raw payment lines."""
    table = table_dir or workspace.fresh_dir(spark, "payment-status")
    if current_version(spark, table) is None:
        seed_status(spark, table, read_payments(spark, data_dir))
    arrivals = flatten_payment(decode_payment_lines(read_payment_json_lines(spark, data_dir)))
    return upsert_status(spark, table, arrivals)


# --------------------------------------------------------------------------
# The same results stated in SQL (DuckDB dialect)

_UUID = "'[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}'"

VALIDATE_PAYMENTS_SQL = f"""
SELECT * FROM (
  SELECT id_pedido, forma_pagamento, valor_pagamento, status, data_processamento,
         avaliacao_fraude.fraude AS fraude, avaliacao_fraude.score AS score,
         list_filter([
           CASE WHEN id_pedido IS NULL THEN 'missing_id' END,
           CASE WHEN id_pedido IS NOT NULL AND NOT regexp_full_match(id_pedido, {_UUID}) THEN 'bad_id' END,
           CASE WHEN forma_pagamento IS NULL OR forma_pagamento NOT IN ('PIX', 'CARTAO_CREDITO', 'BOLETO') THEN 'bad_method' END,
           CASE WHEN valor_pagamento IS NULL OR valor_pagamento < 0 THEN 'bad_amount' END,
           CASE WHEN status IS NULL THEN 'missing_status' END,
           CASE WHEN data_processamento IS NULL THEN 'missing_time' END,
           CASE WHEN avaliacao_fraude.fraude IS NULL THEN 'missing_verdict' END,
           CASE WHEN avaliacao_fraude.score IS NULL OR avaliacao_fraude.score < 0 OR avaliacao_fraude.score > 1 THEN 'bad_score' END
         ], lambda x: x IS NOT NULL) AS reasons
  FROM payments) t
WHERE len(reasons) > 0
"""

_STATES = ", ".join(
    f"'{s}'"
    for s in "AC AL AP AM BA CE DF ES GO MA MT MS MG PA PB PR PE PI RJ RN RS RO RR SC SP SE TO".split()
)

VALIDATE_ORDER_LINES_SQL = f"""
SELECT * FROM (
  SELECT *, list_filter([
           CASE WHEN ID_PEDIDO IS NULL THEN 'missing_id' END,
           CASE WHEN ID_PEDIDO IS NOT NULL AND NOT regexp_full_match(ID_PEDIDO, {_UUID}) THEN 'bad_id' END,
           CASE WHEN PRODUTO IS NULL OR trim(regexp_replace(PRODUTO, '\\s', ' ', 'g')) = '' THEN 'missing_product' END,
           CASE WHEN VALOR_UNITARIO IS NULL OR VALOR_UNITARIO < 0 THEN 'bad_price' END,
           CASE WHEN QUANTIDADE IS NULL OR QUANTIDADE < 1 THEN 'bad_quantity' END,
           CASE WHEN DATA_CRIACAO IS NULL THEN 'missing_time' END,
           CASE WHEN UF IS NULL OR UF NOT IN ({_STATES}) THEN 'bad_state' END,
           CASE WHEN ID_CLIENTE IS NULL THEN 'missing_customer' END
         ], lambda x: x IS NOT NULL) AS reasons
  FROM order_lines) t
WHERE len(reasons) > 0
"""

DUPLICATE_PAYMENTS_SQL = """
SELECT id_pedido, forma_pagamento, valor_pagamento, status, data_processamento,
       avaliacao_fraude.fraude AS fraude, avaliacao_fraude.score AS score,
       avaliacao_fraude IS NULL AS avaliacao_null, count(*) AS copies
FROM payments
GROUP BY id_pedido, forma_pagamento, valor_pagamento, status, data_processamento, avaliacao_fraude
HAVING count(*) > 1
"""

DEDUP_PAYMENTS_SQL = "SELECT DISTINCT * FROM payments"

DEDUP_ORDER_LINES_SQL = "SELECT DISTINCT * FROM order_lines"

NORMALIZE_PAYMENT_METHODS_SQL = """
SELECT raw_value,
       CASE WHEN c IN ('PIX', 'CARTAO_CREDITO', 'BOLETO') THEN c END AS canonical,
       n_rows
FROM (
  SELECT forma_pagamento AS raw_value,
         replace(upper(strip_accents(regexp_replace(forma_pagamento, '^[ \\t]+|[ \\t]+$', '', 'g'))), ' ', '_') AS c,
         count(*) AS n_rows
  FROM payments GROUP BY forma_pagamento)
"""

ORPHAN_PAYMENTS_SQL = """
SELECT * FROM payments p
WHERE p.id_pedido IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.ID_PEDIDO = p.id_pedido)
"""

UNPAID_ORDERS_SQL = """
SELECT l.ID_PEDIDO, count(*) AS n_lines, min(l.DATA_CRIACAO) AS first_created
FROM order_lines l
WHERE l.ID_PEDIDO IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM payments p WHERE p.id_pedido = l.ID_PEDIDO)
GROUP BY l.ID_PEDIDO
"""

ORDER_LINE_CONFLICTS_SQL = """
SELECT * FROM (
  SELECT ID_PEDIDO,
         count(DISTINCT UF) + max(CASE WHEN UF IS NULL THEN 1 ELSE 0 END) AS n_states,
         count(DISTINCT DATA_CRIACAO) + max(CASE WHEN DATA_CRIACAO IS NULL THEN 1 ELSE 0 END) AS n_times,
         count(*) AS n_lines
  FROM order_lines WHERE ID_PEDIDO IS NOT NULL GROUP BY ID_PEDIDO)
WHERE n_states > 1 OR n_times > 1
"""

PAYMENT_AMOUNT_MISMATCH_SQL = """
WITH totals AS (
  SELECT ID_PEDIDO AS order_id, sum(VALOR_UNITARIO * QUANTIDADE) AS order_total
  FROM order_lines WHERE ID_PEDIDO IS NOT NULL GROUP BY ID_PEDIDO)
SELECT p.id_pedido, p.valor_pagamento, t.order_total, p.valor_pagamento - t.order_total AS difference
FROM payments p JOIN totals t ON p.id_pedido = t.order_id
WHERE p.valor_pagamento IS NOT NULL AND t.order_total IS NOT NULL
  AND abs(p.valor_pagamento - t.order_total) > 0.01
"""

PAYMENTS_BEFORE_ORDER_SQL = """
WITH created AS (
  SELECT ID_PEDIDO AS order_id, min(DATA_CRIACAO) AS created_at
  FROM order_lines WHERE ID_PEDIDO IS NOT NULL AND DATA_CRIACAO IS NOT NULL GROUP BY ID_PEDIDO)
SELECT p.id_pedido, p.data_processamento, c.created_at,
       CAST(floor((epoch_us(c.created_at) - epoch_us(p.data_processamento)) / 1000000) AS BIGINT) AS lead_seconds
FROM payments p JOIN created c ON p.id_pedido = c.order_id
WHERE p.data_processamento < c.created_at
"""

ID_CASE_MISMATCHES_SQL = """
WITH pay AS (
  SELECT DISTINCT id_pedido AS payment_id,
         lower(regexp_replace(id_pedido, '^\\s+|\\s+$', '', 'g')) AS norm
  FROM payments WHERE id_pedido IS NOT NULL),
line AS (
  SELECT DISTINCT ID_PEDIDO AS line_id,
         lower(regexp_replace(ID_PEDIDO, '^\\s+|\\s+$', '', 'g')) AS norm
  FROM order_lines WHERE ID_PEDIDO IS NOT NULL)
SELECT pay.norm AS normalized_id, pay.payment_id, line.line_id
FROM pay JOIN line ON pay.norm = line.norm
WHERE pay.payment_id <> line.line_id
"""

PAYMENT_ATTEMPTS_PER_ORDER_SQL = """
WITH d AS (SELECT DISTINCT * FROM payments WHERE id_pedido IS NOT NULL),
latest AS (
  SELECT id_pedido, max(data_processamento) AS last_at FROM d GROUP BY id_pedido),
final AS (
  SELECT d.id_pedido,
         CASE WHEN count(DISTINCT coalesce(CAST(d.status AS INTEGER), -1)) = 1 THEN any_value(d.status) END AS final_status
  FROM d JOIN latest l ON d.id_pedido = l.id_pedido AND d.data_processamento = l.last_at
  GROUP BY d.id_pedido)
SELECT d.id_pedido, count(*) AS attempts,
       count(*) FILTER (WHERE d.status = false) AS refused,
       count(*) FILTER (WHERE d.status = true) AS approved,
       min(d.data_processamento) AS first_at, max(d.data_processamento) AS last_at,
       any_value(f.final_status) AS final_status
FROM d LEFT JOIN final f ON d.id_pedido = f.id_pedido
GROUP BY d.id_pedido
"""

RECOVERED_ORDERS_SQL = """
WITH r AS (
  SELECT id_pedido, status, data_processamento AS t FROM payments
  WHERE id_pedido IS NOT NULL AND status IS NOT NULL AND data_processamento IS NOT NULL),
fr AS (SELECT id_pedido, min(t) AS first_refused_at FROM r WHERE NOT status GROUP BY id_pedido),
rec AS (
  SELECT fr.id_pedido, fr.first_refused_at, min(r.t) AS recovered_at
  FROM fr JOIN r ON r.id_pedido = fr.id_pedido
  WHERE r.status AND r.t > fr.first_refused_at GROUP BY fr.id_pedido, fr.first_refused_at)
SELECT rec.id_pedido, rec.first_refused_at, rec.recovered_at,
       CAST(floor((epoch_us(rec.recovered_at) - epoch_us(rec.first_refused_at)) / 1000000) AS BIGINT) AS recovery_seconds,
       (SELECT count(*) FROM r WHERE r.id_pedido = rec.id_pedido AND NOT r.status
          AND r.t >= rec.first_refused_at AND r.t < rec.recovered_at) AS refusals_before
FROM rec
"""
