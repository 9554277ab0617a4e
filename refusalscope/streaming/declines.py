"""Live alerts for falsely declined orders that nobody has paid for since.

Orders wait in Spark's state store, with timers that go off when an order's time
to recover is over. Payments may arrive in any order: a late one takes an alert
back or corrects it.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from refusalscope.operators.report import is_refused_legitimate
from refusalscope.streaming.jobs import start_stream
from refusalscope.streaming.sinks import batch_writer, read_latest

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"

#: Orders are kept in this many groups, each read and written as a whole, since a call to the state
#: store takes longer than the work on hundreds of orders. A checkpoint only fits the number it began with.
ORDER_GROUPS = 65_536
ALERT = "id_pedido string, declined_at long, due_at long, amount double, unrecovered boolean"


class WaitForRecovery(StatefulProcessor):
    """Per order: remember its first approval and its false declines, and judge it when its time is over.

    Of the declines only those count that are larger than every earlier one, so an
    order with very many payments still has a small state. A group's orders are one
    JSON text, with times in microseconds since 1970; its timer goes off when the
    first of those still waiting has to be judged.
    """

    def __init__(self, hours: float) -> None:
        self.wait = round(hours * 3_600_000_000)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.group = handle.getValueState("group", "orders string")

    def _orders(self) -> dict[str, dict]:
        kept = self.group.get()
        return json.loads(kept[0]) if kept else {}

    def _keep(self, orders: dict[str, dict]) -> None:
        self.group.update((json.dumps(orders, separators=(",", ":")),))

    def _set_timer(self, orders: Iterable[dict]) -> None:
        """A timer for the first of ``orders`` that has to be judged."""
        judge_at = min((order["judge_at"] for order in orders if "judge_at" in order), default=None)
        if judge_at is not None:
            self.handle.registerTimer(judge_at)

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        orders, changed = self._orders(), {}
        for row in rows:
            order = changed[row.id_pedido] = orders.setdefault(row.id_pedido, {})
            if row.approved_at is not None:
                order["approved_at"] = min(row.approved_at, order.get("approved_at", row.approved_at))
                continue
            at, amount = row.declined_at, row.amount
            order["declined_at"] = min(at, order.get("declined_at", at))
            declines = order.setdefault("declines", [])
            if amount is not None and not any(t <= at and a >= amount for t, a in declines):
                order["declines"] = [(t, a) for t, a in declines if t < at or a > amount] + [(at, amount)]
        for order in changed.values():
            if "declined_at" in order:
                # An earlier decline only brings the end forward, so what lies behind it never counts again.
                due_at = order["declined_at"] + self.wait
                order["declines"] = [(t, a) for t, a in order["declines"] if t <= due_at]
                order.pop("judge_at", None)
                if order.get("alert") or order.get("approved_at", due_at + 1) > due_at:
                    # Timers have milliseconds; one that is already over goes off in this micro-batch.
                    order["judge_at"] = due_at // 1000 + 1
        self._keep(orders)
        self._set_timer(changed.values())
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        orders, now = self._orders(), timerValues.getCurrentWatermarkInMs()
        over = [(name, order) for name, order in orders.items() if "judge_at" in order and order["judge_at"] <= now]
        changes = []
        for name, order in over:
            del order["judge_at"]
            declined_at, due_at = order["declined_at"], order["declined_at"] + self.wait
            unrecovered = order.get("approved_at", due_at + 1) > due_at
            verdict = [declined_at, max((a for _, a in order["declines"]), default=None)] if unrecovered else None
            if verdict != order.get("alert"):
                order["alert"] = verdict
                amount = verdict[1] if verdict else None
                changes.append(Row(id_pedido=name, declined_at=declined_at, due_at=due_at, amount=amount, unrecovered=unrecovered))
        if over:
            self._keep(orders)
        # Also where an approval has come in since for the order that the timer was set for: others wait on.
        self._set_timer(orders.values())
        yield from changes

    def close(self) -> None:
        pass


def unrecovered_declines(payments: DataFrame, hours: float = 24) -> DataFrame:
    """Changes to the list of falsely declined orders without an approved payment ``hours`` after the decline.

    A row with ``unrecovered`` false takes the order's earlier alert back. The time is
    that of the newest payment of any order, so replayed history gives the same alerts.
    Payments without an order id or a processing time play no part. Every order
    keeps a small state for good, since a payment may come at any time.
    """
    at = F.unix_micros("data_processamento")
    rows = (
        payments.where("id_pedido is not null and data_processamento is not null")
        .withWatermark("data_processamento", "0 seconds")
        .select(
            "id_pedido",
            F.pmod(F.xxhash64("id_pedido"), F.lit(ORDER_GROUPS)).alias("order_group"),
            F.when(F.col("status"), at).alias("approved_at"),
            F.when(is_refused_legitimate(), at).alias("declined_at"),
            F.col("valor_pagamento").alias("amount"),
        )
        # The time column ends here: Spark drops late rows only where it is still present.
        .where("coalesce(approved_at, declined_at) is not null")
    )
    changes = rows.groupBy("order_group").transformWithState(WaitForRecovery(hours), ALERT, "Update", "EventTime")
    return changes.withColumns({c: F.timestamp_micros(c) for c in ("declined_at", "due_at")})


def monitor_unrecovered_declines(
    spark: SparkSession, source: DataFrame, table_dir: str, checkpoint_dir: str, hours: float = 24, trigger: dict | None = None
):
    """Run the alerts into ``table_dir`` (one folder per micro-batch).

    Timers need the RocksDB state store, which is set for this query alone.
    """
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        return start_stream(unrecovered_declines(source, hours), batch_writer(table_dir), checkpoint_dir, trigger, mode="update")
    finally:
        spark.conf.set(STATE_STORE, before)


def read_unrecovered_declines(spark: SparkSession, table_dir: str) -> DataFrame:
    """The alerts that stand: each order's latest one, unless it was taken back."""
    schema = "id_pedido string, declined_at timestamp, due_at timestamp, amount double, unrecovered boolean"
    return read_latest(spark, table_dir, ["id_pedido"], schema).where("unrecovered").drop("unrecovered")
