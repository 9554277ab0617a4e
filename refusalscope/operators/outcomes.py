"""How orders ended, and what customers did before and after."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refusalscope.functions.text import normalized_order_id
from refusalscope.functions.time import MICROS_PER_DAY, MICROS_PER_HOUR, utc_month, utc_year
from refusalscope.operators.ordered import hour_bucket, ordered_scan
from refusalscope.operators.quality import dedup_payments
from refusalscope.operators.report import is_refused_legitimate, line_amount


def _only(name: str) -> Column:
    """The one non-NULL value of a group, NULL if there are none or several."""
    return F.when(F.min(name) == F.max(name), F.min(name)).alias(name)


def order_outcomes(payments: DataFrame, order_lines: DataFrame) -> DataFrame:
    """One row per order id of the order lines: its value, customer, payment attempts and outcome.

    The outcome is the first that holds: ``unpaid`` (no attempt), ``paid``,
    ``false_decline`` (a refused attempt judged legitimate), ``fraud_decline``, or
    ``unclear``. Replayed payments count once; an order whose lines disagree on
    state or customer has none.
    """
    orders = (
        order_lines.where(F.col("ID_PEDIDO").isNotNull())
        .groupBy("ID_PEDIDO")
        .agg(
            F.min("DATA_CRIACAO").alias("created_at"),
            _only("UF"),
            _only("ID_CLIENTE"),
            F.count(F.lit(1)).alias("lines"),
            F.sum(line_amount()).alias("total"),
        )
    )
    refused, fraud = F.col("status") == F.lit(False), F.col("avaliacao_fraude.fraude")
    # Replays change counts, not outcomes. With flags that ignore repeats, Spark skips the
    # deduplication for callers that read no count.
    attempts = (
        dedup_payments(payments)
        .where(F.col("id_pedido").isNotNull())
        .groupBy(F.col("id_pedido").alias("__id"))
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count_if(refused).alias("refused"),
            F.min(F.when(F.col("status"), F.col("data_processamento"))).alias("paid_at"),
            F.bool_or("status").alias("__paid"),
            F.bool_or(refused & ~fraud).alias("__legitimate"),
            F.bool_or(refused & fraud).alias("__fraud"),
        )
    )
    outcome = (
        F.when(F.col("__id").isNull(), "unpaid")
        .when(F.col("__paid"), "paid")
        .when(F.col("__legitimate"), "false_decline")
        .when(F.col("__fraud"), "fraud_decline")
        .otherwise("unclear")
    )
    return orders.join(attempts, F.col("ID_PEDIDO") == F.col("__id"), "left").select(
        "ID_PEDIDO", "created_at", "UF", "ID_CLIENTE", "lines", "total",
        F.coalesce("attempts", F.lit(0)).alias("attempts"),
        F.coalesce("refused", F.lit(0)).alias("refused"),
        "paid_at",
        outcome.alias("outcome"),
    )


def order_owners(order_lines: DataFrame) -> DataFrame:
    """Every customer named in an order's lines, as distinct ``(__order, ID_CLIENTE)``."""
    named = order_lines.where(F.col("ID_PEDIDO").isNotNull() & F.col("ID_CLIENTE").isNotNull())
    return named.select(F.col("ID_PEDIDO").alias("__order"), "ID_CLIENTE").distinct()


def return_after_false_decline(payments: DataFrame, order_lines: DataFrame, days: int = 90) -> DataFrame:
    """Per month and outcome: how many orders, and after how many the customer ordered again within ``days``.

    Orders too recent for ``days`` to have passed are left out.
    """
    orders = order_outcomes(payments, order_lines).where("created_at is not null").select("ID_PEDIDO", "created_at", "outcome")
    owned = orders.join(order_owners(order_lines), F.col("ID_PEDIDO") == F.col("__order"))
    # Going back in time, the previous distinct time of a customer is their next order.
    times = owned.select("ID_CLIENTE", "created_at").distinct()
    following = ordered_scan(
        times, ["ID_CLIENTE"], [F.col("created_at").desc()], -hour_bucket("created_at"), previous={"__next": "created_at"}
    )
    span = F.lit(days * MICROS_PER_DAY)
    latest = order_lines.where("ID_PEDIDO is not null").groupBy("ID_PEDIDO").agg(F.min("DATA_CRIACAO").alias("t")).agg(F.max("t")).scalar()
    pairs = owned.join(following, ["ID_CLIENTE", "created_at"]).where(F.unix_micros("created_at") + span <= F.unix_micros(latest))
    returned = F.count_if(F.unix_micros("__next") - F.unix_micros("created_at") <= span)
    return (
        pairs.groupBy(utc_month("created_at").alias("month"), "outcome")
        .agg(F.count(F.lit(1)).alias("orders"), returned.alias("returned"))
        .withColumn("return_rate", F.col("returned") / F.col("orders"))
    )


def payment_velocity_features(payments: DataFrame, order_lines: DataFrame, hours: int = 24) -> DataFrame:
    """For each payment and customer: attempts, refusals and amount in the ``hours`` before.

    Time is cut into periods of that length. A payment's past lies in its own
    period and the one before, so every payment is dealt to its period and the
    next, and even the largest customer is spread over all periods. The window's
    sums are differences of two running totals, so time grows with the number of
    payments, not with its square. Amounts count to a millionth.
    """
    width = hours * MICROS_PER_HOUR
    rows = dedup_payments(payments).where("data_processamento is not null").select(
        "id_pedido", "forma_pagamento", "valor_pagamento", "status", "data_processamento"
    )
    owned = rows.join(order_owners(order_lines), F.col("id_pedido") == F.col("__order")).withColumn(
        "__t", F.unix_micros("data_processamento")
    )
    period = F.floor(F.col("__t") / width)
    dealt = owned.select("*", F.posexplode(F.array(period, period + 1)).alias("__past", "__period"))
    in_time = Window.partitionBy("ID_CLIENTE", "__period").orderBy("__t")
    until_now = in_time.rangeBetween(Window.unboundedPreceding, -1)
    too_old = in_time.rangeBetween(Window.unboundedPreceding, -width - 1)

    def before(value: Column) -> Column:
        until, old = (F.coalesce(F.sum(value).over(w), F.lit(0)) for w in (until_now, too_old))
        return until - old

    return (
        dealt.withColumns(
            {
                "attempts_before": before(F.lit(1)),
                "refused_before": before(F.when(~F.col("status"), 1)),
                "amount_before": before(F.col("valor_pagamento").try_cast("decimal(26,6)")).cast("double"),
            }
        )
        .where("__past = 0")
        .select(
            "ID_CLIENTE", "id_pedido", "forma_pagamento", "valor_pagamento", "data_processamento",
            "attempts_before", "refused_before", "amount_before",
        )
    )


def unreported_false_declines(payments: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Refused but legitimate payments that are in no year's report, with the reason."""
    lines = order_lines.where(F.col("ID_PEDIDO").isNotNull())
    # An order has few years, so the set stays small.
    exact = lines.groupBy(F.col("ID_PEDIDO").alias("__id")).agg(F.collect_set(utc_year("DATA_CRIACAO")).alias("__years"))
    spelled = lines.select(normalized_order_id("ID_PEDIDO").alias("__spelling"), F.lit(True).alias("__similar")).distinct()
    found = (
        payments.where(is_refused_legitimate())
        .join(exact, F.col("id_pedido") == F.col("__id"), "left")
        .join(spelled, normalized_order_id("id_pedido") == F.col("__spelling"), "left")
    )
    reported = F.coalesce(F.array_contains("__years", utc_year("data_processamento")), F.lit(False))
    reason = (
        F.when(F.col("id_pedido").isNull(), "missing_id")
        .when(F.col("data_processamento").isNull(), "missing_time")
        .when(F.col("__id").isNull(), F.when(F.col("__similar"), "id_spelling").otherwise("unknown_order"))
        .when(F.size("__years") == 0, "undated_order")
        .otherwise("other_year")
    )
    return found.where(~reported).select(
        "id_pedido", "forma_pagamento", "valor_pagamento", "data_processamento", reason.alias("reason")
    )
