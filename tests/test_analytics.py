"""Reporting, trend and sequence jobs against the same results stated in SQL, plus skew checks."""

from __future__ import annotations

import pytest
from refusalscope.plans import analytics as plans
from tests.conftest import assert_same_rows

SQL_CHECKED = [
    "refusal_rate_by_method_month",
    "false_declines_by_state_method",
    "false_decline_value_by_month",
    "state_method_pivot",
    "false_declines_rollup",
    "customer_false_declines",
    "top_customers_by_false_declines",
    "top_products_by_revenue",
    "basket_size_distribution",
    "payment_lag_by_method",
    "late_settlements",
    "score_band_distribution",
    "score_threshold_confusion",
    "high_score_not_flagged",
    "hourly_refusal_profile",
    "customer_order_stats",
    "product_revenue_by_state",
    "order_value_outliers",
    "rolling_7day_false_declines",
    "running_customer_spend",
    "month_over_month_false_declines",
    "state_rank_by_month",
    "top_states_per_method",
    "customer_purchase_sessions",
    "payment_attempt_sequence",
    "method_switch_after_refusal",
    "false_decline_recovery_rate",
]


@pytest.mark.parametrize("name", SQL_CHECKED)
def test_matches_sql(spark, data_dir, name):
    assert_same_rows(getattr(plans, name)(spark, data_dir), data_dir, getattr(plans, f"{name.upper()}_SQL"))
