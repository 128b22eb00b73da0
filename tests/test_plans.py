"""Physical plans: what must never appear, and where Python and single partitions may."""

from __future__ import annotations

import pytest

from retailflow.plans import (design, feedback, flashsale, inventory, orders, payments, premium,
                              promotions, ratings)

JOBS = [promotions.promotion_upper_text, promotions.promotion_upper_code,
        promotions.promotion_strict_check, orders.orders_masked, orders.order_pattern_routed,
        orders.order_pattern_encoded, orders.reward_by_location, orders.order_storage_encoded,
        orders.fraud_totals, orders.card_mask_leaks, orders.order_revenue_hourly,
        feedback.sentiment_words, feedback.sentiment_by_location, feedback.sentiment_hourly_by_location,
        ratings.rating_running_average, ratings.rating_running_histogram,
        ratings.rating_final_by_location, flashsale.flash_vote_tally, flashsale.flash_vote_tally_timed,
        flashsale.flash_vote_distinct_voters_approx, inventory.inventory_net,
        inventory.inventory_hopping, inventory.inventory_running_total,
        inventory.inventory_late_records, inventory.inventory_quantity_quantiles_approx,
        payments.order_payment_outer, payments.payment_delay_by_method,
        premium.premium_offer_left, premium.premium_members_current, design.design_vote_outer,
        design.design_pair_tally]

PANDAS_ALLOWED = {"rating_running_histogram"}
SINGLE_PARTITION_ALLOWED = {"inventory_late_records"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_plan_shape(spark, small_root, job):
    plan = _plan(job(spark, small_root))
    for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert banned not in plan, banned
    if job.__name__ not in PANDAS_ALLOWED:
        assert "Pandas" not in plan and "ArrowEvalPython" not in plan
    if job.__name__ not in SINGLE_PARTITION_ALLOWED:
        assert "SinglePartition" not in plan


@pytest.mark.parametrize("job,pushed", [
    (inventory.inventory_net, "IsNotNull(key)"),
    (payments.order_payment_inner, "IsNotNull(key)"),
    (promotions.promotion_upper_code, "Not(EqualTo(tombstone,true))"),
    (orders.order_revenue_hourly, "IsNotNull(orderLocation)"),
], ids=lambda x: getattr(x, "__name__", x))
def test_filters_reach_the_scan(spark, small_root, job, pushed):
    plan = job(spark, small_root)._jdf.queryExecution().executedPlan().toString()
    assert f"PushedFilters: [{pushed}" in plan or f", {pushed}" in plan


@pytest.mark.parametrize("job", [payments.order_payment_left, payments.order_payment_outer],
                         ids=lambda j: j.__name__)
def test_payment_joins_read_each_topic_once(spark, small_root, job):
    assert _plan(job(spark, small_root)).count("FileScan parquet") == 2


def test_approximate_voters_shuffle_only_sketches(spark, small_root):
    plan = _plan(flashsale.flash_vote_distinct_voters_approx(spark, small_root))
    assert plan.count("Exchange hashpartitioning") == 1


def test_purchases_shuffle_once_in_full(spark, small_root):
    plan = _plan(premium.premium_offer_left(spark, small_root))
    assert plan.count("REPARTITION_BY_COL") == 1
