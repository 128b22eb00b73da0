"""Each job against SQL stating its expected result, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from retailflow.plans import (design, feedback, flashsale, inventory, items, landing, orders,
                              payments, premium, ratings)
from tests.compare import assert_same_rows, duckdb_result

CASES = {
    "inventory_gross": (inventory.inventory_gross, inventory.INVENTORY_GROSS_SQL),
    "inventory_net": (inventory.inventory_net, inventory.INVENTORY_NET_SQL),
    "inventory_event_time": (inventory.inventory_event_time, inventory.INVENTORY_EVENT_TIME_SQL),
    "inventory_tumbling": (inventory.inventory_tumbling, inventory.INVENTORY_TUMBLING_SQL),
    "inventory_hopping": (inventory.inventory_hopping, inventory.INVENTORY_HOPPING_SQL),
    "inventory_running_total": (inventory.inventory_running_total,
                                inventory.INVENTORY_RUNNING_TOTAL_SQL),
    "inventory_tumbling_local_zone": (inventory.inventory_tumbling_local_zone,
                                      inventory.INVENTORY_TUMBLING_LOCAL_ZONE_SQL),
    "inventory_late_records": (inventory.inventory_late_records,
                               inventory.INVENTORY_LATE_RECORDS_SQL),
    "stock_out_periods": (inventory.stock_out_periods, inventory.STOCK_OUT_PERIODS_SQL),
    "items_bought_together": (items.items_bought_together, items.ITEMS_BOUGHT_TOGETHER_SQL),
    "stock_sales_gap": (items.stock_sales_gap, items.STOCK_SALES_GAP_SQL),
    "premium_level_history": (premium.premium_level_history, premium.PREMIUM_LEVEL_HISTORY_SQL),
    "orders_masked": (orders.orders_masked, orders.ORDERS_MASKED_SQL),
    "order_pattern": (orders.order_pattern, orders.ORDER_PATTERN_SQL),
    "order_pattern_routed": (orders.order_pattern_routed, orders.ORDER_PATTERN_ROUTED_SQL),
    "reward_large": (orders.reward_large, orders.REWARD_LARGE_SQL),
    "reward_large_expensive": (orders.reward_large_expensive, orders.REWARD_LARGE_EXPENSIVE_SQL),
    "reward_by_location": (orders.reward_by_location, orders.REWARD_BY_LOCATION_SQL),
    "order_storage_encoded": (orders.order_storage_encoded, orders.ORDER_STORAGE_ENCODED_SQL),
    "fraud_alerts": (orders.fraud_alerts, orders.FRAUD_ALERTS_SQL),
    "fraud_totals": (orders.fraud_totals, orders.FRAUD_TOTALS_SQL),
    "card_mask_leaks": (orders.card_mask_leaks, orders.CARD_MASK_LEAKS_SQL),
    "order_revenue_hourly": (orders.order_revenue_hourly, orders.ORDER_REVENUE_HOURLY_SQL),
    "order_fanout": (orders.order_fanout, orders.ORDER_FANOUT_SQL),
    "good_words": (feedback.good_words, feedback.GOOD_WORDS_SQL),
    "good_words_by_location": (feedback.good_words_by_location,
                               feedback.GOOD_WORDS_BY_LOCATION_SQL),
    "sentiment_words": (feedback.sentiment_words, feedback.SENTIMENT_WORDS_SQL),
    "sentiment_by_location": (feedback.sentiment_by_location, feedback.SENTIMENT_BY_LOCATION_SQL),
    "sentiment_by_word": (feedback.sentiment_by_word, feedback.SENTIMENT_BY_WORD_SQL),
    "sentiment_hourly_by_location": (feedback.sentiment_hourly_by_location,
                                     feedback.SENTIMENT_HOURLY_BY_LOCATION_SQL),
    "rating_running_average": (ratings.rating_running_average,
                               ratings.RATING_RUNNING_AVERAGE_SQL),
    "flash_current_vote": (flashsale.flash_current_vote, flashsale.FLASH_CURRENT_VOTE_SQL),
    "flash_vote_tally": (flashsale.flash_vote_tally, flashsale.FLASH_VOTE_TALLY_SQL),
    "flash_vote_tally_timed": (flashsale.flash_vote_tally_timed,
                               flashsale.FLASH_VOTE_TALLY_TIMED_SQL),
    "order_payment_inner": (payments.order_payment_inner, payments.ORDER_PAYMENT_INNER_SQL),
    "order_payment_left": (payments.order_payment_left, payments.ORDER_PAYMENT_LEFT_SQL),
    "order_payment_outer": (payments.order_payment_outer, payments.ORDER_PAYMENT_OUTER_SQL),
    "payment_delay_by_method": (payments.payment_delay_by_method,
                                payments.PAYMENT_DELAY_BY_METHOD_SQL),
    "payment_exceptions": (payments.payment_exceptions, payments.PAYMENT_EXCEPTIONS_SQL),
    "premium_offer_inner": (premium.premium_offer_inner, premium.PREMIUM_OFFER_INNER_SQL),
    "premium_offer_left": (premium.premium_offer_left, premium.PREMIUM_OFFER_LEFT_SQL),
    "premium_offer_by_level": (premium.premium_offer_by_level, premium.PREMIUM_OFFER_BY_LEVEL_SQL),
    "premium_members_current": (premium.premium_members_current,
                                premium.PREMIUM_MEMBERS_CURRENT_SQL),
    "color_vote_current": (design.color_vote_current, design.COLOR_VOTE_CURRENT_SQL),
    "layout_vote_current": (design.layout_vote_current, design.LAYOUT_VOTE_CURRENT_SQL),
    "design_vote_inner": (design.design_vote_inner, design.DESIGN_VOTE_INNER_SQL),
    "design_vote_left": (design.design_vote_left, design.DESIGN_VOTE_LEFT_SQL),
    "design_vote_outer": (design.design_vote_outer, design.DESIGN_VOTE_OUTER_SQL),
    "design_color_tally": (design.design_color_tally, design.DESIGN_COLOR_TALLY_SQL),
    "design_layout_tally": (design.design_layout_tally, design.DESIGN_LAYOUT_TALLY_SQL),
    "design_pair_tally": (design.design_pair_tally, design.DESIGN_PAIR_TALLY_SQL),
    "topic_replay_duplicates": (landing.topic_replay_duplicates,
                                landing.TOPIC_REPLAY_DUPLICATES_SQL),
    "topic_compaction": (landing.topic_compaction, landing.TOPIC_COMPACTION_SQL),
    "topic_dedup_merge": (landing.topic_dedup_merge, landing.TOPIC_DEDUP_MERGE_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_expected_sql(spark, name, scale):
    from tests.conftest import data_dir
    root = data_dir(scale)
    job, sql = CASES[name]
    assert_same_rows(job(spark, root), duckdb_result(root, sql))
