"""Hand-worked cases at the edges: bounds, nulls, ties, copies and retraction."""

from __future__ import annotations

import datetime as dt

from retailflow.plans import (design, feedback, flashsale, inventory, orders, payments, premium,
                              promotions, ratings)
from tests.topics import ts, wall, write_topic


def rows(df, *cols):
    out = [tuple(r[c] for c in cols) for r in df.collect()]
    return sorted(out, key=lambda t: tuple((v is None, v if v is not None else 0) for v in t))


def test_card_masking(spark, scratch):
    # Invented card numbers, made up for this test.
    cards = ["1234567890123456", "123456789012345678901234", "x1234567890123",
             "1234-5678-9012-3456", "12345678901", None]
    write_topic(spark, scratch, "order_log", [
        {"orderId": i, "orderNumber": f"ORD-{i}", "creditCardNumber": c, "id": 1, "price": 1,
         "quantity": 1} for i, c in enumerate(cards)])
    got = dict(rows(orders.orders_masked(spark, scratch), "orderId", "creditCardNumber"))
    assert got == {0: "************3456", 1: "************345678901234", 2: "x************3",
                   3: "1234-5678-9012-3456", 4: "12345678901", 5: None}
    leaks = rows(orders.card_mask_leaks(spark, scratch), "orderNumber", "digit_count")
    assert leaks == [("ORD-1", 12), ("ORD-3", 16)]


def test_order_routing_rewards_storage_fraud(spark, scratch):
    write_topic(spark, scratch, "order_log", [
        {"key": "ORD-1", "orderId": 1, "orderNumber": "ORD-1", "orderLocation": "Canada",
         "itemName": "Plastic Cup", "price": 11, "quantity": 6, "id": 1},
        {"key": "ORD-2", "orderId": 2, "orderNumber": "ORD-2", "orderLocation": "china",
         "itemName": "plastic cup", "price": 10, "quantity": 6, "id": 1},
        {"key": "ORD-3", "orderId": 3, "orderNumber": "ORD-3", "orderLocation": "India",
         "itemName": "Steel Pan", "price": 50, "quantity": 5, "id": 1},
        {"key": "ORD-4", "orderId": 4, "orderNumber": "ORD-4", "orderLocation": " Canada",
         "itemName": None, "price": 2_000_000_000, "quantity": 3, "id": 1},
        {"key": "ORD-5", "orderId": 5, "orderNumber": "ORD-5", "orderLocation": "Côte d'Ivoire",
         "itemName": "Plasticware Set", "price": 1, "quantity": 1, "id": 1},
        {"key": "ORD-6", "orderId": 6, "orderNumber": "ORD-6", "orderLocation": "ÇANKIRI",
         "itemName": "Plastic", "price": 1, "quantity": 1, "id": 1},
    ])
    routed = rows(orders.order_pattern_routed(spark, scratch), "orderNumber", "totalAmount", "route")
    assert routed == [("ORD-1", 66, "plastic"), ("ORD-2", 60, "notplastic"),
                      ("ORD-3", 250, "notplastic"), ("ORD-4", 6_000_000_000, "notplastic"),
                      ("ORD-5", 1, "plastic"), ("ORD-6", 1, "plastic")]
    assert rows(orders.reward_large(spark, scratch), "orderNumber") == [("ORD-1",), ("ORD-2",)]
    assert rows(orders.reward_large_expensive(spark, scratch), "orderNumber") == [("ORD-1",)]
    assert rows(orders.reward_by_location(spark, scratch), "key") == [("Canada",)]
    storage = dict(rows(orders.order_storage_encoded(spark, scratch), "orderNumber", "key"))
    assert storage["ORD-1"] == "T1JELTE=" and storage["ORD-3"] == "T1JELTM="
    fraud = rows(orders.fraud_totals(spark, scratch), "src_offset", "location_redacted", "total_amount")
    assert fraud == [(0, "C***", 66), (1, "c***", 60), (4, "C***", 1)]
    counts = dict(rows(orders.order_fanout(spark, scratch), "output", "rows_written"))
    assert counts == {"pattern_plastic": 3, "pattern_notplastic": 3, "reward": 1,
                      "storage": 6, "fraud": 3}


def test_pattern_json_keeps_nulls_and_field_names(spark, scratch):
    write_topic(spark, scratch, "order_log", [
        {"orderId": 1, "orderNumber": "ORD-1", "orderLocation": 'Zürich "Nord"',
         "orderDateTime": wall(9, 5, 7), "itemName": None, "price": 3, "quantity": 4, "id": 1}])
    (value,) = rows(orders.order_pattern_encoded(spark, scratch), "value")[0]
    assert value == ('{"itemName":null,"totalAmoumt":12,"orderDateTime":"2026-03-10 09:05:07",'
                     '"orderLocation":"Zürich \\"Nord\\"","orderNumber":"ORD-1"}')


def test_feedback_words(spark, scratch):
    write_topic(spark, scratch, "feedback_log", [
        {"key": "A", "location": "A", "feedback": "Good good BAD", "rating": 1},
        {"key": "A", "location": "A", "feedback": "good, helpful", "rating": 1},
        {"key": "B", "location": "B", "feedback": "sad unhappy", "rating": 1},
        {"key": "B", "location": "B", "feedback": "", "rating": 1},
        {"key": "B", "location": None, "feedback": "happy\u00a0good good\u3000sad\thappy",
         "rating": 1},
        {"key": "B", "location": "B", "feedback": None, "rating": 1},
    ])
    # No-break and ideographic spaces do not split: only the last "happy" is a token.
    assert rows(feedback.good_words(spark, scratch), "key", "word") == [
        ("A", "good"), ("A", "good"), ("A", "helpful"), ("B", "happy")]
    by_loc = rows(feedback.sentiment_by_location(spark, scratch), "sentiment", "location", "word_count")
    assert by_loc == [("bad", "A", 1), ("bad", "B", 1), ("good", "A", 3)]
    by_word = rows(feedback.sentiment_by_word(spark, scratch), "sentiment", "word", "word_count")
    assert by_word == [("bad", "bad", 1), ("bad", "sad", 1), ("good", "good", 2),
                       ("good", "happy", 1), ("good", "helpful", 1)]


def test_running_ratings(spark, scratch):
    write_topic(spark, scratch, "feedback_log", [
        {"key": "k", "location": "L", "rating": r, "feedback": ""} for r in (5, 4, 4, 4)])
    avg = rows(ratings.rating_running_average(spark, scratch), "src_offset", "averageRating")
    assert [a for _, a in avg] == [5.0, 4.5, 4.333333333333333, 4.25]
    hist = ratings.rating_running_histogram(spark, scratch).orderBy("src_offset").collect()
    assert [h.averageRating for h in hist] == [5.0, 4.5, 4.3, 4.3]
    assert [dict(h.ratingCountMap) for h in hist] == [{5: 1}, {4: 1, 5: 1}, {4: 2, 5: 1},
                                                      {4: 3, 5: 1}]
    final = ratings.rating_final_by_location(spark, scratch).collect()[0]
    assert (final.rating_count, final.rating_sum, final.averageRating) == (4, 17, 4.25)
    assert dict(final.ratingCountMap) == {4: 3, 5: 1}


def test_negative_half_rounds_up(spark, scratch):
    write_topic(spark, scratch, "feedback_log", [
        {"key": "k", "location": "L", "rating": r, "feedback": ""} for r in (-1, 0, 0, 0)])
    hist = ratings.rating_running_histogram(spark, scratch).orderBy("src_offset").collect()
    assert [h.averageRating for h in hist] == [-1.0, -0.5, -0.3, -0.2]


def test_flash_votes(spark, scratch):
    write_topic(spark, scratch, "flash_vote_log", [
        {"customerId": "u1", "itemName": "A", "record_ts": dt.datetime(2026, 3, 14, 8, 39, 59, 999000, tzinfo=dt.timezone.utc)},
        {"customerId": "u2", "itemName": "A", "record_ts": dt.datetime(2026, 3, 14, 8, 40, tzinfo=dt.timezone.utc)},
        {"customerId": "u1", "itemName": "B", "record_ts": dt.datetime(2026, 3, 14, 8, 50, tzinfo=dt.timezone.utc)},
        {"customerId": "u2", "itemName": "B", "record_ts": dt.datetime(2026, 3, 14, 8, 50, 0, 1000, tzinfo=dt.timezone.utc)},
        {"customerId": "u3", "itemName": "C", "tombstone": True,
         "record_ts": dt.datetime(2026, 3, 14, 8, 45, tzinfo=dt.timezone.utc)},
    ])
    assert rows(flashsale.flash_current_vote(spark, scratch), "customerId", "itemName") == [
        ("u1", "B"), ("u2", "B")]
    assert rows(flashsale.flash_vote_tally(spark, scratch), "itemName", "votes") == [("A", 0), ("B", 2)]
    assert rows(flashsale.flash_vote_tally_timed(spark, scratch), "itemName", "votes") == [
        ("A", 1), ("B", 1)]


def test_inventory_windows(spark, scratch):
    write_topic(spark, scratch, "inventory_log", [
        {"key": "i", "item": "i", "type": "ADD", "quantity": 10, "transactionTime": wall(10)},
        {"key": "i", "item": "i", "type": "REMOVE", "quantity": 3, "transactionTime": wall(10, 30)},
        {"key": "i", "item": "i", "type": "add", "quantity": 2, "transactionTime": wall(11)},
        {"key": "i", "item": "i", "type": None, "quantity": 1, "transactionTime": None,
         "record_ts": ts(11, 10)},
        {"key": None, "item": "i", "type": "ADD", "quantity": 100, "transactionTime": wall(11)},
    ])
    assert rows(inventory.inventory_gross(spark, scratch), "key", "total_quantity") == [("i", 16)]
    assert rows(inventory.inventory_net(spark, scratch), "key", "net_quantity") == [("i", 4)]
    tum = rows(inventory.inventory_tumbling(spark, scratch), "window_start", "net_quantity")
    assert [(w.hour, n) for w, n in tum] == [(10, 7), (11, -3)]
    hop = rows(inventory.inventory_hopping(spark, scratch), "window_start", "net_quantity")
    assert [(w.strftime("%H:%M"), n) for w, n in hop] == [
        ("09:20", 10), ("09:40", 7), ("10:00", 7), ("10:20", -6), ("10:40", -3), ("11:00", -3)]
    run = rows(inventory.inventory_running_total(spark, scratch), "src_offset", "running_net")
    assert run == [(0, 10), (1, 7), (2, 5), (3, 4)]


def test_berlin_spring_forward_gap(spark, scratch):
    write_topic(spark, scratch, "inventory_log", [
        {"key": "i", "item": "i", "type": "ADD", "quantity": 1,
         "transactionTime": dt.datetime(2026, 3, 29, 2, 30)},
        {"key": "i", "item": "i", "type": "ADD", "quantity": 2,
         "transactionTime": dt.datetime(2026, 3, 29, 1, 30)}])
    got = rows(inventory.inventory_tumbling_local_zone(spark, scratch), "window_start", "net_quantity")
    # 02:30 does not exist in Berlin that night; it moves to 03:30 CEST = 01:30 UTC.
    assert [(w.hour, n) for w, n in got] == [(0, 2), (1, 1)]


def test_order_payment_bounds(spark, scratch):
    write_topic(spark, scratch, "online_order_log", [
        {"key": k, "onlineOrderNumber": k, "orderDateTime": wall(10), "totalAmount": 5,
         "username": "u"} for k in ("1", "2", "3")])
    write_topic(spark, scratch, "online_payment_log", [
        {"key": "1", "onlineOrderNumber": "1", "paymentNumber": "p1", "paymentDateTime": wall(11)},
        {"key": "1", "onlineOrderNumber": "1", "paymentNumber": "p2", "paymentDateTime": wall(9)},
        {"key": "2", "onlineOrderNumber": "2", "paymentNumber": "p3", "paymentDateTime": wall(11, 0, 1)},
        {"key": "4", "onlineOrderNumber": "4", "paymentNumber": "p4", "paymentDateTime": wall(10)},
    ])
    inner = payments.order_payment_inner(spark, scratch)
    assert rows(inner, "key", "payment_offset") == [("1", 0), ("1", 1)]
    assert all(r.paymentNumber is None for r in inner.collect())
    assert len(payments.order_payment_left(spark, scratch).collect()) == 4
    outer = rows(payments.order_payment_outer(spark, scratch), "key", "onlineOrderNumber",
                 "totalAmount", "payment_offset")
    assert outer == [("1", "1", 5, 0), ("1", "1", 5, 1), ("2", "2", 5, None), ("2", None, 0, 2),
                     ("3", "3", 5, None), ("4", None, 0, 3)]
    delay = payments.payment_delay_by_method(spark, scratch).collect()[0]
    assert (delay.pair_count, delay.min_delay_s, delay.max_delay_s) == (2, -3600, 3600)


def test_premium_level_at_purchase(spark, scratch):
    same = ts(12)
    write_topic(spark, scratch, "premium_user_log", [
        {"key": "u", "username": "u", "level": "GOLD", "record_ts": ts(10, 1), "src_offset": 0},
        {"key": "u", "username": "u", "level": "silver", "record_ts": ts(11, 1), "src_offset": 1},
        {"key": "u", "username": "u", "level": "diamond", "record_ts": same, "src_offset": 2},
        {"key": "u", "username": None, "level": None, "tombstone": True, "record_ts": ts(13, 1),
         "src_offset": 3},
    ])
    write_topic(spark, scratch, "premium_purchase_log", [
        {"username": "u", "item": "x", "purchaseNumber": f"b{i + 1}", "record_ts": t}
        for i, t in enumerate([ts(10), ts(11), ts(11, 30), same, ts(14)])])
    inner = rows(premium.premium_offer_inner(spark, scratch), "purchaseNumber", "level")
    assert inner == [("b2", "GOLD"), ("b4", "diamond")]
    left = rows(premium.premium_offer_left(spark, scratch), "purchaseNumber", "level")
    assert left == [("b1", None), ("b2", "GOLD"), ("b3", None), ("b4", "diamond"), ("b5", None)]
    assert rows(premium.premium_offer_by_level(spark, scratch), "level", "offer_count") == [
        ("diamond", 1), ("gold", 1)]
    assert premium.premium_members_current(spark, scratch).count() == 0


def test_design_votes_follow_offsets(spark, scratch):
    write_topic(spark, scratch, "color_vote_log", [
        {"key": "u1", "username": "u1", "color": "red", "voteDateTime": wall(10, 5)},
        {"key": "u1", "username": "u1", "color": "blue", "voteDateTime": wall(10)},
        {"key": "u2", "username": "u2", "color": "red"},
        {"key": "u4", "username": "u4", "color": "red"},
        {"key": "u4", "username": "u4", "color": None, "tombstone": True},
    ])
    write_topic(spark, scratch, "layout_vote_log", [
        {"key": "u1", "username": "u1", "layout": "grid"},
        {"key": "u3", "username": "u3", "layout": "list"}])
    assert rows(design.design_vote_inner(spark, scratch), "key", "color", "layout") == [
        ("u1", "blue", "grid")]
    assert len(design.design_vote_left(spark, scratch).collect()) == 2
    outer = rows(design.design_vote_outer(spark, scratch), "key", "color", "layout")
    assert outer == [("u1", "blue", "grid"), ("u2", "red", None), ("u3", None, "list")]
    assert rows(design.design_color_tally(spark, scratch), "color", "voters") == [("blue", 1)]
    assert rows(design.color_vote_current(spark, scratch), "key", "color") == [
        ("u1", "blue"), ("u2", "red")]


def test_promotions(spark, scratch):
    # Promotion texts made up for this test, some deliberately malformed.
    values = ['{"promotionCode":"sale10"}', '{"promotionCode":15}', '{oops', '',
              '{"promotionCode":"a","promotionCode":"straße"}', '{}', '{"promotionCode":null}',
              '{"promotionCode":{"x":1}}', '[{"promotionCode":"x"}]',
              '{"promotionCode":"x","channel":"email"}', None, '{"promotionCode":1.50}',
              '{"promotionCode":1e3}']
    write_topic(spark, scratch, "promotion_log", [
        {"key": f"p{i}", "value": v, "tombstone": v is None} for i, v in enumerate(values)])
    text = dict(rows(promotions.promotion_upper_text(spark, scratch), "src_offset", "value"))
    assert text[0] == '{"PROMOTIONCODE":"SALE10"}' and text[10] is None
    code = {r.src_offset: (r.promotionCode, r.value)
            for r in promotions.promotion_upper_code(spark, scratch).collect()}
    assert code == {0: ("SALE10", '{"promotionCode":"SALE10"}'),
                    1: ("15", '{"promotionCode":"15"}'),
                    4: ("STRASSE", '{"promotionCode":"STRASSE"}'),
                    5: (None, '{"promotionCode":null}'), 6: (None, '{"promotionCode":null}'),
                    9: ("X", '{"promotionCode":"X"}'),
                    11: ("1.50", '{"promotionCode":"1.50"}'), 12: ("1E3", '{"promotionCode":"1E3"}')}
    strict = dict(rows(promotions.promotion_strict_check(spark, scratch), "src_offset", "reason"))
    assert strict == {2: "malformed", 3: "malformed", 7: "malformed", 8: "malformed",
                      9: "unknown_field"}
    quarantine = rows(promotions.promotion_quarantine(spark, scratch), "src_offset")
    assert quarantine == [(2,), (3,), (7,), (8,)]


def test_copies_count_once(spark, scratch):
    rec = {"key": "i", "item": "i", "type": "ADD", "quantity": 5, "transactionTime": wall(10),
           "src_offset": 7, "record_ts": ts(10, 1)}
    write_topic(spark, scratch, "inventory_log", [rec, dict(rec), dict(rec, src_offset=8)])
    assert rows(inventory.inventory_net(spark, scratch), "key", "net_quantity") == [("i", 10)]
    assert len(inventory.inventory_running_total(spark, scratch).collect()) == 2


def test_jobs_over_merged_copies_skip_deduplication(spark, small_root, scratch):
    from retailflow.plans import landing
    from retailflow.sources.topics import read_topic
    from retailflow.operators.records import is_distinct
    landing.topic_dedup_merge(spark, small_root, copy_root=scratch).collect()
    again = {r.table_name: (r.rows_read, r.records_kept)
             for r in landing.topic_dedup_merge(spark, small_root, copy_root=scratch).collect()}
    assert all(rows >= kept for rows, kept in again.values())
    assert is_distinct(read_topic(spark, scratch, "inventory_log"))
    plan = inventory.net_stock(read_topic(spark, scratch, "inventory_log"))._jdf.queryExecution() \
        .executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert sorted(inventory.inventory_net(spark, scratch).collect()) == sorted(
        inventory.inventory_net(spark, small_root).collect())
    assert sorted(orders.orders_masked(spark, scratch).collect()) == sorted(
        orders.orders_masked(spark, small_root).collect())


def test_staged_design_votes_equal_direct_jobs(spark, small_root, scratch):
    from retailflow.sources.topics import read_topic
    design.write_vote_stages(read_topic(spark, small_root, "color_vote_log"),
                             read_topic(spark, small_root, "layout_vote_log"), scratch)
    for how, job in (("inner", design.design_vote_inner), ("left", design.design_vote_left),
                     ("full", design.design_vote_outer)):
        staged = design.pairs_from_stages(spark, scratch, how)
        direct = job(spark, small_root)
        assert staged.exceptAll(direct).count() == 0 and direct.exceptAll(staged).count() == 0
