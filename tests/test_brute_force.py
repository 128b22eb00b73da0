"""Jobs without expected-result SQL, checked against plain-Python versions of their rules."""

from __future__ import annotations

import json
import os

import numpy as np
import pandas as pd
import pytest

from retailflow.plans import flashsale, inventory, promotions, ratings
from tests.conftest import data_dir


def _distinct(table: str, scale: str) -> pd.DataFrame:
    pdf = pd.read_parquet(os.path.join(data_dir(scale), f"{table}.parquet"))
    return pdf.drop_duplicates(["src_partition", "src_offset"]).reset_index(drop=True)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_running_histogram(spark, scale):
    fb = _distinct("feedback_log", scale)
    fb = fb[fb["location"].notna()].sort_values(["record_ts", "src_partition", "src_offset"])
    expected = {}
    for loc, part in fb.groupby("location", sort=False):
        counts: dict[int, int] = {}
        for r in part.itertuples():
            counts[r.rating] = counts.get(r.rating, 0) + 1
            n = sum(counts.values())
            mean = sum(k * v for k, v in counts.items()) / n
            expected[(r.src_partition, r.src_offset)] = (
                dict(counts), np.floor(mean * 10 + 0.5) / 10)
    got = ratings.rating_running_histogram(spark, data_dir(scale)).collect()
    assert len(got) == len(expected)
    for row in got:
        hist, mean = expected[(row.src_partition, row.src_offset)]
        assert dict(row.ratingCountMap) == hist
        assert row.averageRating == pytest.approx(mean)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_final_rating_state_is_last_running_row(spark, scale):
    final = {r.location: r for r in ratings.rating_final_by_location(spark, data_dir(scale)).collect()}
    fb = _distinct("feedback_log", scale)
    fb = fb[fb["location"].notna()]
    for loc, part in fb.groupby("location"):
        row = final[loc]
        assert row.rating_count == len(part)
        assert row.rating_sum == int(part["rating"].sum())
        assert dict(row.ratingCountMap) == part["rating"].value_counts().to_dict()
        assert row.averageRating == pytest.approx(part["rating"].sum() / len(part))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quantiles_within_rank_error(spark, scale):
    inv = _distinct("inventory_log", scale)
    inv = inv[inv["key"].notna()]
    got = {r.key: r for r in inventory.inventory_quantity_quantiles_approx(spark, data_dir(scale)).collect()}
    assert len(got) == inv["key"].nunique()
    for key, part in inv.groupby("key"):
        q = np.sort(part["quantity"].to_numpy())
        n = len(q)
        row = got[key]
        assert row.record_count == n
        for p, v in ((0.5, row.p50_quantity), (0.95, row.p95_quantity)):
            below = np.searchsorted(q, v, side="left")
            at_most = np.searchsorted(q, v, side="right")
            assert below <= (p + 0.01) * n and at_most >= (p - 0.01) * n, (key, p, v)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_voter_estimates(spark, scale):
    fv = _distinct("flash_vote_log", scale)
    fv = fv[~fv["tombstone"] & fv["customerId"].notna() & fv["itemName"].notna()]
    exact = fv.groupby("itemName")["customerId"].nunique().to_dict()
    got = {r.itemName: r.voters_estimate
           for r in flashsale.flash_vote_distinct_voters_approx(spark, data_dir(scale)).collect()}
    assert set(got) == set(exact)
    errors = [abs(got[i] - n) / n for i, n in exact.items()]
    assert max(errors) <= 0.15
    assert np.mean([e <= 0.05 for e in errors]) >= 0.95


def _lenient_code(value):
    """Decode like a lenient JSON object reader; returns (ok, code text)."""
    try:
        # Numbers keep the digits they were written with.
        obj = json.loads(value, parse_int=str, parse_float=str)
    except (ValueError, TypeError):
        return False, None
    if not isinstance(obj, dict):
        return False, None
    code = obj.get("promotionCode")
    if isinstance(code, (dict, list)):
        return False, None
    if isinstance(code, bool):
        return True, "true" if code else "false"
    return True, code


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_promotion_codes(spark, scale):
    pr = _distinct("promotion_log", scale)
    pr = pr[~pr["tombstone"] & pr["value"].notna()]
    expected = {}
    for r in pr.itertuples():
        ok, code = _lenient_code(r.value)
        if ok:
            upper = code.upper() if code is not None else None
            expected[(r.src_partition, r.src_offset)] = (
                upper, json.dumps({"promotionCode": upper}, ensure_ascii=False, separators=(",", ":")))
    got = {(r.src_partition, r.src_offset): (r.promotionCode, r.value)
           for r in promotions.promotion_upper_code(spark, data_dir(scale)).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_promotion_strict_reasons(spark, scale):
    pr = _distinct("promotion_log", scale)
    pr = pr[~pr["tombstone"] & pr["value"].notna()]
    expected = {}
    for r in pr.itertuples():
        ok, _ = _lenient_code(r.value)
        if not ok:
            expected[(r.src_partition, r.src_offset)] = "malformed"
            continue
        keys = [k for k, _ in json.loads(r.value, object_pairs_hook=lambda kv: kv)]
        if any(k != "promotionCode" for k in keys):
            expected[(r.src_partition, r.src_offset)] = "unknown_field"
    got = {(r.src_partition, r.src_offset): r.reason
           for r in promotions.promotion_strict_check(spark, data_dir(scale)).collect()}
    assert got == expected


def test_upper_text_is_idempotent(spark):
    from pyspark.sql import functions as F
    once = promotions.promotion_upper_text(spark, data_dir("sf0.01"))
    twice = once.select("src_partition", "src_offset", "key", F.upper("value").alias("value"))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_encoded_patterns(spark, scale):
    from retailflow.plans import orders
    od = _distinct("order_log", scale)
    expected = {}
    for r in od.itertuples():
        when = None if pd.isna(r.orderDateTime) else r.orderDateTime.strftime("%Y-%m-%d %H:%M:%S")
        message = {"itemName": r.itemName, "totalAmoumt": int(r.price) * int(r.quantity),
                   "orderDateTime": when, "orderLocation": r.orderLocation,
                   "orderNumber": r.orderNumber}
        expected[(r.src_partition, r.src_offset)] = json.dumps(
            message, ensure_ascii=False, separators=(",", ":"))
    got = {(r.src_partition, r.src_offset): r.value
           for r in orders.order_pattern_encoded(spark, data_dir(scale)).collect()}
    assert got == expected
