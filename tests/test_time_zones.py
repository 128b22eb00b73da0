"""Results do not depend on the session time zone."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailflow.plans import feedback, flashsale, inventory, orders, payments, premium


def _canonical(df):
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            cols.append(F.unix_micros(f.name).alias(f.name))
        elif isinstance(f.dataType, T.TimestampNTZType):
            cols.append(F.col(f.name).cast("string").alias(f.name))
        else:
            cols.append(F.col(f.name))
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


JOBS = [inventory.inventory_event_time, inventory.inventory_tumbling,
        inventory.inventory_late_records, inventory.inventory_tumbling_local_zone,
        orders.order_revenue_hourly, orders.order_pattern_encoded,
        feedback.sentiment_hourly_by_location, flashsale.flash_vote_tally_timed,
        payments.order_payment_outer, premium.premium_offer_left]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_same_result_in_any_session_zone(spark, small_root, job):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = _canonical(job(spark, small_root))
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        other = _canonical(job(spark, small_root))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == other
