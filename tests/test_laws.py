"""Laws between jobs: routes, tallies, window totals, join containment, partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from retailflow.plans import design, flashsale, inventory, orders, payments, premium
from tests.conftest import data_dir

SCALES = ["sf0.01", "odd"]


def _ids(df, *cols):
    return df.select(*cols)


@pytest.mark.parametrize("scale", SCALES)
def test_every_order_in_exactly_one_route(spark, scale):
    routed = orders.order_pattern_routed(spark, data_dir(scale))
    assert routed.groupBy("src_partition", "src_offset").count().where("count > 1").count() == 0
    assert routed.count() == orders.orders_masked(spark, data_dir(scale)).count()
    assert set(r.route for r in routed.select("route").distinct().collect()) <= {"plastic", "notplastic"}


@pytest.mark.parametrize("scale", SCALES)
def test_tally_sums_to_current_voters(spark, scale):
    root = data_dir(scale)
    total = flashsale.flash_vote_tally(spark, root).agg(F.sum("votes")).first()[0]
    assert total == flashsale.flash_current_vote(spark, root).count()
    pairs = design.design_pair_tally(spark, root).agg(F.sum("voters")).first()[0] or 0
    assert pairs == design.design_vote_inner(spark, root).count()


@pytest.mark.parametrize("scale", SCALES)
def test_window_totals_add_up_to_net(spark, scale):
    root = data_dir(scale)
    net = {r.key: r.net_quantity for r in inventory.inventory_net(spark, root).collect()}
    tumbling = inventory.inventory_tumbling(spark, root).groupBy("key").agg(F.sum("net_quantity").alias("s"))
    hopping = inventory.inventory_hopping(spark, root).groupBy("key").agg(F.sum("net_quantity").alias("s"))
    assert {r.key: r.s for r in tumbling.collect()} == net
    assert {r.key: r.s for r in hopping.collect()} == {k: 3 * v for k, v in net.items()}
    last = (inventory.inventory_running_total(spark, root).groupBy("key")
            .agg(F.max_by("running_net", "src_offset").alias("s")))
    assert {r.key: r.s for r in last.collect()} == net


@pytest.mark.parametrize("scale", SCALES)
def test_joins_contain_each_other(spark, scale):
    root = data_dir(scale)
    ids = ["order_partition", "order_offset", "payment_partition", "payment_offset"]
    inner = _ids(payments.order_payment_inner(spark, root), *ids)
    left = _ids(payments.order_payment_left(spark, root), *ids)
    outer = _ids(payments.order_payment_outer(spark, root), *ids)
    assert inner.exceptAll(left).count() == 0 and left.exceptAll(outer).count() == 0
    d_inner = design.design_vote_inner(spark, root)
    d_left = design.design_vote_left(spark, root)
    d_outer = design.design_vote_outer(spark, root)
    assert d_inner.exceptAll(d_left).count() == 0 and d_left.exceptAll(d_outer).count() == 0
    p_inner = premium.premium_offer_inner(spark, root)
    p_left = premium.premium_offer_left(spark, root).where(F.col("level").isNotNull())
    assert p_inner.exceptAll(p_left).count() == 0 and p_left.exceptAll(p_inner).count() == 0


@pytest.mark.parametrize("job", [inventory.inventory_running_total, premium.premium_offer_left,
                                 payments.order_payment_outer],
                         ids=lambda j: j.__name__)
def test_results_do_not_depend_on_partitioning(spark, job):
    root = data_dir("sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = job(spark, root)
        few_rows = few.collect()
        spark.conf.set("spark.sql.shuffle.partitions", "37")
        many_rows = job(spark, root).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(few_rows, key=repr) == sorted(many_rows, key=repr)
