"""Approximate jobs stay within their stated error of the exact answer."""

import math

import pytest
from pyspark.sql import functions as F

from shipmart.plans import analytics
from shipmart.plans.models import Models


def rank_window_ok(values, p, got):
    """``got`` is one of the values whose rank range overlaps ceil(p*m) +/- 0.01*m."""
    if got is None:
        return not values
    m = len(values)
    target = math.ceil(p * m)
    lo, hi = target - 0.01 * m, target + 0.01 * m
    ordered = sorted(values)
    ranks = [i + 1 for i, v in enumerate(ordered) if v == got]
    return bool(ranks) and min(ranks) <= hi and max(ranks) >= lo


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_customers_within_five_percent(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    got = {(r.plant_code, r.order_month): (r.orders, r.customers)
           for r in analytics.distinct_customers_approx(spark, source).collect()}
    orders = Models(spark, source).stg_sales_orders()
    exact = orders.groupBy("plant_code", F.trunc("order_created_date", "month").alias("m")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("customer_id").alias("c")).collect()
    assert len(got) == len(exact)
    for r in exact:
        n, c = got[(r.plant_code, r.m)]
        assert n == r.n
        assert abs(c - r.c) <= math.ceil(0.05 * r.c)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_percentiles_within_rank_tolerance(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    fact = Models(spark, source).fct_logistics_performance().cache()
    transit = {r.carrier_id: r for r in analytics.kpis.transit_time_percentiles_approx(fact).collect()}
    groups = fact.where(F.col("transit_days").isNotNull()).groupBy("carrier_id").agg(
        F.collect_list("transit_days").alias("t"), F.collect_list("total_lead_time_days").alias("l")).collect()
    assert len(groups) == len(transit)
    for g in groups:
        r = transit[g.carrier_id]
        assert r.measured == len(g.t)
        assert rank_window_ok(g.t, 0.5, r.p50_transit_days) and rank_window_ok(g.t, 0.9, r.p90_transit_days)
        assert rank_window_ok(g.l, 0.5, r.p50_lead_time_days) and rank_window_ok(g.l, 0.9, r.p90_lead_time_days)
    hours = {r.warehouse_id: r for r in analytics.kpis.processing_hours_percentiles_approx(fact).collect()}
    per_wh = fact.where(F.col("warehouse_processing_hours").isNotNull()).groupBy("warehouse_id").agg(
        F.collect_list("warehouse_processing_hours").alias("h")).collect()
    for g in per_wh:
        r = hours[g.warehouse_id]
        assert r.measured == len(g.h)
        for p, got in ((0.5, r.p50_hours), (0.9, r.p90_hours), (0.99, r.p99_hours)):
            assert rank_window_ok(g.h, p, got)
    fact.unpersist()
