"""Plan shape: lookups broadcast, no Python in the fact, pruned scans, one shuffle per input."""

import contextlib
import io

from shipmart.plans.models import Models


def plan_text(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="simple")
    return out.getvalue()


def test_fact_plan_broadcasts_lookups_and_stays_in_the_jvm(spark, sf_small):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_text(Models(spark, sf_small).fct_logistics_performance())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("BroadcastHashJoin") == 2
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "WindowGroupLimit" in plan
    # orders and the milestone aggregate are shuffled once and reused by both tracking joins
    assert "ReusedExchange" in plan


def test_kpi_scan_reads_only_needed_columns(spark, sf_small):
    from shipmart.plans import analytics
    plan = plan_text(analytics.kpi_transit_time(spark, sf_small))
    tracking_scan = [line for line in plan.splitlines() if "raw_transport_tracking" in line]
    assert tracking_scan
    for line in tracking_scan:
        assert "destination_city" not in line and "tracking_number" not in line
