"""A hot order and hot references (a third of all rows) give exact results.

The rows are made up for the test. Hot keys are found with small thresholds,
so that their rows are dealt out over tasks.
"""

import contextlib
import io

from pyspark.sql import functions as F

from shipmart.operators import intermediate, staging
from tests.oracle import normalise
from tests.test_golden import EVENT_COLS, INVOICE_COLS, ORDER_COLS, TRACK_COLS, text_frame

SKEW_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "8",
}


def skewed_inputs(spark):
    orders = [(f"{i:04d}", "01.07.2025", "C", "M", "1", "1000", "07.07.2025", "03.07.2025", "01", "1", "A")
              for i in range(300)] + [(None, "01.07.2025", "C", "M", "1", "1000", None, None, "01", "1", "A")]
    tracking = [(f"SH-{i}", f"{i:04d}", "dhl", "07/03/2025", "07/05/2025", "07/04/2025", "100", "Delivered",
                 "X", "S", "T") for i in range(1, 300, 2)]
    tracking += [(f"SH-{9000 + j % 7}" if j % 3 else None, "0000", "dhl", "07/03/2025", "07/05/2025", None,
                  str(j), "In Transit", "X", "S", "T") for j in range(300)]
    invoices = [(f"{k}", "V", "SH-9001", "08.07.2025", "08.07.2025", "5", "JPY", "1", "2", "R", "T", "J", "x")
                for k in range(200)]
    invoices += [(f"9{k}", "V", f"SH-{k}", "08.07.2025", "08.07.2025", "7", "JPY", "1", "2", "R", "T", "J", "x")
                 for k in range(1, 300, 2)]
    events = [(str(i), f"{i % 300:04d}", "W1", "PICK_START", "02.07.2025 08:00:00", None) for i in range(600)]
    return (text_frame(spark, orders, ORDER_COLS), text_frame(spark, events, EVENT_COLS),
            text_frame(spark, tracking, TRACK_COLS), text_frame(spark, invoices, INVOICE_COLS))


def plain_left_joins(orders, milestones, shipments, totals):
    rows = orders.select(*intermediate.ORDER_COLUMNS).join(milestones, "sales_document_id", "left") \
        .join(shipments.select("sales_document_id", *intermediate.TRACKING_COLUMNS), "sales_document_id", "left")
    return rows.join(totals, "shipment_ref_standardized", "left").select(
        *intermediate.ORDERS_WITH_SHIPMENTS_COLUMNS, *intermediate.INVOICE_TOTAL_COLUMNS)


def hot_places(hot):
    return {r["_place"]: r["_shares"] for r in hot.collect()}


def places_of(spark, keys):
    frame = spark.createDataFrame([(k,) for k in keys], "k string")
    return {r[0] for r in frame.select(intermediate._place("k")).collect()}


def test_hot_keys_keep_exact_results_under_skew_splitting(spark):
    saved = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    try:
        raw_orders, raw_events, raw_tracking, raw_invoices = skewed_inputs(spark)
        orders = staging.stg_sales_orders(raw_orders)
        milestones = intermediate.shipment_milestones(staging.stg_warehouse_events(raw_events))
        shipments = staging.stg_shipments(raw_tracking)
        totals = intermediate.invoice_totals(staging.stg_carrier_invoices(raw_invoices))
        hot_orders = intermediate.hot_keys(shipments, "sales_document_id", key_rows=100)
        hot_refs = intermediate.hot_keys(shipments, "shipment_ref_standardized", key_rows=20)
        refs = places_of(spark, [str(9000 + j) for j in range(7)])
        assert hot_places(hot_orders) == dict.fromkeys(places_of(spark, ["0000"]), 3)
        assert set(hot_places(hot_refs)) == refs and min(hot_places(hot_refs).values()) == 2
        both = intermediate.hot_keys_by_column(shipments, ["sales_document_id", "shipment_ref_standardized"],
                                               key_rows=20)
        assert set(hot_places(both["sales_document_id"])) == places_of(spark, ["0000"])
        assert hot_places(both["shipment_ref_standardized"]) == hot_places(hot_refs)
        rows_ = intermediate.orders_with_shipments(orders, milestones, shipments, hot_orders)
        costs = intermediate.shipment_costs(rows_, totals, hot_refs)
        got = costs.drop("invoice_match_status")
        rows = got.collect()
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            got.explain()
        want = plain_left_joins(orders, milestones, shipments, totals).collect()
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert len(rows) == 150 + 300 + 149 + 1  # tracked, hot order, untracked, order without id
    assert normalise(rows) == normalise(want)
    plan = out.getvalue()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" in plan
    hot = [r for r in rows if r.sales_document_id == "0000"]
    with_invoices = sum(1 for j in range(300) if j % 3 and j % 7 == 1)
    assert len(hot) == 300 and sum(1 for r in hot if r.invoice_count == 200) == with_invoices


def test_many_hot_keys_give_exact_results(spark):
    orders, events, tracking, invoices = skewed_inputs(spark)
    orders, shipments = staging.stg_sales_orders(orders), staging.stg_shipments(tracking)
    milestones = intermediate.shipment_milestones(staging.stg_warehouse_events(events))
    totals = intermediate.invoice_totals(staging.stg_carrier_invoices(invoices))
    hot = intermediate.hot_keys_by_column(shipments, ["sales_document_id", "shipment_ref_standardized"], key_rows=0)
    assert hot["sales_document_id"].count() == 151 and hot["shipment_ref_standardized"].count() == 157
    rows = intermediate.orders_with_shipments(orders, milestones, shipments, hot["sales_document_id"])
    costs = intermediate.shipment_costs(rows, totals, hot["shipment_ref_standardized"]).drop("invoice_match_status")
    assert normalise(costs.collect()) == normalise(plain_left_joins(orders, milestones, shipments, totals).collect())


def test_no_task_gets_more_than_its_share_of_a_key(spark):
    """Even equal rows are dealt out, and keys below the limit stay as they are."""
    big = spark.range(0, 8000, 1, 8).selectExpr("if(id % 4 = 0, cast(id as string), 'hot') AS k", "id % 2 AS x")
    unique = big.select("k").distinct().selectExpr("k", "length(k) AS n")
    hot = intermediate.hot_keys(big, "k", key_rows=500)
    assert hot.count() == 1 and intermediate.hot_keys(big, "k", key_rows=6000) is None
    for how in ("inner", "left", "left_anti"):
        got = intermediate.join_unique(big, unique.where("k != '8'"), "k", how, hot)
        assert normalise(got.collect()) == normalise(big.join(unique.where("k != '8'"), "k", how).collect())
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined = intermediate.join_unique(big, unique, "k", "inner", hot).where("k = 'hot'")
        loads = joined.groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(loads) >= 4 and sum(r["count"] for r in loads) == 6000
