"""Streaming upserts end equal to the batch aggregate, across a stop and restart.

The event and invoice rows are made up for the test.
"""

import pytest
from pyspark.sql import functions as F

from shipmart.operators.intermediate import invoice_totals, shipment_milestones
from shipmart.operators.staging import stg_carrier_invoices, stg_warehouse_events
from shipmart.sources import tables
from shipmart.streaming import jobs
from shipmart.streaming.upsert import read_upserted, upsert_by_key
from tests.oracle import normalise
from tests.test_golden import EVENT_COLS, EVENTS, INVOICE_COLS, INVOICES, text_frame

LATE_EVENTS = [
    ("20", "503", "W3", "PACK_START", "05.07.2025 01:00:00", None),
    ("21", "501", "W1", "PICK_CONFIRM", "02.07.2025 08:05:00", "12"),
    ("22", None, "W9", "GOODS_ISSUE", "01.07.2025 07:00:00", "3"),
    ("23", "502", None, "GOODS_ISSUE", "03.07.2025 12:10:00", "4"),
    ("24", "502", None, "GOODS_ISSUE", "03.07.2025 12:50:00", None),
    ("1", "501", "W1", "GOODS_ISSUE", "02.07.2025 10:30:00", "10"),
]


def run_in_two_waves(spark, tmp_path, rows, columns, start, waves):
    arrivals, table, ckpt = str(tmp_path / "in"), str(tmp_path / "table"), str(tmp_path / "ckpt")
    schema = text_frame(spark, rows[:1], columns).schema
    for wave in waves:
        for chunk in wave:
            text_frame(spark, chunk, columns).coalesce(1).write.mode("append").parquet(arrivals)
        start(spark, arrivals, schema, table, ckpt).awaitTermination()
    return read_upserted(spark, table)


def test_milestones_stream_equals_batch(spark, tmp_path):
    rows = EVENTS + LATE_EVENTS
    got = run_in_two_waves(spark, tmp_path, rows, EVENT_COLS, jobs.stream_shipment_milestones,
                           [[EVENTS[:5], EVENTS[5:]], [LATE_EVENTS[:3], LATE_EVENTS[3:]]])
    want = shipment_milestones(stg_warehouse_events(text_frame(spark, rows, EVENT_COLS)))
    assert normalise(got.select(*want.columns).collect()) == normalise(want.collect())


def test_goods_issue_windows_follow_late_rows(spark, tmp_path):
    rows = EVENTS + LATE_EVENTS
    got = run_in_two_waves(spark, tmp_path, rows, EVENT_COLS, jobs.stream_goods_issue_throughput,
                           [[EVENTS], [LATE_EVENTS]])
    staged = stg_warehouse_events(text_frame(spark, rows, EVENT_COLS))
    want = (staged.where((F.col("process_type") == "GOODS_ISSUE") & F.col("confirmed_at").isNotNull())
            .groupBy("warehouse_code", F.date_trunc("hour", "confirmed_at").cast("timestamp_ntz").alias("window_start"))
            .agg(F.count(F.lit(1)).alias("goods_issues"), F.sum("quantity_confirmed").alias("units")))
    assert normalise(got.select(*want.columns).collect()) == normalise(want.collect())
    assert got.where(F.col("warehouse_code").isNull()).count() == 1


def test_invoice_totals_stream_counts_repeats_once_per_posting(spark, tmp_path):
    rows = INVOICES + [INVOICES[0], ("005", "V1", None, "12.07.2025", "12.07.2025", "5", "JPY", "1", "2", "R", "T",
                                     "J", "x")]
    got = run_in_two_waves(spark, tmp_path, rows, INVOICE_COLS, jobs.stream_invoice_totals,
                           [[rows[:2]], [rows[2:4], rows[4:]]])
    want = invoice_totals(stg_carrier_invoices(text_frame(spark, rows, INVOICE_COLS)))
    assert normalise(got.select(*want.columns).collect()) == normalise(want.collect())


def test_a_small_batch_leaves_most_files_alone(spark, tmp_path):
    path = str(tmp_path / "t")
    orders = spark.range(0, 2_000_000, 10_000).select(F.format_string("%010d", "id").alias("order_id"), F.lit(1).alias("n"))
    upsert_by_key(orders, path, ["order_id"])
    before = set(read_upserted(spark, path).inputFiles())
    upsert_by_key(orders.where("order_id >= '0001950000'").withColumn("n", F.lit(2)), path, ["order_id"])
    after = read_upserted(spark, path)
    assert len(before) >= 15
    assert len(before & set(after.inputFiles())) == len(before) - 1
    assert after.groupBy("n").count().orderBy("n").collect() == [(1, 195), (2, 5)]


def test_an_update_that_stops_half_way_loses_nothing(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "t")
    orders = spark.range(20).select(F.format_string("%010d", "id").alias("order_id"), F.lit(1).alias("n"))
    upsert_by_key(orders, path, ["order_id"])
    changed = orders.where("order_id < '0000000005'").withColumn("n", F.lit(2))

    def stop(*_):
        raise RuntimeError("the machine went away")

    with monkeypatch.context() as broken:
        broken.setattr(tables, "publish", stop)
        with pytest.raises(RuntimeError):
            upsert_by_key(changed, path, ["order_id"])
    assert read_upserted(spark, path).groupBy("n").count().collect() == [(1, 20)]
    upsert_by_key(changed, path, ["order_id"])
    assert read_upserted(spark, path).groupBy("n").count().orderBy("n").collect() == [(1, 15), (2, 5)]


def test_deliveries_meet_their_invoices_before_repeats_are_removed(spark, tmp_path, monkeypatch):
    """Made-up deliveries, each three times; every other one is billed."""
    plans, compare = [], jobs.unbilled_shipments

    def watched(deliveries, billed):
        plans.append(deliveries._jdf.queryExecution().optimizedPlan().toString())
        return compare(deliveries, billed)

    monkeypatch.setattr(jobs, "unbilled_shipments", watched)
    rows = spark.range(60).selectExpr(
        "string(id % 20) AS shipment_ref_standardized", "string(id % 20) AS sales_document_id", "'carrier' AS carrier_raw",
        "DATE'2025-01-01' AS actual_delivery_date", "5L AS freight_cost_jpy", "false AS is_invoice")
    posted = spark.range(0, 20, 2).selectExpr("string(id) AS shipment_ref_standardized", "DATE'2025-07-01' AS posting_date", "true AS is_invoice")
    for _ in range(2):
        jobs.update_unbilled(rows.unionByName(posted, allowMissingColumns=True), str(tmp_path / "t"))
        left = [int(r.sales_document_id) for r in jobs.read_unbilled(spark, str(tmp_path / "t")).collect()]
        assert sorted(left) == list(range(1, 20, 2))
    assert not any("Aggregate" in plan.split("InMemoryRelation")[0] for plan in plans)
