"""Each check reports the rows it exists to catch (an empty result proves little).

All rows are made up for the test; they start from the golden case.
"""

from pyspark.sql import functions as F

from shipmart.operators import quality
from shipmart.plans.models import Models
from tests.test_golden import (CARRIERS, EVENT_COLS, EVENTS, INVOICE_COLS, INVOICES, ORDER_COLS, ORDERS,
                               TRACK_COLS, TRACKING, WAREHOUSES, text_frame)


def models(spark, orders=ORDERS, tracking=TRACKING, carriers=CARRIERS, events=EVENTS):
    return Models(spark, tables={
        "raw_sales_orders": text_frame(spark, orders, ORDER_COLS),
        "raw_warehouse_events": text_frame(spark, events, EVENT_COLS),
        "raw_transport_tracking": text_frame(spark, tracking, TRACK_COLS),
        "raw_carrier_invoices": text_frame(spark, INVOICES, INVOICE_COLS),
        "carrier_mapping": text_frame(spark, carriers, ["raw_carrier_name", "standard_carrier_code",
                                                         "standard_carrier_name", "active_flag"]),
        "warehouse_mapping": text_frame(spark, WAREHOUSES, ["raw_warehouse_code", "standard_warehouse_id",
                                                             "warehouse_name", "region_site_type"]),
    })


def failures(m, dim_carrier=None):
    rows = quality.run_data_tests(m.fct_logistics_performance(), dim_carrier or m.dim_carrier(),
                                  m.dim_warehouse()).collect()
    return {(r.table_name, r.column_name, r.test_name): r.failures for r in rows if r.failures}


def test_repeated_tracking_row_breaks_uniqueness(spark):
    m = models(spark, tracking=TRACKING + [TRACKING[0]])
    assert failures(m) == {("fct_logistics_performance", "shipment_id", "unique"): 1}
    rows = quality.data_test_failing_rows(m.fct_logistics_performance(), m.dim_carrier(), m.dim_warehouse())
    assert [(r.value, r.n_records) for r in rows.collect()] == [("11", 2)]


def test_one_name_mapped_to_two_codes_fans_out(spark):
    m = models(spark, carriers=CARRIERS + [("dhl", "DHL2", "Other", "Y")])
    assert failures(m)[("fct_logistics_performance", "shipment_id", "unique")] == 1


def test_blank_order_id_is_caught(spark):
    orders = ORDERS + [(None, "06.07.2025", "C6", "M6", "1", "1000", "10.07.2025", "08.07.2025", "01", "1", "A")]
    assert failures(models(spark, orders=orders)) == {
        ("fct_logistics_performance", "shipment_id", "not_null"): 1,
        ("fct_logistics_performance", "sales_order_id", "not_null"): 1}


def test_carrier_missing_from_dimension_is_caught(spark):
    m = models(spark)
    dim = m.dim_carrier().where(F.col("carrier_id") != "SAGAWA")
    assert failures(m, dim_carrier=dim) == {("fct_logistics_performance", "carrier_id", "relationships"): 1}


def test_lower_case_status_is_not_accepted(spark):
    tracking = [TRACKING[0][:7] + ("delivered",) + TRACKING[0][8:]] + TRACKING[1:]
    m = models(spark, tracking=tracking)
    assert failures(m) == {("fct_logistics_performance", "shipment_status", "accepted_values"): 1}


def test_delivery_before_ship_date_breaks_the_sequence(spark):
    bad = ("SH-14", "504", "Sagawa", "07/05/2025", "07/08/2025", "07/04/2025", "4500", "Delivered", "X", "S", "T4")
    rows = quality.check_date_sequence(models(spark, tracking=TRACKING[:3] + [bad]).fct_logistics_performance())
    assert [r.shipment_id for r in rows.collect()] == ["14"]


def test_negative_freight_is_reported(spark):
    bad = TRACKING[3][:6] + ("-100",) + TRACKING[3][7:]
    rows = quality.check_non_negative(models(spark, tracking=TRACKING[:3] + [bad]).fct_logistics_performance())
    assert [(r.shipment_id, r.freight_cost_jpy) for r in rows.collect()] == [("14", -100)]


def test_backwards_milestones_are_reported(spark):
    events = EVENTS + [("14", "503", "W3", "PACK_START", "04.07.2025 22:00:00", None)]
    rows = quality.milestone_sequence_check(models(spark, events=events).shipment_milestones()).collect()
    assert [(r.sales_document_id, r.broken_pairs, r.first_broken) for r in rows] == [("503", 2, "pick_start_at")]


def test_unresolved_references(spark):
    m = models(spark)
    rows = quality.unresolved_reference_report(m.stg_shipments(), m.stg_sales_orders(), m.raw("carrier_mapping"),
                                               m.raw("warehouse_mapping")).collect()
    assert sorted((r.kind, r.raw_value, r.n_rows) for r in rows) == [("carrier", "Unknown Co", 1),
                                                                    ("plant", "9000", 1)]


def test_non_yen_postings_are_reported(spark):
    from tests.test_golden import INVOICE_COLS, INVOICES
    invoices = INVOICES + [("005", "V1", "SH-11", "09.07.2025", "09.07.2025", "80", "USD", "1000", "2025", "RE", "T",
                            "J1", "x"),
                           ("006", "V1", "SH77", "09.07.2025", "09.07.2025", "80", "jpy", "1000", "2025", "RE", "T",
                            "J1", "x")]
    m = models(spark)
    staged = m.stg_carrier_invoices().unionByName(
        Models(spark, tables={"raw_carrier_invoices": text_frame(spark, invoices[4:], INVOICE_COLS)})
        .stg_carrier_invoices())
    rows = quality.currency_anomaly_report(staged, m.tracked_shipments()).collect()
    assert sorted((r.invoice_document_id, r.currency_code, r.reaches_shipment) for r in rows) == [
        ("005", "USD", True), ("006", "jpy", False)]


def test_exact_billing_per_carrier(spark):
    rows = {r.carrier_id: r for r in quality.carrier_invoice_accuracy(models(spark).fct_logistics_performance())
            .collect()}
    assert (rows["DHL"].compared, rows["DHL"].billed_exactly, rows["DHL"].difference_jpy) == (1, 1, 0)
    assert (rows["YAMATO"].compared, rows["YAMATO"].billed_exactly, rows["YAMATO"].difference_jpy) == (1, 0, 8000)
