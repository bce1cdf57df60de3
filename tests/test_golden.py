"""Five hand-built orders whose fact rows, counts and calendar were derived by hand.

The order, event, tracking and invoice rows below are made up for the test.
"""

import datetime as dt

import pytest

from shipmart.operators import kpis, quality
from shipmart.plans.models import Models

ORDER_COLS = ["vbeln", "erdat", "kunnr", "matnr", "kwmeng", "werks", "vdatu", "edatu", "vsbed", "lprio",
              "auft_status"]
EVENT_COLS = ["tanum", "vbeln", "lgnum", "vorga", "confirm_ts", "menge_conf"]
TRACK_COLS = ["shipment_ref", "order_ref", "carrier", "ship_date", "planned_delivery_date",
              "actual_delivery_date", "freight_cost_jpy", "status", "destination_city", "service_level",
              "tracking_number"]
INVOICE_COLS = ["belnr", "lifnr", "vbeln_ref", "budat", "rechnungsdatum", "wrbtr", "waers", "bukrs", "gjahr",
                "blart", "zlsch", "mwskz", "sgtxt"]

ORDERS = [
    ("501", "01.07.2025", "C1", "M1", "10", "1000", "07.07.2025", "03.07.2025", "01", "1", "A"),
    ("501", "01.07.2025", "C1", "M1", "10", "1000", "07.07.2025", "03.07.2025", "01", "1", "A"),
    ("502", "02.07.2025", "C2", "M2", "5", "2000", "06.07.2025", "03.07.2025", "01", "1", "A"),
    ("503", "03.07.2025", "C3", "M3", "8", "3000", "10.07.2025", "05.07.2025", "01", "1", "A"),
    ("504", "03.07.2025", "C4", "M4", "2", "9000", None, "05.07.2025", "01", "1", "A"),
    ("505", "05.07.2025", "C5", "M5", "4", "4000", "12.07.2025", "08.07.2025", "01", "1", "A"),
]
EVENTS = [
    ("1", "501", "W1", "GOODS_ISSUE", "02.07.2025 10:30:00", "10"),
    ("2", "501", "W1", "PICK_START", "02.07.2025 08:00:00", None),
    ("3", "501", "W1", "PICK_CONFIRM", "02.07.2025 08:09:00", "10"),
    ("4", "501", "W1", "PACK_START", "02.07.2025 08:30:00", None),
    ("5", "501", "W1", "PACK_CONFIRM", "02.07.2025 09:00:00", "10"),
    ("6", "501", "W1", "LOAD", "02.07.2025 10:00:00", "10"),
    ("7", "502", "W2", "PICK_START", "03.07.2025 09:00:00", None),
    ("8", "502", "W2", "PICK_CONFIRM", "03.07.2025 09:30:00", "5"),
    ("9", "502", "W2", "PICK_CONFIRM", "03.07.2025 10:00:00", "4"),
    ("10", "502", "W2", "PACK_START", "03.07.2025 10:15:00", None),
    ("11", "502", "W2", "PACK_CONFIRM", "03.07.2025 11:00:00", "4"),
    ("12", "503", "W3", "PICK_START", "04.07.2025 23:30:00", None),
    ("13", "503", "W3", "PICK_CONFIRM", "05.07.2025 00:30:00", "7"),
]
TRACKING = [
    ("SH-11", "501", "dhl", "07/03/2025", "2025/07/06", "45844", "¥12,300", "Delivered", "X", "S", "T1"),
    ("SH12", "502", "ヤマト運輸", "2025/07/04", "07/07/2025", "07/09/2025", "8000", "Delayed", "X", "S", "T2"),
    ("13", "503", "Unknown Co", "45843", "07/08/2025", None, "TBD", "In Transit", "X", "S", "T3"),
    ("SH-14", "504", "Sagawa", "07/05/2025", "07/08/2025", "07/08/2025", "4500", "Delivered", "X", "S", "T4"),
]
INVOICES = [
    ("001", "V1", "11", "08.07.2025", "08.07.2025", "12300", "JPY", "1000", "2025", "RE", "T", "J1", "x"),
    ("002", "V1", "SH-12", "10.07.2025", "10.07.2025", "8000", "JPY", "1000", "2025", "RE", "T", "J1", "x"),
    ("003", "V1", "SH-12", "10.07.2025", "10.07.2025", "8000", "JPY", "1000", "2025", "RE", "T", "J1", "x"),
    ("004", "V1", "SH99", "11.07.2025", "11.07.2025", "700", "JPY", "1000", "2025", "RE", "T", "J1", "x"),
]
CARRIERS = [("DHL", "DHL", "DHL Japan", "Y"), ("dhl", "DHL", "DHL Japan", "Y"),
            ("ヤマト運輸", "YAMATO", "Yamato Transport", "N"), ("Sagawa", "SAGAWA", "Sagawa Express", "Y")]
WAREHOUSES = [("1000", "WH01", "A", "X"), ("2000", "WH02", "B", "X"), ("3000", "WH03", "C", "X"),
              ("4000", "WH04", "D", "X")]


def text_frame(spark, rows, columns):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))


@pytest.fixture(scope="module")
def golden(spark):
    tables = {
        "raw_sales_orders": text_frame(spark, ORDERS, ORDER_COLS),
        "raw_warehouse_events": text_frame(spark, EVENTS, EVENT_COLS),
        "raw_transport_tracking": text_frame(spark, TRACKING, TRACK_COLS),
        "raw_carrier_invoices": text_frame(spark, INVOICES, INVOICE_COLS),
        "carrier_mapping": text_frame(spark, CARRIERS, ["raw_carrier_name", "standard_carrier_code",
                                                         "standard_carrier_name", "active_flag"]),
        "warehouse_mapping": text_frame(spark, WAREHOUSES, ["raw_warehouse_code", "standard_warehouse_id",
                                                             "warehouse_name", "region_site_type"]),
    }
    return Models(spark, tables=tables)


EXPECTED = {
    "shipment_id": ["11", "12", "13", "14", "505"],
    "warehouse_id": ["WH01", "WH02", "WH03", None, "WH04"],
    "carrier_id": ["DHL", "YAMATO", None, "SAGAWA", None],
    "quantity_picked": [10, 5, 7, None, None],
    "freight_cost_jpy": [12300, 8000, None, 4500, None],
    "invoice_count": [1, 2, None, None, None],
    "total_invoiced_amount_jpy": [12300, 16000, None, None, None],
    "invoice_match_status": ["matched", "matched", "shipped, awaiting invoice", "delivered, awaiting invoice",
                             "not yet shipped"],
    "pick_time_hours": [0.2, 1.0, 1.0, None, None],
    "pack_time_hours": [0.5, 0.8, None, None, None],
    "warehouse_processing_hours": [2.5, 2.0, None, None, None],
    "transit_days": [3, 5, None, 3, None],
    "total_lead_time_days": [5, 7, None, 5, None],
    "delay_days": [-1, 3, None, None, None],
    "on_time_delivery_flag": [True, False, None, False, None],
    "order_accuracy_flag": [True, True, False, None, None],
    "invoice_match_flag": [True, True, False, False, False],
}


def test_fact_matches_hand_derived_values(golden):
    rows = sorted(golden.fct_logistics_performance().collect(), key=lambda r: r.sales_order_id)
    assert [r.sales_order_id for r in rows] == ["501", "502", "503", "504", "505"]
    for column, values in EXPECTED.items():
        assert [r[column] for r in rows] == values, column


def test_reconciliation_counts(golden):
    m = golden
    report = quality.reconcile(m.raw("raw_sales_orders"), m.stg_sales_orders(), m.stg_warehouse_events(),
                               m.stg_shipments(), m.stg_carrier_invoices(), m.shipment_costs(),
                               m.fct_logistics_performance())
    assert [r.row_count for r in report.collect()] == [6, 5, 3, 4, 4, 2, 5]


def test_calendar_covers_the_data(golden):
    days = golden.dim_date().collect()
    assert days[0].date_id == dt.date(2025, 7, 1) and days[-1].date_id == dt.date(2025, 7, 9)
    assert len(days) == 9 and sum(d.is_weekend for d in days) == 2


def test_declared_tests_pass_and_duplicate_invoice_is_reported(golden):
    report = quality.run_data_tests(golden.fct_logistics_performance(), golden.dim_carrier(),
                                    golden.dim_warehouse()).collect()
    assert len(report) == 10 and all(r.failures == 0 for r in report)
    dupes = quality.check_duplicate_invoices(golden.stg_carrier_invoices()).collect()
    assert [(r.shipment_ref_standardized, r.invoice_amount_jpy, r.invoice_ids, r.postings) for r in dupes] == [
        ("12", 8000, 2, 2)]


JULY = dt.date(2025, 7, 1)
# Every KPI of the five orders, worked out by hand from the rows above.
KPI_ROWS = {
    "kpi_on_time_delivery_rate": [(3, 1, 1 / 3)],
    "kpi_on_time_dispatch_rate": [(4, 3, 0.75)],
    "kpi_sla_compliance": [(3, 2, 2 / 3)],
    "kpi_late_shipment_count": [(1,)],
    "kpi_pick_time": [(3, 2.2 / 3)],
    "kpi_pack_time": [(2, 0.65)],
    "kpi_warehouse_processing_time": [(2, 2.25)],
    "kpi_warehouse_throughput": [("WH01", dt.date(2025, 7, 2), 1, 10)],
    "kpi_warehouse_productivity": [("WH01", 1, 10, 0.15, 200 / 3), ("WH02", 1, 5, 1.0, 5.0), ("WH03", 1, 7, 1.0, 7.0)],
    "kpi_order_accuracy_rate": [(3, 2, 2 / 3)],
    "kpi_transit_time": [(3, 11 / 3)],
    "kpi_total_lead_time": [(3, 17 / 3)],
    "kpi_order_cycle_time": [(4, 2.0)],
    "kpi_fulfillment_time": [(1, 1.0)],
    "kpi_backlog_volume": [(1, 4)],
    "kpi_backlog_aging": [("0-7", 1, 4)],
    "kpi_shipping_cost_per_order": [(24800, 3, 24800 / 3)],
    "kpi_carrier_performance": [(None, 2, None, 0, None, None), ("DHL", 1, 1.0, 0, 3.0, 12300.0),
                                ("SAGAWA", 1, 0.0, 0, 3.0, 4500.0), ("YAMATO", 1, 0.0, 1, 5.0, 8000.0)],
    "kpi_shipping_performance": [(None, 1, 0, 0, 0, 0, 1, None, None, None), (JULY, 4, 2, 1, 1, 0, 0, 1 / 3, 0.75, 1.0)],
    "late_delivery_causes": [("WH02", "YAMATO", "both", 1, 3)],
}


@pytest.fixture(scope="module")
def stored_fact(golden, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("golden") / "fact")
    golden.fct_logistics_performance(("first_invoice_date",)).write.parquet(path)
    return golden.spark.read.parquet(path)


@pytest.mark.parametrize("name", sorted(KPI_ROWS))
def test_kpi_matches_hand_derived_values(stored_fact, name):
    rows = sorted((tuple(r) for r in getattr(kpis, name)(stored_fact).collect()), key=lambda r: str(r[0] or ""))
    assert len(rows) == len(KPI_ROWS[name])
    for got, want in zip(rows, KPI_ROWS[name]):
        assert got == tuple(pytest.approx(v) if isinstance(v, float) else v for v in want)


def test_freight_stays_accrued_until_invoiced(stored_fact):
    rows = {r.carrier_id: tuple(r)[1:] for r in kpis.monthly_freight_accruals(stored_fact).collect()}
    assert rows == {"DHL": (JULY, 12300, 12300, 0, 0), "YAMATO": (JULY, 8000, 8000, 0, 0), "SAGAWA": (JULY, 4500, 0, 4500, 1)}
