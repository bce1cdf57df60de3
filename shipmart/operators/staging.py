"""Staging: rename and type each raw export.

Staging never filters rows, with one exception: sales orders keep one row per
order id. Everything here is a projection of JVM-side expressions, so Spark
fuses it with the scan in one codegen stage and pushes column pruning into the
Parquet reader.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shipmart.functions.parsing import (
    normalize_shipment_ref,
    parse_dotted_date,
    parse_dotted_timestamp,
    parse_mixed_date,
    parse_money,
    parse_number,
)

SALES_ORDER_COLUMNS = (
    "sales_document_id", "order_created_date", "customer_id", "material_id",
    "order_quantity", "plant_code", "requested_delivery_date", "schedule_line_date",
    "shipping_condition_code", "delivery_priority_code", "order_status",
)


def keep_first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Top-1 row per key under ``order_by``; all NULL keys form one group.

    ``row_number() == 1`` lets Catalyst insert a partial window group limit
    before the shuffle, so a key with millions of rows sends at most one row
    per map task across the network.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def type_sales_orders(raw: DataFrame) -> DataFrame:
    """Rename and type the eleven order columns, one row per raw row."""
    return raw.select(
        F.col("vbeln").alias("sales_document_id"),
        parse_dotted_date("erdat").alias("order_created_date"),
        F.col("kunnr").alias("customer_id"),
        F.col("matnr").alias("material_id"),
        parse_number("kwmeng").alias("order_quantity"),
        F.col("werks").alias("plant_code"),
        parse_dotted_date("vdatu").alias("requested_delivery_date"),
        parse_dotted_date("edatu").alias("schedule_line_date"),
        F.col("vsbed").alias("shipping_condition_code"),
        F.col("lprio").alias("delivery_priority_code"),
        F.col("auft_status").alias("order_status"),
    )


def stg_sales_orders(raw: DataFrame) -> DataFrame:
    """One row per order id: the earliest-dated line, NULL dates last.

    Ties on the date are broken on the remaining columns, so reruns keep the
    same row.
    """
    return first_lines(type_sales_orders(raw))


def first_lines(typed: DataFrame) -> DataFrame:
    """The line that ``stg_sales_orders`` keeps of each order id."""
    order = [F.asc_nulls_last("order_created_date")] + [
        F.asc_nulls_last(c) for c in SALES_ORDER_COLUMNS if c not in ("sales_document_id", "order_created_date")
    ]
    return keep_first_per_key(typed, ["sales_document_id"], order)


def stg_warehouse_events(raw: DataFrame) -> DataFrame:
    """The warehouse task log, typed; one row per raw row."""
    return raw.select(
        F.col("tanum").alias("warehouse_task_id"),
        F.col("vbeln").alias("sales_document_id"),
        F.col("lgnum").alias("warehouse_code"),
        F.col("vorga").alias("process_type"),
        parse_dotted_timestamp("confirm_ts").alias("confirmed_at"),
        parse_number("menge_conf").alias("quantity_confirmed"),
    )


# Tracking columns that not every carrier portal exports.
OPTIONAL_TRACKING_COLUMNS = ("order_ref", "destination_city", "service_level", "tracking_number")


def stg_shipments(raw: DataFrame) -> DataFrame:
    """Tracking rows with a digits-only reference, mixed-format dates and yen freight.

    Nothing is deduplicated: split shipments and repeated rows stay. Columns that
    an export layout leaves out are NULL.
    """
    raw = raw.withColumns({c: F.lit(None).cast("string") for c in OPTIONAL_TRACKING_COLUMNS if c not in map(str.lower, raw.columns)})
    return raw.select(
        normalize_shipment_ref("shipment_ref").alias("shipment_ref_standardized"),
        F.col("order_ref").alias("sales_document_id"),
        F.col("carrier").alias("carrier_raw"),
        parse_mixed_date("ship_date").alias("ship_date"),
        parse_mixed_date("planned_delivery_date").alias("planned_delivery_date"),
        parse_mixed_date("actual_delivery_date").alias("actual_delivery_date"),
        parse_money("freight_cost_jpy").alias("freight_cost_jpy"),
        F.col("status").alias("shipment_status"),
        F.col("destination_city").alias("destination_city"),
        F.col("service_level").alias("service_level_raw"),
        F.col("tracking_number").alias("tracking_number"),
    )


def stg_carrier_invoices(raw: DataFrame) -> DataFrame:
    """Seven typed invoice columns; re-keyed duplicate postings are kept on purpose."""
    return raw.select(
        F.col("belnr").alias("invoice_document_id"),
        F.col("lifnr").alias("vendor_id"),
        normalize_shipment_ref("vbeln_ref").alias("shipment_ref_standardized"),
        parse_dotted_date("budat").alias("posting_date"),
        parse_dotted_date("rechnungsdatum").alias("invoice_date"),
        parse_number("wrbtr").alias("invoice_amount_jpy"),
        F.col("waers").alias("currency_code"),
    )
