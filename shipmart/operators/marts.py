"""Marts: the shipment fact and its carrier, warehouse and date dimensions.

The mappings are matched by exact text, so an unmapped spelling gives a NULL
key rather than a guess; they are broadcast after a size check, which keeps
the fact a narrow projection over the shipment-cost rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipmart.functions import measures as M
from shipmart.operators.lookups import bounded_broadcast

FACT_COLUMNS = (
    "shipment_id", "sales_order_id", "warehouse_id", "carrier_id", "order_date",
    "requested_delivery_date", "schedule_line_date", "pick_start_at", "pick_confirm_at",
    "pack_start_at", "pack_confirm_at", "goods_issue_at", "ship_date", "planned_delivery_date",
    "actual_delivery_date", "order_quantity", "quantity_picked", "freight_cost_jpy",
    "shipment_status", "invoice_count", "total_invoiced_amount_jpy", "invoice_match_status",
    "pick_time_hours", "pack_time_hours", "warehouse_processing_hours", "transit_days",
    "total_lead_time_days", "delay_days", "on_time_delivery_flag", "order_accuracy_flag",
    "invoice_match_flag",
)


def resolve_carrier(df: DataFrame, carrier_mapping: DataFrame) -> DataFrame:
    """Add carrier_id: the code of every mapping row whose raw name equals carrier_raw.

    Case, spaces and character width matter; active_flag is ignored.
    """
    m = carrier_mapping.select(F.col("raw_carrier_name").alias("_carrier_name"),
                               F.col("standard_carrier_code").alias("carrier_id"))
    return df.join(bounded_broadcast(m), F.col("carrier_raw") == F.col("_carrier_name"), "left") \
        .drop("_carrier_name")


def resolve_warehouse(df: DataFrame, warehouse_mapping: DataFrame) -> DataFrame:
    """Add warehouse_id from the order's plant code (text comparison), not the event's warehouse."""
    m = warehouse_mapping.select(F.col("raw_warehouse_code").alias("_plant_code"),
                                 F.col("standard_warehouse_id").alias("warehouse_id"))
    return df.join(bounded_broadcast(m), F.col("plant_code") == F.col("_plant_code"), "left") \
        .drop("_plant_code")


def fct_logistics_performance(costs: DataFrame, carrier_mapping: DataFrame, warehouse_mapping: DataFrame,
                              also: tuple[str, ...] = ()) -> DataFrame:
    """The 31-column fact: one row per shipment, or per order that has not shipped.

    ``also`` names columns of ``costs`` to keep beside them.
    """
    joined = resolve_warehouse(resolve_carrier(costs, carrier_mapping), warehouse_mapping)
    c = F.col
    return joined.select(
        M.shipment_id("shipment_ref_standardized", "sales_document_id").alias("shipment_id"),
        c("sales_document_id").alias("sales_order_id"),
        c("warehouse_id"),
        c("carrier_id"),
        c("order_created_date").alias("order_date"),
        c("requested_delivery_date"),
        c("schedule_line_date"),
        c("pick_start_at"),
        c("pick_confirm_at"),
        c("pack_start_at"),
        c("pack_confirm_at"),
        c("goods_issue_at"),
        c("ship_date"),
        c("planned_delivery_date"),
        c("actual_delivery_date"),
        c("order_quantity"),
        c("quantity_picked"),
        c("freight_cost_jpy"),
        c("shipment_status"),
        c("invoice_count"),
        c("total_invoiced_amount_jpy"),
        c("invoice_match_status"),
        M.pick_time_hours("pick_start_at", "pick_confirm_at").alias("pick_time_hours"),
        M.pack_time_hours("pack_start_at", "pack_confirm_at").alias("pack_time_hours"),
        M.warehouse_processing_hours("pick_start_at", "goods_issue_at", "pack_confirm_at")
        .alias("warehouse_processing_hours"),
        M.transit_days("ship_date", "actual_delivery_date").alias("transit_days"),
        M.total_lead_time_days("order_created_date", "actual_delivery_date").alias("total_lead_time_days"),
        M.delay_days("requested_delivery_date", "actual_delivery_date").alias("delay_days"),
        M.on_time_delivery_flag("actual_delivery_date", "requested_delivery_date").alias("on_time_delivery_flag"),
        M.order_accuracy_flag("quantity_picked", "order_quantity").alias("order_accuracy_flag"),
        M.invoice_match_flag("invoice_match_status").alias("invoice_match_flag"),
        *also,
    )


def dim_carrier(carrier_mapping: DataFrame) -> DataFrame:
    """Distinct carrier codes; carrier_name repeats the code (the standard name is unused)."""
    code = F.col("standard_carrier_code")
    return carrier_mapping.select(code.alias("carrier_id"), code.alias("carrier_name")).distinct()


def dim_warehouse(warehouse_mapping: DataFrame) -> DataFrame:
    """The warehouse lookup projected to id, name and site type; repeats are kept."""
    return warehouse_mapping.select(
        F.col("standard_warehouse_id").alias("warehouse_id"),
        F.col("warehouse_name"),
        F.col("region_site_type"),
    )


def date_bounds(rows: DataFrame) -> DataFrame:
    """Earliest order date, and the latest first-known date of any order-shipment row."""
    latest_known = F.coalesce("actual_delivery_date", "planned_delivery_date", "ship_date",
                              "order_created_date")
    return rows.agg(F.min("order_created_date").alias("first_date"),
                    F.max(latest_known).alias("last_date"))


def clip_to_bounds(first: Column, last: Column, max_days: int | None = None) -> Column:
    """The spine's last day: ``last``, or at most ``max_days`` days after ``first``."""
    if max_days is None:
        return last
    return F.least(last, F.date_add(first, max_days - 1))


def date_spine(bounds: DataFrame, max_days: int | None = None) -> DataFrame:
    """Consecutive days from first_date to last_date; none when a bound is missing or reversed.

    ``max_days`` optionally stops the calendar early. The span is bounded by the
    date parsers (years 1 to 9999), so the spine is at most a few million rows.
    """
    first = F.col("first_date")
    last = clip_to_bounds(first, F.col("last_date"), max_days)
    valid = first.isNotNull() & last.isNotNull() & (first <= last)
    return bounds.where(valid).select(F.explode(F.sequence(first, last)).alias("date_id"))


def sort_calendar(calendar: DataFrame) -> DataFrame:
    return calendar.orderBy("date_id")


def dim_date(rows: DataFrame, max_days: int | None = None) -> DataFrame:
    """The calendar covering the data, ordered by date."""
    return sort_calendar(M.calendar_attributes(date_spine(date_bounds(rows), max_days)))
