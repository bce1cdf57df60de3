"""KPI and report jobs over one source folder.

Each job builds the fact lazily from the raw tables and aggregates it in the
same plan, so Catalyst keeps only the columns the KPI reads all the way down to
the Parquet scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shipmart.operators import changes, kpis, risk, timelines
from shipmart.plans import models
from shipmart.plans.models import Models


def _fact(spark: SparkSession, source_dir: str) -> DataFrame:
    return Models(spark, source_dir).fct_logistics_performance()


def kpi_on_time_delivery_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of delivered shipments that arrived by the customer's requested date."""
    return kpis.kpi_on_time_delivery_rate(_fact(spark, source_dir))


def kpi_on_time_dispatch_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of shipments that left by the order's schedule line date."""
    return kpis.kpi_on_time_dispatch_rate(_fact(spark, source_dir))


def kpi_sla_compliance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of delivered shipments that arrived by the carrier's planned date."""
    return kpis.kpi_sla_compliance(_fact(spark, source_dir))


def kpi_late_shipment_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shipments delivered after the requested date."""
    return kpis.kpi_late_shipment_count(_fact(spark, source_dir))


def kpi_pick_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean picking time in hours."""
    return kpis.kpi_pick_time(_fact(spark, source_dir))


def kpi_pack_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean packing time in hours."""
    return kpis.kpi_pack_time(_fact(spark, source_dir))


def kpi_warehouse_processing_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean warehouse processing time in hours."""
    return kpis.kpi_warehouse_processing_time(_fact(spark, source_dir))


def kpi_order_accuracy_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of picked shipments whose picked quantity equals the ordered quantity."""
    return kpis.kpi_order_accuracy_rate(_fact(spark, source_dir))


def kpi_transit_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean days from ship date to delivery."""
    return kpis.kpi_transit_time(_fact(spark, source_dir))


def kpi_total_lead_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean days from order to delivery."""
    return kpis.kpi_total_lead_time(_fact(spark, source_dir))


def kpi_order_cycle_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean days from order to ship date."""
    return kpis.kpi_order_cycle_time(_fact(spark, source_dir))


def kpi_fulfillment_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean days from order to goods issue."""
    return kpis.kpi_fulfillment_time(_fact(spark, source_dir))


def kpi_backlog_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and units not yet shipped."""
    return kpis.kpi_backlog_volume(_fact(spark, source_dir))


def kpi_backlog_aging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backlog by age band at the latest order date."""
    return kpis.kpi_backlog_aging(_fact(spark, source_dir))


def kpi_shipping_cost_per_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total freight over distinct orders that carry a freight cost."""
    return kpis.kpi_shipping_cost_per_order(_fact(spark, source_dir))


def kpi_carrier_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per carrier: shipments, on-time rate, late shipments, transit days, cost per order."""
    return kpis.kpi_carrier_performance(_fact(spark, source_dir))


def kpi_shipping_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per ship month: shipments by status, delivery and dispatch rates, mean delay."""
    return kpis.kpi_shipping_performance(_fact(spark, source_dir))


def kpi_warehouse_throughput(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shipments and units issued per warehouse and goods-issue day."""
    return kpis.kpi_warehouse_throughput(_fact(spark, source_dir))


def kpi_warehouse_productivity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units picked per hour of picking time, per warehouse."""
    return kpis.kpi_warehouse_productivity(_fact(spark, source_dir))


def kpi_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-row scorecard of the scalar KPIs."""
    return kpis.kpi_summary(_fact(spark, source_dir))


def warehouse_monthly_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per warehouse and order month: orders, rates, mean hours and backlog."""
    return kpis.warehouse_monthly_kpis(_fact(spark, source_dir))


def invoice_match_status_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order-shipment rows, units and freight per invoice match status."""
    return kpis.invoice_match_status_counts(Models(spark, source_dir).shipment_costs())


def transit_time_percentiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of transit and lead time per carrier."""
    return kpis.transit_time_percentiles_approx(_fact(spark, source_dir))


def processing_hours_percentiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of processing hours per warehouse."""
    return kpis.processing_hours_percentiles_approx(_fact(spark, source_dir))


def distinct_customers_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct customers per plant and order month."""
    return kpis.distinct_customers_approx(Models(spark, source_dir).stg_sales_orders())


def late_delivery_risk_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late-delivery probability of every open shipment, learned from delivered ones.

    The fact is published first, so training and scoring both read the stored
    table instead of rebuilding it.
    """
    return risk.late_delivery_risk(models.fct_logistics_performance(spark, source_dir))


def daily_backlog_by_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each warehouse's backlog grew and shrank, day by day."""
    return kpis.daily_backlog_by_warehouse(_fact(spark, source_dir))


def delivery_delay_by_destination(spark: SparkSession, source_dir: str) -> DataFrame:
    """On-time rate and mean delay per destination city and carrier."""
    return kpis.delivery_delay_by_destination(Models(spark, source_dir).fct_logistics_performance(("destination_city",)))


def overdue_order_worklist(spark: SparkSession, source_dir: str) -> DataFrame:
    """Undelivered orders past their requested date, with the last step each reached."""
    m = Models(spark, source_dir)
    return kpis.overdue_order_worklist(m.fct_logistics_performance(), m.stg_sales_orders())


def monthly_freight_accruals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Freight accrued, released and open per carrier and month."""
    return kpis.monthly_freight_accruals(Models(spark, source_dir).fct_logistics_performance(("first_invoice_date",)))


def late_delivery_causes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether late deliveries lost their time in the warehouse, on the road or in the promise."""
    return kpis.late_delivery_causes(_fact(spark, source_dir))


def kpi_subtotals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivery and cost KPIs by warehouse, carrier and month with every subtotal."""
    return kpis.kpi_subtotals(_fact(spark, source_dir))


def delivery_time_survival(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per carrier the chance that a shipment is still undelivered after n days."""
    return timelines.delivery_time_survival(_fact(spark, source_dir))


def disruption_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shipments on the road while their carrier delivered nothing to their city for days."""
    return timelines.disruption_exposure(Models(spark, source_dir).fct_logistics_performance(("destination_city",)))


def carrier_delay_shifts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The day on which each carrier's delivery delays changed for good."""
    return changes.carrier_delay_shifts(_fact(spark, source_dir))


def customer_late_streaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers whose latest deliveries keep arriving late, and since when."""
    return changes.customer_late_streaks(Models(spark, source_dir).fct_logistics_performance(("customer_id",)))


def shipment_status_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The dated history of every shipment's invoice match status."""
    return changes.shipment_status_history(Models(spark, source_dir).shipment_costs())
