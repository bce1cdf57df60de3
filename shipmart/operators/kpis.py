"""Delivery, warehouse, flow and cost KPIs over the shipment fact.

Every KPI is an aggregation of the fact: ``kpi_x(fact)`` gives one row, and the
per-group reports group by carrier, warehouse or month. All of them combine
partially on the map side, so the fact is never gathered in one place.

Rates count the rows whose flag is not NULL and are NULL when none is left.
Means of the one-decimal hour columns are computed from integer tenths and
divided once, so the result does not depend on the order in which partial sums
arrive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shipmart.functions.measures import NOT_YET_SHIPPED, days_between, seconds_between

ACCEPTED_STATUSES = ("Delivered", "In Transit", "Delayed", "delayed - customs")


def share(flag: Column) -> Column:
    """Rows where ``flag`` is true over rows where it is not NULL; NULL when none."""
    return F.try_divide(F.count_if(flag), F.count(flag))


def mean_of_tenths(hours: Column) -> Column:
    """Mean of a one-decimal hour column, summed as exact tenths."""
    tenths = F.round(hours * 10).cast("long")
    return F.try_divide(F.sum(tenths), F.count(hours) * 10)


def _flag_count(flag: Column) -> Column:
    return F.count_if(flag)


def dispatch_flag(fact_ship: Column, schedule: Column) -> Column:
    """ship_date <= schedule_line_date, NULL unless both are known."""
    return F.when(fact_ship.isNotNull() & schedule.isNotNull(), fact_ship <= schedule)


def sla_flag(actual: Column, planned: Column) -> Column:
    """actual <= planned delivery date, NULL unless both are known."""
    return F.when(actual.isNotNull() & planned.isNotNull(), actual <= planned)


def order_cycle_days() -> Column:
    return days_between("order_date", "ship_date")


def fulfillment_days() -> Column:
    return days_between(F.col("order_date"), F.to_date("goods_issue_at"))


def is_backlog() -> Column:
    return F.col("invoice_match_status") == F.lit(NOT_YET_SHIPPED)


def _on_time() -> Column:
    return F.col("on_time_delivery_flag")


def _dispatch() -> Column:
    return dispatch_flag(F.col("ship_date"), F.col("schedule_line_date"))


def _freight_orders() -> Column:
    return F.count_distinct(F.when(F.col("freight_cost_jpy").isNotNull(), F.col("sales_order_id")))


def _cost_per_order() -> Column:
    return F.try_divide(F.sum("freight_cost_jpy"), _freight_orders())


def shows_delivery() -> Column:
    """Whether a fact row shows any sign of delivery: a date, the status, or an invoice."""
    return F.col("actual_delivery_date").isNotNull() | F.col("shipment_status").eqNullSafe(ACCEPTED_STATUSES[0]) | F.col("invoice_match_flag")


def kpi_on_time_delivery_rate(fact: DataFrame) -> DataFrame:
    f = _on_time()
    return fact.agg(F.count(f).alias("delivered"), _flag_count(f).alias("on_time"),
                    share(f).alias("on_time_delivery_rate"))


def kpi_on_time_dispatch_rate(fact: DataFrame) -> DataFrame:
    f = _dispatch()
    return fact.agg(F.count(f).alias("dispatched"), _flag_count(f).alias("dispatched_on_time"),
                    share(f).alias("on_time_dispatch_rate"))


def kpi_sla_compliance(fact: DataFrame) -> DataFrame:
    f = sla_flag(F.col("actual_delivery_date"), F.col("planned_delivery_date"))
    return fact.agg(F.count(f).alias("measured"), _flag_count(f).alias("within_sla"),
                    share(f).alias("sla_compliance_rate"))


def kpi_late_shipment_count(fact: DataFrame) -> DataFrame:
    return fact.agg(F.count_if(F.col("delay_days") > 0).alias("late_shipments"))


def _hours_kpi(fact: DataFrame, column: str, alias: str) -> DataFrame:
    h = F.col(column)
    return fact.agg(F.count(h).alias("measured"), mean_of_tenths(h).alias(alias))


def kpi_pick_time(fact: DataFrame) -> DataFrame:
    return _hours_kpi(fact, "pick_time_hours", "avg_pick_time_hours")


def kpi_pack_time(fact: DataFrame) -> DataFrame:
    return _hours_kpi(fact, "pack_time_hours", "avg_pack_time_hours")


def kpi_warehouse_processing_time(fact: DataFrame) -> DataFrame:
    return _hours_kpi(fact, "warehouse_processing_hours", "avg_warehouse_processing_hours")


def kpi_order_accuracy_rate(fact: DataFrame) -> DataFrame:
    f = F.col("order_accuracy_flag")
    return fact.agg(F.count(f).alias("picked"), _flag_count(f).alias("accurate"),
                    share(f).alias("order_accuracy_rate"))


def _days_kpi(fact: DataFrame, days: Column, alias: str) -> DataFrame:
    return fact.agg(F.count(days).alias("measured"), F.avg(days).alias(alias))


def kpi_transit_time(fact: DataFrame) -> DataFrame:
    return _days_kpi(fact, F.col("transit_days"), "avg_transit_days")


def kpi_total_lead_time(fact: DataFrame) -> DataFrame:
    return _days_kpi(fact, F.col("total_lead_time_days"), "avg_total_lead_time_days")


def kpi_order_cycle_time(fact: DataFrame) -> DataFrame:
    return _days_kpi(fact, order_cycle_days(), "avg_order_cycle_days")


def kpi_fulfillment_time(fact: DataFrame) -> DataFrame:
    return _days_kpi(fact, fulfillment_days(), "avg_fulfillment_days")


def kpi_backlog_volume(fact: DataFrame) -> DataFrame:
    b = is_backlog()
    return fact.agg(F.count_if(b).alias("backlog_orders"),
                    F.sum(F.when(b, F.col("order_quantity"))).alias("backlog_units"))


def age_bucket(age_days: Column) -> Column:
    """'0-7', '8-14', '15-30', '31+', or 'unknown' without an order date."""
    return (F.when(age_days.isNull(), F.lit("unknown"))
            .when(age_days <= 7, F.lit("0-7"))
            .when(age_days <= 14, F.lit("8-14"))
            .when(age_days <= 30, F.lit("15-30"))
            .otherwise(F.lit("31+")))


def kpi_backlog_aging(fact: DataFrame) -> DataFrame:
    """Backlog by age at the latest order date in the fact (never the current date).

    The fact is summed per order date first, so only one row per day is compared
    with the latest date.
    """
    b = is_backlog()
    daily = fact.groupBy("order_date").agg(F.count_if(b).alias("orders"), F.sum(F.when(b, F.col("order_quantity"))).alias("units"))
    as_of = F.max("order_date").over(Window.partitionBy())
    return (daily.withColumn("age_bucket", age_bucket(F.datediff(as_of, "order_date")))
            .where(F.col("orders") > 0)
            .groupBy("age_bucket").agg(F.sum("orders").alias("backlog_orders"), F.sum("units").alias("backlog_units")))


def kpi_shipping_cost_per_order(fact: DataFrame) -> DataFrame:
    freight = F.col("freight_cost_jpy")
    return fact.where(freight.isNotNull()).agg(
        F.sum(freight).alias("total_freight_jpy"),
        F.count_distinct("sales_order_id").alias("orders_with_freight"),
        F.try_divide(F.sum(freight), F.count_distinct("sales_order_id")).alias("shipping_cost_per_order"),
    )


def kpi_carrier_performance(fact: DataFrame) -> DataFrame:
    return fact.groupBy("carrier_id").agg(
        F.count(F.lit(1)).alias("shipments"),
        share(_on_time()).alias("on_time_delivery_rate"),
        F.count_if(F.col("delay_days") > 0).alias("late_shipments"),
        F.avg("transit_days").alias("avg_transit_days"),
        _cost_per_order().alias("shipping_cost_per_order"),
    )


def kpi_shipping_performance(fact: DataFrame) -> DataFrame:
    status = F.col("shipment_status")
    delivered, in_transit, delayed, customs = ACCEPTED_STATUSES
    return fact.groupBy(F.trunc("ship_date", "month").alias("ship_month")).agg(
        F.count(F.lit(1)).alias("shipments"),
        F.count_if(status == delivered).alias("delivered"),
        F.count_if(status == in_transit).alias("in_transit"),
        F.count_if(status == delayed).alias("delayed"),
        F.count_if(status == customs).alias("delayed_customs"),
        F.count_if(~F.coalesce(status.isin(*ACCEPTED_STATUSES), F.lit(False))).alias("other_status"),
        share(_on_time()).alias("on_time_delivery_rate"),
        share(_dispatch()).alias("on_time_dispatch_rate"),
        F.avg("delay_days").alias("avg_delay_days"),
    )


def kpi_warehouse_throughput(fact: DataFrame) -> DataFrame:
    return (fact.where(F.col("goods_issue_at").isNotNull())
            .groupBy("warehouse_id", F.to_date("goods_issue_at").alias("issue_date"))
            .agg(F.count(F.lit(1)).alias("shipments"), F.sum("quantity_picked").alias("units_issued")))


def kpi_warehouse_productivity(fact: DataFrame) -> DataFrame:
    """Units picked per hour of picking time; there is no labour data, so time is task time."""
    complete = (F.col("quantity_picked").isNotNull() & F.col("pick_start_at").isNotNull()
                & F.col("pick_confirm_at").isNotNull())
    seconds = F.sum(seconds_between("pick_start_at", "pick_confirm_at"))
    return fact.where(complete).groupBy("warehouse_id").agg(
        F.count(F.lit(1)).alias("measured"),
        F.sum("quantity_picked").alias("units_picked"),
        (seconds / 3600.0).alias("pick_hours"),
        F.try_divide(F.sum("quantity_picked") * 3600, F.nullif(seconds, F.lit(0))).alias("units_per_pick_hour"),
    )


def kpi_summary(fact: DataFrame) -> DataFrame:
    """The scalar KPIs in one row, computed in a single pass over the fact."""
    b = is_backlog()
    return fact.agg(
        F.count(F.lit(1)).alias("fact_rows"),
        share(_on_time()).alias("on_time_delivery_rate"),
        share(_dispatch()).alias("on_time_dispatch_rate"),
        share(sla_flag(F.col("actual_delivery_date"), F.col("planned_delivery_date"))).alias("sla_compliance_rate"),
        F.count_if(F.col("delay_days") > 0).alias("late_shipments"),
        mean_of_tenths(F.col("pick_time_hours")).alias("avg_pick_time_hours"),
        mean_of_tenths(F.col("pack_time_hours")).alias("avg_pack_time_hours"),
        mean_of_tenths(F.col("warehouse_processing_hours")).alias("avg_warehouse_processing_hours"),
        share(F.col("order_accuracy_flag")).alias("order_accuracy_rate"),
        F.avg("transit_days").alias("avg_transit_days"),
        F.avg("total_lead_time_days").alias("avg_total_lead_time_days"),
        F.avg(order_cycle_days()).alias("avg_order_cycle_days"),
        F.avg(fulfillment_days()).alias("avg_fulfillment_days"),
        F.count_if(b).alias("backlog_orders"),
        F.sum(F.when(b, F.col("order_quantity"))).alias("backlog_units"),
        _cost_per_order().alias("shipping_cost_per_order"),
    )


def warehouse_monthly_kpis(fact: DataFrame) -> DataFrame:
    return fact.groupBy("warehouse_id", F.trunc("order_date", "month").alias("order_month")).agg(
        F.count(F.lit(1)).alias("fact_rows"),
        share(_on_time()).alias("on_time_delivery_rate"),
        share(F.col("order_accuracy_flag")).alias("order_accuracy_rate"),
        mean_of_tenths(F.col("pick_time_hours")).alias("avg_pick_time_hours"),
        mean_of_tenths(F.col("pack_time_hours")).alias("avg_pack_time_hours"),
        mean_of_tenths(F.col("warehouse_processing_hours")).alias("avg_warehouse_processing_hours"),
        F.count_if(is_backlog()).alias("backlog_orders"),
    )


def invoice_match_status_counts(costs: DataFrame) -> DataFrame:
    return costs.groupBy("invoice_match_status").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("order_quantity").alias("units"),
        F.sum("freight_cost_jpy").alias("freight_jpy"),
    )


# Relative accuracy of the percentile sketches: rank error below 1/10,000 of the group.
PERCENTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def transit_time_percentiles_approx(fact: DataFrame) -> DataFrame:
    rows = fact.where(F.col("transit_days").isNotNull())
    t = F.percentile_approx("transit_days", [0.5, 0.9], PERCENTILE_ACCURACY)
    lead = F.percentile_approx("total_lead_time_days", [0.5, 0.9], PERCENTILE_ACCURACY)
    return rows.groupBy("carrier_id").agg(
        F.count(F.lit(1)).alias("measured"), t.alias("_t"), lead.alias("_l")
    ).select(
        "carrier_id", "measured",
        F.col("_t")[0].alias("p50_transit_days"), F.col("_t")[1].alias("p90_transit_days"),
        F.get(F.col("_l"), 0).alias("p50_lead_time_days"), F.get(F.col("_l"), 1).alias("p90_lead_time_days"),
    )


def processing_hours_percentiles_approx(fact: DataFrame) -> DataFrame:
    h = "warehouse_processing_hours"
    p = F.percentile_approx(h, [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return fact.where(F.col(h).isNotNull()).groupBy("warehouse_id").agg(
        F.count(F.lit(1)).alias("measured"), p.alias("_p")
    ).select("warehouse_id", "measured", F.col("_p")[0].alias("p50_hours"),
             F.col("_p")[1].alias("p90_hours"), F.col("_p")[2].alias("p99_hours"))


def distinct_customers_approx(orders: DataFrame) -> DataFrame:
    """Orders (exact) and distinct customers (HyperLogLog++) per plant and order month."""
    return orders.groupBy("plant_code", F.trunc("order_created_date", "month").alias("order_month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.approx_count_distinct("customer_id", DISTINCT_RSD).alias("customers"),
    )


def daily_backlog_by_warehouse(fact: DataFrame) -> DataFrame:
    """Rows entering and leaving each warehouse's backlog per day, and what is in it at the day's end.

    A row enters on its order date and leaves on its ship date, or on the order
    date if that is later. Changes are summed per warehouse and day first, so the
    running totals only go over days.
    """
    shipped = F.col("ship_date").isNotNull()
    rows = fact.where(F.col("order_date").isNotNull() & (shipped | is_backlog()))
    units = F.coalesce("order_quantity", F.lit(0))
    enters = F.struct(F.col("order_date").alias("day"), F.lit(1).alias("into"), F.lit(0).alias("out"), units.alias("units"))
    leaves = F.struct(F.greatest("order_date", "ship_date").alias("day"), F.lit(0).alias("into"), F.lit(1).alias("out"), (-units).alias("units"))
    changes = rows.select("warehouse_id", F.explode(F.when(shipped, F.array(enters, leaves)).otherwise(F.array(enters))).alias("c"))
    daily = changes.groupBy("warehouse_id", "c.day").agg(
        F.sum("c.into").alias("orders_in"), F.sum("c.out").alias("orders_out"), F.sum("c.units").alias("units"))
    so_far = Window.partitionBy("warehouse_id").orderBy("day")
    return daily.select("warehouse_id", "day", "orders_in", "orders_out",
                        F.sum(F.col("orders_in") - F.col("orders_out")).over(so_far).alias("backlog_orders"),
                        F.sum("units").over(so_far).alias("backlog_units"))


def delivery_delay_by_destination(fact: DataFrame) -> DataFrame:
    """On-time rate and mean delay of delivered rows per destination city and carrier.

    ``fact`` also carries the tracking row's destination_city, compared as exact text.
    """
    return fact.where(F.col("actual_delivery_date").isNotNull()).groupBy("destination_city", "carrier_id").agg(
        F.count(F.lit(1)).alias("delivered"), F.count_if(_on_time()).alias("on_time"),
        (F.count_if(_on_time()) / F.count(F.lit(1))).alias("on_time_delivery_rate"), F.avg("delay_days").alias("avg_delay_days"))


# What an order goes through until it leaves, in order.
STEPS = ("pick_start_at", "pick_confirm_at", "pack_start_at", "pack_confirm_at", "goods_issue_at", "ship_date")


def overdue_order_worklist(fact: DataFrame, orders: DataFrame) -> DataFrame:
    """Fact rows without a sign of delivery whose requested date has passed, and the last step each reached.

    The day to compare with is the latest order date. It is taken from the staged
    orders, all of which are in the fact, so that the fact is built only once.
    """
    as_of = orders.select(F.max("order_created_date")).scalar()
    last_step = F.coalesce(*[F.when(F.col(step).isNotNull(), F.lit(step)) for step in reversed(STEPS)])
    return (fact.where(~shows_delivery()).withColumn("days_overdue", F.datediff(as_of, "requested_delivery_date")).where(F.col("days_overdue") > 0)
            .select("shipment_id", "sales_order_id", "warehouse_id", "carrier_id", "shipment_status", "requested_delivery_date",
                    "days_overdue", last_step.alias("last_step")))


def monthly_freight_accruals(fact: DataFrame) -> DataFrame:
    """Freight of delivered shipments per carrier and month: newly accrued, released by an invoice, and still open.

    ``fact`` also carries first_invoice_date. Freight is accrued in the month of
    delivery and released in that of the first invoice, but not before delivery.
    Shipments whose invoices have no readable date are left out.
    """
    invoiced = F.col("invoice_count").isNotNull()
    rows = fact.where(F.col("actual_delivery_date").isNotNull() & F.col("freight_cost_jpy").isNotNull()
                      & (~invoiced | F.col("first_invoice_date").isNotNull()))

    def change(day, accrued, released, shipments):
        return F.struct(F.trunc(day, "month").alias("month"), accrued.alias("accrued"), released.alias("released"), F.lit(shipments).alias("shipments"))

    freight, none = F.col("freight_cost_jpy").cast("long"), F.lit(0).cast("long")
    accrual = change(F.col("actual_delivery_date"), freight, none, 1)
    release = change(F.greatest("actual_delivery_date", "first_invoice_date"), none, freight, -1)
    changes = rows.select("carrier_id", F.explode(F.when(invoiced, F.array(accrual, release)).otherwise(F.array(accrual))).alias("c"))
    monthly = changes.groupBy("carrier_id", "c.month").agg(
        F.sum("c.accrued").alias("accrued_jpy"), F.sum("c.released").alias("released_jpy"), F.sum("c.shipments").alias("shipments"))
    so_far = Window.partitionBy("carrier_id").orderBy("month")
    return monthly.select("carrier_id", "month", "accrued_jpy", "released_jpy",
                          F.sum(F.col("accrued_jpy") - F.col("released_jpy")).over(so_far).alias("balance_jpy"),
                          F.sum("shipments").over(so_far).alias("open_shipments"))


def late_delivery_causes(fact: DataFrame) -> DataFrame:
    """Late deliveries per warehouse and carrier by where the time was lost.

    'dispatch' left after the schedule line date, 'transit' arrived after the
    carrier's planned date, 'both' did both and 'neither' was promised too late.
    """
    dispatch, transit = F.col("ship_date") > F.col("schedule_line_date"), F.col("actual_delivery_date") > F.col("planned_delivery_date")
    cause = (F.when(dispatch.isNull() | transit.isNull(), "unknown").when(dispatch & transit, "both")
             .when(dispatch, "dispatch").when(transit, "transit").otherwise("neither"))
    return fact.where(F.col("delay_days") > 0).groupBy("warehouse_id", "carrier_id", cause.alias("cause")).agg(
        F.count(F.lit(1)).alias("late_shipments"), F.sum("delay_days").alias("total_delay_days"))


def kpi_subtotals(fact: DataFrame) -> DataFrame:
    """Delivery and cost KPIs for every choice of warehouse, carrier and order month, from all three down to the grand total.

    A column that isn't grouped by is null and its all_ flag is true, which tells a
    subtotal from a group of unknown ids. Rates and costs per order are computed anew
    for each subtotal, since they don't add up.
    """
    by = {"warehouse_id": "all_warehouses", "carrier_id": "all_carriers", "order_month": "all_months"}
    totals = fact.withColumn("order_month", F.trunc("order_date", "month")).cube(*by).agg(
        *(F.grouping(c).cast("boolean").alias(flag) for c, flag in by.items()), F.count("*").alias("shipments"),
        share(_on_time()).alias("on_time_delivery_rate"), F.count_if(F.col("delay_days") > 0).alias("late_shipments"), _cost_per_order().alias("shipping_cost_per_order"))
    return totals.where("shipments > 0")
