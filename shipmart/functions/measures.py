"""Row-level measures over a joined shipment row.

Differences are NULL when either end is NULL. Hours are rounded half away
from zero to one decimal with integer arithmetic on the elapsed seconds, so
the result does not depend on floating-point ties.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shipmart.functions.parsing import as_column

MATCHED = "matched"
DELIVERED_AWAITING = "delivered, awaiting invoice"
SHIPPED_AWAITING = "shipped, awaiting invoice"
NOT_YET_SHIPPED = "not yet shipped"


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Signed whole seconds from start to end."""
    return F.timestamp_diff("SECOND", as_column(start), as_column(end))


def tenths_of_hours(seconds: Column) -> Column:
    """Signed seconds as tenths of an hour, rounded half away from zero."""
    return F.signum(seconds).cast("long") * F.floor((F.abs(seconds) + 180) / 360)


def hours_between(start: str | Column, end: str | Column) -> Column:
    """Elapsed hours rounded to one decimal; 540 seconds is 0.2, -540 is -0.2."""
    return tenths_of_hours(seconds_between(start, end)) / 10.0


def days_between(start: str | Column, end: str | Column) -> Column:
    """Signed calendar days from start to end."""
    return F.datediff(as_column(end), as_column(start))


def shipment_id(ref: str | Column, order_id: str | Column) -> Column:
    """The cleaned shipment reference, or the order id when there is none."""
    return F.coalesce(as_column(ref), as_column(order_id))


def invoice_match_status(count: str | Column, delivered: str | Column, shipped: str | Column) -> Column:
    """matched > delivered, awaiting invoice > shipped, awaiting invoice > not yet shipped."""
    return (
        F.when(as_column(count).isNotNull(), F.lit(MATCHED))
        .when(as_column(delivered).isNotNull(), F.lit(DELIVERED_AWAITING))
        .when(as_column(shipped).isNotNull(), F.lit(SHIPPED_AWAITING))
        .otherwise(F.lit(NOT_YET_SHIPPED))
    )


def pick_time_hours(start: str | Column, confirm: str | Column) -> Column:
    return hours_between(start, confirm)


def pack_time_hours(start: str | Column, confirm: str | Column) -> Column:
    return hours_between(start, confirm)


def warehouse_processing_hours(pick_start: str | Column, goods_issue: str | Column,
                               pack_confirm: str | Column) -> Column:
    """Pick start to goods issue, falling back to pack confirmation."""
    return hours_between(pick_start, F.coalesce(as_column(goods_issue), as_column(pack_confirm)))


def transit_days(shipped: str | Column, delivered: str | Column) -> Column:
    return days_between(shipped, delivered)


def total_lead_time_days(ordered: str | Column, delivered: str | Column) -> Column:
    return days_between(ordered, delivered)


def delay_days(requested: str | Column, delivered: str | Column) -> Column:
    """Measured from the customer's requested date; negative when early."""
    return days_between(requested, delivered)


def on_time_delivery_flag(delivered: str | Column, requested: str | Column) -> Column:
    """NULL if undelivered; else delivered <= requested, false when requested is NULL."""
    a, r = as_column(delivered), as_column(requested)
    return F.when(a.isNotNull(), F.coalesce(a <= r, F.lit(False)))


def order_accuracy_flag(picked: str | Column, ordered: str | Column) -> Column:
    """NULL if nothing was picked; else picked == ordered, false when ordered is NULL."""
    p, o = as_column(picked), as_column(ordered)
    return F.when(p.isNotNull(), F.coalesce(p == o, F.lit(False)))


def invoice_match_flag(status: str | Column) -> Column:
    """True exactly when the match status is 'matched'; never NULL."""
    return as_column(status).eqNullSafe(F.lit(MATCHED))


def calendar_attributes(df, date_col: str = "date_id"):
    """Add year, quarter, month, names, weekday (Sunday is 0) and a weekend flag."""
    d = F.col(date_col)
    weekday = F.dayofweek(d) - 1
    return df.select(
        d.alias(date_col),
        F.year(d).alias("year_number"),
        F.quarter(d).alias("quarter_number"),
        F.month(d).alias("month_number"),
        F.date_format(d, "MMM").alias("month_name"),
        F.dayofmonth(d).alias("day_of_month"),
        weekday.alias("day_of_week_number"),
        F.date_format(d, "EEE").alias("day_of_week_name"),
        weekday.isin(0, 6).alias("is_weekend"),
    )
