"""What changed: between two builds of a table, in a carrier's delays, a customer's deliveries or a shipment's status."""

from __future__ import annotations

from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipmart.functions.measures import DELIVERED_AWAITING, MATCHED, NOT_YET_SHIPPED, SHIPPED_AWAITING

#: A shift lasts if there are at least this many delivery days before it, and since.
LASTING_DAYS = 30
SHIFT_COLUMNS = ("carrier_id string, shift_day date, deliveries_before bigint, avg_delay_before double, "
                 "deliveries_since bigint, avg_delay_since double, explained_share double")


def fact_change_report(new: DataFrame, old: DataFrame) -> DataFrame:
    """Shipments that appeared, vanished or changed between two builds of the fact, and the columns that changed.

    Repeats count: a pair of order and shipment has changed if the values of any
    column over its rows have. Equal rows cancel out first, so only rows that differ
    are compared column by column, by sums of 64-bit hashes.
    """
    columns = new.columns
    runs = new.withColumn("_run", F.lit(1)).unionByName(old.withColumn("_run", F.lit(-1)))
    rows = runs.groupBy(*columns).agg(F.sum("_run").alias("_more"), F.max("_run").alias("_last"), F.min("_run").alias("_first"))
    moved = [F.sum(F.when(F.col("_more") != 0, F.xxhash64(c).cast("decimal(20,0)") * F.col("_more"))).alias(f"_moved_{c}") for c in columns]
    pairs = rows.groupBy("sales_order_id", "shipment_id").agg(
        F.max("_last").alias("_last"), F.min("_first").alias("_first"), *moved)
    changed = F.array_join(F.array_compact(F.array(*[F.when(F.col(f"_moved_{c}") != 0, F.lit(c)) for c in columns])), ",")
    change = F.when(F.col("_first") == 1, "added").when(F.col("_last") == -1, "removed").when(changed != "", "changed")
    return (pairs.select("sales_order_id", "shipment_id", change.alias("change"), F.when(change == "changed", changed).alias("changed_columns"))
            .where("change IS NOT NULL"))


def _shift(days: pd.DataFrame) -> pd.DataFrame:
    """The best split of one carrier's delivery days, in whole numbers, so that ties are ties."""
    days = days.sort_values("day")
    counts, sums = [int(n) for n in days["n"]], [int(s) for s in days["total"]]
    n, total = sum(counts), sum(sums)
    spread = n * sum(int(q) for q in days["squares"]) - total * total
    best, before, delay = None, 0, 0
    for i in range(len(days) - LASTING_DAYS + 1):
        if i >= LASTING_DAYS:
            # The squares that a split saves, but for a factor that all splits share.
            saved = Fraction((n * delay - before * total) ** 2, before * (n - before))
            if best is None or saved > best[0]:
                best = saved, i, before, delay
        before, delay = before + counts[i], delay + sums[i]
    if best is None:
        return pd.DataFrame()
    saved, i, before, delay = best
    return pd.DataFrame([{
        "carrier_id": days["carrier_id"].iloc[0], "shift_day": days["day"].iloc[i],
        "deliveries_before": before, "avg_delay_before": delay / before,
        "deliveries_since": n - before, "avg_delay_since": (total - delay) / (n - before),
        "explained_share": float(saved / spread) if spread else None}])


def carrier_delay_shifts(fact: DataFrame) -> DataFrame:
    """The day on which each carrier's delays changed most lastingly, and the mean delay before and since.

    It is the day that leaves the least squared deviation from the means of the two
    sides; the earliest, if several do. Deliveries are summed per day first, so a
    carrier's group has a row per calendar day, however many shipments it carries.
    """
    delay = F.col("delay_days").cast("decimal(10,0)")
    days = (fact.where("carrier_id IS NOT NULL AND actual_delivery_date IS NOT NULL AND delay_days IS NOT NULL")
            .groupBy("carrier_id", F.col("actual_delivery_date").alias("day"))
            .agg(F.count("*").alias("n"), F.sum(delay).alias("total"), F.sum(delay * delay).alias("squares")))
    return days.groupBy("carrier_id").applyInPandas(_shift, SHIFT_COLUMNS)


def customer_late_streaks(fact: DataFrame) -> DataFrame:
    """Customers whose last two or more delivery days all had a late delivery, and since when.

    ``fact`` also carries customer_id. Deliveries are summed per customer and day first.
    """
    late = F.col("delay_days") > 0
    days = (fact.where("customer_id IS NOT NULL AND actual_delivery_date IS NOT NULL AND delay_days IS NOT NULL")
            .groupBy("customer_id", F.col("actual_delivery_date").alias("day"))
            .agg(F.count_if(late).alias("late"), F.sum(F.when(late, F.col("delay_days"))).alias("delay")))
    streaks = days.withColumn("on_time", F.expr("max(if(late = 0, day, NULL)) OVER (PARTITION BY customer_id)")).where("on_time IS NULL OR day > on_time")
    return (streaks.groupBy("customer_id")
            .agg(F.min("day").alias("late_since"), F.count("*").alias("late_days"), F.sum("late").alias("late_deliveries"),
                 F.sum("delay").alias("total_delay_days")).where("late_days >= 2"))


def shipment_status_history(costs: DataFrame) -> DataFrame:
    """From when to when each order-shipment row had which invoice match status; the last one has no end.

    A step dated before the order counts from the order's date. Rows without an order
    date, or billed on an unknown date, are left out.
    """
    ordered = F.col("order_created_date")
    steps = {SHIPPED_AWAITING: "ship_date", DELIVERED_AWAITING: "actual_delivery_date", MATCHED: "first_invoice_date"}
    begins = [ordered] + [F.when(F.col(c).isNotNull(), F.greatest(ordered, c)) for c in steps.values()]
    never = F.lit(None).cast("date")
    periods = []
    for i, status in enumerate((NOT_YET_SHIPPED, *steps)):
        following = F.least(*begins[i + 1:], never, never)
        periods.append(F.when(begins[i].isNotNull() & (following.isNull() | (begins[i] < following)), F.struct(
            F.lit(status).alias("status"), begins[i].alias("valid_from"), F.date_sub(following, 1).alias("valid_to"))))
    return (costs.where("order_created_date IS NOT NULL AND (invoice_count IS NULL OR first_invoice_date IS NOT NULL)")
            .select("sales_document_id", "shipment_ref_standardized", F.inline(F.array_compact(F.array(*periods)))))
