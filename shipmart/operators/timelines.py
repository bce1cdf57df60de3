"""Reports that follow deliveries and warehouse work through time.

All of them first count per day (or moment), so what a window then reads in order
grows with the time span, not with the number of shipments or tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shipmart.operators.kpis import shows_delivery
from shipmart.sources.tables import set_aside

#: Days without a delivery that make a standstill.
STANDSTILL_DAYS = 3
#: A longer pause between two tasks ends a spell of work.
PAUSE_SECONDS = 1800


def delivery_time_survival(fact: DataFrame) -> DataFrame:
    """Per carrier the share of shipments still on the road after n days (Kaplan-Meier estimate).

    Open shipments count as at risk up to their present age, which is taken at the
    latest ship date. Rows that are delivered on an unknown day, and negative ages, are left out.
    """
    kind = F.when(F.col("actual_delivery_date").isNotNull(), "delivered").when(~shows_delivery(), "open")
    counts = set_aside(fact.where("ship_date IS NOT NULL").groupBy("carrier_id", "ship_date", "transit_days", kind.alias("kind")).agg(F.count("*").alias("n")), "ages")
    latest = counts.select(F.max("ship_date")).scalar()
    aged = counts.withColumn("days", F.when(F.col("kind") == "delivered", F.col("transit_days")).when(F.col("kind") == "open", F.datediff(latest, "ship_date"))).where("days >= 0")
    by_age = (aged.groupBy("carrier_id", "days").agg(F.sum("n").alias("n"), F.sum(F.when(F.col("kind") == "delivered", F.col("n")).otherwise(0)).alias("delivered"))
              .withColumn("at_risk", F.expr("sum(n) OVER (PARTITION BY carrier_id ORDER BY days DESC)")).where("delivered > 0"))
    left = F.product(1 - F.col("delivered") / F.col("at_risk")).over(Window.partitionBy("carrier_id").orderBy("days"))
    return by_age.select("carrier_id", "days", "at_risk", "delivered", left.alias("still_open"))


def disruption_exposure(fact: DataFrame) -> DataFrame:
    """Spells in which a carrier delivered nothing to a city for days, with the shipments that were on the road at their end.

    ``fact`` also carries destination_city. A shipment joins those on the road on its
    ship date and leaves them on delivery, so the number at any day is a running sum
    over the days of a carrier and city. Shipments that are delivered on an unknown
    day are left out.
    """
    shipped, delivered = F.col("ship_date"), F.col("actual_delivery_date")
    moves = F.array(
        F.when(shipped.isNotNull() & (delivered.isNotNull() | ~shows_delivery()), F.struct(shipped.alias("day"), F.lit(1).alias("change"), F.lit(0).alias("delivered"))),
        F.when(shipped.isNotNull() & delivered.isNotNull(), F.struct(F.greatest(shipped, delivered).alias("day"), F.lit(-1).alias("change"), F.lit(0).alias("delivered"))),
        F.when(delivered.isNotNull(), F.struct(delivered.alias("day"), F.lit(0).alias("change"), F.lit(1).alias("delivered"))))
    days = (fact.where("carrier_id IS NOT NULL").select("carrier_id", "destination_city", F.explode(moves).alias("m")).where("m IS NOT NULL")
            .groupBy("carrier_id", "destination_city", F.col("m.day").alias("day")).agg(F.sum("m.change").alias("change"), F.max("m.delivered").alias("delivered")))
    before = "OVER (PARTITION BY carrier_id, destination_city ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    spells = days.selectExpr("carrier_id", "destination_city", "day", "delivered", f"max(if(delivered = 1, day, NULL)) {before} AS last_delivery",
                             f"sum(change) {before} AS exposed_shipments")
    return (spells.where(f"delivered = 1 AND datediff(day, last_delivery) > {STANDSTILL_DAYS} AND exposed_shipments > 0")
            .select("carrier_id", "destination_city", F.date_add("last_delivery", 1).alias("first_day"), F.date_sub("day", 1).alias("last_day"), "exposed_shipments"))


def warehouse_work_sessions(events: DataFrame) -> DataFrame:
    """Each warehouse's spells of work without a pause of more than half an hour, and the idle time before each.

    Moments of work are found day by day. A day's first spell may have begun on an
    earlier one, which the first and last moments of the days tell.
    """
    worked = events.where("confirmed_at IS NOT NULL").select("warehouse_code", "confirmed_at", "warehouse_task_id")
    moments = worked.select("warehouse_code", "confirmed_at", F.to_date("confirmed_at").alias("day")).distinct()
    here = "OVER (PARTITION BY warehouse_code, day ORDER BY confirmed_at)"
    paused = moments.selectExpr("*", f"timestampdiff(SECOND, lag(confirmed_at) {here}, confirmed_at) > {PAUSE_SECONDS} AS begins")
    paused = set_aside(paused.selectExpr("warehouse_code", "day", "confirmed_at", f"max(if(begins, confirmed_at, NULL)) {here} AS began"), "moments")
    days = paused.groupBy("warehouse_code", "day").agg(F.min("confirmed_at").alias("first"), F.max("confirmed_at").alias("last"), F.max("began").alias("latest"))
    by_day = "OVER (PARTITION BY warehouse_code ORDER BY day"
    days = days.withColumn("fresh", F.expr(f"if(coalesce(timestampdiff(SECOND, lag(last) {by_day}), first) > {PAUSE_SECONDS}, true), first, NULL)"))
    days = days.selectExpr("warehouse_code AS code", "day", f"coalesce(fresh, last(coalesce(latest, fresh), true) {by_day} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS carried")
    started = (paused.join(days.withColumnRenamed("day", "on"), F.col("warehouse_code").eqNullSafe(F.col("code")) & (F.col("day") == F.col("on")))
               .select("code", F.col("confirmed_at").alias("at"), F.coalesce("began", "carried").alias("started_at")))
    spells = (worked.join(started, F.col("warehouse_code").eqNullSafe(F.col("code")) & (F.col("confirmed_at") == F.col("at")))
              .groupBy("warehouse_code", "started_at").agg(F.max("confirmed_at").alias("ended_at"), F.count_distinct("warehouse_task_id").alias("tasks")))
    return spells.withColumn("idle_seconds", F.expr("timestampdiff(SECOND, lag(ended_at) OVER (PARTITION BY warehouse_code ORDER BY started_at), started_at)"))
