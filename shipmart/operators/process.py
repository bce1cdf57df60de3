"""How orders move through the warehouse: steps reached by a date, and the sequences of steps."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipmart.operators.intermediate import MILESTONE_STEPS

STEPS = tuple(s for s, _ in MILESTONE_STEPS)


def status_at_promised_date(orders: DataFrame, events: DataFrame) -> DataFrame:
    """The last warehouse step of each order by the end of its requested delivery date.

    Both last_step and last_step_at are null if none had been reached. A step that
    was confirmed again counts at its latest time up to that day. Events are first
    reduced to the last one per order and day, so an order with very many events
    brings only a row per day into the join.
    """
    order = F.array_position(F.array(*map(F.lit, STEPS)), F.col("process_type"))
    daily = (events.where(F.col("process_type").isin(*STEPS) & F.col("sales_document_id").isNotNull() & F.col("confirmed_at").isNotNull())
             .groupBy("sales_document_id", F.to_date("confirmed_at").alias("_day"))
             .agg(F.max(F.struct(F.col("confirmed_at").alias("at"), order.alias("place"), F.col("process_type").alias("step"))).alias("_last")))
    promised = orders.where(F.col("sales_document_id").isNotNull() & F.col("requested_delivery_date").isNotNull()) \
        .select("sales_document_id", "requested_delivery_date")
    reached = promised.join(daily.withColumnRenamed("sales_document_id", "_id"),
                            (F.col("sales_document_id") == F.col("_id")) & (F.col("_day") <= F.col("requested_delivery_date")), "left")
    return (reached.groupBy("sales_document_id", "requested_delivery_date").agg(F.max("_last").alias("_last"))
            .select("sales_document_id", "requested_delivery_date", F.col("_last.step").alias("last_step"), F.col("_last.at").alias("last_step_at")))


def order_process_variants(events: DataFrame) -> DataFrame:
    """The sequences of steps that orders take, and how often one step directly follows another.

    A 'variant' is an order's steps in order of their first event, each once; n
    counts its orders. A 'succession' is two events in a row; n counts them. Events
    are in order of time, then of step name; repeated rows count once and steps are
    told apart by their exact text.

    Successions are counted within each day of an order and then between its days,
    so an order with a large share of all events is spread over tasks by day.
    """
    order, day = F.col("sales_document_id"), F.to_date("confirmed_at")
    rows = (events.where(order.isNotNull() & F.col("confirmed_at").isNotNull()).withColumn("_day", day)
            .repartition("sales_document_id", "_day").distinct())
    moment = F.struct(F.col("confirmed_at").alias("at"), F.col("process_type").alias("step"))

    firsts = rows.groupBy("sales_document_id", "process_type").agg(F.min("confirmed_at").alias("confirmed_at"))
    paths = firsts.groupBy("sales_document_id").agg(F.array_sort(F.collect_list(moment)).alias("_steps"))
    variants = paths.groupBy(F.array_join("_steps.step", " > ").alias("path")).agg(F.count("*").alias("n")).select(F.lit("variant").alias("kind"), "path", "n")

    within = rows.selectExpr("process_type AS a", "lead(process_type) OVER (PARTITION BY sales_document_id, _day ORDER BY confirmed_at, process_type) AS b")
    days = rows.groupBy("sales_document_id", "_day").agg(F.min(moment).alias("_first"), F.max(moment).alias("_last"))
    between = days.selectExpr("_last.step AS a", "lead(_first.step) OVER (PARTITION BY sales_document_id ORDER BY _day) AS b")
    followed = reduce(DataFrame.unionByName, [part.where("b IS NOT NULL").groupBy("a", "b").agg(F.count("*").alias("n")) for part in (within, between)])
    successions = followed.groupBy(F.concat("a", F.lit(" > "), "b").alias("path")).agg(F.sum("n").alias("n")).select(F.lit("succession").alias("kind"), "path", "n")
    return variants.unionByName(successions)
