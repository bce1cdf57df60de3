"""Intermediate models: milestones, invoice totals and the order-shipment grain.

Aggregations run before joins so that the grain is protected: the event log is
pivoted to one row per order and invoices are summed per shipment reference
before either meets the orders. Both aggregates combine partially on the map
side, so a hot order id or reference never sends more than one row per task
into the shuffle.
"""

from __future__ import annotations

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipmart.functions.measures import invoice_match_status

# Warehouse steps pivoted into milestone columns, in process order.
MILESTONE_STEPS = (
    ("PICK_START", "pick_start_at"),
    ("PICK_CONFIRM", "pick_confirm_at"),
    ("PACK_START", "pack_start_at"),
    ("PACK_CONFIRM", "pack_confirm_at"),
    ("LOAD", "load_at"),
    ("GOODS_ISSUE", "goods_issue_at"),
)
MILESTONE_COLUMNS = tuple(c for _, c in MILESTONE_STEPS)

ORDER_COLUMNS = (
    "sales_document_id", "plant_code", "order_created_date", "customer_id", "material_id",
    "order_quantity", "requested_delivery_date", "schedule_line_date",
    "shipping_condition_code", "delivery_priority_code", "order_status",
)
TRACKING_COLUMNS = (
    "shipment_ref_standardized", "carrier_raw", "ship_date", "planned_delivery_date",
    "actual_delivery_date", "freight_cost_jpy", "shipment_status", "destination_city",
)
ORDERS_WITH_SHIPMENTS_COLUMNS = (
    ORDER_COLUMNS + ("warehouse_code",) + MILESTONE_COLUMNS + ("quantity_picked",) + TRACKING_COLUMNS
)
INVOICE_TOTAL_COLUMNS = ("invoice_count", "total_invoiced_amount_jpy", "first_invoice_date")
SHIPMENT_COSTS_COLUMNS = ORDERS_WITH_SHIPMENTS_COLUMNS + INVOICE_TOTAL_COLUMNS + ("invoice_match_status",)

# Rows of one join key that a single task may receive; keys with more are dealt out.
KEY_ROWS = 1_000_000
# Rows that the broadcast table of such keys can have at most: they are held by hash, not by name.
KEY_PLACES = 1 << 20


def _place(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(KEY_PLACES))


def hot_keys(df: DataFrame, key: str, key_rows: int = KEY_ROWS) -> DataFrame | None:
    """Into how many shares the rows of frequent values of the text column ``key`` are to be dealt, for ``join_unique``."""
    return hot_keys_by_column(df, [key], key_rows)[key]


def hot_keys_by_column(df: DataFrame, columns: list[str], key_rows: int = KEY_ROWS) -> dict[str, DataFrame | None]:
    """``hot_keys`` for several text columns of one table, counted in a single pass.

    Each result is (_place, _shares), or None if no value has more than
    ``key_rows`` rows. Values whose hashes share a place take the larger number of
    shares, so a result has at most KEY_PLACES rows, however many values are hot.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("_column"), F.col(c).alias("_value")) for c in columns]))
    counts = (df.select(pairs.alias("_p")).select("_p._column", "_p._value").where(F.col("_value").isNotNull())
              .groupBy("_column", "_value").agg(F.count("*").alias("_rows")).where(F.col("_rows") > key_rows))
    shares = F.ceil(F.max("_rows") / F.lit(max(key_rows, 1))).alias("_shares")
    found = counts.groupBy("_column", _place("_value").alias("_place")).agg(shares).toArrow()
    by_column = {c: found.filter(pc.equal(found["_column"], c)).select(["_place", "_shares"]) for c in columns}
    return {c: df.sparkSession.createDataFrame(t) if t.num_rows else None for c, t in by_column.items()}


def join_unique(big: DataFrame, unique: DataFrame, key: str, how: str, hot: DataFrame | None,
                spread_by: tuple[str, ...] = ()) -> DataFrame:
    """``big`` joined to ``unique`` (at most one row per key), with the rows of hot keys dealt out over tasks.

    ``hot`` comes from ``hot_keys``. Each share of a hot key gets its own copy of
    the partner row, and ``big`` is read once. Rows are dealt by the columns
    ``spread_by`` (all, if none are named) and by the partition that they come
    from, so repeated rows spread too and a task that runs again deals alike.
    """
    if hot is None:
        return big.join(unique, key, how)
    shares = F.coalesce("_shares", F.lit(1))

    def dealt(df: DataFrame, share: Column) -> DataFrame:
        placed = df.withColumn("_place", _place(key)).join(F.broadcast(hot), "_place", "left")
        return placed.withColumn("_share", share).drop("_place", "_shares")

    row = F.xxhash64(*(spread_by or big.columns), F.spark_partition_id())
    left = dealt(big, F.pmod(row, shares))
    right = dealt(unique, F.explode(F.sequence(F.lit(0).cast("long"), shares - 1)))
    return left.join(right, [key, "_share"], how).drop("_share")


def milestone_aggregates(step: Column, at: Column, quantity: Column, warehouse: Column) -> list[Column]:
    """Conditional maxima that pivot one order's task log; each maximum is independent."""
    aggs = [F.max(warehouse).alias("warehouse_code")]
    aggs += [F.max(F.when(step == s, at)).alias(c) for s, c in MILESTONE_STEPS]
    aggs.append(F.max(F.when(step == "PICK_CONFIRM", quantity)).alias("quantity_picked"))
    return aggs


def shipment_milestones(events: DataFrame) -> DataFrame:
    """One row per order id (NULL ids form one row) with the latest time of each step.

    Step names match exactly; other steps add nothing but still give the order
    a row. quantity_picked is the largest PICK_CONFIRM quantity, so repeated
    confirmations and repeated rows change nothing.
    """
    return events.groupBy("sales_document_id").agg(
        *milestone_aggregates(F.col("process_type"), F.col("confirmed_at"),
                              F.col("quantity_confirmed"), F.col("warehouse_code"))
    )


def merge_milestones(milestones: DataFrame) -> DataFrame:
    """One row per order id from the ``shipment_milestones`` of several sets of events."""
    return milestones.groupBy("sales_document_id").agg(*[F.max(c).alias(c) for c in milestones.columns if c != "sales_document_id"])


def invoice_totals(invoices: DataFrame) -> DataFrame:
    """Per cleaned reference: postings, summed amount, first invoice date.

    NULL and the empty string are groups of their own. Duplicates count twice.
    """
    return invoices.groupBy("shipment_ref_standardized").agg(
        F.count(F.lit(1)).alias("invoice_count"),
        F.sum("invoice_amount_jpy").alias("total_invoiced_amount_jpy"),
        F.min("invoice_date").alias("first_invoice_date"),
    )


def join_milestones(orders: DataFrame, milestones: DataFrame) -> DataFrame:
    """Add the order's milestones; both sides hold at most one row per order id."""
    return orders.join(milestones, "sales_document_id", "left")


def join_shipments(orders: DataFrame, shipments: DataFrame, hot_orders: DataFrame | None = None) -> DataFrame:
    """Every tracking row of each order, and one row with empty tracking for the rest.

    ``orders`` must carry non-NULL ids (one row each). Written as an inner
    join plus an anti join rather than one left join: the tracking rows of hot
    orders (``hot_orders``, see ``hot_keys``) can then be dealt out over tasks,
    and the anti join only needs each order id once (the distinct ids combine
    before their shuffle). Without hot orders both joins start from the same
    shuffle, which is computed once and reused.
    """
    tracked = join_unique(shipments, orders, "sales_document_id", "inner", hot_orders,
                          ("shipment_ref_standardized", "ship_date", "freight_cost_jpy"))
    tracked_ids = shipments.select("sales_document_id").where(F.col("sales_document_id").isNotNull()).distinct()
    untracked = orders.join(tracked_ids, "sales_document_id", "left_anti")
    return tracked.unionByName(untracked, allowMissingColumns=True)


def orders_with_shipments(orders: DataFrame, milestones: DataFrame, shipments: DataFrame,
                          hot_orders: DataFrame | None = None) -> DataFrame:
    """One wide row per order and tracking row; backlog orders survive.

    An order without an id matches neither milestones nor tracking (NULL never
    equals anything), so such orders bypass both joins and keep empty columns.
    """
    key = F.col("sales_document_id")
    projected = orders.select(*ORDER_COLUMNS)
    keyed = join_milestones(projected.where(key.isNotNull()), milestones)
    tracking = shipments.select("sales_document_id", *TRACKING_COLUMNS)
    joined = join_shipments(keyed, tracking, hot_orders)
    without_id = projected.where(key.isNull())
    return joined.unionByName(without_id, allowMissingColumns=True).select(*ORDERS_WITH_SHIPMENTS_COLUMNS)


def join_invoices(rows: DataFrame, totals: DataFrame, hot_refs: DataFrame | None = None) -> DataFrame:
    """Add invoice totals by cleaned reference; the totals are unique, so no fan-out.

    NULL references never match; they get a synthetic key that no digits-only
    reference can equal, which spreads them across tasks. Rows of hot references
    (``hot_refs``, see ``hot_keys``) are dealt out over tasks.
    """
    ref = F.col("shipment_ref_standardized")
    spread = F.xxhash64("sales_document_id", "carrier_raw", "ship_date", "freight_cost_jpy", "destination_city")
    keyed = rows.withColumn("_ref_key", F.coalesce(ref, F.concat(F.lit("~"), spread.cast("string"))))
    right = totals.where(ref.isNotNull()).select(
        ref.alias("_ref_key"), *INVOICE_TOTAL_COLUMNS)
    return join_unique(keyed, right, "_ref_key", "left", hot_refs,
                       ("sales_document_id", "ship_date", "freight_cost_jpy")).drop("_ref_key")


def shipment_costs(rows: DataFrame, totals: DataFrame, hot_refs: DataFrame | None = None) -> DataFrame:
    """Invoice totals and match status for every order-shipment row.

    ``hot_refs`` are the ``hot_keys`` of the cleaned tracking rows, which carry
    every reference that ``rows`` can hold.
    """
    joined = join_invoices(rows, totals, hot_refs)
    status = invoice_match_status("invoice_count", "actual_delivery_date", "ship_date")
    return joined.select(*ORDERS_WITH_SHIPMENTS_COLUMNS, *INVOICE_TOTAL_COLUMNS,
                         status.alias("invoice_match_status"))
