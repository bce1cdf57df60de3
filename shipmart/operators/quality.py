"""Data-quality checks, reconciliation and exception reports.

A check returns its violating rows (an empty result is a pass); the test
report turns each check into a failure count. Everything stays a DataFrame:
reports are small, but they are produced by distributed aggregations and only
their final rows ever need to reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipmart.functions.measures import MATCHED
from shipmart.functions.parsing import (
    parse_dotted_date,
    parse_dotted_timestamp,
    parse_mixed_date,
    parse_money,
    parse_number,
)
from shipmart.operators.intermediate import MILESTONE_COLUMNS
from shipmart.operators.kpis import ACCEPTED_STATUSES
from shipmart.operators.lookups import bounded_broadcast


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# ---------------------------------------------------------------------------
# Declared data tests on the marts
# ---------------------------------------------------------------------------

def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values that occur more than once, with their row counts."""
    c = F.col(column)
    return df.where(c.isNotNull()).groupBy(c.alias("value")).agg(F.count(F.lit(1)).alias("n_records")) \
        .where(F.col("n_records") > 1)


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column).isNull())


def check_relationship(child: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose non-NULL key has no parent row."""
    keys = bounded_broadcast(parent.select(F.col(key).alias("_parent_key")).distinct())
    return child.where(F.col(column).isNotNull()) \
        .join(keys, F.col(column) == F.col("_parent_key"), "left_anti")


def check_accepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Non-NULL values outside ``values`` (case and spaces matter), with their row counts."""
    c = F.col(column)
    return df.where(c.isNotNull() & ~c.isin(*values)).groupBy(c.alias("value")) \
        .agg(F.count(F.lit(1)).alias("n_records"))


FACT = "fct_logistics_performance"
DIM_CARRIER = "dim_carrier"
DIM_WAREHOUSE = "dim_warehouse"

# The ten declared tests: (table, column, test).
DECLARED_TESTS = (
    (FACT, "shipment_id", "unique"),
    (FACT, "shipment_id", "not_null"),
    (FACT, "sales_order_id", "not_null"),
    (FACT, "carrier_id", "relationships"),
    (FACT, "warehouse_id", "relationships"),
    (FACT, "shipment_status", "accepted_values"),
    (DIM_CARRIER, "carrier_id", "unique"),
    (DIM_CARRIER, "carrier_id", "not_null"),
    (DIM_WAREHOUSE, "warehouse_id", "unique"),
    (DIM_WAREHOUSE, "warehouse_id", "not_null"),
)
RELATIONSHIP_PARENTS = {"carrier_id": (DIM_CARRIER, "carrier_id"),
                        "warehouse_id": (DIM_WAREHOUSE, "warehouse_id")}


def failing_values(tables: dict[str, DataFrame], table: str, column: str, test: str) -> DataFrame:
    """(value, n_records) behind one declared test; no rows when it passes."""
    df = tables[table]
    if test == "unique":
        found = check_unique(df, column)
    elif test == "not_null":
        found = check_not_null(df, column).agg(F.count(F.lit(1)).alias("n_records")) \
            .where(F.col("n_records") > 0).select(F.lit(None).cast("string").alias("value"), "n_records")
    elif test == "relationships":
        parent, key = RELATIONSHIP_PARENTS[column]
        found = check_relationship(df, column, tables[parent], key) \
            .groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n_records"))
    elif test == "accepted_values":
        found = check_accepted_values(df, column, ACCEPTED_STATUSES)
    else:
        raise ValueError(f"unknown test {test!r}")
    return found.select(F.col("value").cast("string").alias("value"), F.col("n_records"))


def failure_count(tables: dict[str, DataFrame], table: str, column: str, test: str) -> DataFrame:
    """One-row failure count of a declared test."""
    df = tables[table]
    if test == "not_null":
        return check_not_null(df, column).agg(F.count(F.lit(1)).alias("failures"))
    if test == "relationships":
        parent, key = RELATIONSHIP_PARENTS[column]
        return check_relationship(df, column, tables[parent], key).agg(F.count(F.lit(1)).alias("failures"))
    return failing_values(tables, table, column, test).agg(F.count(F.lit(1)).alias("failures"))


def _test_rows(values: list[tuple[str, str, str, Column]]) -> Column:
    """Rows (table_name, column_name, test_name, failures) from one-row aggregate columns."""
    return F.inline(F.array(*[
        F.struct(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), F.lit(k).alias("test_name"),
                 v.cast("long").alias("failures"))
        for t, c, k, v in values
    ]))


def run_data_tests(fact: DataFrame, dim_carrier: DataFrame, dim_warehouse: DataFrame) -> DataFrame:
    """Exactly ten rows (table_name, column_name, test_name, failures); 0 is a pass.

    The fact is read twice whatever its size: one pass evaluates every
    row-level test (NULL keys, both relationships against broadcast dimension
    keys, accepted statuses), one grouped pass finds repeated shipment ids.
    """
    carriers = bounded_broadcast(dim_carrier.select(F.col("carrier_id").alias("_carrier_key")).distinct())
    warehouses = bounded_broadcast(dim_warehouse.select(F.col("warehouse_id").alias("_warehouse_key")).distinct())
    status = F.col("shipment_status")
    row_level = (fact.select("shipment_id", "sales_order_id", "carrier_id", "warehouse_id", "shipment_status")
                 .join(carriers, F.col("carrier_id") == F.col("_carrier_key"), "left")
                 .join(warehouses, F.col("warehouse_id") == F.col("_warehouse_key"), "left")
                 .agg(F.count_if(F.col("shipment_id").isNull()).alias("id_null"),
                      F.count_if(F.col("sales_order_id").isNull()).alias("order_null"),
                      F.count_if(F.col("carrier_id").isNotNull() & F.col("_carrier_key").isNull()).alias("carrier_rel"),
                      F.count_if(F.col("warehouse_id").isNotNull() & F.col("_warehouse_key").isNull())
                      .alias("warehouse_rel"),
                      F.count_distinct(F.when(~status.isin(*ACCEPTED_STATUSES), status)).alias("status_bad")))
    fact_rows = row_level.select(_test_rows([
        (FACT, "shipment_id", "not_null", F.col("id_null")),
        (FACT, "sales_order_id", "not_null", F.col("order_null")),
        (FACT, "carrier_id", "relationships", F.col("carrier_rel")),
        (FACT, "warehouse_id", "relationships", F.col("warehouse_rel")),
        (FACT, "shipment_status", "accepted_values", F.col("status_bad")),
    ]))
    unique_rows = check_unique(fact, "shipment_id").agg(F.count(F.lit(1)).alias("n")).select(
        _test_rows([(FACT, "shipment_id", "unique", F.col("n"))]))
    tables = {DIM_CARRIER: dim_carrier, DIM_WAREHOUSE: dim_warehouse}
    dim_rows = [
        failure_count(tables, t, c, k).select(
            F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), F.lit(k).alias("test_name"),
            F.col("failures"))
        for t, c, k in DECLARED_TESTS if t != FACT
    ]
    return union_all([unique_rows, fact_rows] + dim_rows)


def data_test_failing_rows(fact: DataFrame, dim_carrier: DataFrame, dim_warehouse: DataFrame) -> DataFrame:
    """The offending values behind each failing declared test, with their row counts."""
    tables = {FACT: fact, DIM_CARRIER: dim_carrier, DIM_WAREHOUSE: dim_warehouse}
    return union_all([
        failing_values(tables, t, c, k).select(
            F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), F.lit(k).alias("test_name"),
            "value", "n_records")
        for t, c, k in DECLARED_TESTS
    ])


# ---------------------------------------------------------------------------
# Checks that the declared tests do not cover
# ---------------------------------------------------------------------------

def _after(a: str, b: str) -> Column:
    return F.coalesce(F.col(a) > F.col(b), F.lit(False))


def check_date_sequence(fact: DataFrame) -> DataFrame:
    """Fact rows whose known dates run backwards (order > ship, ship > delivery, order > delivery)."""
    broken = (_after("order_date", "ship_date") | _after("ship_date", "actual_delivery_date")
              | _after("order_date", "actual_delivery_date"))
    return fact.where(broken).select("shipment_id", "sales_order_id", "order_date", "ship_date",
                                     "actual_delivery_date")


def check_non_negative(fact: DataFrame, column: str = "freight_cost_jpy") -> DataFrame:
    """Fact rows with a negative value; NULL and 0 pass."""
    return fact.where(F.col(column) < 0).select("shipment_id", "sales_order_id", "carrier_id", column)


def check_duplicate_invoices(invoices: DataFrame) -> DataFrame:
    """Shipments billed more than once for the same amount under different invoice numbers."""
    ref, amount = F.col("shipment_ref_standardized"), F.col("invoice_amount_jpy")
    return (invoices.where(ref.isNotNull() & (ref != "") & amount.isNotNull())
            .groupBy("shipment_ref_standardized", "invoice_amount_jpy")
            .agg(F.count_distinct("invoice_document_id").alias("invoice_ids"),
                 F.count(F.lit(1)).alias("postings"))
            .where(F.col("invoice_ids") >= 2))


def milestone_sequence_check(milestones: DataFrame) -> DataFrame:
    """Orders whose milestones run backwards: an earlier step strictly later than a later one."""
    pairs = [(a, b) for i, a in enumerate(MILESTONE_COLUMNS) for b in MILESTONE_COLUMNS[i + 1:]]
    broken = [F.coalesce(F.col(a) > F.col(b), F.lit(False)) for a, b in pairs]
    count = reduce(lambda x, y: x + y, [f.cast("long") for f in broken])
    first = F.coalesce(*[F.when(f, F.lit(a)) for f, (a, _) in zip(broken, pairs)])
    return milestones.select("sales_document_id", count.alias("broken_pairs"), first.alias("first_broken")) \
        .where(F.col("broken_pairs") > 0)


# ---------------------------------------------------------------------------
# Row-count reconciliation and exception reports
# ---------------------------------------------------------------------------

# Stage labels of the row-count trace, in build order.
STAGE_RAW_ORDERS = "raw:sap_sales_orders"
STAGE_DEDUPED_ORDERS = "staging: stg_sap__sales_orders (deduped)"
STAGE_ORDERS_WITH_EVENTS = "staging: stg_ewm__warehouse_events (distinct shipments w/events)"
STAGE_TRACKING_ROWS = "staging: stg_transportation__shipments(shipped)"
STAGE_INVOICE_POSTINGS = "staging: stg_finance__carrier_invoices (raw invoice postings)"
STAGE_MATCHED = "intermediate: int_shipment_costs (matched invoices)"
STAGE_FACT_ROWS = "marts: fct_logistics_performance(final grain)"


def stage_count(df: DataFrame, label: str, distinct: str | None = None, where: Column | None = None) -> DataFrame:
    """One labelled count: all rows, distinct non-NULL values of a column, or rows passing a filter."""
    if where is not None:
        df = df.where(where)
    n = F.count_distinct(distinct) if distinct else F.count(F.lit(1))
    return df.agg(n.alias("row_count")).select(F.lit(label).alias("stage"), "row_count")


def reconcile(raw_orders: DataFrame, orders: DataFrame, events: DataFrame, shipments: DataFrame,
              invoices: DataFrame, costs: DataFrame, fact: DataFrame) -> DataFrame:
    """Seven labelled counts that show silent drops or fan-outs through the build."""
    return union_all([
        stage_count(raw_orders, STAGE_RAW_ORDERS),
        stage_count(orders, STAGE_DEDUPED_ORDERS),
        stage_count(events, STAGE_ORDERS_WITH_EVENTS, distinct="sales_document_id"),
        stage_count(shipments, STAGE_TRACKING_ROWS),
        stage_count(invoices, STAGE_INVOICE_POSTINGS),
        stage_count(costs, STAGE_MATCHED, where=F.col("invoice_match_status") == MATCHED),
        stage_count(fact, STAGE_FACT_ROWS),
    ])


def _orphans(rows: DataFrame, key: str, parents: DataFrame, parent_key: str, source: str) -> DataFrame:
    parent_keys = parents.select(F.col(parent_key).alias("_parent_key")).distinct()
    counted = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    orphans = counted.join(parent_keys, F.col(key) == F.col("_parent_key"), "left_anti")
    return orphans.agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("orphan_rows"), F.count(key).alias("orphan_keys")) \
        .select(F.lit(source).alias("source"), "orphan_rows", "orphan_keys")


def orphan_records_report(orders: DataFrame, events: DataFrame, shipments: DataFrame,
                          invoices: DataFrame, order_shipments: DataFrame) -> DataFrame:
    """Events, tracking rows and invoices that the left joins drop because nothing matches.

    ``order_shipments`` supplies the shipment references invoices can match:
    the order-shipment rows, or just the tracking rows of existing orders.
    """
    return union_all([
        _orphans(events.select("sales_document_id"), "sales_document_id", orders, "sales_document_id", "events"),
        _orphans(shipments.select("sales_document_id"), "sales_document_id", orders, "sales_document_id",
                 "tracking"),
        _orphans(invoices.select("shipment_ref_standardized"), "shipment_ref_standardized", order_shipments,
                 "shipment_ref_standardized", "invoices"),
    ])


def unresolved_reference_report(shipments: DataFrame, orders: DataFrame, carrier_mapping: DataFrame,
                                warehouse_mapping: DataFrame) -> DataFrame:
    """Raw carrier names and plant codes that the lookups do not resolve, with row counts."""
    def unresolved(rows, column, lookup, lookup_key, kind):
        keys = bounded_broadcast(lookup.select(F.col(lookup_key).alias("_k")).distinct())
        return (rows.where(F.col(column).isNotNull())
                .join(keys, F.col(column) == F.col("_k"), "left_anti")
                .groupBy(F.col(column).alias("raw_value")).agg(F.count(F.lit(1)).alias("n_rows"))
                .select(F.lit(kind).alias("kind"), "raw_value", "n_rows"))

    return union_all([
        unresolved(shipments, "carrier_raw", carrier_mapping, "raw_carrier_name", "carrier"),
        unresolved(orders, "plant_code", warehouse_mapping, "raw_warehouse_code", "plant"),
    ])


def split_shipment_report(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Orders matched by two or more tracking rows, which fan out in the fact."""
    ids = orders.select("sales_document_id").where(F.col("sales_document_id").isNotNull()).distinct()
    per_ref = shipments.groupBy("sales_document_id", "shipment_ref_standardized").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("freight_cost_jpy").alias("_freight"))
    per_order = per_ref.groupBy("sales_document_id").agg(
        F.sum("_rows").alias("tracking_rows"), F.count("shipment_ref_standardized").alias("distinct_refs"),
        F.sum("_freight").alias("freight_total_jpy"))
    return per_order.where(F.col("tracking_rows") >= 2).join(ids, "sales_document_id", "left_semi")


# Parsed raw columns: table -> [(column, parser)], as staging defines them.
PARSED_COLUMNS = {
    "raw_sales_orders": [("erdat", parse_dotted_date), ("vdatu", parse_dotted_date),
                         ("edatu", parse_dotted_date), ("kwmeng", parse_number)],
    "raw_warehouse_events": [("confirm_ts", parse_dotted_timestamp), ("menge_conf", parse_number)],
    "raw_transport_tracking": [("ship_date", parse_mixed_date), ("planned_delivery_date", parse_mixed_date),
                               ("actual_delivery_date", parse_mixed_date), ("freight_cost_jpy", parse_money)],
    "raw_carrier_invoices": [("budat", parse_dotted_date), ("rechnungsdatum", parse_dotted_date),
                             ("wrbtr", parse_number)],
}


def parse_failures(raw: DataFrame, table: str) -> DataFrame:
    """Distinct raw texts of one table that its parsers turn into NULL, with row counts.

    One pass per table: each row yields the (column, text) pairs that failed,
    and the grouping combines partially before the shuffle.
    """
    failed = [
        F.when(F.col(c).isNotNull() & parser(c).isNull(),
               F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")))
        for c, parser in PARSED_COLUMNS[table]
    ]
    return (raw.select(F.explode(F.filter(F.array(*failed), lambda x: x.isNotNull())).alias("f"))
            .groupBy(F.col("f.column_name").alias("column_name"), F.col("f.raw_value").alias("raw_value"))
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.lit(table).alias("table_name"), "column_name", "raw_value", "n_rows"))


def parse_failure_report(raw_tables: dict[str, DataFrame]) -> DataFrame:
    return union_all([parse_failures(raw_tables[t], t) for t in PARSED_COLUMNS])


SALES_ORDER_RAW_COLUMNS = ("vbeln", "erdat", "kunnr", "matnr", "kwmeng", "werks", "vdatu", "edatu",
                           "vsbed", "lprio", "auft_status")


def repeated_order_ids(raw_orders: DataFrame) -> DataFrame:
    """Order ids on two or more raw lines: identical re-exports versus differing lines."""
    whole_row = F.struct(*SALES_ORDER_RAW_COLUMNS)
    return (raw_orders.groupBy(F.col("vbeln").alias("sales_document_id"))
            .agg(F.count(F.lit(1)).alias("raw_rows"),
                 F.count_distinct(whole_row).alias("distinct_rows"),
                 F.count_distinct(parse_dotted_date("erdat")).alias("distinct_order_dates"))
            .where(F.col("raw_rows") >= 2))


def invoice_amount_variance(fact: DataFrame) -> DataFrame:
    """Matched shipments whose invoiced total does not equal the tracked freight.

    'matched' only says an invoice exists; this report compares the amounts.
    variance_kind is the first that holds: 'no tracked freight', 'no invoiced
    amount', 'billed more than once' (several postings), else 'amount differs'.
    """
    freight, total = F.col("freight_cost_jpy"), F.col("total_invoiced_amount_jpy")
    differs = freight.isNull() | total.isNull() | (freight != total)
    kind = (F.when(freight.isNull(), F.lit("no tracked freight"))
            .when(total.isNull(), F.lit("no invoiced amount"))
            .when(F.col("invoice_count") > 1, F.lit("billed more than once"))
            .otherwise(F.lit("amount differs")))
    return (fact.where((F.col("invoice_match_status") == MATCHED) & differs)
            .select("shipment_id", "sales_order_id", "carrier_id", "invoice_count", "freight_cost_jpy",
                    "total_invoiced_amount_jpy", (total - freight).alias("difference_jpy"),
                    kind.alias("variance_kind")))


def currency_anomaly_report(invoices: DataFrame, order_shipments: DataFrame) -> DataFrame:
    """Invoice postings not in exactly 'JPY' (other currencies, other spellings, NULL).

    Invoice totals add amounts regardless of currency, so each such posting
    distorts the yen total of the shipment it reaches; reaches_shipment tells
    whether its cleaned reference matches any order-shipment row.
    """
    refs = order_shipments.select(F.col("shipment_ref_standardized").alias("_ref")) \
        .where(F.col("_ref").isNotNull()).distinct()
    odd = invoices.where(~F.coalesce(F.col("currency_code") == "JPY", F.lit(False)))
    return (odd.join(refs, F.col("shipment_ref_standardized") == F.col("_ref"), "left")
            .select("invoice_document_id", "shipment_ref_standardized", "currency_code", "invoice_amount_jpy",
                    F.col("_ref").isNotNull().alias("reaches_shipment")))


def carrier_invoice_accuracy(fact: DataFrame) -> DataFrame:
    """Per carrier: matched shipments, those billed exactly the tracked freight, and the yen gap.

    Only matched rows with both a freight cost and an invoiced total are
    compared; difference_jpy sums invoiced minus tracked over them.
    """
    freight, total = F.col("freight_cost_jpy"), F.col("total_invoiced_amount_jpy")
    compared = fact.where((F.col("invoice_match_status") == MATCHED) & freight.isNotNull() & total.isNotNull())
    return compared.groupBy("carrier_id").agg(
        F.count(F.lit(1)).alias("compared"),
        F.count_if(freight == total).alias("billed_exactly"),
        F.try_divide(F.count_if(freight == total), F.count(F.lit(1))).alias("exact_billing_rate"),
        F.sum(total - freight).alias("difference_jpy"),
    )


def warehouse_code_mismatch(orders: DataFrame, events: DataFrame, warehouse_mapping: DataFrame,
                            warehouse_numbers: DataFrame) -> DataFrame:
    """Orders whose warehouse tasks ran in another warehouse than their plant maps to.

    Events are counted per order and warehouse number first, so a busy order
    brings a few rows into the join. Numbers that name no warehouse are left out;
    an order whose plant maps to none has all its events misplaced.
    """
    numbers = warehouse_numbers.select(F.col("warehouse_number").alias("warehouse_code"),
                                       F.col("standard_warehouse_id").alias("event_warehouse_id"))
    plants = warehouse_mapping.groupBy(F.col("raw_warehouse_code").alias("plant_code")).agg(
        F.collect_set("standard_warehouse_id").alias("_ids"), F.min("standard_warehouse_id").alias("plant_warehouse_id"))
    ran = (events.where(F.col("sales_document_id").isNotNull()).groupBy("sales_document_id", "warehouse_code")
           .agg(F.count(F.lit(1)).alias("_events"), F.min("confirmed_at").alias("_first"), F.max("confirmed_at").alias("_last"))
           .join(bounded_broadcast(numbers), "warehouse_code"))
    placed = ran.join(orders.select("sales_document_id", "plant_code"), "sales_document_id").join(bounded_broadcast(plants), "plant_code", "left")
    return (placed.where(~F.coalesce(F.array_contains("_ids", F.col("event_warehouse_id")), F.lit(False)))
            .groupBy("sales_document_id", "plant_code", "plant_warehouse_id", "event_warehouse_id")
            .agg(F.sum("_events").alias("misplaced_events"), F.min("_first").alias("first_event_at"), F.max("_last").alias("last_event_at")))
