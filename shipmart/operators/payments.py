"""Which carrier invoices to pay, and which deliveries no carrier has billed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipmart.operators.intermediate import hot_keys_by_column, join_unique
from shipmart.sources.tables import set_aside

PAY = "pay"


def freight_payment_run(invoices: DataFrame, shipments: DataFrame) -> DataFrame:
    """Every distinct invoice with the decision to pay it, or the first reason to hold it.

    An invoice is paid if it is in yen, its shipment was delivered, its amount is
    the tracked freight and no earlier invoice of that shipment passes these tests.
    Invoices without a reference are decided before the joins; references and
    prices that very many invoices share are split from the shuffles.
    """
    ref, price = "shipment_ref_standardized", F.concat_ws("|", "shipment_ref_standardized", "amount")
    outright = (F.when(~F.col("currency_code").eqNullSafe("JPY"), "hold: currency")
                .when(F.coalesce(F.col(ref), F.lit("")) == "", "hold: no shipment"))
    columns = invoices.columns
    listed = set_aside(invoices.distinct().withColumn("decision", outright).withColumn("amount", F.col("invoice_amount_jpy"))
                       .withColumn("price", price), "invoices")
    undecided = listed.where("decision IS NULL")
    hot = hot_keys_by_column(undecided, [ref, "price"])

    tracked = shipments.where(f"{ref} != ''").withColumn("amount", F.col("freight_cost_jpy"))
    known = tracked.groupBy(ref).agg(F.max(F.col("actual_delivery_date").isNotNull()).alias("delivered"))
    prices = (tracked.where("actual_delivery_date IS NOT NULL AND amount >= 0").select(price.alias("price")).distinct()
              .withColumn("agreed", F.lit(True)))
    tested = join_unique(join_unique(undecided, known, ref, "left", hot[ref]), prices, "price", "left", hot["price"])
    held = (F.when(F.col("delivered").isNull(), "hold: no shipment").when(~F.col("delivered"), "hold: not delivered")
            .when(F.col("agreed").isNull(), "hold: amount"))
    # Orders the invoices of one shipment, nulls last; no two distinct ones are equal, since amounts and references are not null here.
    turn = F.struct(*[f(c) for c in ("posting_date", "invoice_document_id", "vendor_id", "invoice_date", "amount") for f in (F.isnull, F.col)])
    tested = set_aside(tested.withColumn("decision", held).withColumn("turn", turn).select(*listed.columns, "turn"), "tested")
    first = tested.where("decision IS NULL").groupBy(ref).agg(F.min("turn").alias("first"))
    paid = F.when(F.col("turn") == F.col("first"), PAY).otherwise("hold: already paid")
    decided = join_unique(tested.where("decision IS NULL"), first, ref, "left", hot[ref]).withColumn("decision", paid)
    return (listed.where("decision IS NOT NULL").unionByName(tested.where("decision IS NOT NULL").drop("turn"))
            .unionByName(decided.drop("turn", "first")).select(*columns, "decision"))


def unbilled_shipments(deliveries: DataFrame, billed: DataFrame) -> DataFrame:
    """The deliveries whose reference is not among the distinct ones of ``billed``; a null reference never is."""
    ref = "shipment_ref_standardized"
    with_ref = deliveries.where(F.col(ref).isNotNull())
    hot = hot_keys_by_column(with_ref, [ref])[ref]
    return join_unique(with_ref, billed, ref, "left_anti", hot).unionByName(deliveries.where(F.col(ref).isNull()))
