"""Repairs for records that found no partner: invoices without a shipment, carrier names without a code."""

from __future__ import annotations

import unicodedata
from collections import Counter
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from shipmart.operators.lookups import bounded_broadcast
from shipmart.sources.tables import set_aside

AWAITING = "delivered, awaiting invoice"
#: An invoice is dated at most this many days after the delivery that it bills.
MOST_DAYS = 30
#: Names less alike than this aren't suggested.
LEAST_SIMILARITY = 0.5


def orphan_invoices(invoices: DataFrame, order_shipments: DataFrame) -> DataFrame:
    """Invoice postings whose reference no order-shipment row carries; those without a reference are among them."""
    refs = order_shipments.select(F.col("shipment_ref_standardized").alias("_ref")).where("_ref IS NOT NULL").distinct()
    return invoices.join(refs, F.col("shipment_ref_standardized") == F.col("_ref"), "left_anti")


def _nearest_groups(fits: DataFrame, side: str, other: str) -> DataFrame:
    """For each group of one side the fewest days to a group of the other, and the first id there."""
    return fits.groupBy("amount", f"{side}_day").agg(F.min(F.struct("days", F.col(f"first_{other}").alias("id"))).alias("best")) \
        .select("amount", F.col(f"{side}_day").alias("day"), "best.days", F.col("best.id").alias("first"))


def _in_line(rows: DataFrame, side: str, nearest: DataFrame, mutual: DataFrame) -> DataFrame:
    """Members of the groups that are matched now, numbered by id, with the earliest pair that another row of the same id could get."""
    hopes = (rows.where("several").join(nearest, ["amount", "day"]).withColumn("place", F.expr("row_number() OVER (PARTITION BY id ORDER BY days, first, amount, day)"))
             .where("place <= 2").groupBy("id").agg(F.array_sort(F.collect_list(F.struct("days", "first", "amount", "day"))).alias("hopes")))
    line = (rows.withColumn("place", F.expr("row_number() OVER (PARTITION BY amount, day ORDER BY id)"))
            .join(mutual.select("amount", F.col(f"{side}_day").alias("day")), ["amount", "day"]).join(hopes, "id", "left"))
    return line.select(F.col("id").alias(side), "amount", F.col("day").alias(f"{side}_day"), "place",
                       F.expr("get(filter(hopes, h -> h.amount != amount OR h.day != day), 0)").alias(f"{side}_hope"))


def match_by_amount_and_date(bills: DataFrame, goods: DataFrame, most_days: int = MOST_DAYS) -> DataFrame:
    """One-to-one pairs of ``bills`` and ``goods`` (id, amount, day), equal in amount, the bill 0 to ``most_days`` days later.

    The result (bill, good, days) is what one gets by always taking the pair with the
    fewest days, then the smallest bill, then the smallest good, until no two fit.

    Bills of one amount and day fit the same goods, so whole groups are paired instead
    of rows: where two groups are each other's nearest, their members are matched in
    order of their ids. An id with rows in several groups waits, and those behind it
    with it, while another row could still give it an earlier pair. Every round settles
    at least the first pair left, and mostly a large share of all.
    """
    bills, goods = (set_aside(df.select("id", "amount", "day").dropna().distinct().withColumn("several", F.expr("count(*) OVER (PARTITION BY id) > 1")), "unmatched")
                    for df in (bills, goods))
    matched = [bills.sparkSession.createDataFrame([], "bill string, good string, days int")]
    while True:
        goods_by_day = goods.groupBy("amount", F.col("day").alias("good_day")).agg(F.min("id").alias("first_good"))
        fits = (bills.groupBy("amount", F.col("day").alias("bill_day")).agg(F.min("id").alias("first_bill"))
                .withColumn("days", F.explode(F.sequence(F.lit(0), F.lit(most_days)))).withColumn("good_day", F.date_sub("bill_day", F.col("days"))))
        fits = set_aside(fits.join(goods_by_day, ["amount", "good_day"]), "fits")
        if fits.isEmpty():
            return reduce(DataFrame.unionByName, matched)
        for_bills, for_goods = (set_aside(_nearest_groups(fits, *sides), "nearest") for sides in (("bill", "good"), ("good", "bill")))
        mutual = (fits.join(for_bills.select("amount", F.col("day").alias("bill_day"), "days"), ["amount", "bill_day", "days"])
                  .join(for_goods.select("amount", F.col("day").alias("good_day"), "days"), ["amount", "good_day", "days"]).select("amount", "bill_day", "good_day", "days"))
        mutual = set_aside(mutual, "mutual")
        pairs = mutual.join(_in_line(bills, "bill", for_bills, mutual), ["amount", "bill_day"]).join(_in_line(goods, "good", for_goods, mutual), ["amount", "good_day", "place"])
        waits = " OR ".join(f"coalesce({side}_hope.days < days OR {side}_hope.days = days AND {side}_hope.first < {other}, false)"
                            for side, other in (("bill", "good"), ("good", "bill")))
        pairs = pairs.withColumn("open", F.expr(f"min(if({waits}, place, NULL)) OVER (PARTITION BY amount, bill_day)"))
        found = set_aside(pairs.where("open IS NULL OR place < open").select("bill", "good", "days").distinct(), "matched")
        matched.append(found)
        bills, goods = (set_aside(rows.join(found.select(F.col(side).alias("id")), "id", "left_anti"), "unmatched") for rows, side in ((bills, "bill"), (goods, "good")))


def orphan_invoice_matches(invoices: DataFrame, order_shipments: DataFrame, costs: DataFrame) -> DataFrame:
    """The shipment that each unmatched invoice most likely belongs to, each shipment used once.

    Candidates are delivered shipments that await an invoice, over exactly the
    invoiced amount and delivered at most a month before the invoice's date.
    """
    bills = orphan_invoices(invoices, order_shipments).select(
        F.col("invoice_document_id").alias("id"), F.col("invoice_amount_jpy").alias("amount"), F.col("invoice_date").alias("day"))
    goods = costs.where((F.col("invoice_match_status") == AWAITING) & (F.col("shipment_ref_standardized") != "")).select(
        F.col("shipment_ref_standardized").alias("id"), F.col("freight_cost_jpy").alias("amount"), F.col("actual_delivery_date").alias("day"))
    return match_by_amount_and_date(bills, goods).select(F.col("bill").alias("invoice_document_id"), F.col("good").alias("shipment_ref_standardized"),
                                                         F.col("days").alias("days_after_delivery"))


def _plain_name(name: str | None) -> str:
    """A name without differences of width, case and white space."""
    return " ".join(unicodedata.normalize("NFKC", name or "").lower().split())


@F.pandas_udf(StructType().add("name", StringType()).add("marks", ArrayType(StringType())))
def _spelling(names: pd.Series) -> pd.DataFrame:
    """The plain name, and enough of its letters that any name at least half like it shares one.

    Such names have half of the longer one's letters in common, repeats counted. So
    they share one among the first half of either, in any order that both keep;
    letters late in the alphabet come first, since fewer names have them.
    """
    out = []
    for name in map(_plain_name, names):
        seen: Counter[str] = Counter()
        marks = []
        for letter in sorted(name, reverse=True)[:len(name) // 2 + 1]:
            seen[letter] += 1
            marks.append(f"{letter}{seen[letter]}")
        out.append((name, marks))
    return pd.DataFrame(out, columns=["name", "marks"])


def carrier_name_suggestions(unresolved: DataFrame, carrier_mapping: DataFrame) -> DataFrame:
    """For each unresolved carrier name (raw_value, n_rows) the known carrier with the most similar spelling.

    Similarity is one less the share of the longer name's characters that must be
    changed, added or dropped; case, width and spacing don't matter. Ties go to the
    smaller code. Both suggestion and similarity are null where nothing is at least half alike.
    """
    known = (carrier_mapping.select(_spelling("raw_carrier_name").alias("s"), F.col("standard_carrier_code").alias("code"))
             .select(F.col("s.name").alias("known"), "code", F.explode("s.marks").alias("mark")).where("known != ''").distinct())
    asked = set_aside(unresolved.select("raw_value", "n_rows", _spelling("raw_value").alias("s")).select("raw_value", "n_rows", "s.name", "s.marks"), "names")
    pairs = (asked.select("name", F.explode("marks").alias("mark")).distinct().join(bounded_broadcast(known), "mark")
             .where("2 * least(length(name), length(known)) >= greatest(length(name), length(known))").select("name", "known", "code").distinct())
    alike = pairs.withColumn("similarity", F.expr("1 - levenshtein(name, known) / greatest(length(name), length(known))")).where(F.col("similarity") >= LEAST_SIMILARITY)
    best = alike.groupBy("name").agg(F.min(F.struct(-F.col("similarity"), "code")).alias("best"), F.max("similarity").alias("similarity"))
    return asked.join(best, "name", "left").select("raw_value", "n_rows", F.col("best.code").alias("suggested_carrier_id"), "similarity")
