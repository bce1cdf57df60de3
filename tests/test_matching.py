"""Matches and suggestions against plain searches; ids, amounts and names are made up for the tests."""

import datetime as dt
import random
import unicodedata

import pytest

from shipmart.operators.matching import carrier_name_suggestions, match_by_amount_and_date
from shipmart.plans import quality
from shipmart.plans.models import Models

DAY = dt.date(2025, 3, 1)


def greedy(bills, goods):
    """Always the first pair of all that fit."""
    fits = sorted({((b[2] - g[2]).days, b[0], g[0]) for b in bills for g in goods
                   if None not in (*b, *g) and b[1] == g[1] and 0 <= (b[2] - g[2]).days <= 30})
    taken_bills, taken_goods, out = set(), set(), set()
    for days, bill, good in fits:
        if bill not in taken_bills and good not in taken_goods:
            taken_bills.add(bill)
            taken_goods.add(good)
            out.add((bill, good, days))
    return out


@pytest.mark.parametrize("seed, ids, amounts, days", [(1, 400, 3, 60), (2, 40, 2, 12), (3, 25, 3, 3)])
def test_matches_equal_the_greedy_choice(spark, seed, ids, amounts, days):
    chosen = random.Random(seed)

    def rows(prefix):
        return [(f"{prefix}{chosen.randrange(ids)}", chosen.randrange(amounts), DAY + dt.timedelta(chosen.randrange(days))) for _ in range(70)] + \
            [(None, 1, DAY), (f"{prefix}x", None, DAY), (f"{prefix}y", 1, None)]

    bills, goods = rows("b"), rows("g")
    frames = [spark.createDataFrame(r + r[:5], "id string, amount long, day date") for r in (bills, goods)]
    got = [tuple(r) for r in match_by_amount_and_date(*frames).collect()]
    assert len(got) == len(set(got)) and set(got) == greedy(bills, goods)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_orphan_invoices_of_the_tables(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    m = Models(spark, source)
    known = {r[0] for r in m.orders_with_shipments().select("shipment_ref_standardized").distinct().collect()} - {None}
    bills = [tuple(r) for r in m.stg_carrier_invoices().select("invoice_document_id", "invoice_amount_jpy", "invoice_date", "shipment_ref_standardized").collect()]
    goods = m.shipment_costs().where("invoice_match_status = 'delivered, awaiting invoice' AND shipment_ref_standardized != ''") \
        .select("shipment_ref_standardized", "freight_cost_jpy", "actual_delivery_date").distinct().collect()
    want = greedy({b[:3] for b in bills if b[3] not in known}, [tuple(g) for g in goods])
    assert {tuple(r) for r in quality.orphan_invoice_matches(spark, source).collect()} == want


def plain(name):
    return " ".join(unicodedata.normalize("NFKC", name).lower().split())


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def suggestion(name, mapping):
    name = plain(name)
    best = min(((distance(name, plain(k)) / max(len(name), len(plain(k)), 1), c) for k, c in mapping), default=(1, None)) if name else (1, None)
    return (best[1], round(1 - best[0], 9)) if best[0] <= 0.5 else (None, None)


def test_suggestions_equal_a_plain_search(spark):
    chosen = random.Random(4)
    mapping = [("Kestrel", "K2"), ("KESTREL ", "K1"), ("Blue Heron Lines", "BH"), ("東西運輸", "TZ"), ("ab", "AB"), ("", "NO"), ("Heron", "HE")]
    names = ["ＫＥＳＴＲＥＬ ", "kestrl", "blue  heron", "東西", "西", "ba", "xb", "a", " ", "", "zzzzzz", "Heron Blue Lines", "x" * 3000]
    names += sorted({"".join(chosen.choices("abehkLnr ", k=chosen.randint(1, 9))) for _ in range(80)})
    frame = spark.createDataFrame([(n, i) for i, n in enumerate(names)], "raw_value string, n_rows long")
    got = carrier_name_suggestions(frame, spark.createDataFrame([(*m, "N") for m in mapping], "raw_carrier_name string, standard_carrier_code string, active_flag string")).collect()
    assert {r.raw_value: (r.suggested_carrier_id, r.similarity and round(r.similarity, 9)) for r in got} == {n: suggestion(n, mapping) for n in names}
    assert {r.raw_value: r.n_rows for r in got} == {n: i for i, n in enumerate(names)}


def test_suggestions_for_the_tables(spark, sf_odd):
    mapping = [(r.raw_carrier_name, r.standard_carrier_code) for r in Models(spark, sf_odd).raw("carrier_mapping").collect()]
    got = quality.carrier_name_suggestions(spark, sf_odd).collect()
    assert got and all((r.suggested_carrier_id, r.similarity and round(r.similarity, 9)) == suggestion(r.raw_value, mapping) for r in got)
