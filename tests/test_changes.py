"""Change reports against plain searches; all shipments and days are made up for the tests."""

import datetime as dt
import random
from collections import Counter

import pytest

from shipmart.operators.changes import carrier_delay_shifts, fact_change_report
from shipmart.streaming.jobs import DELIVERY_COLUMNS, read_unbilled, update_unbilled

FACT = ("sales_order_id", "shipment_id", "carrier_id", "hours", "delay_days")
DAY = dt.date(2025, 1, 1)


def plain_changes_of(columns, at, new, old):
    """{pair: (change, changed columns)}; ``at`` gives the places of a row's order and shipment."""
    sides, out = ({}, {}), {}
    for side, rows in zip(sides, (new, old)):
        for r in rows:
            side.setdefault(tuple(r[i] for i in at), []).append(r)
    for pair in sides[0].keys() | sides[1].keys():
        now, then = (side.get(pair, []) for side in sides)
        changed = ",".join(c for i, c in enumerate(columns) if Counter(r[i] for r in now) != Counter(r[i] for r in then))
        if not then or not now:
            out[pair] = ("added" if now else "removed", None)
        elif changed:
            out[pair] = ("changed", changed)
    return out


def test_changes_count_repeats_and_nulls(spark):
    chosen = random.Random(3)

    def build():
        return [(chosen.choice(["1", "2", None]), chosen.choice([*"abcdefgh", None]), chosen.choice(["X", None]), chosen.choice([0.5, None]), chosen.choice([1, 2]))
                for _ in range(60)]

    new, old = build(), build()
    old += new[:30]
    frames = [spark.createDataFrame(rows, "sales_order_id string, shipment_id string, carrier_id string, hours double, delay_days int") for rows in (new, old)]
    got = fact_change_report(*frames).collect()
    want = plain_changes_of(FACT, (0, 1), new, old)
    assert {tuple(r[:2]): tuple(r[2:]) for r in got} == want and len(got) == len(want)
    assert fact_change_report(frames[0], frames[0]).count() == 0


def test_the_earliest_of_equal_shifts(spark):
    # Delays of A rise on day 30 and fall on day 60, of 90: both splits explain as much. B never changes; C has too few days.
    rows = [("A", i, int(30 <= i < 60)) for i in range(90)] + [("B", i, 2) for i in range(60)] + [("C", i, i) for i in range(59)]
    fact = spark.createDataFrame([(c, DAY + dt.timedelta(i), d) for c, i, d in rows] + [("A", None, 1), (None, DAY, 1), ("A", DAY, None)],
                                 "carrier_id string, actual_delivery_date date, delay_days int")
    got = {r.carrier_id: r for r in carrier_delay_shifts(fact).collect()}
    assert set(got) == {"A", "B"}
    assert got["A"].shift_day == got["B"].shift_day == DAY + dt.timedelta(30)
    assert (got["A"].deliveries_before, got["A"].avg_delay_before, got["A"].avg_delay_since) == (30, 0, 0.5)
    assert got["A"].explained_share == pytest.approx(0.25) and got["B"].explained_share is None


def test_a_late_invoice_takes_its_delivery_off_the_list(spark, tmp_path):
    path = str(tmp_path / "open")

    def arrive(*rows):
        update_unbilled(spark.createDataFrame(rows, "shipment_ref_standardized string, sales_document_id string, carrier_raw string, "
                                              "actual_delivery_date date, freight_cost_jpy long, posting_date date, is_invoice boolean"), path)
        return sorted(str(r[0]) for r in read_unbilled(spark, path).select(*DELIVERY_COLUMNS).collect())

    def delivery(ref, day=DAY):
        return ref, "7", "K", day, 5, None, False

    def invoice(ref, days):
        return ref, None, None, None, None, DAY + dt.timedelta(days), True

    assert arrive(delivery("1"), delivery("1"), delivery("2"), delivery(None), delivery("")) == []
    assert arrive(invoice("9", 30)) == []
    assert arrive(invoice("8", 31), delivery("3", DAY + dt.timedelta(1))) == ["", "1", "2", "None"]
    assert arrive(invoice("1", 2), invoice(None, 2)) == ["", "2", "None"]
    assert arrive(delivery("1"), delivery("9"), delivery("2"), invoice("", 0)) == ["2", "None"]
