"""Row order, partitioning and extra invoices never change the fact.

Rows are sampled from the made-up golden case and shuffled by hypothesis.
"""

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shipmart.plans.models import Models
from tests.oracle import normalise
from tests.test_golden import (CARRIERS, EVENT_COLS, EVENTS, INVOICE_COLS, INVOICES, ORDER_COLS, ORDERS,
                               TRACK_COLS, TRACKING, WAREHOUSES, text_frame)


def fact_rows(spark, seed, partitions, extra_invoices=()):
    rnd = random.Random(seed)

    def shuffled(rows):
        rows = list(rows)
        rnd.shuffle(rows)
        return rows

    tables = {
        "raw_sales_orders": text_frame(spark, shuffled(ORDERS), ORDER_COLS).repartition(partitions),
        "raw_warehouse_events": text_frame(spark, shuffled(EVENTS), EVENT_COLS).repartition(partitions),
        "raw_transport_tracking": text_frame(spark, shuffled(TRACKING), TRACK_COLS).repartition(partitions),
        "raw_carrier_invoices": text_frame(spark, shuffled(list(INVOICES) + list(extra_invoices)), INVOICE_COLS),
        "carrier_mapping": text_frame(spark, CARRIERS, ["raw_carrier_name", "standard_carrier_code",
                                                         "standard_carrier_name", "active_flag"]),
        "warehouse_mapping": text_frame(spark, WAREHOUSES, ["raw_warehouse_code", "standard_warehouse_id",
                                                             "warehouse_name", "region_site_type"]),
    }
    return Models(spark, tables=tables).fct_logistics_performance().collect()


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(seed=st.integers(0, 10_000), partitions=st.integers(1, 5))
def test_fact_ignores_row_order_and_partitioning(spark, seed, partitions):
    assert normalise(fact_rows(spark, seed, partitions)) == normalise(fact_rows(spark, 0, 1))


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(refs=st.lists(st.sampled_from(["SH-11", "12", "SH13", "TBD", "999", None]), min_size=1, max_size=4))
def test_extra_invoices_never_change_the_row_count(spark, refs):
    extra = [(f"9{i}", "V", r, "01.08.2025", "01.08.2025", "1", "JPY", "1", "2", "R", "T", "J", "x")
             for i, r in enumerate(refs)]
    assert len(fact_rows(spark, 1, 2, extra)) == len(fact_rows(spark, 1, 2))
