"""Quality jobs: declared data tests, reconciliation and exception reports.

The data tests run over the published marts, as a build would: the jobs first
publish the fact and dimensions and then test the stored tables, so the fact is
computed once however many tests read it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipmart.operators import marts, matching, payments, process, quality, timelines
from shipmart.plans import models as model_jobs
from shipmart.plans.models import Models
from shipmart.sources.tables import RAW_TABLES, dataset_root, publish, set_aside


def published_marts(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Build and publish the fact and the carrier and warehouse dimensions."""
    return (model_jobs.fct_logistics_performance(spark, source_dir),
            model_jobs.dim_carrier(spark, source_dir),
            model_jobs.dim_warehouse(spark, source_dir))


def run_data_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten declared tests over the published marts, one failure count each."""
    return quality.run_data_tests(*published_marts(spark, source_dir))


def data_test_failing_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The offending values behind each failing declared test."""
    return quality.data_test_failing_rows(*published_marts(spark, source_dir))


def reconcile_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seven labelled row counts through the build.

    The last two read what they need of the joined costs from one stored copy. The
    fact has the rows that resolving carriers and warehouses leaves.
    """
    m = Models(spark, source_dir)
    costs = set_aside(m.shipment_costs().select("invoice_match_status", "carrier_raw", "plant_code"), "costs")
    fact = marts.resolve_warehouse(marts.resolve_carrier(costs, m.raw("carrier_mapping")), m.raw("warehouse_mapping"))
    return quality.reconcile(m.raw("raw_sales_orders"), m.stg_sales_orders(), m.stg_warehouse_events(),
                             m.stg_shipments(), m.stg_carrier_invoices(), costs, fact)


def check_date_sequence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows whose dates run backwards."""
    return quality.check_date_sequence(Models(spark, source_dir).fct_logistics_performance())


def check_non_negative_freight(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows with a negative freight cost."""
    return quality.check_non_negative(Models(spark, source_dir).fct_logistics_performance())


def check_duplicate_invoices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shipments billed twice or more for the same amount under different invoice ids."""
    return quality.check_duplicate_invoices(Models(spark, source_dir).stg_carrier_invoices())


def unresolved_reference_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Carrier names and plant codes the lookups do not resolve."""
    m = Models(spark, source_dir)
    return quality.unresolved_reference_report(m.stg_shipments(), m.stg_sales_orders(),
                                               m.raw("carrier_mapping"), m.raw("warehouse_mapping"))


def orphan_records_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events, tracking rows and invoices dropped by the left joins."""
    m = Models(spark, source_dir)
    return quality.orphan_records_report(m.stg_sales_orders(), m.stg_warehouse_events(), m.stg_shipments(),
                                         m.stg_carrier_invoices(), m.tracked_shipments())


def split_shipment_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders with two or more tracking rows."""
    m = Models(spark, source_dir)
    return quality.split_shipment_report(m.stg_sales_orders(), m.stg_shipments())


def parse_failure_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the quarantine table of raw texts that staging turns into NULL, and return it."""
    m = Models(spark, source_dir)
    report = quality.parse_failure_report({t: m.raw(t) for t in RAW_TABLES})
    return publish(report, dataset_root(spark, source_dir), "quarantine", "parse_failures")


def repeated_order_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order ids that deduplication collapses."""
    return quality.repeated_order_ids(Models(spark, source_dir).raw("raw_sales_orders"))


def milestone_sequence_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose warehouse milestones run backwards."""
    return quality.milestone_sequence_check(Models(spark, source_dir).shipment_milestones())


def invoice_amount_variance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Matched shipments whose invoiced total differs from the tracked freight."""
    return quality.invoice_amount_variance(Models(spark, source_dir).fct_logistics_performance())


def currency_anomaly_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoice postings in a currency other than exactly JPY."""
    m = Models(spark, source_dir)
    return quality.currency_anomaly_report(m.stg_carrier_invoices(), m.tracked_shipments())


def carrier_invoice_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per carrier: share of matched shipments billed exactly the tracked freight."""
    return quality.carrier_invoice_accuracy(Models(spark, source_dir).fct_logistics_performance())


def warehouse_code_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders worked on in another warehouse than their plant's."""
    m = Models(spark, source_dir)
    return quality.warehouse_code_mismatch(m.stg_sales_orders(), m.stg_warehouse_events(), m.raw("warehouse_mapping"),
                                           m.raw("warehouse_number_mapping"))


def orphan_invoice_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """The shipment that each unmatched invoice most likely belongs to."""
    m = Models(spark, source_dir)
    return matching.orphan_invoice_matches(m.stg_carrier_invoices(), m.tracked_shipments(), m.shipment_costs())


def carrier_name_suggestions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The known carrier that each unresolved spelling most likely means."""
    return matching.carrier_name_suggestions(unresolved_reference_report(spark, source_dir).where("kind = 'carrier'"),
                                             Models(spark, source_dir).raw("carrier_mapping"))


def status_at_promised_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """The last warehouse step of each order by its requested delivery date."""
    m = Models(spark, source_dir)
    return process.status_at_promised_date(m.stg_sales_orders(), m.stg_warehouse_events())


def order_process_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sequences of warehouse steps that orders take, and how often one step follows another."""
    return process.order_process_variants(Models(spark, source_dir).stg_warehouse_events())


def warehouse_work_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each warehouse's spells of unbroken work and the idle time between them."""
    return timelines.warehouse_work_sessions(Models(spark, source_dir).stg_warehouse_events())


def freight_payment_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decide for every carrier invoice whether to pay or hold it.

    Publishes the invoices to pay and, apart from them, those held and why. A rerun
    decides all invoices anew and replaces both lists, so nothing is paid twice.
    """
    m = Models(spark, source_dir)
    decided = set_aside(payments.freight_payment_run(m.stg_carrier_invoices(), m.stg_shipments()), "payments")
    root, pay = dataset_root(spark, source_dir), F.col("decision") == payments.PAY
    to_pay = publish(decided.where(pay), root, "payments", "invoices_to_pay")
    return to_pay.unionByName(publish(decided.where(~pay), root, "payments", "held_invoices"))
