"""Run one shipmart job from the command line, e.g. under spark-submit.

    spark-submit --py-files shipmart.zip shipmart/__main__.py fct_logistics_performance /data/exports \
        --output /lake/out/fact
    python -m shipmart kpi_summary /data/exports --show

``source_dir`` holds the raw tables and lookups as ``<name>.parquet``. The
session comes from the launcher (master, memory, checkpoint and warehouse
folders are cluster settings); the result is written as Parquet to
``--output``, or printed with ``--show``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from shipmart.plans import analytics, build, models, quality

JOBS = {
    "stg_sales_orders": models.stg_sales_orders,
    "stg_warehouse_events": models.stg_warehouse_events,
    "stg_shipments": models.stg_shipments,
    "stg_carrier_invoices": models.stg_carrier_invoices,
    "shipment_milestones": models.shipment_milestones,
    "invoice_totals": models.invoice_totals,
    "orders_with_shipments": models.orders_with_shipments,
    "shipment_costs": models.shipment_costs,
    "fct_logistics_performance": models.fct_logistics_performance,
    "dim_carrier": models.dim_carrier,
    "dim_warehouse": models.dim_warehouse,
    "dim_date": models.dim_date,
    "build_star_schema": build.build_star_schema_job,
    "kpi_summary": analytics.kpi_summary,
    "kpi_carrier_performance": analytics.kpi_carrier_performance,
    "kpi_shipping_performance": analytics.kpi_shipping_performance,
    "kpi_warehouse_throughput": analytics.kpi_warehouse_throughput,
    "kpi_warehouse_productivity": analytics.kpi_warehouse_productivity,
    "kpi_backlog_aging": analytics.kpi_backlog_aging,
    "warehouse_monthly_kpis": analytics.warehouse_monthly_kpis,
    "invoice_match_status_counts": analytics.invoice_match_status_counts,
    "invoice_amount_variance": quality.invoice_amount_variance,
    "currency_anomaly_report": quality.currency_anomaly_report,
    "carrier_invoice_accuracy": quality.carrier_invoice_accuracy,
    "late_delivery_risk_model": analytics.late_delivery_risk_model,
    "run_data_tests": quality.run_data_tests,
    "data_test_failing_rows": quality.data_test_failing_rows,
    "reconcile_row_counts": quality.reconcile_row_counts,
    "check_date_sequence": quality.check_date_sequence,
    "check_non_negative_freight": quality.check_non_negative_freight,
    "check_duplicate_invoices": quality.check_duplicate_invoices,
    "unresolved_reference_report": quality.unresolved_reference_report,
    "orphan_records_report": quality.orphan_records_report,
    "split_shipment_report": quality.split_shipment_report,
    "parse_failure_report": quality.parse_failure_report,
    "repeated_order_ids": quality.repeated_order_ids,
    "milestone_sequence_check": quality.milestone_sequence_check,
}


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="shipmart", description="Run one shipmart job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("source_dir", help="folder with the raw tables and lookups as <name>.parquet")
    parser.add_argument("--output", help="write the result here as Parquet (replaced)")
    parser.add_argument("--show", action="store_true", help="print the first rows")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"shipmart-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.source_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    if args.show or not args.output:
        result.show(50, truncate=False)


if __name__ == "__main__":
    main()
