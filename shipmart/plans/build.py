"""The end-to-end jobs: ingestion, model build, full refresh and rerun check.

* ``ingest_raw_sources`` validates every export first and writes nothing when
  any fails; otherwise it lands byte copies and replaces the four raw tables.
* ``build_star_schema`` publishes staging, the intermediate tables,
  the fact and the three dimensions in dependency order. Each step
  reads the stored output of the step before, so no plan is recomputed.
* ``full_refresh`` runs both and then the declared data tests. Every write
  replaces its target, so a stopped run can simply be started again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipmart.operators import intermediate, marts, quality
from shipmart.plans.models import Models
from shipmart.sources.files import land_files
from shipmart.sources.raw import load_raw, read_source
from shipmart.sources.specs import SOURCE_SPECS
from shipmart.sources.tables import dataset_root, publish, read_published
from shipmart.sources.validation import require_valid, validate_sources

STAGING_RELATIONS = ("stg_sales_orders", "stg_warehouse_events", "stg_shipments", "stg_carrier_invoices")
INTERMEDIATE_RELATIONS = ("shipment_milestones", "orders_with_shipments", "shipment_costs")
MART_RELATIONS = ("fct_logistics_performance", "dim_carrier", "dim_warehouse", "dim_date")
PUBLISHED_RELATIONS = STAGING_RELATIONS + INTERMEDIATE_RELATIONS + MART_RELATIONS

# Raw table names of the ingested exports, by the model input they feed.
RAW_INPUTS = {
    "raw_sales_orders": "sap_sales_orders",
    "raw_warehouse_events": "sap_ewm_warehouse_events",
    "raw_transport_tracking": "transportation_tracking",
    "raw_carrier_invoices": "carrier_invoices",
}


def ingest_raw_sources(spark: SparkSession, incoming_dir: str, lake: str) -> DataFrame:
    """Validate, land and load the four exports; return (source, row_count) per raw table.

    Each export is one file or many parts, which together replace the raw table.
    Raises SourceValidationError, naming every failing source, before any write.
    """
    require_valid(validate_sources(spark, incoming_dir))
    folder = incoming_dir.rstrip("/")
    land_files(spark, [f"{folder}/{s.files}" for s in SOURCE_SPECS], f"{lake}/landing")
    counts = []
    for spec in SOURCE_SPECS:
        _, n = load_raw(read_source(spark, f"{folder}/{spec.files}", spec), lake, spec.raw_table)
        counts.append((spec.source, n))
    return spark.createDataFrame(counts, "source string, row_count bigint")


def ingested_models(spark: SparkSession, lake: str, carrier_mapping: DataFrame,
                    warehouse_mapping: DataFrame) -> Models:
    """Model inputs from the raw tables that ingestion wrote under ``lake``."""
    tables = {name: read_published(spark, lake, "raw", raw) for name, raw in RAW_INPUTS.items()}
    tables["carrier_mapping"] = carrier_mapping
    tables["warehouse_mapping"] = warehouse_mapping
    return Models(spark, tables=tables)


def build_star_schema(spark: SparkSession, models: Models, lake: str) -> DataFrame:
    """Publish every model relation in dependency order; return (relation, row_count)."""
    counts: list[tuple[str, int]] = []

    def store(layer: str, name: str, df: DataFrame) -> DataFrame:
        stored = publish(df, lake, layer, name)
        counts.append((name, stored.count()))
        return stored

    staged = {name: store("staging", name, getattr(models, name)()) for name in STAGING_RELATIONS}
    milestones = store("intermediate", "shipment_milestones",
                       intermediate.shipment_milestones(staged["stg_warehouse_events"]))
    rows = store("intermediate", "orders_with_shipments",
                 intermediate.orders_with_shipments(staged["stg_sales_orders"], milestones,
                                                    staged["stg_shipments"]))
    costs = store("intermediate", "shipment_costs",
                  intermediate.shipment_costs(rows, intermediate.invoice_totals(staged["stg_carrier_invoices"])))
    carriers, warehouses = models.raw("carrier_mapping"), models.raw("warehouse_mapping")
    store("marts", "fct_logistics_performance", marts.fct_logistics_performance(costs, carriers, warehouses))
    store("marts", "dim_carrier", marts.dim_carrier(carriers))
    store("marts", "dim_warehouse", marts.dim_warehouse(warehouses))
    store("marts", "dim_date", marts.dim_date(rows).coalesce(1))
    return spark.createDataFrame(counts, "relation string, row_count bigint")


def published(spark: SparkSession, lake: str, relation: str) -> DataFrame:
    """The current version of a relation that build_star_schema published in ``lake``, in this session or another."""
    layer = "staging" if relation in STAGING_RELATIONS else "intermediate" if relation in INTERMEDIATE_RELATIONS else "marts"
    return read_published(spark, lake, layer, relation)


def published_relation_catalog(spark: SparkSession, lake: str) -> DataFrame:
    """One row per column of every relation published in ``lake``: its place, type, rows and nulls."""
    def columns(name: str) -> DataFrame:
        df = published(spark, lake, name)
        counts = df.agg(F.count(F.lit(1)).alias("_all"), *[F.count(c).alias(f"_{i}") for i, c in enumerate(df.columns)])
        return counts.select(F.inline(F.array(*[
            F.struct(F.lit(name).alias("relation"), F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"), F.lit(kind).alias("data_type"),
                     F.col("_all").alias("row_count"), (F.col("_all") - F.col(f"_{i}")).alias("null_count"))
            for i, (c, kind) in enumerate(df.dtypes)])))

    return quality.union_all([columns(name) for name in PUBLISHED_RELATIONS])


def published_data_tests(spark: SparkSession, lake: str) -> DataFrame:
    return quality.run_data_tests(published(spark, lake, "fct_logistics_performance"),
                                  published(spark, lake, "dim_carrier"),
                                  published(spark, lake, "dim_warehouse"))


def full_refresh(spark: SparkSession, incoming_dir: str, carrier_mapping: DataFrame,
                 warehouse_mapping: DataFrame, lake: str) -> DataFrame:
    """Ingest, build, test. Returns the data-test report; failures are reported, not raised."""
    ingest_raw_sources(spark, incoming_dir, lake)
    build_star_schema(spark, ingested_models(spark, lake, carrier_mapping, warehouse_mapping), lake)
    return published_data_tests(spark, lake)


def compare_runs(first: DataFrame, second: DataFrame) -> DataFrame:
    """(first_rows, second_rows, same_rows) of two versions of one relation.

    Both versions are tagged and grouped by every column, so each distinct row
    compares its two counts; the multisets are equal when all counts agree.
    Identical rows combine before the shuffle.
    """
    tagged = first.withColumn("_run", F.lit(1)).unionByName(second.withColumn("_run", F.lit(2)))
    per_row = tagged.groupBy(*[c for c in first.columns]).agg(
        F.count_if(F.col("_run") == 1).alias("_a"), F.count_if(F.col("_run") == 2).alias("_b"))
    return per_row.agg(
        F.coalesce(F.sum("_a"), F.lit(0)).alias("first_rows"),
        F.coalesce(F.sum("_b"), F.lit(0)).alias("second_rows"),
        F.coalesce(F.bool_and(F.col("_a") == F.col("_b")), F.lit(True)).alias("same_rows"))


def rerun_consistency_check(spark: SparkSession, incoming_dir: str, carrier_mapping: DataFrame,
                            warehouse_mapping: DataFrame, lake: str) -> DataFrame:
    """Run the full refresh twice; compare every published relation's count and contents."""
    full_refresh(spark, incoming_dir, carrier_mapping, warehouse_mapping, lake)
    first = {name: published(spark, lake, name) for name in PUBLISHED_RELATIONS}
    full_refresh(spark, incoming_dir, carrier_mapping, warehouse_mapping, lake)
    return quality.union_all([
        compare_runs(first[name], published(spark, lake, name))
        .select(F.lit(name).alias("relation"), "first_rows", "second_rows", "same_rows")
        for name in PUBLISHED_RELATIONS
    ])


def build_star_schema_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the star schema from the raw tables and lookups in ``source_dir``."""
    lake = dataset_root(spark, source_dir)
    return build_star_schema(spark, Models(spark, source_dir), f"{lake}/build")


def published_relation_catalog_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the star schema, then list its relations from a session that knows only the lake."""
    build_star_schema_job(spark, source_dir)
    return published_relation_catalog(spark.newSession(), f"{dataset_root(spark, source_dir)}/build")
