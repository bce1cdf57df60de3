"""Jobs for the model layers: staging, intermediate tables and marts.

Each job takes a SparkSession and the folder holding the raw tables and
lookups, and returns a lazy DataFrame built as one logical plan from the raw
scans, so Catalyst prunes every column the output does not need. The mart jobs
also publish their result (replacing the previous copy) and return a scan of
the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipmart.operators import intermediate, marts, staging
from shipmart.sources.tables import dataset_root, publish, read_table


class Models:
    """Lazy model relations over one source folder, or over given raw DataFrames.

    ``tables`` maps raw table and lookup names (``raw_sales_orders``, ...,
    ``carrier_mapping``) to DataFrames and takes precedence over the folder.
    """

    def __init__(self, spark: SparkSession, source_dir: str | None = None,
                 tables: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.tables = dict(tables or {})
        self._hot: dict[str, list] | None = None

    def raw(self, name: str) -> DataFrame:
        """A raw table or lookup."""
        if name in self.tables:
            return self.tables[name]
        if self.source_dir is None:
            raise KeyError(f"no table {name!r}")
        return read_table(self.spark, self.source_dir, name)

    def stg_sales_orders(self) -> DataFrame:
        return staging.stg_sales_orders(self.raw("raw_sales_orders"))

    def stg_warehouse_events(self) -> DataFrame:
        return staging.stg_warehouse_events(self.raw("raw_warehouse_events"))

    def stg_shipments(self) -> DataFrame:
        return staging.stg_shipments(self.raw("raw_transport_tracking"))

    def stg_carrier_invoices(self) -> DataFrame:
        return staging.stg_carrier_invoices(self.raw("raw_carrier_invoices"))

    def tracked_shipments(self) -> DataFrame:
        """Tracking rows of existing orders: the shipment references order-shipment rows carry.

        Cheaper than orders_with_shipments when only the references matter:
        no event aggregation, only a semi join on order ids.
        """
        ids = self.stg_sales_orders().select("sales_document_id").where(F.col("sales_document_id").isNotNull())
        return self.stg_shipments().join(ids, "sales_document_id", "left_semi")

    def shipment_milestones(self) -> DataFrame:
        return intermediate.shipment_milestones(self.stg_warehouse_events())

    def invoice_totals(self) -> DataFrame:
        return intermediate.invoice_totals(self.stg_carrier_invoices())

    def hot_tracking_keys(self) -> dict[str, DataFrame | None]:
        """Hot order ids and shipment references of the tracking rows, counted once per instance.

        Tracking rows carry every reference an order-shipment row can hold, so
        both joins take their hot keys from this one key-only pass.
        """
        if self._hot is None:
            self._hot = intermediate.hot_keys_by_column(
                self.stg_shipments(), ["sales_document_id", "shipment_ref_standardized"])
        return self._hot

    def orders_with_shipments(self) -> DataFrame:
        return intermediate.orders_with_shipments(
            self.stg_sales_orders(), self.shipment_milestones(), self.stg_shipments(),
            self.hot_tracking_keys()["sales_document_id"])

    def shipment_costs(self) -> DataFrame:
        return intermediate.shipment_costs(self.orders_with_shipments(), self.invoice_totals(),
                                           self.hot_tracking_keys()["shipment_ref_standardized"])

    def fct_logistics_performance(self, also: tuple[str, ...] = ()) -> DataFrame:
        return marts.fct_logistics_performance(
            self.shipment_costs(), self.raw("carrier_mapping"), self.raw("warehouse_mapping"), also)

    def dim_carrier(self) -> DataFrame:
        return marts.dim_carrier(self.raw("carrier_mapping"))

    def dim_warehouse(self) -> DataFrame:
        return marts.dim_warehouse(self.raw("warehouse_mapping"))

    def dim_date(self) -> DataFrame:
        return marts.dim_date(self.orders_with_shipments())


def stg_sales_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed order lines, one row per order id (the earliest-dated)."""
    return Models(spark, source_dir).stg_sales_orders()


def stg_warehouse_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """The typed warehouse task log."""
    return Models(spark, source_dir).stg_warehouse_events()


def stg_shipments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned tracking rows."""
    return Models(spark, source_dir).stg_shipments()


def stg_carrier_invoices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed invoice postings."""
    return Models(spark, source_dir).stg_carrier_invoices()


def shipment_milestones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Warehouse milestones, one row per order."""
    return Models(spark, source_dir).shipment_milestones()


def invoice_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoice totals per cleaned shipment reference."""
    return Models(spark, source_dir).invoice_totals()


def orders_with_shipments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders joined to milestones and every tracking row."""
    return Models(spark, source_dir).orders_with_shipments()


def shipment_costs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order-shipment rows with invoice totals and match status."""
    return Models(spark, source_dir).shipment_costs()


def fct_logistics_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and publish the shipment fact; return a scan of the published table."""
    fact = Models(spark, source_dir).fct_logistics_performance()
    return publish(fact, dataset_root(spark, source_dir), "marts", "fct_logistics_performance")


def dim_carrier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and publish the carrier dimension."""
    dim = Models(spark, source_dir).dim_carrier()
    return publish(dim, dataset_root(spark, source_dir), "marts", "dim_carrier")


def dim_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and publish the warehouse dimension."""
    dim = Models(spark, source_dir).dim_warehouse()
    return publish(dim, dataset_root(spark, source_dir), "marts", "dim_warehouse")


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and publish the calendar; the returned scan is ordered by date."""
    dim = Models(spark, source_dir).dim_date()
    stored = publish(dim.coalesce(1), dataset_root(spark, source_dir), "marts", "dim_date")
    return stored.orderBy("date_id")
