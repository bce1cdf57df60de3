"""Streaming jobs over export rows that arrive as files in a folder.

Each job reads a folder of Parquet files holding raw export rows (new files are
new arrivals), types them exactly as staging does, and keeps an aggregate
table current. No watermark is set: a row is never dropped for arriving late,
so state is kept for every key. Per-order state grows with the number of
orders and lives in RocksDB; hourly warehouse windows are bounded by the time
span times the number of warehouse codes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shipmart.operators.intermediate import milestone_aggregates
from shipmart.operators.payments import unbilled_shipments
from shipmart.operators.staging import stg_carrier_invoices, stg_shipments, stg_warehouse_events
from shipmart.sources.tables import key_bucket, read_buckets, replace_buckets
from shipmart.streaming.upsert import BUCKET_COLUMN, start_upsert_stream

#: A delivery should have been billed this many days later.
BILLING_DAYS = 30
DELIVERY_COLUMNS = ("shipment_ref_standardized", "sales_document_id", "carrier_raw", "actual_delivery_date", "freight_cost_jpy")


def stream_session(spark: SparkSession, state_partitions: int | None = None) -> SparkSession:
    """A child session (same cluster) whose shuffle partitions size the streaming state.

    The number of state partitions is fixed when a checkpoint is first
    created, so it is chosen here rather than inherited from whatever batch
    setting the session has: one partition per core by default.
    """
    session = spark.newSession()
    parts = state_partitions or spark.sparkContext.defaultParallelism
    session.conf.set("spark.sql.shuffle.partitions", str(parts))
    return session


def arrivals(spark: SparkSession, folder: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """A stream of raw export rows from the Parquet files that land in ``folder``.

    A micro-batch takes all files that have arrived, or at most ``files_per_batch``.
    """
    stream = spark.readStream.schema(schema)
    return (stream.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else stream).parquet(folder)


def milestone_stream(events: DataFrame) -> DataFrame:
    """Per-order milestones over a stream of raw warehouse events."""
    staged = stg_warehouse_events(events)
    return staged.groupBy("sales_document_id").agg(
        *milestone_aggregates(F.col("process_type"), F.col("confirmed_at"), F.col("quantity_confirmed"),
                              F.col("warehouse_code")))


def goods_issue_stream(events: DataFrame) -> DataFrame:
    """Hourly goods issues and units per warehouse code over a stream of raw events."""
    staged = stg_warehouse_events(events)
    issued = staged.where((F.col("process_type") == "GOODS_ISSUE") & F.col("confirmed_at").isNotNull())
    return (issued.groupBy("warehouse_code", F.window("confirmed_at", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("goods_issues"), F.sum("quantity_confirmed").alias("units"))
            .select("warehouse_code", F.col("w.start").alias("window_start"), "goods_issues", "units"))


def invoice_totals_stream(invoices: DataFrame) -> DataFrame:
    """Per-reference invoice totals over a stream of raw invoice postings."""
    staged = stg_carrier_invoices(invoices)
    return staged.groupBy("shipment_ref_standardized").agg(
        F.count(F.lit(1)).alias("invoice_count"),
        F.sum("invoice_amount_jpy").alias("total_invoiced_amount_jpy"),
        F.min("invoice_date").alias("first_invoice_date"))


def stream_shipment_milestones(spark: SparkSession, folder: str, schema: StructType, table: str,
                               checkpoint: str, state_partitions: int | None = None,
                               files_per_batch: int | None = None) -> StreamingQuery:
    """Upsert one row per order into the milestone table as event files arrive."""
    session = stream_session(spark, state_partitions)
    return start_upsert_stream(milestone_stream(arrivals(session, folder, schema, files_per_batch)), table,
                               ["sales_document_id"], checkpoint)


def stream_goods_issue_throughput(spark: SparkSession, folder: str, schema: StructType, table: str,
                                  checkpoint: str, state_partitions: int | None = None,
                                  files_per_batch: int | None = None) -> StreamingQuery:
    """Upsert hourly goods-issue windows per warehouse code as event files arrive, bucketed by month."""
    session = stream_session(spark, state_partitions)
    month = F.year("window_start") * 100 + F.month("window_start")
    return start_upsert_stream(goods_issue_stream(arrivals(session, folder, schema, files_per_batch)), table,
                               ["warehouse_code", "window_start"], checkpoint, bucket=month)


def stream_invoice_totals(spark: SparkSession, folder: str, schema: StructType, table: str,
                          checkpoint: str, state_partitions: int | None = None,
                          files_per_batch: int | None = None) -> StreamingQuery:
    """Upsert per-reference invoice totals as posting files arrive."""
    session = stream_session(spark, state_partitions)
    return start_upsert_stream(invoice_totals_stream(arrivals(session, folder, schema, files_per_batch)), table,
                               ["shipment_ref_standardized"], checkpoint)


def update_unbilled(arrived: DataFrame, path: str) -> None:
    """Take new deliveries and invoices into the table of open deliveries at ``path``.

    The table holds each distinct delivery without an invoice, and one row per billed
    reference with its latest posting date, so that a delivery which arrives after its
    invoice stays off the list. Taking the same rows twice changes nothing.
    """
    ref = "shipment_ref_standardized"
    rows = arrived.withColumn(BUCKET_COLUMN, key_bucket(F.col(ref))).persist()
    current, known = read_buckets(arrived.sparkSession, path), rows
    if current is not None:
        known = rows.unionByName(current.join(F.broadcast(rows.select(BUCKET_COLUMN).distinct()), BUCKET_COLUMN, "left_semi"))
    billed = known.where("is_invoice").groupBy(BUCKET_COLUMN, ref).agg(F.max("posting_date").alias("posting_date"), F.max("is_invoice").alias("is_invoice"))
    # Most deliveries are billed, so repeats are looked for among the few that are left.
    still_open = unbilled_shipments(known.where("NOT is_invoice"), billed.select(ref)).distinct()
    replace_buckets(still_open.unionByName(billed, allowMissingColumns=True), path, BUCKET_COLUMN)
    rows.unpersist()


def read_unbilled(spark: SparkSession, path: str) -> DataFrame:
    """The deliveries without an invoice BILLING_DAYS days before the latest posting."""
    table = read_buckets(spark, path)
    latest = table.agg(F.max("posting_date").alias("latest"))
    return (table.where("NOT is_invoice").join(F.broadcast(latest), F.col("actual_delivery_date") < F.date_sub("latest", BILLING_DAYS))
            .select(*DELIVERY_COLUMNS))


def stream_unbilled_shipments(spark: SparkSession, tracking_folder: str, tracking_schema: StructType, invoice_folder: str,
                              invoice_schema: StructType, table: str, checkpoint: str,
                              files_per_batch: int | None = None) -> StreamingQuery:
    """Keep the deliveries that no carrier has billed current as tracking rows and invoices arrive.

    Both may arrive in any order and at any distance, so open deliveries wait in the
    table that ``read_unbilled`` reads, not in streaming state with a time limit.
    """
    delivered = (stg_shipments(arrivals(spark, tracking_folder, tracking_schema, files_per_batch))
                 .where("actual_delivery_date IS NOT NULL").select(*DELIVERY_COLUMNS).withColumn("is_invoice", F.lit(False)))
    posted = (stg_carrier_invoices(arrivals(spark, invoice_folder, invoice_schema, files_per_batch))
              .select("shipment_ref_standardized", "posting_date").withColumn("is_invoice", F.lit(True)))
    return (delivered.unionByName(posted, allowMissingColumns=True).writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(lambda batch, _: update_unbilled(batch, table)).trigger(availableNow=True).start())
