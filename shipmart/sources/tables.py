"""Raw and published tables.

Raw tables and lookups live in a source folder as ``<name>.parquet``. Jobs
publish their outputs as Parquet under a lake folder, one directory per
relation and in it one per version, so that reruns never append.

The lake folder is taken from the session: ``spark.shipmart.lake`` when set,
else a ``shipmart`` folder inside ``spark.sql.warehouse.dir``, the location the
cluster configures for managed tables. Checkpoints go to ``spark.checkpoint.dir``
when the cluster names one, else to a ``_checkpoints`` folder in the lake.
"""

from __future__ import annotations

import hashlib
import os
import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

RAW_TABLES = (
    "raw_sales_orders",
    "raw_warehouse_events",
    "raw_transport_tracking",
    "raw_carrier_invoices",
)
LOOKUP_TABLES = ("carrier_mapping", "warehouse_mapping", "warehouse_number_mapping")

LAKE_CONF = "spark.shipmart.lake"

#: Keys that differ in their last BLOCK_DIGITS characters only are stored together.
BLOCK_DIGITS = 5
#: Most folders of a table that is updated in place; larger tables put several blocks of keys into each.
MOST_BUCKETS = 1 << 14


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Scan ``<source_dir>/<name>.parquet``; column pruning and filters reach the scan."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def dataset_key(source_dir: str) -> str:
    """A stable folder name for the outputs built from one source folder."""
    path = os.path.abspath(source_dir) if "://" not in source_dir else source_dir
    digest = hashlib.sha1(path.encode("utf-8")).hexdigest()[:10]
    base = os.path.basename(path.rstrip("/")) or "data"
    return f"{base}-{digest}"


def lake_root(spark: SparkSession) -> str:
    """The folder of all published tables; on a cluster it must have been named, so that all machines share it."""
    configured = spark.conf.get(LAKE_CONF, None)
    if configured:
        return configured.rstrip("/")
    context = spark.sparkContext
    if not context.master.split("[")[0] == "local" and not context.getConf().contains("spark.sql.warehouse.dir"):
        raise ValueError(f"set {LAKE_CONF} or spark.sql.warehouse.dir to a folder that all machines share")
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/shipmart"


def dataset_root(spark: SparkSession, source_dir: str) -> str:
    """Where outputs built from ``source_dir`` are published."""
    return f"{lake_root(spark)}/{dataset_key(source_dir)}"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder; the cluster's setting wins."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        current = f"{lake_root(spark)}/_checkpoints"
        sc.setCheckpointDir(current)
    return current.rstrip("/")


def set_aside(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder in the shared checkpoint folder and return a scan of it.

    The scan doesn't depend on the plan behind ``df`` any more: a lost executor
    costs a read of these files, not a new run of what made them.
    """
    path = f"{checkpoint_root(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_path(root: str, layer: str, name: str) -> str:
    return f"{root.rstrip('/')}/{layer}/{name}"


def publish(df: DataFrame, root: str, layer: str, name: str) -> DataFrame:
    """Write a new version of the relation ``<root>/<layer>/<name>`` and return a scan of it.

    Each version has a folder of its own. Scans of earlier versions stay
    readable, and writers at the same time don't disturb each other; the version
    that started last is the current one.
    """
    path = f"{table_path(root, layer, name)}/version-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _found(spark: SparkSession, pattern: str) -> list[str]:
    """The files and folders that match ``pattern``, in order."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(f.getPath().toString() for f in found or ())


def read_published(spark: SparkSession, root: str, layer: str, name: str) -> DataFrame:
    """The current version of a published relation: the newest that was written to its end."""
    versions = _found(spark, f"{table_path(root, layer, name)}/version-*/_SUCCESS")
    if not versions:
        raise FileNotFoundError(f"{name} has not been published under {root}")
    return spark.read.parquet(versions[-1].removesuffix("/_SUCCESS"))


def key_bucket(key: Column, digits: int = BLOCK_DIGITS) -> Column:
    """The folder number for a key that counts up, such as an order id.

    Neighbouring keys share a folder, so there are about as many folders as the
    table has blocks of keys, and new rows, which mostly carry recent keys,
    touch few of them. NULL keys share one.
    """
    block = F.left(key, F.greatest(F.length(key) - digits, F.lit(0)))
    return F.pmod(F.xxhash64(block), F.lit(MOST_BUCKETS)).cast("int")


def replace_partitions(df: DataFrame, path: str, *columns: str) -> None:
    """Overwrite just those partitions of the table at ``path`` that ``df`` has rows for."""
    (df.hint("rebalance", *map(F.col, columns)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*columns).parquet(path))


def read_if_any(spark: SparkSession, path: str) -> DataFrame | None:
    """A scan of the table at ``path``; None if nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def replace_buckets(df: DataFrame, path: str, bucket: str) -> None:
    """Replace those buckets of the table at ``path`` that ``df`` has rows for, all at once.

    The rows go to folders of their own. A list of the current folders is then
    published, which is what readers follow: an update that stops half way changes
    nothing, and ``df`` may read the table that it updates. Folders that are no
    longer listed stay until you delete them. One update may run at a time.
    """
    spark = df.sparkSession
    update = f"{path}/_update={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    df.hint("rebalance", F.col(bucket)).write.partitionBy(bucket).parquet(update)
    current = {f.rsplit("/", 1)[1]: f for f in _current_folders(spark, path)}
    current |= {f.rsplit("/", 1)[1]: f for f in _found(spark, f"{update}/{bucket}=*")}
    publish(spark.createDataFrame([(f,) for f in current.values()], "folder string").coalesce(1), path, "_state", "folders")


def _current_folders(spark: SparkSession, path: str) -> list[str]:
    """One folder per bucket, so at most MOST_BUCKETS for buckets by ``key_bucket``."""
    try:
        return [r.folder for r in read_published(spark, path, "_state", "folders").collect()]
    except FileNotFoundError:
        return []


def read_buckets(spark: SparkSession, path: str) -> DataFrame | None:
    """A scan of a table that ``replace_buckets`` keeps; None if it has no rows yet."""
    folders = _current_folders(spark, path)
    return spark.read.option("basePath", path).parquet(*folders).drop("_update") if folders else None
