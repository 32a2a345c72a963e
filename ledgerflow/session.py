"""Session settings and the shared working folder for tables a job writes."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock, adaptive execution with partition
# coalescing and skew-join splitting, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.compression.codec": "snappy",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "ledgerflow", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the library's defaults; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write intermediate and published tables below it so that a lost executor never
    takes data with it. Only a local session without the setting gets a private temporary
    folder; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise ValueError("spark.checkpoint.dir must name a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerflow-"))
    return sc.getCheckpointDir()


#: Where the present block's working tables go; see :func:`working_tables`.
_working: ContextVar[str | None] = ContextVar("working", default=None)


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder below the checkpoint root for one run of one job."""
    return f"{(_working.get() or checkpoint_root(spark)).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[str]:
    """Collect the run folders that are made inside the block in one folder, and remove it at the end.

    For jobs that store their result elsewhere: nothing that is read later may depend on these tables.
    """
    folder = new_run_dir(spark, "working")
    outer = _working.set(folder)
    try:
        yield folder
    finally:
        _working.reset(outer)
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


#: Bytes of stored rows that a task reads at most where it has to sort or shuffle them. In memory they take some twenty times as much.
TASK_BYTES = 24 * 1024 * 1024


@contextmanager
def small_reads(spark: SparkSession) -> Iterator[None]:
    """Inside the block, no task reads over :data:`TASK_BYTES`, unless the session has a limit of its own.

    By default a task of a large table reads so many rows that it sorts them on disk.
    """
    limit = "spark.sql.files.maxPartitionBytes"
    if spark.conf.get(limit, None) is not None:
        yield
        return
    spark.conf.set(limit, str(TASK_BYTES))
    try:
        yield
    finally:
        spark.conf.unset(limit)


#: Partitions that a task writes side by side where :func:`unsorted_writes` holds.
OPEN_PARTITIONS = 32


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Inside the block, a task writes rows to their partitions as they come.

    For tables of which a task reads few partitions. By default it sorts all its rows by partition first; now it
    sorts only those left over once :data:`OPEN_PARTITIONS` files are open.
    """
    limit = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(limit)
    spark.conf.set(limit, str(OPEN_PARTITIONS))
    try:
        yield
    finally:
        spark.conf.set(limit, before)


#: Rows that a task gets at most where :func:`enough_partitions` holds. A task sorts so many wide rows in memory.
TASK_ROWS = 500_000


@contextmanager
def enough_partitions(spark: SparkSession, rows: int) -> Iterator[int]:
    """Inside the block, shuffles have a partition for every :data:`TASK_ROWS` of ``rows``, or the session's count if that is more.

    With a fixed count, the tasks of a growing table sort more and more rows each, and finally on disk. Reads are small, too.
    """
    before = spark.conf.get("spark.sql.shuffle.partitions", "200")
    count = max(shuffle_partitions(spark), math.ceil(rows / TASK_ROWS))
    spark.conf.set("spark.sql.shuffle.partitions", str(count))
    try:
        with small_reads(spark):
            yield count
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, used to size explicit repartitions."""
    value = spark.conf.get("spark.sql.shuffle.partitions", "200")
    try:
        return max(1, int(value))
    except ValueError:
        return 200
