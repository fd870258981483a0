"""Session settings and shared work folders.

Source times carry no offset and every KPI window is defined in UTC, so jobs
pin the session time zone to UTC. Streaming checkpoints, sinks and written
intermediate tables live under the folder the cluster names in
``spark.checkpoint.dir``, which must be shared storage on a cluster.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC (times without offset are UTC)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). When
    neither is set, a folder in the session's warehouse is used, which all
    machines of a cluster share too.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/roadflow-work"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/roadflow/{name}-{uuid.uuid4().hex}"


def cut_lineage(df):
    """Write ``df`` to the shared checkpoint folder and continue from the written copy.

    Used where a costly input (parsed JSON) feeds several passes: later
    passes read the checkpointed rows instead of parsing again, and a lost
    executor recomputes from the checkpoint rather than from the source.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{checkpoint_root(spark)}/roadflow/rdd")
    return df.checkpoint(eager=True)


def write_small(df, name: str):
    """Write a lookup table to a work folder and read it back.

    The planner then knows its true size: a join broadcasts it only while it is
    below ``spark.sql.autoBroadcastJoinThreshold`` and shuffles both sides beyond.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def stream_state_partitions(spark: SparkSession, partitions: int | None = None, provider: str | None = None):
    """Start streaming queries with state sized to the cluster's cores.

    A stream fixes its shuffle and state partition count in its checkpoint
    at its first start. Queries started inside this block use ``partitions``
    (default: the cluster's default parallelism) instead of the session's
    batch setting; each query keeps its own copy of the conf, so the session
    value is restored on leaving the block. Resumed checkpoints keep the count
    they were created with. ``roadflow.stream.statePartitions`` sets another
    default for the session: on a large cluster, a stream with little state needs far fewer partitions
    than there are cores. ``provider`` names the state store's class; queries
    with timers and keyed state of their own need ``ROCKSDB``.
    """
    default = spark.conf.get("roadflow.stream.statePartitions", None) or spark.sparkContext.defaultParallelism
    settings = {"spark.sql.shuffle.partitions": str(partitions or default)}
    if provider:
        settings["spark.sql.streaming.stateStore.providerClass"] = provider
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
