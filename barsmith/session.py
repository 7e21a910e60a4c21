"""Spark session helpers shared by every job."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.cloudpickle import register_pickle_by_value
from pyspark.sql import SparkSession

import barsmith


def build_session(master: str | None = None, app_name: str = "barsmith",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session configured the way the jobs expect.

    UTC session time, adaptive execution with skew-join handling, Arrow for
    pandas exchange.  On a cluster leave ``master`` unset and size
    ``shuffle_partitions`` to the data (about 128 MB of shuffle per task).
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for k, v in settings.items():
        b = b.config(k, v)
    return b.getOrCreate()


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC; all operators read instants in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir).  A
    job that must cut lineage or stage files writes below it, never to a
    machine-local temporary folder.  Only a single-machine (``local``)
    session without the setting gets a fresh folder of its own.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        import tempfile

        d = tempfile.mkdtemp(prefix="run-")
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def ship_package(spark: SparkSession) -> None:
    """Send this package's code along with each task that uses it.

    Python workers then need neither the package on their path nor a file
    that driver and executors share.
    """
    register_pickle_by_value(barsmith)


def use_plain_case(spark: SparkSession) -> SparkSession:
    """Change letter case with Java's tables instead of ICU's.

    The first ``upper`` on an executor otherwise builds ICU's case tables, which
    takes it many seconds, however few the rows.
    """
    spark.conf.set("spark.sql.icu.caseMappings.enabled", "false")
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Session settings every job relies on: UTC time, quick case changes and importable code."""
    use_utc(spark)
    use_plain_case(spark)
    ship_package(spark)
    return spark


@contextmanager
def state_partitions(spark: SparkSession, count: int | None = None) -> Iterator[None]:
    """Streaming queries first started inside keep their state in ``count``
    partitions (by default one for each core, or fewer if the session has fewer).

    Every micro-batch writes files for each partition of the state, even for an
    empty one, so the many partitions that suit a large shuffle make small
    batches slow.  A query keeps its number when it restarts.
    """
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, count or min(int(before), spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def materialize(df, name: str = "stage"):
    """Write ``df`` as Parquet below the shared folder and read it back.

    Used where a plan reuses an expensive intermediate several times: the
    written table cuts the lineage (a lost executor does not recompute the
    upstream plan) and keeps column pruning on re-read.
    """
    import uuid

    spark = df.sparkSession
    path = f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return spark.read.parquet(path)
