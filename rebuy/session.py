"""Session helpers: building a session for command-line use and finding the
shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

#: Settings every job relies on.  Naive timestamps never depend on the session
#: zone, but a fixed zone keeps printed values stable; AQE re-plans joins and
#: splits skewed partitions at run time.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "rebuy", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the library's defaults, keeping any setting the
    cluster already made."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any.

    Jobs that cut lineage write there; they never fall back to a
    machine-local folder on their own.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir()
    return None


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle width, used where a job fixes a partition count."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def ship_to_tasks(module) -> None:
    """Send a module's functions to Python workers by value, so tasks can run
    them even where the package is not installed on the executors.  The
    module must only import libraries the workers have (numpy, pandas,
    pyspark)."""
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(module)


def materialize(df):
    """Keep a DataFrame that several later steps read.  With a shared
    checkpoint folder the rows are written there and the lineage is cut, so a
    lost executor costs a re-read, not a recomputation; otherwise the rows
    are persisted (memory, spilling to disk) and recomputed if lost."""
    from pyspark import StorageLevel

    if checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)
