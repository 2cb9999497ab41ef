"""Session helpers: a tuned SparkSession and the shared folder for tables and checkpoints."""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job here relies on: adaptive execution re-plans joins and coalesces
# shuffle partitions from runtime sizes, and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming state (dedup keys, per-user totals, open sessions) can outgrow the heap:
    # keep it in RocksDB on local disk, checkpointing only the changes of each batch.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "shoplake",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    On a cluster leave ``master`` unset so spark-submit decides, and size
    ``shuffle_partitions`` to roughly input bytes / 128 MiB.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Tables, stream checkpoints and lineage cuts go under it, so they survive the loss of
    any executor. When the session names none, a folder under the session's warehouse
    directory (where the cluster keeps its tables) is used and set as the checkpoint
    folder.
    """
    conf_value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf_value:
        return conf_value.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    folder = f"{warehouse}/shoplake-shared"
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as a reliable checkpoint in the shared folder and cut its lineage.

    Used where one intermediate feeds several branches of a plan, or where a job reads
    the partitions it is about to replace.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()


#: Rows, about, that a task groups when whole rows are the keys, and the bytes of a file it reads.
GROUPED_ROWS, READ_BYTES = 500_000, 16 * 1024 * 1024


@contextmanager
def small_tasks(spark: SparkSession, rows: int):
    """Run jobs over ``rows`` rows in tasks whose memory does not grow with that number.

    Files are read in smaller pieces, and shuffles get at least one partition for
    ``GROUPED_ROWS`` rows; adaptive execution merges those that turn out small. The
    session's own settings hold again afterwards.
    """
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    wanted = {"spark.sql.shuffle.partitions": str(max(partitions, -(-rows // GROUPED_ROWS))),
              "spark.sql.files.maxPartitionBytes": str(READ_BYTES)}
    previous = {key: spark.conf.get(key) for key in wanted}
    try:
        for key, value in wanted.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)


def run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_code(spark: SparkSession) -> None:
    """Make this package importable in the session's Python workers.

    Operators that run Python on executors (pandas UDFs, stateful pandas functions)
    call this first. It zips the package once per application and hands it to
    ``SparkContext.addPyFile``, which copies it to every executor, the same as
    ``spark-submit --py-files``.
    """
    import os
    import tempfile
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    # The archive goes to the shared folder when it is a local path; otherwise a
    # driver-side folder, from which addPyFile serves it to the executors.
    shared = shared_dir(spark)
    local = shared.removeprefix("file:").removeprefix("//")
    base = local if "://" not in local and os.path.isdir(local) else None
    target = os.path.join(tempfile.mkdtemp(prefix="shoplake-code-", dir=base), "shoplake.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(app)
