"""Session helpers: a tuned session builder and the shared working folder.

Jobs that write files (shards, exports, per-category datasets, streaming
checkpoints) put them under one working root.  On a cluster that root must
be a shared folder, so it is read from the session: ``spark.glimmer.outputDir``
if set, else the folder named by ``spark.checkpoint.dir`` (or the
SparkContext checkpoint folder).  Only a local session that has neither gets
a private temporary folder, created once per session.
"""

from __future__ import annotations

import atexit
import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.glimmer.outputDir"

# Settings that matter for this workload at any scale:
# - AQE re-plans joins at runtime, coalesces small shuffle partitions and
#   splits skewed ones (one product carries ~10% of reviews, one group ~40%).
# - UTC session time so calendar days and months are UTC days and months.
SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # A JSON object may repeat a key; the last value counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def build_session(master: str = "local[*]", app_name: str = "glimmer",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the settings this library expects."""
    builder = SparkSession.builder.master(master).appName(app_name)
    builder = builder.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    return value or None


def work_root(spark: SparkSession) -> str:
    """The shared folder for this library's outputs and checkpoints."""
    explicit = _conf(spark, OUTPUT_DIR_CONF)
    if explicit:
        return explicit.rstrip("/")
    checkpoint = _conf(spark, "spark.checkpoint.dir")
    if not checkpoint:
        checkpoint = spark.sparkContext.getCheckpointDir()
    if checkpoint:
        return checkpoint.rstrip("/") + "/glimmer"
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir (or spark.glimmer.outputDir) to a shared folder; "
            "a cluster job cannot keep its outputs in a machine-local folder")
    local = tempfile.mkdtemp(prefix="glimmer-")
    spark.sparkContext.setCheckpointDir(os.path.join(local, "checkpoints"))
    spark.conf.set(OUTPUT_DIR_CONF, os.path.join(local, "output"))
    return os.path.join(local, "output")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure DataFrame.checkpoint() has a reliable folder to write to."""
    if spark.sparkContext.getCheckpointDir():
        return
    configured = _conf(spark, "spark.checkpoint.dir")
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return
    spark.sparkContext.setCheckpointDir(work_root(spark) + "/_checkpoints")


def job_dir(spark: SparkSession, job: str, source: str, variant: str = "") -> str:
    """Stable output folder of one job over one input root.

    Re-running a job on the same input replaces its previous output (or, for
    a streaming job, resumes from its checkpoint); runs on different inputs
    never share a folder.  ``variant`` separates incompatible versions of a
    job, such as a streaming query whose state or output schema changed.
    """
    key = os.path.abspath(source) + "|" + variant
    tag = hashlib.sha1(key.encode("utf-8")).hexdigest()[:12]
    return f"{work_root(spark)}/{job}/{tag}"


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame that several steps of a job read, and go on from there.

    The rows are computed once and kept as Parquet in the session's reliable
    checkpoint folder, so an executor loss costs a re-read, and the optimizer
    knows their true size.  The copy is removed when the application ends.
    """
    ensure_checkpoint_dir(df.sparkSession)
    folder = f"{df.sparkSession.sparkContext.getCheckpointDir()}/table-{uuid.uuid4().hex}"
    _Copies.of(df.sparkSession).folders.append(folder)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


class _Copies:
    """The folders that ``materialize`` made in this process, removed at its end."""

    current: _Copies | None = None

    def __init__(self, spark: SparkSession) -> None:
        self.path, self.conf, self.folders = spark._jvm.org.apache.hadoop.fs.Path, spark._jsc.hadoopConfiguration(), []
        atexit.register(self.remove)

    @classmethod
    def of(cls, spark: SparkSession) -> _Copies:
        if cls.current is None:
            cls.current = cls(spark)
        return cls.current

    def remove(self) -> None:
        for folder in self.folders:
            try:
                path = self.path(folder)
                path.getFileSystem(self.conf).delete(path, True)
            except Exception:  # the session's JVM is gone; the folder stays for the checkpoint folder's own expiry
                return
