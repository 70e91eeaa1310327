"""Session defaults and the shared work folder used by publishing jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for: adaptive execution re-plans joins from
# measured sizes (broadcast only what turned out small) and splits skewed
# partitions; UTC keeps date arithmetic independent of the machine.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Target size of a shuffle partition after adaptive coalescing / skew splits.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # Scan splits: a few hundred MB of Parquet per task keeps parsing tasks
    # well inside executor memory (long text fields expand when tokenised).
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def shuffle_partitions_for(shuffle_bytes: int, target_bytes: int = 256 << 20, minimum: int = 200) -> int:
    """A starting ``spark.sql.shuffle.partitions`` for a job shuffling about
    ``shuffle_bytes``: one partition per ``target_bytes``; adaptive execution
    coalesces small ones at run time, so erring high is cheap."""
    return max(minimum, -(-shuffle_bytes // target_bytes))


def build_session(app_name: str = "larder", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this is a shared file system that survives executor loss,
    and a cluster session without one is refused. Only a local-mode session
    without one (a test run) gets a fresh local folder registered as its
    checkpoint directory.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get().rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder: jobs checkpoint and publish there")
    local = tempfile.mkdtemp(prefix="larder-checkpoints-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext._jsc.sc().getCheckpointDir().get().rstrip("/")


def fresh_output_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared checkpoint folder for one run's outputs."""
    return f"{checkpoint_root(spark)}/larder-out/{name}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written once as Parquet in the shared work folder and read
    back, so that neither later steps nor a lost executor compute it again."""
    path = fresh_output_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (Hadoop-compatible) file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)
