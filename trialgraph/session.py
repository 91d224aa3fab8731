"""Session helpers: building a session and finding shared scratch space."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app: str = "trialgraph", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session tuned for these jobs: AQE on, UTC clock, Arrow transfer, no UI."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Iterative jobs checkpoint every step; files of unreachable steps are removed.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    if master and master.startswith("local"):
        builder = builder.config("spark.driver.memory", "12g")
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def scratch_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    folder).  Only a local-mode session without one gets a fresh temporary
    folder; on a cluster an unset folder is an error, because a machine-local
    path would not be visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    conf = spark.conf.get(CHECKPOINT_CONF, None)
    if conf:
        sc.setCheckpointDir(conf)
        return (sc.getCheckpointDir() or conf).rstrip("/")
    if sc.master.startswith("local"):
        path = tempfile.mkdtemp(prefix="trialgraph-")
        sc.setCheckpointDir(path)
        return (sc.getCheckpointDir() or path).rstrip("/")
    raise RuntimeError(
        "set spark.checkpoint.dir to a shared folder before running jobs that write")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the scratch space for one run of a job."""
    base = scratch_dir(spark)
    return f"{base}/{label}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def _file_system(spark: SparkSession, path: str):
    """The path's Hadoop file system (the cluster's default one, if it names none), and the path."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a folder or file exists, on whichever file system Spark uses for it."""
    fs, hpath = _file_system(spark, path)
    return bool(fs.exists(hpath))


def publish_dir(spark: SparkSession, made: str, target: str) -> None:
    """Give a finished folder its final name; ``target`` must not exist yet."""
    fs, hpath = _file_system(spark, made)
    final = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)
    if fs.exists(final) or not fs.rename(hpath, final):
        raise FileExistsError(f"cannot move {made!r} to {target!r}")


def remove_own_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder this process made under the scratch space (see ``fresh_dir``).

    Paths outside the scratch space are refused, so nothing given by a
    caller or found in the data is ever removed.
    """
    base = scratch_dir(spark)
    if not path.startswith(base + "/"):
        raise ValueError(f"{path!r} is not under the scratch folder {base!r}")
    fs, hpath = _file_system(spark, path)
    fs.delete(hpath, True)
