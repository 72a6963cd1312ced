"""Session settings and the shared work folder.

Jobs that write (stream sinks, checkpoints, index versions) keep their files
under the folder named by ``spark.checkpoint.dir``, which a cluster points at
shared storage. Only a local session without that setting gets a fresh
temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

#: Most rows and most bytes that a task hands to Python at a time. Long texts or audio may stand together, so that rows alone bound nothing.
BATCH_LIMITS = {"spark.sql.execution.arrow.maxRecordsPerBatch": 1_000, "spark.sql.execution.arrow.maxBytesPerBatch": 4 << 20}

#: Most tasks that look up the files of one read. By default every file that is read by its own path gets a task.
LISTING_TASKS = {"spark.sql.sources.parallelPartitionDiscovery.parallelism": 64}


def build_session(master: str = "local[*]", app_name: str = "talefinder", **conf: str) -> SparkSession:
    """A session with the settings these jobs expect: UTC, AQE on, UI off."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.speculation", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def hand_over_few(spark: SparkSession) -> None:
    """Lowers the session's batch sizes to ``BATCH_LIMITS``, since whole batches are held in memory, several times over."""
    _lower(spark, BATCH_LIMITS)


def list_in_few_tasks(spark: SparkSession) -> None:
    """Lowers the session's number of listing tasks to ``LISTING_TASKS``, since starting one takes longer than to look up a file."""
    _lower(spark, LISTING_TASKS)


def few_tasks(spark: SparkSession) -> int:
    """So many tasks keep the session busy. Small files are otherwise read in many more, each of which takes longer to start than to run."""
    return 2 * spark.sparkContext.defaultParallelism


def _lower(spark: SparkSession, limits: dict[str, int]) -> None:
    for setting, most in limits.items():
        if not 0 < int(spark.conf.get(setting).removesuffix("b")) <= most:
            spark.conf.set(setting, str(most))


def _configured_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get(CHECKPOINT_CONF, None)
    if not value:
        value = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    return value or None


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for this application's tables and checkpoints.

    Reads ``spark.checkpoint.dir``. When it is unset and the master is local,
    a new temporary folder is made and registered; on a cluster an unset
    value is an error, because a machine-local folder would not survive the
    loss of an executor.
    """
    value = _configured_dir(spark)
    if value:
        return value.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running this job")
    value = tempfile.mkdtemp(prefix="talefinder-")
    spark.sparkContext.setCheckpointDir(value)
    spark.conf.set(CHECKPOINT_CONF, value)
    return _configured_dir(spark).rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder, for one run of a job."""
    path = f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    make_dir(spark, path)
    return path


def make_dir(spark: SparkSession, path: str) -> None:
    """Create a folder where Spark itself would look for it, if it is absent."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, in whatever store it names."""
    file = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(file)


def paths_like(spark: SparkSession, pattern: str) -> list[str]:
    """Paths of the files and folders that match a pattern of the Hadoop file system, sorted."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(f.getPath().toString() for f in found or [])
