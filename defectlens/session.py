"""Where jobs put the tables they write, and lineage cuts.

Jobs write their tables under the shared folder that the cluster names in
``spark.checkpoint.dir`` (the same folder reliable checkpoints use). The setting
is read from the session; only a local-mode session that has none gets a fresh
folder of its own, so that tests and single-machine runs work unchanged.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_CONF_KEY = "spark.checkpoint.dir"

# Row bound under which a lookup side is broadcast to every task.
MAX_BROADCAST_ROWS = 100_000


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). A
    local-mode session without one gets a new private folder; a cluster
    session without one is an error, because a machine-local folder would not
    be visible to the executors.
    """
    sc = spark.sparkContext
    folder = sc.getConf().get(_CONF_KEY, None) or sc.getCheckpointDir()
    if folder:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(folder)
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {_CONF_KEY} to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="defectlens-"))
    return sc.getCheckpointDir()


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it holds at most ``max_rows`` rows.

    The rows are counted with a limit, so the check never reads more than the
    bound. A larger side is returned unmarked: Spark then plans a shuffle
    join, which adaptive execution may still turn into a broadcast at run
    time if the side proves small.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/defectlens-runs/{job}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where a later step reads the same rows twice and must see them
    identically (for example numbering rows by partition), and where losing an
    executor must not force a recomputation of a long plan.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, through Hadoop's file system for its scheme."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, through Hadoop's file system for its scheme."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: a folder as it is, and a single
    landed file as a one-name glob (the source only lists folders or globs)."""
    if is_directory(spark, path):
        return path
    parent, _, name = path.rstrip("/").rpartition("/")
    return f"{parent}/{{{name}}}"
