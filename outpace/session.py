"""Session-level helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Upper bound on rows we hint to broadcast; beyond it the planner picks a shuffle join.
DEFAULT_BROADCAST_ROWS = 2_000_000


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    When it is unset and Spark runs in local mode (tests, a laptop), a fresh
    local folder is created and registered; on a cluster an unset folder is an
    error, since a machine-local folder would not survive executor loss.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running outpace jobs")
    root = tempfile.mkdtemp(prefix="outpace-ckpt-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh folder under the shared checkpoint root for tables a job writes."""
    root = checkpoint_root(spark)
    return "/".join([root, "outpace", *parts, uuid.uuid4().hex[:12]])


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Hint ``df`` for broadcast only after checking it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. Above the bound the frame is
    returned unhinted, so the planner (and AQE at run time) chooses a shuffle join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


_BUILT: dict[tuple, str] = {}


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def inputs_signature(spark: SparkSession, paths: list[str]) -> tuple:
    """(path, size, modification time) of each input, to tell whether inputs changed."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    sig = []
    for path in paths:
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(conf)
        if not fs.exists(p):
            sig.append((path, -1, -1))
            continue
        sig.append((path, fs.getContentSummary(p).getLength(), fs.getFileStatus(p).getModificationTime()))
    return tuple(sig)


def reuse_or_build(spark: SparkSession, kind: str, key: tuple, inputs: list[str], build) -> str:
    """Folder of a job's written output for these parameters and unchanged inputs.

    ``build(folder)`` writes the output; it runs only when this session has no
    committed output for the same parameters and input files.
    """
    full = (spark.sparkContext.applicationId, kind, key, inputs_signature(spark, inputs))
    root = _BUILT.get(full)
    if root is not None and committed(spark, f"{root}/_done"):
        return root
    root = work_dir(spark, kind)
    build(root)
    spark.createDataFrame([(kind,)], "kind string").write.mode("overwrite").parquet(f"{root}/_done")
    _BUILT[full] = root
    return root
