"""Shared folders, lineage cuts and atomic publication of written tables.

Jobs that must write intermediate tables, or cut a long lineage, use the
folder the cluster names in ``spark.checkpoint.dir``. It is read from the
session; only a local session without one gets a private temporary folder,
and a cluster session without one is an error.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Folder visible to every executor for checkpoints and scratch tables."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        # The context appends a random child folder; scratch lives beside it.
        return current.rsplit("/", 1)[0]
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder every executor can reach; a machine-local folder would be lost"
            )
        # A single-machine session: a private temporary folder is visible to every task.
        configured = tempfile.mkdtemp(prefix="gtrack-")
        spark.conf.set(CHECKPOINT_CONF, configured)
    sc.setCheckpointDir(configured)
    return configured


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unused path under the shared folder."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared folder and continue from the written copy.

    Reliable checkpoints survive executor loss, unlike cached blocks, and
    freeze non-deterministic columns such as partition ids.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def written_table(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a scratch table in the shared folder and read it back.

    Unlike a checkpoint, a written table has a known size, so the planner
    broadcasts it in later joins only when it is small enough. The files go
    when the session's JVM ends.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.parquet(path)
    fs, hpath = _fs(spark, path)
    fs.deleteOnExit(hpath)
    return spark.read.schema(df.schema).parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def publish(spark: SparkSession, staged: str, target: str) -> None:
    """Move a completely written folder to its final name in one rename.

    A run stopped before this point leaves only the staging folder, so the
    target either holds the whole table or does not exist.
    """
    fs, src = _fs(spark, staged)
    _, dst = _fs(spark, target)
    if fs.exists(dst):
        raise FileExistsError(f"{target} already exists")
    parent = dst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(src, dst):
        raise OSError(f"could not move {staged} to {target}")


def staging_path(target: str) -> str:
    """Sibling of ``target`` used while writing it."""
    base = target.rstrip("/")
    head, _, tail = base.rpartition("/")
    return f"{head}/_staging-{tail}-{uuid.uuid4().hex[:12]}" if head else f"_staging-{tail}-{uuid.uuid4().hex[:12]}"
