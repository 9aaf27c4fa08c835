"""Session settings and the shared work folder used for materialised tables."""

from __future__ import annotations

import hashlib
import re
import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

# Settings every job here relies on: adaptive execution re-plans joins from
# measured sizes and splits skewed join partitions (hub vertices), and all
# calendar logic is in UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

_sent_to: set[str] = set()


def build_session(master: str | None = None, app_name: str = "triadic", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def send_code(spark: SparkSession) -> None:
    """Gives the executors' Python processes this package, once per application.

    Operators that run Python on the executors need it there; sending it frees
    the user from installing the package on every machine.
    """
    context = spark.sparkContext
    if context.applicationId in _sent_to:
        return
    package = Path(__file__).parent
    archive = Path(tempfile.mkdtemp(prefix="triadic-code-")) / "triadic-code.zip"
    with zipfile.ZipFile(archive, "w") as out:
        for file in sorted(package.rglob("*.py")):
            out.write(file, file.relative_to(package.parent))
    context.addPyFile(str(archive))
    _sent_to.add(context.applicationId)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    directory).  Only a local-mode session without one gets a private
    temporary folder; a cluster session must name a shared folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        sc.setCheckpointDir(root)
        return (sc.getCheckpointDir() or root).rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="triadic-checkpoints-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def fresh_work_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/triadic/{job}/{uuid.uuid4().hex}"


def result_dir(spark: SparkSession, job: str, source: str) -> str:
    """Where ``job`` keeps its results for the input folder ``source``: the same folder on every run.

    A rerun replaces or continues what an earlier run has left there, also one
    of another application: the folder lies in ``spark.checkpoint.dir`` itself,
    not in the application's own folder below it.
    """
    root = (spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)).rstrip("/")
    return f"{root}/triadic/results/{job}/{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:16]}"


def shuffle_width(spark: SparkSession) -> int:
    """The session's number of shuffle partitions, for short rows that stand for much work.

    Adaptive execution merges partitions by their bytes, which would put rows
    like file names or ranges to expand into one task.  It leaves shuffles with
    an explicit number of partitions alone.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def joined_in_place(spark: SparkSession) -> Iterator[None]:
    """Jobs that run inside join tables where they lie, if both are partitioned alike by some of the join's columns.

    Otherwise Spark shuffles such tables once more, by all columns of the join.
    """
    setting = "spark.sql.requireAllClusterKeysForCoPartition"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` as Parquet into the shared work folder and returns the written table.

    Later steps read the rows back, so a lost executor costs one re-read and
    never a recomputation, and joins see the table's true size.
    """
    path = fresh_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Computes ``df`` once into the checkpoint folder and returns it with its lineage cut.

    Used for inputs that feed several branches of one plan (a simple graph
    feeds degrees, bins, samples and the closure lookup): each branch then
    reads the stored rows instead of repeating the upstream shuffles, and a
    lost executor re-reads them instead of recomputing from the raw tables.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
