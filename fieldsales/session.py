"""Session helpers: the shared working folder and a local session for tools."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession


#: Bytes of table files for each task that sorts their rows; in memory, rows take ten to twenty times that.
TASK_BYTES = 16 << 20

#: Folders handed out inside the current ``temporary_tables`` block.
_handed_out: ContextVar[list[str] | None] = ContextVar("handed_out", default=None)


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from the session's checkpoint setting (``spark.checkpoint.dir``).
    Only a local-mode session without one gets a fresh local folder; on a
    cluster the setting must name a folder every executor can reach.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="fieldsales-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared working folder."""
    path = os.path.join(work_dir(spark), f"{name}-{uuid.uuid4().hex}")
    if (paths := _handed_out.get()) is not None:
        paths.append(path)
    return path


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables that jobs write inside this block when it ends.

    Save results inside the block: they may still read those tables.  Tables that a job writes to a folder you
    name stay, and so do those of other runs.
    """
    paths: list[str] = []
    token = _handed_out.set(paths)
    try:
        yield
    finally:
        _handed_out.reset(token)
        for path in paths:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared working folder and read it back.

    Later steps then read only the columns they need, nothing upstream runs
    twice, and the rows survive lost executors.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def file_bytes(df: DataFrame) -> int:
    """The size of the files that ``df`` is read from."""
    jvm, conf = df.sparkSession.sparkContext._jvm, df.sparkSession.sparkContext._jsc.hadoopConfiguration()
    paths = [jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file)) for file in df.inputFiles()]
    return sum(path.getFileSystem(conf).getFileStatus(path).getLen() for path in paths)


def by_key(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt out by its keys to as many tasks as ``spark.sql.shuffle.partitions`` says, or more for large files.

    Adaptive execution would join small partitions by their compressed size.  Rows that compress well, such as
    repeated names, then take many times that in the memory of the task that sorts them.  With a task for each
    ``TASK_BYTES`` of the files behind ``df``, that memory stays the same however large they are.
    """
    tasks = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-file_bytes(df) // TASK_BYTES))
    return df.repartition(tasks, *keys)


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "fieldsales") -> SparkSession:
    """A local session for command-line runs and tests (UI off, UTC, AQE on)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
