"""Storing tables and finding shared folders for them.

Writes replace what is at the target (Spark's overwrite mode), so running a
job twice leaves one copy.  Spark's file committer only publishes a job's
files, with a ``_SUCCESS`` marker, once every task has finished; a table
without the marker is a partial write and is redone by the resumable batch.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from mobipanel.sources.tables import read_table

SUCCESS_MARKER = "_SUCCESS"


def store(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet at ``path``, replacing any earlier table there."""
    df.write.mode("overwrite").parquet(path)


def store_all(tables: dict[str, DataFrame], max_parallel: int = 4) -> dict[str, str]:
    """Store several independent tables (``{path: df}``) at once.

    Each write is its own Spark job; submitting them from a few threads lets
    the scheduler run a small table's tasks beside a large one's instead of
    waiting for it.  Returns ``{path: path}`` once every write has finished,
    and re-raises the first failure.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(max_parallel, len(tables)))) as pool:
        futures = {path: pool.submit(store, df, path) for path, df in tables.items()}
        for future in futures.values():
            future.result()
    return {path: path for path in tables}


def store_and_reread(df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` and continue from the stored copy, cutting its lineage."""
    store(df, path)
    return read_table(df.sparkSession, path)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a completed Spark write published the table at ``path``."""
    hpath, fs = _hadoop_path(spark, path)
    jvm = spark.sparkContext._jvm
    return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(hpath, SUCCESS_MARKER)))


def shared_root(spark: SparkSession) -> str:
    """The folder that the session names for data which all executors share.

    It is ``spark.checkpoint.dir``; a local session may leave that unset and
    then uses a folder under its warehouse directory.
    """
    context = spark.sparkContext
    configured = context.getConf().get("spark.checkpoint.dir", None)
    return configured or fallback_root(context.master, spark.conf.get("spark.sql.warehouse.dir"))


def fallback_root(master: str, warehouse: str) -> str:
    """A folder under the warehouse, unless executors on other machines would
    each write to a disk of their own there."""
    local = warehouse.startswith("file:") or "://" not in warehouse
    if local and not re.fullmatch(r"local(\[.*\])?", master):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return f"{warehouse.rstrip('/')}/_checkpoints"


def checkpoint_root(spark: SparkSession) -> str:
    """This session's own folder under the shared root; Spark's checkpoints go there too."""
    context = spark.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_root(spark))
    return context.getCheckpointDir()


def job_folder(spark: SparkSession, job: str, source: str) -> str:
    """The folder of a job over one source: always the same, so that a rerun
    replaces what the last run stored."""
    return f"{shared_root(spark).rstrip('/')}/jobs/{job}-{hashlib.sha256(source.encode()).hexdigest()[:12]}"


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, replacing it."""
    hpath, fs = _hadoop_path(spark, path)
    out = fs.create(hpath, True)
    out.write(bytearray(text.encode()))
    out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """A small text file's content, or None without one."""
    hpath, fs = _hadoop_path(spark, path)
    if not fs.exists(hpath):
        return None
    file = fs.open(hpath)
    try:
        return bytes(file.readAllBytes()).decode()
    finally:
        file.close()


def file_list(spark: SparkSession, paths: list[str]) -> list[str]:
    """Name, size and modification time of every file under the paths."""
    found = []
    for path in paths:
        hpath, fs = _hadoop_path(spark, path)
        files = fs.listFiles(hpath, True)
        while files.hasNext():
            file = files.next()
            found.append(f"{file.getPath()} {file.getLen()} {file.getModificationTime()}")
    return sorted(found)


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint root."""
    return f"{checkpoint_root(spark).rstrip('/')}/{job}-{uuid.uuid4().hex[:12]}"
