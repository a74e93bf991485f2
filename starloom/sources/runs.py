"""Run folders and publish-once folders: replacing outputs without deleting anything.

A job run writes every table into a fresh folder of its own and marks the folder complete when it
is done. Readers take the latest complete run, so a rerun (or a restart after a failure) replaces
what readers see while earlier runs' files stay untouched: nothing is overwritten or removed.

Appends and streaming micro-batches instead publish a batch once: the batch is written to a fresh
attempt folder and moved to its final name only if no earlier attempt got there first. A replayed
batch therefore never appears twice.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import SparkSession

COMPLETE_MARKER = "_RUN_COMPLETE"
RUN_PREFIX = "run-"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Path, length and modification time of every file at or under ``path``."""
    fs, p = _fs(spark, path)
    found, each = [], fs.listFiles(p, True)
    while each.hasNext():
        f = each.next()
        found.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return found


def folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path``; none if it does not exist."""
    fs, p = _fs(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()] if fs.exists(p) else []


def new_run_folder(root: str) -> str:
    """A fresh, time-ordered folder name for one run under ``root``."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    return f"{root.rstrip('/')}/{RUN_PREFIX}{stamp}-{uuid.uuid4().hex[:8]}"


def mark_complete(spark: SparkSession, run_folder: str) -> None:
    """Record that every table of the run has been written."""
    fs, p = _fs(spark, f"{run_folder.rstrip('/')}/{COMPLETE_MARKER}")
    fs.create(p, False).close()


def latest_complete(spark: SparkSession, root: str) -> str | None:
    """The newest complete run folder under ``root``, or None."""
    for name in sorted(folders(spark, root), reverse=True):
        if name.startswith(RUN_PREFIX) and exists(spark, f"{root.rstrip('/')}/{name}/{COMPLETE_MARKER}"):
            return f"{root.rstrip('/')}/{name}"
    return None


def attempt_folder(final_path: str) -> str:
    """A fresh hidden folder beside ``final_path`` for one attempt at writing it."""
    parent, name = final_path.rstrip("/").rsplit("/", 1)
    return f"{parent}/_attempts/{name}-{uuid.uuid4().hex[:12]}"


def publish_once(spark: SparkSession, attempt: str, final_path: str) -> bool:
    """Move a finished attempt to ``final_path`` unless that already exists; True if moved.

    If another attempt was published first, this attempt's own folder (made by this run) is
    removed. Raises if the move fails, so that a caller never records a batch that is not there.
    """
    fs, dst = _fs(spark, final_path)
    _, src = _fs(spark, attempt)
    if fs.exists(dst):
        fs.delete(src, True)
        return False
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        if not fs.exists(dst):
            raise OSError(f"could not move {attempt} to {final_path}")
        fs.delete(src, True)
        return False
    return True
