"""Session settings and the shared working folder.

Jobs that write tables or cut lineage need a folder every executor can reach. On a cluster this is
the folder named by ``spark.checkpoint.dir``; it is read from the session and never replaced. Only
when a session has none (a local run or a test) does :func:`work_dir` create a fresh private folder
and register it as the checkpoint folder.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
# Optional override for where written tables go; defaults to a folder beside the checkpoints.
OUTPUT_CONF = "starloom.output.dir"


def recommended_conf(shuffle_partitions: int = 8) -> dict[str, str]:
    """Settings the jobs are designed for: AQE with skew-join splitting and zoneless output."""
    return {
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        # Streaming state (dedup digests, running counts, profiles) lives in RocksDB on local disk
        # instead of the executor heap, so it can grow beyond memory.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }


def local_session(
    cores: int | str = "*", app: str = "starloom", shuffle_partitions: int = 8, memory: str = "8g"
) -> SparkSession:
    """A local session with the recommended settings (for command-line runs and tests).

    In local mode all tasks share the driver's heap, so ``memory`` sizes it (it takes effect when
    this call starts the JVM).
    """
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app).config("spark.driver.memory", memory)
    for k, v in recommended_conf(shuffle_partitions).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared working folder named by ``spark.checkpoint.dir``; created only in local mode if unset.

    On a cluster, executors cannot see a folder of one machine, so a missing setting is an error there.

    Spark puts reliable checkpoints in a subfolder of it. Written tables go beside them.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_CONF, None) or spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        existing = sc.getCheckpointDir()
        if not existing and not re.match(r"local(\[|$)", sc.master):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        root = existing.rsplit("/", 1)[0] if existing else tempfile.mkdtemp(prefix="starloom-run-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def output_dir(spark: SparkSession) -> str:
    """Root folder for written tables: ``starloom.output.dir`` or ``tables`` in the work folder."""
    configured = spark.conf.get(OUTPUT_CONF, None)
    if configured:
        return configured.rstrip("/")
    return work_dir(spark) + "/tables"


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the output root (for one-off results)."""
    return f"{output_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
