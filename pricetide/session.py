"""Where jobs keep their intermediate and output tables.

Lineage is cut with reliable checkpoints or written tables in the shared
folder the cluster names in `spark.checkpoint.dir`.  The setting is read
from the session; only a local-mode session without it gets a private
folder of its own (as in tests).
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

_LOCAL_DIRS: dict[str, str] = {}


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_base(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up if needed."""
    sc = spark.sparkContext
    conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if conf:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(conf)
        return conf.rstrip("/")
    if sc.getCheckpointDir() is not None:
        return sc.getCheckpointDir().rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    app = sc.applicationId
    if app not in _LOCAL_DIRS:
        _LOCAL_DIRS[app] = tempfile.mkdtemp(prefix="pricetide-")
        sc.setCheckpointDir(_LOCAL_DIRS[app])
    return _LOCAL_DIRS[app]


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    checkpoint_base(spark)


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the checkpoint base for one run's tables."""
    return f"{checkpoint_base(spark)}/pricetide-work/{label}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, label: str) -> DataFrame:
    """The rows written to a fresh folder and read back.

    This cuts the lineage like a checkpoint, but files have real sizes, by
    which Spark chooses how to join them.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def together(jobs: list[Callable[[], object]]) -> list:
    """Start Spark jobs that do not depend on each other at the same time; returns their results in order.

    Small jobs leave most executors idle, so independent tables need not wait
    for each other.  All jobs end before an error of one of them is raised.
    """
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        started = [pool.submit(job) for job in jobs]
    return [s.result() for s in started]
