"""Session helpers: a local session for tests and tools, and lineage cuts."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "stockflow",
                  memory: str = "8g") -> SparkSession:
    """A local session with UTC time, AQE and no web UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.driver.memory", memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def use_utc(spark: SparkSession) -> None:
    """Dates of timestamps are UTC dates throughout the library."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder). On
    a cluster it must be set, because a machine-local folder would not survive
    the loss of an executor. Only a local session gets a private temporary
    folder when nothing is configured.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if found:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(found)
        return sc.getCheckpointDir() or found
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running iterative jobs")
    folder = tempfile.mkdtemp(prefix="stockflow-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


# Folders of the tables that cut_lineage wrote for the job_step being run.
_step_folders: ContextVar[list[str] | None] = ContextVar("step_folders", default=None)
_REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared checkpoint folder and
    read it back, so later rounds start from it instead of its whole lineage.

    One pass computes and writes the rows (``checkpoint()`` on an unpersisted
    DataFrame computes them twice); the table survives the loss of executors.
    Once it is written, the shuffle files behind it are removed.
    """
    spark = df.sparkSession
    folder = f"{checkpoint_dir(spark).rstrip('/')}/cut-{uuid.uuid4().hex}"
    before = spark.conf.get(_REMOVE_SHUFFLES, None)
    spark.conf.set(_REMOVE_SHUFFLES, "true")
    try:
        df.write.parquet(folder)
    finally:
        if before is None:
            spark.conf.unset(_REMOVE_SHUFFLES)
        else:
            spark.conf.set(_REMOVE_SHUFFLES, before)
    if (folders := _step_folders.get()) is not None:
        folders.append(folder)
    return spark.read.schema(df.schema).parquet(folder)


def job_step(make: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let ``make`` leave only one table behind: what it returns is written, then
    the tables that :func:`cut_lineage` wrote during the call are removed."""

    @wraps(make)
    def run(*args, **kwargs) -> DataFrame:
        folders: list[str] = []
        outer = _step_folders.set(folders)
        try:
            result = cut_lineage(make(*args, **kwargs))
            kept = folders.pop()
        finally:
            _step_folders.reset(outer)
            for folder in folders:
                _remove(folder)
        if (around := _step_folders.get()) is not None:
            around.append(kept)
        return result

    return run


def _remove(folder: str) -> None:
    sc = SparkSession.active().sparkContext
    path = sc._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(path, True)
