"""Session-level helpers: table paths and the shared working folder.

Jobs that write intermediate or final files (streaming checkpoints, catalog
tables, exports, lineage cuts of iterative algorithms) put them under the
folder named by ``spark.checkpoint.dir``, which on a cluster must be storage
every executor can reach.  The setting is read from the running session; only
a local session without it gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide working folder, taken from ``spark.checkpoint.dir``.

    Falls back to the SparkContext checkpoint directory.  When neither is set,
    a local-mode session gets a fresh temporary folder (there the local disk is
    the only storage); on a cluster this is a configuration error.
    """
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at storage that all executors share"
            )
        base = tempfile.mkdtemp(prefix="tidewater-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, never used location under the shared folder for one run's output."""
    return f"{shared_folder(spark)}/tidewater/{name}-{uuid.uuid4().hex[:12]}"


def _file_system(spark: SparkSession, path: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def finished_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching ``pattern`` whose write was committed, in the order of their names."""
    path, fs = _file_system(spark, f"{pattern}/_SUCCESS")
    return sorted(s.getPath().getParent().toString() for s in fs.globStatus(path) or [])


def subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Folders directly under ``folder`` in the order of their names; none if it doesn't exist."""
    path, fs = _file_system(spark, f"{folder}/*")
    return sorted(s.getPath().toString() for s in fs.globStatus(path) or [] if s.isDirectory())


def run_folder(spark: SparkSession, name: str, output: str | None = None) -> str:
    """Where one run writes its result: a new folder in ``output``, or in the shared folder.

    Runs in ``output`` are numbered.  A later run replaces an earlier one for all
    who read ``latest_run``; until it is complete, they see the earlier one.
    """
    if output is None:
        return fresh_folder(spark, name)
    runs = finished_folders(spark, f"{output}/run-*")
    number = int(runs[-1].rsplit("/", 1)[1].split("-")[1]) + 1 if runs else 1
    return f"{output}/run-{number:09d}-{uuid.uuid4().hex[:8]}"


def latest_run(spark: SparkSession, output: str) -> str:
    """The folder of the newest complete run in ``output``."""
    runs = finished_folders(spark, f"{output}/run-*")
    if not runs:
        raise FileNotFoundError(f"no complete run in {output}")
    return runs[-1]


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable by resolving the shared folder."""
    shared_folder(spark)
