"""Session-level helpers: the shared work folder, size-checked broadcasts and input fingerprints."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_CHECKPOINT_KEY = "spark.checkpoint.dir"
_local_roots: dict[int, str] = {}


def work_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints, stream state and job tables.

    The folder is the cluster's ``spark.checkpoint.dir``. A folder given to
    ``SparkContext.setCheckpointDir`` also counts. Only a local-mode session with neither
    gets a fresh temporary folder, set once per session; elsewhere a missing setting is an
    error, because a machine-local folder is not shared by executors.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get(_CHECKPOINT_KEY, None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        # setCheckpointDir adds one unique sub-folder below the folder it was given.
        return current.rstrip("/").rsplit("/", 1)[0]
    key = id(sc._jsc)
    if key in _local_roots:
        return _local_roots[key]
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {_CHECKPOINT_KEY} to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="tallyframe-")
    sc.setCheckpointDir(root + "/checkpoints")
    _local_roots[key] = root
    return root


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared work folder."""
    return "/".join([work_root(spark), *parts])


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only when it has at most ``max_rows`` rows.

    The count is a real job, so use this for dimension tables read straight from files,
    where Parquet footers answer it. Larger inputs are returned unmarked and Spark picks a
    shuffled join, with adaptive execution still free to broadcast at run time.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def file_fingerprint(spark: SparkSession, paths: list[str], *settings: object) -> str:
    """Hash of the files under ``paths`` (names, sizes and modification times) and of ``settings``.

    A restartable job keys its output folder by this value, so a restart on the same files and
    settings resumes, while a change of either starts a new run. The files are listed, not read.
    """
    jvm, conf = spark.sparkContext._jvm, spark._jsparkSession.sessionState().newHadoopConf()
    manifest = []
    for path in paths:
        top = jvm.org.apache.hadoop.fs.Path(path)
        files = top.getFileSystem(conf).listFiles(top, True)
        while files.hasNext():
            file = files.next()
            manifest.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return hashlib.sha256(repr((sorted(manifest), settings)).encode()).hexdigest()[:16]


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared work folder."""
    import uuid

    return work_path(spark, job, f"run-{uuid.uuid4().hex}")
