"""Session settings and the shared working folder.

Jobs that write intermediate tables or streaming checkpoints put them under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``), so that a lost
executor or a restarted driver finds them again. A folder of our own is only
chosen when none is configured and Spark runs in local mode.
"""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on. Times are handled zone-free inside the library,
# but UTC keeps displayed values and ad-hoc SQL unambiguous.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}

# For streams whose window state outgrows executor memory, add this to the
# session before the first start of a query (the provider is fixed per checkpoint).
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", app_name: str = "ridepulse",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session with the recommended settings; the Spark UI stays off.

    The number of shuffle partitions is Spark's own unless given.
    """
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def session_cores(spark: SparkSession) -> int:
    """Default parallelism of the session (Spark Connect sessions read it from the conf)."""
    try:
        return spark.sparkContext.defaultParallelism
    except Exception:  # a Spark Connect session has no SparkContext
        return int(spark.conf.get("spark.default.parallelism", "8"))


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or the SparkContext's checkpoint folder).
    When neither is set and the master is local, a folder is created and
    registered as the checkpoint folder; on a cluster that is an error, since a
    machine-local folder would not survive the loss of that machine.
    """
    try:
        sc = spark.sparkContext
    except Exception:  # a Spark Connect session has no SparkContext
        sc = None
    base = (sc.getCheckpointDir() if sc else None) or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        master = sc.master if sc else spark.conf.get("spark.master", "")
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(HDFS, S3A, ...) that all executors and the driver can reach")
        base = tempfile.mkdtemp(prefix="ridepulse-")
        if sc:
            sc.setCheckpointDir(base)
            base = sc.getCheckpointDir() or base
        else:
            spark.conf.set("spark.checkpoint.dir", base)
    return base.rstrip("/")


_own_folders: set[str] = set()


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder."""
    path = f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex}"
    _own_folders.add(path)
    return path


def discard(spark: SparkSession, path: str) -> None:
    """Delete a folder, or a part of one, that :func:`new_work_dir` named in this process.

    For intermediate copies that nothing reads any more. Any other path is an error.
    """
    if ".." in path or not any(path == own or path.startswith(f"{own}/") for own in _own_folders):
        raise ValueError(f"not a working folder of this process: {path}")
    files, target = _file_system(spark, path)
    files.delete(target, True)


def _file_system(spark: SparkSession, path: str):
    """Spark's own file system and path object for a path in any store that Spark can reach."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def exists(spark: SparkSession, path: str) -> bool:
    files, target = _file_system(spark, path)
    return files.exists(target)


def names_in(spark: SparkSession, folder: str) -> set[str]:
    """Names of a folder's entries, from one listing; none if the folder isn't there."""
    files, target = _file_system(spark, folder)
    if not files.exists(target):
        return set()
    return {status.getPath().getName() for status in files.listStatus(target)}


def move_folders(spark: SparkSession, source: str, target: str, names: dict[str, str]) -> None:
    """Move folders of Parquet files from ``source`` to ``target``, under new names and in the order given.

    Both are listed once, then each folder takes one rename. What has been moved
    before is passed over. A folder found in both places was stopped half way, in a store
    without atomic renames, and is written anew.
    """
    waiting, there = names_in(spark, source), names_in(spark, target)
    files, folder = _file_system(spark, target)
    files.mkdirs(folder)
    path = spark._jvm.org.apache.hadoop.fs.Path
    for old, new in names.items():
        if old in waiting and new in there:
            move_once(spark, f"{source}/{old}", f"{target}/{new}")
        elif old in waiting and not files.rename(path(f"{source}/{old}"), path(f"{target}/{new}")):
            raise OSError(f"could not move {source}/{old} to {target}/{new}")


def write_once(frame: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write a frame as Parquet unless ``path`` holds a finished write of it.

    Spark marks a write as finished with a ``_SUCCESS`` file after its last
    task. A folder without it is left over from a stopped run and is replaced.
    """
    if not exists(frame.sparkSession, f"{path}/_SUCCESS"):
        writer = frame.write.mode("overwrite")
        (writer.partitionBy(partition_by) if partition_by else writer).parquet(path)


def move_once(spark: SparkSession, source: str, target: str) -> bool:
    """Move a folder of Parquet files in one step; False if it isn't there (any more).

    If both folders exist, a store without atomic renames was stopped half way;
    the target is then written anew from the source.
    """
    files, from_path = _file_system(spark, source)
    if not files.exists(from_path):
        return False
    _, to_path = _file_system(spark, target)
    if files.exists(to_path):
        write_once(spark.read.parquet(source), target)
        return True
    files.mkdirs(to_path.getParent())
    if not files.rename(from_path, to_path):
        raise OSError(f"could not move {source} to {target}")
    return True


def written(frame: DataFrame, purpose: str) -> DataFrame:
    """The frame written once to the shared working folder and read back.

    Later steps then start from the files instead of from the whole lineage,
    also after executors are lost.
    """
    path = new_work_dir(frame.sparkSession, purpose)
    frame.write.option("compression", "zstd").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def state_partitions(spark: SparkSession, n: int | None = None):
    """Start streaming queries inside this block with ``n`` state partitions.

    A stateful streaming query fixes its number of state partitions from
    ``spark.sql.shuffle.partitions`` at its first start and keeps it in its
    checkpoint, so choose ``n`` for the state that the query will hold. Without
    ``n`` the session's own setting holds. Only in local mode, and only if
    nobody set it, the core count replaces Spark's default of 200, which would
    be mere overhead on one machine. The setting is restored on exit.
    """
    key = "spark.sql.shuffle.partitions"
    if n is None and key not in spark.conf.getAll and spark.conf.get("spark.master", "").startswith("local"):
        n = session_cores(spark)
    previous = spark.conf.get(key)
    if n:
        spark.conf.set(key, str(n))
    try:
        yield
    finally:
        if n:
            spark.conf.set(key, previous)
