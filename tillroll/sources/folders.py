"""Directory operations on any Hadoop-compatible file system, and the cluster's shared working directory.

A directory being replaced is moved to a backup location so that it can be rolled back. Only `CheckpointChain`
deletes data, and only tables that it wrote itself.
"""

import hashlib
import tempfile
import uuid
from collections.abc import Sequence
from datetime import UTC, datetime

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Parquet readers skip names that start with an underscore.
BACKUP_FOLDER = "_previous"
# Up to this many files, per-file JVM calls from the driver are faster than a Spark job.
MAX_FILES_WITHOUT_JOB = 32


def join_path(folder: str, *names: str) -> str:
    """Join `folder` and `names` into a slash-separated path."""
    return "/".join([str(folder).rstrip("/"), *names])


def generate_unique_name(prefix: str) -> str:
    """Generate a name that is unique across runs and sorts by timestamp."""
    return f"{prefix}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and fully qualified Path for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    file_system = hadoop_path.getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    )
    return file_system, file_system.makeQualified(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so that it resolves identically on every node."""
    return _resolve_hadoop_path(spark, path)[1].toString()


def sibling_path(spark: SparkSession, path: str, *folders: str) -> str:
    """Insert `folders` before the last path component: `a/b` with `_x` becomes `a/_x/b`."""
    _, hadoop_path = _resolve_hadoop_path(spark, path)
    return join_path(
        hadoop_path.getParent().toString(), *folders, hadoop_path.getName()
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def list_data_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the `path`, `length` and `modificationTime` of the files visible to Spark readers."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(str(folder))
        .drop("content")
    )


def fingerprint(spark: SparkSession, path: str) -> str:
    """Hash the path, length and modification time of a table's files for change detection."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        raise FileNotFoundError(f"{path} doesn't exist")
    statuses = file_system.listStatus(hadoop_path)
    if len(statuses) <= MAX_FILES_WITHOUT_JOB and all(
        status.isFile() for status in statuses
    ):
        files = sorted(
            (status.getPath().getName(), status.getLen(), status.getModificationTime())
            for status in statuses
        )
        summary = [file for file in files if not file[0].startswith(("_", "."))]
    else:
        summary = (
            list_data_files(spark, path)
            .agg(F.bit_xor(F.xxhash64("path", "length", "modificationTime")))
            .first()[0]
        )
    return hashlib.sha256(repr((hadoop_path.toString(), summary)).encode()).hexdigest()


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


def _glob(spark: SparkSession, folder: str, pattern: str) -> Sequence[JavaObject]:
    """Return the FileStatus of each matching path, sorted by name. Elements are fetched lazily from the JVM."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, join_path(folder, pattern))
    return file_system.globStatus(hadoop_path) or []


def list_matching(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted names in the directory that match a glob pattern."""
    return [status.getPath().getName() for status in _glob(spark, folder, pattern)]


def get_last_matching(spark: SparkSession, folder: str, pattern: str) -> str | None:
    """Return the last matching name in sort order, or None, without fetching the others from the JVM."""
    statuses = _glob(spark, folder, pattern)
    return statuses[-1].getPath().getName() if statuses else None


def count_matching(spark: SparkSession, folder: str, pattern: str) -> int:
    """Count the names that match a glob pattern without fetching them from the JVM."""
    return len(_glob(spark, folder, pattern))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a directory to `target`, which must not already exist."""
    file_system, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    if file_system.exists(target_path):
        raise FileExistsError(target)
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def move_to_backup(spark: SparkSession, path: str) -> None:
    """Move the path, if it exists, to a timestamped backup under the sibling `_previous` directory."""
    if exists(spark, path):
        move(
            spark,
            path,
            sibling_path(spark, path, BACKUP_FOLDER, generate_unique_name("until")),
        )


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-"))
    return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return join_path(
        get_shared_folder(spark), "tillroll", generate_unique_name(purpose)
    )


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write a DataFrame to Parquet in the shared directory and read it back, so that it survives executor loss.

    Like a checkpoint, this truncates the lineage. Unlike one, the output is columnar and has accurate size statistics,
    so later joins broadcast it only when it is actually small. `compression` defaults to the session's codec.
    """
    return _materialize_at(
        new_work_folder(rows.sparkSession, "step"), rows, compression
    )


class CheckpointChain:
    """Rolling checkpoints for iterative jobs. Each replaces the previous one, so at most two are stored at a time."""

    def __init__(self) -> None:
        self._latest: str | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows`, then delete the previous checkpoint, which must not be read again.

        If the write fails, the previous checkpoint is kept and the step can be retried.
        """
        path = new_work_folder(rows.sparkSession, "step")
        checkpoint = _materialize_at(path, rows)
        previous_path, self._latest = self._latest, path
        if previous_path is not None:
            file_system, hadoop_path = _resolve_hadoop_path(
                rows.sparkSession, previous_path
            )
            file_system.delete(hadoop_path, True)
        return checkpoint


def _materialize_at(
    path: str, rows: DataFrame, compression: str | None = None
) -> DataFrame:
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
