"""Folder and metadata file helpers for any Hadoop-compatible file system."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Folders created by this process. Only these are ever deleted.
_owned_folders: set[str] = set()


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute URI, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def ensure_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def create_owned_folder(spark: SparkSession, path: str) -> str:
    """Create a new folder that :func:`remove_owned_folder` can delete, and return its path."""
    if exists(spark, path):
        raise FileExistsError(path)
    ensure_folder(spark, path)
    _owned_folders.add(path)
    return path


def remove_owned_folder(spark: SparkSession, path: str) -> bool:
    """Delete a folder if this process created it with :func:`create_owned_folder`.

    Returns whether the folder was deleted.
    """
    if path not in _owned_folders:
        return False
    _owned_folders.remove(path)
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.cancelDeleteOnExit(hadoop_path)
    return fs.delete(hadoop_path, True)


@contextmanager
def released_on_failure(spark: SparkSession, path: str) -> Iterator[None]:
    """Clean up ``path`` with :func:`remove_owned_folder` if the ``with`` block raises."""
    try:
        yield
    except Exception:
        remove_owned_folder(spark, path)
        raise


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under ``folder``."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names directly under ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [entry.getPath().getName() for entry in fs.listStatus(hadoop_path)]


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small text file, by default an empty marker file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a new text file by writing a temporary file and renaming it."""
    write_text(spark, f"{path}.draft", text)
    fs, temp_path = _get_fs_and_path(spark, f"{path}.draft")
    if not fs.rename(temp_path, _get_fs_and_path(spark, path)[1]):
        raise OSError(f"{path} could not be written.")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a file written by :func:`write_text`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def get_shared_folder(spark: SparkSession) -> str:
    """Return ``spark.checkpoint.dir``, the folder all executors share for intermediate results.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="stakewatch-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a scratch folder under the shared folder. It is deleted when the application exits."""
    path = create_owned_folder(
        spark, f"{get_shared_folder(spark)}/stakewatch-{uuid.uuid4().hex}"
    )
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    return path
