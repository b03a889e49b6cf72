"""File system operations that Spark's readers and writers do not provide.

These use the Hadoop FileSystem API, so they work on any storage Spark can write to.
"""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path. A catalog would resolve a relative path against its warehouse directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def check_replaceable(spark: SparkSession, folder: str) -> None:
    """Raise unless the folder is new or contains only Spark output, to avoid overwriting a mistyped path."""
    if exists(spark, f"{folder}/_SUCCESS"):
        return
    for name in list_folder(spark, folder):
        if not name.startswith(("part-", ".part-", "_", "._")) and "=" not in name:
            raise FileExistsError(
                f"Refusing to replace {folder}: {name} was not written by Spark."
            )


def rename(spark: SparkSession, source_path: str, target_path: str) -> None:
    """Rename a file or folder. The target path must not already exist."""
    (fs, source), (_, target) = _get_fs_and_path(spark, source_path), _get_fs_and_path(
        spark, target_path
    )
    if fs.exists(target) or not fs.rename(source, target):
        raise OSError(f"Could not rename {source_path} to {target_path}.")


def remove_at_exit(spark: SparkSession, scratch_folder: str) -> None:
    """Mark a scratch folder created by this application for deletion on exit."""
    fs, hadoop_path = _get_fs_and_path(spark, scratch_folder)
    fs.deleteOnExit(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file and its parent folders, unless it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)
