"""Shared scratch storage that is accessible to all executors and survives executor loss."""

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from surebook.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may fall back to its own."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="surebook-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared folder."""
    return f"{get_shared_folder(spark)}/surebook/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so that it survives executor loss."""
    folder = get_shared_folder(df.sparkSession)
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and read it back. The table is deleted when the application exits.

    Use this to truncate lineage inside a loop. A checkpoint keeps its plan's size estimate, and joins multiply
    estimates until planning stalls. A table's estimate is simply the size of its files.
    """
    folder = new_scratch_path(df.sparkSession, "scratch")
    df.write.parquet(folder)
    files.remove_at_exit(df.sparkSession, folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
