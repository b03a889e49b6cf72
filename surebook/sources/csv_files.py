"""CSV reading and writing with lossless round trips.

Nulls are written as empty fields and empty strings as ``""``. Whitespace padding, quotes, backslashes, line breaks
and microseconds are all preserved, unlike with Spark's default options.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from surebook.sources.stores import PathTable

# Without charToEscapeQuoteEscaping, the reader treats NUL as an escape character and drops it.
_QUOTE_OPTIONS = {"quote": '"', "escape": '"', "charToEscapeQuoteEscaping": '"'}

_CSV_OPTIONS = {
    **_QUOTE_OPTIONS,
    "header": "true",
    "lineSep": "\n",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Limit file size because multiline CSV is not splittable: each file is read by a single task.
_RECORDS_PER_FILE = 1_000_000


def write_csv(rows: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> None:
    """Export ``rows`` as CSV files with headers. Once complete, they replace any earlier export to ``folder``."""
    writer = rows.write.options(**_CSV_OPTIONS, maxRecordsPerFile=_RECORDS_PER_FILE)
    with PathTable(folder).replacement(rows.sparkSession) as staging:
        writer.save(staging.path, "csv", partitionBy=list(partition_by))


def read_exported_csv(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read CSV files written by ``write_csv``."""
    # The reader maps unquoted empty fields to the nullValue sentinel, and the sentinel to null. A random
    # sentinel matches no real value, so neither "" nor any other string is mistaken for null.
    return spark.read.options(
        **_CSV_OPTIONS, multiLine=True, nullValue=uuid.uuid4().hex
    ).csv(folder, schema)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    multi_line: bool = False,
    infer_types: bool = True,
) -> DataFrame:
    """Read external CSV files with headers, treating every empty field as null.

    Without a schema, types are inferred in an extra pass, or left as strings if ``infer_types`` is false.
    ``multi_line`` allows line breaks in quoted fields but makes the files non-splittable.
    """
    reader = spark.read.options(**_QUOTE_OPTIONS, header=True, multiLine=multi_line)
    return reader.csv(path, schema, inferSchema=infer_types)
