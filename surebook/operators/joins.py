"""Joins that broadcast based on measured size and handle skew when a broadcast is not possible."""

import re
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, explode, expr, lit, pmod, sequence, when
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from surebook.functions.quoting import identifier, is_in
from surebook.operators.skew import compute_range_bounds, key_hash, row_salt

_VARIABLE_WIDTH = StringType | BinaryType | ArrayType | MapType | StructType
# The size measure_size_bytes reports for the narrowest row: a single fixed-width column.
_MIN_ROW_BYTES = 16


def measure_size_bytes(table: DataFrame) -> int:
    """Scan a table and return its in-memory size in bytes. The result is 0 only if the table is empty."""
    length_exprs = [
        f"ifnull(octet_length(string({identifier(field.name)})), 0)"
        for field in table.schema
        if isinstance(field.dataType, _VARIABLE_WIDTH)
    ]
    row_bytes = " + ".join([f"{8 * (len(table.columns) + 1)}L", *length_exprs])
    return table.selectExpr(f"ifnull(sum({row_bytes}), 0)").collect()[0][0]


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes, which is negative if broadcasting is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether a table's measured size is within the session's broadcast threshold."""
    return measure_size_bytes(table) <= get_broadcast_threshold(table.sparkSession)


def build_key_set(
    df: DataFrame, key: list[str], row_count: int | None = None
) -> DataFrame:
    """Select the join keys for the right side of a semi- or anti-join: broadcast if small, otherwise deduplicated.

    The size scan is skipped if a known ``row_count`` already rules out a broadcast.
    """
    keys_df = df.select(*key)
    may_fit = (
        row_count is None
        or row_count * _MIN_ROW_BYTES <= get_broadcast_threshold(df.sparkSession)
    )
    return (
        broadcast(keys_df)
        if may_fit and fits_broadcast(keys_df)
        else keys_df.distinct()
    )


def find_new_rows(
    incoming_df: DataFrame, existing_df: DataFrame, key: str
) -> DataFrame:
    """Return the distinct incoming rows whose ``key`` is not in ``existing_df``.

    An anti-join can only broadcast its right side. For a small input, ``existing_df`` is therefore first
    filtered to the incoming keys, so it is scanned but never shuffled.
    """
    incoming_keys = incoming_df.select(key)
    existing_keys = existing_df.select(key)
    if fits_broadcast(incoming_keys):
        existing_keys = broadcast(
            existing_keys.join(broadcast(incoming_keys), key, "left_semi").distinct()
        )
    return (
        incoming_df.distinct()
        .join(existing_keys, key, "left_anti")
        .select(*incoming_df.columns)
    )


class Lookup:
    """A lookup table with one row per key, for joining to DataFrames whose join keys may be skewed.

    The table is broadcast if its measured size is small enough. Otherwise it is shuffled: each hot key is salted
    in proportion to its row count, and its lookup row is replicated for every salt value. Adaptive query execution
    (AQE) cannot be relied on for this, as it does not split a join that reads directly from an aggregate.

    The table is read once to measure it and once per join, so checkpoint it if it is expensive to compute.
    """

    def __init__(self, table: DataFrame, key: list[str], match_nulls: bool = False):
        self._table = table
        self._key = key
        self._match_nulls = match_nulls
        size_bytes = measure_size_bytes(table)
        self.is_empty = size_bytes == 0
        self.is_broadcast = size_bytes <= get_broadcast_threshold(table.sparkSession)

    def join(
        self, df: DataFrame, how: str = "left", like: DataFrame | None = None
    ) -> DataFrame:
        """Join ``df`` to the lookup table on its key columns; ``how`` is left, inner, left_semi or left_anti.

        Hot keys are detected by sampling ``df`` or, if given, ``like``, a cheaper DataFrame with the same keys.
        """
        if self.is_broadcast:
            return join_on(
                df, broadcast(self._table), self._key, how, self._match_nulls
            )
        num_salts = self._salts(df if like is None else like)
        salt = when(num_salts > 1, pmod(row_salt(df), num_salts)).otherwise(0)
        salted_df = df.withColumn("_salt", salt.cast("int"))
        replicated_df = self._table.withColumn(
            "_salt", explode(sequence(lit(0), num_salts - 1))
        )
        # Force a sort-merge join; otherwise Spark would use the table's compressed size and might broadcast it.
        lookup_df = replicated_df.hint("merge")
        return join_on(
            salted_df, lookup_df, [*self._key, "_salt"], how, self._match_nulls
        ).drop("_salt")

    def _salts(self, df: DataFrame) -> Column:
        """Return each key's salt count, one per slice it spans. The fixed slice count bounds the number of hot keys."""
        hash_expr = key_hash(self._key)
        bound_counts = Counter(
            bound[0] for bound in compute_range_bounds(df.selectExpr(hash_expr))
        )
        hot_key_salts = {
            hash_value: count + 1
            for hash_value, count in bound_counts.most_common()
            if count > 1
        }
        if not hot_key_salts:
            return lit(1)
        # Map lookups are linear scans, so list the hottest keys first and skip other keys with a set membership test.
        map_entries = ", ".join(
            f"{hash_value}L, {count}" for hash_value, count in hot_key_salts.items()
        )
        return expr(
            f"if({is_in(hash_expr, hot_key_salts)}, map({map_entries})[{hash_expr}], 1)"
        )


def join_on(
    left: DataFrame, right: DataFrame, key: list[str], how: str, match_nulls: bool
) -> DataFrame:
    """Equi-join on ``key``, keeping the left key columns in place. ``match_nulls`` enables null-safe equality."""
    right_aliases = {name: f"_right_{name}" for name in key}
    operator = "<=>" if match_nulls else "="
    condition = " AND ".join(
        f"{identifier(a)} {operator} {identifier(b)}" for a, b in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), expr(condition), how
    ).drop(*right_aliases.values())
