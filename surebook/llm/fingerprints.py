"""Bottom-k fingerprints of documents (Broder, 1997), in built-in functions only.

A sketch is the sorted array of the k least hashes of a text's distinct word shingles. It is a uniform sample of them
that every text draws alike, so two sketches can be compared, and the sketches of parts can be merged into that of
the whole. A sketch with fewer than k hashes is complete, and estimates from complete sketches are exact.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    explode_outer,
    get,
    greatest,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    row_number,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from surebook.functions.arrays import evaluate_once
from surebook.functions.quoting import identifier

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_MAX_HASH = 2**63 - 1


@dataclass(frozen=True)
class BottomK:
    """Sketches of ``size`` hashes. A resemblance has a standard error of at most 0.5 / sqrt(size)."""

    size: int = 128
    shingle_words: int = 5

    def sketch(self, text: Column) -> Column:
        """The sketch of a whole text, whatever its case and spacing.

        A text shorter than a shingle is one shingle. A null or wordless text has the empty sketch.
        """

        def shingles(words: Column) -> Column:
            starts = sequence(
                lit(0), greatest(F.size(words) - self.shingle_words, lit(0))
            )

            def hashed(start: Column) -> Column:
                shingle = (
                    get(words, start + offset) for offset in range(self.shingle_words)
                )
                return shiftrightunsigned(xxhash64(*shingle), 1)

            return when(F.size(words) > 0, transform(starts, hashed)).otherwise(array())

        words = regexp_extract_all(lower(text), lit(_WORD_PATTERN), 0)
        return self._least(
            evaluate_once(transform(words, lambda word: xxhash64(word)), shingles)
        )

    def fingerprint(self, docs: DataFrame) -> DataFrame:
        """Add each row's ``sketch`` and its estimated number of ``distinct_shingles``.

        They replace any columns of those names. Every row stays, and equal texts get equal sketches.
        """
        sketched = docs.withColumn("sketch", self.sketch(col("text")))
        return sketched.withColumn(
            "distinct_shingles", self.distinct_count(col("sketch"))
        )

    def merge(self, *sketches: Column) -> Column:
        """The sketch of the union of the parts' shingles.

        For the sketch of their concatenation, let consecutive parts overlap by ``shingle_words - 1`` words.
        """
        return self._least(concat(*sketches))

    def merge_by(self, parts: DataFrame, key: Sequence[str]) -> DataFrame:
        """One merged ``sketch`` per key, such as a book's from its chapters. A null key is a key like any other.

        Each task passes on only its own least hashes of a key, so a key may have any number of parts.
        """
        hashes = parts.select(
            struct(*map(identifier, key)).alias("key"),
            explode_outer("sketch").alias("hash"),
        )
        rank = row_number().over(
            Window.partitionBy("key").orderBy(asc_nulls_last("hash"))
        )
        least = (
            hashes.distinct().withColumn("rank", rank).filter(col("rank") <= self.size)
        )
        return (
            least.groupBy("key")
            .agg(sort_array(collect_list("hash")).alias("sketch"))
            .select("key.*", "sketch")
        )

    def distinct_count(self, sketch: Column) -> Column:
        """An unbiased estimate of the number of distinct shingles."""

        def estimate(hashes: Column) -> Column:
            from_density = (self.size - 1) / ((self._horizon(hashes) + 1.0) / 2.0**63)
            return when(
                F.size(hashes) < self.size, F.size(hashes).cast("double")
            ).otherwise(from_density)

        return evaluate_once(sketch, estimate)

    def resemblance(self, first: Column, second: Column) -> Column:
        """The estimated Jaccard similarity of two texts' shingles; 1 if neither has any."""
        return self._compare(
            first,
            second,
            lambda a, b, both: coalesce(try_divide(both, a + b - both), lit(1.0)),
        )

    def containment(self, part: Column, whole: Column) -> Column:
        """The estimated share of ``part``'s shingles that ``whole`` has too.

        It is null without evidence: if ``part`` is empty, or so much smaller that none of it falls in the sample.
        """
        return self._compare(part, whole, lambda a, _, both: try_divide(both, a))

    def _least(self, hashes: Column) -> Column:
        return F.slice(sort_array(array_distinct(hashes)), 1, self.size)

    def _horizon(self, sketch: Column) -> Column:
        """The hash up to which a sketch is known to hold everything."""
        return coalesce(get(sketch, self.size - 1), lit(_MAX_HASH))

    def _compare(
        self,
        first: Column,
        second: Column,
        ratio: Callable[[Column, Column, Column], Column],
    ) -> Column:
        """``ratio`` of the numbers of hashes in the first, the second and both, within the range that both cover."""

        def within(pair: Column, horizon: Column) -> Column:
            counts = (
                F.size(F.filter(pair[side], lambda value: value <= horizon))
                for side in (0, 1)
            )
            return evaluate_once(
                F.size(array_intersect(pair[0], pair[1])),
                lambda both: ratio(*counts, both),
            )

        def compare(pair: Column) -> Column:
            return evaluate_once(
                F.least(self._horizon(pair[0]), self._horizon(pair[1])),
                lambda horizon: within(pair, horizon),
            )

        return evaluate_once(array(first, second), compare)


def to_hex(sketch: Column) -> Column:
    """A sketch as text, 16 hexadecimal digits per hash."""
    return array_join(transform(sketch, lambda value: lpad(F.hex(value), 16, "0")), "")


def from_hex(text: Column) -> Column:
    """The sketch that ``to_hex`` wrote."""
    digits = regexp_extract_all(text, lit(".{16}"), 0)
    return transform(digits, lambda value: conv(value, 16, 10).cast("bigint"))
