"""Join text values to the search terms they contain, without a cross join."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, length

from surebook.operators.joins import Lookup
from surebook.operators.skew import sample_for_skew
from surebook.sources.workspace import checkpoint


def join_on_substring(
    df: DataFrame, text_col: str, terms_df: DataFrame, term_col: str
) -> DataFrame:
    """Return each row once per distinct, non-empty ``term_col`` value contained in its ``text_col``.

    Each text is exploded into character n-grams of every term length, which are joined to the terms by hash.
    The cost scales with the amount of text and the number of distinct term lengths, not the number of terms.
    ``df`` is also sampled to detect frequent n-grams, so materialize it if it is expensive to compute.
    """
    distinct_terms_df = checkpoint(
        terms_df.filter(f"{term_col} != ''").select(term_col).distinct()
    )
    term_lengths = distinct_terms_df.select(collect_set(length(term_col))).scalar()

    def explode_ngrams(texts_df: DataFrame) -> DataFrame:
        return (
            texts_df.withColumn("_lengths", term_lengths)
            .selectExpr(*df.columns, "explode(_lengths) AS _length")
            .filter(f"_length <= length({text_col})")
            .selectExpr(
                "*", f"explode(sequence(1, length({text_col}) - _length + 1)) AS _start"
            )
            .selectExpr(
                "*", f"xxhash64(substring({text_col}, _start, _length)) AS _piece"
            )
        )

    hashed_terms_df = distinct_terms_df.selectExpr(
        term_col, f"xxhash64({term_col}) AS _piece"
    )
    # Keeping only a term's first occurrence removes both duplicate matches and hash collisions.
    return (
        Lookup(hashed_terms_df, ["_piece"])
        .join(explode_ngrams(df), "inner", like=explode_ngrams(sample_for_skew(df)))
        .filter(
            f"length({term_col}) = _length AND instr({text_col}, {term_col}) = _start"
        )
        .select(*df.columns, term_col)
    )
