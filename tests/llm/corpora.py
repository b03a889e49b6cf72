"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Syllables for three synthetic languages.
SYLLABLES = {
    "ta": "ta ke mi no ru sa ki yo ha ne".split(),
    "ul": "ulm sch ber gen ach ein ung tz ör äu".split(),
    "zo": "zo qué ña rio les dad ón cia ver il".split(),
}

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = [
    *"row row_key record key node root first count size ticket stratum result signature spans epoch position".split(),
    *"score scores sketch content metadata host path rule verdict lang_pred pii_spans target weight".split(),
    *("_hash", "_salt", "a.b c"),
]


def words(rng: random.Random, num_words: int, language: str = "ta") -> list[str]:
    """Generate random words in a synthetic language."""
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def generate_text(rng: random.Random, num_words: int, language: str = "ta") -> str:
    """Generate a string of ``num_words`` space-separated random words."""
    return " ".join(words(rng, num_words, language))


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words in ``text`` with newly generated ones."""
    tokens = text.split()
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = generate_text(rng, 3).replace(" ", "")
    return " ".join(tokens)


def create_corpus(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    return create_df(spark, DOCUMENT_SCHEMA, list(rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns with conflicting names, plus a map column, which Spark can neither hash nor compare."""
    extra_cols = [lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    return df.select("*", *extra_cols, create_map(lit("k"), lit(1)).alias("tags"))
