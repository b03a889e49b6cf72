"""Finding keys, tokens and passwords, in built-in functions only.

A generous pattern proposes every long token and every assigned value. Most are long words, identifiers, checksums or
placeholders, and a random forest that was trained on reviewed findings tells those from secrets. Scanning is a
projection: it needs no shuffle.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    inline,
    left,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    right,
    size,
    struct,
    transform,
)

from surebook.functions.quoting import identifier
from surebook.llm.forest import Forest
from surebook.llm.sampling import bounded_sample
from surebook.llm.spans import CONTEXT_CHARACTERS, mask_spans, find_matches_with_context
from surebook.sources.workspace import materialize

_ASSIGNED_VALUE = r"""(?<=[=:] ?["']?)[^\s"'=:/][^\s"']{7,}+"""
_LONG_TOKEN = r"[A-Za-z0-9_+/-]{16,}+(?:\.[A-Za-z0-9_-]{10,}+){0,2}={0,2}"
CANDIDATE_PATTERN = rf"(?<![A-Za-z0-9_+/-])(?:{_ASSIGNED_VALUE}|{_LONG_TOKEN})"

# Words that stand near credentials, words that stand near harmless random strings, and words of placeholders.
SECRET_WORDS = "access api auth bearer credential key passwd password private pwd secret token".split()
HARMLESS_WORDS = "build checksum commit digest etag hash id integrity md5 revision sha sha1 sha256 uuid version".split()
PLACEHOLDER_WORDS = "change default dummy example fake here insert placeholder replace sample test todo your".split()
# Paths of tests and documentation, of configuration, and of generated files.
_PATH_PATTERNS = (
    r"test|spec|fixture|example|sample|docs?/|readme|\.md\z",
    r"\.env|config|settings|secret|credential|deploy|\.(ini|properties|pem|ya?ml)\z",
    r"lock|\.sum\z|\.min\.|vendor/|node_modules/",
)


@dataclass(frozen=True)
class SecretScanner:
    """A forest, and the dictionary against which its features were measured."""

    forest: Forest
    dictionary: Sequence[str]

    def scan(
        self, docs: DataFrame, path_column: str | None = None, threshold: float = 0.5
    ) -> DataFrame:
        """One row per candidate: ``doc_id``, ``start`` and ``end`` in code points, ``score`` and ``is_secret``.

        The values themselves are left out, so the result is safe to store. A null or empty text has no candidates,
        and a null path is an empty one. A repeated row is reported as often as it occurs. A score exactly at the
        threshold counts as a secret. Other columns are ignored, and an empty table gives no rows.
        """
        found = docs.select("doc_id", inline(self._findings(path_column)))
        return found.select(
            "doc_id",
            "start",
            "end",
            "score",
            (col("score") >= threshold).alias("is_secret"),
        )

    def redact(
        self, docs: DataFrame, path_column: str | None = None, threshold: float = 0.5
    ) -> DataFrame:
        """Replace each secret in ``text`` by ``[SECRET]``. A text without any stays as it is."""
        secrets = F.filter(
            self._findings(path_column), lambda finding: finding["score"] >= threshold
        )
        return docs.withColumn("text", mask_spans(col("text"), secrets))

    def _findings(self, path_column: str | None) -> Column:
        path = col(identifier(path_column)) if path_column else lit("")

        def scored(match: Column) -> Column:
            score = self.forest.probability(features(match, path, self.dictionary))
            bounds = (match[name].alias(name) for name in ("start", "end"))
            return struct(*bounds, lit("secret").alias("kind"), score.alias("score"))

        return transform(
            find_matches_with_context(col("text"), CANDIDATE_PATTERN), scored
        )


def train_scanner(
    findings: DataFrame,
    words: Sequence[str] = (),
    sample_rows: int = 5000,
    trees: int = 32,
    depth: int = 8,
) -> SecretScanner:
    """Learn from reviewed findings: a ``value``, the text ``before`` and ``after`` it, its ``path`` and ``is_secret``.

    Up to ``sample_rows`` different findings of each class are used. Those without a value or a verdict are ignored,
    and with none left, every candidate counts as a secret. ``words`` extend the dictionary; see ``common_words``.
    """
    dictionary = sorted(
        {*SECRET_WORDS, *PLACEHOLDER_WORDS, *(word.lower() for word in words)}
    )
    reviewed = findings.filter("value != '' AND is_secret IS NOT NULL").select(
        struct("value", "before", "after", "path").alias("finding"),
        col("is_secret").cast("boolean").alias("label"),
    )
    finding = col("finding")
    sample = bounded_sample(reviewed, finding, sample_rows, ["label"])
    measured = sample.select(
        features(finding, finding["path"], dictionary).alias("features"), "label"
    )
    # The bootstrap follows the order of the rows. As one sorted file, the bounded sample always gives the same forest.
    rows = materialize(
        measured.repartition(1).sortWithinPartitions("features", "label")
    )
    return SecretScanner(
        Forest.constant(1.0) if rows.isEmpty() else Forest.train(rows, trees, depth),
        dictionary,
    )


def get_most_common_words(docs: DataFrame, count: int = 3000) -> list[str]:
    """A dictionary for the corpus's own languages: the ``count`` commonest words of 3 to 12 letters in all texts."""
    words = regexp_extract_all("text", lit(r"(?<!\S)[a-z]{3,12}+(?![^\s.,])"), 0)
    counted = docs.select(explode(words).alias("word")).groupBy("word").count()
    return [
        row["word"]
        for row in counted.orderBy(desc("count"), "word").limit(count).collect()
    ]


def features(finding: Column, path: Column, dictionary: Sequence[str]) -> Column:
    """Length, character transitions, dictionary coverage, path and neighbouring words, as an array of doubles."""
    value = finding["value"]
    length = F.length(finding["value"])
    reach = lit(CONTEXT_CHARACTERS)
    before = lower(right(coalesce(finding["before"], lit("")), reach))
    after = lower(left(coalesce(finding["after"], lit("")), reach))
    runs = regexp_count(value, lit("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+"))
    steps = regexp_extract_all(value, lit("(?=(..))"), 1)
    measures = [
        length,
        (runs - 1) / length,
        size(array_distinct(steps)) / length,
        *(
            regexp_count(value, lit(kind)) / length
            for kind in ("[0-9]", "[A-Z]", "[^A-Za-z0-9]")
        ),
        1
        - F.length(regexp_replace(lower(value), build_trie_regex(dictionary), ""))
        / length,
        *(
            lower(coalesce(path.cast("string"), lit(""))).rlike(kind)
            for kind in _PATH_PATTERNS
        ),
        before.rlike(r"""[=:] ?["']?\z"""),
        *(
            before.rlike(rf"{build_trie_regex(cues)}[^a-z0-9]{{0,5}}\z")
            for cues in (SECRET_WORDS, HARMLESS_WORDS)
        ),
        *(
            concat_ws(" ", before, after).rlike(
                rf"(?<![a-z]){build_trie_regex(cues)}(?![a-z])"
            )
            for cues in (SECRET_WORDS, HARMLESS_WORDS, PLACEHOLDER_WORDS)
        ),
    ]
    return array(*(measure.cast("double") for measure in measures))


def build_trie_regex(words: Sequence[str]) -> str:
    """A pattern for the longest of the words that fits. It shares their beginnings, so its cost hardly grows."""
    branches = [
        re.escape(first) + build_trie_regex([word[1:] for word in group])
        for first, group in groupby(
            sorted(filter(None, words)), key=lambda word: word[0]
        )
    ]
    return f"(?:{'|'.join(branches)}){'?' if '' in words else ''}" if branches else ""
