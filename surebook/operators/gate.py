"""A data quality gate that validates every row against a list of rules without dropping any.

Conditions are Spark SQL strings, so a rule set is plain data that can be declared without a SparkSession. A rule
fires only where its condition is true; a null condition does not fire. Validation is a single projection.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, expr

from surebook.functions.quoting import Scalar, identifier, is_in, sql_literal
from surebook.operators.changes import Correction

PASS = "PASS"
DEGRADED = "DEGRADED"
BLOCKED = "BLOCKED"
# Ordered from worst to best, which is also alphabetical order.
STATUSES = (BLOCKED, DEGRADED, PASS)

REASON_SEPARATOR = ";"


@dataclass(frozen=True)
class Rule:
    """Flags rows matching ``condition`` with ``message``. Any severity other than BLOCKED marks them DEGRADED."""

    severity: str
    condition: str
    message: str

    @property
    def fires(self) -> str:
        """A null-safe SQL predicate that is true where the rule fires and false otherwise."""
        return f"(({self.condition}) IS TRUE)"


def is_null(column: str) -> str:
    """Return a SQL condition matching null values."""
    return f"{identifier(column)} IS NULL"


def is_not_positive(column: str) -> str:
    """Return a SQL condition matching values less than or equal to zero."""
    return f"{identifier(column)} <= 0"


def is_out_of_range(column: str, min_value: Scalar, max_value: Scalar) -> str:
    """Return a SQL condition matching values outside the inclusive bounds. None means unbounded."""
    return f"{identifier(column)} < {sql_literal(min_value)} OR {identifier(column)} > {sql_literal(max_value)}"


def is_not_in(column: str, allowed: Iterable[Scalar]) -> str:
    """Return a SQL condition matching non-null values that are not in ``allowed``."""
    return f"{identifier(column)} IS NOT NULL AND NOT ({is_in(identifier(column), allowed)})"


@dataclass(frozen=True)
class Standardiser:
    """Adds ``<column>_standardised``, which maps known spelling variants to their canonical value.

    ``spellings`` lists the variants per canonical value. Matching ignores case but not padding; unknown values are kept.
    """

    column: str
    spellings: Mapping[str, Sequence[str]]
    description: str

    @property
    def output(self) -> str:
        """The name of the output column."""
        return f"{self.column}_standardised"

    @property
    def changed(self) -> str:
        """A SQL condition matching values changed by standardisation."""
        return f"{identifier(self.column)} != {identifier(self.output)}"

    @property
    def expression(self) -> str:
        """The SQL expression for the standardised value. Canonical values skip regex matching."""
        value = identifier(self.column)
        cases = [f"WHEN {is_in(value, self.spellings)} THEN {value}"]
        for canonical, variants in self.spellings.items():
            pattern = "(?iu)" + "|".join(rf"\A\Q{variant}\E\z" for variant in variants)
            cases.append(
                f"WHEN {value} RLIKE {sql_literal(pattern)} THEN {sql_literal(canonical)}"
            )
        return f"CASE {' '.join(cases)} ELSE {value} END"


@dataclass(frozen=True)
class QualityGate:
    """Validation rules, in reporting order, and the standardisers whose output they may reference."""

    rules: Sequence[Rule]
    standardisers: Sequence[Standardiser] = ()

    def standardise(self, df: DataFrame) -> DataFrame:
        """Add the standardised columns."""
        return df.withColumns(
            {spec.output: expr(spec.expression) for spec in self.standardisers}
        )

    def grade(self, df: DataFrame) -> DataFrame:
        """Add the standardised columns, ``dq_reason`` and ``dq_status``."""
        return self.standardise(df).withColumns(
            {"dq_reason": self.reasons(), "dq_status": self.status()}
        )

    def violations(self, df: DataFrame, rule: Rule) -> DataFrame:
        """Return the graded rows that violate ``rule``, for review by a data steward."""
        return self.grade(df).filter(rule.condition)

    def reasons(self) -> Column:
        """Concatenate the messages of all fired rules in rule order. The result is empty if none fired."""
        messages = [
            f"if({rule.condition}, {sql_literal(rule.message)}, NULL)"
            for rule in self.rules
        ]
        return concat_ws(REASON_SEPARATOR, *map(expr, messages))

    def status(self) -> Column:
        """Return BLOCKED if a blocking rule fired, DEGRADED if only other rules fired, and PASS otherwise."""
        blocked = self._any_fires(blocking=True)
        degraded = self._any_fires(blocking=False)
        return expr(
            f"CASE WHEN {blocked} THEN '{BLOCKED}' WHEN {degraded} THEN '{DEGRADED}' ELSE '{PASS}' END"
        )

    def admits(self) -> Column:
        """Return true where no blocking rule fires. Only the columns referenced by blocking rules are read."""
        return expr(f"NOT {self._any_fires(blocking=True)}")

    def fired_count(self) -> Column:
        """Count the rules that fire on each row."""
        return expr(
            _combine_balanced(
                [f"int({rule.fires})" for rule in self.rules] or ["0"], "+"
            )
        )

    def corrections(self) -> list[Correction]:
        """Return the value corrections this gate applies, for the audit log."""
        return [
            Correction(spec.column, spec.expression, spec.description)
            for spec in self.standardisers
        ]

    def _any_fires(self, blocking: bool) -> str:
        conditions = [
            rule.fires for rule in self.rules if (rule.severity == BLOCKED) == blocking
        ]
        return _combine_balanced(conditions or ["false"], "OR")


def _combine_balanced(exprs: Sequence[str], operator: str) -> str:
    """Combine expressions as a balanced tree, since a flat chain of hundreds overflows the analyser's stack."""
    if len(exprs) == 1:
        return exprs[0]
    middle = len(exprs) // 2
    return f"({_combine_balanced(exprs[:middle], operator)} {operator} {_combine_balanced(exprs[middle:], operator)})"


def filter_unblocked(graded_df: DataFrame) -> DataFrame:
    """Return the rows whose ``dq_status`` is not BLOCKED."""
    return graded_df.filter(f"dq_status != '{BLOCKED}'")


def status_counts() -> list[Column]:
    """Return aggregate expressions that count rows by status as ``passed``, ``degraded`` and ``blocked``."""
    aliases = {PASS: "passed", DEGRADED: "degraded", BLOCKED: "blocked"}
    return [
        expr(f"count_if(dq_status = '{status}') AS {alias}")
        for status, alias in aliases.items()
    ]
