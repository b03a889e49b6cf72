"""Change feed queries that run on the tables in a data folder."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from surebook.feed.books import PolicyBook
from surebook.feed.exposure import compute_exposure_study
from surebook.feed.health import compute_daily_health
from surebook.feed.history import (
    compute_field_changes,
    build_version_history,
    get_versions_as_of,
)
from surebook.feed.merges import (
    ExtractMerge,
    MonthlyGoldRefresh,
    merge_changes,
    list_received_months,
    initialise_book,
)
from surebook.feed.month_end import compute_month_end_rates
from surebook.sources.stores import PathTable
from surebook.sources.tables import EXTRACTS, read_tables
from surebook.sources.workspace import new_scratch_path

_EXTRACT_AND_FEED = ("policyholders", "policy_changes")


def bronze_merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the extract into a policy book, merge the full change feed into it and return the stored book."""
    extract, changes = read_tables(spark, data_dir, *_EXTRACT_AND_FEED)
    root = new_scratch_path(spark, "book")
    book = PolicyBook(spark, f"{root}/book")
    rejects = PathTable(f"{root}/rejects")
    initialise_book(book, extract, rejects)
    merge_changes(book, changes, rejects)
    return book.read()


def gold_merge_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Gold from the prior extract, merge the current one into it and return each policy's merge action."""
    gold = ExtractMerge(spark, new_scratch_path(spark, "gold"))
    for extract in read_tables(spark, data_dir, *EXTRACTS):
        gold.merge(extract)
    gold.report()
    value_columns = [
        "policy_status",
        "sum_assured_gbp",
        "dq_status",
        "policy_duration_years",
    ]
    return gold.last_actions().select("policy_id", "action", *value_columns)


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh Gold month by month, stopping halfway and resuming, and return all published movements."""
    extract, changes = read_tables(spark, data_dir, *_EXTRACT_AND_FEED)
    root = new_scratch_path(spark, "gold")
    months = list_received_months(changes)
    MonthlyGoldRefresh(spark, root).run(extract, changes, months[: len(months) // 2])
    resumed = MonthlyGoldRefresh(spark, root)
    resumed.run(extract, changes, months)
    return resumed.movements.read()


def policy_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the policy version history (SCD Type 2) and return the stored table."""
    history = build_version_history(*read_tables(spark, data_dir, *_EXTRACT_AND_FEED))
    return PathTable(new_scratch_path(spark, "history")).replace(history)


def book_as_of(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = datetime(2025, 4, 19, 2, tzinfo=UTC),
) -> DataFrame:
    """Write the version history and query it for a point-in-time snapshot of the policy book."""
    return get_versions_as_of(policy_version_history(spark, data_dir), as_of).drop(
        "is_current"
    )


def lapse_exposure_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lapses, claims, maturities and exposure years for each month of the first half of 2025."""
    return compute_exposure_study(
        *read_tables(spark, data_dir, *_EXTRACT_AND_FEED),
        date(2025, 1, 1),
        date(2025, 6, 30),
    )


def month_end_lapse_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-end lapse rates, as originally reported and as restated."""
    return compute_month_end_rates(*read_tables(spark, data_dir, *_EXTRACT_AND_FEED))


def change_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the feed's full-record changes into a field-level audit trail."""
    return compute_field_changes(*read_tables(spark, data_dir, *_EXTRACT_AND_FEED))


def feed_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report redeliveries, missing ids, late and out-of-order changes and unknown policies by day."""
    return compute_daily_health(
        *read_tables(spark, data_dir, "policy_changes", "policyholders")
    )
