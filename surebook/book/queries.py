"""Policy book reports that run on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from surebook.book import comparison, customers
from surebook.book.model_points import build_model_points
from surebook.operators import sketches
from surebook.operators.frames import union_all
from surebook.operators.grouping import histogram
from surebook.policy.gold import enrich, filter_trusted
from surebook.policy.schema import SEGMENT_COLUMNS
from surebook.sources.stores import PathTable
from surebook.sources.tables import EXTRACTS, read_table, read_tables
from surebook.sources.workspace import new_scratch_path


def extract_field_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return added policies, removed policies and field-level changes since the prior extract."""
    return comparison.diff_extracts(*read_tables(spark, data_dir, *EXTRACTS))


def dq_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count policies by data quality status transition since the prior extract."""
    return comparison.count_status_transitions(*read_tables(spark, data_dir, *EXTRACTS))


def book_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll the in-force book forward from the prior extract, by product and movement type."""
    return comparison.movements(*read_tables(spark, data_dir, *EXTRACTS))


def arrears_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute roll rates between arrears bands and into lapse for last year's active policies."""
    return comparison.compute_arrears_roll_rates(
        *read_tables(spark, data_dir, *EXTRACTS)
    )


def distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each categorical column's distribution drift since the prior extract."""
    return comparison.compute_category_drift(*read_tables(spark, data_dir, *EXTRACTS))


def duration_histogram(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Build an equal-width histogram of duration in years for all Gold policies."""
    gold = enrich(filter_trusted(read_table(spark, data_dir, "policyholders")))
    return histogram(gold, "policy_duration_years", bins, decimals=2).withColumnRenamed(
        "count", "policy_count"
    )


def model_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the trusted in-force book into grouped model points."""
    return build_model_points(read_table(spark, data_dir, "policyholders"))


def customer_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by in-force sum assured to show concentration risk."""
    return customers.rank_customers_by_exposure(
        read_table(spark, data_dir, "policyholders")
    )


def customer_link_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers linked by shared policies across both extracts and the change feed."""
    return customers.group_linked_customers(
        read_tables(spark, data_dir, *EXTRACTS, "policy_changes")
    )


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store an HLL sketch per product and channel, then merge them to estimate all distinct customer subtotals."""
    gold = filter_trusted(read_table(spark, data_dir, "policyholders"))
    segment_sketches = sketches.build_hll_sketches(gold, SEGMENT_COLUMNS, "customer_id")
    stored_sketches = PathTable(new_scratch_path(spark, "customer-sketches")).replace(
        segment_sketches
    )
    return sketches.estimate_distinct_subtotals(
        stored_sketches, SEGMENT_COLUMNS, "approx_customers"
    )


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of age, income, sum assured and premium per product."""
    measures = ["age", "annual_income_gbp", "sum_assured_gbp", "monthly_premium_gbp"]
    gold = filter_trusted(read_table(spark, data_dir, "policyholders"))
    return sketches.quantiles(
        gold, ["policy_type"], measures, percentiles=[1, 25, 50, 75, 99]
    )


def approx_frequent_keys(
    spark: SparkSession, data_dir: str, inverse_support: int = 200
) -> DataFrame:
    """Find heavy hitters among the policy and customer IDs in the extract and the change feed."""
    id_columns = ["policy_id", "customer_id"]
    return union_all(
        sketches.find_frequent_values(
            read_table(spark, data_dir, table), id_columns, inverse_support
        ).select(lit(table).alias("table_name"), "*")
        for table in ("policyholders", "policy_changes")
    )
