"""Streaming job that incrementally updates the Gold table from the change feed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from surebook.feed.books import GoldBook
from surebook.policy.gold import VALUATION_DATE
from surebook.streaming.base import MicroBatchJob


class GoldStream(MicroBatchJob):
    """Validates and enriches each batch of changes, then upserts or deletes the affected policies in Gold."""

    def __init__(
        self, spark: SparkSession, folder: str, valuation_date: date = VALUATION_DATE
    ):
        super().__init__(spark, folder)
        self.gold = GoldBook(
            spark, f"{folder}/gold", valuation_date, remember_replaced=False
        )

    def start_from(self, extract_df: DataFrame) -> None:
        """Bootstrap the Gold table from an extract, unless it is already initialized."""
        self.gold.start_from(extract_df)

    def store(self, df: DataFrame, batch_id: int) -> None:
        self.gold.merge(df, batch_id)

    def result(self) -> DataFrame:
        return self.gold.read()
