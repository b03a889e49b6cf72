"""Track run progress with empty marker files in one directory per run."""

import re
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from surebook.audit.log import Run
from surebook.sources import files

_START_MARKER_FORMAT = "started-%Y%m%dT%H%M%S.%fZ"


class Journal:
    """Tracks a run's completed steps. Starts a new run, or resumes one if given the id of an earlier attempt."""

    def __init__(self, spark: SparkSession, folder: str, run_id: str | None = None):
        self.run = Run(run_id) if run_id else Run()
        if not re.fullmatch(r"\w[\w.-]*", self.run.id):
            raise ValueError(
                f"A run id may hold only letters, digits and ._- but got {self.run.id!r}."
            )
        self._spark = spark
        self._folder = f"{folder}/{self.run.id}"
        start_markers = [
            name
            for name in files.list_folder(spark, self._folder)
            if name.startswith("started-")
        ]
        if start_markers:
            self.run = Run(
                self.run.id,
                datetime.strptime(min(start_markers), _START_MARKER_FORMAT).replace(
                    tzinfo=UTC
                ),
            )
        else:
            files.touch(
                spark,
                f"{self._folder}/{self.run.started_at.strftime(_START_MARKER_FORMAT)}",
            )
        self.is_retry = bool(start_markers)

    def is_done(self, step: str) -> bool:
        """Return whether any attempt of this run has completed ``step``."""
        return files.exists(self._spark, f"{self._folder}/done-{step}")

    def mark_done(self, step: str) -> None:
        """Mark ``step`` as completed so that retries skip it."""
        files.touch(self._spark, f"{self._folder}/done-{step}")
