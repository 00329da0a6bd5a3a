"""A log of table build outcomes, used to resume an interrupted run."""

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.files import Folder

BUILT = "built"
FAILED = "failed"
SKIPPED = "skipped"

_SCHEMA = "table_name string, outcome string, attempt int, detail string, logged_at timestamp_ntz"


class RunLog:
    """A run log stored as a folder with one small JSON file per table build attempt."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        self._folder = Folder(spark, path)

    def is_built(self, table: str) -> bool:
        """Return whether this run has already built the table."""
        return self._folder.holds(f"{table}.{BUILT}.json")

    def record(
        self, table: str, outcome: str, attempt: int = 0, detail: str | None = None
    ) -> None:
        """Log an outcome. A table is built once per run, but may fail or be skipped many times."""
        entry = {
            "table_name": table,
            "outcome": outcome,
            "attempt": attempt,
            "detail": detail,
            "logged_at": datetime.now(UTC).replace(tzinfo=None).isoformat(),
        }
        suffix = outcome if outcome == BUILT else f"{outcome}-{uuid.uuid4().hex[:8]}"
        self._folder.add(f"{table}.{suffix}.json", entry)

    def read(self) -> DataFrame:
        """Return all log entries."""
        self._folder.create()
        return self._spark.read.schema(_SCHEMA).json(self._path)
