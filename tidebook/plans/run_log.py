"""Run log with one audit row per job step, published together with the step's tables."""

import logging
import time
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidebook.sources.store import Draft

RUN_LOG = "run_log"

logger = logging.getLogger("tidebook")


@dataclass(frozen=True)
class TimedStep:
    """A job step whose duration is measured from the moment it is created."""

    job: str
    name: str
    started: float = field(default_factory=time.monotonic)

    def record(
        self,
        draft: Draft,
        status: str = "SUCCESS",
        message: str | None = None,
        **counts: int
    ) -> None:
        """Append the step's outcome to the run log and write it to the application log."""
        draft.append(RUN_LOG, self.entry(draft.store.spark, status, message, **counts))

    def entry(
        self,
        spark: SparkSession,
        status: str,
        message: str | None = None,
        **counts: int
    ) -> DataFrame:
        """Log the step's outcome and return its run log row, so that several rows can be written in one batch."""
        logger.info(
            "%s %s: %s %s %s", self.job, self.name, status, counts or "", message or ""
        )
        map_args = (F.lit(item) for pair in counts.items() for item in pair)
        return spark.range(1, numPartitions=1).select(
            F.localtimestamp().alias("logged_at"),
            F.lit(self.job).alias("job"),
            F.lit(self.name).alias("step"),
            F.lit(status).alias("status"),
            F.lit(time.monotonic() - self.started).alias("seconds"),
            F.create_map(*map_args).cast("map<string,bigint>").alias("counts"),
            F.lit(message).cast("string").alias("message"),
        )
