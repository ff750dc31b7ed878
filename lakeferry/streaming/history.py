"""Event history for a stream, partitioned by day so that each micro-batch reads only the partitions it needs."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.filesystem import HadoopPath
from lakeferry.operators.lineage import materialize_and_measure
from lakeferry.run import Run


@dataclass(frozen=True)
class DailyHistory:
    """A destination folder partitioned by the date of `event_time`, accessed from the micro-batch run `batch`."""

    batch: Run
    name: str

    def add(self, events: DataFrame, margin_minutes: int = 0) -> DataFrame:
        """Append the batch's events and return all events from the days within `margin_minutes` of any of them.

        `is_new` flags this batch's events. A replayed batch appends its events again; they are deduplicated on read.
        """
        margin = f"INTERVAL {margin_minutes} MINUTES"
        events, day_ranges = materialize_and_measure(
            events.withColumn("batch", F.lit(self.batch.run_id)),
            f"collect_set(array(unix_date(date(event_time - {margin})), unix_date(date(event_time + {margin}))))",
        )
        events_with_day = events.withColumn("day", F.to_date("event_time"))
        events_with_day.hint("rebalance", "day").write.partitionBy("day").mode(
            "append"
        ).parquet(self._path)
        partition_paths = self._folders(
            {day for first, last in day_ranges for day in range(first, last + 1)}
        )
        history = (
            self.batch.spark.read.schema(events.schema).parquet(*partition_paths)
            if partition_paths
            else events
        )
        return history.dropDuplicates(["event_id"]).withColumn(
            "is_new", F.col("batch") == self.batch.run_id
        )

    @property
    def _path(self) -> str:
        return self.batch.destination(self.name).path

    def _folders(self, epoch_days: Iterable[int]) -> list[str]:
        partitions = (
            f"day={date.fromordinal(date(1970, 1, 1).toordinal() + day)}"
            for day in sorted(epoch_days)
        )
        root = HadoopPath(self.batch.spark, self._path)
        return [
            f"{self._path}/{partition}"
            for partition in partitions
            if root.contains(partition)
        ]
