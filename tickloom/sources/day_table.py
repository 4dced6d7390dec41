"""Parquet tables partitioned by UTC day, and optionally by asset within the day."""

from datetime import date

from pyspark.sql import DataFrame

from tickloom.sources.table import Table


class DayTable(Table):
    """A table partitioned by day. Its schema must include ``day date``."""

    partition = "day"

    def days(self) -> list[date]:
        """List the stored days using only the partition directory names."""
        return [date.fromisoformat(name) for name in self.partition_names()]


def collect_distinct_days(df: DataFrame) -> list[date]:
    """Collect the distinct ``day`` values. The result size is bounded by the date range, not the row count."""
    return DayTable.partitions_of(df)
