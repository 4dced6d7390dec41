"""Change log of a table's modified days, for incremental downstream jobs."""

import json
from collections import defaultdict
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import SparkSession

from tickloom.sources import files


@dataclass(frozen=True)
class Journal:
    """A single-writer log with a committed offset per consumer. Each numbered entry holds named sets of days."""

    spark: SparkSession
    folder: str

    def note(self, days_by_name: Mapping[str, Collection[date]]) -> None:
        """Append an entry unless it has no days. It is safe to record a day twice, or before it changes."""
        if any(days_by_name.values()):
            payload = json.dumps(
                {name: sorted(days) for name, days in days_by_name.items()},
                default=date.isoformat,
            )
            files.write_once(
                self.spark, f"{self.folder}/entries/{self._count('entries')}", payload
            )

    @contextmanager
    def unseen_by(self, consumer: str) -> Iterator[Mapping[str, set[date]]]:
        """Yield the days recorded since the consumer's offset, and advance the offset only if the block succeeds."""
        offsets = range(self._count(consumer), self._count("entries"))
        days_by_name = defaultdict(set)
        for offset in offsets:
            for name, days in json.loads(
                files.read_text(self.spark, f"{self.folder}/entries/{offset}")
            ).items():
                days_by_name[name].update(map(date.fromisoformat, days))
        yield days_by_name
        for offset in offsets:
            files.write_once(self.spark, f"{self.folder}/{consumer}/{offset}")

    def _count(self, subdir: str) -> int:
        return files.count_numbered_files(self.spark, f"{self.folder}/{subdir}")
