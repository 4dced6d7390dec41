"""Apply pandas functions to many small groups without the overhead of one Python call per group."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def map_sorted_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    func: Callable[[pd.DataFrame, np.ndarray], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Call ``func(pdf, is_group_start)`` on batches of complete groups, each sorted by ``order``.

    ``is_group_start`` is a boolean mask marking the first row of each group. Spark handles the shuffle
    and sort. A task holds one Arrow batch and one group in memory at a time, so the caller must ensure
    that group sizes are bounded. Keys must not be null.
    """
    keys = list(keys)

    def process_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in _iter_complete_groups(batches, keys):
            yield func(pdf, _mark_group_starts(pdf, keys))

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *order)
        .mapInPandas(process_partition, schema)
    )


def _iter_complete_groups(
    batches: Iterator[pd.DataFrame], keys: list[str]
) -> Iterator[pd.DataFrame]:
    buffer: list[pd.DataFrame] = []
    for batch in batches:
        last_group_start = np.flatnonzero(_mark_group_starts(batch, keys))[-1]
        if last_group_start > 0:
            yield pd.concat([*buffer, batch.iloc[:last_group_start]], ignore_index=True)
            buffer = []
        elif buffer and tuple(buffer[-1][keys].iloc[0]) != tuple(batch[keys].iloc[0]):
            yield pd.concat(buffer, ignore_index=True)
            buffer = []
        buffer.append(batch.iloc[last_group_start:])
    if buffer:
        yield pd.concat(buffer, ignore_index=True)


def _mark_group_starts(pdf: pd.DataFrame, keys: list[str]) -> np.ndarray:
    is_group_start = np.zeros(len(pdf), dtype=bool)
    is_group_start[0] = True
    for key in keys:
        values = pdf[key].to_numpy()
        is_group_start[1:] |= values[1:] != values[:-1]
    return is_group_start
