"""Mix sources to target weights using full copies and Pareto order sampling (Rosén, 1997).

Each source's target word count is split into full copies of all its documents plus a remainder. To fill
the remainder, each document gets an inclusion probability proportional to its priority and is ranked by
its random odds divided by its inclusion odds. The sample is the prefix of that ranking whose word count
is closest to the remainder, so the sample size is accurate to within half a document.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.columns import evaluate_once, is_positive
from tickloom.llm.columns import null_to_empty, unique_column_name, with_struct_fields
from tickloom.workspace import ScratchTables

Source = str | None
Weights = Mapping[Source, float]

MAX_STRATA = 1_000_000

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_PRIORITY_STEPS_PER_DOUBLING = 4
_RANK_BINS = 128
_REFINEMENT_PASSES = 3
_QUOTA_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "source_size": pa.int64(),
        "target": pa.float64(),
        "whole": pa.int32(),
        "remainder": pa.float64(),
        "scale": pa.float64(),
    }
)


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling settings for a data mix.

    ``weights`` maps sources to weights, or is a callable that builds the mapping from the sources sorted
    by code point, null last. Sources without a weight are excluded. The total target is ``volume`` times
    the corpus word count. No document appears more than ``max_copies`` times; any resulting shortfall
    is redistributed to the other sources.

    ``priority`` sets each document's relative probability of being sampled for one extra copy. It is
    rounded to quarter powers of two, and treated as 1 unless it is a positive number. It defaults to
    the logarithm of the size, so short fragments are the most likely to be left out.
    """

    weights: Weights | Callable[[Sequence[Source]], Weights]
    volume: float = 1.0
    max_copies: int = 3
    priority: Column | None = None
    seed: int = 0


def cyclic_weights(*pattern: float) -> Callable[[Sequence[Source]], Weights]:
    """Return a function that assigns weights to the sorted sources by cycling through ``pattern``."""
    return lambda sources: dict(zip(sources, cycle(pattern), strict=False))


def mix(
    docs: DataFrame,
    config: MixConfig,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Return each row of ``docs``, unchanged, as many times as :func:`allocate_copies` specifies."""
    allocation_col = unique_column_name(docs, "share")
    allocated = _with_allocation(docs, allocation_col, config, doc_id, text, source)
    return allocated.withColumn(
        allocation_col,
        F.explode(F.array_repeat(F.lit(0), F.col(allocation_col)["copies"])),
    ).drop(allocation_col)


def allocate_copies(
    docs: DataFrame,
    config: MixConfig,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Add each row's ``size`` in words, its source's ``source_size`` and ``target``, and its ``copies``.

    Null is treated as a separate source. Null, empty and blank texts have size 0 and get no copies. The
    random draw hashes the seed, id and size, so it is deterministic; tied rows, such as duplicates, are
    included or excluded together. Other columns are preserved unless they use one of the four output names.
    """
    allocation_col = unique_column_name(docs, "share")
    return with_struct_fields(
        _with_allocation(docs, allocation_col, config, doc_id, text, source),
        F.col(allocation_col),
    ).drop(allocation_col)


def allocate_targets(
    sizes: Mapping[Source, int], weights: Weights, total: Fraction, max_copies: int
) -> dict[Source, Fraction]:
    """Split ``total`` by weight, capping each source at ``max_copies`` times its size."""
    targets = dict.fromkeys(sizes, Fraction(0))
    positive_weights = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda source: sizes[source] / positive_weights[source]
    ):
        targets[source] = min(
            total * positive_weights[source] / remaining_weight,
            Fraction(max_copies * sizes[source]),
        )
        total -= targets[source]
        remaining_weight -= positive_weights[source]
    return targets


def _with_allocation(
    docs: DataFrame, name: str, config: MixConfig, doc_id: str, text: str, source: str
) -> DataFrame:
    """Add the allocation as a struct column. The plan has one row per source and is broadcast, so texts are never shuffled."""
    if config.volume < 0 or config.max_copies < 1:
        raise ValueError(
            "the volume must not be negative, and a document must be allowed one copy at least"
        )
    unit, plan = F.col(name), F.col(plan_col := unique_column_name(docs, "plan"))
    sized_docs = docs.withColumn(
        name,
        evaluate_once(
            F.regexp_count(null_to_empty(text), F.lit(_WORD_PATTERN)).cast("bigint")
        ),
    )
    sized_docs = sized_docs.withColumn(
        name, _sampling_unit(F.col(doc_id), F.col(source), F.col(name), config)
    )
    with ScratchTables() as scratch:
        units = scratch.store(sized_docs.select(unit.alias("unit")), "document-sizes")
        plans = scratch.keep(
            scratch.store(
                _with_cutoff(units, _compute_quotas(units, config)), "mix-plan"
            )
        )
    copies = F.when(
        unit["size"] > 0,
        plan["whole"] + (_pareto_rank(unit, plan) < plan["cutoff"]).cast("int"),
    ).otherwise(0)
    allocation = {
        "size": unit["size"],
        "source_size": plan["source_size"],
        "target": plan["target"],
        "copies": copies,
    }
    joined = sized_docs.join(
        F.broadcast(plans.toDF(plan_col)), unit["source"].eqNullSafe(plan["source"])
    )
    return joined.withColumn(
        name, F.struct(*(expr.alias(field) for field, expr in allocation.items()))
    ).drop(plan_col)


def _sampling_unit(
    doc_id: Column, source: Column, size: Column, config: MixConfig
) -> Column:
    """Build a struct of a document's sampling inputs: source, size, priority and random draw."""
    priority = F.log2(size + 1) if config.priority is None else config.priority
    priority_steps = F.when(
        is_positive(priority), F.rint(F.log2(priority) * _PRIORITY_STEPS_PER_DOUBLING)
    ).otherwise(0)
    draw = (
        F.shiftrightunsigned(F.xxhash64(F.lit(config.seed), doc_id, size), 12) + 0.5
    ) / 2**52
    return F.struct(
        source.cast("string").alias("source"),
        size.alias("size"),
        F.pow(2, priority_steps / _PRIORITY_STEPS_PER_DOUBLING).alias("priority"),
        draw.alias("draw"),
    )


def _pareto_rank(unit: Column, plan: Column) -> Column:
    """Return random odds over inclusion odds, mapped from 0..infinity to 0..1. Inclusion probability 1 gives rank 0."""
    inclusion_prob = F.least(F.lit(1.0), plan["scale"] * unit["priority"])
    numerator = unit["draw"] * (1 - inclusion_prob)
    return numerator / (numerator + (1 - unit["draw"]) * inclusion_prob)


def _compute_quotas(units: DataFrame, config: MixConfig) -> DataFrame:
    """Compute one ``plan`` struct per source from the word counts by source and priority."""
    strata = (
        units.groupBy("unit.source", "unit.priority")
        .agg(F.sum("unit.size"))
        .limit(MAX_STRATA + 1)
        .collect()
    )
    if len(strata) > MAX_STRATA:
        raise ValueError(
            f"over {MAX_STRATA} combinations of source and priority; group the sources first"
        )
    word_counts: dict[Source, dict[float, int]] = defaultdict(dict)
    for source, priority, count in strata:
        word_counts[source][priority] = count
    sizes = {
        source: sum(word_counts[source].values())
        for source in sorted(word_counts, key=lambda name: (name is None, name))
    }
    weights = (
        config.weights(list(sizes)) if callable(config.weights) else config.weights
    )
    targets = allocate_targets(
        sizes, weights, Fraction(config.volume) * sum(sizes.values()), config.max_copies
    )
    quotas = []
    for source, target in targets.items():
        full_copies, remainder = divmod(target, sizes[source] or 1)
        values = (
            source,
            sizes[source],
            float(target),
            full_copies,
            float(remainder),
            _solve_inclusion_scale(word_counts[source], float(remainder)),
        )
        quotas.append(dict(zip(_QUOTA_SCHEMA.names, values, strict=True)))
    return units.sparkSession.createDataFrame(
        pa.Table.from_pylist(quotas, _QUOTA_SCHEMA)
    ).select(F.struct("*").alias("plan"))


def _solve_inclusion_scale(word_counts: Mapping[float, int], remainder: float) -> float:
    """Solve for the factor that converts priorities to inclusion probabilities.

    With probabilities capped at 1, the expected sample size is ``remainder`` words.
    """
    priorities = sorted(priority for priority in word_counts if word_counts[priority])
    scale = 0.0
    while priorities:
        scale = max(
            scale,
            remainder
            / math.fsum(priority * word_counts[priority] for priority in priorities),
        )
        if scale * priorities[-1] <= 1:
            break
        remainder -= word_counts[priorities.pop()]
    return scale


def _with_cutoff(units: DataFrame, quotas: DataFrame) -> DataFrame:
    """Add ``cutoff``, the lowest rank excluded from the sample, to each plan.

    To avoid sorting a whole source, word counts are summed per rank bin, and each pass refines the bin where
    the cumulative sum exceeds the remainder. Only the final bin, a two-millionth of the rank range, is sorted.
    """
    unit = F.col("unit")
    plan = F.col("plan")
    word_count = F.col("words")
    remainder = F.col("remainder")

    def with_running_remainder(
        df: DataFrame, order_col: str, *extra_cols: str
    ) -> DataFrame:
        """Sum the words for each ``order_col`` value, and subtract all preceding words from the remainder."""
        totals = df.groupBy("source", "remainder", order_col, *extra_cols).agg(
            F.sum("size").alias("words")
        )
        preceding_words = (
            F.sum(word_count).over(Window.partitionBy("source").orderBy(order_col))
            - word_count
        )
        return totals.withColumn("remainder", remainder - preceding_words)

    ranked = units.join(F.broadcast(quotas), unit["source"].eqNullSafe(plan["source"]))
    ranked = ranked.select(
        F.struct("plan.source").alias("source"),
        "plan.remainder",
        "unit.size",
        _pareto_rank(unit, plan).alias("rank"),
    )
    for level in range(1, _REFINEMENT_PASSES + 1):
        ranked = ranked.withColumn("bin", F.floor(F.col("rank") * _RANK_BINS**level))
        boundary_bins = (
            with_running_remainder(ranked, "bin")
            .filter((remainder >= 0) & (remainder < word_count))
            .drop("words")
        )
        ranked = ranked.drop("remainder").join(
            F.broadcast(boundary_bins), ["source", "bin"]
        )
    cutoff = F.when(word_count / 2 > remainder, F.col("rank")).otherwise(
        (F.col("bin") + 1) / _RANK_BINS**_REFINEMENT_PASSES
    )
    cutoffs = (
        with_running_remainder(ranked, "rank", "bin")
        .groupBy("source.source")
        .agg(F.min(cutoff).alias("cutoff"))
    )
    joined = quotas.join(cutoffs, plan["source"].eqNullSafe(F.col("source")), "left")
    return joined.select(plan.withField("cutoff", F.col("cutoff")).alias("plan"))
