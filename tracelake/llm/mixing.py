"""Resample sources to target weights using entropy balancing (Hainmueller, 2012).

Among all sampling rates that meet each source's target word count, this selects those closest in relative entropy to
keeping every document once. The rates are exponentially tilted, `min(max_repeats, exp(tilt * size))`, with one tilt per
source that minimises the convex dual. Long documents are therefore upsampled and downsampled first, which affects the
fewest documents. The tilts are solved with Newton's method, and the rates are then rounded to integer copy counts.

Documents with the same source and size share a rate, so the solver only needs the counts of these *classes*, regardless
of source size. The result is one rule per class. Applying the rules shuffles no text as long as they can be broadcast.
"""

import math
from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    explode,
    expr,
    floor,
    get,
    isnull,
    least,
    lit,
    log,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tracelake.llm.batches import word_count
from tracelake.llm.rows import restore_columns, stash_columns
from tracelake.plans.joins import skew_aware_join
from tracelake.plans.slices import with_row_number
from tracelake.session import materialize, materialized

MAX_REPEATS = 3
TOLERANCE = 1e-4
MAX_ITERATIONS = 100
_UNIT_KEYS = ["pool", "size", "lot"]
_CLASS_KEYS = ["pool", "size", "repeats"]


@dataclass(frozen=True)
class MixPlan:
    """Sampling rules for the corpus passed to `plan_mix`. Null and empty texts are never sampled."""

    rules: DataFrame
    repeated: DataFrame

    def report(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `source`, `size`, `rate`, `copies` and its source's `source_size` and `target`."""
        with_copies = self._with_copies(
            docs.select("doc_id", "source", "text").withColumns(
                _sampling_unit_columns()
            )
        )
        return with_copies.select(
            "doc_id", "source", "size", "source_size", "target", "rate", "copies"
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return one row per sampled copy, numbered from 1 in `copy`. An existing `copy` column is replaced."""
        docs = docs.drop("copy")
        sampled = self._with_copies(
            stash_columns(docs, **_sampling_unit_columns())
        ).filter("copies > 0")
        return sampled.select(
            *restore_columns(docs), explode(sequence(lit(1), "copies")).alias("copy")
        )

    def _with_copies(self, df: DataFrame) -> DataFrame:
        df = skew_aware_join(df, self.repeated, _UNIT_KEYS, ["lot"])
        df = skew_aware_join(
            df.fillna(1, ["repeats"]), self.rules, _CLASS_KEYS, ["lot"]
        )
        return df.withColumn(
            "copies",
            floor("rate") + when(col("lot") <= col("last_lot"), 1).otherwise(0),
        )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_repeats: int = MAX_REPEATS,
) -> MixPlan:
    """Build a plan that samples `budget` times the word count of `docs`, allocated to each `source` by `weight`.

    No source or document is sampled more than `max_repeats` times; a capped source's shortfall is redistributed to the
    others by weight. Null is treated as a regular source, and sources without a positive weight are excluded. Rows with
    the same `doc_id`, `source` and `text` all count and get the same number of copies. A hash of id and text breaks
    ties between documents of equal size, so the result is deterministic. Other columns are ignored.
    """
    units = materialize(
        stash_columns(docs, **_sampling_unit_columns())
        .groupBy(*_UNIT_KEYS)
        .agg(count("*").alias("repeats"))
    )
    classes = units.groupBy(*_CLASS_KEYS).agg(count("*").alias("units"))
    classes = materialize(classes.withColumn("words", expr("size * repeats * units")))
    sources = _solve_tilts(
        classes,
        _allocate_word_budget(classes, weights, budget, max_repeats),
        max_repeats,
    )

    class_rates = skew_aware_join(classes, sources, ["pool"], ["size"]).withColumn(
        "rate", _sampling_rate(max_repeats)
    )
    class_rates = class_rates.select(
        *_CLASS_KEYS, "units", "source_size", "target", "rate"
    )
    schema = class_rates.withColumn("extra", col("units")).schema
    rounded = materialize(
        class_rates.groupBy("pool").applyInArrow(_round_source_rates, schema)
    )

    candidates = skew_aware_join(
        units,
        rounded.filter("extra > 0").select(*_CLASS_KEYS, "extra"),
        _CLASS_KEYS,
        ["lot"],
        "inner",
    )
    hash_cutoffs = with_row_number(candidates, "place", ["lot"], _CLASS_KEYS).filter(
        "place = extra"
    )
    rules = rounded.join(
        hash_cutoffs.select(*_CLASS_KEYS, col("lot").alias("last_lot")),
        _CLASS_KEYS,
        "left",
    )
    return MixPlan(
        materialize(rules.drop("units", "extra")), units.filter("repeats > 1")
    )


def assign_round_robin_weights(
    docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign each `source` a `weight` from `cycle` round-robin, with sources sorted by code point, nulls last."""
    sources = with_row_number(
        docs.select("source").distinct(), "place", [isnull("source"), "source"]
    )
    cycle_index = ((col("place") - 1) % len(cycle)).cast("int")
    return sources.select("source", get(lit(list(cycle)), cycle_index).alias("weight"))


def _sampling_unit_columns() -> dict[str, Column]:
    """Return the key columns of a sampling unit. The source is wrapped in a struct to make joins null-safe."""
    return {
        "pool": struct("source"),
        "size": word_count("text"),
        "lot": xxhash64("doc_id", "text"),
    }


def _allocate_word_budget(
    classes: DataFrame, weights: DataFrame, budget: float, max_repeats: int
) -> DataFrame:
    """Allocate by water-filling: raise the words per unit of weight, capping each source, until the budget is met."""
    source_weights = (
        weights.filter("weight > 0")
        .groupBy(struct("source").alias("pool"))
        .agg(F.max("weight").alias("weight"))
    )
    sizes = classes.groupBy("pool").agg(F.sum("words").alias("source_size"))
    sources = materialize(
        sizes.join(source_weights, "pool", "left").withColumn(
            "weight", zeroifnull("weight").cast("double")
        )
    )
    limit = col("source_size") * max_repeats
    weight = col("weight")
    level = 0.0
    while True:
        is_capped = limit <= weight * level
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            zeroifnull(F.sum(when(is_capped, limit))),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_level = (
            (budget * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.select(
                "pool", "source_size", least(limit, weight * level).alias("target")
            )
        level = next_level


def _sampling_rate(max_repeats: int) -> Column:
    """Return the sampling rate. A zero or capped target has its optimum at an infinite tilt and needs no solver."""
    exponent = col("tilt") * col("size")
    is_capped = (col("target") >= col("source_size") * max_repeats) | (
        exponent >= math.log(max_repeats)
    )
    return (
        when(expr("size = 0 OR target = 0"), 0.0)
        .when(is_capped, max_repeats)
        .otherwise(exp(exponent))
    )


def _solve_tilts(classes: DataFrame, targets: DataFrame, max_repeats: int) -> DataFrame:
    """Solve for each source's `tilt`. One aggregation per iteration computes the dual's gradient and diagonal Hessian.

    The gradient is `supply - target`. The Newton step uses the logarithm of the supply, which is nearly linear, and
    falls back to bisection if it would leave the interval that brackets the solution.
    """
    tilt, low, high, supply, target = map(
        col, ("tilt", "low", "high", "supply", "target")
    )
    min_tilt = least(lit(0.0), log(try_divide("target", "source_size")))
    state = targets.withColumns(
        {"tilt": lit(0.0), "low": min_tilt, "high": lit(math.log(max_repeats))}
    )
    state_columns = state.columns
    rate = _sampling_rate(max_repeats)
    aggregates = (
        F.sum(col("words") * rate).alias("supply"),
        F.sum(when(rate < max_repeats, rate * col("words") * col("size"))).alias(
            "hessian"
        ),
    )
    newton_tilt = tilt + log(try_divide(target, supply)) * try_divide(
        supply, col("hessian")
    )
    bracket = {
        "low": when(supply < target, tilt).otherwise(low),
        "high": when(supply > target, tilt).otherwise(high),
    }
    converged = F.abs(supply - target) <= TOLERANCE * target
    next_tilt = (
        when(converged, tilt)
        .when(newton_tilt.between(low, high), newton_tilt)
        .otherwise((low + high) / 2)
    )
    with ExitStack() as stack:
        for _ in range(MAX_ITERATIONS):
            source_stats = (
                skew_aware_join(classes, state, ["pool"], ["size"])
                .groupBy(*state_columns)
                .agg(*aggregates)
            )
            source_stats = stack.enter_context(materialized(source_stats))
            if source_stats.filter(~converged).isEmpty():
                return materialize(
                    source_stats.select("pool", "source_size", "target", "tilt")
                )
            state = (
                source_stats.withColumns(bracket)
                .withColumn("tilt", next_tilt)
                .select(*state_columns)
            )
    raise ArithmeticError(f"the tilts did not converge in {MAX_ITERATIONS} iterations")


def _round_source_rates(classes: pa.Table) -> pa.Table:
    """Add `extra` to each class of one source: the number of units whose rate is rounded up instead of down.

    The largest documents are processed first so that smaller ones can offset their rounding error. A source of n words
    has fewer than sqrt(2n) distinct sizes, which keeps this group small.
    """
    classes = classes.sort_by([("size", "descending"), ("repeats", "descending")])
    unit_words = classes["size"].to_numpy() * classes["repeats"].to_numpy()
    units, (fractions, base_copies) = classes["units"].to_numpy(), np.modf(
        classes["rate"].to_numpy()
    )
    deficit = classes["target"][0].as_py() - np.sum(base_copies * units * unit_words)
    expected_remaining = np.sum(fractions * units * unit_words)
    max_remaining = np.sum((fractions > 0) * units * unit_words)
    extra = np.zeros(len(classes), np.int64)
    for i in np.flatnonzero(fractions):
        expected_remaining -= fractions[i] * units[i] * unit_words[i]
        max_remaining -= units[i] * unit_words[i]
        ideal = min(max((deficit - expected_remaining) / unit_words[i], 0), units[i])
        candidates = np.array([math.floor(ideal), math.ceil(ideal)])
        residuals = deficit - candidates * unit_words[i]
        unrecoverable_error = np.abs(residuals - np.clip(residuals, 0, max_remaining))
        extra[i] = candidates[
            np.lexsort((np.abs(candidates - ideal), unrecoverable_error))[0]
        ]
        deficit -= extra[i] * unit_words[i]
    return classes.append_column("extra", pa.array(extra))
