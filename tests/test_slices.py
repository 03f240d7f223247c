"""Test that sliced windows match standard window functions and split hot keys."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, last, lit, zeroifnull

from tests.support import assert_same_rows
from tracelake.plans.cuts import MAX_SLICES_SETTING, SLICE_ROWS_SETTING
from tracelake.plans.joins import skew_aware_join
from tracelake.plans.measures import following, key_total, latest, previous, running_sum
from tracelake.plans.sizes import BROADCAST_BYTES_SETTING, SMALL_INPUT_BYTES_SETTING
from tracelake.plans.slices import Slices, with_row_number

N_ROWS = 6000


@pytest.fixture
def session(spark):
    session = spark.newSession()
    session.conf.set(SMALL_INPUT_BYTES_SETTING, "0")
    session.conf.set(SLICE_ROWS_SETTING, "20")
    return session


@pytest.fixture
def skewed(session):
    """Build data where a hot key and the null key each hold a third of the rows; `place` is sparse and non-uniform."""
    return session.range(N_ROWS).selectExpr(
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN NULL ELSE string(id % 500) END AS key",
        "(id - 2000) * (id - 2000) * (id - 2000) AS place",
        "if(id % 211 = 0, id, NULL) AS value",
    )


@pytest.mark.parametrize("totals_from_values_only", [False, True])
def test_sliced_measures_match_standard_windows(skewed, totals_from_values_only):
    value = col("value")
    window = Window.partitionBy("key").orderBy("place")
    slices = Slices.sample(skewed, ["key"], ["place"])
    measures = {
        func.__name__: func(value)
        for func in (running_sum, key_total, latest, previous, following)
    }
    totals_input = skewed.filter(value.isNotNull()) if totals_from_values_only else None
    actual = slices.scan(
        slices.distinct(skewed.union(skewed)), totals_input, **measures
    )
    expected = skewed.select(
        "*",
        zeroifnull(F.sum(value).over(window)),
        zeroifnull(F.sum(value).over(Window.partitionBy("key"))),
        last(value, True).over(window),
        expr("lag(value) IGNORE NULLS OVER (PARTITION BY key ORDER BY place)"),
        expr("lead(value) IGNORE NULLS OVER (PARTITION BY key ORDER BY place)"),
    )
    assert len(slices.cuts.places) == 2
    assert_same_rows(actual.drop(slices.column), expected)


def test_hot_keys_are_split_into_small_slices(skewed):
    slices = Slices.sample(skewed, ["key"], ["place"])
    max_slice_rows = (
        slices.distinct(skewed)
        .groupBy("key", slices.column)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_slice_rows < N_ROWS / 30
    assert slices.cuts.largest_key_rows == pytest.approx(N_ROWS / 3, rel=0.3)


def test_boundary_count_respects_max_slices(session, skewed):
    session.conf.set(MAX_SLICES_SETTING, "60")
    slices = Slices.sample(skewed, ["key"], ["place"])
    assert 0 < len(slices.cuts) <= 60
    assert slices.cuts.largest_key_rows == pytest.approx(N_ROWS / 3, rel=0.6)


@pytest.mark.parametrize(
    "starts_group, can_cut_between", [("place % 7 = 0", True), ("place < 0", False)]
)
def test_boundaries_align_with_groups_unless_a_group_is_too_large(
    session, skewed, starts_group, can_cut_between
):
    session.conf.set("spark.sql.shuffle.partitions", "16")
    slices = Slices.sample(skewed, ["key"], ["place"], expr(starts_group))
    slice_starts = (
        slices.distinct(skewed)
        .groupBy("key", slices.column)
        .agg(F.min("place").alias("place"))
    )
    splits_group = (
        slice_starts.filter(f"key = 'hot' AND NOT ({starts_group})").count() > 1
    )
    assert (slices.cuts.at_group_starts, splits_group) == (
        can_cut_between,
        not can_cut_between,
    )


def test_planning_scales_to_thousands_of_boundaries(session, skewed):
    session.conf.set(SLICE_ROWS_SETTING, "1")
    session.conf.set(MAX_SLICES_SETTING, str(N_ROWS))
    slices = Slices.sample(skewed, ["key"], ["place"])
    assert len(slices.cuts) == 2 * N_ROWS / 3
    assert (
        slices.scan(skewed, no=running_sum(lit(1))).agg(F.max("no")).first()[0]
        == N_ROWS / 3
    )


def test_heavily_duplicated_rows_are_deduplicated_before_shuffle(session):
    df = session.range(N_ROWS).selectExpr("if(id % 3 = 0, 0, id) AS key", "1 AS place")
    slices = Slices.sample(df, ["key"], ["place"])
    assert slices.cuts.has_hot_copies
    assert_same_rows(slices.distinct(df).drop(slices.column), df.distinct())


def test_rows_are_numbered_across_slices(skewed):
    numbered = with_row_number(skewed, "no", [-col("place")]).orderBy(desc("place"))
    assert [row.no for row in numbered.collect()] == list(range(1, N_ROWS + 1))


@pytest.mark.parametrize("limit, is_broadcast", [("1000000", True), ("10", False)])
def test_lookup_table_is_broadcast_only_within_size_limit(
    session, skewed, capsys, limit, is_broadcast
):
    session.conf.set(BROADCAST_BYTES_SETTING, limit)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    lookup = session.sql(
        "SELECT * FROM VALUES ('hot', 'a'), ('2', 'b'), ('unused', 'c') AS t(key, label)"
    )
    joined = skew_aware_join(skewed, lookup, ["key"], ["place"])
    joined.explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast
    assert_same_rows(joined, skewed.join(lookup, "key", "left"))
