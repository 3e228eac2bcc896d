"""Test that block-partitioned operators match a single pass per key, regardless of block boundaries."""

from __future__ import annotations

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from stationlake.functions.times import HOUR, floor_div
from stationlake.operators import sequences
from tests.samples import at_hour, make_df, collect_sorted

SCHEMA = "key string, time bigint, value int"


@pytest.fixture(scope="module")
def series():
    rng = random.Random(4)
    lengths = {"hot": 300, "calm": 25, "": 1}
    return {
        key: [
            (time, rng.choice([1, 1, 1, 2, None]))
            for time in sorted(rng.sample(range(-200, 200), length))
        ]
        for key, length in lengths.items()
    }


@pytest.fixture
def rows(spark, series):
    return make_df(
        spark,
        [(key, *event) for key, events in series.items() for event in events],
        SCHEMA,
    )


@pytest.fixture(params=[1, 7, 1_000])
def block(spark, request):
    return floor_div(F.col("time"), request.param)


def test_with_previous_row_matches_lag(series, rows, block):
    result_df = sequences.with_previous_row(rows, ["key"], ["time"], block)
    assert collect_sorted(
        result_df, "key", "time", "previous.time", "previous.value"
    ) == [
        (key, event[0], *previous_event)
        for key, events in sorted(series.items())
        for previous_event, event in zip([(None, None), *events], events)
    ]


def test_number_rows_matches_row_number_and_lead(series, rows, block):
    result_df = sequences.number_rows(rows, ["key"], ["time"], block)
    assert collect_sorted(result_df, "key", "time", "position", "following.time") == [
        (key, event[0], position, next_event[0])
        for key, events in sorted(series.items())
        for position, (event, next_event) in enumerate(
            zip(events, [*events[1:], (None,)]), start=1
        )
    ]


@pytest.mark.parametrize("min_length", [1, 4])
def test_collapse_runs_groups_consecutive_equal_values(series, rows, block, min_length):
    def has_same_value(previous, current):
        return previous["value"].eqNullSafe(current["value"])

    result_df = sequences.collapse_runs(
        rows, ["key"], ["time"], block, has_same_value, min_length
    )
    runs = [
        (key, [time for time, _ in run])
        for key, events in sorted(series.items())
        for _, run in groupby(events, key=lambda event: event[1])
    ]
    assert collect_sorted(result_df, "key", "first.time", "last.time", "length") == [
        (key, times[0], times[-1], len(times))
        for key, times in runs
        if len(times) >= min_length
    ]


def test_asof_join_returns_running_max(spark, block):
    rng = random.Random(6)
    times = rng.choices(range(-40, 40), k=40)
    facts = [(rng.choice("ab"), time, time + rng.randrange(20)) for time in times]
    probes = [
        (n, rng.choice(["a", "b", "c", None]), rng.randrange(-50, 90))
        for n in range(200)
    ]

    def get_max_as_of(key, time):
        return max(
            (fact[2] for fact in facts if fact[0] == key and fact[1] <= time),
            default=None,
        )

    input_dfs = make_df(spark, probes, "n int, key string, time bigint"), make_df(
        spark, facts, SCHEMA
    )
    result_df = sequences.asof_join_max(*input_dfs, ["key"], "time", "value", block)
    assert collect_sorted(result_df, "n", "value") == [
        (n, get_max_as_of(key, time)) for n, key, time in probes
    ]


def test_hourly_lags_match_exact_timestamps_across_blocks(spark):
    hours = {
        half_hour / 2 for half_hour in random.Random(7).sample(range(9_000), 6_000)
    }
    df = make_df(
        spark,
        [("a", at_hour(h), h) for h in hours],
        "key string, time timestamp, h double",
    )
    lags = {"back": ("h", 30), "ahead": ("h", -2)}
    result_df = sequences.with_hourly_lags(df, ["key"], "time", lags)
    assert collect_sorted(result_df, "h", "back", "ahead") == [
        (
            hour,
            *(
                shifted if shifted in hours else None
                for shifted in (hour - 30, hour + 2)
            ),
        )
        for hour in sorted(hours)
    ]


def test_spans_merge_when_nested_or_within_max_gap(spark):
    hour_ranges = [(0, 20), (5, 6), (12, 12), (23, 23), (26.001, 27), (26.001, 26.5)]
    spans = [("a", at_hour(start), at_hour(end)) for start, end in hour_ranges] + [
        ("b", at_hour(1), at_hour(1))
    ]
    spans_df = make_df(
        spark, spans, "key string, first_at timestamp, last_at timestamp"
    )
    assert collect_sorted(sequences.merge_spans(spans_df, ["key"], 3 * HOUR)) == [
        ("a", at_hour(0), at_hour(23)),
        ("a", at_hour(26.001), at_hour(27)),
        ("b", at_hour(1), at_hour(1)),
    ]
