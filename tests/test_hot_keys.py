"""Timelines and salted joins distribute hot keys and match the results of plain windows and joins."""

import random
import statistics
from collections import defaultdict

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count_if,
    desc,
    lag,
    last,
    lit,
    row_number,
    spark_partition_id,
    struct,
    udf,
    when,
)

from tests.builders import NOW, collect_by_key, snapshots, write_source
from tests.comparison import assert_same_rows
from tests.sequential import average_and_growth
from tokensieve.clock import DAY, HOUR
from tokensieve.operators.sequences import (
    as_of_join,
    compute_exact_medians,
    with_serial_ids,
    with_trailing_max,
)
from tokensieve.operators.skew import SLICES_PER_PARTITION, Cuts, SaltedJoin
from tokensieve.operators.timeline import (
    SLICE_COLUMN,
    Timeline,
    running_max,
    last_non_null,
    adjacent_row,
    running_count,
    running_sum,
)
from tokensieve.plans.scores import score_history
from tokensieve.sources.scratch import materialize

NUM_ROWS = 900_000


@pytest.fixture(scope="module")
def events(spark) -> DataFrame:
    """Rows with hot, cold and null keys, duplicate timestamps and long runs of null values."""
    rng = random.Random(0)
    keys = ["hot"] * 40 + [None] * 20 + ["warm"] * 10 + [f"cold{i}" for i in range(50)]
    rows = [
        (rng.choice(keys), rng.randrange(-20, 60), seq, rng.choice([None, *range(30)]))
        for seq in range(900)
    ]
    rows = [
        (key, time, seq, None if 10 < time < 35 else value)
        for key, time, seq, value in rows
    ]
    return spark.createDataFrame(
        rows, "key string, observed_ts long, seq long, value long"
    ).cache()


def make_skewed_df(spark) -> DataFrame:
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    return spark.range(NUM_ROWS).select(
        key.alias("key"), lit(NOW).alias("observed_ts"), col("id").alias("seq")
    )


@pytest.mark.usefixtures("tiny_slices")
@pytest.mark.parametrize("keys", [["key"], []], ids=["per key", "whole table"])
@pytest.mark.parametrize("direction", [asc, desc], ids=["forward", "backward"])
def test_timeline_matches_plain_window(events, keys, direction):
    timeline = Timeline.of(events, keys, ["observed_ts", "seq"])
    assert timeline.is_cut
    scanned = (timeline.forward if direction is asc else timeline.backward)(
        number=running_count(),
        so_far=running_sum("value"),
        best_before=running_max("value").excluding_own_row(),
        known=last_non_null("value"),
        passed=adjacent_row("value"),
    )
    window = Window.partitionBy(*keys).orderBy(
        direction("observed_ts"), direction("seq")
    )
    expected_df = events.select(
        "*",
        row_number().over(window),
        F.sum("value").over(window),
        F.max("value").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        last("value", ignorenulls=True).over(window),
        lag(struct("value")).over(window),
    )
    assert_same_rows(scanned.rows.collect(), expected_df.collect())


def test_timeline_splits_hot_key_with_identical_timestamps(spark):
    timeline = Timeline.of(make_skewed_df(spark), ["key"], ["observed_ts", "seq"])
    max_slice_rows = (
        timeline.sliced.groupBy("key", SLICE_COLUMN)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_slice_rows < NUM_ROWS / 12
    assert timeline.sliced.where(f"key != 0 AND {SLICE_COLUMN} IS NOT NULL").isEmpty()


@pytest.mark.usefixtures("tiny_slices")
def test_split_point_count_is_bounded(spark):
    limit = SLICES_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert len(Cuts.find(spark.range(NUM_ROWS), [], ["id"]).points) == limit


def test_small_tables_are_not_split(events):
    assert not Timeline.of(events, ["key"], ["seq"]).is_cut


@pytest.mark.usefixtures("tiny_slices")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, events, how):
    right_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("cold1", 3), (None, 4), ("absent", 5)],
        "key string, n int",
    )
    salted = SaltedJoin(events, ["key"], ["seq"])
    assert_same_rows(
        salted.join(right_df, how).collect(),
        events.join(right_df, "key", how).collect(),
    )


@pytest.mark.usefixtures("tiny_slices")
def test_salted_join_distributes_hot_key_across_partitions(spark):
    skewed_df = make_skewed_df(spark)
    joined_df = SaltedJoin(skewed_df, ["key"], ["seq"]).join(
        skewed_df.groupBy("key").count()
    )
    counts_df = (
        joined_df.withColumn("task", spark_partition_id())
        .groupBy("task")
        .agg(count_if(col("key") == 0))
    )
    assert max(row[1] for row in counts_df.collect()) < NUM_ROWS / 3 / 2


def test_salted_join_rejects_full_outer_join(events):
    with pytest.raises(ValueError, match="full join"):
        SaltedJoin(events, ["key"], ["seq"]).join(events, "full")


@pytest.mark.usefixtures("tiny_slices")
def test_serial_ids_are_consecutive_in_sort_order(events):
    sorted_rows = sorted(events.collect(), key=lambda row: (row.observed_ts, row.seq))
    seq_by_id = collect_by_key(
        with_serial_ids(events, ["observed_ts", "seq"], 1000), "id", "seq"
    )
    assert seq_by_id == {
        serial_id: row.seq for serial_id, row in enumerate(sorted_rows, 1000)
    }


@pytest.mark.usefixtures("tiny_slices")
def test_serial_ids_and_salted_join_are_deterministic_across_task_retries(events):
    @udf("boolean")
    def fail_on_first_attempt(seq):
        if seq % 100 == 99 and TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("task lost")
        return True

    def assign_ids_and_join(df: DataFrame) -> list:
        with_ids_df = with_serial_ids(df, ["seq"], 1000)
        return materialize(
            SaltedJoin(with_ids_df, ["key"], ["id"]).join(events.groupBy("key").count())
        ).collect()

    assert_same_rows(
        assign_ids_and_join(events.where(fail_on_first_attempt("seq"))),
        assign_ids_and_join(events),
    )


@pytest.mark.usefixtures("tiny_slices")
def test_exact_medians(events):
    values_by_key = defaultdict(list)
    for row in events.where("value IS NOT NULL").collect():
        values_by_key[row.key].append(row.value)
    medians = collect_by_key(
        compute_exact_medians(events, ["key"], "value"), "key", "median_value"
    )
    assert medians == {
        key: statistics.median(values) for key, values in values_by_key.items()
    }


@pytest.mark.usefixtures("tiny_slices")
@pytest.mark.parametrize("after", [False, True])
def test_as_of_join_matches_brute_force_search(events, after):
    rows = events.collect()

    def find_nearest_seq(probe):
        candidates = sorted(
            (row.observed_ts, row.seq)
            for row in rows
            if probe.key is not None and row.key == probe.key
        )
        later = [seq for time, seq in candidates if time >= probe.observed_ts + 2]
        earlier = [
            seq for time, seq in reversed(candidates) if time <= probe.observed_ts + 2
        ]
        return next(iter(later if after else earlier), None)

    matched_df = as_of_join(
        events,
        events,
        key="key",
        probe_id="seq",
        time=col("observed_ts") + 2,
        after=after,
    )
    assert collect_by_key(matched_df, "seq", "match.seq") == {
        probe.seq: find_nearest_seq(probe) for probe in rows
    }


@pytest.mark.parametrize("lookback", [1, 7, 1000])
def test_trailing_max_matches_range_frame(events, lookback):
    per_second_df = events.groupBy("key", "observed_ts").agg(
        F.min("value").alias("value")
    )
    window = (
        Window.partitionBy("key").orderBy("observed_ts").rangeBetween(-lookback, -1)
    )
    actual_df = with_trailing_max(
        per_second_df, "key", "observed_ts", "value", lookback
    )
    assert_same_rows(
        actual_df.collect(),
        per_second_df.select("*", F.max("value").over(window)).collect(),
    )


@pytest.mark.usefixtures("tiny_slices")
def test_running_scores_are_numerically_stable_over_long_time_spans(spark, tmp_path):
    rng = random.Random(1)
    times = [0, *range(NOW, NOW + 400 * DAY, 13 * HOUR), NOW * 1000, NOW * 1000 + HOUR]
    history = [
        (time, rng.choice([None, 0.0, rng.random(), rng.random()])) for time in times
    ]
    source = write_source(
        tmp_path, score_snapshots=snapshots("a", [score for _, score in history], times)
    )
    actual = collect_by_key(
        score_history(spark, source), "position", "running_average", "running_growth"
    )
    positions = range(1, len(history) + 1)
    assert actual == {
        pos: pytest.approx(average_and_growth(history[:pos]), rel=1e-9)
        for pos in positions
    }
