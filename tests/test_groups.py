"""Test the skew-resistant operators on inputs where one group contains most of the rows."""

import datetime as dt
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from skytally.operators.clipping import clipped_means
from skytally.operators.components import connected_components
from skytally.operators.groups import (
    broadcast_if_small,
    draw_with_replacement,
    number_rows,
    with_group_totals,
)
from skytally.operators.readings import temperature_rows
from skytally.operators.runs import value_runs
from skytally.sources.result_text import format_readings_chunks
from tests.by_hand import group_by
from tests.compare import assert_same_rows, collect_rows
from tests.samples import NOON, create_df, make_observation

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def max_partition_size(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.fixture
def skewed(spark):
    return spark.range(0, 3000, 1, 12).selectExpr(
        "id",
        "IF(id % 10 = 0, id % 7, NULL) AS key",
        "IF(id % 3 = 0, id % 50, NULL) AS value",
    )


def test_number_rows_splits_hot_key_with_duplicates_across_partitions(skewed):
    numbered_df = number_rows(skewed.drop("id"), ["key"], ["value"])
    expected = [
        (key, row.value, pos, len(group))
        for key, group in group_by(skewed.collect(), lambda row: row.key).items()
        for pos, row in enumerate(
            sorted(group, key=lambda r: (r.value is not None, r.value))
        )
    ]
    assert_same_rows(numbered_df, expected)
    assert max_partition_size(numbered_df) < 1500


def test_many_small_groups_are_numbered_with_one_shuffle(spark, capsys):
    numbered_df = number_rows(
        spark.range(20_000).selectExpr("id div 5 AS key", "id"), ["key"], ["id"]
    )
    numbered_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Join" not in plan and "Range" in plan
    assert numbered_df.filter("pos != id % 5 OR group_size != 5").isEmpty()


@pytest.mark.parametrize("keys", [["key"], []])
def test_group_totals_split_hot_key_across_partitions(skewed, keys):
    totals_df = with_group_totals(skewed, keys, ["id"], total=(F.sum("id"), F.sum))
    groups = group_by(skewed.collect(), lambda row: row.key if keys else 0).values()
    expected = [(*row, sum(r.id for r in group)) for group in groups for row in group]
    assert_same_rows(totals_df, expected)
    assert max_partition_size(totals_df) < 1500


@pytest.mark.parametrize(
    ("limit", "join"), [(20_000, "BroadcastHash"), (10_000, "SortMerge")]
)
def test_lookup_is_broadcast_only_within_size_limit(spark, capsys, limit, join):
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    lookup_df = spark.range(10).selectExpr("id", "repeat('x', 1000) AS text")
    spark.range(5).join(broadcast_if_small(lookup_df, limit), "id").explain()
    assert f"{join}Join" in capsys.readouterr().out


def test_sampling_is_uniform_independent_and_deterministic(spark):
    items_df = spark.range(5).selectExpr("1 AS key", "concat(id, '.csv') AS name")

    def sample_names(df, seed):
        return [
            row[3]
            for row in sorted(
                collect_rows(draw_with_replacement(df, ["key"], "name", 5000, seed))
            )
        ]

    samples = sample_names(items_df, 1)
    assert all(880 < count < 1120 for count in Counter(samples).values())
    assert all(
        140 < count < 260 for count in Counter(zip(samples, samples[1:])).values()
    )
    assert (
        samples
        == sample_names(items_df.orderBy(F.desc("name")).repartition(3), 1)
        != sample_names(items_df, 2)
    )


def test_value_runs_merge_across_week_boundaries(spark):
    rng = random.Random(1)
    values = [
        value
        for _ in range(60)
        for value in [rng.choice([None, 1, 2])] * rng.choice([1, 1, 2, 90])
    ]
    points = [
        ("s", NOON + dt.timedelta(hours=9 * n), value) for n, value in enumerate(values)
    ]
    runs = [list(run) for _, run in groupby(points, key=lambda point: point[2])]
    expected = [
        (
            "s",
            run[0][2],
            run[0][1],
            run[-1][1],
            len(run),
            prev_run and prev_run[-1][1:],
            next_run and next_run[0][1:],
        )
        for prev_run, run, next_run in zip([None, *runs], runs, [*runs[1:], None])
    ]
    series_df = spark.createDataFrame(
        points, "station string, obs_time timestamp_ntz, value int"
    )
    actual = sorted(
        value_runs(series_df, ["station"]).collect(), key=lambda run: run.first_time
    )
    assert [tuple(run) for run in actual] == expected


def test_value_runs_sort_points_once_and_weeks_once(spark, capsys):
    points = [
        ("s", NOON + dt.timedelta(days=n), (str(n // 10), None)) for n in range(25)
    ]
    schema = (
        "station string, obs_time timestamp_ntz, value struct<lat: string, lon: string>"
    )
    runs_df = value_runs(spark.createDataFrame(points, schema), ["station"])
    runs_df.explain()
    assert capsys.readouterr().out.count("Sort [") == 2
    assert sorted(collect_rows(runs_df.select("value.lat", "n_points"))) == [
        ("0", 10),
        ("1", 10),
        ("2", 5),
    ]


def test_connected_components_of_long_chain_star_and_pairs(spark):
    chain = [(n, n + 1) for n in range(300)]
    star = [(-1, -n) for n in range(1, 200)]
    edges = [*chain, *star, (1000, 1001), (1001, 1000), (2000, 2001)]
    random.Random(2).shuffle(edges)
    edges_df = spark.createDataFrame(edges, "a long, b long")
    labels = connected_components(edges_df, edges_per_task=20).collect()
    components = group_by(labels, lambda row: row.component).values()
    assert sorted(
        sorted(row.node for row in component) for component in components
    ) == [
        list(range(-199, 0)),
        list(range(301)),
        [1000, 1001],
        [2000, 2001],
    ]


@pytest.mark.parametrize("max_values", [20_000, 5])
def test_in_memory_and_multi_pass_sigma_clipping_match(spark, max_values):
    values_by_month = {
        "2023-01": [50 + n % 9 for n in range(60)] + [100, 1e3, 1e5, 1e9],
        "2023-02": [10] * 30 + [99],
        "2023-03": list(range(8)),
    }
    expected = []
    for month, values in values_by_month.items():
        inliers, n_passes = np.array(values, float), 0
        while (
            is_outlier := abs(inliers - inliers.mean()) > 3 * inliers.std() + 1e-9
        ).any():
            inliers = inliers[~is_outlier]
            n_passes = n_passes + 1
        expected.append(
            (
                None,
                "1",
                month,
                len(values),
                len(inliers),
                n_passes,
                float(inliers.mean()),
            )
        )
    rows = [
        make_observation(f"{month}-01T00:00:00", value, at=(None, 1))
        for month, values in values_by_month.items()
        for value in values
    ]
    readings_df = temperature_rows(create_df(spark, rows))
    assert_same_rows(clipped_means(readings_df, max_values=max_values), expected)


def test_chunked_readings_line_preserves_order(spark):
    df = spark.range(500).selectExpr(
        "'1' AS lat",
        "'2' AS lon",
        "string(2000 - id) AS date_text",
        "string(id) AS cell",
    )
    expected = repr(("1", "2", [[str(n)] for n in reversed(range(500))]))
    chunks_df = format_readings_chunks(df, ["cell"], piece_size=7).select(
        "piece", "text"
    )
    assert (
        "".join(text for _, text in sorted(collect_rows(chunks_df))) == expected + "\n"
    )
