"""Check physical plans for single column-pruned scans, partial aggregation and no cross joins."""

import re

import pytest

from skytally.queries.catalog import all_queries

QUERIES = all_queries()


@pytest.fixture
def final_plan(spark, typical, capsys):
    def get_final_plan(name: str) -> str:
        df = QUERIES[name](spark, typical)
        df.collect()
        df.explain()
        # A subquery prints its own initial plan, indented further, inside the final plan.
        initial_plan_pattern = r"(?m)^([ :]*)\+- == Initial Plan ==\n(?:\1 .*\n)*"
        return re.sub(initial_plan_pattern, "", capsys.readouterr().out)

    return get_final_plan


def test_monthly_means_uses_one_pruned_scan_and_one_shuffle_of_partial_aggregates(
    final_plan,
):
    plan = final_plan("monthly_means")
    [columns] = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert len(columns.split(",")) == 5
    assert plan.count("Exchange") == 1 and plan.index("Exchange") < plan.index(
        "partial_avg"
    )
    assert "Python" not in plan and plan.count("try_cast") == 1


@pytest.mark.parametrize(
    "name",
    [
        "heatmap_layer",
        "geo_points",
        "field_quality_profile",
        "cleaning_effect_on_means",
        "coded_field_frequencies",
        "suspect_temperatures",
        "rolling_day_means",
        "approx_field_quantiles",
        "interpolated_surface",
    ],
)
def test_observations_are_scanned_once_and_aggregated_before_any_shuffle(
    final_plan, name
):
    plan = final_plan(name)
    assert plan.count("FileScan") == 1
    assert "HashAggregate" in plan[: plan.index("FileScan")].rsplit("Exchange", 1)[1]
    assert not re.search("CartesianProduct|NestedLoop|SinglePartition", plan)


@pytest.mark.parametrize("name", ["extreme_locations", "listing_changes"])
def test_rankings_apply_window_group_limit_before_shuffle(final_plan, name):
    assert re.search(r"WindowGroupLimit .* Partial", final_plan(name))


def test_heatmap_field_ranges_use_subquery_instead_of_join(final_plan):
    plan = final_plan("heatmap_layer")
    assert "Join" not in plan and "Sort " not in plan and "Subquery" in plan
