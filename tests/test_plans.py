"""Physical-plan checks: joins are equi-joins, windows are shared, nothing runs in Python."""

import os

import pytest

from gridcube.plans import country, grid, plant, settled
from gridcube.sources.tables import stored


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def base():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_hubs_are_aligned_without_joins(spark, base):
    hubs = plant.hubs(spark, base)
    text = _plan(plant.rollup(plant.satellite(hubs["real"], hubs["reductions"], hubs["coordinated"]), "hour"))
    assert "Join" not in text and "CartesianProduct" not in text
    assert 1 <= text.count("Exchange hashpartitioning") <= 6


def test_year_on_year_uses_one_window(spark, base):
    fact = country.dimension_and_facts(spark, base)[1]["production"]
    text = _plan(country.year_on_year(fact, country.PRODUCTION_MEASURES))
    assert text.count("Window [") == 1


def test_hub_aggregates_before_the_shuffle(spark, base):
    text = _plan(plant.build_hub(plant.plant_feeds(spark, base)["real"], "real"))
    assert "partial_max" in text
    # rules are checked on the cleaned columns, after the hashes are computed once
    assert text.index("CollectMetrics") < text.index("sha2(")


def test_scans_read_only_needed_columns(spark, base):
    text = _plan(country.entity_series(country.dimension_and_facts(spark, base)[1]["production"]))
    assert "ReadSchema: struct<Entity:string,Year:int,Renewables:double>" in text
    assert "modification_date" not in text.split("ReadSchema")[1].split("\n")[0]


def test_readings_move_between_tasks_once(spark, base):
    feeds = plant.plant_feeds(spark, base)
    assert _plan(grid.feeds_side_by_side(settled.settled_hours(feeds))).count("Exchange") == 1
    assert _plan(settled.monthly_performance(settled.settled_hours(feeds))).count("Exchange") == 2  # and the monthly sums


def test_plant_names_read_each_feed_once(spark, base):
    assert _plan(grid.plant_names(plant.plant_feeds(spark, base))).count("FileScan") == 3


def test_hourly_hub_is_dealt_out_before_its_hashes_are_made(spark, base):
    text = _plan(plant.build_hub(plant.plant_feeds(spark, base)["real"], "real"))
    assert text.count("Exchange") == 1 and text.rindex("sha2(") < text.index("Exchange")


def test_hub_keyed_by_name_is_dealt_out_before_its_rows_are_sorted(spark, base):
    text = _plan(plant.build_hub(plant.plant_feeds(spark, base)["coordinated"], "coordinated", "name"))
    assert text.rindex("partial_max_by") < text.rindex("Exchange")


def test_only_the_latest_readings_of_a_name_are_moved_or_sorted(spark, base):
    text = _plan(plant.build_hub(plant.plant_feeds(spark, base)["coordinated"], "coordinated", "name"))
    assert text.rindex("partial_max_by") < text.index("BroadcastHashJoin [Nombre") < text.rindex("Exchange hashpartitioning")


def test_hourly_deviation_moves_each_feed_once(spark, base):
    text = _plan(plant.rollup(plant.planned_satellite(spark, base, coordinated_keyed="hourly"), "hour"))
    assert text.count("Exchange") == 3


def test_aligned_rows_stay_where_they_are_with_a_hub_keyed_by_name(spark, base):
    text = _plan(plant.rollup(plant.planned_satellite(spark, base), "hour"))
    assert text.index("Union") < text.index("Exchange")


def test_stored_hubs_move_once_until_the_hourly_means(spark, base):
    hubs = [stored(hub, "hub") for hub in plant.hubs(spark, base).values()]
    text = _plan(plant.rollup(plant.satellite(*map(plant.dealt_by_hour, hubs)), "hour"))
    assert text.count("Exchange") == 3
    assert all(file.endswith(".zstd.parquet") for hub in hubs for file in hub.inputFiles())


def test_satellite_in_ranges_moves_the_hubs_once_and_has_the_same_rows(spark, base):
    hubs = [stored(hub, "hub") for hub in plant.hubs(spark, base).values()]
    ranged, dealt = plant.satellite(*hubs, in_ranges=True), plant.satellite(*map(plant.dealt_by_hour, hubs))
    text = _plan(ranged)
    assert text.count("Exchange") == text.count("Exchange rangepartitioning(value_date") == 1
    assert ranged.exceptAll(dealt).isEmpty() and dealt.exceptAll(ranged).isEmpty()


def test_readings_of_a_single_feed_are_not_sorted_for_every_step(spark, base):
    real = {"real": plant.plant_feeds(spark, base)["real"]}
    assert _plan(settled.settled_hours(real)).count("Sort [") == 2
    assert {row.feed for row in settled.settled_hours(real).select("feed").distinct().collect()} == {"real"}


def test_settled_hours_stay_where_they_are_for_the_coverage(spark, base):
    feeds, countries = plant.plant_feeds(spark, base), country.country_feeds(spark, base)
    panel = country.year_panel(countries, country.dimension(list(countries.values())))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = _plan(grid.coverage(settled.settled_hours({"real": feeds["real"]}), grid.plant_names(feeds), panel))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin [plant" in text
