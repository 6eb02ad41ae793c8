"""Plant pipeline: hourly readings of solar and wind plants -> hubs -> link and satellite -> rollups.

Three feeds report per plant and hour: real generation (``real``), preliminary curtailment
(``reductions``) and the coordinated programme (``coordinated``). Each feed is cleaned and
keyed into a hub; the satellite lines the three hubs up per cleaned plant name and hour;
the rollups average the satellite per measure key and period; the deviation report compares
real output with the programme hour by hour.

Every function takes DataFrames (or a base folder holding the feed tables) and returns a
DataFrame; nothing is collected. ``run_time`` is the load time stamped on hub rows; ``None``
means the current time.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcube.functions import (
    hour_from_day_and_hour,
    hub_name,
    link_key,
    measure_key,
    month_label,
    parse_decimal_comma,
    round_half_even,
    row_diff_key,
    safe_percentage,
    sha256_hex,
    truncate_to_hour,
    week_label,
)
from gridcube.operators.changes import greatest_value_by_key, latest_by_key
from gridcube.operators.modeling import align_outer, presence_link
from gridcube.operators.quality import expect_or_drop
from gridcube.operators.analytics import add_sums, means_of_sums, measure_sums, period_means
from gridcube.sources.tables import PLANT_TABLES, read_table, stored

# Load time used by the reproducible reports; any instant after 2024-01-01 passes the rules.
DEFAULT_RUN_TIME = dt.datetime(2025, 9, 1, 0, 0, 0, tzinfo=dt.timezone.utc)

# Quality rules applied to cleaned rows before a hub upsert; failing rows are dropped.
PLANT_RULES = {
    "valid_planta_name": "plant_name IS NOT NULL",
    "valid_hash_key": "length(hash_key) = 64",
    "recent_load_date": "load_date > TIMESTAMP'2024-01-01 00:00:00'",
}

HUB_COLUMNS = ["hash_key", "plant_name", "value_date", "value", "load_date", "record_source", "resource"]
HOURLY_KEY = ["hash_key", "plant_name", "record_source", "value_date"]
NAME_KEY = ["hash_key"]

SATELLITE_COLUMNS = ["hash_measure_key", "diff_key", "real_name", "reduction_name", "coordinated_name",
                     "record_date", "plant_value", "reduction_value", "coordinated_value"]


def load_time(run_time: dt.datetime | None) -> Column:
    """The load time as a timestamp column: a fixed instant, or the current time."""
    if run_time is None:
        return F.current_timestamp()
    if run_time.tzinfo is None:
        run_time = run_time.replace(tzinfo=dt.timezone.utc)
    return F.lit(run_time).cast("timestamp")


def load_day(run_time: dt.datetime | None) -> Column:
    """The UTC calendar date of the load time, whatever the session time zone."""
    if run_time is None:
        local = F.current_timestamp().cast("timestamp_ntz")
        return F.to_date(F.convert_timezone(F.current_timezone(), F.lit("UTC"), local))
    if run_time.tzinfo is None:
        run_time = run_time.replace(tzinfo=dt.timezone.utc)
    return F.lit(run_time.astimezone(dt.timezone.utc).date())


def reading_hour(df: DataFrame, feed: str) -> Column:
    """The hour a row reports on: day plus ``Hora`` for the real feed, ``Fecha`` truncated otherwise."""
    if feed == "real":
        return hour_from_day_and_hour(F.col("Fecha"), F.col("Hora"))
    return truncate_to_hour(F.col("Fecha"))


def clean_plant_rows(df: DataFrame, feed: str, run_time: dt.datetime | None = DEFAULT_RUN_TIME,
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """Clean and key raw feed rows into hub columns (before rules and deduplication).

    ``keep`` carries extra raw columns through (e.g. ``modification_date`` for sequencing).
    """
    return clean_timed_rows(with_reading_hour(df, feed, keep), run_time, keep)


def with_reading_hour(df: DataFrame, feed: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """The raw columns that a hub needs, with the hour a row reports on as ``value_date``."""
    return df.select("Nombre", reading_hour(df, feed).alias("value_date"),
                     *dict.fromkeys(["valor", "file_path", "resource", *keep]))


def clean_timed_rows(df: DataFrame, run_time: dt.datetime | None, keep: tuple[str, ...] = ()) -> DataFrame:
    """``clean_plant_rows`` for rows that have their ``value_date``."""
    return df.select(
        sha256_hex("Nombre").alias("hash_key"),
        hub_name("Nombre").alias("plant_name"),
        "value_date",
        parse_decimal_comma("valor").alias("value"),
        load_time(run_time).alias("load_date"),
        F.col("file_path").alias("record_source"),
        F.col("resource"),
        *[F.col(c) for c in keep],
    )


def hub_from_clean(clean: DataFrame, keyed: str = "hourly") -> DataFrame:
    """Deduplicate cleaned rows that passed the rules into a hub.

    ``keyed="hourly"``: one row per (hash_key, plant_name, record_source, value_date), the
    greatest value winning (NULL lowest). ``resource`` and ``load_date`` are fixed per source
    file and run, so they ride along in the grouping.

    ``keyed="name"``: one row per hash_key; the latest value_date wins, then the greatest
    record_source, then the greatest value. This collapses a plant spelling's whole series
    to a single row.
    """
    clean = clean.select(*HUB_COLUMNS)
    if keyed == "hourly":
        return greatest_value_by_key(clean, HOURLY_KEY, "value", ["resource", "load_date"])
    if keyed == "name":
        return latest_by_key(clean, NAME_KEY, ["value_date", "record_source", "value"])
    raise ValueError(f"unknown hub keying {keyed!r}")


def build_hub(raw: DataFrame, feed: str, keyed: str = "hourly",
              run_time: dt.datetime | None = DEFAULT_RUN_TIME, metrics_name: str | None = None) -> DataFrame:
    """Raw feed rows -> cleaned, rule-checked, deduplicated hub.

    Rows in and failures per rule are observed under ``metrics_name`` (a fresh name by
    default). Observing also keeps the rules above the cleaning step, so they test the
    cleaned columns instead of recomputing hashes and names in the scan.

    Rows of an hourly hub are dealt out by hour while they are still raw, as the hashes are longer than all the rest. The scan
    of a well packed file would hold all its rows in memory, as hardly any two share an hourly key. For a hub keyed by name, only
    the readings of each name's latest hour leave the scan.
    """
    name = metrics_name or f"plant_rules_{feed}_{uuid.uuid4().hex[:8]}"
    rows = with_reading_hour(raw, feed)
    if keyed == "name":
        clean = expect_or_drop(clean_timed_rows(rows, run_time, ("Nombre",)), PLANT_RULES, name)
        return hub_from_clean(of_latest_hour(clean, rows), keyed)
    clean = expect_or_drop(clean_timed_rows(rows.repartition("value_date"), run_time), PLANT_RULES, name)
    return hub_from_clean(clean, keyed)


def of_latest_hour(clean: DataFrame, rows: DataFrame) -> DataFrame:
    """The cleaned rows that report on the latest hour found for their name in ``rows``; without any hour, all of a name.

    One hour per spelling of a plant's name is gathered and sent to every task, so the other readings needn't be moved or sorted.
    """
    latest = rows.where(F.col("Nombre").isNotNull()).groupBy(F.col("Nombre").alias("_name")).agg(F.max("value_date").alias("_latest"))
    same = (F.col("Nombre") == F.col("_name")) & F.col("value_date").eqNullSafe(F.col("_latest"))
    return clean.join(F.broadcast(latest), same, "left_semi")


def plant_feeds(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    return {feed: read_table(spark, base, name) for feed, name in PLANT_TABLES.items()}


def hubs(spark: SparkSession, base: str, run_time: dt.datetime | None = DEFAULT_RUN_TIME,
         coordinated_keyed: str = "name") -> dict[str, DataFrame]:
    """The three hubs over the feed tables in ``base``, each dealt out by hour, so that lining them up moves no rows."""
    feeds = plant_feeds(spark, base)
    coordinated = build_hub(feeds["coordinated"], "coordinated", coordinated_keyed, run_time)
    if coordinated_keyed == "name":  # one row per spelling, gathered by its hash and stored, as the feed is read twice for it
        coordinated = stored(coordinated, "hub_coordinated").repartition("value_date")
    return {
        "real": build_hub(feeds["real"], "real", "hourly", run_time),
        "reductions": build_hub(feeds["reductions"], "reductions", "hourly", run_time),
        "coordinated": coordinated,
    }


def known_names(raw: DataFrame, run_time: dt.datetime | None = DEFAULT_RUN_TIME) -> DataFrame:
    """The plant names a feed's hub holds, from its distinct spellings alone."""
    names = raw.select("Nombre").distinct().select(
        sha256_hex("Nombre").alias("hash_key"), hub_name("Nombre").alias("plant_name"),
        load_time(run_time).alias("load_date"))
    return expect_or_drop(names, PLANT_RULES).select("plant_name")


def link(real: DataFrame, reductions: DataFrame, coordinated: DataFrame,
         run_time: dt.datetime | None = DEFAULT_RUN_TIME) -> DataFrame:
    """One row per cleaned plant name found in any hub, showing which hubs know it."""
    present = presence_link({"plant_key": real, "reductions_key": reductions, "coordinated_key": coordinated},
                            "plant_name")
    return present.select(
        "plant_key", "reductions_key", "coordinated_key",
        load_day(run_time).alias("record_date"),
        link_key("coordinated_key", "plant_key", "reductions_key").alias("hash_key"),
    )


def dealt_by_hour(hub: DataFrame) -> DataFrame:
    """What the satellite needs of a stored hub, dealt out so that lining it up moves no rows again."""
    return hub.select("plant_name", "value_date", "value").repartition("value_date")


def satellite(real: DataFrame, reductions: DataFrame, coordinated: DataFrame, in_ranges: bool = False) -> DataFrame:
    """Real, curtailment and coordinated values side by side per cleaned plant name and hour.

    Real and curtailment rows of equal (plant_name, value_date) pair up, keeping unpaired rows
    of both; the result pairs with coordinated rows on the first non-NULL name and hour, again
    keeping unpaired rows. NULL never equals NULL. Identical rows are kept once.

    With ``in_ranges`` each task lines up a stretch of time, so that a stored satellite has the hours of a day in one file and
    they are added up before they move. The hubs are read twice for it, so they should be stored.
    """
    rdc = align_outer({"r": real, "d": reductions, "c": coordinated}, ["plant_name", "value_date"], ["value"],
                      range_by="value_date" if in_ranges else None)
    names = [F.col("r_plant_name"), F.col("d_plant_name"), F.col("c_plant_name")]
    record_date = F.col("value_date")
    return rdc.select(
        measure_key(*names).alias("hash_measure_key"),
        row_diff_key(names, record_date).alias("diff_key"),
        F.col("r_plant_name").alias("real_name"),
        F.col("d_plant_name").alias("reduction_name"),
        F.col("c_plant_name").alias("coordinated_name"),
        record_date.alias("record_date"),
        F.col("r_value").alias("plant_value"),
        F.col("d_value").alias("reduction_value"),
        F.col("c_value").alias("coordinated_value"),
    )


MEANS = {"avg_real": "plant_value", "avg_reductions": "reduction_value", "avg_coordinated": "coordinated_value"}
ROLLUP_COLUMNS = ["hash_measure_key", "date_", "avg_real", "avg_reductions", "avg_coordinated",
                  "diff_real_coordinated"]


def rollup(sat: DataFrame, period: str = "hour", scale: int | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Mean values per hash_measure_key and period, with real minus coordinated.

    ``period``: ``hour`` (record_date itself), ``day`` (calendar day, ``record_day``),
    ``month`` ('m/yyyy'), ``week`` (ISO week / calendar year) or ``iso_week`` (ISO week / ISO
    year). Means skip NULLs and give 0.0 for an all-NULL group. With ``scale`` the means are
    rounded half to even and the difference is taken from the rounded means.
    """
    name, key = period_key(period, "record_date")
    keys = {"hash_measure_key": F.col("hash_measure_key"), name: key, **{k: F.col(k) for k in keep}}
    return with_difference(period_means(sat, keys, MEANS, fill=0.0, scale=scale), name, keep)


def period_key(period: str, time: str) -> tuple[str, Column]:
    """Name and value of the column that tells the periods of a rollup apart; ``time`` is an hour or a day."""
    if period == "hour":
        return "record_date", F.col(time)
    if period == "day":
        return "record_day", F.to_date(time)
    if period == "month":
        return "date_", month_label(time)
    if period in ("week", "iso_week"):
        return "date_", week_label(time, iso_year=period == "iso_week")
    raise ValueError(f"unknown period {period!r}")


def with_difference(means: DataFrame, period: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """The columns of a rollup from its means."""
    return means.select("hash_measure_key", period, *MEANS,
                        (F.col("avg_real") - F.col("avg_coordinated")).alias("diff_real_coordinated"), *keep)


def day_sums(sat: DataFrame, weight: str | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """What the means of satellite rows are made of, per measure key and calendar day."""
    return measure_sums(sat, ["hash_measure_key", F.to_date("record_date").alias("record_day"), *keep], MEANS, weight)


def rollup_of_sums(sums: DataFrame, period: str, scale: int | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """``rollup`` over days or longer periods from added-up ``day_sums``, without the satellite."""
    name, key = period_key(period, "record_day")
    parts = add_sums(sums, ["hash_measure_key", key.alias(name), *keep], MEANS)
    return with_difference(means_of_sums(parts, ["hash_measure_key", name, *keep], MEANS, 0.0, scale), name, keep)


def satellite_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Satellite rows that only one side has, with ``change`` 1 where they are new and -1 where they are gone."""
    both = before.withColumn("change", F.lit(-1)).unionByName(after.withColumn("change", F.lit(1)))
    return both.groupBy(*before.columns).agg(F.sum("change").alias("change")).where("change <> 0")


def deviation_report(daily: DataFrame, scale: int = 2, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per measure key and hour: real minus coordinated, absolute and as a percentage of real."""
    diff = F.col("diff_real_coordinated")
    return daily.select(
        F.col("hash_measure_key").alias("hash_link_key"),
        "record_date",
        round_half_even(diff, scale).alias("value_"),
        safe_percentage(diff, F.col("avg_real"), scale).alias("value_percentage"),
        *keep,
    )


def deviation_by_plant(sat: DataFrame, scale: int = 2) -> DataFrame:
    """Hourly deviation per cleaned plant name, whatever feeds the hour was found in."""
    plant = F.coalesce("real_name", "reduction_name", "coordinated_name")
    means = period_means(sat, {"plant_name": plant, "record_date": F.col("record_date")},
                         {"avg_real": "plant_value", "avg_coordinated": "coordinated_value"}, fill=0.0)
    diff = F.col("avg_real") - F.col("avg_coordinated")
    return means.select("plant_name", "record_date", "avg_real", "avg_coordinated",
                        round_half_even(diff, scale).alias("value_"),
                        safe_percentage(diff, F.col("avg_real"), scale).alias("value_percentage"))


# ---------------------------------------------------------------------------------------------
# Whole-table entry points over a folder of feed tables. Tables of the model are stored, then read back.


def hub_real(spark: SparkSession, base: str, run_time: dt.datetime | None = DEFAULT_RUN_TIME) -> DataFrame:
    return stored(build_hub(read_table(spark, base, PLANT_TABLES["real"]), "real", "hourly", run_time), "hub_real")


def hub_reductions(spark: SparkSession, base: str, run_time: dt.datetime | None = DEFAULT_RUN_TIME) -> DataFrame:
    return stored(build_hub(read_table(spark, base, PLANT_TABLES["reductions"]), "reductions", "hourly", run_time), "hub_reductions")


def hub_coordinated(spark: SparkSession, base: str, run_time: dt.datetime | None = DEFAULT_RUN_TIME) -> DataFrame:
    """Coordinated hub keyed on the name hash alone: one row per spelling survives."""
    return stored(build_hub(read_table(spark, base, PLANT_TABLES["coordinated"]), "coordinated", "name", run_time), "hub_coordinated")


def hub_coordinated_hourly(spark: SparkSession, base: str,
                           run_time: dt.datetime | None = DEFAULT_RUN_TIME) -> DataFrame:
    """Coordinated hub keyed like the others, so each plant keeps its hourly series."""
    return stored(build_hub(read_table(spark, base, PLANT_TABLES["coordinated"]), "coordinated", "hourly", run_time), "hub_coordinated_hourly")


def link_sources(spark: SparkSession, base: str, run_time: dt.datetime | None = DEFAULT_RUN_TIME) -> DataFrame:
    names = {feed: known_names(df, run_time) for feed, df in plant_feeds(spark, base).items()}
    return stored(link(names["real"], names["reductions"], names["coordinated"], run_time), "link_sources")


def planned_satellite(spark: SparkSession, base: str, coordinated_keyed: str = "name") -> DataFrame:
    """The satellite as part of a larger plan, not stored."""
    h = hubs(spark, base, coordinated_keyed=coordinated_keyed)
    return satellite(h["real"], h["reductions"], h["coordinated"])


def satellite_measures(spark: SparkSession, base: str) -> DataFrame:
    return stored(planned_satellite(spark, base), "satellite_measures")


def rollup_monthly(spark: SparkSession, base: str) -> DataFrame:
    return stored(rollup(planned_satellite(spark, base), "month"), "rollup_monthly")


def rollup_daily(spark: SparkSession, base: str) -> DataFrame:
    return stored(rollup(planned_satellite(spark, base), "hour"), "rollup_daily")


def rollup_weekly(spark: SparkSession, base: str) -> DataFrame:
    return stored(rollup(planned_satellite(spark, base), "week", scale=2), "rollup_weekly")


def rollup_calendar_daily(spark: SparkSession, base: str) -> DataFrame:
    return rollup(planned_satellite(spark, base), "day")


def rollup_weekly_iso_year(spark: SparkSession, base: str) -> DataFrame:
    return rollup(planned_satellite(spark, base), "iso_week", scale=2)


def deviation(spark: SparkSession, base: str) -> DataFrame:
    """Hourly real-vs-coordinated deviation per measure key, over the name-keyed coordinated hub."""
    return stored(deviation_report(rollup(planned_satellite(spark, base), "hour")), "deviation_report")


def plant_deviation_hourly(spark: SparkSession, base: str) -> DataFrame:
    """The deviation report with the coordinated hub keyed per hour."""
    return deviation_report(rollup(planned_satellite(spark, base, coordinated_keyed="hourly"), "hour"))


def plant_deviation_by_name(spark: SparkSession, base: str) -> DataFrame:
    return deviation_by_plant(planned_satellite(spark, base, coordinated_keyed="hourly"))
