"""Predictive and planning jobs: charging probability, station clusters and
a city utilization forecast.  Features and the charging model are Spark
aggregates; clustering uses Spark ML."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plugscope.functions.calendar import in_utc_days, utc_date, utc_hour
from plugscope.functions.status import CHARGING, is_status
from plugscope.plans.history import LAST_WEEK, _region_counts
from plugscope.plans.reports import REPORT_AS_OF
from plugscope.plans.spatial import stored_station_points
from plugscope.session import ensure_checkpoint_dir
from plugscope.sources.tables import read_table

TRAIN_END = LAST_WEEK[0]          # training readings are dated before this day
RECENT = dt.timedelta(days=3)     # the newest readings, which weigh more
CLUSTERS = 8
CLUSTER_SEED = 7
FORECAST_DAYS = 7
FORECAST_LOOKBACK = 28


# ---------------------------------------------------------------- charging probability

def _midnight(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def _reading_counts(plug: DataFrame, fit_end: dt.date, train_end: dt.date) -> DataFrame:
    """Distinct readings before ``train_end`` counted by plug, station, UTC hour and period.

    The periods end three days before ``fit_end``, at ``fit_end``, three days
    before ``train_end`` and at ``train_end``.  ``latest`` holds the time of the
    newest reading in microseconds, doubled, plus one if it was charging.
    """
    charging = is_status("plug_status", CHARGING).cast("int")
    starts = [fit_end - RECENT, fit_end, train_end - RECENT]
    period = sum(((F.col("ts") >= F.lit(_midnight(day))).cast("int") for day in starts), F.lit(0))
    return (plug.where(F.col("ts") < F.lit(_midnight(train_end))).select("pid", "plug_status", "station_id", "ts").distinct()
            .groupBy("pid", "station_id", utc_hour("ts").alias("hour"), period.alias("period"))
            .agg(F.sum(charging).alias("charging"), F.count(F.lit(1)).alias("readings"),
                 F.max(F.unix_micros("ts") * 2 + charging).alias("latest")))


def _features(counts: DataFrame, last: int) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Charging statistics up to period ``last`` per plug, plug and hour, station, and hour.

    Plug features: charging count and readings overall and in period ``last``,
    and whether the last reading was charging.
    """
    known = counts.where(F.col("period") <= last)
    c, n, recent = F.col("charging"), F.col("readings"), F.col("period") == last
    per_plug = known.groupBy("pid").agg(
        F.sum(c).alias("c"), F.sum(n).alias("n"), F.sum(F.when(recent, c)).alias("rc"),
        F.sum(F.when(recent, n)).alias("rn"), F.pmod(F.max("latest"), F.lit(2)).alias("last_y"))
    per_plug_hour = known.groupBy("pid", "hour").agg(F.sum(c).alias("hc"), F.sum(n).alias("hn"))
    per_station = known.groupBy("station_id").agg(F.sum(c).alias("sc"), F.sum(n).alias("sn"))
    per_hour = known.groupBy("hour").agg((F.sum(c) / F.sum(n)).alias("hour_rate"))
    overall = F.avg("hour_rate").over(Window.partitionBy())
    per_hour = per_hour.select("hour", F.try_divide("hour_rate", overall).alias("lift"))
    return per_plug, per_plug_hour, per_station, per_hour


RATE_BINS = 20


def _cells(rows: DataFrame, feats, prior: float) -> DataFrame:
    """Each row's feature cell (from its pid, station_id and hour): binned hour-adjusted plug rate and last status.

    The plug's rate at the row's hour of day is smoothed towards its overall
    rate times the hour's lift, which is smoothed towards the station's rate,
    which is smoothed towards the prior: plugs with few readings still land
    in sensible bins.
    """
    per_plug, per_plug_hour, per_station, per_hour = feats
    j = (rows.join(per_plug, "pid", "left").join(per_plug_hour, ["pid", "hour"], "left")
         .join(per_station, "station_id", "left")
         .join(F.broadcast(per_hour), "hour", "left"))
    k = 5.0
    lift = F.coalesce("lift", F.lit(1.0))
    station_rate = (F.coalesce("sc", F.lit(0.0)) + k * prior) / (F.coalesce("sn", F.lit(0)) + k)
    plug_rate = (F.coalesce("c", F.lit(0.0)) + k * station_rate) / (F.coalesce("n", F.lit(0)) + k)
    recent_rate = (F.coalesce("rc", F.lit(0.0)) + k * plug_rate) / (F.coalesce("rn", F.lit(0)) + k)
    hour_rate = (F.coalesce("hc", F.lit(0.0)) + k * recent_rate * lift) / (F.coalesce("hn", F.lit(0)) + k)
    binned = F.least(F.floor(hour_rate * RATE_BINS), F.lit(RATE_BINS - 1)).cast("int")
    return j.select("*", binned.alias("b_rate"),
                    F.coalesce(F.col("last_y"), F.lit(-1)).cast("int").alias("b_last"))


CELL = ["b_rate", "b_last"]


def predict_next_charging(spark: SparkSession, root: str) -> DataFrame:
    """Probability that a reading of the last week shows charging.

    The model is a calibrated table: readings are put in cells by their
    plug's smoothed charging rate at that hour of day (backed by its recent
    and overall rate, the hour's lift and the station's rate) and its last
    status, and each cell's charging share is learned out of time:
    features from readings before the week preceding the cut-off, labels
    from that week.  The test week is then scored with features from all
    readings before the cut-off.  Test statuses are never read.  The history
    is read once, into counts from which all features and labels follow; the
    cell table has at most 20 x 3 rows, so it is broadcast.
    """
    ensure_checkpoint_dir(spark)
    plug = read_table(spark, root, "plug")
    counts = _reading_counts(plug, TRAIN_END - dt.timedelta(days=7), TRAIN_END).checkpoint()
    prior = 0.25

    cells = (_cells(counts.where(F.col("period") > 1), _features(counts, 1), prior).groupBy(*CELL)
             .agg(F.sum("charging").alias("cy"), F.sum("readings").alias("cn")))
    # The overall share (over at most 300 cells) smooths sparsely filled cells.
    everything = Window.partitionBy()
    overall = F.sum("cy").over(everything) / F.sum("cn").over(everything)
    model = cells.select(*CELL, ((F.col("cy") + 2.0 * overall) / (F.col("cn") + 2.0)).alias("p_cell"))

    test = (plug.where(in_utc_days("ts", *LAST_WEEK))
            .where(F.col("plug_status").isNotNull())
            .groupBy("pid", "ts").agg(F.max("station_id").alias("station_id"))
            .withColumn("hour", utc_hour("ts")))
    scored = _cells(test, _features(counts, 3), prior).join(F.broadcast(model), CELL, "left")
    return scored.select("pid", "ts", F.coalesce("p_cell", F.lit(prior)).alias("p_charging"))


# ---------------------------------------------------------------- clusters

def station_clusters_kmeans(spark: SparkSession, root: str, k: int = CLUSTERS) -> DataFrame:
    """Stored stations clustered by position into ``k`` service regions
    (k-means, k-means|| initialisation): sid, cluster and the cluster centre."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    points = stored_station_points(read_table(spark, root, "station"))
    vec = VectorAssembler(inputCols=["latitude", "longitude"], outputCol="features").transform(points)
    model = KMeans(k=k, seed=CLUSTER_SEED, featuresCol="features", predictionCol="cluster").fit(vec)
    centers = spark.createDataFrame(
        [(i, float(c[0]), float(c[1])) for i, c in enumerate(model.clusterCenters())],
        "cluster INT, center_lat DOUBLE, center_lon DOUBLE")
    return (model.transform(vec).select("sid", "latitude", "longitude", "cluster")
            .join(F.broadcast(centers), "cluster"))


# ---------------------------------------------------------------- forecast

def forecast_city_utilization(spark: SparkSession, root: str, horizon: int = FORECAST_DAYS,
                              lookback: int = FORECAST_LOOKBACK, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """Next ``horizon`` days of each city's daily charging share.

    Seasonal-naive by weekday: the forecast for a day is the city's charging
    share on the same weekday over the ``lookback`` days up to ``as_of``,
    falling back to its share over them all.  Every city with readings in that
    time gets the same days; later, misdated readings are left out.
    """
    plug, station = read_table(spark, root, "plug"), read_table(spark, root, "station")
    plug = plug.where(in_utc_days("ts", as_of - dt.timedelta(days=lookback - 1), as_of))
    recent = (_region_counts(plug.withColumn("day", utc_date("ts")), station, "city", ["day"])
              .withColumn("dow", F.dayofweek("day")))
    by_dow = recent.groupBy("city", "dow").agg(
        F.try_divide(F.sum("charging").cast("double"), F.sum("readings")).alias("dow_share"))
    overall = recent.groupBy("city").agg(
        F.try_divide(F.sum("charging").cast("double"), F.sum("readings")).alias("overall_share"),
        F.count(F.lit(1)).alias("basis_days"))
    day = F.explode(F.sequence(F.lit(as_of + dt.timedelta(days=1)), F.lit(as_of + dt.timedelta(days=horizon)))).alias("day")
    targets = overall.select("city", "overall_share", "basis_days", day).withColumn("dow", F.dayofweek("day")).alias("t")
    same_day = F.col("t.city").eqNullSafe(F.col("w.city")) & (F.col("t.dow") == F.col("w.dow"))
    return (targets.join(by_dow.alias("w"), same_day, "left")
            .select("t.city", "day", F.coalesce("dow_share", "overall_share").alias("forecast_share"),
                    "basis_days"))
