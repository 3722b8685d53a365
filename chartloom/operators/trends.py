"""Weekly chart trend tables over the current rows of each chart-week.

Every table here groups by (chart, chart_date) or by (chart, track). Per-week
windows are bounded by the length of a chart, per-track windows by the weeks a
track spent on one chart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartloom.operators.catalog_docs import latest_artists, latest_tracks, merged_features
from chartloom.operators.charts import current_rows, with_track_id

WEEK = ("chart", "chart_date")


def _days(c: str = "chart_date"):
    return F.datediff(F.col(c), F.lit("1970-01-01").cast("date"))


def current_with_ids(chart_entries: DataFrame, *columns: str) -> DataFrame:
    """Current chart rows with their normalised ``track_id``; ``columns`` as for ``current_rows``."""
    return with_track_id(current_rows(chart_entries, *columns))


def debuts_and_reentries(chart_entries: DataFrame) -> DataFrame:
    """Per chart-week: entries, debuts (new, first week), re-entries and the best debut."""
    rows = current_rows(chart_entries, "previous_rank", "weeks_on_chart", "track_name")
    reentry_or_debut = F.col("previous_rank") == -1
    debut = reentry_or_debut & (F.col("weeks_on_chart") == 1)
    return (rows.groupBy(*WEEK).agg(
        F.count(F.lit(1)).cast("int").alias("entries"),
        F.count_if(debut).cast("int").alias("debuts"),
        F.count_if(reentry_or_debut & ~debut).cast("int").alias("re_entries"),
        F.min(F.when(debut, F.col("rank"))).alias("best_debut_rank"),
        F.min_by(F.col("track_name"), F.when(debut, F.col("rank"))).alias("best_debut_track")))


def chart_movers(chart_entries: DataFrame, top: int = 5) -> DataFrame:
    """Per chart-week the ``top`` biggest climbers ('up') and fallers ('down') by rank change."""
    rows = (current_rows(chart_entries, "previous_rank", "track_name").where(F.col("previous_rank") > 0)
            .withColumn("move", F.col("previous_rank") - F.col("rank"))
            .where(F.col("move") != 0)
            .withColumn("direction", F.when(F.col("move") > 0, "up").otherwise("down")))
    w = Window.partitionBy(*WEEK, "direction").orderBy(F.abs("move").desc(), "rank")
    return (rows.withColumn("position", F.row_number().over(w).cast("int"))
                .where(F.col("position") <= top)
                .select(*WEEK, "direction", "position", "rank", "previous_rank", "move", "track_name"))


def label_share(chart_entries: DataFrame) -> DataFrame:
    """Per chart-week and record label: entries, streams and share of the week's streams."""
    rows = current_rows(chart_entries, "source", "streams")
    per = rows.groupBy(*WEEK, F.col("source").alias("label")).agg(
        F.count(F.lit(1)).cast("int").alias("entries"),
        F.coalesce(F.sum("streams"), F.lit(0)).cast("bigint").alias("streams"))
    total = F.sum("streams").over(Window.partitionBy(*WEEK))
    return per.withColumn("share", F.when(total != 0, F.col("streams") / total))


def label_concentration(chart_entries: DataFrame) -> DataFrame:
    """Per chart-week with streams: label count, Herfindahl index and the leading label's share."""
    shares = label_share(chart_entries).where(F.col("share").isNotNull())
    return (shares.groupBy(*WEEK).agg(
        F.count(F.lit(1)).cast("int").alias("labels"),
        (F.sum(F.col("share") * F.col("share")) * 10000.0).alias("hhi"),
        F.min_by(F.col("label"), F.struct((-F.col("share")).alias("s"), F.col("label"))).alias("top_label"),
        F.max("share").alias("top_share")))


def _row_credits(rows: DataFrame, catalog_tracks: DataFrame) -> DataFrame:
    """Rows with a catalogued track, fanned out to their distinct usable artist ids."""
    tracks = latest_tracks(catalog_tracks, ["artists"]).select(
        F.col("id").alias("_tid"),
        F.array_distinct(F.filter(F.col("artists.id"), lambda a: a.isNotNull() & (a != ""))).alias("_aids"))
    return (rows.join(tracks, rows["track_id"] == tracks["_tid"], "inner")
                .withColumn("artist_id", F.explode("_aids")).drop("_tid", "_aids"))


def artist_stream_totals(chart_entries: DataFrame, catalog_tracks: DataFrame) -> DataFrame:
    """Per chart-week and credited artist: rows, streams (once per row) and the artist's dense rank."""
    credited = _row_credits(current_with_ids(chart_entries, "uri", "streams"), catalog_tracks)
    per = credited.groupBy(*WEEK, "artist_id").agg(
        F.count(F.lit(1)).cast("int").alias("tracks"), F.sum("streams").alias("streams"))
    rank = F.dense_rank().over(Window.partitionBy(*WEEK).orderBy(F.col("streams").desc_nulls_last()))
    return per.withColumn("artist_rank", rank.cast("int"))


def _run_starts(dates: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct dates per key with a flag for dates that start a run of weekly dates."""
    prev = F.lag("chart_date").over(Window.partitionBy(*keys).orderBy("chart_date"))
    return dates.withColumn("_start", prev.isNull() | (F.datediff("chart_date", prev) != 7))


def track_chart_runs(chart_entries: DataFrame) -> DataFrame:
    """Per chart and track: first and last week, weeks present, separate runs, best rank, total streams."""
    rows = current_with_ids(chart_entries, "uri", "streams").where(F.col("track_id").isNotNull())
    per_week = rows.groupBy("chart", "track_id", "chart_date").agg(
        F.min("rank").alias("rank"), F.sum("streams").alias("streams"))
    flagged = _run_starts(per_week, ["chart", "track_id"])
    return flagged.groupBy("chart", "track_id").agg(
        F.min("chart_date").alias("first_date"), F.max("chart_date").alias("last_date"),
        F.count(F.lit(1)).cast("int").alias("weeks"),
        F.count_if("_start").cast("int").alias("runs"),
        F.min("rank").alias("best_rank"), F.sum("streams").alias("total_streams"))


def cross_chart_spread(chart_entries: DataFrame) -> DataFrame:
    """Per track: charts reached, first date anywhere, charts carrying it first, days to reach its last chart."""
    rows = current_with_ids(chart_entries, "uri").where(F.col("track_id").isNotNull())
    per_chart = rows.groupBy("track_id", "chart").agg(F.min("chart_date").alias("d"))
    agg = per_chart.groupBy("track_id").agg(
        F.count(F.lit(1)).cast("int").alias("charts"), F.min("d").alias("first_date"),
        F.max("d").alias("_last"), F.collect_list(F.struct("d", "chart")).alias("_all"))
    return agg.select(
        "track_id", "charts", "first_date",
        F.sort_array(F.transform(F.filter("_all", lambda x: x["d"] == F.col("first_date")),
                                 lambda x: x["chart"])).alias("first_charts"),
        F.datediff("_last", "first_date").alias("days_to_last_chart"))


def _week_sets(chart_entries: DataFrame) -> DataFrame:
    rows = current_with_ids(chart_entries, "uri")
    return rows.groupBy(*WEEK).agg(F.collect_set("track_id").alias("tracks"))


def chart_overlap(chart_entries: DataFrame) -> DataFrame:
    """Pairs of charts per week sharing tracks, compared as sets.

    Each track of a week adds one to every two charts that list it. Rows are
    dealt by week, so these ones are added up where they arise, and a pair's
    union follows from the sizes of both sets.
    """
    sets = _week_sets(chart_entries)
    listed = (sets.select("chart_date", F.struct("chart", F.size("tracks").alias("n")).alias("c"), F.explode("tracks").alias("track_id"))
              .repartition("chart_date").groupBy("chart_date", "track_id").agg(F.sort_array(F.collect_list("c")).alias("charts")))
    later = listed.select("chart_date", "charts", F.posexplode("charts").alias("at", "a"))
    pairs = later.select("chart_date", "a", F.explode(F.slice("charts", F.col("at") + 2, F.size("charts"))).alias("b"))
    return (pairs.groupBy("chart_date", "a", "b").agg(F.count(F.lit(1)).cast("int").alias("shared"))
            .select("chart_date", F.col("a.chart").alias("chart_a"), F.col("b.chart").alias("chart_b"), "shared",
                    (F.col("shared") / (F.col("a.n") + F.col("b.n") - F.col("shared"))).alias("jaccard")))


def weekly_turnover(chart_entries: DataFrame) -> DataFrame:
    """Per chart-week with a landed previous week: tracks entered, dropped and the turnover rate."""
    sets = _week_sets(chart_entries)
    prev = sets.select("chart", F.date_add("chart_date", 7).alias("chart_date"),
                       F.col("tracks").alias("prev"))
    j = sets.join(prev, list(WEEK), "inner")
    n = F.size("tracks")
    entered = F.size(F.array_except("tracks", "prev"))
    return j.select(*WEEK, n.cast("int").alias("tracks"), entered.cast("int").alias("entered"),
                    F.size(F.array_except("prev", "tracks")).cast("int").alias("dropped"),
                    F.when(n > 0, entered / n).alias("turnover"))


def year_end_chart(chart_entries: DataFrame, top: int = 100) -> DataFrame:
    """Per chart and year the ``top`` tracks by total streams (ties: best rank, then id)."""
    rows = (current_with_ids(chart_entries, "uri", "streams", "track_name").where(F.col("track_id").isNotNull())
            .withColumn("year", F.year("chart_date")))
    per = rows.groupBy("chart", "year", "track_id").agg(
        F.sum("streams").alias("year_streams"),
        F.count_distinct("chart_date").cast("int").alias("weeks"),
        F.min("rank").alias("best_rank"),
        F.max_by("track_name", F.struct("chart_date", (-F.col("rank")).alias("r"))).alias("track_name"))
    w = Window.partitionBy("chart", "year").orderBy(
        F.col("year_streams").desc_nulls_last(), "best_rank", "track_id")
    return (per.withColumn("position", F.row_number().over(w).cast("int"))
               .where(F.col("position") <= top)
               .select("chart", "year", "position", "track_id", "track_name", "year_streams",
                       "weeks", "best_rank"))


def number_one_runs(chart_entries: DataFrame) -> DataFrame:
    """Every run of consecutive landed weeks in which one track held rank 1 of a chart."""
    tops = (current_with_ids(chart_entries, "uri", "streams")
            .where((F.col("rank") == 1) & F.col("track_id").isNotNull()))
    w = Window.partitionBy("chart").orderBy("chart_date")
    prev_d, prev_t = F.lag("chart_date").over(w), F.lag("track_id").over(w)
    start = prev_d.isNull() | (F.datediff("chart_date", prev_d) != 7) | (prev_t != F.col("track_id"))
    runs = (tops.withColumn("_start", start.cast("int"))
                .withColumn("_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    return runs.groupBy("chart", "_run").agg(
        F.first("track_id").alias("track_id"), F.min("chart_date").alias("start_date"),
        F.max("chart_date").alias("end_date"), F.count(F.lit(1)).cast("int").alias("weeks"),
        F.sum("streams").alias("run_streams")).drop("_run")


def streams_moving_average(chart_entries: DataFrame) -> DataFrame:
    """Trailing four-week mean of streams per chart row; weeks off the chart count as zero."""
    rows = current_with_ids(chart_entries, "uri", "streams").where(F.col("track_id").isNotNull())
    w = (Window.partitionBy("chart", "track_id").orderBy(_days())
         .rangeBetween(-21, 0))
    today = _days()
    frame = F.collect_list(F.struct(_days().alias("d"), F.col("streams").alias("s"))).over(w)
    weekly = F.filter(frame, lambda x: F.pmod(today - x["d"], F.lit(7)) == 0)
    return (rows.withColumn("_w", weekly)
                .select("chart", "chart_date", "track_id", "rank", "streams",
                        F.size(F.array_distinct(F.col("_w.d"))).cast("int").alias("weeks_present"),
                        (F.aggregate("_w", F.lit(0).cast("bigint"),
                                     lambda acc, x: acc + F.coalesce(x["s"], F.lit(0))) / 4.0).alias("avg_4w")))


def release_to_debut_lag(chart_entries: DataFrame, catalog_tracks: DataFrame) -> DataFrame:
    """Days from a track's full release date to its first chart appearance, with its best rank that day."""
    rows = current_with_ids(chart_entries, "uri").where(F.col("track_id").isNotNull())
    first = rows.groupBy("track_id").agg(
        F.min(F.struct("chart_date", "rank")).alias("f"))
    tracks = (latest_tracks(catalog_tracks, ["album"])
              .where(F.col("album.release_date").rlike(r"^\d{4}-\d{2}-\d{2}$"))
              .select(F.col("id").alias("track_id"),
                      F.try_to_date(F.col("album.release_date"), "yyyy-MM-dd").alias("release_date"))
              .where(F.col("release_date").isNotNull()))
    return (first.join(tracks, "track_id")
            .select("track_id", "release_date", F.col("f.chart_date").alias("first_chart_date"),
                    F.datediff("f.chart_date", "release_date").alias("lag_days"),
                    F.col("f.rank").alias("first_rank")))


PROFILE_FEATURES = ("danceability", "energy", "valence", "acousticness", "speechiness", "tempo",
                    "loudness")


def feature_weekly_profile(chart_entries: DataFrame, audio_features: DataFrame) -> DataFrame:
    """Per chart-week the stream-weighted audio profile and the share of streams with features."""
    rows = current_with_ids(chart_entries, "uri", "streams")
    feats = merged_features(audio_features, PROFILE_FEATURES).withColumn("_has", F.lit(True))
    j = rows.join(feats, rows["track_id"] == feats["id"], "left")
    s = F.col("streams")
    aggs = [F.try_divide(F.sum(F.when(F.col(f).isNotNull(), s * F.col(f))),
                         F.sum(F.when(F.col(f).isNotNull(), s).cast("double"))).alias(f)
            for f in PROFILE_FEATURES]
    out = j.groupBy(*WEEK).agg(
        *aggs, F.sum(F.when(F.col("_has"), s)).alias("_cov"), F.sum(s).alias("_tot"))
    return (out.where(F.col("_tot") > 0)
               .select(*WEEK, *PROFILE_FEATURES,
                       (F.coalesce(F.col("_cov"), F.lit(0)) / F.col("_tot")).alias("covered_share")))


def genre_weekly_share(chart_entries: DataFrame, catalog_tracks: DataFrame,
                       catalog_artists: DataFrame) -> DataFrame:
    """Per chart-week and genre of the credited artists: rows, streams and share of the week."""
    credits = latest_tracks(catalog_tracks, ["artists"]).select("id", F.explode(F.array_distinct("artists.id")).alias("_aid"))
    artists = latest_artists(catalog_artists, ["genres"]).select(F.col("id").alias("_aid"), "genres")
    genres = credits.join(artists, "_aid").groupBy(F.col("id").alias("track_id")).agg(
        F.array_distinct(F.flatten(F.collect_set("genres"))).alias("_genres"))
    rows = current_with_ids(chart_entries, "uri", "streams").join(genres, "track_id", "left")
    total = F.sum("streams").over(Window.partitionBy(*WEEK))
    return (rows.withColumn("_tot", total).withColumn("genre", F.explode("_genres"))
            .groupBy(*WEEK, "genre").agg(F.count(F.lit(1)).cast("int").alias("tracks"), F.sum("streams").alias("streams"),
                                         F.first("_tot").alias("_tot"))
            .select(*WEEK, "genre", "tracks", "streams",
                    F.try_divide(F.col("streams").cast("double"), F.col("_tot")).alias("share")))


def chart_week_summary(chart_entries: DataFrame, catalog_tracks: DataFrame) -> DataFrame:
    """Per chart-week: entries, streams, labels, catalogued rows, explicit share and mean duration."""
    rows = current_with_ids(chart_entries, "uri", "source", "streams")
    tracks = latest_tracks(catalog_tracks, ["explicit", "duration_ms"]).select(
        F.col("id").alias("_tid"), "explicit", "duration_ms")
    j = rows.join(tracks, rows["track_id"] == tracks["_tid"], "left")
    found = F.col("_tid").isNotNull()
    s = F.col("streams")
    out = j.groupBy(*WEEK).agg(
        F.count(F.lit(1)).cast("int").alias("entries"), F.sum(s).alias("total_streams"),
        F.count_distinct("source").cast("int").alias("labels"),
        F.count_if(found).cast("int").alias("found"),
        F.sum(F.when(found & F.coalesce(F.col("explicit"), F.lit(False)), s)).alias("_exp"),
        F.sum(F.when(found, s)).alias("_fs"),
        F.avg(F.when(found, F.col("duration_ms"))).alias("mean_duration_ms"))
    return out.select(*WEEK, "entries", "total_streams", "labels", "found",
                      F.when(F.col("_fs") != 0, F.coalesce(F.col("_exp"), F.lit(0)) / F.col("_fs"))
                      .alias("explicit_share"), "mean_duration_ms")


def chart_history_rebuild(chart_entries: DataFrame) -> DataFrame:
    """Recomputes peak rank, previous rank and weeks on chart from landed history and flags agreement."""
    rows = current_with_ids(chart_entries, "uri", "peak_rank", "previous_rank", "weeks_on_chart")
    upto = Window.partitionBy("chart", "track_id").orderBy(_days()).rangeBetween(Window.unboundedPreceding, 0)
    prev = Window.partitionBy("chart", "track_id").orderBy(_days()).rangeBetween(-7, -7)
    has = F.col("track_id").isNotNull()
    out = rows.select(
        *WEEK, "rank", "track_id", "peak_rank", "previous_rank", "weeks_on_chart",
        F.when(has, F.min("rank").over(upto)).alias("derived_peak_rank"),
        F.when(has, F.coalesce(F.min("rank").over(prev), F.lit(-1))).alias("derived_previous_rank"),
        # Distinct dates up to this one = dense rank of the date within the track's rows.
        F.when(has, F.dense_rank().over(Window.partitionBy("chart", "track_id").orderBy("chart_date")))
         .cast("int").alias("derived_weeks"))
    agrees = F.coalesce((F.col("derived_peak_rank") == F.col("peak_rank"))
                        & (F.col("derived_previous_rank") == F.col("previous_rank"))
                        & (F.col("derived_weeks") == F.col("weeks_on_chart")), F.lit(False))
    return out.withColumn("agrees", agrees)


HISTORY_FEATURES = ("danceability", "energy", "speechiness", "acousticness", "instrumentalness", "liveness", "valence",
                    "loudness", "tempo")


def chart_feature_history(chart_entries: DataFrame, audio_features: DataFrame) -> DataFrame:
    """Per chart, track and audio feature: its value, the track's weeks there, and their correlation over the chart.

    The correlation is null where fewer than two tracks have the feature, or
    all of them agree in it or in their weeks.
    """
    life = (current_with_ids(chart_entries, "uri", "weeks_on_chart").where(F.col("track_id").isNotNull())
            .groupBy("chart", "track_id").agg(F.max("weeks_on_chart").alias("weeks")))
    number = lambda c: F.when(~F.isnan(c), F.col(c))
    values = (audio_features.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("track_id"))
              .agg(*[F.max(number(c)).alias(c) for c in HISTORY_FEATURES]))
    pairs = (life.join(values, "track_id")
             .select("chart", "track_id", "weeks", F.explode(F.array(*[
                 F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in HISTORY_FEATURES])).alias("f"))
             .select("chart", "track_id", "weeks", "f.*").where(F.col("value").isNotNull()))
    varied = (F.min("value") < F.max("value")) & (F.min("weeks") < F.max("weeks"))
    strength = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.try_divide(
        F.covar_pop("value", "weeks"), F.stddev_pop("value") * F.stddev_pop("weeks"))))
    # A chart's tracks grow with its history, so they are aggregated and joined rather than gathered in a window.
    by_feature = pairs.groupBy("chart", "feature").agg(F.when(varied, strength).alias("correlation"))
    return pairs.join(by_feature, ["chart", "feature"]).select("chart", "track_id", "feature", "value", "weeks", "correlation")


def breakout_scores(chart_entries: DataFrame) -> DataFrame:
    """How far a track's weekly stream growth stands out from the usual growth on its chart that week.

    The score is robust: distance from the median growth in units of the
    median absolute deviation, scaled to match standard deviations.
    """
    weekly = (current_with_ids(chart_entries, "uri", "streams").where(F.col("track_id").isNotNull())
              .groupBy(*WEEK, "track_id").agg(F.max("streams").alias("streams")).where(F.col("streams") > 0))
    before = weekly.select("chart", F.date_add("chart_date", 7).alias("chart_date"), "track_id",
                           F.col("streams").alias("previous_streams"))
    week = Window.partitionBy(*WEEK)
    return (weekly.join(before, [*WEEK, "track_id"])
            .withColumn("growth", F.ln(F.col("streams") / F.col("previous_streams")))
            .withColumn("_off", F.col("growth") - F.median("growth").over(week))
            .withColumn("_spread", F.median(F.abs("_off")).over(week))
            .select(*WEEK, "track_id", "streams", "previous_streams", "growth",
                    F.when(F.col("_spread") != 0, 0.6745 * F.col("_off") / F.col("_spread")).alias("score")))


def chart_survival(chart_entries: DataFrame) -> DataFrame:
    """Per chart, the chance that a debuting track is still listed after each number of weeks (Kaplan-Meier).

    A track whose run ends where the next week never landed counts as at risk
    up to there, not as dropped.
    """
    rows = current_with_ids(chart_entries, "uri", "previous_rank", "weeks_on_chart")
    landed = rows.select("chart", F.date_sub("chart_date", 7).alias("_last"), F.lit(True).alias("_seen")).distinct()
    debut = (F.col("previous_rank") == -1) & (F.col("weeks_on_chart") == 1)
    listed = (rows.where(F.col("track_id").isNotNull()).groupBy("chart", "track_id", "chart_date")
              .agg(F.coalesce(F.bool_or(debut), F.lit(False)).alias("_debut")))
    track = Window.partitionBy("chart", "track_id").orderBy("chart_date")
    runs = _run_starts(listed, ["chart", "track_id"]).withColumn("_run", F.sum(F.col("_start").cast("int")).over(track))
    lives = (runs.withColumn("_last", F.max("chart_date").over(Window.partitionBy("chart", "track_id", "_run")))
             .where("_debut").withColumn("week", F.expr("datediff(_last, chart_date) div 7 + 1").cast("int"))
             .join(landed, ["chart", "_last"], "left")
             .groupBy("chart", "week").agg(F.count("*").alias("n"), F.count("_seen").alias("dropped")))
    weeks = lives.groupBy("chart").agg(F.max("week").alias("_most")).select(
        "chart", F.explode(F.sequence(F.lit(1), "_most")).alias("week"))
    chart = Window.partitionBy("chart").orderBy("week")
    return (weeks.join(lives, ["chart", "week"], "left").fillna(0, ["n", "dropped"])
            .withColumn("at_risk", F.sum("n").over(chart.rowsBetween(0, Window.unboundedFollowing)))
            .select("chart", "week", "at_risk", "dropped",
                    F.product(1 - F.col("dropped") / F.col("at_risk")).over(chart).alias("survival")))


def market_lead_lag(chart_entries: DataFrame) -> DataFrame:
    """For every two charts, how often a track they share entered one before the other, and by how many days.

    Entries on a chart's first landed date don't count, as the track may have
    been there before.
    """
    rows = current_with_ids(chart_entries, "uri")
    began = rows.groupBy("chart").agg(F.min("chart_date").alias("_began"))
    entries = (rows.where(F.col("track_id").isNotNull()).groupBy("chart", "track_id")
               .agg(F.min("chart_date").alias("entry")).join(began, "chart").where(F.col("entry") > F.col("_began")))
    side = lambda s: entries.select("track_id", F.col("chart").alias(f"chart_{s}"), F.col("entry").alias(f"_{s}"))
    # Leads take few values, so counting them first keeps little per pair of charts.
    leads = (side("a").join(side("b"), "track_id").where(F.col("chart_a") < F.col("chart_b"))
             .groupBy("chart_a", "chart_b", F.datediff("_b", "_a").alias("lead")).agg(F.count("*").alias("n")))
    total = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(0))
    return leads.groupBy("chart_a", "chart_b").agg(
        F.sum("n").alias("tracks"), total(F.col("lead") > 0).alias("a_first"), total(F.col("lead") < 0).alias("b_first"),
        total(F.col("lead") == 0).alias("same_week"),
        F.percentile("lead", 0.5, F.col("n")).cast("double").alias("median_lead_days"))
