"""Archived weather forecasts: validity, the forecast in force and derived views.

A forecast response is one row of nested structs of parallel arrays; every
view here is a projection or a ``posexplode`` of that row, so the work is
narrow and per fetch.  Local time strings (``YYYY-MM-DDTHH:MM``) are compared
as instants after parsing.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.timefmt import as_timestamp

COMPASS = ["N", "NE", "E", "SE", "S", "SW", "W", "NW"]
# Mean synodic month in days and a reference new moon (UTC).
SYNODIC_DAYS = 29.530588853
NEW_MOON_EPOCH = "2000-01-06 18:14:00"


def local_instant(text: Column) -> Column:
    """Parse a local ``YYYY-MM-DDTHH:MM`` (or ``YYYY-MM-DD``) string for ordering."""
    return F.coalesce(
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm")), F.try_to_timestamp(text, F.lit("yyyy-MM-dd"))
    )


def read_forecasts(forecasts: DataFrame) -> DataFrame:
    """Each fetch with its validity and block sizes; a fetch without ``current`` failed."""
    n_hourly = F.when(F.col("hourly").isNotNull(), F.size(F.col("hourly.time")))
    n_daily = F.when(F.col("daily").isNotNull(), F.size(F.col("daily.time")))
    return forecasts.select(
        "site", "fetched_at", F.col("current").isNotNull().alias("valid"),
        F.when(F.col("hourly.time").isNotNull(), n_hourly).cast("int").alias("n_hourly"),
        F.when(F.col("daily.time").isNotNull(), n_daily).cast("int").alias("n_daily"),
        "error",
    )


def valid_fetches(forecasts: DataFrame) -> DataFrame:
    return forecasts.filter(F.col("current").isNotNull())


def forecast_in_force(forecasts: DataFrame, as_of) -> DataFrame:
    """The whole newest successful fetch per site at ``as_of``."""
    rows = valid_fetches(forecasts).filter(F.col("fetched_at") <= as_timestamp(as_of))
    w = Window.partitionBy("site").orderBy(
        F.col("fetched_at").desc(), F.col("current.time").desc_nulls_last(), F.col("current.temperature_2m").desc_nulls_last()
    )
    return rows.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1).drop("__rn")


def latest_forecast(forecasts: DataFrame, as_of) -> DataFrame:
    chosen = forecast_in_force(forecasts, as_of)
    return chosen.select(
        "site", "fetched_at", F.col("current.time").alias("current_time"), F.col("current.temperature_2m").alias("temperature_2m"),
        F.col("current.relative_humidity_2m").alias("relative_humidity_2m"), F.col("current.weather_code").alias("weather_code"),
    )


def forecast_summary(forecasts: DataFrame, as_of) -> DataFrame:
    """Current conditions, first-day high and low, sunrise and sunset as ``HH:MM``."""
    chosen = forecast_in_force(forecasts, as_of)

    def first(c):
        return F.try_element_at(F.col(c), F.lit(1))

    return chosen.select(
        "site", "fetched_at", F.col("current.temperature_2m").alias("temperature"),
        F.col("current.relative_humidity_2m").alias("humidity"), first("daily.temperature_2m_max").alias("high"),
        first("daily.temperature_2m_min").alias("low"), F.right(first("daily.sunrise"), F.lit(5)).alias("sunrise"),
        F.right(first("daily.sunset"), F.lit(5)).alias("sunset"),
    )


def forecast_hourly(forecasts: DataFrame, n: int = 24) -> DataFrame:
    """The first ``n`` hourly time and temperature pairs of every successful fetch, by position."""
    rows = valid_fetches(forecasts).filter(F.col("hourly").isNotNull())
    exploded = rows.select(
        "site", "fetched_at", "hourly", F.posexplode(F.slice(F.col("hourly.time"), 1, n)).alias("pos", "time")
    )
    return exploded.select(
        "site", "fetched_at", F.col("pos").cast("int").alias("pos"), "time",
        F.try_element_at(F.col("hourly.temperature_2m"), F.col("pos") + 1).alias("temperature_2m"),
    )


def forecast_daily(forecasts: DataFrame) -> DataFrame:
    """Every forecast day as an ``MM-DD`` label with high and low."""
    rows = valid_fetches(forecasts).filter(F.col("daily").isNotNull())
    exploded = rows.select("site", "fetched_at", "daily", F.posexplode(F.col("daily.time")).alias("pos", "day"))

    def at(c):
        return F.try_element_at(F.col(c), F.col("pos") + 1)

    return exploded.select(
        "site", "fetched_at", F.col("pos").cast("int").alias("pos"), F.substring("day", 6, 5).alias("label"),
        at("daily.temperature_2m_max").alias("high"), at("daily.temperature_2m_min").alias("low"),
    )


def align_forecast_hour(forecasts: DataFrame) -> DataFrame:
    """Match each fetch's current time to its hour (or the first later hour) in the hourly block."""
    rows = valid_fetches(forecasts)
    times = F.col("hourly.time")
    cur = local_instant(F.col("current.time"))
    hour = F.date_trunc("hour", cur)
    idx = F.sequence(F.lit(1), F.greatest(F.size(times), F.lit(1)))
    has_times = times.isNotNull() & (F.size(times) > 0)
    exact = F.filter(idx, lambda i: local_instant(F.element_at(times, i)) == hour)
    later = F.filter(idx, lambda i: local_instant(F.element_at(times, i)) > cur)
    pos = F.when(has_times & cur.isNotNull(), F.coalesce(F.try_element_at(exact, F.lit(1)), F.try_element_at(later, F.lit(1))))
    staged = rows.withColumn("__pos", pos)

    def at(c):
        return F.when(F.col("__pos").isNotNull(), F.try_element_at(F.col(c), F.col("__pos")))

    return staged.select(
        "site", "fetched_at", F.col("current.time").alias("current_time"), at("hourly.time").alias("matched_time"),
        at("hourly.uv_index").alias("uv_index"), at("hourly.visibility").alias("visibility"),
        at("hourly.dewpoint_2m").alias("dewpoint_2m"),
    )


def day_curve(forecasts: DataFrame, as_of, day_offsets=(0, 1)) -> DataFrame:
    """Hours 00:00 to 24:00 of today or tomorrow from the forecast in force, night flagged."""
    chosen = forecast_in_force(forecasts, as_of)
    per_day = chosen.select(
        "site", "hourly", "daily", F.explode(F.array(*[F.lit(int(d)) for d in day_offsets])).alias("day_offset")
    )
    k = F.col("day_offset") + 1
    day_start = F.try_to_timestamp(F.try_element_at(F.col("daily.time"), k), F.lit("yyyy-MM-dd"))
    staged = per_day.select(
        "site", "day_offset", "hourly", day_start.alias("__start"),
        local_instant(F.try_element_at(F.col("daily.sunrise"), k)).alias("__rise"),
        local_instant(F.try_element_at(F.col("daily.sunset"), k)).alias("__set"),
    )
    points = staged.select(
        "site", "day_offset", "hourly", "__start", "__rise", "__set",
        F.posexplode(F.col("hourly.time")).alias("pos", "time"),
    )
    at = local_instant(F.col("time"))
    end = F.col("__start") + F.expr("INTERVAL 1 DAY")
    kept = points.filter((at >= F.col("__start")) & (at <= end))
    night = F.when(F.col("__rise").isNotNull() & F.col("__set").isNotNull(), (at < F.col("__rise")) | (at >= F.col("__set")))
    return kept.select(
        "site", F.col("day_offset").cast("int").alias("day_offset"), "time",
        F.try_element_at(F.col("hourly.temperature_2m"), F.col("pos") + 1).alias("temperature_2m"), night.alias("is_night"),
    )


def enrich_conditions(forecasts: DataFrame, heat_c: float = 30.0, rain_mm: float = 0.1) -> DataFrame:
    """Wind heading (the way it blows toward), compass point, heat and rain flags."""
    rows = valid_fetches(forecasts)
    heading = F.pmod(F.col("current.wind_direction_10m") + F.lit(180.0), F.lit(360.0))
    idx = F.pmod(F.floor((heading + F.lit(22.5)) / F.lit(45.0)), F.lit(8)).cast("int")
    compass = F.element_at(F.array(*[F.lit(c) for c in COMPASS]), idx + 1)
    return rows.select(
        "site", "fetched_at", heading.alias("heading"), F.when(heading.isNotNull(), compass).alias("compass"),
        (F.col("current.temperature_2m") >= F.lit(heat_c)).alias("is_hot"),
        (F.col("current.precipitation") >= F.lit(rain_mm)).alias("is_rain"),
    )


def label_weather(forecasts: DataFrame, codes: DataFrame) -> DataFrame:
    """Text label for each fetch's current weather code; unknown codes keep the row."""
    rows = valid_fetches(forecasts).select("site", "fetched_at", F.col("current.weather_code").alias("weather_code"))
    lookup = codes.select(F.col("weather_code").cast("bigint").alias("weather_code"), "label")
    return rows.join(lookup, on="weather_code", how="left").select("site", "fetched_at", "weather_code", "label")


def high_vs_outlook(forecasts: DataFrame) -> DataFrame:
    """Today's high against the mean high of the whole outlook."""
    rows = valid_fetches(forecasts).filter(F.col("daily").isNotNull())
    highs = F.filter(F.col("daily.temperature_2m_max"), lambda x: x.isNotNull())
    mean = F.when(F.size(highs) > 0, F.aggregate(highs, F.lit(0.0), lambda a, x: a + x) / F.size(highs))
    today = F.try_element_at(F.col("daily.temperature_2m_max"), F.lit(1))
    return rows.select("site", "fetched_at", today.alias("today_high"), mean.alias("outlook_mean")).withColumn(
        "delta", F.col("today_high") - F.col("outlook_mean")
    )


def precipitation_outlook(forecasts: DataFrame) -> DataFrame:
    """Today's precipitation and the next later forecast day with rain."""
    rows = valid_fetches(forecasts).filter(F.col("daily").isNotNull())
    precip = F.col("daily.precipitation_sum")
    n = F.coalesce(F.size(F.col("daily.time")), F.lit(0))
    idx = F.sequence(F.lit(2), F.greatest(n, F.lit(2)))
    wet = F.filter(idx, lambda i: (i <= n) & F.coalesce(F.try_element_at(precip, i) > 0, F.lit(False)))
    first_wet = F.try_element_at(wet, F.lit(1))
    return rows.select(
        "site", "fetched_at", F.try_element_at(precip, F.lit(1)).alias("today_mm"),
        F.when(first_wet.isNotNull(), F.try_element_at(F.col("daily.time"), first_wet)).alias("next_wet_day"),
    )


def moon_phase(df: DataFrame, time_col: str = "fetched_at") -> DataFrame:
    """Lunar age, lit fraction, waxing flag and days to full and new moon at ``time_col``."""
    period = F.lit(SYNODIC_DAYS)
    days = (F.unix_micros(F.col(time_col)) - F.unix_micros(as_timestamp(NEW_MOON_EPOCH))) / F.lit(86_400_000_000.0)
    age = F.pmod(days, period)
    return df.withColumn("age_days", age).select(
        "*",
        ((F.lit(1.0) - F.cos(F.lit(2 * math.pi) * F.col("age_days") / period)) / 2).alias("lit"),
        (F.col("age_days") < period / 2).alias("waxing"),
        F.pmod(period / 2 - F.col("age_days"), period).alias("days_to_full"),
        F.pmod(period - F.col("age_days"), period).alias("days_to_new"),
    )
