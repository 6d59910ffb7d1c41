"""What nodes at a site measured: forecast accuracy, sensor errors, plant growth diary, monthly climate."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake import config
from fleetlake.functions import numeric as N
from fleetlake.functions.timefmt import local_time, minus_seconds

#: Measures of nodes and what the weather service calls them.
SERVICE_NAMES = {"temperature": "temperature_2m", "humidity": "relative_humidity_2m", "pressure": "pressure_msl"}
FULL_MINUTE = "^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}$"
FULL_HOUR = "^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:00$"


def at_sites(minutes: DataFrame, placements: DataFrame) -> DataFrame:
    """Minutes of devices that stand at a known site, with that site."""
    placed = placements.filter(F.col("site").isNotNull()).select(F.col("name").alias("device"), "site")
    return minutes.join(placed, "device")


def forecast_accuracy(
    forecasts: DataFrame, minutes: DataFrame, placements: DataFrame, offset_seconds: int = config.LOCAL_OFFSET_SECONDS
) -> DataFrame:
    """Bias and mean absolute error of hourly temperature forecasts per site and days ahead."""
    measured = at_sites(minutes.filter(F.col("temperature").isNotNull()), placements)
    observed = measured.groupBy("site", F.date_trunc("hour", "minute").alias("hour")).agg(*N.mean_parts(F.col("temperature"), "t"))
    observed = observed.select("site", "hour", N.mean_from_parts("t", 2).alias("observed"))
    entries = forecasts.filter(F.col("current").isNotNull()).select(
        "site", "fetched_at", F.inline(F.arrays_zip("hourly.time", "hourly.temperature_2m"))
    )
    wall = F.when(F.col("time").rlike(FULL_HOUR), F.try_to_timestamp(F.col("time"), F.lit("yyyy-MM-dd'T'HH:mm")))
    predicted = entries.filter(F.col("temperature_2m").isNotNull()).select(
        "site", "fetched_at", "temperature_2m", minus_seconds(wall, offset_seconds).alias("hour")
    ).filter(F.col("hour") >= F.col("fetched_at"))
    ahead = F.unix_micros("hour") - F.unix_micros("fetched_at")
    # Decimals keep differences exact.
    error = F.col("temperature_2m").cast("decimal(18,6)") - F.col("observed").cast("decimal(18,6)")
    pairs = predicted.join(observed, ["site", "hour"]).select(
        "site", F.floor(ahead / F.lit(86_400_000_000)).cast("int").alias("lead_day"), error.alias("error")
    )
    errors = pairs.groupBy("site", "lead_day").agg(
        F.count(F.lit(1)).alias("n"), *N.mean_parts(F.col("error"), "bias"), *N.mean_parts(F.abs("error"), "mae")
    )
    return errors.select("site", "lead_day", "n", N.mean_from_parts("bias", 2).alias("bias"), N.mean_from_parts("mae", 2).alias("mae"))


def calibrate_nodes(
    forecasts: DataFrame, minutes: DataFrame, placements: DataFrame, offset_seconds: int = config.LOCAL_OFFSET_SECONDS
) -> DataFrame:
    """What to add to each node's measures so that they agree with the weather service at its site.

    Current conditions of the service stand for the fifteen minutes from their time on.
    """
    wall = F.when(F.col("current.time").rlike(FULL_MINUTE), F.try_to_timestamp(F.col("current.time"), F.lit("yyyy-MM-dd'T'HH:mm")))
    service = forecasts.withColumn("__from", minus_seconds(wall, offset_seconds)).filter(F.col("__from").isNotNull()).select(
        "site", "current", F.explode(F.expr("sequence(__from, __from + interval 14 minutes, interval 1 minute)")).alias("minute")
    )
    met = at_sites(minutes, placements).join(service, ["site", "minute"])
    both = [F.struct(F.lit(m).alias("measure"), F.col(m).alias("node"), F.col("current")[c].alias("service")) for m, c in SERVICE_NAMES.items()]
    # Decimals keep differences exact.
    error = F.col("service").cast("decimal(18,6)") - F.col("node").cast("decimal(18,6)")
    pairs = met.select("device", F.inline(F.array(*both))).select("device", "measure", error.alias("error")).filter(F.col("error").isNotNull())
    errors = pairs.groupBy("device", "measure").agg(F.count(F.lit(1)).alias("n"), *N.mean_parts(F.col("error"), "e"))
    return errors.select("device", "measure", "n", N.mean_from_parts("e", 2).alias("correction"))


def growth_diary(
    photos: DataFrame, minutes: DataFrame, placements: DataFrame, offset_seconds: int = config.LOCAL_OFFSET_SECONDS
) -> DataFrame:
    """Images per camera and local day beside the temperature and light measured at its site."""
    images = photos.groupBy("camera", F.to_date(local_time(F.col("captured_at"), offset_seconds)).alias("day")).agg(
        F.count(F.lit(1)).alias("images")
    )
    weather = at_sites(minutes, placements).groupBy(
        "site", F.to_date(local_time(F.col("minute"), offset_seconds)).alias("day")
    ).agg(F.max("temperature").alias("high"), F.min("temperature").alias("low"), *N.mean_parts(F.col("lux"), "lux"))
    weather = weather.select("site", "day", "high", "low", N.mean_from_parts("lux", 1).alias("mean_lux"))
    cameras = placements.select(F.col("name").alias("camera"), "site")
    return images.join(cameras, "camera", "left").join(weather, ["site", "day"], "left").select(
        "camera", "day", "site", "images", "high", "low", "mean_lux"
    )


def monthly_climate(minutes: DataFrame, offset_seconds: int = config.LOCAL_OFFSET_SECONDS) -> DataFrame:
    """Mean temperature, daily highs and lows per device and local month, and the change in a year."""
    rows = minutes.filter(F.col("temperature").isNotNull())
    daily = rows.groupBy("device", F.to_date(local_time(F.col("minute"), offset_seconds)).alias("day")).agg(
        *N.mean_parts(F.col("temperature"), "t"), F.max("temperature").alias("high"), F.min("temperature").alias("low")
    )
    monthly = daily.groupBy("device", F.year("day").alias("year"), F.month("day").alias("month_no")).agg(
        F.count(F.lit(1)).alias("days"), *N.merged_mean_parts("t"), *N.mean_parts(F.col("high"), "high"), *N.mean_parts(F.col("low"), "low")
    ).select(
        "device", "year", "month_no", "days", N.mean_from_parts("t", 2).alias("mean_temp"),
        N.mean_from_parts("high", 2).alias("mean_high"), N.mean_from_parts("low", 2).alias("mean_low"),
    )
    same_month = Window.partitionBy("device", "month_no").orderBy("year")
    before = F.when(F.lag("year").over(same_month) == F.col("year") - 1, F.lag("mean_temp").over(same_month))
    return monthly.select(
        "device", F.format_string("%04d-%02d", "year", "month_no").alias("month"), "days", "mean_temp", "mean_high", "mean_low",
        F.round(F.col("mean_temp") - before, 2).alias("change"),
    )
