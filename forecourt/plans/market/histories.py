"""How each advert's price and mileage moved over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    datediff,
    exp,
    expr,
    lag,
    lead,
    lit,
    log,
    max_by,
    min_by,
    row_number,
    trunc,
    when,
)

from forecourt.functions.numbers import parse_mileage
from forecourt.plans.market.sightings import (
    daily_prices,
    listing_day_window,
    get_observations_with_id,
)


def build_price_history(staging: DataFrame) -> DataFrame:
    """One row per advert and run of equal daily prices, valid until the next run starts."""
    days = listing_day_window()
    starts = daily_prices(staging).withColumns(
        {
            "previous_price": lag("price").over(days),
            "days_left": count("*").over(Window.partitionBy("listing_id"))
            - row_number().over(days)
            + 1,
        }
    )
    return starts.filter("price IS DISTINCT FROM previous_price").select(
        "listing_id",
        row_number().over(days).alias("version"),
        "price",
        col("day").alias("valid_from"),
        lead("day").over(days).alias("valid_to"),
        (col("days_left") - lead("days_left", default=0).over(days))
        .cast("int")
        .alias("days_seen"),
    )


def summarize_price_cuts(staging: DataFrame) -> DataFrame:
    """For each advert whose daily price ever fell: how often, how soon and how far."""
    moves = daily_prices(staging).withColumn(
        "cut", lag("price").over(listing_day_window()) - col("price")
    )
    adverts = moves.groupBy("listing_id").agg(
        min_by("price", "day").alias("first_price"),
        max_by("price", "day").alias("last_price"),
        expr("int(count_if(cut > 0)) AS cuts"),
        expr("int(count_if(cut < 0)) AS rises"),
        expr(
            "datediff(min(day) FILTER (WHERE cut > 0), min(day)) AS days_to_first_cut"
        ),
        F.max("cut").alias("largest_cut"),
    )
    return adverts.filter("cuts > 0").withColumn(
        "kept_ratio", expr("last_price / first_price")
    )


def find_mileage_rollbacks(staging: DataFrame) -> DataFrame:
    """The days on which an advert's highest mileage was below one that it had shown on an earlier day."""
    readings = get_observations_with_id(staging).withColumn(
        "reading", parse_mileage("mileage")
    )
    daily = (
        readings.groupBy("listing_id", "day")
        .agg(F.max("reading").alias("mileage"))
        .filter("mileage > 0")
    )
    earlier_days = listing_day_window().rowsBetween(Window.unboundedPreceding, -1)
    peak = expr("max(struct(mileage, -unix_date(day) AS earliness, day))").over(
        earlier_days
    )
    rolled_back = daily.withColumn("peak", peak).filter("mileage < peak.mileage")
    return rolled_back.selectExpr(
        "listing_id",
        "day AS seen_date",
        "mileage",
        "peak.mileage AS earlier_max",
        "peak.day AS earlier_date",
        "peak.mileage - mileage AS rollback_km",
    )


def compare_week_over_week(staging: DataFrame) -> DataFrame:
    """The adverts ``added``, ``removed`` or ``repriced`` between the last seven days and the seven before."""
    rows = get_observations_with_id(staging)
    # Found first, the last day becomes a literal, and only a literal bound reaches the scan.
    last_day = lit(
        rows.selectExpr("string(max(day) FILTER (WHERE amount > 0))").first()[0]
    ).cast("date")
    recent = rows.filter(
        col("processing_date") >= date_sub(last_day, 13).cast("timestamp_ntz")
    )
    fortnight = recent.withColumn("age", datediff(last_day, "day")).filter("age >= 0")
    # Amounts have at most nine digits, so this orders by recency and then by price.
    ordered = fortnight.withColumn("precedence", expr("age * 1000000000L + amount"))
    adverts = ordered.groupBy("listing_id").agg(
        expr("min_by(amount, precedence) FILTER (WHERE age >= 7) AS old_price"),
        expr("min_by(amount, precedence) FILTER (WHERE age < 7) AS new_price"),
    )
    return adverts.filter("old_price IS DISTINCT FROM new_price").selectExpr(
        "listing_id",
        "IF(old_price IS NULL, 'added', IF(new_price IS NULL, 'removed', 'repriced')) AS change_kind",
        "old_price",
        "new_price",
    )


def compute_matched_price_index(staging: DataFrame) -> DataFrame:
    """A weekly index per model that starts at 100 and follows only adverts priced in two weeks running.

    It chains geometric means of price ratios (a Jevons index), so the mix of cars cannot move it.
    """
    rows = get_observations_with_id(staging).withColumn(
        "week_start", trunc("day", "week")
    )
    weekly = rows.groupBy("car_model", "listing_id", "week_start").agg(
        F.min("amount").alias("price")
    )
    weeks = Window.partitionBy("car_model", "listing_id").orderBy("week_start")
    follows_on = datediff("week_start", lag("week_start").over(weeks)) == 7
    log_ratio = when(follows_on, log(col("price") / lag("price").over(weeks)))
    moves = weekly.filter("price > 0").withColumn("log_ratio", log_ratio)
    links = moves.groupBy("car_model", "week_start").agg(
        count("*").alias("adverts"),
        count("log_ratio").alias("matched"),
        expr("nvl(avg(log_ratio), 0) AS link"),
    )
    chained = F.sum("link").over(Window.partitionBy("car_model").orderBy("week_start"))
    return links.withColumns(
        {"weekly_ratio": exp("link"), "price_index": 100 * exp(chained)}
    ).drop("link")
