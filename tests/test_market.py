"""Tests that compare approximate or partly nondeterministic market reports with exact counts."""

from collections import Counter, defaultdict
from datetime import timedelta
from statistics import mean, stdev

from forecourt.plans.market import concentration, queries, turnover
from forecourt.plans.market.price_stats import PriceStatistics
from tests.support import (
    assert_same_rows,
    run_reference_query,
    create_staging_df,
    read_table_rows,
    values,
)


def test_duplicates_are_numbered_from_one_per_listing_and_model(spark, dataset):
    columns = ("listing_id", "car_model", "price", "state", "processing_date")
    rows = [
        {name: row[name] for name in columns}
        for row in read_table_rows(dataset, "staging_listings")
    ]
    rows = [
        row | {"car_model": "Myvi"} if row["car_model"].lower() == "myvi" else row
        for row in rows
    ]
    group_sizes = Counter((row["listing_id"], row["car_model"]) for row in rows)
    expected_row_numbers = [
        {
            "listing_id": listing_id,
            "car_model": model,
            "row_num": index + 1,
            "copies": size,
        }
        for (listing_id, model), size in group_sizes.items()
        for index in range(size)
    ]
    result_df = queries.number_duplicates(spark, dataset)
    assert_same_rows(result_df.select(*columns), rows)
    assert_same_rows(result_df.drop(*columns[2:]), expected_row_numbers)


def test_active_listing_estimates_are_within_five_percent(spark, dataset):
    listing_ids = defaultdict(list)
    for row in run_reference_query(dataset, "sightings"):
        if row["listing_id"] is not None:
            listing_ids[row["car_model"], row["day"]].append(row["listing_id"])
    estimates = queries.approx_active_listings(spark, dataset).collect()
    assert sorted((row.car_model, row.seen_date) for row in estimates) == sorted(
        listing_ids
    )
    for model, day, row_count, day_listings, week_listings in estimates:
        weekly_ids = {
            key
            for days_ago in range(7)
            for key in listing_ids.get((model, day - timedelta(days_ago)), ())
        }
        assert row_count == len(listing_ids[model, day])
        for estimate, exact in (
            (day_listings, len(set(listing_ids[model, day]))),
            (week_listings, len(weekly_ids)),
        ):
            assert abs(estimate - exact) <= max(3, 0.05 * exact)


def test_price_quantile_rank_error_is_within_one_percent(spark, dataset):
    prices_by_group = defaultdict(list)
    for row in run_reference_query(dataset, "sightings"):
        if row["amount"]:
            prices_by_group[row["car_model"], row["state"]].append(row["amount"])
    estimates = queries.approx_price_quantiles(spark, dataset).collect()
    assert sorted((row.car_model, row.state) for row in estimates) == sorted(
        prices_by_group
    )
    for model, state, car_count, *quantiles in estimates:
        prices = prices_by_group[model, state]
        assert (
            car_count == len(prices)
            and quantiles == sorted(quantiles)
            and set(quantiles) <= set(prices)
        )
        for p, estimate in zip((0.1, 0.5, 0.9), quantiles):
            assert (
                sum(price < estimate for price in prices) <= (p + 0.01) * car_count + 1
            )
            assert (
                sum(price <= estimate for price in prices) >= (p - 0.01) * car_count - 1
            )


def test_approx_most_repeated_finds_all_heavy_hitters(spark, dataset):
    pairs = [
        (row["car_model"], row["listing_id"])
        for row in run_reference_query(dataset, "sightings")
    ]
    counts = Counter(pair for pair in pairs if pair[1] is not None)
    model_totals = Counter(model for model, _ in counts.elements())
    heavy_hitters = queries.approx_most_repeated(spark, dataset).collect()
    assert {
        key
        for key, row_count in counts.items()
        if row_count >= 0.01 * model_totals[key[0]]
    } <= {row[:2] for row in heavy_hitters}
    for model, listing_id, estimate, model_rows in heavy_hitters:
        assert model_rows == model_totals[model]
        assert (
            counts[model, listing_id]
            >= 0.005 * model_rows
            >= abs(estimate - counts[model, listing_id])
        )


def test_sketches_stay_within_error_bounds_at_high_cardinality(spark):
    listing_id_expr = "CASE WHEN id % 100 = 0 THEN 'just enough' WHEN id % 250 = 1 THEN 'too few' ELSE string(id) END"
    staging_df = spark.range(400_000).selectExpr(
        f"{listing_id_expr} AS listing_id",
        "'Myvi' AS car_model",
        "'1' AS price",
        "TIMESTAMP_NTZ '2025' AS processing_date",
    )
    assert values(concentration.find_heavy_hitters(staging_df), "listing_id") == [
        "just enough"
    ]
    input_dfs = (
        staging_df.coalesce(1),
        staging_df.union(staging_df).repartition(5),
        staging_df.orderBy("listing_id").coalesce(1),
    )
    estimates = {
        turnover.estimate_active_listings(turnover.build_daily_sketches(df)).first()[
            -2:
        ]
        for df in input_dfs
    }
    assert len(estimates) == 1
    assert all(abs(estimate / 394_402 - 1) < 0.05 for estimate in estimates.pop())


def test_incremental_price_statistics_are_idempotent_and_numerically_stable(
    spark, warehouse
):
    def create_prices_df(*prices):
        return create_staging_df(spark, *(("a", 1, str(price)) for price in prices))

    prices = [999_999_999, 999_999_998, 999_999_996, 999_999_999]
    statistics = PriceStatistics(warehouse)
    statistics.build(create_prices_df(prices[0]))
    statistics.add(create_prices_df(*prices[1:3]), "monday")
    statistics.add(create_prices_df(prices[3]), "tuesday")
    statistics.add(create_prices_df(*prices[1:3]), "monday")
    expected = {
        "cars": 4,
        "added_cars": 3,
        "mean_price": float(mean(prices)),
        "std_price": stdev(prices),
    }
    assert_same_rows(statistics.publish().select(*expected), [expected])
