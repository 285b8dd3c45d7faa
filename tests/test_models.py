import random
from datetime import date, timedelta
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, when

from tallyhouse.models.date_factors import fit_date_factors
from tallyhouse.models.forecast import backtest_weekly_forecast
from tallyhouse.models.missing_sales import estimate_missing_sales
from tallyhouse.models.prices import predict_holdout_prices, estimate_unpriced_revenue
from tallyhouse.models.segments import build_hourly_profiles, segment_stores
from tallyhouse.queries.estimates import DEFAULT_CUTOFF
from tallyhouse.tables import QUARANTINE
from tests.support import (
    make_fact_row,
    make_facts_df,
    make_df,
    make_csv_line,
    collect_sorted_rows,
    parse_utc,
)


def format_day_offset(day_offset: int) -> str:
    return str(date(2026, 1, 1) + timedelta(days=day_offset))


def perturb_future_facts(facts_df):
    """Triple prices on or after the cutoff and repartition, for data leakage checks."""
    is_before_cutoff = col("business_date") < DEFAULT_CUTOFF
    price = when(is_before_cutoff, col("price")).otherwise(col("price") * 3)
    return facts_df.withColumn("price", price.cast("decimal(10,2)")).repartition(5)


def test_price_model_beats_product_mean_on_holdout(sample_facts):
    predictions_df = predict_holdout_prices(sample_facts, DEFAULT_CUTOFF)
    sales_pdf = (
        sample_facts.where("sku != '' AND price > 0")
        .toPandas()
        .astype({"price": float})
    )
    mean_prices = (
        sales_pdf[sales_pdf.business_date < DEFAULT_CUTOFF].groupby("sku").price.mean()
    )
    holdout_pdf = sales_pdf[
        (sales_pdf.business_date >= DEFAULT_CUTOFF)
        & sales_pdf.sku.isin(mean_prices.index)
    ]

    result_pdf = predictions_df.toPandas().astype({"price": float})
    assert sorted(result_pdf.transaction_id) == sorted(holdout_pdf.transaction_id)
    model_error = np.log(result_pdf.expected_price / result_pdf.price).abs().mean()
    assert (
        model_error
        <= 0.85
        * np.log(result_pdf.sku.map(mean_prices) / result_pdf.price).abs().mean()
    )

    perturbed_predictions_df = predict_holdout_prices(
        perturb_future_facts(sample_facts), DEFAULT_CUTOFF
    )
    assert collect_sorted_rows(
        perturbed_predictions_df.drop("price")
    ) == collect_sorted_rows(predictions_df.drop("price"))


def test_price_model_learns_markups_and_ignores_outliers(spark):
    prices = [
        ("a", "10"),
        ("a", "10"),
        ("a", "10"),
        ("a", "1000"),
        ("a", "0"),
        ("dear", "12"),
    ]
    train_rows = [
        make_fact_row(f"p{n}", store=store, price=price)
        for n, (store, price) in enumerate(prices)
    ]
    holdout_rows = [
        make_fact_row(store, "2026-03-01", store) for store in ("a", "dear", "unseen")
    ]
    facts_df = make_facts_df(
        spark,
        [
            *train_rows,
            *holdout_rows,
            make_fact_row("new product", "2026-03-01", sku="Z"),
        ],
    )
    predictions = collect_sorted_rows(
        predict_holdout_prices(facts_df, DEFAULT_CUTOFF), "store_id", "expected_price"
    )
    assert dict(predictions) == pytest.approx(
        {"a": 10, "dear": 12, "unseen": 10}, rel=1e-3
    )


def test_unpriced_revenue_deduplicates_and_excludes_loaded_sales(spark):
    lines = [
        make_csv_line("twice", price="tbd", quantity=9),
        make_csv_line("twice", "2026-01-02", price="tbd", quantity=3),
        make_csv_line("loaded", price=""),
        make_csv_line("unknown", sku="", price="0"),
        "TOTAL",
    ]
    quarantine_rows = [
        (n, "f", None, line, "INVALID_PRICE", parse_utc("2026-02-01"))
        for n, line in enumerate(lines)
    ]
    estimates_df = estimate_unpriced_revenue(
        make_df(spark, QUARANTINE.schema, quarantine_rows),
        make_facts_df(spark, [make_fact_row("loaded", price="2")]),
    )
    assert collect_sorted_rows(estimates_df, "transaction_id", "estimated_revenue") == [
        ("twice", 6.0),
        ("unknown", None),
    ]


def test_forecast_beats_seasonal_naive_baseline(sample_facts):
    forecast_df = backtest_weekly_forecast(sample_facts, DEFAULT_CUTOFF)
    totals_df = sample_facts.groupBy("store_id", "business_date").agg(
        expr("sum(price * quantity)")
    )
    revenue = {
        (store, day): total for store, day, total in collect_sorted_rows(totals_df)
    }
    rows = collect_sorted_rows(forecast_df)

    assert len(rows) == 7 * len(
        {store for store, day in revenue if day < DEFAULT_CUTOFF}
    )
    assert all(actual == revenue.get((store, day), 0) for store, day, actual, _ in rows)
    assert min(predicted for *_, predicted in rows) >= 0
    model_error = sum(abs(predicted - float(actual)) for *_, actual, predicted in rows)
    week = timedelta(days=7)
    assert model_error < sum(
        abs(revenue.get((store, day - week), 0) - actual)
        for store, day, actual, _ in rows
    )

    perturbed_forecast_df = backtest_weekly_forecast(
        perturb_future_facts(sample_facts), DEFAULT_CUTOFF
    )
    assert collect_sorted_rows(
        perturbed_forecast_df.drop("actual_revenue")
    ) == collect_sorted_rows(forecast_df.drop("actual_revenue"))


def test_forecast_handles_single_zero_price_sale(spark):
    forecast_df = backtest_weekly_forecast(
        make_facts_df(spark, [make_fact_row("a", store="", price="0")]), DEFAULT_CUTOFF
    )
    assert (
        collect_sorted_rows(forecast_df, "store_id", "forecast_revenue")
        == [("", 0.0)] * 7
    )


def compute_estimates(spark, counts: dict[tuple[int, int], int]) -> dict:
    fact_rows = [
        make_fact_row(f"{store}/{day}/{n}", format_day_offset(day), str(store))
        for (store, day), count in counts.items()
        for n in range(count)
    ]
    rows = collect_sorted_rows(estimate_missing_sales(make_facts_df(spark, fact_rows)))
    return {
        (int(store), (day - date(2026, 1, 1)).days): estimate
        for store, day, estimate in rows
    }


def fit_reference_poisson(counts: dict[tuple[int, int], int]) -> np.ndarray:
    """Fit the missing-sales model as a dense Poisson regression for use as a reference."""
    cells = np.array(list(counts))
    observed = np.array(list(counts.values()))
    num_stores, num_days = cells.max(axis=0) + 1
    design = np.hstack([np.eye(num_stores)[cells[:, 0]], np.eye(num_days)[cells[:, 1]]])
    effects = np.linalg.lstsq(design, np.log(observed))[0]
    for _ in range(100):
        fitted = np.exp(design @ effects)
        effects += np.linalg.lstsq(
            design.T * fitted @ design, design.T @ (observed - fitted)
        )[0]
    return np.exp(effects[:num_stores, None] + effects[num_stores:])


@pytest.mark.parametrize("layout", ["scattered", "staircase"])
def test_missing_sales_match_reference_poisson_fit(spark, layout):
    rng = random.Random(4)
    if layout == "scattered":
        cells = [cell for cell in product(range(8), range(12)) if rng.random() < 0.7]
    else:
        cells = [(store, store + offset) for store in range(20) for offset in (0, 1, 3)]
    counts = {cell: rng.choice([1, 2, 5, 60]) for cell in cells}
    reference_fit = fit_reference_poisson(counts)
    observed_days = {day for _, day in cells}
    expected = {}
    for store in {store for store, _ in cells}:
        store_days = {day for cell_store, day in cells if cell_store == store}
        missing_days = [
            day
            for day in observed_days - store_days
            if min(store_days) < day < max(store_days)
        ]
        expected |= {(store, day): reference_fit[store, day] for day in missing_days}
    assert compute_estimates(spark, counts) == pytest.approx(expected, rel=1e-6)


def test_date_factors_converge_on_long_history_with_sparse_store_overlap(spark):
    rng = np.random.default_rng(6)
    true_factors = rng.integers(1, 30, 1_100)
    store_sizes = rng.integers(1, 9, 1_079)
    days = np.arange(1_079)[:, None] + [0, 7, 21]
    counts = store_sizes[:, None] * true_factors[days]
    rows = zip(days.tolist(), counts.sum(axis=1).tolist(), strict=True)
    stores_df = make_df(spark, "days array<int>, total bigint", rows)
    ratios = (
        fit_date_factors(stores_df, np.bincount(days.ravel(), counts.ravel()))
        / true_factors
    )
    # Only dates on the same weekday are connected, so each weekday has an independent scale.
    assert ratios == pytest.approx(np.resize(ratios[:7], 1_100), rel=1e-5)


def test_missing_sales_are_null_when_disconnected_and_omit_closed_days(spark):
    assert compute_estimates(spark, {(0, 0): 1, (0, 3): 2, (1, 1): 4}) == {(0, 1): None}


def assert_clusters_converged(facts_df, segments_pdf: pd.DataFrame) -> np.ndarray:
    """Check segment labels, distances and nearest-centroid assignment, then return the profiles."""
    profiles_pdf = (
        build_hourly_profiles(facts_df, 20)
        .toPandas()
        .set_index("store_id")
        .filter(like="share")
    )
    segments_pdf = segments_pdf.set_index("store_id").loc[profiles_pdf.index]
    centroids_pdf = profiles_pdf.groupby(segments_pdf.segment).mean()
    assert all(
        label == min(stores)
        for label, stores in segments_pdf.groupby("segment").groups.items()
    )
    assigned_distances = np.linalg.norm(
        profiles_pdf.values - centroids_pdf.loc[segments_pdf.segment].values, axis=1
    )
    assert segments_pdf.distance.values == pytest.approx(assigned_distances, abs=1e-9)
    min_distances = np.linalg.norm(
        profiles_pdf.values[:, None] - centroids_pdf.values, axis=2
    ).min(axis=1)
    assert (assigned_distances - min_distances).max() <= 0.001
    return profiles_pdf.values


def make_hourly_facts_df(spark, hours_by_store: dict[str, list[int]]):
    fact_rows = [
        make_fact_row(f"{store}/{n}", f"2026-01-01T{hour:02d}:30", store)
        for store, hours in hours_by_store.items()
        for n, hour in enumerate(hours)
    ]
    return make_facts_df(spark, fact_rows)


def test_segment_inertia_matches_brute_force_optimum(spark):
    rng = random.Random(5)
    hours_by_store = {
        f"s{n}": [rng.randrange(n, n + 6) for _ in range(20)] for n in range(7)
    }
    facts_df = make_hourly_facts_df(
        spark, hours_by_store | {"": [1] * 30, "tiny": [2] * 19}
    )
    segments_pdf = segment_stores(facts_df).toPandas()
    profiles = assert_clusters_converged(facts_df, segments_pdf)

    def compute_inertia(labels: np.ndarray) -> float:
        clusters = (profiles[labels == label] for label in set(labels))
        return sum(
            ((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters
        )

    min_inertia = min(
        compute_inertia(np.array((0, *labels)))
        for labels in product(range(4), repeat=6)
    )
    assert sorted(segments_pdf.store_id) == sorted(hours_by_store)
    assert (segments_pdf.distance**2).sum() == pytest.approx(min_inertia)


def test_segments_converge_to_same_result_after_repartitioning(sample_facts):
    segments_df = segment_stores(sample_facts)
    assert_clusters_converged(sample_facts, segments_df.toPandas())
    assert segments_df.select("segment").distinct().count() == 4
    assert collect_sorted_rows(
        segment_stores(sample_facts.repartition(5))
    ) == collect_sorted_rows(segments_df)


def test_single_outlier_among_many_stores_gets_own_segment(spark):
    hour_expr = "CASE WHEN id = 10000 THEN 2 WHEN sale = 0 THEN 19 + id % 5 ELSE 8 + 3 * (id % 3) END"
    facts_df = (
        spark.range(10_001)
        .selectExpr("id", "explode(sequence(0, 150 + id % 401)) AS sale")
        .selectExpr(
            "string(id) AS store_id",
            f"timestamp_seconds(3600 * ({hour_expr})) AS sold_at",
        )
    )
    segment_sizes = dict(
        collect_sorted_rows(segment_stores(facts_df).groupBy("segment").count())
    )
    assert segment_sizes == {"0": 3_334, "1": 3_333, "1001": 3_333, "10000": 1}


def test_fewer_profiles_than_clusters_yields_one_segment_per_profile(spark):
    facts_df = make_hourly_facts_df(
        spark, {"a": [1] * 20, "b": [1] * 40, "c": [2] * 20}
    )
    expected = [("a", 20, "a", 0), ("b", 40, "a", 0), ("c", 20, "c", 0)]
    assert collect_sorted_rows(segment_stores(facts_df)) == expected


def test_models_return_no_rows_for_empty_input(spark):
    empty_df = make_facts_df(spark, [])
    assert estimate_missing_sales(empty_df).isEmpty()
    assert segment_stores(empty_df).isEmpty()
    assert predict_holdout_prices(empty_df, DEFAULT_CUTOFF).isEmpty()
    assert backtest_weekly_forecast(empty_df, DEFAULT_CUTOFF).isEmpty()
