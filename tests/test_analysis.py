"""Compare name matching to brute force, estimates to exact counts, and models to baselines."""

import math
import unicodedata
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date, timedelta
from itertools import combinations, product

from docledger.models.plates import PlateModel
from docledger.models.quantities import QuantityModel
from docledger.models.trips import forecast_trips
from docledger.operators import companies, estimates
from docledger.plans.repair import suggest_missing_plates
from docledger.queries import analysis
from docledger.schemas import DELIVERIES, FLEET
from tests.support import (
    PLATES,
    make_delivery,
    make_df,
    make_store,
    collect_rows,
    make_quarantine_row,
)

EDGE_CASE_NAMES = [
    *("ROSSI S.R.L.", "ROSSI S.R.L.", "ROSSI SRL", "ROSI SRL", "R0SI SRL", "R0SI SRLS"),
    *("rossi srl", "CAFFÈ 𝒜", "CAFFE 𝒜", "CAFFÈ"),
    *("ABCD", "BACD", "A", "B", "", "...", "-*-", "AAAA", "AAAAAA"),
]
LATEST_YEAR = "(SELECT max(year(doc_date)) FROM deliveries)"


def make_company_df(spark, names):
    return make_df(spark, "company string", [(name,) for name in names])


def read_company_names(duck) -> list[str]:
    return [name for (name,) in duck.sql("SELECT company FROM deliveries").fetchall()]


def query_result(duck, result_df, sql: str) -> list[tuple]:
    duck.register("result", result_df.toArrow())
    return duck.sql(sql).fetchall()


def brute_force_clusters(names: list[str]) -> list[tuple]:
    def is_within_one_edit(a, b):
        prefix_len = next(
            (n for n, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
        )
        a, b = a[prefix_len:], b[prefix_len:]
        return a[1:] == b[1:] or a[1:] == b or a == b[1:]

    counts = Counter(names)
    normalized = {
        name: "".join(c for c in name if unicodedata.category(c)[0] in "LN")
        for name in counts
    }
    clusters = {name: {name} for name in counts}
    for a, b in combinations([name for name in counts if normalized[name]], 2):
        if is_within_one_edit(normalized[a], normalized[b]):
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    return sorted(
        (name, counts[name], min(members, key=lambda m: (-counts[m], m)), len(members))
        for name, members in clusters.items()
    )


def brute_force_pairs(names: list[str]) -> set[tuple]:
    trigrams = {
        n: {n[i : i + 3] for i in range(len(n) - 2)} for n in names if len(n) >= 3
    }
    scored_pairs = (
        (a, b, len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        for a, b in combinations(sorted(trigrams), 2)
    )
    return {pair for pair in scored_pairs if pair[2] >= 0.7}


def assert_nearly_all_pairs(actual, names):
    expected = brute_force_pairs(names)
    assert len(set(actual)) == len(actual) and set(actual) <= expected
    assert len(actual) >= 0.95 * len(expected) > 0


def test_name_clusters_match_brute_force(spark, data_dir, duck):
    clusters_df = analysis.company_name_clusters(spark, data_dir)
    assert collect_rows(clusters_df) == brute_force_clusters(read_company_names(duck))


def test_edge_case_name_clusters_match_brute_force(spark):
    clusters_df = companies.cluster_company_names(
        make_company_df(spark, EDGE_CASE_NAMES)
    )
    assert collect_rows(clusters_df) == brute_force_clusters(EDGE_CASE_NAMES)


def test_similar_pairs_have_high_recall_and_no_false_positives(spark, data_dir, duck):
    pairs_df = analysis.similar_company_pairs(spark, data_dir)
    assert_nearly_all_pairs(collect_rows(pairs_df), read_company_names(duck))


def test_tiling_skewed_bucket_preserves_all_pairs(spark):
    names = EDGE_CASE_NAMES + [f"CONSORZIO AGRARIO DEL NORD {n}" for n in range(60)]
    tiled_pairs = collect_rows(
        companies.find_similar_pairs(make_company_df(spark, names), tile=7)
    )
    assert_nearly_all_pairs(tiled_pairs, names)
    assert tiled_pairs == collect_rows(
        companies.find_similar_pairs(make_company_df(spark, names))
    )


def test_customer_estimates_are_within_five_percent(spark, data_dir, duck):
    exact = duck.sql("""
        SELECT period, count(*), count(DISTINCT company), count(DISTINCT (company, site))
        FROM deliveries,
             unnest([strftime(delivery_date, '%Y_%m'), year(delivery_date)::TEXT, 'ALL']) t(period)
        GROUP BY 1 ORDER BY 1""").fetchall()
    approx = collect_rows(analysis.approx_customers_served(spark, data_dir))
    assert [row[:2] for row in approx] == [row[:2] for row in exact]
    for row, exact_row in zip(approx, exact):
        assert all(
            abs(row[n] - exact_row[n]) <= max(2, 0.05 * exact_row[n]) for n in (2, 3)
        )


def test_load_quantile_rank_error_is_within_half_a_percent(spark, data_dir, duck):
    exact = duck.sql("""
        SELECT year(delivery_date), plate, list(quantity ORDER BY quantity)
        FROM deliveries GROUP BY ALL ORDER BY 1, 2""").fetchall()
    approx = collect_rows(analysis.approx_load_quantiles(spark, data_dir))
    assert [row[:3] for row in approx] == [
        (year, plate, len(loads)) for year, plate, loads in exact
    ]
    for row, (_, _, loads) in zip(approx, exact):
        for quantile, load in zip((0.5, 0.9, 0.99), row[3:]):
            assert load in loads
            assert bisect_right(loads, load) >= math.floor(
                (quantile - 0.005) * len(loads)
            )
            assert bisect_left(loads, load) < math.ceil((quantile + 0.005) * len(loads))


def test_top_destinations_are_complete_and_within_error_bounds(spark, data_dir, duck):
    violations_sql = """
        FROM (SELECT year(delivery_date) AS year, company, site, count(*) AS exact,
                     sum(exact) OVER (PARTITION BY year) AS total
              FROM deliveries GROUP BY 1, 2, 3)
        FULL JOIN result USING (year, company, site)
        WHERE if(trips IS NULL, exact < 0.002 * total,
                 exact >= 0.001 * total AND abs(trips - exact) <= 0.001 * total
                     AND year_trips = total) IS NOT TRUE"""
    assert (
        query_result(
            duck, analysis.approx_top_destinations(spark, data_dir), violations_sql
        )
        == []
    )


def test_top_destinations_stay_accurate_with_more_destinations_than_counters(spark):
    notes_df = spark.range(500_000).selectExpr(
        "date'2024-01-01' as delivery_date",
        "if(id % 500 = 0, '1 𝒜', if(id % 1002 = 1, 'B', string(id))) as company",
        "' X' as site",
    )
    (top,) = estimates.estimate_top_destinations(notes_df).collect()
    assert (top.company, top.site) == ("1 𝒜", " X") and abs(top.trips - 1000) <= 500


def test_plate_suggestions_are_as_accurate_as_site_mode_baseline(spark, data_dir, duck):
    metrics_sql = f"""
        WITH served AS (FROM deliveries SEMI JOIN fleet USING (plate)),
             history AS (FROM served WHERE year(doc_date) < {LATEST_YEAR})
        SELECT count(*) = count(r.id) AND count(*) = (SELECT count(*) FROM result)
                   AND bool_and(suggested_plate IN (SELECT plate FROM fleet))
                   AND bool_and(confidence BETWEEN 0 AND 1),
               avg((suggested_plate = d.plate)::INT),
               avg((coalesce(usual, (SELECT mode(plate) FROM history)) = d.plate)::INT)
        FROM served d LEFT JOIN result r USING (id)
        LEFT JOIN (SELECT site, mode(plate ORDER BY plate) AS usual FROM history GROUP BY site)
            USING (site)
        WHERE year(doc_date) = {LATEST_YEAR}"""
    suggestions_df = analysis.suggest_plates(spark, data_dir)
    ((is_valid, model_accuracy, baseline_accuracy),) = query_result(
        duck, suggestions_df, metrics_sql
    )
    assert is_valid and model_accuracy >= baseline_accuracy - 0.005


def test_suggestions_fall_back_from_site_to_company_to_most_frequent_plate(
    spark, tmp_path
):
    other_site_note = make_delivery(3, 3, site="ASTI", company="B", plate="EF456GH")
    notes = [make_delivery(1, 1), make_delivery(2, 2), other_site_note]
    quarantine_rows = [
        make_quarantine_row(1, "x.pdf", 1, plate=None, site="ASTI"),
        make_quarantine_row(2, "x.pdf", 1, plate=None, site="NEW", company="B"),
        make_quarantine_row(3, "x.pdf", 1, plate=None, site=None, company=None),
        make_quarantine_row(4, "x.pdf", 1, plate=None, is_open=False),
        make_quarantine_row(5, "x.pdf", 1),
    ]
    store = make_store(spark, tmp_path, notes, quarantine=quarantine_rows)
    model = PlateModel.fit(store.read(DELIVERIES), store.read(FLEET))
    suggestions = collect_rows(
        suggest_missing_plates(store, model), "quarantine_id", "suggested_plate"
    )
    assert suggestions == [(1, "EF456GH"), (2, "EF456GH"), (3, "AB123CD")]


def test_expected_quantities_are_as_accurate_as_company_median_baseline(
    spark, data_dir, duck
):
    metrics_sql = f"""
        WITH history AS (FROM deliveries WHERE quantity > 0 AND year(doc_date) < {LATEST_YEAR})
        SELECT count(*) = count(expected_quantity) AND count(*) = (SELECT count(*) FROM result),
               avg(abs(ln(d.quantity / expected_quantity))),
               avg(abs(ln(d.quantity / coalesce(usual, (SELECT median(quantity) FROM history)))))
        FROM deliveries d LEFT JOIN result USING (id)
        LEFT JOIN (SELECT company, median(quantity) AS usual FROM history GROUP BY 1)
            USING (company)
        WHERE d.quantity > 0 AND year(doc_date) = {LATEST_YEAR}"""
    flagged_df = analysis.flag_misread_quantities(spark, data_dir)
    ((is_valid, model_error, baseline_error),) = query_result(
        duck, flagged_df, metrics_sql
    )
    assert is_valid and model_error <= 1.01 * baseline_error


def test_quantity_model_is_robust_to_training_outliers(spark):
    history = [
        make_delivery(n, n, quantity=q)
        for n, q in enumerate([900, 1000, 1100, 1000, 10**6, 0])
    ]
    model = QuantityModel.fit(make_df(spark, DELIVERIES, history))
    cases = product((100, 1200, 10**4), ("ROSSI", "NEW"))
    notes = [
        make_delivery(1, 1, quantity=quantity, company=company)
        for quantity, company in cases
    ]
    flags = collect_rows(
        model.flag(make_df(spark, DELIVERIES, notes)), "quantity", "suspicious"
    )
    assert set(flags) == {(100, True), (1200, False), (10**4, True)}


def test_forecast_is_as_accurate_as_prior_year_weekday_mean(spark, data_dir, duck):
    metrics_sql = f"""
        WITH days AS (
            SELECT plate, day::DATE AS delivery_date, count(id) AS exact
            FROM (FROM fleet, range(make_date({LATEST_YEAR} - 1, 1, 1),
                                    make_date({LATEST_YEAR} + 1, 1, 1), INTERVAL 1 DAY) t(day))
            LEFT JOIN (SELECT id, plate, delivery_date AS day FROM deliveries) USING (plate, day)
            GROUP BY ALL)
        SELECT bool_and((trips = exact AND forecast >= 0) IS TRUE)
                   AND count(*) = (SELECT count(*) FROM result),
               avg((forecast - exact) ** 2), avg((usual - exact) ** 2)
        FROM (SELECT *, avg(exact) FILTER (year(delivery_date) < {LATEST_YEAR})
                            OVER (PARTITION BY plate, dayofweek(delivery_date)) AS usual FROM days)
        LEFT JOIN result USING (plate, delivery_date)
        WHERE year(delivery_date) = {LATEST_YEAR}"""
    forecast_df = analysis.forecast_daily_trips(spark, data_dir)
    ((is_valid, model_mse, baseline_mse),) = query_result(
        duck, forecast_df, metrics_sql
    )
    assert is_valid and model_mse <= baseline_mse


def test_forecast_does_not_leak_target_year_data(spark):
    def run_forecast(notes):
        forecast_df = forecast_trips(
            make_df(spark, DELIVERIES, notes), make_df(spark, FLEET, PLATES), 2024
        )
        return collect_rows(forecast_df, "plate", "delivery_date", "forecast")

    history = [make_delivery(n, n, doc_date=date(2023, n, 1)) for n in range(1, 13)]
    baseline = run_forecast(history)
    assert len(baseline) == 2 * 366 and baseline == run_forecast(
        [*history, *[make_delivery(0, 1)] * 50]
    )


def test_quantity_model_predicts_constant_customer_quantities_exactly(spark):
    history = [
        make_delivery(n, n, company=f"C{n % 3}", quantity=10 ** (2 + n % 3))
        for n in range(6)
    ]
    notes_df = make_df(spark, DELIVERIES, history)
    predictions = collect_rows(
        QuantityModel.fit(notes_df).flag(notes_df), "quantity", "expected_quantity"
    )
    assert set(predictions) == {(100, 100), (1000, 1000), (10_000, 10_000)}


def test_duplicated_batch_does_not_introduce_seasonality(spark):
    days = [date(2022, 1, 1) + timedelta(days=n) for n in range(730)] + [
        date(2022, 6, 1)
    ] * 5000
    history_df = make_df(
        spark,
        DELIVERIES,
        [make_delivery(n, n, doc_date=day) for n, day in enumerate(days)],
    )
    forecast_df = forecast_trips(history_df, make_df(spark, FLEET, PLATES[:1]), 2024)
    assert all(
        abs(trips - 1) < 0.01 for (trips,) in collect_rows(forecast_df, "forecast")
    )
