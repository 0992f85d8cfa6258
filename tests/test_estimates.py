"""Test sketches and samples against exact results, and models against held-out data."""

import math
from collections import defaultdict
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from offerbook.analytics import profiles, sketches
from offerbook.functions.times import Day
from offerbook.models import churn, forecast, outliers, prices, statuses, tiers
from offerbook.queries import estimates
from offerbook.queries import fragments as sql
from offerbook.queries.setting import TRAINING_CUTOFF
from offerbook.schemas import (
    CAPACITY_COLUMNS,
    HARDWARE_COLUMNS,
    LEDGER_SCHEMA,
    OFFER_COLUMNS,
)
from tests.support import (
    DAY,
    NEW_YEAR,
    create_df,
    request,
    run_sql,
    collect_sorted_tuples,
    write_tables,
)

CURRENT_OFFERS_SQL = (
    f"FROM {sql.select_latest_request(sql.STORED_REQUESTS, 'dproc')} ORDER BY dproc"
)


@pytest.fixture(scope="module")
def sample_dir(samples):
    return str(samples / "sf0.1")


def run_sql_to_pandas(statement, data_dir) -> pd.DataFrame:
    return pd.DataFrame(run_sql(statement, data_dir))


def compute_roc_auc(scores, labels) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    ranks = pd.Series(np.asarray(scores)).rank()[np.asarray(labels)]
    return (ranks.sum() - positives * (positives + 1) / 2) / (positives * negatives)


def predict_least_squares(train_pdf, test_pdf, feature_cols, label_col):
    def design_matrix(pdf):
        return np.column_stack([np.ones(len(pdf)), pdf[list(feature_cols)]])

    return (
        design_matrix(test_pdf)
        @ np.linalg.lstsq(design_matrix(train_pdf), train_pdf[label_col].astype(float))[
            0
        ]
    )


def assert_same_scores(left_df, right_df, key_col, score_col):
    assert dict(collect_sorted_tuples(left_df, key_col, score_col)) == pytest.approx(
        dict(collect_sorted_tuples(right_df, key_col, score_col)), abs=1e-6
    )


def test_approx_active_nodes_is_exact_at_low_cardinality(spark, awkward_dir):
    periods = {
        "day": "utc_day",
        "week": "week_start",
        "month": "date_trunc('month', utc_day)::DATE",
        "all": "min(utc_day)",
    }
    statement = " UNION ALL ".join(
        f"SELECT '{grain}', {start}, count(*), count(DISTINCT dproc) FROM {sql.DATED_REQUESTS} GROUP BY ALL"
        for grain, start in periods.items()
    )
    expected = sorted(tuple(row.values()) for row in run_sql(statement, awkward_dir))
    assert (
        collect_sorted_tuples(estimates.approx_active_nodes(spark, awkward_dir))
        == expected
    )


def test_approx_weekly_overlap_is_exact_at_low_cardinality(spark, awkward_dir):
    nodes_by_week = defaultdict(set)
    for row in run_sql(
        f"SELECT week_start, dproc FROM {sql.DATED_REQUESTS}", awkward_dir
    ):
        nodes_by_week[row["week_start"]].add(row["dproc"])
    assert collect_sorted_tuples(
        estimates.approx_weekly_overlap(spark, awkward_dir)
    ) == [
        (
            a,
            b,
            len(nodes_by_week[a] & nodes_by_week[b]),
            len(nodes_by_week[a] | nodes_by_week[b]),
        )
        for a, b in combinations(sorted(nodes_by_week), 2)
    ]


def test_sketch_error_is_within_five_percent_at_high_cardinality(spark):
    week = (F.col("id") >= 200_000).cast("long")
    requests_df = spark.range(400_000).select(
        (F.col("id") - week * 50_000).cast("string").alias("dproc"),
        (NEW_YEAR + 1 + week * 7 * DAY).alias("createdAt"),
    )
    periods_df = sketches.approx_active_nodes(sketches.daily_node_sketches(requests_df))
    overlap = sketches.approx_weekly_overlap(
        sketches.weekly_node_sketches(requests_df)
    ).first()
    assert periods_df.where("grain = 'all'").first().nodes_estimate == pytest.approx(
        350_000, rel=0.05
    )
    assert overlap.either_estimate == pytest.approx(350_000, rel=0.05)
    assert overlap.both_estimate == pytest.approx(50_000, abs=0.05 * 350_000)


@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir"])
def test_lag_percentiles_have_bounded_rank_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    statement = f"""
        SELECT {sql.epoch_to_date("local_created_at")} AS stored_day,
               list_sort(list(local_created_at - createdAt)) AS lags
        FROM {sql.TIMESTAMPED_REQUESTS} GROUP BY ALL"""
    lags_by_day = {
        row["stored_day"]: row["lags"] for row in run_sql(statement, data_dir)
    }
    rows = estimates.approx_ingestion_lag(spark, data_dir).collect()
    assert sorted(row.stored_day for row in rows) == sorted(lags_by_day)
    for row in rows:
        lags = lags_by_day[row.stored_day]
        assert (row.requests, row.lag_max) == (len(lags), lags[-1])
        for percentile in (50, 90, 99):
            min_rank = max(math.floor((percentile / 100 - 0.002) * len(lags)), 1)
            max_rank = min(
                math.ceil((percentile / 100 + 0.002) * len(lags)) + 1, len(lags)
            )
            assert lags[min_rank - 1] <= row[f"lag_p{percentile}"] <= lags[max_rank - 1]


def test_audit_sample_is_uniform_and_weights_sum_to_population_size(spark, sample_dir):
    population = run_sql_to_pandas(
        f"""SELECT dproc, dpRequestId, count(*) OVER (PARTITION BY dproc) AS made,
                   row_number() OVER (PARTITION BY dproc ORDER BY dpRequestId) AS place
            FROM {sql.STORED_REQUESTS}""",
        sample_dir,
    )
    sample = estimates.audit_sample(spark, sample_dir).toPandas().merge(population)
    assert len(sample) == (population.place <= 3).sum()
    assert (sample.node_requests == sample.made).all()
    assert (sample.groupby("dproc").dpRequestId.rank() == sample.pick_no).all()
    assert sample.weight.sum() == pytest.approx(len(population))
    downsampled = sample[sample.made > 3]
    assert abs(
        ((downsampled.place - 0.5) / downsampled.made).mean() - 0.5
    ) < 1.5 / math.sqrt(len(downsampled))


def test_audit_sample_is_independent_of_row_order(spark, awkward):
    rows = awkward["dp_requests"]
    forward_df, reversed_df = (
        profiles.audit_sample(create_df(spark, rows[::step])) for step in (1, -1)
    )
    assert collect_sorted_tuples(forward_df) == collect_sorted_tuples(reversed_df)


@pytest.mark.parametrize("iterations", [1, 20])
def test_hardware_tiers_match_reference_k_means(
    spark, awkward, awkward_dir, iterations
):
    points = run_sql_to_pandas(CURRENT_OFFERS_SQL, awkward_dir)[
        list(HARDWARE_COLUMNS)
    ].to_numpy(float)
    sorted_points = sorted(points.tolist())
    centroids = np.array(
        [sorted_points[(2 * tier + 1) * len(points) // 10] for tier in range(5)]
    )
    for _ in range(iterations):
        assignments = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        for tier in set(assignments):
            centroids[tier] = points[assignments == tier].mean(axis=0)
    actual = collect_sorted_tuples(
        tiers.hardware_tiers(create_df(spark, awkward["dp_requests"]), 5, iterations)
    )
    assert [row[1] for row in actual] == assignments.tolist()
    assert np.allclose([row[2:] for row in actual], centroids[assignments])


def test_churn_model_beats_base_rate_and_matches_idle_time_baseline(spark, sample_dir):
    predictions = estimates.node_churn_model(spark, sample_dir).toPandas()
    baseline_auc = compute_roc_auc(predictions.idle_seconds, predictions.churned)
    assert (
        compute_roc_auc(predictions.churn_score, predictions.churned)
        > baseline_auc - 0.01
    )
    assert (
        (predictions.churn_score - predictions.churned) ** 2
    ).mean() < 0.9 * predictions.churned.var(ddof=0)


def test_churn_scores_do_not_leak_post_cutoff_data(spark, awkward, awkward_dir):
    stored_df = create_df(spark, awkward["dp_requests"])
    scores_df = churn.node_churn_scores(stored_df, TRAINING_CUTOFF)
    pre_cutoff_df = stored_df.where(F.col("createdAt").between(1, TRAINING_CUTOFF - 1))
    pre_cutoff_scores_df = churn.node_churn_scores(pre_cutoff_df, TRAINING_CUTOFF)
    assert_same_scores(scores_df, pre_cutoff_scores_df, "dproc", "churn_score")
    statement = f"""
        SELECT dproc, -max(since) FILTER (since < 0) AS idle,
               NOT bool_or(since >= 0 AND since < 14 * 86400)
        FROM (SELECT dproc, createdAt - {TRAINING_CUTOFF} AS since FROM {sql.TIMESTAMPED_REQUESTS})
        GROUP BY dproc HAVING idle <= 28 * 86400 ORDER BY dproc"""
    expected = [tuple(row.values()) for row in run_sql(statement, awkward_dir)]
    assert collect_sorted_tuples(scores_df.drop("churn_score")) == expected


def test_price_model_matches_least_squares_baseline_on_held_out_data(spark, sample_dir):
    offers = run_sql_to_pandas(CURRENT_OFFERS_SQL, sample_dir)
    predictions = (
        estimates.offer_price_model(spark, sample_dir).toPandas().merge(offers)
    )
    assert (
        len(predictions) == len(offers)
        and predictions.predicted_price.between(0, 255).all()
    )
    assert (predictions.held_out == predictions.dproc.str.endswith(tuple("0123"))).all()
    held_out = predictions[predictions.held_out]
    baseline = predict_least_squares(
        predictions[~predictions.held_out], held_out, CAPACITY_COLUMNS, "minPrice"
    ).clip(0, 255)
    mae = (held_out.predicted_price - held_out.minPrice).abs().mean()
    assert mae <= 1.01 * (baseline - held_out.minPrice).abs().mean()


def test_held_out_prices_do_not_affect_predictions(spark, awkward):
    stored_df = create_df(spark, awkward["dp_requests"])
    modified_price = F.when(F.col("dproc").rlike("[0-3]$"), 200).otherwise(
        F.col("minPrice")
    )
    original_df, modified_df = map(
        prices.offer_price_estimates,
        [stored_df, stored_df.withColumn("minPrice", modified_price)],
    )
    assert_same_scores(original_df, modified_df, "dproc", "predicted_price")


def test_status_change_model_beats_offer_only_baseline(spark, sample_dir):
    examples = run_sql_to_pandas(
        f"""SELECT kept.*, truth.status <> 0 AS changed
            FROM {sql.TIMESTAMPED_REQUESTS} kept JOIN ledger_requests truth USING (dpRequestId)
            WHERE kept.status = 0""",
        sample_dir,
    )
    train_examples = examples[examples.createdAt < TRAINING_CUTOFF]
    predictions = (
        estimates.status_change_model(spark, sample_dir).toPandas().merge(examples)
    )
    assert (
        len(predictions) == len(examples) - len(train_examples)
        and predictions.change_score.between(0, 1).all()
    )
    baseline = predict_least_squares(
        train_examples, predictions, OFFER_COLUMNS, "changed"
    )
    baseline_auc = compute_roc_auc(baseline, predictions.changed)
    assert compute_roc_auc(predictions.change_score, predictions.changed) > baseline_auc


def test_status_change_scores_do_not_leak_post_cutoff_labels(spark, awkward):
    stored_df = create_df(spark, awkward["dp_requests"])
    ledger_rows = awkward["ledger_requests"]
    masked_rows = [
        row if row["createdAt"] < TRAINING_CUTOFF else {**row, "status": 0}
        for row in ledger_rows
    ]
    scores_df, masked_scores_df = (
        statuses.status_change_scores(
            stored_df, create_df(spark, rows, LEDGER_SCHEMA), TRAINING_CUTOFF
        )
        for rows in (ledger_rows, masked_rows)
    )
    assert_same_scores(scores_df, masked_scores_df, "dpRequestId", "change_score")


def test_forecast_matches_mean_baseline_without_leaking_future_data(spark, sample_dir):
    first_day = Day(TRAINING_CUTOFF // DAY)
    counts = run_sql_to_pandas(
        f"""SELECT cpuRequest, utc_day, count(DISTINCT dproc) AS nodes,
                   utc_day - DATE '{first_day.date}' AS ahead
            FROM {sql.DATED_REQUESTS} GROUP BY ALL""",
        sample_dir,
    )
    forecast_df = estimates.active_nodes_forecast(spark, sample_dir)
    predictions = forecast_df.toPandas().merge(counts, how="left")
    assert (
        len(predictions)
        == 14 * counts[counts.ahead.between(-28, -1)].cpuRequest.nunique()
    )
    assert (predictions.actual_nodes == predictions.nodes.fillna(0)).all()
    baseline = (
        counts[counts.ahead.between(-14, -1)].groupby("cpuRequest").nodes.sum() / 14
    )
    baseline_error = (
        (predictions.cpuRequest.map(baseline).fillna(0) - predictions.actual_nodes)
        .abs()
        .sum()
    )
    assert (
        predictions.forecast_nodes - predictions.actual_nodes
    ).abs().sum() <= 1.1 * baseline_error

    stored_df = spark.read.parquet(f"{sample_dir}/dp_requests.parquet")
    pre_cutoff_df = stored_df.where(F.col("createdAt") < TRAINING_CUTOFF)
    pre_cutoff_forecast_df = forecast.active_nodes_forecast(pre_cutoff_df, first_day)
    assert_same_scores(
        forecast_df,
        pre_cutoff_forecast_df,
        F.struct("cpuRequest", "utc_day"),
        "forecast_nodes",
    )


def test_injected_outliers_rank_first_with_expected_reasons(spark):
    offers = [
        (f"plain{node}", NEW_YEAR + i * DAY, 1 + node % 30, 2 + node % 30)
        for node in range(200)
        for i in range(4 + node % 5)
    ]
    offers += [("dear", NEW_YEAR + i * DAY, 1, 30) for i in range(6)]
    offers += [("flood", NEW_YEAR + i // 4 * DAY, 9, 10) for i in range(8)]
    rows = [
        request(index, at=created_at, dproc=node, cpuRequest=cores, minPrice=price)
        for index, (node, created_at, cores, price) in enumerate(offers)
    ]
    ranked = collect_sorted_tuples(outliers.unusual_node_scores(create_df(spark, rows)))
    assert [row[0] for row in ranked] == list(range(1, 203))
    assert {(row[1], row[-1]) for row in ranked[:2]} in (
        {("flood", "fastest_posting"), ("dear", reason)}
        for reason in ("usual_minPrice", "usual_cpuRequest")
    )


def test_outlier_scores_are_finite_for_edge_cases(spark, awkward, awkward_dir):
    scores = estimates.unusual_node_scores(spark, awkward_dir).toPandas()
    assert set(scores.dproc) == {row["dproc"].lower() for row in awkward["dp_requests"]}
    assert np.isfinite(scores.unusual_score).all()


@pytest.mark.parametrize(
    "query",
    [
        estimates.node_churn_model,
        estimates.offer_price_model,
        estimates.status_change_model,
    ],
)
def test_models_return_scores_with_insufficient_training_data(spark, tmp_path, query):
    rows = [request(0, "1", TRAINING_CUTOFF - 1), request(1, "1", TRAINING_CUTOFF)]
    data_dir = write_tables(tmp_path, {"dp_requests": rows, "ledger_requests": rows})
    [row] = query(spark, data_dir).collect()
    assert 0 <= row[-1] <= 1
