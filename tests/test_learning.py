"""Evaluate the trained models on held-out data."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from portledger import Frames, Snapshot
from portledger.learning import anomalies, findings, forecast, queries, segments
from portledger.schema import STAR_TABLES
from tests import builders
from tests.builders import make_star
from tests.comparison import (
    assert_same_rows,
    collect_rows,
    run_duckdb,
    collect_sorted_values,
)


@pytest.fixture
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


def replace_fact_table(snapshot: Snapshot, fact_df) -> Frames:
    return Frames(
        **{name: snapshot.read(name) for name in STAR_TABLES}
        | {"fact_declarations": fact_df}
    )


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    num_positive = (labels == 1).sum()
    num_negative = (labels == 0).sum()
    return (
        scores.rank()[labels == 1].sum() - num_positive * (num_positive + 1) / 2
    ) / (num_positive * num_negative)


def test_findings_model_is_calibrated_and_outperforms_risk_score(spark, large_dir):
    scored_df = queries.predict_inspection_findings(spark, large_dir)
    holdout_sql = """select declaration_id, ifnull(risk_score, 0)::double as risk_score
               from fact_declarations join dim_date using (date_key) where year >= 2026"""
    holdout_pdf = scored_df.toPandas().merge(
        run_duckdb(large_dir, holdout_sql).to_pandas(), how="outer", validate="1:1"
    )
    assert (
        holdout_pdf.finding_probability.between(0, 1).all()
        and holdout_pdf.risk_score.notna().all()
    )

    labelled_pdf = holdout_pdf.dropna()
    auc = area_under_roc(labelled_pdf.label, labelled_pdf.finding_probability)
    assert auc > max(
        0.65, area_under_roc(labelled_pdf.label, labelled_pdf.risk_score) + 0.02
    )
    assert labelled_pdf.finding_probability.mean() == pytest.approx(
        labelled_pdf.label.mean(), abs=0.05
    )
    assert findings.evaluate_ranking(scored_df).first().area_under_roc == pytest.approx(
        auc, abs=0.001
    )


def test_holdout_labels_do_not_leak_into_scores(spark, data_dir):
    snapshot = Snapshot(spark, data_dir)
    relabelled_df = snapshot.fact.withColumn(
        "inspection_result", expr("if(date_key > 20260000, 'X', inspection_result)")
    )
    original_scores, relabelled_scores = (
        findings.predict_inspection_findings(tables, queries.SCORING_START_DATE)
        .toPandas()
        .sort_values("declaration_id")
        for tables in (snapshot, replace_fact_table(snapshot, relabelled_df))
    )
    assert np.allclose(
        original_scores.finding_probability,
        relabelled_scores.finding_probability,
        atol=1e-9,
    )
    labelled_pdf = original_scores.dropna()
    assert area_under_roc(labelled_pdf.label, labelled_pdf.finding_probability) > 0.65


@pytest.mark.parametrize("results", [[], ["CLEARED"], ["CLEARED", "NO_PERMIT"]])
def test_scores_null_features_with_minimal_training_data(spark, results):
    training_rows = [
        {"date_key": 20250101, "inspection_result": result} for result in results
    ]
    null_row = dict.fromkeys(
        ["importer_key", "commodity_key", "declared_value", "weight_kg", "risk_score"]
    )
    (row,) = findings.predict_inspection_findings(
        make_star(spark, [*training_rows, null_row]), date(2026, 1, 1)
    ).collect()
    assert row.label is None and 0 < row.finding_probability < 1


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_segments_converge_and_explain_half_the_variance(spark, data_root, scale):
    segments_pdf = queries.segment_importers(spark, str(data_root / scale)).toPandas()
    features = segments_pdf.drop(columns=["importer_key", "segment"])
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(segments_pdf.segment).mean()
    sq_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assigned_sq_distances = sq_distances[
        np.arange(len(scaled_features)), segments_pdf.segment
    ]
    assert list(centroids.index) == list(range(6))
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95
    assert assigned_sq_distances.sum() <= (scaled_features**2).sum().sum() / 2


@pytest.mark.parametrize(
    ("scores", "expected"), [([], 0), (["0.1"] * 3, 1), ([5, 5, 50], 2)]
)
def test_importers_with_identical_features_share_a_segment(spark, scores, expected):
    rows = [
        {"importer_key": key, "risk_score": score}
        for key, score in enumerate(scores, start=1)
    ]
    segments_df = segments.segment_importers(
        make_star(spark, rows, dim_importer=[{}] * 3)
    )
    assert len(set(collect_sorted_values(segments_df, "segment"))) == expected


@pytest.mark.parametrize(("scale", "allowed"), [("sf0.001", 1.1), ("sf0.1", 0.8)])
def test_forecast_error_is_bounded_relative_to_mean_baseline(
    spark, data_root, scale, allowed
):
    data_dir = str(data_root / scale)
    forecast_df = queries.forecast_post_volume(spark, data_dir)
    volumes_sql = """
        select customs_post_key, full_date, count(declaration_id) as actual,
               avg(actual) filter (full_date < '2026-07-01') over (partition by customs_post_key) as baseline
        from dim_customs_post cross join dim_date left join fact_declarations using (customs_post_key, date_key)
        group by 1, 2 qualify full_date between '2026-07-01' and '2026-09-30'
    """
    assert_same_rows(
        collect_rows(forecast_df.drop("forecast")),
        collect_rows(run_duckdb(data_dir, volumes_sql)),
    )
    pdf = forecast_df.toPandas()
    assert (pdf.forecast >= 0).all() and (pdf.forecast[pdf.baseline == 0] == 0).all()
    assert ((pdf.forecast - pdf.actual) ** 2).sum() <= allowed * (
        (pdf.baseline - pdf.actual) ** 2
    ).sum()


def test_forecast_period_is_excluded_from_training(spark):
    tables = make_star(spark, [{"date_key": 20260701}] * 5)
    forecast_df = forecast.forecast_post_volume(
        tables, date(2026, 7, 1), date(2026, 7, 2)
    )
    assert collect_sorted_values(forecast_df, "actual", "baseline", "forecast") == [
        (0, 0, 0),
        (5, 0, 0),
    ]


def test_injected_anomalies_rank_first_with_expected_reasons(spark):
    baseline_rows = [
        {"declared_value": 100 + i % 7, "weight_kg": 10} for i in range(60)
    ]
    anomalies_by_reason = {
        "GOODS": {"commodity_key": 2},
        "PARTNER": {"exporter_key": 2},
        "ROUTE": {"route_key": 2},
        "AMOUNT": {"declared_value": 90_000},
    }
    benign_rows = [
        baseline_rows[0] | {"importer_key": 2, "exporter_key": 5},
        dict.fromkeys(["commodity_key", "exporter_key", "route_key", "weight_kg"])
        | {"declared_value": -1},
        {"importer_key": 99},
    ]
    rows = (
        [baseline_rows[0] | overrides for overrides in anomalies_by_reason.values()]
        + baseline_rows
        + benign_rows
    )
    ranked_df = anomalies.score_declaration_anomalies(
        make_star(spark, rows, dim_importer=[{}, {}])
    )
    assert collect_sorted_values(ranked_df, "anomaly_rank") == list(range(1, len(rows)))
    assert collect_sorted_values(
        ranked_df.where("anomaly_rank <= 4"), "declaration_id", "main_reason"
    ) == list(enumerate(anomalies_by_reason, 1))
    assert (
        max(collect_sorted_values(ranked_df.where("anomaly_rank > 4"), "anomaly_score"))
        < 1
    )


def test_skew_handling_does_not_change_anomaly_scores(spark, awkward_dir, request):
    expected = collect_rows(queries.score_declaration_anomalies(spark, awkward_dir))
    request.getfixturevalue("as_if_large")
    assert_same_rows(
        collect_rows(queries.score_declaration_anomalies(spark, awkward_dir)), expected
    )


def test_ranking_metrics_are_stored_for_each_scoring_run(spark, tmp_path):
    warehouse = builders.warehouse(
        spark,
        tmp_path,
        [{"inspection_result": result} for result in ("CLEARED", "SEIZED")],
    )
    for day in (1, 2):
        findings.publish_finding_scores(warehouse, date(2026, 1, day))
    assert (
        collect_sorted_values(
            warehouse.read(findings.FINDING_QUALITY), "inspections", "area_under_roc"
        )
        == [(2, 0.5)] * 2
    )
