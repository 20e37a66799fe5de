"""Evaluate the models on held-out data. Handwritten narrations are synthetic."""

import itertools
import random
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col

from ledgerloom.models import anomalies, forecast, segments
from ledgerloom.models.categorizer import Categorizer
from ledgerloom.operators.frames import from_rows
from ledgerloom.plans import inputs, predictions
from ledgerloom.sources.store import Store
from tests.support import NOON, run_reference_sql, line, collect_tuples, write_tables

SPEND_SCHEMA = "account_id bigint, date date, category string, spend decimal(18, 2)"
LABELED_SCHEMA = "narration string, amount int, rule_category string, label string"


def test_categorizer_outperforms_rules_on_holdout_labels(spark, samples, tmp_path):
    data_dir = str(samples / "sf0.01")
    predicted = predictions.learned_categorizer(
        spark, data_dir, str(tmp_path)
    ).toPandas()
    labels = (
        run_reference_sql("apply_category_corrections", data_dir)
        .to_pandas()
        .dropna(subset="label")
    )
    labeled = predicted.merge(labels[["line_id", "label"]])
    model_error_rate = (labeled.predicted_category != labeled.label).mean()
    rule_error_rate = (labeled.rule_category != labeled.label).mean()
    assert model_error_rate < rule_error_rate / 2
    assert predicted.confidence.between(0, 1).all()

    store = Store(spark, str(tmp_path))
    assert store.read("accuracy").first() == pytest.approx(
        (len(labeled), 1 - model_error_rate, 1 - rule_error_rate)
    )
    holdout_df = inputs.read_categorized(spark, data_dir).where(
        col("month") >= "2025-07"
    )
    rescored_df = Categorizer.load(store).predict(
        holdout_df.withColumnRenamed("category", "rule_category")
    )
    assert collect_tuples(rescored_df, "line_id", "predicted_category") == sorted(
        zip(predicted.line_id, predicted.predicted_category)
    )


def test_categorizer_learns_keywords_despite_label_noise_and_edge_cases(spark):
    rng = random.Random(0)
    keyword_categories = {"DAIRY": "Groceries", "CLINIC": "Medical", "LODGE": "Travel"}

    def make_payment(keyword, label):
        merchant = "".join(rng.choices("ABCDEFGH", k=9))
        return (
            f"UPI-{merchant} {keyword}-pay@bank",
            -rng.randrange(1, 999),
            "Transfer",
            label,
        )

    edge_cases = [
        ("", 0, "Uncategorized", "Travel"),
        ("दुकान\n" * 2000, 10**9, "Never seen", "Travel"),
    ]
    mislabeled = [make_payment(keyword, "Rent") for keyword in keyword_categories]
    clean = [make_payment(*pair) for pair in list(keyword_categories.items()) * 30]
    model = Categorizer.fit(
        from_rows(spark, [*edge_cases[:1], *mislabeled, *clean[:60]], LABELED_SCHEMA)
    )
    predicted = model.predict(
        from_rows(spark, [*clean[60:], *edge_cases], LABELED_SCHEMA)
    ).collect()
    assert (
        sum(row.predicted_category == row.label for row in predicted if row.amount < 0)
        == 30
    )
    assert all(row.predicted_category and 0 < row.confidence <= 1 for row in predicted)


def test_token_seen_once_determines_prediction_among_thousands_of_labels(spark):
    merchants = [
        "".join(letters) for letters in itertools.product("ABCDEFGH", repeat=4)
    ]
    rare = [
        (f"UPI-{merchant}-pay@bank", -5, "Transfer", f"Own {merchant}")
        for merchant in merchants
    ]
    common = [("UPI-MARKET-pay@bank", -5, "Transfer", "Groceries")] * 50
    model = Categorizer.fit(from_rows(spark, [*rare, *common], LABELED_SCHEMA))
    predicted_df = model.predict(
        from_rows(spark, [*rare[::400], common[0]], LABELED_SCHEMA)
    )
    assert all(row.predicted_category == row.label for row in predicted_df.collect())


def test_holdout_labels_do_not_leak_into_training(spark, tmp_path):
    lines = [
        line(1, txn_date="30/06/2025"),
        *(line(n, txn_date="01/07/2025") for n in (2, 3, 4)),
    ]
    labels = [
        {"line_id": n, "category": "Early" if n == 1 else "Late", "labeled_at": NOON}
        for n in (1, 2, 3, 4)
    ]
    data_dir = write_tables(tmp_path, statement_lines=lines, category_labels=labels)
    predicted_df = predictions.learned_categorizer(spark, data_dir)
    assert collect_tuples(predicted_df, "line_id", "predicted_category") == [
        (n, "Early") for n in (2, 3, 4)
    ]


def test_categorizer_predicts_uncategorized_without_labels(spark, tmp_path):
    empty_df = from_rows(spark, [], LABELED_SCHEMA)
    store = Categorizer.fit(empty_df).publish(Store(spark, str(tmp_path)), empty_df)
    df = from_rows(spark, [("", 0, "Rent", None)], LABELED_SCHEMA)
    predicted_df = Categorizer.load(store).predict(df)
    assert collect_tuples(predicted_df, "predicted_category", "confidence") == [
        ("Uncategorized", 0.0)
    ]


def test_accounts_are_assigned_to_nearest_centroid(spark, samples, tmp_path):
    data_dir = str(samples / "sf0.01")
    result = predictions.account_segments(spark, data_dir, str(tmp_path)).toPandas()
    result = result.set_index("account_id").sort_index()
    spend = (
        run_reference_sql("spend_transactions", data_dir)
        .to_pandas()
        .astype({"spend": float})
    )
    totals = spend.pivot_table("spend", "account_id", "category", "sum", fill_value=0)
    profiles = totals.div(totals.sum(axis=1), axis=0)
    centroids = profiles.groupby(result.segment).mean()
    distances = np.linalg.norm(profiles.values[:, None] - centroids.values, axis=2)

    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert np.allclose(result.total_spend.astype(float), totals.sum(axis=1))
    assert np.allclose(
        result.distance, distances[np.arange(len(result)), result.segment]
    )
    assert (distances.argmin(axis=1) == result.segment).mean() >= 0.95
    assert (result.distance**2).sum() <= 0.6 * (
        (profiles - profiles.mean()) ** 2
    ).values.sum()
    for segment, size, centroid in (
        Store(spark, str(tmp_path)).read("segments").collect()
    ):
        assert size == (result.segment == segment).sum()
        assert centroid == pytest.approx(centroids.loc[segment].to_dict())


def test_fewer_profiles_than_segments(spark):
    rows = [
        (n, date(2025, 1, 1), "Rent" if n else "Fuel", Decimal(n + 1)) for n in range(3)
    ]
    result = segments.segment_accounts(from_rows(spark, rows, SPEND_SCHEMA))
    assert collect_tuples(result.accounts, "account_id", "distance") == [
        (0, 0.0),
        (1, 0.0),
        (2, 0.0),
    ]
    assert collect_tuples(result.segments, "size") == [(1,), (2,)]


def test_forecast_outperforms_last_month_baseline(spark, samples, tmp_path):
    data_dir = str(samples / "sf0.1")
    result = predictions.spend_forecast(spark, data_dir, str(tmp_path)).toPandas()
    result = result.set_index("account_id").astype(float).sort_index()
    spend = (
        run_reference_sql("monthly_category_spend", data_dir)
        .to_pandas()
        .astype({"spend": float})
    )
    monthly_spend = spend.pivot_table("spend", "account_id", "month", "sum")
    assert result.last_month_spend.to_dict() == pytest.approx(
        monthly_spend["2025-11"].dropna().to_dict()
    )

    errors = result.sub(monthly_spend["2025-12"], axis=0).dropna().abs()
    assert errors.forecast.mean() < 0.9 * errors.last_month_spend.mean()
    assert Store(spark, str(tmp_path)).read("errors").first() == pytest.approx(
        (len(errors), errors.forecast.mean(), errors.last_month_spend.mean())
    )


def test_forecast_uses_only_months_before_target_month(spark):
    spend_by_account = {
        1: {8: 10, 9: 20, 10: 900, 11: 5000, 12: 7000},
        2: {10: 7},
        3: {9: 1, 11: 1},
    }
    rows = [
        (account, date(2025, month, 1), "Rent", Decimal(amount))
        for account, monthly_spend in spend_by_account.items()
        for month, amount in monthly_spend.items()
    ]
    forecast_df = forecast.forecast_spend(
        from_rows(spark, rows, SPEND_SCHEMA), "2025-11"
    )
    assert collect_tuples(forecast_df) == [(1, 900, 20.0, 5000), (2, 7, 7.0, None)]


def test_forecast_includes_history_older_than_one_year(spark):
    recent = [(date(2025, 11, 1), 10), (date(2025, 10, 1), 30)]
    histories = {1: recent, 2: [*recent, (date(2024, 1, 1), 40)]}
    rows = [
        (account, day, "Rent", Decimal(amount))
        for account, history in histories.items()
        for day, amount in history
    ]
    forecast_df = forecast.forecast_spend(
        from_rows(spark, rows, SPEND_SCHEMA), "2025-12"
    )
    assert collect_tuples(forecast_df, "account_id", "forecast") == [
        (1, 10.0),
        (2, 30.0),
    ]


def test_injected_anomalies_get_highest_scores(spark):
    rng = random.Random(0)
    days = [date(2025, 1, 1) + timedelta(n) for n in range(365)]
    early_month_weekdays = [day for day in days if day.day <= 10 and day.weekday() < 5]

    def make_payment(account, merchant="Grocer", rail="UPI-", day=None, multiplier=1.0):
        amount = Decimal(round(100 * 3**account * rng.uniform(0.8, 1.25) * multiplier))
        return (
            account,
            day or rng.choice(early_month_weekdays),
            "Groceries",
            amount,
            merchant,
            rail,
        )

    month_end_sunday = date(2025, 6, 29)
    injected = {
        "amount": make_payment(0, multiplier=9),
        "merchant": make_payment(1, merchant="Stranger"),
        "timing": make_payment(2, day=month_end_sunday),
        "rail": make_payment(3, rail="POS "),
    }
    all_facets_anomaly = make_payment(
        4, "Stranger", "POS ", month_end_sunday, multiplier=2
    )
    normal_rows = [make_payment(account) for account in range(5) for _ in range(60)]
    rows = [
        (n, *row)
        for n, row in enumerate([all_facets_anomaly, *injected.values(), *normal_rows])
    ]
    schema = f"line_id bigint, {SPEND_SCHEMA}, merchant string, narration string"

    scores = anomalies.anomaly_scores(from_rows(spark, rows, schema)).collect()
    ranked = sorted(scores, key=lambda row: -row.anomaly_score)
    assert len(scores) == len(rows)
    assert ranked[0].line_id == 0
    assert [row.main_reason for row in sorted(ranked[1:5])] == list(injected)


def test_every_spend_gets_a_finite_anomaly_score(spark, awkward_dir):
    scores = predictions.learned_anomaly_scores(spark, awkward_dir).toPandas()
    facet_scores = scores[[f"{facet}_surprise" for facet in anomalies.FACETS]]
    spend = run_reference_sql("spend_transactions", awkward_dir)
    assert sorted(scores.line_id) == sorted(spend["line_id"].to_pylist())
    assert np.isfinite(facet_scores.values).all() and (facet_scores.values >= 0).all()
    assert np.allclose(facet_scores.sum(axis=1), scores.anomaly_score)


def test_review_agreement_uses_latest_conclusive_review_per_transaction(spark):
    scores_df = from_rows(
        spark,
        list(enumerate([0.5, 0.9, 3.0, 3.9, 7.0])),
        "line_id int, anomaly_score double",
    )
    review_rows = [
        (0, "expected", 1),
        (1, "unusual", 1),
        (1, "expected", 1),
        (2, "unusual", 1),
        (2, None, 2),
        (3, "unusual", 1),
        (3, "expected", 2),
        (4, "unsure", 1),
        (9, "unusual", 1),
    ]
    reviews_df = from_rows(
        spark, review_rows, "line_id int, verdict string, reviewed_at int"
    )
    assert collect_tuples(anomalies.review_agreement(scores_df, reviews_df)) == [
        (0, 4, 2, 0.5, 1.0),
        (3, 2, 1, 0.5, 0.5),
    ]


def test_anomaly_precision_exceeds_twice_the_base_rate(spark, samples):
    metrics = predictions.anomaly_review_agreement(
        spark, str(samples / "sf0.1")
    ).toPandas()
    base_rate = metrics.confirmed.max() / metrics.flagged.max()
    assert metrics[metrics.recall >= 0.3].precision.max() > 2 * base_rate
