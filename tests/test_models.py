"""Tests for model accuracy on held-out data and behavior with insufficient training data."""

from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest

from inktrail.models import completion, forecast, mixed, segments, signing_time, topics
from inktrail.models.mixed import MixedModel
from inktrail.plans import predictions
from inktrail.plans.dates import FORECAST_START, TRAIN_BEFORE
from tests.builders import NOW, make_envelopes, make_df, make_recipients, collect_sorted


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.1")


def test_completion_model_meets_auc_and_calibration_thresholds(spark, data_dir):
    scores_pdf = predictions.completion_model(spark, data_dir).toPandas()
    assert scores_pdf.p_complete.between(0, 1).all()
    test_pdf = scores_pdf[scores_pdf.split == "test"]
    ranks = test_pdf.p_complete.rank()[test_pdf.label == 1]
    auc = (ranks.mean() - (len(ranks) + 1) / 2) / (len(test_pdf) - len(ranks))
    assert auc >= 0.62
    assert test_pdf.p_complete.mean() == pytest.approx(test_pdf.label.mean(), abs=0.07)


def test_signing_time_beats_mean_baseline_and_saved_model_scores_unseen_recipient(
    spark, data_dir, tmp_path
):
    model_path = str(tmp_path / "model")
    scores_pdf = predictions.signing_time_model(
        spark, data_dir, output=model_path
    ).toPandas()
    test_pdf = scores_pdf[scores_pdf.split == "test"]
    recipients_pdf = pd.read_parquet(f"{data_dir}/recipients.parquet")
    train_pdf = recipients_pdf[
        (recipients_pdf.sent_at < TRAIN_BEFORE)
        & (recipients_pdf.signed_at < TRAIN_BEFORE)
    ]
    baseline = np.log1p(train_pdf.hours_to_sign[train_pdf.hours_to_sign >= 0]).mean()
    actual = np.log1p(test_pdf.actual_hours)
    predicted = np.log1p(test_pdf.predicted_hours)
    assert ((actual - predicted) ** 2).mean() <= 0.9 * ((actual - baseline) ** 2).mean()

    unseen_df = make_recipients(spark, [{"status": "sent", "sent_at": NOW}])
    examples_df = signing_time.signing_examples(
        make_envelopes(spark, []), unseen_df, TRAIN_BEFORE
    )
    (row,) = signing_time.predict_signing_time(
        MixedModel.load(spark, model_path), examples_df
    ).collect()
    assert row.split == "pending" and 0 < row.predicted_hours < 1000


def test_forecast_beats_sender_daily_average_baseline(spark, data_dir):
    forecast_pdf = predictions.volume_forecast(spark, data_dir).toPandas()
    envelopes_pdf = pd.read_parquet(f"{data_dir}/envelopes.parquet")
    envelopes_pdf["sender"] = (
        envelopes_pdf.sender_email.str.strip(" ").str.lower().replace("", None)
    )
    train_pdf = envelopes_pdf[
        envelopes_pdf.created_at < pd.Timestamp(FORECAST_START)
    ].dropna(subset="sender")
    train_days = (FORECAST_START - train_pdf.created_at.min().date()).days
    forecast_pdf["average"] = forecast_pdf.sender.map(
        train_pdf.sender.value_counts() / train_days
    )
    assert (
        len(forecast_pdf) == 28 * train_pdf.sender.nunique()
        and (forecast_pdf.forecast >= 0).all()
    )
    errors = forecast_pdf[["forecast", "average"]].sub(forecast_pdf.actual, axis=0)
    sse = (errors**2).sum()
    daily_total_mae = errors.groupby(forecast_pdf.day).sum().abs().mean()
    assert sse.forecast < sse.average
    assert daily_total_mae.forecast <= 0.7 * daily_total_mae.average


def test_segments_are_compact_and_senders_are_assigned_to_nearest_centroid(
    spark, data_dir
):
    senders_pdf = predictions.sender_segments(spark, data_dir).toPandas()
    features = senders_pdf[list(segments.FEATURES)]
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(senders_pdf.segment).mean()
    assert list(centroids.index) == list(range(5))
    distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == senders_pdf.segment) >= 0.98
    assert (
        distances[senders_pdf.index, senders_pdf.segment].sum()
        <= 0.55 * (scaled**2).to_numpy().sum()
    )


def test_topics_group_similar_reasons_and_preserve_case_counts(spark):
    reasons = [
        ("void", "wrong document attached", 30),
        ("decline", "sorry, wrong document attached!", 1),
        ("void", "não concordo com o valor", 20),
        ("decline", "blah " * 2000 + "nao concordo com o valor", 1),
        ("void", "the budget freeze came", 1),
        ("void", "budget freeze until may", 1),
        ("void", "zzz", 1),
        ("void", "???", 1),
        ("decline", None, 4),
    ]
    counts_df = make_df(spark, "kind string, reason string, cases bigint", reasons)
    summary_df = topics.summarize_topics(topics.assign_topics(counts_df))
    assert collect_sorted(summary_df, "topic", "voids", "declines") == [
        (topics.NO_REASON, 1, 4),
        (topics.OTHER_TOPIC, 1, 0),
        ("budget freeze", 2, 0),
        ("não concordo com o valor", 20, 1),
        ("wrong document attached", 30, 1),
    ]


def test_detects_short_token_and_cjk_topics_despite_long_repeated_text(spark):
    long_text = " ".join(f"word{n}" for n in range(260))
    phrases = {"budget freeze": 20, "bad nda": 20, "合同金额错误": 20, long_text: 21}
    reasons = [
        ("void", f"{text} {n}", 1)
        for text, cases in phrases.items()
        for n in range(cases)
    ]
    counts_df = make_df(spark, "kind string, reason string, cases bigint", reasons)
    summary = collect_sorted(
        topics.summarize_topics(topics.assign_topics(counts_df)), "topic", "cases"
    )
    assert summary == [
        ("bad nda", 20),
        ("budget freeze", 20),
        ("word0 word1", 21),
        ("合同", 20),
    ]


def test_fit_learns_last_subject_token_and_raises_on_non_convergence(
    spark, monkeypatch
):
    def make_envelope_row(last_word, status):
        subject = f"Please sign: the yearly supply contract, {last_word}"
        return {"subject": subject, "status": status, "sent_at": datetime(2024, 5, 1)}

    train_rows = [
        make_envelope_row("final", "completed"),
        make_envelope_row("draft", "voided"),
    ] * 50
    pending_rows = [
        make_envelope_row("final", "sent"),
        make_envelope_row("draft", "sent"),
    ]
    envelopes_df = make_envelopes(spark, pending_rows + train_rows)
    examples_df = completion.completion_examples(
        envelopes_df, make_recipients(spark, []), TRAIN_BEFORE
    )
    scores_df = completion.score_completion(
        completion.fit_completion(examples_df), examples_df
    )
    (_, p_final), (_, p_draft) = collect_sorted(scores_df, "envelope_id", "p_complete")
    assert p_final > 0.8 > 0.2 > p_draft
    monkeypatch.setattr(mixed, "MAX_ITERATIONS", 1)
    with pytest.raises(mixed.ConvergenceError):
        completion.fit_completion(examples_df)


def test_features_distinguish_large_recipient_counts(spark):
    envelopes_df = make_envelopes(spark, [{"status": "sent", "sent_at": NOW}] * 2)
    recipients_df = make_recipients(spark, [{}] * 10 + [{"envelope_id": "e2"}] * 90)
    small_envelope, large_envelope = completion.completion_examples(
        envelopes_df, recipients_df, TRAIN_BEFORE
    ).collect()
    assert small_envelope.terms != large_envelope.terms


def test_models_handle_minimal_training_data(spark):
    sent_row = {
        "status": "sent",
        "sender_email": "a",
        "sent_at": NOW,
        "hours_to_sign": 1.0,
    }
    envelopes_df = make_envelopes(
        spark, [sent_row | {"created_at": datetime(2025, 1, 31)}, {}]
    )
    examples_df = completion.completion_examples(
        envelopes_df, make_recipients(spark, []), TRAIN_BEFORE
    )
    scores_df = completion.score_completion(
        completion.fit_completion(examples_df), examples_df
    )
    assert collect_sorted(scores_df) == [("e1", "pending", None, 0.5)]
    assert collect_sorted(
        segments.segment_senders(envelopes_df), "sender", "segment"
    ) == [("a", 0)]
    assert segments.segment_senders(envelopes_df.limit(0)).isEmpty()
    forecast_rows = forecast.forecast_volume(envelopes_df, date(2025, 2, 1)).collect()
    assert len(forecast_rows) == 28 and all(
        0 <= row.forecast <= 1 for row in forecast_rows
    )
