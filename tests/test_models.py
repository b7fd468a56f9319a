"""Tests that evaluate the trained models on held-out data."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from eventweir.plans.models.failures import mine_error_templates
from eventweir.plans.models.habits import DAY_PARTS, cluster_account_habits
from eventweir.plans.models.open_sessions import predict_missing_logout
from eventweir.plans.models.volume import forecast_topic_volume
from tests.support import at, logout, read_input, collect_rows, sha1, write_inputs


@pytest.mark.parametrize(
    ("days", "more_rows"),
    [(0, 0), (-5, 20_000), (-75, 1), (-50, 1), (-19_796, 1), (-99_000, 1)],
    ids=str,
)
def test_forecast_beats_seasonal_naive_baseline_despite_spikes_and_outliers(
    spark, larger_dir, tmp_path, days, more_rows
):
    log = (
        read_input(larger_dir, "topic_log")
        + [("LogIn", 0, 0, at(days=days), None)] * more_rows
    )
    hourly_counts = defaultdict(int)
    for topic, _, _, broker_ts, _ in log:
        hourly_counts[topic, broker_ts.replace(minute=0, second=0, microsecond=0)] += 1
    rows = collect_rows(
        forecast_topic_volume(spark, write_inputs(tmp_path, topic_log=log))
    )
    assert len({row[:2] for row in rows}) == len(rows) == 336
    assert all(
        actual == hourly_counts[topic, hour] and forecast >= 0
        for topic, hour, actual, forecast in rows
    )
    for topic_name in ("LogIn", "LogOut"):
        topic_rows = [row[1:] for row in rows if row[0] == topic_name]
        baseline_error = sum(
            abs(actual - hourly_counts[topic_name, hour - timedelta(weeks=1)])
            for hour, actual, _ in topic_rows
        )
        assert (
            sum(abs(actual - forecast) for _, actual, forecast in topic_rows)
            < baseline_error
        )


def test_forecast_has_no_leakage_from_held_out_week(spark, sample_dir, tmp_path):
    log = read_input(sample_dir, "topic_log")
    spike_dir = write_inputs(
        tmp_path,
        topic_log=log + [("LogIn", 0, 0, max(row[3] for row in log), None)] * 500,
    )
    before, after = (
        sorted(collect_rows(forecast_topic_volume(spark, data_dir)))
        for data_dir in (sample_dir, spike_dir)
    )
    assert [row[3] for row in after] == pytest.approx([row[3] for row in before])


def test_forecast_is_zero_without_history(spark, tmp_path):
    rows = collect_rows(
        forecast_topic_volume(
            spark, write_inputs(tmp_path, topic_log=[("LogIn", 0, 0, at(5), None)])
        )
    )
    assert (
        len(rows) == 336
        and sum(row[2] for row in rows) == 1
        and {row[3] for row in rows} == {0}
    )


def is_held_out(session_id: str) -> bool:
    return sha1(session_id).hex() < "4"


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_missing_logout_model_beats_domain_baseline(spark, larger_dir, tmp_path):
    logins = read_input(larger_dir, "stored_logins")
    logouts = read_input(larger_dir, "stored_logouts")
    domains = pd.Series(
        {row[3]: row[1].split("@")[-1] for row in sorted(logins, reverse=True)}
    )
    left_open = pd.Series(
        ~domains.index.isin([row[2] for row in logouts]), domains.index
    )
    held_out = np.array([is_held_out(session_id) for session_id in domains.index])
    domain_rates = left_open[~held_out].groupby(domains[~held_out]).mean()
    baseline_scores = (
        domains[held_out].map(domain_rates).fillna(left_open[~held_out].mean())
    )

    predictions = (
        predict_missing_logout(spark, larger_dir)
        .toPandas()
        .set_index("session_id")
        .sort_index()
    )
    assert (
        predictions.left_open.to_dict() == left_open[held_out].to_dict()
        and predictions.probability.between(0, 1).all()
    )
    assert area_under_curve(
        predictions.left_open, predictions.probability
    ) > area_under_curve(left_open[held_out], baseline_scores)

    masked_labels_dir = write_inputs(
        tmp_path,
        stored_logins=logins,
        stored_logouts=[r for r in logouts if not is_held_out(r[2])],
    )
    masked_predictions = (
        predict_missing_logout(spark, masked_labels_dir)
        .toPandas()
        .set_index("session_id")
        .sort_index()
    )
    assert masked_predictions.probability.tolist() == pytest.approx(
        predictions.probability.tolist()
    )


@pytest.mark.parametrize("folder", ["larger_dir", "awkward_dir"])
def test_clusters_converge_and_match_or_beat_peak_day_part_baseline(
    spark, request, folder
):
    accounts = cluster_account_habits(spark, request.getfixturevalue(folder)).toPandas()
    profiles = accounts[list(DAY_PARTS)]

    def compute_inertia(labels) -> float:
        return (
            ((profiles - profiles.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = profiles.groupby(accounts.cluster_no).mean().to_numpy()
    nearest_cluster = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids, axis=2
    ).argmin(axis=1)
    assert accounts.email.is_unique and np.allclose(profiles.sum(axis=1), 1)
    assert (
        set(accounts.cluster_no) == {0, 1, 2, 3}
        and (nearest_cluster == accounts.cluster_no).mean() >= 0.98
    )
    assert (
        compute_inertia(accounts.cluster_no)
        <= compute_inertia(profiles.to_numpy().argmax(axis=1)) + 1e-9
    )


@pytest.mark.parametrize("profiles", [1, 3, 4, 6])
def test_clusters_are_non_empty_when_all_accounts_peak_at_night(
    spark, tmp_path, profiles
):
    login_hours = [
        (f"u{n}", hour) for n in range(profiles) for hour in [1] * 7 + [13] * n
    ]
    logins = [
        (n, email, at(hour), f"s{n}", at(), None)
        for n, (email, hour) in enumerate(login_hours)
    ]
    rows = collect_rows(
        cluster_account_habits(spark, write_inputs(tmp_path, stored_logins=logins))
    )
    assert len({row[-1] for row in rows}) == min(profiles, 4)


def test_recovers_templates_from_generated_error_messages(spark, tmp_path):
    # The error messages and names are synthetic.
    rng = random.Random(5)

    def random_name() -> str:
        return "".join(rng.choices("abcdefghij", k=7))

    message_factories = {
        "gave up at byte <*> of <*>": lambda: f"gave up at byte {rng.randrange(99)} of 0x{rng.randrange(999):x}",
        "user <*> was refused by host <*> again": lambda: f"user {random_name()} was refused by host {random_name()} again",
        "nothing to read at <*>/<*>": lambda: f"nothing to  read at {rng.choice(['LogIn', 'LogOut'])}/3",
        "value <*> isn't a date": lambda: f"value '{random_name()} {random_name()}' isn't a date",
        "disk full": lambda: "disk full",
        "disk slow": lambda: "disk slow",
        "": lambda: "",
    }
    payloads = defaultdict(lambda: "{", {"disk full": logout("s1", at())})
    errors = [
        (
            n,
            "LogOut",
            0,
            n,
            payloads[template],
            sha1(payloads[template]),
            message_factories[template](),
        )
        for n, template in enumerate(list(message_factories) * 40)
    ]
    result_df = mine_error_templates(
        spark, write_inputs(tmp_path, stored_errors=errors)
    )
    assert dict(
        collect_rows(result_df.select("template", "dead_letters"))
    ) == dict.fromkeys(message_factories, 40)
    assert collect_rows(
        result_df.where("cause != 'malformed_json'").select("template", "retryable")
    ) == [("disk full", 40)]


def test_rare_corrupted_messages_do_not_change_template(spark, tmp_path):
    # The error message is synthetic; the truncation and non-breaking space are intentional.
    template = "every broker is down, trying again"
    messages = [*[template] * 50, template[:-2], template.replace(" ", "\u00a0", 1)]
    errors = [
        (n, "LogOut", 0, n, "{", sha1("{"), message)
        for n, message in enumerate(messages)
    ]
    result_df = mine_error_templates(
        spark, write_inputs(tmp_path, stored_errors=errors)
    )
    assert (
        dict(collect_rows(result_df.select("template", "dead_letters")))[template] == 51
    )
