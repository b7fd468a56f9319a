"""Tests for the pairwise quality ranking model, evaluated on held-out labels."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
import pytest

from eventweir.llm import queries
from eventweir.llm.quality import (
    drop_low_quality,
    fit,
    score_quality,
    train_on_preferences,
    train_ranking,
)
from eventweir.operators import joins
from tests.llm.texts import EDGE_CASE_TEXTS, TextGenerator, documents
from tests.support import create_df, collect_rows

LABELS_SCHEMA = "doc_id bigint, quality bigint"


@pytest.fixture(scope="module")
def texts() -> list[str]:
    """Generate a corpus in which every fourth text is low quality."""
    generator = TextGenerator(8)
    return [
        (
            generator.prose(generator.randint(2, 30))
            if n % 4
            else generator.junk(generator.randint(20, 300))
        )
        for n in range(200)
    ]


@pytest.fixture(scope="module")
def model(spark, texts):
    labels_df = create_df(
        spark, LABELS_SCHEMA, [(n, int(n % 4 > 0)) for n in range(100)]
    )
    return train_ranking(documents(spark, texts), labels_df, max_examples=80)


def test_fit_recovers_true_weights_up_to_scale():
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0, 0.0])
    features = rng.normal(size=(4_000, 3))
    learned_weights = np.array(
        fit(features, features @ true_weights + rng.logistic(size=4_000) > 0).weights
    )
    assert learned_weights / learned_weights[0] == pytest.approx(
        true_weights / true_weights[0], abs=0.06
    )


def test_filter_generalizes_to_unlabeled_documents(spark, texts, model):
    filtered_df = drop_low_quality(documents(spark, texts), model)
    assert sorted(collect_rows(filtered_df)) == [
        (n, text) for n, text in enumerate(texts) if n % 4
    ]


def test_training_tolerates_noisy_preferences(spark, texts):
    pairs = [
        (good_id, bad_id)
        for bad_id in range(0, 100, 4)
        for good_id in range(bad_id + 1, bad_id + 4)
    ]
    pairs += [(bad_id, good_id) for good_id, bad_id in pairs[::9]] + [
        (None, 1),
        (999, 1),
    ]
    docs_df = documents(spark, texts)
    preferences_df = create_df(spark, "better_id bigint, worse_id bigint", pairs)
    filtered_df = drop_low_quality(
        docs_df, train_on_preferences(docs_df, preferences_df), reject_share=0.25
    )
    assert sorted(collect_rows(filtered_df)) == [
        (n, text) for n, text in enumerate(texts) if n % 4
    ]


def test_filter_keeps_all_documents_in_clean_corpus(spark, model):
    generator = TextGenerator(23)
    assert (
        drop_low_quality(
            documents(spark, [generator.prose(20) for _ in range(3_000)]), model
        ).count()
        == 3_000
    )


@pytest.mark.parametrize("share", [0, 0.6, 1])
def test_threshold_matches_requested_quantile(spark, texts, model, share):
    ranked_rows = collect_rows(
        score_quality(documents(spark, texts), model, share)
        .orderBy("strength")
        .select("accepted")
    )
    assert ranked_rows == [(n >= share * len(texts),) for n in range(len(texts))]


def test_identical_texts_score_equally_and_empty_texts_are_scored(spark, texts, model):
    rows = sorted(
        collect_rows(
            score_quality(
                documents(spark, [*texts, *EDGE_CASE_TEXTS, *texts[:9]]), model
            )
        )
    )
    assert [row[1:] for row in rows[-9:]] == [row[1:] for row in rows[:9]]
    assert all(
        0 <= score <= 1 and accepted == (score >= 0.5) for _, _, score, accepted in rows
    )
    assert rows[200][1:] == rows[201][1:]


def test_filter_matches_scores_and_avoids_shuffle_above_broadcast_threshold(
    spark, texts, model, monkeypatch, capsys
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    docs_df = documents(spark, [*texts, *EDGE_CASE_TEXTS])
    filtered_df = drop_low_quality(docs_df, model, 0.5)
    accepted_df = score_quality(docs_df, model, 0.5).where("accepted")
    assert sorted(collect_rows(filtered_df.select("doc_id"))) == sorted(
        collect_rows(accepted_df.select("doc_id"))
    )
    filtered_df.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_uninformative_labels_reject_no_documents(spark, texts):
    labels_df = create_df(
        spark,
        LABELS_SCHEMA,
        [(0, 0), (0, 1), (1, 1), (1, 1), (4, None), (None, 0), (999, 0)],
    )
    docs_df = documents(spark, texts)
    scores_df = score_quality(docs_df, train_ranking(docs_df, labels_df)).select(
        "score", "accepted"
    )
    assert collect_rows(scores_df) == [(0.5, True)] * len(texts)


def test_held_out_accuracy_is_high_without_label_leakage(spark, larger_dir, tmp_path):
    scores_pdf = (
        queries.quality_scores(spark, larger_dir)
        .toPandas()
        .set_index("doc_id")
        .sort_index()
    )
    labels_pdf = (
        pq.read_table(f"{larger_dir}/labels.parquet")
        .to_pandas()
        .join(scores_pdf, on="doc_id")
    )
    held_out_pdf = labels_pdf[labels_pdf.held_out]
    assert (held_out_pdf.predicted == held_out_pdf.quality).groupby(
        held_out_pdf.quality
    ).mean().min() >= 0.95

    (tmp_path / "documents.parquet").symlink_to(f"{larger_dir}/documents.parquet")
    labels_pdf.assign(quality=labels_pdf.quality ^ labels_pdf.held_out).astype(
        {"quality": int}
    ).to_parquet(tmp_path / "labels.parquet")
    flipped_label_scores_pdf = (
        queries.quality_scores(spark, str(tmp_path))
        .toPandas()
        .set_index("doc_id")
        .sort_index()
    )
    assert flipped_label_scores_pdf.score.tolist() == pytest.approx(
        scores_pdf.score.tolist()
    )
