"""The model jobs from feeds to results, with small models in place of the full ones."""

import pytest
from outpace.plans import research

SMALL = {"trees": 4, "max_depth": 3, "learning_rate": 0.3, "subsample": 0.9, "min_leaf": 4, "min_split": 2}

def test_weekly_ranking_is_a_dense_order_by_probability(spark, small_dir):
    rows = sorted(research.weekly_ranking(spark, small_dir).collect(), key=lambda r: r["rank"])
    assert rows and [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    order = [(-r["predicted"], r["symbol"], r["date"]) for r in rows]
    assert order == sorted(order)


def test_backtest_picks_the_best_of_each_date(spark, small_dir):
    inputs = research.model_inputs(spark, small_dir)
    dates = {r.date for r in research._from(inputs.training, "2023-06-23").select("date").distinct().collect()}
    picks = research.backtest_weekly_picks(spark, small_dir).collect()
    assert {r.date for r in picks} == dates
    luck = research.backtest_luck_test(spark, small_dir).first()
    assert 0 <= luck.wins <= luck.picks and 0 <= luck.p_value <= 1


def test_scores_of_one_fit_feed_agreement_and_deciles(spark, small_dir):
    agreement = research.ensemble_member_agreement(spark, small_dir).collect()
    scored = research._from(research.model_inputs(spark, small_dir).training, "2023-06-23")
    assert sum(r.rows for r in agreement) == scored.count()
    assert all(v is None or -1 <= v <= 1 for r in agreement for v in r[2:])
    assert sum(r.rows for r in research.ranking_decile_outcomes(spark, small_dir).collect()) == scored.filter("label_known").count()


def test_model_families_score_every_later_row(spark, small_dir, monkeypatch):
    monkeypatch.setattr(research, "SCORING_BOOSTING", SMALL)
    wanted = research._from(research.model_inputs(spark, small_dir).training, "2023-06-23").select("symbol", "date", "label")
    for job in (research.gradient_boosting_scores, research.calibrated_kernel_svm_scores):
        found = job(spark, small_dir).collect()
        assert sorted(r[:3] for r in found) == sorted(map(tuple, wanted.collect()))
        assert all(0 <= r.probability <= 1 for r in found)
    compared = research.compare_models(spark, small_dir).collect()
    assert [r.model for r in compared] == research.MODEL_NAMES and all(0 <= r.auc <= 1 for r in compared)
