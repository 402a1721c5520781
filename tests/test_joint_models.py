"""Learners that fit many models at once, on made-up rows."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from outpace.models import joint_trees
from outpace.models.blocks import pack_rows, unpacked
from outpace.models.joint_svm import KernelFit, calibrated_scores
from outpace.models.joint_trees import TreeFit, best_splits, boosted_scores, forest_importances, forest_scores, histogram
from outpace.models.selection import boosting_random_search

FEATURES = ["a", "b", "c"]


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(4)
    data = pd.DataFrame(rng.normal(size=(900, 3)).round(2), columns=FEATURES)
    data["label"] = (data.a**2 + data.b + 0.2 * rng.normal(size=900) > 1).astype(int)
    data["row"], data["trains"], data["fold"] = np.arange(900), np.arange(900) % 4, np.arange(900) // 4 % 3
    data["scored"] = data["trains"]
    return spark.createDataFrame(data), data


def auc(scores, label):
    wins, losses = scores[label == 1], scores[label == 0]
    return ((wins[:, None] > losses).mean() + (wins[:, None] == losses).mean() / 2).item()


def test_splits_equal_a_search_of_all_cuts():
    rng = np.random.default_rng(1)
    x, slot = rng.integers(0, 9, (200, 3)), rng.integers(0, 4, 200)
    gradient = rng.normal(size=200)
    fit = TreeFit(frozenset(), frozenset(), (0, 1, 2), min_leaf=7)
    found = best_splits(fit, fit.columns(0, 0, 4), histogram(slot, x, gradient, np.ones(200), 4))
    for node in range(4):
        mine, g = x[slot == node], gradient[slot == node]
        gains = {}
        for f in range(3):
            for cut in range(9):
                left = mine[:, f] <= cut
                if min(left.sum(), (~left).sum()) >= 7:
                    gains[f, cut] = ((g - g.mean()) ** 2).sum() - sum(((g[s] - g[s].mean()) ** 2).sum() for s in (left, ~left))
        at = found.slot.tolist().index(node)
        assert found.gain[at] == pytest.approx(max(gains.values()))
        assert gains[found.feature[at], found.cut[at]] == pytest.approx(max(gains.values()))


def test_boosted_trees_count_only_the_smaller_of_two_sisters(monkeypatch):
    rng = np.random.default_rng(2)
    x, label = rng.integers(0, joint_trees.BINS, (4000, 4)).astype(np.uint8), rng.integers(0, 2, 4000)
    fit = TreeFit(frozenset(), frozenset(), (0, 2, 3), max_depth=6)
    counted, count = [], joint_trees._bin_sums
    monkeypatch.setattr(joint_trees, "_bin_sums", lambda x, rows, *more: counted.append(len(rows)) or count(x, rows, *more))
    tree = joint_trees.grown(fit, 0, x, label - 0.5, np.full(4000, 0.25))
    assert counted[0] == 4000 and len(counted) == 6 and max(counted[1:]) <= 2000

    level = joint_trees.Tree()
    while len(level.open):
        columns, sums = joint_trees.next_level(fit, level, 0, x, level.leaves(x), label - 0.5, np.full(4000, 0.25))
        level.split(fit, best_splits(fit, columns, sums))
    for name in ("feature", "cut", "left", "value", "gain", "rows"):
        assert np.allclose(getattr(tree, name), getattr(level, name))


def test_boosting_is_the_same_over_one_block_and_several(rows):
    table, data = rows
    parts = frozenset(range(4))
    fits = [TreeFit(parts - {k}, frozenset({k}), (0, 1, 2), 12, depth, 0.3, min_leaf=3) for k in (0, 1) for depth in (2, 5)]
    one, several = (boosted_scores(table, FEATURES, fits, rows_per_block=n).toPandas().sort_values(["fit", "row"]) for n in (5000, 300))
    assert len(one) == 4 * 225
    assert np.allclose(one["probability"], several["probability"], atol=1e-9)
    for k, scores in one.groupby("fit"):
        assert set(scores["row"] % 4) == {k // 2}
        assert auc(scores["probability"].to_numpy(), data["label"].to_numpy()[scores["row"]]) > 0.9


def test_blocks_for_trees_hold_a_byte_for_each_value(rows):
    table, data = rows
    edges = [[-0.5, 0.5], [0.0], [-1.0, 0.0, 1.0]]
    packed, blocks = pack_rows(table, FEATURES, 400, edges)
    found = [unpacked(block.asDict(), np.uint8) for block in packed.collect()]
    assert blocks == len(found) == 3 and sum(len(block["row"]) for block in found) == len(data)
    for block in found:
        mine = data.iloc[block["row"]]
        assert (block["x"] == np.column_stack([np.searchsorted(e, mine[f]) for e, f in zip(edges, FEATURES)])).all()


@pytest.mark.parametrize("rows_per_block", [5000, 300])
def test_forests_rank_the_features_that_matter(rows, rows_per_block):
    found = forest_importances(rows[0], FEATURES, [frozenset({0, 1}), frozenset(range(4))], trees=10, rows_per_block=rows_per_block)
    for importance in found:
        assert importance.sum() == pytest.approx(1)
        assert importance[2] == min(importance)


def test_kernel_classifiers_separate_a_curve(rows):
    table, data = rows
    fits = [KernelFit(frozenset({0, 1, 2}), frozenset({3}), (0, 1)), KernelFit(frozenset({2, 3}), frozenset({0}), (2,))]
    one, several = (calibrated_scores(table, FEATURES, fits, rows_per_block=n).toPandas().sort_values(["fit", "row"]) for n in (5000, 300))
    assert np.allclose(one["probability"], several["probability"], atol=1e-6)
    quality = [auc(s["probability"].to_numpy(), data["label"].to_numpy()[s["row"]]) for _, s in one.groupby("fit")]
    assert quality[0] > 0.95 and quality[1] < 0.65


def test_search_finds_the_setting_that_learns(rows):
    base = {"trees": 10, "learning_rate": 0.3, "max_depth": 3, "min_split": 2, "min_leaf": 2, "subsample": 0.9}
    settings = [dict(base, learning_rate=0.3), dict(base, trees=1, max_depth=1)]
    found = boosting_random_search(rows[0].drop("trains", "scored"), FEATURES, folds=3, settings=settings).collect()
    assert [r.best for r in found] == [True, False]
    assert found[0].mean_auc > 0.9


@pytest.mark.parametrize("trees", [1, 20])
def test_forest_scores_do_not_need_all_rows_in_one_place(rows, trees):
    table, data = rows
    table = table.withColumn("trains", F.when(F.col("trains") < 3, 0).otherwise(-1)).withColumn("scored", F.when(F.col("scored") == 3, 0).otherwise(-1))
    one, several = (forest_scores(table, FEATURES, trees, rows_per_block=n).toPandas().sort_values("row") for n in (5000, 100))
    for scores in (one, several):
        assert scores["row"].tolist() == list(range(3, 900, 4))
        assert auc(scores["probability"].to_numpy(), data["label"].to_numpy()[scores["row"]]) > (0.9 if trees > 1 else 0.8)
    if trees == 1:
        assert np.allclose(one["probability"], several["probability"])
        assert set(one["probability"]) == {0, 1}


def test_only_the_tops_of_deep_trees_leave_their_tasks(rows, monkeypatch):
    tops = []
    grow = joint_trees._tree_tops
    monkeypatch.setattr(joint_trees, "_tree_tops", lambda *args: tops.extend(grow(*args)) or tops)
    forest_importances(rows[0].withColumn("label", F.col("row") % 2), FEATURES, [frozenset(range(4))], trees=5, rows_per_block=300)
    assert len(tops) == 5
    assert all(3 <= len(tree.left) < 60 for tree in tops)


def test_a_large_group_of_equal_rows_stays_where_it_is():
    # Made-up rows: 500 equal ones with mixed labels, which no split can part, and 60 others.
    x = np.zeros((560, 2), np.uint8)
    x[500:, 0] = 1 + np.arange(60) % 6
    label = (np.arange(560) % 3 == 0).astype(np.uint8)
    fit, most = TreeFit(frozenset(), frozenset(), (0, 1), trees=1, max_depth=30, min_leaf=1), 100
    top = joint_trees.Tree()
    while len(top.open):
        columns, sums = joint_trees.next_level(fit, top, 0, x, top.leaves(x), label, None)
        top.split(replace(fit, min_split=most + 1), best_splits(fit, columns, sums))
    leaf = top.leaves(x)
    assert leaf[0] not in top.unfinished(fit, most)
    assert set(leaf[500:]) == set(top.unfinished(fit, most))
    assert top.value[leaf[0]] == pytest.approx(label[:500].mean())
