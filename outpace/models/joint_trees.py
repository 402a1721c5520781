"""Boosted trees and forests for many settings and training sets at once.

Searches and backtests fit the same kind of model again and again on nearly the
same rows. Here the rows are cut into bins once and lie in blocks in the cluster's
memory. If one block holds all rows, each fit is a task of its own.

Otherwise a tree grows in two steps, for all fits together. While its nodes are large,
every block sums gradients by node, feature and bin; the sums are merged by fit and the
best splits are chosen where they are merged. Then the rows of each small node meet in one
task, which grows the rest of the tree below it. So neither sums over thousands of nodes
nor all rows of a fit ever come together.

The trees of a forest grow until leaves are pure, to nearly as many nodes as there are
rows: too many for the driver. What grows below a small node of theirs is used for
what is asked for and forgotten there.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outpace.models.blocks import pack_rows, uniform, unpacked
from outpace.models.concurrency import default_parallelism
from outpace.session import checkpoint_root, work_dir
from outpace.sources.tables import materialize

BINS = 64
# Trees by which the blocks' margins are brought up to date before they are written to the shared folder.
TREES_PER_CHECKPOINT = 20
# Boosted fits over several blocks that grow a tree at a time.
BOOSTED_AT_WORK = 16
# Forest trees whose tops grow at a time.
FITS_AT_WORK = 256
# Rows that boosted trees grow on in one task.
ROWS_PER_FIT = 200_000
# Feature values that a task counts at a time when it grows a part of a deep tree.
VALUES_AT_ONCE = 1_000_000
# Rows, over all trees, that a task hands on at a time to where their nodes meet.
ROWS_HANDED_ON = 1_000_000
# Gradients are multiples of one part in so many, so that sums of half a million are exact, in any order.
EXACT = 2.0**34
# A leaf whose rows are all but certain would otherwise move them without bound.
MAX_LEAF = 10.0
# Chances that a bootstrap sample holds a row at most 0, 1, 2, ... times.
_TIMES_DRAWN = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])

SCORES = "row long, fit int, probability double"


@dataclass(frozen=True)
class TreeFit:
    """Settings of one fit, the row groups it trains on and those it scores; ``features`` are column positions.

    ``bootstrap`` draws rows with replacement, and ``tried`` is how many features, drawn anew, each node may split on.
    """

    trains_on: frozenset[int]
    scores: frozenset[int]
    features: tuple[int, ...]
    trees: int = 200
    max_depth: int = 10
    learning_rate: float = 0.01
    subsample: float = 0.9
    min_leaf: int = 4
    min_split: int = 2
    seed: int = 1
    bootstrap: bool = False
    tried: int | None = None

    def columns(self, tree: int, depth: int, nodes: int) -> np.ndarray:
        """Positions of the features that each node of a level may split on."""
        if self.tried is None:
            return np.broadcast_to(self.features, (nodes, len(self.features)))
        draw = np.random.default_rng([self.seed, tree, depth]).random((nodes, len(self.features)))
        return np.asarray(self.features)[np.sort(draw.argsort(axis=1)[:, : self.tried], axis=1)]

    def sample(self, row: np.ndarray, tree: int) -> np.ndarray:
        """Positions of the rows that a tree grows on."""
        if self.subsample == 1 and not self.bootstrap:
            return np.arange(len(row))
        draw = uniform(row, self.seed, tree)
        if self.bootstrap:
            return np.repeat(np.arange(len(row)), np.searchsorted(_TIMES_DRAWN, draw, side="right"))
        return np.flatnonzero(draw < self.subsample)

    @property
    def min_open(self) -> int:
        """Rows that a node needs for a split."""
        return max(self.min_split, 2 * self.min_leaf)


@dataclass
class Tree:
    """Nodes in the order of their making. The children of an inner node lie side by side from ``left`` on; a leaf has -1."""

    feature: np.ndarray = field(default_factory=lambda: np.zeros(1, np.int32))
    cut: np.ndarray = field(default_factory=lambda: np.zeros(1, np.uint8))
    left: np.ndarray = field(default_factory=lambda: np.full(1, -1, np.int32))
    value: np.ndarray = field(default_factory=lambda: np.zeros(1))
    gain: np.ndarray = field(default_factory=lambda: np.zeros(1))
    rows: np.ndarray = field(default_factory=lambda: np.zeros(1))
    # Nodes that may still be split, and the number of levels made.
    open: np.ndarray = field(default_factory=lambda: np.zeros(1, np.int64))
    depth: int = 0

    def step(self, x: np.ndarray, node: np.ndarray) -> np.ndarray:
        """One level down for each row that is not in a leaf."""
        left = self.left[node]
        right = x[np.arange(len(x)), self.feature[node]] > self.cut[node]
        return np.where(left >= 0, left + right, node)

    def leaves(self, x: np.ndarray) -> np.ndarray:
        node = np.zeros(len(x), np.int64)
        for _ in range(self.depth):
            node = self.step(x, node)
        return node

    def split(self, fit: TreeFit, splits: Splits) -> None:
        """Add a level. Children with too few rows, or at the greatest depth, stay leaves."""
        if self.depth == 0 and len(splits.total):
            self.value, self.rows = _leaf_value(splits.total[:1]), splits.total[:1, 0]
        node = self.open[splits.slot]
        self.feature[node], self.cut[node], self.gain[node] = splits.feature, splits.cut, splits.gain
        first = len(self.left)
        self.left[node] = first + 2 * np.arange(len(node))
        sums = splits.children.reshape(-1, 3)
        new = len(sums)
        self.feature = np.append(self.feature, np.zeros(new, np.int32))
        self.cut = np.append(self.cut, np.zeros(new, np.uint8))
        self.left = np.append(self.left, np.full(new, -1, np.int32))
        self.value = np.append(self.value, _leaf_value(sums))
        self.gain = np.append(self.gain, np.zeros(new))
        self.rows = np.append(self.rows, sums[:, 0])
        self.depth += 1
        # Labels that are all alike, with a curvature of 1 each, leave nothing to split.
        pure = (sums[:, 2] == sums[:, 0]) & ((sums[:, 1] == 0) | (sums[:, 1] == sums[:, 0]))
        self.open = first + np.flatnonzero((sums[:, 0] >= fit.min_open) & ~pure & (self.depth < fit.max_depth))

    def unfinished(self, fit: TreeFit, most: int) -> np.ndarray:
        """Leaves that are leaves only because they have no more than ``most`` rows."""
        return np.flatnonzero((self.left < 0) & (self.rows >= fit.min_open) & (self.rows <= most) & (self.depths() < fit.max_depth))

    def graft(self, node: int, depth: int, below: Tree) -> None:
        """Put a tree in the place of a leaf that has ``depth`` levels above it."""
        if not below.depth or below.left[0] < 0:
            return
        left = np.where(below.left >= 0, below.left + len(self.left) - 1, -1).astype(np.int32)
        for name, new in (("left", left), *((n, getattr(below, n)) for n in ("feature", "cut", "value", "gain", "rows"))):
            held = getattr(self, name)
            held[node] = new[0]
            setattr(self, name, np.append(held, new[1:]))
        self.depth = max(self.depth, depth + below.depth)

    def gains(self, features: int) -> np.ndarray:
        """What the splits on each feature gain."""
        return np.bincount(self.feature, self.gain, features)

    def depths(self) -> np.ndarray:
        """Levels above each node."""
        depth = np.zeros(len(self.left), np.int64)
        for node in np.flatnonzero(self.left >= 0):
            depth[self.left[node] : self.left[node] + 2] = depth[node] + 1
        return depth


@dataclass
class Splits:
    """Best splits of open nodes, by their positions among them, with (rows, gradient, curvature) of both children."""

    slot: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    gain: np.ndarray
    children: np.ndarray
    total: np.ndarray


def _leaf_value(sums: np.ndarray) -> np.ndarray:
    return np.clip(sums[:, 1] / np.maximum(sums[:, 2], 1e-12), -MAX_LEAF, MAX_LEAF)


def _starts(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys begins."""
    return np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)


def _sum_by_key(keys: np.ndarray, *sums: np.ndarray) -> tuple[np.ndarray, ...]:
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = _starts(keys)
    return (keys[first], *(np.add.reduceat(s[order], first) if len(first) else s[:0] for s in sums))


def histogram(slot: np.ndarray, x: np.ndarray, gradient: np.ndarray, curvature: np.ndarray, slots: int) -> tuple[np.ndarray, ...]:
    """Rows, gradient and curvature by (slot, feature, bin), as a sorted key and the three sums; empty bins are left out."""
    features = x.shape[1]
    if slots * features * BINS > 8 * x.size:
        keys = ((slot[:, None] * features + np.arange(features)) * BINS + x).ravel()
        return _sum_by_key(keys, np.ones(len(keys)), np.repeat(gradient, features), np.repeat(curvature, features))
    sums, first = np.empty((3, slots, features, BINS)), slot * BINS
    for f in range(features):
        at = first + x[:, f]
        for k, weights in enumerate((None, gradient, curvature)):
            sums[k, :, f] = np.bincount(at, weights, slots * BINS).reshape(slots, BINS)
    sums = sums.reshape(3, -1)
    held = np.flatnonzero(sums[0])
    return held, *sums[:, held]


def label_histogram(slot: np.ndarray, x: np.ndarray, label: np.ndarray, slots: int) -> tuple[np.ndarray, ...]:
    """As `histogram` for labels as gradients and curvatures of 1, which need no sums but counts."""
    features = x.shape[1]
    keys = slot[:, None] * features + np.arange(features)
    keys *= 2 * BINS
    keys += 2 * x.astype(np.int16) + label[:, None]
    keys = keys.ravel()
    if 2 * slots * features * BINS > 8 * len(keys):
        keys.sort()
        first = _starts(keys)
        keys, n = keys[first], np.diff(np.append(first, len(keys)))
    else:
        n = np.bincount(keys)
        keys = np.flatnonzero(n)
        n = n[keys]
    if not len(keys):
        return keys, *np.zeros((3, 0))
    first = _starts(keys >> 1)
    rows, wins = (np.add.reduceat(v, first).astype(float) for v in (n, n * (keys & 1)))
    return keys[first] >> 1, rows, wins, rows


def merged(one: tuple[np.ndarray, ...], other: tuple[np.ndarray, ...]) -> tuple[np.ndarray, ...]:
    return _sum_by_key(*(np.concatenate(pair) for pair in zip(one, other)))


def best_splits(fit: TreeFit, columns: np.ndarray, sums: tuple[np.ndarray, ...]) -> Splits:
    """For each node the cut that lowers the squared error of the gradient most; nodes without a gain have none.

    ``columns`` are the features that each node may split on.
    """
    keys, *sums = sums
    features = columns.shape[1]
    if not len(keys):
        none = np.zeros(0, np.int64)
        return Splits(none, none, none, none, np.zeros((0, 2, 3)), np.zeros((0, 3)))
    column = keys // BINS
    first = _starts(column)
    lengths = np.diff(np.append(first, len(keys)))

    def sides(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        running = np.cumsum(values)
        return running - np.repeat(running[first] - values[first], lengths), np.repeat(np.add.reduceat(values, first), lengths)

    (n, all_n), (g, all_g) = sides(sums[0]), sides(sums[1])
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = g**2 / n + (all_g - g) ** 2 / (all_n - n) - all_g**2 / all_n
    gain[(n < fit.min_leaf) | (all_n - n < fit.min_leaf)] = -1.0
    slot = column // features
    start = _starts(slot)
    # Of equal gains, the first feature and bin; sums of the same rows in another order differ in their last digits.
    best = np.maximum.reduceat(gain, start) * (1 - 1e-9)
    at = np.flatnonzero(gain >= np.repeat(best, np.diff(np.append(start, len(keys)))))
    at = at[_starts(slot[at])]
    at = at[gain[at] > 1e-12]
    h, all_h = (n, all_n) if sums[2] is sums[0] else sides(sums[2])
    left, total = (np.column_stack([v[at] for v in part]) for part in ((n, g, h), (all_n, all_g, all_h)))
    every = np.column_stack([v[start] for v in (all_n, all_g, all_h)])
    return Splits(slot[at], columns[slot[at], column[at] % features], keys[at] % BINS, gain[at], np.stack([left, total - left], axis=1), every)


@dataclass
class Block:
    """Rows of one block, and the margins that some of the fits give them."""

    number: int
    row: np.ndarray
    x: np.ndarray
    label: np.ndarray
    trains: np.ndarray
    scored: np.ndarray
    fits: tuple[int, ...]
    margins: np.ndarray

    def gradients(self, fit: TreeFit, at: int, tree: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Bins of the rows that a fit's next tree grows on, their gradients and their curvatures."""
        rows = np.flatnonzero(np.isin(self.trains, list(fit.trains_on)))
        rows = rows[fit.sample(self.row[rows], tree)]
        chance = 1 / (1 + np.exp(-self.margins[at][rows]))
        return self.x[rows], np.round((self.label[rows] - chance) * EXACT) / EXACT, chance * (1 - chance)


def next_level(fit: TreeFit, tree: Tree, number: int, x: np.ndarray, node: np.ndarray, gradient: np.ndarray, curvature: np.ndarray | None):
    """The features that each open node may split on, and the sums over them of the rows, which lie in ``node``.

    Without a curvature, the gradient is a label and each curvature is 1.
    """
    slots = np.full(len(tree.left), -1)
    slots[tree.open] = np.arange(len(tree.open))
    slot = slots[node]
    held = np.flatnonzero(slot >= 0)
    slot = slot[held]
    columns = fit.columns(number, tree.depth, len(tree.open))
    if fit.tried is None:
        x = x.T[list(fit.features)][:, held].T  # columns lie together, as they are counted one by one
    else:
        x = x[held[:, None], columns[slot]]
    if curvature is None:
        return columns, label_histogram(slot, x, gradient[held], len(tree.open))
    return columns, histogram(slot, x, gradient[held], curvature[held], len(tree.open))


def grown(fit: TreeFit, number: int, x: np.ndarray, gradient: np.ndarray, curvature: np.ndarray | None) -> Tree:
    """A whole tree, or all below a node, from all of its rows."""
    if curvature is not None and fit.tried is None:
        return _grown_by_sisters(fit, x, gradient, curvature)
    tree, node = Tree(), np.zeros(len(x), np.int64)
    while len(tree.open):
        columns, sums = next_level(fit, tree, number, x, node, gradient, curvature)
        tree.split(fit, best_splits(fit, columns, sums))
        node = tree.step(x, node)
        going_on = np.isin(node, tree.open)
        if going_on.mean() < 0.8:
            x, node, gradient = x[going_on], node[going_on], gradient[going_on]
            curvature = curvature if curvature is None else curvature[going_on]
    return tree


def _bin_sums(x: np.ndarray, rows: np.ndarray, slot: np.ndarray, gradient: np.ndarray, slots: int) -> np.ndarray:
    """Rows and gradient by slot, feature and bin; ``x`` has a line for each feature."""
    sums, first, pull = np.empty((2, slots, len(x), BINS)), slot * BINS, gradient[rows]
    for f, bins in enumerate(x):
        at = first + bins[rows]
        for k, weights in enumerate((None, pull)):
            sums[k, :, f] = np.bincount(at, weights, slots * BINS).reshape(slots, BINS)
    return sums


def _best_cuts(fit: TreeFit, sums: np.ndarray) -> tuple[np.ndarray, ...]:
    """As `best_splits` for `_bin_sums`: slots with a gain, and the feature, bin and gain of their best cuts."""
    n, g = np.cumsum(sums, axis=3)
    all_n, all_g = n[:, :1, -1:], g[:, :1, -1:]
    rest = all_n - n
    few = (n < fit.min_leaf) | (rest < fit.min_leaf)
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = g * g / n + (all_g - g) ** 2 / rest - all_g**2 / all_n
    gain[few] = -1.0
    gain = gain.reshape(len(gain), -1)
    at = (gain >= gain.max(axis=1, keepdims=True) * (1 - 1e-9)).argmax(axis=1)
    gain = gain[np.arange(len(at)), at]
    slot = np.flatnonzero(gain > 1e-12)
    return slot, at[slot] // BINS, at[slot] % BINS, gain[slot]


def _grown_by_sisters(fit: TreeFit, x: np.ndarray, gradient: np.ndarray, curvature: np.ndarray) -> Tree:
    """`grown` for trees that try all features at each node.

    Of two sister nodes only the smaller one's rows are counted; the other's sums are what is left of their parent's.
    """
    tree, features = Tree(), np.asarray(fit.features)
    x = np.ascontiguousarray(x.T[features])
    rows, slot = np.arange(x.shape[1]), np.zeros(x.shape[1], np.int64)
    total = np.array([[len(rows), gradient.sum(), curvature.sum()]])
    sums = _bin_sums(x, rows, slot, gradient, 1)
    while len(tree.open):
        split, feature, cut, gain = _best_cuts(fit, sums)
        place = np.full(len(tree.open), -1)
        place[split] = np.arange(len(split))
        place = place[slot]
        if len(split) < len(tree.open):
            rows, place = rows[place >= 0], place[place >= 0]
        child = 2 * place + (x[feature[place], rows] > cut[place])
        children = np.column_stack([np.bincount(child, w, 2 * len(split)) for w in (None, gradient[rows], curvature[rows])])
        first = len(tree.left)
        tree.split(fit, Splits(split, features[feature], cut, gain, children.reshape(-1, 2, 3), total))
        going_on = tree.open - first
        if not len(going_on):
            break
        parents, mine = np.unique(going_on // 2, return_inverse=True)
        smaller = 2 * parents + children[:, 0].reshape(-1, 2)[parents].argmin(axis=1)
        counted = np.full(len(children), -1)
        counted[smaller] = np.arange(len(parents))
        counted = counted[child]
        held = np.flatnonzero(counted >= 0)
        small = _bin_sums(x, rows[held], counted[held], gradient, len(parents))
        is_small = going_on == smaller[mine]
        of_small, of_large = mine[is_small], mine[~is_small]
        above, sums = sums, np.empty((2, len(going_on), *small.shape[2:]))
        sums[:, is_small] = small[:, of_small]
        sums[:, ~is_small] = above[:, split[parents[of_large]]] - small[:, of_large]
        slot = np.full(len(children), -1)
        slot[going_on] = np.arange(len(going_on))
        slot = slot[child]
        rows, slot = rows[slot >= 0], slot[slot >= 0]
    return tree


def _boosted(fits: list[TreeFit], block: Block):
    """Each fit's trees, from a block that holds all rows; its margins are brought up to date."""
    for at, number in enumerate(block.fits):
        fit, trees = fits[number], []
        for k in range(fit.trees):
            trees.append(grown(fit, k, *block.gradients(fit, at, k)))
            block.margins[at] += fit.learning_rate * trees[-1].value[trees[-1].leaves(block.x)]
        yield number, trees


def _level_sums(fits: list[TreeFit], finished: int, growing: dict[int, Tree], block: Block):
    for at, k in enumerate(block.fits):
        if k in growing:
            x, gradient, curvature = block.gradients(fits[k], at, finished)
            yield k, next_level(fits[k], growing[k], finished, x, growing[k].leaves(x), gradient, curvature)[1]


def _node_rows(fits: list[TreeFit], finished: int, nodes: dict[int, tuple[Tree, np.ndarray]], block: Block):
    """Rows of the nodes below which a tree is to grow on."""
    for at, k in enumerate(block.fits):
        if k in nodes:
            x, gradient, curvature = block.gradients(fits[k], at, finished)
            for node, rows in _positions(nodes[k][0].leaves(x), nodes[k][1]):
                yield (k, node), (x[rows], gradient[rows], curvature[rows])


def _positions(node: np.ndarray, wanted: np.ndarray):
    """Each wanted node that has rows, with their positions."""
    held = np.flatnonzero(np.isin(node, wanted))
    held = held[np.argsort(node[held], kind="stable")]
    first = _starts(node[held])
    yield from zip(node[held][first].tolist(), np.split(held, first[1:]))


def _up_to_date(fits: list[TreeFit], trees: dict[int, Tree], block: Block) -> Block:
    margins = block.margins.copy()
    for at, k in enumerate(block.fits):
        if k in trees:
            margins[at] += fits[k].learning_rate * trees[k].value[trees[k].leaves(block.x)]
    return replace(block, margins=margins)


def _scores(fits: list[TreeFit], block: Block):
    for at, number in enumerate(block.fits):
        wanted = np.isin(block.scored, list(fits[number].scores))
        chance = 1 / (1 + np.exp(-block.margins[at][wanted]))
        yield from zip(block.row[wanted].tolist(), [number] * int(wanted.sum()), chance.tolist())


def _fitted_scores(fits: list[TreeFit], block: Block):
    for _ in _boosted(fits, block):
        pass
    yield from _scores(fits, block)


def bin_edges(rows: DataFrame, features: list[str], bins: int = BINS) -> list[list[float]]:
    """Inner bounds of up to ``bins`` bins with about equally many rows, for each feature."""
    at = [k / bins for k in range(1, bins)]
    found = rows.stat.approxQuantile(list(features), at, 0.25 / bins)
    return [sorted(set(edges)) for edges in found]


def _blocks_of(groups: list[tuple[int, ...]], start: list[float], packed):
    """A packed block once for each group of fits, keyed by its place."""
    rows = unpacked(packed.asDict(), np.uint8)
    x = rows["x"]
    for place, fits in enumerate(groups):
        margins = np.repeat([[start[k]] for k in fits], len(x), axis=1)
        block = Block(packed["number"], rows["row"], x, rows["label"], rows["trains"], rows["scored"], fits, margins)
        yield packed["number"] * len(groups) + place, block


def _first_margins(rows: DataFrame, fits: list[TreeFit]) -> list[float]:
    """Log odds of the positive class among each fit's training rows."""
    counts = {r["trains"]: (r["n"], r["wins"]) for r in rows.groupBy("trains").agg(F.count("*").alias("n"), F.sum("label").alias("wins")).collect()}
    start = []
    for fit in fits:
        held = [counts[part] for part in fit.trains_on if part in counts]
        n, wins = sum(h[0] for h in held), sum(h[1] for h in held)
        if not n:
            raise ValueError("a fit has no training rows")
        share = min(max(wins / n, 0.5 / n), 1 - 0.5 / n)
        start.append(math.log(share / (1 - share)))
    return start


class _Fitting:
    """Boosted fits on one set of blocks, which lie in the cluster's memory with every fit's margins."""

    def __init__(self, rows: DataFrame, features: list[str], fits: list[TreeFit], edges, rows_per_block: int):
        spark = rows.sparkSession
        checkpoint_root(spark)
        self.fits, self.most, self.cores = fits, rows_per_block, default_parallelism(spark)
        rows = materialize(rows.select("row", "label", "trains", "scored", *features), work_dir(spark, "tree_rows"))
        self.start, self.edges = _first_margins(rows, fits), edges or bin_edges(rows, features)
        packed, self.blocks = pack_rows(rows, features, rows_per_block, self.edges)
        # The costliest fits are dealt out first, so that groups take about equally long.
        groups = len(fits) if self.blocks == 1 else min(len(fits), math.ceil(2 * self.cores / self.blocks))
        order = sorted(range(len(fits)), key=lambda k: -fits[k].trees * 2 ** min(fits[k].max_depth, 8))
        dealt = [tuple(order[g::groups]) for g in range(groups)]
        make = partial(_blocks_of, dealt, self.start)
        self.state = packed.rdd.flatMap(make).partitionBy(self.blocks * groups).values().persist(StorageLevel.MEMORY_AND_DISK)
        self.before, self.updates = None, 0

    def trees(self):
        """(fit, trees) in turn, as they are grown."""
        if self.blocks == 1:
            yield from self.state.flatMap(partial(_boosted, self.fits)).collect()
            return
        for begin in range(0, len(self.fits), BOOSTED_AT_WORK):
            at_work = range(begin, min(begin + BOOSTED_AT_WORK, len(self.fits)))
            for finished in range(max(self.fits[k].trees for k in at_work)):
                trees = self._next_trees(finished, [k for k in at_work if finished < self.fits[k].trees])
                self._update(trees)
                yield from ((k, [tree]) for k, tree in trees.items())

    def scores(self):
        """(row, fit, probability) of the rows that each fit scores."""
        if self.blocks == 1:
            return self.state.flatMap(partial(_fitted_scores, self.fits))
        for _ in self.trees():
            pass
        return self.state.flatMap(partial(_scores, self.fits))

    def _next_trees(self, finished: int, at_work: list[int]) -> dict[int, Tree]:
        fits, most = self.fits, self.most
        trees = {k: Tree() for k in at_work}
        growing = dict(trees)
        while growing:
            columns = {k: fits[k].columns(finished, tree.depth, len(tree.open)) for k, tree in growing.items()}
            sums = self.state.flatMap(partial(_level_sums, fits, finished, growing)).reduceByKey(merged, min(len(growing), 2 * self.cores))
            for k, splits in sums.map(lambda pair: (pair[0], best_splits(fits[pair[0]], columns[pair[0]], pair[1]))).collect():
                trees[k].split(replace(fits[k], min_split=max(fits[k].min_open, most + 1)), splits)
            growing = {k: tree for k, tree in growing.items() if len(tree.open)}
        nodes = {k: (tree, tree.unfinished(fits[k], most)) for k, tree in trees.items()}
        depths = {k: tree.depths() for k, tree in trees.items()}

        def below(pair):
            (k, node), parts = pair
            fit = replace(fits[k], max_depth=fits[k].max_depth - int(depths[k][node]))
            return k, node, grown(fit, finished, *map(np.concatenate, zip(*parts)))

        gathered = self.state.flatMap(partial(_node_rows, fits, finished, nodes)).groupByKey(2 * self.cores)
        for k, node, tree in gathered.map(below).collect():
            trees[k].graft(node, int(depths[k][node]), tree)
        return trees

    def _update(self, trees: dict[int, Tree]) -> None:
        """Add trees to the margins. The next job makes the new blocks; after it, the old ones are released."""
        if self.before is not None:
            self.before.unpersist()
        self.before = self.state
        self.state = self.state.map(partial(_up_to_date, self.fits, trees)).persist(StorageLevel.MEMORY_AND_DISK)
        self.updates += 1
        if self.updates % TREES_PER_CHECKPOINT == 0:
            self.state.checkpoint()

    def close(self) -> None:
        for blocks in (self.before, self.state):
            if blocks is not None:
                blocks.unpersist()


def boosted_scores(
    rows: DataFrame,
    features: list[str],
    fits: list[TreeFit],
    edges: list[list[float]] | None = None,
    rows_per_block: int = ROWS_PER_FIT,
) -> DataFrame:
    """Fit all of ``fits`` together and return (row, fit, probability) for the rows that each one scores.

    ``rows`` are as for `pack_rows`. ``edges`` are the bins to use if they may not depend on all rows.
    """
    fitting = _Fitting(rows, features, fits, edges, rows_per_block)
    spark = rows.sparkSession
    scores = materialize(spark.createDataFrame(fitting.scores(), SCORES), work_dir(spark, "tree_scores"))
    fitting.close()
    return scores


def fitted_trees(rows: DataFrame, features: list[str], fit: TreeFit, rows_per_block: int = ROWS_PER_FIT) -> tuple[list[list[float]], float, list[Tree]]:
    """The bins, first log odds and trees of a single fit."""
    fitting = _Fitting(rows, features, [fit], None, rows_per_block)
    trees = [tree for _, some in fitting.trees() for tree in some]
    fitting.close()
    return fitting.edges, fitting.start[0], trees


def _with_small_labels(packed) -> dict[str, np.ndarray]:
    rows = unpacked(packed.asDict(), np.uint8)
    return rows | {"label": rows["label"].astype(np.uint8)}


def _asked(fit: TreeFit, block: dict[str, np.ndarray]) -> np.ndarray:
    """Positions of the rows that a tree scores."""
    return np.flatnonzero(np.isin(block["scored"], list(fit.scores))) if fit.scores else np.zeros(0, np.int64)


def _members(fit: TreeFit, block: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the rows that a tree grows on, and of those that it scores."""
    trains = np.flatnonzero(np.isin(block["trains"], list(fit.trains_on)))
    return trains[fit.sample(block["row"][trains], 0)], _asked(fit, block)


def _top_level(fits: list[TreeFit], tops: dict[int, Tree], block: dict[str, np.ndarray]):
    for k, tree in tops.items():
        rows = _members(fits[k], block)[0]
        x = block["x"][rows]
        yield k, next_level(fits[k], tree, 0, x, tree.leaves(x), block["label"][rows], None)[1]


def _tree_tops(state, fits: list[TreeFit], most: int, cores: int) -> list[Tree]:
    """Every tree down to nodes of at most ``most`` rows."""
    tops = [Tree() for _ in fits]
    large = [replace(fit, min_split=max(fit.min_open, most + 1)) for fit in fits]
    for begin in range(0, len(fits), FITS_AT_WORK):
        at_work = {k: tops[k] for k in range(begin, min(begin + FITS_AT_WORK, len(fits)))}
        while at_work:
            columns = {k: fits[k].columns(0, tree.depth, len(tree.open)) for k, tree in at_work.items()}
            sums = state.flatMap(partial(_top_level, fits, at_work)).reduceByKey(merged, min(len(at_work), 2 * cores))
            for k, splits in sums.map(lambda pair: (pair[0], best_splits(fits[pair[0]], columns[pair[0]], pair[1]))).collect():
                tops[k].split(large[k], splits)
            at_work = {k: tree for k, tree in at_work.items() if len(tree.open)}
    return tops


def _by_node(fits: list[TreeFit], tops: dict[int, tuple[Tree, np.ndarray]], block: dict[str, np.ndarray]):
    """The block's rows by tree and by the node that they reach at its top, if the tree is to grow on there."""
    none = np.zeros(0, np.int64)
    for k, (top, nodes) in tops.items():
        members = _members(fits[k], block)
        trains, scored = (dict(_positions(top.leaves(block["x"][rows]), nodes)) for rows in members)
        for node in trains.keys() | scored.keys():
            rows, asked = members[0][trains.get(node, none)], members[1][scored.get(node, none)]
            yield (k, node), (block["x"][rows], block["label"][rows], block["x"][asked], block["row"][asked])


def _top_scores(fits: list[TreeFit], tops: dict[int, tuple[Tree, np.ndarray]], width: int, block: dict[str, np.ndarray]):
    """Scores of the rows that end in a leaf at the top of a tree."""
    for k, (top, nodes) in tops.items():
        asked = _asked(fits[k], block)
        leaf = top.leaves(block["x"][asked])
        ends = ~np.isin(leaf, nodes)
        yield k, np.zeros(width), block["row"][asked[ends]], top.value[leaf[ends]]


def _forest_parts(rows: DataFrame, features: list[str], fits: list[TreeFit], edges, rows_per_block: int | None):
    """The number of each tree of ``fits`` with its gains by feature and the rows and probabilities it scores, in parts.

    The blocks that they come from are returned too; they stay in the cluster's memory until they are released.
    """
    spark = rows.sparkSession
    cores, width = default_parallelism(spark), len(features)
    most = rows_per_block or VALUES_AT_ONCE // max(fit.tried or width for fit in fits)
    rows = materialize(rows.select("row", "label", "trains", "scored", *features), work_dir(spark, "forest_rows"))
    packed, blocks = pack_rows(rows, features, most, edges or bin_edges(rows, features))
    state = packed.rdd.map(_with_small_labels).persist(StorageLevel.MEMORY_AND_DISK)

    def part(k: int, node: int, depth: int, x, label, asked, row):
        if not len(x):
            raise ValueError("a tree has no training rows")
        tree = grown(replace(fits[k], max_depth=fits[k].max_depth - depth), node, x, label, None)
        return k, tree.gains(width), row, tree.value[tree.leaves(asked)]

    def whole(pair):
        block, k = pair
        trains, scored = _members(fits[k], block)
        return part(k, 0, 0, block["x"][trains], block["label"][trains], block["x"][scored], block["row"][scored])

    if blocks == 1:
        return state.cartesian(spark.sparkContext.parallelize(range(len(fits)), min(len(fits), 4 * cores))).map(whole), state
    tops = _tree_tops(state, fits, most, cores)
    depths = [tree.depths() for tree in tops]
    nodes = {k: (tree, tree.unfinished(fits[k], most)) for k, tree in enumerate(tops)}

    def below(pair):
        (k, node), parts = pair
        return part(k, node, int(depths[k][node]), *map(np.concatenate, zip(*parts)))

    # A task hands on the rows of a few trees only, since it holds them all until they are written.
    trees_at_once = max(1, ROWS_HANDED_ON // most)
    parts = [state.flatMap(partial(_top_scores, fits, nodes, width))]
    for begin in range(0, len(fits), trees_at_once):
        some = {k: nodes[k] for k in range(begin, min(begin + trees_at_once, len(fits)))}
        parts.append(state.flatMap(partial(_by_node, fits, some)).groupByKey(max(cores, blocks)).map(below))
    above = [(k, tree.gains(width), np.zeros(0, np.int64), np.zeros(0)) for k, tree in enumerate(tops)]
    return spark.sparkContext.union([*parts, spark.sparkContext.parallelize(above, cores)]), state


def _forest_tree(features: list[str], trains_on: frozenset[int], max_depth: int, seed: int, **more) -> TreeFit:
    """One bootstrapped tree that tries the square root of the features at each node."""
    tried = max(1, round(math.sqrt(len(features))))
    settings = {"bootstrap": True, "tried": tried, "scores": frozenset()} | more
    return TreeFit(trains_on, features=tuple(range(len(features))), trees=1, max_depth=max_depth, subsample=1.0, min_leaf=1, seed=seed, **settings)


def forest_importances(
    rows: DataFrame,
    features: list[str],
    trains_on: list[frozenset[int]],
    edges: list[list[float]] | None = None,
    trees: int = 100,
    max_depth: int = 30,
    seed: int = 42,
    rows_per_block: int | None = None,
) -> list[np.ndarray]:
    """Importance of each feature in a random forest on each of the given sets of row groups; each adds up to 1.

    The square root of the features is tried at each node. Trees grow until leaves are pure or ``max_depth`` deep.
    """
    fits = [_forest_tree(features, groups, max_depth, seed + k) for groups in trains_on for k in range(trees)]
    parts, blocks = _forest_parts(rows, features, fits, edges, rows_per_block)
    gains = dict(parts.map(lambda part: part[:2]).reduceByKey(np.add, default_parallelism(rows)).collect())
    blocks.unpersist()
    found = np.array([gains[k] / max(gains[k].sum(), 1e-300) for k in range(len(fits))]).reshape(len(trains_on), trees, -1).mean(axis=1)
    return list(found / np.maximum(found.sum(axis=1, keepdims=True), 1e-300))


def forest_scores(
    rows: DataFrame,
    features: list[str],
    trees: int = 100,
    max_depth: int = 30,
    seed: int = 1,
    edges: list[list[float]] | None = None,
    rows_per_block: int | None = None,
) -> DataFrame:
    """(row, probability) of the rows whose ``scored`` is 0, by a forest on those whose ``trains`` is 0.

    The probability is the mean of the trees' shares of positives in the row's leaf. A single tree
    takes every row once and tries all features.
    """
    group = frozenset({0})
    single = {"bootstrap": False, "tried": None} if trees == 1 else {}
    fits = [_forest_tree(features, group, max_depth, seed + k, scores=group, **single) for k in range(trees)]
    parts, blocks = _forest_parts(rows, features, fits, edges, rows_per_block)
    spark = rows.sparkSession
    scores = spark.createDataFrame(parts.flatMap(lambda part: zip(part[2].tolist(), part[3].tolist())), "row long, share double")
    scores = materialize(scores.groupBy("row").agg(F.avg("share").alias("probability")), work_dir(spark, "forest_scores"))
    blocks.unpersist()
    return scores
