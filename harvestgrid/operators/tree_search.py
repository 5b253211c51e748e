"""Wide searches over boosted trees, and models kept as tables of tree nodes.

A search tries many parameter sets on one small design table: a panel has one
row for each region and year, whatever the size of the grids behind it. So the
parameter sets are what is spread over the cluster. They are dealt over a fixed
number of groups, each with a copy of the rows, and one fit scores every number of
trees up to the largest. Features may be levels of a text column; see ``boosting``.

A chosen model is a table with one row for each node of each tree. New rows are
scored from it by joins, one for each level, so they can be any number of rows.
The objective is that of :mod:`harvestgrid.operators.boosting`.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestgrid.operators.boosting import EPS, BoostParams, base_margin, bin_edges, bin_of, with_level_number
from harvestgrid.session import ship_package

NODES = "tree int, node long, feature string, threshold double, weight double, gain double, cover double"
PARTS = ("fit", "valid", "test")
#: Groups over which the parameter sets of a search are dealt.
GROUPS = 64


def score(g: np.ndarray, h: np.ndarray, p: BoostParams) -> np.ndarray:
    return np.maximum(np.abs(g) - p.reg_alpha, 0) ** 2 / (h + p.reg_lambda)


def sums_by_bin(columns: np.ndarray, rows: np.ndarray, slot: np.ndarray, count: int, width: int, amounts: list[np.ndarray]) -> np.ndarray:
    """The sum over ``rows`` of each of ``amounts``, for every node (``slot``, below ``count``), feature and bin.
    One feature at a time, so that its cells stay in the processor's cache."""
    out, first = np.empty((len(amounts), count, len(columns), width)), slot * width
    amounts = [amount[rows] for amount in amounts]
    for feature, column in enumerate(columns):
        cell = first + column[rows]
        for sums, amount in zip(out, amounts):
            sums[:, feature] = np.bincount(cell, amount, count * width).reshape(count, width)
    return out


def boost(bins: np.ndarray, own: np.ndarray, y: np.ndarray, learn: np.ndarray, p: BoostParams, loss: str,
          base: float) -> Iterator[tuple[np.ndarray, list[tuple]]]:
    """After each tree: the margin of every row, and the tree's nodes as (node,
    feature, bin, weight, gain, cover). ``bins`` are whole numbers, one column for each
    feature. ``own`` numbers the level of each row, -1 for none; level k is the feature
    after the columns and k others. Only ``learn`` rows shape the trees; the others follow the splits."""
    n, features = bins.shape
    width = int(bins.max(initial=0)) + 1
    levels = int(own.max(initial=-1)) + 1
    bins = bins.astype(np.min_scalar_type(width))
    columns = np.ascontiguousarray(bins.T)
    margin = np.full(n, base)
    while True:
        if loss == "squared":
            g, h = margin - y, np.ones(n)
        else:
            q = 1 / (1 + np.exp(-margin))
            g, h = q - y, np.maximum(q * (1 - q), 1e-16)
        g, h = np.where(learn, g, 0.0), np.where(learn, h, 0.0)
        # ``slot`` is the place of a row's node in ``ids``, the open nodes.
        ids, slot, rows, nodes = np.zeros(min(n, 1), np.int64), np.zeros(n, np.int64), np.arange(n), []
        for level in range(p.depth + 1):
            total = [np.bincount(slot, x[rows], len(ids)) for x in (g, h)]
            split = np.zeros(len(ids), bool)
            if level < p.depth:
                used = learn[rows]
                left, below = sums_by_bin(columns, rows[used], slot[used], len(ids), width, [g, h]).cumsum(axis=3)
                all_g, all_h = (x[:, None, None] for x in total)
                gain = 0.5 * (score(left, below, p) + score(all_g - left, all_h - below, p) - score(all_g, all_h, p)) - p.gamma
                floor = max(p.min_child_weight, EPS)
                gain[(below < floor) | (all_h - below < floor)] = -np.inf
                gain = gain.reshape(len(ids), -1)
                # The rows of a level go right, all others left.
                held = np.flatnonzero(own[rows] >= 0)
                pair = slot[held] * levels + own[rows[held]]
                pairs = np.flatnonzero(np.bincount(pair))
                at = pairs // max(levels, 1)
                right_g, right_h = (np.bincount(pair, x[rows[held]])[pairs] for x in (g, h))
                of_level = 0.5 * (score(total[0][at] - right_g, total[1][at] - right_h, p) + score(right_g, right_h, p)
                                  - score(total[0][at], total[1][at], p)) - p.gamma
                of_level[(right_h < floor) | (total[1][at] - right_h < floor)] = -np.inf
                most = gain.max(axis=1, initial=-np.inf)
                np.maximum.at(most, at, of_level)
                # Equal gains go to the first feature and cut, whatever their rounding.
                among = gain >= most[:, None] - EPS
                (feature, cut), gained = np.zeros((2, len(ids)), np.int64), np.full(len(ids), -np.inf)
                by_column = np.flatnonzero(among.any(axis=1))
                best = np.argmax(among[by_column], axis=1) if len(by_column) else by_column
                feature[by_column], cut[by_column], gained[by_column] = best // width, best % width, gain[by_column, best]
                likely = np.flatnonzero((of_level >= most[at] - EPS) & ~among.any(axis=1)[at])
                by_level, first = np.unique(at[likely], return_index=True)
                feature[by_level], gained[by_level] = features + pairs[likely[first]] % max(levels, 1), of_level[likely[first]]
                split = gained > EPS
                nodes += [(int(i), int(f), int(c), None, float(won), float(size)) for i, f, c, won, size in zip(
                    ids[split], feature[split], cut[split], gained[split], total[1][split])]
            weight = -p.rate * np.sign(total[0]) * np.maximum(np.abs(total[0]) - p.reg_alpha, 0) / (total[1] + p.reg_lambda)
            nodes += [(int(i), None, None, float(w), None, float(size)) for i, w, size in zip(ids[~split], weight[~split], total[1][~split])]
            margin[rows[~split[slot]]] += weight[slot[~split[slot]]]
            rows, slot = rows[split[slot]], slot[split[slot]]
            if not len(rows):
                break
            chosen = feature[slot]
            right = own[rows] == chosen - features
            inner = np.flatnonzero(chosen < features)
            right[inner] = bins[rows[inner], chosen[inner]] > cut[slot[inner]]
            child = 2 * slot + right
            filled = np.bincount(child) > 0
            open_nodes = np.flatnonzero(filled)
            ids, slot = 2 * ids[open_nodes // 2] + 1 + open_nodes % 2, (np.cumsum(filled) - 1)[child]
        yield margin, nodes


def metric(margin: np.ndarray, y: np.ndarray, loss: str) -> float | None:
    """RMSE for squared error, accuracy for log-loss; None without rows."""
    if not len(y):
        return None
    return float(np.sqrt(np.mean((margin - y) ** 2)) if loss == "squared" else np.mean((margin > 0) == (y == 1)))


class TreeData:
    """A design table with its features cut into bins (``part`` tells the rows apart)."""

    def __init__(self, design: DataFrame, features: list[str], target: str, loss: str, learn_from: str):
        ship_package(design.sparkSession)
        design, columns, levels = with_level_number(design, features)
        train = design.where(F.col("part") == learn_from)
        self.features, self.loss, self.learn_from = columns + levels, loss, learn_from
        self.edges = bin_edges(train, columns) | dict.fromkeys(levels, [0.0])
        self.base = base_margin(train, target, loss)
        self.rows = design.select("part", F.col(target).cast("double").alias("y"), F.array(
            *[bin_of(f, self.edges[f]) for f in columns]).cast("array<int>").alias("bins"), "level_number")

    def try_all(self, candidates: list[BoostParams], tree_counts: list[int]) -> DataFrame:
        """A row for each candidate and each of ``tree_counts`` (by default the
        candidate's own): its scores on the rows of each part. Only those of ``learn_from`` are learnt from."""
        loss, learn_from, base = self.loss, self.learn_from, self.base
        groups = min(len(candidates), GROUPS)

        def run(pdf: pd.DataFrame) -> pd.DataFrame:
            bins, own, y, part = np.stack(pdf["bins"]), pdf["level_number"].to_numpy(), pdf["y"].to_numpy(), pdf["part"].to_numpy()
            out = []
            for cand in range(pdf["group"].iloc[0], len(candidates), groups):
                p = candidates[cand]
                counts = set(tree_counts or [p.trees])
                for trees, (margin, _) in zip(range(1, max(counts) + 1), boost(bins, own, y, part == learn_from, p, loss, base)):
                    if trees in counts:
                        out.append((cand, trees, *[metric(margin[part == k], y[part == k], loss) for k in PARTS]))
            return pd.DataFrame(out, columns=["cand", "trees", *[f"{k}_score" for k in PARTS]])

        copies = self.rows.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
        # A task for each group: hashed groups would share some tasks and leave others idle.
        return copies.repartitionById(groups, F.col("group")).groupBy("group").applyInPandas(
            run, "cand int, trees int, fit_score double, valid_score double, test_score double")

    def fit(self, params: BoostParams) -> DataFrame:
        """The model as a table of nodes. A row with a feature sends values above
        the threshold to node 2n + 2, others to 2n + 1; a leaf has a weight.
        Tree -1 is a single leaf, the value that all predictions start from."""
        loss, base, features, edges = self.loss, self.base, self.features, self.edges

        def run(pdf: pd.DataFrame) -> pd.DataFrame:
            out = [(-1, 0, None, None, base, None, None)]
            fitted = boost(np.stack(pdf["bins"]), pdf["level_number"].to_numpy(), pdf["y"].to_numpy(), np.ones(len(pdf), bool), params, loss, base)
            for tree, (_, nodes) in zip(range(params.trees), fitted):
                out += [(tree, n, *((None, None) if f is None else (features[f], edges[features[f]][c])), *rest) for n, f, c, *rest in nodes]
            return pd.DataFrame(out, columns=["tree", "node", "feature", "threshold", "weight", "gain", "cover"])

        return self.rows.where(F.col("part") == self.learn_from).groupBy("part").applyInPandas(run, NODES)


def staged_search(data: TreeData, start: BoostParams, stages: list[tuple[str, list]]) -> DataFrame:
    """Tune one parameter at a time, carrying the best value on: the scores of
    every value, ``is_best`` where the ``valid`` rows chose it. Ties go to the
    first value."""
    spark, sign, best, out = data.rows.sparkSession, 1 if data.loss == "squared" else -1, start, []
    for number, (name, values) in enumerate(stages):
        by_trees = name == "trees"
        tried = data.try_all([best] if by_trees else [best.with_value(name, v) for v in values], values if by_trees else [])
        rows = tried.collect()  # one for each value of the grid
        found = {(r["trees"] if by_trees else values[r["cand"]]): [r[f"{k}_score"] for k in PARTS] for r in rows}
        scored = [v for v in values if v in found and found[v][1] is not None]
        chosen = min(scored, key=lambda v: sign * found[v][1], default=getattr(best, name))
        out += [(number, name, float(v), *found[v], v == chosen) for v in values if v in found]
        best = best.with_value(name, chosen)
    return spark.createDataFrame(out, "stage int, parameter string, value double, fit_score double, valid_score double, "
                                      "test_score double, is_best boolean")


def best_params(scores: DataFrame, start: BoostParams) -> BoostParams:
    """The parameters that a search found."""
    for row in scores.where("is_best").collect():  # one for each parameter
        start = start.with_value(row["parameter"], row["value"])
    return start


def score_rows(rows: DataFrame, keys: list[str], model: DataFrame, features: list[str]) -> DataFrame:
    """``keys`` and ``margin`` of every row under a saved model. A row without a
    feature that the model uses has a null margin. The model's size is set by
    its parameters, so it is broadcast; the rows are never shuffled but to add
    up their trees. ``level`` may list several levels of a row."""
    used = [r["feature"] for r in model.where("feature IS NOT NULL").select("feature").distinct().collect()]
    last, depth = model.agg(F.max("tree"), F.max(F.floor(F.log2(F.col("node") + 1)))).first()
    known = F.lit(True)
    columns = [f for f in features if f in rows.columns]
    for f in set(used).intersection(columns):
        known = known & F.col(f).isNotNull() & ~F.isnan(f)
    values = F.create_map(*[c for f in columns for c in (F.lit(f), F.col(f).cast("double"))]).cast("map<string,double>")
    kind = dict(rows.dtypes).get("level")
    own = F.lit(None).cast("array<string>") if kind is None else F.array("level") if kind == "string" else F.col("level")
    walk = rows.select(*keys, known.alias("known"), values.alias("x"), own.alias("own"), F.explode(F.sequence(F.lit(-1), F.lit(last or 0))).alias("tree"),
                       F.lit(0).cast("long").alias("node"))
    splits = F.broadcast(model.where("feature IS NOT NULL").drop("weight"))
    for _ in range(int(depth or 0)):
        right = F.coalesce(F.col("x")[F.col("feature")] > F.col("threshold"), F.array_contains("own", F.col("feature")))
        step = F.when(right, 2).otherwise(1)
        walk = walk.join(splits, ["tree", "node"], "left").select(
            *keys, "known", "x", "own", "tree", F.when(F.col("feature").isNull(), F.col("node")).otherwise(2 * F.col("node") + step).alias("node"))
    leaves = F.broadcast(model.where("weight IS NOT NULL").select("tree", "node", "weight"))
    return walk.join(leaves, ["tree", "node"]).groupBy(*keys).agg(F.when(F.bool_and("known"), F.sum("weight")).alias("margin"))
