"""Second-order gradient-boosted trees as DataFrame jobs.

The objective follows Chen and Guestrin (2016): with G and H the sums of
gradient and Hessian over a node, T(G) = sign(G) * max(|G| - alpha, 0) the
L1 soft threshold and lambda the L2 leaf penalty, a leaf weighs
-T(G) / (H + lambda) and a node scores T(G)^2 / (H + lambda). A node splits
where half the children's score gain over the parent, less ``gamma``, is
positive and each child keeps a Hessian sum of at least ``min_child_weight``.
MLlib's trees have none of these three controls, so they are built here.

Features are cut into quantile bins once (an approximate percentile sketch
per feature). A tree grows one level per aggregate: every row of every open
node adds its gradient and Hessian to a (candidate, node, feature, bin)
histogram, partially aggregated on each executor, so the shuffle carries
histogram entries, not rows. A running sum over each (candidate, node,
feature) histogram gives every split's left and right sums, and the best
split per node is the one with the largest gain. Only these reach the driver,
one row for each open node. Chosen splits and leaf weights are applied to the rows as literal map
lookups, whose size is checked.

A feature that is no column of the table is a value of its text column ``level``:
1 in the rows that have this value, else 0. A row then adds to the histogram of its
own level alone, so the work doesn't grow with the number of levels.

Several parameter candidates are fitted at once: each row is repeated once
per candidate (a bounded fan-out set by the parameter grid), and per-
candidate parameters are looked up by candidate index inside expressions.
After every tree the row table is checkpointed, which cuts the lineage.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LOSSES = ("squared", "logistic")
MAX_SPLIT_ROWS = 1 << 20
# Bound on the nodes of one tree over all candidates fitted together; the
# tree is applied to rows as a literal map of this size.
MAX_LITERAL_ENTRIES = 8192
NODE_SPAN = 1 << 22
EPS = 1e-12


@dataclass(frozen=True)
class BoostParams:
    """One candidate's parameters (defaults are the usual library ones)."""

    rate: float = 0.3
    trees: int = 100
    depth: int = 6
    min_child_weight: float = 1.0
    gamma: float = 0.0
    reg_alpha: float = 0.0
    reg_lambda: float = 1.0

    def with_value(self, name: str, value) -> "BoostParams":
        return replace(self, **{name: type(getattr(self, name))(value)})


@dataclass
class BoostFit:
    """Fitted candidates: ``trees`` has one row per node of every tree;
    ``rows`` has the final margin of every input row per candidate."""

    trees: DataFrame
    rows: DataFrame
    loss: str


def _per_candidate(values: list[float]) -> Column:
    return F.element_at(F.array(*[F.lit(float(v)) for v in values]), F.col("cand") + 1)


def _soft(g: Column, alpha: Column) -> Column:
    return F.signum(g) * F.greatest(F.abs(g) - alpha, F.lit(0.0))


def _score(g: Column, h: Column, alpha: Column, lam: Column) -> Column:
    t = _soft(g, alpha)
    return t * t / (h + lam)


def bin_edges(train: DataFrame, features: list[str], bins: int = 64) -> dict[str, list[float]]:
    """Sorted distinct cut points per feature from a percentile sketch of
    the training rows; a row's bin is the number of cuts below its value."""
    probs = [k / bins for k in range(1, bins)]
    row = train.agg(*[F.percentile_approx(F.col(f"`{f}`"), probs, 100000).alias(f"q{i}")
                      for i, f in enumerate(features)]).first()
    return {f: sorted({float(v) for v in (row[f"q{i}"] or []) if v is not None})
            for i, f in enumerate(features)}


def bin_of(feature: str, edges: list[float]) -> Column:
    x = F.col(f"`{feature}`")
    if not edges:
        return F.lit(0)
    cuts = F.array(*[F.lit(e) for e in edges])
    return F.size(F.filter(cuts, lambda e: e < x))


def with_level_number(design: DataFrame, features: list[str]) -> tuple[DataFrame, list[str], list[str]]:
    """The design with ``level_number``, the place of a row's level among the
    features that are levels (-1: none of them); its column features; and the levels."""
    columns = [f for f in features if f in design.columns]
    levels = [f for f in features if f not in design.columns]
    if not levels:
        return design.withColumn("level_number", F.lit(-1)), columns, levels
    places = design.sparkSession.createDataFrame(list(enumerate(levels)), "level_number int, level string")
    numbered = design.join(F.broadcast(places), "level", "left")  # a row for each level
    return numbered.withColumn("level_number", F.coalesce("level_number", F.lit(-1))), columns, levels


def _grad_hess(loss: str) -> tuple[Column, Column]:
    m, y = F.col("margin"), F.col("y")
    if loss == "squared":
        return m - y, F.lit(1.0)
    p = 1.0 / (1.0 + F.exp(-m))
    return p - y, F.greatest(p * (1.0 - p), F.lit(1e-16))


def base_margin(train: DataFrame, target: str, loss: str) -> float:
    mean = train.agg(F.avg(F.col(f"`{target}`").cast("double"))).first()[0]
    if mean is None:
        return 0.0
    if loss == "squared":
        return float(mean)
    import math

    p = min(max(float(mean), 1e-6), 1 - 1e-6)
    return math.log(p / (1 - p))


def fit_boosted(design: DataFrame, keys: list[str], features: list[str], target: str,
                candidates: list[BoostParams], loss: str = "squared",
                fit_col: str = "split", fit_value: str = "train", bins: int = 64) -> BoostFit:
    """Fit every candidate on the rows where ``fit_col == fit_value``; all
    other rows are carried along and scored by the same trees."""
    if loss not in LOSSES:
        raise ValueError(f"loss must be one of {LOSSES}")
    if not candidates:
        raise ValueError("no candidates")
    spark = design.sparkSession
    k = len(candidates)
    max_depth = max(c.depth for c in candidates)
    if k * (1 << max_depth) > MAX_SPLIT_ROWS:
        raise ValueError("candidates x 2^depth exceeds the bound of the split table")
    design, columns, levels = with_level_number(design, features)
    features, first_level = columns + levels, len(columns)
    fitting = F.col(fit_col) == F.lit(fit_value)
    train = design.filter(fitting)
    edges = bin_edges(train, columns, bins) | dict.fromkeys(levels, [0.0])
    base = base_margin(train, target, loss)

    alpha = _per_candidate([c.reg_alpha for c in candidates])
    lam = _per_candidate([c.reg_lambda for c in candidates])
    gamma = _per_candidate([c.gamma for c in candidates])
    mcw = _per_candidate([c.min_child_weight for c in candidates])
    depth = _per_candidate([c.depth for c in candidates])

    rows = design.select(
        *[F.col(f"`{c}`") for c in keys], F.col(fit_col).alias("part"),
        F.col(f"`{target}`").cast("double").alias("y"),
        F.array(*[bin_of(f, edges[f]) for f in columns]).cast("array<int>").alias("b"), "level_number",
        F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("cand"),
    ).withColumn("margin", F.lit(base)).checkpoint()

    g_expr, h_expr = _grad_hess(loss)
    node_tables = []
    max_trees = max(c.trees for c in candidates)
    for tree in range(max_trees):
        live = [i for i, c in enumerate(candidates) if c.trees > tree]
        base_state = rows.withColumn("g", g_expr).withColumn("h", h_expr)
        splits: dict[int, tuple[int, int]] = {}
        leaves: dict[int, float] = {}
        for level in range(max_depth + 1):
            state = base_state.withColumn("node", _node_path(splits, level, first_level))
            first_open = (1 << level) - 1
            hist_rows = state.filter((F.col("node") >= first_open) & F.col("cand").isin(live)
                                     & (F.col("part") == F.lit(fit_value)))
            best = _best_splits(hist_rows, alpha, lam, gamma, mcw, depth, level, first_level).toPandas()  # a row for each open node
            n_split = 0
            for r in best.itertuples(index=False):
                cand, node, c = int(r.cand), int(r.node), candidates[int(r.cand)]
                if r.valid:
                    n_split += 1
                    splits[cand * NODE_SPAN + node] = (int(r.f), int(r.bin))
                    node_tables.append((cand, tree, node, False, features[int(r.f)],
                                        edges[features[int(r.f)]][int(r.bin)], float(r.gain),
                                        float(r.H), None))
                else:
                    t = float(r.G)
                    t = (1 if t > 0 else -1) * max(abs(t) - c.reg_alpha, 0.0)
                    w = -c.rate * t / (float(r.H) + c.reg_lambda)
                    leaves[cand * NODE_SPAN + node] = w
                    node_tables.append((cand, tree, node, True, None, None, None,
                                        float(r.H), float(w)))
            if n_split == 0:
                break
        if len(splits) + len(leaves) > MAX_LITERAL_ENTRIES:
            raise ValueError("a tree's split table exceeds the literal bound; fit fewer "
                             "candidates at once or shallower trees")
        final = base_state.withColumn("node", _node_path(splits, max_depth + 1, first_level))
        w = F.element_at(_literal_map(leaves, "double"), _node_key())
        # Candidates past their tree count have no splits or leaves in the
        # maps, so their rows stay at the root and keep their margin.
        rows = final.select(*[F.col(f"`{c}`") for c in keys], "part", "y", "b", "level_number", "cand",
                            (F.col("margin") + F.coalesce(w, F.lit(0.0))).alias("margin")
                            ).checkpoint()

    trees = spark.createDataFrame(
        node_tables, "cand int, tree int, node int, is_leaf boolean, feature string, "
                     "threshold double, gain double, cover double, weight double")
    return BoostFit(trees=trees, rows=rows.drop("b", "level_number"), loss=loss)


def _node_key(node: Column | None = None) -> Column:
    return F.col("cand").cast("long") * NODE_SPAN + (F.col("node") if node is None else node)


def _literal_map(entries: dict, kind: str) -> Column:
    if not entries:
        return F.create_map().cast(f"map<bigint,{kind}>")
    pairs = []
    for k, v in entries.items():
        pairs += [F.lit(k).cast("long"), F.lit(v)]
    return F.create_map(*pairs)


def _node_path(splits: dict[int, tuple[int, int]], levels: int, first_level: int) -> Column:
    """Heap index (root 0, children 2n+1 and 2n+2) of the node each row
    reaches after ``levels`` descents through the tree's splits so far; a
    node without a split keeps its rows. One higher-order expression per
    row, so the plan stays flat however deep the tree grows."""
    if levels == 0 or not splits:
        return F.lit(0)
    feat = _literal_map({k: v[0] for k, v in splits.items()}, "int")
    cut = _literal_map({k: v[1] for k, v in splits.items()}, "int")

    def step(acc, _):
        key = F.col("cand").cast("long") * NODE_SPAN + acc
        f, b = F.element_at(feat, key), F.element_at(cut, key)
        right = F.when(f < first_level, F.get(F.col("b"), f) > b).otherwise(F.col("level_number") == f - first_level).cast("int")
        return F.when(f.isNull(), acc).otherwise(acc * 2 + 1 + right)

    return F.aggregate(F.sequence(F.lit(1), F.lit(levels)), F.lit(0), step)


def histogram(hist_rows: DataFrame, first_level: int) -> DataFrame:
    """(cand, node, f, bin) sums of gradient and Hessian, and row counts. Features
    from ``first_level`` on are levels, with an entry for the rows that have them.
    Feature -1 has all rows in one bin."""
    entry = lambda f, b: F.struct(f.cast("int").alias("f"), b.cast("int").alias("bin"))
    own = F.when(F.col("level_number") >= 0, F.array(entry(F.col("level_number") + first_level, F.lit(0)))).otherwise(F.array())
    entries = F.concat(F.array(entry(F.lit(-1), F.lit(0))), F.transform("b", lambda b, f: entry(f, b)), own)
    return (hist_rows.select("cand", "node", "g", "h", F.explode(entries).alias("e")).select("*", "e.*")
            .groupBy("cand", "node", "f", "bin")
            .agg(F.sum("g").alias("sg"), F.sum("h").alias("sh"), F.count(F.lit(1)).alias("sn")))


def _best_splits(hist_rows: DataFrame, alpha: Column, lam: Column, gamma: Column,
                 mcw: Column, depth: Column, level: int, first_level: int) -> DataFrame:
    """One row per open (candidate, node): its sums and its best split, or
    valid = false when no split gains (the node becomes a leaf)."""
    h = histogram(hist_rows, first_level)
    run = Window.partitionBy("cand", "node", "f").orderBy("bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    node = Window.partitionBy("cand", "node")
    is_level = F.col("f") >= first_level
    for part, total, below in (("sg", "G", "GL"), ("sh", "H", "HL"), ("sn", "N", "NL")):
        h = h.withColumn(total, F.sum(F.when(F.col("f") == -1, F.col(part))).over(node))
        # The rows of a level go right, all others left.
        h = h.withColumn(below, F.when(is_level, F.col(total) - F.col(part)).otherwise(F.sum(part).over(run)))
    gl, hl, g, hh = F.col("GL"), F.col("HL"), F.col("G"), F.col("H")
    gain = 0.5 * (_score(gl, hl, alpha, lam) + _score(g - gl, hh - hl, alpha, lam)
                  - _score(g, hh, alpha, lam)) - gamma
    valid = ((F.col("HL") >= mcw) & (F.col("H") - F.col("HL") >= mcw)
             & (F.col("N") - F.col("NL") > 0) & (F.col("NL") > 0) & (gain > EPS) & (depth > F.lit(level)))
    h = h.withColumn("gain", gain).withColumn("valid", valid)
    rank = Window.partitionBy("cand", "node").orderBy(
        F.col("valid").desc(), F.col("gain").desc(), "f", "bin")
    return (h.withColumn("r", F.row_number().over(rank)).filter(F.col("r") == 1)
            .select("cand", "node", "f", "bin", "gain", "G", "H", "valid"))


def predictions(fit: BoostFit) -> DataFrame:
    """Per row and candidate: the prediction (the margin for squared error;
    for log-loss the probability and the 0/1 label at one half)."""
    if fit.loss == "squared":
        return fit.rows.withColumn("prediction", F.col("margin"))
    prob = 1.0 / (1.0 + F.exp(-F.col("margin")))
    return fit.rows.withColumn("probability", prob).withColumn(
        "prediction", (prob > 0.5).cast("double"))


def scores(fit: BoostFit) -> DataFrame:
    """Per candidate and row part: RMSE (squared error) or accuracy."""
    p = predictions(fit)
    if fit.loss == "squared":
        metric = F.sqrt(F.avg((F.col("prediction") - F.col("y")) ** 2)).alias("rmse")
    else:
        metric = F.avg((F.col("prediction") == F.col("y")).cast("double")).alias("accuracy")
    return p.groupBy("cand", "part").agg(F.count(F.lit(1)).alias("n_rows"), metric)


def feature_importance(trees: DataFrame) -> DataFrame:
    """Per candidate and feature: split count, total and mean gain, and the
    mean gain normalised to sum to one over features."""
    splits = trees.filter(~F.col("is_leaf"))
    per = splits.groupBy("cand", "feature").agg(
        F.count(F.lit(1)).alias("n_splits"), F.sum("gain").alias("total_gain"))
    per = per.withColumn("mean_gain", F.col("total_gain") / F.col("n_splits"))
    w = Window.partitionBy("cand")
    per = per.withColumn("gain_share", F.col("mean_gain") / F.sum("mean_gain").over(w))
    rank = Window.partitionBy("cand").orderBy(F.col("gain_share").desc(), "feature")
    return per.withColumn("rank", F.row_number().over(rank))
