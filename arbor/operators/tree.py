"""Exact multiclass Gini decision trees grown level by level on DataFrames.

Each node tests ``feature >= t`` where ``t`` is a value observed among the
node's training rows, choosing the test with the largest Gini gain that leaves
both sides non-empty. Ties go to the gain rounded to 12 places, then to the
later feature in the given order, then to the larger threshold. A node whose
best rounded gain is not positive (or that sits at ``max_depth``) is a leaf.
Nodes are named by their path from the root: ``''`` for the root, then ``T``
or ``F`` appended for the true (``feature >= t``) or false child.

How it runs:

* identical training rows are first collapsed to ``(tree, features, label,
  weight)``, so repeated rows cost nothing extra;
* per depth level, rows are unpivoted to ``(tree, node, feature, value)`` and
  counted per class with map-side combine; running sums over descending values
  give the true-side counts of every candidate, and the false side is the node
  total minus the true side;
* the values of a feature with many are cut into ranges, so its running sums
  are made range by range in many tasks, and the totals of the ranges above are
  added to each; ranges that cannot hold a node's best test are left out first;
* the chosen tests (one row per split node, counted before use) are joined
  back to route rows to their children, broadcast only while that count is
  below a bound;
* each level's statistics, and every few levels the routed rows, are written
  to the shared checkpoint folder, so the plan does not grow with depth and a
  lost executor only recomputes a few map-only routing steps.

Many trees (folds, ablation variants) grow in the same jobs, keyed by a tree
column, so the number of jobs depends on depth and not on the number of trees.
Training rows never pass through the driver; only the list of class labels
(bounded) and per-level counts do.
"""

from __future__ import annotations

import logging
import time
from functools import reduce
from itertools import combinations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arbor.functions.cleaning import complete
from arbor.workspace import cut_lineage

# Above this many rows a table of split tests or nodes is joined with a
# shuffle instead of being broadcast.
BROADCAST_ROW_LIMIT = 200_000
# Levels with at most this many nodes are collected to the driver and sent
# back as a local table; larger ones are written and broadcast (or joined)
# from the files.
LOCAL_TEST_ROWS = 2_000
# A task sums up about this many distinct values of a feature, or one part in
# MOST_RANGES of them if there are more.
VALUES_PER_RANGE = 1_000
MOST_RANGES = 1_000
# Bounds on the gain within a range take two to the power of the classes terms.
MOST_BOUNDED_CLASSES = 4
# Most class labels accepted; labels are collected to name the count columns.
MAX_CLASSES = 1_000

log = logging.getLogger(__name__)

_TREE = "_tree"
_NODE = "_node"
_W = "_w"


def class_labels(df: DataFrame, label: str, limit: int = MAX_CLASSES) -> list:
    """Sorted distinct non-null values of ``label``; fails beyond ``limit``."""
    rows = df.select(label).where(F.col(label).isNotNull()).distinct().limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"more than {limit} distinct labels in {label!r}")
    return sorted(r[0] for r in rows)


def count_column_names(classes: list) -> list[str]:
    """``n_<label>`` per class, lower-cased; positional names if they clash."""
    names = [f"n_{str(c).lower()}" for c in classes]
    if len(set(names)) != len(names) or not all(n.replace("_", "").isalnum() for n in names):
        names = [f"n_{i}" for i in range(len(classes))]
    return names


def majority(count_cols: list[str], classes: list) -> Column:
    """The class with the largest count; ties go to the smallest label."""
    if len(count_cols) == 1:
        return F.lit(classes[0])
    top = F.greatest(*[F.col(c) for c in count_cols])
    return F.coalesce(*[F.when(F.col(c) == top, F.lit(v)) for c, v in zip(count_cols, classes)])


def _value_at(features: list[str], pos: Column) -> Column:
    return F.array(*[F.col(f).cast("double") for f in features])[pos]


def _q(name: str) -> str:
    """A column name quoted for a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def _sql_literal(value) -> str:
    """A class label as a SQL literal."""
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, (int, float)):
        return repr(value)
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def _plus(terms: list[str]) -> str:
    return "(" + " + ".join(terms) + ")"


def range_cuts(rows: DataFrame, features: list[str], per_range: int) -> dict[str, list[float]]:
    """Ascending cut points of the features with more than ``per_range``
    distinct values, with about that many values between two of them."""
    cells = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])
    grid = ", ".join(f"{i / MOST_RANGES}D" for i in range(1, MOST_RANGES))
    found = rows.select(F.inline(cells)).distinct().groupBy("feature").agg(
        F.count(F.lit(1)).alias("n"), F.expr(f"percentile_approx(value, array({grid}), {10 * MOST_RANGES})").alias("points")
    )
    cuts = {}
    for r in found.collect():
        step = max(1, per_range * MOST_RANGES // r["n"])
        points = sorted(set(r["points"][step - 1::step]))
        if points:
            cuts[r["feature"]] = points
    return cuts


def with_value_ranges(rows: DataFrame, features: list[str], per_range: int | None = None) -> tuple[DataFrame, dict[str, str]]:
    """Add the range number of each value for features with many values.

    Returns the rows and the range column's name by feature. The cut points
    (at most ``MOST_RANGES`` a feature) hold for all nodes of all trees.
    """
    cuts = range_cuts(rows, features, per_range or VALUES_PER_RANGE)
    if not cuts:
        return rows, {}
    names = {f: f"_range{features.index(f)}" for f in cuts}
    ends = [[float("-inf"), *points, float("inf")] for points in cuts.values()]
    by_value = Bucketizer(splitsArray=ends, inputCols=list(cuts), outputCols=list(names.values()), handleInvalid="keep")
    return by_value.transform(rows), names


def _gini_gain(true_counts: list[str], totals: list[str]) -> str:
    """Gini gain of a test as a SQL expression of class counts; null if a side is empty."""
    n, n_true = _plus(totals), _plus(true_counts)
    n_false = f"({n} - {n_true})"

    def gini(counts: list[str], size: str) -> str:
        shares = [f"pow(try_divide(CAST({c} AS DOUBLE), CAST({size} AS DOUBLE)), 2)" for c in counts]
        return f"(1.0 - {_plus(shares)})"

    false_g = gini([f"({total} - {true})" for total, true in zip(totals, true_counts)], n_false)
    share_t = f"try_divide(CAST({n_true} AS DOUBLE), CAST({n} AS DOUBLE))"
    share_f = f"try_divide(CAST({n_false} AS DOUBLE), CAST({n} AS DOUBLE))"
    return f"{gini(totals, n)} - {share_t} * {gini(true_counts, n_true)} - {share_f} * {false_g}"


def _promising_ranges(cells: DataFrame, groups: list[str], k: int, ranged: list[int]) -> DataFrame:
    """The ranges of values that may hold a group's best test, with the class
    counts above each, ``_above*``, and the group's, ``_N*``.

    The gain is a convex function of the true side's class counts. Within a range
    these lie between the counts above it and those with the whole range added,
    so no test there gains more than the best corner of that box. A range is left
    out if another test of the group, at the end of a range or at a value of a
    feature without ranges, is known to gain more.
    """
    is_ranged = f"_fpos IN ({', '.join(map(str, ranged))})"
    parts = cells.withColumn("_part", F.expr(f"CASE WHEN {is_ranged} THEN CAST(_range AS DOUBLE) ELSE _value END"))
    span = [*groups, "_fpos", "_range"]
    parts = parts.groupBy(*span, "_part").agg(*[F.sum(f"_c{i}").alias(f"_c{i}") for i in range(k)])
    keys = ", ".join(_q(g) for g in groups)
    feature = f"PARTITION BY {keys}, _fpos"
    running = f"{feature} ORDER BY _part DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    parts = parts.selectExpr(
        "*", *[f"sum(_c{i}) OVER ({running}) - _c{i} AS _above{i}" for i in range(k)],
        *[f"sum(_c{i}) OVER ({feature}) AS _N{i}" for i in range(k)],
    )
    totals = [f"_N{i}" for i in range(k)]
    corners = [
        _gini_gain([f"(_above{i} + _c{i})" if i in added else f"_above{i}" for i in range(k)], totals)
        for size in range(k + 1) for added in combinations(range(k), size)
    ]
    known = _gini_gain([f"(_above{i} + _c{i})" for i in range(k)], totals)
    parts = parts.selectExpr("*", f"greatest(0D, {', '.join(corners)}) AS _most", f"{known} AS _known")
    parts = parts.selectExpr("*", f"coalesce(max(_known) OVER (PARTITION BY {keys}), 0) AS _least")
    # The margin is far above rounding errors and the places that decide ties.
    return parts.where(f"NOT {is_ranged} OR _most >= _least - 1e-9").groupBy(*span).agg(
        *[F.min(f"_above{i}").alias(f"_above{i}") for i in range(k)], *[F.max(f"_N{i}").alias(f"_N{i}") for i in range(k)]
    )


def candidate_gains(
    rows: DataFrame,
    features: list[str],
    label: str,
    classes: list,
    group_cols: list[str],
    weight: str | None = None,
    ranges: dict[str, str] | None = None,
    best_only: bool = False,
) -> DataFrame:
    """Gini gain of every test ``feature >= t`` for each group of rows.

    ``t`` ranges over the values observed in the group (on rows of positive
    weight); candidates whose false side would be empty are dropped. Returns
    one row per group and candidate: group columns, ``_fpos`` (feature
    position), ``threshold``, ``n``, ``n_true``, ``n_false``, ``gain``, the
    true-side class counts ``_T*`` and the group's class totals ``_N*``.

    ``ranges`` names the range columns of :func:`with_value_ranges`. With
    them, a task holds one range of a group's feature values, not all. With
    ``best_only``, ranges that cannot hold a group's best test are left out
    before their values are sorted (for up to ``MOST_BOUNDED_CLASSES`` classes).

    The generated expressions are passed as SQL expression text, one JVM
    call per column, which keeps the driver-side cost of building each
    level's plan small.
    """
    k = len(classes)
    groups = [_q(g) for g in group_cols]
    ranges = ranges or {}
    cells = "inline(array(" + ", ".join(
        f"named_struct('_fpos', {i}, '_range', CAST({_q(ranges[f]) if f in ranges else 0} AS INT), "
        f"'_value', CAST({_q(f)} AS DOUBLE))" for i, f in enumerate(features)
    ) + "))"
    w = _q(weight) if weight else "CAST(1 AS BIGINT)"
    long = rows.selectExpr(*groups, f"{_q(label)} AS _label", f"{w} AS _w", cells)
    span = [*group_cols, "_fpos", "_range"]
    above = None
    long = long.selectExpr(
        *groups, "_fpos", "_range", "_value",
        *[f"CASE WHEN _label = {_sql_literal(c)} THEN _w ELSE 0 END AS _c{i}" for i, c in enumerate(classes)],
    )
    if best_only and ranges and k <= MOST_BOUNDED_CLASSES:
        above = cut_lineage(_promising_ranges(long, group_cols, k, [features.index(f) for f in ranges]), "tree-ranges")
        side = above.select(*span)
        long = long.join(F.broadcast(side) if above.count() <= BROADCAST_ROW_LIMIT else side, span, "left_semi")
    per_value = long.groupBy(*span, "_value").agg(*[F.sum(f"_c{i}").alias(f"_c{i}") for i in range(k)])
    feature = "PARTITION BY " + ", ".join(groups + ["_fpos"])
    here = _plus([f"_c{i}" for i in range(k)]) + " AS _here"

    def running(part: str) -> list[str]:
        order = f"{part} ORDER BY _value DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
        return [f"sum(_c{i}) OVER ({order})" for i in range(k)]

    if not ranges:
        # Few values per feature: hash them by group, so the window and the
        # caller's per-group aggregation need no further shuffle.
        tot = per_value.repartition(*group_cols).selectExpr(
            *groups, "_fpos", "_value", here,
            *[f"{total} AS _T{i}" for i, total in enumerate(running(feature))],
            *[f"sum(_c{i}) OVER ({feature}) AS _N{i}" for i in range(k)],
        )
    else:
        per_value = per_value.repartition(*span)
        if above is None:
            sums = per_value.groupBy(*span).agg(*[F.sum(f"_c{i}").alias(f"_c{i}") for i in range(k)])
            higher = f"{feature} ORDER BY _range DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
            above = sums.selectExpr(
                *groups, "_fpos", "_range",
                *[f"coalesce(sum(_c{i}) OVER ({higher}), 0) AS _above{i}" for i in range(k)],
                *[f"sum(_c{i}) OVER ({feature}) AS _N{i}" for i in range(k)],
            )
        tot = per_value.join(above, span).selectExpr(
            *groups, "_fpos", "_value", here,
            *[f"_above{i} + {total} AS _T{i}" for i, total in enumerate(running(f"{feature}, _range"))],
            *[f"_N{i}" for i in range(k)],
        )
    n = _plus([f"_N{i}" for i in range(k)])
    n_true = _plus([f"_T{i}" for i in range(k)])
    n_false = f"({n} - {n_true})"
    gain = _gini_gain([f"_T{i}" for i in range(k)], [f"_N{i}" for i in range(k)])
    valid = f"(_here > 0 AND {n_false} > 0)"
    return tot.selectExpr(
        *groups, "_fpos", "_value AS threshold", *[f"_T{i}" for i in range(k)], *[f"_N{i}" for i in range(k)],
        f"{n} AS n", f"{n_true} AS n_true", f"{n_false} AS n_false", f"{valid} AS _candidate",
        f"CASE WHEN {valid} THEN {gain} END AS gain",
    )


def _level(
    work: DataFrame, features: list[str], classes: list, depth: int, max_depth: int | None, ranges: dict[str, str]
) -> DataFrame:
    """Statistics and chosen test of every node at one depth.

    Besides the node's class totals ``_N*``, a split node carries the class
    counts of its true side ``_t*`` and, for each child, whether it is
    already finished (pure, or at the depth limit), so that child's node row
    follows from these counts without another pass over its rows.
    """
    k = len(classes)
    cand = candidate_gains(work, features, "_label", classes, [_TREE, _NODE], weight=_W, ranges=ranges, best_only=True)
    best = "named_struct('rounded', round(gain, 12), '_fpos', _fpos, 'threshold', threshold, 'gain', gain, " + ", ".join(
        f"'_T{i}', _T{i}" for i in range(k)
    ) + ")"
    stats = cand.groupBy(_TREE, _NODE).agg(
        F.expr(f"max(CASE WHEN _candidate THEN {best} END)").alias("_best"),
        *[F.expr(f"max(_N{i})").alias(f"_N{i}") for i in range(k)],
    )
    at_limit = max_depth is not None and depth >= max_depth
    can_split = "false" if at_limit else "(_best IS NOT NULL AND _best.rounded > 0)"
    child_at_limit = "true" if (max_depth is not None and depth + 1 >= max_depth) else "false"

    def finished(counts: list[str]) -> str:
        occupied = _plus([f"CASE WHEN {c} > 0 THEN 1 ELSE 0 END" for c in counts])
        return f"CASE WHEN {can_split} THEN ({occupied} <= 1 OR {child_at_limit}) END"

    t = [f"_best._T{i}" for i in range(k)]
    f = [f"(_N{i} - _best._T{i})" for i in range(k)]
    return stats.selectExpr(
        _q(_TREE), _q(_NODE),
        f"CASE WHEN {can_split} THEN _best._fpos END AS _fpos",
        f"CASE WHEN {can_split} THEN _best.threshold END AS threshold",
        f"CASE WHEN {can_split} THEN _best.gain END AS gain",
        *[f"CAST(_N{i} AS BIGINT) AS _N{i}" for i in range(k)],
        *[f"CAST(CASE WHEN {can_split} THEN {t[i]} END AS BIGINT) AS _t{i}" for i in range(k)],
        f"{finished(t)} AS _tdone",
        f"{finished(f)} AS _fdone",
    )


def _finished_children(level: DataFrame, k: int, depth: int) -> DataFrame:
    """Node rows of the children finished at routing time, one level down."""
    kids = []
    for side, done, counts in (
        ("T", "_tdone", [f"_t{i}" for i in range(k)]),
        ("F", "_fdone", [f"(_N{i} - _t{i})" for i in range(k)]),
    ):
        kids.append(level.where(F.col(done)).selectExpr(
            _q(_TREE), f"concat({_q(_NODE)}, '{side}') AS {_q(_NODE)}",
            "CAST(NULL AS INT) AS _fpos", "CAST(NULL AS DOUBLE) AS threshold", "CAST(NULL AS DOUBLE) AS gain",
            *[f"CAST({c} AS BIGINT) AS _N{i}" for i, c in enumerate(counts)], f"{depth} AS depth",
        ))
    return kids[0].unionByName(kids[1])


def grow_exact_trees(
    rows: DataFrame,
    features: list[str],
    label: str,
    *,
    tree_col: str | None = None,
    weight_col: str | None = None,
    max_depth: int | None = None,
    classes: list | None = None,
    probe: DataFrame | None = None,
    probe_weight: str | None = None,
    broadcast_rows: int = BROADCAST_ROW_LIMIT,
    materialize_every: int = 3,
):
    """Grow one exact Gini tree per value of ``tree_col`` and return the node table.

    ``rows`` holds training rows: the features, the label, optionally a tree
    key and a positive integer weight (a row count). Rows with a null label or
    a null/NaN feature are not used.

    The node table has one row per node: ``tree_col`` (when given), ``node``
    (path), ``depth``, ``feature``, ``threshold`` and ``gain`` of its test
    (null at leaves), ``n``, one count column per class (see
    :func:`count_column_names`) and ``prediction`` (majority, ties to the
    smallest label). ``_fpos`` keeps the tested feature's position.

    When ``probe`` is given (same feature and tree columns, an optional
    ``label`` and optional ``probe_weight``), its rows ride along with the
    training rows and are routed by the same level jobs; the call then
    returns ``(nodes, scored)`` where ``scored`` has the probe's tree,
    feature and label columns, ``n`` (the probe weight, 1 by default) and the
    reached ``leaf``. Probe rows may hold nulls and NaNs, which go to the false side.
    With ``probe_weight`` alone, ``rows`` are the probe too: that column says how
    many copies of a row are routed besides the ``weight_col`` ones trained on.

    Small levels (at most ``LOCAL_TEST_ROWS`` nodes) are collected and sent
    back as local tables, larger ones are written; routed rows (a map-only
    broadcast join per level) are written every ``materialize_every``
    levels, which bounds both the lineage and the recomputation after a
    failure.
    """
    if classes is None:
        classes = class_labels(rows, label)
    if not classes:
        raise ValueError("no labelled rows to grow a tree from")
    k = len(classes)
    tree = F.col(tree_col) if tree_col else F.lit(0)
    w = F.col(weight_col).cast("long") if weight_col else F.lit(1).cast("long")
    usable = complete(rows, features) & F.col(label).isNotNull()
    both = probe is None and probe_weight is not None
    train = (rows if both else rows.where(usable)).select(
        tree.alias(_TREE), *[F.col(f).cast("double").alias(f) for f in features], F.col(label).alias("_label"),
        F.when(usable, w).otherwise(0).alias(_W), (F.col(probe_weight) if both else F.lit(0)).cast("long").alias("_pw"),
    )
    parts = [train]
    if probe is not None:
        ptree = F.col(tree_col) if tree_col else F.lit(0)
        plabel = F.col(label) if label in probe.columns else F.lit(None)
        pw = F.col(probe_weight).cast("long") if probe_weight else F.lit(1).cast("long")
        parts.append(probe.select(
            ptree.alias(_TREE), *[F.col(f).cast("double").alias(f) for f in features],
            plabel.cast(train.schema["_label"].dataType).alias("_label"), F.lit(0).cast("long").alias(_W), pw.alias("_pw"),
        ))
    work = reduce(lambda a, b: a.unionByName(b), parts)
    work = work.groupBy(_TREE, *features, "_label").agg(F.sum(_W).alias(_W), F.sum("_pw").alias("_pw"))
    work = work.where((F.col(_W) > 0) | (F.col("_pw") > 0)).select(
        "*", F.lit("").alias(_NODE), F.lit(False).alias("_done")
    )
    work, ranges = with_value_ranges(cut_lineage(work, "tree-rows"), features)
    spark = rows.sparkSession

    levels = []
    depth = 0
    expected_nodes = None
    while True:
        started = time.perf_counter()
        active = work.where(~F.col("_done") & (F.col(_W) > 0))
        stats = _level(active, features, classes, depth, max_depth, ranges)
        fetched = None
        if expected_nodes is None or expected_nodes <= LOCAL_TEST_ROWS:
            # A small level comes straight to the driver (at most
            # LOCAL_TEST_ROWS + 1 rows) and goes back as a local table.
            fetched = stats.limit(LOCAL_TEST_ROWS + 1).collect()
            if len(fetched) > LOCAL_TEST_ROWS:
                fetched = None
        if fetched is not None:
            level = spark.createDataFrame(fetched, stats.schema)
        else:
            level = cut_lineage(stats, "tree-level")
        written = time.perf_counter()
        node_cols = [_TREE, _NODE, "_fpos", "threshold", "gain", *[f"_N{i}" for i in range(k)]]
        levels.append(level.select(*node_cols, F.lit(depth).alias("depth")))
        levels.append(_finished_children(level, k, depth + 1))
        tests = level.select(_TREE, _NODE, F.col("_fpos").cast("int").alias("_fpos"), "threshold", "_tdone", "_fdone")
        if fetched is not None:
            n_nodes = len(fetched)
            n_splits = sum(1 for r in fetched if r["_fpos"] is not None)
            n_open = sum((not r["_tdone"]) + (not r["_fdone"]) for r in fetched if r["_fpos"] is not None)
            side = F.broadcast(tests)
        else:
            sizes = tests.agg(
                F.count(F.lit(1)).alias("nodes"), F.count("_fpos").alias("splits"),
                F.sum(F.when(F.col("_fpos").isNotNull(), (~F.col("_tdone")).cast("int") + (~F.col("_fdone")).cast("int"))).alias("open"),
            ).collect()[0]
            n_nodes, n_splits, n_open = sizes["nodes"], sizes["splits"], sizes["open"] or 0
            side = F.broadcast(tests) if n_nodes <= broadcast_rows else tests
        expected_nodes = n_open
        fetched_at = time.perf_counter()
        value = "array(" + ", ".join(f"CAST({_q(f)} AS DOUBLE)" for f in features) + ")[_fpos]"
        true_side = f"{value} >= threshold AND NOT isnan({value})"
        leaf_here = "(_done OR _fpos IS NULL)"
        routed = work.join(side, [_TREE, _NODE], "left").selectExpr(
            _q(_TREE), *[_q(f) for f in features], *ranges.values(), "_label", _q(_W), "_pw",
            f"CASE WHEN {leaf_here} THEN {_q(_NODE)} "
            f"ELSE concat({_q(_NODE)}, CASE WHEN {true_side} THEN 'T' ELSE 'F' END) END AS {_q(_NODE)}",
            f"({leaf_here} OR CASE WHEN {true_side} THEN _tdone ELSE _fdone END) AS _done",
        )
        # Finished training rows are no longer needed; finished probe rows
        # stay, carrying their leaf to the end.
        work = routed.where(~F.col("_done") | (F.col("_pw") > 0))
        log.debug(
            "depth %d: %d nodes, %d splits, %d open children; stats %.2fs, fetch %.2fs",
            depth, n_nodes, n_splits, n_open, written - started, fetched_at - written,
        )
        if n_open == 0:
            break
        depth += 1
        if depth % materialize_every == 0:
            t0 = time.perf_counter()
            work = cut_lineage(work, "tree-rows")
            log.debug("depth %d: rows written in %.2fs", depth, time.perf_counter() - t0)

    nodes = reduce(lambda a, b: a.unionByName(b), levels)
    names = count_column_names(classes)
    feature_name = F.array(*[F.lit(f) for f in features])[F.col("_fpos")]
    out = nodes.select(
        *([F.col(_TREE).alias(tree_col)] if tree_col else []),
        F.col(_NODE).alias("node"),
        "depth",
        F.when(F.col("_fpos").isNotNull(), feature_name).alias("feature"),
        "threshold",
        "gain",
        reduce(lambda a, b: a + b, [F.col(f"_N{i}") for i in range(k)]).alias("n"),
        *[F.col(f"_N{i}").alias(names[i]) for i in range(k)],
        "_fpos",
    ).withColumn("prediction", majority(names, classes))
    if probe is None and not both:
        return out
    scored = work.where(F.col("_pw") > 0).select(
        *([F.col(_TREE).alias(tree_col)] if tree_col else []), *features,
        F.col("_label").alias(label), F.col("_pw").alias("n"), F.col(_NODE).alias("leaf"),
    )
    return out, scored


def route_to_leaves(
    nodes: DataFrame,
    rows: DataFrame,
    features: list[str],
    *,
    tree_col: str | None = None,
    broadcast_rows: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Send each row down its tree and add the reached leaf's path as ``leaf``.

    A row goes to the true child when its value is ``>= threshold``, else
    (also when the value is null or NaN) to the false child. ``nodes`` is a node
    table from :func:`grow_exact_trees`; rows are matched to trees on
    ``tree_col`` when given. One join per depth level; each level's routed
    rows are checkpointed.
    """
    tree = F.col(tree_col) if tree_col else F.lit(0)
    structure = nodes.select(
        (F.col(tree_col) if tree_col else F.lit(0)).alias(_TREE),
        F.col("node").alias(_NODE), "depth", "_fpos", "threshold",
    )
    structure = cut_lineage(structure, "tree-nodes")
    stats = structure.agg(F.max("depth").alias("d"), F.count(F.lit(1)).alias("n")).collect()[0]
    max_depth, n_nodes = stats["d"], stats["n"]
    if max_depth is None:
        raise ValueError("empty node table")
    pending = rows.withColumn(_TREE, tree).withColumn(_NODE, F.lit(""))
    value = _value_at(features, F.col("_fpos"))
    leaves = []
    for d in range(max_depth + 1):
        level = structure.where(F.col("depth") == d).drop("depth")
        side = F.broadcast(level) if n_nodes <= broadcast_rows else level
        joined = pending.join(side, [_TREE, _NODE]).withColumn(
            "_next",
            F.when(
                F.col("_fpos").isNotNull(),
                F.concat(
                    F.col(_NODE),
                    F.when((value >= F.col("threshold")) & ~F.isnan(value), F.lit("T")).otherwise(F.lit("F")),
                ),
            ),
        ).drop("threshold")
        joined = cut_lineage(joined, "tree-route")
        leaves.append(joined.where(F.col("_next").isNull()).drop("_fpos", "_next"))
        pending = joined.where(F.col("_next").isNotNull()).drop(_NODE, "_fpos").withColumnRenamed("_next", _NODE)
    out = reduce(lambda a, b: a.unionByName(b), leaves)
    return out.withColumnRenamed(_NODE, "leaf").drop(_TREE)


def leaf_distribution(nodes: DataFrame, classes: list, *, tree_col: str | None = None) -> DataFrame:
    """One row per (leaf, label) with at least one training row: ``n`` and
    ``pct = floor(n / leaf total * 100)`` computed in double in that order,
    so a leaf's percentages can sum to less than 100."""
    names = count_column_names(classes)
    keys = [tree_col] if tree_col else []
    leaves = nodes.where(F.col("_fpos").isNull())
    cells = F.array(*[F.struct(F.lit(c).alias("label"), F.col(nm).alias("n")) for c, nm in zip(classes, names)])
    long = leaves.select(*keys, F.col("node").alias("leaf"), F.col("n").alias("_total"), F.inline(cells))
    pct = F.floor(F.col("n").cast("double") / F.col("_total").cast("double") * F.lit(100.0)).cast("int")
    return long.where(F.col("n") > 0).select(*keys, "leaf", "label", "n", pct.alias("pct"))


def tree_rules(
    nodes: DataFrame,
    classes: list,
    *,
    tree_col: str | None = None,
    threshold_text: Column | None = None,
    broadcast_rows: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """One row per leaf: the tests on its path joined by ``' AND '``.

    Each test reads ``feature >= t`` on a true branch and ``feature < t`` on a
    false branch; the root alone gives ``''``. ``threshold_text`` renders the
    threshold (default: its string form). Carries the leaf's class counts.
    """
    names = count_column_names(classes)
    keys = [tree_col] if tree_col else []
    text = threshold_text if threshold_text is not None else F.col("threshold").cast("string")
    tests = nodes.where(F.col("_fpos").isNotNull()).select(
        *keys, F.col("node"), F.col("feature"), text.alias("_t"), F.col("depth")
    )
    edges = tests.select(
        *keys,
        F.explode(F.array(
            F.struct(F.concat("node", F.lit("T")).alias("child"), F.concat_ws(" >= ", "feature", "_t").alias("test")),
            F.struct(F.concat("node", F.lit("F")).alias("child"), F.concat_ws(" < ", "feature", "_t").alias("test")),
        )).alias("e"),
    ).select(*keys, F.col("e.child").alias("prefix"), F.col("e.test").alias("test"))
    leaves = nodes.where(F.col("_fpos").isNull()).select(*keys, F.col("node").alias("leaf"), *names)
    steps = leaves.where(F.length("leaf") > 0).select(
        *keys, "leaf", F.explode(F.sequence(F.lit(1), F.length("leaf"))).alias("k")
    ).withColumn("prefix", F.substring(F.col("leaf"), F.lit(1), F.col("k")))
    n_edges = edges.count()
    side = F.broadcast(edges) if n_edges <= broadcast_rows else edges
    paths = steps.join(side, keys + ["prefix"]).groupBy(*keys, "leaf").agg(
        F.array_sort(F.collect_list(F.struct("k", "test"))).alias("_steps")
    ).select(*keys, "leaf", F.concat_ws(" AND ", F.transform("_steps", lambda s: s["test"])).alias("rule"))
    return leaves.join(paths, keys + ["leaf"], "left").select(
        *keys, "leaf", F.coalesce(F.col("rule"), F.lit("")).alias("rule"), *names
    )
