"""Stratified holdout and k-fold splits with exact class proportions.

Rows need a unique ``row_id`` and a non-null ``label``. The assignment depends only on these columns, never on
the order or partitioning of the input.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coppice.functions.randomness import uniform
from coppice.operators.ordered import OrderedGroups, row_count
from coppice.runtime import materialize, get_shuffle_partitions

MAX_CLASSES = 1_000


def stratified_split(
    rows: DataFrame, test_share: float = 0.3, seed: int = 42
) -> DataFrame:
    """Add a ``split`` column: ``test`` for exactly ``ceil(test_share * n)`` random rows, ``train`` for the rest."""
    if not 0 < test_share < 1:
        raise ValueError(f"test_share must lie in (0, 1), not {test_share}")
    class_counts = dict(rows.groupBy("label").count().take(MAX_CLASSES + 1))
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(
            f"cannot stratify by a label with more than {MAX_CLASSES} classes"
        )
    test_count = F.when(F.lit(False), 0)
    for label, n_test in _allocate_test_counts(
        class_counts, Fraction(str(test_share))
    ).items():
        test_count = test_count.when(F.col("label") == label, n_test)
    class_groups = OrderedGroups(
        rows,
        ["label"],
        [uniform("split", seed, "row_id"), "row_id"],
        sum(class_counts.values()),
    )
    shuffled = class_groups.annotate(rows, before={"_position": row_count()})
    split = F.when(F.col("_position") < test_count, "test").otherwise("train")
    return shuffled.select(*rows.columns, split.alias("split"))


def _allocate_test_counts(
    class_counts: Mapping[int, int], test_share: Fraction
) -> dict[int, int]:
    """Allocate test rows to classes by the largest remainder method, breaking ties by the lower label."""
    n_rows = sum(class_counts.values())
    n_test = math.ceil(test_share * n_rows)
    test_counts = {
        label: n_test * count // n_rows for label, count in class_counts.items()
    }
    labels_by_remainder = sorted(
        class_counts,
        key=lambda label: (-(n_test * class_counts[label] % n_rows), label),
    )
    for label in labels_by_remainder[: n_test - sum(test_counts.values())]:
        test_counts[label] += 1
    return test_counts


def stratified_folds(
    rows: DataFrame,
    fold_counts: Mapping[str, int],
    group_cols: Sequence[str] = (),
    shuffle_seed: int | None = None,
) -> DataFrame:
    """Add a fold column for each ``name: k`` in ``fold_counts``, all derived from a single ranking.

    Within each ``group_cols`` group, the rows of each label are split into ``k`` contiguous folds whose sizes
    differ by at most one. Rows are ordered by ``row_id`` unless ``shuffle_seed`` is given.
    """
    if min(fold_counts.values()) < 2:
        raise ValueError("cross-validation needs at least two folds")
    order_by = (
        ["row_id"]
        if shuffle_seed is None
        else [uniform("folds", shuffle_seed, "row_id"), "row_id"]
    )
    ranked = OrderedGroups(rows, [*group_cols, "label"], order_by).annotate(
        rows, before={"_rank": row_count()}, overall={"_size": row_count()}
    )
    fold_cols = [
        F.expr(f"cast({k:d} * _rank div _size as int)").alias(name)
        for name, k in fold_counts.items()
    ]
    return ranked.select(*rows.columns, *fold_cols)


def expand_kfold_splits(
    rows: DataFrame, k: int, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Replicate each row per ``fold``, setting ``side`` to ``test`` in its assigned fold and ``train`` in the others."""
    assigned = _materialize_assignment(
        stratified_folds(rows, {"_own_fold": k}, group_cols)
    )
    exploded = assigned.withColumn(
        "fold", F.explode(F.sequence(F.lit(0), F.lit(k - 1)))
    )
    side = F.when(F.col("fold") == F.col("_own_fold"), "test").otherwise("train")
    return exploded.withColumn("side", side).drop("_own_fold")


def make_holdout_split(
    rows: DataFrame, test_share: float = 0.3, seed: int = 42
) -> DataFrame:
    """Return a holdout split as a single fold 0, with the same columns as :func:`expand_kfold_splits`."""
    assigned = _materialize_assignment(stratified_split(rows, test_share, seed))
    return assigned.withColumn("fold", F.lit(0)).withColumnRenamed("split", "side")


def make_train_only_split(rows: DataFrame) -> DataFrame:
    """Assign all rows to the training set of a single fold 0."""
    return rows.withColumns({"fold": F.lit(0), "side": F.lit("train")})


def _materialize_assignment(assigned: DataFrame) -> DataFrame:
    """Materialize a split assignment for reuse, repartitioned to spread labels and folds across partitions."""
    return materialize(
        assigned.repartition(get_shuffle_partitions(assigned.sparkSession), "row_id")
    )
