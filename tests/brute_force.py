"""Brute-force reference implementations of the learners, written directly from their definitions."""

import itertools

import numpy as np
import pandas as pd


def all_splits(rows, inputs, level_sets=False):
    """Return a boolean matrix with one row per candidate split, marking which ``rows`` go to the left child."""
    splits = []
    for name in inputs.text:
        codes, levels = pd.factorize(rows[name], use_na_sentinel=False)
        sizes = range(1, len(levels)) if level_sets else [1]
        subsets = itertools.chain.from_iterable(
            itertools.combinations(range(len(levels)), size) for size in sizes
        )
        splits += [np.isin(codes, subset) for subset in subsets]
    for name in inputs.numbers:
        values = rows[name].to_numpy()
        for threshold in np.unique(values[~np.isnan(values)]):
            splits += [values <= threshold, (values <= threshold) | np.isnan(values)]
    return np.array(splits)


def leaves(
    splits,
    sums,
    weights,
    depth,
    l2=0.0,
    min_gain=1e-12,
    min_weight=1e-12,
    node_mask=None,
):
    """Grow a tree greedily and return a boolean row mask for each leaf."""
    node_mask = np.ones(len(sums), bool) if node_mask is None else node_mask

    def node_score(masks):
        return (masks @ sums) ** 2 / np.maximum(masks @ weights + l2, 1e-300)

    left = splits & node_mask
    right = ~splits & node_mask
    is_valid = np.minimum(left @ weights, right @ weights) >= min_weight
    gains = np.where(
        is_valid, node_score(left) + node_score(right) - node_score(node_mask), -np.inf
    )
    best = gains.argmax()
    if depth == 0 or gains[best] < min_gain:
        return [node_mask]
    subtrees = (
        leaves(splits, sums, weights, depth - 1, l2, min_gain, min_weight, side[best])
        for side in (left, right)
    )
    return [leaf for subtree in subtrees for leaf in subtree]


def leaf_ratios(masks, numerator, denominator, l2=0.0):
    return sum(mask * (mask @ numerator) / (mask @ denominator + l2) for mask in masks)


def tree(splits, target, depth):
    ones = np.ones(len(target))
    return leaf_ratios(leaves(splits, target, ones, depth), target, ones)


def _sigmoid(margin):
    return 1 / (1 + np.exp(-margin))


def _gradient_boost(target, regression, n_trees, learning_rate, fit_tree):
    margin = np.full(
        len(target),
        target.mean() if regression else np.log(target.mean() / (1 - target.mean())),
    )
    for _ in range(n_trees):
        fitted = margin if regression else _sigmoid(margin)
        margin = margin + learning_rate * fit_tree(
            target - fitted,
            np.ones(len(target)) if regression else fitted * (1 - fitted),
        )
    return margin if regression else _sigmoid(margin)


def gradient_boosting(splits, target, regression, booster):
    def fit_tree(residual, hessian):
        return leaf_ratios(
            leaves(splits, residual, np.ones(len(target)), booster.max_depth),
            residual,
            hessian,
        )

    return _gradient_boost(
        target, regression, booster.n_estimators, booster.learning_rate, fit_tree
    )


def newton_boosting(splits, target, regression, booster):
    def fit_tree(residual, hessian):
        l2 = booster.reg_lambda
        min_gain = max(booster.gamma, 1e-12)
        masks = leaves(
            splits,
            residual,
            hessian,
            booster.max_depth,
            l2,
            min_gain,
            booster.min_child_weight,
        )
        return leaf_ratios(masks, residual, hessian, l2)

    return _gradient_boost(
        target, regression, booster.n_estimators, booster.learning_rate, fit_tree
    )


def adaboost_votes(splits, label, booster):
    weights = np.ones(len(label))
    votes = 0
    total_alpha = 0
    for _ in range(booster.n_estimators):
        vote = (
            leaf_ratios(
                leaves(splits, weights * label, weights, booster.max_depth),
                weights * label,
                weights,
            )
            > 0.5
        )
        error = weights[vote != label].sum() / weights.sum()
        alpha = booster.learning_rate * np.log((1 - error) / error)
        weights = weights * np.exp(alpha * (vote != label))
        votes = votes + alpha * vote
        total_alpha = total_alpha + alpha
    return votes / total_alpha


def squared_distances(queries, train_rows, inputs):
    """Return squared Euclidean distances between explicitly one-hot encoded vectors, with one row per query."""

    def vectorize(rows):
        categorical = rows[list(inputs.text)].fillna(inputs.fill or "<null>")
        levels = train_rows[list(inputs.text)].fillna(inputs.fill or "<null>")
        indicators = [
            categorical[name] == level
            for name in inputs.text
            for level in levels[name].unique()
        ]
        return np.column_stack(
            [*indicators, *(rows[name].fillna(0) for name in inputs.numbers)]
        ).astype(float)

    train_vectors = vectorize(train_rows)
    return np.array(
        [((train_vectors - vector) ** 2).sum(axis=1) for vector in vectorize(queries)]
    )
