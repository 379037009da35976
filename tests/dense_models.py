"""Single-node reference implementations used to verify the distributed models."""

import math

import numpy as np
import pandas as pd

from ratesmith.queries.shared_sql import NUMERIC, TEXT, losses
from tests.support import connect


def read_policies(folder, prefix="", cap=1_000_000):
    """Read the policies with their target ``y``, sorted by policy key."""
    return (
        connect(folder)
        .sql(
            f"FROM {losses(f'{prefix}policies', f'{prefix}claims', cap)} ORDER BY idpol"
        )
        .df()
    )


def complete_cases(policies):
    return policies.dropna(subset=[*TEXT, *NUMERIC]).reset_index(drop=True)


def design(policies, training=None):
    """Build a dense design matrix with named columns. Rows with a level unseen in training are all NaN."""
    training = policies if training is None else training
    columns = {"intercept": np.ones(len(policies))}
    is_known = np.ones(len(policies), bool)
    for name in TEXT:
        levels = sorted(set(training[name]))
        is_known &= policies[name].isin(levels).to_numpy()
        columns |= {
            f"{name}={level}": policies[name].isin([level]).to_numpy(float)
            for level in levels[1:]
        }
    matrix = pd.DataFrame(
        columns
        | {name: policies[name].to_numpy(float, na_value=np.nan) for name in NUMERIC}
    )
    matrix[~is_known] = np.nan
    return matrix


def tweedie_regression(x, y, power=1.85, weights=1.0):
    """Fit a Tweedie GLM by running damped Newton iterations until convergence."""
    beta = np.append(math.log(y.mean()), np.zeros(x.shape[1] - 1))
    for _ in range(200):
        mean = np.exp(x @ beta)
        weighted = x.T * (weights * mean ** (2 - power))
        step = np.linalg.solve(
            weighted * (2 - power + (power - 1) * y / mean) @ x,
            weighted @ (y / mean - 1),
        )
        max_change = np.abs(x @ step).max()
        beta += step / max(1.0, max_change)
        if max_change < 1e-10:
            return beta
    raise AssertionError("the dense fit found no finite optimum")


def tweedie_log_density(y, mean, dispersion, power):
    """Compute the Tweedie log density directly from its compound Poisson-gamma series."""
    rate = mean ** (2 - power) / (dispersion * (2 - power))
    if y == 0:
        return -rate
    shape = (2 - power) / (power - 1)
    scale = dispersion * (power - 1) * mean ** (power - 1)
    series_limit = 60 + int(3 * y ** (2 - power) / (dispersion * (2 - power)))
    terms = [
        n * math.log(rate)
        - rate
        - math.lgamma(n + 1)
        + n * shape * math.log(y / scale)
        - math.lgamma(n * shape)
        for n in range(1, series_limit)
    ]
    return np.logaddexp.reduce(terms) - y / scale - math.log(y)


def mean_loss(policies, prediction, power=1.5):
    loss = policies.y * prediction ** (1 - power) / (power - 1) + prediction ** (
        2 - power
    ) / (2 - power)
    return np.average(loss, weights=policies.exposure)


def lorenz(y, baseline, challenger):
    """Return the sort order, cumulative premium and loss shares, and Gini index. Inputs must be sorted by key."""
    y, challenger = np.asarray(y), np.asarray(challenger)
    baseline = np.broadcast_to(baseline, y.shape)
    order = np.argsort(challenger / baseline, kind="stable")
    premium_share, loss_share = (
        np.append(0, values[order].cumsum() / values.sum()) for values in (baseline, y)
    )
    return (
        order,
        premium_share[1:],
        loss_share[1:],
        1 - 2 * np.trapezoid(loss_share, premium_share),
    )


def walk_tree(tree, policies, node_no=1, mask=None):
    """Yield each node with a mask of the policies that reach it. ``tree`` maps node numbers to nodes."""
    mask = np.ones(len(policies), bool) if mask is None else mask
    node = tree[node_no]
    yield node, mask
    if node.feature:
        values = policies[node.feature]
        if node.left_levels is None:
            left_mask = (values.fillna(0) < node.threshold).to_numpy(bool)
        else:
            left_mask = (
                values.isin(node.left_levels) | (values.isna() & node.missing_left)
            ).to_numpy(bool)
        yield from walk_tree(tree, policies, 2 * node_no, mask & left_mask)
        yield from walk_tree(tree, policies, 2 * node_no + 1, mask & ~left_mask)


def group_nodes_by_tree(nodes):
    tree_numbers = sorted({node.tree_no for node in nodes})
    return [
        {node.node_no: node for node in nodes if node.tree_no == tree_no}
        for tree_no in tree_numbers
    ]


def predict_tree(tree, policies):
    return sum(
        node.leaf_value * mask
        for node, mask in walk_tree(tree, policies)
        if not node.feature
    )
