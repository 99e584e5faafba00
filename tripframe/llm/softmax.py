"""Softmax output layers, whose exponentials are the main cost of a small language model."""

from itertools import pairwise

import numpy as np


def grouped_log_softmax(
    weights: np.ndarray,
    offsets: list[int],
    features: np.ndarray,
    targets: np.ndarray,
    weight_grads: np.ndarray | None,
) -> tuple[np.ndarray, np.ndarray | None]:
    """Return the natural log probability of each row's target class and, optionally, gradients.

    Rows `offsets[i]:offsets[i + 1]` use `weights[i]`; all groups are normalised in one pass. If
    `weight_grads` is given, it is filled in place with the log-likelihood gradient with respect to
    the weights. The second result is then the gradient with respect to the features, excluding the
    last (bias) feature, which is always 1.
    """
    groups = [slice(*bounds) for bounds in pairwise(offsets)]
    logits = np.empty((weights.shape[1], len(features)), features.dtype)
    for group_weights, group in zip(weights, groups):
        np.matmul(group_weights, features[group].T, out=logits[:, group])
    logits -= logits.max(axis=0)
    flat_view = logits.ravel()
    target_indices = targets.astype(np.intp) * len(features) + np.arange(offsets[-1])
    log_probs = flat_view.take(target_indices)
    exp_sums = np.exp(logits, out=logits).sum(axis=0)
    log_probs -= np.log(exp_sums)
    if weight_grads is None:
        return log_probs, None
    logit_grads = np.multiply(logits, -1 / exp_sums, out=logits)
    feature_grads = np.empty_like(features[:, :-1])
    flat_view[target_indices] += 1
    for group_weights, group_grads, group in zip(weights, weight_grads, groups):
        np.matmul(logit_grads[:, group], features[group], out=group_grads)
        np.matmul(
            logit_grads[:, group].T, group_weights[:, :-1], out=feature_grads[group]
        )
    return log_probs, feature_grads
