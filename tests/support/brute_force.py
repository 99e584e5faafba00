"""Single-machine reference implementations for checking iterative algorithms and ML results."""

import numpy as np


def exact_pagerank(edges: list[tuple], damping: float) -> dict[tuple, float]:
    """Solve for the PageRank of each (graph, node), given (graph, source, target, weight) edges."""
    scores = {}
    for graph in {edge[0] for edge in edges}:
        graph_edges = [edge[1:] for edge in edges if edge[0] == graph]
        nodes = sorted({node for edge in graph_edges for node in edge[:2]})
        transitions = np.zeros((len(nodes), len(nodes)))
        for source, target, weight in graph_edges:
            transitions[nodes.index(source), nodes.index(target)] += weight
        transitions[transitions.sum(axis=1) == 0] = 1
        transitions /= transitions.sum(axis=1, keepdims=True)
        teleport = np.full(len(nodes), (1 - damping) / len(nodes))
        ranks = np.linalg.solve(np.eye(len(nodes)) - damping * transitions.T, teleport)
        scores |= {(graph, node): score for node, score in zip(nodes, ranks)}
    return scores


def area_under_roc(scores_and_labels: list[tuple[float, bool]]) -> float:
    """Return ROC AUC: the probability that a positive outscores a negative. Ties count as half."""
    positives = [score for score, label in scores_and_labels if label]
    negatives = [score for score, label in scores_and_labels if not label]
    return (np.sign(np.subtract.outer(positives, negatives)).mean() + 1) / 2
