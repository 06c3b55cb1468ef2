"""A linear-chain conditional random field over small integer features, in numpy batches."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def _total(scores: np.ndarray, axis: int) -> np.ndarray:
    most = scores.max(axis=axis, keepdims=True)
    return (np.log(np.exp(scores - most).sum(axis=axis, keepdims=True)) + most).squeeze(axis)


@dataclass(frozen=True)
class Field:
    """``emission[k, f, y]`` is what feature f of the token k places from a token (before, itself, after) adds to its
    label y; ``transition[x, y]`` is what a step from label x to label y adds."""

    emission: np.ndarray
    transition: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Label scores of tokens in a row, without transitions. Feature 0 stands beyond the ends."""
        around = np.concatenate([[0], features, [0]])
        return self.emission[0, around[:-2]] + self.emission[1, features] + self.emission[2, around[2:]]

    def decode(self, sequences: list[np.ndarray]) -> list[np.ndarray]:
        """The best labels of each sequence of token scores, by Viterbi over all sequences at once."""
        order = sorted(range(len(sequences)), key=lambda i: -len(sequences[i]))
        sizes = np.array([len(sequences[i]) for i in order])
        best = np.stack([sequences[i][0] for i in order])
        back: list[np.ndarray] = []
        for t in range(1, sizes[0]):
            alive = int(np.searchsorted(-sizes, -t, side="left"))
            paths = best[:alive, :, None] + self.transition
            back.append(paths.argmax(1))
            best[:alive] = paths.max(1) + np.stack([sequences[i][t] for i in order[:alive]])
        found: list[np.ndarray] = [np.zeros(0, int)] * len(sequences)
        for row, i in enumerate(order):
            labels = [int(best[row].argmax())]
            for t in range(len(sequences[i]) - 2, -1, -1):
                labels.append(int(back[t][row, labels[-1]]))
            found[i] = np.array(labels[::-1])
        return found


def train(sequences: list[np.ndarray], labels: list[np.ndarray], features: int, classes: int, rounds: int = 200, penalty: float = 0.02) -> Field:
    """Maximum-likelihood weights with an L2 penalty, by gradient steps over forward and backward sums."""
    emission, transition = np.zeros((3, features, classes)), np.zeros((classes, classes))
    seen = [np.full_like(emission, 1e-6), np.full_like(transition, 1e-6)]
    for _ in range(rounds):
        field = Field(emission, transition)
        slopes = [-penalty * emission, -penalty * transition]
        for sequence, gold in zip(sequences, labels, strict=True):
            scores = field.scores(sequence)
            ahead, behind = scores.copy(), np.zeros_like(scores)
            for t in range(1, len(scores)):
                ahead[t] += _total(ahead[t - 1][:, None] + transition, 0)
            for t in range(len(scores) - 2, -1, -1):
                behind[t] = _total(transition + scores[t + 1] + behind[t + 1], 1)
            all_paths = _total(ahead[-1], 0)
            missing = np.eye(classes)[gold] - np.exp(ahead + behind - all_paths)
            around = np.concatenate([[0], sequence, [0]])
            for k in range(3):
                np.add.at(slopes[0][k], around[k : k + len(sequence)], missing)
            steps = ahead[:-1, :, None] + transition + (scores + behind)[1:, None, :] - all_paths
            slopes[1] -= np.exp(steps).sum(0)
            np.add.at(slopes[1], (gold[:-1], gold[1:]), 1)
        for weight, slope, past in zip((emission, transition), slopes, seen, strict=True):
            past += slope**2
            weight += 0.5 * slope / np.sqrt(past)
    return Field(emission, transition)
