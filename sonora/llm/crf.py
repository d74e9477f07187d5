"""A linear-chain conditional random field over word shapes, in NumPy."""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np

_SHAPE = bytes(
    ord("9") if chr(b).isdigit() and b < 128 else ord("A") if 65 <= b <= 90 else ord("a") if 97 <= b <= 122 or b > 127 else b
    for b in range(256)
)
_RUN = re.compile(rb"(.)\1+", re.S)
_LONGEST_SHAPE = 24


def word_features(before: bytes, word: bytes, after: bytes) -> list[bytes]:
    """The word's shape, the same with runs shortened, and the neighbours."""
    shape, left, right = (w[:256].rstrip(b".,;:!?").translate(_SHAPE) for w in (word, before, after))
    short = [_RUN.sub(rb"\1+", s)[:_LONGEST_SHAPE] for s in (shape, left, right)]
    return [
        b"shape " + shape[:_LONGEST_SHAPE],
        b"short " + short[0],
        b"left " + short[1],
        b"right " + short[2],
        b"word left " + before[:16].lower().strip(b".,:;"),
        b"length %d" % min(len(word), 20),
    ]


class ChainModel:
    """Weights of features and of label pairs."""

    def __init__(self, labels: Sequence[str], weights: dict[bytes, np.ndarray], pairs: np.ndarray) -> None:
        self.labels, self.weights, self.pairs = list(labels), weights, pairs
        self.none = np.zeros(len(labels))

    def scores(self, features: list[bytes]) -> np.ndarray:
        return sum(self.weights.get(f, self.none) for f in features)

    def decode(self, chains: list[np.ndarray]) -> list[np.ndarray]:
        """The best labels (Viterbi) of each chain, given its words' scores.

        Chains of like length are decoded together, one word in a step.
        """
        out: list[np.ndarray] = [np.zeros(0, int)] * len(chains)
        order = sorted(range(len(chains)), key=lambda i: len(chains[i]))
        while order:
            longest = 2 * len(chains[order[0]]) + 2
            take = next((i for i, c in enumerate(order) if len(chains[c]) > longest), len(order))
            now, order = order[:take], order[take:]
            sizes = np.array([len(chains[i]) for i in now])
            scores = np.zeros((len(now), sizes.max(), len(self.labels)))
            for row, i in enumerate(now):
                scores[row, : sizes[row]] = chains[i]
            best, back = scores[:, 0], np.zeros(scores.shape, int)
            finals = np.where((sizes == 1)[:, None], best, 0)
            for t in range(1, sizes.max()):
                steps = best[:, :, None] + self.pairs
                back[:, t] = steps.argmax(1)
                best = steps.max(1) + scores[:, t]
                finals = np.where((sizes == t + 1)[:, None], best, finals)
            label, rows = finals.argmax(1), np.arange(len(now))
            path = np.zeros(scores.shape[:2], int)
            for t in range(sizes.max() - 1, -1, -1):
                inside = t < sizes
                path[inside, t] = label[inside]
                label = np.where(inside, back[rows, t, label], label)
            for row, i in enumerate(now):
                out[i] = path[row, : sizes[row]]
        return out


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis, keepdims=True))).squeeze(axis)


def fit_chain_model(
    sentences: list[list[tuple[bytes, str]]], labels: Sequence[str], rounds: int = 80, rate: float = 0.5, decay: float = 1e-3
) -> ChainModel:
    """Fit by gradient steps on the likelihood of the labelled sentences
    (words with their labels); the table is small, so each step uses all."""
    place = {label: i for i, label in enumerate(labels)}
    index: dict[bytes, int] = {}
    size, longest, k = len(sentences), max(map(len, sentences)), len(labels)
    features = np.zeros((size, longest, 6), int)
    gold = np.zeros((size, longest), int)
    length = np.array([len(s) for s in sentences])
    for i, sentence in enumerate(sentences):
        words = [b"", *(w for w, _ in sentence), b""]
        for t, (_, label) in enumerate(sentence):
            found = word_features(words[t], words[t + 1], words[t + 2])
            features[i, t] = [index.setdefault(f, len(index)) for f in found]
            gold[i, t] = place[label]
    real = np.arange(longest) < length[:, None]
    weights, pairs = np.zeros((len(index), k)), np.zeros((k, k))
    moved = [np.full_like(weights, 1e-6), np.full_like(pairs, 1e-6)]
    true = np.eye(k)[gold] * real[..., None]
    true_pairs = np.einsum("ntj,ntk->jk", true[:, :-1], true[:, 1:])
    for _ in range(rounds):
        scores = weights[features].sum(2) * real[..., None]
        forward, backward = np.zeros_like(scores), np.zeros_like(scores)
        forward[:, 0] = scores[:, 0]
        for t in range(1, longest):
            step = _log_sum(forward[:, t - 1, :, None] + pairs, 1) + scores[:, t]
            forward[:, t] = np.where(real[:, t, None], step, forward[:, t - 1])
        total = _log_sum(forward[:, -1], 1)[:, None]
        for t in range(longest - 2, -1, -1):
            step = _log_sum(pairs + (scores[:, t + 1] + backward[:, t + 1])[:, None, :], 2)
            backward[:, t] = np.where(real[:, t + 1, None], step, 0)
        chance = np.exp(forward + backward - total[..., None]) * real[..., None]
        both = forward[:, :-1, :, None] + pairs + (scores + backward)[:, 1:, None, :] - total[..., None, None]
        both = (np.exp(np.minimum(both, 0)) * real[:, 1:, None, None]).sum((0, 1))
        slope = np.zeros_like(weights)
        np.add.at(slope, features[real], (true - chance)[real][:, None, :])
        for value, step, seen in ((weights, slope - decay * size * weights, moved[0]), (pairs, true_pairs - both - decay * size * pairs, moved[1])):
            seen += step**2
            value += rate * step / np.sqrt(seen)
    return ChainModel(labels, {f: weights[i] for f, i in index.items()}, pairs)
