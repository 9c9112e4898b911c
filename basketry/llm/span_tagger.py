"""A character-level bidirectional LSTM with CRF transitions, in numpy.

Inputs are windows of character classes, outputs one tag per character. Both
directions run as one stacked array, and all windows of a batch step through
time together.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_SYMBOLS = " \n@.-+()_%:/=\",'#"
LETTER, DIGIT, WIDE_LETTER, OTHER = range(len(_SYMBOLS), len(_SYMBOLS) + 4)
CLASSES = len(_SYMBOLS) + 4


def character_classes(text: str) -> np.ndarray:
    """The class number of each character."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    table = np.full(129, OTHER, np.int8)
    table[128] = WIDE_LETTER
    for code in range(128):
        if chr(code).isalpha():
            table[code] = LETTER
        elif chr(code).isdigit():
            table[code] = DIGIT
    for number, symbol in enumerate(_SYMBOLS):
        table[ord(symbol)] = number
    return table[np.minimum(points, 128)]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


@dataclass
class SpanTagger:
    """Weights: input (2, classes, 4h), recurrent (2, h, 4h), output (2h, tags), transitions (tags, tags)."""

    weights: dict[str, np.ndarray]

    @classmethod
    def untrained(cls, tags: int, hidden: int = 12, seed: int = 7) -> SpanTagger:
        rng = np.random.default_rng(seed)
        return cls({"input": rng.normal(0, 0.3, (2, CLASSES, 4 * hidden)),
                    "recurrent": rng.normal(0, 0.3, (2, hidden, 4 * hidden)),
                    "output": rng.normal(0, 0.3, (2 * hidden, tags)),
                    "transitions": np.zeros((tags, tags))})

    def _states(self, windows: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Hidden states (time, windows, 2h); ``keep`` receives what the backward pass needs."""
        recurrent, size = self.weights["recurrent"], self.weights["recurrent"].shape[1]
        both = np.stack((windows, windows[:, ::-1]))
        h = c = np.zeros((2, len(windows), size))
        out = np.empty((windows.shape[1], 2, len(windows), size))
        for t in range(windows.shape[1]):
            gates = self.weights["input"][np.arange(2)[:, None], both[:, :, t]] + h @ recurrent
            i, f, o = (_sigmoid(gates[..., k * size:(k + 1) * size]) for k in range(3))
            g = np.tanh(gates[..., 3 * size:])
            before, c = c, f * c + i * g
            squashed = np.tanh(c)
            if keep is not None:
                keep.append((i, f, o, g, before, squashed, h))
            h = o * squashed
            out[t] = h
        return np.concatenate((out[:, 0], out[::-1, 1]), axis=-1)

    def decode(self, windows: np.ndarray) -> np.ndarray:
        """The most likely tags of each window (Viterbi)."""
        scores = self._states(windows) @ self.weights["output"]
        best, back = scores[0], []
        for step in scores[1:]:
            paths = best[:, :, None] + self.weights["transitions"]
            back.append(paths.argmax(axis=1))
            best = paths.max(axis=1) + step
        tags = [best.argmax(axis=1)]
        for origin in reversed(back):
            tags.append(np.take_along_axis(origin, tags[-1][:, None], 1)[:, 0])
        return np.stack(tags[::-1], axis=1)

    def _gradients(self, windows: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean negative log-likelihood of ``tags``."""
        keep: list = []
        states = self._states(windows, keep)
        moves, length, count = self.weights["transitions"], windows.shape[1], len(windows)
        scores = states @ self.weights["output"]
        forward, backward = [scores[0]], [np.zeros_like(scores[0])]
        for step in scores[1:]:
            forward.append(_log_sum(forward[-1][:, :, None] + moves, 1) + step)
        for step in scores[:0:-1]:
            backward.append(_log_sum(moves + (backward[-1] + step)[:, None, :], 2))
        backward.reverse()
        total = _log_sum(forward[-1], 1)[:, None]
        wanted = np.eye(len(moves))[tags.T]
        errors = (np.exp(np.stack(forward) + np.stack(backward) - total) - wanted) / count
        pairs = -np.einsum("tbi,tbj->ij", wanted[:-1], wanted[1:])
        for t in range(1, length):
            pairs += np.exp(forward[t - 1][:, :, None] + moves + (scores[t] + backward[t])[:, None, :]
                            - total[:, :, None]).sum(axis=0)
        grads = {name: np.zeros_like(w) for name, w in self.weights.items()}
        grads["transitions"] = pairs / count
        grads["output"] = np.einsum("tbh,tbk->hk", states, errors)
        size = self.weights["recurrent"].shape[1]
        into = errors @ self.weights["output"].T
        into = np.stack((into[..., :size], into[::-1, :, size:]), axis=1)
        both = np.stack((windows, windows[:, ::-1]))
        dh = dc = np.zeros((2, count, size))
        for t in reversed(range(length)):
            i, f, o, g, before, squashed, h = keep[t]
            dh = dh + into[t]
            dc = dc + dh * o * (1 - squashed ** 2)
            dgates = np.concatenate((dc * g * i * (1 - i), dc * before * f * (1 - f),
                                     dh * squashed * o * (1 - o), dc * i * (1 - g ** 2)), axis=-1)
            for side in range(2):
                np.add.at(grads["input"][side], both[side, :, t], dgates[side])
            grads["recurrent"] += h.transpose(0, 2, 1) @ dgates
            dh, dc = dgates @ self.weights["recurrent"].transpose(0, 2, 1), dc * f
        return grads

    def train(self, windows: np.ndarray, tags: np.ndarray, steps: int = 160, batch: int = 64,
              rate: float = 0.02, seed: int = 11) -> SpanTagger:
        """Fit the weights with Adam on random batches."""
        rng = np.random.default_rng(seed)
        first = {name: np.zeros_like(w) for name, w in self.weights.items()}
        second = {name: np.zeros_like(w) for name, w in self.weights.items()}
        for step in range(1, steps + 1):
            rows = rng.integers(0, len(windows), batch)
            for name, grad in self._gradients(windows[rows], tags[rows]).items():
                first[name] += 0.1 * (grad - first[name])
                second[name] += 0.01 * (grad ** 2 - second[name])
                self.weights[name] -= (rate * (1 - 0.9 * step / steps) * first[name] / (1 - 0.9 ** step)
                                       / (np.sqrt(second[name] / (1 - 0.99 ** step)) + 1e-8))
        return self
