"""Character tagger: a bidirectional LSTM under a linear-chain CRF, in numpy.

Small on purpose: it reads short windows of characters, learns from labelled
spans in seconds and is sent to every task as a few thousand numbers.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Signs with a meaning of their own; all other characters count by class.
SIGNS = "@.-+()_%/: \n=\"'"
OTHER_CLASSES = 5  # digit, lower case, upper case, letter beyond ASCII, anything else
PAD = 0
_SIGN_ID = {c: i + 1 for i, c in enumerate(SIGNS)}
SYMBOLS = 1 + len(SIGNS) + OTHER_CLASSES


def symbol(char: str) -> int:
    if char in _SIGN_ID:
        return _SIGN_ID[char]
    kinds = ("0" <= char <= "9", "a" <= char <= "z", "A" <= char <= "Z", char.isalpha(), True)
    return 1 + len(SIGNS) + kinds.index(True)


_ASCII = np.array([symbol(chr(c)) for c in range(128)], dtype=np.uint8)


def symbols_of(text: str) -> np.ndarray:
    """The symbol of every character of a text."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    symbols = _ASCII[np.minimum(codes, 127)]
    beyond = np.flatnonzero(codes > 127)
    other, place = np.unique(codes[beyond], return_inverse=True)
    symbols[beyond] = np.array([symbol(chr(c)) for c in other], dtype=np.uint8)[place]
    return symbols


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _logsumexp(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


@dataclass
class SpanTagger:
    """Weights by name; index 0 of the LSTM weights reads forwards, index 1 backwards."""

    weights: dict[str, np.ndarray]

    @classmethod
    def fresh(cls, labels: int, hidden: int = 20, seed: int = 5) -> SpanTagger:
        rng = np.random.default_rng(seed)
        forget = np.zeros((2, 4 * hidden))
        forget[:, hidden : 2 * hidden] = 1.0
        return cls(
            {
                "inputs": rng.normal(0, 0.3, (2, SYMBOLS, 4 * hidden)),
                "recurrent": rng.normal(0, hidden**-0.5, (2, hidden, 4 * hidden)),
                "gates": forget,
                "out": rng.normal(0, 0.2, (2 * hidden, labels)),
                "bias": np.zeros(labels),
                "moves": np.zeros((labels, labels)),
            }
        )

    def _run(self, symbols: np.ndarray, way: int, learn: bool) -> tuple[np.ndarray, list]:
        """Hidden states of one direction in reading order, and what the gradient needs if it is to learn."""
        w = self.weights
        size = w["recurrent"].shape[1]
        read = symbols[:, ::-1] if way else symbols
        h, c = np.zeros((len(read), size)), np.zeros((len(read), size))
        states, steps = np.empty((*read.shape, size)), []
        for t in range(read.shape[1]):
            z = w["inputs"][way][read[:, t]] + h @ w["recurrent"][way] + w["gates"][way]
            i, f, o = (_sigmoid(z[:, k * size : (k + 1) * size]) for k in range(3))
            g = np.tanh(z[:, 3 * size :])
            before_h, before_c = h, c
            c = f * c + i * g
            reach = np.tanh(c)
            h = o * reach
            states[:, t] = h
            if learn:
                steps.append((i, f, o, g, reach, before_h, before_c))
        return states, steps

    def emissions(self, symbols: np.ndarray, learn: bool = False) -> tuple[np.ndarray, np.ndarray, tuple]:
        """Label scores (windows x characters x labels)."""
        ahead, first = self._run(symbols, 0, learn)
        back, second = self._run(symbols, 1, learn)
        hidden = np.concatenate([ahead, back[:, ::-1]], axis=2)
        return hidden @ self.weights["out"] + self.weights["bias"], hidden, (first, second)

    def decode(self, symbols: np.ndarray) -> np.ndarray:
        """Best label sequence of each window (Viterbi)."""
        scores, _, _ = self.emissions(symbols)
        best, came = scores[:, 0], []
        for t in range(1, scores.shape[1]):
            paths = best[:, :, None] + self.weights["moves"]
            came.append(paths.argmax(axis=1))
            best = paths.max(axis=1) + scores[:, t]
        labels = np.empty(symbols.shape, dtype=np.int64)
        labels[:, -1] = best.argmax(axis=1)
        for t in range(scores.shape[1] - 1, 0, -1):
            labels[:, t - 1] = came[t - 1][np.arange(len(labels)), labels[:, t]]
        return labels

    def gradients(self, symbols: np.ndarray, labels: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of the labelled windows and its gradient."""
        w = self.weights
        n, length = symbols.shape
        scores, hidden, steps = self.emissions(symbols, learn=True)
        forward, backward = np.empty_like(scores), np.zeros_like(scores)
        forward[:, 0] = scores[:, 0]
        for t in range(1, length):
            forward[:, t] = _logsumexp(forward[:, t - 1][:, :, None] + w["moves"], 1) + scores[:, t]
        for t in range(length - 2, -1, -1):
            backward[:, t] = _logsumexp(w["moves"] + (scores[:, t + 1] + backward[:, t + 1])[:, None, :], 2)
        total = _logsumexp(forward[:, -1], 1)
        rows, places = np.arange(n)[:, None], np.arange(length)
        observed = scores[rows, places, labels].sum(1) + w["moves"][labels[:, :-1], labels[:, 1:]].sum(1)

        by_score = np.exp(forward + backward - total[:, None, None])
        by_score[rows, places, labels] -= 1
        by_score /= n
        after = (scores + backward)[:, 1:, None, :]
        pairs = np.exp(forward[:, :-1, :, None] + w["moves"] + after - total[:, None, None, None]).sum((0, 1))
        np.subtract.at(pairs, (labels[:, :-1], labels[:, 1:]), 1)
        slopes = {k: np.zeros_like(v) for k, v in w.items()}
        slopes["moves"] = pairs / n
        slopes["out"] = np.einsum("nth,ntl->hl", hidden, by_score)
        slopes["bias"] = by_score.sum((0, 1))
        by_hidden = by_score @ w["out"].T
        size = hidden.shape[2] // 2
        self._back(symbols, steps[0], by_hidden[:, :, :size], slopes, 0)
        self._back(symbols[:, ::-1], steps[1], by_hidden[:, ::-1, size:], slopes, 1)
        return float((total - observed).mean()), slopes

    def _back(self, read: np.ndarray, steps: list, by_hidden: np.ndarray, slopes: dict, way: int) -> None:
        """Back-propagation through one direction, added to ``slopes``."""
        turn = self.weights["recurrent"][way].T
        by_h, by_c = np.zeros_like(by_hidden[:, 0]), np.zeros_like(by_hidden[:, 0])
        for t in range(len(steps) - 1, -1, -1):
            i, f, o, g, reach, before_h, before_c = steps[t]
            by_h = by_h + by_hidden[:, t]
            by_c = by_c + by_h * o * (1 - reach**2)
            z = np.concatenate(
                [by_c * g * i * (1 - i), by_c * before_c * f * (1 - f), by_h * reach * o * (1 - o), by_c * i * (1 - g**2)],
                axis=1,
            )
            np.add.at(slopes["inputs"][way], read[:, t], z)
            slopes["recurrent"][way] += before_h.T @ z
            slopes["gates"][way] += z.sum(axis=0)
            by_h, by_c = z @ turn, by_c * f

    def train(self, symbols: np.ndarray, labels: np.ndarray, steps: int = 450, batch: int = 48, seed: int = 9) -> list[float]:
        """Adam over random batches; returns the loss of each step."""
        rng = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        losses = []
        for step in range(1, steps + 1):
            rows = rng.integers(0, len(symbols), batch)
            loss, slopes = self.gradients(symbols[rows], labels[rows])
            losses.append(loss)
            rate = 0.015 * min(1.0, 2 * (1 - step / (steps + 1)))
            norm = np.sqrt(sum((s**2).sum() for s in slopes.values()))
            for k, slope in slopes.items():
                slope = slope / max(1.0, norm / 5)
                mean[k] = 0.9 * mean[k] + 0.1 * slope
                square[k] = 0.99 * square[k] + 0.01 * slope**2
                self.weights[k] -= rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
        return losses
