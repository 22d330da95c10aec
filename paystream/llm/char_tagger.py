"""A bidirectional LSTM over characters with CRF transitions between tags, in numpy.

Arrays run over time first: (characters, windows, features).
"""

from __future__ import annotations

import numpy as np

CHARACTERS = 128
OTHER_LETTER = 1
EMBEDDING, HIDDEN = 12, 16


def codes_of(text: str, size: int) -> np.ndarray:
    """One code per character; all characters beyond ASCII share one. Padding is 0."""
    out = np.zeros(size, np.int64)
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    out[:len(points)] = np.where(points < CHARACTERS, np.maximum(points, 2), OTHER_LETTER)
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def lstm(inputs: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, list]:
    """Hidden states of one direction, and what the backward pass needs."""
    steps, rows, size = inputs.shape
    hidden, cell, out, trace = np.zeros((rows, HIDDEN)), np.zeros((rows, HIDDEN)), np.zeros((steps, rows, HIDDEN)), []
    projected = inputs @ weights[:size] + weights[-1]
    for t in range(steps):
        z = projected[t] + hidden @ weights[size:-1]
        gates, fresh = _sigmoid(z[:, :3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN:])
        enter, keep, leave = gates[:, :HIDDEN], gates[:, HIDDEN:2 * HIDDEN], gates[:, 2 * HIDDEN:]
        before, previous = cell, hidden
        cell = keep * cell + enter * fresh
        squashed = np.tanh(cell)
        hidden = out[t] = leave * squashed
        trace.append((gates, fresh, before, squashed, previous))
    return out, trace


def lstm_gradient(inputs: np.ndarray, weights: np.ndarray, trace: list, d_out: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients by the inputs and by the weights."""
    size = inputs.shape[2]
    d_z = np.zeros((*d_out.shape[:2], 4 * HIDDEN))
    d_hidden, d_cell, recurrent = 0.0, 0.0, np.zeros((HIDDEN, 4 * HIDDEN))
    for t in range(len(trace) - 1, -1, -1):
        gates, fresh, before, squashed, previous = trace[t]
        enter, keep, leave = gates[:, :HIDDEN], gates[:, HIDDEN:2 * HIDDEN], gates[:, 2 * HIDDEN:]
        d_h = d_out[t] + d_hidden
        d_c = d_cell + d_h * leave * (1 - squashed**2)
        d_gates = np.hstack([d_c * fresh, d_c * before, d_h * squashed]) * gates * (1 - gates)
        d_z[t] = np.hstack([d_gates, d_c * enter * (1 - fresh**2)])
        d_cell, d_hidden = d_c * keep, d_z[t] @ weights[size:-1].T
        recurrent += previous.T @ d_z[t]
    flat = d_z.reshape(-1, 4 * HIDDEN)
    d_weights = np.vstack([inputs.reshape(-1, size).T @ flat, recurrent, flat.sum(0)])
    return d_z @ weights[:size].T, d_weights


class CharTagger:
    """Tags every character of fixed-size windows."""

    def __init__(self, tags: int, seed: int = 5):
        rng = np.random.default_rng(seed)
        size = EMBEDDING + HIDDEN + 1
        self.parameters = {
            "embedding": rng.normal(0, 0.3, (CHARACTERS, EMBEDDING)),
            "onward": rng.normal(0, 0.25, (size, 4 * HIDDEN)), "backward": rng.normal(0, 0.25, (size, 4 * HIDDEN)),
            "output": rng.normal(0, 0.2, (2 * HIDDEN + 1, tags)), "moves": np.zeros((tags, tags))}

    def scores(self, codes: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Tag scores per character; ``codes`` holds a window a row."""
        p = self.parameters
        inputs = p["embedding"][codes.T]
        onward, trace1 = lstm(inputs, p["onward"])
        backward, trace2 = lstm(inputs[::-1], p["backward"])
        both = np.concatenate([onward, backward[::-1], np.ones((*inputs.shape[:2], 1))], 2)
        return both @ p["output"], (inputs, trace1, trace2, both)

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """The likeliest tags of each window (Viterbi)."""
        local, _ = self.scores(codes)
        total, back = local[0], []
        for t in range(1, len(local)):
            paths = total[:, :, None] + self.parameters["moves"]
            back.append(paths.argmax(1))
            total = paths.max(1) + local[t]
        tags = [total.argmax(1)]
        for choice in reversed(back):
            tags.append(choice[np.arange(len(codes)), tags[-1]])
        return np.array(tags[::-1]).T

    def gradient(self, codes: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean log-likelihood of ``tags``, by forward and backward sums over paths."""
        p, tags = self.parameters, tags.T
        local, (inputs, trace1, trace2, both) = self.scores(codes)
        steps, rows, count = local.shape
        local = local - local.max(2, keepdims=True)
        odds, moves = np.exp(local), np.exp(p["moves"])
        ahead, behind = np.zeros_like(local), np.ones_like(local)
        for t in range(steps):
            ahead[t] = odds[t] * (ahead[t - 1] @ moves if t else 1)
            ahead[t] /= ahead[t].sum(1, keepdims=True)
        d_moves = np.zeros_like(moves)
        for t in range(steps - 2, -1, -1):
            onward = odds[t + 1] * behind[t + 1]
            pair = ahead[t][:, :, None] * moves * onward[:, None, :]
            d_moves -= (pair / pair.sum((1, 2), keepdims=True)).sum(0)
            behind[t] = onward @ moves.T
            behind[t] /= behind[t].sum(1, keepdims=True)
        np.add.at(d_moves, (tags[:-1].ravel(), tags[1:].ravel()), 1)
        expected = ahead * behind
        d_local = np.eye(count)[tags] - expected / expected.sum(2, keepdims=True)
        d_both = d_local @ p["output"].T
        d_in1, d_onward = lstm_gradient(inputs, p["onward"], trace1, d_both[:, :, :HIDDEN])
        d_in2, d_backward = lstm_gradient(inputs[::-1], p["backward"], trace2, d_both[::-1, :, HIDDEN:2 * HIDDEN])
        d_embedding = np.zeros_like(p["embedding"])
        np.add.at(d_embedding, codes.T, d_in1 + d_in2[::-1])
        d_output = both.reshape(-1, both.shape[2]).T @ d_local.reshape(-1, count)
        return {name: g / rows for name, g in (("embedding", d_embedding), ("onward", d_onward),
                                               ("backward", d_backward), ("output", d_output), ("moves", d_moves))}

    def train(self, codes: np.ndarray, tags: np.ndarray, steps: int = 300, batch: int = 64, rate: float = 0.02) -> None:
        """Adam over random batches of labelled windows."""
        rng = np.random.default_rng(3)
        mean = {k: np.zeros_like(v) for k, v in self.parameters.items()}
        square = {k: np.zeros_like(v) for k, v in self.parameters.items()}
        for step in range(1, steps + 1):
            some = rng.integers(0, len(codes), batch)
            pace = rate * min(1, 2 * (1 - step / (steps + 1)))
            for name, g in self.gradient(codes[some], tags[some]).items():
                g = np.clip(g, -5, 5)
                mean[name] = 0.9 * mean[name] + 0.1 * g
                square[name] = 0.99 * square[name] + 0.01 * g**2
                self.parameters[name] += pace * (mean[name] / (1 - 0.9**step)) / (
                    np.sqrt(square[name] / (1 - 0.99**step)) + 1e-8)
