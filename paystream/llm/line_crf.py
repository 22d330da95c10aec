"""A linear-chain conditional random field with two states over the lines of a text.

State 0 is content, state 1 is boilerplate. A line is described by a small set
of binary features packed into one code, so a model is a table of potentials
by code plus the transitions between states.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from paystream.llm.text_stats import TextStats

FEATURES = ("always", "some symbols", "many symbols", "exclamations", "mostly capitals",
            "many digits", "repeats an earlier line", "very short", "long words")
SEGMENT = 32


def line_codes(stats: TextStats) -> np.ndarray:
    """The packed binary features of every line, in the order of FEATURES."""
    count, size = stats.line_counts, np.maximum(stats.line_length, 1)
    letters = np.maximum(count["upper"] + count["lower"], 1)
    flags = (
        np.ones(len(size), bool),
        count["symbols"] > 0.02 * size,
        count["symbols"] > 0.1 * size,
        count["marks"] > 0.05 * size,
        (count["upper"] > 0.6 * letters) & (count["upper"] > 3),
        count["digits"] > 0.2 * size,
        stats.line_repeats,
        stats.line_length < 20,
        size > 16 * (count["spaces"] + 1),
    )
    return sum(flag.astype(np.int16) << k for k, flag in enumerate(flags))


def features_of(codes: np.ndarray) -> np.ndarray:
    return ((codes[..., None] >> np.arange(len(FEATURES))) & 1).astype(float)


@dataclass
class LineCrf:
    """Log-potentials: of boilerplate by feature code, and of each state following another."""

    weights: np.ndarray
    transitions: np.ndarray

    @staticmethod
    def neutral() -> LineCrf:
        return LineCrf(np.zeros(len(FEATURES)), np.zeros((2, 2)))

    def emissions(self) -> list[float]:
        return (features_of(np.arange(1 << len(FEATURES))) @ self.weights).tolist()

    def decode(self, codes: list[int], emissions: list[float]) -> list[int]:
        """The likeliest states (Viterbi); ties go to content."""
        (stay0, to1), (to0, stay1) = self.transitions.tolist()
        score0, score1, back = 0.0, emissions[codes[0]], []
        for code in codes[1:]:
            from1_to0, from1_to1 = score1 + to0 > score0 + stay0, score1 + stay1 > score0 + to1
            back.append((from1_to0, from1_to1))
            score0, score1 = (
                score1 + to0 if from1_to0 else score0 + stay0,
                (score1 + stay1 if from1_to1 else score0 + to1) + emissions[code])
        state = int(score1 > score0)
        states = [state]
        for choice in reversed(back):
            state = int(choice[state])
            states.append(state)
        return states[::-1]


def train(texts: list[tuple[np.ndarray, int]], rounds: int = 2) -> LineCrf:
    """Fit to texts of which only the whole is marked: ``(line codes, 1 if bad)``.

    The first round takes every line of a bad text for boilerplate. Ordinary
    lines inside bad texts look like those of good ones and so end up on their
    side; each later round relabels bad texts line by line accordingly, which
    shows the model where a text changes state. Without texts of both kinds
    there is nothing to tell apart, and the neutral model, which calls every
    line content, is returned.
    """
    if len({bad for _, bad in texts}) < 2:
        return LineCrf.neutral()
    model = None
    for _ in range(rounds):
        likely = np.ones(1 << len(FEATURES), int) if model is None else np.array(model.emissions()) > 0
        model = fit([(codes, likely[codes] * bad) for codes, bad in texts])
    return model


def fit(texts: list[tuple[np.ndarray, np.ndarray]], steps: int = 120, rate: float = 0.2,
        ridge: float = 1e-5) -> LineCrf:
    """Gradient ascent on the likelihood of the states given for the lines of each text."""
    parts = [(codes[k:k + SEGMENT], states[k:k + SEGMENT])
             for codes, states in texts for k in range(0, len(codes), SEGMENT)]
    length = np.array([len(codes) for codes, _ in parts])
    padded, state = np.zeros((2, len(parts), SEGMENT), np.int64)
    for row, (codes, states) in enumerate(parts):
        padded[row, :len(codes)], state[row, :len(codes)] = codes, states
    inside = np.arange(SEGMENT) < length[:, None]
    features, table = features_of(padded), np.arange(1 << len(FEATURES))
    observed = (features * (inside * state)[..., None]).sum((0, 1))
    pairs = np.bincount((2 * state[:, :-1] + state[:, 1:])[inside[:, 1:]], minlength=4).reshape(2, 2)
    total = inside.sum()

    theta = np.zeros(len(FEATURES) + 4)
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        weights, moves = theta[:len(FEATURES)], theta[len(FEATURES):].reshape(2, 2)
        local = np.stack([np.zeros_like(padded, float), (features_of(table) @ weights)[padded]], -1)
        forward = np.zeros((SEGMENT, len(parts), 2))
        backward = np.zeros((SEGMENT, len(parts), 2))
        forward[0] = local[:, 0]
        for t in range(1, SEGMENT):
            ahead = np.logaddexp.reduce(forward[t - 1][:, :, None] + moves, axis=1) + local[:, t]
            forward[t] = np.where(inside[:, t, None], ahead, forward[t - 1])
        whole = np.logaddexp.reduce(forward[-1], axis=1)
        expected_pairs = np.zeros((2, 2))
        for t in range(SEGMENT - 2, -1, -1):
            onward = local[:, t + 1] + backward[t + 1]
            both = forward[t][:, :, None] + moves + onward[:, None, :] - whole[:, None, None]
            expected_pairs += np.exp(both[inside[:, t + 1]]).sum(0)
            backward[t] = np.where(inside[:, t + 1, None],
                                   np.logaddexp.reduce(moves + onward[:, None, :], axis=2), 0.0)
        second = np.exp(forward[:, :, 1] + backward[:, :, 1] - whole).T * inside
        expected = (features * second[..., None]).sum((0, 1))
        gradient = np.concatenate([observed - expected, (pairs - expected_pairs).ravel()]) / total - ridge * theta
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        theta = theta + rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return LineCrf(theta[:len(FEATURES)], theta[len(FEATURES):].reshape(2, 2))
