"""Counts over whole texts and their lines, a batch of documents at a time.

Words are runs of characters other than space, tab, newline, vertical tab,
form feed and carriage return, which is what ``bytes.split()`` yields.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\x0b\x0c\r"
WINDOW = 3


def _table(characters: bytes) -> np.ndarray:
    table = np.zeros(256, np.uint8)
    table[list(characters)] = 1
    return table


LINE_CLASSES = {
    "symbols": _table(SYMBOLS),
    "marks": _table(b"!?"),
    "upper": _table(bytes(range(65, 91))),
    "lower": _table(bytes(range(97, 123))),
    "digits": _table(b"0123456789"),
    "spaces": _table(SPACES),
}


@dataclass
class TextStats:
    """Per document: the counts named as below. Per line of all documents: class counts."""

    n_words: np.ndarray
    word_chars: np.ndarray
    n_symbols: np.ndarray
    n_dup_lines: np.ndarray
    n_repeat_words: np.ndarray
    n_distinct_words: np.ndarray
    n_bytes: np.ndarray
    line_counts: dict[str, np.ndarray]
    line_length: np.ndarray
    line_repeats: np.ndarray
    first_line: np.ndarray


def repeated_words(codes: np.ndarray) -> int:
    """Words inside a window of three that occurs more than once in the text."""
    if len(codes) <= WINDOW:
        return 0
    mixed = codes.view(np.uint64)
    windows = (mixed[:-2] * np.uint64(0x9E3779B97F4A7C15) + mixed[1:-1]) * np.uint64(0xC2B2AE3D27D4EB4F) + mixed[2:]
    ordered = np.sort(windows)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return 0
    covered = np.zeros(len(codes), bool)
    repeated = np.isin(windows, again)
    for shift in range(WINDOW):
        covered[shift:shift + len(windows)] |= repeated
    return int(covered.sum())


def _per_line(texts: list[bytes]) -> tuple[dict[str, np.ndarray], np.ndarray]:
    joined = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    ends = np.flatnonzero(joined == 10)
    starts = np.concatenate([[0], ends[:-1] + 1])
    counts = {name: np.add.reduceat(table[joined], starts, dtype=np.int64) for name, table in LINE_CLASSES.items()}
    counts["spaces"] -= 1
    return counts, ends - starts


def text_stats(texts: list[bytes]) -> TextStats:
    """Statistics of a non-empty list of UTF-8 texts."""
    rows, repeats, first_line = [], [], []
    for text in texts:
        words = text.split()
        codes = np.fromiter(map(hash, words), np.int64, len(words))
        lines = text.split(b"\n")
        seen: set[bytes] = set()
        duplicates = 0
        first_line.append(len(repeats))
        for line in lines:
            repeat = line in seen and not line.isspace() and line != b""
            duplicates += repeat
            repeats.append(repeat)
            seen.add(line)
        # Continuation bytes of UTF-8 add no code point.
        buffer = np.frombuffer(text, np.uint8)
        points = len(text) - int(np.count_nonzero((buffer & 0xC0) == 0x80))
        rows.append((
            len(words), points - (len(text) - len(text.translate(None, SPACES))),
            len(text) - len(text.translate(None, SYMBOLS)), duplicates, repeated_words(codes),
            len(set(words)), len(text)))
    columns = np.array(rows, np.int64).T
    counts, length = _per_line(texts)
    return TextStats(*columns, counts, length, np.array(repeats, bool), np.array(first_line))
