"""What the quality operators count in one text: words, symbols, repeats and features of its lines."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import chain

import numpy as np

SYMBOLS = b"#*$%&|<>"
SENTENCE_ENDS = (b".", b"!", b"?", b":", b";", b'"', b"'", b")")


def _table(members: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=np.int32)
    table[list(members)] = 1
    return table


#: Per line feature, the bytes it counts.
COUNTED = [
    _table(SYMBOLS),
    _table(bytes(range(ord("A"), ord("Z") + 1))),
    _table(b"0123456789"),
    _table(b"!?"),
]
LINE_FEATURES = len(COUNTED) + 5


@dataclass
class Measures:
    """Counts over one text, and one row of ``lines`` and ``line_words`` per line."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    n_distinct: int
    most_common: int
    lines: np.ndarray
    line_words: np.ndarray


def repeated_words(ids: np.ndarray, distinct: int, window: int = 3) -> int:
    """How many words stand in a ``window``-word run that occurs at least twice."""
    if len(ids) <= window:
        return 0
    runs = ids[: len(ids) - window + 1]
    for k in range(1, window):
        runs = np.unique(runs, return_inverse=True)[1] * distinct + ids[k : len(ids) - window + 1 + k]
    _, run, times = np.unique(runs, return_inverse=True, return_counts=True)
    again = times[run] > 1
    covered = np.zeros(len(ids), dtype=bool)
    for k in range(window):
        covered[k : k + len(again)] |= again
    return int(covered.sum())


def measure(text: str | None) -> Measures:
    """Measure a whole text; a missing one counts as empty."""
    data = (text or "").encode("utf-8", "surrogatepass")
    lines = data.split(b"\n")
    by_line = [line.split() for line in lines]
    words = list(chain.from_iterable(by_line))
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], dtype=np.int64)
    raw = np.frombuffer(data + b"\n", dtype=np.uint8)
    starts = np.concatenate([[0], np.flatnonzero(raw == 10)[:-1] + 1])
    lengths = np.diff(np.append(starts, len(raw)))

    seen: set[bytes] = set()
    repeated = np.zeros(len(lines))
    for i, line in enumerate(lines):
        if by_line[i]:
            repeated[i] = line in seen
            seen.add(line)
    counts = np.array([len(w) for w in by_line])
    some = np.maximum(counts, 1)
    counted = [np.add.reduceat(table[raw], starts) for table in COUNTED]
    features = np.column_stack([
        *[np.sqrt(c / lengths) for c in counted],
        np.array([len(set(w)) for w in by_line]) / some,
        np.minimum((lengths - 1) / some, 30) / 10,
        np.log1p(counts) / 5,
        np.array([line.rstrip().endswith(SENTENCE_ENDS) for line in lines], dtype=float),
        repeated,
    ])
    solid = b"".join(words)
    return Measures(
        n_words=len(words),
        word_chars=len(solid) - int(((np.frombuffer(solid, dtype=np.uint8) & 0xC0) == 0x80).sum()),
        n_symbols=int(counted[0].sum()),
        n_dup_lines=int(repeated.sum()),
        n_repeat_words=repeated_words(ids, max(1, len(numbers))),
        n_distinct=len(numbers),
        most_common=int(np.bincount(ids).max()) if len(ids) else 0,
        lines=features,
        line_words=counts,
    )


def document_features(text: str | None) -> list[float]:
    """Statistics of a whole text for a document classifier; an empty text gives zeros."""
    m = measure(text)
    n, lines = max(1, m.n_words), m.lines
    weight = np.maximum(m.line_words, 1e-9)
    weight = weight / weight.sum()
    return [
        math.log1p(m.n_words),
        m.word_chars / n,
        m.n_distinct / n,
        m.most_common / n,
        m.n_symbols / n,
        m.n_repeat_words / n,
        m.n_dup_lines / len(lines),
        m.n_words / len(lines),
        *(float(x) for x in weight @ lines),
        *(float(x) for x in lines[:, [0, 1, 4]].max(axis=0)),
    ]
