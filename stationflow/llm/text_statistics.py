"""Statistics of texts for quality rules and classifiers.

Words are runs of characters between ASCII white space.
"""

from __future__ import annotations

import numpy as np
import xxhash

from stationflow.llm.shingles import mix

_SPACE = b" \t\n\r\x0b\x0c"
_SYMBOLS = b"#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FEATURES = ("log_words", "word_length", "distinct", "commonest", "symbols", "dup_lines", "repeated", "upper", "digits", "stops", "marks", "line_words", "wide", "entropy")

_BYTES = np.arange(256)
# Columns: upper case, digits, sentence ends, other ASCII marks, bytes of longer characters.
_CLASSES = np.stack(
    [
        (_BYTES >= 65) & (_BYTES <= 90),
        (_BYTES >= 48) & (_BYTES <= 57),
        np.isin(_BYTES, list(b".,;:?")),
        np.isin(_BYTES, list(b"!\"#$%&'()*+-/<=>@[\\]^_`{|}~")),
        _BYTES >= 128,
    ],
    axis=1,
).astype(np.float64)
_WEIGHTS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def describe(text: str | None) -> tuple[tuple[int, ...], tuple[float, ...]]:
    """The ``COUNTS`` and ``FEATURES`` of a text; those of a null text are those of an empty one.

    ``n_dup_lines`` counts lines with a word that equal an earlier line, and
    ``n_repeat_words`` the words inside three-word windows that the text has
    more than once.
    """
    raw = (text or "").encode()
    words = raw.split()
    n = len(words)
    if not n:
        return (0,) * len(COUNTS), (0.0,) * len(FEATURES)
    chars = len(text) - (len(raw) - len(raw.translate(None, _SPACE)))
    symbols = len(raw) - len(raw.translate(None, _SYMBOLS))
    lines = [line for line in raw.split(b"\n") if line and not line.isspace()]
    hashes = np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, words)), np.uint64)
    repeated = 0
    if n >= 3:
        triples = mix(hashes[:-2] * _WEIGHTS[0] + hashes[1:-1] * _WEIGHTS[1] + hashes[2:] * _WEIGHTS[2])
        order = np.argsort(triples)
        same = np.concatenate(([False], triples[order[1:]] == triples[order[:-1]], [False]))
        covered = np.zeros(n, bool)
        starts = order[same[1:] | same[:-1]]
        covered[starts] = covered[starts + 1] = covered[starts + 2] = True
        repeated = int(covered.sum())
    ordered = np.sort(hashes)
    runs = np.diff(np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1], [True]))))
    histogram = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    upper, digits, stops, marks, wide = (histogram @ _CLASSES / len(raw)).tolist()
    share = histogram[histogram > 0] / len(raw)
    dup_lines = len(lines) - len(set(lines))
    counts = (n, chars, symbols, dup_lines, repeated)
    features = (np.log1p(n), min(chars / n, 50.0), len(runs) / n**0.9, runs.max() / n, symbols / chars, dup_lines / len(lines), repeated / n)
    return counts, (*map(float, features), upper, digits, stops, marks, float(np.log1p(n / len(lines))), wide, float(-(share * np.log2(share)).sum()))
