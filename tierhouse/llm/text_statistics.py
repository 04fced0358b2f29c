"""Lazily computed text statistics: counts and ratios.

Words are delimited by ASCII whitespace. Every non-ASCII character is treated as a caseless letter.
"""

import string
from collections import Counter
from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame

from tierhouse.llm.frames import annotate_documents

_SPACE = string.whitespace.encode()
_DIGITS = string.digits.encode()
_CAPITALS = string.ascii_uppercase.encode()
_PUNCTUATION = string.punctuation.encode()
_SYMBOLS = b"#*$%&|<>"
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


class TextStatistics(dict):
    """Statistics for one text, keyed by name. Shared intermediate results, such as the word list, are cached."""

    def __init__(self, text: bytes):
        super().__init__()
        self.text = text

    def __missing__(self, name: str):
        self[name] = value = _DEFINITIONS[name](self)
        return value

    def count(self, characters: bytes) -> int:
        return len(self.text) - len(self.text.translate(None, characters))


def _count_repeated_words(stats: TextStatistics) -> int:
    """Count the words covered by a word trigram that occurs more than once in the text."""
    words = stats["words"]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    if len(trigram_counts) == len(trigrams):
        return 0
    starts = [
        start for start, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1
    ]
    return 3 + sum(
        min(3, next_start - prev_start) for prev_start, next_start in pairwise(starts)
    )


def _make_ratio(numerator: str, denominator: str) -> Callable[[TextStatistics], float]:
    return lambda stats: (
        stats[numerator] / stats[denominator] if stats[denominator] else 0.0
    )


_INTERMEDIATES = {
    "words": lambda stats: stats.text.split(),
    "lines": lambda stats: [line for line in stats.text.split(b"\n") if line.strip()],
}
COUNTS = {
    "n_words": lambda stats: len(stats["words"]),
    "n_distinct_words": lambda stats: len(set(stats["words"])),
    "n_lettered_words": lambda stats: len(
        stats.text.translate(None, _DIGITS + _PUNCTUATION).split()
    ),
    "n_repeat_words": _count_repeated_words,
    "n_lines": lambda stats: len(stats["lines"]),
    "n_dup_lines": lambda stats: stats["n_lines"] - len(set(stats["lines"])),
    "word_chars": lambda stats: len(stats.text)
    - stats.count(_SPACE + _CONTINUATION_BYTES),
    "n_symbols": lambda stats: stats.count(_SYMBOLS),
    "n_capitals": lambda stats: stats.count(_CAPITALS),
    "n_digits": lambda stats: stats.count(_DIGITS),
    "n_punctuation": lambda stats: stats.count(_PUNCTUATION),
}
# A ratio is 0 when its denominator is 0.
RATIOS = {
    "mean_word_length": _make_ratio("word_chars", "n_words"),
    "words_per_line": _make_ratio("n_words", "n_lines"),
    "symbols_per_word": _make_ratio("n_symbols", "n_words"),
    "distinct_word_share": _make_ratio("n_distinct_words", "n_words"),
    "lettered_word_share": _make_ratio("n_lettered_words", "n_words"),
    "repeat_word_share": _make_ratio("n_repeat_words", "n_words"),
    "dup_line_share": _make_ratio("n_dup_lines", "n_lines"),
    "capital_share": _make_ratio("n_capitals", "word_chars"),
    "digit_share": _make_ratio("n_digits", "word_chars"),
    "punctuation_share": _make_ratio("n_punctuation", "word_chars"),
}
_DEFINITIONS = _INTERMEDIATES | COUNTS | RATIOS


def statistic_columns(names: Sequence[str]) -> list[str]:
    """Return the DDL column definition of each named statistic: long for counts, double for ratios."""
    types = dict.fromkeys(COUNTS, "long") | dict.fromkeys(RATIOS, "double")
    return [f"{name} {types[name]}" for name in names]


def with_statistics(docs: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add the named statistics as columns. All are 0 for a null or empty text."""

    def compute_statistics(texts: list[bytes]) -> list[tuple]:
        return [
            tuple(stats[name] for name in names) for stats in map(TextStatistics, texts)
        ]

    return annotate_documents(
        docs, ", ".join(statistic_columns(names)), compute_statistics
    )
