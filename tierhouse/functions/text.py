"""Tokenize text into words, sentences and lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierhouse.functions.columns import Expr, column, evaluate_once


def words(text: Expr) -> Column:
    """Tokenize text into runs of Unicode letters and digits, preserving case."""
    return F.regexp_extract_all(column(text), F.lit(r"[\p{L}\p{N}]+"), 0)


def word_counts(text: Expr) -> Column:
    """Count each lowercased word without a shuffle, returning an array of (`word`, `times`) structs."""

    def run_length_encode(sorted_words: Column) -> Column:
        indices = F.sequence(F.lit(0), F.size(sorted_words))
        boundaries = F.filter(
            indices,
            lambda i: ~F.get(sorted_words, i).eqNullSafe(F.get(sorted_words, i - 1)),
        )
        return evaluate_once(
            boundaries,
            lambda boundaries: F.transform(
                F.array_remove(boundaries, 0),
                lambda end, i: F.struct(
                    sorted_words[end - 1].alias("word"),
                    (end - boundaries[i]).alias("times"),
                ),
            ),
        )

    return evaluate_once(
        F.sort_array(F.transform(words(text), F.lower)), run_length_encode
    )


def split_sentences(text: Expr) -> Column:
    """Normalize whitespace and split at line breaks or after `.`, `!` or `?` followed by whitespace."""
    normalized = F.regexp_replace(column(text), r"(?U)[^\S\n]+", " ")
    return F.array_remove(F.split(F.trim(normalized), r" ?\n\s*|(?<=[.!?]) "), "")


def non_blank_lines(text: Expr) -> Column:
    """Split text into untrimmed lines, dropping those that are empty or contain only spaces."""
    return F.filter(F.split(column(text), "\n"), lambda line: F.trim(line) != "")


def truncate_words(text: Expr, max_words: int) -> Column:
    """Truncate text to `max_words` words. Assumes words are separated by single spaces."""
    return F.substring_index(column(text), " ", max_words)


def word_count(text: Expr) -> Column:
    return F.regexp_count(column(text), F.lit(r"\S+"))
