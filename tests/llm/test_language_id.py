"""Test code lengths against a reference PPM implementation, and predictions against held-out language labels."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    prose,
    create_texts_df,
)
from tests.support import create_df
from tierhouse.llm import queries
from tierhouse.llm.language_id import fit_language_model, identify_language
from tierhouse.sources.tables import load

# Alphabets for two synthetic languages.
LETTERS = {"aa": "aaeiklnst", "bb": "éouuklnrz"}
TRAINING = [
    (prose(seed, 30, letters), language)
    for language, letters in LETTERS.items()
    for seed in range(8)
]
SCHEMA = "text string, lang string"


def reference_code_length(train_texts, text, order):
    def get_context_byte_pairs(text):
        data = b"\xff" * order + text.encode()
        return [(data[i - order : i], data[i]) for i in range(order, len(data))]

    counts_by_context = defaultdict(Counter)
    for context, byte in (
        pair
        for train_text in train_texts
        for pair in get_context_byte_pairs(train_text)
    ):
        for start in range(order + 1):
            counts_by_context[context[start:]][byte] += 1
    bits = 0.0
    for context, byte in get_context_byte_pairs(text):
        excluded = set()
        for byte_counts in filter(
            None, (counts_by_context[context[start:]] for start in range(order + 1))
        ):
            total = len(byte_counts) + sum(
                count for symbol, count in byte_counts.items() if symbol not in excluded
            )
            bits -= math.log2((byte_counts[byte] or len(byte_counts)) / total)
            if byte_counts[byte]:
                break
            excluded |= set(byte_counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference(spark, order):
    model = fit_language_model(
        create_df(spark, SCHEMA, [*TRAINING, ("zzz", None), (None, "cc"), ("", "cc")]),
        order=order,
    )
    texts = (
        [text or "" for text in EDGE_CASE_TEXTS]
        + [prose(99, 20, letters) for letters in LETTERS.values()]
        + [""]
    )
    corpora = [
        [text for text, label in TRAINING if label == language] for language in LETTERS
    ]
    expected = [
        [reference_code_length(train_texts, text, order) for train_texts in corpora]
        for text in texts
    ]
    np.testing.assert_allclose(
        model.code_lengths([text.encode() for text in texts]), expected
    )


@pytest.mark.parametrize("max_grams", [60, 1_000_000])
def test_byte_probabilities_sum_to_one_for_in_memory_and_stored_models(
    spark, max_grams
):
    model = fit_language_model(create_df(spark, SCHEMA, TRAINING), max_grams=max_grams)
    for context in (b"", b"a", b"a a", b"kln", b"xyz"):
        extended_lengths = model.code_lengths(
            [context + bytes([byte]) for byte in range(256)]
        )
        np.testing.assert_allclose(
            np.exp2(model.code_lengths([context]) - extended_lengths).sum(axis=0),
            [1, 1],
        )


def test_model_over_memory_limit_uses_all_ngram_counts(spark):
    model = fit_language_model(create_df(spark, SCHEMA, TRAINING), max_grams=60)
    texts = [
        *EDGE_CASE_TEXTS,
        "kl",
        *[prose(99, 20, letters) for letters in LETTERS.values()] * 2,
    ]
    corpora = {
        language: [text for text, label in TRAINING if label == language]
        for language in LETTERS
    }
    for text, row in zip(
        texts,
        collect_sorted_by_id(identify_language(create_texts_df(spark, texts), model)),
        strict=True,
    ):
        if any(map(str.isalpha, text or "")):
            bits = {
                language: reference_code_length(train_texts, text, 3)
                for language, train_texts in corpora.items()
            }
            best_language = min(bits, key=bits.get)
            score = 1 / sum(
                2 ** (bits[best_language] - code_length)
                for code_length in bits.values()
            )
            assert row[2:] == (
                best_language,
                pytest.approx(score),
                pytest.approx(bits[best_language]),
            )
        else:
            assert row[2:] == ("und", 0, None)


def test_ties_break_alphabetically_and_texts_without_letters_are_undetermined(spark):
    model = fit_language_model(
        create_df(spark, SCHEMA, [("same", "yy"), ("same", "xx")])
    )
    rows = collect_sorted_by_id(
        identify_language(
            create_texts_df(spark, ["same", "漢", "12 ½ 😀 _", None]), model
        )
    )
    assert [(row.lang_pred, row.score) for row in rows] == [("xx", 0.5)] * 2 + [
        ("und", 0)
    ] * 2


def test_language_accuracy_on_held_out_documents(spark, medium_data):
    predictions = queries.language_predictions(spark, medium_data).filter("held_out")
    rows = (
        predictions.join(load(spark, medium_data, "documents"), "doc_id")
        .select("lang", "lang_pred")
        .collect()
    )
    assert (
        len(rows) > 200 and np.mean([row.lang == row.lang_pred for row in rows]) > 0.98
    )
