"""Test the block-max index against brute-force search, and toxicity scores against held-out labels."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import collect_sorted_by_id, prose, create_texts_df, write_tables
from tests.support import create_df, roc_auc
from tierhouse.llm import queries
from tierhouse.llm.block_max import BlockMaxIndex
from tierhouse.llm.toxicity import fit_toxicity, score_toxicity, tokenize

# Made-up insults used as toxic terms in these tests.
INSULTS = ["grobnik", "snarfle", "wuzzock", "quaggy"]


def corpus(size):
    rng = random.Random(3)
    labels = [int(i % 4 == 0) for i in range(size)]
    return [
        " ".join([prose(seed, 30), *rng.choices(INSULTS, k=3 * label)])
        for seed, label in enumerate(labels)
    ], labels


@given(st.text())
def test_tokenize_matches_word_regex(text):
    assert tokenize(text.encode()) == re.findall(r"\w+", text.lower())


@pytest.mark.parametrize("k", [1, 7])
def test_index_finds_exact_neighbours_and_prunes_most_blocks(k):
    rng = np.random.default_rng(1)
    dense = rng.random((1_500, 60)) * (rng.random((1_500, 60)) < 0.06)
    dense[100:400:3] = dense[1]
    dense /= np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1e-9)
    vectors = [(np.flatnonzero(row), row[row > 0]) for row in dense]
    index = BlockMaxIndex(vectors, 60, block_size=8)
    for query_id in range(100):
        scores = (dense @ dense[query_id]).round(12)
        expected = sorted(np.flatnonzero(scores), key=lambda i: -scores[i])[:k]
        neighbours, similarities = index.nearest(vectors[query_id], k)
        assert neighbours.tolist() == expected
        np.testing.assert_allclose(similarities, scores[expected])
    assert index.blocks_opened < 100 * index.n_blocks / 5


def test_index_scans_one_block_for_identical_vectors():
    vector = np.array([0]), np.array([1.0])
    index = BlockMaxIndex([vector] * 5_000, 1)
    assert (
        index.nearest(vector, 3)[0].tolist() == [0, 1, 2] and index.blocks_opened == 1
    )


def test_evidence_lists_nearest_examples_by_corpus_wide_tf_idf(spark):
    texts, labels = corpus(400)
    docs_df = create_texts_df(spark, texts)
    labels_df = create_df(
        spark, "doc_id bigint, toxic int", list(enumerate(labels[:200]))
    )
    model = fit_toxicity(docs_df, labels_df, neighbours=5)
    assert sorted(model.vocabulary) == sorted(INSULTS)
    idf = {
        word: 1 + math.log(401 / (1 + sum(word in text for text in texts)))
        for word in INSULTS
    }
    term_counts = [Counter(text.split()) for text in texts]
    weights = np.array(
        [
            [tf[word] and (1 + math.log(tf[word])) * idf[word] for word in idf]
            for tf in term_counts
        ]
    )
    unit_vectors = weights / np.maximum(
        np.linalg.norm(weights, axis=1, keepdims=True), 1e-9
    )
    for row in score_toxicity(docs_df, model).collect():
        cosines = (unit_vectors[:200] @ unit_vectors[row.doc_id]).round(9)
        nearest = sorted(np.flatnonzero(cosines), key=lambda i: -cosines[i])[:5]
        assert [tuple(example) for example in row.evidence] == [
            (i, 1, pytest.approx(cosines[i])) for i in nearest
        ]
        assert abs(row.score - labels[row.doc_id]) < 0.05


@pytest.mark.parametrize(
    ("query", "fold", "folds"),
    [(queries.toxicity_scores, 0, 5), (queries.quality_scores, 2, 4)],
)
def test_scores_are_independent_of_held_out_labels_language_and_source(
    spark, tmp_path_factory, query, fold, folds
):
    texts, labels = corpus(200)
    held_out = [
        zlib.crc32(str(doc_id).encode()) % folds == fold for doc_id in range(200)
    ]

    def compute_scores(flip):
        input_labels = [
            label ^ (flip and is_held_out)
            for label, is_held_out in zip(labels, held_out)
        ]
        label_rows = [
            {"doc_id": doc_id, "toxic": label, "quality": label}
            for doc_id, label in enumerate(input_labels)
        ]
        documents = [
            {"text": text, "lang": str(flip), "source": str(flip)} for text in texts
        ]
        return collect_sorted_by_id(
            query(
                spark,
                write_tables(tmp_path_factory.mktemp("corpus"), documents, label_rows),
            )
        )

    rows = compute_scores(False)
    assert rows == compute_scores(True) and [
        (row.held_out, row.predicted) for row in rows
    ] == list(zip(held_out, labels))


def test_model_trained_on_single_class_predicts_that_class(spark):
    docs_df = create_texts_df(spark, corpus(20)[0])
    model = fit_toxicity(docs_df, docs_df.selectExpr("doc_id", "0 AS toxic"))
    assert all(row.score < 0.05 for row in score_toxicity(docs_df, model).collect())


def test_held_out_toxic_documents_score_higher(spark, medium_data):
    labels_df = spark.read.parquet(f"{medium_data}/labels.parquet").selectExpr(
        "doc_id", "toxic AS label"
    )
    rows = (
        queries.toxicity_scores(spark, medium_data)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert (
        roc_auc(rows, "score") > 0.8
        and np.mean([row.predicted == row.label for row in rows]) > 0.9
    )


def test_near_duplicates_do_not_bias_vocabulary_selection(spark):
    texts, labels = corpus(200)
    near_duplicates = [f"{prose(999, 100)} {INSULTS[0]} version{i}" for i in range(100)]
    labels_df = create_df(
        spark, "doc_id bigint, toxic int", list(enumerate(labels + [1] * 100))
    )
    model = fit_toxicity(create_texts_df(spark, texts + near_duplicates), labels_df)
    assert sorted(model.vocabulary) == sorted(INSULTS) and len(model.labels) == 201


def test_distinct_examples_with_shared_passage_are_not_deduplicated(spark):
    texts, labels = corpus(120)
    docs_df = create_texts_df(spark, [f"{prose(999, 60)} {text}" for text in texts])
    model = fit_toxicity(
        docs_df, create_df(spark, "doc_id bigint, toxic int", list(enumerate(labels)))
    )
    assert model.example_ids.tolist() == list(range(120))


def test_deduplication_requires_80_percent_shingle_overlap_and_same_label(spark):
    words = prose(7, 104).split()
    original, at_threshold, below_threshold, other_label = (
        " ".join(words[: n + 4]) for n in (100, 80, 79, 99)
    )
    rows = [
        (0, original),
        (1, below_threshold),
        (2, at_threshold),
        (2, prose(8)),
        (3, other_label),
    ]
    docs_df = create_df(spark, "doc_id bigint, text string", rows)
    model = fit_toxicity(
        docs_df, docs_df.selectExpr("doc_id", "int(doc_id = 3) AS toxic")
    )
    assert model.example_ids.tolist() == [0, 1, 2, 3]


def test_learns_rare_toxic_term_despite_class_imbalance(spark):
    suffixes = [INSULTS[0]] * 1_000 + [INSULTS[1]] * 4 + [""] * 18_996
    docs_df = create_texts_df(
        spark, [f"note{i} {suffix}" for i, suffix in enumerate(suffixes)]
    )
    model = fit_toxicity(
        docs_df, docs_df.selectExpr("doc_id", "int(doc_id < 1004) AS toxic")
    )
    assert sorted(model.vocabulary) == sorted(INSULTS[:2])
    assert (
        score_toxicity(create_texts_df(spark, [INSULTS[1]]), model).first().score > 0.5
    )


def test_vocabulary_includes_all_discriminative_terms_without_size_limit(spark):
    words = [f"{INSULTS[0]}{i}" for i in range(5_200)]
    toxic_texts = [
        " ".join(random.Random(seed).sample(words, len(words))) for seed in range(20)
    ]
    docs_df = create_texts_df(
        spark, toxic_texts + [prose(seed, 30) for seed in range(20)]
    )
    model = fit_toxicity(
        docs_df, docs_df.selectExpr("doc_id", "int(doc_id < 20) AS toxic")
    )
    assert set(model.vocabulary) == set(words)


def test_single_term_is_not_toxic_when_labels_require_multiple_terms(spark):
    rng = random.Random(5)
    words = [f"{insult}{suffix}" for insult in INSULTS for suffix in ("", "s", "ish")]
    doc_terms = [
        rng.sample(words, 4) if seed % 4 == 0 else [] for seed in range(300)
    ] + [[word] for word in words[:8]]
    texts = [
        " ".join([prose(seed, 30), *terms]) for seed, terms in enumerate(doc_terms)
    ]
    label_rows = [
        (doc_id, int(len(terms) > 1)) for doc_id, terms in enumerate(doc_terms)
    ]
    model = fit_toxicity(
        create_texts_df(spark, texts),
        create_df(spark, "doc_id bigint, toxic int", label_rows),
    )
    single_term, multi_term = collect_sorted_by_id(
        score_toxicity(create_texts_df(spark, [words[-1], " ".join(words[-4:])]), model)
    )
    assert {example.label for example in single_term.evidence} == {
        1
    } and single_term.score < 0.5 < multi_term.score
