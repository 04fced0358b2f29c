"""Tests for retrieval against brute-force baselines and for extractive question answering."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from tests.support import assert_rows, assert_tables_equal, create_df, settings, watched
from tierhouse.operators.vector_search import is_valid_vector, nearest
from tierhouse.operators.word_search import WordIndex
from tierhouse.plans.policies import retrieval
from tierhouse.session import materialize


def rank_top_three(scores):
    top_keys = sorted(scores, key=lambda key: (-round(scores[key], 6), key))[:3]
    return [
        (rank, key, float(scores[key])) for rank, key in enumerate(top_keys, start=1)
    ]


def generate_texts(count, max_words, seed):
    """Generate variable-length texts with Zipf-distributed word frequencies."""
    rng = np.random.default_rng(seed)
    sizes = rng.integers(1, max_words, count)
    return [
        " ".join(f"{'wé'[rank % 2]}{rank % 400}" for rank in rng.zipf(1.2, size))
        for size in sizes
    ]


@pytest.mark.parametrize("seed", [4, 5])
def test_word_search_matches_brute_force_tfidf(spark, seed):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(150)]

    def generate_text():
        return " ".join(
            rng.choices(
                vocabulary, [1 / rank for rank in range(1, 151)], k=rng.randint(1, 25)
            )
        )

    passages = [
        f"all {text}"
        for text in [generate_text() for _ in range(200)]
        + ["w9 W9 w30"] * 100
        + ["", "only"]
    ]
    questions = [generate_text() for _ in range(60)] + [
        "w30 w9 w9",
        "ONLY",
        "all",
        "unheard",
        "",
        "w0",
    ]
    doc_freq = Counter(
        word for passage in passages for word in set(passage.lower().split())
    )

    def compute_tfidf_vector(text):
        term_freq = Counter(
            word for word in text.lower().split() if 0 < doc_freq[word] < len(passages)
        )
        weights = {
            word: count * math.log(len(passages) / doc_freq[word])
            for word, count in term_freq.items()
        }
        return {
            word: weight / math.hypot(*weights.values())
            for word, weight in weights.items()
        }

    passage_vectors = [compute_tfidf_vector(passage) for passage in passages]
    expected = []
    for question_id, query_vector in enumerate(map(compute_tfidf_vector, questions)):
        scores = [
            sum(
                query_vector[word] * vector[word]
                for word in query_vector.keys() & vector.keys()
            )
            for vector in passage_vectors
        ]
        positive_scores = {key: score for key, score in enumerate(scores) if score}
        expected += [(question_id, *match) for match in rank_top_three(positive_scores)]

    index = WordIndex.build(
        create_df(spark, "id int, text string", list(enumerate(passages))),
        ["id"],
        "text",
    )
    query_weights_df = index.weigh(
        create_df(spark, "q int, text string", list(enumerate(questions))), "q", "text"
    )
    matches_df = index.search(query_weights_df, "q")
    assert_tables_equal(
        matches_df,
        create_df(spark, "q int, match_rank int, id int, score double", expected),
    )


def test_word_search_prunes_candidates_despite_common_words(spark):
    ranks = np.random.default_rng(1).zipf(1.2, (3_100, 25))
    texts = [" ".join(f"w{rank % 5_000}" for rank in row) for row in ranks]
    assert sum("w1" in text.split() for text in texts) > 3_000
    index = WordIndex.build(
        create_df(spark, "id int, text string", list(enumerate(texts[:3_000]))),
        ["id"],
        "text",
    )
    query_weights_df = index.weigh(
        create_df(spark, "q int, text string", list(enumerate(texts[3_000:]))),
        "q",
        "text",
    )
    assert (
        3 * 100 <= index.candidates(query_weights_df, "q", 3).count() < 100 * 3_000 / 30
    )


def test_word_search_is_unchanged_with_common_word_cap_and_no_auto_broadcast(spark):
    passage_rows = [*enumerate([*generate_texts(400, 30, seed=2), "...", None])]
    passages_df = create_df(
        spark, "id int, text string", passage_rows + passage_rows[:20]
    )
    questions_df = create_df(
        spark, "q int, text string", list(enumerate(generate_texts(80, 20, seed=3)))
    )

    def run_search(index):
        return index.search(index.weigh(questions_df, "q", "text"), "q").toArrow()

    expected = run_search(WordIndex.build(passages_df, ["id"], "text"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        capped_index = WordIndex.build(passages_df, ["id"], "text", common_words=10)
        assert len(capped_index.common.listed) <= 10
        assert_tables_equal(run_search(capped_index), expected)


@pytest.mark.parametrize("rows_per_task", [7, 1_000])
def test_nearest_neighbors_match_brute_force(spark, rows_per_task):
    vectors = np.random.default_rng(5).normal(size=(60, 4)).astype(np.float32)
    vectors[10::3] = vectors[1]
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    expected = [
        (question_id, *match)
        for question_id in range(20)
        for match in rank_top_three(
            {
                key: unit_vectors[question_id] @ unit_vectors[key]
                for key in range(60)
                if key != question_id
            }
        )
    ]
    vectors_df = create_df(
        spark,
        "vec_id bigint, embedding array<float>",
        list(enumerate(vectors.tolist())),
    )
    matches_df = nearest(
        vectors_df.filter("vec_id < 20"), vectors_df, rows_per_task=rows_per_task
    )
    expected_df = create_df(
        spark,
        "question_id bigint, match_rank int, vec_id bigint, score double",
        expected,
    )
    assert_tables_equal(matches_df.select(expected_df.columns), expected_df)


def test_is_valid_vector_rejects_malformed_and_zero_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [1.0],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 2.0, None],
    ]
    df = create_df(
        spark,
        "id int, vector array<float>",
        list(enumerate([[0.0, -1.0], *invalid_vectors])),
    )
    assert_rows(df.filter(is_valid_vector("vector", 2)).select("id"), [(0,)])


def test_context_concatenates_text_of_nearest_valid_documents(spark):
    embeddings = [[1.0, 0.0], [0.0, 1.0], [3.0, 0.0], [1.0, 0.0], [0.0, 0.0], None]
    vectors_df = create_df(
        spark, "vec_id bigint, embedding array<float>", list(enumerate(embeddings))
    )
    texts = ["itself", "across", "alike", None, "flat", "missing"]
    documents_df = create_df(
        spark, "doc_id bigint, text string", list(enumerate(texts))
    )
    contexts_df = retrieval.retrieve_vector_contexts(
        vectors_df.filter("vec_id IN (0, 4)"), vectors_df, documents_df, dimensions=2
    )
    assert_rows(contexts_df, [(0, "2,1", 1.0, "alike\n\nacross")])


def test_answers_extract_relevant_sentences_within_word_limit(spark):
    # The policies and questions are synthetic test data.
    policies = [
        "Branches open at nine. Cash machine fees are refunded for premium customers.\nLost cards are replaced.",
        " ".join(f"Overdraft rule {i} applies on weekdays." for i in range(60)),
        "Mortgage " * 200,
        None,
    ]
    questions = [
        "Are FEES refunded?",
        "Which overdraft rule applies?",
        "mortgage",
        "Zebras?",
        None,
    ]
    documents = [
        {"doc_id": doc_id, "text": text} for doc_id, text in enumerate(policies)
    ]
    chunks_df = retrieval.chunk_documents(create_df(spark, "documents", documents))
    answers_df = retrieval.answer_questions(
        chunks_df,
        retrieval.index(chunks_df),
        create_df(spark, "benchmark", list(enumerate(questions))),
    )
    fees, overdraft, mortgage, *unanswered = answers_df.orderBy("item_id").collect()
    assert (
        fees.answer.startswith("Cash machine fees are refunded")
        and "Branches" not in fees.answer
    )
    assert fees.sources == "0:1,0:2"
    assert all(100 < len(row.answer.split()) < 120 for row in (overdraft, mortgage))
    assert [(row.answer, row.sources) for row in unanswered] == [
        (retrieval.NO_ANSWER, "")
    ] * 2


def test_answering_shuffles_and_writes_far_fewer_rows_than_chunk_word_pairs(spark):
    texts = generate_texts(2_000, 200, seed=6)
    documents = [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]
    chunks_df = retrieval.chunk_documents(create_df(spark, "documents", documents))
    questions_df = create_df(
        spark, "benchmark", list(enumerate(generate_texts(5, 20, seed=7)))
    )
    with watched(spark) as activity:
        answers = retrieval.answer_questions(
            chunks_df, retrieval.index(chunks_df), questions_df
        ).collect()
    assert [len(row.sources.split(",")) for row in answers] == [3] * 5
    assert (
        activity.rows_shuffled + activity.rows_written
        < sum(len(set(text.split())) for text in texts) / 4
    )


def test_index_stores_one_row_per_chunk_and_one_per_distinct_word(spark):
    texts = generate_texts(300, 50, seed=8)
    chunks_df = retrieval.chunk_documents(
        create_df(spark, "documents", [{"doc_id": 1, "text": "\n".join(texts)}])
    )
    with watched(spark) as activity:
        retrieval.index(chunks_df)
    assert activity.rows_written == len(texts) + len(set(" ".join(texts).split()))


def test_retrieval_shuffles_less_than_corpus_size_without_auto_broadcast(spark):
    texts = generate_texts(10_000, 200, seed=9)
    documents_df = create_df(
        spark,
        "documents",
        [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)],
    )
    chunks_df = retrieval.chunk_documents(
        materialize(documents_df.repartition(spark.sparkContext.defaultParallelism))
    )
    questions_df = create_df(
        spark, "benchmark", list(enumerate(generate_texts(5, 20, seed=7)))
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}), watched(
        spark
    ) as activity:
        matches = retrieval.retrieve_top_chunks(
            retrieval.index(chunks_df), questions_df
        ).collect()
    assert len(matches) == 5 * 3
    assert activity.bytes_shuffled < sum(map(len, texts)) / 2


def test_word_search_is_unchanged_when_questions_are_batched(spark):
    passages_df = create_df(
        spark, "id int, text string", list(enumerate(generate_texts(400, 30, seed=10)))
    )
    questions_df = create_df(
        spark, "q int, text string", list(enumerate(generate_texts(40, 20, seed=11)))
    )
    index = WordIndex.build(passages_df, ["id"], "text")
    query_weights_df = materialize(index.weigh(questions_df, "q", "text"))
    batched_index = WordIndex.build(
        passages_df,
        ["id"],
        "text",
        common_words=10,
        asked_words=query_weights_df.count() // 2,
    )
    assert_tables_equal(
        batched_index.search(query_weights_df, "q"), index.search(query_weights_df, "q")
    )
    assert batched_index.search(query_weights_df.limit(0), "q").isEmpty()


def test_rows_with_same_key_are_indexed_as_one_passage(spark):
    passages_df = create_df(
        spark, "id int, text string", [(1, "fee"), (1, "card"), (1, None), (2, "loan")]
    )
    index = WordIndex.build(passages_df, ["id"], "text")
    matches_df = index.search(
        index.weigh(
            create_df(spark, "q int, text string", [(0, "card fee")]), "q", "text"
        ),
        "q",
    )
    assert_tables_equal(
        matches_df,
        create_df(
            spark, "q int, match_rank int, id int, score double", [(0, 1, 1, 1.0)]
        ),
    )
