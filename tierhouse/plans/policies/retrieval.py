"""Retrieval of the policy passages relevant to a question."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.columns import Expr, column, alias_columns
from tierhouse.functions.text import non_blank_lines, split_sentences, word_counts
from tierhouse.operators.aggregates import summarize
from tierhouse.operators.extracts import concat_top_sentences
from tierhouse.operators.joins import with_group_measures
from tierhouse.operators.vector_search import is_valid_vector, nearest
from tierhouse.operators.word_search import WordIndex
from tierhouse.session import materialize

CHUNK_KEYS = ["doc_id", "chunk_id"]
CHUNKS_PER_QUESTION = 3
MAX_ANSWER_WORDS = 119
# Minimum relevance for a sentence to be included in an answer, as a fraction of the top sentence's score.
MIN_RELEVANCE = 0.25
NO_ANSWER = "The policies do not cover this question."


def chunk_documents(documents: DataFrame) -> DataFrame:
    """Split each document into one chunk per non-blank line, numbered from 1 and with the text unchanged."""
    lines = documents.select(
        "doc_id",
        "source",
        F.posexplode(non_blank_lines("text")).alias("_position", "chunk_text"),
    )
    return lines.select(
        "doc_id",
        *alias_columns(chunk_id="_position + 1", doc_category="source"),
        "chunk_text"
    )


def index(policy_chunks: DataFrame) -> WordIndex:
    """Build a TF-IDF index of the chunks that can be reused across searches."""
    return WordIndex.build(policy_chunks, CHUNK_KEYS, "chunk_text")


def retrieve_top_chunks(word_index: WordIndex, questions: DataFrame) -> DataFrame:
    """Return the most relevant chunks for the `text` of each `item_id`."""
    return word_index.search(
        materialize(word_index.weigh(questions, "item_id", "text")),
        "item_id",
        CHUNKS_PER_QUESTION,
    )


def answer_questions(
    policy_chunks: DataFrame, word_index: WordIndex, questions: DataFrame
) -> DataFrame:
    """Return an `answer` of under 120 words per question, with the retrieved chunks listed in `sources` as doc:chunk.

    Answers are extractive: they consist of the retrieved sentences with the highest weighted term overlap with the question.
    """
    query_weights = materialize(word_index.weigh(questions, "item_id", "text"))
    retrieved = materialize(
        word_index.search(query_weights, "item_id", CHUNKS_PER_QUESTION)
    )
    texts = retrieved.join(policy_chunks, CHUNK_KEYS)
    sentences = texts.select(
        "item_id", F.explode(split_sentences("chunk_text")).alias("sentence")
    )
    matched_terms = (
        sentences.distinct()
        .select("*", F.inline(word_counts("sentence")))
        .join(query_weights, ["item_id", "word"])
    )
    scored = summarize(
        matched_terms, ["item_id", "sentence"], relevance="round(sum(weight), 9)"
    )
    scored_with_max = with_group_measures(scored, ["item_id"], _best="max(relevance)")
    candidates = scored_with_max.filter(
        F.col("relevance") >= MIN_RELEVANCE * F.col("_best")
    )
    answers = concat_top_sentences(
        candidates, ["item_id"], [F.desc("relevance")], MAX_ANSWER_WORDS, "answer"
    )
    citations = summarize(
        retrieved,
        ["item_id"],
        sources=_concat_by_rank("doc_id || ':' || chunk_id", ","),
    )
    qa_pairs = questions.select("item_id", *alias_columns(question="text")).join(
        answers, "item_id", "left"
    )
    return qa_pairs.join(citations, "item_id", "left").fillna(
        {"answer": NO_ANSWER, "sources": ""}
    )


def retrieve_vector_contexts(
    questions: DataFrame, vectors: DataFrame, documents: DataFrame, dimensions: int
) -> DataFrame:
    """Find the nearest documents for each stored question embedding and concatenate their text into `context`.

    Invalid or zero vectors and documents with null text are excluded.
    """
    is_valid = is_valid_vector("embedding", dimensions)
    texts = documents.filter("text IS NOT NULL").select(
        F.col("doc_id").alias("vec_id"), "text"
    )
    candidates = materialize(
        vectors.filter(is_valid)
        .select("vec_id", "embedding")
        .join(texts, "vec_id", "left_semi")
    )
    # Materialize the matches so Spark knows they are small enough to broadcast, avoiding a shuffle of all document text.
    matches = materialize(
        nearest(questions.filter(is_valid), candidates, CHUNKS_PER_QUESTION)
    )
    return summarize(
        matches.join(texts, "vec_id"),
        ["question_id"],
        doc_ids=_concat_by_rank("string(vec_id)", ","),
        top_score="min_by(score, match_rank)",
        context=_concat_by_rank("text", "\n\n"),
    )


def _concat_by_rank(text: Expr, separator: str) -> Column:
    """Concatenate `text` in rank order across a question's matches, which are assumed to be few."""
    ranked = F.sort_array(
        F.collect_list(F.struct("match_rank", column(text).alias("text")))
    )
    return F.array_join(ranked["text"], separator)
