"""k-nearest-neighbour toxicity scoring using exact TF-IDF cosine similarity.

With the full vocabulary, similarity is dominated by topic and language, and a few insults barely affect it. The
vocabulary is therefore restricted to words associated with the label. Cross-validation selects the significance
threshold, and the out-of-fold votes calibrate the score.
"""

import heapq
import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tierhouse.llm.block_max import BlockMaxIndex, SparseVector
from tierhouse.llm.frames import (
    annotate_documents,
    sample_labelled_documents,
    encode_utf8,
)
from tierhouse.llm.logistic import fit_logistic, sigmoid
from tierhouse.operators.joins import with_group_measures
from tierhouse.session import materialize

_ASCII_SEPARATORS_TO_SPACE = re.sub(rb"[^\w\x80-\xff]", b" ", bytes(range(256)))
_OTHER_SEPARATOR = re.compile(r"[^\x00-\x7f](?<!\w)")
_FOLDS = 5
_SKETCH_WORDS, _SKETCH_SIZE = 5, 6
_COPY_SIMILARITY = 0.8
# Critical values of the G statistic for p-values of about 1e-2, 1e-3, 1e-5 and 1e-7.
_SIGNIFICANCE_LEVELS = (6.6, 10.8, 19.5, 28.4)
_OUTPUT_SCHEMA = "score double, evidence array<struct<example_id: long, label: int, similarity: double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted k-NN model. `calibration` holds the intercept and one weight per element of `compute_votes`' output."""

    vocabulary: dict[str, int]
    idf: np.ndarray
    index: BlockMaxIndex
    example_ids: np.ndarray
    labels: np.ndarray
    neighbours: int
    calibration: np.ndarray


def tokenize(text: bytes) -> list[str]:
    """Return lowercase runs of letters, digits and underscores. Replacing separators is faster than matching tokens."""
    normalized = (
        text.translate(_ASCII_SEPARATORS_TO_SPACE).decode(errors="replace").lower()
    )
    return (
        normalized if normalized.isascii() else _OTHER_SEPARATOR.sub(" ", normalized)
    ).split()


def term_counts(text: bytes, vocabulary: Mapping[str, int]) -> SparseVector:
    counts = Counter(
        map(vocabulary.get, filter(vocabulary.__contains__, tokenize(text)))
    )
    terms = sorted(counts)
    return np.array(terms, np.int64), np.array(
        [counts[term] for term in terms], np.int64
    )


def tf_idf(count_vector: SparseVector, idf: np.ndarray) -> SparseVector:
    """Return the L2-normalized vector of (1 + log count) * idf, dropping terms whose idf is 0."""
    terms, counts = (array[idf[count_vector[0]] > 0] for array in count_vector)
    weights = (1 + np.log(counts)) * idf[terms]
    return terms, weights / (np.sqrt(weights @ weights) or 1.0)


def compute_votes(
    labels: np.ndarray, similarities: np.ndarray, n_terms: int
) -> np.ndarray:
    """Return the toxic and non-toxic vote shares, weighting each neighbour by its cosine similarity.

    The denominator is smoothed by 1, so a few distant neighbours count for less than many close ones. Cosine similarity
    can be as high for one incidental word as for a long abusive text, so both shares are also appended divided by the
    number of distinct terms. These features let the calibration learn how much to discount sparse evidence.
    """
    toxic_weight = similarities @ labels
    total_weight = similarities.sum()
    shares = np.array([toxic_weight, total_weight - toxic_weight]) / (total_weight + 1)
    return np.concatenate([shares, shares / max(n_terms, 1)])


def fit_toxicity(
    docs: DataFrame,
    labels_df: DataFrame,
    label_col: str = "toxic",
    *,
    neighbours: int = 15,
    max_examples: int = 20_000,
) -> ToxicityModel:
    """Fit a model on at most `max_examples` documents labelled 0 or 1 in `labels_df` (`doc_id`, `label_col`).

    Null labels are ignored. The vocabulary holds every word that meets the selected significance threshold, and inverse
    document frequencies are computed over all of `docs`. An example is dropped as a near-duplicate only if its
    five-word shingles have a Jaccard similarity of at least 0.8 with an earlier example of the same label. With one
    class, every text is assigned that class. With no examples, every text scores 0.5.
    """
    examples_df = _deduplicate_examples(
        sample_labelled_documents(docs, labels_df, label_col, max_examples)
    )
    examples_df = examples_df.withColumn("fold", F.pmod(F.xxhash64("text"), _FOLDS))
    words, g_scores, fold_g_scores = _select_discriminative_words(examples_df)
    vocabulary = {word: term for term, word in enumerate(words)}

    def count_terms(texts: list[bytes]) -> list[SparseVector]:
        return [term_counts(text, vocabulary) for text in texts]

    def vectorize(df: DataFrame) -> DataFrame:
        return annotate_documents(
            df, "terms array<long>, counts array<long>", count_terms
        ).drop("text")

    doc_frequencies = np.zeros(len(words))
    for term, n_docs in (
        vectorize(docs.select("text"))
        .select(F.explode("terms"))
        .groupBy("col")
        .count()
        .collect()
    ):
        doc_frequencies[term] = n_docs
    idf = 1 + np.log((1 + docs.count()) / (1 + doc_frequencies))

    table = (
        vectorize(examples_df)
        .orderBy("doc_id", "fold", "terms")
        .limit(max_examples)
        .toArrow()
    )
    ids, labels, folds, terms, counts = (
        table[name].to_numpy() for name in "doc_id label fold terms counts".split()
    )
    count_vectors = list(zip(terms, counts))
    idfs = np.array([idf * (fold_g_scores >= level) for level in _SIGNIFICANCE_LEVELS])
    votes = _held_out_votes(
        docs.sparkSession, count_vectors, labels, folds, idfs, neighbours
    )
    trials = [
        (*_calibrate(level_votes, labels), level)
        for level_votes, level in zip(votes, _SIGNIFICANCE_LEVELS)
    ]
    _, calibration, level = min(trials, key=lambda trial: trial[0])
    idf = idf * (g_scores >= level)
    index = BlockMaxIndex(
        [tf_idf(vector, idf) for vector in count_vectors], np.count_nonzero(idf)
    )
    selected_vocabulary = {word: term for word, term in vocabulary.items() if idf[term]}
    return ToxicityModel(
        selected_vocabulary, idf, index, ids, labels, neighbours, calibration
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score` (0 to 1) and `evidence` (the nearest examples by descending similarity, with ties broken by id).

    The score depends only on the full text, so duplicate rows get the same score. A text with no vocabulary words,
    including a null or empty one, has no evidence and scores the positive rate among such examples. Existing `score`
    and `evidence` columns are replaced, and empty input gives empty output. No shuffle is required.
    """

    def score_vector(count_vector: SparseVector) -> tuple:
        nearest, similarities = model.index.nearest(
            tf_idf(count_vector, model.idf), model.neighbours
        )
        labels = model.labels[nearest]
        logit = model.calibration[0] + model.calibration[1:] @ compute_votes(
            labels, similarities, len(count_vector[0])
        )
        evidence = zip(
            model.example_ids[nearest].tolist(), labels.tolist(), similarities.tolist()
        )
        return float(sigmoid(logit)), list(evidence)

    default_result = score_vector(term_counts(b"", model.vocabulary))

    def score_batch(texts: list[bytes]) -> Iterator[tuple]:
        for count_vector in (term_counts(text, model.vocabulary) for text in texts):
            yield score_vector(count_vector) if len(count_vector[0]) else default_result

    return annotate_documents(docs, _OUTPUT_SCHEMA, score_batch)


def _build_shingles(text: bytes) -> set[bytes]:
    words = text.split()
    return set(
        map(b" ".join, zip(*(words[offset:] for offset in range(_SKETCH_WORDS))))
    )


def _jaccard(text: bytes, other_text: bytes) -> float:
    shingles = _build_shingles(text)
    other_shingles = _build_shingles(other_text)
    intersection_size = len(shingles & other_shingles)
    return intersection_size / (len(shingles) + len(other_shingles) - intersection_size)


def _deduplicate_examples(sample_df: DataFrame) -> DataFrame:
    """Materialize the examples and drop near-duplicates of an earlier example with the same label.

    Many variants of one toxic text would make all of its words look discriminative and dominate the neighbour votes.
    For each hash in its bottom-k sketch, an example is paired with the first example sharing that hash. Candidate pairs
    are then verified by exact Jaccard similarity of their shingles, so texts that only share a passage are kept.
    """

    def compute_sketches(texts: list[bytes]) -> Iterator[tuple]:
        for shingles in map(_build_shingles, texts):
            yield (
                [
                    digest >> 1
                    for digest in heapq.nsmallest(
                        _SKETCH_SIZE, map(xxh64_intdigest, shingles)
                    )
                ],
            )

    def compute_similarities(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _jaccard(left.as_py(), right.as_py())
                for left, right in zip(left_texts, right_texts)
            ],
            pa.float64(),
        )

    # The text hash distinguishes examples with duplicate ids.
    keyed_df = sample_df.withColumn(
        "example", F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    )
    sketches_df = materialize(
        annotate_documents(keyed_df, "sketch array<long>", compute_sketches), "examples"
    )
    hashes_df = sketches_df.select(
        "example", "label", F.explode("sketch").alias("hash")
    )
    candidates_df = with_group_measures(
        hashes_df, ["label", "hash"], earlier="min(example)"
    ).filter("example > earlier")
    pairs_df = F.broadcast(
        materialize(candidates_df.select("example", "earlier").distinct(), "pairs")
    )
    originals_df = sketches_df.select(
        F.col("example").alias("earlier"), encode_utf8().alias("original")
    ).join(pairs_df, "earlier")
    similarity = F.arrow_udf(compute_similarities, "double")(encode_utf8(), "original")
    # Prevent a broadcast join: one text may appear in thousands of candidate pairs, which Spark's size estimate misses.
    duplicates_df = sketches_df.join(originals_df.hint("merge"), "example").filter(
        similarity >= _COPY_SIMILARITY
    )
    duplicates_df = F.broadcast(
        materialize(duplicates_df.select("example").distinct(), "copies")
    )
    return sketches_df.join(duplicates_df, "example", "left_anti").select(
        sample_df.columns
    )


def _select_discriminative_words(
    examples_df: DataFrame,
) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Return the most discriminative words, best first, with their G statistics overall and with each fold held out."""
    strata = [(fold, label) for fold in range(_FOLDS) for label in (0, 1)]
    sizes = Counter(
        {
            (fold, label): size
            for fold, label, size in examples_df.groupBy("fold", "label")
            .count()
            .collect()
        }
    )
    tokenized_df = annotate_documents(
        examples_df,
        "words array<string>",
        lambda texts: [(list(set(tokenize(text))),) for text in texts],
    )
    count_exprs = [
        F.expr(f"count_if(fold = {fold} AND label = {label}) AS in_{fold}_{label}")
        for fold, label in strata
    ]
    counts_df = (
        tokenized_df.select("fold", "label", F.explode_outer("words").alias("word"))
        .groupBy("word")
        .agg(*count_exprs)
    )

    def compute_g_score(held_out_fold: int | None) -> Column:
        train_folds = [fold for fold in range(_FOLDS) if fold != held_out_fold]
        doc_counts = [
            F.expr(" + ".join(f"in_{fold}_{label}" for fold in train_folds))
            for label in (0, 1)
        ]
        return _g_statistic(
            doc_counts,
            [sum(sizes[fold, label] for fold in train_folds) for label in (0, 1)],
        )

    fold_scores_expr = F.array(*map(compute_g_score, range(_FOLDS)))
    scores_df = counts_df.select(
        "word",
        compute_g_score(None).alias("strength"),
        fold_scores_expr.alias("without"),
    )
    selected_df = scores_df.filter(
        F.col("word").isNotNull() & (F.col("strength") >= min(_SIGNIFICANCE_LEVELS) / 2)
    )
    rows = sorted(selected_df.collect(), key=lambda row: (-row.strength, row.word))
    fold_g_scores = np.array([row.without for row in rows]).reshape(len(rows), _FOLDS).T
    return (
        [row.word for row in rows],
        np.array([row.strength for row in rows]),
        fold_g_scores,
    )


def _g_statistic(doc_counts: Sequence[Column], class_sizes: Sequence[int]) -> Column:
    """Return the likelihood-ratio statistic for equal word frequency in both classes, or 0 for a word seen once."""

    def log_likelihood(successes: Column, n: int) -> Column:
        return sum(
            F.when(count > 0, count * F.log(count / max(n, 1))).otherwise(0.0)
            for count in (successes, n - successes)
        )

    pooled_count = doc_counts[0] + doc_counts[1]
    log_ratio = sum(map(log_likelihood, doc_counts, class_sizes)) - log_likelihood(
        pooled_count, sum(class_sizes)
    )
    return F.when(pooled_count > 1, 2 * log_ratio).otherwise(0.0)


def _held_out_votes(
    spark: SparkSession,
    count_vectors: Sequence[SparseVector],
    labels: np.ndarray,
    folds: np.ndarray,
    idfs: np.ndarray,
    neighbours: int,
) -> np.ndarray:
    """Compute each example's out-of-fold votes at every significance level.

    Each (level, fold) pair runs as a task with its own index. `idfs[level, fold]` is 0 for words that the training
    folds do not select.
    """
    trials = list(product(range(len(idfs)), range(_FOLDS)))

    def compute_fold_votes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for level, fold in (
            trials[trial_id]
            for batch in batches
            for trial_id in batch["id"].to_pylist()
        ):
            idf = idfs[level, fold]
            tf_idf_vectors = {
                i: tf_idf(vector, idf)
                for i, vector in enumerate(count_vectors)
                if idf[vector[0]].any()
            }
            train_indices = np.array(
                [i for i in tf_idf_vectors if folds[i] != fold], np.int64
            )
            index = BlockMaxIndex([tf_idf_vectors[i] for i in train_indices], len(idf))
            records = []
            for i in (i for i in tf_idf_vectors if folds[i] == fold):
                nearest, similarities = index.nearest(tf_idf_vectors[i], neighbours)
                shares = compute_votes(
                    labels[train_indices[nearest]],
                    similarities,
                    len(tf_idf_vectors[i][0]),
                )
                records.append({"level": level, "example": i, "shares": shares})
            if records:
                yield pa.RecordBatch.from_pylist(records)

    votes = np.zeros((len(idfs), len(count_vectors), 4))
    tasks_df = spark.range(0, len(trials), numPartitions=len(trials))
    for level, example, shares in tasks_df.mapInArrow(
        compute_fold_votes, "level long, example long, shares array<double>"
    ).collect():
        votes[level, example] = shares
    return votes


def _calibrate(votes: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Fit Platt scaling to the votes and return the log loss and coefficients."""
    coefficients = fit_logistic(votes, labels, ridge=0.02 / max(len(labels), 1))
    logits = coefficients[0] + votes @ coefficients[1:]
    return float(np.sum(np.logaddexp(0.0, logits) - labels * logits)), coefficients
