"""Exact top-k retrieval by TF-IDF cosine similarity, without scoring every query-passage pair.

Joining queries to passages on their terms would be close to a cross join, because of stop words such as "the". Two
bounds avoid that (Anastasiu and Karypis, "L2AP"). First, the passages in which a query's terms have the highest weights
give a lower bound on its k-th best score, used as a pruning threshold. Second, with all terms ordered from rare to
common, a pair whose rarest shared term is w scores at most the product of the two unit vectors' suffix norms from w
onward. Pairs are joined only on terms whose upper bound is near or above the threshold. The resulting partial scores
tighten the threshold, and only pairs that can still reach it are fully scored.

Each passage is stored as one row. Computing its exact norm would require joining all of its terms to the full
vocabulary, so the bounds use an IDF range: tasks hold the exact IDF of the most common terms, and every other IDF lies
between those and the maximum. Exact weights are computed only for the passages that survive pruning.

Joined pairs far outnumber passages, so they must not be shuffled. Queries are broadcast in batches of bounded size. For
each batch, a passage is shuffled as a single row containing only the terms on which it can join to one of the queries.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierhouse.functions.columns import alias_columns
from tierhouse.functions.text import word_counts
from tierhouse.operators.aggregates import (
    global_aggregate,
    summarize,
    get_top_n_per_group,
)
from tierhouse.operators.joins import join_dimension
from tierhouse.operators.schema import union_all
from tierhouse.session import (
    materialize,
    estimate_partition_count,
    repartition_if_few_files,
)

# Rank by score rounded to six decimals, so that floating-point summation order does not affect the result.
_SCORE_STEPS = 10**6
# Number of bands that a term's postings are split into by suffix norm. A query joins only the bands it needs.
_BANDS = 16
# Hash buckets per requested match for the initial threshold, sized so that the top passages rarely collide.
_BUCKETS_PER_MATCH = 4
# Fixed-point scale for cumulative sums over a batch of passages. Values round up, so rounding never lowers a bound.
_SHARE_STEPS = 2**40
# A task holds all joined pairs for its passages, so the partition count scales up once per this many query terms.
_QUERY_TERMS_PER_SPLIT = 10_000
# Maximum number of candidate keys to broadcast. Above this, looking up their passages shuffles the index once.
_MAX_BROADCAST_KEYS = 1_000_000


@dataclass(frozen=True)
class _CommonWords:
    """Bounded `word` to `idf` lookup, most common first. Unlisted terms have an IDF between `cap` and `highest`."""

    listed: pa.Table
    cap: float
    highest: float

    @classmethod
    def of(cls, vocabulary: DataFrame, max_terms: int) -> "_CommonWords":
        # Safe to collect: one row per distinct document frequency, so fewer than sqrt(2 * number of postings).
        levels = sorted(summarize(vocabulary, ["idf"], words="count(*)").collect())
        max_idf = levels[-1].idf if levels else 0.0
        totals = accumulate(level.words for level in levels)
        idf_cap = next(
            (
                level.idf
                for level, total in zip(levels, totals)
                if total > max_terms and level.idf
            ),
            max_idf,
        )
        idf_table = (
            vocabulary.filter(F.col("idf") < idf_cap).select("word", "idf").toArrow()
        )
        return cls(
            idf_table.sort_by([("idf", "ascending"), ("word", "ascending")]),
            idf_cap,
            max_idf,
        )

    def idf_range(self) -> tuple[Column, Column]:
        """Return the lower and upper IDF bounds that `measured` uses for a term with a given `idf`."""
        idf = F.col("idf")
        return F.least(idf, F.lit(self.cap)), F.when(idf < self.cap, idf).otherwise(
            self.highest
        )

    def measured(
        self, terms_col: str, counts_col: str, query_terms: pa.Table
    ) -> Column:
        """Compute a passage's norm bounds (`_least`, `_most`) and matching `_words` with their `_times` and `_rests`.

        `_rests` holds each term's residual norm: an upper bound on the norm of the preceding terms, ordered by IDF
        lower bound and then by stored position. Each is encoded in one byte as a percentage of `_most`, rounded up.
        A `word` in `query_terms` is kept if its weight and residual can make up the fraction `reach` of the full norm.
        """
        idf_table = self.listed
        idf_cap = self.cap
        max_idf = self.highest

        # A nested function is serialized with the job, so executors do not need this package installed.
        def compute_bounds(terms: pa.Array, term_counts: pa.Array) -> pa.Array:
            sizes = pc.list_value_length(term_counts).to_numpy()
            counts = term_counts.flatten().to_numpy()
            offsets = np.append(0, np.cumsum(sizes))
            row_ids = np.repeat(np.arange(len(sizes)), sizes)
            tokens = pc.split_pattern(terms, " ").flatten()
            # Build the hash table on the batch, which has far fewer distinct terms than the IDF table.
            encoded = tokens.dictionary_encode()
            distinct_terms = encoded.dictionary
            codes = encoded.indices.to_numpy()
            batch_idx = (
                pc.index_in(idf_table["word"], distinct_terms).fill_null(-1).to_numpy()
            )
            ranks = np.full(len(distinct_terms), len(idf_table))
            ranks[batch_idx[batch_idx >= 0]] = np.flatnonzero(batch_idx >= 0)
            idf_low, idf_high = (
                np.append(idf_table["idf"].to_numpy(), bound)[ranks][codes]
                for bound in (idf_cap, max_idf)
            )
            norm_low, norm_high = (
                np.bincount(row_ids, (counts * bound) ** 2)
                for bound in (idf_low, idf_high)
            )
            fractions = (counts * idf_high) ** 2 / np.where(
                norm_high > 0, norm_high, 1
            )[row_ids]
            order = np.argsort(
                row_ids * (len(idf_table) + 1) + ranks[codes], kind="stable"
            )
            quantized = np.ceil(fractions[order] * _SHARE_STEPS).astype(np.int64)
            prefix_sums = np.cumsum(quantized) - quantized
            residuals = np.empty(len(row_ids), np.int8)
            residuals[order] = np.ceil(
                100
                * np.sqrt((prefix_sums - prefix_sums[offsets[row_ids]]) / _SHARE_STEPS)
            )

            norm_low = np.sqrt(norm_low)
            norm_high = np.sqrt(norm_high)
            min_ratio = (
                query_terms["reach"]
                .take(pc.index_in(distinct_terms, query_terms["word"]))
                .fill_null(np.nan)
                .to_numpy()[codes]
            )
            keep_idx = np.flatnonzero(
                np.hypot(counts * idf_high, residuals / 100 * norm_high[row_ids])
                >= min_ratio * norm_low[row_ids]
            )
            new_offsets = np.searchsorted(keep_idx, offsets)
            lists = [
                pa.ListArray.from_arrays(new_offsets, values)
                for values in (
                    tokens.take(keep_idx),
                    counts[keep_idx],
                    residuals[keep_idx],
                )
            ]
            fields = [
                norm_low,
                norm_high,
                pc.binary_join(lists[0], pa.scalar(" ", tokens.type)),
                *lists[1:],
            ]
            return pa.StructArray.from_arrays(
                fields, ["_least", "_most", "_words", "_times", "_rests"]
            )

        schema = "_least double, _most double, _words string, _times array<int>, _rests array<tinyint>"
        # Mark the UDF nondeterministic, or Spark would inline it into a downstream filter and evaluate it twice.
        return F.arrow_udf(compute_bounds, schema).asNondeterministic()(
            terms_col, counts_col
        )


@dataclass(frozen=True)
class WordIndex:
    """TF-IDF index holding materialized term counts, one row per passage, and the IDF of each term."""

    keys: Sequence[str]
    passages: DataFrame
    vocabulary: DataFrame
    common: _CommonWords
    tasks: int
    asked_words: int

    @classmethod
    def build(
        cls,
        passages: DataFrame,
        keys: Sequence[str],
        text: str,
        *,
        common_words: int = 500_000,
        asked_words: int = 100_000,
    ) -> "WordIndex":
        """Build an index of all terms. Rows with the same keys are merged into one passage.

        Each task holds an IDF lookup of up to `common_words` terms and a batch of about `asked_words` query terms.
        Neither setting affects the results.
        """
        term_counts = _store_term_counts(
            repartition_if_few_files(passages.select(*keys, text)).withColumn(
                "_counts", word_counts(F.col(text))
            ),
            keys,
        )
        non_empty = term_counts.filter("_words != ''")
        # Only the keys are shuffled, unless there are duplicates to merge.
        if (
            not summarize(non_empty, keys, _rows="count(*)")
            .filter("_rows > 1")
            .isEmpty()
        ):
            non_empty = _store_term_counts(
                summarize(
                    non_empty,
                    keys,
                    _counts=F.sort_array(
                        F.flatten(F.collect_list(_unpack_term_counts()))
                    ),
                ),
                keys,
            )

        doc_freqs = summarize(
            non_empty.select(F.explode(F.split("_words", " ")).alias("word")),
            ["word"],
            held="count(*)",
        )
        idf = F.ln(global_aggregate(term_counts, "count(*)") / F.col("held"))
        vocabulary = materialize(doc_freqs.withColumn("idf", idf), "vocabulary")
        num_partitions = estimate_partition_count(
            passages.sparkSession, vocabulary.agg(F.sum("held")).first()[0] or 0
        )
        common_terms = _CommonWords.of(vocabulary, common_words)
        return cls(
            keys,
            non_empty,
            vocabulary.filter("idf > 0").drop("held"),
            common_terms,
            num_partitions,
            asked_words,
        )

    def weigh(self, df: DataFrame, key: str, text: str) -> DataFrame:
        """Compute the TF-IDF `weight` per text and `word`, dropping terms found in no passage or in every passage."""
        return self._weights(df.select(key, F.inline(word_counts(text))), [key])

    def search(self, query_weights: DataFrame, key: str, top_k: int = 3) -> DataFrame:
        """Return the `top_k` passages with a positive score for each query, ranked by score.

        `query_weights` should be materialized. Ties are broken by ascending passage keys.
        """
        num_batches = 1 + query_weights.count() // self.asked_words
        batches = (
            query_weights.filter(F.pmod(F.xxhash64(key), num_batches) == i)
            for i in range(num_batches)
        )
        return union_all(
            materialize(self._matches(batch, key, top_k), "matches")
            for batch in batches
        )

    def _matches(self, query_weights: DataFrame, key: str, top_k: int) -> DataFrame:
        keys = list(self.keys)
        pairs = materialize(self.candidates(query_weights, key, top_k), "candidates")
        candidate_keys = (
            F.broadcast(pairs) if pairs.count() <= _MAX_BROADCAST_KEYS else pairs
        )
        counts = self.passages.join(candidate_keys, keys, "left_semi").select(
            *keys, F.inline(_unpack_term_counts())
        )
        pair_terms = pairs.join(
            self._unit_vectors(self._weights(counts, keys), keys), keys
        )
        queries = F.broadcast(
            self._unit_vectors(query_weights, [key]).selectExpr(
                key, "word", "weight AS asked_weight"
            )
        )
        scores = summarize(
            pair_terms.join(queries, [key, "word"]),
            [key, *keys],
            score="sum(asked_weight * weight)",
        )
        order_by = [F.rint(F.col("score") * _SCORE_STEPS).desc(), *map(F.col, keys)]
        ranked = get_top_n_per_group(scores, [key], order_by, top_k, "match_rank")
        return ranked.select(key, "match_rank", *keys, "score")

    def candidates(self, query_weights: DataFrame, key: str, top_k: int) -> DataFrame:
        """Return the query-passage pairs in one query batch that the bounds cannot prune from the `top_k`."""
        pair_keys = [key, *self.keys]
        queries = self._unit_vectors(query_weights, [key]).toDF(
            key, "word", "asked_weight", "asked_rest"
        )
        query_terms = materialize(
            query_weights.select("word", "idf").distinct(), "asked-words"
        )

        def with_threshold(
            df: DataFrame, partial_scores: DataFrame, previous: Column
        ) -> DataFrame:
            """Tighten the `_floor` threshold. Any partial sum at minimum weights is a lower bound on a pair's score."""
            top_scores = get_top_n_per_group(
                partial_scores, [key], [F.desc("_least")], top_k, "_place"
            )
            kth_score = top_scores.filter(F.col("_place") == top_k).selectExpr(
                key, f"_least - 2 / {_SCORE_STEPS} AS _needed"
            )
            return join_dimension(df, kth_score, key, "_needed").withColumn(
                "_floor", F.greatest("_needed", previous)
            )

        # The maximum weights of different buckets come from different passages, and finding them needs no sort.
        bucket = F.pmod(F.xxhash64(*self.keys), _BUCKETS_PER_MATCH * top_k).alias(
            "_lot"
        )
        matching_passages = self._measured(query_terms.withColumn("reach", F.lit(0.0)))
        max_weights = summarize(
            self._postings(matching_passages, query_terms),
            ["word", bucket],
            weight="max(least_weight)",
        )
        bucket_scores = summarize(
            queries.join(max_weights, "word"),
            [key, "_lot"],
            _least="max(asked_weight * weight)",
        )
        queries = with_threshold(queries, bucket_scores, F.lit(0.0)).drop("_needed")

        # A term match costs one row while exact scoring costs many, so set the cutoff well below the threshold.
        queries = materialize(queries, "probes").withColumn("_cut", F.col("_floor") / 2)
        min_ratio = F.col("_cut") / F.hypot("asked_weight", "asked_rest")
        min_band = F.floor(min_ratio * _BANDS)
        probes = queries.filter(min_band <= _BANDS).withColumn(
            "_band", F.explode(F.sequence(min_band, F.lit(_BANDS)))
        )
        eligible_passages = self._measured(
            summarize(queries, ["word"], reach=F.min(min_ratio) - 1 / _SCORE_STEPS)
        )
        num_partitions = self.tasks * (1 + queries.count() // _QUERY_TERMS_PER_SPLIT)
        # Partition passages by key and broadcast the probes, so pairs are aggregated and pruned without a shuffle.
        postings = self._postings(
            eligible_passages.repartition(num_partitions, *self.keys), query_terms
        )
        banded = postings.withColumn(
            "_band",
            F.least(F.floor(F.hypot("most_weight", "rest") * _BANDS), F.lit(_BANDS)),
        )
        joined = F.broadcast(probes).join(banded, ["word", "_band"])
        hits = joined.filter("asked_weight * most_weight + asked_rest * rest >= _cut")

        # A pair's hits are its rarest shared terms. The rest were pruned, so together they add less than the cutoff.
        upper_bound = (
            "sum(asked_weight * most_weight) + min(least(asked_rest * rest, _cut))"
        )
        pair_bounds = summarize(
            hits,
            [*pair_keys, "_floor"],
            _least="sum(asked_weight * least_weight)",
            _most=upper_bound,
        )
        pair_bounds = materialize(
            pair_bounds.filter("_most >= _floor"), "partial-scores"
        )
        return (
            with_threshold(pair_bounds, pair_bounds, F.col("_floor"))
            .filter("_most >= _floor")
            .select(pair_keys)
        )

    def _measured(self, query_terms: DataFrame) -> DataFrame:
        """Return passages with their norm bounds and only the terms that can meet `reach`, dropping empty ones."""
        bounds = self.common.measured(
            "_words", "_times", query_terms.select("word", "reach").toArrow()
        )
        return (
            self.passages.withColumn("_measured", bounds)
            .select(*self.keys, "_measured.*")
            .filter("_words != ''")
        )

    def _postings(self, passage_bounds: DataFrame, query_terms: DataFrame) -> DataFrame:
        """Bound `_unit_vectors` per passage and query term: `least_weight`, `most_weight` and the maximum `rest`."""
        terms = passage_bounds.select(
            *self.keys,
            "_least",
            "_most",
            F.inline(_unpack_term_counts(*alias_columns(rest="_rests"))),
        )

        def normalize_weight(norm_col: str, idf_bound: Column) -> Column:
            weight = F.col("times") * F.col("idf")
            estimate = F.col("times") * idf_bound
            return weight / F.sqrt(
                F.col(norm_col) * F.col(norm_col)
                + (weight - estimate) * (weight + estimate)
            )

        idf_low, idf_high = self.common.idf_range()
        weights = alias_columns(
            least_weight=normalize_weight("_most", idf_high),
            most_weight=normalize_weight("_least", idf_low),
        )
        residual = alias_columns(rest="try_divide(rest / 100 * _most, _least)")
        return terms.join(F.broadcast(query_terms), "word").select(
            *self.keys, "word", *weights, *residual
        )

    def _weights(self, counts: DataFrame, keys: Sequence[str]) -> DataFrame:
        return counts.join(self.vocabulary, "word").select(
            *keys, "word", "idf", *alias_columns(weight="times * idf")
        )

    def _unit_vectors(self, weights: DataFrame, keys: Sequence[str]) -> DataFrame:
        """L2-normalize `weight` within each text and add `rest`, the residual norm of the text's more common terms."""
        idf_low, _ = self.common.idf_range()
        window = Window.partitionBy(*keys).orderBy(idf_low, "word")
        sum_squares = F.sum(F.col("weight") * F.col("weight"))
        norm = F.sqrt(
            sum_squares.over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            )
        )
        residual = F.sqrt(
            F.coalesce(
                sum_squares.over(window.rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0.0),
            )
        )
        return weights.select(
            *keys,
            "word",
            *alias_columns(weight=F.col("weight") / norm, rest=residual / norm),
        )


def _store_term_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Materialize each passage's `_counts` as space-delimited `_words` and a `_times` array of term frequencies."""
    packed = alias_columns(
        _words="array_join(_counts.word, ' ')", _times="_counts.times"
    )
    return materialize(df.select(*keys, *packed), "word-counts")


def _unpack_term_counts(*extra_arrays: Column) -> Column:
    """Unpack a stored passage into structs of `word`, `times` and the matching element of each of `extra_arrays`."""
    return F.arrays_zip(
        *alias_columns(word=F.split("_words", " "), times="_times"), *extra_arrays
    )
