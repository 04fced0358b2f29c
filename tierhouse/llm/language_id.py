"""Language identification using prediction by partial matching (PPM; Cleary and Witten, with Moffat's escape method C).

Each language has a tree of byte contexts with next-byte counts. A byte is encoded in the longest context in which it
was observed, after an escape from every longer context, and bytes predicted by a longer context are excluded. Scoring
never updates the counts. The predicted language is the one with the shortest code length for the text.

A byte n-gram is packed into one integer: a leading 1 followed by the bytes. Dropping the last byte gives the n-gram's
context, and dropping the first gives the same symbol in the next shorter (backoff) context.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.columns import unique_column_name
from tierhouse.llm.frames import (
    annotate_documents,
    broadcast_if_small,
    chunk_texts,
    limit_arrow_batch_size,
    encode_utf8,
)
from tierhouse.session import materialize

UNDETERMINED = "und"

# This byte never occurs in UTF-8, so it can pad the context at the start of a text.
_START_PADDING = b"\xff"
_GRAMS_PER_FLUSH = 2_000_000


def _ngram_suffix(ngrams, length: int):
    """Return the last `length` bytes of each n-gram. Accepts an array or a Column."""
    return ngrams % 256**length + 256**length


def _extract_ngrams(texts: Sequence[bytes], order: int) -> np.ndarray:
    """Return one packed n-gram per input byte, in order, made of that byte and the `order` bytes before it."""
    padding = _START_PADDING * order
    data = np.frombuffer(padding + padding.join(texts), np.uint8)
    ngrams = np.ones(len(data) - order, np.int64)
    for offset in range(order + 1):
        ngrams <<= 8
        ngrams |= data[offset : offset + len(ngrams)]
    next_starts = np.cumsum([len(text) + order for text in texts[:-1]], dtype=np.int64)
    return np.delete(ngrams, (next_starts[:, None] - 1 - np.arange(order)).ravel())


@dataclass(frozen=True)
class _SortedLookupTable:
    """Numeric columns indexed by sorted keys. Missing keys return zeros."""

    keys: np.ndarray
    columns: np.ndarray

    def __getitem__(self, query_keys: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.zeros((len(self.columns), len(query_keys)))
        indices = np.searchsorted(self.keys, query_keys).clip(max=len(self.keys) - 1)
        return self.columns[:, indices] * (self.keys[indices] == query_keys)


class ContextTree:
    """Immutable PPM statistics for one language. `ngrams` must include every suffix of each n-gram."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        sort_indices = np.argsort(ngrams)
        ngrams, counts = ngrams[sort_indices], counts[sort_indices].astype(float)
        self._order = order
        self._counts = _SortedLookupTable(ngrams, counts[None])
        # Each byte's count in the next shorter context. Backing off from the empty context gives every byte count 1.
        backoff_counts = np.ones(len(ngrams))
        for length in range(2, order + 2):
            has_length = ngrams >> (8 * length) == 1
            backoff_counts[has_length] = self._counts[
                _ngram_suffix(ngrams[has_length], length - 1)
            ][0]
        contexts, context_ids = np.unique(ngrams >> 8, return_inverse=True)
        self._contexts = _SortedLookupTable(
            contexts,
            np.array(
                [
                    np.bincount(context_ids, weights)
                    for weights in (counts, None, backoff_counts)
                ]
            ),
        )

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length, in bits, of each n-gram's last byte given its context."""
        probs = np.ones(len(ngrams))
        pending = np.arange(len(ngrams))
        excluded = np.zeros(len(ngrams))
        for length in range(self._order + 1, 0, -1):
            suffixes = _ngram_suffix(ngrams[pending], length)
            [count], (total, distinct, backoff_counts) = (
                self._counts[suffixes],
                self._contexts[suffixes >> 8],
            )
            # Escaping from an unseen context costs no bits.
            numerator = np.where(count > 0, count, np.maximum(distinct, 1))
            probs[pending] *= numerator / np.maximum(total - excluded + distinct, 1)
            pending = pending[count == 0]
            excluded = backoff_counts[count == 0]
        probs[pending] /= 256 - excluded
        return -np.log2(probs)


@dataclass(frozen=True)
class LanguageModel:
    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return code lengths in bits by text (rows) and language (columns), looking up each distinct n-gram once."""
        encoded = pa.array(_extract_ngrams(texts, self.order)).dictionary_encode()
        unique_ngrams = encoded.dictionary.to_numpy()
        indices = encoded.indices.to_numpy().astype(np.intp)
        lengths = np.array([len(text) for text in texts])
        non_empty = lengths > 0
        bits = np.zeros((len(texts), len(self.trees)))
        starts = (np.cumsum(lengths) - lengths)[non_empty]
        for column, tree in enumerate(self.trees.values()):
            bits[non_empty, column] = np.add.reduceat(
                tree.code_lengths(unique_ngrams)[indices], starts
            )
        return bits


class StoredLanguageModel:
    """Equivalent of `LanguageModel` that keeps its counts in shared storage because they do not fit in memory.

    `frequent` caches up to `max_grams` code lengths for the most frequent n-grams. The rest are computed with joins.
    """

    def __init__(self, counts: DataFrame, order: int, max_grams: int):
        self.order = order
        self._spark = counts.sparkSession
        self.languages = sorted(
            lang for (lang,) in counts.select("lang").distinct().collect()
        )
        lengths = range(order + 1, 0, -1)

        def has_length(length: int, key: str = "gram") -> Column:
            return F.shiftright(key, 8 * length) == 1

        backoff_ngram = F.coalesce(
            *(
                F.when(has_length(length), _ngram_suffix(F.col("gram"), length - 1))
                for length in lengths
            )
        )
        backoff_counts = counts.selectExpr("lang", "gram AS shorter", "n AS below")
        with_backoff = counts.withColumn("shorter", backoff_ngram).join(
            backoff_counts, ["lang", "shorter"], "left"
        )
        measures = map(
            F.expr,
            (
                "sum(n) AS total",
                "count(*) AS followers",
                "sum(coalesce(below, 1)) AS below",
            ),
        )
        contexts = with_backoff.groupBy(
            "lang", F.shiftright("gram", 8).alias("context")
        ).agg(*measures)
        tables = {
            "suffix": counts.withColumnRenamed("gram", "suffix"),
            "context": materialize(contexts, "contexts"),
        }

        def get_level(key: str, length: int) -> DataFrame:
            rows = tables[key].filter(has_length(length, key))
            # Keys of at most one byte have low cardinality and would skew a shuffle join.
            return broadcast_if_small(rows) if length <= 1 else rows

        self._levels = [
            (length, get_level("suffix", length), get_level("context", length - 1))
            for length in lengths
        ]
        totals = (
            counts.filter(has_length(order + 1))
            .groupBy("gram")
            .agg(F.sum("n").alias("n"))
        )
        top_ngrams = totals.orderBy(F.desc("n"), "gram").limit(
            max_grams // len(self.languages)
        )
        self.frequent = self._fetch(top_ngrams)

    def gram_bits(self, ngrams: DataFrame) -> DataFrame:
        """Compute per-language `bits` as in `ContextTree.code_lengths`. The input `gram` values must be distinct."""
        rows = ngrams.select("gram", F.explode(F.lit(self.languages)).alias("lang"))
        rows = rows.selectExpr("*", "1D AS chance", "0L AS excluded", "false AS coded")
        prob_sql = "if(n > 0, n, greatest(followers, 1)) / greatest(total - excluded + followers, 1)"
        updates = (
            f"if(coded, chance, chance * ({prob_sql})) AS chance",
            "below AS excluded",
            "coded OR n > 0 AS coded",
        )
        for length, counts, contexts in self._levels:
            suffix = _ngram_suffix(F.col("gram"), length)
            rows = rows.withColumns(
                {"suffix": suffix, "context": F.shiftright(suffix, 8)}
            )
            rows = rows.join(counts, ["lang", "suffix"], "left").join(
                contexts, ["lang", "context"], "left"
            )
            rows = rows.fillna(0, ["n", "total", "followers", "below"]).selectExpr(
                "gram", "lang", *updates
            )
        bits = F.expr("-log2(if(coded, chance, chance / (256 - excluded))) AS bits")
        return rows.groupBy("gram").agg(
            F.sort_array(F.collect_list(F.struct("lang", bits)))["bits"].alias("bits")
        )

    def code_lengths(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return code lengths in bits by text (rows) and language (columns). Driver only, as it runs a Spark job."""
        table = self._fetch(
            self._spark.createDataFrame(
                pa.table({"gram": np.unique(_extract_ngrams(texts, self.order))})
            )
        )
        return np.array(
            [table[_extract_ngrams([text], self.order)].sum(axis=1) for text in texts]
        )

    def _fetch(self, ngrams: DataFrame) -> _SortedLookupTable:
        table = self.gram_bits(ngrams).toArrow().sort_by("gram")
        bits = (
            pc.list_flatten(table["bits"])
            .to_numpy()
            .reshape(len(table), len(self.languages))
        )
        return _SortedLookupTable(table["gram"].to_numpy(), bits.T)


def fit_language_model(
    docs: DataFrame,
    language_col: str = "lang",
    *,
    order: int = 3,
    max_grams: int = 2_000_000,
) -> LanguageModel | StoredLanguageModel:
    """Fit a PPM model with contexts of up to `order` bytes, ignoring empty texts and rows with a null `language_col`.

    Tasks pre-aggregate their counts before the shuffle. Counts are never pruned. `max_grams` only limits what is held
    in memory: a larger model remains a table and computes the same code lengths with joins.
    """
    if not 0 <= order <= 6:
        raise ValueError(
            "a gram must fit into seven bytes, so order must be from 0 to 6"
        )
    limit_arrow_batch_size(docs.sparkSession)
    labelled = docs.select(
        F.col(language_col).cast("string").alias("lang"), encode_utf8().alias("text")
    ).dropna()
    ngrams = labelled.mapInArrow(
        lambda batches: _count_ngrams(batches, order), "lang string, gram long, n long"
    )
    ngrams = ngrams.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    suffixes = F.array(
        *(_ngram_suffix(F.col("gram"), length) for length in range(1, order + 2))
    )
    counts = (
        ngrams.withColumn("gram", F.explode(suffixes))
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    counts = materialize(counts.hint("rebalance"), "grams")

    if counts.count() > max_grams:
        return StoredLanguageModel(counts, order, max_grams)
    table = counts.toArrow()
    trees = {}
    for lang in sorted(table["lang"].unique().to_pylist()):
        lang_counts = table.filter(pc.field("lang") == lang)
        trees[lang] = ContextTree(
            lang_counts["gram"].to_numpy(), lang_counts["n"].to_numpy(), order
        )
    return LanguageModel(order, trees)


def identify_language(
    docs: DataFrame, model: LanguageModel | StoredLanguageModel
) -> DataFrame:
    """Add `lang_pred`, its posterior probability `score`, and `code_bits`, the text's code length in that language.

    If a text is null or has no letters, or the model has no languages, the result is `und` with score 0 and a null code
    length. Ties are broken alphabetically. Existing columns with these three names are overwritten, duplicate rows
    get identical results, and empty input produces empty output. Only a `StoredLanguageModel` requires a shuffle.
    """
    if isinstance(model, StoredLanguageModel):
        return _identify_by_joins(docs, model)
    languages = list(model.trees)

    def identify(texts: list[bytes]) -> Iterator[tuple]:
        for text, bits in zip(texts, model.code_lengths(texts)):
            if languages and _has_letter(text):
                yield languages[bits.argmin()], float(
                    1 / np.exp2(bits.min() - bits).sum()
                ), float(bits.min())
            else:
                yield UNDETERMINED, 0.0, None

    return annotate_documents(
        docs, "lang_pred string, score double, code_bits double", identify
    )


def _has_letter(text: bytes) -> bool:
    return any(map(str.isalpha, text.decode(errors="replace")))


def _identify_by_joins(docs: DataFrame, model: StoredLanguageModel) -> DataFrame:
    """Score each text's frequent n-grams map-side and join only its rare n-grams with the stored counts."""
    frequent = model.frequent
    order = model.order
    languages = model.languages

    def score_frequent_ngrams(texts: list[bytes]) -> Iterator[tuple]:
        for text in texts:
            if _has_letter(text):
                ngrams, counts = np.unique(
                    _extract_ngrams([text], order), return_counts=True
                )
                bits = frequent[ngrams]
                is_rare = ~bits.any(axis=0)
                yield (bits * counts).sum(axis=1), ngrams[is_rare], counts[is_rare]
            else:
                yield None, None, None

    key, bits_col = (unique_column_name(name, docs) for name in ("_digest", "_bits"))
    digest = F.sha2(encode_utf8(), 256)
    keyed = docs.select(digest.alias(key), "text")
    partials = annotate_documents(
        keyed,
        "bits array<double>, gram array<long>, n array<long>",
        score_frequent_ngrams,
    )
    partials = materialize(
        partials.drop("text").filter("bits IS NOT NULL").dropDuplicates([key]), "parts"
    )
    rare_ngrams = partials.select(key, F.inline(F.arrays_zip("gram", "n")))
    rare_bits = materialize(
        model.gram_bits(rare_ngrams.select("gram").distinct()), "rare"
    )
    terms = (
        rare_ngrams.join(rare_bits, "gram")
        .select(key, "n", "bits")
        .union(partials.select(key, F.lit(1), "bits"))
    )
    sums = F.array(
        *(F.sum(F.col("n") * F.col("bits")[i]) for i in range(len(languages)))
    )
    totals = materialize(terms.groupBy(key).agg(sums.alias(bits_col)), "bits")

    bits = F.col(bits_col)
    min_bits = F.array_min(bits_col)
    normalizer = F.aggregate(
        bits, F.lit(0.0), lambda acc, length: acc + F.pow(2.0, min_bits - length)
    )
    best_lang = F.get(
        F.lit(languages), F.array_position(bits, min_bits).cast("int") - 1
    )
    prediction = {
        "lang_pred": F.coalesce(best_lang, F.lit(UNDETERMINED)),
        "score": F.coalesce(1 / normalizer, F.lit(0.0)),
    }
    joined = docs.join(broadcast_if_small(totals), digest == F.col(key), "left")
    return joined.withColumns({**prediction, "code_bits": min_bits}).drop(key, bits_col)


def _count_ngrams(
    batches: Iterable[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    buffers, n_buffered = defaultdict(list), 0

    def flush() -> Iterator[pa.RecordBatch]:
        while buffers:
            lang, partials = buffers.popitem()
            totals = (
                pa.Table.from_batches(partials)
                .group_by("gram", use_threads=False)
                .aggregate([("n", "sum")])
            )
            lang_array = pa.repeat(pa.scalar(lang), len(totals))
            yield from pa.table(
                {"lang": lang_array, "gram": totals["gram"], "n": totals["n_sum"]}
            ).to_batches()

    for batch in batches:
        for lang in batch["lang"].unique().to_pylist():
            for texts in chunk_texts(
                batch["text"].filter(pc.equal(batch["lang"], lang))
            ):
                ngrams, counts = np.unique(
                    _extract_ngrams(texts, order), return_counts=True
                )
                buffers[lang].append(pa.record_batch({"gram": ngrams, "n": counts}))
                n_buffered += len(ngrams)
                if n_buffered > _GRAMS_PER_FLUSH:
                    yield from flush()
                    n_buffered = 0
    yield from flush()
