"""Mix sources to target weights by upsampling and downsampling documents, using only DataFrame functions.

Tokens are summed per source and each source gets a share of the token budget. That share divided by the source's size
is its sampling rate. A document is emitted floor(rate) times, plus once more if a hash of its id falls below the
fractional part of the rate.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.columns import Expr, column, unique_column_name
from tierhouse.functions.draws import RandomDraws
from tierhouse.llm.frames import join_skewed_lookup
from tierhouse.operators.windows import with_global_row_number
from tierhouse.session import materialize


def word_count(text: str = "text") -> Column:
    """Count the words separated by ASCII whitespace. Returns 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def compute_source_sizes(docs: DataFrame, tokens: Expr | None = None) -> DataFrame:
    """Materialize `source_size` and `n_docs` for each `source`, including null. `tokens` defaults to the word count."""
    size = F.coalesce(
        F.sum(word_count() if tokens is None else column(tokens)), F.lit(0)
    )
    return materialize(
        docs.groupBy("source").agg(
            size.alias("source_size"), F.count("*").alias("n_docs")
        ),
        "sources",
    )


def with_round_robin_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign `weights` round-robin to the sources, ordered by code point with nulls last."""
    numbered = with_global_row_number(sources, ["source IS NULL", "source"], "turn")
    index = ((F.col("turn") - 1) % len(weights)).cast("int")
    return numbered.withColumn(
        "weight", F.get(F.lit([float(weight) for weight in weights]), index)
    ).drop("turn")


def plan_mix(
    sources: DataFrame, budget: float = 1.0, max_repeats: float = 4.0
) -> DataFrame:
    """Materialize `sources` and add each source's `target` token count and sampling `rate`.

    `sources` is the output of `compute_source_sizes` plus a `weight` column. `budget` times the total token count is
    allocated by weight. Each target is capped at `max_repeats` times its source's size; the excess is redistributed
    until no target exceeds its cap, and is left unused if all sources are capped. A source with no tokens, or with a
    null or non-positive weight, gets a target and rate of 0. Only totals are collected to the driver, regardless of the
    number of sources.
    """
    if budget < 0 or max_repeats < 0:
        raise ValueError("the budget and the most repeats must not be negative")
    sources = materialize(
        sources.withColumn("weight", F.greatest("weight", F.lit(0.0))), "weights"
    )
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_repeats)
    tokens_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = tokens_per_weight * weight >= cap
        sums = (
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
            F.count_if(is_capped),
        )
        total_tokens, capped_tokens, uncapped_weight, n_capped = sources.agg(
            *sums
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            break
        tokens_per_weight = max(
            tokens_per_weight,
            (budget * total_tokens - (capped_tokens or 0.0)) / uncapped_weight,
        )
        prev_n_capped = n_capped
    target = F.least(tokens_per_weight * weight, cap)
    return sources.withColumns(
        {
            "target": target,
            "rate": F.coalesce(F.try_divide(target, "source_size"), F.lit(0.0)),
        }
    )


def mix_sources(docs: DataFrame, plan: DataFrame, seed: int = 42) -> DataFrame:
    """Resample rows at their source's `rate` in `plan`. Sources missing from the plan are dropped.

    The draw for the extra copy depends only on `doc_id` and `seed`, so it is deterministic across reruns and task
    retries, and rows with the same id (including null) share one draw. A null source is treated like any other. Empty,
    null and long texts are sampled like the rest of their source. No column is added or replaced, and empty input gives
    empty output.
    """
    rate_col, count_col, copy_col = (
        unique_column_name(name, docs) for name in ("_rate", "_n_docs", "_copy")
    )
    rates = plan.select(
        "source", F.col("rate").alias(rate_col), F.col("n_docs").alias(count_col)
    )
    has_extra_copy = RandomDraws("doc_id", seed=seed).fraction("extra copy") < F.col(
        rate_col
    ) - F.floor(rate_col)
    n_copies = (F.floor(rate_col) + has_extra_copy.cast("int")).cast("int")
    docs_with_rates = join_skewed_lookup(docs, rates, "source", count_col)
    return docs_with_rates.withColumn(
        copy_col, F.explode(F.array_repeat(F.lit(True), n_copies))
    ).drop(rate_col, copy_col)
