"""Extractive text summarization from ranked sentences."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierhouse.functions.text import truncate_words, word_count
from tierhouse.operators.aggregates import get_top_n_per_group


def concat_top_sentences(
    sentences_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    max_words: int,
    output_col: str,
) -> DataFrame:
    """Concatenate each key's `sentence` values in rank order, skipping any that would take the total over `max_words`.

    Only a first sentence that exceeds the limit on its own is truncated. For each sentence length, candidates are
    pruned to the top-ranked ones that could fit together, which bounds the rows shuffled per key without affecting
    the result.
    """
    sort_cols = [*order_by, F.col("sentence")]
    word_counts_df = sentences_df.withColumn(
        "_words",
        F.least(F.greatest(word_count("sentence"), F.lit(1)), F.lit(max_words)),
    )
    pruned_df = get_top_n_per_group(
        word_counts_df, [*keys, "_words"], sort_cols, max_words, "_peer"
    ).filter(f"_peer * _words <= {max_words}")
    ranked_df = pruned_df.withColumn(
        "_rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*sort_cols))
    )
    sorted_sentences = F.sort_array(
        F.collect_list(
            F.struct("_rank", truncate_words("sentence", max_words).alias("sentence"))
        )
    )

    def append_if_fits(acc: Column, sentence: Column) -> Column:
        total_words = acc["words"] + word_count(sentence)
        next_acc = F.struct(
            F.concat_ws(" ", acc["text"], sentence).alias("text"),
            total_words.alias("words"),
        )
        return F.when(total_words <= max_words, next_acc).otherwise(acc)

    initial_acc = F.expr("named_struct('text', string(NULL), 'words', 0)")
    return ranked_df.groupBy(*keys).agg(
        F.aggregate(sorted_sentences["sentence"], initial_acc, append_if_fits)[
            "text"
        ].alias(output_col)
    )
