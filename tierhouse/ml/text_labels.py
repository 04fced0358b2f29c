"""Train text classifiers on hand-labelled examples."""

from collections.abc import Callable, Sequence

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, NGram
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.session import repartition_if_few_files

VECTOR_COLUMN = "_text_vector"
NUM_HASH_FEATURES = 2**15


def with_text_vector(df: DataFrame, text: str) -> DataFrame:
    """Add a feature vector of the unigrams and bigrams in the full text, ignoring case and numbers.

    Feature hashing avoids building a vocabulary. Features are binary rather than counts, so a pasted thread does not
    outweigh a short note.
    """
    # Uppercasing first also case-folds letters such as sharp s (U+00DF), whose uppercase form is two letters.
    tokens = F.regexp_extract_all(F.lower(F.upper(text)), F.lit(r"\p{L}+"), 0)
    bigrams_df = NGram(n=2, inputCol="_words", outputCol="_pairs").transform(
        repartition_if_few_files(df).withColumn("_words", tokens)
    )
    hashing_tf = HashingTF(
        inputCol="_terms",
        outputCol=VECTOR_COLUMN,
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
    )
    return hashing_tf.transform(
        bigrams_df.withColumn("_terms", F.concat("_words", "_pairs"))
    ).select(*df.columns, VECTOR_COLUMN)


def fit_text_classifier(
    examples_df: DataFrame, label_col: str, output_col: str, classes: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Fit naive Bayes in one pass and return a transform that adds `output_col`. `classes` lists the observed labels."""
    if len(classes) == 1:
        return lambda df: df.withColumn(output_col, F.lit(classes[0]))
    class_array = F.lit(list(classes))
    estimator = NaiveBayes(
        featuresCol=VECTOR_COLUMN,
        labelCol="_class",
        predictionCol=output_col,
        smoothing=0.1,
    )
    estimator.setRawPredictionCol("").setProbabilityCol("")
    model = estimator.fit(
        examples_df.withColumn(
            "_class", F.array_position(class_array, F.col(label_col)) - 1
        )
    )
    return lambda df: model.transform(df).withColumn(
        output_col, F.get(class_array, F.col(output_col).cast("int"))
    )
