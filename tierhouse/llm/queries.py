"""Queries that run each corpus operator on a directory's full `documents` table and return one row per document."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.functions.columns import alias_columns
from tierhouse.llm.decontamination import flag_contamination
from tierhouse.llm.frames import join_skewed_lookup, encode_utf8
from tierhouse.llm.language_id import fit_language_model, identify_language
from tierhouse.llm.license_scan import FAMILY_NAMES, scan_licenses
from tierhouse.llm.mixing import (
    mix_sources,
    plan_mix,
    compute_source_sizes,
    with_round_robin_weights,
    word_count,
)
from tierhouse.llm.quality_rules import judge_quality
from tierhouse.llm.rule_ensemble import fit_rule_ensemble, score_quality
from tierhouse.llm.secret_scan import PATTERNS, scan_secrets
from tierhouse.llm.sharding import row_size, shard_corpus
from tierhouse.llm.simhash import find_near_duplicate_groups
from tierhouse.llm.toxicity import fit_toxicity, score_toxicity
from tierhouse.session import materialize, repartition_if_few_files
from tierhouse.sources.tables import load

NUM_SHARDS = 24
SIMHASH_PARAMS = {"shingle_words": 3, "max_distance": 3}
CONTAINMENT_PARAMS = {"shingle_words": 5, "threshold": 0.8}
SOURCE_WEIGHTS = (3, 1, 2)
TOKEN_BUDGET = 1.5
MAX_REPEATS = 2

LABEL_SCHEMA = "doc_id bigint, quality int, toxic int"


def plan_standard_mix(sources: DataFrame) -> DataFrame:
    """Plan a mix with round-robin weights 3, 1, 2, a budget of 150% of all words and at most two copies of each row."""
    return plan_mix(
        with_round_robin_weights(sources, SOURCE_WEIGHTS), TOKEN_BUDGET, MAX_REPEATS
    )


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_few_files(load(spark, data_dir, "documents"))


def _load_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(LABEL_SCHEMA).parquet(f"{data_dir}/labels.parquet")


def _in_fold(fold: int, n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write 24 shards of roughly equal byte size and read back each document's shard and slot."""
    sharded = shard_corpus(load(spark, data_dir, "documents"), NUM_SHARDS)
    report_cols = alias_columns(
        size=row_size(), text_crc32=F.crc32(encode_utf8()), law=F.lit("bytes")
    )
    return sharded.select(
        "doc_id",
        *report_cols,
        "shard",
        "slot",
        *alias_columns(grown_shard="cast(NULL AS int)"),
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where each document mentions a licence family, and all licences whose templates it matches."""
    all_matches = F.col("licenses")
    families = [template.name for template in FAMILY_NAMES]
    family_matches = F.filter(
        all_matches, lambda match: match["template"].isin(families)
    )

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    report_cols = alias_columns(
        n_base=F.size(family_matches).cast("long"),
        first_word=F.array_min(family_matches["first_word"]),
        last_word=F.array_max(family_matches["first_word"]),
        base_labels=format_labels(family_matches),
        labels=format_labels(all_matches),
        score=F.coalesce(F.array_max(all_matches["confidence"]), F.lit(0.0)),
    )
    return scan_licenses(_load_documents(spark, data_dir)).select(
        "doc_id", "n_words", *report_cols
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality using a rule ensemble trained with one of four folds held out."""
    docs = _load_documents(spark, data_dir)
    held_out = _in_fold(2, 4)
    scored = score_quality(
        docs,
        fit_rule_ensemble(
            docs, _load_labels(spark, data_dir).filter(~held_out), "quality"
        ),
    )
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        *alias_columns(predicted="int(score >= 0.7D)"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document passes the rule cascade, with the counts behind its two basic rules."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    evaluated = judge_quality(_load_documents(spark, data_dir), report=count_cols)
    base_failed = alias_columns(
        base_failed="n_words < 50 OR 100 * n_repeat_words > 50 * n_words"
    )
    return evaluated.select("doc_id", *count_cols, *base_failed, "kept")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least 80% of the five-word shingles of a benchmark item."""
    flagged = flag_contamination(
        _load_documents(spark, data_dir),
        load(spark, data_dir, "benchmark"),
        **CONTAINMENT_PARAMS,
    )
    return flagged.select(
        "doc_id",
        "contaminated",
        "n_items",
        *alias_columns(containment="coalesce(containment, 0D)"),
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets: counts and a hash of pattern matches, and all spans including confirmed ones."""
    secrets = F.col("secrets")

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings,
            lambda secret: F.concat_ws(
                ":", secret["kind"], secret["start"], secret["end"]
            ),
        )
        return F.array_join(spans, ",")

    def count_secrets(kind: str) -> Column:
        return (
            F.size(F.filter(secrets, lambda secret: secret["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    pattern_matches = F.filter(secrets, lambda secret: ~secret["confirmed"])
    report_cols = alias_columns(
        base_sha256=F.sha2(format_spans(pattern_matches), 256),
        spans=format_spans(secrets),
    )
    return scan_secrets(_load_documents(spark, data_dir)).select(
        "doc_id", *map(count_secrets, PATTERNS), *report_cols
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity from its nearest labelled neighbours, with one of five folds held out."""
    docs = _load_documents(spark, data_dir)
    held_out = _in_fold(0, 5)
    scored = score_toxicity(
        docs,
        fit_toxicity(docs, _load_labels(spark, data_dir).filter(~held_out), "toxic"),
    )
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        *alias_columns(predicted="int(score >= 0.5D)"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using compression models trained with one of four folds held out."""
    docs = _load_documents(spark, data_dir)
    held_out = _in_fold(2, 4)
    predictions = identify_language(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "code_bits"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        _load_documents(spark, data_dir), **SIMHASH_PARAMS
    )
    return groups.select(
        "doc_id",
        *alias_columns(fingerprint="lower(lpad(hex(fingerprint), 16, '0'))"),
        "component_id",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the standard mix, with its source's size and target.

    Rows get a surrogate key when materialized, so those with null or duplicate ids are still counted separately.
    """
    derived_cols = alias_columns(size=word_count(), row=F.monotonically_increasing_id())
    doc_sizes = materialize(
        _load_documents(spark, data_dir).select("doc_id", "source", *derived_cols),
        "sizes",
    )
    plan = plan_standard_mix(compute_source_sizes(doc_sizes, "size"))
    sampled_sizes = (
        mix_sources(doc_sizes, plan).groupBy("row").agg(F.sum("size").alias("taken"))
    )
    report = join_skewed_lookup(doc_sizes, plan, "source", "n_docs").join(
        sampled_sizes, "row", "left"
    )
    return report.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        *alias_columns(taken="coalesce(taken, 0)"),
    )
