"""Export and catalog queries over a directory of source tables."""

from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tierhouse.operators.aggregates import summarize
from tierhouse.operators.schema import with_literal_columns, union_all
from tierhouse.session import run_in_parallel, new_scratch_path
from tierhouse.sources.files import Feed, write_files
from tierhouse.sources.tables import load
from tierhouse.storage.catalog_tables import get_catalog_statistics, publish_to_catalog
from tierhouse.storage.lake import Lake

STAR_DATABASE = "tierhouse_star"
STAR_TABLES = ("core_txns", "bank_customers", "merchants")
SAVE_MODES = ("overwrite", "overwrite", "append", "ignore", "errorifexists")


def _export_with_all_save_modes(rows: DataFrame, file_format: str) -> DataFrame:
    landing_dir = new_scratch_path(rows.sparkSession, "landing")
    for mode in SAVE_MODES:
        try:
            write_files(rows, landing_dir, file_format, mode=mode)
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_ALREADY_EXISTS":
                raise
    exported = Feed(
        rows.sparkSession, landing_dir, rows.schema, file_format, line_breaks=True
    )
    return with_literal_columns(exported.read(), file_format=file_format)


def landing_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export CRM notes to Parquet and CSV with each save mode in turn, then read them back and count the copies."""
    notes = load(spark, data_dir, "crm_notes")
    value_columns = ["customer_id", "interaction_date", "note_text"]
    exports = run_in_parallel(
        spark,
        *(
            partial(_export_with_all_save_modes, notes, fmt)
            for fmt in ("parquet", "csv")
        )
    )
    counts = summarize(
        union_all(exports),
        ["file_format", "interaction_id", *value_columns],
        copies="count(*)",
    )
    return counts.select("file_format", "interaction_id", "copies", *value_columns)


def catalog_table_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the transactions and their two dimensions to the catalog and return the optimizer's column statistics."""
    publish = partial(publish_to_catalog, Lake.scratch(spark), STAR_DATABASE)
    tasks = [
        partial(publish, name, load(spark, data_dir, name)) for name in STAR_TABLES
    ]
    return get_catalog_statistics(
        spark, dict(zip(STAR_TABLES, run_in_parallel(spark, *tasks)))
    )
