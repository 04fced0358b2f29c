"""Idempotent bulk loading of a directory of files into a table: each file is loaded once across runs."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.operators.aggregates import summarize
from tierhouse.operators.joins import semi_join
from tierhouse.operators.schema import with_literal_columns
from tierhouse.session import run_in_parallel
from tierhouse.sources.files import Feed
from tierhouse.storage.lake import Lake
from tierhouse.storage.table import BatchId
from tierhouse.streaming.runner import run_foreach_batch

_FILE_SCHEMA = (
    "path string, bytes bigint, file_time timestamp, row_count bigint, load_run int"
)


@dataclass(frozen=True)
class BulkLoader:
    """Loads files from `feed` into the table `name`, applying `prepare` and tagging each row with its `load_run`.

    The file stream's checkpoint tracks processed files. `<name>_files` records each non-empty loaded file, and
    `<name>_runs` records each completed run. The next run resumes an interrupted one under the same run number.
    """

    lake: Lake
    name: str
    feed: Feed
    prepare: Callable[[DataFrame], DataFrame]

    def run(self, *, force: bool = False) -> int:
        """Load new files and, with `force`, reload previously loaded ones. Return the number of files loaded."""
        runs_table = self.lake.table(f"{self.name}_runs")
        files_table = self.lake.table(f"{self.name}_files").create(_FILE_SCHEMA)
        feed = replace(
            self.feed, options={"recursiveFileLookup": "true", **self.feed.options}
        )
        run_number = runs_table.latest().number + 1

        def transform(df: DataFrame) -> DataFrame:
            return self.prepare(df.drop("_file")).withColumn(
                "load_run", F.lit(run_number)
            )

        target_table = self.lake.table(self.name).create(
            transform(feed.stream()).schema
        )

        def load_batch(batch_df: DataFrame, batch: BatchId) -> None:
            file_stats_df = summarize(batch_df, ["_file"], row_count="count(*)").select(
                "_file.*", "row_count"
            )
            run_in_parallel(
                self.lake.spark,
                lambda: target_table.append(transform(batch_df), batch=batch),
                lambda: files_table.append(
                    with_literal_columns(file_stats_df, load_run=run_number),
                    batch=batch,
                ),
            )

        run_foreach_batch(
            _with_file_metadata(feed.stream()), self.lake, self.name, load_batch
        )
        if force:
            loaded_paths_df = (
                files_table.read()
                .filter(F.col("load_run") < run_number)
                .select(F.col("path").alias("_path"))
            )
            source_df = _with_file_metadata(feed.read()).withColumn(
                "_path", F.col("_file.path")
            )
            load_batch(
                semi_join(source_df, loaded_paths_df, ["_path"]).drop("_path"),
                BatchId("forced reload", run_number),
            )
        run_stats_df = summarize(
            files_table.read().filter(F.col("load_run") == run_number),
            files="count(*)",
            row_count="sum(row_count)",
        )
        self.lake.log(
            f"{self.name}_runs", with_literal_columns(run_stats_df, load_run=run_number)
        )
        return run_stats_df.first().files

    def rows(self) -> DataFrame:
        return self.lake.read(self.name)


def _with_file_metadata(df: DataFrame) -> DataFrame:
    fields = "_metadata.file_path AS path, _metadata.file_size AS bytes, _metadata.file_modification_time AS file_time"
    return df.withColumn("_file", F.expr(f"struct({fields})"))
