"""The root directory for a job's tables, streaming checkpoints and models."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tierhouse.functions.dates import utc_now
from tierhouse.session import run_in_parallel, new_scratch_path
from tierhouse.storage.folder import Folder
from tierhouse.storage.layout import cluster_rows
from tierhouse.storage.table import Table


class Lake:
    """A job's storage root. Rerunning a job with the same root resumes where the last run stopped.

    By default, streams into the lake process the available data and stop. If `every` is a trigger interval such as
    "30 seconds", they instead poll for new files at that interval until they are stopped.
    """

    def __init__(self, spark: SparkSession, root: str, every: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.every = every

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in the cluster's shared scratch directory for a one-off run."""
        return cls(spark, new_scratch_path(spark, "lake"))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str) -> Table:
        return Table(self.spark, self.path(name))

    def read(self, name: str) -> DataFrame:
        """Read a table's current state, whether it is versioned or written by Spark's streaming file sink."""
        return (
            self.spark.read.parquet(self.path(name))
            if self._is_file_sink(name)
            else self.table(name).read()
        )

    def publish(
        self,
        name: str,
        df: DataFrame,
        cluster_by: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite a table and read it back, so that downstream steps scan files instead of recomputing `df`."""
        return self.table(name).overwrite(
            cluster_rows(df, [*partition_by, *cluster_by]), partition_by=partition_by
        )

    def publish_all(self, **tables: DataFrame) -> list[DataFrame]:
        """Publish independent tables in parallel and return them in the order given."""
        return run_in_parallel(
            self.spark,
            *(partial(self.publish, name, df) for name, df in tables.items()),
        )

    def log(self, name: str, entries_df: DataFrame) -> None:
        """Append rows to an audit table with a `logged_at` timestamp."""
        self.table(name).append(entries_df.withColumn("logged_at", utc_now()))

    def register_views(self) -> list[str]:
        """Register each table's latest version as a temporary view of the same name. Return the view names."""
        dir_names = Folder(self.spark, self.root).names("*")
        table_names = [
            name
            for name in dir_names
            if self.table(name).exists() or self._is_file_sink(name)
        ]
        for name in table_names:
            self.read(name).createOrReplaceTempView(name)
        return table_names

    def _is_file_sink(self, name: str) -> bool:
        folder = Folder(self.spark, self.path(name))
        return folder.has("_spark_metadata") and bool(folder.names("[^_]*"))


def published(name: str, df: DataFrame) -> DataFrame:
    """Materialise `df` as a table in a new scratch lake and read it back."""
    return Lake.scratch(df.sparkSession).publish(name, df)
