"""Readers for the input tables. Each table is a Parquet file or folder named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.schemas import TABLES
from millrace.sources.registry import SchemaRegistry
from millrace.sources.storage import Folder, create_stream_reader


class Tables:
    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def folder(self, name: str) -> Folder:
        return Folder(self.spark, self.path(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLES[name]).parquet(self.path(name))

    def read_or_empty(self, name: str) -> DataFrame:
        """Like :meth:`read`, but return an empty DataFrame if the table does not exist."""
        return self.folder(name).read_parquet(TABLES[name])

    def stream(self, name: str) -> DataFrame:
        # The file stream source only accepts a single file if its path is a glob pattern.
        return (
            create_stream_reader(self.spark)
            .schema(TABLES[name])
            .parquet(f"{self.data_dir}/{{{name}.parquet}}")
        )

    def log(self, *topics: str) -> DataFrame:
        """Read the stored messages for ``topics``, or for all topics if none are given."""
        return filter_by_topics(self.read("topic_log"), *topics)

    def subscribe(self, *topics: str) -> DataFrame:
        """Like :meth:`log`, but stream the messages with no ordering guarantee. Use ``LogTable`` for offset order."""
        return filter_by_topics(self.stream("topic_log"), *topics)

    def registry(self) -> SchemaRegistry:
        return SchemaRegistry.from_table(self.read("schema_versions"))


def filter_by_topics(log_df: DataFrame, *topics: str) -> DataFrame:
    return log_df.where(F.col("topic").isin(*topics)) if topics else log_df
