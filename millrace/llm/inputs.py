"""Loaders for the corpus tables (``<table>.parquet`` in a data directory) and the tokenizer used by the built-in jobs."""

import os

from pyspark.sql import DataFrame, SparkSession

from millrace.errors import SettingsError
from millrace.llm.byte_pairs import Vocabulary, load_vocabulary
from millrace.operators.sizing import estimated_bytes
from millrace.sources.tables import Tables

TOKENIZER_FILE = "byte_bpe_50k.json"

_MIN_REPARTITION_BYTES = 1 << 20
_MIN_SPLIT_BYTES = 4 << 20


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(Tables(spark, data_dir).path(table_name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning it if it is over 1 MiB but too small to split across all cores."""
    docs = read_table(spark, data_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    return (
        docs.repartition(parallelism)
        if _MIN_REPARTITION_BYTES
        < estimated_bytes(docs)
        < parallelism * _MIN_SPLIT_BYTES
        else docs
    )


def load_default_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load ``TOKENIZER_FILE`` from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise SettingsError(
            f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}"
        )
    return load_vocabulary(os.path.join(tokenizer_dir, TOKENIZER_FILE))
