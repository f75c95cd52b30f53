"""Write valid and quarantined rows to separate partitions of the same batch."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.decoding import PASSED, QUARANTINED, apply_error_policy
from millrace.sources.batch_table import write_next_batch
from millrace.sources.storage import Folder


class QuarantineResult(NamedTuple):
    passed: DataFrame
    quarantined: DataFrame


def write_with_quarantine(decoded_df: DataFrame, folder: Folder) -> QuarantineResult:
    """Split rows by ``fault`` in a single scan and commit, so each row is written to exactly one output."""
    batch_df = write_next_batch(
        apply_error_policy(decoded_df, "quarantine"), folder, ["outcome"]
    )
    return QuarantineResult(
        *[
            batch_df.where(F.col("outcome") == outcome).drop("outcome")
            for outcome in (PASSED, QUARANTINED)
        ]
    )
