"""Bulk-register candidate schemas, with the same result as registering them one at a time.

Each distinct schema text is validated once, in parallel. Only deciding which candidates become versions is sequential,
and only within a subject. For skewed subjects, the sequential pass starts with just the first occurrence of each
schema. Duplicates are then checked in parallel against the version that was current at their position in the
sequence, and any that would have been registered are added for another pass.
"""

import hashlib
import json
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.errors import SchemaError
from millrace.functions.avro_schema import AvroType, parse_schema
from millrace.limits import SPLIT_ROWS, get_shuffle_partitions
from millrace.operators.joins import lookup_join
from millrace.operators.ordered import as_of_join, with_row_number, last_non_null, total
from millrace.sources.storage import materialize

_SCHEMA_KEY = ("subject", "digest")
_CANDIDATE_KEY = (*_SCHEMA_KEY, "candidate_seq")
_VERSIONS_SCHEMA = "subject string, digest binary, candidate_seq long, schema_id long, schema_version int"


class RegistrationResult(NamedTuple):
    outcomes: DataFrame
    registry: DataFrame


def register_candidates(
    candidates: DataFrame, schema_versions: DataFrame
) -> RegistrationResult:
    """Return each candidate's outcome and the updated registry. New versions get the lowest unused positive ids.

    A candidate is "invalid" if it fails to parse, "known" if it equals a version of its subject as a JSON value,
    "incompatible" if it cannot read data written with the subject's latest version, and "registered" otherwise.
    """
    combined = candidates.unionByName(schema_versions, allowMissingColumns=True)
    hashed = combined.withColumn("text_hash", F.sha2("schema_json", 256))
    deduped = hashed.dropDuplicates(["text_hash"]).repartition(
        get_shuffle_partitions(candidates.sparkSession)
    )
    texts = materialize(
        deduped.select(
            "text_hash", "schema_json", _digest_if_valid("schema_json").alias("digest")
        )
    )
    entries = lookup_join(hashed, texts.drop("schema_json"), ["text_hash"], "left")
    entries = materialize(
        entries.select(*_CANDIDATE_KEY, "schema_id", "schema_version")
    )
    candidate_keys = entries.where(F.col("candidate_seq").isNotNull()).select(
        *_CANDIDATE_KEY
    )

    history = entries.where(F.col("candidate_seq").isNull())
    schemas = texts.groupBy("digest").agg(F.first("schema_json").alias("schema_json"))
    versions = materialize(
        _assign_schema_ids(
            _resolve_versions(history, candidate_keys.dropna(subset="digest"), schemas)
        )
    )

    first_version = F.min(
        F.struct("schema_version", "schema_id", F.col("candidate_seq").alias("since"))
    ).alias("match")
    matched = lookup_join(
        candidate_keys,
        versions.groupBy(*_SCHEMA_KEY).agg(first_version),
        _SCHEMA_KEY,
        "left",
    )
    in_registry = F.col("match").isNotNull() & F.coalesce(
        F.col("match.since") <= F.col("candidate_seq"), F.lit(True)
    )
    outcome = (
        F.when(F.col("digest").isNull(), "invalid")
        .when(~in_registry, "incompatible")
        .when(F.col("match.since") == F.col("candidate_seq"), "registered")
        .otherwise("known")
    )
    version_cols = [
        F.when(in_registry, F.col("match")[name]).alias(name)
        for name in ("schema_version", "schema_id")
    ]
    added = versions.join(candidates, ["subject", "candidate_seq"]).select(
        *schema_versions.columns
    )
    return RegistrationResult(
        matched.select(
            "candidate_seq", "subject", outcome.alias("outcome"), *version_cols
        ),
        schema_versions.union(added),
    )


def _resolve_versions(
    history: DataFrame, candidates: DataFrame, schemas: DataFrame
) -> DataFrame:
    hot_keys = (
        candidates.groupBy("subject")
        .count()
        .where(F.col("count") > SPLIT_ROWS.of(candidates.sparkSession))
    )
    if hot_keys.isEmpty():
        return _register_sequentially(history, candidates, schemas)
    skewed = lookup_join(candidates, hot_keys, ["subject"], "semi")
    first_seq = F.min("candidate_seq").alias("candidate_seq")
    selected = lookup_join(candidates, hot_keys, ["subject"], "anti").unionByName(
        skewed.groupBy(*_SCHEMA_KEY).agg(first_seq)
    )
    while True:
        selected = materialize(selected)
        versions = _register_sequentially(history, selected, schemas)
        missed_candidates = materialize(
            _find_compatible_candidates(skewed, versions, schemas)
        )
        if missed_candidates.isEmpty():
            return versions
        selected = selected.unionByName(missed_candidates)


def _register_sequentially(
    history: DataFrame, candidates: DataFrame, schemas: DataFrame
) -> DataFrame:
    """Return the existing and newly registered versions. Each task holds one subject's digests in memory at a time."""

    def assign_versions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subject = None
        known_digests = set()
        latest_version = 0
        latest_schema = None
        for batch in batches:
            version_numbers = []
            for row in batch.to_pylist():
                if row["subject"] != subject:
                    subject = row["subject"]
                    known_digests = set()
                    latest_version = 0
                    latest_schema = None
                version = row["schema_version"]
                is_known = row["digest"] in known_digests
                schema = (
                    None
                    if version is None and is_known
                    else _try_parse_schema(row["schema_json"])
                )
                if (
                    version is None
                    and schema
                    and (
                        not known_digests
                        or (latest_schema and schema.reads(latest_schema))
                    )
                ):
                    version = latest_version + 1
                if version is not None:
                    latest_version, latest_schema = version, schema
                    known_digests.add(row["digest"])
                version_numbers.append(version)
            versions = pa.array(version_numbers, pa.int32())
            projected = batch.select([*_CANDIDATE_KEY, "schema_id"])
            yield projected.append_column("schema_version", versions).filter(
                versions.is_valid()
            )

    entries = lookup_join(
        history.unionByName(candidates, allowMissingColumns=True),
        schemas,
        ["digest"],
        "left",
    )
    by_subject = entries.repartition(
        get_shuffle_partitions(candidates.sparkSession), "subject"
    )
    sorted_entries = by_subject.sortWithinPartitions(
        "subject", "candidate_seq", "schema_version"
    )
    return materialize(sorted_entries.mapInArrow(assign_versions, _VERSIONS_SCHEMA))


def _find_compatible_candidates(
    candidates: DataFrame, versions: DataFrame, schemas: DataFrame
) -> DataFrame:
    """Find candidates that, when submitted, were unregistered but backward compatible with the current version."""

    @F.arrow_udf("boolean")
    def can_read(readers: pa.Array, writers: pa.Array) -> pa.Array:
        pairs = zip(
            map(_try_parse_schema, readers.to_pylist()),
            map(_try_parse_schema, writers.to_pylist()),
            strict=True,
        )
        return pa.array([reader.reads(writer) for reader, writer in pairs], pa.bool_())

    changes = versions.groupBy("subject", "candidate_seq").agg(
        F.max_by("digest", "schema_version").alias("newest")
    )
    joined = as_of_join(
        candidates,
        changes,
        ["subject"],
        "candidate_seq",
        inclusive=False,
        current=last_non_null("newest"),
    )
    first_attempts = joined.groupBy(*_SCHEMA_KEY, "current").agg(
        F.min("candidate_seq").alias("candidate_seq")
    )
    registered = versions.select(
        *_SCHEMA_KEY,
        F.col("candidate_seq").alias("since"),
        F.lit(True).alias("is_version"),
    )
    unregistered = first_attempts.join(registered, list(_SCHEMA_KEY), "left").where(
        "is_version IS NULL OR since > candidate_seq"
    )
    schema_pairs = lookup_join(
        lookup_join(materialize(unregistered), schemas, ["digest"]),
        schemas.toDF("current", "written"),
        ["current"],
    )
    return (
        materialize(schema_pairs)
        .where(can_read("schema_json", "written"))
        .select(*_CANDIDATE_KEY)
    )


def _assign_schema_ids(versions: DataFrame) -> DataFrame:
    """Assign the lowest unused positive ids to new versions.

    The nth unused id is n plus the number of used ids that have fewer than n unused ids below them.
    """
    single_group = versions.withColumn("registry", F.lit(0))
    is_new = F.col("candidate_seq").isNotNull()
    used_ids = with_row_number(
        single_group.where(F.col("schema_id") > 0),
        ["registry"],
        ["schema_id"],
        "rank",
        start=1,
    )
    gaps = used_ids.select(
        "registry",
        (F.col("schema_id") - F.col("rank")).alias("nth"),
        F.lit(1).alias("taken"),
    )
    added = with_row_number(
        single_group.where(is_new), ["registry"], ["candidate_seq"], "nth", start=1
    )
    added = as_of_join(
        added, gaps, ["registry"], "nth", inclusive=False, passed=total("taken")
    )
    added = added.withColumn("schema_id", F.col("nth") + F.zeroifnull("passed"))
    return versions.where(~is_new).union(added.select(*versions.columns))


def _digest_if_valid(schema_col: str) -> Column:
    """Hash the normalized schema JSON, so equal JSON values share a digest. Return null for invalid schemas."""

    def normalize_number(literal: str) -> float | int:
        return int(value) if (value := float(literal)).is_integer() else value

    def hash_schema(schema_json: str) -> bytes:
        return hashlib.sha256(
            json.dumps(
                json.loads(schema_json, parse_float=normalize_number), sort_keys=True
            ).encode()
        ).digest()

    @F.arrow_udf("binary")
    def hash_schemas(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                hash_schema(text) if _try_parse_schema(text) else None
                for text in texts.to_pylist()
            ],
            pa.binary(),
        )

    return hash_schemas(schema_col)


def _try_parse_schema(schema_json: str | None) -> AvroType | None:
    try:
        return parse_schema(schema_json)
    except SchemaError:
        return None
