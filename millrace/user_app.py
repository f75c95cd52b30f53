"""Entry point for the user application, which runs in producer or consumer mode."""

import tomllib
from dataclasses import MISSING, dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.errors import SettingsError
from millrace.operators.partitions import configured_partitions
from millrace.producers import produce_users
from millrace.schemas import PARTITION
from millrace.sources.registry import SchemaRegistry
from millrace.sources.storage import Folder
from millrace.sources.topic_log import TopicLog
from millrace.streaming.consumers import UserConsumer

MODES = ("producer", "consumer")


@dataclass(frozen=True)
class Settings:
    """Application settings loaded from a TOML file. ``registry`` is the path to a ``schema_versions`` table.

    ``schema_version`` selects the version of the topic's schema used by the producer (default: the current version).
    """

    log: str
    registry: str
    topic: str
    group: str = "1"
    schema_version: int | None = None

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Settings":
        parent, _, name = (path if "/" in path else f"./{path}").rpartition("/")
        folder = Folder(spark, parent)
        if not (folder / name).exists():
            raise SettingsError(f"settings file {path} does not exist")
        try:
            values = tomllib.loads(folder.read_text(name))
        except tomllib.TOMLDecodeError as error:
            raise SettingsError(
                f"settings file {path} is not valid TOML: {error}"
            ) from error
        missing = [
            field.name
            for field in fields(cls)
            if field.default is MISSING and not values.get(field.name)
        ]
        if missing:
            raise SettingsError(f"settings file {path} lacks {', '.join(missing)}")
        provided_fields = [field for field in fields(cls) if field.name in values]
        return cls(
            **{
                f.name: str(values[f.name]) if f.type is str else values[f.name]
                for f in provided_fields
            }
        )


def run_user_app(
    spark: SparkSession,
    settings_path: str,
    mode: str = "producer",
    inputs: DataFrame | None = None,
    skip_bad: bool = False,
) -> DataFrame:
    """Run the application once against an existing topic.

    The producer publishes ``inputs`` and returns the delivery reports. The consumer returns its group's new
    messages, each with its partition's ``committed`` offset after the run; an idle partition yields one row
    with null message columns. A halted partition is retried, unless ``skip_bad`` is set to skip the bad message.
    """
    if mode not in MODES:
        raise SettingsError(f"unknown mode {mode!r}; use {' or '.join(MODES)}")
    settings = Settings.load(spark, settings_path)
    log = TopicLog(Folder(spark, settings.log))
    registry = SchemaRegistry.from_path(Folder(spark, settings.registry))
    if not registry.versions:
        raise SettingsError(f"there is no schema registry at {settings.registry}")
    if mode == "consumer":
        return _consume(log, settings, registry, skip_bad)
    if inputs is None:
        raise SettingsError("the producer needs inputs")
    reports_dir = log.folder / "user-inputs"
    version = settings.schema_version
    return produce_users(
        inputs, log, settings.topic, registry, reports_dir, schema_version=version
    ).deliveries


def _consume(
    log: TopicLog, settings: Settings, registry: SchemaRegistry, skip_bad: bool
) -> DataFrame:
    messages = log.subscribe(settings.topic)
    groups = log.groups.named(settings.topic)
    consumer = UserConsumer(
        messages, groups, settings.group, registry, skip_bad=skip_bad
    )
    consumer.catch_up()
    consumed = consumer.read().where(F.col("run_no") == consumer.run_no)
    topics = log.topics()
    partitions = configured_partitions(topics.where(topics.topic == settings.topic))
    idle_partitions = partitions.join(
        consumed.select(*PARTITION).distinct(), list(PARTITION), "anti"
    )
    return consumer.with_committed(
        consumed.unionByName(idle_partitions, allowMissingColumns=True)
    )
