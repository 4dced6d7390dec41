"""Settings for the processor and the collector. No deployment details are hardcoded."""

import json
import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field, fields
from typing import ClassVar, Self

from pyspark.sql import SparkSession

from tickloom.market import ASSET, HOT_QUOTE_SALT_BUCKETS, MAIN_STABLE_COIN, RATE
from tickloom.sources.topics import FolderTopic, KafkaTopic, Topic

ENVIRONMENT_PREFIX = "TICKLOOM_"

_REQUIRED_TOGETHER = ("store_endpoint", "store_access_key", "store_secret_key")


class MissingSettingsError(ValueError):
    """Raised when required settings are missing or empty. ``names`` lists all of them."""

    def __init__(self, names: list[str]):
        super().__init__(f"missing required settings: {', '.join(names)}")
        self.names = names


@dataclass(frozen=True)
class Settings:
    """Source, destination and object store settings.

    The two topics are Kafka topics if ``brokers`` is set, and directories otherwise. ``kafka_options`` is a
    JSON object of extra options for Spark's Kafka connector. For an S3-compatible store, set the endpoint
    and both keys; for any other storage, leave all three unset. The join salts each of the
    comma-separated ``hot_quotes`` into ``hot_quote_parts`` buckets. With ``keep_repeats``, the converted
    table gets a row for every matching pair of deliveries, not just the last in each run.
    """

    required: ClassVar[tuple[str, ...]] = ("asset_topic", "rate_topic", "destination")

    asset_topic: str = ""
    rate_topic: str = ""
    destination: str = ""
    checkpoint: str = ""
    brokers: str = ""
    kafka_options: str = field(default="{}", repr=False)
    asset_field_prefix: str = ""
    rate_field_prefix: str = ""
    hot_quotes: str = MAIN_STABLE_COIN
    hot_quote_parts: int = HOT_QUOTE_SALT_BUCKETS
    keep_repeats: bool = False
    store_endpoint: str = ""
    store_access_key: str = field(default="", repr=False)
    store_secret_key: str = field(default="", repr=False)
    store_attempts: int = 5
    store_connect_timeout_ms: int = 30_000
    store_timeout_ms: int = 200_000
    log_level: str = "INFO"

    def __post_init__(self) -> None:
        uses_store = any(getattr(self, name) for name in _REQUIRED_TOGETHER)
        required = self.required + (_REQUIRED_TOGETHER if uses_store else ())
        missing = [_env_var_name(name) for name in required if not getattr(self, name)]
        if missing:
            raise MissingSettingsError(missing)

    @classmethod
    def from_environment(cls, environment: Mapping[str, str]) -> Self:
        """Read each setting from its ``TICKLOOM_<UPPERCASE_NAME>`` environment variable."""
        raw_values = {
            setting: environment.get(_env_var_name(setting.name))
            for setting in fields(cls)
        }
        return cls(
            **{
                setting.name: _parse_value(raw_value, setting.type)
                for setting, raw_value in raw_values.items()
                if raw_value
            }
        )

    @contextmanager
    def logging(self) -> Iterator[None]:
        """Set the library's logger to ``log_level`` within the context."""
        logger = logging.getLogger("tickloom")
        previous_level = logger.level
        logger.setLevel(self.log_level.upper())
        try:
            yield
        finally:
            logger.setLevel(previous_level)

    @property
    def stream_folder(self) -> str:
        """The directory for the conversion stream's checkpoint and run log."""
        return self.checkpoint or f"{self.destination}/converting-stream"

    @property
    def field_prefixes(self) -> dict[str, str]:
        """The field name prefix for each feed."""
        return {ASSET: self.asset_field_prefix, RATE: self.rate_field_prefix}

    def side_folder(self, stream_name: str) -> str:
        """Return the directory for an auxiliary stream's checkpoint and tables."""
        return f"{self.destination}/streams/{stream_name}"

    def topic(self, spark: SparkSession, feed: str) -> Topic:
        """Return the Kafka or directory-backed topic for ``feed``."""
        name = self.asset_topic if feed == ASSET else self.rate_topic
        prefix = self.field_prefixes[feed]
        if self.brokers:
            return KafkaTopic(
                spark,
                feed,
                name,
                self.brokers,
                json.loads(self.kafka_options),
                field_prefix=prefix,
            )
        return FolderTopic(spark, feed, name, field_prefix=prefix)

    def spark_settings(self) -> dict[str, str]:
        """Return the S3A configs that a new Spark session needs to access the object store."""
        if not self.store_endpoint:
            return {}
        s3a_options = {
            "endpoint": self.store_endpoint,
            "access.key": self.store_access_key,
            "secret.key": self.store_secret_key,
            "path.style.access": "true",
            "connection.ssl.enabled": str(
                not self.store_endpoint.startswith("http://")
            ).lower(),
            "attempts.maximum": str(self.store_attempts),
            "connection.establish.timeout": str(self.store_connect_timeout_ms),
            "connection.timeout": str(self.store_timeout_ms),
        }
        return {
            f"spark.hadoop.fs.s3a.{name}": value for name, value in s3a_options.items()
        }


@dataclass(frozen=True)
class CollectorSettings(Settings):
    """Settings extended with the two landing locations for vendor responses."""

    required = ("listing_source", "market_source", *Settings.required)

    listing_source: str = ""
    market_source: str = ""


def _parse_value(raw_value: str, target_type: type) -> str | int | bool:
    return (
        raw_value.lower() in ("1", "true", "yes")
        if target_type is bool
        else target_type(raw_value)
    )


def _env_var_name(name: str) -> str:
    return ENVIRONMENT_PREFIX + name.upper()
