"""The event log: its declared schema, row validation and the batch ingest job.

User actions (``view``, ``purchase`` ...) and item property changes
(``$set`` / ``$unset``) arrive in one append-only log.  Redelivered copies share
an ``event_id``; bad rows are kept aside in a quarantine table with a reason.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.sources.tables import publish_version, read_current

DEFAULT_ACTIONS = ("purchase", "view")

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("event", T.StringType()),
        T.StructField("entity_type", T.StringType()),
        T.StructField("entity_id", T.StringType()),
        T.StructField("target_entity_type", T.StringType()),
        T.StructField("target_entity_id", T.StringType()),
        T.StructField("properties", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("creation_time", T.TimestampType()),
    ]
)
EVENT_COLUMNS = [f.name for f in EVENT_SCHEMA.fields]

# A $set carries field -> list of strings; a $unset only names fields.
SET_PROPERTIES = T.MapType(T.StringType(), T.ArrayType(T.StringType()))
ANY_PROPERTIES = T.MapType(T.StringType(), T.StringType())


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """Read an event table with the declared schema (no inference)."""
    return spark.read.schema(EVENT_SCHEMA).parquet(path)


def _empty(col: Column) -> Column:
    return col.isNull() | (col == "")


def set_properties(properties: Column) -> Column:
    """Parsed ``$set`` properties, or null when the text is not an object of string lists."""
    parsed = F.from_json(properties, SET_PROPERTIES)
    well_formed = F.forall(
        F.map_values(parsed), lambda v: v.isNotNull() & F.forall(v, lambda x: x.isNotNull())
    )
    return F.when(well_formed, parsed)


def unset_fields(properties: Column) -> Column:
    """Field names of a ``$unset`` object, or null when the text is not a JSON object."""
    return F.map_keys(F.from_json(properties, ANY_PROPERTIES))


def rejection_reason(actions: Sequence[str] = DEFAULT_ACTIONS) -> Column:
    """Why a raw event row is invalid, or null when it is valid.

    Names and ids are compared exactly: case and blanks matter.
    """
    event, etype = F.col("event"), F.col("entity_type")
    is_action = event.isin(list(actions))
    is_property = event.isin("$set", "$unset")
    props_ok = F.when(event == "$set", set_properties(F.col("properties")).isNotNull()).otherwise(
        unset_fields(F.col("properties")).isNotNull()
    )
    return (
        F.when(F.col("event_id").isNull(), F.lit("missing event_id"))
        .when(~(is_action | is_property) | event.isNull(), F.lit("unknown event"))
        .when(is_action & ~F.coalesce(etype == "user", F.lit(False)), F.lit("action on a non-user entity"))
        .when(is_property & ~F.coalesce(etype == "item", F.lit(False)), F.lit("property change on a non-item entity"))
        .when(_empty(F.col("entity_id")), F.lit("empty entity_id"))
        .when(is_action & _empty(F.col("target_entity_id")), F.lit("empty target_entity_id"))
        .when(is_property & ~F.coalesce(props_ok, F.lit(False)), F.lit("properties are not a valid JSON object"))
    )


def validate_events(events: DataFrame, actions: Sequence[str] = DEFAULT_ACTIONS) -> tuple[DataFrame, DataFrame]:
    """Split raw events into (clean, quarantine).

    Clean rows are one per distinct ``event_id`` with the columns unchanged;
    redelivered copies are identical, so keeping any one is exact.  Quarantine
    rows carry every original column plus ``reason``.
    """
    if not actions:
        raise ValueError("the list of actions must not be empty")
    tagged = events.select(*EVENT_COLUMNS).withColumn("reason", rejection_reason(actions))
    clean = tagged.filter(F.col("reason").isNull()).drop("reason").dropDuplicates(["event_id"])
    quarantine = tagged.filter(F.col("reason").isNotNull())
    return clean, quarantine


def ingest_action_events(
    events: DataFrame,
    clean_path: str,
    quarantine_path: str,
    actions: Sequence[str] = DEFAULT_ACTIONS,
) -> None:
    """Validate, deduplicate and publish the clean event table and the quarantine.

    The clean table is partitioned by event date.  Each run publishes a new
    version of both tables, so re-running on the same input gives the same
    current tables and a failed run leaves the previous ones in place.
    """
    clean, quarantine = validate_events(events, actions)
    publish_version(clean.withColumn("event_date", F.to_date("event_time")), clean_path, ["event_date"])
    publish_version(quarantine, quarantine_path)


def read_clean_events(spark: SparkSession, clean_path: str) -> DataFrame:
    """The current clean event table written by :func:`ingest_action_events`."""
    return read_current(spark, clean_path).select(*EVENT_COLUMNS)
