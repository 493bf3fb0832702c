"""Landing-stage jobs that produce, publish, validate and recover events."""

import json
import logging
import re
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from clickmill.functions.columns import landing_file_name, property_summary
from clickmill.operators.checks import (
    EventRules,
    malformed_lines,
    schema_violation,
    with_verdict,
)
from clickmill.operators.conform import ACTION_LOG, conform_events
from clickmill.operators.messages import encode_avro, encode_json
from clickmill.operators.parsing import (
    add_origin,
    json_members,
    extract_origin,
    with_event,
    with_json,
)
from clickmill.publishing import publishing, require_equal_counts
from clickmill.schema import (
    ACTION_SCHEMA,
    ARCHIVED_EVENT_SCHEMA,
    AVRO_TOPIC,
    EVENT_SCHEMA,
    EVENT_FIELDS,
    JSON_TOPIC,
    LANDED_LINE_SCHEMA,
    LINE_ORIGIN_SCHEMA,
    OUTGOING_MESSAGE_SCHEMA,
    PRODUCT_PREFIX,
    QUARANTINED_LINE_SCHEMA,
    SCALAR_FIELDS,
    USER_PREFIX,
)
from clickmill.session import ensure_checkpoint_dir, new_scratch_path

log = logging.getLogger(__name__)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Stored alongside each Avro message in the outbox so it can be traced without decoding.
_TRACE_COLUMNS = ("session_id", "event_timestamp")

_JSON_WHITESPACE = re.compile(r"[ \t\r\n]*")
_ARRAY_ELEMENT_PREFIX = re.compile(r"[ \t\r\n]*[\[,][ \t\r\n]*")


def produce_landing_files(
    actions: DataFrame,
    landing_dir: str,
    rejected_dir: str,
    user_prefix: str = USER_PREFIX,
    product_prefix: str = PRODUCT_PREFIX,
) -> dict[str, int]:
    """Append one JSON line per complete action to a producer's `landing_dir`.

    Each file holds one sorted event-time range and is published atomically. Actions missing a
    required value are written to `rejected_dir` as Parquet.
    """
    spark = actions.sparkSession
    has_required_fields = (
        F.col("occurred_at").isNotNull()
        & F.col("user_no").isNotNull()
        & F.col("action_name").isNotNull()
        & F.col("session_ref").isNotNull()
    )
    events = conform_events(
        actions.where(has_required_fields),
        ACTION_LOG,
        user_prefix,
        product_prefix,
        keep=["action_id"],
    )
    sorted_events = (
        events.repartitionByRange("event_timestamp", "action_id")
        .sortWithinPartitions("event_timestamp", "action_id")
        .select(*EVENT_FIELDS)
    )
    observation = Observation()
    sorted_events = sorted_events.observe(observation, F.count("*").alias("produced"))
    with publishing(spark, landing=landing_dir, set_aside=rejected_dir) as commit:
        sorted_events.write.option("ignoreNullFields", True).json(
            commit.path("landing")
        )
        actions.where(~has_required_fields).write.parquet(commit.path("set_aside"))
        commit.counts.update(
            observation.get,
            set_aside=spark.read.schema(actions.schema)
            .parquet(commit.path("set_aside"))
            .count(),
        )
        require_equal_counts(read=actions.count(), written=sum(commit.counts.values()))
    return commit.counts


def run_produce_landing_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write application actions to a landing directory and return the resulting events."""
    scratch_dir = new_scratch_path(spark, "produce")
    actions = spark.read.schema(ACTION_SCHEMA).parquet(f"{sf_dir}/app_actions.parquet")
    counts = produce_landing_files(
        actions, f"{scratch_dir}/landing", f"{scratch_dir}/set_aside"
    )
    log.info("Produced: %s", counts)
    events = (
        spark.read.schema(EVENT_SCHEMA)
        .option("mode", "FAILFAST")
        .json(f"{scratch_dir}/landing")
    )
    return events.select(
        *SCALAR_FIELDS,
        F.col("event_properties")["price"].alias("price"),
        landing_file_name("event_timestamp").alias("landing_name"),
    )


def publish_json(events: DataFrame, topic: str, outbox_dir: str) -> dict[str, int]:
    """Publish each event to `outbox_dir` as a keyless JSON message for `topic`."""
    spark = events.sparkSession
    with publishing(spark, outbox=outbox_dir) as commit:
        encode_json(events, topic).write.parquet(commit.path("outbox"))
        messages = spark.read.schema(OUTGOING_MESSAGE_SCHEMA).parquet(
            commit.path("outbox")
        )
        commit.counts["sent"] = messages.count()
        require_equal_counts(read=events.count(), sent=commit.counts["sent"])
    return commit.counts


def run_publish_json_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish archived events as JSON and return the messages with their decoded fields."""
    events = spark.read.schema(ARCHIVED_EVENT_SCHEMA).parquet(
        f"{sf_dir}/raw_events.parquet"
    )
    outbox_dir = new_scratch_path(spark, "outbox")
    publish_json(events, JSON_TOPIC, outbox_dir)
    return (
        spark.read.schema(OUTGOING_MESSAGE_SCHEMA)
        .parquet(outbox_dir)
        .select("topic", F.col("value").cast("string").alias("payload"))
        .withColumn("event", F.from_json("payload", EVENT_SCHEMA))
        .select("topic", "payload", "event.*")
        .select("topic", "payload", *SCALAR_FIELDS, *property_summary())
    )


def publish_avro(
    events: DataFrame, topic: str, outbox_dir: str, rejected_dir: str
) -> dict[str, int]:
    """Publish events matching the schema as raw Avro records; store rejects with a reason."""
    spark = events.sparkSession
    validated_events = events.withColumn("reason", schema_violation())
    is_valid = F.col("reason").isNull()
    with publishing(spark, outbox=outbox_dir, rejected=rejected_dir) as commit:
        encode_avro(
            validated_events.where(is_valid), topic, _TRACE_COLUMNS
        ).write.parquet(commit.path("outbox"))
        validated_events.where(~is_valid).write.parquet(commit.path("rejected"))
        commit.counts.update(
            sent=spark.read.schema(OUTGOING_MESSAGE_SCHEMA)
            .parquet(commit.path("outbox"))
            .count(),
            rejected=spark.read.schema(validated_events.schema)
            .parquet(commit.path("rejected"))
            .count(),
        )
        require_equal_counts(read=events.count(), written=sum(commit.counts.values()))
    return commit.counts


def run_publish_avro_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish archived events that match the schema as Avro and return the messages."""
    scratch_dir = new_scratch_path(spark, "publish")
    events = spark.read.schema(ARCHIVED_EVENT_SCHEMA).parquet(
        f"{sf_dir}/raw_events.parquet"
    )
    publish_avro(events, AVRO_TOPIC, f"{scratch_dir}/outbox", f"{scratch_dir}/rejected")
    messages = spark.read.parquet(f"{scratch_dir}/outbox")
    return messages.select(
        "topic", *_TRACE_COLUMNS, F.hex("value").alias("payload_hex")
    )


def split_landing(
    lines: DataFrame,
    accepted_dir: str,
    rejected_dir: str,
    rules: EventRules = EventRules(),
) -> dict[str, int]:
    """Write valid lines unchanged and invalid ones with origin and reason; count each verdict.

    Validation and both writes happen in a single pass, without a shuffle.
    """
    spark = lines.sparkSession
    is_valid = F.col("verdict") == "ok"
    rejection_json = F.to_json(
        F.struct("file_path", "line_no", F.col("verdict").alias("reason"), "line")
    )
    output_text = F.when(is_valid, F.col("line")).otherwise(rejection_json)
    validated_lines = with_verdict(lines, rules).select(
        is_valid.alias("ok"), output_text.alias("value")
    )
    with publishing(spark, accepted=accepted_dir, rejected=rejected_dir) as commit:
        observation = Observation()
        observed_lines = validated_lines.observe(
            observation, F.count_if("ok").alias("ok")
        )
        observed_lines.write.partitionBy("ok").text(commit.path("checked"))
        commit.split_off("checked/ok=true", "accepted")
        commit.split_off("checked/ok=false", "rejected")
        rejected_lines = spark.read.schema(QUARANTINED_LINE_SCHEMA).json(
            commit.path("rejected")
        )
        commit.counts.update(rejected_lines.groupBy("reason").count().collect())
        commit.counts.update(observation.get)
        require_equal_counts(read=lines.count(), written=sum(commit.counts.values()))
    return commit.counts


def run_validate_landing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split landing lines into accepted and rejected, and return each line's validation result."""
    scratch_dir = new_scratch_path(spark, "validate")
    lines = spark.read.schema(LANDED_LINE_SCHEMA).parquet(
        f"{sf_dir}/landing_lines.parquet"
    )
    counts = split_landing(lines, f"{scratch_dir}/accepted", f"{scratch_dir}/rejected")
    log.info("Verdicts: %s", counts)
    return with_verdict(lines).select("file_path", "line_no", "verdict")


def quarantine_malformed(lines: DataFrame, quarantine_dir: str) -> dict[str, int]:
    """Write malformed JSON lines to `quarantine_dir`, with their origin."""
    spark = lines.sparkSession
    with publishing(spark, quarantine=quarantine_dir) as commit:
        malformed_lines(lines).write.json(commit.path("quarantine"))
        commit.counts["quarantined"] = spark.read.text(
            commit.path("quarantine")
        ).count()
    return commit.counts


def run_check_malformed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine landing lines that are not valid JSON and return the quarantined records."""
    lines = spark.read.schema(LANDED_LINE_SCHEMA).parquet(
        f"{sf_dir}/landing_lines.parquet"
    )
    quarantine_dir = new_scratch_path(spark, "quarantine")
    quarantine_malformed(lines, quarantine_dir)
    return spark.read.schema(QUARANTINED_LINE_SCHEMA).json(quarantine_dir)


def salvage_lines(
    lines: DataFrame, recovered_dir: str, quarantine_dir: str
) -> dict[str, int]:
    """Recover conforming events from lines that are not exactly one JSON object.

    Handles events that are concatenated, wrapped in an array or followed by trailing text.
    Nothing is inferred or repaired. Each event is written verbatim to `recovered_dir` with its
    origin. Lines that are not fully recovered are also written to `quarantine_dir`.
    """
    spark = lines.sparkSession
    ensure_checkpoint_dir(spark)
    result_type = pa.struct(
        {"parts": pa.list_(pa.string()), "nothing_left": pa.bool_()}
    )

    @F.arrow_udf("parts array<string>, nothing_left boolean")
    def split_json_values(texts: pa.Array) -> pa.Array:
        return pa.array(map(leading_values, texts.to_pylist()), result_type)

    parts = (
        with_json(lines)
        .where(json_members("json").isNull())
        .withColumn("found", split_json_values(F.try_validate_utf8("line")))
        .select(
            "file_path",
            "line_no",
            "line",
            "found.nothing_left",
            F.posexplode_outer("found.parts").alias("part_no", "part"),
        )
        .withColumn("part_no", F.coalesce("part_no", F.lit(0)) + 1)
        .withColumn("line", F.when(F.col("part_no") == 1, F.col("line")))
    )
    parts = with_event(parts, "part").select(*parts.columns, "conforms").checkpoint()
    line_results = parts.groupBy("file_path", "line_no").agg(
        F.max("line").alias("line"),
        F.count_if("conforms").alias("n_rescued"),
        F.every(F.col("conforms") & F.col("nothing_left")).alias("wholly"),
    )
    reason = F.when(F.col("n_rescued") > 0, "partly_rescued").otherwise("not_rescued")
    with publishing(spark, rescued=recovered_dir, quarantine=quarantine_dir) as commit:
        events = parts.where(F.col("conforms"))
        events.select(add_origin("part", "file_path", "line_no", "part_no")).write.text(
            commit.path("rescued")
        )
        # Spark names text output *.txt, but archivers only pick up *.json.
        for file_name in commit.storage.names(commit.path("rescued")):
            path = commit.path(f"rescued/{file_name}")
            commit.storage.rename(path, f"{path.removesuffix('.txt')}.json")
        (
            line_results.where(~F.col("wholly"))
            .select("file_path", "line_no", reason.alias("reason"), "line")
            .write.json(commit.path("quarantine"))
        )
        counts = line_results.agg(
            F.count("*").alias("examined"),
            F.coalesce(F.sum("n_rescued"), F.lit(0)).alias("rescued"),
            F.count_if(~F.col("wholly")).alias("quarantined"),
        )
        commit.counts.update(counts.first().asDict())
    return commit.counts


def leading_values(line: str | None) -> tuple[list[str], bool]:
    """Split a line's leading JSON objects and arrays into raw text, one per object or element.

    The returned flag is true if only whitespace follows the last parsed value.
    """
    # `int` rejects NaN and Infinity, and `float` accepts any number of digits.
    decode = json.JSONDecoder(parse_constant=int, parse_int=float).raw_decode
    line, parts, end = line or "", [], 0
    while line.startswith(("{", "["), start := _JSON_WHITESPACE.match(line, end).end()):
        try:
            value, end = decode(line, start)
        except (ValueError, RecursionError):
            break
        if isinstance(value, dict):
            parts.append(line[start:end])
            continue
        for _ in value:
            element_start = _ARRAY_ELEMENT_PREFIX.match(line, start).end()
            _, start = decode(line, element_start)
            parts.append(line[element_start:start])
    return parts, start == len(line)


def run_salvage_rejected_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the events recovered from landing lines that an archiver would reject."""
    lines = spark.read.schema(LANDED_LINE_SCHEMA).parquet(
        f"{sf_dir}/landing_lines.parquet"
    )
    scratch_dir = new_scratch_path(spark, "salvage")
    log.info(
        "Salvaged: %s",
        salvage_lines(lines, f"{scratch_dir}/rescued", f"{scratch_dir}/quarantine"),
    )
    return (
        with_event(spark.read.text(f"{scratch_dir}/rescued"), "value")
        .withColumn(
            "origin", extract_origin("value", f"{LINE_ORIGIN_SCHEMA}, part_no int")
        )
        .select("origin.*", *SCALAR_FIELDS, *property_summary())
    )
