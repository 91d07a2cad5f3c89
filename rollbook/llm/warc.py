"""Resolve the "not modified" revisit records in a web archive.

A crawler that receives an HTTP 304 stores a record without a payload (WARC 1.1, section 6.7.3).
The page is reconstructed from the latest earlier full response for the same URL, provided that the
validators match. Its headers are updated as an HTTP cache would (RFC 9111, sections 3.2 and 4.3.4).
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.llm.expressions import let
from rollbook.llm.runtime import workspace
from rollbook.llm.urls import canonical_url
from rollbook.operators.groups import first_per_key
from rollbook.operators.joins import lookup_join
from rollbook.sources import scratch

NOT_MODIFIED_PROFILE = "/revisit/server-not-modified"
# Headers that a 304 may update. Excludes hop-by-hop headers and those describing the stored bytes.
UPDATABLE_HEADERS = (
    "age",
    "cache-control",
    "content-location",
    "date",
    "etag",
    "expires",
    "last-modified",
    "vary",
)
# Microsecond timestamps are bucketed by dropping this many bits twice: ~1 second, then ~2 weeks.
_BITS_PER_LEVEL = 20


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read and parse the records in the ``.warc`` and ``.warc.gz`` files at ``path``.

    Files are streamed and split where a version line follows a blank line, so no task holds more
    than one record at a time. A payload that is itself an uncompressed archive is also split: the
    outer record is marked as truncated, and the nested records are read as top-level records.
    """
    parts = spark.read.text(path, lineSep="\r\n\r\nWARC/1.").select(
        F.col("value").cast("binary")
    )
    prefix = F.lit(b"WARC/1.")
    missing_prefix = F.when(F.startswith("value", prefix), F.lit(b"")).otherwise(prefix)
    return parse_records(
        parts.select(F.concat(missing_prefix, "value").alias("record"))
    )


def parse_records(raw: DataFrame) -> DataFrame:
    """Parse the binary column ``record``, which holds one uncompressed WARC record per row.

    Returns ``record_id``, ``record_type``, ``target_uri``, ``captured_at``, ``profile``,
    ``truncated``, and the HTTP message's ``status``, ``headers`` (ordered name-value pairs) and
    ``payload``. Missing or malformed values are null. A block shorter than its declared length is
    marked as truncated.
    """

    def extract_head(column: str) -> Column:
        return F.substring_index(F.decode(column, "ISO-8859-1"), "\r\n\r\n", 1)

    def get_field(name: str) -> Column:
        return header(F.col("fields"), name)

    content_length = get_field("content-length").try_cast("int")
    status = F.regexp_extract("http_head", r"^HTTP/[\d.]+ (\d{3})\b", 1).try_cast("int")
    # WARC header fields are UTF-8, but offsets are measured in bytes.
    utf8_head = F.make_valid_utf8(F.encode("warc_head", "ISO-8859-1").cast("string"))
    is_truncated = F.isnotnull(get_field("warc-truncated")) | (
        F.length("block") < content_length
    )
    parsed = F.struct(
        get_field("warc-record-id").alias("record_id"),
        F.lower(get_field("warc-type")).alias("record_type"),
        get_field("warc-target-uri").alias("target_uri"),
        get_field("warc-date").try_cast("timestamp").alias("captured_at"),
        get_field("warc-profile").alias("profile"),
        is_truncated.alias("truncated"),
        status.alias("status"),
        F.when(F.isnotnull(status), _parse_headers(F.col("http_head"))).alias(
            "headers"
        ),
        F.substr("block", F.length("http_head") + 5).alias("payload"),
    )
    return (
        raw.select("record", extract_head("record").alias("warc_head"))
        .withColumn(
            "fields",
            F.when(F.col("warc_head").startswith("WARC/"), _parse_headers(utf8_head)),
        )
        .withColumn(
            "block", F.substring("record", F.length("warc_head") + 5, content_length)
        )
        .withColumn("http_head", extract_head("block"))
        # The generator blocks predicate pushdown, which would re-parse the record per predicate.
        .select(F.inline(F.array(parsed)))
    )


def header(headers: Column, name: str) -> Column:
    """Return the first value of the header ``name``, which must be given in lowercase."""
    return F.get(F.filter(headers, lambda entry: F.lower(entry["name"]) == name), 0)[
        "value"
    ]


def resolve_revisits(
    records: DataFrame, updatable: Collection[str] = UPDATABLE_HEADERS
) -> DataFrame:
    """Return one row per not-modified revisit in ``records`` (schema as in ``parse_records``).

    A revisit qualifies if it has that profile, or has no profile and status 304. Its *origin* is
    the latest full response (status 200, with a payload, not truncated) strictly before it with
    the same canonical URL; ties go to the highest record id. The ``outcome`` is one of:

    - ``resolved``: ``headers`` holds the merged headers and ``payload`` comes from the origin;
    - ``validator_mismatch``: the ETag (or Last-Modified, if it has none) differs from the origin's;
    - ``no_validator``: the origin has a validator but the revisit has none;
    - ``no_earlier_response``: there is no origin, or the revisit has no valid URL or timestamp.

    Duplicate revisits each get a row, while responses are deduplicated. Payloads may be empty or of
    any length. Other columns are ignored, and empty input returns no rows.
    """
    is_complete = F.expr("payload IS NOT NULL AND truncated IS NOT TRUE")
    is_full_response = F.expr("record_type = 'response' AND status = 200") & is_complete
    has_profile = F.col("profile").endswith(NOT_MODIFIED_PROFILE)
    is_revisit = F.expr("record_type = 'revisit'") & F.coalesce(
        has_profile, F.expr("status = 304")
    )
    captures = records.select(
        F.when(is_full_response, "full").when(is_revisit, "revisit").alias("kind"),
        canonical_url("target_uri").alias("url"),
        F.unix_micros(F.col("captured_at").cast("timestamp")).alias("at"),
        *["record_id", "target_uri", "captured_at", "headers", "payload"],
    )
    with workspace(records.sparkSession) as materialize:
        # Look up origins in an index that excludes the payloads.
        index = materialize(captures.drop("payload")).filter("kind IS NOT NULL")
        timeline = index.dropna(subset=["url", "at"]).groupBy("url", "at")
        timeline = timeline.agg(
            F.max(F.when(F.col("kind") == "full", F.col("at"))).alias("full_at")
        )
        revisits = index.filter("kind = 'revisit'")
        revisits = scratch.materialize(
            lookup_join(revisits, _as_of_join(timeline), ["url", "at"], "left")
        )

    join_keys = ["url", "origin_at"]
    responses = captures.filter("kind = 'full'").selectExpr(
        "url",
        "at AS origin_at",
        "struct(record_id, captured_at, headers, payload) AS origin",
    )
    deduplicated = first_per_key(responses, join_keys, [F.desc("origin")])
    origins = deduplicated.join(
        revisits.select(*join_keys).distinct(), join_keys, "left_semi"
    )
    is_resolved = F.col("outcome") == "resolved"
    merged_headers = _merge_headers(
        F.col("origin.headers"), F.col("headers"), updatable
    )
    return (
        lookup_join(revisits, origins, join_keys, "left")
        .withColumn(
            "outcome", _classify_revisit(F.col("origin.headers"), F.col("headers"))
        )
        .select(
            "record_id",
            "target_uri",
            F.col("url").alias("canonical_url"),
            "captured_at",
            "outcome",
            F.col("origin.record_id").alias("origin_record_id"),
            F.col("origin.captured_at").alias("origin_captured_at"),
            F.when(is_resolved, merged_headers).alias("headers"),
            F.when(is_resolved, F.col("origin.payload")).alias("payload"),
        )
    )


def _parse_headers(head: Column) -> Column:
    """Parse the ``name: value`` lines after the start line, unfolding continuation lines."""

    def parse_field(line: Column) -> Column:
        parts = F.split(line, ":", 2)
        name, value = (F.btrim(parts[n], F.lit(" \t")) for n in (0, 1))
        return F.struct(name.alias("name"), value.alias("value"))

    lines = F.split(F.regexp_replace(head, r"\r\n[ \t]+", " "), r"\r\n")
    return F.transform(
        F.filter(lines, lambda line, i: (i > 0) & line.contains(":")), parse_field
    )


def _as_of_join(timeline: DataFrame, levels: int = 2) -> DataFrame:
    """Return the latest earlier ``full_at`` as ``origin_at`` for each distinct ``url`` and ``at``.

    A single hot URL may account for a third of the records, so its full history is never sorted in
    one window. Each row looks back within its own time bucket and falls back to a value carried
    forward from earlier buckets, computed recursively. No window exceeds about a million rows.
    """
    period = F.shiftright("at", _BITS_PER_LEVEL) if levels else F.lit(0)
    timeline = timeline.withColumn("period", period)
    window = Window.partitionBy("url", "period").orderBy("at")
    origin_at = F.max("full_at").over(window.rowsBetween(Window.unboundedPreceding, -1))
    within_period = timeline.select("url", "at", "period", origin_at.alias("origin_at"))
    if not levels:
        return within_period.drop("period")
    periods = (
        timeline.groupBy("url", "period")
        .agg(F.max("full_at"))
        .toDF("url", "at", "full_at")
    )
    carried_forward = _as_of_join(periods, levels - 1).toDF(
        "url", "period", "handed_on"
    )
    joined = within_period.join(carried_forward, ["url", "period"])
    return joined.selectExpr("url", "at", "coalesce(origin_at, handed_on) AS origin_at")


def _classify_revisit(stored: Column, incoming: Column) -> Column:
    def strip_weak_prefix(etag: Column) -> Column:
        return F.regexp_replace(etag, "^W/", "")

    etag = header(incoming, "etag")
    stored_etag = header(stored, "etag")
    date = header(incoming, "last-modified")
    stored_date = header(stored, "last-modified")
    # A weak ETag matches a weak or strong one; a strong ETag requires an exact match.
    validators_match = (
        F.when(
            etag.startswith("W/"),
            strip_weak_prefix(etag) == strip_weak_prefix(stored_etag),
        )
        .when(F.isnotnull(etag), etag == stored_etag)
        .when(F.isnotnull(date), date == stored_date)
        .otherwise(F.isnull(stored_etag) & F.isnull(stored_date))
    )
    return (
        F.when(F.isnull("origin_at"), "no_earlier_response")
        .when(validators_match, "resolved")
        .when(F.isnull(etag) & F.isnull(date), "no_validator")
        .otherwise("validator_mismatch")
    )


def _merge_headers(
    stored: Column, incoming: Column, updatable: Collection[str]
) -> Column:
    """Return the stored headers that are not replaced, followed by the updatable incoming ones.

    Headers listed in the revisit's ``Connection`` header are hop-by-hop and are not merged.
    """
    stored, incoming = (
        F.coalesce(headers, F.array()) for headers in (stored, incoming)
    )
    hop_by_hop = F.split(
        F.lower(F.coalesce(header(incoming, "connection"), F.lit(""))), r"\s*,\s*"
    )
    allowed = F.array_except(F.lit([name.lower() for name in updatable]), hop_by_hop)
    replaced = F.array_intersect(
        allowed, F.transform(incoming["name"], lambda x: F.lower(x))
    )

    def merge(names: Column) -> Column:
        def is_replaced(entry: Column) -> Column:
            return F.coalesce(
                F.array_contains(names, F.lower(entry["name"])), F.lit(False)
            )

        remaining = F.filter(stored, lambda entry: ~is_replaced(entry))
        return F.concat(remaining, F.filter(incoming, is_replaced))

    return let(replaced, merge)
