"""Parse and validate queue messages: work-queue jobs and tracker events.

Every body is one flat JSON object. It is parsed once into a VARIANT on the JVM,
its field types are checked against the wire format, and the first failing rule
gives the reject reason:

* ``malformed_json``: not a JSON object, or a field of the wrong JSON type;
* ``unknown_operation``: a tracker operation outside the eight known ones;
* ``missing_field``: a needed field absent, null, ``""`` or ``0``;
* ``bad_status``: a status outside the allowed set of the entity.

Nothing leaves the JVM and no schema is inferred.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The eight tracker operations, matched exactly (lower case).
TRACKER_OPERATIONS = [
    "add_book", "add_chapter", "add_chunk",
    "update_book_status", "update_chapter_status", "update_chunk_status",
    "remove_chapter", "remove_chunk",
]
# Allowed statuses of books and chapters.
BOOK_STATUSES = ["uploaded", "in_progress", "completed", "failed"]
# Allowed statuses of chunks.
CHUNK_STATUSES = ["queued", "in_progress", "completed", "failed"]

# Wire field -> output column.
STRING_FIELDS = {
    "operation": "operation",
    "book_uuid": "book_id",
    "chapter_uuid": "chapter_id",
    "chapter_title": "chapter_title",
    "status": "status",
}
INTEGER_TYPES = ["BIGINT", "INT", "SMALLINT", "TINYINT"]

# Fields each tracker operation needs besides book_uuid.
TRACKER_NEEDS = {
    "add_book": [],
    "add_chapter": ["chapter_id", "chapter_title"],
    "add_chunk": ["chapter_id", "chunk_index"],
    "update_book_status": ["status"],
    "update_chapter_status": ["chapter_id", "status"],
    "update_chunk_status": ["chapter_id", "chunk_index", "status"],
    "remove_chapter": ["chapter_id"],
    "remove_chunk": ["chapter_id", "chunk_index"],
}
# Fields each work queue's jobs need.
JOB_NEEDS = {
    "split": ["book_id"],
    "chunk": ["book_id", "chapter_id"],
    "speech": ["book_id", "chapter_id", "chunk_index"],
    "stitch": ["book_id", "chapter_id"],
}

EVENT_COLUMNS = ["message_id", "queue", "published_at", "operation", "book_id", "chapter_id",
                 "chapter_title", "chunk_index", "status"]


def _missing(name: str) -> Column:
    col = F.col(name)
    if name == "chunk_index":
        return col.isNull() | (col == 0)
    return col.isNull() | (col == "")


def _any_missing(names) -> Column:
    cond = F.lit(False)
    for name in names:
        cond = cond | _missing(name)
    return cond


def parse_messages(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed fields and reject reason for each message, plus ``body_book_id``.

    ``body_book_id`` is the body's ``book_uuid`` whenever the body is an object
    holding it as a string, even when the row is rejected, so errors can still be
    filed under their book. ``keep`` names raw columns (such as ``body``) to carry
    through unchanged.
    """
    keep = list(keep or [])
    # Parse once; every later check reads the parsed value or the per-field types.
    parsed = raw.select("message_id", "queue", "published_at", *keep,
                        F.try_parse_json(F.col("body")).alias("_v"))
    v = F.col("_v")
    fields = [*STRING_FIELDS, "chunk_index"]
    typed = parsed.select(
        "message_id", "queue", "published_at", *keep,
        F.coalesce(F.schema_of_variant(v).startswith("OBJECT<"), F.lit(False)).alias("_obj"),
        *[F.schema_of_variant(F.variant_get(v, f"$.{f}", "variant")).alias(f"_t_{f}") for f in fields],
        *[F.try_variant_get(v, f"$.{f}", "string").alias(f"_s_{f}") for f in STRING_FIELDS],
        F.try_variant_get(v, "$.chunk_index", "int").alias("_i_chunk_index"),
    )
    well_typed = F.col("_obj")
    for f in STRING_FIELDS:
        t = F.col(f"_t_{f}")
        well_typed = well_typed & (t.isNull() | t.isin("STRING", "VOID"))
    t_idx = F.col("_t_chunk_index")
    well_typed = well_typed & (t_idx.isNull() | (t_idx == "VOID")
                               | (t_idx.isin(*INTEGER_TYPES) & F.col("_i_chunk_index").isNotNull()))
    body_book = F.when(F.col("_obj") & (F.col("_t_book_uuid") == "STRING"), F.col("_s_book_uuid"))
    checked = typed.select("*", well_typed.alias("_ok"), body_book.alias("body_book_id"))
    ok = F.col("_ok")
    staged = checked.select(
        "message_id", "queue", "published_at", *keep, "_ok", "body_book_id",
        *[F.when(ok, F.col(f"_s_{f}")).alias(name) for f, name in STRING_FIELDS.items()],
        F.when(ok, F.col("_i_chunk_index")).alias("chunk_index"))

    op = F.col("operation")
    tracker_missing = F.lit(False)
    for operation, needs in TRACKER_NEEDS.items():
        tracker_missing = tracker_missing | ((op == operation) & _any_missing(needs))
    tracker_missing = _missing("book_id") | tracker_missing
    status_ok = (
        F.when(op.isin("update_book_status", "update_chapter_status"),
               F.col("status").isin(*BOOK_STATUSES))
        .when(op == "update_chunk_status", F.col("status").isin(*CHUNK_STATUSES))
        .otherwise(F.lit(True)))
    tracker_reason = (
        F.when(~F.coalesce(op.isin(*TRACKER_OPERATIONS), F.lit(False)), "unknown_operation")
        .when(tracker_missing, "missing_field")
        .when(~status_ok, "bad_status"))
    job_reason = F.lit(None).cast("string")
    for queue, needs in JOB_NEEDS.items():
        job_reason = F.when(F.col("queue") == queue,
                            F.when(_any_missing(needs), "missing_field")).otherwise(job_reason)
    reason = (F.when(~F.col("_ok"), "malformed_json")
              .when(F.col("queue") == "tracker", tracker_reason)
              .when(F.col("queue").isin(*JOB_NEEDS), job_reason)
              .otherwise("unknown_queue"))
    out = staged.withColumn("reject_reason", reason).drop("_ok")
    # Keep the reason computed once per row: a filter on it must not be pushed into
    # the parse, where Catalyst would inline the whole validation at every reference.
    return out.select(F.inline(F.array(F.struct(*out.columns))))


def ingest_queue_messages(raw: DataFrame) -> DataFrame:
    """One row per delivered message with typed fields and a reject reason.

    Redeliveries are kept; valid rows have a null ``reject_reason``.
    """
    return parse_messages(raw).select(*EVENT_COLUMNS, "reject_reason")


def valid_tracker_events(raw: DataFrame) -> DataFrame:
    """Valid tracker rows, one per delivered row (redeliveries included)."""
    tracker_rows = raw.filter(F.col("queue") == "tracker")
    return (ingest_queue_messages(tracker_rows)
            .filter(F.col("reject_reason").isNull())
            .drop("reject_reason", "queue"))


def valid_jobs(raw: DataFrame, queue: str) -> DataFrame:
    """Valid rows of one work queue."""
    return (ingest_queue_messages(raw.filter(F.col("queue") == queue))
            .filter(F.col("reject_reason").isNull())
            .drop("reject_reason", "operation", "chapter_title", "status"))


def delivered_at(message_id: Column) -> Column:
    """Delivery time of a message: bits 22 and up of its id, in ms after 2026-01-01 UTC."""
    epoch_ms = F.lit(1767225600000)  # 2026-01-01T00:00:00Z in ms since 1970
    return F.timestamp_millis(F.shiftright(message_id, 22) + epoch_ms)


def delivery_day(message_id: Column) -> Column:
    """UTC date of a message's delivery."""
    days = F.floor(F.shiftright(message_id, 22) / F.lit(86_400_000)).cast("int")
    return F.date_add(F.lit("2026-01-01").cast("date"), days)


def late_messages(raw: DataFrame, threshold_seconds: float = 600.0) -> DataFrame:
    """Distinct messages delivered more than ``threshold_seconds`` after publication."""
    delivered = delivered_at(F.col("message_id"))
    delay = (F.unix_micros(delivered) - F.unix_micros(F.col("published_at"))) / F.lit(1e6)
    return (raw.select("message_id", "queue", "published_at")
            .dropDuplicates(["message_id"])
            .select("message_id", "queue", "published_at", delivered.alias("delivered_at"),
                    delay.alias("delay_seconds"))
            .filter(F.col("delay_seconds") > threshold_seconds))


def redelivered_messages(raw: DataFrame) -> DataFrame:
    """Redelivery per queue and UTC day of publication.

    Copies are first collapsed per message id with a count (map-side combined, so a
    message delivered very often does not pile up in one task).
    """
    per_message = (raw.select("queue", F.to_date("published_at").alias("day"), "message_id")
                   .groupBy("queue", "day", "message_id").agg(F.count("*").alias("copies")))
    return per_message.groupBy("queue", "day").agg(
        F.sum("copies").alias("n_rows"),
        F.count("*").alias("n_messages"),
        (F.sum("copies") - F.count("*")).alias("n_redelivered"),
        F.count_if(F.col("copies") > 1).alias("n_twice"),
    )
