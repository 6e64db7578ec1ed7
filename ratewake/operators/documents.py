"""Parse calendar documents into typed events, without shuffles or Python UDFs.

A document is ``{"days": [{"events": [{...}]}]}`` as JSON or a JavaScript object literal. Columns
other than ``payload`` pass through every step, so each event can be traced to its fetch.

The larger column expressions are cached. They are immutable, and building one takes thousands of
calls into the JVM, which a stream would otherwise repeat for every micro-batch.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewake.functions.figures import parse_number, surprise
from ratewake.functions.lookups import UNKNOWN_CURRENCY, country_to_currency
from ratewake.functions.text import drop_trailing_commas, repair_payload, strip_markup
from ratewake.functions.times import (
    eastern_to_utc,
    format_partition_month,
    is_untimed,
    format_month,
    parse_event_time,
)
from ratewake.operators.rows import with_columns_no_pushdown
from ratewake.schemas import FIGURES

EVENT_KEY = ("payload_id", "day_index", "event_index")

# Unlike STRING, VARIANT distinguishes strings from numbers and explicit nulls from missing fields.
_EVENT_SCHEMA = """STRUCT<
    name: VARIANT, title: VARIANT, country: VARIANT, date: STRING, timeLabel: STRING,
    impactTitle: STRING, impactName: STRING, actual: VARIANT, forecast: VARIANT, previous: VARIANT
>"""
_ENVELOPE_SCHEMA = f"""
    documents ARRAY<STRUCT<days: ARRAY<STRUCT<events: ARRAY<{_EVENT_SCHEMA}>>>>>,
    complete BOOLEAN,
    corrupt STRING
"""
_LENIENT_JSON_OPTIONS = {
    "allowUnquotedFieldNames": "true",
    "allowSingleQuotes": "true",
    "allowComments": "true",
    "columnNameOfCorruptRecord": "corrupt",
}


def build_repair_report(payloads: DataFrame) -> DataFrame:
    """Return each repaired payload and whether the repair changed it."""
    repaired = payloads.withColumn("repaired", repair_payload(F.col("payload")))
    changed = ~F.col("repaired").eqNullSafe(F.col("payload"))
    return repaired.select("payload_id", "repaired", changed.alias("changed"))


def decode_documents(payloads: DataFrame) -> DataFrame:
    """Replace ``payload`` with the decoded ``days`` column, which is null for invalid documents.

    A valid document is a single object in which ``days`` and each day's ``events`` are either
    missing or arrays of objects.
    """
    parsed = (
        payloads.withColumn("payload", repair_payload(F.col("payload")))
        .withColumn("payload", drop_trailing_commas(F.col("payload")))
        .withColumn("envelope", _parse_in_envelope(F.col("payload")))
    )
    return with_columns_no_pushdown(parsed, days=_validated_days()).drop(
        "payload", "envelope"
    )


def flatten_events(documents: DataFrame, *, keep_empty: bool = False) -> DataFrame:
    """Explode documents to one row per event, with array indices and cleaned title and figures.

    With ``keep_empty``, failed documents and days without events are kept as rows with a null
    ``event_index``, so a single pass yields both the events and each document's status.
    """
    explode = F.posexplode_outer if keep_empty else F.posexplode
    return (
        documents.withColumn("failed", F.col("days").isNull())
        .select("*", explode("days").alias("day_index", "day"))
        .select("*", explode("day.events").alias("event_index", "event"))
        .withColumns(_event_fields())
        .withColumns(_clean_text_columns())
        .drop("days", "day", "event")
    )


def with_event_time(events: DataFrame) -> DataFrame:
    """Add ``datetime_utc`` to flattened events; it is null if the time cannot be parsed."""
    local_time = parse_event_time(F.col("date_text"), F.col("time_label"))
    return (
        with_columns_no_pushdown(events, wall_time=local_time)
        .withColumn("datetime_utc", eastern_to_utc(F.col("wall_time")))
        .drop("wall_time")
    )


def parse_documents(payloads: DataFrame) -> DataFrame:
    """Parse payloads into events with numeric figures, a surprise factor and a timestamp.

    Documents without events yield placeholder rows. Use ``filter_timestamped_events`` for the
    rows to store and ``summarize_document_status`` for the status report.
    """
    events = with_event_time(
        flatten_events(decode_documents(payloads), keep_empty=True)
    )
    return (
        events.withColumns(_parse_figure_columns())
        .withColumn("surprise_factor", surprise())
        .drop("date_text", "time_label")
    )


def filter_timestamped_events(parsed: DataFrame) -> DataFrame:
    """Return the parsed events that have a valid timestamp."""
    return parsed.filter(F.col("datetime_utc").isNotNull())


def with_currency(events: DataFrame, currencies: DataFrame | None = None) -> DataFrame:
    """Add ``currency`` from a lookup table, or from the major-economy mapping if none is given."""
    if currencies is None:
        return events.withColumn("currency", country_to_currency(F.col("country")))
    return events.join(currencies, "country", "left").fillna(
        {"currency": UNKNOWN_CURRENCY}
    )


def summarize_document_status(parsed: DataFrame) -> DataFrame:
    """Return each document's ``status`` and its counts of timestamped and dropped events."""
    return (
        parsed.groupBy("payload_id", "feed_id", "year", "month", "failed")
        .agg(
            F.count("datetime_utc").alias("n_rows"),
            (F.count("event_index") - F.count("datetime_utc")).alias("n_dropped"),
        )
        .withColumn(
            "status",
            F.when(F.col("failed"), "failed")
            .when(F.col("n_rows") > 0, "loaded")
            .otherwise("empty"),
        )
    )


def build_figure_report(events: DataFrame) -> DataFrame:
    """Report the cleaned text, parsed value and scaled value per flattened event and figure."""
    cleaned = F.col("cleaned")
    figures = [
        F.struct(F.lit(name).alias("field"), F.col(name).alias("cleaned"))
        for name in FIGURES
    ]
    return events.select(*EVENT_KEY, F.inline(F.array(*figures))).withColumns(
        {
            "value": parse_number(cleaned),
            "scaled_value": parse_number(cleaned, scale_suffixes=True),
        }
    )


def build_timestamp_report(events: DataFrame) -> DataFrame:
    """Report each flattened event's UTC timestamp, flagging those outside the document's month."""
    return with_event_time(events).select(
        *EVENT_KEY,
        is_untimed(F.col("time_label")).alias("untimed"),
        "datetime_utc",
        (format_month("datetime_utc") != format_partition_month()).alias(
            "outside_month"
        ),
    )


def _parse_in_envelope(text: Column) -> Column:
    """Parse ``text`` inside an envelope so Spark does not stop after the first JSON value."""
    wrapped = F.concat(F.lit('{"documents": ['), text, F.lit('\n], "complete": true}'))
    return F.from_json(wrapped, _ENVELOPE_SCHEMA, _LENIENT_JSON_OPTIONS)


@cache
def _validated_days() -> Column:
    envelope = F.col("envelope")
    document = F.get(envelope["documents"], 0)
    days = F.coalesce(document["days"], F.array())
    is_valid = (
        envelope["corrupt"].isNull()
        & envelope["complete"]
        & (F.size(envelope["documents"]) == 1)
        & document.isNotNull()
        & ~_has_null_item(days)
        & ~_has_null_list(document["days"], F.col("payload"))
    )
    return F.when(is_valid, days)


@cache
def _event_fields() -> dict[str, Column]:
    event = F.col("event")
    name = event["name"]
    country = event["country"]
    impact = event["impactTitle"]
    return {
        "title": _string_or_null(
            F.when(name.cast("string") != "", name).otherwise(event["title"])
        ),
        "country": F.when(country.isNull(), "").otherwise(country.cast("string")),
        "impact": F.when(impact != "", impact).otherwise(event["impactName"]),
        "date_text": event["date"],
        "time_label": event["timeLabel"],
        **{figure: _string_or_null(event[figure]) for figure in FIGURES},
    }


@cache
def _clean_text_columns() -> dict[str, Column]:
    return {name: strip_markup(F.col(name)) for name in ("title", *FIGURES)}


@cache
def _parse_figure_columns() -> dict[str, Column]:
    return {figure: parse_number(F.col(figure)) for figure in FIGURES}


def _string_or_null(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def _has_null_item(days: Column) -> Column:
    return F.exists(
        days,
        lambda day: day.isNull() | F.exists(day["events"], F.isnull).eqNullSafe(True),
    )


def _has_null_list(days: Column, text: Column) -> Column:
    """Check whether ``days`` or any ``events`` array is explicitly ``null`` rather than missing.

    Structs cannot distinguish the two, so only documents with a null array are reparsed as maps.
    """

    def is_explicit_null(fields: Column, key: str) -> Column:
        return F.map_contains_key(fields, key) & fields[key].isNull()

    top_level = F.from_json(text, "MAP<STRING, STRING>", _LENIENT_JSON_OPTIONS)
    day_level = F.from_json(
        text, "days ARRAY<MAP<STRING, STRING>>", _LENIENT_JSON_OPTIONS
    )["days"]
    return (
        F.when(days.isNull(), is_explicit_null(top_level, "days"))
        .when(
            F.exists(days, lambda day: day["events"].isNull()),
            F.exists(day_level, lambda day: is_explicit_null(day, "events")),
        )
        .otherwise(False)
    )
