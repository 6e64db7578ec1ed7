"""Calendar data quality checks: load status, changes between fetches and unmatched events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewake.functions.lookups import (
    encode_impact,
    encode_impact_title,
    is_significant,
)
from ratewake.operators.alignment import (
    JOIN_KEY,
    count_candles,
    explode_by_currency,
    with_hour,
)
from ratewake.operators.coverage import cross_join_covered_months
from ratewake.operators.documents import (
    decode_documents,
    summarize_document_status,
    parse_documents,
    filter_timestamped_events,
)
from ratewake.operators.fetches import FEED_MONTH
from ratewake.operators.rows import flag_matches
from ratewake.session import broadcast_if_small
from ratewake.settings import Coverage


def build_load_report(payloads: DataFrame, coverage: Coverage) -> DataFrame:
    """Report the load status (loaded, failed, empty or missing) per feed and covered month."""
    count_exprs = {
        "n_documents": F.count("*"),
        "n_failed": F.count_if("failed"),
        "n_events": F.sum("n_rows"),
        "n_dropped": F.sum("n_dropped"),
    }
    monthly_counts = (
        summarize_document_status(parse_documents(payloads))
        .groupBy(*FEED_MONTH)
        .agg(*[expr.alias(name) for name, expr in count_exprs.items()])
    )
    status = (
        F.when(F.col("n_documents") == 0, "missing")
        .when(F.col("n_events") > 0, "loaded")
        .when(F.col("n_failed") > 0, "failed")
        .otherwise("empty")
    )
    return (
        cross_join_covered_months(payloads.select("feed_id").distinct(), coverage)
        .join(monthly_counts, FEED_MONTH, "left")
        .fillna(0, list(count_exprs))
        .withColumn("status", status)
    )


def diff_fetches(payloads: DataFrame) -> DataFrame:
    """Return events whose counts differ between the first and last fetch of a feed month.

    Fetches without events are ignored. Months fetched only once are never decoded, and only
    the two fetches being compared are fully parsed.
    """
    refetched = payloads.groupBy(*FEED_MONTH).count().filter(F.col("count") > 1)
    has_events = F.exists("days", lambda day: F.size(day["events"]) > 0)
    fetch = F.struct("fetched_at", "payload_id")
    fetch_ids = (
        decode_documents(
            payloads.join(broadcast_if_small(refetched), FEED_MONTH, "left_semi")
        )
        .filter(has_events)
        .groupBy(*FEED_MONTH)
        .agg(
            F.min(fetch)["payload_id"].alias("first"),
            F.max(fetch)["payload_id"].alias("last"),
        )
        .filter(F.col("first") != F.col("last"))
        .unpivot([], ["first", "last"], "fetch", "payload_id")
    )
    return (
        filter_timestamped_events(
            parse_documents(payloads.join(broadcast_if_small(fetch_ids), "payload_id"))
        )
        .groupBy(*FEED_MONTH, "title", "country", "datetime_utc", "actual", "forecast")
        .agg(
            *[
                F.count_if(F.col("fetch") == side).alias(f"n_{side}")
                for side in ("first", "last")
            ]
        )
        .filter(F.col("n_first") != F.col("n_last"))
    )


def audit_impact_labels(events: DataFrame) -> DataFrame:
    """Report row counts, the significance flag and both encodings for each impact label."""
    impact = F.col("impact")
    return (
        events.groupBy(impact)
        .agg(F.count("*").alias("n_rows"), F.count("actual").alias("n_with_actual"))
        .withColumns(
            {
                "significant": is_significant(impact),
                "short_code": encode_impact(impact),
                "title_code": encode_impact_title(impact),
            }
        )
    )


def find_unmapped_countries(events: DataFrame, currencies: DataFrame) -> DataFrame:
    """Return countries missing from the lookup, suggesting a currency by normalized name."""
    significant = F.col("actual").isNotNull() & is_significant(F.col("impact"))
    normalized_country = F.lower(F.trim("country")).alias("spelling")
    suggestions = currencies.groupBy(normalized_country).agg(
        F.min("currency").alias("suggested_currency")
    )
    return (
        events.join(broadcast_if_small(currencies), "country", "left_anti")
        .groupBy("country", "event_id")
        .agg(F.count("*").alias("n_rows"), F.bool_or(significant).alias("significant"))
        .groupBy("country")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count("*").alias("n_releases"),
            F.count_if("significant").alias("n_significant"),
        )
        .select("*", normalized_country)
        .join(suggestions, "spelling", "left")
        .drop("spelling")
    )


def build_match_funnel(events: DataFrame, candles: DataFrame) -> DataFrame:
    """Count events that reach gold or are dropped, by outcome, currency and month partition."""
    group_keys = ["currency", "year", "month", "outcome"]
    filter_outcome = F.when(~is_significant(F.col("impact")), "low_impact").when(
        F.col("actual").isNull(), "no_actual"
    )
    hourly_counts = (
        with_hour(events)
        .withColumn("outcome", filter_outcome)
        .groupBy(
            *group_keys, F.when(F.col("outcome").isNull(), F.col("hour")).alias("hour")
        )
        .count()
    )
    quoted_currencies = explode_by_currency(candles.select("pair").distinct())
    join_outcome = (
        F.when(~F.col("quoted"), "no_pair")
        .when(F.col("n_candles").isNull(), "no_candle")
        .otherwise("matched")
    )
    joined = hourly_counts.join(count_candles(candles), JOIN_KEY, "left")
    return (
        flag_matches(joined, quoted_currencies, ["currency"], "quoted")
        .withColumn("outcome", F.coalesce("outcome", join_outcome))
        .groupBy(*group_keys)
        .agg(
            F.sum("count").alias("n_events"),
            F.zeroifnull(F.sum(F.col("count") * F.col("n_candles"))).alias(
                "n_gold_rows"
            ),
        )
    )
