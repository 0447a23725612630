"""Parse and validate stored JSON responses from the price feed: ``{"data": [{"date": ..., "nav": ...}, ...]}``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundloom.functions.parsing import parse_date, parse_number
from fundloom.operators.common import with_columns_evaluated_once
from fundloom.schemas import columns
from fundloom.sources.batch_tables import KeyedTable

_ENTRY_SCHEMA = "struct<date: string, nav: string>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _parse_json_object(payload: Column, *fields: str) -> Column:
    """Parse the given fields from a payload, or return null if it is not exactly one JSON object.

    Spark stops parsing after the first JSON value and would accept trailing content. The payload is therefore wrapped
    in an array and followed by a sentinel element, and is valid only if the parser reaches the sentinel. The sentinel
    contains the payload's own digest, so a payload cannot forge it.
    """
    digest = F.sha2(payload, 256)
    wrapped_json = F.concat(
        F.lit("["), payload, F.lit(',{"end_of_payload":"'), digest, F.lit('"}]')
    )
    schema = f"array<struct<{', '.join([*fields, 'end_of_payload: string'])}>>"

    def unwrap_if_valid(items: Column) -> Column:
        return F.when(
            (F.size(items) == 2) & (F.get(items, 1)["end_of_payload"] == digest),
            F.get(items, 0),
        )

    return F.transform(
        F.array(F.from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS)),
        unwrap_if_valid,
    )[0]


def _parse_data_array(payload: Column, element_type: str) -> Column:
    return _parse_json_object(payload, f"data: array<{element_type}>")["data"]


def validate_payloads(payloads_df: DataFrame) -> DataFrame:
    """Add ``entries``, an array of (date, nav) strings that is null for rejected responses."""
    payload = F.col("payload")

    def parse_entry(text: Column, variant: Column) -> Column:
        return F.when(
            ~F.schema_of_variant(variant).eqNullSafe("STRING"),
            F.from_json(text, _ENTRY_SCHEMA),
        )

    # A single non-object element makes the typed parse return null, so fall back to parsing each element. As text, a
    # string containing JSON is indistinguishable from an object, so the array is also parsed as variants to check types.
    fallback_entries = F.zip_with(
        _parse_data_array(payload, "string"),
        F.coalesce(_parse_data_array(payload, "variant"), F.array()),
        parse_entry,
    )
    entries = F.when(
        F.col("amfi_code").isNotNull(),
        F.coalesce(_parse_data_array(payload, _ENTRY_SCHEMA), fallback_entries),
    )
    return with_columns_evaluated_once(payloads_df, entries=entries)


def get_rejected_payloads(validated_df: DataFrame) -> DataFrame:
    """Return the distinct rejected responses with their original payload and rejection ``reason``."""
    reason = (
        F.when(F.col("amfi_code").isNull(), "missing_code")
        .when(F.coalesce(F.trim("payload"), F.lit("")) == "", "empty_body")
        .when(_parse_json_object(F.col("payload")).isNull(), "not_a_json_object")
        .otherwise("no_price_list")
    )
    rejected_df = validated_df.where(F.col("entries").isNull())
    return rejected_df.select(
        "seq", "amfi_code", "payload", reason.alias("reason")
    ).distinct()


def open_rejects_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table of rejected responses, keyed by ``seq`` so that redeliveries are stored only once."""
    return KeyedTable(
        spark,
        path,
        columns("seq bigint, amfi_code string, payload string, reason string"),
        ["seq"],
    )


def flatten_payloads(validated_df: DataFrame) -> DataFrame:
    """Explode the accepted responses into one row (seq, position, amfi_code, date, nav) per entry."""
    exploded_df = validated_df.select(
        "seq", "amfi_code", F.posexplode("entries").alias("position", "entry")
    )
    parsed_df = with_columns_evaluated_once(
        exploded_df,
        date=parse_date(F.col("entry.date")),
        nav=parse_number(F.col("entry.nav"), strip_commas=True),
    )
    return parsed_df.select("seq", "position", "amfi_code", "date", "nav")


def feed_priority(seq: Column, position: Column) -> Column:
    """Build the priority key for prices with the same fund and date: latest response, then earliest array position."""
    return F.struct(seq.alias("seq"), (-position).alias("earliness"))


def deduplicate_feed_prices(feed_prices_df: DataFrame) -> DataFrame:
    """Keep the highest-priority price per fund and date, ignoring rows without a date or a positive NAV."""
    highest_priority_price = F.max_by(
        F.struct("nav", "seq", "position"),
        feed_priority(F.col("seq"), F.col("position")),
    )
    return (
        feed_prices_df.where(F.col("date").isNotNull() & (F.col("nav") > 0))
        .groupBy("amfi_code", "date")
        .agg(highest_priority_price.alias("winner"))
        .select("amfi_code", "date", "winner.*")
    )
