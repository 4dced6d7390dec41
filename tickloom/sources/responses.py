"""Parsers that flatten vendor HTTP responses to one row per quoted price.

Neither parser fails on a bad response. Both return a ``problem`` column, which is null for valid
entries and otherwise holds the rejection reason.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import finite_or_null
from tickloom.functions.payloads import number_value, string_value, with_json_object
from tickloom.functions.times import SECOND, floor_time, parse_timestamp
from tickloom.operators.ticks import has_tick_key
from tickloom.session import scoped_settings
from tickloom.workspace import materialize

FAILED_RESPONSE = "failed_response"
UNUSABLE_ENTRY = "unusable_entry"
RATE_DECIMALS = 3
# Raw prices in an exchange snapshot. The published price is ``last``, rounded.
BOOK_PRICES = ("bid", "ask", "last")

# Schemas of the response fields in use. Variants preserve a value's JSON type for later validation.
LISTING_DATA = """array<struct<
    symbol variant,
    quote map<string, struct<price variant, market_cap variant, last_updated string>>
>>"""
MARKET_SYMBOLS = """map<string, struct<
    symbol variant, baseAsset variant, quoteAsset variant,
    stats struct<lastPrice string, bidPrice string, askPrice string>
>>"""

_DECIMAL_PATTERN = r"\A[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"


def parse_listing_entries(
    responses: DataFrame, quotes: Collection[str] | None = None
) -> DataFrame:
    """Return one row per listed coin and quote currency, optionally filtered to the currencies in ``quotes``."""
    elements = _parse_responses(responses, "data").select(
        "*",
        F.posexplode_outer(F.try_variant_get("content", "$", LISTING_DATA)).alias(
            "position", "element"
        ),
    )
    entries = elements.select(
        "*", F.explode_outer("element.quote").alias("quote", "entry")
    )
    quote_filter = (
        F.col("quote").isNotNull() if quotes is None else F.col("quote").isin(*quotes)
    )
    ticks = entries.filter(F.col("failed") | quote_filter).select(
        "response_id",
        (F.col("position") + 1).alias("element_no"),
        string_value("element.symbol").alias("base"),
        "quote",
        finite_or_null(number_value("entry.price")).alias("price"),
        finite_or_null(number_value("entry.market_cap")).alias("market_cap"),
        parse_timestamp("entry.last_updated").alias("ts"),
        F.replace("entry.last_updated", F.lit("Z"), F.lit("+00:00")).alias(
            "last_updated"
        ),
        "received_at",
        "failed",
    )
    return _with_rejection_reason(ticks, has_tick_key())


def parse_market_entries(
    responses: DataFrame, pairs: Collection[tuple[str, str]] | None = None
) -> DataFrame:
    """Return one row per pair in each exchange snapshot, with the fetch time truncated to seconds as ``ts``.

    ``pairs`` filters the snapshot to the given ``(base, quote)`` pairs. These are matched by pair name,
    so their entries are valid even if they omit the asset names.
    """
    entries = _parse_responses(responses, "result").select(
        "*",
        F.explode_outer(
            F.try_variant_get("content", "$.symbols", MARKET_SYMBOLS)
        ).alias("pair_name", "entry"),
    )
    pair_filter = F.col("pair_name").isNotNull()
    base = string_value("entry.baseAsset")
    quote = string_value("entry.quoteAsset")
    if pairs is not None:
        pair_lookup = F.create_map(
            *(F.lit(item) for pair in pairs for item in ("".join(pair), list(pair)))
        )
        asset_names = F.try_element_at(
            pair_lookup.cast("map<string, array<string>>"), F.col("pair_name")
        )
        pair_filter = asset_names.isNotNull()
        base = asset_names[0]
        quote = asset_names[1]
    ticks = entries.filter(F.col("failed") | pair_filter).select(
        "response_id",
        "pair_name",
        string_value("entry.symbol").alias("symbol"),
        base.alias("base"),
        quote.alias("quote"),
        _parse_rounded_decimal(F.col("entry.stats.lastPrice")).alias("price"),
        *(
            _parse_decimal(F.col(f"entry.stats.{name}Price")).alias(name)
            for name in BOOK_PRICES
        ),
        floor_time("received_at", SECOND).alias("ts"),
        "received_at",
        "failed",
    )
    return _with_rejection_reason(ticks, has_tick_key() & F.col("price").isNotNull())


def materialize_parsed(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame derived from parsed entries, so that the responses are parsed only once.

    Also allows duplicate object keys, which are valid JSON but by default invalidate the whole response.
    """
    with scoped_settings(
        df.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"}
    ):
        return materialize(df, "entries")


def _parse_responses(responses: DataFrame, field: str) -> DataFrame:
    raw_responses = responses.select(
        "response_id",
        F.col("fetched_at").alias("received_at"),
        F.when(F.col("http_status") == 200, F.col("body")).alias("body"),
    )
    # A single shuffle co-locates duplicates, parallelizes parsing, and puts the partitions in publishing order.
    num_partitions = int(
        responses.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    deduplicated = raw_responses.repartitionByRange(
        num_partitions, "response_id"
    ).dropDuplicates(["response_id"])
    parsed = with_json_object(deduplicated, "answer", "body", f"{field} variant")
    payload = F.col("answer")
    return parsed.select(
        "response_id",
        "received_at",
        payload.isNull().alias("failed"),
        payload[field].alias("content"),
    )


def _with_rejection_reason(ticks: DataFrame, is_valid: Column) -> DataFrame:
    reason = F.when(F.col("failed"), FAILED_RESPONSE).when(~is_valid, UNUSABLE_ENTRY)
    return ticks.withColumn("problem", reason).drop("failed")


def _parse_decimal(text: Column) -> Column:
    return F.when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def _parse_rounded_decimal(text: Column) -> Column:
    # Round as a decimal so that ties are resolved on the exact input digits. Values that overflow
    # the decimal fall back to a double, which has no fractional part at that magnitude.
    rounded = F.bround(text.try_cast("decimal(38, 20)"), RATE_DECIMALS).cast("double")
    return F.coalesce(
        F.when(text.rlike(_DECIMAL_PATTERN), rounded), _parse_decimal(text)
    )
