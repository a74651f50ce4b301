"""Exchange logs: selection, layout matching, decoding and quarantine.

The exchange contracts and the event layouts are data. A log belongs to an
exchange when its address (case-blind, ``0x`` ignored) is a contract address;
it is decodable when its contract's version has a layout with its topic 0 and
the log has exactly that layout's topic count and data length. Decoding is
driven by the layout's field names, so a new layout needs no code change.

Both lookup tables are tiny. They are joined without hints: Spark's planner
broadcasts a side whose estimated size is below
``spark.sql.autoBroadcastJoinThreshold`` and adaptive execution re-checks the
real size at run time, so the log table is never shuffled for them while a
lookup table that grew large would fall back to a shuffle join. Repeated logs are removed once,
after both lookups have dropped every log that is not needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillflow.functions.hexcodec import (
    WORD_HEX,
    address_of,
    bare_hex,
    bare_hex_array,
    small_uint,
    uint256_amount,
    uint256_text,
    word,
)
from fillflow.functions.duck_sql import TAGGED_LOGS_SQL

LOG_COLUMNS = [
    "block_number", "block_hash", "timestamp", "transaction_hash", "ordinal",
    "address", "topics", "data",
]

# Decoded field names by kind. Hashes and opaque words stay 64 hex digits.
HASH_FIELDS = ["order_hash", "taker_order_hash", "builder", "metadata"]
ADDRESS_FIELDS = ["maker", "taker", "taker_order_maker"]
ID_FIELDS = ["maker_asset_id", "taker_asset_id", "token_id"]
AMOUNT_FIELDS = ["maker_amount_filled", "taker_amount_filled", "fee"]
CODE_FIELDS = ["side"]
WORD_FIELDS = HASH_FIELDS + ADDRESS_FIELDS + ID_FIELDS + AMOUNT_FIELDS + CODE_FIELDS

DECODED_COLUMNS = [
    "block_number", "ordinal", "transaction_hash", "timestamp", "exchange", "version",
    "event", "order_hash", "maker", "taker", "taker_order_hash", "taker_order_maker",
    "maker_asset_id", "taker_asset_id", "token_id", "side", "maker_amount_filled",
    "taker_amount_filled", "fee", "builder", "metadata",
]


def tagged_exchange_logs(logs: DataFrame, contracts: DataFrame, dedupe: bool = True,
                         with_block_hash: bool = False) -> DataFrame:
    """Every log at an exchange contract address, once per ``(block_number, ordinal)``.

    Hex columns come out bare and lowercase. ``exchange``, ``version`` and
    ``first_block`` come from the contract; the first-block rule is not applied.
    ``dedupe=False`` skips the de-duplication for inputs already free of copies
    (a block stream de-duplicated by block number). ``block_hash`` is carried
    only on request, so decoding never reads it.
    """
    lookup = contracts.select(
        bare_hex(F.col("address")).alias("_contract"), "exchange", "version", "first_block",
    )
    joined = logs.withColumn("_contract", bare_hex(F.col("address"))).join(
        lookup, "_contract",
    )
    block_hash = [bare_hex(F.col("block_hash")).alias("block_hash")] if with_block_hash else []
    normalized = joined.select(
        "block_number",
        *block_hash,
        "timestamp",
        bare_hex(F.col("transaction_hash")).alias("transaction_hash"),
        "ordinal",
        F.col("_contract").alias("address"),
        bare_hex_array(F.col("topics")).alias("topics"),
        bare_hex(F.col("data")).alias("data"),
        "exchange", "version", "first_block",
    )
    # Rows sharing (block_number, ordinal) are identical copies, so a distinct
    # over the normalized columns keeps one of each. It plans as a hash
    # aggregate with map-side combining, where dropDuplicates would sort.
    return normalized.distinct() if dedupe else normalized


def exchange_logs(logs: DataFrame, contracts: DataFrame) -> DataFrame:
    """Logs emitted by an exchange contract from its first block, tagged with exchange and version."""
    tagged = tagged_exchange_logs(logs, contracts, with_block_hash=True)
    return tagged.where(F.col("block_number") >= F.col("first_block")).select(*LOG_COLUMNS, "exchange", "version")


def _field_slots() -> F.Column:
    """Where a layout keeps each known field: n for topic n, -n for data word n, NULL if absent."""
    def slot(name: str) -> F.Column:
        topic = F.array_position(F.col("topic_fields"), name).cast("int")
        data = F.array_position(F.col("data_fields"), name).cast("int")
        return F.when(topic > 0, topic).when(data > 0, -data)

    return F.struct(*[slot(f).alias(f) for f in WORD_FIELDS]).alias("slots")


def classified_exchange_logs(logs: DataFrame, contracts: DataFrame, layouts: DataFrame,
                             dedupe: bool = True) -> DataFrame:
    """Exchange logs with their layout (if any) and ``reason`` (NULL when decodable).

    ``reason`` is ``before_first_block``, ``other_event`` (no layout of the
    contract's version has this topic 0) or ``bad_shape`` (wrong topic count,
    wrong data length or no data).
    """
    lookup = layouts.select(
        "version",
        bare_hex(F.col("topic0")).alias("_topic0"),
        "event", "topic_count", "data_words", _field_slots(),
    )
    tagged = tagged_exchange_logs(logs, contracts, dedupe).withColumn("_topic0", F.get(F.col("topics"), 0))
    joined = tagged.join(lookup, ["version", "_topic0"], "left")
    fits = (F.size("topics") == F.col("topic_count")) & (
        F.length("data") == F.col("data_words") * F.lit(WORD_HEX)
    )
    reason = (
        F.when(F.col("block_number") < F.col("first_block"), F.lit("before_first_block"))
        .when(F.col("event").isNull(), F.lit("other_event"))
        .when(~F.coalesce(fits, F.lit(False)), F.lit("bad_shape"))
    )
    return joined.withColumn("reason", reason).drop("_topic0")


def _field_hex(name: str):
    """The hex word of field ``name``: a topic after topic 0, or a data word."""
    slot = F.col(f"slots.{name}")
    return F.when(slot > 0, F.get(F.col("topics"), slot)).when(slot < 0, word(F.col("data"), -slot - 1))


def decode(classified: DataFrame, dedupe: bool = False) -> DataFrame:
    """Split decodable exchange logs into one typed column per known field name.

    ``dedupe`` removes repeated logs here, where only the fields of decodable logs are left to shuffle.
    """
    ok = classified.where(F.col("reason").isNull())
    words = ok.select(
        "block_number", "ordinal", "transaction_hash", "timestamp", "exchange", "version", "event",
        *[_field_hex(f).alias(f"_w_{f}") for f in WORD_FIELDS],
    )
    if dedupe:
        words = words.distinct()
    where = F.concat(F.lit(" at block "), F.col("block_number").cast("string"),
                     F.lit(" ordinal "), F.col("ordinal").cast("string"))
    out = {}
    for f in HASH_FIELDS:
        out[f] = F.col(f"_w_{f}")
    for f in ADDRESS_FIELDS:
        out[f] = address_of(F.col(f"_w_{f}"))
    for f in ID_FIELDS:
        out[f] = uint256_text(f"_w_{f}")
    for f in AMOUNT_FIELDS:
        out[f] = uint256_amount(F.col(f"_w_{f}"), F.concat(F.lit(f), where))
    for f in CODE_FIELDS:
        out[f] = small_uint(F.col(f"_w_{f}"))
    return words.select(
        *[out[c].alias(c) if c in out else F.col(c) for c in DECODED_COLUMNS]
    )


def decoded_logs(logs: DataFrame, contracts: DataFrame, layouts: DataFrame, dedupe: bool = True) -> DataFrame:
    """Every exchange log that fits a layout of its contract's version, as one wide typed row."""
    return decode(classified_exchange_logs(logs, contracts, layouts, dedupe=False), dedupe)


def rejected_exchange_logs(logs: DataFrame, contracts: DataFrame, layouts: DataFrame) -> DataFrame:
    """Exchange-address logs that no layout accepts, with the reason, so skipped data stays visible."""
    c = classified_exchange_logs(logs, contracts, layouts)
    return c.where(F.col("reason").isNotNull()).select(
        "block_number", "ordinal", "transaction_hash", "address", "topics", "data",
        "exchange", "version", "reason",
    )


# ------------------------------------------------------------ reference SQL

# exchange_logs as DuckDB SQL.
EXCHANGE_LOGS_SQL = TAGGED_LOGS_SQL + """
SELECT block_number, block_hash, "timestamp", transaction_hash, ordinal, address, topics, data, exchange, version
FROM tagged WHERE block_number >= first_block
"""

# rejected_exchange_logs as DuckDB SQL.
REJECTED_EXCHANGE_LOGS_SQL = TAGGED_LOGS_SQL + """
SELECT t.block_number, t.ordinal, t.transaction_hash, t.address, t.topics, t.data, t.exchange, t.version,
       CASE WHEN t.block_number < t.first_block THEN 'before_first_block'
            WHEN y.event IS NULL THEN 'other_event'
            ELSE 'bad_shape' END AS reason
FROM tagged t LEFT JOIN layouts y ON y.version = t.version AND y.t0 = t.topics[1]
WHERE t.block_number < t.first_block OR y.event IS NULL
   OR NOT coalesce(len(t.topics) = y.topic_count AND length(t.data) = 64 * y.data_words, false)
"""
