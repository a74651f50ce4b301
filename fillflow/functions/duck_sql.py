"""Builders of DuckDB SQL text for the reference SQL of the queries.

The reference SQL restates a query for DuckDB over the same input tables, as
an independent check of the Spark plan. 256-bit words are handled as four
64-bit limbs in DuckDB's 128-bit integers: five long divisions by 10**18 give
the decimal text, and amounts (below 10**38) read their low 128 bits.
"""

from __future__ import annotations

_D18 = 10**18
_TWO64 = 2**64

# Hex normalization, contract and layout tables, and every exchange-address log once (CTE ``tagged``).
TAGGED_LOGS_SQL = """
WITH contracts AS (
    SELECT lower(regexp_replace(address, '^0[xX]', '')) AS addr, exchange, version, first_block
    FROM exchange_contracts
), layouts AS (
    SELECT lower(regexp_replace(topic0, '^0[xX]', '')) AS t0, event, version, topic_count, data_words,
           topic_fields, data_fields
    FROM event_layouts
), tagged AS (
    SELECT DISTINCT l.block_number, lower(regexp_replace(l.block_hash, '^0[xX]', '')) AS block_hash, l."timestamp",
           lower(regexp_replace(l.transaction_hash, '^0[xX]', '')) AS transaction_hash, l.ordinal, c.addr AS address,
           list_transform(l.topics, lambda x: lower(regexp_replace(x, '^0[xX]', ''))) AS topics,
           lower(regexp_replace(l.data, '^0[xX]', '')) AS data, c.exchange, c.version, c.first_block
    FROM logs l JOIN contracts c ON lower(regexp_replace(l.address, '^0[xX]', '')) = c.addr
)"""


def field(name: str) -> str:
    """The hex word of field ``name``: a topic after topic 0, or a data word."""
    return (f"coalesce(topics[list_position(topic_fields, '{name}') + 1], "
            f"substr(data, 64 * (list_position(data_fields, '{name}') - 1) + 1, 64))")


def scaled(x: str) -> str:
    """Exact ``x / 10**18`` as DECIMAL(38,18) for a non-negative HUGEINT expression."""
    return (f"CAST(CAST(({x}) // 1000000000000000000 AS VARCHAR) || '.' || "
            f"lpad(CAST(({x}) % 1000000000000000000 AS VARCHAR), 18, '0') AS DECIMAL(38,18))")


def ratio(m: str, t: str) -> str:
    """``m / t`` half up at 18 places as DECIMAL(38,18); 0 for ``t = 0``; NULL from 10**20."""
    q = f"(({m}) // ({t}))"
    x1 = f"((({m}) % ({t})) * 1000000000)"
    x2 = f"(({x1} % ({t})) * 1000000000)"
    up = f"(CASE WHEN 2 * ({x2} % ({t})) >= ({t}) THEN 1 ELSE 0 END)"
    units = f"({q} * 1000000000000000000 + ({x1} // ({t})) * 1000000000 + ({x2} // ({t})) + {up})"
    return (f"CASE WHEN ({t}) = 0 THEN CAST(0 AS DECIMAL(38,18)) "
            f"WHEN {q} < 100000000000000000000 THEN {scaled(units)} END")


def average(value: str, n: str) -> str:
    """The sum of DECIMAL(38,18) ``value`` over ``n`` rows, half up at 18 places (an aggregate)."""
    units = f"sum(CAST({value} * 1000000000000000000 AS HUGEINT))"
    return scaled(f"((2 * {units} + {n}) // (2 * {n}))")


def _limbs(word: str, prefix: str) -> str:
    return ", ".join(f"('0x' || substr({word}, {1 + 16 * k}, 16))::UHUGEINT AS {prefix}_{3 - k}" for k in range(4))


def _division(src: str, dst: str) -> list[str]:
    remainder = "CAST(0 AS UHUGEINT)"
    cols = []
    for k in (3, 2, 1, 0):
        current = f"(({remainder}) * CAST('{_TWO64}' AS UHUGEINT) + {src}_{k})"
        cols.append(f"{current} // CAST('{_D18}' AS UHUGEINT) AS {dst}_{k}")
        remainder = f"({current} % CAST('{_D18}' AS UHUGEINT))"
    cols.append(f"{remainder} AS {dst}_d")
    return cols


_ID_WORDS = {"a": "w_maker_asset", "b": "w_taker_asset", "c": "w_token"}
_FIELDS = {
    "order_hash": "w_order_hash", "maker": "w_maker", "taker": "w_taker", "maker_asset_id": "w_maker_asset",
    "taker_asset_id": "w_taker_asset", "token_id": "w_token", "side": "w_side",
    "maker_amount_filled": "w_maker_amount", "taker_amount_filled": "w_taker_amount", "fee": "w_fee",
    "builder": "w_builder", "metadata": "w_metadata", "taker_order_hash": "w_taker_order_hash",
    "taker_order_maker": "w_taker_order_maker",
}


def decoded_events_sql(event: str) -> str:
    """WITH clause ending in CTE ``ids``: decodable ``event`` logs with id text (a/b/c_text) and amounts m, t, f."""
    picks = ", ".join(f"{field(f)} AS {w}" for f, w in _FIELDS.items())
    parts = [TAGGED_LOGS_SQL + f""", events AS (
    SELECT t.*, y.event, y.topic_fields, y.data_fields
    FROM tagged t JOIN layouts y ON y.version = t.version AND y.t0 = t.topics[1]
    WHERE t.block_number >= t.first_block AND len(t.topics) = y.topic_count
      AND length(t.data) = 64 * y.data_words AND y.event = '{event}'
), words AS (
    SELECT block_number, ordinal, "timestamp", transaction_hash, exchange, version, {picks}
    FROM events
), n0 AS (
    SELECT *, {", ".join(_limbs(w, p + "0") for p, w in _ID_WORDS.items())} FROM words
)"""]
    for k in range(1, 6):
        cols = []
        for p in _ID_WORDS:
            cols += _division(f"{p}{k - 1}", f"{p}{k}")
        parts.append(f", n{k} AS (SELECT *, {', '.join(cols)} FROM n{k - 1})")
    texts = []
    for p, w in _ID_WORDS.items():
        digits = " || ".join(f"lpad(CAST({p}{k}_d AS VARCHAR), 18, '0')" for k in range(5, 0, -1))
        texts.append(f"CASE WHEN {w} IS NULL THEN NULL ELSE coalesce(nullif(ltrim({digits}, '0'), ''), '0') END AS {p}_text")
    parts.append(f""", ids AS (
    SELECT block_number, ordinal, "timestamp", transaction_hash, exchange, version, {", ".join(_FIELDS.values())},
           {", ".join(texts)},
           CAST(('0x' || substr(w_maker_amount, 33))::UHUGEINT AS HUGEINT) AS m,
           CAST(('0x' || substr(w_taker_amount, 33))::UHUGEINT AS HUGEINT) AS t,
           CAST(('0x' || substr(w_fee, 33))::UHUGEINT AS HUGEINT) AS f,
           CAST(('0x' || substr(w_side, 57))::BIGINT AS INTEGER) AS code
    FROM n5
)""")
    return "".join(parts)
