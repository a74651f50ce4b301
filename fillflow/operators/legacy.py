"""The old fills export, brought to the current fills schema.

The export predates the v2 columns. The upgrade adds them with the v2
migration's defaults (version ``v1``, side code 0, the rest NULL) and never
recomputes stored values: side and price stay as exported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillflow.schemas import FILL_COLUMNS, FILLS
from fillflow.operators.fills import FILLS_WITH_SQL


def upgraded_legacy_fills(legacy: DataFrame) -> DataFrame:
    """Legacy rows in the fills schema plus ``created_at`` (load time)."""
    types = {f.name: f.dataType for f in FILLS.fields}
    defaults = {
        "exchange_version": F.lit("v1"),
        "side_raw": F.lit(0),
        "token_id": F.lit(None),
        "builder": F.lit(None),
        "metadata": F.lit(None),
        "timestamp": F.lit(None),
        "ordinal": F.lit(None),
        "exchange": F.lit(None),
    }
    cols = [
        (defaults[c] if c in defaults else F.col(c)).cast(types[c]).alias(c) for c in FILL_COLUMNS
    ]
    return legacy.select(*cols, "created_at")


def fill_history(legacy: DataFrame, fills: DataFrame) -> DataFrame:
    """All history in one table: the upgraded export followed by the decoded fills, tagged by ``source``.

    The two cover disjoint block ranges, so nothing is de-duplicated across them.
    """
    old = upgraded_legacy_fills(legacy).drop("created_at").select(F.lit("legacy").alias("source"), *FILL_COLUMNS)
    new = fills.select(F.lit("logs").alias("source"), *FILL_COLUMNS)
    return old.unionByName(new)


# upgraded_legacy_fills as DuckDB SQL: stored columns unchanged, upgrade defaults added.
UPGRADED_LEGACY_FILLS_SQL = """
SELECT id, transaction_hash, CAST(NULL AS TIMESTAMPTZ) AS "timestamp", order_hash, maker, taker,
       maker_asset_id, taker_asset_id, maker_amount_filled, taker_amount_filled, fee, block_number,
       side, price, CAST(NULL AS BIGINT) AS ordinal, 'v1' AS exchange_version,
       CAST(NULL AS VARCHAR) AS token_id, CAST(0 AS INTEGER) AS side_raw,
       CAST(NULL AS VARCHAR) AS builder, CAST(NULL AS VARCHAR) AS metadata,
       CAST(NULL AS VARCHAR) AS exchange, created_at
FROM legacy_fills
"""

# fill_history as DuckDB SQL: the upgraded export, then the decoded fills, tagged by source.
FILL_HISTORY_SQL = FILLS_WITH_SQL + ", old AS (" + UPGRADED_LEGACY_FILLS_SQL + """)
SELECT 'legacy' AS source, id, transaction_hash, "timestamp", order_hash, maker, taker, maker_asset_id, taker_asset_id,
       maker_amount_filled, taker_amount_filled, fee, block_number, side, price, ordinal, exchange_version,
       token_id, side_raw, builder, metadata, exchange
FROM old
UNION ALL
SELECT 'logs' AS source, * FROM fills
"""
