"""Operators for exploding delimited lists and looking up the ids they contain.

See `tillroll.functions.lists` for how lists are tokenized and how tokens are parsed as ids.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import list_items, ordered_list, token_id
from tillroll.operators.constants import collect_as_constant_array
from tillroll.operators.skew import LookupJoin, join_skewed

# Spark scans a map literal linearly, so a join is faster for larger lookup tables.
MAX_INLINE_LOOKUP_ROWS = 500


def explode_list(
    rows: DataFrame,
    column: str,
    sep: str = ",",
    keep_blank: bool = True,
    *,
    token: str = "token",
    position: str = "token_number",
) -> DataFrame:
    """Explode a delimited list column into one row per token, with the token's 1-based position.

    With `keep_blank`, empty tokens are kept and a null list produces one row with a null token and position.
    """
    other_columns = [name for name in rows.columns if name != column]
    lists_df = rows if keep_blank else rows.where(F.col(column) != "")
    tokens_df = lists_df.select(
        *other_columns,
        F.posexplode_outer(list_items(column, sep)).alias(position, token),
    )
    tokens_df = tokens_df.withColumns(
        {position: F.col(position) + 1, token: F.trim(token)}
    )
    return tokens_df if keep_blank else tokens_df.where(F.col(token) != "")


def lookup_tokens(
    rows: DataFrame, token: str, lookup: DataFrame, key: str, how: LookupJoin = "inner"
) -> DataFrame:
    """Parse string tokens as ids and join them to `lookup` on its numeric `key`. Malformed tokens never raise."""
    parsed_df = rows.withColumn("_spelled", token_id(token))
    return join_skewed(
        parsed_df, lookup.withColumn("_spelled", F.col(key)), "_spelled", how
    ).drop("_spelled")


def constant_map(lookup: DataFrame, key: str, value: Column) -> Column | None:
    """Return a map literal from the unique `key` to `value`, or None if `lookup` is too large. Runs a Spark job."""
    entries = collect_as_constant_array(
        _entries(lookup, key, value), MAX_INLINE_LOOKUP_ROWS
    )
    return None if entries is None else F.map_from_entries(entries)


def lookup_arrays(
    rows: DataFrame,
    arrays: Mapping[str, Column],
    lookup: DataFrame,
    key: str,
    value: Column,
) -> DataFrame:
    """Add a column for each named array of ids, holding their values from `lookup`, whose `key` must be unique.

    Order and duplicates are preserved, and ids without a value are dropped. A small lookup table is inlined as a
    map literal to avoid a shuffle. A larger one is joined, once per distinct array.
    """
    lookup_map = constant_map(lookup, key, value)
    for name, ids in arrays.items():
        if lookup_map is None:
            rows = _lookup_by_join(rows, name, ids, _entries(lookup, key, value))
        else:
            rows = rows.withColumn(
                name,
                F.array_compact(F.transform(ids, lambda item_id: lookup_map[item_id])),
            )
    return rows


def _entries(lookup: DataFrame, key: str, value: Column) -> DataFrame:
    entries_df = lookup.select(F.col(key).alias("_id"), value.alias("_value"))
    return entries_df.where(F.col("_id").isNotNull() & F.col("_value").isNotNull())


def _lookup_by_join(
    rows: DataFrame, name: str, ids: Column, entries_df: DataFrame
) -> DataFrame:
    keyed_df = rows.withColumn("_ids", ids)
    resolved_df = (
        keyed_df.select("_ids")
        .distinct()
        .select("_ids", F.posexplode("_ids").alias("_position", "_id"))
        .join(entries_df, "_id")
        .groupBy("_ids")
        .agg(ordered_list("_value", ["_position"]).alias(name))
    )
    joined_df = join_skewed(keyed_df, resolved_df, "_ids", "left")
    values = F.when(F.col("_ids").isNotNull(), F.coalesce(name, F.array()))
    return joined_df.select(*rows.columns, values.alias(name))
