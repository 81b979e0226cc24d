"""Table mutations as DataFrame transforms: each returns the next state of the table."""
from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oplake.operators.relational import with_positions


def update_where(table: DataFrame, assignments: Mapping[str, Column], where: Column | None = None) -> DataFrame:
    """``UPDATE t SET c = e WHERE p``: rows where p is TRUE get the new values; others are unchanged."""
    hit = F.lit(True) if where is None else F.coalesce(where, F.lit(False))
    return table.withColumns({c: F.when(hit, e.cast(table.schema[c].dataType)).otherwise(F.col(c))
                              for c, e in assignments.items()})


def delete_where(table: DataFrame, where: Column) -> tuple[DataFrame, DataFrame]:
    """``DELETE FROM t WHERE p``: (kept rows, deleted rows); rows where p is NULL stay."""
    hit = F.coalesce(where, F.lit(False))
    return table.filter(~hit), table.filter(hit)


def update_from(table: DataFrame, source: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """``UPDATE t SET ... FROM s WHERE t.k = s.k`` with one row of ``source`` per key.

    ``source`` must already be reduced to one row per key, so a target row
    changes once however many source rows matched.
    """
    src = source.select(*keys, *[F.col(v).alias(f"_new_{v}") for v in values]).withColumn("_hit", F.lit(True))
    joined = table.join(src, list(keys), "left")
    return joined.select(*[F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c)
                           if c in values else F.col(c) for c in table.columns])


def upsert(table: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert-or-update from one row per key: (keys, _op, image columns). ``_op`` D removes the row."""
    cols = [c for c in table.columns if c not in keys]
    ch = changes.select(*keys, "_op", *[F.col(c).alias(f"_new_{c}") for c in cols])
    joined = table.join(ch, list(keys), "full")
    out = joined.filter(F.col("_op").isNull() | (F.col("_op") != "D"))
    return out.select(*keys, *[F.when(F.col("_op").isNull(), F.col(c)).otherwise(F.col(f"_new_{c}")).alias(c)
                               for c in cols])


def insert_identity(table: DataFrame, rows: DataFrame, next_id: int, id_col: str, order_by: Sequence[Column],
                    defaults: Mapping[str, Column] | None = None) -> tuple[DataFrame, int]:
    """Append rows without ids, numbering them next_id, next_id + 1, ... in ``order_by`` order.

    Ids come from the carried counter, never from max(id) + 1, so deleted ids
    are not reused. Returns (new table, new counter). Numbering is a
    distributed sort with per-partition offsets, not a global window.
    """
    filled = rows
    for c, value in (defaults or {}).items():
        filled = filled.withColumn(c, F.coalesce(F.col(c), value))
    numbered = with_positions(filled, list(order_by), "_pos").withColumn(
        id_col, (F.col("_pos") + F.lit(next_id - 1)).cast(table.schema[id_col].dataType)).drop("_pos")
    k = rows.count()
    return table.unionByName(numbered.select(*table.columns)), next_id + k
