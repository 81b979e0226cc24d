"""Change logs: committed views, as-of snapshots, publishing, compaction and ingest checks.

A change log has the columns ``source, op, txn_id, version, seq, ts, before, after``.
``op`` is I (insert), U (update), D (delete) or T (truncate); ``version`` is the
commit number within the source and NULL for aborted work; ``seq`` orders the
changes of one source in commit order; ``before``/``after`` are row images.

All state is derived with aggregates keyed by (source, row key), never with a
window over a whole source, because one publisher may hold a large share of
the log.
"""
from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oplake.operators.relational import as_of_join

OPS = ("I", "U", "D", "T")


def committed(changes: DataFrame, dedupe: bool = True) -> DataFrame:
    """Committed changes (version not NULL), each (source, seq) once.

    Rows repeating a (source, seq) are copies, so aggregates that only take a
    maximum (latest image, truncate cut) pass ``dedupe=False`` and skip the
    shuffle that removing copies costs.
    """
    rows = changes.filter(F.col("version").isNotNull())
    return rows.dropDuplicates(["source", "seq"]) if dedupe else rows


def _version_filter(changes: DataFrame, versions) -> DataFrame:
    """Keep changes at or below the chosen version of their source.

    ``versions`` is ``"latest"``, a mapping source -> version, or a DataFrame
    with columns (source, as_of). Sources missing from a mapping see nothing.
    """
    if versions is None or (isinstance(versions, str) and versions == "latest"):
        return changes
    if isinstance(versions, Mapping):
        if not versions:
            return changes.limit(0)
        pairs = []
        for source, version in versions.items():
            pairs += [F.lit(source), F.lit(int(version)).cast("long")]
        bound = F.element_at(F.create_map(*pairs), F.col("source"))
        return changes.filter(bound.isNotNull() & (F.col("version") <= bound))
    # One row per source: bounded by the number of publishers, so it is broadcast.
    bounds = versions.select("source", F.col("as_of").cast("long").alias("_as_of"))
    return (changes.join(F.broadcast(bounds), "source")
            .filter(F.col("version") <= F.col("_as_of")).drop("_as_of"))


def after_last_truncate(changes: DataFrame) -> DataFrame:
    """Drop, per source, every change with seq below that source's last truncate."""
    # One row per source, bounded by the number of publishers.
    cuts = changes.filter(F.col("op") == "T").groupBy("source").agg(F.max("seq").alias("_cut"))
    return (changes.join(F.broadcast(cuts), "source", "left")
            .filter(F.col("_cut").isNull() | (F.col("seq") >= F.col("_cut"))).drop("_cut"))


def row_key(key: str) -> Column:
    return F.coalesce(F.col(f"after.{key}"), F.col(f"before.{key}"))


def latest_images(changes: DataFrame, key: str, fields: list[str] | None = None) -> DataFrame:
    """Per (source, key) the op and after image of its highest-seq change (row changes only).

    With ``fields`` only those image fields are carried (and read from storage).
    """
    rows = changes.filter(F.col("op").isin("I", "U", "D")).withColumn("_key", row_key(key))
    rows = rows.filter(F.col("_key").isNotNull())
    image = F.col("after") if fields is None else F.struct(*[F.col(f"after.{f}").alias(f) for f in fields])
    return (rows.groupBy("source", "_key")
            .agg(F.max_by(F.struct("op", image.alias("after")), "seq").alias("_last"))
            .select("source", F.col("_key").alias(key), "_last.op", "_last.after"))


def state_as_of(changes: DataFrame, key: str, image_fields: list[str], versions="latest") -> DataFrame:
    """Committed table state from a change log at a version per source (or the latest).

    Uncommitted and aborted changes are never visible; truncates empty their
    source; each row takes the after image of its last change, deletes remove it.
    """
    visible = after_last_truncate(_version_filter(committed(changes, dedupe=False), versions))
    last = latest_images(visible, key, [f for f in image_fields if f != key]).filter(F.col("op") != "D")
    return last.select("source", *[F.col(key) if f == key else F.col(f"after.{f}").alias(f) for f in image_fields])


SALES_FIELDS = ["sales_id", "good_id", "sales_time", "sales_qty"]
GOODS_FIELDS = ["goods_id", "good_name", "good_price"]


def sales_as_of(sales_changes: DataFrame, versions="latest", fields: list[str] | None = None) -> DataFrame:
    """The sales table (source, sales_id, good_id, sales_time, sales_qty) at a version per source.

    ``fields`` narrows the image columns to those a caller needs (sales_id is always kept).
    """
    wanted = SALES_FIELDS if fields is None else ["sales_id"] + [f for f in fields if f != "sales_id"]
    return state_as_of(sales_changes, "sales_id", wanted, versions)


def current_sales(sales_changes: DataFrame, fields: list[str] | None = None) -> DataFrame:
    return sales_as_of(sales_changes, "latest", fields)


def publish(feeds: Mapping[str, DataFrame], tables=None, ops=OPS) -> DataFrame:
    """Committed changes of the chosen tables and ops as one feed with a ``table_name`` column.

    Each table keeps its own image columns, ``<table>_before`` and ``<table>_after``;
    the images of the other tables are NULL. Aborted rows are never published.
    """
    chosen = [t for t in feeds if tables is None or t in tables]
    image_types = {t: feeds[t].schema["after"].dataType for t in feeds}
    parts = []
    for t in chosen:
        df = committed(feeds[t]).filter(F.col("op").isin(*ops))
        cols = [F.lit(t).alias("table_name"), "source", "op", "txn_id", "version", "seq", "ts"]
        for other in feeds:
            for side in ("before", "after"):
                value = F.col(side) if other == t else F.lit(None).cast(image_types[other])
                cols.append(value.alias(f"{other}_{side}"))
        parts.append(df.select(*cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def compact(changes: DataFrame, key: str, horizon) -> DataFrame:
    """Vacuum a change log below a horizon (a version per source, a mapping or a DataFrame).

    Rows at or below the horizon shrink to each key's last change there, unless
    it is a delete; truncates at or below it, and everything before the last
    such truncate, go. Later rows stay unchanged, so every as-of read at a
    version at or above the horizon is unchanged.
    """
    log = committed(changes)
    if isinstance(horizon, Mapping):
        pairs = []
        for source, version in horizon.items():
            pairs += [F.lit(source), F.lit(int(version)).cast("long")]
        log = log.withColumn("_h", F.element_at(F.create_map(*pairs), F.col("source")))
    else:
        log = log.join(F.broadcast(horizon.select("source", F.col("as_of").cast("long").alias("_h"))),
                       "source", "left")
    old = log.filter(F.col("_h").isNotNull() & (F.col("version") <= F.col("_h")))
    new = log.filter(F.col("_h").isNull() | (F.col("version") > F.col("_h")))
    return last_changes(old.drop("_h"), key).unionByName(new.drop("_h"))


def last_changes(changes: DataFrame, key: str) -> DataFrame:
    """The change that each present row was left by, which is all that later reads need of a log."""
    rows = after_last_truncate(changes).filter(F.col("op") != "T").withColumn("_key", row_key(key))
    return (rows.groupBy("source", "_key").agg(F.max_by(F.struct(*changes.columns), "seq").alias("_r"))
            .select("_r.*").filter(F.col("op") != "D"))


def change_problems(changes: DataFrame, key: str) -> Column:
    """Array of the reasons a change row is malformed (empty when it is well formed)."""
    op, before, after = F.col("op"), F.col("before"), F.col("after")
    checks = [
        ("bad_op", ~op.isin(*OPS) | op.isNull()),
        ("insert_images", (op == "I") & (after.isNull() | before.isNotNull())),
        ("delete_images", (op == "D") & (before.isNull() | after.isNotNull())),
        ("update_images", (op == "U") & (before.isNull() | after.isNull())),
        ("truncate_images", (op == "T") & (before.isNotNull() | after.isNotNull())),
        ("null_key", (after.isNotNull() & F.col(f"after.{key}").isNull())
         | (before.isNotNull() & F.col(f"before.{key}").isNull())),
        ("update_key_changed", (op == "U") & ~F.col(f"before.{key}").eqNullSafe(F.col(f"after.{key}"))),
    ]
    return F.filter(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in checks]),
                    lambda x: x.isNotNull())


def split_changes(changes: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Accepted changes (one row per (source, seq)) and quarantined rows with their reasons.

    Exact repeats count once; a (source, seq) carried by differing rows is
    malformed as a whole. Aborted rows (NULL version) are accepted as they are.
    """
    distinct = changes.dropDuplicates()
    copies = F.count(F.lit(1)).over(Window.partitionBy("source", "seq"))
    tagged = distinct.withColumn("_copies", copies).withColumn(
        "reasons", F.concat(change_problems(distinct, key),
                            F.when(F.col("_copies") > 1, F.array(F.lit("conflicting_copies")))
                            .otherwise(F.array().cast("array<string>")))).drop("_copies")
    good = tagged.filter(F.size("reasons") == 0).drop("reasons")
    bad = tagged.filter(F.size("reasons") > 0)
    return good, bad


def goods_history(goods: DataFrame, goods_changes: DataFrame) -> DataFrame:
    """Every name and price a good has had, with the period in which it held.

    The starting row of a good has no ``valid_from``, the state that still holds no ``valid_to``.
    Of changes with one commit time the last counts; equal states in a row are one period.
    """
    removed = F.col("op") == "D"
    state = F.when(~removed, F.struct("after.good_name", "after.good_price"))
    changed = (committed(goods_changes, dedupe=False).filter(F.col("op").isin("I", "U", "D"))
               .select(F.when(removed, F.col("before.goods_id")).otherwise(F.col("after.goods_id")).alias("goods_id"),
                       "ts", "seq", "source", state.alias("state"))
               .filter(F.col("goods_id").isNotNull()).groupBy("goods_id", "ts")
               .agg(F.max_by("state", F.struct("seq", "source")).alias("state")))
    start = goods.select("goods_id", F.lit(None).cast("timestamp").alias("ts"),
                         F.struct("good_name", "good_price").alias("state"))
    w = Window.partitionBy("goods_id").orderBy(F.col("ts").asc_nulls_first())
    steps = start.unionByName(changed).withColumn("_before", F.lag("state").over(w))
    steps = steps.filter(~F.col("state").eqNullSafe(F.col("_before"))).withColumn("valid_to", F.lead("ts").over(w))
    return steps.filter(F.col("state").isNotNull()).select(
        "goods_id", "state.good_name", "state.good_price", F.col("ts").alias("valid_from"), "valid_to")


def feed_problems(changes: DataFrame, key: str) -> DataFrame:
    """Changes that do not fit the row state which earlier changes of their source left.

    An insert of a row that is there has the problem ``exists``, a change of one that is not has
    ``absent``, and one whose before image is not the row's state has ``differs``. Takes accepted,
    well-formed changes. A row's state ends at the next truncate of its source.
    """
    rows = committed(changes)
    cuts = rows.filter(F.col("op") == "T").select("source", "seq", F.col("seq").alias("_epoch"))
    rows = as_of_join(rows.filter(F.col("op") != "T").withColumn(key, row_key(key)), cuts, ["source"], "seq", "_epoch")
    w = Window.partitionBy("source", key).orderBy("seq")
    there = F.lag("_epoch").over(w).eqNullSafe(F.col("_epoch")) & (F.lag("op").over(w) != "D")
    rows = rows.withColumn("_there", F.coalesce(there, F.lit(False))).withColumn("_state", F.lag("after").over(w))
    problem = (F.when(F.col("op") == "I", F.when(F.col("_there"), "exists"))
               .when(~F.col("_there"), "absent")
               .when(~F.col("before").eqNullSafe(F.col("_state")), "differs"))
    return rows.select("source", "seq", "op", key, problem.alias("problem")).filter(F.col("problem").isNotNull())
