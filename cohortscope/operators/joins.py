"""Equi-joins: status-tagged full joins, reconciling aggregates, lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import bounded_broadcast


def _presence(df: DataFrame, flag: str) -> DataFrame:
    return df.withColumn(flag, F.lit(True))


def outer_merge(left: DataFrame, right: DataFrame, keys: Sequence[str],
                indicator: str | None = None, null_safe: bool = False) -> DataFrame:
    """Full outer join on `keys` that leaves missing measures NULL.

    With `indicator`, adds a column holding 'both', 'left_only' or
    'right_only'. null_safe=True matches NULL keys to each other.
    """
    l = _presence(left, "__l")
    r = _presence(right, "__r")
    if null_safe:
        cond = None
        for k in keys:
            c = l[k].eqNullSafe(r[k])
            cond = c if cond is None else cond & c
        j = l.join(r, cond, "full")
        merged = [F.coalesce(l[k], r[k]).alias(k) for k in keys]
        rest = ([l[c] for c in l.columns if c not in keys]
                + [r[c] for c in r.columns if c not in keys])
        j = j.select(*merged, *rest)
    else:
        j = l.join(r, list(keys), "full")
    if indicator:
        j = j.withColumn(indicator, F.when(F.col("__l") & F.col("__r"), F.lit("both"))
                         .when(F.col("__l"), F.lit("left_only")).otherwise(F.lit("right_only")))
    return j.drop("__l", "__r")


def reconcile(left: DataFrame, right: DataFrame, keys: Sequence[str],
              measures: Sequence[str], scope_col: str = "join_scope",
              labels: tuple[str, str, str] = ("matched", "etudiants_only", "insee_only")) -> DataFrame:
    """Full outer join of two aggregates: keys merged, missing measures 0,
    and a scope column naming which sides were present."""
    j = outer_merge(left, right, keys, indicator="__m")
    scope = (F.when(F.col("__m") == "both", F.lit(labels[0]))
             .when(F.col("__m") == "left_only", F.lit(labels[1])).otherwise(F.lit(labels[2])))
    filled = {m: F.coalesce(F.col(m), F.lit(0)) for m in measures}
    return j.withColumns(filled).withColumn(scope_col, scope).drop("__m")


def full_join_with_status(rows: DataFrame, cells: DataFrame, row_keys: Sequence[str],
                          cell_keys: Sequence[str], status_col: str = "match_status",
                          labels: tuple[str, str, str] = ("matched", "etudiants_only",
                                                          "insee_only"),
                          broadcast_cells: bool = True) -> DataFrame:
    """Many-to-one full outer join that tags each row with a join status.

    Written as rows left-joined to the (broadcast) cells, unioned with the
    cells no row key reaches. The row side is never shuffled, so a few hot
    keys cannot pile onto one task. Cell columns must not clash with row
    columns. NULL keys never match.
    """
    c = bounded_broadcast(cells) if broadcast_cells else cells
    cond = None
    for rk, ck in zip(row_keys, cell_keys):
        e = rows[rk] == c[ck]
        cond = e if cond is None else cond & e
    tag = "__cell"
    tagged = c.withColumn(tag, F.lit(True))
    left = rows.join(tagged, cond if cond is not None else F.lit(True), "left")
    left = left.withColumn(status_col, F.when(F.col(tag), F.lit(labels[0]))
                           .otherwise(F.lit(labels[1]))).drop(tag)
    keys = rows.select(*[F.col(k).alias(f"__k{i}") for i, k in enumerate(row_keys)]).distinct()
    anti_cond = None
    for i, ck in enumerate(cell_keys):
        e = cells[ck] == keys[f"__k{i}"]
        anti_cond = e if anti_cond is None else anti_cond & e
    only = cells.join(keys, anti_cond, "left_anti")
    only = only.select(*[F.lit(None).cast(t).alias(n) for n, t in rows.dtypes],
                       *only.columns).withColumn(status_col, F.lit(labels[2]))
    return left.unionByName(only)


def left_lookup(df: DataFrame, lookups: Sequence[tuple[DataFrame, Sequence[str]]],
                broadcast: bool = False) -> DataFrame:
    """Chained left joins attaching coarser-grain totals or populations."""
    out = df
    for other, keys in lookups:
        out = out.join(bounded_broadcast(other) if broadcast else other, list(keys), "left")
    return out


def enrich_geography(census: DataFrame, geo: DataFrame) -> DataFrame:
    """Refreshes the census rows' region fields from the department reference.

    A census row whose trimmed department code equals the trimmed code of
    exactly one reference row takes that row's region_code, region_name,
    is_drom and drom_group; NULL, unknown or ambiguous codes keep their own
    values. Every census row is kept, duplicates included. The department table is
    reduced to one row per code before the join and broadcast after a
    size check.
    """
    g = geo.select(F.trim("department_code").alias("__code"),
                   "region_code", "region_name", "is_drom", "drom_group")
    w = Window.partitionBy("__code")
    unique = (g.where(F.col("__code").isNotNull())
              .withColumn("__n", F.count(F.lit(1)).over(w))
              .where(F.col("__n") == 1)
              .select("__code", *[F.col(c).alias(f"__g_{c}") for c in
                                  ("region_code", "region_name", "is_drom", "drom_group")],
                      F.lit(True).alias("__hit")))
    j = census.join(bounded_broadcast(unique), F.trim(census["department_code"]) == unique["__code"],
                    "left")
    repl = {c: F.when(F.col("__hit"), F.col(f"__g_{c}")).otherwise(F.col(c))
            for c in ("region_code", "region_name", "is_drom", "drom_group")}
    return j.withColumns(repl).select(*census.columns)
