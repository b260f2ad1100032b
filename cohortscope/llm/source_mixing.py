"""Sampling of documents so that sources, languages and topics meet target token shares."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LOG = logging.getLogger(__name__)

DIMENSIONS = ("source", "lang", "topic")
MOST_BROADCAST_CELLS = 100_000

#: A document's topic is the first whose terms its text holds.
TOPIC_TERMS = {
    "legal": ("icense", "opyright"),
    "web": ("http://", "https://", "www."),
    "tabular": (" | ",),
}


def topic_of(text: Column, terms: Mapping[str, tuple[str, ...]] = TOPIC_TERMS) -> Column:
    """Topic label of a text by the terms that it holds; ``general`` where none occurs."""
    topic = F.lit("general")
    for name, words in reversed(terms.items()):
        found = F.lit(False)
        for word in words:
            found = found | text.contains(word)
        topic = F.when(found, F.lit(name)).otherwise(topic)
    return topic


def token_count(text: Column) -> Column:
    """Number of words, numbers and punctuation runs of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\p{L}+|\p{N}+|[^\s\p{L}\p{N}]+")), F.lit(0))


def filled(frame: DataFrame, by: tuple[str, ...], weight: str, cap: str, total: str) -> DataFrame:
    """Scale ``weight`` by one factor a group, so that what lies below ``cap`` sums to ``total``.

    ``total`` is the same in all rows of a group. A row whose weight passes its cap counts
    with the cap, and the others make up for it. Where all caps together are below the total,
    every row reaches its cap. Rows of weight 0 stay so.
    """
    group = Window.partitionBy(*by)
    until = group.orderBy("room").rowsBetween(Window.unboundedPreceding, 0)
    usable = F.col(weight) > 0
    frame = frame.withColumn("room", F.when(usable, F.col(cap) / F.col(weight)))
    # What the group holds once the factor is this row's room: all rows up to it are full.
    behind = F.sum(weight).over(group) - F.sum(weight).over(until)
    held = F.sum(F.when(usable, F.col(cap))).over(until) + F.col("room") * behind
    frame = frame.withColumn("full", F.coalesce(held <= F.col(total), F.lit(False)))
    rest = F.col(total) - F.sum(F.when(F.col("full"), F.col(cap)).otherwise(0.0)).over(group)
    loose = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col(weight))).over(group)
    factor = F.when(loose > 0, F.greatest(rest, F.lit(0.0)) / loose).otherwise(F.max("room").over(group))
    return frame.withColumn(weight, F.coalesce(F.col(weight) * factor, F.lit(0.0))).drop("room", "full")


def by_value(cells: DataFrame, *sums: str) -> DataFrame:
    """Sums of columns for each value of each dimension: ``dimension, value`` and the sums."""
    values = F.array(*(F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in DIMENSIONS))
    rows = cells.select(F.explode(values).alias("of"), *sums).select("of.*", *sums)
    return rows.groupBy("dimension", "value").agg(*(F.sum(c).alias(c) for c in sums))


def target_tokens(
    cells: DataFrame, budget: float, exponent: float, shares: Mapping[str, Mapping[str, float]]
) -> DataFrame:
    """Target tokens of every value: ``dimension, value, tokens, wanted, target``.

    Values named in ``shares`` want that share of ``budget``. What is left goes to the others
    in proportion to their tokens raised to ``exponent``: 1 keeps the natural mix, 0 makes
    all values equal. No target exceeds the tokens that a value has. What it cannot take goes
    to the values without a named share, and to the named ones only when those are used up,
    so the targets of a dimension make up the whole budget.
    """
    share = F.lit(None).cast("double")
    for dimension, named in shares.items():
        for value, fixed in named.items():
            this = (F.col("dimension") == dimension) & F.col("value").eqNullSafe(F.lit(value))
            share = F.when(this, F.lit(float(fixed))).otherwise(share)
    whole = Window.partitionBy("dimension")
    pull = F.when(F.col("share").isNull(), F.pow("tokens", F.lit(exponent)))
    margins = by_value(cells, "tokens").withColumn("share", share).withColumn("pull", pull)
    left = F.greatest(F.lit(0.0), 1 - F.coalesce(F.sum("share").over(whole), F.lit(0.0)))
    wanted = F.coalesce("share", F.col("pull") * left / F.sum("pull").over(whole)) * F.lit(budget)
    margins = margins.withColumn("wanted", wanted).withColumn("named", F.col("share").isNotNull())

    def rest(of_named: bool, taken: str) -> Column:
        others = F.when(F.col("named") == of_named, F.least(taken, "tokens")).otherwise(0.0)
        return F.greatest(F.lit(0.0), F.lit(budget) - F.sum(others).over(whole))

    margins = margins.withColumn("target", F.coalesce("pull", "wanted")).withColumn("total", rest(True, "wanted"))
    free = filled(margins, ("dimension", "named"), "target", "tokens", "total")
    margins = free.withColumn("target", F.when(F.col("named"), F.col("wanted")).otherwise(F.col("target")))
    margins = margins.withColumn("total", F.when(F.col("named"), rest(False, "target")).otherwise(F.col("total")))
    margins = filled(margins, ("dimension", "named"), "target", "tokens", "total")
    return margins.select("dimension", "value", "tokens", "wanted", F.least("target", "tokens").alias("target"))


def calibrated_cells(
    rows: DataFrame,
    keep_share: float = 0.7,
    exponent: float = 0.7,
    shares: Mapping[str, Mapping[str, float]] | None = None,
    most_rounds: int = 50,
) -> DataFrame:
    """Inclusion probability of each (source, lang, topic) cell by iterative proportional fitting.

    Each round scales the cells' token weights to the target of every source, then of every
    language, then of every topic. A weight counts up to the tokens that the cell has, since
    no document is taken twice, and the other cells of the value make up for it. Rounds end
    when no probability moves by a thousandth. ``keep_share`` of all tokens is the size of
    the sample. Values that get less than they want are logged as a warning.
    Cells are far fewer than documents, and no text is in them; each round's cells go
    through the checkpoint folder.
    """
    cells = rows.groupBy(*DIMENSIONS).agg(F.sum("n_tokens").cast("double").alias("tokens"))
    cells = cells.where("tokens > 0").checkpoint()
    total = cells.agg(F.sum("tokens")).first()[0] or 0.0
    margins = target_tokens(cells, keep_share * total, exponent, shares or {}).checkpoint()
    aimed = cells
    for dimension in DIMENSIONS:
        margin = margins.where(F.col("dimension") == dimension).select("value", F.col("target").alias(f"{dimension}_target"))
        aimed = aimed.join(margin, aimed[dimension].eqNullSafe(margin["value"])).drop("value")
    probability = F.least(F.lit(1.0), F.col("weight") / F.col("tokens"))
    cells = aimed.withColumn("weight", F.col("tokens") * F.lit(keep_share)).withColumn("probability", probability)
    for _ in range(most_rounds if total else 0):
        cells = cells.withColumn("before", F.col("probability"))
        for dimension in DIMENSIONS:
            cells = filled(cells, (dimension,), "weight", "tokens", f"{dimension}_target")
        # Far above its cap a weight has no more effect; the bound keeps it finite.
        cells = cells.withColumn("weight", F.least("weight", F.col("tokens") * 1e9))
        cells = cells.withColumn("probability", probability).checkpoint()
        if cells.agg(F.max(F.abs(F.col("probability") - F.col("before")))).first()[0] < 0.001:
            break
    _warn_of_short_values(cells, margins)
    return cells.select(*DIMENSIONS, "probability")


def _warn_of_short_values(cells: DataFrame, margins: DataFrame, listed: int = 20) -> None:
    """Log the values whose expected tokens are over a hundredth below what they want."""
    reached = by_value(cells.withColumn("reached", F.col("probability") * F.col("tokens")), "reached")
    reached = reached.withColumnsRenamed({"dimension": "in_dimension", "value": "of_value"})
    same = (F.col("dimension") == F.col("in_dimension")) & F.col("value").eqNullSafe(F.col("of_value"))
    short = margins.join(reached, same).where("reached < 0.99 * wanted")
    number = short.count()
    for row in short.orderBy(F.col("reached") - F.col("wanted")).limit(listed).collect():
        LOG.warning(
            "%s %r gets %.0f of %.0f wanted tokens and has %.0f (%d values fall short)",
            row["dimension"], row["value"], row["reached"], row["wanted"], row["tokens"], number,
        )


def mix_documents(
    docs: DataFrame,
    keep_share: float = 0.7,
    exponent: float = 0.7,
    shares: Mapping[str, Mapping[str, float]] | None = None,
    seed: int = 17,
    carry: tuple[str, ...] = (),
    draw_by: str = "doc_id",
) -> DataFrame:
    """Decide for every document whether it enters a sample with the target mix.

    Returns ``doc_id, source, lang, topic, n_tokens, probability, sampled`` and the columns
    named in ``carry``, one row per input row. The decision compares a hash of ``draw_by`` (the
    id, or another of the returned columns) with the cell's probability, so a rerun, or a task
    run again, decides alike; rows of one cell with the same value are taken together.

    A value with fewer tokens than its target is taken whole, the others share what it lacks,
    and the log names it.

    A null source, language or topic is a value of its own. A document without tokens is
    not weighed and always stays. An empty table gives an empty result; columns not named
    are ignored.
    """
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        "source",
        "lang",
        F.coalesce(topic_of(F.col("text")), F.lit("general")).alias("topic"),
        token_count(F.col("text")).cast("long").alias("n_tokens"),
        *carry,
    )
    cells = calibrated_cells(rows.drop(*carry), keep_share, exponent, shares)
    cells = cells.select(*(F.col(d).alias(f"cell_{d}") for d in DIMENSIONS), "probability")
    if cells.count() <= MOST_BROADCAST_CELLS:
        cells = F.broadcast(cells)
    same_cell = [rows[d].eqNullSafe(cells[f"cell_{d}"]) for d in DIMENSIONS]
    draw = F.shiftrightunsigned(F.xxhash64(draw_by, F.lit(seed)), 11) / F.lit(float(1 << 53))
    probability = F.when(F.col("n_tokens") == 0, 1.0).otherwise(F.col("probability"))
    return (
        rows.join(cells, same_cell, "left")
        .withColumn("probability", probability)
        .select(
            "doc_id", *DIMENSIONS, "n_tokens", "probability",
            (draw < F.col("probability")).alias("sampled"), *carry,
        )
    )
