"""Scan of documents for credentials, linking the parts of one credential."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortscope.llm.storage import stored

ASSIGNED = (
    r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)

#: An address that a credential can open, up to its end: of a database, queue or store (which may
#: name its driver, as in mongodb+srv), or a web address with a user, a port, a host name such as
#: api or s3, or a path such as /api or /v2. Other links are no part of a credential.
ADDRESS = (
    r"""(?:(?:jdbc:\w{1,20}|(?:postgres(?:ql)?|mysql|mongodb|rediss?|amqps?)(?:\+\w{1,20})?|s3)://"""
    r"""|https?://(?=[^\s"'<>/?#]*(?:@|:\d|\b(?:api|auth|oauth|s3|storage|vault|registry|amazonaws)\b)"""
    r"""|[^\s"'<>?#]*/(?:api|oauth2?|v\d{1,2})\b))[^\s"'<>]{4,}"""
)

#: 40 characters with small and capital letters among them, which a hexadecimal digest never has.
KEY = (
    r"(?<![A-Za-z0-9+/])(?=[A-Z0-9+/]{0,39}[a-z])(?=[a-z0-9+/]{0,39}[A-Z])"
    r"[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])"
)

#: Kind of a finding, its pattern, and the group and length that make it count.
#: assign, access and hex are reported by themselves; the others only beside another part.
KINDS = (
    ("assign", ASSIGNED, 2, 8),
    ("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
    ("key", KEY, 0, 40),
    ("endpoint", ADDRESS, 0, 8),
)
STRONG = ("assign", "access", "hex")

#: Kinds that make a weak part count when they lie near it.
COMPLEMENTS = {"key": ("access", "endpoint"), "endpoint": ("access", "assign", "key")}


def _matches(text: Column, order: int, kind: str, pattern: str, group: int, least: int) -> Column:
    """Matches of one kind as an array of (order, kind, nth, gap, size, counts).

    ``gap`` is the number of characters between a match and the one before it.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), F.length)

    def entry(match: Column, nth: Column) -> Column:
        part = F.regexp_extract(match, pattern, group) if group else match
        return F.struct(
            F.lit(order).alias("order"),
            F.lit(kind).alias("kind"),
            nth.alias("nth"),
            F.get(gaps, nth).alias("gap"),
            F.length(match).alias("size"),
            (F.length(part) >= least).alias("counts"),
        )

    return F.transform(found, entry)


def linked_parts(parts: DataFrame, scope: int) -> DataFrame:
    """Weak parts with a complementary part at most ``scope`` characters away: ``row, order, start``.

    An interval join: every part is listed under the stretches of ``scope`` characters that it
    touches, complements also under those they reach, and only parts of one stretch are compared.
    A stretch holds few parts, however many its document has.
    """

    def stretches(first: Column, last: Column) -> Column:
        return F.explode(F.sequence(F.floor(first / scope), F.floor(last / scope))).alias("stretch")

    start, end = F.col("start"), F.col("end")
    weak = parts.where(F.col("kind").isin(*COMPLEMENTS)).select("row", "order", "kind", start, end, stretches(start, end))
    others = parts.where("kind IS NOT NULL").select(
        "row", F.col("kind").alias("other"), start.alias("from"), end.alias("to"), stretches(start - scope, end + scope)
    )
    belongs = F.lit(False)
    for kind, complements in COMPLEMENTS.items():
        belongs |= (weak["kind"] == kind) & others["other"].isin(*complements)
    near = (others["from"] - weak["end"] <= scope) & (weak["start"] - others["to"] <= scope)
    same = (weak["row"] == others["row"]) & (weak["stretch"] == others["stretch"])
    return weak.join(others, same & near & belongs, "left_semi").select("row", "order", "start").distinct()


def secret_spans(docs: DataFrame, scope: int = 400) -> DataFrame:
    """Find credentials: ``row, doc_id, start, end, order, kind, base``.

    Places are code points, end exclusive; ``row`` numbers the input rows.

    Assignments, access identifiers and long hexadecimal strings are findings by
    themselves. Bare 40-character keys and service addresses are weak: they occur in clean
    text too. A weak part is reported only when a complementary part lies within ``scope``
    characters before or after it, or inside it: a key beside an access identifier or an address, an
    address beside a key, an access identifier or an assignment. The parts are stored once, in
    the session's checkpoint folder, and joined by their places.

    Every document gives at least one row. A document with no match, and a match too short to
    count, has null in all but row and id. A null text is empty. Rows that share an id, or have none, are searched each
    by itself; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    parts = F.concat(*(_matches(text, i, *kind) for i, kind in enumerate(KINDS)))
    numbered = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text"
    )
    rows = numbered.select("row", "doc_id", F.explode_outer(parts).alias("part")).select("row", "doc_id", "part.*")
    before = Window.partitionBy("row", "order").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.col("size")).over(before)
    placed = rows.select(
        "row",
        "doc_id",
        "order",
        F.when(F.col("counts"), F.col("kind")).alias("kind"),
        (end - F.col("size")).alias("start"),
        end.alias("end"),
    )
    placed = stored(placed, "credential-parts")
    linked = linked_parts(placed, scope).withColumn("linked", F.lit(True))
    shown = F.col("kind").isin(*STRONG) | F.col("linked")
    return placed.join(linked, ["row", "order", "start"], "left").select(
        "row",
        "doc_id",
        *(F.when(shown, F.col(c)).alias(c) for c in ("start", "end", "order", "kind")),
        F.coalesce(F.col("kind").isin(*STRONG), F.lit(False)).alias("base"),
    )


def secrets_by_document(docs: DataFrame, scope: int = 400) -> DataFrame:
    """Count and list the findings of :func:`secret_spans` for every document.

    Returns ``doc_id, n_assign, n_access, n_hex, base_spans, spans``. The last two join
    ``kind:start:end`` by start with commas and are empty where nothing was found. One row
    comes back for each input row.
    """
    entry = F.struct("start", "order", F.concat_ws(":", "kind", "start", "end").alias("text"))

    def joined(which: Column) -> Column:
        ordered = F.sort_array(F.collect_list(F.when(which, entry)))
        return F.array_join(F.transform(ordered, lambda e: e["text"]), ",")

    return (
        secret_spans(docs, scope)
        .groupBy("row", "doc_id")
        .agg(
            *(F.count(F.when(F.col("kind") == k, 1)).alias(f"n_{k}") for k in STRONG),
            joined(F.col("base")).alias("base_spans"),
            joined(F.col("kind").isNotNull()).alias("spans"),
        )
        .drop("row")
    )
