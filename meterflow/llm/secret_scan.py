"""Find secrets in texts, link the parts of split credentials, and blank them out."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.operators.joins import broadcast_if_small
from meterflow.session import stored

# Base kinds in report order: pattern, the group whose length counts, least length.
BASE = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
# Parts that say nothing alone: an account name, a long mixed string, an address.
WEAK = {
    "account": (r"""(?i)(user_?name|user|login|account|client_?id|key_?id)["']?\x20*[:=]\x20*["']?([A-Za-z0-9@_.-]+)""", 2, 3),
    "mixed": (r"[A-Za-z0-9+/_-]{32,}", 0, 32),
    "endpoint": (r"""[A-Za-z][A-Za-z0-9+.-]*://[^\s"'<>]+""", 0, 8),
}
ROLES = {"access": "identifier", "account": "identifier", "assign": "secret", "hex": "secret", "mixed": "secret", "endpoint": "endpoint"}
KINDS = [*BASE, *WEAK]
SPAN = "array<struct<start:int,kind:int,end:int>>"


# Arrays and texts grow by copying inside an aggregate, so long lists are worked on in pieces of this many members.
PIECE = 128


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is named."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _pieces(items: Column) -> Column:
    """A non-empty array cut into arrays of up to PIECE members."""
    return F.transform(F.sequence(F.lit(0), F.floor((F.size(items) - 1) / PIECE).cast("int")),
                       lambda i: F.slice(items, i * PIECE + 1, F.lit(PIECE)))


def matches(text: Column, kind: str) -> Column:
    """Spans (code points, end exclusive) of one kind in a text, in order; an empty array without any.

    A match's place follows from the lengths of the pieces between matches, so
    the whole scan is three regular expression calls, made only for texts that
    contain the pattern at all.
    """
    pattern, group, least = {**BASE, **WEAK}[kind]
    p = F.lit(pattern)
    hits = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, p, F.lit(0)), F.length).alias("size"),
        F.transform(F.regexp_extract_all(text, p, F.lit(group)), F.length).alias("counted"),
    )
    empty = F.array().cast(SPAN)

    def span(begin: Column, end: Column) -> Column:
        return F.struct(begin.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"))

    def step(state: Column, hit: Column) -> Column:
        begin = state.at + hit["gap"]
        end = begin + F.coalesce(hit["size"], F.lit(0))
        found = F.when(hit["counted"] >= least, F.concat(state.found, F.array(span(begin, end)))).otherwise(state.found)
        return F.struct(end.alias("at"), found.alias("found"))

    def append(state: Column, part: Column) -> Column:
        moved = F.transform(part["found"], lambda s: span(s["start"] + state.at, s["end"] + state.at))
        return F.struct((state.at + part["at"]).alias("at"), F.concat(state.found, F.array(moved)).alias("found"))

    def located(hits: Column) -> Column:
        parts = F.transform(_pieces(hits), lambda part: F.aggregate(part, F.struct(F.lit(0).alias("at"), empty.alias("found")), step))
        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("found"))
        return F.flatten(F.aggregate(parts, start, append, lambda s: s.found))

    return F.when(text.rlike(pattern), _bound(hits, located)).otherwise(empty)


def linked_parts(docs: DataFrame, scope: int) -> DataFrame:
    """(id, digest, linked): weak spans that have their complement within ``scope`` characters.

    An account name or address counts beside a secret, and a long mixed string
    beside an identifier.  An address may also hold its secret; other parts that
    overlap are one string read in two ways.  Parts are apart by the distance of two of their ends, so
    the interval join matches the buckets of ``scope`` characters that hold either
    end - for an address, all that it covers - with their neighbours: no part within
    reach is missed, however long it is, and distant parts are never compared.
    """
    identifying = F.col("text").rlike(BASE["access"][0]) | F.col("text").rlike(WEAK["account"][0]) | F.col("text").contains("://")
    parts = (
        docs.filter(identifying)
        .select("id", "digest", F.explode(F.concat(*[matches(F.col("text"), k) for k in KINDS])).alias("span"))
        .select("id", "digest", "span",
                F.element_at(F.create_map(*[F.lit(x) for i, k in enumerate(KINDS) for x in (i, ROLES[k])]), F.col("span.kind")).alias("role"))
        .distinct()
    )
    parts = stored(parts, "credential-parts")  # read twice below; the texts are scanned once
    ends = F.expr(f"array(span.start div {scope}, span.end div {scope})")
    around = F.array_distinct(F.flatten(F.transform(ends, lambda b: F.array(b - 1, b, b + 1))))
    covered = F.expr(f"if(role = 'endpoint', sequence(span.start div {scope}, span.end div {scope}), array_distinct(array(span.start div {scope}, span.end div {scope})))")
    other = (
        parts.filter("role != 'endpoint'")
        .select(F.col("id").alias("near_id"), F.col("digest").alias("near_digest"), F.col("span").alias("near"), F.col("role").alias("near_role"),
                F.explode(around).alias("near_bucket"))
    )
    apart = F.greatest(F.col("span.start") - F.col("near.end"), F.col("near.start") - F.col("span.end"))
    complement = F.when(F.col("role") == "secret", "identifier").otherwise("secret")
    weak = parts.filter(F.col("span.kind") >= len(BASE)).withColumn("bucket", F.explode(covered))
    together = (F.col("id").eqNullSafe(F.col("near_id")) & (F.col("digest") == F.col("near_digest")) & (F.col("bucket") == F.col("near_bucket"))
                & (F.col("near_role") == complement) & (apart <= scope) & ((apart >= 0) | (F.col("role") == "endpoint")))
    return weak.join(other, together).groupBy("id", "digest").agg(F.collect_set("span").alias("linked"))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", scope: int = 200, base_as: str = "base",
                 linked_as: str = "linked") -> DataFrame:
    """Every input row with ``base`` and ``linked``: arrays of spans (start, kind number, end), in order.

    Base spans are keyword assignments, access ids and long hexadecimal strings,
    each found left to right without overlap.  Linked spans are weak candidates,
    reported only where complementary parts stand within ``scope`` characters.
    A null text has no spans.  Repeated rows get the same spans.  All columns of
    the input stay; ``base`` and ``linked`` replace columns of those names, unless
    ``base_as`` and ``linked_as`` name them otherwise.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.xxhash64(text).alias("digest"))
    linked = stored(linked_parts(keyed, scope), "linked-parts").toDF("__id", "__digest", "__linked")
    base = F.array_sort(F.concat(*[matches(text, k) for k in BASE]))
    return (
        docs.withColumns({base_as: base, "__key": F.xxhash64(text)}).drop(linked_as)
        .join(broadcast_if_small(linked), F.col(id_col).eqNullSafe(F.col("__id")) & (F.col("__key") == F.col("__digest")), "left")
        .withColumn(linked_as, F.array_sort(F.coalesce("__linked", F.array().cast(SPAN))))
        .drop(*{"__id", "__key", "__digest", "__linked"} - {linked_as})
    )


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def blank_out(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with each span, or run of overlapping spans, replaced by a mark; spans must be in order."""

    def cut(part: Column, piece: Column, base: Column) -> Column:
        """The piece of text from ``base`` to the end of the part's last span, with its spans replaced."""
        def step(state: Column, s: Column) -> Column:
            gap = F.concat(state.done, F.substring(piece, state.at - base + 1, s["start"] - state.at), F.lit(mark))
            return F.struct(F.when(s["start"] >= state.at, gap).otherwise(state.done).alias("done"), F.greatest(state.at, s["end"]).alias("at"))

        return F.aggregate(part, F.struct(F.lit("").alias("done"), base.alias("at")), step, lambda s: s.done)

    def append(state: Column, part: Column) -> Column:
        end = F.greatest(state.at, F.array_max(F.transform(part, lambda s: s["end"])))
        done = _bound(F.substring(text, state.at + 1, end - state.at), lambda piece: cut(part, piece, state.at))
        return F.struct(F.concat(state.done, F.array(done)).alias("done"), end.alias("at"))

    start = F.struct(F.array().cast("array<string>").alias("done"), F.lit(0).alias("at"))
    whole = _bound(spans, lambda some: F.aggregate(
        _pieces(some), start, append, lambda s: F.concat(F.array_join(s.done, ""), F.substring(text, s.at + 1, F.length(text)))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its counts per base kind, a digest of the base spans, and all spans as text."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = find_secrets(docs)
    kinds = F.col("base.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{k}") for i, k in enumerate(BASE)]
    return found.select("doc_id", *counts, F.sha2(span_text(F.col("base")), 256).alias("base_sha256"),
                        span_text(F.array_sort(F.concat("base", "linked"))).alias("spans"))
