"""Link tool calls with their results, order them, check their arguments and write canonical JSON."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.operators.joins import broadcast_if_small
from meterflow.session import stored

REFERENCE = r'"\$([^"\\]+)"'
# The type a schema asks for, and the start of the names Spark gives matching JSON values.
TYPES = {"string": "STRING", "integer": "BIGINT", "number": "BIGINT|DECIMAL|DOUBLE|FLOAT", "boolean": "BOOLEAN",
         "array": "ARRAY", "object": "OBJECT", "null": "VOID"}

CYCLE = -1
ENDLESS = 1 << 60


def levels(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, level) of calls that refer to other calls of their conversation, or are referred to.

    A call refers to another by an argument ``"$<call id>"`` and must come after it:
    its level is the length of the longest chain of references behind it.  Calls in a
    cycle, or behind one, get CYCLE.  References to unknown calls don't count.

    A row (call, needs, far) says that the call comes at least ``far`` levels after the
    one it needs, or after the start if it needs none.  Each round replaces every call that waits
    for at most one other by what that one waits for, so a chain halves with each
    round and the table never grows.  Only calls that wait for several unsettled ones hold others up.
    """
    key = ["conv_id", "call_id"]
    refers = (
        calls.filter(F.col("arguments").contains('"$'))
        .select(*key, F.explode(F.array_distinct(F.regexp_extract_all("arguments", F.lit(REFERENCE)))).alias("needs"))
        .join(calls.select("conv_id", F.col("call_id").alias("needs")), ["conv_id", "needs"], "left_semi")
        .select(*key, "needs", F.lit(1).cast("long").alias("far"))
    )
    start = refers.select("conv_id", F.col("needs").alias("call_id"), F.lit(None).cast("string").alias("needs"), F.lit(0).cast("long").alias("far"))
    rows = stored(refers.union(start.distinct()), "call-references")
    most = rows.select(*key).distinct().groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0  # a longer chain is a cycle
    before = None
    while True:
        open_rows = rows.filter("needs is not null").agg(F.count(F.lit(1)), F.sum("far")).first()
        if open_rows[0] == 0 or open_rows == before:  # all settled, or what is left waits in circles
            break
        before = open_rows
        waits = F.col("needs").isNotNull()
        single = (
            rows.groupBy(*key).agg(
                F.count("needs").alias("open"),
                F.struct(F.max("needs").alias("then"), F.max(F.when(waits, F.col("far"))).alias("more")).alias("link"),
                F.struct(F.lit(None).cast("string").alias("then"), F.max(F.when(~waits, F.col("far"))).alias("more")).alias("least"))
            .filter("open < 2").select("conv_id", F.col("call_id").alias("needs"), F.inline(F.array("link", "least")))
            .filter("more is not null")
        )
        moved = rows.join(single, ["conv_id", "needs"], "left").select(
            *key, F.when(F.col("more").isNull(), F.col("needs")).otherwise(F.col("then")).alias("needs"),
            (F.col("far") + F.coalesce("more", F.lit(0))).alias("far"))
        endless = F.coalesce((F.col("needs") == F.col("call_id")) | (F.col("needs").isNotNull() & (F.col("far") > most)), F.lit(False))
        rows = stored(
            moved.select(*key, F.when(~endless, F.col("needs")).alias("needs"),
                         F.when(endless, F.lit(ENDLESS)).otherwise(F.least("far", F.lit(ENDLESS))).alias("far"))
            .groupBy(*key, "needs").agg(F.max("far").alias("far")), "call-references")
    level = F.max(F.when(F.col("needs").isNull(), F.col("far")).otherwise(F.lit(ENDLESS)))
    return rows.groupBy(*key).agg(level.alias("level")).withColumn(
        "level", F.when(F.col("level") < ENDLESS, F.col("level")).otherwise(F.lit(CYCLE)).cast("int"))


def problems(arguments: Column, fields: Column) -> Column:
    """What is wrong with a call's arguments under its tool's fields; empty if nothing is."""
    parts = F.try_variant_get(arguments, "$", "map<string,variant>")
    kinds = F.transform_values(parts, lambda k, v: F.schema_of_variant(v))
    wanted = F.create_map(*[F.lit(x) for pair in TYPES.items() for x in pair])

    def check(f: Column) -> Column:
        kind = F.element_at(kinds, f["field"])
        refers = F.coalesce(F.try_variant_get(F.element_at(parts, f["field"]), "$", "string").startswith("$"), F.lit(False))
        return (F.when(kind.isNull() & f["required"], F.concat(F.lit("missing "), f["field"]))
                .when(kind.isNotNull() & ~refers & ~F.regexp_like(kind, F.concat(F.lit("^("), F.element_at(wanted, f["type"]), F.lit(")"))),
                      F.concat(F.lit("not "), f["type"], F.lit(": "), f["field"])))

    known = F.transform(fields, lambda f: f["field"])
    extra = F.transform(F.array_except(F.map_keys(parts), known), lambda k: F.concat(F.lit("unknown "), k))
    found = F.filter(F.concat(F.transform(fields, check), extra), lambda p: p.isNotNull())
    return (F.when(fields.isNull(), F.array(F.lit("unknown tool")))
            .when(parts.isNull(), F.array(F.lit("arguments are no JSON object")))
            .otherwise(F.array_sort(found)))


def link_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row per call, and per result without a call.

    ``calls`` has conv_id, call_id, turn, name and arguments (JSON text), ``results`` conv_id,
    call_id and content, ``schemas`` name, field, type (a JSON type) and required; other
    columns are ignored.  The result has conv_id, call_id, turn, level, linked, problems and
    message.  Calls of a conversation are in topological order by level, turn and
    call_id; level is null in a cycle.  ``message`` is canonical JSON: sorted keys, no
    spaces, null members left out, a result that is JSON itself embedded as such.

    Rows repeating an id count once, the first by turn and text.  A missing conversation
    or call id links with nothing, and each different row without one stays.  Arguments that are no JSON object are reported and
    left out of the message.
    """
    key = ["conv_id", "call_id"]
    unnamed = F.col("conv_id").isNull() | F.col("call_id").isNull()
    nameless = F.when(unnamed, F.xxhash64("turn", "name", "arguments"))
    calls = (
        calls.groupBy(*key, nameless.alias("nameless")).agg(F.min(F.struct("turn", "name", "arguments")).alias("c"))
        .select(*key, "c.*")
    )
    results = (
        results.groupBy(*key, F.when(unnamed, F.xxhash64("content")).alias("nameless"))
        .agg(F.min("content").alias("content"), F.lit(True).alias("answered")).drop("nameless")
    )
    fields = schemas.groupBy("name").agg(F.sort_array(F.collect_set(F.struct("field", "type", "required"))).alias("fields"))
    parsed = F.try_parse_json("arguments")
    content = F.coalesce(F.try_parse_json("content"), F.col("content").cast("variant"))
    called = F.col("called").isNotNull()
    return (
        calls.withColumn("called", F.lit(True)).join(levels(calls), key, "left").join(results, key, "full")
        .join(broadcast_if_small(fields), "name", "left")
        .select(
            *key, "turn",
            F.when(called, F.nullif(F.coalesce("level", F.lit(0)), F.lit(CYCLE))).alias("level"),
            (called & F.col("answered").isNotNull()).alias("linked"),
            F.when(called, problems(parsed, F.col("fields"))).otherwise(F.array(F.lit("no call"))).alias("problems"),
            F.to_json(F.struct(parsed.alias("arguments"), F.col("call_id").alias("id"), "name", content.alias("result"))).alias("message"),
        )
    )
