"""Link, order, check and serialise the tool calls of chats.

Everything is a join, an aggregate or a built-in function on JSON values; no chat
is gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vinecast.llm.scratch import Scratch

#: JSON Schema types by the start of the name that Spark gives a JSON value's type.
JSON_TYPES = {"string": "STRING", "integer": "BIGINT", "number": "BIGINT|DECIMAL|DOUBLE", "boolean": "BOOLEAN",
              "array": "ARRAY", "object": "OBJECT", "null": "VOID"}
KEY = ["conv_id", "call_id"]
#: A string, a number, or what stands between them in JSON. Possessive, so long strings need no deep stack.
JSON_TOKEN = r'"(?:[^"\\]++|\\.)*+"|-?[0-9][0-9.E+-]*|[^"0-9-]+'


def call_steps(calls: DataFrame, scratch: Scratch) -> DataFrame:
    """(conv_id, call_id, step): how many calls stand before each in the longest chain of calls it needs.

    Every round joins the links with themselves, which doubles their length. A call
    from which no longer link starts comes that length after the last call that its
    links reach, which an earlier round has placed. So the rounds grow with the
    logarithm of the longest chain. Calls that wait for each other in a circle, or
    for such calls, get no row.
    """
    nodes = calls.select(*KEY)
    links = (calls.select(*KEY, F.explode("needs").alias("needed")).distinct()
             .join(nodes.select("conv_id", F.col("call_id").alias("needed")), ["conv_id", "needed"]))
    links = scratch.keep(links)
    placed = scratch.keep(nodes.join(links, KEY, "left_anti").withColumn("step", F.lit(0)))
    length, left = 1, links.select(*KEY).distinct().count()
    while left:
        onward = links.select("conv_id", F.col("call_id").alias("needed"), F.col("needed").alias("further"))
        longer = scratch.keep(links.join(onward, ["conv_id", "needed"]).select(*KEY, F.col("further").alias("needed")).distinct())
        still = longer.select(*KEY).distinct().count()
        if still == left:
            break
        before = placed.select("conv_id", F.col("call_id").alias("needed"), "step")
        ended = links.join(longer.select(*KEY).distinct(), KEY, "left_anti").join(before, ["conv_id", "needed"])
        placed = placed.union(scratch.keep(ended.groupBy(KEY).agg((F.max("step") + length).alias("step"))))
        links, left, length = longer, still, 2 * length
    return placed


def argument_errors(params: str, given: str) -> Column:
    """What is wrong with the arguments ``given`` (name to JSON value) by a tool's ``params``, in order."""
    kind = "schema_of_variant(a.value)"
    fits = " ".join(f"WHEN '{name}' THEN {kind} RLIKE '^({start})'" for name, start in JSON_TYPES.items())
    return F.expr(f"""array_sort(concat(
        transform(filter({params}, p -> p.required AND NOT map_contains_key({given}, p.parameter)), p -> 'missing ' || p.parameter),
        flatten(transform(map_entries({given}), a -> CASE
            WHEN NOT exists({params}, p -> p.parameter = a.key) THEN array('unknown ' || a.key)
            WHEN NOT exists({params}, p -> p.parameter = a.key AND CASE p.type {fits} ELSE true END) THEN array('wrong type of ' || a.key)
            ELSE array() END))))""")


def quoted(value: str) -> Column:
    """A string as JSON writes it, or null."""
    return F.regexp_replace(F.to_json(F.array(value)), r"(?s)^\[(.*)\]$", "$1")


def plain_number(number: Column) -> Column:
    """A decimal fraction as text, with or without exponent, in the one form without exponent or needless zeros."""
    whole, rest = (F.regexp_extract(number, r"([0-9]+)\.([0-9]+)", group) for group in (1, 2))
    digits = F.concat(whole, rest)
    point = F.length(whole) + F.coalesce(F.regexp_extract(number, r"E(.+)", 1).try_cast("int"), F.lit(0))
    padded = F.concat(F.repeat(F.lit("0"), 1 - point), digits, F.repeat(F.lit("0"), point - F.length(digits)))
    units = F.substring(padded, F.lit(1), F.greatest(point, F.lit(1)))
    parts = F.regexp_replace(F.substring(padded, F.greatest(point, F.lit(1)) + 1, F.length(padded)), "0+$", "")
    sign = F.when(number.startswith("-") & digits.rlike("[1-9]"), "-").otherwise("")
    return F.concat(sign, units, F.when(parts == "", "").otherwise(F.concat(F.lit("."), parts)))


def canonical_json(value: str) -> Column:
    """A JSON value as text with sorted keys, no spaces, and equal numbers written alike."""
    text = F.to_json(value)
    tokens = F.regexp_extract_all(text, F.lit(JSON_TOKEN), F.lit(0))
    alike = F.transform(tokens, lambda x: F.when(x.rlike(r"^-?[0-9]+\.[0-9]"), plain_number(x)).otherwise(x))
    return F.when(text.rlike(r"[0-9]\.[0-9]"), F.array_join(alike, "")).otherwise(text)


def plain_messages(turns: DataFrame) -> DataFrame:
    """Turns (conv_id, turn, role, text) that call no tool, with the columns of ``linked_calls``.

    Their status is ``message``, and they have no call_id, step or errors.
    """
    message = F.concat(F.lit('{"content":'), quoted("text"), F.lit(',"role":'), quoted("role"), F.lit("}"))
    return turns.select("conv_id", F.lit(None).cast("string").alias("call_id"), "turn", F.lit(None).cast("int").alias("step"),
                        F.lit("message").alias("status"), F.array().cast("array<string>").alias("errors"), message.alias("message"))


def linked_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One canonical message for each tool call, with its result, place and faults.

    Takes ``calls`` (conv_id, call_id, turn, name, arguments as JSON text, needs: ids
    of calls whose results it uses), ``results`` (conv_id, call_id, turn, content)
    and ``tools`` (name, parameter, type, required; a row without parameter names a
    tool that takes none).

    Returns conv_id, call_id, turn, ``step``, ``status``, ``errors`` and ``message``.
    Ordered by step, then turn, every call of a chat comes after those it needs; the
    step is null for calls that need each other in a circle. The status is
    ``answered``, ``unanswered``, or ``no call`` for a result that answers none. If an
    id is repeated in a chat, the first call and the first result under it count. The
    message is JSON with sorted keys, no spaces, and equal numbers written alike.
    Unparsable arguments, and ones that are no object or repeat a name, are an error
    and null in the message. Rows without conv_id or
    call_id link with nothing and are left out.
    """
    scratch = Scratch(calls.sparkSession)
    sound = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    first_call = F.min(F.struct("turn", "name", "arguments", "needs")).alias("call")
    asked = scratch.keep(calls.where(sound).groupBy(KEY).agg(first_call).select(*KEY, "call.*"))
    answers = results.where(sound).groupBy(KEY).agg(F.min(F.struct("turn", "content")).alias("answer"))
    schemas = tools.groupBy(F.col("name").alias("tool")).agg(F.array_sort(F.collect_set(F.when(
        F.col("parameter").isNotNull(), F.struct("parameter", "type", F.coalesce("required", F.lit(False)).alias("required"))))).alias("params"))
    joined = (asked.withColumn("asked", F.lit(True)).join(answers, KEY, "full").join(call_steps(asked, scratch), KEY, "left")
              .join(schemas, F.col("name") == F.col("tool"), "left"))
    parsed = joined.withColumn("json", F.try_parse_json("arguments"))
    parsed = parsed.withColumn("given", F.when(F.expr("schema_of_variant(json) LIKE 'OBJECT%'"), F.expr("try_cast(json AS map<string, variant>)")))
    none, names = F.array().cast("array<string>"), F.json_object_keys("arguments")
    errors = (F.when(F.col("asked").isNull(), none)
              .when(F.col("given").isNull() & (F.size(names) > F.size(F.array_distinct(names))), F.array(F.lit("arguments repeat a name")))
              .when(F.col("given").isNull(), F.array(F.lit("arguments are no JSON object")))
              .when(F.col("params").isNull(), F.array(F.lit("unknown tool")))
              .otherwise(argument_errors("params", "given")))
    status = F.when(F.col("asked").isNull(), "no call").when(F.col("answer").isNull(), "unanswered").otherwise("answered")

    arguments = F.when(F.col("given").isNotNull(), canonical_json("json")).otherwise("null")
    message = F.concat(F.lit('{"arguments":'), arguments, F.lit(',"id":'), quoted("call_id"), F.lit(',"name":'), quoted("name"),
                       F.lit(',"result":'), quoted("answer.content"), F.lit("}"))
    return parsed.select(*KEY, F.coalesce("turn", "answer.turn").alias("turn"), "step", status.alias("status"),
                         errors.alias("errors"), message.alias("message"))
