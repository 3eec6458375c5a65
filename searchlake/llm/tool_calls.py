"""Format chats with tool calls: link results to calls, order and check the calls, write canonical JSON.

A result belongs to the latest earlier call of its conversation that has its
identifier, as chats may number their calls anew in each turn. A call may use the result of another, written ``{"$result": "<call id>"}`` anywhere in its
arguments; steps number the calls so that each comes after those it uses.
"""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchlake.session import materialize

_KINDS = {"string": str, "boolean": bool, "object": dict, "array": list, "null": type(None)}


def canonical_json(value) -> str:
    """JSON with sorted keys and no spare space; ``ValueError`` for numbers that JSON can't hold."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def uses(value) -> list[str]:
    """Identifiers of the calls whose results ``value`` refers to."""
    if isinstance(value, dict):
        if isinstance(value.get("$result"), str):
            return [value["$result"]]
        value = list(value.values())
    return sorted({x for v in value for x in uses(v)}) if isinstance(value, list) else []


def _is_a(value, kind: str) -> bool:
    if kind in _KINDS:
        return isinstance(value, _KINDS[kind])
    number = isinstance(value, (int, float)) and not isinstance(value, bool)
    return number and (kind == "number" or isinstance(value, int) or value.is_integer())


def problems(value, schema: dict, at: str = "arguments") -> list[str]:
    """Where ``value`` departs from a JSON schema of types, required and known properties, items and choices."""
    if isinstance(value, dict) and "$result" in value:
        return []
    kind = schema.get("type")
    if kind is not None and not any(_is_a(value, k) for k in (kind if isinstance(kind, list) else [kind])):
        return [f"{at}: not of type {' or '.join(kind) if isinstance(kind, list) else kind}"]
    out = [f"{at}: not one of the choices"] if "enum" in schema and value not in schema["enum"] else []
    if isinstance(value, dict):
        known = schema.get("properties", {})
        out += [f"{at}.{k}: missing" for k in schema.get("required", []) if k not in value]
        for k, v in sorted(value.items()):
            if k in known:
                out += problems(v, known[k], f"{at}.{k}")
            elif not schema.get("additionalProperties", True):
                out.append(f"{at}.{k}: unknown")
    elif isinstance(value, list) and "items" in schema:
        out += [p for k, v in enumerate(value) for p in problems(v, schema["items"], f"{at}[{k}]")]
    return out


_CALL = "key long, conv_id long, call_id string, turn long, place int, name string"


def _checked(calls: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """Add canonical ``arguments``, the ``uses`` of other calls and ``problems`` to each call."""
    def check(name, text):
        try:
            value = json.loads(text or "{}")
            canonical = canonical_json(value)
            canonical.encode()
            found = problems(value, schemas[name]) if name in schemas else ["name: no such tool"]
            return canonical, uses(value), found
        except (ValueError, RecursionError):
            return text, [], ["arguments: not JSON"]

    kept = [column.split()[0] for column in _CALL.split(", ")]

    def run(batches):
        for batch in batches:
            rows = [check(n, t) for n, t in zip(batch["name"].to_pylist(), batch["arguments"].to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in kept), pa.array([r[0] for r in rows], pa.string()),
                 pa.array([r[1] for r in rows], pa.list_(pa.string())),
                 pa.array([r[2] for r in rows], pa.list_(pa.string()))], names=[*kept, "arguments", "uses", "problems"])

    return calls.select(*kept, "arguments").mapInArrow(
        run, _CALL + ", arguments string, uses array<string>, problems array<string>")


def with_named_call(calls: DataFrame, others: DataFrame) -> DataFrame:
    """``others (conv_id, call_id, turn, ...)`` with the keys of the calls they name.

    ``latest`` is the last call of that identifier up to their turn, ``first`` the
    first one of the conversation. Null and empty identifiers name none.
    """
    named = calls.where("call_id <> ''").select("conv_id", "call_id", "turn", "place", "key", F.lit(False).alias("_other"))
    rows = named.unionByName(others.where("call_id <> ''").withColumn("_other", F.lit(True)), allowMissingColumns=True)
    same_id = Window.partitionBy("conv_id", "call_id").orderBy("turn", "_other", "place", "key")
    whole = same_id.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    found = rows.withColumns({"latest": F.last("key", True).over(same_id), "first": F.first("key", True).over(whole)})
    none = others.where("call_id is null or call_id = ''")
    return found.where("_other").select(*others.columns, "latest", "first").unionByName(none, allowMissingColumns=True)


def order_calls(calls: DataFrame, uses: DataFrame) -> DataFrame:
    """``(key, step)``: 0 for calls that use no other, else one more than the last they use.

    ``uses (key, used)`` says which of ``calls (key)`` use which. Calls that use each
    other in a circle, or one that does, have no step. Each pass over the remaining
    uses settles one step.
    """
    waiting = materialize(uses.select("key", "used").distinct(), "uses")
    users = waiting.select("key").distinct()
    steps, step = calls.select("key").join(users, "key", "left_anti").withColumn("step", F.lit(0)), 0
    left = waiting.count()
    while left:
        step += 1
        after = materialize(waiting.join(waiting.select(F.col("key").alias("used")).distinct(), "used", "left_semi")
                            .select("key", "used"), "uses")
        still = after.select("key").distinct()
        steps = steps.union(users.join(still, "key", "left_anti").withColumn("step", F.lit(step)))
        users, waiting, before, left = still, after, left, after.count()
        if left == before:
            return steps.union(users.withColumn("step", F.lit(None).cast("int")))
    return steps


def format_tool_chats(messages: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """``(conv_id, turn, step, place, kind, call_id, problems, json)``: a row for each message, call and result.

    ``messages`` has ``conv_id, turn, role, text``, the ``tool_calls`` of a turn as
    an array of ``{id, name, arguments}`` with the arguments as JSON text, and, for
    results, the ``tool_call_id`` they answer. Sorting a conversation by turn, step
    and place gives its training form, with each result in its call's row.

    Every call has a row, also one whose identifier is null, empty or repeated. Of
    several results for one call the first is in the call's row; the others have rows
    of kind ``result``. Results without an earlier call have a call's row in their own
    turn. ``problems`` names all of these, and also calls without a result, circular
    uses and arguments that are no JSON or break the tool's schema. Messages without a
    ``conv_id`` count as one conversation.
    """
    exploded = messages.select("conv_id", "turn", F.posexplode("tool_calls").alias("place", "c"))
    calls = materialize(_checked(exploded.select("conv_id", "turn", "place", F.col("c.id").alias("call_id"), "c.name", "c.arguments",
                                                 F.monotonically_increasing_id().alias("key")), schemas), "calls")
    used = with_named_call(calls, calls.select("conv_id", "turn", F.col("key").alias("user"), F.explode("uses").alias("call_id")))
    steps = order_calls(calls, used.select(F.col("user").alias("key"), F.coalesce("latest", "first").alias("used"))
                        .where("used is not null"))
    repeated = with_named_call(calls, calls.select("conv_id", "turn", "call_id", F.col("key").alias("own"))) \
        .where("latest <> own or first <> own").select(F.col("own").alias("key"), F.lit(True).alias("repeated"))

    results = with_named_call(calls, messages.where("role = 'tool'").select(
        "conv_id", "turn", F.col("tool_call_id").alias("call_id"), "text"))
    of_call = Window.partitionBy("latest")
    answers = materialize(results.where("latest is not null").withColumns({
        "nth": F.row_number().over(of_call.orderBy("turn", "text")), "results": F.count("*").over(of_call)}), "results")
    own = results.where("latest is null").withColumn("kind", F.lit("call")).unionByName(
        answers.where("nth > 1").withColumn("kind", F.lit("result")), allowMissingColumns=True)

    def form(rows, kind, step, place, name, arguments, result, notes):
        return rows.select(
            "conv_id", "turn", step.alias("step"), place.alias("place"), kind.alias("kind"), "call_id", notes.alias("problems"),
            F.to_json(F.struct(arguments.alias("arguments"), F.col("call_id").alias("id"), name.alias("name"),
                               result.alias("result"))).alias("json"))

    linked = calls.join(steps, "key").join(repeated, "key", "left").join(
        answers.where("nth = 1").select(F.col("latest").alias("key"), F.col("text").alias("result"), "results"), "key", "left")
    notes = F.concat("problems", F.array_compact(F.array(
        F.when(F.col("results").isNull(), "no result"), F.when(F.col("repeated"), "repeated call id"),
        F.when(F.col("results") > 1, "repeated result"), F.when(F.col("step").isNull(), "circular use"))))
    text, none = F.lit(None).cast("string"), F.array().cast("array<string>")
    formed = form(linked, F.lit("call"), F.coalesce("step", F.lit(0)) + 1, F.col("place"), F.col("name"), F.col("arguments"),
                  F.col("result"), notes)
    others = form(own, F.col("kind"), F.lit(1), F.lit(0), text, text, F.col("text"), F.array(
        F.when(F.col("kind") == "call", "result without a call").otherwise("repeated result")))
    plain = messages.where("role is null or role <> 'tool'").select(
        "conv_id", "turn", F.lit(0).alias("step"), F.lit(0).alias("place"), F.lit("message").alias("kind"),
        text.alias("call_id"), none.alias("problems"),
        F.to_json(F.struct(F.col("text").alias("content"), "role")).alias("json"))
    return plain.union(formed).union(others)
