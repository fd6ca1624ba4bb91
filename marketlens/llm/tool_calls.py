"""Linking tool calls to their results for chat training data.

Calls and results meet in a hash join by conversation and call id.  Calls may
need the results of others; the output order puts a call after those it needs.
In most conversations the order of the log already does, and there ``level`` is
0.  Only conversations with a call before one that it needs are sorted, by levels:
calls that need none, then those that need only these, and so on.
Arguments are checked against the tool's JSON schema, and each linked call is
written as canonical JSON: sorted keys, no spaces, no escapes beyond the required.

Defined results: a call without result has state ``open``; a result without call
is left out.  Of several results the earliest counts, of several calls with one
id the first; equal ones by text.  Calls without conversation or id are left out.
A call on a circle of needs, or above one, has no level (NULL).  Needs that name no call are met.
Arguments that are no JSON object, that hold NaN, infinite numbers or characters
that no text can hold, or that are of an unknown tool, are invalid.  Other columns
are ignored; empty tables give no rows.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.tables import keep

#: Above every real level: the call is on a circle of needs, or above one.
CIRCLE = 1 << 60
_TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict, "null": type(None)}


def canonical(value: object) -> str:
    """Canonical JSON; a ValueError for numbers that JSON does not have and for
    halves of surrogate pairs, which UTF-8 cannot write."""
    text = json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)
    text.encode()
    return text


def _is(value: object, kind: str) -> bool:
    return isinstance(value, _TYPES[kind]) and not (isinstance(value, bool) and kind in ("integer", "number"))


def faults(value: object, schema: dict, at: str = "") -> list[str]:
    """What is wrong with a value under a schema of types, required and allowed
    properties, items, allowed values and limits."""
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(_is(value, kind) for kind in kinds):
        return [f"{at or 'arguments'}: not {' or '.join(kinds)}"]
    found = [f"{at or 'arguments'}: not allowed"] if "enum" in schema and value not in schema["enum"] else []
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        if value < schema.get("minimum", value) or value > schema.get("maximum", value):
            found.append(f"{at}: out of range")
    if isinstance(value, list) and "items" in schema:
        found += [f for i, v in enumerate(value) for f in faults(v, schema["items"], f"{at}[{i}]")]
    if isinstance(value, dict):
        known = schema.get("properties", {})
        found += [f"{at}.{k}: missing".lstrip(".") for k in schema.get("required", []) if k not in value]
        for k in sorted(value):
            name = f"{at}.{k}".lstrip(".")
            if k in known:
                found += faults(value[k], known[k], name)
            elif schema.get("additionalProperties", True) is False:
                found.append(f"{name}: unknown")
    return found


def _check(tools: dict[str, dict]):
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            errors, texts = [], []
            for row in batch.to_pylist():
                try:
                    arguments = json.loads(row["arguments"] or "")
                    canonical(arguments)
                    wrong = faults(arguments, {"type": "object"} | tools[row["name"]]) if row["name"] in tools else ["unknown tool"]
                except (ValueError, RecursionError):
                    arguments, wrong = row["arguments"], ["arguments: not JSON"]
                errors.append(wrong)
                texts.append(canonical({"id": row["call_id"], "name": row["name"], "arguments": arguments, "result": row["content"]}))
            names = ["conv_id", "call_id", "turn", "level", "state"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in names), pa.array([not e for e in errors]), pa.array(errors, pa.list_(pa.string())),
                 pa.array(texts, pa.string())], names=[*names, "valid", "errors", "json"])
    return check


def call_levels(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, level) of the conversations whose log order breaks a
    need.  ``calls`` has one row per (conv_id, call_id), with ``turn`` and
    ``needs``.

    A level is the length of the longest chain of needs below a call.  An edge
    says that a call stands at least ``steps`` above another.  Each round drops
    edges to calls without open needs and moves an edge to a call with a single
    need on to that need, so a chain halves with every round.  A chain longer
    than there are calls runs in a circle."""
    place = F.struct("turn", "call_id")
    needs = calls.select("conv_id", "call_id", place.alias("place"), F.explode("needs").alias("need"))
    known = needs.join(calls.select("conv_id", F.col("call_id").alias("need"), place.alias("needed")), ["conv_id", "need"])
    late = keep(known.where("needed >= place").select("conv_id").distinct(), "call-late")
    edges = keep(known.join(late, "conv_id").select("conv_id", "call_id", "need", F.lit(1).cast("long").alias("steps")).distinct(), "call-needs")
    levels = keep(calls.join(late, "conv_id").select("conv_id", "call_id", F.lit(0).cast("long").alias("level")), "call-levels")
    longest = levels.count()
    keys = ["conv_id", "call_id"]

    while not edges.isEmpty():
        below = levels.join(edges.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("open"), F.min(F.struct("need", "steps")).alias("next")), keys, "left").select(
            "conv_id", F.col("call_id").alias("need"), F.col("level").alias("at"), F.coalesce("open", F.lit(0)).alias("open"), "next")
        seen = keep(edges.join(below, ["conv_id", "need"]), "call-seen")
        if seen.where("open < 2").isEmpty():
            # Only circles are left, and calls above them.
            raised, edges = edges.select(*keys, F.lit(CIRCLE).alias("level")), edges.limit(0)
        else:
            moved = seen.where("open > 0").select(
                *keys, F.when(F.col("open") == 1, F.col("next.need")).otherwise(F.col("need")).alias("need"),
                F.when(F.col("open") == 1, F.col("steps") + F.col("next.steps")).otherwise(F.col("steps")).alias("steps")
            ).groupBy(*keys, "need").agg(F.max("steps").alias("steps"))
            moved = keep(moved, "call-needs")
            circular = (F.col("steps") >= longest) | (F.col("need") == F.col("call_id"))
            raised = seen.where("open < 2").select(*keys, (F.col("at") + F.col("steps")).alias("level")).unionByName(
                moved.where(circular).select(*keys, F.lit(CIRCLE).alias("level")))
            edges = moved.where(~circular)
        levels = keep(levels.unionByName(raised).groupBy(*keys).agg(F.max("level").alias("level")), "call-levels")
    return levels.select(*keys, F.when(F.col("level") < CIRCLE, F.col("level")).cast("int").alias("level"))


def link_calls(calls: DataFrame, results: DataFrame, tools: dict[str, dict]) -> DataFrame:
    """One row per call: (conv_id, call_id, turn, level, state, valid, errors,
    json); within a conversation ``level, turn, call_id`` is a topological order.

    ``calls``: conv_id, call_id, turn, name, arguments (JSON), needs (call ids);
    ``results``: conv_id, call_id, turn, content; ``tools``: JSON schema by name."""
    keys = ["conv_id", "call_id"]
    named = calls.where("conv_id IS NOT NULL AND call_id IS NOT NULL").groupBy(*keys).agg(
        F.min(F.struct("turn", "name", "arguments", "needs")).alias("c")).select(*keys, "c.*")
    named = keep(named, "calls")
    answers = results.where("conv_id IS NOT NULL AND call_id IS NOT NULL").groupBy(*keys).agg(
        F.min(F.struct("turn", "content")).alias("r"))
    linked = named.join(answers, keys, "left").join(call_levels(named).withColumn("sorted", F.lit(True)), keys, "left")
    kinds = calls.schema
    return linked.select(
        *keys, "turn", F.when(F.col("sorted").isNull(), 0).otherwise(F.col("level")).alias("level"),
        F.when(F.col("r").isNull(), "open").otherwise("answered").alias("state"), "name", "arguments", F.col("r.content").alias("content"),
    ).mapInArrow(_check(tools), f"conv_id {kinds['conv_id'].dataType.simpleString()}, call_id string, "
                                f"turn {kinds['turn'].dataType.simpleString()}, level int, state string, valid boolean, "
                                "errors array<string>, json string")
