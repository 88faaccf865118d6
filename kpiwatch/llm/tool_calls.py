"""Linking tool calls with their results and writing whole chats as canonical JSON.

Calls and results meet in a hash join on conversation and call id. A call may use an earlier
result by putting {"$result": "<call id>"} into its arguments; calls are ordered so that
each comes after those it uses. Arguments are checked against the tool's schema.

One row comes out for each plain message, call or unmatched result, so a conversation of any
length stays spread over tasks. Sorted by conv_id, level, turn and call_id, rows are in a
valid order, and messages in the order of their turns.

Defined cases: of calls that repeat an id in a conversation the earliest counts, and of
results likewise. Rows without conv_id or call_id keep a row of their own and match
nothing. Null or broken arguments are invalid. Calls in a circle of uses get a null level.
Every message is passed on, whatever its role, also if it repeats another or holds nulls.
Empty tables are allowed. Other columns are not read.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from kpiwatch.llm.tables import save

KEY = ["conv_id", "call_id"]
TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "object": dict, "array": list}


def argument_errors(value: object, schema: dict, path: str = "arguments") -> list[str]:
    """What keeps a parsed value from matching a schema of type, enum, required, properties,
    additionalProperties and items. A reference to a result fits any type."""
    if isinstance(value, dict) and set(value) == {"$result"}:
        return []
    kind = schema.get("type")
    if kind and (not isinstance(value, TYPES[kind]) or isinstance(value, bool) and kind in ("integer", "number")):
        return [f"{path}: not of type {kind}"]
    errors = [f"{path}: not an allowed value"] if "enum" in schema and value not in schema["enum"] else []
    if isinstance(value, dict):
        known = schema.get("properties", {})
        errors += [f"{path}: {name} is missing" for name in schema.get("required", []) if name not in value]
        for name in sorted(value):
            if name in known:
                errors += argument_errors(value[name], known[name], f"{path}.{name}")
            elif schema.get("additionalProperties") is False:
                errors.append(f"{path}: {name} is unknown")
    if isinstance(value, list) and "items" in schema:
        errors += [e for i, item in enumerate(value) for e in argument_errors(item, schema["items"], f"{path}[{i}]")]
    return errors


def canonical_json(value: object) -> str:
    """JSON with sorted keys, no blanks, and characters as they are."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def _first_rows(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The earliest row of each key; rows without a whole key stay as they are."""
    whole = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    first = rows.where(whole).groupBy(KEY).agg(F.min(F.struct("turn", *columns)).alias("row"))
    return first.select(*KEY, "row.*").unionByName(rows.where(~whole).select(*KEY, "turn", *columns))


def _levels(calls: DataFrame) -> DataFrame:
    """conv_id, call_id and level: 0 without uses, else one more than the highest it uses.

    Each turn settles the calls whose uses are all settled, so it takes as many turns as
    the longest chain of uses; what never settles lies on or behind a circle."""
    used = F.regexp_extract_all("arguments", F.lit(r'"\$result"\s*:\s*"([^"]*)"'), F.lit(1))
    uses = calls.select(*KEY, F.explode(F.array_distinct(used)).alias("used"))
    existing = calls.select("conv_id", F.col("call_id").alias("used"))
    waiting = save(uses.join(existing, ["conv_id", "used"], "left_semi"), "uses")
    settled = [save(calls.select(KEY).join(waiting, KEY, "left_anti").withColumn("level", F.lit(0)), "levels")]
    while not waiting.isEmpty():
        done = settled[-1].select("conv_id", F.col("call_id").alias("used"))
        left = save(waiting.join(done, ["conv_id", "used"], "left_anti"), "uses")
        ready = waiting.select(KEY).distinct().join(left, KEY, "left_anti")
        newest = save(ready.withColumn("level", F.lit(len(settled))), "levels")
        if newest.isEmpty():
            break
        settled.append(newest)
        waiting = left
    return reduce(DataFrame.unionByName, settled)


def _message_rows(messages: DataFrame) -> DataFrame:
    """Messages as rows of the result; they use nothing, so their level is 0."""

    def write(role: pd.Series, content: pd.Series) -> pd.Series:
        pairs = zip(role.astype(object).where(role.notna(), None), content.astype(object).where(content.notna(), None), strict=True)
        return pd.Series([canonical_json({"message": {"content": text, "role": who}}) for who, text in pairs], dtype=object)

    text = F.pandas_udf(write, StringType())("role", "content")
    return messages.select(
        F.col("conv_id").cast("long"), F.lit(0).cast("long").alias("level"), F.col("turn").cast("long"),
        F.lit(None).cast("string").alias("call_id"), F.lit(None).cast("string").alias("name"),
        F.lit("message").alias("status"), F.array().cast("array<string>").alias("errors"), text.alias("json"),
    )


def link_tool_calls(
    calls: DataFrame, results: DataFrame, schemas: dict[str, dict], messages: DataFrame | None = None
) -> DataFrame:
    """conv_id, level, turn, call_id, name, status, errors and json of each message, call or result.

    ``calls`` has conv_id, turn, call_id, name and arguments (JSON); ``results`` has conv_id,
    turn, call_id and content; ``messages`` has conv_id, turn, role and content. status is ok,
    invalid, unknown tool, no result, no call or message."""
    asked = save(_first_rows(calls, ["name", "arguments"]), "calls")
    answers = _first_rows(results, ["content"]).withColumnRenamed("turn", "result_turn").withColumn("answered", F.lit(True))
    levels = _levels(asked.where("conv_id is not null and call_id is not null"))
    linked = asked.join(levels, KEY, "left").withColumn("asked", F.lit(True)).join(answers, KEY, "full")

    def finish(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for row in frame.astype(object).where(frame.notna(), None).itertuples(index=False):
                errors, arguments = [], None
                if row.asked:
                    try:
                        arguments = json.loads(row.arguments or "")
                    except ValueError:
                        errors = ["arguments: not JSON"]
                    else:
                        errors = argument_errors(arguments, {"type": "object"} | schemas.get(row.name, {}))
                status = (
                    "no call" if not row.asked
                    else "unknown tool" if row.name not in schemas
                    else "invalid" if errors
                    else "ok" if row.answered
                    else "no result"
                )
                call = {"arguments": arguments, "id": row.call_id, "name": row.name} if row.asked else None
                result = {"content": row.content, "id": row.call_id} if row.answered else None
                turn = row.turn if row.asked else row.result_turn
                text = canonical_json({"call": call, "result": result})
                rows.append((row.conv_id, row.level, turn, row.call_id, row.name, status, errors, text))
            names = ["conv_id", "level", "turn", "call_id", "name", "status", "errors", "json"]
            yield pd.DataFrame(rows, columns=names).astype({n: "Int64" for n in ("conv_id", "level", "turn")})

    rows = linked.mapInPandas(
        finish,
        "conv_id long, level long, turn long, call_id string, name string, status string, errors array<string>, json string",
    )
    return rows if messages is None else rows.unionByName(_message_rows(messages))
