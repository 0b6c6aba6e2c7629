"""Tool calls of conversations, linked with their results, checked and written as canonical JSON.

Calls and results are separate rows that share an identifier within a conversation. An
argument of the form {"$result": "<call id>"} takes another call's result, so a call
comes after those it refers to.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.storage import stored

_TYPES = {"string": str, "boolean": bool, "object": dict, "array": list, "null": type(None)}


def _is(value: Any, kind: str) -> bool:
    if kind in ("integer", "number"):
        return isinstance(value, int if kind == "integer" else (int, float)) and not isinstance(value, bool)
    return isinstance(value, _TYPES[kind])


def schema_errors(value: Any, schema: dict, at: str = "$") -> list[str]:
    """Where a value breaks a JSON schema of types, enum, bounds, properties, required keys and items; a reference fits any type."""
    if isinstance(value, dict) and set(value) == {"$result"}:
        return []
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(_is(value, k) for k in kinds):
        return [f"{at}: not {' or '.join(kinds)}"]
    errors = []
    if "enum" in schema and value not in schema["enum"]:
        errors.append(f"{at}: not one of the allowed values")
    if _is(value, "number") and not schema.get("minimum", value) <= value <= schema.get("maximum", value):
        errors.append(f"{at}: out of bounds")
    if isinstance(value, dict):
        known = schema.get("properties", {})
        errors += [f"{at}.{k}: missing" for k in schema.get("required", []) if k not in value]
        for k, v in value.items():
            if k in known:
                errors += schema_errors(v, known[k], f"{at}.{k}")
            elif schema.get("additionalProperties", True) is False:
                errors.append(f"{at}.{k}: unknown")
    if isinstance(value, list) and "items" in schema:
        errors += [e for k, v in enumerate(value) for e in schema_errors(v, schema["items"], f"{at}[{k}]")]
    return errors


def _number(text: str) -> int | float:
    """A JSON number with a fraction or exponent; a whole one, such as 1.0 or 1e2, is an integer."""
    value = float(text)
    return int(value) if value.is_integer() else value


def canonical(value: Any) -> str:
    """JSON with sorted keys and no spare white space."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def _references(value: Any) -> set[str]:
    if isinstance(value, dict):
        return {str(value["$result"])} if set(value) == {"$result"} else set().union(*map(_references, value.values()))
    return set().union(*map(_references, value)) if isinstance(value, list) else set()


def _checked(schemas: dict[str, dict]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for name, text in zip(batch.column("name").to_pylist(), batch.column("arguments").to_pylist()):
                try:
                    value = json.loads(text or "{}", parse_float=_number)
                    written = canonical(value)
                    written.encode()  # half a surrogate pair is no text
                    errors = schema_errors(value, schemas[name]) if name in schemas else ["no such tool"]
                    out.append((written, errors, sorted(_references(value))))
                except (ValueError, RecursionError):  # not JSON, or without end
                    out.append((None, ["$: not JSON"], []))
            kept = [c for c in batch.schema.names if c != "arguments"]
            arguments, errors, needs = zip(*out) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(arguments, pa.string()), pa.array(errors, pa.list_(pa.string())), pa.array(needs, pa.list_(pa.string()))],
                [*kept, "arguments", "errors", "needs"],
            )

    return run


def _with_record(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each call and its result as one record, every part written by ``canonical``."""
    for batch in batches:
        records = []
        for arguments, call, name, result in zip(*(batch.column(c).to_pylist() for c in ("arguments", "call_id", "name", "result"))):
            fields = [f'"arguments":{arguments}'] if arguments is not None else []
            fields += [f'"{k}":{canonical(v)}' for k, v in (("id", call), ("name", name), ("result", result)) if v is not None]
            records.append("{" + ",".join(fields) + "}")
        kept = batch.select([c for c in batch.schema.names if c not in ("arguments", "result")])
        yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(records, pa.string())], [*kept.schema.names, "record"])


def _levels(calls: DataFrame) -> DataFrame:
    """row and level: 0 for a call that needs no other, else one more than the highest it needs; none within or behind a circle."""
    needs = calls.select("row", "conv_id", F.explode("needs").alias("call_id"))
    targets = calls.select("conv_id", "call_id", F.col("row").alias("needed")).where("call_id is not null")
    edges = stored(needs.join(targets, ["conv_id", "call_id"]).select("row", "needed").distinct(), "references")
    done = stored(calls.select("row").join(edges, "row", "left_anti").withColumn("level", F.lit(0)), "levels")
    level, waiting = 0, edges
    while waiting.limit(1).count():
        last = done.where(F.col("level") == level).select(F.col("row").alias("needed"))
        rest = stored(waiting.join(last, "needed", "left_anti"), "references")
        ready = waiting.select("row").distinct().join(rest.select("row").distinct(), "row", "left_anti")
        fresh = stored(ready.withColumn("level", F.lit(level + 1)), "levels")
        if not fresh.limit(1).count():
            break
        done, waiting, level = done.unionByName(fresh), rest, level + 1
    return done


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row per call, and one per further answer: conv_id, position, call_id, name, status, errors, record.

    ``calls`` has conv_id, turn, call_id, name and arguments (JSON text), ``results``
    has conv_id, turn, call_id and content. ``position`` counts a conversation's calls
    from 0, each after the calls it refers to, then by turn; calls that refer to each
    other in a circle come last. ``status`` is ok, invalid (see ``errors``), circular or
    unanswered. Where a call identifier is given more than once, its first call is linked
    with its first result. Further ones that differ in any column are rows without a
    position, with the status duplicate or duplicate_result; equal ones are merged. Rows
    without a conversation or an identifier stay unlinked, each as a call of its own.
    ``record`` is the call and its result as canonical JSON.
    """
    first = F.struct("turn", "name", "arguments")
    named = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    wanted = calls.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("call_id").cast("string"), F.col("name").cast("string"), F.col("arguments").cast("string"))
    unique = wanted.where(named).groupBy("conv_id", "call_id").agg(F.min(first).alias("first")).select("conv_id", "first.turn", "call_id", "first.name", "first.arguments")
    rows = unique.unionByName(wanted.where(~named)).withColumn("row", F.monotonically_increasing_id())
    schema = "conv_id long, turn long, call_id string, name string, row long, arguments string, errors array<string>, needs array<string>"
    checked = stored(rows.mapInArrow(_checked(schemas), schema), "calls")
    given = results.where(named).select(F.col("conv_id").cast("long"), F.col("call_id").cast("string"), "turn", "content")
    answers = given.groupBy("conv_id", "call_id").agg(F.min(F.struct("turn", "content")).alias("answer"))
    linked = checked.join(answers, ["conv_id", "call_id"], "left").join(_levels(checked), "row", "left")
    order = Window.partitionBy("conv_id").orderBy(F.col("level").asc_nulls_last(), "turn", "call_id", "row")
    places = linked.select("row", "conv_id", "level", "turn", "call_id").withColumn("position", F.row_number().over(order) - 1).select("row", "position")
    status = F.when(F.size("errors") > 0, "invalid").when(F.col("level").isNull(), "circular").when(F.col("answer").isNull(), "unanswered").otherwise("ok")
    columns = ["conv_id", "position", "call_id", "name", "status", "errors", "arguments", "result"]
    found = linked.join(places, "row").withColumns({"status": status, "result": F.col("answer.content")}).select(columns)
    again = wanted.where(named).subtract(unique.select(wanted.columns)).withColumn("row", F.lit(None).cast("long"))
    again = again.mapInArrow(_checked(schemas), schema).withColumn("status", F.lit("duplicate"))
    more = given.subtract(answers.select("conv_id", "call_id", "answer.turn", "answer.content")).join(unique, ["conv_id", "call_id"], "left_semi")
    more = more.withColumnRenamed("content", "result").withColumns({"status": F.lit("duplicate_result"), "errors": F.array().cast("array<string>")})
    for further in (again, more):
        found = found.unionByName(further.select([c for c in columns if c in further.columns]), allowMissingColumns=True)
    schema = "conv_id long, position int, call_id string, name string, status string, errors array<string>, record string"
    return found.select(columns).mapInArrow(_with_record, schema)
