"""Link the tool calls of conversations to their results and write them as canonical JSON.

Calls and results are separate rows, in any order. They are joined by their
identifiers, checked against the tools' schemas, and put in an order in which
every call comes after the calls whose results it uses. The work is done with
joins on the conversation and call, so a long conversation is spread out too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from muckshift.llm.common import stored

CALL = ["conv_id", "call_id"]


def call_steps(calls: DataFrame) -> DataFrame:
    """``step`` of each call: 0 if it uses no other call, else one more than the latest it uses.

    ``calls`` has ``conv_id``, ``call_id`` and ``uses``, an array of call ids
    of the same conversation. Ids without a call don't count. Calls that use
    each other in a circle, or such calls, have no step.
    """
    known = calls.select(*CALL).distinct()
    uses = stored(calls.select(*CALL, F.explode("uses").alias("_used")).distinct()
                  .join(known.select("conv_id", F.col("call_id").alias("_used")), ["conv_id", "_used"]), "tool_calls")
    ready = stored(known.join(uses, CALL, "left_anti").withColumn("step", F.lit(0)), "tool_calls")
    done, waiting = ready, uses
    while not waiting.isEmpty():
        used = done.select("conv_id", F.col("call_id").alias("_used"), F.col("step").alias("_step"))
        states = stored(waiting.join(used, ["conv_id", "_used"], "left").groupBy(*CALL).agg(
            (F.max("_step") + 1).alias("step"), F.count_if(F.col("_step").isNull()).alias("_open")), "tool_calls")
        ready = states.where("_open = 0").select(*CALL, "step")
        if ready.isEmpty():
            break
        done = stored(done.unionByName(ready), "tool_calls")
        waiting = stored(waiting.join(ready, CALL, "left_anti"), "tool_calls")
    return done


def argument_problems(calls: DataFrame, schemas: DataFrame) -> DataFrame:
    """Calls whose arguments break their tool's schema, with the ``problems`` in order.

    ``schemas`` has a row for each ``tool`` and ``field``: its ``type`` as
    Spark names it (STRING, BIGINT, DOUBLE, BOOLEAN) and whether it is
    ``required``. An argument may not be missing, of another type, or unknown
    to the tool.
    """
    parsed = calls.select(*CALL, F.col("name").alias("tool"), F.expr("try_parse_json(arguments)").alias("_given"))
    broken = parsed.where(F.coalesce(~F.expr("schema_of_variant(_given)").startswith("OBJECT"), F.lit(True))).select(
        *CALL, F.lit("arguments are no object").alias("problem"))
    fields = parsed.where(F.expr("schema_of_variant(_given)").startswith("OBJECT"))
    given = fields.lateralJoin(calls.sparkSession.tvf.variant_explode(F.col("_given").outer())).select(
        *CALL, "tool", F.col("key").alias("field"), F.expr("schema_of_variant(value)").alias("_type"))
    wanted = fields.select(*CALL, "tool").join(schemas, "tool")
    compared = given.join(wanted, [*CALL, "tool", "field"], "full")
    kind = (F.when(F.col("type").isNull(), F.concat(F.lit("unknown: "), "field"))
            .when(F.col("_type").isNull() & F.col("required"), F.concat(F.lit("missing: "), "field"))
            .when(F.col("_type") != F.col("type"), F.concat(F.lit("wrong type: "), "field")))
    return (compared.select(*CALL, kind.alias("problem")).where("problem is not null").unionByName(broken)
            .groupBy(*CALL).agg(F.array_sort(F.collect_set("problem")).alias("problems")))


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row per call: its ``step``, ``problems`` and ``message``, in canonical JSON with its result.

    ``calls`` has ``conv_id``, ``call_id``, ``name``, ``arguments`` (JSON) and
    ``uses``; ``results`` has ``conv_id``, ``call_id`` and ``content``. Of a
    repeated call or result the least row counts. A call without a result has
    none in its message; results without a call, and calls without an
    identifier, are left out. Canonical JSON has sorted keys and no spaces.
    """
    plain = ["name", "arguments", "uses"]
    first = calls.where("conv_id is not null and call_id is not null").groupBy(*CALL).agg(
        F.min(F.struct(*plain)).alias("_call")).select(*CALL, "_call.*")
    answers = results.groupBy(*CALL).agg(F.min("content").alias("result"))
    message = F.struct(F.col("call_id").alias("id"), "name", "arguments", "result")
    return (first.join(answers, CALL, "left").join(call_steps(first), CALL, "left")
            .join(argument_problems(first, schemas), CALL, "left")
            .withColumn("arguments", F.expr("coalesce(to_json(try_parse_json(arguments)), arguments)"))
            .select(*CALL, "step", F.coalesce("problems", F.array().cast("array<string>")).alias("problems"),
                    F.to_json(message).alias("_json"))
            .withColumn("message", F.expr("to_json(parse_json(_json))")).drop("_json"))
