"""Format conversations with tool calls, using only built-in DataFrame functions.

Logs store a turn's calls in arbitrary order and their results in arrival order. For training, each
call must come after its dependencies and be followed by its own result, all in a canonical format.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_except,
    arrays_overlap,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    lit,
    posexplode,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)

from barloom.llm.joins import LookupTable
from barloom.llm.json_schema import parse_json_strict, find_schema_violations
from barloom.partitioning import LOOKUPS_PER_SALT, with_row_number, salted_join
from barloom.sources.folders import checkpoint_to_shared_folder

CALLS_TYPE = "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"
MESSAGE_SCHEMA = f"conv_id long, turn long, role string, text string, tool_calls {CALLS_TYPE}, tool_call_id string"

MESSAGE = "message"
CALL = "tool_call"
RESULT = "tool_result"


def link_tool_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Convert messages to ordered events, one per message, call and result, without dropping any.

    `messages` must match `MESSAGE_SCHEMA`. A message with the role 'tool' is the result of the call
    `tool_call_id` in the same conversation. `tools` maps each `name` to the JSON Schema of its
    `parameters`. The output has `conv_id`, a 1-based `position`, `turn`, `kind`, `call_id`, `tool`,
    the event's canonical `json`, and its `problems`:

    - for calls: missing_id, repeated_id, missing_result, unknown_tool, malformed_arguments, any
      violations from `find_schema_violations`, dependency_cycle (the call is in or depends on a
      cycle), and unmet_dependency (a dependency is in neither its message nor an earlier turn);
    - for results: orphan_result (the result stays in its own turn), repeated_result, early_result.

    Null turns sort first, and null conversation ids are treated as one conversation. Messages in
    the same turn are ordered by content hash, and duplicate rows are preserved. Results for a
    duplicated call id follow the first call. Null texts and roles become JSON nulls, and texts are
    never truncated. A tool without a valid schema is treated as unknown, and a tool listed more than
    once uses its lexicographically greatest schema. Other columns are ignored.
    """
    events = _explode_events(messages)
    is_call = col("kind") == CALL
    # Plain messages contain most of the text and need no linking, so they bypass the joins.
    plain_messages = events.filter(col("kind") == MESSAGE)
    tool_events = checkpoint_to_shared_folder(events.filter(col("kind") != MESSAGE))
    with_id = tool_events.filter(col("call_id").isNotNull())
    without_id = tool_events.filter(col("call_id").isNull())
    call_stats = with_id.groupBy("conversation", "call_id").agg(
        F.min(when(is_call, struct("place", "tool"))).alias("first_call"),
        count_if(is_call).alias("n_calls"),
        count_if(~is_call).alias("n_results"),
    )
    linked = _hash_join(with_id, call_stats).unionByName(
        without_id, allowMissingColumns=True
    )

    formatted = (
        _validate_calls(
            linked.filter(is_call),
            _find_unmet_dependencies(tool_events, call_stats),
            tools,
        )
        .union(_format_results(linked.filter(~is_call)))
        .union(_format_messages(plain_messages))
    )
    sort_keys = ["place", col("kind") == RESULT, "turn", "json"]
    numbered = with_row_number(
        formatted, ["conversation"], sort_keys, "position", sized_by=events
    )
    conv_id = col("conversation")[0].alias("conv_id")
    return numbered.select(
        conv_id, "position", "turn", "kind", "call_id", "tool", "json", "problems"
    )


def sort_calls_topologically(calls: Column) -> Column:
    """Topologically sort a message's calls (Kahn, 1962) into a struct of `ordered` and `waiting`.

    Each iteration appends the calls with no pending dependencies, in their original order. Calls
    left in `waiting` are in a cycle or depend on one.
    """

    def append_ready_calls(state: Column, _: Column) -> Column:
        def is_blocked(call: Column) -> Column:
            return coalesce(
                arrays_overlap(call["depends_on"], state["waiting"]["id"]), lit(False)
            )

        ordered = concat(
            state["ordered"], F.filter(state["waiting"], lambda call: ~is_blocked(call))
        )
        return struct(
            ordered.alias("ordered"),
            F.filter(state["waiting"], is_blocked).alias("waiting"),
        )

    return aggregate(
        calls,
        struct(F.slice(calls, 1, 0).alias("ordered"), calls.alias("waiting")),
        append_ready_calls,
    )


def _explode_events(messages: DataFrame) -> DataFrame:
    """Explode each message into itself and its calls in dependency order, with `place` as sort key."""
    calls = coalesce("tool_calls", array())
    rows = messages.select(
        # Wrap the id in an array to make joins on it null-safe.
        array("conv_id").alias("conversation"),
        *("turn", "role", "text", "tool_call_id"),
        xxhash64("role", "text", "tool_calls", "tool_call_id").alias("message"),
        calls["id"].alias("own_ids"),
        sort_calls_topologically(calls).alias("calls"),
    )
    steps = concat(array(lit(None)), "calls.ordered", "calls.waiting")
    rows = rows.select("*", posexplode(steps).alias("step", "call"))

    is_call = col("step") > 0
    is_result = col("role") == "tool"
    return rows.select(
        *("conversation", "turn", "role"),
        struct("turn", "message", "step").alias("place"),
        when(is_call, CALL).when(is_result, RESULT).otherwise(MESSAGE).alias("kind"),
        when(is_call, col("call.id"))
        .when(is_result, col("tool_call_id"))
        .alias("call_id"),
        col("call.name").alias("tool"),
        when(is_call, col("call.arguments")).otherwise(col("text")).alias("text"),
        array_except("call.depends_on", "own_ids").alias("needs"),
        (col("step") > size("calls.ordered")).alias("in_cycle"),
    )


def _hash_join(df: DataFrame, call_stats: DataFrame) -> DataFrame:
    """Left join `call_stats`, which is the build side because it has one small row per call id."""
    return salted_join(
        df,
        call_stats,
        ["conversation", "call_id"],
        "place",
        "left",
        LOOKUPS_PER_SALT,
        hint="shuffle_hash",
    )


def _find_unmet_dependencies(events: DataFrame, call_stats: DataFrame) -> DataFrame:
    """Return the `place` of each call with a cross-message dependency not found in an earlier turn."""
    dependencies = _hash_join(
        events.select("conversation", "place", explode("needs").alias("call_id")),
        call_stats,
    )
    is_met = coalesce(col("first_call.place.turn") < col("place.turn"), lit(False))
    return (
        dependencies.filter(~is_met)
        .select("conversation", "place", lit(True).alias("is_unmet"))
        .distinct()
    )


def _validate_calls(
    calls: DataFrame, unmet_dependencies: DataFrame, tools: DataFrame
) -> DataFrame:
    schemas = tools.groupBy(tools["name"].alias("tool")).agg(
        F.max("parameters").alias("schema")
    )
    schemas = LookupTable(
        schemas.withColumn("schema", parse_json_strict(col("schema"))), "tool"
    )
    calls = schemas.join(
        calls.join(unmet_dependencies, ["conversation", "place"], "left"),
        "place",
        "left",
    )
    calls = calls.withColumn("arguments", parse_json_strict(col("text")))

    arguments = col("arguments")
    schema = col("schema")
    problems = _collect_flags(
        missing_id=col("call_id").isNull(),
        repeated_id=col("n_calls") > 1,
        missing_result=coalesce("n_results", lit(0)) == 0,
        dependency_cycle=col("in_cycle"),
        unmet_dependency=col("is_unmet"),
        unknown_tool=schema.isNull(),
        malformed_arguments=arguments.isNull(),
    )
    violations = when(
        arguments.isNotNull() & schema.isNotNull(),
        find_schema_violations(arguments, schema),
    ).otherwise(array())
    # Preserve arguments that are not valid JSON as a raw string.
    output_arguments = coalesce(arguments, col("text").cast("variant"))
    json = _event_to_json(
        arguments=output_arguments, id=col("call_id"), name=col("tool")
    )
    return _format_events(
        calls, col("place"), col("tool"), json, concat(problems, violations)
    )


def _format_results(results: DataFrame) -> DataFrame:
    call = col("first_call")
    problems = _collect_flags(
        orphan_result=call.isNull(),
        repeated_result=col("n_results") > 1,
        early_result=col("turn") < call["place"]["turn"],
    )
    json = _event_to_json(content=col("text"), id=col("call_id"), name=call["tool"])
    return _format_events(
        results, coalesce(call["place"], "place"), call["tool"], json, problems
    )


def _format_messages(messages: DataFrame) -> DataFrame:
    json = _event_to_json(content=col("text"), role=col("role"))
    return _format_events(messages, col("place"), col("tool"), json, array())


def _format_events(
    events: DataFrame, sort_key: Column, tool: Column, json: Column, problems: Column
) -> DataFrame:
    derived_columns = (
        sort_key.alias("place"),
        tool.alias("tool"),
        json.alias("json"),
        problems.alias("problems"),
    )
    return events.select("conversation", "turn", "kind", "call_id", *derived_columns)


def _collect_flags(**conditions: Column) -> Column:
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )


def _event_to_json(**fields: Column) -> Column:
    """Serialize an event as a JSON object with sorted keys, including its `kind` as `type`."""
    fields["type"] = col("kind")
    return to_json(
        struct(*(fields[name].alias(name) for name in sorted(fields))),
        {"ignoreNullFields": "false"},
    )
