"""Build canonical JSON chat transcripts with linked tool calls, using only built-in functions.

A turn has ``conv_id``, ``turn``, ``role`` and ``text``. It may hold ``tool_calls``, a JSON array of
``{"id", "name", "arguments", "depends_on"}``, where ``depends_on`` lists the ids of the calls whose
results this one needs. A turn with the role ``tool`` is the result of the call ``tool_call_id``.
Logs store results in arrival order. For training, calls must follow their dependencies, and results
must follow the calling message, in the order of its calls.

Each turn is validated and serialised before any shuffle. Calls and results are then joined without
their payloads, so a message is shuffled only once: to its transcript's partition, where it is
merged with the join output.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_size,
    array_sort,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    expr,
    flatten,
    from_json,
    inline,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    shiftright,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_parse_json,
    when,
    xxhash64,
)

from viewledger.llm.json_schema import Schema, find_violations
from viewledger.llm.offsets import with_offset
from viewledger.llm.storage import broadcast_if_small, materialise

_TOOL_CALLS_SCHEMA = "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"
_ARRIVAL_ORDER = ("origin", "number")
_RUN_BITS = 10
_CONTENT_BITS = 8


def link_messages(
    turns: DataFrame, tools: Mapping[str, Schema], max_messages: int = 1024
) -> DataFrame:
    """Return one row per turn, with its ``message``, ``problems``, ``position`` and ``part``.

    ``tools`` maps each tool to the JSON Schema of its arguments. ``message`` is canonical JSON:
    sorted keys, no whitespace, null fields omitted. ``position`` is the zero-based index in linked
    order. A conversation longer than ``max_messages`` is split into parts, so no task collects all
    of it. A result stays in the part of its calling message, so a part may exceed that size.

    No rows are dropped. ``problems`` lists, as ``id: description``, calls that have no result, name
    an unknown tool, violate its schema, have an unmet dependency or are blocked by a cycle, and
    results with no matching call, which keep their arrival order. If an id repeats, its n-th result
    matches its n-th call. Null text is treated as empty, null turns sort first, ties are broken by
    content, and a null ``conv_id`` is a regular conversation. ``conv_id``, ``turn`` and ``role`` are
    kept and other columns are ignored. A table without the two tool columns is treated as plain chat.
    """
    if max_messages < 1:
        raise ValueError("A part holds at least one message.")
    messages = materialise(_build_messages(turns, tools), "messages")
    metadata = _select_message_metadata(messages, max_messages)
    links = materialise(_join_calls_to_results(metadata), "tool-links")
    overflow = materialise(
        _assign_overflow_parts(metadata, links, max_messages), "later-parts"
    )

    rows = messages.drop("calls", "answers")
    for annotations in (
        _annotate_results(links),
        _find_unanswered_calls(links),
        _find_unmet_dependencies(links),
    ):
        rows = rows.unionByName(annotations, allowMissingColumns=True)
    rows = rows.join(broadcast_if_small(overflow, lit(40)), "number", "left")
    rows = rows.fillna({"part": 0, "start": 0})

    message_window = Window.partitionBy("conv_id", "part", "number")
    problems = concat(
        "problems", sort_array(collect_list("problem").over(message_window))
    )
    rank = row_number().over(
        Window.partitionBy("conv_id", "part").orderBy(*_linked_sort_keys())
    )
    return (
        rows.repartition("conv_id", "part")
        .withColumns({"call": F.max("call").over(message_window), "problems": problems})
        .dropna(subset="message")
        .withColumn("position", col("start") + rank - 1)
        .select("conv_id", "part", "position", "turn", "role", "message", "problems")
    )


def build_transcripts(messages: DataFrame) -> DataFrame:
    """Aggregate linked messages into one JSON line per conversation part.

    Returns ``conv_id``, ``part``, ``n_messages``, ``problems`` and ``json``. The input is already
    partitioned by conversation and part, so no shuffle is needed. Empty input gives empty output.
    """
    entries = sort_array(collect_list(struct("position", "message", "problems")))
    messages_json = array_join("entries.message", ",")
    return (
        messages.groupBy("conv_id", "part")
        .agg(entries.alias("entries"))
        .select(
            "conv_id",
            "part",
            size("entries").cast("long").alias("n_messages"),
            flatten("entries.problems").alias("problems"),
            concat(lit('{"messages":['), messages_json, lit("]}")).alias("json"),
        )
    )


def sort_calls_topologically(calls: Column) -> Column:
    """Sort one message's calls topologically, adding a one-based ``step`` and ``is_cyclic``.

    Uses Kahn's algorithm level by level: each pass appends the calls with no pending dependency, in
    input order. Calls still pending at the end are in or downstream of a cycle and come last.
    """

    def append_ready_calls(state: Column, _: Column) -> Column:
        pending = state["waiting"]

        def is_blocked(call: Column) -> Column:
            return coalesce(
                arrays_overlap(call["depends_on"], pending["id"]), lit(False)
            )

        return struct(
            concat(
                state["done"], F.filter(pending, lambda call: ~is_blocked(call))
            ).alias("done"),
            F.filter(pending, is_blocked).alias("waiting"),
        )

    def assign_steps(state: Column) -> Column:
        def annotate_call(call: Column, index: Column) -> Column:
            fields = (
                call[name].alias(name)
                for name in ("id", "name", "arguments", "depends_on")
            )
            is_cyclic = index >= size(state["done"])
            return struct(
                *fields, (index + 1).alias("step"), is_cyclic.alias("is_cyclic")
            )

        return transform(concat(state["done"], state["waiting"]), annotate_call)

    initial_state = struct(F.slice(calls, 1, 0).alias("done"), calls.alias("waiting"))
    return aggregate(calls, initial_state, append_ready_calls, assign_steps)


def _parse_turns(turns: DataFrame) -> DataFrame:
    def optional_column(name: str) -> Column:
        return (col(name) if name in turns.columns else lit(None)).cast("string")

    rows = turns.select(
        "conv_id",
        col("turn").cast("long").alias("turn"),
        "role",
        coalesce("text", lit("")).alias("text"),
        optional_column("tool_calls").alias("tool_calls"),
        optional_column("tool_call_id").alias("id"),
    )
    origin = struct(
        "turn", xxhash64("role", "text", "tool_calls", "id").alias("content")
    )
    return rows.withColumns(
        {"given": from_json("tool_calls", _TOOL_CALLS_SCHEMA), "origin": origin}
    )


def _build_messages(turns: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    """Validate and serialise each turn independently, and assign it a unique ``number``.

    For a result, ``answers`` is the id of its call. ``calls`` holds each call's ``id``, ``step``
    and ``needs``, the ids of its dependencies in other messages.
    """

    def parse_arguments(call: Column) -> Column:
        # Variants store their keys sorted, which makes the serialised JSON canonical.
        arguments = coalesce(call["arguments"], lit("{}"))
        return call.withField("parsed", try_parse_json(arguments))

    def extract_call_metadata(call: Column) -> Column:
        external_dependencies = array_except(call["depends_on"], "calls.id").alias(
            "needs"
        )
        return struct(
            call["id"].alias("id"), call["step"].alias("step"), external_dependencies
        )

    is_result = col("role").eqNullSafe("tool")
    has_calls = ~is_result & (array_size("given") > 0)
    calls = when(
        has_calls, transform(sort_calls_topologically(col("given")), parse_arguments)
    )
    is_unreadable = (
        isnull("calls") & isnotnull("tool_calls") & ~array_size("given").eqNullSafe(0)
    )
    tool_call_id = when(is_result, col("id"))
    message = struct(
        col("text").alias("content"),
        "role",
        tool_call_id.alias("tool_call_id"),
        transform("calls", _canonicalize_call).alias("tool_calls"),
        when(is_unreadable, col("tool_calls")).alias("unreadable_tool_calls"),
    )
    turn_checks = {
        "result without an id": is_result & isnull("id"),
        "unreadable calls": is_unreadable,
    }
    call_problems = flatten(
        transform("calls", lambda call: _validate_call(call, tools))
    )
    problems = coalesce(call_problems, _collect_problems(turn_checks))
    return (
        _parse_turns(turns)
        .withColumn("calls", calls)
        .select(
            monotonically_increasing_id().alias("number"),
            "conv_id",
            "turn",
            "role",
            "origin",
            tool_call_id.alias("answers"),
            transform("calls", extract_call_metadata).alias("calls"),
            to_json(message, {"ignoreNullFields": "true"}).alias("message"),
            problems.alias("problems"),
        )
    )


def _canonicalize_call(call: Column) -> Column:
    dependencies = array_sort(array_distinct(call["depends_on"]))
    return struct(
        coalesce(call["parsed"], call["arguments"].cast("variant")).alias("arguments"),
        when(array_size(dependencies) > 0, dependencies).alias("depends_on"),
        call["id"].alias("id"),
        call["name"].alias("name"),
    )


def _validate_call(call: Column, tools: Mapping[str, Schema]) -> Column:
    arguments = call["parsed"]
    violations = array(lit("unknown tool"))
    for name, schema in tools.items():
        violations = when(
            call["name"] == name, find_violations(arguments, schema)
        ).otherwise(violations)
    checks = {
        "dependency cycle": call["is_cyclic"],
        "unreadable arguments": arguments.isNull(),
    }
    problems = concat(_collect_problems(checks), violations)
    return transform(problems, lambda problem: concat_ws(": ", call["id"], problem))


def _collect_problems(checks: Mapping[str, Column]) -> Column:
    return array_compact(
        array(*(when(condition, problem) for problem, condition in checks.items()))
    )


def _select_message_metadata(messages: DataFrame, max_messages: int) -> DataFrame:
    """Drop message payloads and flag conversations over ``max_messages`` with ``is_long``."""
    sizes = messages.groupBy(col("conv_id").alias("long_id")).count()
    long_convs = materialise(
        sizes.filter(col("count") > max_messages), "long-conversations"
    )
    long_convs = broadcast_if_small(
        long_convs, 32 + octet_length(col("long_id").cast("string"))
    )
    return messages.join(
        long_convs, col("conv_id").eqNullSafe(col("long_id")), "left"
    ).select(
        "conv_id",
        "number",
        "origin",
        "calls",
        "answers",
        isnotnull("count").alias("is_long"),
    )


def _join_calls_to_results(metadata: DataFrame) -> DataFrame:
    """Match calls to results with a full outer hash join on conversation, id and repetition."""
    calls = _with_join_key(metadata.select("*", inline("calls")), "step").selectExpr(
        "key", "number AS caller", "struct(origin, step) AS call", "needs"
    )
    results = _with_join_key(
        metadata.withColumnRenamed("answers", "id").dropna(subset="id")
    )
    results = results.selectExpr("key", "number AS result")
    return (
        calls.join(results.hint("shuffle_hash"), "key", "full")
        .select("key.*", "*")
        .drop("key")
    )


def _with_join_key(df: DataFrame, *tiebreakers: str) -> DataFrame:
    """Add the join ``key`` of a call and its result: conversation, id and occurrence index."""

    def with_repetition(subset: DataFrame, buckets: list[Column]) -> DataFrame:
        group_key = struct("conv_id", "id")
        return with_offset(
            subset,
            "repetition",
            lit(1),
            group_key,
            buckets,
            (*_ARRIVAL_ORDER, *tiebreakers),
        )

    short_rows = with_repetition(df.filter("NOT is_long"), [])
    long_rows = with_repetition(df.filter("is_long"), _bucket_columns(col("origin")))
    return short_rows.union(long_rows).withColumn(
        "key", struct("conv_id", "is_long", "id", "repetition")
    )


def _annotate_results(links: DataFrame) -> DataFrame:
    """Return each result's matching ``call``, or a ``problem`` if it is unmatched."""
    problem = when(isnull("call"), _format_problem("result without a call")).alias(
        "problem"
    )
    results = links.dropna(subset="result")
    return results.select("conv_id", col("result").alias("number"), "call", problem)


def _find_unanswered_calls(links: DataFrame) -> DataFrame:
    calls = links.filter(isnull("result"))
    return calls.select(
        "conv_id", col("caller").alias("number"), _format_problem("no result")
    )


def _find_unmet_dependencies(links: DataFrame) -> DataFrame:
    """Find calls that depend on an id that no earlier message has called."""
    first_calls = links.filter("repetition = 0").dropna(subset=["id", "call"])
    first_calls = first_calls.select(
        struct("conv_id", "id").alias("needed"), "call.origin"
    )
    return (
        links.withColumn("need", explode("needs"))
        .withColumn("needed", struct("conv_id", col("need").alias("id")))
        .join(first_calls, "needed", "left")
        .filter("origin IS NULL OR origin >= call.origin")
        .dropDuplicates(["caller", "call"])
        .select(
            "conv_id",
            col("caller").alias("number"),
            _format_problem("unmet dependency"),
        )
    )


def _format_problem(description: str) -> Column:
    return concat_ws(": ", "id", lit(description)).alias("problem")


def _assign_overflow_parts(
    metadata: DataFrame, links: DataFrame, max_messages: int
) -> DataFrame:
    """Return ``number``, ``part`` and the part's ``start`` for messages beyond the first part.

    Positions are split into spans of ``max_messages``, but a result is assigned to its caller's
    span. Spans left empty by this do not produce a part.
    """
    results = links.filter("is_long").dropna(subset="result")
    results = results.selectExpr("result AS number", "call", "caller")
    rows = metadata.filter("is_long").join(results, "number", "left")
    sort_keys = _linked_sort_keys()
    positions = with_offset(
        rows,
        "position",
        lit(1),
        col("conv_id"),
        _bucket_columns(*sort_keys[:3]),
        sort_keys,
    )
    caller_columns = coalesce("caller", "number").alias("caller"), isnotnull(
        "calls"
    ).alias("has_calls")
    positions = materialise(
        positions.select("conv_id", "number", "origin", "position", *caller_columns),
        "positions",
    )

    span = expr(
        f"struct(conv_id, coalesce(anchor, position) div {max_messages} AS nth) AS span"
    )
    spans = positions.join(_compute_anchors(positions), "caller", "left").select(
        "number", span
    )
    running_window = Window.partitionBy("span.conv_id").orderBy("span.nth")
    part = (row_number().over(running_window) - 1).cast("long").alias("part")
    start = (F.sum("count").over(running_window) - col("count")).alias("start")
    parts = spans.groupBy("span").count().select("span", part, start)
    return spans.join(parts.filter("part > 0"), "span").drop("span")


def _compute_anchors(positions: DataFrame) -> DataFrame:
    """Compute each ``caller``'s ``anchor``, the position that determines its part.

    Results of duplicate messages sort after the last duplicate, so a bounded run of duplicates
    shares one anchor.
    """
    callers = positions.filter("has_calls").withColumn(
        "same", struct("conv_id", "origin")
    )
    first_positions = callers.groupBy("same").agg(F.min("position").alias("first"))
    anchor = col("position") - (col("position") - col("first")) % (1 << _RUN_BITS)
    return callers.join(first_positions, "same").select(
        "caller", anchor.alias("anchor")
    )


def _linked_sort_keys() -> list[Column]:
    """Return sort keys that put results after their ``call`` and otherwise keep arrival order."""
    return [
        coalesce("call.origin", "origin"),
        col("call.step"),
        *map(col, _ARRIVAL_ORDER),
    ]


def _bucket_columns(origin: Column, *extra_keys: Column) -> list[Column]:
    """Bucket a conversation by turn range, a turn by content hash, and duplicates by ``number``."""
    hash_prefix = shiftright(origin["content"], 64 - _CONTENT_BITS)
    return [
        shiftright(origin["turn"], _RUN_BITS),
        array(origin["turn"], hash_prefix),
        struct(origin, *extra_keys, shiftright("number", _RUN_BITS)),
    ]
