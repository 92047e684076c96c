"""Link tool calls to their results, order them, validate their arguments and serialize them as canonical JSON.

Only built-in DataFrame functions are used. A conversation is never collected into a single row or task.

A transcript consists of entries: messages, calls and results. Entries are sorted by their effective turn, ``at``,
and then by their ``depth`` in the dependency graph. A call is deferred to the latest turn of its dependencies, and
a result immediately follows its call.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    inline,
    inline_outer,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    parse_json,
    posexplode,
    shiftright,
    size,
    struct,
    substr,
    to_json,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from lintel.functions.columns import compute_once, alias_columns, named_struct
from lintel.functions.strict_json import with_json_value
from lintel.llm.canonical_json import (
    canonicalize_json,
    has_infinite_numbers,
    has_duplicate_keys,
)
from lintel.llm.frames import skew_join
from lintel.llm.json_schema import find_schema_violations
from lintel.operators.joins import left_join_lookup, union_all
from lintel.operators.ordering import with_running_aggregates
from lintel.session import ScratchDir, materialize

TOOL_CALLS_TYPE = "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"
MESSAGE_SCHEMA = f"conv_id long, turn long, role string, text string, tool_calls {TOOL_CALLS_TYPE}, tool_call_id string"
TOOL_SCHEMA = "name string, parameters string"

_CALL_KEYS = ["conv_id", "call_id"]
_DETAIL_COLUMNS = ["turn", "role", "kind", "call_id", "name", "json"]
_MAX_TURN = 2**63 - 1
_BLOCK_BITS = 8
# A call inherits the dependencies of an upstream call if both have at most this many dependencies.
_DEPENDENCY_THRESHOLD = 8


def _explode_messages(messages: DataFrame) -> DataFrame:
    is_result = col("role").eqNullSafe("tool")
    calls = coalesce("tool_calls", array())
    message_entry = named_struct(
        kind=when(is_result, "result").otherwise("message"),
        call_id=when(is_result, col("tool_call_id")),
        name=None,
        content=col("text"),
        depends_on=array(),
    )
    call_entries = transform(
        calls,
        lambda call: named_struct(
            kind="call",
            call_id=call["id"],
            name=call["name"],
            content=call["arguments"],
            depends_on=array_sort(
                array_distinct(array_compact(coalesce(call["depends_on"], array())))
            ),
        ),
    )
    exploded = posexplode(concat(array(message_entry), call_entries)).alias(
        "part", "entry"
    )
    entries = messages.select(
        "conv_id", "turn", "role", size(calls).alias("n_calls"), exploded
    )
    has_only_calls = (
        (col("entry.kind") == "message")
        & col("entry.content").isNull()
        & (col("n_calls") > 0)
    )
    return entries.filter(~has_only_calls).select(
        monotonically_increasing_id().alias("entry_id"),
        "conv_id",
        "turn",
        "role",
        "entry.*",
        coalesce("turn", lit(_MAX_TURN)).alias("given_at"),
        "part",
        xxhash64("role", "entry").alias("tie"),
    )


def _original_position() -> Column:
    return struct("given_at", "part", "tie", "entry_id")


def _match_calls_to_results(entries: DataFrame) -> DataFrame:
    """Return the original positions of the first ``call`` and the first ``result`` per conversation and call ID."""
    calls, results = (
        entries.filter((col("kind") == kind) & col("call_id").isNotNull())
        .groupBy(struct(*_CALL_KEYS).alias("identifier"))
        .agg(F.min(_original_position()).alias(kind))
        for kind in ("call", "result")
    )
    return calls.join(results.hint("shuffle_hash"), "identifier", "left").select(
        "identifier.*", "call", "result"
    )


def _aggregate_dependencies(edges: DataFrame) -> DataFrame:
    """Return each ``node``'s lower bounds for ``at`` and ``depth``, and its dependencies with their maximum ``gap``."""
    max_aggs = alias_columns(
        {name: F.max(name) for name in ("at", "depth", "dangling")}
    )
    longest_edges = (
        edges.repartition("node")
        .groupBy("node", "need")
        .agg(F.max("gap").alias("gap"), *max_aggs)
    )
    dependencies = collect_list(when(isnotnull("need"), struct("need", "gap"))).alias(
        "needs"
    )
    return longest_edges.groupBy("node").agg(dependencies, *max_aggs)


def _jump(waiting: DataFrame, known: DataFrame) -> DataFrame:
    """Run one pointer-jumping step: inherit upstream bounds and dependencies, halving every dependency chain."""
    upstream = known.select(
        col("node").alias("need"), struct("at", "depth", "needs").alias("next")
    )
    edges = skew_join(
        waiting.select("*", inline("needs")).withColumn("needs", size("needs")),
        upstream,
        "need",
        "left",
    )
    next_deps, gap = col("next.needs"), col("gap")
    keep_edge = (array_size(next_deps) > 1) & (
        greatest("needs", array_size(next_deps)) > _DEPENDENCY_THRESHOLD
    )
    # Gaps in a cycle double on every iteration, so cap them to prevent overflow.
    inherited = transform(
        next_deps,
        lambda edge: edge.withField("gap", least(edge["gap"] + gap, lit(2**40))),
    )
    return edges.select(
        "node",
        greatest("at", "next.at").alias("at"),
        greatest("depth", zeroifnull("next.depth") + gap).alias("depth"),
        "dangling",
        inline_outer(
            when(keep_edge, array(struct("need", "gap"))).otherwise(inherited)
        ),
    )


def _schedule_calls(
    entries: DataFrame, links: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Compute ``at`` and ``depth`` for calls with dependencies, using pointer jumping.

    A call is resolved once it has no pending dependencies. Calls in or downstream of a cycle never resolve; they
    get a null depth and are deferred based on their direct dependencies only.
    """
    dependencies = entries.select(
        "entry_id", "given_at", "conv_id", explode("depends_on").alias("call_id")
    )
    edges = left_join_lookup(dependencies, links, _CALL_KEYS).select(
        col("entry_id").alias("node"),
        col("call.entry_id").alias("need"),
        greatest("given_at", "call.given_at").alias("at"),
        col("call").isNull().alias("dangling"),
        *(
            lit(value).cast("long").alias(name)
            for name, value in (("gap", 1), ("depth", 0))
        ),
    )
    initial_nodes = nodes = scratch.store(_aggregate_dependencies(edges))
    resolved, n_prev = [], None
    while True:
        resolved.append(nodes.filter("size(needs) = 0"))
        pending = nodes.filter("size(needs) > 0")
        if (n_pending := pending.count()) in (0, n_prev):
            unresolved = initial_nodes.join(pending, "node", "left_semi").drop("depth")
            return scratch.store(union_all([*resolved, unresolved]).drop("needs"))
        nodes = scratch.store(
            _aggregate_dependencies(_jump(pending, union_all([pending, *resolved])))
        )
        n_prev = n_pending


def _with_strict_json(rows: DataFrame, name: str, text: Column) -> DataFrame:
    """Parse ``text`` as strict JSON regardless of session settings. Objects with duplicate keys are invalid."""
    return compute_once(
        with_json_value(rows, name, text),
        {name: when(~has_duplicate_keys(text, name), col(name))},
    )


def _parse_tool_schemas(tools: DataFrame) -> DataFrame:
    deduped = (
        tools.filter(col("name").isNotNull())
        .groupBy("name")
        .agg(F.min("parameters").alias("parameters"))
    )
    return _with_strict_json(deduped, "schema", col("parameters")).select(
        "name", to_json("schema").alias("schema")
    )


def _serialize_entry(arguments: Column) -> Column:
    """Serialize an entry as canonical JSON. Keys are sorted, so the already canonical ``arguments`` come first."""
    fields = named_struct(
        content=when(arguments.isNull(), col("content")),
        depends_on=when(size("depends_on") > 0, col("depends_on")),
        id=when(col("kind") == "call", col("call_id")),
        name=col("name"),
        role=col("role"),
        tool_call_id=when(col("kind") == "result", col("call_id")),
        type=col("kind"),
    )
    fields_json = to_json(fields, {"ignoreNullFields": "true"})
    full_json = concat(
        lit('{"arguments":'), arguments, lit(","), substr(fields_json, lit(2))
    )
    return when(arguments.isNull(), fields_json).otherwise(full_json)


def _validate_entries(entries: DataFrame, schemas: DataFrame) -> DataFrame:
    """Return calls and results with their canonical ``json``, and any tool name or argument errors in ``wrong``."""
    is_call = col("kind") == "call"
    content = col("content")
    with_schemas = left_join_lookup(
        entries.filter(col("kind") != "message"), schemas, ["name"]
    )
    parsed = _with_strict_json(with_schemas, "arguments", when(is_call, content))
    canonical_args = when(isnotnull("arguments"), canonicalize_json(content))
    parsed = compute_once(
        parsed, {"schema": parse_json("schema"), "spelt": canonical_args}
    )
    errors = (
        when(~is_call, array())
        .when(col("spelt").isNull(), lit(["arguments aren't JSON"]))
        .when(
            has_infinite_numbers(content, col("arguments")),
            lit(["number too large to check"]),
        )
        .when(col("schema").isNull(), lit(["unknown tool"]))
        .otherwise(find_schema_violations(col("arguments"), col("schema")))
    )
    validated = parsed.withColumns(
        {"json": _serialize_entry(col("spelt")), "wrong": errors}
    )
    return validated.drop("content", "arguments", "schema", "spelt")


def _with_ordering_keys(
    entries: DataFrame, validated: DataFrame, links: DataFrame, schedule: DataFrame
) -> DataFrame:
    """Add ``problems`` and the sort keys ``at``, ``depth`` and ``anchor``, which a result shares with its call."""
    is_call = col("kind") == "call"
    is_result = col("kind") == "result"
    has_id = col("call_id").isNotNull()
    is_first = col("entry_id").eqNullSafe(
        when(is_call, col("call.entry_id")).otherwise(col("result.entry_id"))
    )
    linked = left_join_lookup(validated, links, _CALL_KEYS)
    linked = linked.withColumn(
        "anchor", when(is_first, col("call")).otherwise(_original_position())
    )
    scheduled = linked.withColumn("node", col("anchor.entry_id")).join(
        schedule, "node", "left"
    )
    # Messages hold most of the text and are never reordered, so they bypass validation and the joins.
    message_cols = {
        "anchor": _original_position(),
        "json": _serialize_entry(lit(None).cast("string")),
        "wrong": array(),
    }
    messages = entries.filter(col("kind") == "message").withColumns(message_cols)
    error_conditions = {
        "no id": (is_call | is_result) & ~has_id,
        "repeated id": col("call").isNotNull() & ~is_first,
        "no such call": is_result & has_id & col("call").isNull(),
        "no result": is_call & is_first & col("result").isNull(),
        "unknown dependency": is_call & col("dangling"),
        "circular dependency": is_call & col("at").isNotNull() & col("depth").isNull(),
    }
    link_errors = array_compact(
        array(*(when(condition, name) for name, condition in error_conditions.items()))
    )
    return union_all([scheduled, messages]).select(
        "conv_id",
        *_DETAIL_COLUMNS,
        concat(link_errors, "wrong").alias("problems"),
        coalesce("at", "anchor.given_at").alias("at"),
        zeroifnull("depth").cast("int").alias("depth"),
        "anchor",
    )


def link_tool_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Return one row per transcript entry, with its zero-based ``position``, its ``json`` and its ``problems``.

    ``messages`` follows ``MESSAGE_SCHEMA``. A message with role ``tool`` is the result of the call that
    ``tool_call_id`` references in the same conversation. ``tools`` follows ``TOOL_SCHEMA``, where ``parameters`` is
    a JSON Schema. The output JSON has sorted keys, no whitespace and one exact representation per number. Arguments
    that can't be parsed or have duplicate keys are preserved as ``content``. Numbers are validated by value, not by
    representation.

    Nothing is dropped, except the null text of a message that makes calls. The first call and the first result
    with a given ID are linked, and duplicates are flagged. Null turns sort last, ties are broken by a content hash,
    and a null ``conv_id`` is treated as a regular conversation. If a tool has several schemas, the lexicographically
    smallest is used. Text is never truncated, extra columns are omitted, and empty input returns no rows.
    """
    with ScratchDir(messages.sparkSession) as scratch:
        entries = scratch.store(_explode_messages(messages))
        links = scratch.store(_match_calls_to_results(entries))
        validated = _validate_entries(
            entries, scratch.store(_parse_tool_schemas(tools))
        )
        keyed = materialize(
            _with_ordering_keys(
                entries, validated, links, _schedule_calls(entries, links, scratch)
            )
        )
    sort_keys = ["at", "depth", "anchor", "kind"]
    block = shiftright("at", _BLOCK_BITS)
    numbered = with_running_aggregates(
        keyed, ["conv_id"], sort_keys, {"position": lit(1)}, block=block
    )
    return numbered.select("conv_id", "position", *_DETAIL_COLUMNS, "depth", "problems")
