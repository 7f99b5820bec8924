"""Chat formatting: link tool calls to their results, order and validate them, and write canonical JSON.

A message has ``conv_id``, ``turn``, ``role`` and ``text``. It may carry ``tool_calls``, a JSON array of objects with
``id``, ``name``, ``arguments`` (an object, or a JSON-encoded object) and optionally ``depends_on`` (call ids).
A message whose role is ``tool`` is the result of the call referenced by its ``tool_call_id``.

Only built-in Spark functions are used, and no step requires a whole conversation to fit in one row or task.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.functions.json_text import is_json
from faultline.llm.documents import bind
from faultline.llm.json_schema import true_condition_names, find_schema_violations
from faultline.llm.workspace import store, stored_result
from faultline.operators.joins import look_up
from faultline.operators.ordering import with_global_position

EVENTS_PER_RECORD = 512
EVENT_ORDER = ["conv_id", "turn", "message", "step"]
# Matches the start of a JSON value. Used to skip plain text, since every parse failure throws an expensive exception.
_JSON_START_PATTERN = r'^\s*([\[{"0-9-]|true|false|null)'
_TOOL_CALLS_SCHEMA = "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"


def format_conversations(
    messages: DataFrame,
    tools: Mapping[str, Mapping],
    events_per_record: int = EVENTS_PER_RECORD,
) -> DataFrame:
    """Group the events from :func:`link_tool_calls` into JSON records.

    The ``json`` column holds ``{"conv_id":...,"messages":[...],"part":...}``. Each conversation becomes one record,
    or is split into consecutive ``part`` records of at most ``events_per_record`` events. Each record includes
    ``n_events``, ``n_calls`` and its distinct ``problems``, which can be used to filter a training set.
    See :func:`link_tool_calls` for edge cases and invalid input.
    """
    events = link_tool_calls(messages, tools).withColumn("place", _event_sort_key())
    overflow_parts = store(
        _assign_overflow_parts(events.select(EVENT_ORDER), events_per_record)
    )
    records = (
        events.join(overflow_parts, "place", "left")
        .fillna({"part": 0})
        .groupBy("conv_id", "part")
    )
    records = records.agg(
        F.count("*").alias("n_events"),
        F.count_if(F.col("step") > 0).alias("n_calls"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("problems")))).alias(
            "problems"
        ),
        F.sort_array(F.collect_list(F.struct("turn", "message", "step", "json")))[
            "json"
        ].alias("events"),
    )
    json_prefix = F.rtrim(
        F.to_json(F.struct("conv_id"), {"ignoreNullFields": "false"}), F.lit("}")
    )
    record = F.format_string(
        '%s,"messages":[%s],"part":%d}',
        json_prefix,
        F.array_join("events", ","),
        "part",
    )
    return records.withColumn("json", record).drop("events")


@stored_result
def link_tool_calls(messages: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """Return one event per message and per tool call, with its canonical ``json`` and ``problems``.

    Sort the output by :data:`EVENT_ORDER`. ``tools`` maps each tool name to the JSON Schema of its arguments.
    A message is ``step`` 0. Its calls follow in dependency order, with ties in input order, and each includes its
    result. Canonical JSON has sorted keys, no whitespace, no unnecessary escapes and no trailing zeros in plain
    decimals.

    Invalid records are never dropped. The first call with an id is matched to the first result with that id;
    unmatched results become separate events at their original positions. Calls that are in or depend on a cycle
    come last in their message. These and all other validation errors are reported in ``problems``.

    Duplicate rows are removed. Different messages in one turn are ordered by content hash, and a null turn sorts
    first. Rows without ``conv_id`` form one conversation. Null text is treated as empty, long texts are not
    truncated, and a null role becomes ``unknown``. The two tool columns are optional, other columns are ignored,
    and empty input produces an empty result.
    """
    deduped = store(_deduplicate_messages(messages))
    is_result = F.col("role") == "tool"
    calls = store(_explode_ordered_calls(deduped.filter(~is_result), tools))
    results = deduped.filter(is_result).withColumn(
        "link", _call_join_key(F.col("tool_call_id"))
    )

    malformed = F.from_json("tool_calls", _TOOL_CALLS_SCHEMA).isNull() & ~F.trim(
        "tool_calls"
    ).isin("", "null")
    events = deduped.filter(~is_result).withColumn(
        "problems", true_condition_names({"unreadable_calls": malformed})
    )
    events = _serialize_events(
        events, {"content": F.col("text"), "role": F.col("role")}
    )
    return events.union(_build_tool_events(_join_call_results(calls, results)))


def _assign_overflow_parts(events: DataFrame, events_per_record: int) -> DataFrame:
    """Return ``place`` and ``part`` for events that overflow a conversation's first record. Only keys are ranked."""
    events = events.withColumn("chat", F.struct("conv_id"))
    long_chats = store(
        events.groupBy("chat")
        .count()
        .filter(F.col("count") > events_per_record)
        .select("chat")
    )
    ranked = with_global_position(
        look_up(events, long_chats, ["chat"], "left_semi"), EVENT_ORDER
    )
    offsets = ranked.groupBy("chat").agg(F.min("position").alias("opening"))
    part = F.call_function(
        "div", F.col("position") - F.col("opening"), F.lit(events_per_record)
    )
    return (
        look_up(ranked, offsets, ["chat"])
        .select(_event_sort_key().alias("place"), part.alias("part"))
        .filter("part > 0")
    )


def _event_sort_key() -> Column:
    return F.struct(*EVENT_ORDER)


def _deduplicate_messages(messages: DataFrame) -> DataFrame:
    def col_or_null(name: str) -> Column:
        return (
            (F.col(name) if name in messages.columns else F.lit(None))
            .cast("string")
            .alias(name)
        )

    role = F.coalesce(col_or_null("role"), F.lit("unknown"))
    text = F.coalesce(col_or_null("text"), F.lit(""))
    content_cols = [
        role.alias("role"),
        text.alias("text"),
        col_or_null("tool_calls"),
        col_or_null("tool_call_id"),
    ]
    deduped = messages.select("conv_id", "turn", *content_cols).distinct()
    tiebreaker = F.xxhash64(
        F.to_json(F.struct("role", "text", "tool_calls", "tool_call_id"))
    )
    return deduped.withColumns({"message": tiebreaker, "step": F.lit(0)})


def _call_join_key(call_id: Column) -> Column:
    """Build the join key for a call. The struct makes the comparison null-safe on ``conv_id``."""
    return F.when(call_id.isNotNull(), F.struct("conv_id", call_id.alias("id")))


def _explode_ordered_calls(
    messages: DataFrame, tools: Mapping[str, Mapping]
) -> DataFrame:
    """Return one row per call, with its ``step``, call-level ``problems`` and external dependencies (``outside``)."""
    parsed_calls = F.array_compact(F.from_json("tool_calls", _TOOL_CALLS_SCHEMA))
    ordered_calls = F.posexplode(bind(parsed_calls, _topological_order)).alias(
        "index", "entry"
    )
    calls = messages.filter("tool_calls is not null").select(
        "conv_id", "turn", "message", ordered_calls
    )
    calls = calls.select(
        "*", "entry.call.*", "entry.outside", (F.col("index") + 1).alias("step")
    )

    def validate_arguments(arguments: Column) -> Column:
        violations = F.when(arguments.isNull(), F.array(F.lit("unreadable_arguments")))
        for name, schema in tools.items():
            violations = violations.when(
                F.col("name") == name, find_schema_violations(arguments, schema)
            )
        return violations.otherwise(F.array(F.lit("unknown_tool")))

    call_errors = true_condition_names(
        {"missing_id": F.col("id").isNull(), "dependency_cycle": F.col("entry.blocked")}
    )
    problems = F.concat(
        call_errors,
        bind(_try_parse_strict_json(F.col("arguments")), validate_arguments),
    )
    return calls.withColumns(
        {"problems": problems, "link": _call_join_key(F.col("id"))}
    ).drop("index", "entry")


def _topological_order(calls: Column) -> Column:
    """Sort one message's calls with Kahn's algorithm: each pass emits the calls with no pending dependencies."""
    ids = calls["id"]

    def get_deps(call: Column) -> Column:
        return F.coalesce(F.array_compact(call["depends_on"]), F.array())

    def build_entry(call: Column) -> Column:
        internal_deps = F.array_intersect(get_deps(call), ids)
        external_deps = F.array_except(get_deps(call), ids)
        fields = {
            "call": call,
            "inside": internal_deps,
            "outside": external_deps,
            "blocked": F.lit(False),
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def run_pass(state: Column, _: Column) -> Column:
        def emit_ready(ready: Column) -> Column:
            def drop_resolved_deps(entry: Column) -> Column:
                return entry.withField(
                    "inside", F.array_except(entry["inside"], ready["call"]["id"])
                )

            pending = F.filter(state[1], lambda entry: F.size(entry["inside"]) > 0)
            return F.array(
                F.concat(state[0], ready), F.transform(pending, drop_resolved_deps)
            )

        unblocked = F.filter(state[1], lambda entry: F.size(entry["inside"]) == 0)
        return F.when(F.size(state[1]) > 0, bind(unblocked, emit_ready)).otherwise(
            state
        )

    def append_blocked(state: Column) -> Column:
        return F.concat(
            state[0],
            F.transform(
                state[1], lambda entry: entry.withField("blocked", F.lit(True))
            ),
        )

    sorted_and_pending = F.array(F.array(), F.transform(calls, build_entry))
    return F.aggregate(calls, sorted_and_pending, run_pass, append_blocked)


def _flag_unmet_dependencies(calls: DataFrame) -> DataFrame:
    """Flag calls as ``unmet`` if they depend on an id found in neither their own message nor an earlier turn."""
    has_external_deps = F.size("outside") > 0
    dependents = calls.filter(has_external_deps).withColumn("place", _event_sort_key())
    deps = dependents.select(
        "conv_id", "place", F.explode("outside").alias("id")
    ).withColumn("link", _call_join_key(F.col("id")))
    deps = look_up(
        deps,
        calls.groupBy("link").agg(
            F.min_by("turn", _event_sort_key()).alias("first_turn")
        ),
        ["link"],
        "left",
    )
    unmet = deps.filter(~(F.col("first_turn") < F.col("place.turn")).eqNullSafe(True))
    dependents = dependents.join(
        unmet.select("place", F.lit(True).alias("unmet")).distinct(), "place", "left"
    ).drop("place")
    return calls.filter(~has_external_deps).unionByName(
        dependents, allowMissingColumns=True
    )


def _join_call_results(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Full outer join calls to results. Only the first call with an id (``owns_id``) can get a ``result``.

    Duplicate ids are resolved first, without the text payloads. Rows with a missing or already used id are keyed by
    their own position, so the hash join key is unique on each side.
    """
    id_refs = calls.select("link", _event_sort_key().alias("call"))
    id_refs = id_refs.unionByName(
        results.select("link", _event_sort_key().alias("result")),
        allowMissingColumns=True,
    )
    duplicate_ids = id_refs.filter(F.isnotnull("link")).groupBy("link")
    duplicate_ids = duplicate_ids.agg(
        F.min("call").alias("first_call"),
        F.min("result").alias("first_result"),
        F.greatest(F.count("call"), F.count("result")).alias("uses"),
    )
    duplicate_ids = store(duplicate_ids.filter("uses > 1").drop("uses"))

    def with_join_key(df: DataFrame, first_use_col: str) -> DataFrame:
        owns_id = F.when(
            F.isnotnull("link"),
            F.coalesce(F.col(first_use_col) == _event_sort_key(), F.lit(True)),
        )
        key = F.struct(
            "link",
            F.when(~owns_id.eqNullSafe(True), _event_sort_key()).alias("alone_at"),
        )
        return look_up(df, duplicate_ids, ["link"], "left").withColumns(
            {"owns_id": owns_id, "key": key}
        )

    error = (
        F.when(F.isnull("first_call"), "orphan_result")
        .otherwise("repeated_result")
        .alias("fault_if_alone")
    )
    result = F.struct(*EVENT_ORDER, "tool_call_id", "text", error).alias("result")
    keyed_results = with_join_key(results, "first_result").select("key", result)
    return with_join_key(_flag_unmet_dependencies(calls), "first_call").join(
        keyed_results.hint("shuffle_hash"), "key", "full"
    )


def _build_tool_events(joined: DataFrame) -> DataFrame:
    is_call = F.isnotnull("step")
    owns_id = F.col("owns_id")
    checks = {
        "repeated_id": ~owns_id,
        "missing_result": owns_id & F.col("result").isNull(),
        "early_result": F.col("result.turn") < F.col("turn"),
        "unknown_dependency": F.col("unmet"),
    }
    problems = F.when(
        is_call, F.concat("problems", true_condition_names(checks))
    ).otherwise(F.array("result.fault_if_alone"))
    sort_cols = {
        name: F.when(is_call, F.col(name)).otherwise(F.col("result")[name])
        for name in EVENT_ORDER
    }
    fields = {
        "arguments": _json_or_text(F.col("arguments")),
        "depends_on": F.when(
            F.size("depends_on") > 0, F.sort_array(F.array_distinct("depends_on"))
        ),
        "id": F.coalesce("id", "result.tool_call_id"),
        "name": F.col("name"),
        "result": _json_or_text(F.col("result.text")),
        "role": F.when(F.col("step") > 0, "tool_call").otherwise("tool"),
    }
    return _serialize_events(
        joined.withColumn("problems", problems).withColumns(sort_cols), fields
    )


def _try_parse_strict_json(text: Column) -> Column:
    """Parse text as a variant only if it is exactly one JSON value. Spark alone would parse ``12 degrees`` as 12."""
    return F.when(
        text.rlike(_JSON_START_PATTERN) & is_json(text), F.try_parse_json(text)
    )


def _json_or_text(text: Column) -> Column:
    """Parse text as JSON, falling back to a string. Variants sort object keys, so nested JSON is canonical too."""
    return F.coalesce(_try_parse_strict_json(text), text.cast("variant"))


def _serialize_events(df: DataFrame, fields: dict[str, Column]) -> DataFrame:
    fields = fields | {"problems": F.when(F.size("problems") > 0, F.col("problems"))}
    canonical_json = F.to_json(
        F.struct(*(fields[name].alias(name) for name in sorted(fields)))
    )
    return df.select(*EVENT_ORDER, "problems", canonical_json.alias("json"))
