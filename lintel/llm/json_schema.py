"""Checking JSON values against JSON Schemas, both as variants, with built-in functions only.

Schemas are data, so any number of them costs one expression. The keywords are ``type``, ``enum``, ``minimum``,
``maximum``, ``required``, ``properties``, ``additionalProperties``, ``items``, ``const``, ``pattern``, ``multipleOf``,
``uniqueItems``, the exclusive bounds, and the bounds on lengths, items and properties, at any depth. Annotations are
passed over. Any other keyword that a value meets is reported as unsupported, so that no value passes unchecked.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_size,
    arrays_overlap,
    coalesce,
    concat,
    flatten,
    format_string,
    length,
    lit,
    lower,
    map_entries,
    map_keys,
    regexp_count,
    regexp_like,
    schema_of_variant,
    sequence,
    substring_index,
    to_json,
    transform,
    try_element_at,
    try_mod,
    try_reflect,
    try_variant_get,
    when,
)

from lintel.functions.columns import named_struct
from lintel.functions.strict_json import as_number, as_object, as_string
from lintel.llm.canonical_json import comparable

_NODES_TYPE = "array<struct<path: string, value: variant, schema: variant>>"
_COMMON_KEYWORDS = (
    "type enum minimum maximum required properties additionalProperties items".split()
)
_ANNOTATION_KEYWORDS = """
    $schema $id $anchor $comment $defs definitions title description default examples deprecated readOnly writeOnly
    """.split()


def _get_keyword(node: Column, name: str, kind: str = "variant") -> Column:
    return try_variant_get(node["schema"], f"$.{name}", kind)


def _get_json_types(value: Column) -> Column:
    """The JSON Schema types that a value has."""
    kind = substring_index(schema_of_variant(value), "<", 1)
    return (
        when(kind.isin("OBJECT", "ARRAY", "STRING", "BOOLEAN"), array(lower(kind)))
        .when(kind == "VOID", lit(["null"]))
        .when(value.try_cast("double") % 1 == 0, lit(["number", "integer"]))
        .otherwise(lit(["number"]))
    )


def _build_extended_checks(node: Column) -> dict[str, tuple[Column, Column, str]]:
    """By keyword: its operand, which is null if it can't be used, whether the value breaks it, and the message."""
    value = node["value"]
    number = as_number(value)
    text = as_string(value)
    items = value.try_cast("array<variant>")
    const = _get_keyword(node, "const")
    unique = _get_keyword(node, "uniqueItems", "boolean")
    repeats = F.size(array_distinct(transform(items, comparable))) < array_size(items)
    low, high = (
        as_number(_get_keyword(node, name))
        for name in ("exclusiveMinimum", "exclusiveMaximum")
    )

    # Decimals make 0.3 a multiple of 0.1. Doubles serve for the numbers that don't fit them.
    step = _get_keyword(node, "multipleOf")
    rest = coalesce(
        *(
            try_mod(value.try_cast(kind), step.try_cast(kind))
            for kind in ("decimal(38,18)", "double")
        )
    )
    # Matching a pattern that doesn't compile would fail the whole job.
    pattern = as_string(_get_keyword(node, "pattern"))
    compiles = try_reflect(
        lit("java.util.regex.Pattern"), lit("compile"), coalesce(pattern, lit(""))
    )

    checks = {
        "const": (const, comparable(const) != comparable(value), "not the constant"),
        "exclusiveMinimum": (low, number <= low, "out of range"),
        "exclusiveMaximum": (high, number >= high, "out of range"),
        "multipleOf": (
            when(as_number(step) > 0, step),
            number.isNotNull() & (rest != 0),
            "not a multiple",
        ),
        "pattern": (
            when(compiles.isNotNull(), pattern),
            ~regexp_like(text, pattern),
            "doesn't match the pattern",
        ),
        "uniqueItems": (unique, unique & repeats, "repeated items"),
    }
    sizes = {
        "Length": (length(text), "characters"),
        "Items": (array_size(items), "items"),
        "Properties": (array_size(map_keys(as_object(value))), "properties"),
    }
    for name, (size, unit) in sizes.items():
        least, most = (
            as_number(_get_keyword(node, side + name)) for side in ("min", "max")
        )
        checks[f"min{name}"] = least, size < least, f"too few {unit}"
        checks[f"max{name}"] = most, size > most, f"too many {unit}"
    return checks


def _find_extended_violations(node: Column) -> Column:
    """A message or null for each further keyword of a node's schema. Keywords that it lacks cost nothing."""

    def problem(name: Column) -> Column:
        found = unsupported = concat(lit("unsupported keyword "), name)
        for keyword, (operand, broken, message) in _build_extended_checks(node).items():
            outcome = when(operand.isNull(), unsupported).when(broken, message)
            found = when(name == keyword, outcome).otherwise(found)
        return found

    names = F.filter(
        map_keys(as_object(node["schema"])),
        lambda name: ~name.isin(*_COMMON_KEYWORDS, *_ANNOTATION_KEYWORDS),
    )
    return coalesce(transform(names, problem), array())


def _find_node_violations(node: Column) -> Column:
    value, path = node["value"], node["path"]
    allowed = coalesce(
        _get_keyword(node, "type", "array<string>"),
        array(_get_keyword(node, "type", "string")),
    )
    choices = transform(_get_keyword(node, "enum", "array<variant>"), comparable)
    too_small = _get_keyword(node, "minimum", "double") > as_number(value)
    too_large = _get_keyword(node, "maximum", "double") < as_number(value)
    problem = (
        when(~node["schema"].try_cast("boolean"), "not allowed")
        .when(~arrays_overlap(allowed, _get_json_types(value)), "wrong type")
        .when(~array_contains(choices, comparable(value)), "not a listed value")
        .when(too_small | too_large, "out of range")
        .when(
            _get_keyword(node, "items", "array<variant>").isNotNull(),
            "unsupported keyword items",
        )
    )
    absent = array_except(
        _get_keyword(node, "required", "array<string>"), map_keys(as_object(value))
    )
    missing = transform(
        absent, lambda name: concat(path, lit("."), name, lit(": missing"))
    )
    own = transform(
        concat(array(problem), _find_extended_violations(node)),
        lambda text: concat(path, lit(": "), text),
    )
    return array_compact(concat(own, coalesce(missing, array())))


def _get_child_nodes(node: Column) -> Column:
    """The members or items of a node's value that its schema says something about."""

    def member(entry: Column) -> Column:
        listed = try_element_at(
            _get_keyword(node, "properties", "map<string,variant>"), entry["key"]
        )
        schema = coalesce(listed, _get_keyword(node, "additionalProperties"))
        return named_struct(
            path=concat(node["path"], lit("."), entry["key"]),
            value=entry["value"],
            schema=schema,
        )

    def item(value: Column, place: Column) -> Column:
        return named_struct(
            path=format_string("%s[%d]", node["path"], place),
            value=value,
            schema=_get_keyword(node, "items"),
        )

    members = transform(map_entries(as_object(node["value"])), member)
    items = transform(node["value"].try_cast("array<variant>"), item)
    return F.filter(
        coalesce(members, items, array()), lambda child: child["schema"].isNotNull()
    )


def find_schema_violations(value: Column, schema: Column) -> Column:
    """Messages such as ``$.city: missing``, outermost first. Null if ``value`` or ``schema`` is."""

    def descend(state: Column, _: Column) -> Column:
        return named_struct(
            nodes=flatten(transform(state["nodes"], _get_child_nodes)),
            found=concat(
                state["found"],
                flatten(transform(state["nodes"], _find_node_violations)),
            ),
        )

    root = array(named_struct(path="$", value=value, schema=schema))
    start = named_struct(nodes=root, found=array()).cast(
        f"struct<nodes: {_NODES_TYPE}, found: array<string>>"
    )
    # A schema nests no deeper than it has braces.
    levels = sequence(lit(0), regexp_count(to_json(schema), lit(r"\{")))
    return when(value.isNotNull(), aggregate(levels, start, descend)["found"])
