"""JSON canonicalization and JSON Schema validation as column expressions on Spark's variant type."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_except,
    array_size,
    arrays_overlap,
    coalesce,
    concat,
    create_map,
    flatten,
    format_string,
    length,
    lit,
    map_entries,
    map_from_arrays,
    map_keys,
    regexp_count,
    regexp_like,
    sequence,
    sort_array,
    struct,
    substring,
    to_json,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)

_OBJECT = "map<string, variant>"
_ARRAY = "array<variant>"
_NODE_ARRAY_TYPE = (
    f"array<struct<path: string, value: variant, kind: string, rules: {_OBJECT}>>"
)
_JSON_TYPE_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def parse_json_strict(text: Column) -> Column:
    """Parse JSON into a variant, returning null for malformed input, duplicate keys or trailing content.

    `to_json` of the result is canonical: recursively sorted keys, no whitespace, normalized escapes
    and numbers without trailing zeros. Exponent notation is kept only outside the range 0.001 to 1e7.
    """
    # Spark ignores anything after the first value. Input with trailing content fails at least one wrapped parse.
    wrapped_in_array = try_parse_json(concat(lit("["), text, lit("]")))
    wrapped_in_object = try_parse_json(concat(lit('{"v":'), text, lit("}")))
    value = when(
        wrapped_in_array.isNotNull() & wrapped_in_object.isNotNull(),
        try_parse_json(text),
    )
    return try_parse_json(to_json(value))


def find_schema_violations(value: Column, schema: Column) -> Column:
    """Validate a JSON value against a schema, returning a sorted array of "<path>: <keyword>" violations.

    Supported at any depth: type, enum, const, minimum, maximum, exclusiveMinimum, exclusiveMaximum,
    minLength, maxLength, pattern, minItems, maxItems, items, required, properties and
    additionalProperties. Other keywords, including `$ref`, are ignored.
    """

    def validate_level(acc: Column, _: Column) -> Column:
        violations = concat(
            acc["found"], flatten(transform(acc["nodes"], _node_violations))
        )
        return struct(
            flatten(transform(acc["nodes"], _child_nodes)).alias("nodes"),
            violations.alias("found"),
        )

    root = array(_build_node(lit("$"), value, schema)).cast(_NODE_ARRAY_TYPE)
    initial_state = struct(
        root.alias("nodes"), array().cast("array<string>").alias("found")
    )
    # The number of opening brackets is an upper bound on the nesting depth.
    levels = sequence(lit(0), regexp_count(_to_json_text(value), lit(r"[{\[]")))
    return aggregate(
        levels, initial_state, validate_level, lambda acc: sort_array(acc["found"])
    )


def _cast_variant(value: Column, data_type: str) -> Column:
    return try_variant_get(value, "$", data_type)


def _to_json_text(value: Column) -> Column:
    return coalesce(to_json(value), lit("null"))


def _build_node(path: Column, value: Column, schema: Column) -> Column:
    """Build a struct of path, value, JSON type and schema keywords. A `false` schema rejects every value."""
    type_map = map_from_arrays(
        lit(list(_JSON_TYPE_BY_FIRST_CHAR)),
        lit(list(_JSON_TYPE_BY_FIRST_CHAR.values())),
    )
    json_type = coalesce(
        try_element_at(type_map, substring(_to_json_text(value), 1, 1)), lit("number")
    )
    reject_all_rule = when(
        ~_cast_variant(schema, "boolean"), create_map(lit("not allowed"), schema)
    )
    rules = coalesce(_cast_variant(schema, _OBJECT), reject_all_rule)
    return struct(
        path.alias("path"),
        value.alias("value"),
        json_type.alias("kind"),
        rules.alias("rules"),
    )


def _child_nodes(node: Column) -> Column:
    """Return nodes for the object properties or array items that have a subschema."""

    def get_rule(keyword: str) -> Column:
        return try_element_at(node["rules"], lit(keyword))

    def build_property(entry: Column) -> Column:
        declared_schema = try_element_at(
            _cast_variant(get_rule("properties"), _OBJECT), entry["key"]
        )
        schema = coalesce(declared_schema, get_rule("additionalProperties"))
        return _build_node(
            concat(node["path"], lit("."), entry["key"]), entry["value"], schema
        )

    def build_item(value: Column, index: Column) -> Column:
        return _build_node(
            format_string("%s[%d]", node["path"], index), value, get_rule("items")
        )

    children = (
        when(
            node["kind"] == "object",
            transform(
                map_entries(_cast_variant(node["value"], _OBJECT)), build_property
            ),
        )
        .when(
            node["kind"] == "array",
            transform(_cast_variant(node["value"], _ARRAY), build_item),
        )
        .otherwise(array())
    )
    return F.filter(children, lambda child: child["rules"].isNotNull())


def _node_violations(node: Column) -> Column:
    """Return a node's violations without recursing. Only keywords present in its schema are evaluated."""
    rules = coalesce(map_entries(node["rules"]), array())
    violated_rules = F.filter(
        rules, lambda rule: _violates_keyword(node, rule["key"], rule["value"])
    )
    required_keys = _cast_variant(
        try_element_at(node["rules"], lit("required")), "array<string>"
    )
    missing_keys = coalesce(
        array_except(required_keys, map_keys(_cast_variant(node["value"], _OBJECT))),
        array(),
    )
    return concat(
        transform(
            violated_rules,
            lambda rule: format_string("%s: %s", node["path"], rule["key"]),
        ),
        transform(
            missing_keys,
            lambda key: format_string("%s.%s: required", node["path"], key),
        ),
    )


def _violates_keyword(node: Column, keyword: Column, rule: Column) -> Column:
    """Return whether a value violates a schema keyword, or null if the keyword does not apply to its type."""
    value = node["value"]
    json_type = node["kind"]
    limit = _cast_variant(rule, "double")
    number = when(json_type == "number", _cast_variant(value, "double"))
    string = when(json_type == "string", _cast_variant(value, "string"))
    allowed_types = coalesce(
        _cast_variant(rule, "array<string>"), array(_cast_variant(rule, "string"))
    )
    violation_conditions = {
        "type": ~arrays_overlap(
            allowed_types,
            array(json_type, when(number % 1 == 0, "integer").otherwise(json_type)),
        ),
        "enum": ~array_contains(
            transform(_cast_variant(rule, _ARRAY), _to_json_text), _to_json_text(value)
        ),
        "const": _to_json_text(rule) != _to_json_text(value),
        "minimum": number < limit,
        "maximum": number > limit,
        "exclusiveMinimum": number <= limit,
        "exclusiveMaximum": number >= limit,
        "minLength": length(string) < limit,
        "maxLength": length(string) > limit,
        "pattern": ~regexp_like(string, _cast_variant(rule, "string")),
        "minItems": array_size(_cast_variant(value, _ARRAY)) < limit,
        "maxItems": array_size(_cast_variant(value, _ARRAY)) > limit,
    }
    is_violated = when(keyword == "not allowed", True)
    for name, condition in violation_conditions.items():
        is_violated = is_violated.when(keyword == name, condition)
    return is_violated
