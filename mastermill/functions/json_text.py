"""Parse JSON with an unknown schema one level at a time, using only built-in functions.

Spark can split an object or array into string values, but then the string ``"[1]"`` looks like an
array and ``1.50`` becomes ``1.5``. To avoid this, the JSON is first *tagged*: every string is
prefixed with an apostrophe, and every number becomes a string prefixed with ``#``. The other
functions in this module expect tagged values.
"""

from mastermill.functions.sql import first_matching_label, literal, struct_of

OBJECT, LIST = "object", "list"

_STRING_CONTENT = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
_BEFORE_NUMBER = rf'(?s)\G((?:"{_STRING_CONTENT}"|[^"\d-]++)*+)'
_NUMBER = r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,}\]])"
_TYPE_PREFIXES = {"string": "'", OBJECT: "{", LIST: "[", "number": "#"}


def quote_numbers(text: str, tag: str = "") -> str:
    """Quote each number in plain JSON ``text`` verbatim, prefixed with ``tag``."""
    return f"""regexp_replace({text}, {literal(_BEFORE_NUMBER + _NUMBER)}, '$1"{tag}$2"')"""


def to_tagged_json(text: str) -> str:
    """Convert plain JSON ``text`` to tagged form. Malformed input stays malformed."""
    tagged_strings = _regexp_replace(text, f'(?s)"({_STRING_CONTENT})"', '"\'$1"')
    return quote_numbers(tagged_strings, "#")


def to_plain_text(value: str) -> str:
    """Strip the tags, returning a scalar's original text or plain JSON for an object or array."""
    untagged_json = _regexp_replace(
        value, f"""(?s)"#([^"]*+)"|(")'({_STRING_CONTENT}")""", "$1$2$3"
    )
    return f"IF({value} < '[', substr({value}, 2), {untagged_json})"


def json_skeleton(value: str) -> str:
    """Blank out every string and number in an object or array, preserving keys and types."""
    prefix_pattern = rf"""(?s)\G((?:[^"]*+"{_STRING_CONTENT}"\s*+:)*+[^"]*+"['#])"""
    return _regexp_replace(value, f'{prefix_pattern}{_STRING_CONTENT}"', '$1"')


def is_json_type(value: str, type_name: str) -> str:
    """Check if ``value`` has the given type (string, number, object or list); null if null."""
    return f"startswith({value}, {literal(_TYPE_PREFIXES[type_name])})"


def json_type(value: str) -> str:
    """Return the type: ``string``, ``number``, ``boolean``, ``null``, ``object`` or ``list``."""
    cases = {type_name: is_json_type(value, type_name) for type_name in _TYPE_PREFIXES}
    return first_matching_label(
        {**cases, "null": f"{value} IS NULL"}, otherwise="boolean"
    )


def array_elements(value: str) -> str:
    """Return the elements of a JSON array, or null for any other type."""
    return f"from_json(IF({is_json_type(value, LIST)}, {value}, NULL), 'ARRAY<STRING>')"


def object_to_map(value: str) -> str:
    """Convert a JSON object to a map, or null for any other type.

    Key order is preserved, and duplicate keys keep their last value.
    """
    untagged = f"transform({_object_entries(value)}, _one -> struct(substr(_one.key, 2), _one.value))"
    return f"map_from_entries({untagged})"


def extract_key_paths(value: str) -> str:
    """Collect an object's distinct dotted key ``paths``, and the null-valued ones in ``nulls``.

    Arrays add no path segment. The traversal is breadth-first, one nesting level per step.
    """
    member = {
        "path": "concat_ws('.', _node.path, substr(_member.key, 2))",
        "text": "_member.value",
    }
    object_nodes = (
        f"transform({_object_entries('_node.text')}, _member -> {struct_of(member)})"
    )
    item = struct_of({"path": "_node.path", "text": "_item"})
    array_nodes = (
        f"transform(array_compact({array_elements('_node.text')}), _item -> {item})"
    )
    children = f"flatten(transform(_seen.waiting, _node -> coalesce({object_nodes}, {array_nodes}, array())))"
    is_nested = (
        f"{is_json_type('_new.text', OBJECT)} OR {is_json_type('_new.text', LIST)}"
    )
    next_state = {
        "paths": "array_union(_seen.paths, _found.path)",
        "nulls": "array_union(_seen.nulls, filter(_found, _new -> _new.text IS NULL).path)",
        "waiting": f"filter(_found, _new -> {is_nested})",
    }
    empty = "CAST(array() AS ARRAY<STRING>)"
    root = struct_of({"path": "string(NULL)", "text": value})
    initial_state = struct_of(
        {"paths": empty, "nulls": empty, "waiting": f"array({root})"}
    )
    # The number of opening brackets is an upper bound on the nesting depth.
    without_brackets = f"replace(replace({value}, {literal('{')}), '[')"
    levels = (
        f"array_repeat(0, octet_length({value}) - octet_length({without_brackets}))"
    )
    step = f"IF(size(_seen.waiting) = 0, _seen, {let('_found', children, struct_of(next_state))})"
    return f"aggregate({levels}, {initial_state}, (_seen, _level) -> {step})"


def count_leaves(value: str) -> str:
    """Count the strings, numbers and booleans at any depth of an array or object."""
    pattern = literal(rf'(?s)(?:"{_STRING_CONTENT}"|true|false)\s*+(:?)')
    return f"bigint(size(array_remove(regexp_extract_all({value}, {pattern}, 1), ':')))"


def let(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` in ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _object_entries(value: str) -> str:
    """Return an object's tagged key-value pairs, keeping the last value for duplicate keys."""
    text = f"IF({is_json_type(value, OBJECT)}, {value}, NULL)"
    entries = f"map_entries(from_json({text}, 'MAP<STRING, STRING>'))"
    later_keys = "slice(_all.key, _at + 2, size(_all))"
    deduped = f"filter(_all, (_one, _at) -> NOT array_contains({later_keys}, _one.key))"
    return let(
        "_all",
        entries,
        f"IF(size(array_distinct(_all.key)) = size(_all), _all, {deduped})",
    )


def _regexp_replace(text: str, pattern: str, replacement: str) -> str:
    return f"regexp_replace({text}, {literal(pattern)}, {literal(replacement)})"
