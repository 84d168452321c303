r"""Strictly typed JSON accessors that preserve the source text of every value.

Spark's JSON functions normalize numbers (``0.010`` loses a digit and ``1e400`` becomes a string) and reject
long field names and deep nesting. This module uses Spark's parser only to validate syntax, on a copy with all
strings emptied. Values are then extracted from the original text, where ``"7"``, ``7`` and ``true`` differ.

Every function takes and returns SQL expression strings. A *value* is a valid JSON fragment, or null if missing.
"""

from __future__ import annotations

_STRING_PATTERN = r'"(?:[^"\\]+|\\.)*+"'
_VALID_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]+|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_NON_BRACKET_PATTERN = rf'[^"\[\]{{}}]+|{_STRING_PATTERN}'
_JSON_PARSER_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', "
    + ", ".join(
        f"'{limit}', '{2**31 - 1}'"
        for limit in ("maxNestingDepth", "maxNumLen", "maxStringLen")
    )
    + ")"
)
# A regex can match balanced brackets only to a fixed depth. Deeper brackets are masked with control
# characters that never occur in valid JSON, and ``as_json`` restores them.
_MAX_REGEX_DEPTH = 10
_BRACKET_PLACEHOLDERS = {"[": "char(1)", "]": "char(2)", "{": "char(3)", "}": "char(4)"}
_CONTAINER_PATTERN = (
    rf"[\[{{](?:{_NON_BRACKET_PATTERN}|" * _MAX_REGEX_DEPTH
    + "(?!)"
    + r")*+[\]}]" * _MAX_REGEX_DEPTH
)
_ITEM_PATTERN = rf"\G\s*+[\[{{,:]\s*+({_STRING_PATTERN}|[-+.\w]++|{_CONTAINER_PATTERN})"


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` within ``body``, evaluating ``value`` only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def parse_object(text: str) -> str:
    """Parse exactly one JSON object of any size or depth into its ``members``; return null otherwise.

    Spark's parser ignores trailing content after the first value, so the copy with emptied strings is validated
    inside an array: the ``seal`` sentinel is the second element only if nothing follows the object.
    """
    skeleton = (
        rf"""regexp_replace({text}, r'\G((?>[^"]*)){_VALID_STRING_PATTERN}', '$1""')"""
    )
    wrapped = """concat('[', emptied, ',{"seal":true}]')"""
    is_valid = f"get(from_json({wrapped}, 'array<struct<seal: boolean>>', {_JSON_PARSER_OPTIONS}), 1).seal"
    depth_limited = rf"if(emptied RLIKE r'^\s*+{_CONTAINER_PATTERN}', {text}, {_mask_nested_brackets(text)})"
    return let(
        "root",
        let(
            "emptied",
            skeleton,
            rf"if({is_valid}, btrim({depth_limited}, ' \t\r\n'), NULL)",
        ),
        members("root"),
    )


def members(value: str) -> str:
    """Convert a JSON object to a map, keeping the last value of duplicate keys; return null for non-objects."""
    keys = f"transform(filter(parts, (part, place) -> place % 2 = 0), name -> {as_string('name')})"
    all_values = "filter(parts, (part, place) -> place % 2 = 1)"
    last_values = "transform(once, name -> element_at(parts, int(1 - 2 * array_position(reverse(names), name))))"
    map_expr = f"map_from_arrays(once, if(size(once) = size(names), {all_values}, {last_values}))"
    member_map = let(
        "parts",
        _split_container(value),
        let("names", keys, let("once", "array_distinct(names)", map_expr)),
    )
    return f"if({is_object(value)}, {member_map}, NULL)"


def member(member_map: str, name: str) -> str:
    """Look up ``name`` in a map returned by ``members``."""
    return f"try_element_at({member_map}, '{name}')"


def field(value: str, name: str) -> str:
    """Extract a field from a JSON object; return null if it is missing or the value is not an object."""
    return member(let("holder", value, members("holder")), name)


def elements(value: str) -> str:
    """Return the elements of a JSON array, or null for non-arrays."""
    return f"if(startswith({value}, '['), {_split_container(value)}, NULL)"


def is_object(value: str) -> str:
    return f"startswith({value}, '{{')"


def is_optional_string(value: str) -> str:
    """Check whether a value is missing, JSON null or a JSON string."""
    return f"""coalesce(startswith({value}, '"') OR {value} = 'null', true)"""


def as_json(value: str) -> str:
    """Return a value's original JSON text, restoring any masked brackets."""
    for bracket, placeholder in _BRACKET_PLACEHOLDERS.items():
        value = f"replace({value}, {placeholder}, '{bracket}')"
    return value


def as_string(value: str) -> str:
    """Decode a JSON string; return null for other types."""
    unescaped = f"from_json(concat('[', {value}, ']'), 'array<string>', {_JSON_PARSER_OPTIONS})[0]"
    unquoted = f"substring({value}, 2, length({value}) - 2)"
    return rf"""if(startswith({value}, '"'), if(contains({value}, '\\'), {unescaped}, {unquoted}), NULL)"""


def as_number(value: str) -> str:
    """Convert a JSON number to the nearest double; return null for other types."""
    return f"if({value} RLIKE '^[-0-9]', try_cast({value} AS double), NULL)"


def as_whole_number(value: str) -> str:
    """Convert a JSON number to bigint from its exact digits; return null unless it is a 64-bit integer."""
    sign, integer_part, fraction, exponent = (
        rf"regexp_extract({value}, r'^(-?)(\d+)\.?(\d*)[eE]?(.*)', {group})"
        for group in (1, 2, 3, 4)
    )
    digits = f"trim(TRAILING '0' FROM {integer_part} || {fraction})"
    num_zeros = f"bigint(length({integer_part})) - length({digits}) + if({exponent} = '', 0, try_cast({exponent} AS int))"
    return (
        rf"CASE WHEN {value} RLIKE r'^-?\d+\z' THEN try_cast({value} AS bigint)"
        f" WHEN {value} IS NULL OR {integer_part} = '' THEN NULL WHEN {digits} = '' THEN 0"
        f" WHEN {num_zeros} BETWEEN 0 AND 18 THEN try_cast({sign} || {digits} || repeat('0', int({num_zeros})) AS bigint) END"
    )


def _split_container(container: str) -> str:
    return f"regexp_extract_all({container}, r'{_ITEM_PATTERN}', 1)"


def _mask_nested_brackets(text: str) -> str:
    """Mask brackets nested deeper than ``_MAX_REGEX_DEPTH``, splitting the text after each bracket. Depth is derived
    from a bracket's overall index and its index among opening (or closing) brackets, so no running state is needed.
    """
    segments = rf"regexp_extract_all({text}, r'\G(?:{_NON_BRACKET_PATTERN})*+.', 0)"
    is_opening = "right(piece.text, 1) IN ('[', '{')"
    masked = f"translate(piece.text, '{''.join(_BRACKET_PLACEHOLDERS)}', concat({', '.join(_BRACKET_PLACEHOLDERS.values())}))"
    segment_arrays = ", ".join(
        f"transform(filter(pieces, piece -> {predicate}), (piece, number) ->"
        f" named_struct('place', piece.place, 'text', if({depth} > {_MAX_REGEX_DEPTH}, {masked}, piece.text)))"
        for predicate, depth in (
            (is_opening, "2 * number - piece.place + 1"),
            (f"NOT {is_opening}", "piece.place - 2 * number"),
        )
    )
    indexed_segments = f"transform({segments}, (cut, number) -> named_struct('place', number, 'text', cut))"
    return let(
        "pieces",
        indexed_segments,
        f"array_join(sort_array(concat({segment_arrays})).text, '')",
    )
