"""Strict, type-preserving access to JSON through Spark's variant type.

The expression builders take and return Spark SQL strings. Generated JSON projections can be hundreds of columns
wide, and a SQL string reaches the JVM in one call, whereas `Column` objects need one call per expression node.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from stopboard.functions import times
from stopboard.functions.quoting import identifier, literal

# A JSON path as a tuple of keys, where None is an array wildcard.
Path = tuple[str | None, ...]

# Spark column type for each scalar kind. Both timestamp kinds are strings in JSON, `digits` is an integer that
# exceeds the maximum decimal precision, and `variant` is any value stored without flattening.
COLUMN_TYPES: dict[str, DataType] = {
    "boolean": BooleanType(),
    "decimal": DecimalType(38, 0),
    "double": DoubleType(),
    "long": LongType(),
    "string": StringType(),
    "timestamp": TimestampType(),
    "timestamp_ntz": TimestampNTZType(),
    "digits": StringType(),
    "variant": VariantType(),
}
TIME_PATTERNS = {
    "timestamp_ntz": times.PLAIN_DATE_TIME,
    "timestamp": times.ZONED_DATE_TIME,
}

# Regex matching the `schema_of_variant` output for each JSON type. Spark stores fixed-point numbers as decimals.
_JSON_TYPES = {
    "string": "^STRING",
    "long": "^BIGINT",
    "object": "^OBJECT",
    "array": "^ARRAY",
    "null": "^VOID",
    "boolean": "^BOOLEAN",
    "double": r"^(?:DOUBLE|DECIMAL\(\d+,[1-9])",
    "decimal": r"^DECIMAL\(\d+,0",
}

# Java's regex engine scans a run of characters faster with an atomic group than with a possessive quantifier.
_UNESCAPED = r'(?>[^"\\]*)'
_STRING = rf'"{_UNESCAPED}(?:\\.{_UNESCAPED})*+"'

# Numbers that Spark would alter are encoded as strings with this prefix, which starts with a Unicode noncharacter.
_NUMBER_MARKER = "\ufdd0number:"
_DECIMAL_DIGITS = 38
_NUMBER_PREFIX_PATTERN = r"[:,\[][\s-]*+"

# Spark processes nested types recursively, so fields nested deeper than this are extracted by path instead.
_MAX_STRUCT_DEPTH = 8


def get_column_kind(data_type: DataType) -> str:
    """Return the scalar kind for `data_type`, falling back to its SQL type name."""
    return next(
        (
            kind
            for kind, column_type in COLUMN_TYPES.items()
            if column_type == data_type
        ),
        data_type.simpleString(),
    )


def sql_type(kind: str) -> str:
    """Return the SQL type name for a scalar kind."""
    return COLUMN_TYPES[kind].simpleString()


def _mark_numbers(text: str, safe_pattern: str) -> str:
    """Encode each number that does not match `safe_pattern` as a marker-prefixed string. `text` must be valid JSON."""
    next_number_pattern = rf'\G((?:[^"\d-]++|{_STRING}|-?(?:{safe_pattern})(?![\d.eE]))*+)(-?\d[\d.eE+-]*+)'
    return f"""regexp_replace({text}, {literal(next_number_pattern)}, '$1"{_NUMBER_MARKER}$2"')"""


def preserve_number_literals(text: str, rewrite: Callable[[str], str]) -> str:
    """Apply `rewrite` to `text` to get an array of JSON strings, keeping long numbers and exponents verbatim.

    Spark reserializes numbers, which loses precision and turns `1e400` into the string `"Infinity"`.
    """
    lossy_number_pattern = literal(
        rf"{_NUMBER_PREFIX_PATTERN}(?:[\d.]{{16}}|[\d.]++[eE])"
    )
    marked = f"IF({text} RLIKE {lossy_number_pattern}, {_mark_numbers(text, r'[\d.]{1,15}+')}, {text})"
    unmarked = f"""regexp_replace(part, '"{_NUMBER_MARKER}([-+.0-9eE]++)"', '$1')"""
    return f"transform({rewrite(marked)}, part -> IF(contains(part, '{_NUMBER_MARKER}'), {unmarked}, part))"


def parse_valid(text: str, *, long_integers: bool = True) -> str:
    """Parse text known to be a single valid JSON value into a variant, typing numbers by their literal form.

    Spark would parse `2.0` as an integer, and an integer of over 38 digits as a double. In documents with such numbers,
    fractional literals are first given an exponent and oversized integers are encoded as marked strings. Pass
    `long_integers=False` to skip the scan for oversized integers when the input is known to have none.
    """
    zero_fraction_pattern = literal(r"\.0++\s*+(?:[,}\]]|\z)")
    long_integer_pattern = literal(
        rf"{_NUMBER_PREFIX_PATTERN}\d{{{_DECIMAL_DIGITS + 1}}}"
    )
    has_zero_fraction = (
        f"(contains({text}, '.0') AND {text} RLIKE {zero_fraction_pattern})"
    )
    next_fraction_pattern = rf'\G(?:[^".]++|{_STRING}|\.\d++[eE])*+\.\d++'
    marked = _mark_numbers(text, rf"\d++[.eE][\d.eE+-]*+|\d{{1,{_DECIMAL_DIGITS}}}+")
    rewritten = f"regexp_replace({marked}, {literal(next_fraction_pattern)}, '$0e0')"
    if long_integers:
        return f"try_parse_json(IF({has_zero_fraction} OR {text} RLIKE {long_integer_pattern}, {rewritten}, {text}))"
    # A number too long for the parser can still occur under a key that a later duplicate overrides.
    return f"coalesce(try_parse_json(IF({has_zero_fraction}, NULL, {text})), try_parse_json({rewritten}))"


def may_have_elements(text: str) -> str:
    """Check whether the document may have a non-empty array. Much cheaper than parsing, with no false negatives."""
    return f"contains(replace({text}, '[]', ''), '[')"


def _guard_single_value(text: str, parsed: str) -> str:
    """Return `parsed`, or null if `text` has trailing content, which Spark's parser silently ignores.

    The check wraps the text in a two-element JSON array with its own hash. The hash is only found at index 1 if
    nothing follows the first value.
    """
    digest = f"CAST(xxhash64({text}) AS STRING)"
    return f"IF(get_json_object(concat('[', {text}, ',', {digest}, ']'), '$[1]') = {digest}, {parsed}, NULL)"


def parse(text: str) -> str:
    """Parse `text` into a variant, or return null unless it is exactly one JSON value."""
    return _guard_single_value(text, parse_valid(text))


def parse_structure(text: str) -> str:
    """Like `parse`, but faster, for checks that do not depend on numeric types."""
    return _guard_single_value(text, f"try_parse_json({text})")


def get_field(value: str, keys: Sequence[str], as_type: str = "variant") -> str:
    """Extract the field at the case-sensitive path `keys` and try to cast it to `as_type`; SQL null if missing."""
    json_path = ""
    for key in keys:
        if '"' in key:
            # Variant paths do not support escaping, so use a map lookup for keys that contain a double quote.
            field_map = f"try_variant_get({value}, {literal('$' + json_path)}, 'map<string,variant>')"
            value = f"try_element_at({field_map}, {literal(key)})"
            json_path = ""
        else:
            json_path += f'["{key}"]'
    if not json_path and as_type == "variant":
        return value
    return f"try_variant_get({value}, {literal('$' + json_path)}, '{as_type}')"


def extract_fields(
    value: str, field_types: Mapping[tuple[str, ...], str], struct_column: str
) -> tuple[str, dict[tuple[str, ...], str]]:
    """Extract multiple fields, leniently cast to `field_types`. A parent of other requested fields must be variant.

    Returns a struct expression and, for each field, the SQL that selects it from that struct in `struct_column`.
    This scans each object's keys once, whereas `get_field` rescans them for every column.
    """
    field_exprs: dict[tuple[str, ...], str] = {}

    def build_schemas(
        prefix: tuple[str, ...], paths: Sequence[tuple[str, ...]], field: str
    ) -> tuple[str, str]:
        if prefix in field_types or len(prefix) == _MAX_STRUCT_DEPTH:
            for keys in paths:
                field_exprs[keys] = (
                    field
                    if keys == prefix
                    else get_field(field, keys[len(prefix) :], field_types[keys])
                )
            return (field_types.get(prefix, "variant"),) * 2
        paths_by_key = defaultdict(list)
        named_fields = []
        positional_fields = []
        for keys in paths:
            paths_by_key[keys[len(prefix)]].append(keys)
        for index, (key, child_paths) in enumerate(paths_by_key.items()):
            named_schema, positional_schema = build_schemas(
                (*prefix, key), child_paths, f"{field}.f{index}"
            )
            named_fields.append(f"{identifier(key)}: {named_schema}")
            positional_fields.append(f"f{index}: {positional_schema}")
        return (
            f"struct<{', '.join(named_fields)}>",
            f"struct<{', '.join(positional_fields)}>",
        )

    # Rename fields by position, because Spark's case-insensitive resolution cannot distinguish `id` from `ID`.
    named_schema, positional_schema = build_schemas(
        (), list(field_types), struct_column
    )
    return (
        f"CAST(try_variant_get({value}, '$', {literal(named_schema)}) AS {positional_schema})",
        field_exprs,
    )


def get_array_elements(value: str, keys: Sequence[str] = ()) -> str:
    """Return the elements of the array at `keys`, or null if there is no array."""
    return get_field(value, keys, "array<variant>")


def get_values_at_path(value: str, path: Path) -> str:
    """Return all values at `path` as one array, including JSON nulls. The path may contain array wildcards."""
    if None not in path:
        return f"array_compact(array({get_field(value, path)}))"
    wildcard_index = path.index(None)
    nested_values = get_values_at_path("item", path[wildcard_index + 1 :])
    return f"flatten(transform(coalesce({get_array_elements(value, path[:wildcard_index])}, array()), item -> {nested_values}))"


def is_object(value: str) -> str:
    """Check whether `value` is a JSON object; false for SQL null."""
    return f"({get_field(value, (), 'struct<>')} IS NOT NULL)"


def _is_marked(text: str) -> str:
    return f"startswith({text}, '{_NUMBER_MARKER}')"


def infer_type(value: str) -> str:
    """Infer the JSON type: null, object, array, boolean, string, long, decimal (an integer over 64 bits) or double."""
    marker_case = f"WHEN reported = 'STRING' AND {_is_marked(get_field(value, (), 'string'))} THEN 'decimal'"
    type_cases = " ".join(
        f"WHEN reported RLIKE {literal(pattern)} THEN '{name}'"
        for name, pattern in _JSON_TYPES.items()
    )
    return f"transform(array(schema_of_variant({value})), reported -> CASE {marker_case} {type_cases} END)[0]"


def infer_kind(value: str, json_type: str) -> str:
    """Refine `json_type` by detecting `digits`, the two ISO timestamp kinds and `empty` (an empty array)."""
    timestamp_cases = " ".join(
        f"WHEN CAST({value} AS STRING) RLIKE {literal(pattern)} THEN '{kind}'"
        for kind, pattern in TIME_PATTERNS.items()
    )
    return f"""
        CASE
            WHEN {json_type} = 'array' AND try_variant_get({value}, '$[0]') IS NULL THEN 'empty'
            WHEN {json_type} = 'decimal' AND schema_of_variant({value}) = 'STRING' THEN 'digits'
            WHEN {json_type} <> 'string' THEN {json_type}
            {timestamp_cases}
            ELSE 'string'
        END"""


def scalar(value: str, keys: Sequence[str], kind: str) -> str:
    """Return the value at `keys` if it matches `kind`, else null. No type coercion: `"12"` and `1.5` are not longs."""
    text = get_field(value, keys, "string")
    if kind == "variant":
        return get_field(value, keys)
    if kind == "digits":
        return f"IF({_is_marked(text)}, substring({text}, {len(_NUMBER_MARKER) + 1}), NULL)"
    if kind in TIME_PATTERNS:
        matches_kind = f"{text} RLIKE {literal(TIME_PATTERNS[kind])}"
    elif kind in ("boolean", "long", "string"):
        matches_kind = (
            f"schema_of_variant({get_field(value, keys)}) = '{sql_type(kind).upper()}'"
        )
    else:
        matches_kind = f"schema_of_variant({get_field(value, keys)}) RLIKE {literal(_JSON_TYPES[kind])}"
    if kind == "string":
        matches_kind += f" AND NOT {_is_marked(text)}"
    return f"IF({matches_kind}, {get_field(value, keys, sql_type(kind))}, NULL)"


def conform_to_type(value: str, keys: Sequence[str], data_type: DataType) -> str:
    """Read the value at `keys` as `data_type`, which may be nested. Values with a mismatched type become null."""
    if isinstance(data_type, StructType):
        fields = ", ".join(
            f"{literal(field.name)}, {conform_to_type(value, (*keys, field.name), field.dataType)}"
            for field in data_type
        )
        return f"IF({get_field(value, keys, 'struct<>')} IS NULL, NULL, named_struct({fields}))"
    if isinstance(data_type, ArrayType):
        return f"transform({get_array_elements(value, keys)}, item -> {conform_to_type('item', (), data_type.elementType)})"
    if isinstance(data_type, MapType):
        entries = get_field(value, keys, "map<string,variant>")
        return f"transform_values({entries}, (key, item) -> {conform_to_type('item', (), data_type.valueType)})"
    kind = get_column_kind(data_type)
    if kind not in COLUMN_TYPES:
        raise TypeError(
            f"JSON has no values of type {kind}; declare one of {', '.join(COLUMN_TYPES)}"
        )
    if kind == "double":
        return (
            f"coalesce({scalar(value, keys, 'double')}, {scalar(value, keys, 'long')})"
        )
    return scalar(value, keys, kind)


def flatten_nodes(document: str, text: str) -> str:
    """Flatten `document`, parsed from `text`, into an array of `(path, json_type, value)` nodes, including the root."""

    def build_node(path: str, value: str) -> str:
        return f"named_struct('path', {path}, 'json_type', {infer_type(value)}, 'value', {value})"

    nodes_type = "ARRAY<STRUCT<path: ARRAY<STRING>, json_type: STRING, value: VARIANT>>"
    root = f"CAST(array({build_node('array()', document)}) AS {nodes_type})"
    children = f"""
        CASE parent.json_type
            WHEN 'object' THEN transform(map_entries(CAST(parent.value AS MAP<STRING, VARIANT>)),
                                         entry -> {build_node("array_append(parent.path, entry.key)", "entry.value")})
            WHEN 'array' THEN transform(CAST(parent.value AS ARRAY<VARIANT>),
                                        item -> {build_node("array_append(parent.path, NULL)", "item")})
            ELSE array()
        END"""
    # The number of opening brackets is an upper bound on the nesting depth.
    return f"""
        aggregate(
            sequence(0, regexp_count({text}, {literal(r"[\[{]")})),
            named_struct('level', {root}, 'above', CAST(array() AS {nodes_type})),
            (found, step) -> IF(size(found.level) = 0, found, named_struct(
                'level', flatten(transform(found.level, parent -> {children})),
                'above', concat(found.above, found.level))),
            found -> found.above)"""


def _build_max_number_pattern(limit: int) -> str:
    """Build a regex for numbers that have as many digits as `limit` and do not exceed it."""
    digits = str(limit)
    below_limit_patterns = (
        rf"{digits[:index]}[0-{int(digit) - 1}]\d{{{len(digits) - index - 1}}}"
        for index, digit in enumerate(digits)
        if digit != "0"
    )
    return "|".join([*below_limit_patterns, digits])


def mask_values(text: str) -> str:
    """Mask the values in a valid JSON document. Documents with the same masked text have the same paths and kinds."""
    # Preserve punctuation and keys.
    punctuation = '(?>[^"0123456789]*)'
    structure_pattern = rf"{punctuation}(?:{_STRING}\s*+:{punctuation})*+"
    value_patterns = [
        # Reduce timestamps to the T separator and the Z or offset sign.
        rf'"{times.ISO_DATE}(T){times.ISO_TIME}(?:(Z)|([+-]){times.ISO_OFFSET})?"',
        # Reduce other strings to one quote. Strings with ASCII escapes could encode a timestamp, so keep them intact.
        rf'("){_UNESCAPED}(?:\\(?!u00[2-5]).{_UNESCAPED})*+"',
        f"({_STRING})",
        # A long is masked in one match. Larger integers take two and the largest three, each emitting a placeholder.
        rf"(?:\d{{1,18}}+|(?<=\.)\d++|{_build_max_number_pattern(2**63 - 1)}|(?<=-){2**63})(?!\d)",
        rf"(?=\d{{{_DECIMAL_DIGITS + 1}}})\d+(?=\d{{20}})",
        r"\d+(?=\d)",
    ]
    next_value_pattern = rf"\G({structure_pattern})(?:{'|'.join(value_patterns)})"
    return f"regexp_replace({text}, {literal(next_value_pattern)}, '$1$2$3$4$5$6#')"
