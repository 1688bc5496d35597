"""Serialize and parse raw records: complete source rows stored as JSON objects.

Values are extracted as *tokens*, meaning their JSON text. A token preserves the exact digits of
a number and distinguishes the number 12 from the string "12", which the converters depend on.
"""

import re
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    btrim,
    concat,
    from_json,
    get,
    instr,
    least,
    lit,
    nullif,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    schema_of_variant,
    size,
    split,
    struct,
    substring,
    to_json,
    transform,
    try_variant_get,
    when,
)

# A variant would store a number with an exponent or over 38 digits as a double. Such numbers are
# encoded as strings prefixed with this marker, a code point that Unicode reserves for internal use.
NUMBER_MARKER = "\ufdd0"

_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}
_UNLIMITED_JSON_OPTIONS = dict.fromkeys(
    ("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1)
)
# The only parser limit that is not configurable.
_MAX_KEY_LENGTH = 50_000
# A random key, so that input records cannot collide with or spoof it.
_SENTINEL = f"seal_{uuid.uuid4().hex[:12]}"
# Variants are built recursively, so deeper nesting would overflow the stack.
# Short records cannot overflow it, so they skip the bracket count.
_VARIANT_DEPTH, _SHORT_RECORD = 256, 1000

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_INEXACT_NUMBER_PREFILTER = r"\d(?:[eE]|[\d.]{37})"
_INEXACT_NUMBER_PATTERN = r"(?<![\w.+-])(?=-?(?:[\d.]{38}|[\d.]++[eE]))-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+(?=\s*+[,\]}])"
# Values whose text can be used directly as a token: short numbers without an exponent, and ASCII without escapes.
_SIMPLE_VALUE_PATTERN = (
    r'-?+(?:0|[1-9]\d{0,18}+)(?:\.\d{1,17}+|)|"[ !#-\[\]-~]*+"|null|true|false'
)
_SIMPLE_KEY_PATTERN = r'\w{1,99}+": ?+'
_MEMBER_END_PATTERN = r'(?:, ?+(?=")|(?=\}))'


def to_raw_record(*columns: Column | str) -> Column:
    """Serialize columns to a JSON object, preserving names, nulls and microsecond precision."""
    options = {
        "ignoreNullFields": "false",
        "timestampFormat": _TIME_FORMAT,
        "timestampNTZFormat": _TIME_FORMAT,
        "timeZone": "UTC",
    }
    return to_json(struct(*columns), options)


def _quote_inexact_numbers(raw: Column) -> Column:
    """Quote numbers that would lose precision and prefix them with `NUMBER_MARKER`, skipping string literals."""
    next_number_pattern = rf'\G((?:{_STRING_PATTERN}|(?!{_INEXACT_NUMBER_PATTERN})[^"])*+)({_INEXACT_NUMBER_PATTERN})'
    quoted = regexp_replace(raw, next_number_pattern, f'$1"{NUMBER_MARKER}$2"')
    return when(raw.rlike(_INEXACT_NUMBER_PREFILTER), quoted).otherwise(raw)


def _truncate_long_keys(raw: Column) -> Column:
    """Truncate keys that would make the parser reject the whole record. A character may count twice toward its limit."""
    char_pattern = r'(?:[^"\\]|\\u\w{4}|\\.)'
    max_chars = _MAX_KEY_LENGTH // 2
    prefix_pattern = rf'\G((?:[^"]++|(?!"{char_pattern}{{{max_chars},}}+"\s*+:){_STRING_PATTERN})*+"{char_pattern}{{{max_chars}}}+)'
    truncated = regexp_replace(raw, f'{prefix_pattern}{char_pattern}*+"', '$1"')
    return when(octet_length(raw) > _MAX_KEY_LENGTH, truncated).otherwise(raw)


def _truncate_to_depth(raw: Column, max_depth: int) -> Column:
    """Empty the arrays and objects in the JSON text that are nested `max_depth` levels below the root."""

    def append_segment(acc: Column, segment: Column) -> Column:
        depth = (
            acc["depth"]
            + segment.isin("[", "{").cast("int")
            - segment.isin("]", "}").cast("int")
        )
        text = when(
            least(depth, acc["depth"]) <= max_depth, concat(acc["text"], segment)
        ).otherwise(acc["text"])
        return struct(depth.alias("depth"), text.alias("text"))

    segments = regexp_extract_all(
        raw, lit(rf'[\[\]{{}}]|(?:{_STRING_PATTERN}|[^"\[\]{{}}]++)++'), 0
    )
    return aggregate(
        segments, struct(lit(0).alias("depth"), lit("").alias("text")), append_segment
    )["text"]


def _parse_strict_json(
    raw: Column,
    data_type: str,
    max_depth: int,
    get_sentinel: Callable[[Column], Column],
) -> Column:
    """Parse text that is exactly one well-formed JSON value of any size; null for any other text.

    By default, Spark returns partial results for a malformed record and ignores trailing content
    after a valid one. To detect both, the text is wrapped in an array whose second and last element
    must be a sentinel. Text with a high bracket count is parsed only to `max_depth`, and the full
    text is passed alongside the array for validation.
    """

    def wrap_with_sentinel(text: Column) -> Column:
        prefix = lit(f'{{"{_SENTINEL}":[')
        suffix = f',{{"{_SENTINEL}":0}}]'
        bracket_count = sum(
            octet_length(text) - octet_length(replace(text, lit(bracket)))
            for bracket in "[{"
        )
        wrapped = concat(prefix, text, lit(suffix + "}"))
        wrapped_truncated = concat(
            prefix,
            _truncate_to_depth(text, max_depth),
            lit(suffix + ',"whole":'),
            text,
            lit("}"),
        )
        return when(
            (octet_length(text) > _SHORT_RECORD) & (bracket_count > _VARIANT_DEPTH),
            wrapped_truncated,
        ).otherwise(wrapped)

    def is_valid(result: Column) -> Column:
        return (
            result["damaged"].isNull()
            & (size(result[_SENTINEL]) == 2)
            & get_sentinel(get(result[_SENTINEL], 1)).isNotNull()
        )

    schema = f"{_SENTINEL} array<{data_type}>, damaged string"
    # Single-element arrays let each step reuse the previous result without recomputing it.
    sanitized = transform(array(raw), _truncate_long_keys)
    parsed = transform(
        sanitized,
        lambda text: from_json(
            wrap_with_sentinel(text),
            schema,
            _STRICT_JSON_OPTIONS | _UNLIMITED_JSON_OPTIONS,
        ),
    )
    return get(F.filter(parsed, is_valid), 0)[_SENTINEL][0]


def extract_variants(raw: Column, keys: Sequence[str]) -> Column:
    """Parse a record into a struct of variants whose field `_i` holds the value of `keys[i]`.

    Keys are case-sensitive. Fields are named by position because Spark cannot distinguish names
    that differ only in case. Returns null if the text is not a JSON object. A record is reparsed,
    with its inexact numbers quoted, only if one of its values was parsed as a double.
    """
    named_fields = ", ".join(
        f"`{key.replace('`', '``')}` variant" for key in (*keys, _SENTINEL)
    )
    positional_schema = (
        "struct<"
        + ", ".join(f"_{position} variant" for position in range(len(keys) + 1))
        + ">"
    )

    def parse_if_needed(values: Column, is_first_pass: Column) -> Column:
        types = array(
            *(
                schema_of_variant(values[f"_{position}"])
                for position in range(len(keys))
            )
        )
        text = when(is_first_pass, raw).otherwise(_quote_inexact_numbers(raw))
        parsed = _parse_strict_json(
            text, f"struct<{named_fields}>", 1, lambda item: item[_SENTINEL]
        ).cast(positional_schema)
        return when(is_first_pass | array_contains(types, "DOUBLE"), parsed).otherwise(
            values
        )

    return aggregate(
        lit([True, False]), lit(None).cast(positional_schema), parse_if_needed
    )


def extract_simple_fields(raw: Column, keys: Sequence[str]) -> Column:
    """Return an array of each key's JSON text (empty if missing), followed by "}" if the record is simple.

    A simple record is a well-formed object of simple values, in which keys not in `keys` may also
    hold a flat object of simple values. It is parsed with a single regex match. For any other
    record, the extracted values must be ignored.
    """
    escaped_keys = [re.escape(key) for key in keys]
    requested_pattern = "|".join(
        rf'{escaped_key}": ?+({_SIMPLE_VALUE_PATTERN})' for escaped_key in escaped_keys
    )
    nested_pattern = rf'\{{(?:"{_SIMPLE_KEY_PATTERN}(?:{_SIMPLE_VALUE_PATTERN}){_MEMBER_END_PATTERN})*+\}}'
    ignored_pattern = rf'(?!(?:{"|".join(escaped_keys)})"){_SIMPLE_KEY_PATTERN}(?:{_SIMPLE_VALUE_PATTERN}|{nested_pattern})'
    record_pattern = rf'\A(?:\{{(?:"(?:{requested_pattern}|{ignored_pattern}){_MEMBER_END_PATTERN})*+(\}})\z|(?s:.*+))'
    return split(
        regexp_replace(
            raw,
            record_pattern,
            "\t".join(f"${group + 1}" for group in range(len(keys) + 1)),
        ),
        "\t",
    )


def extract_tokens(raw: Column, simple_fields: Column, keys: Sequence[str]) -> Column:
    """Return a struct whose field `_i` is the token for `keys[i]`.

    `simple_fields` is the output of `extract_simple_fields`. Only records that are not simple
    fall back to the JSON parser.
    """

    def build_struct(get_token: Callable[[int], Column]) -> Column:
        return struct(
            *(
                get_token(position).alias(f"_{position}")
                for position in range(len(keys))
            )
        )

    parsed_tokens = transform(
        array(extract_variants(raw, keys)),
        lambda values: build_struct(lambda i: to_token(values[f"_{i}"])),
    )
    if not all(re.fullmatch(r"\w+", key) for key in keys):
        return parsed_tokens[0]
    simple_tokens = build_struct(
        lambda i: when(
            (simple_fields[i] != "") & (simple_fields[i] != "null"), simple_fields[i]
        )
    )
    return when(simple_fields[len(keys)] == "}", simple_tokens).otherwise(
        parsed_tokens[0]
    )


def parse_variant_map(raw: Column) -> Column:
    """Parse a record into a map of top-level keys to variants; null if the text is not a JSON object."""
    return _parse_strict_json(
        _quote_inexact_numbers(raw),
        "map<string, variant>",
        1,
        lambda item: item[_SENTINEL],
    )


def parse_variant(raw: Column) -> Column:
    """Parse a whole record into a native Spark variant for ad hoc queries; null if the text is not valid JSON."""
    return _parse_strict_json(
        raw,
        "variant",
        _VARIANT_DEPTH,
        lambda item: try_variant_get(item, f"$.{_SENTINEL}", "int"),
    )


def to_token(variant: Column) -> Column:
    """Return the JSON text of a variant. A JSON null becomes null, the same as a missing key."""
    return nullif(to_json(variant), lit("null"))


def is_quoted(token: Column) -> Column:
    """Return whether a token is a JSON string or a number quoted with `NUMBER_MARKER`."""
    return token.startswith('"')


def unquote(token: Column) -> Column:
    """Strip a token's enclosing quotes. Escapes are not decoded, so they cannot be mistaken for plain text."""
    return btrim(token, lit('"'))


def json_type_name(variant: Column) -> Column:
    """Return the JSON type of a variant: null, boolean, number, string, array or object."""
    type_names = ("number", "string", "null", "boolean", "boolean", "array", "object")
    token = to_json(variant)
    type_index = instr(lit('"ntf[{'), substring(token, 1, 1))
    return lit(list(type_names))[
        type_index * (~token.startswith(f'"{NUMBER_MARKER}')).cast("int")
    ]
