"""Strict JSON parsing for equipment registers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Register entry schema. The id stays a variant until its JSON type has been validated.
_ENTRIES_SCHEMA = (
    "array<struct<equipment_id: variant, name: string, group_name: string>>"
)
_QUOTED_ENTRIES_SCHEMA = "array<struct<`:name`: string, `:group_name`: string>>"

_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one JSON value.

    Spark stops parsing after the first value and ignores trailing content. To detect it, the text is wrapped
    in an array and followed by a sentinel that it cannot contain: its own hash.
    """
    sentinel = F.md5(text)
    wrapped_json = F.concat(F.lit("["), text, F.lit(',"'), sentinel, F.lit('"]'))
    return F.get(
        F.from_json(wrapped_json, "array<string>", _STRICT_JSON_OPTIONS), 1
    ).eqNullSafe(sentinel)


def parse_equipment_entries(line: Column) -> Column:
    """Parse a JSON line into an array of (equipment_id, name, group_name) structs.

    An object yields one entry and an array of objects one per element; any other line yields a single all-null
    entry. The id is null unless it is a 64-bit JSON integer. Numbers in name fields keep their original formatting.
    """
    is_object = line.rlike(r"^\s*\{")
    sentinel = F.md5(line)
    array_json = F.when(is_object, F.concat(F.lit("["), line, F.lit("]"))).otherwise(
        line
    )
    # Same sentinel check as in is_json, but shaped as an entry so that a single parse both validates and extracts.
    wrapped_json = F.concat(
        F.lit("["), array_json, F.lit(',[{"name":"'), sentinel, F.lit('"}]]')
    )

    def extract_entries(parts: Column) -> Column:
        entries = F.get(parts, 0)
        has_sentinel = F.get(F.get(parts, 1), 0)["name"] == sentinel
        is_valid = (
            has_sentinel
            & (~is_object | (F.size(entries) == 1))
            & F.forall(entries, F.isnotnull)
        )
        return F.when(is_valid, entries).otherwise(F.array(F.lit(None)))

    def restore_numeric_literals(entries: Column) -> Column:
        may_contain_number = line.rlike(r'name"\s*:\s*[-\d\[{]')
        quoted_entries = F.when(
            may_contain_number,
            F.from_json(
                _quote_numbers(array_json), _QUOTED_ENTRIES_SCHEMA, _STRICT_JSON_OPTIONS
            ),
        )
        return F.zip_with(
            entries,
            F.slice(F.coalesce(quoted_entries, F.array()), 1, F.size(entries)),
            build_entry,
        )

    def build_entry(entry: Column, quoted_entry: Column) -> Column:
        def get_string_field(key: str) -> Column:
            return F.when(
                entry[key].isNotNull(),
                F.coalesce(_unquote_numbers(quoted_entry[f":{key}"]), entry[key]),
            ).alias(key)

        return F.struct(
            _variant_to_id(entry["equipment_id"]).alias("equipment_id"),
            get_string_field("name"),
            get_string_field("group_name"),
        )

    parsed = F.from_json(
        wrapped_json, f"array<{_ENTRIES_SCHEMA}>", _STRICT_JSON_OPTIONS
    )
    return F.flatten(
        F.transform(
            F.transform(F.array(parsed), extract_entries), restore_numeric_literals
        )
    )


def array_objects(document: Column) -> Column:
    """Split a JSON array of objects into single-line JSON strings; return null for any other document."""
    elements = F.from_json(
        _quote_numbers(document), "array<string>", _STRICT_JSON_OPTIONS
    )
    return F.when(
        is_json(document) & F.forall(elements, lambda element: element.startswith("{")),
        F.transform(elements, _unquote_numbers),
    )


def _quote_numbers(json_text: Column) -> Column:
    """Encode numbers and strings as tagged strings: ``1.10`` becomes ``"1.10:"`` and ``"a"`` becomes ``":a"``.

    Spark otherwise converts numbers to doubles when it re-serializes JSON, which can lose precision.
    """
    return F.regexp_replace(
        json_text, f'({_NUMBER_PATTERN})|"({_STRING_BODY_PATTERN})"', '"$1:$2"'
    )


def _unquote_numbers(value: Column) -> Column:
    """Reverse :func:`_quote_numbers` on a parsed string, number or nested JSON value."""
    return (
        F.when(value.startswith(":"), F.substr(value, F.lit(2)))
        .when(value.endswith(":"), F.substring_index(value, ":", 1))
        .otherwise(
            F.regexp_replace(
                value, f'"({_NUMBER_PATTERN}):"|("):({_STRING_BODY_PATTERN}")', "$1$2$3"
            )
        )
    )


def _variant_to_id(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "BIGINT", value.cast("bigint"))
