"""Parse JSON lines whose fields may be missing or have the wrong type.

Fields are parsed as variants and then type-checked, because a typed `from_json` would silently
coerce the number 5, or an entire object, to a string.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json_object(line: Column, fields: Sequence[str]) -> Column:
    """Parse `fields` into a struct of variants, or return null unless the line is one complete JSON object.

    Dotted paths produce nested structs, so an invalid sibling value does not null out the field.
    Spark stops parsing after the first value. To detect trailing content, the line is wrapped in an
    array ending in a checksum sentinel, which is the second element only if nothing follows the object.
    """
    checksum = F.xxhash64(line)
    wrapped = F.concat(
        F.lit("["), line, F.lit(',{"_checksum":'), checksum.cast("string"), F.lit("}]")
    )
    values = F.from_json(
        wrapped,
        f"array<struct<{_build_struct_ddl(fields)}, _checksum bigint>>",
        _STRICT_JSON_OPTIONS,
    )
    return F.when(F.get(values, 1)["_checksum"] == checksum, F.get(values, 0))


def _build_struct_ddl(paths: Sequence[str]) -> str:
    subpaths = defaultdict(list)
    for name, _, rest in (path.partition(".") for path in paths):
        subpaths[name] += [rest] if rest else []
    return ", ".join(
        (
            f"`{name}` struct<{_build_struct_ddl(nested)}>"
            if nested
            else f"`{name}` variant"
        )
        for name, nested in subpaths.items()
    )


def get_json_field(value: Column, path: str) -> Column:
    """Extract the nested variant at a dotted path, or return null if it is missing."""
    return F.try_variant_get(value, f"$.{path}", "variant")


def json_array_elements(value: Column) -> Column:
    """Return the elements of a JSON array as variants, or null for any other type."""
    return F.try_variant_get(value, "$", "array<variant>")


def _cast_variant(value: Column, type_pattern: str, data_type: str) -> Column:
    matches_type = F.schema_of_variant(value).rlike(f"^(?:{type_pattern})")
    return F.when(matches_type, F.try_variant_get(value, "$", data_type))


def json_string(value: Column) -> Column:
    """Return the value if it is a JSON string, otherwise null."""
    return _cast_variant(value, "STRING", "string")


def json_string_array(value: Column) -> Column:
    """Return the value if it is a (possibly empty) JSON array of strings, otherwise null."""
    strings = _cast_variant(value, "ARRAY<STRING>|ARRAY<VOID>", "array<string>")
    return F.when(F.forall(strings, F.isnotnull), strings)


def json_integer(value: Column) -> Column:
    """Return the value if it is a JSON integer that fits in 64 bits, otherwise null."""
    return _cast_variant(value, "BIGINT", "bigint")


def json_number(value: Column) -> Column:
    """Return the value as a double if it is a JSON number, otherwise null."""
    return _cast_variant(value, "BIGINT|DECIMAL|DOUBLE", "double")


def json_boolean(value: Column) -> Column:
    """Return the value if it is a JSON boolean, otherwise null."""
    return _cast_variant(value, "BOOLEAN", "boolean")
