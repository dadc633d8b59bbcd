"""Column expressions for parsing JSON into strings or variants.

Variants preserve distinctions that strings lose: a missing key vs. JSON null, the string ``"true"``
vs. the boolean ``true``, and an array vs. its serialized form. However, extracting a nested variant
copies it, which is as expensive as parsing it. Large subtrees are therefore only read as
non-variant types or inspected in place.
"""

from collections.abc import Callable, Iterable
from functools import reduce
from operator import getitem
from secrets import token_hex

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's JSON reader allows single quotes and NaN by default.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Randomly generated per process so that input documents cannot spoof it.
_END_SENTINEL = token_hex(8)

# Matches how Spark's JSON reader formats very large or very small floating-point numbers.
_SCIENTIFIC_NOTATION_PATTERN = r"^-?\d\.\d+E-?\d+$"

# Prefixes of a JSON string that starts with an opening brace, either literal or Unicode-escaped.
_OBJECT_LIKE_STRING_PREFIXES = ('"{', r'"\u007b', r'"\u007B')


def parse_document(json_col: Column) -> Column:
    """Parse JSON into a variant, or null unless the input is exactly one well-formed JSON value.

    Spark stops reading after the first value. To detect trailing content, the input is parsed as
    the first element of an array whose second element must be the end sentinel.
    """
    wrapped_json = F.concat(F.lit("["), json_col, F.lit(f',"{_END_SENTINEL}"]'))
    return _eval_once(
        F.from_json(wrapped_json, "array<variant>", STRICT_JSON_OPTIONS),
        lambda arr: F.when(
            F.get(arr, 1).try_cast("string") == _END_SENTINEL, F.get(arr, 0)
        ),
    )


def parse_string_fields(json_col: Column | str, paths: Iterable[str]) -> Column:
    """Parse the dotted paths into a struct of strings, all null unless the input is a JSON object.

    Much cheaper than ``parse_document`` when the original JSON types do not matter. Intended for
    serializer output, so it does not check for trailing content after the object.
    """
    return F.from_json(
        json_col, _build_struct_type(paths, "string"), STRICT_JSON_OPTIONS
    )


def parse_named_fields(json_col: str, **paths: str) -> Column:
    """Like ``parse_string_fields``, but return a flat struct with the given field names.

    The JSON is parsed only once if the paths allow it.
    """

    def build_struct(parse: Callable[[str], Column]) -> Column:
        return F.struct(
            *(member(parse(path), path).alias(name) for name, path in paths.items())
        )

    # A struct cannot hold a key as both a string and an object, or keys that differ only in case.
    if len({path.partition(".")[0].lower() for path in paths.values()}) < len(paths):
        return build_struct(lambda path: parse_string_fields(json_col, [path]))
    return _eval_once(
        parse_string_fields(json_col, paths.values()),
        lambda parsed: build_struct(lambda _: parsed),
    )


def parse_with_sentinel(json_col: str, paths: Iterable[str]) -> Column:
    """Like ``parse_string_fields``, but append an end sentinel for ``sole_object`` to validate."""
    wrapped_json = F.concat(F.lit("["), json_col, F.lit(f',{{"{_END_SENTINEL}":""}}]'))
    return F.from_json(
        wrapped_json,
        f"array<{_build_struct_type([*paths, _END_SENTINEL], 'string')}>",
        STRICT_JSON_OPTIONS,
    )


def sole_object(framed: Column) -> Column:
    """Return the object from ``parse_with_sentinel``, or null if the input had trailing content."""
    return F.when(F.get(framed, 1)[_END_SENTINEL].isNotNull(), F.get(framed, 0))


def parse_record(json_col: str, paths: Iterable[str]) -> Column:
    """Apply ``parse_with_sentinel`` and ``sole_object`` in a single expression.

    Spark evaluates this slightly more slowly than the two separate steps.
    """
    return _eval_once(parse_with_sentinel(json_col, paths), sole_object)


def preserve_number_text(parsed: Column, json_col: str, paths: Iterable[str]) -> Column:
    """Return ``parsed``, restoring plain digits for numbers formatted in scientific notation.

    ``parsed`` is the first non-null value at ``paths``. ``json_col`` is re-parsed only for the rare
    values that have an exponent.
    """
    original = F.coalesce(
        *(text_at(F.try_parse_json(json_col), path) for path in paths), parsed
    )
    return F.when(
        parsed.contains(".") & parsed.rlike(_SCIENTIFIC_NOTATION_PATTERN), original
    ).otherwise(parsed)


def parse_array(json_col: Column | str, path: str, element_type: str) -> Column:
    """Parse the array at a dotted path in a JSON string."""
    schema = _build_struct_type([path], f"array<{element_type}>")
    return member(F.from_json(json_col, schema, STRICT_JSON_OPTIONS), path)


def array_elements_to_json(
    json_col: Column, strings: Column, variants: Column
) -> Column:
    """Serialize each element of an array in ``json_col`` as compact JSON.

    ``strings`` and ``variants`` are the ``parse_array`` results for the two element types. Parsing
    as strings copies objects cheaply and preserves key order, but strips the quotes from JSON
    strings. The variants are therefore evaluated only for the rare input that may contain one.
    """

    def serialize_element(variant: Column, string: Column) -> Column:
        return F.when(is_object(variant), string).otherwise(F.to_json(variant))

    def serialize_array(arr: Column) -> Column:
        ambiguous = F.exists(arr, lambda element: ~element.startswith("{"))
        for prefix in _OBJECT_LIKE_STRING_PREFIXES:
            ambiguous |= json_col.contains(prefix)
        elements = F.when(
            ambiguous, F.zip_with(variants, arr, serialize_element)
        ).otherwise(arr)
        return F.transform(elements, lambda element: F.coalesce(element, F.lit("null")))

    return _eval_once(strings, serialize_array)


def member(struct: Column, path: str) -> Column:
    """Return the struct field at a dotted path."""
    return reduce(getitem, path.split("."), struct)


def value_at(document: Column | str, path: str, as_type: str = "variant") -> Column:
    """Return the value at a dotted path, or SQL null if missing or not castable to ``as_type``."""
    return F.try_variant_get(document, _to_json_path(path), as_type)


def text_at(document: Column | str, path: str) -> Column:
    """Return the value at a dotted path as a string, or null if it is missing or JSON null.

    Non-string values are serialized as JSON.
    """
    return value_at(document, path, "string")


def array_length_at(document: Column | str, path: str) -> Column:
    """Return the length of the array at a dotted path, or null if the value is not an array."""
    return F.array_size(value_at(document, path, "array<boolean>")).cast("bigint")


def has_object(document: Column | str, path: str) -> Column:
    """Return whether the value at a dotted path is a JSON object."""
    return value_at(document, path, "struct<>").isNotNull()


def has_key(document: Column | str, path: str) -> Column:
    """Return whether a dotted path exists, even if its value is JSON null."""
    return has_object(document, path) | value_at(document, path).isNotNull()


def is_absent(value: Column) -> Column:
    """Return whether a value is missing or JSON null."""
    return value.isNull() | F.is_variant_null(value)


def is_object(value: Column) -> Column:
    """Return whether a value is a JSON object."""
    return value.try_cast("struct<>").isNotNull()


def is_true(value: Column) -> Column:
    """Return whether a value is JSON ``true``."""
    return F.to_json(value).eqNullSafe("true")


def _eval_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often it is referenced."""
    return F.transform(F.array(value), func)[0]


def _build_struct_type(paths: Iterable[str], leaf_type: str) -> str:
    """Build the DDL string for a struct with a ``leaf_type`` field at each dotted path."""
    split_paths = [path.partition(".") for path in paths]
    fields = []
    for key in dict.fromkeys(head for head, _, _ in split_paths):
        subpaths = [tail for head, _, tail in split_paths if head == key and tail]
        name = key.replace("`", "``")
        fields.append(
            f"`{name}`: {_build_struct_type(subpaths, leaf_type) if subpaths else leaf_type}"
        )
    return f"struct<{', '.join(fields)}>"


def _to_json_path(dotted_path: str) -> str:
    segments = (
        f"['{key}']" if '"' in key else f'["{key}"]' for key in dotted_path.split(".")
    )
    return "$" + "".join(segments)
