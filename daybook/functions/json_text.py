"""Strict JSON parsing.

Spark's JSON functions stop after the first value and ignore trailing content. To require exactly
one complete value, the text is parsed as the first element of an array that ends with a sentinel.
The sentinel is the second and last element only if there is no trailing content.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_END_MARKER = "daybook:end-of-document"
_WHITE_SPACE = " \t\r\n"

# Skips quoted strings and other text up to the next unquoted number, captured in group 2.
_UP_TO_BARE_NUMBER = (
    r"""(?s)\G((?:[^"'0-9-]++|"(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+')*+)"""
    r"(-?[0-9][0-9.eE+-]*+)"
)
_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_DICT_OPTIONS = {**_JSON_OPTIONS, "allowSingleQuotes": "true"}


def parse_json_object(text: Column, schema: str) -> Column:
    """Parse the text as a variant, returning null unless it is exactly one JSON object.

    Variants do not allow duplicate keys. Objects that have them are parsed with ``schema`` instead,
    which keeps only the declared fields and the last value for each key.
    """

    def extract_single_value(items: Column) -> Column:
        has_end_marker = F.try_variant_get(items, "$[1]", "string") == _END_MARKER
        is_single_value = (
            has_end_marker & F.try_variant_get(items, "$[2]", "variant").isNull()
        )
        return F.when(is_single_value, F.try_variant_get(items, "$[0]", "variant"))

    # Pass the parsed array as a lambda argument so Spark does not re-parse it on every reference.
    parsed = F.transform(
        F.array(F.try_parse_json(_with_end_marker(text))), extract_single_value
    )[0]
    fallback = F.to_variant_object(F.from_json(text, schema, _JSON_OPTIONS))
    return F.coalesce(parsed, F.when(_is_single_object(text, _JSON_OPTIONS), fallback))


def is_dict_text(text: Column) -> Column:
    """Check whether the text is exactly one object, allowing single- or double-quoted strings."""
    return _is_single_object(text, _DICT_OPTIONS)


def parse_dict_fields(text: Column, schema: str) -> Column:
    """Parse text that passes ``is_dict_text``, using a schema whose leaf fields are strings.

    Unquoted numbers are quoted first to preserve their original formatting, which the parser
    would otherwise normalize.
    """
    return F.from_json(
        F.regexp_replace(text, _UP_TO_BARE_NUMBER, '$1"$2"'), schema, _DICT_OPTIONS
    )


def _with_end_marker(text: Column) -> Column:
    wrapped = F.concat(F.lit("["), text, F.lit(f',"{_END_MARKER}"]'))
    return F.when(F.ltrim(text, F.lit(_WHITE_SPACE)).startswith("{"), wrapped)


def _is_single_object(text: Column, options: dict[str, str]) -> Column:
    items = F.from_json(_with_end_marker(text), "array<string>", options)
    return F.slice(items, 2, 2).eqNullSafe(F.lit([_END_MARKER]))
