"""Column expressions over JSON text, evaluated inside the JVM.

Payloads are parsed with Spark's own parsers (``parse_json`` into a variant,
``from_json`` into declared structs), so decoding stays in whole-stage code
generation and never crosses into Python.

Strict JSON
    ``try_parse_json`` rejects single quotes, unquoted names, comments and
    bare words, but stops at the end of the first value and ignores what
    follows.  :func:`strict_json` closes that gap by parsing the text as the
    first element of a two-element array whose second element is a sentinel;
    any text after the value either breaks the array or takes the sentinel's
    place.

Duplicate keys
    An object that repeats a key keeps the last value.  Spark's variant
    parser does so only with ``spark.sql.variant.allowDuplicateKeys`` on
    (otherwise such objects do not parse); :func:`tidewater.session.prepare`
    turns it on, and every job calls it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text of a number as a string field may hold it: optional sign, digits with
# an optional fraction, optional exponent ("12", "4.80", "1.090e+01").
DECIMAL_TEXT = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Variant type names of JSON numbers as ``schema_of_variant`` reports them.
_NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _path(key: str) -> str:
    if key.replace("_", "a").isalnum() and not key[0].isdigit():
        return f"$.{key}"
    escaped = key.replace("\\", "\\").replace("'", "\\'")
    return f"$['{escaped}']"


def strict_json(text: str | Column) -> Column:
    """The variant of ``text`` if it is exactly one strict JSON value
    (surrounding white space allowed), else NULL.

    The text is parsed once as ``[text,"\\u0000"]``: a lone value yields a
    two-element array ending in that NUL string, and trailing text either
    breaks the array or takes the second place.  Trailing text can only
    produce the NUL string itself if it spells the escape ``\\u0000``, so
    texts containing it get the exact two-parse check of :func:`_lone_value`.
    """
    t = _c(text)
    wrapped = F.try_parse_json(F.concat(F.lit("["), t, F.lit(',"\\u0000"]')))
    ends_in_sentinel = F.try_variant_get(wrapped, "$[1]", "string") == F.lit("\x00")
    spoofable = F.instr(t, "\\u0000") > 0
    lone = ends_in_sentinel & F.when(spoofable, _lone_value(t)).otherwise(F.lit(True))
    return F.when(lone, F.variant_get(wrapped, "$[0]", "variant"))


def _lone_value(t: Column) -> Column:
    """Exact test that ``t`` is one JSON value: parsed as the first element
    of ``[t,0]`` and of ``[t,1]``, the second element must be 0 and 1; text
    after the value cannot be both."""
    first = F.try_parse_json(F.concat(F.lit("["), t, F.lit(",0]")))
    second = F.try_parse_json(F.concat(F.lit("["), t, F.lit(",1]")))
    return F.coalesce((F.try_variant_get(first, "$[1]", "int") == 0)
                      & (F.try_variant_get(second, "$[1]", "int") == 1), F.lit(False))


def leading_char(text: str | Column) -> Column:
    """First character after JSON white space ('' for blank or NULL text)."""
    return F.regexp_extract(F.coalesce(_c(text), F.lit("")), r"^[ \t\n\r]*(.)", 1)


def lenient_leading_char(text: str | Column) -> Column:
    """First character after white space and ``/* */`` comments."""
    return F.regexp_extract(F.coalesce(_c(text), F.lit("")),
                            r"(?s)^(?:[ \t\n\r]|/\*.*?\*/)*(.)", 1)


def shape_of(text: str | Column) -> Column:
    """'object', 'array', 'other' (a bare string, number, true, false or
    null) or 'invalid' (NULL, blank, malformed, trailing text)."""
    lead = leading_char(text)
    return (F.when(strict_json(text).isNull(), F.lit("invalid"))
            .when(lead == "{", F.lit("object"))
            .when(lead == "[", F.lit("array"))
            .otherwise(F.lit("other")))


def strict_object(text: str | Column) -> Column:
    """The variant of ``text`` when it is one strict JSON object, else NULL."""
    return F.when(leading_char(text) == "{", strict_json(text))


def strict_array(text: str | Column) -> Column:
    """The variant of ``text`` when it is one strict JSON array, else NULL."""
    return F.when(leading_char(text) == "[", strict_json(text))


def field(obj: Column, key: str) -> Column:
    """The variant value under top-level ``key`` (NULL when absent)."""
    return F.try_variant_get(obj, _path(key), "variant")


def kind(value: Column) -> Column:
    """Variant type name: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN,
    VOID (JSON null), OBJECT<...> or ARRAY<...>."""
    return F.schema_of_variant(value)


def is_json_string(value: Column) -> Column:
    return kind(value) == "STRING"


def is_json_number(value: Column) -> Column:
    k = kind(value)
    return k.isin(*_NUMBER_TYPES) | k.startswith("DECIMAL")


def string_value(value: Column) -> Column:
    """A JSON string's content; NULL for any other JSON type."""
    return F.when(is_json_string(value), F.try_variant_get(value, "$", "string"))


def number_value(value: Column) -> Column:
    """A JSON number, or a string holding a decimal number, as a double;
    NULL for anything else."""
    text = F.try_variant_get(value, "$", "string")
    return (F.when(is_json_number(value), F.try_variant_get(value, "$", "double"))
            .when(is_json_string(value) & text.rlike(DECIMAL_TEXT),
                  text.try_cast("double")))


def text_number(text: Column) -> Column:
    """Text of a number (as ``from_json`` renders a string or number field)
    as a double; NULL unless it is a decimal number."""
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))


def string_field(obj: Column, key: str) -> Column:
    return string_value(field(obj, key))


def number_field(obj: Column, key: str) -> Column:
    return number_value(field(obj, key))


def object_map(value: Column) -> Column:
    """A JSON object as ``map<string,string>`` of compact JSON texts (strings
    keep their quotes); NULL unless ``value`` is an object."""
    entries = F.try_variant_get(value, "$", "map<string,variant>")
    return F.when(kind(value).startswith("OBJECT"),
                  F.transform_values(entries, lambda _k, v: F.to_json(v)))


def array_texts(value: Column) -> Column:
    """A JSON array as ``array<string>`` of compact JSON texts; NULL unless
    ``value`` is an array."""
    items = F.try_variant_get(value, "$", "array<variant>")
    return F.when(kind(value).startswith("ARRAY"), F.transform(items, lambda v: F.to_json(v)))


def has_line_comment(text: Column) -> Column:
    """Whether ``//`` stands outside the strings and block comments of a
    loosely written JSON text."""
    rest = F.regexp_replace(text, r"""(?s)"(?:\\.|[^"\\])*+"|'(?:\\.|[^'\\])*+'|/\*.*?\*/""", "")
    return text.contains("//") & rest.contains("//")


# Parts of a JSON text: strings (field names with their colon), brackets, other values.
_PARTS = r'"(?:\\.|[^"\\])*+"\s*+:?|[{}\[\]]|[^\s,:{}\[\]"]++'


def _written(raw: Column, key: str) -> Column:
    """The text of field ``key`` of the object ``raw`` itself, where it is a
    number.  The last of repeated fields counts; nested objects do not."""

    def read(seen: Column, part: Column) -> Column:
        depth = seen["depth"] + F.when(part.isin("{", "["), 1).when(part.isin("}", "]"), -1).otherwise(0)
        named = part.endswith(":")
        here = (seen["depth"] == 1) & seen["named"] & part.rlike("^-?[0-9]")
        return F.struct(depth.alias("depth"), F.when(named, part.rlike(f'^"{key}"')).otherwise(seen["named"]).alias("named"),
                        F.when(here, part).otherwise(seen["text"]).alias("text"))

    start = F.struct(F.lit(0).alias("depth"), F.lit(False).alias("named"), F.lit(None).cast("string").alias("text"))
    return F.aggregate(F.regexp_extract_all(raw, F.lit(_PARTS), F.lit(0)), start, read)["text"]


def number_as_written(text: Column, raw: Column, key: str) -> Column:
    """A number field's ``text`` with the digits it has in the ``raw`` message,
    where a parser would rewrite them (``1e2``, ``2.50``, ``-0``)."""
    return F.when(text.rlike(r"[.eE]|\A-?0\z"), F.coalesce(_written(raw, key), text)).otherwise(text)


def lenient_options(extra: dict[str, str] | None = None) -> dict[str, str]:
    """``from_json`` options for loosely written JSON: unquoted field names,
    single-quoted strings and comments."""
    opts = {
        "allowUnquotedFieldNames": "true",
        "allowSingleQuotes": "true",
        "allowComments": "true",
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": "_corrupt_record",
    }
    opts.update(extra or {})
    return opts


def as_variant_object(col: Column, data_type) -> Column:
    """A struct or map column as a semi-structured object (NULL fields left
    out); NULL when the column holds something else, such as an array."""
    if isinstance(data_type, (T.StructType, T.MapType)):
        return F.parse_json(F.to_json(col))
    return F.lit(None).cast("variant")


def as_variant_array(col: Column, data_type) -> Column:
    """An array column as a semi-structured array; NULL for anything else."""
    if isinstance(data_type, T.ArrayType):
        return F.parse_json(F.to_json(col))
    return F.lit(None).cast("variant")
