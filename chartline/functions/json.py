"""JSON document access on top of Spark's variant type.

Documents arrive as JSON text.  They are parsed once into a ``VARIANT`` and
fields are then read with typed, case-sensitive path lookups that never fail
on a missing key or a JSON null (both give SQL NULL).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_document(text: Column, strict: bool = True) -> Column:
    """Parse JSON text into a variant.

    With ``strict`` a malformed document fails the job; otherwise it gives NULL.
    """
    return F.parse_json(text) if strict else F.try_parse_json(text)


def with_parsed(df, text: Column, name: str = "doc", strict: bool = True):
    """Add the parsed variant of ``text`` as column ``name``, parsed exactly once.

    The variant comes out of a one-element generator.  Filters on the parsed
    document or on fields read from it then stay above the parse instead of
    being pushed below it with the parse copied into the filter.
    """
    return df.select("*", F.explode(F.array(parse_document(text, strict=strict))).alias(name))


# Strings, numbers with an exponent, and all other characters of a JSON text.
_JSON_PARTS = r'"(?:[^"\\]++|\\.)*+"|-?[0-9.]+[eE][+-]?[0-9]+|[^"]'
_EXPONENT = r"[0-9][eE][+-]?[0-9]"


def plain_numbers(text: Column) -> Column:
    """JSON text with numbers such as ``1.5e3`` written out, so that equal numbers become equal variants.

    Variants keep numbers with an exponent as doubles and others as decimals.
    Numbers that a decimal cannot hold exactly stay as they are.
    """

    def written_out(part):
        exact = part.try_cast("decimal(38,18)")
        same = exact.cast("double") == part.try_cast("double")
        return F.when(part.rlike(r"^-?[0-9.]+[eE]") & same, exact.cast("string")).otherwise(part)

    parts = F.regexp_extract_all(text, F.lit(_JSON_PARTS), F.lit(0))
    # Most texts have digits around an e only inside strings, after a quote or letter.
    suspect = text.rlike(r"[:,\[\s]-?[0-9.]*" + _EXPONENT)
    return F.when(suspect, F.array_join(F.transform(parts, written_out), "")).otherwise(text)


def get(v: Column, path: str, type_name: str = "variant") -> Column:
    """Typed path lookup; missing keys, JSON nulls and cast failures give NULL."""
    return F.try_variant_get(v, path, type_name)


def track_of(doc: Column) -> Column:
    """The value stored under the top-level key ``track`` of a raw document."""
    return get(doc, "$.track")


def as_object(v: Column) -> Column:
    """The variant as a map of its top-level keys, or NULL when it is no object."""
    return get(v, "$", "map<string,variant>")


def is_object(v: Column) -> Column:
    """True when the variant holds a JSON object (NULL input gives False)."""
    return F.coalesce(as_object(v).isNotNull(), F.lit(False))


def as_array(v: Column, path: str = "$") -> Column:
    """The value at ``path`` as an array of variants, or NULL when it is no array."""
    return get(v, path, "array<variant>")


def get_string(v: Column, path: str) -> Column:
    """Text at ``path``, unquoted and exact."""
    return get(v, path, "string")


def get_rounded_long(v: Column, path: str) -> Column:
    """A JSON number rounded half away from zero to a whole BIGINT.

    Reading through ``decimal(38,0)`` rounds half away from zero, whereas a
    direct ``bigint`` read would truncate (7.5 gives 8, -7.5 gives -8).
    """
    return get(v, path, "decimal(38,0)").cast("bigint")


def json_text(v: Column) -> Column:
    """Compact JSON text of a variant; a JSON null gives the text ``null``."""
    return F.to_json(v)


def wrap_track(v: Column) -> Column:
    """A one-key object ``{"track": v}`` as JSON text, keeping JSON null as null."""
    inner = F.coalesce(F.to_json(v), F.lit("null"))
    return F.concat(F.lit('{"track":'), inner, F.lit("}"))
