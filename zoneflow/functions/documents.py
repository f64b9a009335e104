"""Raw documents as JSON text: encoding, declared and inferred reading, kinds.

Reading uses Spark's own JSON parser.  ``from_json`` with the declared feed
schema is exactly the declared reading of a document: fields by name, an
integer field takes a JSON integer within 32-bit range (anything else is
null), a string field takes a JSON string's text or the compact JSON text of
any other value, absent and null fields are null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zoneflow.schemas import FEED_COLUMNS, FEED_SCHEMA, STAGED_TO_FEED, ddl

_FEED_DDL = ddl(FEED_SCHEMA)
_FEED_AS_TEXT_DDL = ", ".join(f"`{c}` string" for c in FEED_COLUMNS)


def declared_fields(doc: Column | str, schema: T.StructType | None = None) -> Column:
    """Struct of the declared fields (by default the trade feed's ten) read from a JSON document."""
    return F.from_json(F.col(doc) if isinstance(doc, str) else doc, ddl(schema) if schema is not None else _FEED_DDL)


def fields_as_text(doc: Column | str) -> Column:
    """Struct of the ten feed fields, each as text (strings unquoted, other values as JSON)."""
    return F.from_json(F.col(doc) if isinstance(doc, str) else doc, _FEED_AS_TEXT_DDL)


def encode_document(columns: list[str] | None = None, names: dict[str, str] | None = None,
                    promote: list[str] | None = None) -> Column:
    """One JSON object per row with the given columns, nulls written explicitly.

    ``names`` renames columns to document field names; by default staged
    snake_case columns become the feed's field names.  String columns named
    in ``promote`` are stored as JSON values when their text is exactly one
    strict JSON value (``20260315`` becomes a number, ``{"k": 1}`` an
    object); other text stays a string.
    """
    cols = columns or FEED_COLUMNS
    names = names if names is not None else STAGED_TO_FEED
    promote = promote or []
    fields = []
    for c in cols:
        value = F.col(c)
        if c in promote:
            value = F.coalesce(strict_json_value(value), value.cast("variant"))
        fields.append(value.alias(names.get(c, c)))
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def strict_json_value(text: Column) -> Column:
    """The value of a string that is exactly one strict JSON value, as a variant; else null.

    ``try_parse_json`` accepts a valid prefix and ignores trailing text
    (``12 abc`` parses as 12).  Wrapping the text as the first element of an
    array whose second element is the text's own MD5 digest rejects any text
    with trailing content: the array only parses with that digest at index 1
    when the text closes cleanly as one value.
    """
    digest = F.md5(text)
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), digest, F.lit('"]')))
    ok = F.try_variant_get(wrapped, "$[1]", "string") == digest
    return F.when(ok, F.variant_get(wrapped, "$[0]", "variant"))


def json_kind(value: Column, text: Column | None = None) -> Column:
    """JSON kind of a variant value: string, integer, number, boolean, null, object, array.

    The variant parser normalises numbers (1.0 becomes the decimal 1), so when
    the value's JSON text is given, a number is an integer only if that text
    has no fraction or exponent.  Without text, every number is 'number'.
    """
    t = F.schema_of_variant(value)
    numeric = (
        F.when(text.rlike(r"^-?[0-9]+$"), F.lit("integer")).otherwise(F.lit("number"))
        if text is not None else F.lit("number")
    )
    return (
        F.when(value.isNull(), F.lit(None).cast(T.StringType()))
        .when(t == "STRING", F.lit("string"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .when(t == "VOID", F.lit("null"))
        .when(t.startswith("OBJECT"), F.lit("object"))
        .when(t.startswith("ARRAY"), F.lit("array"))
        .otherwise(numeric)
    )


# The next number outside strings, with all that lies before it since the last one.
_NUMBER = (r'\G((?:[^"0-9-]++|"(?:[^"\\]|\\.)*+")*+)'
           r'(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?![0-9.eE+-])')


def canonical_json(doc: Column | str) -> Column:
    """A text equal for two documents exactly when they are equal JSON values.

    Parsed documents print with keys sorted and no white space.  The parser
    would print 1.0 as 1, so each number is first turned into a string of its
    own digits, marked by a control character.  Text that is not valid JSON
    stands for itself.
    """
    d = F.col(doc) if isinstance(doc, str) else doc
    v = F.try_parse_json(F.regexp_replace(d, F.lit(_NUMBER), F.lit(r'$1"\\u0001$2"')))
    return F.when(v.isNull(), F.concat(F.lit("raw:"), d)).otherwise(F.to_json(v))
