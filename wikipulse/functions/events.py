"""Column expressions over change-event JSON text.

A record's ``value`` is parsed once into a VARIANT (``try_parse_json``) and
every field is read from that, so unknown fields never need a schema.  A
record is a valid event when its whole value is one JSON object.

The parser stops after the first complete value and ignores what follows, so
the text is parsed as the array ``[value, SENTINEL]``: trailing content then
either breaks the parse or moves the sentinel out of second place.  The
document is the array's first element, and it is an object exactly when the
text starts (after JSON whitespace) with ``{``.  Only a value that itself ends
with ``,`` plus the sentinel plus ``]`` could pass for valid by mistake.
Objects that repeat a key are valid JSON and the last value wins; jobs that
parse events turn this on through ``wikipulse.session.accept_repeated_keys``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_OBJECT_START = r"\A[ \t\n\r]*\{"
# Second array element appended to every value before parsing; a JSON string
# no real record ends with.
SENTINEL = '"\\u0000\\u0001end-of-record"'
_SENTINEL_VALUE = "\u0000\u0001end-of-record"
_NUMBER_TYPES = r"\A(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)\z"
# ISO-8601 instant with an explicit zone: 2024-03-01T00:06:44Z, optional
# fraction of a second, Z or a +hh:mm / -hh:mm offset.
_ISO_INSTANT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})\z"


def parse_wrapped(value: Column) -> Column:
    """``[value, SENTINEL]`` parsed as one VARIANT; null when that is not valid JSON."""
    return F.try_parse_json(F.concat(F.lit("["), value, F.lit("," + SENTINEL + "]")))


def document_of(wrapped: Column) -> Column:
    """The value's document from ``parse_wrapped``; null unless it was exactly one JSON value."""
    single = ((F.try_variant_get(wrapped, "$[1]", "string") == F.lit(_SENTINEL_VALUE))
              & F.variant_get(wrapped, "$[2]", "variant").isNull())
    return F.when(single, F.variant_get(wrapped, "$[0]", "variant"))


def json_doc(value: Column) -> Column:
    """The parsed document (VARIANT); null unless the text is exactly one JSON value."""
    return document_of(parse_wrapped(value))


def is_json_object(value: Column, doc: Column) -> Column:
    """True exactly when ``value`` is one JSON object; never null."""
    return F.coalesce(doc.isNotNull() & value.rlike(_OBJECT_START), F.lit(False))


def field(doc: Column, path: str) -> Column:
    """Raw VARIANT at a JSON path (``$.title``); SQL null when the key is absent."""
    return F.variant_get(doc, path, "variant")


def present(doc: Column, path: str) -> Column:
    """The key exists and its value is not JSON null."""
    v = field(doc, path)
    return v.isNotNull() & ~F.is_variant_null(v)


def as_string(doc: Column, path: str) -> Column:
    """Field as text (scalars cast, objects as JSON); null when missing or null."""
    return F.try_variant_get(doc, path, "string")


def string_value(doc: Column, path: str) -> Column:
    """Field value only when it is a JSON string."""
    v = field(doc, path)
    return F.when(F.schema_of_variant(v) == "STRING", F.variant_get(v, "$", "string"))


def is_true(doc: Column, path: str) -> Column:
    """True when the field is the JSON literal ``true``; never null."""
    v = field(doc, path)
    return F.coalesce((F.schema_of_variant(v) == "BOOLEAN") & F.variant_get(v, "$", "boolean"), F.lit(False))


def number_value(doc: Column, path: str) -> Column:
    """Field as bigint when it is a JSON number, else null."""
    v = field(doc, path)
    return F.when(F.schema_of_variant(v).rlike(_NUMBER_TYPES), F.try_variant_get(v, "$", "bigint"))


def is_edit(doc: Column) -> Column:
    """Top-level ``type`` is exactly the string ``edit``; never null."""
    return F.coalesce(string_value(doc, "$.type") == "edit", F.lit(False))


def iso_instant(text: Column) -> Column:
    """An ISO-8601 instant with zone designator as a timestamp, else null."""
    return F.when(text.rlike(_ISO_INSTANT), text.try_cast("timestamp"))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def log_line(value: Column) -> Column:
    """A record's value as one NDJSON line: newlines inside become spaces."""
    return F.regexp_replace(value, "\n", " ")
