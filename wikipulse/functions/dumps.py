"""Column expressions for hourly pageview dump lines and dump file names.

A dump line is ``project page_title view_counts response_size`` separated by
single spaces.  Lines are read leniently, the way a space-separated CSV reader
with default options reads them, expressed as built-in (JVM, codegen) string
functions:

* tokens after the fourth are ignored, missing fields are null;
* a field starting with ``"`` whose closing quote is followed by a space or the
  line end loses both quotes; with no closing quote it takes the rest of the
  line, spaces included; text after the closing quote keeps the whole field
  verbatim, up to the next space;
* an empty field or ``""`` is null;
* counts are null unless the field is a base-10 integer that fits 64 bits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field, as three alternative groups: the content of a closed quoted field,
# the content of an unclosed quoted field running to the end of the line, or a
# plain run of non-space characters, which after a closed quote may start with
# quoted spaces.  Each field is followed by one space or
# the end of the line.
_FIELD = r'(?:"([^"]*)"|"([^"]*)\z|("[^"]*"[^ ]+|[^ ]*))'
_SEP = r"( |\z)"

# Whole-line pattern.  Field k (0..3) owns groups 4k+1 (closed content),
# 4k+2 (unclosed content), 4k+3 (plain token) and 4k+4 (separator after it);
# a space in group 16 means tokens follow the fourth field.
DUMP_LINE_PATTERN = (
    r"(?s)\A" + _FIELD + _SEP
    + "(?:" + _FIELD + _SEP
    + "(?:" + _FIELD + _SEP
    + "(?:" + _FIELD + _SEP + ")?)?)?"
)

_INTEGER = r"\A[+-]?[0-9]+\z"

# Base name of a landed dump file: pageviews-YYYYMMDD-HH0000.gz
DUMP_FILE_NAME_FORMAT = "pageviews-{ymd}-{hour:02d}0000.gz"


def _to_long(field: Column) -> Column:
    return F.when(field.rlike(_INTEGER), field.try_cast("bigint"))


def dump_line_tokens(line: Column) -> Column:
    """Struct of the four field texts of a line (null when empty or missing)
    and ``extra``, telling whether tokens follow the fourth field.

    Lines without a double quote take a plain split; only lines that contain
    a quote pay for the full pattern.  Exactly one of a field's three content
    groups takes part in a match, so their concatenation is the field text.
    """
    has_quote = F.instr(line, '"') > 0
    parts = F.split(line, " ", 5)
    names = ("project", "page_title", "views", "size")
    fields = []
    for k, name in enumerate(names):
        quoted = F.concat(*[F.regexp_extract(line, DUMP_LINE_PATTERN, 4 * k + g) for g in (1, 2, 3)])
        plain = F.try_element_at(parts, F.lit(k + 1))
        fields.append(F.nullif(F.when(has_quote, quoted).otherwise(plain), F.lit("")).alias(name))
    extra = F.when(has_quote, F.regexp_extract(line, DUMP_LINE_PATTERN, 16) == " ").otherwise(F.size(parts) > 4)
    return F.struct(*fields, extra.alias("extra"))


def typed_fields(tokens: Column) -> list[Column]:
    """Typed ``project, page_title, view_counts, response_size`` from a token struct."""
    return [tokens["project"].alias("project"), tokens["page_title"].alias("page_title"),
            _to_long(tokens["views"]).alias("view_counts"), _to_long(tokens["size"]).alias("response_size")]


def parse_dump_line(line: Column) -> Column:
    """Struct ``(project, page_title, view_counts, response_size)`` of a line.

    For whole tables prefer ``operators.dumps.parse_dump_lines``, which
    computes the tokens once per line in a separate projection.
    """
    return F.struct(*typed_fields(dump_line_tokens(line)))


def has_extra_tokens(line: Column) -> Column:
    """True when a line has more than four space-separated fields outside quotes."""
    return dump_line_tokens(line)["extra"]


def base_name(path: Column) -> Column:
    """The part of a path after its last ``/``."""
    return F.substring_index(path, "/", -1)


def _date_run_start(file_name: Column) -> Column:
    """1-based position of the first run of eight digits; 0 when there is none."""
    return F.regexp_instr(file_name, F.lit(r"[0-9]{8}"))


def date_from_file_name(file_name: Column) -> Column:
    """First run of eight digits of a base name read as ``yyyyMMdd``; null if invalid."""
    start = _date_run_start(file_name)
    return F.when(start > 0, F.try_to_date(F.substring(file_name, start, F.lit(8)), "yyyyMMdd"))


def hour_from_file_name(file_name: Column) -> Column:
    """The two digits after the first ``-`` that follows the date, as 0..23.

    One pattern search finds the date; the rest is plain substring arithmetic.
    """
    start = _date_run_start(file_name)
    rest = F.substring(file_name, start + 8, F.lit(1 << 20))
    dash = F.instr(rest, "-")
    digits = F.substring(rest, dash + 1, F.lit(2))
    hour = F.when((start > 0) & (dash > 0) & digits.rlike(r"\A[0-9]{2}\z"), digits.cast("int"))
    return F.when(hour <= 23, hour)


def shard_of_path(path: Column) -> Column:
    """Landing shard named in a path, such as ``shard-0003``; null if none."""
    return F.nullif(F.regexp_extract(path, r"(shard-[0-9]{4})", 1), F.lit(""))
