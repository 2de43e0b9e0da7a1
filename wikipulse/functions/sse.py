"""Column expressions that decode server-sent-event (SSE) captures.

A capture body holds frames separated by a blank line (``\\n\\n``).  Inside a
frame, a line starting with ``:`` is a comment; any other line is
``name:value`` with one space after the colon dropped, and a line without a
colon is a name with an empty value.  The frame's event and id are the last
values of those names; its data joins every data value with ``\\n``.
Everything is done with higher-order array functions on the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def frames(body: Column) -> Column:
    """Array of the non-empty frames of a capture body, in order."""
    return F.filter(F.split(body, "\n\n"), lambda f: f != "")


def frame_fields(frame: Column) -> Column:
    """Array of ``struct(name, value)`` for the non-comment lines of a frame."""
    lines = F.filter(F.split(frame, "\n"), lambda ln: ~ln.startswith(":"))

    def to_field(ln: Column) -> Column:
        colon = F.instr(ln, ":")
        name = F.when(colon > 0, F.substring(ln, F.lit(1), colon - 1)).otherwise(ln)
        rest = F.when(colon > 0, ln.substr(colon + 1, F.length(ln))).otherwise(F.lit(""))
        value = F.when(rest.startswith(" "), rest.substr(F.lit(2), F.length(rest))).otherwise(rest)
        return F.struct(name.alias("name"), value.alias("value"))

    return F.transform(lines, to_field)


def _values(fields: Column, name: str) -> Column:
    return F.transform(F.filter(fields, lambda f: f["name"] == name), lambda f: f["value"])


def last_value(fields: Column, name: str) -> Column:
    """Last value given for a field name in a frame, null if none."""
    vals = _values(fields, name)
    return F.when(F.size(vals) > 0, F.element_at(vals, -1))


def joined_data(fields: Column) -> Column:
    """All data values joined with ``\\n``; null when the frame has no data line."""
    vals = _values(fields, "data")
    return F.when(F.size(vals) > 0, F.array_join(vals, "\n"))
