"""Plain-Python statements of the reading rules, used as brute-force checks."""

from __future__ import annotations

import json
import re


def parse_line(line: str):
    """Dump-line fields by the lenient rules, plus the extra-token flag."""
    n, pos, out = len(line), 0, []
    while len(out) < 4:
        if pos < n and line[pos] == '"':
            j = line.find('"', pos + 1)
            if j == -1:
                out.append(line[pos + 1:])
                pos = None
                break
            if j + 1 == n:
                out.append(line[pos + 1:j])
                pos = None
                break
            if line[j + 1] == " ":
                out.append(line[pos + 1:j])
                pos = j + 2
                continue
        # Text after a closing quote belongs to the field, up to the next space.
        k = line.find(" ", j + 1 if pos < n and line[pos] == '"' else pos)
        if k == -1:
            out.append(line[pos:])
            pos = None
            break
        out.append(line[pos:k])
        pos = k + 1
    extra = pos is not None and len(out) == 4
    out = [x if x else None for x in out] + [None] * (4 - len(out))

    def num(x):
        if x is None or not re.fullmatch(r"[+-]?[0-9]+", x):
            return None
        v = int(x)
        return v if -(2 ** 63) <= v < 2 ** 63 else None

    return out[0], out[1], num(out[2]), num(out[3]), extra


def json_object(text):
    """The decoded object when ``text`` is one JSON object, else None."""
    if text is None:
        return None

    def reject(_):
        raise ValueError("not JSON")

    try:
        doc = json.loads(text, parse_constant=reject)
    except ValueError:
        return None
    return doc if isinstance(doc, dict) else None


def decode_frames(body: str):
    """(frame_no, event, id, data) per non-empty frame of an SSE capture body."""
    frames = [f for f in body.split("\n\n") if f != ""]
    out = []
    for no, frame in enumerate(frames, start=1):
        event = ident = None
        data = []
        for line in frame.split("\n"):
            if line.startswith(":"):
                continue
            name, sep, value = line.partition(":")
            if sep and value.startswith(" "):
                value = value[1:]
            if name == "event":
                event = value
            elif name == "id":
                ident = value
            elif name == "data":
                data.append(value)
        out.append((no, event, ident, "\n".join(data) if data else None))
    return out
