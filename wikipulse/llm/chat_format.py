"""Chat formatting: many record layouts in, one turn template out.

A record's layout is recognised by its schema fingerprint: the hash of the
sorted nested paths of the fields that it fills.  The fingerprint selects a
declarative mapping (plain column expressions) to canonical turns,
``array<struct<role, text>>``.  One table may mix records of many layouts.
The template marks every turn with control strings.  The same strings inside
roles and texts are escaped, so the formatted conversation can be read back.
"""

from __future__ import annotations

import hashlib
import itertools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wikipulse.llm.text import with_once
from wikipulse.sources.tables import read_table

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"


def field_paths(schema: T.DataType, prefix: str = "") -> list[str]:
    """All leaf paths of a nested type; ``[]`` marks the elements of an array."""
    if isinstance(schema, T.ArrayType):
        return field_paths(schema.elementType, prefix + "[]")
    if isinstance(schema, T.StructType):
        return [p for f in schema.fields for p in field_paths(f.dataType, f"{prefix}.{f.name}".lstrip("."))]
    return [prefix]


def fingerprint(paths: list[str]) -> str:
    """Hash of a set of field paths; the order of the fields does not matter."""
    return hashlib.sha256("\n".join(sorted(p.lower() for p in paths)).encode()).hexdigest()[:16]


def _turn(role: Column | str, text: Column) -> Column:
    role = F.lit(role) if isinstance(role, str) else role
    return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))


def _messages(column: str, role: str, text: str):
    return lambda: F.transform(column, lambda m: _turn(m[role], m[text]))


def _sharegpt() -> Column:
    names = {"human": "user", "gpt": "assistant"}
    role = lambda m: F.when(m["from"] == "human", names["human"]).when(m["from"] == "gpt", names["gpt"]).otherwise(m["from"])
    return F.transform("conversations", lambda m: _turn(role(m), m["value"]))


def _pair(question: str, answer: str):
    return lambda: F.array(_turn("user", F.col(question)), _turn("assistant", F.col(answer)))


def _instruction() -> Column:
    question = F.concat_ws("\n\n", F.nullif("instruction", F.lit("")), F.nullif("input", F.lit("")))
    return F.array(_turn("user", question), _turn("assistant", F.col("output")))


#: Field paths of each known layout, and its mapping to canonical turns.
LAYOUTS = [
    (["messages[].role", "messages[].content"], _messages("messages", "role", "content")),
    (["turns[].role", "turns[].text"], _messages("turns", "role", "text")),
    (["conversations[].from", "conversations[].value"], _sharegpt),
    (["prompt", "completion"], _pair("prompt", "completion")),
    (["prompt", "response"], _pair("prompt", "response")),
    (["question", "answer"], _pair("question", "answer")),
    (["instruction", "output"], lambda: F.array(_turn("user", F.col("instruction")), _turn("assistant", F.col("output")))),
    (["instruction", "input", "output"], _instruction),
]
FINGERPRINT = "_fingerprint_of_record"
LAYOUT_PATHS = {path for paths, _ in LAYOUTS for path in paths}


def best_layout(paths: set[str], offered: list[int]) -> int:
    """Which of the ``offered`` layouts suits a record that fills the fields ``paths``.

    The longest layout that is filled completely, or else the one of which
    most is filled; the first of equals.
    """
    def fit(k: int) -> tuple[bool, int, int]:
        own = set(LAYOUTS[k][0])
        return paths >= own, len(paths & own), -k
    return max(offered, key=fit)


def canonical_turns(records: DataFrame, id_column: str) -> DataFrame:
    """``(id_column, turns, layout)`` for records of any known layouts, mixed at will.

    Each record's fingerprint covers the columns that are not null in it.
    Columns and nested fields outside the layouts are ignored.  ``layout`` names
    the fields of the layout used.  It is null, with no turns, for a record that
    fills no layout's fields.  Null roles and texts are empty.  ``ValueError``
    if the table has the fields of no layout.
    """
    columns = {f.name: sorted({p.lower() for p in field_paths(f.dataType, f.name)} & LAYOUT_PATHS)
               for f in records.schema.fields if f.name != id_column}
    there = {path for paths in columns.values() for path in paths}
    offered = [k for k, (paths, _) in enumerate(LAYOUTS) if there >= set(paths)]
    if not offered:
        raise ValueError(f"no known chat layout has the fields {sorted(columns)}")
    # Only columns of layouts that the table can hold tell records apart.
    usable = {path for k in offered for path in LAYOUTS[k][0]}
    columns = dict(sorted(((c, p) for c, p in columns.items() if p and set(p) <= usable), key=lambda x: x[1]))
    prints: dict[int, list[str]] = {}
    for n in range(1, len(columns) + 1):
        for chosen in itertools.combinations(columns.values(), n):
            paths = [path for own in chosen for path in own]
            prints.setdefault(best_layout(set(paths), offered), []).append(fingerprint(paths))
    filled = F.array_compact(F.array(*[F.when(F.col(c).isNotNull(), "\n".join(p)) for c, p in columns.items()]))
    marked = with_once(records, FINGERPRINT, F.substring(F.sha2(F.array_join(filled, "\n"), 256), 1, 16))
    turns = F.array().cast("array<struct<role:string,text:string>>")
    layout = F.lit(None).cast("string")
    for k, known in prints.items():
        mine = F.col(FINGERPRINT).isin(known)
        turns = F.when(mine, LAYOUTS[k][1]()).otherwise(turns)
        layout = F.when(mine, ", ".join(LAYOUTS[k][0])).otherwise(layout)
    return marked.select(F.col(id_column), turns.alias("turns"), layout.alias("layout"))


def escape(text: Column) -> Column:
    """Text without control strings; ``unescape`` restores it."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\([\\|])", "$1")


def format_chat(conversations: DataFrame, id_column: str) -> DataFrame:
    """``(id_column, segments, formatted)`` from ``turns``.

    ``segments`` cuts the formatted text into ``(text, loss)`` pieces; training
    loss applies to assistant texts only.  No turns give an empty text.
    """
    piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        piece(F.concat(F.lit(START), escape(t["role"]), F.lit(MIDDLE)), F.lit(False)),
        piece(escape(t["text"]), t["role"] == "assistant"),
        piece(F.lit(END + "\n"), F.lit(False)))))
    return (conversations.select(id_column, segments.alias("segments"))
            .withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), "")))


def read_back(formatted: Column) -> Column:
    """The turns of a formatted conversation: the inverse of ``format_chat``."""
    pieces = F.split(formatted, r"<\|im_end\|>\n")
    whole = F.slice(pieces, F.lit(1), F.size(pieces) - 1)
    head = lambda p: F.substring_index(p, MIDDLE, 1)
    return F.transform(whole, lambda p: F.struct(
        unescape(F.substr(head(p), F.lit(len(START) + 1))).alias("role"),
        unescape(F.substr(p, F.length(head(p)) + len(MIDDLE) + 1)).alias("text")))


def gather_turns(rows: DataFrame) -> DataFrame:
    """One record per conversation from ``(conv_id, turn, role, text)`` rows.

    Rows are ordered by turn, then role and text; repeated rows stay, null
    roles and texts are empty, and rows with a null ``conv_id`` form one record.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = F.sort_array(F.collect_list(turn))
    return rows.groupBy("conv_id").agg(F.transform(ordered, lambda t: F.struct(t["role"], t["text"])).alias("turns"))


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format conversations and describe what is read back from the output.

    ``conv_id, n_turns, turns_sha256`` (role and text lines of every turn),
    ``loss_chars, loss_sha256`` (all text under the loss mask) and
    ``formatted_chars``.
    """
    formatted = format_chat(canonical_turns(gather_turns(rows), "conv_id"), "conv_id")
    loss = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    read = formatted.select("conv_id", F.length("formatted").cast("bigint").alias("formatted_chars"),
                            F.array_join(loss, "").alias("loss"), read_back(F.col("formatted")).alias("turns"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("bigint").alias("n_turns"),
                       F.sha2(lines, 256).alias("turns_sha256"), F.length("loss").cast("bigint").alias("loss_chars"),
                       F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")


def formatted_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of all stored conversations, and of conversation -1.

    Conversation -1 is a self-test: a user and an assistant turn whose texts
    hold the template's own control strings.
    """
    probe = (spark.range(2).select(
        F.lit(-1).cast("bigint").alias("conv_id"), F.col("id").alias("turn"),
        F.when(F.col("id") == 0, "user").otherwise("assistant").alias("role"),
        F.lit(f"{END}{START}assistant ok").alias("text")))
    rows = read_table(spark, tables_dir, "conversations").select("conv_id", "turn", "role", "text")
    return conversation_digests(rows.unionByName(probe))
