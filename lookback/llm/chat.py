"""Chat records of many layouts in one training format.

A record's nested field paths tell its layout: the hash of the known paths that
hold a value selects a declarative mapping, which turns the record into turns.
Turns are then written with a template whose marks cannot be forged by a text,
and the formatted conversation can be read back without loss.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN = "struct<role:string,text:string>"
END = " </turn>\n"
HEAD = r"(?s)^### ((?:\\.|[^\\:])*+): "


@dataclass(frozen=True)
class Mapping:
    """How one layout gives turns.

    ``turns`` lists (role, path) for single texts; a role that starts with ``$`` is itself a path.
    ``each`` names an array whose items hold role and text at the given paths.  ``optional`` paths may
    be missing.
    """

    name: str
    turns: tuple[tuple[str, str], ...] = ()
    each: tuple[str, str, str] | None = None
    optional: tuple[str, ...] = ()

    @property
    def paths(self) -> tuple[str, ...]:
        """All paths, a list's as ``$.list[0].field``."""
        if self.each:
            return tuple(f"{self.each[0]}[0].{field}" for field in self.each[1:]) + tuple(p for _, p in self.turns)
        return tuple(p for turn in self.turns for p in turn if p.startswith("$"))


MAPPINGS = (
    Mapping("single turn", turns=(("$.role", "$.text"),), optional=("$.role",)),
    Mapping("prompt", turns=(("system", "$.system"), ("user", "$.prompt"), ("assistant", "$.completion")), optional=("$.system",)),
    Mapping("prompt and response", turns=(("system", "$.system"), ("user", "$.prompt"), ("assistant", "$.response")),
            optional=("$.system",)),
    Mapping("instruction", turns=(("system", "$.system"), ("user", "$.instruction"), ("user", "$.input"), ("assistant", "$.output")),
            optional=("$.system", "$.input")),
    Mapping("messages", each=("$.messages", "role", "content")),
    Mapping("conversations", turns=(("system", "$.system"),), each=("$.conversations", "from", "value"), optional=("$.system",)),
)
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def fingerprint(paths: tuple[str, ...]) -> str:
    return hashlib.md5("\n".join(sorted(paths)).encode()).hexdigest()


def listed_turns(record: str, path: str, role: str, text: str) -> Column:
    """The turns in a list of a variant column, with well-known other names of the roles replaced."""
    names = F.create_map(*(F.lit(x) for pair in ROLES.items() for x in pair))
    return F.transform(F.try_variant_get(record, path, f"array<struct<{role}:string,{text}:string>>"), lambda t: F.struct(
        F.coalesce(names[t[role]], t[role]).alias("role"), F.coalesce(t[text], F.lit("")).alias("text")))


def canonical_turns(records: DataFrame, record: str = "record", mappings: tuple[Mapping, ...] = MAPPINGS) -> DataFrame:
    """``records`` with ``layout`` and ``turns``, an array of role and text, in place of the variant column ``record``.

    Fields that no mapping names play no part in the fingerprint.  A record whose known fields fit no
    mapping, or that is null, gets null in both columns, so that nothing is lost unseen.  A missing text
    within a list is an empty one.
    """
    known = sorted({p for m in mappings for p in m.paths})
    held = F.array_compact(F.array(*(F.when(F.try_variant_get(record, p, "string").isNotNull(), F.lit(p)) for p in known)))
    layouts, turns = [], None
    value = lambda path: F.try_variant_get(record, path, "string")
    for m in mappings:
        prints = [fingerprint(tuple(p for p in m.paths if p not in gone))
                  for n in range(len(m.optional) + 1) for gone in combinations(m.optional, n)]
        layouts.append(F.when(F.col("fingerprint").isin(prints), F.lit(m.name)))
        made = [F.struct((value(role) if role[0] == "$" else F.lit(role)).alias("role"), value(path).alias("text"))
                for role, path in m.turns]
        found = F.filter(F.array(*made), lambda t: t.text.isNotNull()) if made else F.array().cast(f"array<{TURN}>")
        if m.each:
            found = F.concat(found, listed_turns(record, *m.each))
        is_this = F.col("layout") == m.name
        turns = F.when(is_this, found) if turns is None else turns.when(is_this, found)
    return (records.drop("layout", "turns", "fingerprint")
            .withColumn("fingerprint", F.md5(F.array_join(held, "\n")))
            .withColumn("layout", F.coalesce(*layouts))
            .withColumn("turns", turns).drop("fingerprint", record))


def escaped(text: Column) -> Column:
    """The text with its backslashes doubled and one put into whatever could be read as a mark."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.replace(F.regexp_replace(text, "#(?=#)", r"#\\"), F.lit("</"), F.lit("<\\/"))


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def format_turns(turns: DataFrame, role: str = "role", text: str = "text", learn: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """``turns`` with ``formatted`` and the loss mask's ``loss_start`` and ``loss_end`` in it (code points from 0).

    A turn is written as ``### role: text </turn>`` and a line end; a conversation is its turns one after
    another, so one of any length needs no grouping here.  The mask covers the texts of the roles to learn
    and is null elsewhere.  Nulls count as empty.
    """
    name = F.replace(escaped(F.coalesce(F.col(role), F.lit(""))), F.lit(":"), F.lit("\\:"))
    made = turns.withColumn("formatted", F.concat(F.lit("### "), name, F.lit(": "),
                                                  escaped(F.coalesce(F.col(text), F.lit(""))), F.lit(END)))
    learned = F.col(role).isin(*learn)
    return made.withColumns({"loss_start": F.when(learned, F.length(name) + len("### : ")),
                             "loss_end": F.when(learned, F.length("formatted") - len(END))})


def read_turns(pieces: DataFrame, column: str = "formatted") -> DataFrame:
    """``pieces`` of formatted text, one turn each, with the ``role`` and ``text`` read back from them."""
    head = F.regexp_extract(column, HEAD, 0)
    body = F.substring(F.col(column), F.length(head) + 1, F.length(column) - F.length(head) - len(END))
    return pieces.withColumns({"role": unescaped(F.regexp_extract(column, HEAD, 1)), "text": unescaped(body)})


def read_conversations(pieces: DataFrame, conversation: str, order: list[str]) -> DataFrame:
    """What each formatted conversation says, read back from its pieces in order.

    Per conversation: ``n_turns``, ``turns_sha256`` (of role, line end, text and line end per turn),
    ``loss_chars`` and ``loss_sha256`` of the text under the mask, and ``formatted_chars``.  Conversations
    stream through their tasks in sorted order, so none is held in memory.
    """
    masked = F.substring(F.col("formatted"), F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start"))
    rows = read_turns(pieces.withColumn("learned", unescaped(masked)))
    rows = (rows.select(F.col(conversation).alias("conversation"), F.concat("role", F.lit("\n"), "text", F.lit("\n")).alias("turn"),
                        F.coalesce("learned", F.lit("")).alias("learned"), F.length("formatted").alias("size"),
                        F.struct(*order, "role", "text").alias("place"))
            .repartition("conversation").sortWithinPartitions("conversation", "place").drop("place"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None
        done: list[tuple] = []

        def close() -> None:
            done.append((now[0], now[1], now[2].hexdigest(), now[3], now[4].hexdigest(), now[5]))

        def batch_of_done() -> pa.RecordBatch:
            columns = [[row[n] for row in done] for n in range(6)]
            done.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t.type) for c, t in zip(columns, arrow, strict=True)], arrow.names)

        for batch in batches:
            arrow = pa.schema([batch.schema.field("conversation"), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                               ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
            for key, turn, learned, size in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if now is None or now[0] != key:
                    if now is not None:
                        close()
                    now = [key, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                now[1] += 1
                now[2].update(turn.encode())
                now[3] += len(learned)
                now[4].update(learned.encode())
                now[5] += size
            yield batch_of_done()
        if now is not None:
            close()
            yield batch_of_done()

    kind = rows.schema["conversation"].dataType.simpleString()
    return rows.mapInArrow(scan, f"conversation {kind}, n_turns long, turns_sha256 string, loss_chars long, "
                                 "loss_sha256 string, formatted_chars long").withColumnRenamed("conversation", conversation)
