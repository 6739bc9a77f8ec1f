"""Packing of conversations that share their first turns.

Conversations are laid out as a prefix tree, depth first: a conversation follows
the one with which it shares most first turns, and only the turns that are new to
its path are written. A written character stands at a position on its own path,
not in the sequence, and sees the earlier characters of that path, given as
intervals of the sequence. So training reads shared turns once.

A turn is written as a start mark, the role, a line end, the text and an end mark.
Control strings inside roles and texts are escaped, so a text can't open or close a
turn, and reading restores them exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
SEQUENCE_CHARS = 1 << 17
# In texts every "<|" gets a backslash between its characters, and one more if there are some.
OPENING, ESCAPED = re.compile(r"<(\\*)\|"), re.compile(r"<\\(\\*)\|")
TURN = re.compile(re.escape(START) + r"([^\n]*)\n(.*?)" + re.escape(END), re.S)
UNESCAPED_ROLE = {"\\\\": "\\", "\\n": "\n"}

PACKED = """shard int, row long, sequence long, conv_id long, text string, start long, position long,
    attends array<struct<start: long, end: long>>, loss array<struct<start: long, end: long>>"""
READ = "conv_id long, formatted string, turns array<struct<role: string, text: string>>, loss array<string>"


def escape(text: str) -> str:
    return OPENING.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"<\1|", text)


def turn_text(role: str, text: str) -> tuple[str, int, int]:
    """A formatted turn, and where the text itself starts and ends in it."""
    head = f"{START}{escape(role.replace('\\', '\\\\').replace('\n', '\\n'))}\n"
    body = escape(text)
    return f"{head}{body}{END}\n", len(head), len(head) + len(body)


def read_turns(formatted: str) -> list[dict[str, str]]:
    """The roles and texts of formatted turns, as they were before formatting."""
    return [
        {"role": re.sub(r"\\[\\n]", lambda m: UNESCAPED_ROLE[m[0]], unescape(role)), "text": unescape(text)}
        for role, text in TURN.findall(formatted)
    ]


class Tree:
    """The path from the root to the newest turn of a sequence that is being written."""

    def __init__(self, learned: str, limit: int):
        self.learned, self.limit = learned, limit
        self.sequence = -1
        self._open()

    def _open(self) -> None:
        self.sequence += 1
        self.size = 0
        self.path: list[tuple[str, str, int, int]] = []  # role, text, start and end in the sequence

    def add(self, turns: list[dict]) -> dict:
        """Write one conversation: what is new of it, where, and what that sees."""
        turns = [(t["role"] or "", t["text"] or "") for t in turns]
        if self.size >= self.limit:
            self._open()
        shared = 0
        while shared < min(len(turns), len(self.path)) and self.path[shared][:2] == turns[shared]:
            shared += 1
        del self.path[shared:]
        attends: list[list[int]] = []
        for _, _, start, end in self.path:
            if attends and attends[-1][1] == start:
                attends[-1][1] = end
            else:
                attends.append([start, end])
        start, parts, loss = self.size, [], []
        for role, text in turns[shared:]:
            part, first, last = turn_text(role, text)
            if role == self.learned:
                loss.append({"start": self.size + first, "end": self.size + last})
            self.path.append((role, text, self.size, self.size + len(part)))
            self.size += len(part)
            parts.append(part)
        return {
            "sequence": self.sequence,
            "text": "".join(parts),
            "start": start,
            "position": sum(b - a for a, b in attends),
            "attends": [{"start": a, "end": b} for a, b in attends],
            "loss": loss,
        }


def path_key(turns: list[dict]) -> bytes:
    """Sorts conversations depth first: eight bytes for each turn."""
    return b"".join(
        hashlib.blake2b(repr((t["role"] or "", t["text"] or "")).encode("utf-8", "surrogatepass"), digest_size=8).digest()
        for t in turns
    )


def pack_conversations(turns: DataFrame, learned: str = "assistant", sequence_chars: int = SEQUENCE_CHARS) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text), in depth-first order.

    ``text`` holds the turns that the tree didn't have yet, from ``start`` in the
    sequence on. Its first character has position ``position``, and beside what
    precedes it in ``text`` sees the intervals ``attends``. ``loss`` are the intervals
    of the sequence that hold texts of the role ``learned``, without any mark. A
    sequence, named by shard and sequence, ends with the conversation that reaches
    ``sequence_chars``, or where Spark's range partitions part; the next one begins
    with its shared turns anew, since nothing sees another sequence.

    Turns are ordered by turn, NULL first, then by role and text; repeated rows are
    turns of their own. NULL roles and texts are empty, and rows with a NULL conv_id
    make up one conversation. Other columns are left out.
    """
    by_conversation = (
        turns.select("conv_id", F.struct(F.col("turn").cast("long").alias("turn"), "role", "text").alias("t"))
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("t")).alias("turns"))
    )

    @F.arrow_udf("binary")
    def key(rows: pa.Array) -> pa.Array:
        return pa.array(map(path_key, rows.to_pylist()), pa.binary())

    keyed = by_conversation.withColumn("path", key("turns"))
    # Equal conversations are parted by their ids, however many there are.
    sorted_ = keyed.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    with_shard = sorted_.select("conv_id", "turns", F.spark_partition_id().alias("shard"))
    packed = pa.schema(
        [("shard", pa.int32()), ("row", pa.int64()), ("sequence", pa.int64()), ("conv_id", pa.int64())]
        + [("text", pa.string()), ("start", pa.int64()), ("position", pa.int64())]
        + [(n, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))) for n in ("attends", "loss")]
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, row = Tree(learned, sequence_chars), 0
        for batch in batches:
            out = []
            for r in batch.to_pylist():
                out.append(tree.add(r["turns"]) | {"shard": r["shard"], "row": row, "conv_id": r["conv_id"]})
                row += 1
            yield pa.RecordBatch.from_pylist(out, packed)

    return with_shard.mapInArrow(write, PACKED)


def read_conversations(packed: DataFrame) -> DataFrame:
    """The conversations of packed sequences, read back from what was written.

    Each row has its whole ``formatted`` path, its ``turns`` and, under the loss mask,
    its ``loss`` texts, both as they were before formatting. ``packed`` may have been
    stored; its sequences may then lie in any order.
    """
    schema = pa.schema(
        [("conv_id", pa.int64()), ("formatted", pa.string())]
        + [("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))), ("loss", pa.list_(pa.string()))]
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, path, learned = None, "", []
        for batch in batches:
            out = []
            for r in batch.to_pylist():
                if at != (at := (r["shard"], r["sequence"])):
                    path, learned = "", []
                kept, shift = r["position"], r["position"] - r["start"]
                path = path[:kept] + r["text"]
                learned = [x for x in learned if x[1] <= kept]
                learned += [(x["start"] + shift, x["end"] + shift) for x in r["loss"]]
                loss = [unescape(path[a:b]) for a, b in learned]
                out.append({"conv_id": r["conv_id"], "formatted": path, "turns": read_turns(path), "loss": loss})
            yield pa.RecordBatch.from_pylist(out, schema)

    ordered = packed.repartition("shard", "sequence").sortWithinPartitions("shard", "sequence", "row")
    return ordered.mapInArrow(read, READ)
