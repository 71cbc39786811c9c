"""Formats chats as prefix trees, so that shared turns are trained on once.

Conversations are sorted by their turns and read in bundles. Within a bundle,
turns that begin several conversations appear once, depth first. Every node
carries the position where it continues its own conversation and the intervals
of its ancestors, which are all that it may attend to.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import stored

START, END = "<|im_start|>", "<|im_end|>"
_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)

#: The role whose texts are learned.
LEARNED = "assistant"

#: Characters after which a bundle ends; a longer conversation is a bundle of its own.
BUNDLE_CHARS = 1 << 20

_SPAN = "struct<start:long,end:long>"
BUNDLE = (
    f"text string, nodes array<struct<start:long,end:long,position:long,sees:array<{_SPAN}>,loss:{_SPAN}>>, "
    "conversations array<struct<conv_id:{id},leaf:long>>"
)


def escape(text: str) -> str:
    """No control string can appear in an escaped text."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], text, flags=re.DOTALL)


def _rendered(role: str, text: str) -> tuple[str, int, int]:
    """A formatted turn and where its text lies in it."""
    head = f"{START}{escape(role)}".replace("\n", "\\n") + "\n"
    body = escape(text)
    return f"{head}{body}{END}\n", len(head), len(head) + len(body)


class _Bundle:
    """A prefix tree of conversations that arrive in sorted order."""

    def __init__(self):
        self.children: dict[tuple[int, str, str], int] = {}
        self.turns: list[tuple[int, str, str]] = []  # parent, role, text
        self.leaves: list[tuple[object, int]] = []
        self.chars = 0

    def add(self, conv_id: object, turns: list[tuple[str, str]]) -> None:
        node = -1
        for role, text in turns:
            step = (node, role, text)
            if step not in self.children:
                self.children[step] = len(self.turns)
                self.turns.append(step)
                self.chars += len(text)
            node = self.children[step]
        self.leaves.append((conv_id, node))

    def row(self) -> dict:
        below: dict[int, list[int]] = {}
        for node, (parent, _, _) in enumerate(self.turns):
            below.setdefault(parent, []).append(node)
        parts, nodes, place, at = [], [], {-1: -1}, 0
        waiting = below.get(-1, [])[::-1]
        while waiting:
            node = waiting.pop()
            parent, role, text = self.turns[node]
            formatted, start, end = _rendered(role, text)
            sees, position = [], 0
            if parent >= 0:
                above = nodes[place[parent]]
                sees, position = list(above["sees"]), above["position"] + above["end"] - above["start"]
                if sees and sees[-1]["end"] == above["start"]:
                    sees[-1] = {"start": sees[-1]["start"], "end": above["end"]}
                else:
                    sees.append({"start": above["start"], "end": above["end"]})
            loss = {"start": at + start, "end": at + end} if role == LEARNED else None
            place[node] = len(nodes)
            nodes.append({"start": at, "end": at + len(formatted), "position": position, "sees": sees, "loss": loss})
            parts.append(formatted)
            at += len(formatted)
            waiting += below.get(node, [])[::-1]
        return {"text": "".join(parts), "nodes": nodes, "conversations": [{"conv_id": c, "leaf": place[n]} for c, n in self.leaves]}


def _arrow_type(kind: str) -> pa.DataType:
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    node = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("position", pa.int64()), ("sees", pa.list_(span)), ("loss", span)])
    ids = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[kind]
    return pa.struct([("text", pa.string()), ("nodes", pa.list_(node)), ("conversations", pa.list_(pa.struct([("conv_id", ids), ("leaf", pa.int64())])))])


def format_chats(turns: DataFrame) -> DataFrame:
    """Bundles of conversations: text, nodes and the last node of each conversation.

    turns has conv_id (an integer or string), turn, role and text. Turns are
    ordered by number, equal numbers by role and text; repeated rows are turns
    of their own. Null roles and texts are empty, and rows with a null conv_id
    are one conversation. ``nodes`` are in text order: ``position`` is the
    place in the conversation, ``sees`` the ancestors' intervals, ``loss`` the
    learned text, null for other roles. A conversation is one row of input to
    training, so it has to fit in a task.
    """
    empty = F.lit("")
    row = F.struct("turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))
    first = [F.xxhash64(F.get("turns.role", F.lit(k)), F.get("turns.text", F.lit(k))).alias(f"turn_{k}") for k in range(4)]
    chats = stored(chats.select("conv_id", "turns.role", "turns.text", *first), "chats")
    kind = turns.schema["conv_id"].dataType.simpleString()

    def bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle, row_type = _Bundle(), _arrow_type(kind)

        def batch_of() -> pa.RecordBatch:
            return pa.RecordBatch.from_struct_array(pa.array([bundle.row()], row_type))

        for batch in batches:
            for conv_id, roles, texts in zip(*batch.columns):
                bundle.add(conv_id.as_py(), list(zip(roles.as_py(), texts.as_py())))
                if bundle.chars >= BUNDLE_CHARS:
                    yield batch_of()
                    bundle = _Bundle()
        if bundle.leaves:
            yield batch_of()

    order = [c for c in chats.columns if c.startswith("turn_")] + ["conv_id"]
    return chats.repartitionByRange(*order).sortWithinPartitions(*order).select("conv_id", "role", "text").mapInArrow(bundles, BUNDLE.replace("{id}", kind))


def read_chats(bundles: DataFrame) -> DataFrame:
    """conv_id, turns (role and text), ``learned`` text and ``formatted`` text, read back from bundles."""
    kind = bundles.schema["conversations"].dataType.elementType["conv_id"].dataType.simpleString()
    schema = f"conv_id {kind}, turns array<struct<role:string,text:string>>, learned string, formatted string"
    turns_type = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                text, nodes, leaves = (c[row].as_py() for c in batch.columns)
                losses = {n["start"]: n["loss"] for n in nodes if n["loss"]}
                starts = [n["start"] for n in nodes]
                follows = dict(zip(starts, [*starts[1:], len(text)]))
                for at in range(0, len(leaves), 256):
                    ids, turns, learned, formatted = [], [], [], []
                    for chat in leaves[at : at + 256]:
                        leaf = nodes[chat["leaf"]]
                        seen = [*leaf["sees"], {"start": leaf["start"], "end": leaf["end"]}]
                        own = "".join(text[s["start"] : s["end"]] for s in seen)
                        parts = []
                        for s in seen:
                            place = s["start"]
                            while place < s["end"]:
                                if loss := losses.get(place):
                                    parts.append(unescape(text[loss["start"] : loss["end"]]))
                                place = follows[place]
                        ids.append(chat["conv_id"])
                        turns.append([{"role": unescape(r), "text": unescape(t)} for r, t in _TURN.findall(own)])
                        learned.append("".join(parts))
                        formatted.append(own)
                    arrays = [pa.array(ids, _arrow_type(kind)["conversations"].type.value_type["conv_id"].type), pa.array(turns, turns_type), pa.array(learned, pa.string()), pa.array(formatted, pa.string())]
                    yield pa.RecordBatch.from_arrays(arrays, names=["conv_id", "turns", "learned", "formatted"])

    return bundles.mapInArrow(parse, schema)
