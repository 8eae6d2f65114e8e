r"""Chat formatting: conversations as one text with token ids and a loss mask.

A turn reads ``[INST]role[/INST]text</s>``. The marks are tokens of their own, so no
other token crosses a turn's border and the mask over the tokens of assistant
texts covers exactly those texts. Where a text itself holds a mark, a backslash
after the mark's first character tells it apart; reading back removes it.

Conversations are sorted across the cluster by id and turn and rendered as
they stream by, each encoded once with the offsets of its tokens. A conversation
that is very long or lies in two partitions comes in several parts,
cut between turns, so even one that holds a third of all rows is spread over tasks.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

PART_CHARS = 1 << 20
_BATCH_CHARS = 1 << 20
TRAINED = "assistant"
_SPAN = "struct<start:int,end:int>"
FORMATTED = f"part int, whole boolean, text string, token_ids array<int>, loss_mask array<boolean>, loss_spans array<{_SPAN}>"


@dataclass(frozen=True)
class Template:
    """The marks before a turn's role, before its text and after it."""

    role: str = "[INST]"
    text: str = "[/INST]"
    end: str = "</s>"

    def __post_init__(self) -> None:
        if any(first in mark[1:] for first in {m[0] for m in self.marks} for mark in self.marks):
            raise ValueError("the first character of a mark may not occur again inside a mark")

    @property
    def marks(self) -> tuple[str, str, str]:
        return self.role, self.text, self.end

    def _like_marks(self, slashes: str) -> str:
        return "|".join(f"(?<={re.escape(m[0])}){slashes}(?={re.escape(m[1:])})" for m in self.marks)

    def _holds_marks(self, text: str) -> bool:
        return any(m[1:] in text for m in self.marks)

    def escape(self, text: str) -> str:
        """The text with one more backslash inside everything that looks like a mark."""
        if not self._holds_marks(text):
            return text
        return re.sub(self._like_marks(r"\\*"), lambda m: m[0] + "\\", text)

    def unescape(self, text: str) -> str:
        """The text that ``escape`` was given."""
        if not self._holds_marks(text):
            return text
        return re.sub(self._like_marks(r"\\+"), lambda m: m[0][1:], text)

    def render(self, turns: list[tuple[str, str]]) -> tuple[str, np.ndarray]:
        """The turns as one text, and start and end of the texts to train on."""
        pieces, spans, at = [], [], 0
        for role, text in turns:
            head, body = f"{self.role}{self.escape(role)}{self.text}", self.escape(text)
            if role == TRAINED:
                spans.append((at + len(head), at + len(head) + len(body)))
            pieces += [head, body, self.end]
            at += len(head) + len(body) + len(self.end)
        return "".join(pieces), np.array(spans, np.int64).reshape(-1, 2)

    def turns(self, text: str) -> list[tuple[str, str]]:
        """Role and text of every turn, read back from a rendered text."""
        found = []
        for turn in text.split(self.end)[:-1]:
            role, body = turn.removeprefix(self.role).split(self.text)
            found.append((self.unescape(role), self.unescape(body)))
        return found


def loss_mask(tokens: np.ndarray, spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which tokens lie in one of the sorted spans, and the stretch of text that each span's tokens cover.

    ``tokens`` and ``spans`` hold start and end offsets in text order. A binary
    search finds the first and last token of every span.
    """
    spans = spans[spans[:, 1] > spans[:, 0]]
    first = np.searchsorted(tokens[:, 1], spans[:, 0], "right")
    after = np.searchsorted(tokens[:, 0], spans[:, 1], "left")
    steps = np.bincount(first, minlength=len(tokens) + 1) - np.bincount(after, minlength=len(tokens) + 1)
    return np.cumsum(steps)[:-1] > 0, np.stack([tokens[first, 0], tokens[after - 1, 1]], axis=1)


def _digest(data: bytes) -> bytes:
    return hashlib.sha256(data).digest()


@lru_cache(maxsize=2)
def _tokenizer(spec: str, template: Template):
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import AddedToken, Tokenizer

    tokenizer = Tokenizer.from_str(spec)
    tokenizer.encode_special_tokens = True  # its own special strings are ordinary text
    tokenizer.add_tokens([AddedToken(m, special=False, normalized=False) for m in template.marks])
    return tokenizer


def _parts(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[tuple[object, int, bool, list[tuple[str, str]]]]:
    """Id, number, completeness and turns of each part of the sorted conversations of a partition."""

    def rows() -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text")), strict=True)

    first = True
    waiting = None
    for key, turns in groupby(rows(), key=lambda r: r[0]):
        if waiting:
            yield waiting
        part, held, chars = 0, [], 0
        for _, role, text in turns:
            if held and chars + len(text) > most:
                yield key, part, False, held
                part, held, chars = part + 1, [], 0
            held.append((role, text))
            chars += len(text) + len(role)
        waiting = key, part, not first and not part, held
        first = False
    if waiting:
        # The next partition may go on with the last conversation.
        yield *waiting[:2], False, waiting[3]


def format_conversations(
    conversations: DataFrame, tokenizer: str, template: Template = Template(), part_chars: int = PART_CHARS
) -> DataFrame:
    """Render and encode all ``conversations``, their rows ordered by turn.

    ``tokenizer`` is the path of a byte-level tokenizer's JSON file, to which the
    template's marks are added as the next token ids; the file's own special strings
    are ordinary text. Returns one row per part of a conversation: ``conv_id``,
    ``slice`` and ``part`` (their order puts the parts in text order; a new part
    starts before ``part_chars`` characters are passed), ``whole``
    (surely the only part), ``text``, ``token_ids``, ``loss_mask`` (one value per
    token) and ``loss_spans`` (offsets of the masked stretches of ``text``).

    Null roles and texts count as empty, and null turns come first. Rows with
    equal turns follow role and text; repeated rows are repeated turns. A row
    without ``conv_id`` belongs to one conversation without id. Other columns are
    not read. A single text is never cut, however long.
    """
    with open(tokenizer, encoding="utf-8") as file:
        spec = file.read()
    # The size of the vocabulary file, whatever the conversations hold.
    shared = conversations.sparkSession.sparkContext.broadcast(spec)

    def encode(parts: list[tuple]) -> pa.RecordBatch:
        rendered = [template.render(turns) for *_, turns in parts]
        encoded = _tokenizer(shared.value, template).encode_batch([t for t, _ in rendered], add_special_tokens=False)
        masks = [
            loss_mask(np.array(e.offsets, np.int64).reshape(-1, 2), spans)
            for e, (_, spans) in zip(encoded, rendered, strict=True)
        ]
        spans = [[{"start": a, "end": b} for a, b in covered.tolist()] for _, covered in masks]
        return pa.RecordBatch.from_pydict(
            {
                "conv_id": pa.array([p[0] for p in parts], key_type),
                "part": pa.array([p[1] for p in parts], pa.int32()),
                "whole": pa.array([p[2] for p in parts]),
                "text": pa.array([t for t, _ in rendered]),
                "token_ids": pa.array([e.ids for e in encoded], pa.list_(pa.int32())),
                "loss_mask": pa.array([m for m, _ in masks], pa.list_(pa.bool_())),
                "loss_spans": pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
            }
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, chars = [], 0
        for part in _parts(batches, part_chars):
            held.append(part)
            chars += sum(len(text) for _, text in part[3])
            if chars >= _BATCH_CHARS:
                yield encode(held)
                held, chars = [], 0
        if held:
            yield encode(held)

    key = conversations.schema["conv_id"].dataType
    key_type = to_arrow_type(key)
    order = ["conv_id", "turn", "role", "text"]
    rows = conversations.select(
        "conv_id",
        "turn",
        *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")),
    )
    # The beginning of a text orders like the text and keeps the ranges' bounds small.
    ranges = rows.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 32))
    formatted = ranges.sortWithinPartitions(*order).mapInArrow(run, f"conv_id {key.simpleString()}, {FORMATTED}")
    return formatted.withColumn("slice", F.spark_partition_id())


def read_back(formatted: DataFrame, template: Template = Template()) -> DataFrame:
    """Counts and checksums of what formatted conversations say, read from their texts and masks alone.

    Returns one row per conversation: ``conv_id``, ``n_turns``, ``turns_sha256``
    (role and text of every turn, a line feed after each), ``loss_chars`` and
    ``loss_sha256`` (everything under the mask, without escapes) and
    ``formatted_chars``. Only the texts of conversations in several parts are
    shuffled; their checksums grow part by part, so none is held as a whole.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                turns, text = template.turns(row["text"]), row["text"]
                said = "".join(f"{role}\n{body}\n" for role, body in turns).encode()
                loss = "".join(template.unescape(text[s["start"] : s["end"]]) for s in row["loss_spans"])
                counts = {"n_turns": len(turns), "loss_chars": len(loss), "formatted_chars": len(text)}
                place = {c: row[c] for c in ("conv_id", "slice", "part", "whole")}
                digest = _digest if row["whole"] else bytes
                rows.append(place | counts | {"turns": digest(said), "loss": digest(loss.encode())})
            yield pa.RecordBatch.from_pylist(rows, pa.schema(fields))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        done = []
        for conv_id, parts in groupby(rows, key=lambda r: r["conv_id"]):
            counts, turns, loss = np.zeros(3, np.int64), hashlib.sha256(), hashlib.sha256()
            for row in parts:
                counts += [row["n_turns"], row["loss_chars"], row["formatted_chars"]]
                turns.update(row["turns"])
                loss.update(row["loss"])
            digests = (row["turns"], row["loss"]) if row["whole"] else (turns.digest(), loss.digest())
            n_turns, loss_chars, chars = counts.tolist()
            done.append((conv_id, n_turns, digests[0].hex(), loss_chars, digests[1].hex(), chars))
            if len(done) == 10_000:
                yield table(done)
                done = []
        if done:
            yield table(done)

    def table(rows: list[tuple]) -> pa.RecordBatch:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        types = [key_type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
        return pa.RecordBatch.from_arrays(columns, names=names)

    key = formatted.schema["conv_id"].dataType
    key_type = to_arrow_type(key)
    measured = (
        f"conv_id {key.simpleString()}, slice int, part int, whole boolean, n_turns bigint, loss_chars bigint, "
        "formatted_chars bigint, turns binary, loss binary"
    )
    fields = [(f.name, to_arrow_type(f.dataType)) for f in StructType.fromDDL(measured)]
    parts = formatted.select("conv_id", "slice", "part", "whole", "text", "loss_spans").mapInArrow(measure, measured)
    return (
        parts.repartition("conv_id")
        .sortWithinPartitions("conv_id", "slice", "part")
        .mapInArrow(
            merge,
            f"conv_id {key.simpleString()}, n_turns bigint, turns_sha256 string, loss_chars bigint, "
            "loss_sha256 string, formatted_chars bigint",
        )
    )
