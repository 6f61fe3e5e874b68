"""Chat logs replayed into conversations and rendered as training text.

A log holds events: a message is opened, deltas are streamed to it, it is edited, or an
answer is generated anew. Each conversation is sorted by sequence number and folded into
its final messages, which a template then turns into one text. Control strings inside a
message are escaped so that the text can be read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|turn|>", "<|end|>\n"
# Places where the control strings of this and of other common templates could begin.
CONTROL = re.compile(r"([<\[])(\\*)(?=\||/?s>|/?INST\]|</?SYS>>)")
ESCAPED = re.compile(r"([<\[])\\(\\*)(?=\||/?s>|/?INST\]|</?SYS>>)")
TURN = re.compile(re.escape(OPEN) + r"([^\n]*)\n(.*?)" + re.escape(CLOSE), re.DOTALL)


def escape(text: str) -> str:
    """One more backslash after the first sign of every control string, escaped ones included."""
    return CONTROL.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2", text)


def _escape_role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


class Conversation:
    """The ``[turn, role, parts]`` messages that the events so far have left."""

    def __init__(self) -> None:
        self.messages: list[list] = []
        # Where the messages of each turn stand, the latest last.
        self.places: defaultdict[int | None, list[int]] = defaultdict(list)

    def fold(self, kind: str | None, turn: int | None, role: str | None, text: str | None) -> None:
        """Apply one event."""
        at = self.places[turn][-1] if self.places[turn] else None
        if kind in (None, "message") or at is None:
            self.places[turn].append(len(self.messages))
            self.messages.append([turn, role or "", [text or ""]])
        elif kind == "delta":
            self.messages[at][2].append(text or "")
        elif kind == "edit":
            self.messages[at][2] = [text or ""]
        elif kind == "regenerate":
            self.messages[at][2] = [text or ""]
            while len(self.messages) > at + 1:
                self.places[self.messages.pop()[0]].pop()
        else:
            raise ValueError(f"unknown kind of event: {kind}")


def render(messages: list[list], learn: str = "assistant") -> tuple[str, list[dict]]:
    """The text of a conversation, and the spans of it that a model learns from."""
    parts, spans, size = [], [], 0
    for _, role, pieces in messages:
        head, body = f"{OPEN}{_escape_role(role)}\n", escape("".join(pieces))
        if role == learn:
            spans.append({"start": size + len(head), "end": size + len(head) + len(body)})
        parts += [head, body, CLOSE]
        size += len(head) + len(body) + len(CLOSE)
    return "".join(parts), spans


def read_back(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a rendered conversation."""
    return [(_unescape_role(m[1]), unescape(m[2])) for m in TURN.finditer(formatted)]


def format_conversations(events: DataFrame) -> DataFrame:
    """One row for each conversation: ``conv_id``, ``formatted`` and ``loss_spans``.

    ``events`` has ``conv_id``, ``seq``, ``kind``, ``turn``, ``role`` and ``text``. A
    ``message`` (or a null kind) opens a message; ``delta`` adds to the latest message of
    its turn, ``edit`` replaces its text, ``regenerate`` does so and drops all that came
    after it. The first event of an unknown turn opens it. Null texts are empty, null
    sequence numbers come first, ties are ordered by turn, role and text, and repeated
    events count as often as they come. Null ids form one conversation. Spans count code
    points of ``formatted`` and cover the texts of the assistant.

    Events are sorted by Spark and folded as they stream by, so a task holds one
    conversation at a time, which is what one row of the result holds as well.
    """
    columns = ["conv_id", "seq", "turn", "role", "text", "kind"]
    dealt = events.select(*columns).repartition("conv_id").sortWithinPartitions(*columns)

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, log, done = None, None, []

        def flush() -> pa.RecordBatch:
            ids, texts, spans = zip(*[(c, *render(m)) for c, m in done], strict=True)
            done.clear()
            span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
            return pa.record_batch(
                {
                    "conv_id": pa.array(ids, pa.int64()),
                    "formatted": pa.array(texts, pa.string()),
                    "loss_spans": pa.array(spans, pa.list_(span)),
                }
            )

        for batch in batches:
            for conv, _, turn, role, text, kind in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if log is None or conv != current:
                    if log is not None:
                        done.append((current, log.messages))
                    current, log = conv, Conversation()
                log.fold(kind, turn, role, text)
            if done:
                yield flush()
        if log is not None:
            done.append((current, log.messages))
            yield flush()

    return dealt.withColumn("conv_id", F.col("conv_id").cast("long")).mapInArrow(
        formatted, "conv_id long, formatted string, loss_spans array<struct<start: long, end: long>>"
    )


def _digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def sha(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    numbers = {"conv_id", "n_turns", "loss_chars", "formatted_chars"}
    schema = pa.schema([(name, pa.int64() if name in numbers else pa.string()) for name in DIGEST])
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            text = row["formatted"]
            turns = read_back(text)
            said = "".join(f"{role}\n{words}\n" for role, words in turns)
            learned = "".join(unescape(text[span["start"] : span["end"]]) for span in row["loss_spans"])
            values = (row["conv_id"], len(turns), sha(said), len(learned), sha(learned), len(text))
            rows.append(dict(zip(DIGEST, values, strict=True)))
        yield pa.RecordBatch.from_pylist(rows, schema=schema)


DIGEST = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")


def conversation_digests(events: DataFrame) -> DataFrame:
    """Digests of all formatted conversations, taken from what is read back out of them.

    ``turns_sha256`` covers role and text of each turn, each followed by a line break, and
    ``loss_sha256`` all text that a model learns from.
    """
    return format_conversations(events).mapInArrow(
        _digested,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )
