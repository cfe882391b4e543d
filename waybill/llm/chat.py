"""Convert a chat service's event log into training text with a loss mask.

The log has one row per event, with ``conv_id``, ``turn``, the sequence number ``seq``, ``kind``, ``role`` and
``text``. Each turn's events are replayed in ``seq`` order:

==============  ===========================================================================================
``message``     Starts a message. A second one in the same turn is appended as a separate message.
``delta``       Appends streamed text to the turn's last message.
``edit``        Replaces that message's text.
``regenerate``  Restarts that message from the event's text.
``delete``      Removes that message.
==============  ===========================================================================================

Events only affect their own turn, so long conversations are split into parts that separate tasks can replay.
"""

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import astuple, dataclass
from functools import cached_property
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from waybill.llm.corpus import sanitize_text

TRAINED_ROLE = "assistant"
TURNS_PER_PART = 256
EVENT_KINDS = ("message", "regenerate", "delta", "edit", "delete")

_ROWS_PER_BATCH = 256


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings around a turn and around its role.

    Inside roles and texts, a backslash is doubled and every control string is broken by one after its first character.
    No user can then forge a turn, and dropping the added backslashes restores the text.
    """

    turn_start: str = "<s>"
    role_start: str = "[INST]"
    role_end: str = "[/INST]"
    turn_end: str = "</s>"

    def __post_init__(self) -> None:
        controls = astuple(self)
        reserved = {"\\", *(control[:1] for control in controls)}
        if any(
            len(control) < 2 or control[0] == "\\" or reserved & set(control[1:])
            for control in controls
        ):
            raise ValueError(
                "control strings need two characters, no backslash, and an opening found nowhere inside"
            )

    @cached_property
    def _unsafe(self) -> re.Pattern:
        prefix_patterns = [
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in astuple(self)
        ]
        return re.compile("|".join([r"\\", *prefix_patterns]))

    @cached_property
    def _turn(self) -> re.Pattern:
        return re.compile(
            "{}{}(.*?){}(.*?){}".format(*map(re.escape, astuple(self))), re.DOTALL
        )

    def escape(self, text: str) -> str:
        return self._unsafe.sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def render(
        self, messages: Iterable[tuple[str, str]]
    ) -> tuple[str, list[tuple[int, int]]]:
        """Render (role, text) messages, returning the formatted text and its loss spans."""
        turns, spans, offset = [], [], 0
        for role, text in messages:
            header = (
                f"{self.turn_start}{self.role_start}{self.escape(role)}{self.role_end}"
            )
            body = self.escape(text)
            if role == TRAINED_ROLE:
                spans.append((offset + len(header), offset + len(header) + len(body)))
            turns.append(header + body + self.turn_end)
            offset += len(turns[-1])
        return "".join(turns), spans

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse formatted text back into (role, text) messages."""
        return [
            (self.unescape(role), self.unescape(text))
            for role, text in self._turn.findall(formatted)
        ]


def turns_to_events(turns: DataFrame) -> DataFrame:
    """Convert completed turns (``conv_id``, ``turn``, ``role``, ``text``) to a log with one message event per row."""
    return turns.select(
        "conv_id",
        "turn",
        F.lit(None).cast("bigint").alias("seq"),
        F.lit("message").alias("kind"),
        "role",
        "text",
    )


def format_chats(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render an event log as one row per ``conv_id`` and ``part``, with ``loss_spans`` and ``text``.

    Concatenating the parts in order gives the full conversation. Spans are end-exclusive code point offsets within a
    part. Identical events with the same ``seq`` are deduplicated, unless ``seq`` is null. Null ``turn`` and ``seq``
    values sort last, and ties are broken by kind, role and text. A null role or text is treated as empty, a null kind
    defaults to a message, and unknown kinds are skipped. An event other than a delete starts a message if its turn has
    none. Rows with a null ``conv_id`` form one conversation. Long texts aren't truncated, other columns are ignored,
    and an empty log returns no rows.
    """
    kind = F.coalesce("kind", F.lit("message"))
    valid_events = events.where(kind.isin(*EVENT_KINDS)).select(
        F.col("conv_id").cast("bigint"),
        F.floor(F.col("turn") / turns_per_part).alias("part"),
        "turn",
        "seq",
        kind.alias("kind"),
        sanitize_text("role"),
        sanitize_text(),
    )
    tiebreakers = F.array_position(F.lit([*EVENT_KINDS]), F.col("kind")), "role", "text"
    order = *map(F.asc_nulls_last, ("conv_id", "part", "turn", "seq")), *tiebreakers

    def render_parts(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, part in groupby(rows, itemgetter(0, 1)):
            turns = (
                _replay_events(row[3:] for row in turn)
                for _, turn in groupby(part, itemgetter(2))
            )
            text, spans = template.render(
                message for messages in turns for message in messages
            )
            yield *key, spans, text

    schema = "conv_id bigint, part bigint, loss_spans array<struct<start: bigint, end: bigint>>, text string"
    return _map_partitions(
        valid_events.repartition("conv_id", "part").sortWithinPartitions(*order),
        render_parts,
        schema,
    )


def parse_formatted_chats(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse the output of :func:`format_chats` into counts and checksums to verify that nothing was lost or injected.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_sha256`` hashes the unescaped
    text in the loss spans. Checksums are computed sequentially, so a conversation's parts are streamed in order.
    """

    def summarize_conversations(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, parts in groupby(rows, itemgetter(0)):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = loss_chars = formatted_chars = 0
            for _, spans, text in parts:
                messages = template.parse(text)
                loss_text = "".join(
                    template.unescape(text[span["start"] : span["end"]])
                    for span in spans
                )
                turns_hash.update(
                    "".join(
                        f"{role}\n{content}\n" for role, content in messages
                    ).encode()
                )
                loss_hash.update(loss_text.encode())
                n_turns += len(messages)
                loss_chars += len(loss_text)
                formatted_chars += len(text)
            yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars

    sorted_df = formatted_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.asc_nulls_last("part")
    )
    schema = (
        "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
        "formatted_chars bigint"
    )
    return _map_partitions(
        sorted_df.select("conv_id", "loss_spans", "text"),
        summarize_conversations,
        schema,
    )


def _replay_events(events: Iterable[tuple]) -> list[tuple[str, str]]:
    """Replay one turn's sorted events and return its final messages."""
    messages, previous = [], None
    for event in events:
        seq, kind, role, text = event
        if event == previous and seq is not None:
            continue
        previous = event
        if kind == "delete":
            del messages[-1:]
        elif kind == "message" or not messages:
            messages.append((role, [text]))
        elif kind == "delta":
            messages[-1][1].append(text)
        else:
            messages[-1][1][:] = [text]
    return [(role, "".join(chunks)) for role, chunks in messages]


def _map_partitions(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows through a generator in order, buffering only small batches in memory."""
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = func(
            row for batch in batches for row in zip(*batch.to_pydict().values())
        )
        while output_rows := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(output_rows, row_type))

    return df.mapInArrow(process_partition, schema)
