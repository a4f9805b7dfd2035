"""Format conversations of typed content parts as training text, using only built-in Spark functions.

Each turn holds a list of parts, which a visitor processes in order. Text is escaped and copied. Image,
audio and document parts are replaced by a numbered placeholder and produce an attachment record with
their URI and the number of tokens they will expand to::

    <s>user<sep>What is in <image:1>?</s><s>assistant<sep>A harbour.</s>
"""

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    format_string,
    inline,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from callplan.llm.columns import text_or_empty
from callplan.llm.spans import SPANS_TYPE
from callplan.operators.groups import Groups

# Schema of a content part. ``type`` is text, image, audio or document.
PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}

ATTACHMENTS_TYPE = (
    "array<struct<number: long, type: string, uri: string, n_tokens: long, start: int>>"
)
FORMAT_STATE_TYPE = f"struct<formatted: string, pending: string, loss_spans: {SPANS_TYPE}, attachments: {ATTACHMENTS_TYPE}>"

# Placeholder name for parts with an unrecognized type.
UNKNOWN_TYPE = "attachment"


@dataclass(frozen=True)
class TokenCosts:
    """Token counts for attachments. Falls back to ``unknown`` when the type or size is unknown."""

    patch_pixels: int = 28
    per_second: float = 25
    per_page: int = 512
    unknown: int = 256

    def visitors(self) -> dict[str, Callable[[Column], Column]]:
        return {"image": self._image, "audio": self._audio, "document": self._document}

    def _image(self, part: Column) -> Column:
        return ceil(part["width"] / self.patch_pixels) * ceil(
            part["height"] / self.patch_pixels
        )

    def _audio(self, part: Column) -> Column:
        return when(part["seconds"] < 2**31, ceil(part["seconds"] * self.per_second))

    def _document(self, part: Column) -> Column:
        return part["pages"].cast("long") * self.per_page

    def of(self, part: Column) -> Column:
        cost = coalesce(
            *(
                when(part["type"] == name, visit(part))
                for name, visit in self.visitors().items()
            )
        )
        return when(cost > 0, cost).otherwise(self.unknown)


@dataclass(frozen=True)
class ChatTemplate:
    r"""Turn delimiters and other ``reserved`` control strings that must not appear unescaped in message text.

    Escaping inserts a backslash after the first character of a control string, even if it is already
    escaped: ``</s>`` becomes ``<\/s>``, which becomes ``<\\/s>``. All other text is unchanged.
    """

    turn_start: str = "<s>"
    role_end: str = "<sep>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")
    loss_roles: tuple[str, ...] = ("assistant",)
    costs: TokenCosts = TokenCosts()

    def __post_init__(self):
        forbidden = {"\\", *(control[:1] for control in self._controls)}
        if any(
            len(control) < 2 or control[0] == "\\" or forbidden & set(control[1:])
            for control in self._controls
        ):
            raise ValueError(
                "a control string needs two characters, no backslash and no other's first one inside"
            )

    @property
    def _controls(self) -> list[str]:
        placeholders = [f"<{name}:" for name in (*self.costs.visitors(), UNKNOWN_TYPE)]
        return [
            self.turn_start,
            self.role_end,
            self.turn_end,
            *self.reserved,
            *placeholders,
        ]

    @property
    def _opener(self) -> str:
        """Matches the first character of a control string, however often that has been escaped."""
        patterns = (
            rf"{re.escape(control[0])}(?=\\*+{re.escape(control[1:])})"
            for control in self._controls
        )
        return f"({'|'.join(patterns)})"

    def escape(self, text: Column) -> Column:
        return regexp_replace(text, self._opener, r"$1\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, self._opener + r"\\", "$1")


def text_parts(text_column: str) -> Column:
    """Wrap a plain text column in a single-element array of content parts."""
    return array(
        struct(lit("text").alias("type"), col(text_column).cast("string").alias("text"))
    )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    segment_chars: int = 2**18,
    id_column: str = "conv_id",
) -> DataFrame:
    """Format rows with an id, ``turn``, ``role`` and ``parts`` (an array of structs with any of ``PART_FIELDS``).

    Returns the id, ``segment``, the ``formatted`` text, ``loss_spans`` (the text of the template's loss roles,
    excluding delimiters and placeholders), ``attachments`` and their total ``attachment_tokens``. Positions are
    code point offsets into ``formatted``. Each conversation is one row with segment 0, unless it exceeds roughly
    ``segment_chars``, in which case it is split at turn boundaries. Turns are never truncated or dropped.

    A null role, text or parts array is treated as empty, and a part's type defaults to text. Null turn numbers
    sort last, ties are broken by role and content, and duplicate rows are kept as separate turns. Rows with a
    null id form one conversation. Other columns are ignored, and empty input produces empty output.
    """
    turns = turns.select(
        col(id_column).alias("id"),
        "turn",
        text_or_empty("role").alias("role"),
        _normalize_parts(turns).alias("parts"),
    )
    delimiter_len = len(template.turn_start + template.role_end + template.turn_end)
    n_chars = aggregate(
        "parts",
        lit(delimiter_len).cast("long"),
        lambda acc, part: acc + length(part["text"]) + 1,
    )
    n_attachments = size(F.filter("parts", lambda part: part["type"] != "text"))
    numbered = Groups.of(turns, "id").preceding(
        turns,
        [asc_nulls_last("turn"), "role", "parts"],
        sums={
            "turn_no": lit(1),
            "chars_before": n_chars,
            "attached_before": n_attachments,
        },
    )
    flattened = numbered.select(
        "id",
        expr(f"chars_before div {segment_chars}").alias("segment"),
        "turn_no",
        inline(array(_format_parts(template))),
    )

    window = (
        Window.partitionBy("id", "segment")
        .orderBy("turn_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_offsets = flattened.withColumn(
        "offset", zeroifnull(F.sum(length("formatted")).over(window)).cast("int")
    )
    turn = struct(
        "turn_no",
        "formatted",
        _shift_positions("loss_spans", "start", "end"),
        _shift_positions("attachments", "start"),
    )
    segments = with_offsets.groupBy("id", "segment").agg(
        sort_array(collect_list(turn)).alias("turns")
    )
    attachments = flatten("turns.attachments")
    return segments.select(
        col("id").alias(id_column),
        "segment",
        array_join("turns.formatted", "").alias("formatted"),
        flatten("turns.loss_spans").alias("loss_spans"),
        attachments.alias("attachments"),
        aggregate(attachments["n_tokens"], lit(0).cast("long"), add).alias(
            "attachment_tokens"
        ),
    )


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse formatted text into each turn's ``role`` and unescaped ``text``. Placeholders remain in the text."""
    start, separator, end = map(
        re.escape, (template.turn_start, template.role_end, template.turn_end)
    )
    turn_pattern = lit(f"(?s){start}(.*?){separator}(.*?){end}")
    return zip_with(
        regexp_extract_all(formatted, turn_pattern, 1),
        regexp_extract_all(formatted, turn_pattern, 2),
        lambda role, text: struct(
            template.unescape(role).alias("role"), template.unescape(text).alias("text")
        ),
    )


def extract_loss_text(
    formatted: Column, loss_spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Extract, unescape and concatenate the text covered by ``loss_spans``."""

    def extract_span(span: Column) -> Column:
        return template.unescape(
            substring(formatted, span["start"] + 1, span["end"] - span["start"])
        )

    return array_join(transform(loss_spans, extract_span), "")


def audit_conversations(
    segments: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    id_column: str = "conv_id",
) -> DataFrame:
    """Parse formatted conversations and compute checksums of their turns and loss span text.

    Compare the checksums with the source to verify that formatting was lossless. Each checksum covers a whole
    conversation, so unlike formatting, this requires every conversation to fit in a single string.
    """
    formatted = col("formatted")
    content = struct(
        "segment",
        parse_turns(formatted, template).alias("turns"),
        extract_loss_text(formatted, col("loss_spans"), template).alias("loss_text"),
    )
    conversations = segments.groupBy(id_column).agg(
        sort_array(collect_list(content)).alias("segments"),
        F.sum(length(formatted)).alias("formatted_chars"),
    )
    turns = flatten("segments.turns")
    loss_text = array_join("segments.loss_text", "")
    lines = transform(
        turns, lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return conversations.select(
        id_column,
        size(turns).cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length(loss_text).cast("long").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _normalize_parts(turns: DataFrame) -> Column:
    """Conform each part to the ``PART_FIELDS`` schema, filling in defaults for a null type or text."""
    input_fields = turns.schema["parts"].dataType.elementType.names
    defaults = {"type": "text", "text": ""}

    def normalize_part(part: Column) -> Column:
        fields = {
            name: (part[name] if name in input_fields else lit(None)).cast(dtype)
            for name, dtype in PART_FIELDS.items()
        }
        return struct(
            *(
                coalesce(value, lit(defaults.get(name))).alias(name)
                for name, value in fields.items()
            )
        )

    return coalesce(transform("parts", normalize_part), array())


def _format_parts(template: ChatTemplate) -> Column:
    """Aggregate a turn's parts into its ``formatted`` text, ``loss_spans`` and ``attachments``.

    Text is buffered in ``pending`` and only escaped at the next attachment or the end of the turn, because
    a control string could span adjacent text parts.
    """

    def build_state(
        formatted: Column, pending: Column, loss_spans: Column, attachments: Column
    ) -> Column:
        return struct(formatted, pending, loss_spans, attachments).cast(
            FORMAT_STATE_TYPE
        )

    def flush(
        state: Column, suffix: Column, attach: Callable[[Column], Column] | None = None
    ) -> Column:
        formatted = concat(state["formatted"], template.escape(state["pending"]))
        span = struct(
            length(state["formatted"]).alias("start"), length(formatted).alias("end")
        )
        has_loss = col("role").isin(list(template.loss_roles)) & (
            state["pending"] != ""
        )
        loss_spans = when(has_loss, array_append(state["loss_spans"], span)).otherwise(
            state["loss_spans"]
        )
        attachments = (
            concat(state["attachments"], attach(length(formatted)))
            if attach
            else state["attachments"]
        )
        return build_state(concat(formatted, suffix), lit(""), loss_spans, attachments)

    def visit_text(state: Column, part: Column) -> Column:
        return state.withField("pending", concat(state["pending"], part["text"]))

    def visit_attachment(state: Column, part: Column) -> Column:
        attachment_no = col("attached_before") + size(state["attachments"]) + 1
        type_name = when(
            part["type"].isin(list(template.costs.visitors())), part["type"]
        ).otherwise(UNKNOWN_TYPE)

        def build_attachment(start: Column) -> Column:
            fields = (
                attachment_no,
                part["type"],
                part["uri"],
                template.costs.of(part),
                start,
            )
            return array(struct(*fields)).cast(ATTACHMENTS_TYPE)

        return flush(
            state, format_string("<%s:%d>", type_name, attachment_no), build_attachment
        )

    def visit(state: Column, part: Column) -> Column:
        return when(part["type"] == "text", visit_text(state, part)).otherwise(
            visit_attachment(state, part)
        )

    header = concat(
        lit(template.turn_start), template.escape(col("role")), lit(template.role_end)
    )
    initial_state = build_state(header, lit(""), array(), array())
    return aggregate(
        "parts",
        initial_state,
        visit,
        lambda state: flush(state, lit(template.turn_end)),
    )


def _shift_positions(array_column: str, *position_fields: str) -> Column:
    """Add the turn's ``offset`` within its segment to the position fields of each struct in an array."""

    def shift(record: Column) -> Column:
        return reduce(
            lambda acc, name: acc.withField(name, record[name] + col("offset")),
            position_fields,
            record,
        )

    return transform(array_column, shift).alias(array_column)
