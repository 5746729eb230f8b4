"""Chat formatting for conversations whose messages are lists of typed content parts.

A visitor converts each text, image, audio or document part into a fragment of the training string.
Attachments become numbered placeholders and are recorded with their URI and the number of tokens
that the model will expand them to.
"""

from __future__ import annotations

import codecs
import re
from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    decode,
    encode,
    explode,
    floor,
    format_string,
    greatest,
    lit,
    pmod,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    row_number,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from gradehouse.llm.corpus import CheckpointManager, let_bind
from gradehouse.operators.salting import salted_join

PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}
ATTACHMENT_TYPES = "image", "audio", "document"

_MESSAGE_COLUMNS = "conv_id", "turn", "role", "parts"

# Approximates BPE tokenization: short runs of letters or digits, and single symbols.
_APPROX_TOKEN_PATTERN = r"\p{L}{1,6}|\p{N}{1,3}|\S"


def build_content_part(part_type: str, **values: Column) -> Column:
    """Build a content part struct of the given type, with omitted ``PART_FIELDS`` set to null."""
    values["type"] = lit(part_type)
    return struct(
        *(
            values.get(name, lit(None)).cast(dtype).alias(name)
            for name, dtype in PART_FIELDS.items()
        )
    )


def build_text_messages(df: DataFrame) -> DataFrame:
    """Build single-part text messages from ``conv_id``, ``turn``, ``role`` and ``text``."""
    parts = array(build_content_part("text", text=col("text")))
    return df.select("conv_id", "turn", "role", parts.alias("parts"))


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as ``turn_start``, the role, ``role_end``, the content and ``turn_end``.

    Within roles and text, these delimiters and the ``reserved`` strings are escaped by inserting
    ``escape`` after their first character, and ``escape`` itself is doubled. Escaping is lossless.
    """

    turn_start: str = "<s>"
    role_end: str = "<|content|>"
    turn_end: str = "</s>"
    placeholder: str = "<|%s_%d|>"
    reserved: tuple[str, ...] = ("<|", "[INST]", "[/INST]")
    escape: str = "\N{SYMBOL FOR ESCAPE}"
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        if len(self.escape) != 1 or any(
            len(c) < 2 or self.escape in c for c in self.controls
        ):
            raise ValueError(
                "Control strings need two characters, and the escape is one other"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.turn_start, self.role_end, self.turn_end, *self.reserved

    def escaped(self, text: Column) -> Column:
        # Also escape a trailing prefix of a control string, since the next part may complete it.
        prefixes = sorted(
            {c[:length] for c in self.controls for length in range(1, len(c))}
        )
        patterns = [
            *map(re.escape, self.controls),
            *(rf"{re.escape(prefix)}\z" for prefix in prefixes),
        ]
        doubled = replace(
            coalesce(text, lit("")), lit(self.escape), lit(2 * self.escape)
        )
        return regexp_replace(
            doubled, f"(?s)(?={'|'.join(patterns)}).", f"$0\\{self.escape}"
        )

    def unescaped(self, text: Column) -> Column:
        escape = re.escape(self.escape)
        return regexp_replace(text, f"{escape}({escape}?)", "$1")

    def turns(self, formatted: Column) -> Column:
        """Parse a formatted string into the unescaped ``role`` and ``text`` of each turn."""

        def parse_turn(turn: Column) -> Column:
            fields = split(turn, re.escape(self.role_end), 2)
            role = self.unescaped(fields[0])
            text = self.unescaped(fields[1])
            return struct(role.alias("role"), text.alias("text"))

        turn_pattern = (
            f"(?s){re.escape(self.turn_start)}(.*?){re.escape(self.turn_end)}"
        )
        return transform(
            regexp_extract_all(formatted, lit(turn_pattern), 1), parse_turn
        )


class PartVisitor(ABC):
    """Builds an expression that dispatches on a part's type. Unknown types are treated as text."""

    def visit(self, part: Column) -> Column:
        return (
            when(part["type"] == "image", self.visit_image(part))
            .when(part["type"] == "audio", self.visit_audio(part))
            .when(part["type"] == "document", self.visit_document(part))
            .otherwise(self.visit_text(part))
        )

    @abstractmethod
    def visit_text(self, part: Column) -> Column: ...

    @abstractmethod
    def visit_image(self, part: Column) -> Column: ...

    @abstractmethod
    def visit_audio(self, part: Column) -> Column: ...

    @abstractmethod
    def visit_document(self, part: Column) -> Column: ...


@dataclass(frozen=True)
class PartFlattener(PartVisitor):
    """Flattens each part into a struct of ``kind``, ``content``, ``uri`` and ``tokens``.

    Text token counts are estimates. An attachment with a missing or non-positive size counts as one
    tile, second or page. Subclass this for models that count tokens differently.
    """

    tile_pixels: int = 448
    tile_tokens: int = 256
    second_tokens: int = 25
    page_tokens: int = 256

    def visit_text(self, part: Column) -> Column:
        text = coalesce(part["text"], lit(""))
        return _build_flattened_part(
            "text", regexp_count(text, lit(_APPROX_TOKEN_PATTERN)), content=text
        )

    def visit_image(self, part: Column) -> Column:
        tiles_x, tiles_y = (
            _count_billable_units(part[dim] / self.tile_pixels)
            for dim in ("width", "height")
        )
        return _build_flattened_part(
            "image", tiles_x * tiles_y * self.tile_tokens, uri=part["uri"]
        )

    def visit_audio(self, part: Column) -> Column:
        return _build_flattened_part(
            "audio",
            _count_billable_units(part["seconds"]) * self.second_tokens,
            uri=part["uri"],
        )

    def visit_document(self, part: Column) -> Column:
        return _build_flattened_part(
            "document",
            _count_billable_units(part["pages"]) * self.page_tokens,
            uri=part["uri"],
        )


def _count_billable_units(amount: Column) -> Column:
    rounded_up = ceil(amount.cast("double")).try_cast("int")
    return greatest(rounded_up, lit(1)).cast("long")


def _build_flattened_part(
    kind: str, tokens: Column, content: Column | None = None, uri: Column | None = None
) -> Column:
    return struct(
        lit(kind).alias("kind"),
        lit(content).cast("string").alias("content"),
        lit(uri).cast("string").alias("uri"),
        tokens.cast("long").alias("tokens"),
    )


def format_conversations(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    visitor: PartFlattener = PartFlattener(),
    segment_turns: int = 4096,
) -> DataFrame:
    """Build training strings from ``conv_id``, ``turn``, ``role`` and ``parts``.

    Returns one row per ``conv_id``, with the ``formatted`` string, ``n_tokens`` with attachments
    expanded, the ``loss_mask`` over the trained roles' text as code point ranges, and the ordered
    ``attachments``: ``start``, ``number``, ``kind``, ``uri`` and ``tokens``. A conversation with more
    than ``segment_turns`` messages, regardless of their turn numbers, is split into multiple rows
    ordered by ``segment``, so that it cannot overload a single task.

    A null role, text, part or parts list is treated as empty, and long text is never truncated.
    Null turns sort last. Ties on ``turn`` are broken by role and content within each segment, and
    duplicate rows are kept. Rows with a null ``conv_id`` form one conversation. Other columns are
    ignored.
    """
    segment_window = Window.partitionBy("conv_id", "segment")
    turn_window = segment_window.orderBy(asc_nulls_last("turn"), "role", "parts")
    running_window = segment_window.orderBy("message", "place").rowsBetween(
        Window.unboundedPreceding, 0
    )
    kind, start = col("kind"), col("start")
    is_attachment = kind.isin(*ATTACHMENT_TYPES)

    role = template.escaped(col("role"))
    header = concat(lit(template.turn_start), role, lit(template.role_end))
    flattened_parts = concat(
        array(_build_flattened_part("marker", lit(3), content=header)),
        coalesce(transform("parts", lambda part: visitor.visit(part)), array()),
        array(_build_flattened_part("marker", lit(1), content=lit(template.turn_end))),
    )
    rendered_content = (
        when(is_attachment, format_string(template.placeholder, kind, "number"))
        .when(kind == "text", template.escaped(col("content")))
        .otherwise(col("content"))
    )
    fragments = (
        _assign_segments(
            messages.select(*_MESSAGE_COLUMNS).fillna({"role": ""}), segment_turns
        )
        .withColumn("message", row_number().over(turn_window))
        .select(
            "conv_id",
            "segment",
            "message",
            "role",
            posexplode(flattened_parts).alias("place", "piece"),
        )
        .select("conv_id", "segment", "message", "role", "place", "piece.*")
        .withColumn("number", count_if(is_attachment).over(running_window))
        .withColumn("content", rendered_content)
        .withColumn("stop", F.sum(F.length("content")).over(running_window))
        .withColumn("start", col("stop") - F.length("content"))
    )

    def collect_sorted(condition: Column, *fields: str) -> Column:
        return sort_array(collect_list(when(condition, struct(start, *fields))))

    is_nonempty = start < col("stop")
    is_trained = (
        is_nonempty & (kind == "text") & col("role").isin(*template.trained_roles)
    )
    return fragments.groupBy("conv_id", "segment").agg(
        array_join(collect_sorted(is_nonempty, "content")["content"], "").alias(
            "formatted"
        ),
        F.sum("tokens").alias("n_tokens"),
        collect_sorted(is_trained, "stop").alias("loss_mask"),
        collect_sorted(is_attachment, "number", "kind", "uri", "tokens").alias(
            "attachments"
        ),
    )


def extract_loss_masked_text(
    formatted: Column, loss_mask: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Return the text covered by ``loss_mask``, unescaped and concatenated."""

    def extract_span(code_points: Column, span: Column) -> Column:
        byte_start = 4 * span["start"] + 1
        byte_length = 4 * (span["stop"] - span["start"])
        span_bytes = code_points.substr(byte_start.cast("int"), byte_length.cast("int"))
        # The decoder strips a leading byte order mark, so prepend one to preserve any in the text.
        return template.unescaped(
            decode(concat(lit(codecs.BOM_UTF32_BE), span_bytes), "UTF-32")
        )

    # UTF-32 is fixed-width, so a span can be sliced by offset without scanning the preceding text.
    spans = let_bind(
        encode(formatted, "UTF-32"),
        lambda code_points: transform(
            loss_mask, lambda span: extract_span(code_points, span)
        ),
    )
    return array_join(spans, "")


def _assign_segments(messages: DataFrame, max_messages: int) -> DataFrame:
    """Add a ``segment`` column, which is 0 for conversations of up to ``max_messages`` messages.

    Longer conversations are split by message position, computed from counts per turn and per bucket
    of turns. Rows with the same turn stay together unless there are more than ``max_messages`` of
    them, in which case they are distributed by hash.
    """
    # Wrap the join keys in structs, which compare null fields as equal.
    conv_key = struct("conv_id").alias("key")
    turn_key = struct("conv_id", "turn").alias("key")
    with CheckpointManager(messages.sparkSession) as checkpoint:
        message_counts = messages.groupBy(conv_key).count()
        long_convs = checkpoint.keep(
            message_counts.filter(col("count") > max_messages), "long-conversations"
        )
        if long_convs.isEmpty():
            return messages.withColumn("segment", lit(0).cast("long"))
        short_df, long_df = (
            salted_join(
                messages.select("*", conv_key), long_convs, ["key"], how, long_convs
            )
            for how in ("left_anti", "left_semi")
        )
        turn_bucket = floor(col("turn") / max_messages).alias("stretch")
        turn_counts = checkpoint(
            long_df.groupBy("conv_id", turn_bucket, "turn").count()
        )
        bucket_counts = turn_counts.groupBy("conv_id", "stretch").agg(
            F.sum("count").alias("count")
        )

        def add_offsets(
            counts: DataFrame, offset_col: str, *partition_cols: str, order_by: str
        ) -> DataFrame:
            window = Window.partitionBy(*partition_cols).orderBy(
                asc_nulls_last(order_by)
            )
            offset = (F.sum("count").over(window) - col("count")).alias(offset_col)
            return counts.select(
                "*", offset, struct("conv_id", "stretch").alias("span")
            )

        bucket_offsets = add_offsets(
            bucket_counts, "base", "conv_id", order_by="stretch"
        ).select("span", "base")
        turn_offsets = add_offsets(
            turn_counts, "shift", "conv_id", "stretch", order_by="turn"
        ).join(bucket_offsets, "span")
        first_position = (col("base") + col("shift")).alias("first")
        turn_positions = checkpoint.keep(
            turn_offsets.select(turn_key, first_position, "count"), "turn-places"
        )

    copy_number = explode(sequence(lit(1), "count")).alias("copy")
    numbered_df = (
        long_df.groupBy(*_MESSAGE_COLUMNS)
        .count()
        .select(*_MESSAGE_COLUMNS, turn_key, copy_number)
    )
    hash_offset = pmod(xxhash64("role", "parts", "copy"), col("count"))
    position = col("first") + when(col("count") > max_messages, hash_offset).otherwise(
        0
    )
    positioned_df = salted_join(
        numbered_df, turn_positions, ["key"], "inner", turn_positions
    )
    unsplit_df = short_df.select(*_MESSAGE_COLUMNS, lit(0))
    return positioned_df.select(
        *_MESSAGE_COLUMNS, floor(position / max_messages).alias("segment")
    ).union(unsplit_df)
