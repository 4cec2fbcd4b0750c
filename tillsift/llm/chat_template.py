"""Render canonical turns as training text with a loss mask, and parse both back."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import permutations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_size,
    coalesce,
    concat,
    decode,
    encode,
    get,
    lit,
    log2,
    replace,
    sequence,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
    zip_with,
)

from tillsift.llm.chat_layouts import LAYOUTS, ChatLayout, normalize_turns

ESCAPE = "&"


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders a turn as ``turn_start``, role, ``role_end``, text and ``turn_end``.

    Inside roles and texts, these delimiters and the tokenizer's other ``reserved`` tokens are
    replaced with numbered escape sequences such as ``&3;``, so that content cannot inject a turn.
    """

    turn_start: str = "<s>"
    role_end: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: Sequence[str] = ("[INST]", "[/INST]")
    trained_role: str = "assistant"

    def __post_init__(self):
        tokens = [token for token, _ in self._escapes()[1:]]
        if any(re.search(f"[{ESCAPE};]|^[0-9]*$", token) for token in tokens):
            raise ValueError("A control string must not look like part of an escape.")
        overlapping = (
            other.startswith(token[offset:])
            for token, other in product(tokens, tokens)
            for offset in range(1, len(token))
        )
        if any(overlapping) or any(
            token in other for token, other in permutations(tokens, 2)
        ):
            raise ValueError("Control strings must not be able to overlap.")

    def format(self, conversations: DataFrame) -> DataFrame:
        """Render each row's ``turns``, adding ``formatted`` and ``loss_mask`` columns.

        The mask lists the zero-based ``start`` and the ``length``, in code points, of each text
        from ``trained_role``. Empty ``turns`` give an empty text and mask; null ``turns`` give nulls.
        """

        def render_turn(turn: Column) -> Column:
            header = concat(
                lit(self.turn_start), self.escape(turn.role), lit(self.role_end)
            )
            return struct(
                concat(header, self.escape(turn.text), lit(self.turn_end)).alias(
                    "whole"
                ),
                F.length(header).alias("head_length"),
                (turn.role == self.trained_role).alias("is_trained"),
            )

        def get_loss_span(turn: Column, end: Column) -> Column:
            start = end - F.length(turn.whole) + turn.head_length
            length = end - len(self.turn_end) - start
            return when(
                turn.is_trained, struct(start.alias("start"), length.alias("length"))
            )

        end_offsets = _prefix_sums(
            transform("formatted.whole", lambda text: F.length(text))
        )
        return conversations.withColumn(
            "formatted", transform("turns", render_turn)
        ).withColumns(
            {
                "loss_mask": array_compact(
                    zip_with("formatted", end_offsets, get_loss_span)
                ),
                "formatted": array_join("formatted.whole", ""),
            }
        )

    def read_turns(self, formatted: Column) -> Column:
        """Parse formatted text back into its turns."""

        def parse_turn(segment: Column) -> Column:
            header, text = (
                substring_index(segment, self.role_end, count) for count in (1, -1)
            )
            role = substr(header, lit(len(self.turn_start) + 1))
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        segments = split(formatted, re.escape(self.turn_end))
        return transform(F.filter(segments, lambda segment: segment != ""), parse_turn)

    def read_masked(self, formatted: Column, loss_mask: Column) -> Column:
        """Return the unescaped text of each span in the loss mask."""

        # UTF-32 is fixed-width, so a span can be located without scanning from the start. Decode it
        # with the preceding code point, or a leading byte order mark would be dropped.
        def decode_span(utf32: Column, span: Column) -> Column:
            span_bytes = substr(
                utf32, 4 * (span.start - 1) + 1, 4 * (span["length"] + 1)
            )
            return self.unescape(substr(decode(span_bytes, "UTF-32"), lit(2)))

        encoded = array(encode(formatted, "UTF-32"))
        return transform(
            encoded, lambda utf32: transform(loss_mask, lambda s: decode_span(utf32, s))
        )[0]

    def escape(self, text: Column) -> Column:
        """The text without any control string."""
        for token, escaped in self._escapes():
            text = replace(text, lit(token), lit(escaped))
        return text

    def unescape(self, text: Column) -> Column:
        """Restore the special tokens replaced by :meth:`escape`."""
        for token, escaped in reversed(self._escapes()):
            text = replace(text, lit(escaped), lit(token))
        return text

    def _escapes(self) -> list[tuple[str, str]]:
        tokens = (ESCAPE, self.turn_start, self.role_end, self.turn_end, *self.reserved)
        return [(token, f"{ESCAPE}{index};") for index, token in enumerate(tokens)]


def _prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums by recursive doubling, since repeated array appends take quadratic time."""

    def add_shifted(acc: Column, step: Column) -> Column:
        offset = F.pow(2, step).cast("int")
        return transform(acc, lambda x, i: x + coalesce(get(acc, i - offset), lit(0)))

    steps = sequence(lit(0), log2(array_size(numbers) + 1).cast("int"))
    return aggregate(steps, numbers, add_shifted)


def format_chats(
    records: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    layouts: Sequence[ChatLayout] = LAYOUTS,
) -> DataFrame:
    """Apply :func:`normalize_turns`, then :meth:`ChatTemplate.format`, keeping columns from both."""
    return template.format(normalize_turns(records, layouts))
