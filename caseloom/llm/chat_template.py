"""Render canonical turns as training text with a loss mask, and parse both back, using only DataFrame functions."""

import codecs
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_remove,
    array_repeat,
    coalesce,
    col,
    concat,
    decode,
    encode,
    greatest,
    lit,
    replace,
    sequence,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

ESCAPE = "\\"


@dataclass(frozen=True)
class ChatTemplate:
    """Formats each turn as ``{opening} {role}: {text}{closing}`` followed by a newline.

    Backslashes, opening markers and closing markers are escaped as ``\\0``, ``\\1`` and ``\\2``. In roles,
    colons are also escaped as ``\\3``. This prevents turn injection and makes formatting reversible.
    """

    opening: str = "###"
    closing: str = "</turn>"
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        if (
            not self.opening
            or not self.closing
            or re.search(r"[\\0-3:\s]", self.opening + self.closing)
        ):
            raise ValueError(
                "markers can't be empty, or hold a backslash, a digit up to 3, a colon or white space"
            )
        if self.closing[0] in self.opening + self.closing[1:]:
            raise ValueError(
                "the first character of the closing can't occur elsewhere in the markers"
            )

    def render(self, turns: Column) -> Column:
        """Return each turn's ``head`` (prefix), escaped ``body`` and ``trained`` flag."""

        def render_turn(turn: Column) -> Column:
            head = concat(
                lit(f"{self.opening} "), self._escaped(turn["role"], ":"), lit(": ")
            )
            is_trained = turn["role"].isin(*self.trained_roles)
            return struct(
                head.alias("head"),
                self._escaped(turn["text"]).alias("body"),
                is_trained.alias("trained"),
            )

        return transform(turns, render_turn)

    def read_turns(self, formatted: Column) -> Column:
        """Parse formatted text back into the original turns."""

        def parse_turn(formatted_turn: Column) -> Column:
            parts = split(substr(formatted_turn, lit(len(self.opening) + 2)), ": ", 2)
            return struct(
                self._unescaped(parts[0]).alias("role"),
                self._unescaped(parts[1]).alias("text"),
            )

        return transform(
            array_remove(split(formatted, rf"\Q{self.closing}\E\n"), ""), parse_turn
        )

    def read_trained(self, formatted: Column, loss_mask: Column) -> Column:
        """Return the unescaped text of each span in the loss mask."""

        def extract_spans(utf32_bytes: Column) -> Column:
            def decode_span(span: Column) -> Column:
                span_bytes = substring(
                    utf32_bytes, span["start"] * 4 + 1, span["length"] * 4
                )
                # The decoder strips a leading BOM, so prepend one to preserve any BOM in the text itself.
                return decode(concat(lit(codecs.BOM_UTF32_BE), span_bytes), "UTF-32")

            return transform(loss_mask, decode_span)

        # UTF-32 is fixed-width, so a span can be located without scanning the preceding text.
        return transform(
            transform(array(encode(formatted, "UTF-32")), extract_spans)[0],
            self._unescaped,
        )

    def _escaped(self, text: Column, *extra_tokens: str) -> Column:
        text = coalesce(text, lit(""))
        for code, token in enumerate(
            [ESCAPE, self.opening, self.closing, *extra_tokens]
        ):
            text = replace(text, lit(token), lit(f"{ESCAPE}{code}"))
        return text

    def _unescaped(self, text: Column) -> Column:
        for code, token in reversed(
            list(enumerate([ESCAPE, self.opening, self.closing, ":"]))
        ):
            text = replace(text, lit(f"{ESCAPE}{code}"), lit(token))
        return text


def format_chats(
    chats_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render each row's ``turns`` and return ``conv_id``, the ``formatted`` text and its ``loss_mask``.

    The mask holds a zero-based ``start`` and a ``length``, in code points, for the text of each turn with a
    trained role. Text is never truncated. A null role or text is treated as empty, an empty array of turns
    produces an empty string, and a null array produces nulls. IDs may be null or duplicated. Empty input
    returns an empty result.
    """
    suffix = f"{template.closing}\n"

    def build_span(turn: Column, end: Column) -> Column:
        length = F.length(turn["body"])
        return when(
            turn["trained"],
            struct((end - len(suffix) - length).alias("start"), length.alias("length")),
        )

    formatted_turns = transform(
        "pieces", lambda turn: concat(turn["head"], turn["body"], lit(suffix))
    )
    lengths = transform(
        "pieces",
        lambda turn: F.length(turn["head"]) + F.length(turn["body"]) + len(suffix),
    )
    mask = array_compact(
        zip_with("pieces", _prefix_sums(lengths, F.size("pieces")), build_span)
    )
    rendered_df = chats_df.select(
        "conv_id", template.render(col("turns")).alias("pieces")
    )
    return rendered_df.select(
        "conv_id",
        array_join(formatted_turns, "").alias("formatted"),
        mask.alias("loss_mask"),
    )


def _prefix_sums(values: Column, size: Column) -> Column:
    """Compute prefix sums with a Hillis-Steele scan. Appending one sum at a time would copy the array each time."""

    def add_shifted(sums: Column, step: Column) -> Column:
        offset = F.pow(lit(2), step).cast("int")
        shifted = F.slice(concat(array_repeat(lit(0), offset), sums), 1, size)
        return zip_with(sums, shifted, lambda x, y: x + y)

    return aggregate(
        sequence(lit(0), F.length(F.bin(greatest(size - 1, lit(1)))) - 1),
        values,
        add_shifted,
    )
