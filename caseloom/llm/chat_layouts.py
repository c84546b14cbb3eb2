"""Normalize JSON chat records with different layouts into canonical turns using only DataFrame functions.

A record's fingerprint is a hash of its nested field paths, restricted to those declared by any layout.
The fingerprint selects the layout whose declarative mapping builds the turns, so one table can mix layouts.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from hashlib import sha256
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_intersect,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    left,
    length,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    schema_of_variant,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

# Matches field names and nesting delimiters in a schema such as OBJECT<messages: ARRAY<OBJECT<role: STRING>>>.
SCHEMA_TOKEN = r"`[^`]*+(?:``[^`]*+)*+`: |[^<>,:` ]++: |OBJECT<|ARRAY<|>"


@dataclass(frozen=True)
class TurnSpec:
    """Maps top-level fields, joined by a blank line, to one turn. An ``optional`` turn is omitted when empty."""

    role: str
    fields: tuple[str, ...]
    optional: bool = False

    def paths(self) -> dict[str, bool]:
        """Map each source field path to whether it is required."""
        return {
            field: index == 0 and not self.optional
            for index, field in enumerate(self.fields)
        }

    def turns(self, record: Column) -> Column:
        """Return an array containing this turn, or an empty array if it is omitted."""
        text = concat_ws(
            "\n\n",
            *(
                nullif(_get_string_field(record, field), lit(""))
                for field in self.fields
            ),
        )
        turns = array(_build_turn(lit(self.role), text))
        return (
            F.filter(turns, lambda turn: turn["text"] != "") if self.optional else turns
        )


@dataclass(frozen=True)
class TurnListSpec:
    """Maps each array element to a turn. ``part`` names the text field when the content is an array of parts."""

    field: str
    role: str
    text: str
    part: str | None = None
    renamed_roles: tuple[tuple[str, str], ...] = ()

    def paths(self) -> dict[str, bool]:
        """Return the source field paths, all marked as required."""
        element_paths = [
            self.role,
            self.text,
            *([f"{self.text}[].{self.part}"] if self.part else []),
        ]
        return {f"{self.field}[].{path}": True for path in element_paths}

    def turns(self, record: Column) -> Column:
        """Return an array with one turn per source element."""
        return transform(_get_array_field(record, self.field), self._element)

    def _element(self, element: Column) -> Column:
        role = _get_string_field(element, self.role)
        text = _get_string_field(element, self.text)
        if self.part:
            text = array_join(
                transform(
                    _get_array_field(element, self.text),
                    lambda part: _get_string_field(part, self.part),
                ),
                "",
            )
        return _build_turn(
            coalesce(
                *(
                    when(role == alias, canonical)
                    for alias, canonical in self.renamed_roles
                ),
                role,
            ),
            text,
        )


@dataclass(frozen=True)
class ChatLayout:
    """A named mapping from records to turns. ``ignored`` lists paths from other layouts that may also be present."""

    name: str
    parts: tuple[TurnSpec | TurnListSpec, ...]
    ignored: tuple[str, ...] = ()

    def paths(self) -> dict[str, bool]:
        """Map each declared field path to whether it is required."""
        return dict.fromkeys(self.ignored, False) | {
            k: v for part in self.parts for k, v in part.paths().items()
        }

    def fingerprints(self) -> Iterator[str]:
        """Yield a fingerprint for the required paths combined with each subset of the optional paths."""
        required, optional = (
            [path for path, is_required in self.paths().items() if is_required == flag]
            for flag in (1, 0)
        )
        for subset_size in range(len(optional) + 1):
            for subset in combinations(optional, subset_size):
                yield sha256(
                    "\n".join(sorted([*required, *subset])).encode()
                ).hexdigest()


SYSTEM_TURN = TurnSpec("system", ("system",), optional=True)
ROLE_ALIASES = (
    ("human", "user"),
    ("gpt", "assistant"),
    ("bot", "assistant"),
    ("model", "assistant"),
)
LAYOUTS = (
    ChatLayout(
        "messages",
        (SYSTEM_TURN, TurnListSpec("messages", "role", "content")),
        ignored=("prompt",),
    ),
    ChatLayout(
        "message_parts",
        (SYSTEM_TURN, TurnListSpec("messages", "role", "content", part="text")),
    ),
    ChatLayout(
        "speakers",
        (
            SYSTEM_TURN,
            TurnListSpec("conversations", "from", "value", renamed_roles=ROLE_ALIASES),
        ),
    ),
    ChatLayout(
        "instruction",
        (
            SYSTEM_TURN,
            TurnSpec("user", ("instruction", "input")),
            TurnSpec("assistant", ("output",)),
        ),
    ),
    ChatLayout(
        "instruction_context",
        (
            SYSTEM_TURN,
            TurnSpec("user", ("instruction", "context")),
            TurnSpec("assistant", ("response",)),
        ),
    ),
    ChatLayout(
        "prompt_completion",
        (
            SYSTEM_TURN,
            TurnSpec("user", ("prompt",)),
            TurnSpec("assistant", ("completion",)),
        ),
    ),
    ChatLayout(
        "prompt_response",
        (
            SYSTEM_TURN,
            TurnSpec("user", ("prompt",)),
            TurnSpec("assistant", ("response",)),
        ),
    ),
    ChatLayout(
        "question_answer",
        (
            SYSTEM_TURN,
            TurnSpec("user", ("question", "context")),
            TurnSpec("assistant", ("answer",)),
        ),
    ),
)


def normalize_chat_records(
    records_df: DataFrame, layouts: Sequence[ChatLayout] = LAYOUTS
) -> DataFrame:
    """Return ``conv_id``, ``paths``, ``fingerprint``, ``layout`` and ``turns`` for each input row.

    The input has ``conv_id`` and a JSON ``record``. Each turn has ``role`` and ``text`` of any length, with
    nulls replaced by empty strings. Fields not declared by any layout are ignored. If several layouts
    match, the first is used. Null, malformed or unrecognized records get a null ``layout`` and ``turns``;
    group them by ``paths`` to identify missing layouts. IDs may be null or duplicated. Empty input returns
    an empty result.
    """
    known_paths = array(
        *map(lit, sorted({path for layout in layouts for path in layout.paths()}))
    )
    fingerprint = sha2(
        array_join(sort_array(array_intersect("paths", known_paths)), "\n"), 256
    )
    parsed_df = records_df.select(
        "conv_id", try_parse_json(col("record").cast("string")).alias("record")
    )
    fingerprinted_df = parsed_df.withColumn(
        "paths", extract_field_paths(col("record"))
    ).withColumn("fingerprint", fingerprint)

    layout_cases = (
        when(col("fingerprint").isin(*layout.fingerprints()), layout.name)
        for layout in layouts
    )
    turn_cases = (
        when(
            col("layout") == layout.name,
            concat(*(part.turns(col("record")) for part in layout.parts)),
        )
        for layout in layouts
    )
    return (
        fingerprinted_df.withColumn("layout", coalesce(*layout_cases))
        .withColumn("turns", coalesce(*turn_cases))
        .drop("record")
    )


def extract_field_paths(record: Column) -> Column:
    """Return all field paths of a variant at any depth, such as ``messages`` and ``messages[].role``."""

    def build_state(prefixes: Column, current: Column, paths: Column) -> Column:
        return struct(
            prefixes.alias("prefixes"), current.alias("current"), paths.alias("paths")
        )

    def consume_token(state: Column, token: Column) -> Column:
        prefixes = state["prefixes"]
        current = state["current"]
        paths = state["paths"]
        field_path = concat(
            element_at(prefixes, -1), lit("."), left(token, length(token) - 2)
        )
        element_path = concat(current, lit("[]"))
        return (
            when(
                token == "OBJECT<",
                build_state(array_append(prefixes, current), current, paths),
            )
            .when(
                token == "ARRAY<",
                build_state(array_append(prefixes, element_path), element_path, paths),
            )
            .when(
                token == ">",
                build_state(F.slice(prefixes, 1, size(prefixes) - 1), current, paths),
            )
            .otherwise(
                build_state(
                    prefixes,
                    field_path,
                    array_append(paths, regexp_replace(field_path, r"^\.", "")),
                )
            )
        )

    tokens = regexp_extract_all(schema_of_variant(record), lit(SCHEMA_TOKEN), 0)
    empty_array = array().cast("array<string>")
    return aggregate(
        tokens,
        build_state(empty_array, lit(""), empty_array),
        consume_token,
        lambda state: state["paths"],
    )


def collect_messages(turns_df: DataFrame) -> DataFrame:
    """Aggregate rows of ``turn``, ``role`` and ``text`` into ``messages`` (role, content) per ``conv_id``.

    Messages are ordered by ``turn`` (nulls last), then role and text; duplicate rows are kept. A null role
    or text becomes an empty string, and rows with a null ID form one conversation. Each conversation is
    collected into a single value, like its formatted text, so it must fit in one task's memory.
    """
    role, text = (
        coalesce(col(name).cast("string"), lit("")) for name in ("role", "text")
    )
    message = struct(role.alias("role"), text.alias("content")).alias("message")
    sorted_turns = sort_array(
        collect_list(struct(col("turn").isNull(), "turn", message))
    )
    return turns_df.groupBy("conv_id").agg(sorted_turns["message"].alias("messages"))


def _build_turn(role: Column, text: Column) -> Column:
    return struct(
        coalesce(role, lit("")).alias("role"), coalesce(text, lit("")).alias("text")
    )


def _get_string_field(record: Column, field: str) -> Column:
    return try_variant_get(record, f"$.{field}", "string")


def _get_array_field(record: Column, field: str) -> Column:
    return try_variant_get(record, f"$.{field}", "array<variant>")
