"""Normalize prompt, instruction and message records of mixed layouts into canonical turns.

Each JSON record is fingerprinted by a hash of its nested field paths, and the fingerprint selects
the declarative mapping that parses it. Paths not used by any mapping are excluded from the hash, so
ids and other metadata do not affect matching. Supporting a new layout only requires a new mapping.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_intersect,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    floor,
    isnull,
    lit,
    map_entries,
    nullif,
    octet_length,
    sort_array,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from tillsift.llm.corpus import text_or_empty
from tillsift.operators.running import sum_before, with_running_aggregates
from tillsift.operators.skew import find_hot_keys

TURNS_TYPE = "array<struct<role: string, text: string>>"

# Each conversation part holds the turns that start within its PART_BYTES range. A turn's size is
# its role and text plus TURN_BYTES for delimiters, so empty turns also count toward the limit.
PART_BYTES, TURN_BYTES = 1 << 17, 32


@dataclass(frozen=True)
class FixedTurn:
    """A turn with a fixed role. Its text is the values at ``paths``, joined by blank lines."""

    role: str
    paths: Sequence[str]

    def read(self, record: Column, optional: Sequence[str]) -> Column:
        """Return the turn as an array, which is empty if its paths are optional and hold no text."""
        values = (nullif(_extract_text(record, path), lit("")) for path in self.paths)
        turns = array(_turn_struct(lit(self.role), concat_ws("\n\n", *values)))
        is_optional = set(self.paths) <= set(optional)
        return F.filter(turns, lambda turn: turn.text != "") if is_optional else turns


@dataclass(frozen=True)
class TurnList:
    """An array of turns at ``path``, with its role and text field names and any role aliases."""

    path: str
    role: str
    text: str
    spellings: Mapping[str, str] = field(default_factory=dict)

    @property
    def paths(self) -> list[str]:
        """The dotted paths of the role and text fields."""
        return [f"{self.path}.{self.role}", f"{self.path}.{self.text}"]

    def read(self, record: Column, optional: Sequence[str]) -> Column:
        """Return the turns in order, with role aliases resolved."""

        def parse_turn(message: Column) -> Column:
            raw_role = role = _extract_text(message, self.role)
            for alias, canonical in self.spellings.items():
                role = when(raw_role == alias, canonical).otherwise(role)
            return _turn_struct(role, _extract_text(message, self.text))

        messages = try_variant_get(record, f"$.{self.path}", "array<variant>")
        turns = transform(messages, parse_turn)
        is_optional = set(self.paths) <= set(optional)
        return coalesce(turns, array().cast(TURNS_TYPE)) if is_optional else turns


@dataclass(frozen=True)
class ChatLayout:
    """A mapping from record fields to turns. All paths are required unless in ``optional``."""

    name: str
    parts: Sequence[FixedTurn | TurnList]
    optional: Sequence[str] = ()

    def shapes(self) -> set[frozenset[str]]:
        """Return every set of field paths, including parent paths, that matches this layout."""
        required = {path for part in self.parts for path in part.paths} - set(
            self.optional
        )
        sizes = range(len(self.optional) + 1)
        optional_subsets = (
            subset for size in sizes for subset in combinations(self.optional, size)
        )
        return {_with_parent_paths([*required, *subset]) for subset in optional_subsets}


def _with_parent_paths(paths: Sequence[str]) -> frozenset[str]:
    return frozenset(
        path.rsplit(".", levels)[0]
        for path in paths
        for levels in range(path.count(".") + 1)
    )


def _prompt_response_layout(
    name: str, prompt_paths: Sequence[str], response_path: str, *optional: str
) -> ChatLayout:
    parts = (
        SYSTEM_TURN,
        FixedTurn("user", prompt_paths),
        FixedTurn("assistant", [response_path]),
    )
    return ChatLayout(name, parts, ("system", *optional))


SYSTEM_TURN = FixedTurn("system", ["system"])
ROLE_ALIASES = {"human": "user", "gpt": "assistant", "bot": "assistant"}

# Common layouts in public fine-tuning datasets.
LAYOUTS = (
    ChatLayout(
        "messages",
        (SYSTEM_TURN, TurnList("messages", "role", "content")),
        ("system", "prompt", "messages.content"),
    ),
    ChatLayout(
        "speakers",
        (SYSTEM_TURN, TurnList("messages", "from", "value", ROLE_ALIASES)),
        ("system",),
    ),
    ChatLayout(
        "dialogue",
        (SYSTEM_TURN, TurnList("conversations", "from", "value", ROLE_ALIASES)),
        ("system",),
    ),
    _prompt_response_layout("instruction", ["instruction", "input"], "output", "input"),
    _prompt_response_layout(
        "instruction_response", ["instruction", "context"], "response", "context"
    ),
    _prompt_response_layout("completion", ["prompt"], "completion"),
    _prompt_response_layout("response", ["prompt"], "response"),
    _prompt_response_layout("question", ["question"], "answer"),
    _prompt_response_layout("logged_call", ["request.prompt"], "response.text"),
)


def normalize_turns(
    records: DataFrame, layouts: Sequence[ChatLayout] = LAYOUTS
) -> DataFrame:
    """Parse each JSON ``record`` and add ``fingerprint``, ``layout`` and ``turns`` columns.

    Each turn has a ``role`` and a ``text``, with nulls replaced by empty strings. Null, malformed
    and unrecognized records are kept with null layout and turns; counting them by fingerprint shows
    which mappings are missing. Long records are not truncated, but Spark's JSON parser treats one
    with a string of over 20 million characters as malformed. Duplicate rows are preserved, and
    empty input returns no rows. Other columns pass through unless an output column has the same
    name.
    """
    path_sets = [path_set for layout in layouts for path_set in layout.shapes()]
    if len(set(path_sets)) < len(path_sets):
        raise ValueError("Two layouts accept records with the same paths.")
    known_paths = sorted(frozenset().union(*path_sets))
    # Hold the parsed record in the output column to avoid a name collision with other columns.
    parsed = col("turns")
    paths = _field_paths(parsed, lit(""), max(path.count(".") for path in known_paths))

    layout_name, turns = lit(None), lit(None)
    for layout in layouts:
        fingerprints = [
            _fingerprint(lit(sorted(path_set))) for path_set in layout.shapes()
        ]
        layout_name = when(
            col("fingerprint").isin(fingerprints), layout.name
        ).otherwise(layout_name)
        layout_turns = concat(
            *(part.read(parsed, layout.optional) for part in layout.parts)
        )
        turns = when(col("layout") == layout.name, layout_turns).otherwise(turns)
    variant = when(col("record").rlike(r"^\s*\{"), try_parse_json("record"))
    return (
        records.withColumn("turns", variant)
        .withColumn(
            "fingerprint", _fingerprint(array_intersect(lit(known_paths), paths))
        )
        .withColumn("layout", layout_name)
        .withColumn("turns", turns)
    )


def _fingerprint(paths: Column) -> Column:
    return xxhash64(sort_array(paths))


def _field_paths(value: Column, prefix: Column, depth: int) -> Column:
    """Return a variant's dotted paths, recursing ``depth`` levels. Arrays yield their items' paths."""
    items = coalesce(value.try_cast("array<variant>"), array(value))
    objects = transform(
        items, lambda item: map_entries(item.try_cast("map<string, variant>"))
    )

    def get_entry_paths(entry: Column) -> Column:
        path = concat(prefix, entry.key)
        if not depth:
            return array(path)
        child_paths = _field_paths(entry.value, concat(path, lit(".")), depth - 1)
        return array_append(child_paths, path)

    return flatten(transform(flatten(array_compact(objects)), get_entry_paths))


def _extract_text(value: Column, path: str) -> Column:
    return try_variant_get(value, f"$.{path}", "string")


def _turn_struct(role: Column, text: Column) -> Column:
    empty = lit("")
    return struct(
        coalesce(role, empty).alias("role"), coalesce(text, empty).alias("text")
    )


def group_messages(df: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """Aggregate one row per turn into a ``messages`` array per ``conv_id`` and ``part``.

    Conversations are split at turn boundaries about every ``part_bytes``, so most have only part 0,
    while a heavily skewed one is spread over many tasks. A long text is never split, and the part
    numbers it spans are skipped. Use ``to_json(struct("messages"))`` to convert a part to a record.
    Concatenating the formatted parts in ``part`` order gives the formatted conversation.

    Messages are ordered by ``turn``, nulls last, then by role and text; duplicates are preserved.
    Null roles and texts are treated as empty, and rows with a null id form one conversation. Empty
    input returns no rows, and other columns are ignored.
    """
    role = coalesce("role", lit("")).alias("role")
    turns = df.select("conv_id", "turn", role, text_or_empty().alias("content"))
    turn_size = octet_length("role").cast("long") + octet_length("content") + TURN_BYTES
    order_by = [isnull("turn"), "turn", "role", "content"]
    hot_keys = find_hot_keys(turns, "conv_id")
    with_offsets = with_running_aggregates(
        turns, "conv_id", order_by, hot_keys, start=sum_before(turn_size)
    )
    part = floor(col("start") / part_bytes).alias("part")
    messages = collect_list(struct("start", struct("role", "content").alias("message")))
    return with_offsets.groupBy("conv_id", part).agg(
        sort_array(messages).message.alias("messages")
    )
