"""Format conversations as training transcripts with a loss mask, using only native Spark expressions.

    <s><|start|>user<|text|>first<|turn|>second<|end|>
    <|start|>assistant<|text|>answer<|end|></s>

Consecutive turns with the same role are merged into one message, with a separator so they can be parsed back. Control
tokens inside texts and roles are escaped with a backslash after their first character. All other text is unchanged.

A piece represents consecutive turns as (first role, last role, body, loss spans). Merging pieces yields another piece,
so very long conversations are aggregated in two stages: parts are sorted and merged in parallel, then combined.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    decode,
    encode,
    flatten,
    isnull,
    length,
    lit,
    regexp_replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

from driftwell.llm.frames import prepare_join_side

BEGIN = "<s>"
START = "<|start|>"
TEXT = "<|text|>"
TURN = "<|turn|>"
END = "<|end|>"
FINISH = "</s>"
# Matches what follows "<" or "[" in the control tokens of this template and of common instruction templates.
CONTROL_TOKEN_LOOKAHEAD = r"(?=\\*(?:\||/?s>|/?INST\]|/?SYS>>))"
TURNS_PER_PART = 256
PIECES_PER_FOLD = 256


def escape(text: Column) -> Column:
    """Escape control tokens with a backslash. Already escaped tokens get an additional one."""
    return regexp_replace(text, rf"([<\[]){CONTROL_TOKEN_LOOKAHEAD}", r"$1\\")


def unescape(text: Column) -> Column:
    """Remove the backslashes added by :func:`escape`."""
    return regexp_replace(text, rf"([<\[])\\{CONTROL_TOKEN_LOOKAHEAD}", "$1")


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it for every element of an array."""
    return transform(array(value), func)[0]


def _role_header(role: Column) -> Column:
    return concat(lit(START), role, lit(TEXT))


def _shift_spans(spans: Column, offset: Column) -> Column:
    return transform(
        spans, lambda span: span.withField("start", span["start"] + offset)
    )


def _make_piece(
    first_role: Column, last_role: Column, body: Column, spans: Column
) -> Column:
    return struct(
        first_role.alias("first_role"),
        last_role.alias("last_role"),
        body.alias("body"),
        spans.alias("spans"),
    )


def _merge_pieces(pieces: Column) -> Column:
    """Fold an ordered array of pieces into one, merging adjacent same-role turns and tracking each piece's offset."""

    def make_state(
        role: Column, end: Column, separators: Column, starts: Column
    ) -> Column:
        return struct(
            role.alias("role"),
            end.alias("end"),
            separators.alias("marks"),
            starts.alias("starts"),
        )

    def append_piece(acc: Column, piece: Column) -> Column:
        separator = (
            when(acc["role"].isNull(), "")
            .when(acc["role"] == piece["first_role"], TURN)
            .otherwise(concat(lit(END + "\n"), _role_header(piece["first_role"])))
        )
        start = acc["end"] + length(separator)
        separators = array_append(acc["marks"], separator)
        starts = array_append(acc["starts"], start)
        return make_state(
            piece["last_role"], start + length(piece["body"]), separators, starts
        )

    def concatenate(acc: Column) -> Column:
        body = array_join(
            zip_with(
                acc["marks"],
                pieces["body"],
                lambda separator, text: concat(separator, text),
            ),
            "",
        )
        spans = flatten(zip_with(pieces["spans"], acc["starts"], _shift_spans))
        return _make_piece(pieces[0]["first_role"], acc["role"], body, spans)

    initial_values = (
        lit(None).cast("string"),
        lit(0),
        array().cast("array<string>"),
        array().cast("array<int>"),
    )
    return aggregate(pieces, make_state(*initial_values), append_piece, concatenate)


def _merge_pieces_in_chunks(pieces: Column) -> Column:
    """Apply :func:`_merge_pieces` to fixed-size chunks, then merge the results.

    The fold copies its arrays at every step, and duplicate turn numbers can make a part arbitrarily large.
    """
    starts = sequence(lit(1), size(pieces), lit(PIECES_PER_FOLD))
    return _let(
        transform(
            starts,
            lambda start: _let(F.slice(pieces, start, PIECES_PER_FOLD), _merge_pieces),
        ),
        _merge_pieces,
    )


def _merge_pieces_by_group(
    pieces: DataFrame, group_cols: list[str], order_col: str
) -> DataFrame:
    """Merge each group's pieces, ordered by ``order_col`` with nulls last, then by role and text."""
    sorted_pieces = sort_array(
        collect_list(struct(isnull(order_col), order_col, "piece"))
    )
    grouped = pieces.groupBy(group_cols).agg(sorted_pieces["piece"].alias("pieces"))
    return grouped.select(
        *group_cols, _let(col("pieces"), _merge_pieces_in_chunks).alias("piece")
    )


def format_conversations(
    turns: DataFrame,
    trained_role: str = "assistant",
    turns_per_part: int = TURNS_PER_PART,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per conversation: its id, ``formatted`` transcript and ``loss_spans`` over ``trained_role`` texts.

    Each span has a 0-based ``start`` and a ``length`` in code points. Null texts and roles are treated as empty, and
    null ids are grouped into one conversation. Turns are ordered by turn number (nulls last), then role, then text.
    Duplicate rows are kept, other columns are ignored, and empty input returns no rows. ``turns_per_part`` is the range
    of turn numbers sorted in one group and does not affect the result.
    """
    escaped = turns.select(
        struct(col(id_col).alias("id")).alias("conversation"),
        col(turn_col).alias("turn"),
        call_function("div", col(turn_col).cast("long"), lit(turns_per_part)).alias(
            "part"
        ),
        col(role_col).eqNullSafe(trained_role).alias("trained"),
        escape(coalesce(role_col, lit(""))).alias("role"),
        escape(coalesce(text_col, lit(""))).alias("text"),
    )
    full_span = array(struct(lit(0).alias("start"), length("text").alias("length")))
    turn_piece = _make_piece(
        col("role"),
        col("role"),
        col("text"),
        F.slice(full_span, 1, col("trained").cast("int")),
    )
    parts = _merge_pieces_by_group(
        escaped.withColumn("piece", turn_piece), ["conversation", "part"], "turn"
    )

    # Only conversations with turns beyond the first part need a second shuffle.
    multipart_keys = prepare_join_side(
        escaped.filter("part IS DISTINCT FROM 0").select("conversation").distinct()
    )
    conversations = _merge_pieces_by_group(
        parts.join(multipart_keys, "conversation", "left_semi"),
        ["conversation"],
        "part",
    ).unionByName(parts.join(multipart_keys, "conversation", "left_anti").drop("part"))

    def build_transcript(piece: Column) -> Column:
        prefix = concat(lit(BEGIN), _role_header(piece["first_role"]))
        formatted = concat(prefix, piece["body"], lit(END + FINISH))
        return struct(
            formatted.alias("formatted"),
            _shift_spans(piece["spans"], length(prefix)).alias("loss_spans"),
        )

    transcripts = conversations.select(
        col("conversation.id").alias("id"),
        build_transcript(col("piece")).alias("result"),
    )
    return transcripts.select(col("id").alias(id_col), "result.*")


def parse_turns(formatted: Column) -> Column:
    """Parse a transcript back into its original turns, as an array of (role, text) structs."""

    def split_literal(text: Column, separator: str) -> Column:
        return split(text, rf"\Q{separator}\E")

    def parse_message(message: Column) -> Column:
        role = unescape(message[0]).alias("role")
        return transform(
            split_literal(message[1], TURN),
            lambda text: struct(role, unescape(text).alias("text")),
        )

    body = substring(
        formatted,
        len(BEGIN + START) + 1,
        length(formatted) - len(BEGIN + START + END + FINISH),
    )
    messages = split_literal(body, END + "\n" + START)
    return flatten(
        transform(
            messages, lambda message: _let(split_literal(message, TEXT), parse_message)
        )
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the text covered by the loss spans, unescaped and concatenated without separators."""

    # UTF-32 uses four bytes per code point, so spans can be sliced by byte offset. Each slice includes the preceding
    # character because the decoder would strip a leading U+FEFF as a byte order mark.
    def extract_span(utf32: Column, span: Column) -> Column:
        text = decode(
            substring(utf32, 4 * span["start"] - 3, 4 * span["length"] + 4), "UTF-32"
        )
        return unescape(substr(text, lit(2)))

    texts = _let(
        encode(formatted, "UTF-32"),
        lambda utf32: transform(loss_spans, lambda span: extract_span(utf32, span)),
    )
    return array_join(texts, "")


def audit_transcripts(transcripts: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Compute sizes and checksums of the turns and loss text parsed back from the transcripts.

    These match the source rows if and only if formatting was lossless and escaped every control token.
    """
    formatted = col("formatted")
    parsed = transcripts.select(
        col(id_col).alias("id"),
        parse_turns(formatted).alias("turns"),
        extract_loss_text(formatted, col("loss_spans")).alias("loss_text"),
        length(formatted).cast("long").alias("formatted_chars"),
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return parsed.select(
        col("id").alias(id_col),
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("loss_text").cast("long").alias("loss_chars"),
        sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars",
    )
