"""Format conversations as training text that round-trips exactly, using only Spark SQL.

Each turn is rendered, parsed back and compared with its source, at increasing escape levels until
the two match. Most messages are therefore left unchanged, and no message can inject a turn.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.chat_template import ESCAPE_LEVELS, INSTRUCT, ChatTemplate, bind_once
from tillbook.operators.joins import semi_join, lacking
from tillbook.operators.ordered import number_rows
from tillbook.session import materialize

_SPANS_TYPE = (
    "array<struct<start: long, length: long, byte_start: long, byte_length: long>>"
)


def format_conversations(
    conversations_df: DataFrame,
    template: ChatTemplate = INSTRUCT,
    loss_role: str = "assistant",
    turns_per_part: int = 256,
) -> DataFrame:
    """Build one training text per conversation from (conv_id, turn, role, text) rows.

    A null role or text is treated as empty, and texts are never truncated. Null turn numbers sort
    last, ties are broken by role and then text, and duplicate rows are kept as separate turns. Rows
    with a null ``conv_id`` form one conversation. Empty input gives empty output.

    Conversations with more than ``turns_per_part`` turns are split into parts that are rendered,
    sorted and validated in parallel, and only the resulting texts are concatenated. Use
    ``format_parts`` if a single text per conversation would be too large.

    Returns:
        ``conv_id``, ``text``, ``loss_spans`` (zero-based spans of the ``loss_role`` messages, in
        code points and in bytes), ``n_escaped`` (the number of escaped turns) and ``round_trip``
        (whether the assembled turns parse back to their source; always true for a valid template).
    """
    short_df, long_df = _partition_turns(conversations_df, turns_per_part)
    single_part_df, multi_part_df = (
        _render_parts(df, template, loss_role) for df in (short_df, long_df)
    )

    piece = F.struct("part", "text", "loss_spans")
    grouped_df = multi_part_df.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(piece)).alias("pieces"),
        F.sum("n_escaped").alias("n_escaped"),
        F.every("round_trip").alias("round_trip"),
    )
    return _prepend_bos(
        single_part_df.drop("part").unionByName(_concat_pieces(grouped_df)), template
    )


def format_parts(
    conversations_df: DataFrame,
    template: ChatTemplate = INSTRUCT,
    loss_role: str = "assistant",
    turns_per_part: int = 256,
) -> DataFrame:
    """Like ``format_conversations``, but with one row per ``part`` of ``turns_per_part`` turns."""
    parts_df = _render_parts(
        DataFrame.unionByName(*_partition_turns(conversations_df, turns_per_part)),
        template,
        loss_role,
    )
    return _prepend_bos(parts_df, template)


def extract_loss_text(
    text: Column, loss_spans: Column, template: ChatTemplate = INSTRUCT
) -> Column:
    """Extract, unescape and concatenate the text covered by ``loss_spans``."""

    def concat_messages(text_bytes: Column) -> Column:
        def extract_message(span: Column) -> Column:
            start = span["byte_start"].cast("int") + 1
            length = span["byte_length"].cast("int")
            return template.unescape(F.substr(text_bytes, start, length).cast("string"))

        return F.array_join(F.transform(loss_spans, extract_message), "")

    return bind_once(text.cast("binary"), concat_messages)


def _partition_turns(
    conversations_df: DataFrame, turns_per_part: int
) -> tuple[DataFrame, DataFrame]:
    """Assign each turn a ``part`` and return single-part and multi-part conversations separately.

    Parts are assigned by rank because turn numbers may be null, duplicated or sparse.
    """
    turns_df = conversations_df.selectExpr(
        "struct(conv_id) AS conversation",
        "turn",
        "make_valid_utf8(coalesce(role, '')) AS role",
        "make_valid_utf8(coalesce(text, '')) AS text",
    )
    long_ids_df = materialize(
        turns_df.groupBy("conversation").count().where(F.col("count") > turns_per_part)
    )
    sort_keys = [F.asc_nulls_last("turn"), "role", "text"]
    ranked_df = number_rows(
        semi_join(turns_df, long_ids_df, "conversation"),
        sort_keys,
        "rank",
        per=["conversation"],
    )
    return (
        lacking(turns_df, long_ids_df, "conversation").withColumn(
            "part", F.lit(0).cast("long")
        ),
        ranked_df.withColumn("part", F.expr(f"(rank - 1) DIV {turns_per_part}")).drop(
            "rank"
        ),
    )


def _escape_turn(template: ChatTemplate) -> Column:
    """Render a turn at the lowest escape level that round-trips."""
    role, text = F.col("role"), F.col("text")
    rendered = F.raise_error("the template cannot mark a turn unambiguously")
    for level in reversed(ESCAPE_LEVELS):
        turn = template.render(role, text, level)
        parsed = bind_once(
            F.concat(turn.opener, turn.content, turn.closer), template.parse_turns
        )
        is_identical = parsed == F.array(F.struct(role, text))
        rendered = F.when(
            is_identical, turn.withField("level", F.lit(level))
        ).otherwise(rendered)
    return rendered


def _render_parts(
    turns_df: DataFrame, template: ChatTemplate, loss_role: str
) -> DataFrame:
    opener = F.col("rendered.opener")
    content = F.col("rendered.content")
    span = F.struct(
        *map(F.length, (opener, content)), *map(F.octet_length, (opener, content))
    )
    spans = F.slice(F.array(span), 1, (F.col("role") == loss_role).cast("int")).cast(
        _SPANS_TYPE
    )
    # Shuffle the rendered content alongside its source only if the turn needed escaping.
    escaped_content = F.when(F.col("rendered.level") > 0, content)
    turn_struct = F.struct(
        F.isnull("turn"),
        "turn",
        "role",
        F.col("text").alias("source"),
        F.col("rendered").withField("content", escaped_content).alias("marks"),
        spans.alias("loss_spans"),
    )
    grouped_df = (
        turns_df.withColumn("rendered", _escape_turn(template))
        .groupBy("conversation", "part")
        .agg(
            F.sort_array(F.collect_list(turn_struct)).alias("turns"),
            F.count_if(F.col("rendered.level") > 0).alias("n_escaped"),
        )
    )

    def assemble_turn(turn: Column) -> Column:
        rendered = turn["marks"]
        text = F.concat(
            rendered.opener, F.coalesce(rendered.content, turn.source), rendered.closer
        )
        return F.struct(text.alias("text"), turn.loss_spans.alias("loss_spans"))

    source_turns = F.expr(
        "transform(turns, turn -> struct(turn.role AS role, turn.source AS text))"
    )
    return _concat_pieces(
        grouped_df.withColumn("pieces", F.transform("turns", assemble_turn))
    ).select(
        "conversation.conv_id",
        "part",
        "text",
        "loss_spans",
        "n_escaped",
        template.parse_turns(F.col("text"))
        .eqNullSafe(source_turns)
        .alias("round_trip"),
    )


def _shift_spans(
    spans: Column, char_offset: Column | int, byte_offset: Column | int
) -> Column:
    def shift_span(span: Column) -> Column:
        span = span.withField("start", span.start + char_offset)
        return span.withField("byte_start", span.byte_start + byte_offset)

    return F.transform(spans, shift_span).cast(_SPANS_TYPE)


def _concat_pieces(df: DataFrame) -> DataFrame:
    """Concatenate each row's ``pieces`` into ``text`` and shift their ``loss_spans`` to match."""

    def append_end_offset(offsets: Column, text: Column) -> Column:
        last = F.element_at(offsets, -1)
        return F.array_append(
            offsets, F.array(last[0] + F.length(text), last[1] + F.octet_length(text))
        )

    def shift_piece_spans(piece: Column, offset: Column) -> Column:
        return F.coalesce(
            _shift_spans(piece.loss_spans, offset[0], offset[1]), F.array()
        )

    offsets = F.aggregate(
        "pieces.text", F.lit([[0, 0]]).cast("array<array<long>>"), append_end_offset
    )
    spans = F.flatten(F.zip_with("pieces", offsets, shift_piece_spans))
    concatenated_df = df.withColumns(
        {"text": F.array_join("pieces.text", ""), "loss_spans": spans}
    )
    return concatenated_df.drop("pieces")


def _prepend_bos(df: DataFrame, template: ChatTemplate) -> DataFrame:
    bos = template.begin
    return df.withColumns(
        {
            "text": F.concat(F.lit(bos), "text"),
            "loss_spans": _shift_spans(
                F.col("loss_spans"), len(bos), len(bos.encode())
            ),
        }
    )
