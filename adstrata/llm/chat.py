"""Build chat training examples by prefix-target expansion: one example per reply, with all earlier turns as context.

Turns are rows with ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. A null text or role
is treated as empty, and rows with a null ``conv_id`` form one conversation. Turns are ordered by ``turn`` (nulls
last), then by role and text; duplicate rows are kept as separate turns. Empty input produces no examples.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from adstrata.llm.batches import limit_arrow_batch_size
from adstrata.llm.chat_template import INSTRUCTION_TEMPLATE, Template
from adstrata.llm.frames import left_join_results, text_or_empty
from adstrata.operators.joins import prepare_lookup, store_and_measure
from adstrata.operators.ranking import with_positions

ASSISTANT = "assistant"
PIECE_CHARS = 1 << 20

_TURN_ORDER = ("unnumbered", "turn", "role", "text")
_SUMMARY_SCHEMA = (
    "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint,"
    " n_examples bigint"
)
_SUMMARIES_PER_BATCH = 10_000


def expand_examples(
    turns: DataFrame,
    template: Template = INSTRUCTION_TEMPLATE,
    keep_unanswered: bool = True,
    piece_chars: int = PIECE_CHARS,
) -> DataFrame:
    """Build one example per assistant turn: the conversation up to that turn, with only that reply trainable.

    Returns ``conv_id``, the zero-based ``example`` index, its rendered ``text``, and the reply's span within it as
    ``loss_start`` and ``loss_end`` (code points, end exclusive). ``is_last`` flags a conversation's last example.
    With ``keep_unanswered``, turns after the last reply produce an extra example with null loss bounds.

    A conversation longer than ``piece_chars`` is split at turn boundaries into pieces of about that size, so no task
    holds all of it. Its examples then span multiple rows, each with its ``offset`` in the example, and ``continues``
    is true for all but the last. A single turn is never split, and needs memory for a few copies of its text.
    """
    rendered = (
        turns.select(
            "conv_id",
            "turn",
            text_or_empty("role").alias("role"),
            text_or_empty().alias("text"),
        )
        .withColumns(
            {
                "unnumbered": isnull("turn"),
                "rendered": template.render(col("role"), col("text")),
            }
        )
        .withColumn("size", length("rendered"))
    )
    length_flags = rendered.groupBy("conv_id").agg(
        (F.sum("size") > piece_chars).alias("is_long")
    )
    long_ids, long_count = store_and_measure(length_flags.where("is_long"))
    bounds = _example_bounds(template, keep_unanswered)
    if not long_count:
        return _expand_pieces(_assemble_short_conversations(rendered, bounds))
    flagged = left_join_results(
        rendered, prepare_lookup(long_ids, long_count), conv_id=col("conv_id")
    )
    short_conversations = _assemble_short_conversations(
        flagged.where("is_long IS NULL"), bounds
    )
    return _expand_pieces(
        short_conversations.unionByName(
            _split_conversations(flagged.where("is_long"), bounds, piece_chars)
        )
    )


def _example_bounds(template: Template, keep_unanswered: bool) -> Column:
    """Return the end offset and loss bounds within the conversation for a turn that ends an example, else null."""
    prefix, suffix = template.turns[ASSISTANT]
    start = col("position")
    end = expr("position + size")
    is_reply = col("role") == ASSISTANT
    loss_start = when(is_reply, start + len(prefix))
    loss_end = when(is_reply, end - len(suffix))
    bounds = struct(
        end.alias("stop"), loss_start.alias("loss_start"), loss_end.alias("loss_end")
    )
    return when(is_reply | (lit(keep_unanswered) & (end == col("total"))), bounds)


def _joined(positioned_turns: DataFrame, bounds: Column, *piece_cols: str) -> DataFrame:
    """Concatenate each piece's turns in ``position`` order and collect their example bounds as ``endings``."""
    sorted_turns = sort_array(collect_list(struct("position", "rendered")))
    pieces = positioned_turns.groupBy("conv_id", *piece_cols).agg(
        F.min("position").alias("offset"),
        array_join(sorted_turns["rendered"], "").alias("text"),
        sort_array(collect_list(bounds)).alias("endings"),
    )
    return pieces.drop(*piece_cols)


def _assemble_short_conversations(turns: DataFrame, bounds: Column) -> DataFrame:
    """Assemble conversations already known to be short into one piece each, using a single shuffle."""
    window = Window.partitionBy("conv_id").orderBy(*_TURN_ORDER)
    size_sum = F.sum("size")
    running_total = size_sum.over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total = size_sum.over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    positioned_turns = turns.withColumns(
        {"position": running_total - col("size"), "total": total}
    )
    return _joined(positioned_turns, bounds).selectExpr(
        "*", "0L AS ended_before", "bigint(size(endings)) AS examples"
    )


def _split_conversations(
    turns: DataFrame, bounds: Column, piece_chars: int
) -> DataFrame:
    """Split conversations of any size into bounded pieces, and repartition them before they are exploded."""
    turns_with_ids = turns.withColumn("copy", monotonically_increasing_id())
    positioned_turns = with_positions(
        turns_with_ids, [*_TURN_ORDER, "copy"], ["conv_id"], "size"
    )
    pieces = _joined(
        positioned_turns.withColumn("piece", expr(f"position DIV {piece_chars}")),
        bounds,
        "piece",
    )
    numbered = with_positions(pieces, ["offset"], ["conv_id"], "size(endings)")
    num_partitions = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned = numbered.repartition(num_partitions, "conv_id", "offset")
    return repartitioned.withColumnsRenamed(
        {"position": "ended_before", "total": "examples"}
    )


def _expand_pieces(pieces: DataFrame) -> DataFrame:
    """Explode each piece into a prefix for every example that ends in it and its full text for every later example."""
    return (
        pieces.where("ended_before < examples")
        .withColumn("example", explode(expr("sequence(ended_before, examples - 1)")))
        .withColumn("ending", expr("get(endings, int(example - ended_before))"))
        .selectExpr(
            "conv_id",
            "example",
            "if(ending IS NULL, text, left(text, int(ending.stop - offset))) AS text",
            "int(ending.loss_start - offset) AS loss_start",
            "int(ending.loss_end - offset) AS loss_end",
            "example = examples - 1 AS is_last",
            "offset",
            "ending IS NULL AS continues",
        )
    )


def summarise_examples(
    examples: DataFrame, template: Template = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Summarise each conversation's examples for validation, using only their text and loss bounds.

    ``n_turns`` and ``turns_sha256`` (role and text of each turn, one line each) describe the last example.
    ``loss_chars`` and ``loss_sha256`` describe all trainable text, unescaped and in order. ``formatted_chars`` is
    the total length of all ``n_examples``. Digests are updated incrementally, so no conversation has to fit in memory.
    """
    trainable = template.unescape(
        expr("substr(text, loss_start + 1, loss_end - loss_start)")
    )
    parsed = examples.withColumn(
        "turns", when(col("is_last"), template.parse(col("text")))
    )
    listing_expr = r"array_join(transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n')), '') AS listing"
    parts = parsed.selectExpr(
        "*", listing_expr, "offset = 0 AND NOT continues AS is_whole"
    ).select(
        "conv_id",
        "example",
        "offset",
        length("text").alias("chars"),
        coalesce(trainable, lit("")).alias("trainable"),
        zeroifnull(array_size("turns")).alias("n_turns"),
        # Hash single-row examples here to avoid shuffling their text.
        expr("if(is_whole, sha2(listing, 256), NULL) AS turns_sha256"),
        expr("if(is_whole, '', coalesce(listing, '')) AS listing"),
    )
    schema = StructType.fromDDL(
        f"conv_id {examples.schema['conv_id'].dataType.simpleString()}, {_SUMMARY_SCHEMA}"
    )
    arrow_schema = to_arrow_schema(schema)

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        summaries = (
            _summarise_conversation(*conversation)
            for conversation in groupby(rows, itemgetter("conv_id"))
        )
        for summary_batch in batched(summaries, _SUMMARIES_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(summary_batch), arrow_schema)

    limit_arrow_batch_size(examples)
    sorted_parts = parts.repartition("conv_id").sortWithinPartitions(
        "conv_id", "example", "offset"
    )
    return sorted_parts.mapInArrow(summarise_partition, schema)


def _summarise_conversation(conv_id: int | None, parts: Iterable[dict]) -> dict:
    turns_hasher = hashlib.sha256()
    loss_hasher = hashlib.sha256()
    counts = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0)
    for part in parts:
        turns_hasher.update(part["listing"].encode())
        loss_hasher.update(part["trainable"].encode())
        counts["n_turns"] += part["n_turns"]
        counts["loss_chars"] += len(part["trainable"])
        counts["formatted_chars"] += part["chars"]
    digests = {
        "turns_sha256": part["turns_sha256"] or turns_hasher.hexdigest(),
        "loss_sha256": loss_hasher.hexdigest(),
    }
    return {"conv_id": conv_id, "n_examples": part["example"] + 1, **counts, **digests}
