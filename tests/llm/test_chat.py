"""Test chat examples against a pure-Python reference implementation. All conversations are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from adstrata.llm.chat import expand_examples, summarise_examples
from adstrata.llm.chat_template import INSTRUCTION_TEMPLATE, Template
from adstrata.runtime import create_local_df

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
HEADER_TEMPLATE = Template(
    turns={
        "user": ("<|user|>\n", "<|end|>\n"),
        "assistant": ("<|assistant|>\n", "<|end|>\n"),
    },
    other=("<|role|>", "<|says|>", "<|end|>\n"),
)


def group_by_conversation(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn, role or "", text or ""))
    return {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in conversations.items()
    }


def escape_control_tokens(text, template):
    def starts_control_token(pos):
        suffix = text[pos + 1 : pos + 60].lstrip("\\")
        return any(
            text[pos] == control[0] and suffix.startswith(control[1:])
            for control in controls
        )

    controls = template.controls
    return "".join(
        char + "\\" * (char in "<[" and starts_control_token(pos))
        for pos, char in enumerate(text)
    )


def reference_examples(rows, template=INSTRUCTION_TEMPLATE):
    """Return each example's text and loss span, keyed by (conversation id, example index)."""
    examples = {}
    for conv_id, turns in group_by_conversation(rows).items():
        rendered, example_index = "", 0
        for turn_number, (role, text) in enumerate(turns, 1):
            fallback = (
                template.other[0]
                + escape_control_tokens(role, template)
                + template.other[1],
                template.other[2],
            )
            prefix, suffix = template.turns.get(role, fallback)
            start = len(rendered) + len(prefix)
            rendered += prefix + escape_control_tokens(text, template) + suffix
            if role == "assistant" or turn_number == len(turns):
                loss_span = (
                    (start, len(rendered) - len(suffix))
                    if role == "assistant"
                    else None
                )
                examples[conv_id, example_index], example_index = (
                    rendered,
                    loss_span,
                ), example_index + 1
    return examples


def reference_summaries(rows, template=INSTRUCTION_TEMPLATE):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    lengths, summaries = defaultdict(list), set()
    for (conv_id, _), (text, _) in reference_examples(rows, template).items():
        lengths[conv_id].append(len(text))
    for conv_id, turns in group_by_conversation(rows).items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        replies = "".join(text for role, text in turns if role == "assistant")
        sizes = sum(lengths[conv_id]), len(lengths[conv_id])
        summaries.add(
            (
                conv_id,
                len(turns),
                digest(transcript),
                len(replies),
                digest(replies),
                *sizes,
            )
        )
    return summaries


def reassemble_examples(examples_df):
    """Concatenate each example's rows into the format returned by `reference_examples`."""
    examples = {}
    for row in examples_df.orderBy("offset").collect():
        text, loss_span = examples.get((row.conv_id, row.example), ("", None))
        assert row.offset == len(text) and loss_span is None
        if row.loss_start is not None:
            loss_span = (row.offset + row.loss_start, row.offset + row.loss_end)
        examples[row.conv_id, row.example] = text + row.text, loss_span
    return examples


def test_escaping_round_trips_and_leaves_no_control_tokens(spark):
    rng = random.Random(0)
    template = INSTRUCTION_TEMPLATE
    fragments = [
        *template.controls,
        *(control[1:] for control in template.controls),
        "\\",
        "\\",
        "[",
        "<",
        "$1",
        " ",
    ]
    texts = [
        ("".join(rng.choices(fragments, k=rng.randrange(8))),) for _ in range(3_000)
    ]
    df = create_local_df(spark, texts, "text string")
    escaped_col = template.escape(col("text"))
    for text, escaped, restored in df.select(
        "text", escaped_col, template.unescape(escaped_col)
    ).collect():
        assert restored == text and escaped == escape_control_tokens(text, template)
        assert not any(control in escaped for control in template.controls)


@pytest.mark.parametrize(
    "user", [("<<SYS>>", "</s>"), ("[A]", "[A]B"), ("[U]", "[ROLE]"), ("[\\U]", "</s>")]
)
def test_rejects_ambiguous_templates(user):
    with pytest.raises(ValueError):
        Template({"user": user}, INSTRUCTION_TEMPLATE.other)


def test_empty_input_produces_no_examples(spark):
    assert (
        summarise_examples(
            expand_examples(create_local_df(spark, [], TURNS_SCHEMA))
        ).collect()
        == []
    )
