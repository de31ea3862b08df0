"""Chat formatting by prefix-target expansion: one training example per assistant turn."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchthrough.llm.text import let, null_to_empty

TURNS_PER_PART = 1_024
# Sentinel part for turns with a null turn number, which sort after all others.
LAST_PART = 2**63 - 1


@dataclass(frozen=True)
class ChatTemplate:
    """A chat template that renders each turn as ``start``, role, ``separator``, text, ``end``.

    Any of those markers or ``reserved`` tokens inside a role or text is escaped by inserting a backslash
    after its first character. Occurrences that already have backslashes there get one more, so escaping
    is reversible and message content can never open or close a turn.
    """

    start: str = "<|start|>"
    separator: str = "<|message|>"
    end: str = "<|end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self):
        control_tokens = self._controls()
        if (
            min(map(len, control_tokens)) < 2
            or len({self.start, self.separator, self.end}) < 3
        ):
            raise ValueError(
                "the markers must differ, and every control string needs two characters or more"
            )
        if {"\\", *(token[0] for token in control_tokens)} & set(
            "".join(token[1:] for token in control_tokens)
        ):
            raise ValueError(
                "no control string may hold a backslash or, further in, the first character of one"
            )

    def header(self, role: Column) -> Column:
        return F.concat(F.lit(self.start), self.escape(role), F.lit(self.separator))

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._after_first_character(""), r"\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._after_first_character(r"\\"), "")

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text back into the original (``role``, ``text``) of each turn."""

        def parse_turn(turn: Column) -> Column:
            content = F.substring(turn, len(self.start) + 1, F.length(turn))
            return let(
                F.split(content, re.escape(self.separator)),
                lambda parts: F.struct(
                    self.unescape(parts[0]).alias("role"),
                    self.unescape(parts[1]).alias("text"),
                ),
            )

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.end)), ""), parse_turn
        )

    def _controls(self) -> tuple[str, ...]:
        return self.start, self.separator, self.end, *self.reserved

    def _after_first_character(self, pattern: str) -> str:
        suffix_map: dict[str, list[str]] = {}
        for token in self._controls():
            suffix_map.setdefault(re.escape(token[0]), []).append(re.escape(token[1:]))
        return "|".join(
            rf"(?<={first}){pattern}(?=\\*+(?:{'|'.join(suffixes)}))"
            for first, suffixes in suffix_map.items()
        )


def build_prefix_examples(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    keep_unanswered: bool = False,
    train_end_marker: bool = False,
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Build one example per assistant turn: the conversation up to that turn, with loss on its text only.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. The result has ``conv_id``, ``example`` (0-based),
    ``part``, ``text``, ``loss_start`` and ``loss_chars`` (the reply's 0-based offset and length in code points),
    and ``n_parts``. With ``train_end_marker``, the loss span includes the reply's end marker. With
    ``keep_unanswered``, a conversation that doesn't end in a reply also emits its full text as a final
    example with an empty loss span.

    Each conversation is split into ``n_parts`` parts, where part ``p`` covers ``part_turns`` turn numbers starting
    at ``p * part_turns``, and each row holds at most one part. A typical example is therefore a single row. Examples
    from longer conversations span several rows, to be concatenated in ``part`` order, with the loss span in the
    last. Texts are shuffled once, and grouping the result by ``conv_id`` and ``part`` needs no further shuffle.

    A null role or text is treated as empty. Turns are sorted by number, nulls last, with ties broken by role
    and text. Duplicate rows are kept as separate turns, and null ids form one conversation. Long texts are
    never truncated, empty input gives empty output, and other columns are ignored.
    """
    part = F.floor(F.col("turn").cast("decimal(20)") / part_turns).cast("long")
    normalized = turns.select(
        "conv_id",
        F.coalesce(part, F.lit(LAST_PART)).alias("part"),
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    ).withColumn("is_reply", F.col("role") == "assistant")
    messages = normalized.select(
        "conv_id",
        "part",
        F.struct("unnumbered", "turn", "role", "text", "is_reply").alias("said"),
    )
    offset_aggs = [
        F.max(name).alias(name) for name in ("n_parts", "earlier", "examples")
    ]
    # Union each part's offsets into its group as an extra row. A null-safe join would partition by different keys.
    parts = (
        messages.unionByName(
            _compute_part_offsets(normalized, keep_unanswered), allowMissingColumns=True
        )
        .groupBy("conv_id", "part")
        .agg(F.sort_array(F.collect_list("said")).alias("turns"), *offset_aggs)
        .select(
            "*",
            F.inline_outer(
                F.array(_render(F.col("turns"), template, train_end_marker))
            ),
        )
    )

    # A part is the last row of the examples for its own replies, and is included in full as context for later ones.
    reply = F.get("replies", (F.col("example") - F.col("earlier")).cast("int"))
    return (
        parts.filter(F.col("earlier") < F.col("examples"))
        .withColumn("example", F.explode(F.sequence("earlier", F.col("examples") - 1)))
        .select(
            "conv_id",
            "example",
            "part",
            F.coalesce(F.left("text", reply["end"]), "text").alias("text"),
            F.coalesce(reply["loss_start"], F.lit(0)).cast("long").alias("loss_start"),
            F.coalesce(reply["loss_chars"], F.lit(0)).cast("long").alias("loss_chars"),
            "n_parts",
        )
    )


def extract_loss_text(template: ChatTemplate = ChatTemplate()) -> Column:
    """Return the unescaped text in the loss span of a ``build_prefix_examples`` row."""
    return template.unescape(
        F.expr("substring(text, int(loss_start) + 1, int(loss_chars))")
    )


def _render(turns: Column, template: ChatTemplate, train_end_marker: bool) -> Column:
    """Render a part's turns as a struct of the formatted ``text`` and the spans of its ``replies``."""

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["chars"] + F.length(turn["header"])
        body_chars = F.length(turn["body"])
        end = start + body_chars + len(template.end)
        loss_chars = end - start if train_end_marker else body_chars
        span = F.struct(
            start.alias("loss_start"), loss_chars.alias("loss_chars"), end.alias("end")
        )
        replies = F.when(
            turn["is_reply"], F.array_append(acc["replies"], span)
        ).otherwise(acc["replies"])
        return F.struct(end.alias("chars"), replies.alias("replies"))

    def format_turn(turn: Column) -> Column:
        header = template.header(turn["role"])
        body = template.escape(turn["text"])
        return F.struct(
            header.alias("header"),
            body.alias("body"),
            turn["is_reply"].alias("is_reply"),
        )

    def concat_turns(formatted: Column) -> Column:
        text = F.concat_ws(
            "",
            F.transform(
                formatted,
                lambda t: F.concat(t["header"], t["body"], F.lit(template.end)),
            ),
        )
        empty_replies = F.array().cast(
            "array<struct<loss_start: int, loss_chars: int, end: int>>"
        )
        spans = F.aggregate(
            formatted,
            F.struct(F.lit(0).alias("chars"), empty_replies.alias("replies")),
            accumulate_spans,
        )
        return F.struct(text.alias("text"), spans["replies"].alias("replies"))

    return let(F.transform(turns, format_turn), concat_turns)


def _compute_part_offsets(turns: DataFrame, keep_unanswered: bool) -> DataFrame:
    """Compute each part's count of ``earlier`` replies, and its conversation's ``n_parts`` and ``examples``.

    The text column is not read.
    """
    last_turn = F.max(F.struct("unnumbered", "turn", "role", "is_reply"))
    parts = turns.groupBy("conv_id", "part").agg(
        F.count_if("is_reply").alias("replies"), last_turn.alias("last")
    )
    running_window = Window.partitionBy("conv_id").orderBy("part")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    has_unanswered_example = F.lit(keep_unanswered) & ~F.last("last.is_reply").over(
        full_window
    )
    return parts.select(
        "conv_id",
        "part",
        F.count("*").over(full_window).alias("n_parts"),
        (F.sum("replies").over(running_window) - F.col("replies")).alias("earlier"),
        (
            F.sum("replies").over(full_window) + has_unanswered_example.cast("long")
        ).alias("examples"),
    )
