"""Format conversations for training, with a loss mask, and parse them back, all in Spark SQL.

A turn is serialized as ``<|role|>``, a newline, its text and ``</s>``. Control strings inside a
role or text are escaped with a backslash after their first character, and backslashes are doubled.
This prevents text from injecting turns or special tokens, and is always reversible.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arcloom.llm.replies import select_best_paths
from arcloom.llm.spans import bind_sql_value


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters, additional reserved strings to escape, and the roles to train on."""

    role_start: str = "<|"
    role_end: str = "|>\n"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "A control string needs two characters or more, and no backslash"
            )
        for delimiter in (self.role_end, self.turn_end):
            if any(
                delimiter.endswith(delimiter[:length])
                for length in range(1, len(delimiter))
            ):
                raise ValueError(
                    f"{delimiter!r} can overlap itself, so its place would be ambiguous"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        """All control strings that require escaping."""
        return (self.role_start, self.role_end, self.turn_end, *self.reserved)

    def escape(self, text: Column) -> Column:
        """Escape control strings and backslashes in ``text``. Nulls become empty strings."""
        pattern = "|".join(map(re.escape, self.controls))
        return F.regexp_replace(
            F.coalesce(text, F.lit("")), rf"(?s)\\|(?={pattern}).", r"$0\\"
        )

    @staticmethod
    def unescape(text: Column) -> Column:
        """Reverse the escaping applied by ``escape``."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def turns_of(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of ``(role, text)`` structs."""

        def parse_turn(turn: Column) -> Column:
            without_prefix = F.substr(turn, F.lit(len(self.role_start) + 1))
            parts = F.split(without_prefix, re.escape(self.role_end), 2)
            return F.struct(
                self.unescape(parts[0]).alias("role"),
                self.unescape(parts[1]).alias("text"),
            )

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.turn_end)), ""), parse_turn
        )


def format_reply_trees(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    paths_per_tree: int | None = 1,
) -> DataFrame:
    """Format the best paths of each reply tree, one conversation per path.

    See ``select_best_paths`` for the input schema and the handling of malformed messages, and
    ``format_paths`` for the output schema.
    """
    return format_paths(select_best_paths(messages, paths_per_tree), template)


def format_paths(
    paths: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Return ``(conv_id, branch, path_score, formatted, loss_spans)`` for each path.

    ``loss_spans`` cover the texts of the trained roles, in order and excluding delimiters. Each has
    zero-based ``start`` and ``end`` offsets in code points, plus their UTF-8 byte equivalents. Null
    roles and texts become empty strings. Nothing is truncated; each path becomes a single value,
    which Spark limits to 2 GB.
    """
    role, text = (
        template.escape(F.col(name).cast("string")) for name in ("role", "text")
    )
    path_keys = ["conv_id", "branch"]
    turns = paths.select(
        *path_keys,
        "path_score",
        "depth",
        F.col("role").isin(*template.trained_roles).alias("is_trained"),
        F.concat(F.lit(template.role_start), role, F.lit(template.role_end)).alias(
            "head"
        ),
        text.alias("body"),
    ).withColumn("written", F.concat("head", "body", F.lit(template.turn_end)))

    window = (
        Window.partitionBy(*path_keys)
        .orderBy("depth")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    bounds = []
    for prefix, length_fn in (("", F.length), ("byte_", F.octet_length)):
        end = F.sum(length_fn("written")).over(window) - length_fn(
            F.lit(template.turn_end)
        )
        bounds += [
            (end - length_fn("body")).alias(f"{prefix}start"),
            end.alias(f"{prefix}end"),
        ]
    turns_with_spans = turns.withColumn(
        "span", F.when(F.col("is_trained"), F.struct(*bounds))
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("depth", "written")))
    return turns_with_spans.groupBy(*path_keys).agg(
        F.max("path_score").alias("path_score"),
        F.array_join(sorted_turns["written"], "").alias("formatted"),
        F.sort_array(F.collect_list("span")).alias("loss_spans"),
    )


def masked_texts() -> Column:
    """Return an array of the unescaped texts in the loss spans of a ``format_paths`` row."""
    slice_expr = "string(substring(bytes, int(span.byte_start) + 1, int(span.byte_end - span.byte_start)))"
    escaped = bind_sql_value(
        "bytes", "binary(formatted)", f"transform(loss_spans, span -> {slice_expr})"
    )
    return F.transform(F.expr(escaped), ChatTemplate.unescape)
