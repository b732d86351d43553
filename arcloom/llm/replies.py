"""Convert reply trees into conversations: root-to-leaf paths, ranked by score.

Ancestors are resolved by pointer jumping. Each self-join doubles the jump distance, so a thread of
depth d takes log2(d) joins that carry no text. Scores are accumulated during the jumps. Only the
selected paths are then expanded, reusing the same jump tables, which avoids materializing every
path of a deep tree with many leaves. No step collects a whole tree in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arcloom.llm.runtime import store
from arcloom.operators.batches import join_with_auto_broadcast
from arcloom.operators.joins import lookup, union_by_name
from arcloom.operators.ordering import number_rows, top_n_per_group


def turns_to_messages(turns_df: DataFrame) -> DataFrame:
    """Convert ``(conv_id, turn, role, text)`` rows to messages that each reply to the previous one.

    Rows are ordered by turn (nulls last), with ties broken by role and text. Duplicate rows are
    preserved and gaps in turn numbers are ignored. Rows with a null ``conv_id`` are dropped.
    """
    valid_df = turns_df.filter("conv_id IS NOT NULL").selectExpr(
        "bigint(conv_id) AS conv_id", "turn IS NULL AS is_last", "turn", "role", "text"
    )
    # The first message's parent id falls outside its conversation, which makes it a root.
    return number_rows(valid_df, valid_df.columns, "message_id").selectExpr(
        "conv_id",
        "message_id",
        "message_id - 1 AS parent_id",
        "role",
        "text",
        "0D AS score",
    )


def select_best_paths(
    messages_df: DataFrame, paths_per_tree: int | None = 1
) -> DataFrame:
    """Select the best root-to-leaf paths in ``(conv_id, message_id, parent_id, role, text, score)``.

    Returns ``(conv_id, branch, path_score, depth, message_id, role, text)`` for each message on each
    selected path. All paths are selected if ``paths_per_tree`` is None. A path's score is the mean
    of its message scores, and ``branch`` is its 1-based rank, with ties broken by the smaller leaf
    id. The root has ``depth`` 0.

    A message whose parent is null or not in its conversation is a root. Null and NaN scores count
    as 0. Rows with the same ids are deduplicated to the greatest by score, parent, role and text.
    Rows with a null id are excluded, as are messages in a cycle and their descendants.
    """
    content_expr = (
        "struct(nanvl(coalesce(double(score), 0D), 0D) AS score, parent_id, role, text)"
    )
    deduped_df = store(
        messages_df.dropna(subset=["conv_id", "message_id"])
        .groupBy(
            *(F.col(key).cast("long").alias(key) for key in ("conv_id", "message_id"))
        )
        .agg(F.expr(f"max({content_expr}) AS content"))
        .select("conv_id", "message_id", "content.*")
    ).rows
    resolved_df, jump_dfs = _resolve_ancestors(deduped_df)

    parents_df = deduped_df.selectExpr("conv_id", "parent_id AS message_id").distinct()
    leaves_df = lookup(resolved_df, parents_df, ["message_id", "conv_id"], "left_anti")
    scored_df = leaves_df.selectExpr(
        "conv_id", "message_id", "n - 1 AS depth", "total / n AS path_score"
    )
    paths_df = _ranked(scored_df, paths_per_tree)

    # Each distance from the leaf is a unique sum of distinct jumps, so each ancestor is visited once.
    for level in reversed(range(len(jump_dfs))):
        paths_df = lookup(
            paths_df, jump_dfs[level], ["message_id", "conv_id"], "left"
        ).selectExpr(
            "conv_id",
            "branch",
            "path_score",
            f"stack(2, depth, message_id, depth - {1 << level}, above) AS (depth, message_id)",
        )
        paths_df = paths_df.filter("depth >= 0")
    texts_df = deduped_df.select("conv_id", "message_id", "role", "text")
    return lookup(paths_df, texts_df, ["message_id", "conv_id"]).select(
        "conv_id", "branch", "path_score", "depth", "message_id", "role", "text"
    )


def _resolve_ancestors(messages_df: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return the messages that reach a root, and the jump tables for distances 1, 2, 4 and so on.

    Each jump table maps the still unresolved messages to their ancestor at that distance, in
    ``above``. ``n`` and ``total`` are the message count and score sum up to but excluding that
    ancestor, or through the root once resolved. Resolved messages make no further jumps, so one
    deep thread does not slow down the others.
    """
    parents_df = messages_df.selectExpr(
        "conv_id", "message_id AS parent_id", "message_id AS above"
    )
    state_df = lookup(
        messages_df, parents_df, ["parent_id", "conv_id"], "left"
    ).selectExpr("conv_id", "message_id", "above", "1L AS n", "score AS total")
    resolved_dfs = []
    jump_dfs = []
    n_pending = None
    join_keys = ["above", "conv_id"]
    while True:
        state_table = store(state_df, n_climbing="count(above)")
        resolved_dfs.append(state_table.rows.filter("above IS NULL"))
        # If a longer jump resolves no new messages, the remaining ones lead into cycles.
        if state_table["n_climbing"] in (0, n_pending):
            return union_by_name(*resolved_dfs), jump_dfs
        pending_df = state_table.rows.filter("above IS NOT NULL")
        n_pending = state_table["n_climbing"]
        jump_dfs.append(pending_df)

        ancestors_df = union_by_name(pending_df, *resolved_dfs).toDF(
            "conv_id", "above", "next", "its_n", "its_total"
        )
        matched_df = join_with_auto_broadcast(
            ancestors_df,
            pending_df.select(*join_keys).distinct(),
            n_pending,
            join_keys,
            "left_semi",
        )
        state_df = lookup(pending_df, matched_df, join_keys).selectExpr(
            "conv_id",
            "message_id",
            "next AS above",
            "n + its_n AS n",
            "total + its_total AS total",
        )


def _ranked(leaves_df: DataFrame, limit: int | None) -> DataFrame:
    if limit is None:
        sortable_df = leaves_df.selectExpr("*", "-path_score AS loss")
        return number_rows(
            sortable_df, ["loss", "message_id"], "branch", by=["conv_id"]
        )
    top_df = top_n_per_group(
        leaves_df, ["conv_id"], "path_score DESC, message_id", limit
    )
    return top_df.withColumn("branch", F.col("place").cast("long"))
