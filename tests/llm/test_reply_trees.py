"""Test branch selection against a reference traversal, and chat template round trips on any text."""

import random

import pytest
from pyspark.sql.functions import col, lit

from stocktake.llm import reply_trees
from stocktake.llm.chat_template import (
    TURN_END,
    TURN_START,
    extract_span_texts,
    parse_turns,
)
from stocktake.llm.queries import conversation_digests
from stocktake.llm.reply_trees import (
    select_top_branches,
    format_conversations,
    format_reply_trees,
)
from tests.llm.support import EDGE_CASE_TEXTS, collect_sorted
from tests.support import get_final_plan, sorted_rows, table

# All chat turns in this file are synthetic.
LINK_SCHEMA = "tree_id long, message_id long, parent_id long, score double"
TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def parse_formatted(df):
    text = col("formatted")
    spans = col("loss_spans")
    return df.withColumns(
        {"turns": parse_turns(text), "masked": extract_span_texts(text, spans)}
    )


def reference_branches(tree_id, parents, scores, max_branches):
    paths = []
    for leaf in parents.keys() - set(parents.values()):
        path = [leaf]
        while parents[path[0]] in parents:
            path.insert(0, parents[path[0]])
        paths.append(
            (
                -sum(scores[node] or 0 for node in path) / len(path),
                -len(path),
                leaf,
                path,
            )
        )
    return [
        (tree_id, branch, -neg_score, depth, node)
        for branch, (neg_score, _, _, path) in enumerate(
            sorted(paths)[:max_branches], 1
        )
        for depth, node in enumerate(path)
    ]


@pytest.mark.parametrize("branches", [2, 1000])
def test_top_branches_match_reference_traversal(spark, branches):
    rng, links, expected = random.Random(0), [], []
    for tree_id, size in [(1, 1), (2, 2), (3, 9), (4, 40), (None, 17)]:
        parents = {node: max(node - rng.randint(1, 3), 0) for node in range(1, size)}
        parents[0] = 777 if tree_id == 3 else None
        scores = {node: rng.choice([None, 0.0, 1.0, 2.0]) for node in parents}
        links += [(tree_id, node, parents[node], scores[node]) for node in parents]
        expected += reference_branches(tree_id, parents, scores, branches)
    cycles = [
        (4, 100, 101, 9.0),
        (4, 101, 100, 9.0),
        (4, 102, 101, 9.0),
        (5, 1, 1, 1.0),
    ]
    result_df = select_top_branches(
        table(spark, LINK_SCHEMA, links + links[:5] + cycles), branches
    )
    assert sorted_rows(result_df) == expected


def test_formats_highest_scoring_reply(spark):
    rows = [
        (1, 1, None, 0.0, "user", "Hi"),
        (1, 2, 1, 1.0, "assistant", "Worse"),
        (1, 3, 1, 5.0, "assistant", "Bé <|x|>"),
    ]
    (row,) = format_reply_trees(
        table(spark, f"{LINK_SCHEMA}, role string, text string", rows)
    ).collect()
    assert row.formatted == (
        "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nBé <\\|x|><|im_end|>\n"
    )
    assert (row.branch, row.branch_score, row.loss_spans) == (1, 2.5, [(52, 9)])


def test_formatting_is_independent_of_small_tree_threshold(
    spark, monkeypatch, small_partitions
):
    rng = random.Random(2)
    rows = [
        (
            tree_id,
            n,
            rng.randrange(n) if n else None,
            float(rng.randrange(4)),
            "assistant",
            f"#{n}",
        )
        for tree_id, size in [(1, 1), (2, 6), (3, 30), (None, 12)]
        for n in range(size)
    ]
    rows += [
        *rows[:3],
        (2, None, 0, 9.0, None, None),
        (3, None, 0, 9.0, "user", "no id"),
    ]
    messages_df = table(spark, f"{LINK_SCHEMA}, role string, text string", rows)
    paths_df = select_top_branches(messages_df, 3)
    results = []
    for threshold in (0, 10, 1000):
        monkeypatch.setattr(reply_trees, "_SMALL_TREE_ROWS", threshold)
        results.append(
            sorted(
                reply_trees.format_branches(paths_df, messages_df).collect(), key=str
            )
        )
    assert len(results[0]) == paths_df.select("tree_id", "branch").distinct().count()
    assert results[0] == results[1] == results[2]


def test_text_and_role_cannot_inject_turns(spark):
    rng = random.Random(1)
    fragments = [TURN_START, TURN_END, "<", "|", "\\", "\n", "😀", "$1", "assistant"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 9))) for _ in range(60)]
    texts += [*EDGE_CASE_TEXTS, "é😀" * 100_000]
    roles = ["assistant", "assistant", "user", None, "tool +%\n<|im_start|>"]
    rows = [(n % 11, n, rng.choice(roles), text) for n, text in enumerate(texts)]
    for row in parse_formatted(
        format_conversations(table(spark, TURN_SCHEMA, rows))
    ).collect():
        turns = [
            (role or "", text or "")
            for conv_id, _, role, text in rows
            if conv_id == row.conv_id
        ]
        assert row.turns == turns
        assert row.formatted.count("<|") == 2 * len(turns)
        assert row.masked == [text for role, text in turns if role == "assistant"]


def test_handles_nulls_ties_duplicates_and_column_name_collisions(spark):
    rows = [(1, None, "user", "last"), (1, 7, "user", "b"), (1, 7, "user", "a")]
    rows += [
        (1, -3, "system", None),
        (1, 7, "user", "a"),
        (None, 0, "assistant", "lost"),
    ]
    extra_cols = {name: lit("x") for name in ("tree_id", "score", "formatted", "depth")}
    actual = collect_sorted(
        parse_formatted(
            format_conversations(
                table(spark, TURN_SCHEMA, rows).withColumns(extra_cols)
            )
        ),
        0,
    )
    texts = [[turn.text for turn in row.turns] for row in actual]
    assert texts == [["", "a", "a", "b", "last"], ["lost"]]


def test_digests_handle_empty_input_and_use_no_python_udfs(spark):
    assert conversation_digests(table(spark, TURN_SCHEMA, [])).collect() == []
    digests_df = conversation_digests(
        table(spark, TURN_SCHEMA, [(1, 0, "assistant", "<|é")])
    )
    assert sorted_rows(digests_df, "n_turns", "loss_chars", "formatted_chars") == [
        (1, 3, 37)
    ]
    assert not any(
        marker in get_final_plan(digests_df)
        for marker in ("Python", "InArrow", "InPandas")
    )
