"""Test the conversation prefix trie against a reference built turn by turn. All conversations are synthetic."""

import random
import re
from collections import defaultdict

from fundloom.llm import prefix_trie
from fundloom.llm.prefix_trie import build_prefix_trie
from fundloom.operators import joins
from tests.llm.corpus import LONG_TEXT_WORD_COUNT, with_conflicting_columns
from tests.support import make_df, rows

NODE_COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
)


def reference_trie(conversations):
    """Return each node's ``NODE_COLUMNS`` values and the conversation IDs ending there, given {conv_id: [(role, text), ...]}."""
    ids_by_node = defaultdict(list)
    children = defaultdict(set)
    for conv_id, path in sorted(conversations.items()):
        for depth in range(len(path) + 1):
            ids_by_node[tuple(path[:depth])].append(conv_id)
            if depth:
                children[tuple(path[: depth - 1])].add(tuple(path[:depth]))
    leaf_counts, saved_tokens, nodes = {}, {}, []
    for node in sorted(ids_by_node, key=len, reverse=True):
        conv_ids, word_count = ids_by_node[node], (
            len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        )
        leaf_counts[node] = sum(leaf_counts[child] for child in children[node]) or 1
        saved_tokens[node] = (
            sum(saved_tokens[child] for child in children[node])
            + (len(conv_ids) - 1) * word_count
        )
        parent_id = ids_by_node[node[:-1]][0] if node else None
        terminal_ids = [
            conv_id for conv_id in conv_ids if len(conversations[conv_id]) == len(node)
        ]
        nodes.append(
            (
                conv_ids[0],
                len(node),
                parent_id,
                len(conv_ids),
                len(children[node]),
                leaf_counts[node],
                saved_tokens[node],
                terminal_ids,
            )
        )
    return sorted(nodes, key=lambda node: node[:2])


def make_turns_df(spark, records):
    return make_df(
        spark, "conv_id bigint, turn bigint, role string, text string", records
    )


def collect_trie_nodes(trie):
    terminal_ids = defaultdict(list)
    for node, _, conv_ids in sorted(
        trie.ends.select("node", "page", "conv_ids").collect()
    ):
        terminal_ids[bytes(node)] += conv_ids
    nodes = [
        (*values, terminal_ids[bytes(node)])
        for node, *values in trie.nodes.select("node", *NODE_COLUMNS).collect()
    ]
    return sorted(nodes, key=lambda node: node[:2])


def test_trie_matches_reference_when_long_and_frequent_conversations_are_split(
    spark, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(prefix_trie, "TURNS_PER_BLOCK", 4)
    monkeypatch.setattr(prefix_trie, "IDS_PER_PAGE", 16)
    monkeypatch.setattr(joins, "ROWS_PER_PIECE", 2)
    rng = random.Random(0)
    sample_turns = [
        ("user", "hello there"),
        ("assistant", "hello there"),
        ("user", "a\tb\nc"),
        ("", ""),
    ]
    frequent_conv = rng.choices(sample_turns, k=3)
    long_conv = rng.choices(sample_turns, k=90)
    conversations = {
        n: (
            frequent_conv
            if n % 3 == 0
            else rng.choices(sample_turns, k=rng.randrange(7))
        )
        for n in range(-20, 280)
    }
    conversations |= {
        500: long_conv,
        501: long_conv[:50],
        502: long_conv[:61] + [("user", "no")] * 9,
        503: long_conv,
    }
    records = [
        (n, 3 * position - 7, *turn)
        for n, path in conversations.items()
        for position, turn in enumerate(path)
    ]
    ids_df = make_df(spark, "conv_id int", [(n,) for n in conversations] * 2)
    trie = build_prefix_trie(
        make_turns_df(spark, rng.sample(records, len(records))), ids_df
    )
    assert collect_trie_nodes(trie) == reference_trie(conversations)
    assert rows(trie.ends.selectExpr("max(size(conv_ids)) <= 16")) == [(True,)]


def test_edge_case_rows(spark):
    long_text = "word " * LONG_TEXT_WORD_COUNT
    tied_turns = [(5, "user", "x"), (5, "user", "y")]
    records = [
        (1, 0, "user", long_text),
        (1, None, None, None),
        (2, -9, "", ""),
        (2, 7, "user", long_text),
    ]
    records += [(3, *turn) for turn in tied_turns] + [
        (4, *turn) for turn in tied_turns[::-1]
    ]
    records += [
        (5, 0, "ab", "c"),
        (5, 0, "ab", "c"),
        (6, 0, "a", "bc"),
        (None, 0, "user", "lost"),
    ]
    df = with_conflicting_columns(
        make_turns_df(spark, records), ["depth", "node", "block", "high", "weight"]
    )
    assert collect_trie_nodes(build_prefix_trie(df)) == [
        (1, 0, None, 6, 4, 4, LONG_TEXT_WORD_COUNT + 2, []),
        (1, 1, 1, 2, 1, 1, LONG_TEXT_WORD_COUNT, []),
        (1, 2, 1, 2, 0, 1, LONG_TEXT_WORD_COUNT, [1, 2]),
        (3, 1, 1, 2, 1, 1, 2, []),
        (3, 2, 3, 2, 0, 1, 1, [3, 4]),
        (5, 1, 1, 1, 1, 1, 0, []),
        (5, 2, 5, 1, 0, 1, 0, [5]),
        (6, 1, 1, 1, 0, 1, 0, [6]),
    ]


def test_empty_input_produces_no_nodes(spark):
    assert collect_trie_nodes(build_prefix_trie(make_turns_df(spark, []))) == []
