"""The trie against a plain count of all beginnings."""

import random

from roadwatch.llm.prefix_trie import conversation_sequences, prefix_trie


def plain_nodes(conversations):
    """One row for each distinct beginning: depth and smallest conversation tell nodes apart."""
    members = {}
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv_id)
    nodes = []
    for path, convs in members.items():
        under = [p for p in members if p[: len(path)] == path]
        leaves = [p for p in under if not any(len(q) == len(p) + 1 and q[: len(p)] == p for q in members)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in under if p)
        children = sum(len(p) == len(path) + 1 for p in under)
        nodes.append((len(path), min(convs), min(members[path[:-1]]) if path else None, len(convs), children, len(leaves), saved))
    return sorted(nodes, key=str)


def found_nodes(spark, conversations, capacity):
    rows = [(c, i, role, text, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    rows += [(c, None, None, None, "x") for c in conversations]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, position int, role string, text string, node string")
    columns = ["depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes"]
    nodes = prefix_trie(conversation_sequences(turns.repartition(4)), capacity)
    assert nodes.select("node").distinct().count() == nodes.count()
    return sorted(map(tuple, nodes.select(columns).collect()), key=str)


def test_trie_matches_a_plain_count_at_any_capacity(spark):
    # Chat turns made up for this test.
    draw = random.Random(2)
    turns = [("user", "é"), ("user", ""), ("assistant", "é"), ("", "long text " * 5), ("user:", "x")]
    some = {i: draw.choices(turns, [9, 3, 3, 1, 1], k=draw.randrange(7)) for i in range(150)}
    some |= {1000 + i: some[3] for i in range(40)}
    some[-5] = [("user", "é")] * 300
    some[7] = [("user", "é")] * 250 + [("user", "")]
    some[8] = []
    for capacity in (1, 25, 10_000):
        assert found_nodes(spark, some, capacity) == plain_nodes(some)


def test_null_roles_and_texts_are_empty_and_rows_without_conversation_left_out(spark):
    rows = [(1, 0, None, "a"), (2, 0, "", "a"), (2, 1, "u", None), (None, 0, "u", "b")]
    turns = spark.createDataFrame(rows, "conv_id int, position long, role string, text string")
    nodes = prefix_trie(conversation_sequences(turns)).select("depth", "n_convs", "saved_bytes").collect()
    assert sorted(map(tuple, nodes)) == [(0, 2, 1), (1, 2, 1), (2, 1, 0)]
    assert prefix_trie(conversation_sequences(turns.limit(0))).count() == 0
