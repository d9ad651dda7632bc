import hashlib
import random

import pytest

from shopfloor.llm.conversation_tree import conversation_tree, joined_id_hashes

COLUMNS = "conv_id bigint, turn bigint, role string, text string, depth double"


def expected_nodes(conversations: dict) -> set:
    """The tree by plain enumeration: conversations maps conv_id to its list of (role, text)."""
    members, children = {}, {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
            if depth:
                children.setdefault(tuple(turns[:depth - 1]), set()).add(tuple(turns[:depth]))
    leaves, saved, found = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        below = children.get(node, ())
        words = len(node[-1][1].split()) if node else 0
        leaves[node] = sum(leaves[x] for x in below) or 1
        saved[node] = (len(members[node]) - 1) * words + sum(saved[x] for x in below)
        parent = min(members[node[:-1]]) if node else None
        found.add((min(members[node]), len(node), parent, len(members[node]), len(below), leaves[node], saved[node]))
    return found


@pytest.mark.parametrize("shard_members", [1, 3, 1 << 13])
def test_nodes_equal_plain_enumeration_for_any_shard_size(spark, shard_members):
    # Made-up turns over few texts, so that beginnings are shared; one long conversation exists twice.
    draw = random.Random(5)
    conversations = {c: [(draw.choice("ua"), draw.choice(["", "hi", "how are you", " a  b\n"])) for _ in range(draw.randrange(1, 6))]
                     for c in range(150)}
    conversations[500] = conversations[501] = [("u", str(i % 7)) for i in range(400)]
    rows = [(c, t, role, text, 0.5) for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    turnless = spark.createDataFrame([(7,), (900,)], "conv_id bigint")
    tree, ends = conversation_tree(spark.createDataFrame(rows, COLUMNS).repartition(6), turnless, shard_members)
    conversations[900] = []
    assert {tuple(x[2:]) for x in tree.collect()} == expected_nodes(conversations)
    assert {x.conv_id for x in ends.collect()} == set(conversations)


def test_null_roles_and_texts_are_empty_and_come_in_order(spark):
    rows = [(1, None, None, "b", 0.0), (1, 1, "u", None, 0.0), (2, 5, "", "b", 0.0), (2, 6, "u", "", 0.0),
            (None, 1, "u", "x", 0.0)]
    tree, ends = conversation_tree(spark.createDataFrame(rows, COLUMNS))
    assert {tuple(x[2:]) for x in tree.collect()} == expected_nodes({1: [("", "b"), ("u", "")], 2: [("", "b"), ("u", "")]})
    assert [x.ends_sha256 for x in joined_id_hashes(ends).collect()] == [hashlib.sha256(b"1,2").hexdigest()]


def test_no_conversations_give_no_nodes(spark):
    tree, ends = conversation_tree(spark.createDataFrame([], COLUMNS))
    assert tree.count() == 0 and joined_id_hashes(ends).count() == 0
