"""The prefix trie of conversations against a trie built turn by turn, on rows made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from leadspark.llm.conversation_trie import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, name string"


def plain_trie(conversations: dict) -> list:
    members, parents = defaultdict(list), {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
            parents[tuple(turns[:d])] = tuple(turns[:d - 1]) if d else None
    children = defaultdict(list)
    for node, parent in parents.items():
        children[parent].append(node)
    out = []
    for node, ids in members.items():
        below = [x for x in members if x[:len(node)] == node]
        ends = sorted(c for c in ids if len(conversations[c]) == len(node))
        out.append((min(ids), len(node), None if parents[node] is None else min(members[parents[node]]), len(ids),
                    len(children[node]), sum(not children[x] for x in below),
                    sum((len(members[x]) - 1) * len(x[-1][1].split()) for x in below if x),
                    hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(out, key=str)


def found(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.mark.parametrize("seed,longest", [(1, 1), (2, 5), (3, 21)])
def test_equals_plain_trie(spark, seed, longest):
    pick = random.Random(seed)
    conversations = {c * 1500: [(pick.choice(["user", ""]), pick.choice(["a b", "a  b\n", "", "c"]) if d > 2 else "go on")
                                for d in range(pick.randint(0, longest))] for c in range(60)}
    rows = [(c, d or None, role or None, text or None, "x", "y")
            for c, turns in conversations.items() for d, (role, text) in enumerate(turns)]
    pick.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    df = conversation_trie(spark.createDataFrame(rows, SCHEMA).repartition(5), ids)
    assert found(df) == plain_trie(conversations)


def test_many_equal_conversations(spark):
    """A node at which most conversations end is hashed in runs."""
    turns = spark.range(-3000, 20_000).selectExpr("id as conv_id", "0 as turn", "'user' as role",
                                                  "if(id % 5 = 0, string(id), 'same words') as text")
    rows = conversation_trie(turns).where("depth = 1").collect()
    common = max(rows, key=lambda r: r.n_convs)
    ids = [i for i in range(-3000, 20_000) if i % 5]
    assert (common.n_convs, common.saved_tokens, common.conv_id) == (len(ids), 2 * (len(ids) - 1), -2999)
    assert common.ends_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()


def test_repeated_rows_null_ids_and_empty_table(spark):
    rows = [(None, 1, "user", "a", "", ""), (7, 1, "user", "a", "", ""), (7, 1, "user", "a", "", "")]
    df = found(conversation_trie(spark.createDataFrame(rows, SCHEMA)))
    assert [r[:7] for r in df] == [(7, 0, None, 2, 1, 1, 1), (7, 1, 7, 2, 1, 1, 1), (7, 2, 7, 1, 0, 1, 0)]
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0
