"""The prefix tree against a plain one. All chat turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

from tessera.llm.conversation_trie import ZFastTrie, prefix_nodes


def plain_tree(talks):
    """Nodes of the tree from ``{conv_id: [(role, text), ...]}``."""
    members = defaultdict(list)
    for c, turns in talks.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    rows = set()
    for path, convs in members.items():
        below = [p for p in members if p[:len(path)] == path]
        childless = [p for p in below if not any(q[:-1] == p and q for q in members)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p)
        ends = ",".join(str(c) for c in sorted(c for c in convs if len(talks[c]) == len(path)))
        rows.add((min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs),
                  sum(1 for q in below if len(q) == len(path) + 1), len(childless), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def made_up_talks():
    rng = random.Random(3)
    talks = {}
    for c in range(1, 160):
        talks[c] = [("user" if d % 2 == 0 else "assistant", rng.choice(["hi", "yes", "né 💬"])) for d in range(rng.choice([1, 2, 3, 5, 9, 17]))]
    for c in range(200, 280):  # one conversation held very often
        talks[c] = [("user", "hi"), ("assistant", "yes")]
    talks[300], talks[301] = [("user", "hi")] * 70, [("user", "hi")] * 69 + [("user", "")]
    talks[302] = []
    return talks


def frame(spark, talks):
    rows = [(c, d, role, text, "x") for c, turns in talks.items() for d, (role, text) in enumerate(turns)]
    return (spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, depth string").repartition(5),
            spark.createDataFrame([(c,) for c in talks], "conv_id bigint"))


def test_tree_equals_a_plain_one(spark):
    talks = made_up_talks()
    for most_turns in (10, 100_000):  # many small tries or one for each task
        got = [tuple(r) for r in prefix_nodes(*frame(spark, talks), most_turns=most_turns).collect()]
        assert len(got) == len(set(got)) and set(got) == plain_tree(talks)


def test_batches_of_any_size_give_the_same_trie():
    talks = made_up_talks()
    paths = []
    for c, turns in talks.items():
        keys = [bytes(16)]
        for turn in turns:
            keys.append(hashlib.md5(keys[-1] + repr(turn).encode()).digest())
        paths.append((c, keys, [0] + [len(t) for _, t in turns]))
    found = []
    for size in (1, 7, len(paths)):
        trie = ZFastTrie()
        for i in range(0, len(paths), size):
            trie.insert(paths[i:i + size])
        for _, keys, _ in paths:
            node, below = trie.exit_node(keys)
            assert node.keys[node.depth] == keys[-1] and below is None
        found.append({tuple(r.items()) for r in trie.beginnings().to_pylist()})
    assert found[0] == found[1] == found[2]
    assert len(found[0]) == len({k for _, keys, _ in paths for k in keys})


def test_nulls_ties_and_empty_tables(spark):
    schema = "conv_id bigint, turn int, role string, text string"
    rows = [(1, None, None, "a"), (1, 0, "user", None), (2, None, "", "a"), (2, 5, "user", ""), (3, 1, "u", "b"), (3, 1, "u", "b"), (None, 1, "u", "c")]
    got = {tuple(r) for r in prefix_nodes(spark.createDataFrame(rows, schema)).collect()}
    assert got == plain_tree({1: [("", "a"), ("user", "")], 2: [("", "a"), ("user", "")], 3: [("u", "b"), ("u", "b")]})
    assert prefix_nodes(spark.createDataFrame([], schema)).count() == 0
