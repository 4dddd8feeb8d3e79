"""Tests for account hierarchies, checked against a naive traversal of each account's parent links."""

from collections import Counter
from random import Random

import pytest

from dealwake.plans.analytics import account_ultimate_parent, revenue_by_account_tree
from tests.builders import replica_row
from tests.comparison import assert_same_rows


def chain(prefix, length, root_parent):
    names = [
        f"{prefix}{number}" for number in Random(length).sample(range(length), length)
    ]
    return dict(zip(names, [root_parent, *names], strict=False))


def cycle(prefix, length):
    edges = chain(prefix, length, None)
    return edges | {next(iter(edges)): next(reversed(edges))}


FORESTS = {
    "long chains": chain("a", 300, None)
    | chain("b", 64, "Nobody")
    | chain("c", 65, "a7"),
    "cycles with tails": cycle("a", 1)
    | cycle("b", 2)
    | cycle("c", 16)
    | cycle("d", 97)
    | chain("e", 70, "c3"),
    "one parent of all": {f"a{number}": "top" for number in range(200)} | {"top": None},
    "random": {
        str(number): str(Random(number).randrange(404)) for number in range(400)
    },
}


def ancestor_path(parents, name):
    """Return the account and its ancestors, stopping at the root or when a cycle is detected."""
    path = {}
    while name in parents and name not in path:
        path[name] = parents[name]
        name = parents[name]
    return list(path)


@pytest.fixture(params=FORESTS)
def parents(request, inputs):
    edges = FORESTS[request.param]
    inputs.add(
        "accounts",
        [
            replica_row(n, account=name, subsidiary_of=edges[name])
            for n, name in enumerate(edges)
        ],
    )
    inputs.add(
        "deals",
        [
            replica_row(n, account=name, close_date=1, close_value=n)
            for n, name in enumerate(edges)
        ],
    )
    return edges


def test_ultimate_parents_match_naive_traversal(spark, inputs, parents):
    def build_expected_row(name):
        path = ancestor_path(parents, name)
        next_parent = parents[path[-1]]
        if next_parent in parents:
            return name, None, None, "cycle"
        return name, path[-1], len(path) - 1, "dangling" if next_parent else "ok"

    assert_same_rows(
        account_ultimate_parent(spark, inputs.path),
        list(map(build_expected_row, parents)),
    )


def test_revenue_rollup_matches_naive_traversal(spark, inputs, parents):
    subtree_sizes, totals = Counter(), Counter()
    for revenue, name in enumerate(parents):
        subtree_sizes.update(ancestor_path(parents, name))
        totals.update(dict.fromkeys(ancestor_path(parents, name), revenue))
    expected = [
        (name, subtree_sizes[name] - 1, revenue, totals[name])
        for revenue, name in enumerate(parents)
    ]
    assert_same_rows(revenue_by_account_tree(spark, inputs.path), expected)
