"""Tests for fuzzy name matching, checked against a brute-force search. The misspellings are synthetic."""

from collections import Counter
from random import Random

import pytest

from dealwake.catalog import DEALS
from dealwake.operators.joins import lookup
from dealwake.operators.names import find_nearest_names
from dealwake.plans.quality import suggest_name_repairs
from dealwake.sources.tables import read_replicas
from tests.builders import create_local_df
from tests.comparison import assert_same_rows, collect_rows


def edit_distance(source, target):
    prev_row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        curr_row = [i]
        for j, target_char in enumerate(target):
            curr_row.append(
                min(
                    curr_row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
        prev_row = curr_row
    return prev_row[-1]


def nearest(value, names):
    distance, name = min((edit_distance(value, name), name) for name in names)
    return (name, distance) if distance <= 2 else (None, None)


def misspell(rng, name):
    for _ in range(rng.randrange(1, 4)):
        index = rng.randrange(len(name) + 1)
        name = (
            name[:index]
            + rng.choice(["", "a", "7", "🙂"])
            + name[index + rng.randrange(2) :]
        )
    return name


def create_single_scope_df(spark, texts):
    return create_local_df(
        spark, [("x", text) for text in texts], "scope string, text string"
    )


@pytest.mark.parametrize(
    "max_compared", [0, 3, 10_000], ids=["blanks", "mixed", "chunks"]
)
def test_nearest_names_match_brute_force_search(spark, max_compared):
    rng = Random(0)
    names = {"".join(rng.choices("abÉ ｚ🙂", k=rng.randrange(20))) for _ in range(120)}
    names |= {f"Unit {number:03}" for number in range(0, 300, 4)}
    values = {misspell(rng, name) for name in sorted(names) for _ in range(2)}
    matches_df = find_nearest_names(
        create_single_scope_df(spark, values),
        create_single_scope_df(spark, names),
        max_compared,
    ).drop("scope")
    expected = [(value, *nearest(value, names)) for value in values]
    assert_same_rows(matches_df, [match for match in expected if match[2] is not None])


def test_join_input_grows_linearly_with_serial_number_length(spark, monkeypatch):
    prefix = "".join(Random(0).choices("abcdefgh ", k=252))
    names = [f"{prefix}{number:03}" for number in range(300)]
    values = {
        f"{prefix}1x7": (f"{prefix}107", 1),
        f"?{prefix[1:]}2x5": (f"{prefix}205", 2),
        f"{prefix}xx9": (f"{prefix}009", 2),
    }
    join_input_counts = []

    def counting_lookup(df, lookup_df, keys, how="inner"):
        if how == "inner":
            join_input_counts.append(df.count())
        return lookup(df, lookup_df, keys, how)

    monkeypatch.setattr("dealwake.operators.names.lookup", counting_lookup)
    matches_df = find_nearest_names(
        create_single_scope_df(spark, values), create_single_scope_df(spark, names)
    ).drop("scope")
    assert_same_rows(matches_df, [(value, *match) for value, match in values.items()])
    assert max(join_input_counts) < 40 * 255 * len(values)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_suggestions_cover_every_unknown_name_in_deals(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    replicas = read_replicas(spark, data_dir)
    expected = []
    for column, parent in DEALS.parents.items():
        names = {
            name
            for (name,) in collect_rows(replicas[parent.name].select(column).dropna())
        }
        value_counts = Counter(
            value
            for (value,) in collect_rows(replicas["deals"].select(column).dropna())
        )
        expected += [
            (column, value, value_counts[value], *nearest(value, names))
            for value in value_counts.keys() - names
        ]
    assert_same_rows(suggest_name_repairs(spark, data_dir), expected)
