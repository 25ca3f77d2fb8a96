import itertools
import random

import pytest

from terrace.plans import discovery


def all_keys(columns, rows):
    """Smallest keys by trying every set of columns."""
    rows, found = set(rows), []
    for n in range(1, len(columns) + 1):
        for places in itertools.combinations(range(len(columns)), n):
            values = [tuple(r[i] for i in places) for r in rows]
            if rows and None not in itertools.chain(*values) and len(set(values)) == len(rows) and not any(set(k) <= set(places) for k in found):
                found.append(places)
    return sorted(sorted(columns[i] for i in k) for k in found)


@pytest.mark.parametrize("seed", range(4))
def test_candidate_keys_equal_trying_every_set(spark, seed):
    rng = random.Random(seed)
    kinds = [2, 3, 4, 5, 3, 40]
    rows = [tuple(None if i == 3 and seed % 2 and rng.random() < 0.1 else rng.randrange(k) for i, k in enumerate(kinds)) for _ in range(12 + 12 * seed)]
    table = spark.createDataFrame(rows + rows[:3], "b int, a int, c int, d int, f int, e int")
    assert discovery.candidate_keys(table) == all_keys(table.columns, rows)


def test_keys_of_tables_without_any(spark):
    schema = "a int, b int"
    assert discovery.candidate_keys(spark.createDataFrame([], schema)) == []
    assert discovery.candidate_keys(spark.createDataFrame([(1, None), (1, 2)], schema)) == []
    assert discovery.candidate_keys(spark.createDataFrame([(1, 2), (1, 2)], schema)) == [["a"], ["b"]]


def test_references_equal_comparing_every_pair_of_columns(spark):
    rng = random.Random(1)
    # Made-up tables: orders point to people by id and, loosely written, by name.
    tables = {"people": ("id bigint, name string, born date", [(i, f"Name {i}", None) for i in range(30)]),
              "orders": ("person int, who string, note string", [(rng.choice([3, 3, rng.randrange(40), None]), rng.choice([" NAME 3\t", "name 9", None]), None) for _ in range(80)]),
              "empty": ("id bigint", [])}
    found = discovery.discover_references({n: spark.createDataFrame(rows, schema) for n, (schema, rows) in tables.items()}).collect()
    columns = {}
    for name, (schema, rows) in tables.items():
        for i, field in enumerate(schema.split(", ")):
            column, kind = field.split()
            values = [v.strip(" \t").lower() if isinstance(v, str) else v for v in (r[i] for r in rows) if v is not None]
            if values and kind != "date":
                columns[name, column] = values
    want = []
    for (child, a), (parent, b) in itertools.permutations(columns.items(), 2):
        share = sum(v in set(b) for v in a) / len(a)
        if child[0] != parent[0] and share >= 0.5:
            want.append((*child, *parent, share, len(set(a) & set(b)) / len(set(b))))
    assert sorted(map(tuple, found)) == sorted(want) and len(want) == 2


def test_only_numbers_move_when_a_key_is_tried(spark):
    table = spark.createDataFrame([("x" * 1000, 1), ("x" * 1000, 2), ("y", 3)], "a string, b int")
    groups = discovery.rows_by_values(table, ["a"])
    assert [kind for _, kind in groups.dtypes] == ["bigint", "int", "bigint", "bigint"]
    assert groups.count() == 2 and groups.where("a <> b").count() == 1
