import collections
import datetime as dt
import random

import pytest

from terrace.operators.groups import connected_groups
from terrace.plans import adaptive_release, identities


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def people(pairs):
    """Groups of addresses by comparing every two of them."""
    names = collections.defaultdict(set)
    for name, address in pairs:
        names[address].add(name)
    leader = {a: a for a in names}
    linked = [(a, b) for a in names for b in names if a < b and names[a] & names[b] - {""}
              and [c for c in a if c in "0123456789"] == [c for c in b if c in "0123456789"] and edits(a, b) <= max(len(a), len(b)) // 4]
    for _ in names:
        for a, b in linked:
            leader[a] = leader[b] = min(leader[a], leader[b])
    return leader


def test_variants_of_an_address_make_one_person(spark):
    rng = random.Random(5)
    # Made-up people whose addresses come with typing errors, and some who share a name.
    rows, owner = [], {}
    for person in range(40):
        address = "".join(rng.choice("abcdefghijklmnop") for _ in range(14)) + f"{person % 4}@mail.example"
        for _ in range(4):
            at = rng.randrange(12)
            variant = rng.choice([address, address[:at] + "q" + address[at + 1:], address[:at] + address[at + 1:], address[:at] + "é" + address[at:]])
            owner[variant] = person
            rows.append((f"Name {person // 3}", rng.choice([variant, f" {variant.upper()}\t"])))
    odd = [(None, "x@y.io"), ("", "x@y.ia"), ("a", None), ("a", " "), ("n", "x@y.io")]
    found = identities.link_identities(spark.createDataFrame(rows + odd, "name string, email string")).collect()
    clean = [((n or "").strip(" \t").lower(), e.strip(" \t").lower()) for n, e in rows + odd if e and e.strip(" \t")]
    want, records = people(clean), collections.Counter(e for _, e in clean)
    sizes = collections.Counter(want.values())
    assert sorted(map(tuple, found)) == sorted((a, k, sizes[k], records[a]) for a, k in want.items())
    keys = {r.address: r.person_key for r in found}
    pairs = [(a, b) for a in owner for b in owner if a < b]
    linked, same = {p for p in pairs if keys[p[0]] == keys[p[1]]}, {p for p in pairs if owner[p[0]] == owner[p[1]]}
    assert len(linked & same) / len(linked) > 0.95 and len(linked & same) / len(same) > 0.95


def test_long_chains_and_stars_end_in_one_group(spark):
    chain = [(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(1, 30)] + [(200, 200), (None, 5)]
    found = connected_groups(spark.createDataFrame(chain, "a long, b long")).collect()
    assert sorted(map(tuple, found)) == [(i, 0) for i in range(61)] + [(i, 100) for i in range(100, 130)]
    assert connected_groups(spark.createDataFrame([], "a long, b long")).count() == 0


def cut(rows, k):
    """Final groups of (day, amount) rows, by the rule as it reads."""
    options = sorted((0, 1), key=lambda i: -len({r[i] for r in rows}))
    for i in options:
        middle = sorted(r[i] for r in rows)[-(-len(rows) // 2) - 1]
        low, high = [r for r in rows if r[i] <= middle], [r for r in rows if r[i] > middle]
        if min(len(low), len(high)) >= k:
            return cut(low, k) + cut(high, k)
    return [rows]


@pytest.mark.parametrize("small", [1 << 17, 12])
def test_adaptive_groups_follow_the_rule_whoever_cuts_them(spark, small, monkeypatch):
    monkeypatch.setattr(adaptive_release, "SMALL_GROUP", small)
    rng = random.Random(small)
    rows = [("web", "EUR", dt.datetime(2026, 1, 1 + rng.randrange(9), 5), rng.randrange(-300, 9000) / 100) for _ in range(150)]
    rows += [("app", "EUR", dt.datetime(2026, 1, 1), 5.0)] * 40 + [("app", "USD", dt.datetime(2026, 1, 1), 5.0)] * 4 + [("shop", "USD", dt.datetime(2026, 1, 1 + i), 5.0) for i in range(5)]
    clean = spark.createDataFrame(rows, "channel string, currency string, purchased_at timestamp_ntz, amount double")
    groups = collections.defaultdict(list)
    for channel, currency, at, amount in rows:
        groups[channel, currency].append((at.date(), round(amount * 100)))
    want = [(*key, min(d for d, _ in part), max(d for d, _ in part), min(a for _, a in part), max(a for _, a in part), len(part))
            for key, held in groups.items() if len(held) >= 5 for part in cut(held, 5)]
    found = adaptive_release.adaptive_release(clean.withColumn("amount", clean.amount.cast("decimal(14,2)"))).collect()
    assert sorted((*r[:4], int(r[4] * 100), int(r[5] * 100), r[6]) for r in found) == sorted(want)
    assert all(r.purchases >= 5 for r in found)
