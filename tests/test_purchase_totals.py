import datetime as dt

from terrace.plans import purchase_totals as T
from terrace.store import TableStore

SCHEMA = "customer_email string, channel string, purchased_at timestamp_ntz"


def test_a_late_purchase_changes_its_own_day_and_the_periods_around_it(spark, scratch):
    rows = [(f"c{i % 9}@x.io" if i % 5 else None, "web" if i % 2 else "app", dt.datetime(2026, 1, 1) + dt.timedelta(days=i % 45)) for i in range(200)]
    late = [("c1@x.io", "web", dt.datetime(2026, 1, 14, 23)), ("new@x.io", "shop", dt.datetime(2026, 1, 14))]
    store = TableStore(spark, scratch)
    first, every = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(rows + late, SCHEMA)
    T.refresh_totals(store, first, first)
    before, numbers = store.parts(T.DAYS), {r.customer_email: r.customer_no for r in store.read(T.NUMBERS).collect()}
    totals = T.refresh_totals(store, every, spark.createDataFrame(late, SCHEMA)).collect()
    after = store.parts(T.DAYS)
    assert {day for day in before if before[day] != after[day]} == {"2026-01-14"}
    now = {r.customer_email: r.customer_no for r in store.read(T.NUMBERS).collect()}
    assert numbers.items() <= now.items() and sorted(now.values()) == list(range(1, 11))
    want = {}
    for email, channel, at in rows + late:
        for period in T.periods_of([at.date()]):
            for c in (channel, None):
                want.setdefault((*period, c), []).append(email)
    assert sorted(map(tuple, totals), key=repr) == sorted(((*k, len(v), len(set(v) - {None})) for k, v in want.items()), key=repr)


def test_totals_of_no_purchases(spark, scratch):
    none = spark.createDataFrame([], SCHEMA)
    assert T.refresh_totals(TableStore(spark, scratch), none, none).count() == 0
