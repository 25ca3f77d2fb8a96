import datetime as dt

import duckdb

from terrace.plans import amount_shift, sessions
from terrace.sources.tables import read_table, table_path

EVENTS = "user_id long, event_ts timestamp_ntz, action string, outcome string"


def at(minutes):
    return dt.datetime(2026, 3, 1, 23, 0) + dt.timedelta(minutes=minutes)


def test_an_export_after_many_denials_is_found_across_midnight(spark):
    # Made-up users: 1 is denied six times around midnight, then exports; the others miss the pattern narrowly.
    rows = [(1, at(40 + 5 * i), "select", "deny") for i in range(6)] + [(1, at(95), "export", "allow"), (1, at(125), "export", "allow"), (1, at(156), "export", "allow")]
    rows += [(2, at(i), "select", "deny") for i in range(4)] + [(2, at(4), "export", "allow")]
    rows += [(3, at(i), "select", "deny") for i in range(5)] + [(3, at(4), "export", "allow"), (3, at(5), "export", "deny")]
    rows += [(4, at(i), "select", "deny") for i in range(5)] + [(4, at(35), "export", "allow")]
    rows += [(5, at(0), "select", "deny")] * 5 + [(5, at(-1), "export", "allow"), (5, at(30), "export", "allow")]
    found = sessions.suspicious_sessions(spark.createDataFrame(rows, EVENTS).repartition(4)).collect()
    assert sorted(map(tuple, found)) == [(1, at(40), at(125), 6, 2, at(95)), (5, at(-1), at(30), 5, 1, at(30))]
    assert sessions.suspicious_sessions(spark.createDataFrame([], EVENTS)).count() == 0


def test_distances_from_summaries_are_close_to_exact_ones(spark, medium):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW purchases AS SELECT * FROM '{table_path(medium, 'purchases')}'")
    exact = {r[:5]: r[5] for r in con.execute(amount_shift.MONTH_DISTANCES_SQL).fetchall()}
    found = amount_shift.month_distances(amount_shift.daily_amounts(read_table(spark, medium, "purchases"))).collect()
    assert {tuple(r)[:5] for r in found} == exact.keys()
    assert all(abs(r.distance - exact[tuple(r)[:5]]) < 0.01 for r in found)


def test_distance_of_months_that_share_no_amount(spark):
    rows = [(i, "1.00" if i < 30 else "2.00", "web", dt.datetime(2026, 1 + i // 30, 3), None) for i in range(60)]
    purchases = spark.createDataFrame(rows + [(90, "n/a", "web", dt.datetime(2026, 5, 1), None)],
                                      "purchase_id long, amount string, channel string, purchased_at timestamp_ntz, currency string")
    assert [tuple(r)[3:] for r in amount_shift.month_distances(amount_shift.daily_amounts(purchases)).collect()] == [(30, 30, 1.0)]
