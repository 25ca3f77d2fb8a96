"""Random small feeds: the batch loader and the one-plan dimension equal the plain
sequential replay, keys stay gapless and unique, and a rerun adds nothing."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from brute import replay
from terrace.plans import customers as C
from terrace.store import TableStore

# Made-up addresses, with case and padding variants, and made-up names.
EMAILS = ["ann@x.io", "ANN@x.io", "bo@x.io", " bo@x.io", "", "cy@y.test", "Cy@Y.test", None]
NAMES = ["Ann", "ANN", "Bo", "Σίσυφος", "İlkay", "", None]

FEED = "row_id long, file_id long, line_no int, name string, email string"
FILES = "file_id long, batch_id long, landed_at timestamp_ntz"

lines = st.lists(st.tuples(st.sampled_from(NAMES), st.sampled_from(EMAILS)), min_size=1, max_size=12)
feeds = st.lists(st.tuples(st.integers(1, 3), lines), min_size=1, max_size=5)


def _build(spec):
    files, rows, t0 = [], [], dt.datetime(2026, 1, 1)
    row_id = 0
    for file_id, (batch, file_lines) in enumerate(spec, 1):
        files.append({"file_id": file_id, "batch_id": batch, "landed_at": t0 + dt.timedelta(hours=batch * 10 + file_id)})
        for n, (name, email) in enumerate(file_lines, 1):
            row_id += 1
            rows.append({"row_id": row_id, "file_id": file_id, "line_no": n * 2, "name": name, "email": email})
    return rows, files


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(feeds)
def test_loader_and_plan_equal_sequential_replay(spark, spec):
    import tempfile
    rows, files = _build(spec)
    want_dim, want_log = replay(rows, files)
    feed = spark.createDataFrame([tuple(r.values()) for r in rows], FEED)
    landed = spark.createDataFrame([tuple(f.values()) for f in files], FILES)
    loader = C.CustomerLoader(spark, TableStore(spark, tempfile.mkdtemp(prefix="terrace-prop-")), feed, landed)
    got = sorted(tuple(r) for r in loader.run().collect())
    assert got == sorted(want_dim)
    assert sorted(r[0] for r in got) == list(range(1, len(got) + 1))
    assert sorted(tuple(r) for r in loader.load_log().collect()) == sorted(want_log)
    assert sorted(tuple(r) for r in C.derive_dimension(feed, landed).collect()) == sorted(want_dim)
    assert loader.run().count() == len(want_dim)
