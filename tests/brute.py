"""Plain-Python versions of the customer loads, giving the expected results in tests."""

from __future__ import annotations


def replay(feed: list[dict], files: list[dict]):
    """Sequential replay of raw and dimension loads; returns (dimension, log)."""
    batch_ts: dict = {}
    for f in files:
        batch_ts[f["batch_id"]] = max(batch_ts.get(f["batch_id"], f["landed_at"]), f["landed_at"])
    order = sorted(batch_ts, key=lambda b: (batch_ts[b], b))
    landed = {f["file_id"]: f for f in files}
    high, key = 0, 0
    dimension, emails, log = [], set(), []
    for b in order:
        rows = sorted((r for r in feed if landed.get(r["file_id"], {}).get("batch_id") == b),
                      key=lambda r: (landed[r["file_id"]]["landed_at"], r["file_id"], r["line_no"], r["row_id"]))
        seen, raw = set(), []
        for p, r in enumerate(rows, 1):
            if r["email"] is None or r["email"] not in seen:
                raw.append((high + p, r["name"], r["email"]))
            if r["email"] is not None:
                seen.add(r["email"])
        high += len(rows)
        selected: dict = {}
        for id_, name, email in raw:
            selected.setdefault(email, (id_, name, email))
        if any(e is None or n is None for _, n, e in selected.values()):
            log.append((b, batch_ts[b], len(rows), len(raw), high, "failed", 0))
            continue
        best: dict = {}
        for id_, name, email in sorted(selected.values()):
            best.setdefault(email.lower(), (id_, name.lower()))
        new = sorted((i, n, e) for e, (i, n) in best.items() if e not in emails)
        for id_, name, email in new:
            key += 1
            dimension.append((key, id_, name, email, batch_ts[b]))
            emails.add(email)
        log.append((b, batch_ts[b], len(rows), len(raw), high, "ok", len(new)))
    return dimension, log
