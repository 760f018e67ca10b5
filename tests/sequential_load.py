"""A plain, one-batch-at-a-time statement of the user batch load rules."""

from __future__ import annotations

import pandas as pd


def _too_long(v, n):
    return v is not None and not pd.isna(v) and len(str(v).rstrip(" ")) > n


def sequential_decisions(feed: pd.DataFrame) -> dict[int, tuple]:
    lines = feed.drop_duplicates(["batch_id", "line_no"])
    taken: set[int] = set()
    out = {}
    order = (lines.groupby("batch_id")["received_at"].min().reset_index()
             .sort_values(["received_at", "batch_id"]))
    for batch_id, received_at in zip(order["batch_id"], order["received_at"]):
        rows = lines[lines["batch_id"] == batch_id]
        ids = [None if pd.isna(v) else int(v) for v in rows["user_id"]]
        counts = pd.Series([i for i in ids if i is not None]).value_counts().to_dict()
        pk = nn = ml = 0
        for i, name, email in zip(ids, rows["user_name"], rows["email"]):
            if i is None or counts.get(i, 0) > 1 or i in taken:
                pk += 1
            if name is None or (not isinstance(name, str) and pd.isna(name)):
                nn += 1
            if _too_long(name, 30) or _too_long(email, 50):
                ml += 1
        accepted = pk == 0 and nn == 0 and ml == 0
        if accepted:
            taken.update(ids)
        out[int(batch_id)] = (len(rows), accepted, pk, nn, ml)
    return out


def sequential_rejected_lines(feed: pd.DataFrame) -> dict[tuple[int, int], tuple]:
    """(batch_id, line_no) -> (user_id, primary_key, not_null, max_length) for the
    lines of rejected batches that break at least one rule."""
    lines = feed.drop_duplicates(["batch_id", "line_no"])
    taken: set[int] = set()
    out = {}
    order = (lines.groupby("batch_id")["received_at"].min().reset_index()
             .sort_values(["received_at", "batch_id"]))
    for batch_id in order["batch_id"]:
        rows = lines[lines["batch_id"] == batch_id]
        ids = [None if pd.isna(v) else int(v) for v in rows["user_id"]]
        counts = pd.Series([i for i in ids if i is not None]).value_counts().to_dict()
        flags = []
        for i, name, email, line in zip(ids, rows["user_name"], rows["email"], rows["line_no"]):
            pk = i is None or counts.get(i, 0) > 1 or i in taken
            nn = name is None or (not isinstance(name, str) and pd.isna(name))
            ml = _too_long(name, 30) or _too_long(email, 50)
            flags.append((int(batch_id), int(line), i, pk, nn, ml))
        if not any(f[3] or f[4] or f[5] for f in flags):
            taken.update(ids)
            continue
        for b, line, i, pk, nn, ml in flags:
            if pk or nn or ml:
                out[(b, line)] = (i, pk, nn, ml)
    return out
