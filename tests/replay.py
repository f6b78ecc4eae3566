"""The monthly load in plain Python: deduplicated records applied to a history, one period after another."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from regista.layout import ATTRIBUTES, BUSINESS_COLUMNS, END, FIRST_START, HISTORY_COLUMNS, OPEN_END, PERIOD, START

# A run id is free, so rows are compared without it.
COMPARED = [c for c in HISTORY_COLUMNS if c != "cd_log_proceso"]


def plain_rows(df) -> list[dict]:
    return [r.asDict() for r in df.collect()]


def as_counter(rows) -> Counter:
    return Counter(tuple(r[c] for c in COMPARED) for r in rows)


def month_day(period: int) -> dt.date:
    return dt.date(period // 100, period % 100, 1)


def replay(history: list[dict], records: list[dict], periods: list[int]) -> tuple[list[dict], dict[int, dict]]:
    """The history after ``periods``, and for each the number of new, changed, same and absent companies
    with the size of the history after it."""
    rows = [dict(r) for r in history]
    counts = {}
    for period in periods:
        n = Counter()
        opened = {}
        for r in rows:
            if r[END] == OPEN_END:
                opened.setdefault(r["nu_cuit"], []).append(r)
        incoming = {r["nu_cuit"]: r for r in records if r["period"] == period}
        for key, record in incoming.items():
            stored = opened.get(key, [])
            values = [record[a] for a in ATTRIBUTES]
            if stored and all([s[a] for a in ATTRIBUTES] == values for s in stored):
                n["same"] += 1
                continue
            n["changed" if stored else "new"] += 1
            for s in stored:
                s[END] = month_day(period) - dt.timedelta(days=1)
            start = month_day(period) if stored else FIRST_START
            rows.append({**{c: record[c] for c in BUSINESS_COLUMNS}, START: start, END: OPEN_END, PERIOD: period})
        n["absent"] = len(set(opened) - set(incoming))
        n["history_rows"], n["open_rows"] = len(rows), sum(r[END] == OPEN_END for r in rows)
        counts[period] = dict(n)
    return rows, counts
