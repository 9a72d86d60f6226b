"""A transport over an in-memory list of made-up records, for tests.

Options: ``records`` -- the records as ``key;created`` pairs joined by
``|`` -- and ``failing`` -- ``offset`` values that always answer 503.
"""

from __future__ import annotations

import datetime as dt

from civicflow import preset as P


class ListTransport:
    def __init__(self, options: dict):
        self.rows = []
        for item in filter(None, options.get("records", "").split("|")):
            key, created = item.split(";")
            self.rows.append((int(key), dt.datetime.fromisoformat(created)))
        self.failing = set(int(x) for x in filter(None, options.get("failing", "").split(",")))

    def _window(self, start, end):
        return sorted(r for r in self.rows if start <= r[1] < end)

    def count(self, start, end):
        return len(self._window(start, end))

    def fetch(self, start, end, offset, limit):
        if offset in self.failing:
            return 503, "service unavailable"
        lines = [",".join(P.LANDING_COLUMNS)]
        for key, created in self._window(start, end)[offset:offset + limit]:
            lines.append(f"{key},{created:%Y-%m-%dT%H:%M:%S}.000" + "," * (len(P.LANDING_COLUMNS) - 2))
        return 200, "\n".join(lines) + "\n"
