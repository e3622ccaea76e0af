"""A fake API service for the tests that needs no network access."""

import datetime as dt
import json
from urllib.parse import parse_qs, urlsplit

from civitally.sources.service import Endpoint, LiveService

URL = "http://service.invalid/r"
DAYS = [dt.date(2025, 3, day) for day in (1, 2, 3, 4)]


def service(spark, daily_counts=(0, 3, 4, 5), failing=(), **options):
    """Build a fake service with ``daily_counts`` records. ``failing`` days return 503 after page 1."""
    counts_by_day = {str(day): count for day, count in zip(DAYS, daily_counts)}
    failing_days = [str(day) for day in failing]

    def transport(url, _):
        params = {
            name: values[0] for name, values in parse_qs(urlsplit(url).query).items()
        }
        day = params["$where"].split("'")[1][:10]
        offset = int(params["$offset"])
        if day in failing_days and offset > 0:
            return 503, "<html>busy</html>"
        records = [
            {"unique_key": f"{day[-1]}{n}", "created_date": f"{day}T0{n}:00:00.000"}
            for n in range(counts_by_day[day])
        ]
        return 200, json.dumps(records[offset : offset + int(params["$limit"])])

    endpoint = Endpoint(URL, 2, transport=transport, retry_pauses=(0,), **options)
    return LiveService(spark, endpoint)
