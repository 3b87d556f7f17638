"""Daily genre figures, against a replay of every change in order."""

import datetime
import os
from collections import defaultdict, deque

import pytest

from cadence.operators.changes import merge_changes
from cadence.operators.timeline import genre_timeline
from cadence.sources.tables import changes, listings


def replay(stored, feed):
    state = {r["number"]: (r["track_genre"], r["popularity"]) for r in stored}
    pending = deque(sorted(feed, key=lambda r: (r["changed_at"], r["change_id"])))
    day = pending[0]["changed_at"].date()
    while pending:
        while pending and pending[0]["changed_at"].date() == day:
            r = pending.popleft()
            if r["op"] == "insert":
                state[r["number"]] = (r["track_genre"], r["popularity"])
            elif r["op"] == "delete":
                state.pop(r["number"], None)
            elif r["number"] in state:
                old = state[r["number"]]
                state[r["number"]] = tuple(o if n is None else n for o, n in zip(old, (r["track_genre"], r["popularity"])))
        genres = defaultdict(list)
        for genre, popularity in state.values():
            genres[genre].append(popularity)
        for genre, values in genres.items():
            rated = [v for v in values if v is not None]
            yield day, genre, len(values), sum(rated) / len(rated) if rated else None
        day += datetime.timedelta(days=1)


def by_key(rows):
    return {(r[0], r[1]): (r[2], r[3] if r[3] is None else round(r[3], 9)) for r in map(tuple, rows)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_timeline_equals_replay(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    got = genre_timeline(listings(spark, d), changes(spark, d)).collect()
    want = by_key(replay(listings(spark, d).select("number", "track_genre", "popularity").collect(), changes(spark, d).collect()))
    assert by_key(got) == want and len(got) == len(want)


def test_last_day_summarises_the_merged_catalog(spark, sf001):
    tracks, feed = listings(spark, sf001), changes(spark, sf001)
    timeline = genre_timeline(tracks, feed).collect()
    last = max(r["day"] for r in timeline)
    merged = merge_changes(tracks, feed).groupBy("track_genre").agg({"number": "count", "popularity": "avg"}).collect()
    assert by_key([r for r in timeline if r["day"] == last]) == by_key([(last, *r) for r in merged])


def test_no_changes_give_no_days(spark, sf0001):
    assert genre_timeline(listings(spark, sf0001), changes(spark, sf0001).limit(0)).count() == 0
