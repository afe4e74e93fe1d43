import random
from datetime import datetime, timedelta

import pytest

from fleetlens.operators import reply_threads as rt

SCHEMA = "reply_id long, board_id long, parent_id long, createdAt timestamp_ntz"


def _walk(replies):
    """Reading order by plain recursion from every first reply."""
    board = {r[0]: r[1] for r in replies}
    below = {}
    for reply_id, own, parent, at in replies:
        known = parent if board.get(parent) == own else None
        below.setdefault((own, known), []).append((at, reply_id))
    found = {r[0]: (r[0], r[1], None, None, None) for r in replies}
    for own in set(board.values()):
        todo = [(r, r, 0) for _, r in sorted(below.get((own, None), []), reverse=True)]
        place = 0
        while todo:
            reply_id, root, depth = todo.pop()
            place += 1
            found[reply_id] = (reply_id, own, root, depth, place)
            todo += [(r, root, depth + 1) for _, r in sorted(below.get((own, reply_id), []), reverse=True)]
    return sorted(found.values())


@pytest.mark.parametrize("block", [7, 100_000])
def test_threads_equal_a_plain_walk(spark, monkeypatch, block):
    monkeypatch.setattr(rt, "BLOCK", block)
    rng = random.Random(4)
    start = datetime(2025, 1, 1)
    # Most replies belong to post 1; parents may be missing, of another post, later or in a circle.
    replies = [
        (i, rng.choice([1, 1, 1, 2, 3]), rng.choice([None, rng.randint(1, 130), max(1, i - 1)]), start + timedelta(hours=rng.randint(0, 5)))
        for i in range(1, 121)
    ]
    replies += [(200 + i, 4, 199 + i if i else None, start) for i in range(40)]  # one deep chain
    replies += [(300, 5, 301, start), (301, 5, 300, start), (302, 5, 301, start), (303, 5, 303, start), (304, 5, None, start)]
    got = rt.reply_threads(spark.createDataFrame(replies, SCHEMA))
    assert sorted(map(tuple, got.collect())) == _walk(replies)


def test_no_replies(spark):
    assert rt.reply_threads(spark.createDataFrame([], SCHEMA)).collect() == []
