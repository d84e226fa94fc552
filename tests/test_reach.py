"""Media plans against picking apps one by one from plain sets."""

import random

from adspend.plans import reach
from adspend.session import fresh_run_dir


def greedy(rows, count):
    users = {}
    for app, user in rows:
        if app:
            users.setdefault(app, set()).add(user)
    seen, plan = set(), []
    while len(plan) < count:
        app = min((a for a in users), key=lambda a: (-len(users[a] - seen), a), default=None)
        if app is None or not users[app] - seen:
            break
        new = len(users[app] - seen)
        seen |= users[app]
        plan.append((len(plan) + 1, app, len(users[app]), new, len(seen)))
    return plan


def test_each_pick_adds_most_new_users(spark):
    rng = random.Random(6)
    rows = [(f"app{rng.randrange(12)}", f"u{int(rng.paretovariate(0.6)) % 90}") for _ in range(400)]
    rows += [("", "nobody"), ("App0", ""), ("App0", "")]
    shown = spark.createDataFrame(rows, "AppID string, Uuid string")
    for count in (3, 50):
        got = sorted(map(tuple, reach.reach_plan(shown, fresh_run_dir(spark, "plan"), count).collect()))
        assert got == greedy(rows, count)
    assert reach.reach_plan(shown.limit(0), fresh_run_dir(spark, "plan")).count() == 0
