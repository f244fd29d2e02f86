"""Topics, regions, trend starters, reach and erasure, on made-up posts."""

from __future__ import annotations

import datetime as dt
import json
import random
import tempfile
from collections import Counter, defaultdict

import pytest

from postlens.operators import approx, audience, erasure, hashtags, starters, topics
from postlens.plans import erasure_jobs, insight_jobs
from postlens.sources import archive

DAYS = [dt.date(2020, 3, d) for d in range(1, 13)]


def fresh() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_topics_equal_a_walk_over_the_links(spark, seed):
    rng = random.Random(seed)
    tags = [f"t{i}" for i in range(40)]
    posts = []
    for _ in range(60):
        i = rng.randrange(40)
        posts.append([tags[i], tags[(i + rng.choice([0, 1, 1, 2])) % 40].upper()])
    posts += [None, [], ["alone"], ["x", None, "y"]] + [[f"c{i}", f"c{i + 1}"] for i in range(30) for _ in range(i + 1)]
    sets = [{t.lower() for t in (p[:p.index(None)] if None in p else p)} for p in posts if p]
    used = Counter(t for s in sets for t in s)
    both = Counter((a, b) for s in sets for a in s for b in s if a != b)
    near = {}
    for tag in used:
        found = sorted((-n / (used[tag] + used[b] - n), b) for (a, b), n in both.items() if a == tag)
        near[tag] = (found[0][1], -found[0][0]) if found else (None, None)
    links = defaultdict(set)
    for tag, (other, _) in near.items():
        if other:
            links[tag].add(other)
            links[other].add(tag)
    want = {}
    for tag in used:
        seen, todo = {tag}, [tag]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        want[tag] = (min(seen, key=lambda t: (-used[t], t)), *near[tag], used[tag])
    frame = spark.createDataFrame([(p,) for p in posts], "hashtags array<string>")
    assert {r[0]: tuple(r[1:]) for r in topics.hashtag_topics(frame).collect()} == want
    assert topics.hashtag_topics(frame.limit(0)).count() == 0


def test_excess_of_a_country_adds_up_to_nothing(spark):
    rng = random.Random(4)
    posts = [(rng.choice(["FR", "fr", " fr", "", None]), [rng.choice("abcdE") for _ in range(3)]) for _ in range(90)]
    frame = spark.createDataFrame(posts, "country string, hashtags array<string>")
    rows = hashtags.regional_hashtags(frame, 100).collect()
    uses = Counter((c.lower(), t) for c, tags in posts if c is not None for t in {t.lower() for t in tags})
    total = sum(uses.values())
    want = {}
    for c in {c for c, _ in uses}:
        for t in "abcde":
            expected = (sum(n for (d, _), n in uses.items() if d == c) * sum(n for (_, u), n in uses.items() if u == t)) / total
            if uses[c, t] - expected > 1e-9:
                want[c, t] = (uses[c, t], pytest.approx(expected), pytest.approx(uses[c, t] - expected))
    assert {(r.country, r.hashtag): (r.times, r.expected, r.excess) for r in rows} == want
    assert hashtags.regional_hashtags(frame.limit(0)).count() == 0


def test_posts_without_a_place_count_in_the_usual_country(spark):
    posts = [(1, "B"), (1, "a"), (1, None), (1, None), (2, None), (None, "b"), (None, None), (3, ""), (3, None)]
    frame = spark.createDataFrame(posts, "user_id bigint, country string")
    got = {r.country: (r.located, r.assigned, r.times) for r in audience.country_audience(frame).collect()}
    assert got == {"a": (1, 2, 3), "b": (2, 0, 2), "": (1, 1, 2), None: (0, 2, 2)}


def test_followers_are_those_who_came_strictly_later(spark):
    rng = random.Random(6)
    start = dt.datetime(2020, 3, 2, 0, 50)
    posts = [(DAYS[0], "f", 0, 9, "old", start, ["stale"])]
    for line in range(200):
        at = None if line % 17 == 0 else start + dt.timedelta(minutes=rng.randrange(0, 300, 5))
        posts.append((DAYS[1], "f", line, rng.choice([None, *range(1, 12)]), rng.choice([None, "n", "m"]), at,
                      [rng.choice(["stale", "A", "a", "b", "c", "d"])]))
    first = {}
    for _, _, _, user, _, at, (tag,) in posts[1:]:
        if user and at and tag != "stale":
            first[tag.lower(), user] = min(at, first.get((tag.lower(), user), at))
    want = defaultdict(dict)
    for (tag, user), at in first.items():
        if n := sum(t == tag and other > at for (t, _), other in first.items()):
            want[user][tag] = n
    ranked = sorted(want, key=lambda u: (-sum(want[u].values()), u))[:5]
    names = {p[3]: "@" + p[4] for p in posts if p[4]}
    frame = spark.createDataFrame(posts, "day date, seq_file string, seq_line bigint, user_id bigint, screen_name string, "
                                         "created_at timestamp, hashtags array<string>")
    assert [tuple(r) for r in starters.trend_starters(frame, 5).orderBy("rank").collect()] == [
        (i + 1, u, names.get(u), len(want[u]), sum(want[u].values()), min(want[u], key=lambda t: (-want[u][t], t)))
        for i, u in enumerate(ranked)]


def test_weekly_reach_comes_from_the_stored_sketches(spark):
    rng = random.Random(7)
    posts = [(rng.choice([DAYS[0], DAYS[1], DAYS[9]]), rng.choice([None, "a", "A", "b", "c"]), [rng.choice("xyZ"), None, "lost"])
             for _ in range(40)] + [(DAYS[11], "a", None), (None, "a", ["x"])]
    frame = spark.createDataFrame(posts, "day date, screen_name string, hashtags array<string>")
    want = {}
    for day in DAYS:
        for tag in "xyz":
            users = {u for d, u, tags in posts if d and tags and u and 0 <= (day - d).days < 7 and tags[0].lower() == tag}
            if users:
                want[day, tag] = len(users)
    path = fresh()
    insight_jobs.store_sketches(frame, path)

    def reach(*days):
        return {(r.day, r.hashtag): round(r.reach) for r in insight_jobs.weekly_reach(spark, path, *days).collect()}

    assert reach() == want
    assert reach(DAYS[5], DAYS[10]) == {k: n for k, n in want.items() if DAYS[5] <= k[0] <= DAYS[10]}
    insight_jobs.store_sketches(frame, path)  # a repeat changes nothing
    assert reach() == want
    with pytest.raises(ValueError):
        approx.reach_by_day(frame, DAYS[3], DAYS[2])


@pytest.mark.parametrize("text, want", [
    ('["b", "ann", "é/\\u0001"]', '["b","é/\\u0001"]'), ('["ann"]', "[]"), ('[ "anna" ]', '[ "anna" ]'),
    ('["\\u0061nn",null,1]', "[null,1]"), ('["anna", "an', None), ('["bob", "an', '["bob", "an'),
    ('{"times": 3, "users": {"z": 1, "ann": 2, "Ann": 2}}', '{"times":3,"users":{"z":1,"Ann":2}}'),
    ('{"users": {"anna": 1}}', '{"users": {"anna": 1}}'), ('"ann"', None), ('["ann","\\ud800"]', '["\\ud800"]')])
def test_names_leave_stored_values(text, want):
    assert erasure.without_names(text, ["ann"]) == want


def test_an_erased_account_is_gone_everywhere(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    account = erasure_jobs.BUSIEST_ACCOUNT
    path = fresh()
    kept = erasure_jobs.erase_account(spark, folder, path, account)
    before = {name: archive.read_table(spark, folder, name) for name in kept}
    posts = [archive.read_posts(before["tweets"]), archive.posts_from_lines(before["tweet_lines"])]
    names = erasure.account_names(posts, account)
    assert names
    others = [p.where(p.user_id.isNull() | (p.user_id != account)).count() for p in posts]
    after = [archive.read_posts(kept["tweets"]), archive.posts_from_lines(kept["tweet_lines"])]
    assert [p.count() for p in after] == others
    cells = kept["result_cells"].collect()
    for row in cells:
        assert row.row_key not in {f"@{n}" for n in names} or row.table_name not in ("user_counts", "user_hashtags")
        if row.column_name == "hashtags:users" and row.value.endswith("]"):
            assert not set(names) & set(json.loads(row.value))
    again = erasure.cells_without(kept["result_cells"], names)
    assert sorted(map(str, again.collect())) == sorted(map(str, cells))
    old = before["result_cells"].distinct()
    assert old.where("table_name = 'country_counts'").count() == sum(r.table_name == "country_counts" for r in cells)
    with pytest.raises(ValueError):
        erasure_jobs.erase_account(spark, folder, path, account)
