"""Golden answers on a hand-written two-day archive of edge cases.

The posts are made up for the test: a rename within a day, a repeated tag in
two cases, unsorted tags, an empty tag list and an empty country, a post
without an author, a deletion notice, a truncated line, a non-numeric id, an
upper-case language code and a tag entity without text.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from postlens.operators import audience, hashtags, search, triplets, users
from postlens.sources import archive

DAY1 = "\n".join([
    '{"user":{"id_str":"1","screen_name":"ana"},"lang":"en","place":{"country":"France"},"entities":{"hashtags":[{"text":"A"},{"text":"b"},{"text":"c"}]}}',
    '{"user":{"id_str":"1","screen_name":"ana2"},"lang":"en","place":null,"entities":{"hashtags":[{"text":"a"},{"text":"A"},{"text":"b"},{"text":"c"}]}}',
    '{"user":{"id_str":"2","screen_name":"Bo"},"lang":"fr","place":{"country":"FRANCE"},"entities":{"hashtags":[{"text":"d"},{"text":"c"},{"text":"b"},{"text":"a"}]}}',
    '{"user":{"id_str":"3","screen_name":"cy"},"lang":"und","place":{"country":""},"entities":{"hashtags":[]}}',
    '{"lang":"am","entities":{"hashtags":[{"text":"z"}]}}',
    '{"delete":{"status":{"id_str":"9"}}}',
    '{"user":{"id_str":"4","screen_name":"cut"},"lang":"en","entities":{"hash',
])
DAY2 = "\n".join([
    '{"user":{"id_str":"1","screen_name":"ana3"},"lang":"en","place":{"country":"España"},"entities":{"hashtags":[{"text":"a"}]}}',
    '{"user":{"id_str":"2","screen_name":"Bo"},"lang":"fr","entities":{"hashtags":[{"text":"b"},{"text":"c"},{"text":"d"}]}}',
    '{"user":{"id_str":"x","screen_name":"dee"},"lang":"EN","entities":{"hashtags":[{"text":"d"}]}}',
    '{"user":{"id_str":"5","screen_name":"eli"},"lang":"zh","entities":{"hashtags":[{"text":"e"},{},{"text":"f"},{"text":"g"}]}}',
])


@pytest.fixture(scope="module")
def posts(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, body in [("tweet_01_03_2020.nljson", DAY1), ("tweet_02_03_2020.nljson", DAY2)]:
        with open(os.path.join(folder, name), "w", encoding="utf-8") as out:
            out.write(body + "\n")
    lines = archive.read_day_range_files(spark, folder, dt.date(2020, 3, 1), dt.date(2020, 3, 2))
    return archive.posts_from_lines(lines).cache()


def pairs(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_parse_keeps_ten_posts(posts):
    assert posts.count() == 10


def test_top_hashtags(posts):
    assert pairs(hashtags.top_hashtags(posts), "rank", "hashtag", "times") == [
        (1, "a", 5), (2, "b", 4), (3, "c", 4), (4, "d", 3), (5, "e", 1), (6, "z", 1)]


def test_top_hashtags_by_day(posts):
    got = pairs(hashtags.top_hashtags_by_day(posts), "day", "rank", "hashtag", "times")
    d1, d2 = dt.date(2020, 3, 1), dt.date(2020, 3, 2)
    assert got == [(d1, 1, "a", 4), (d1, 2, "b", 3), (d1, 3, "c", 3), (d1, 4, "d", 1), (d1, 5, "z", 1),
                   (d2, 1, "d", 2), (d2, 2, "a", 1), (d2, 3, "b", 1), (d2, 4, "c", 1), (d2, 5, "e", 1)]


def test_rank_slice_all_time(posts):
    ranked = hashtags.top_hashtags(posts)
    assert pairs(hashtags.rank_slice(ranked, 5, 9), "rank", "hashtag") == [(5, "e"), (6, "z")]


def test_hashtag_counts_skip_authorless_posts(posts):
    assert pairs(hashtags.hashtag_counts(posts), "hashtag", "times") == [
        ("a", 5), ("b", 4), ("c", 4), ("d", 3), ("e", 1)]


def test_hashtag_users(posts):
    assert pairs(hashtags.hashtag_users(posts), "hashtag", "users") == [
        ("a", ["Bo", "ana", "ana2", "ana3"]), ("b", ["Bo", "ana", "ana2"]), ("c", ["Bo", "ana", "ana2"]),
        ("d", ["Bo", "dee"]), ("e", ["eli"])]


def test_user_counts_group_by_id_then_handle(posts):
    assert pairs(users.user_counts(posts), "handle", "times") == [
        ("@Bo", 2), ("@ana2", 2), ("@ana3", 1), ("@cy", 1), ("@eli", 1)]


def test_user_hashtags_repeat_once_per_day(posts):
    assert pairs(users.user_hashtags(posts), "handle", "hashtags") == [
        ("@Bo", ["a", "b", "b", "c", "c", "d", "d"]), ("@ana2", ["a", "b", "c"]), ("@ana3", ["a"])]


def test_language_shares(posts):
    got = pairs(audience.language_shares(posts), "language", "times", "share", "total")
    assert [(lang, n, round(s, 5), t) for lang, n, s, t in got] == [
        ("Ahmharic", 1, 16.66667, 6), ("English", 3, 50.0, 6), ("French", 2, 33.33333, 6)]


def test_country_shares(posts):
    got = pairs(audience.country_shares(posts), "country", "times", "share", "total")
    assert got == [("", 1, 25.0, 4), ("españa", 1, 25.0, 4), ("france", 2, 50.0, 4)]


def test_min_share_truncates_both_sides(posts):
    kept = audience.min_share(audience.language_shares(posts), 33.9)
    assert sorted(r.language for r in kept.collect()) == ["English", "French"]


def test_min_share_rejects_out_of_range(posts):
    with pytest.raises(ValueError):
        audience.min_share(audience.language_shares(posts), 100.5)


def test_top_languages_keep_full_total_and_empty_past_end(posts):
    shares = audience.language_shares(posts)
    assert pairs(audience.top_shares(shares, "language", 2), "rank", "language", "total") == [
        (1, "English", 6), (2, "French", 6)]
    assert audience.top_shares(shares, "language", 4).count() == 0


def test_top_triplets_with_author_maps(posts):
    got = pairs(triplets.top_triplets(posts), "triplet", "times", "users")
    assert got == [("a,b,c", 4, {"Bo": 1, "ana": 1, "ana2": 2}), ("a,b,d", 1, {"Bo": 1}),
                   ("a,c,d", 1, {"Bo": 1}), ("b,c,d", 2, {"Bo": 2})]


def test_top_triplet_users_small_cut(posts):
    got = triplets.top_triplet_users(posts, 1000, 3)
    assert pairs(got, "rank", "triplet", "screen_name", "times") == [
        (1, "a,b,c", "ana2", 2), (2, "b,c,d", "Bo", 2), (3, "a,b,c", "Bo", 1)]


def test_influencers_best_pair_per_author(posts):
    got = triplets.influencers(triplets.top_triplet_users(posts))
    assert pairs(got, "position", "screen_name", "triplet", "times") == [
        (1, "Bo", "b,c,d", 2), (2, "ana2", "a,b,c", 2), (3, "ana", "a,b,c", 1)]


def test_influencers_after_single_top_triplet(posts):
    got = triplets.influencers(triplets.top_triplet_users(posts, 1, 1000))
    assert pairs(got, "position", "screen_name", "triplet", "times") == [
        (1, "ana2", "a,b,c", 2), (2, "Bo", "a,b,c", 1), (3, "ana", "a,b,c", 1)]


def test_search_triplets_in_key_order(posts):
    got = search.search_triplets(triplets.top_triplets(posts), "C,D")
    assert [r.triplet for r in got.orderBy("position").collect()] == ["a,c,d", "b,c,d"]


def test_search_user_counts_rejects_empty_pattern(posts):
    with pytest.raises(ValueError):
        search.search_user_counts(users.user_counts(posts), "")


def test_reversed_day_range_is_an_error(spark):
    with pytest.raises(ValueError):
        archive.day_file_names(dt.date(2020, 3, 5), dt.date(2020, 3, 4))


def test_search_without_hits_is_empty(posts):
    assert search.search_user_counts(users.user_counts(posts), "no-such-handle").count() == 0
    assert search.search_hashtags(hashtags.hashtag_profiles(posts), "qqq").count() == 0
