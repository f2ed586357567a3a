"""Feed reports against brute-force Python over the small copy with odd rows."""

from collections import defaultdict

from feed_tables import read_pandas_rows
from reelhouse.plans import feed_checks
from reelhouse.plans.current import current_credit_versions, current_movie_versions
from reelhouse.sources.feeds import read_feeds
from test_bronze import naive


def test_late_versions(spark, odd_dir):
    feeds = read_feeds(spark, odd_dir)
    got = {(r["id"], naive(r["updated_at"]), naive(r["delivered_at"]), r["source_file"], naive(r["superseded_at"]))
           for r in feed_checks.late_versions(feeds.movie_feed).collect()}
    rows = read_pandas_rows(odd_dir, "movie_feed")
    by_id = defaultdict(list)
    for r in rows:
        by_id[r["id"]].append(r)
    expected = set()
    for r in rows:
        earlier = [o["updated_at"] for o in by_id[r["id"]] if o["delivered_at"] < r["delivered_at"]]
        if earlier and max(earlier) > r["updated_at"]:
            expected.add((r["id"], naive(r["updated_at"]), naive(r["delivered_at"]), r["source_file"],
                          naive(max(earlier))))
    assert got == expected and got


def test_version_conflicts(spark, odd_dir):
    feeds = read_feeds(spark, odd_dir)
    got = {(r["id"], naive(r["updated_at"])): (r["variant_count"], r["row_count"])
           for r in feed_checks.version_conflicts(feeds.movie_feed).collect()}
    rows = read_pandas_rows(odd_dir, "movie_feed")
    contents, counts = defaultdict(set), defaultdict(int)
    for r in rows:
        key = (r["id"], naive(r["updated_at"]))
        contents[key].add(tuple((k, v) for k, v in r.items() if k not in ("delivered_at", "source_file")))
        counts[key] += 1
    expected = {k: (len(v), counts[k]) for k, v in contents.items() if len(v) >= 2}
    assert got == expected


def test_profile_raw_columns(spark, odd_dir):
    feeds = read_feeds(spark, odd_dir)
    got = {(r["table_name"], r["column_name"]): r for r in
           feed_checks.profile_raw_columns(feeds.movie_feed, feeds.credit_feed).collect()}
    for table in ["movie_feed", "credit_feed"]:
        rows = read_pandas_rows(odd_dir, table)
        text_cols = [c for c, v in rows[0].items() if c not in ("id", "movie_id", "updated_at", "delivered_at")]
        for c in text_cols:
            vals = [r[c] for r in rows]
            g = got[(table, c)]
            assert g["row_count"] == len(rows)
            assert g["null_count"] == sum(v is None for v in vals)
            assert g["empty_count"] == sum(v == "" for v in vals)
            assert g["blank_count"] == sum(v is not None and v != "" and v.strip(" ") == "" for v in vals)
            assert g["padded_count"] == sum(v is not None and v.strip(" ") != "" and v.strip(" ") != v for v in vals)
            assert g["zero_count"] == sum(v == "0" for v in vals)
    assert len(got) == 24


def test_delivery_file_stats(spark, odd_dir):
    feeds = read_feeds(spark, odd_dir)
    got = {(r["table_name"], r["source_file"]): (r["row_count"], r["distinct_rows"], r["record_count"])
           for r in feed_checks.delivery_file_stats(feeds.movie_feed, feeds.credit_feed).collect()}
    expected = {}
    for table, key in [("movie_feed", "id"), ("credit_feed", "movie_id")]:
        files = defaultdict(list)
        for r in read_pandas_rows(odd_dir, table):
            files[r["source_file"]].append(r)
        for f, rs in files.items():
            expected[(table, f)] = (len(rs), len({tuple(r.items()) for r in rs}), len({r[key] for r in rs}))
    assert got == expected


def test_orphans_and_movies_without_credits(spark, odd_dir):
    feeds = read_feeds(spark, odd_dir)
    movie_ids = {r["id"] for r in read_pandas_rows(odd_dir, "movie_feed")}
    credit_ids = {r["movie_id"] for r in read_pandas_rows(odd_dir, "credit_feed")}
    orphans = {r["movie_id"] for r in feed_checks.orphan_credits(
        current_credit_versions(feeds.credit_feed), feeds.movie_feed).collect()}
    assert orphans == credit_ids - movie_ids
    without = {r["id"] for r in feed_checks.movies_without_credits(
        current_movie_versions(feeds.movie_feed), feeds.credit_feed).collect()}
    assert without == movie_ids - credit_ids
