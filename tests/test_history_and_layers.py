"""Version history, the box-office cube and layers built one by one, against plain Python on the odd rows."""

from collections import defaultdict
from itertools import product

from feed_tables import read_pandas_rows, rows_of
from reelhouse.plans import warehouse
from reelhouse.plans.analytics import box_office_cube
from reelhouse.plans.current import current_movie_versions, movie_version_history
from reelhouse.sources.feeds import read_feeds
from test_bronze import naive


def test_history_has_every_version_once(spark, odd_dir):
    feed = read_feeds(spark, odd_dir).movie_feed
    stamps = defaultdict(set)
    for row in read_pandas_rows(odd_dir, "movie_feed"):
        stamps[row["id"]].add(naive(row["updated_at"]))
    want = {(i, start, end) for i, own in stamps.items() for start, end in zip(sorted(own), [*sorted(own)[1:], None])}
    rows = rows_of(movie_version_history(feed))
    assert len(rows) == len(want)
    assert {(r["id"], naive(r["valid_from"]), r["valid_to"] and naive(r["valid_to"])) for r in rows} == want
    current = {r["id"]: r for r in rows_of(current_movie_versions(feed))}
    last = [r for r in rows if r["valid_to"] is None]
    assert len(last) == len(current)
    assert all(r[c] == current[r["id"]][c] for r in last for c in r if c not in ("valid_from", "valid_to"))


def test_layers_one_by_one_and_cube(spark, odd_dir, tmp_path):
    feeds, out = read_feeds(spark, odd_dir), str(tmp_path)
    assert warehouse.build_layer(spark, feeds, out, "bronze").count() == 5
    assert warehouse.build_layer(spark, feeds, out, "silver").count() == 20
    assert warehouse.build_layer(spark, feeds, out, "gold").count() == 7
    for name in ("typing_rejects", "orphan_credits"):
        assert spark.read.parquet(f"{warehouse.published_path(spark, out, 'bronze')}/quarantine/{name}").count() > 0

    tables = warehouse.read_silver(spark, warehouse.published_path(spark, out, "silver"))
    names = {r["genre_id"]: r["genre_name"] for r in rows_of(tables["genres"])}
    genres, countries, want = defaultdict(set), defaultdict(set), defaultdict(list)
    for r in rows_of(tables["movie_genres"]):
        genres[r["movie_id"]].add(names[r["genre_id"]])
    for r in rows_of(tables["movie_prod_countries"]):
        countries[r["movie_id"]].add(r["country_id"])
    for r in rows_of(tables["movie_infos"]):
        years = {r["release_date"].year} if r["release_date"] else set()
        for key in product({None} | years, {None} | genres[r["movie_id"]], {None} | countries[r["movie_id"]]):
            want[key].append((r["budget"], r["revenue"]))

    def total(values):
        known = [v for v in values if v is not None]
        return sum(known) if known else None
    found = {tuple(r)[:3]: tuple(r)[3:] for r in box_office_cube(warehouse.SilverTables(tables)).collect()}
    assert found == {k: (len(v), total(b for b, _ in v), total(r for _, r in v)) for k, v in want.items()}
