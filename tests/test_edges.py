"""Boundary, NULL and tie cases on small tables built here."""


from pyspark.sql import functions as F

from cadence.functions.stats import classify_correlation
from cadence.operators import cohorts, collaborations, contrasts, profile
from cadence.schema import LISTING_COLUMNS, TRACKS


def tracks(spark, rows):
    """Listing rows from dicts; unspecified columns are NULL, number is the position."""
    full = []
    for i, r in enumerate(rows):
        d = {c: None for c in LISTING_COLUMNS}
        d["number"] = i
        d.update(r)
        full.append(tuple(d[c] for c in LISTING_COLUMNS))
    return spark.createDataFrame(full, TRACKS)


def test_numeric_profile_and_all_null(spark):
    df = tracks(spark, [{"popularity": v} for v in range(1, 9)] + [{"popularity": None}])
    s = {r["column"]: r for r in profile.numeric_summary(df, ["popularity", "tempo"]).collect()}
    p = s["popularity"]
    assert (p["count"], p["null_count"], p["mean"]) == (8, 1, 4.5)
    assert abs(p["stddev"] - 2.449490) < 1e-6
    t = s["tempo"]
    assert t["count"] == 0 and t["mean"] is None and t["stddev"] is None
    q = {r["column"]: r for r in profile.quartiles(df, ["popularity", "tempo"], relative_error=0).collect()}
    assert (q["popularity"]["q1"], q["popularity"]["median"], q["popularity"]["q3"], q["popularity"]["iqr"]) == (2, 4, 6, 4)
    assert q["tempo"]["q1"] is None and q["tempo"]["iqr"] is None


def test_frequencies_with_null(spark):
    df = tracks(spark, [{"artists": "a"}, {"artists": "a"}, {"artists": "b"}, {"artists": None},
                        {"explicit": True}, {"explicit": False}, {"explicit": False}])
    first4 = df.where(F.col("number") < 4)
    assert profile.distinct_counts(first4, ["artists"]).first()["distinct_count"] == 3
    top = profile.top_values(first4, ["artists"], k=5).orderBy("rank").collect()
    assert [(r["value"], r["count"]) for r in top] == [("a", 2), ("b", 1), (None, 1)]
    assert top[0]["distinct_count"] == 3
    b = profile.boolean_frequencies(df.where(F.col("number") >= 3)).collect()
    assert [(r["value"], r["count"]) for r in b] == [(False, 2), (True, 1), (None, 1)]


def test_collaborations(spark):
    rows = [("B;A", 10), ("A;B", 30), ("A;G", 50), ("G;H", 90), ("G;H", 90), ("G;H", 90),
            ("A", 40), ("B", 40), (None, 99)]
    df = tracks(spark, [{"artists": a, "popularity": p} for a, p in rows])
    stats = {r["artists"]: (r["count"], r["avg_collab_popularity"]) for r in collaborations.collaboration_stats(df).collect()}
    assert stats == {"A;B": (2, 20.0), "A;G": (1, 50.0), "G;H": (3, 90.0)}
    top = collaborations.top_collaborations(df, k=10).collect()
    got = {r["artists"]: (r["count"], r["least_popular_artist"], r["popularity_diff"]) for r in top}
    assert got == {"A;B": (2, "A", -20.0), "A;G": (1, "A", 10.0)}
    assert collaborations.top_collaborations(df, k=1).first()["artists"] == "A;B"


def test_breakthrough_peers(spark):
    rows = [("t1", "X", 90, 0.875), ("t1", "X", 0, 0.875), ("t2", "X", 30, 0.5), ("t3", "X", 20, 0.25),
            ("y1", "Y", 81, 0.1), ("y2", "Y", 19, 0.1), ("z1", "Z", 80, 0.1), ("z2", "Z", 0, 0.1),
            ("w1", "W", 90, 0.1), ("w1", "W", 0, 0.1)]
    df = tracks(spark, [{"track_id": t, "album_name": a, "popularity": p, "energy": e,
                         "danceability": 0.5, "valence": 0.5} for t, a, p, e in rows])
    got = {r["track_id"]: r for r in contrasts.breakthrough_contrast(df).collect()}
    assert set(got) == {"t1", "w1"}
    assert got["t1"]["avg_album_popularity"] == 35.0
    assert got["t1"]["avg_album_energy"] == 0.375 and got["t1"]["energy_diff"] == 0.5
    assert got["w1"]["avg_album_popularity"] == 45.0 and got["w1"]["avg_album_energy"] is None


def test_classify_boundaries(spark):
    vals = [-0.25, -0.1, -0.05, 0.05, 0.25, None, float("nan")]
    df = spark.createDataFrame([(v,) for v in vals], "r double")
    got = [r[0] for r in df.select(classify_correlation(F.col("r"))).collect()]
    assert got == ["strong_negative", "weak_negative", "neutral", "weak_positive", "strong_positive", "neutral", "neutral"]


def test_longest_danceable(spark):
    df = tracks(spark, [{"track_genre": "g", "danceability": 0.9, "duration_ms": 90000, "popularity": 30},
                        {"track_genre": "g", "danceability": 0.1, "duration_ms": 600000, "popularity": 10}])
    r = contrasts.longest_danceable(df).collect()
    assert len(r) == 1
    assert (r[0]["duration_min"], r[0]["avg_genre_popularity"], r[0]["popularity_diff"],
            r[0]["is_more_popular_than_genre_avg"]) == (1.5, 20.0, 10.0, True)
    f = tracks(spark, [{"danceability": 0.8}])
    assert contrasts.longest_danceable(f).count() == 1  # FLOAT 0.8 widens above 0.8
    d = spark.createDataFrame([(0, 0.8, 1)], "number bigint, danceability double, duration_ms int") \
        .select("*", *[F.lit(None).cast("string").alias(c) for c in ("track_name", "track_genre")],
                F.lit(1).alias("popularity"))
    assert contrasts.longest_danceable(d).count() == 0


def test_consistent_artists(spark):
    rows = [("A", 10, "x"), ("A", 11, "x"), ("A", 12, "y"), ("A", 0, "z"),
            ("B", 10, "x"), ("B", 12, "x"), ("B", 14, "x"), ("C", 10, "x"), ("C", 10, "x"), ("C", 0, "x")]
    df = tracks(spark, [{"artists": a, "popularity": p, "track_genre": g} for a, p, g in rows])
    got = cohorts.consistent_artists(df).collect()
    assert [(r["artists"], r["avg_popularity"], r["stddev_popularity"], r["song_count"], list(r["genres"]), r["num_genres"])
            for r in got] == [("A", 11.0, 1.0, 3, ["x", "y"], 2)]


def test_cohorts(spark):
    rows = [{"track_genre": "g1", "acousticness": 0.9, "popularity": 10}] * 3 + [
        {"track_genre": "g2", "instrumentalness": 0.9, "popularity": 50},
        {"track_genre": "g3", "speechiness": 0.7, "popularity": 25}]
    df = tracks(spark, rows)
    r = cohorts.cohort_comparison(df).first()
    assert r["instrumental_genres"]["average_popularity"] == 30.0
    assert r["vocal_heavy_genres"]["average_popularity"] == 25.0
    assert r["conclusion"] == "instrumental_higher"
    r = cohorts.cohort_comparison(tracks(spark, rows[:4])).first()
    assert r["vocal_heavy_genres"]["count"] == 0 and list(r["vocal_heavy_genres"]["genres"]) == []
    assert r["vocal_heavy_genres"]["average_popularity"] is None and r["conclusion"] == "insufficient_data"


def test_csv_reader_and_validation(spark, tmp_path):
    from cadence.sources.tables import read_tracks_csv, validate_load

    header = ",".join(LISTING_COLUMNS)
    base = ["T1", "A", "Al", "S", "10", "1000", "True", "0.5", "0.5", "1", "-5.0", "1",
            "0.1", "0.1", "0.1", "0.1", "0.1", "120.0", "4", "g"]
    quoted = list(base)
    quoted[3] = '"say ""hi"", then\nleave"'  # a made-up title with quotes, a comma and a line break
    empty = list(base)
    empty[1] = ""
    bad = list(base)
    bad[4] = "oops"  # deliberately corrupted for the test: text in an integer field
    lower = list(base)
    lower[6] = "true"
    lines = [header] + [",".join([str(i)] + r) for i, r in enumerate([quoted, empty, bad, lower])]
    path = tmp_path / "listings.csv"
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    rows = {r["number"]: r for r in read_tracks_csv(spark, str(path)).collect()}
    assert rows[0]["track_name"] == 'say "hi", then\nleave'
    assert rows[1]["artists"] is None
    assert rows[2]["popularity"] is None
    assert rows[0]["explicit"] is True and rows[3]["explicit"] is True
    v = validate_load(spark, str(path)).first()
    assert (v["rows"], v["malformed_rows"], v["null_popularity"], v["null_artists"]) == (4, 1, 1, 1)


def test_near_duplicate_laws(spark):
    from cadence.operators import catalog

    rows = [
        {"track_id": "t1", "track_name": "Night  Drive", "artists": "Ana;Bo"},
        {"track_id": "t2", "track_name": "night drive ", "artists": "BO; ana"},
        {"track_id": "t3", "track_name": "ＮＩＧＨＴ DRIVE", "artists": "Bo;Ana;Ana"},  # full-width letters
        {"track_id": "t4", "track_name": "Night Drive", "artists": "Cy"},
        {"track_id": "t5", "track_name": "   ", "artists": "Ana;Bo"},
    ]
    got = catalog.near_duplicate_tracks(tracks(spark, rows)).collect()
    assert [(r["norm_track_name"], r["norm_artists"], list(r["track_ids"]), r["track_count"]) for r in got] == [
        ("night drive", "ana;bo", ["t1", "t2", "t3"], 3)
    ]
    variants = {r["normalized_name"]: list(r["variants"])
                for r in catalog.artist_name_variants(tracks(spark, rows)).collect()}
    assert variants == {"ana": [" ana", "Ana"], "bo": ["BO", "Bo"]}


def test_report_keeps_nulls_and_text(spark, tmp_path):
    import glob
    import os

    from cadence.sources.sinks import write_report

    df = spark.createDataFrame([("Zoë", None)], "name string, score double")
    path = write_report(df, str(tmp_path / "report"), single_file=True)
    text = "".join(open(f, encoding="utf-8").read() for f in glob.glob(os.path.join(path, "*.json")))
    assert '"name":"Zoë"' in text and '"score":null' in text
    back = spark.read.schema(df.schema).json(path).collect()
    assert [tuple(r) for r in back] == [("Zoë", None)]
