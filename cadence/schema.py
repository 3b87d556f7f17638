"""Declared schema of the listing table and the roles of its columns."""

from pyspark.sql import types as T

# The 21 listing columns in file order, with their declared types.
LISTING_FIELDS = [
    ("number", T.LongType()),
    ("track_id", T.StringType()),
    ("artists", T.StringType()),
    ("album_name", T.StringType()),
    ("track_name", T.StringType()),
    ("popularity", T.IntegerType()),
    ("duration_ms", T.IntegerType()),
    ("explicit", T.BooleanType()),
    ("danceability", T.FloatType()),
    ("energy", T.FloatType()),
    ("key", T.IntegerType()),
    ("loudness", T.FloatType()),
    ("mode", T.IntegerType()),
    ("speechiness", T.FloatType()),
    ("acousticness", T.FloatType()),
    ("instrumentalness", T.FloatType()),
    ("liveness", T.FloatType()),
    ("valence", T.FloatType()),
    ("tempo", T.FloatType()),
    ("time_signature", T.IntegerType()),
    ("track_genre", T.StringType()),
]

LISTING_COLUMNS = [name for name, _ in LISTING_FIELDS]
VALUE_COLUMNS = LISTING_COLUMNS[1:]  # everything but the listing id

TRACKS = T.StructType([T.StructField(n, t, True) for n, t in LISTING_FIELDS])

# Same columns with number as a 32-bit integer, as delivered in raw CSV files.
TRACKS_CSV = T.StructType(
    [T.StructField(n, T.IntegerType() if n == "number" else t, True) for n, t in LISTING_FIELDS]
)

# Column roles used by the profiler.
NUMERIC_COLUMNS = [
    "popularity", "duration_ms", "danceability", "energy", "key", "loudness", "mode",
    "speechiness", "acousticness", "instrumentalness", "liveness", "valence", "tempo",
    "time_signature",
]
STRING_COLUMNS = ["track_id", "artists", "album_name", "track_name", "track_genre"]
BOOLEAN_COLUMNS = ["explicit"]

# Audio features bounded to [0, 1].
UNIT_FEATURES = [
    "danceability", "energy", "speechiness", "acousticness", "instrumentalness",
    "liveness", "valence",
]

# Features correlated with popularity per genre.
CORRELATED_FEATURES = [
    "duration_ms", "danceability", "energy", "loudness", "speechiness", "acousticness",
    "instrumentalness", "liveness", "valence", "tempo",
]

# Inputs of the learning jobs.
MODEL_NUMERIC_FEATURES = [
    "duration_ms", "danceability", "energy", "key", "loudness", "mode", "speechiness",
    "acousticness", "instrumentalness", "liveness", "valence", "tempo", "time_signature",
]

SNAPSHOTS = T.StructType([
    T.StructField("snapshot_id", T.LongType(), True),
    T.StructField("track_id", T.StringType(), True),
    T.StructField("market", T.StringType(), True),
    T.StructField("observed_at", T.TimestampType(), True),
    T.StructField("ingested_at", T.TimestampType(), True),
    T.StructField("popularity", T.IntegerType(), True),
    T.StructField("play_count", T.LongType(), True),
])

FEED = T.StructType([
    T.StructField("record_id", T.LongType(), True),
    T.StructField("source_file", T.StringType(), True),
    T.StructField("line_no", T.IntegerType(), True),
    T.StructField("received_at", T.TimestampType(), True),
    T.StructField("record", T.StringType(), True),
])

CHANGES = T.StructType(
    [
        T.StructField("change_id", T.LongType(), True),
        T.StructField("number", T.LongType(), True),
        T.StructField("op", T.StringType(), True),
        T.StructField("changed_at", T.TimestampType(), True),
    ]
    + [T.StructField(n, t, True) for n, t in LISTING_FIELDS[1:]]
)
