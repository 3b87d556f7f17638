"""Telling apart albums that share a title.

Two listings of a title belong to one album when they share a track or a
credited name, directly or through other listings of that title.  Every
listing is linked to the first one with the same track or name, which joins
the same listings as all pairs would with one link each; a title that holds a
large share of the table is spread over all tasks throughout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.credits import distinct_names
from cadence.operators.components import connected_groups, splittable
from cadence.session import cut_lineage


def album_identities(tracks: DataFrame) -> DataFrame:
    """One row per album, named by its smallest listing number, with listing, track, artist and hit counts.

    Listings without a title are left out; one without track id and names is
    an album of its own.
    """
    titled = tracks.where(F.col("album_name").isNotNull()).withColumn("names", F.coalesce(distinct_names("artists"), F.array()))
    alone = F.col("track_id").isNull() & (F.size("names") == 0)
    # Listings alike in title, track and credit are one node of the graph.
    nodes = cut_lineage(
        titled.groupBy("album_name", "track_id", "names", F.when(alone, F.col("number")).alias("own")).agg(
            F.min("number").cast("bigint").alias("node"), F.count(F.lit(1)).alias("listings"),
            F.sum("popularity").alias("popularity"), F.count("popularity").alias("rated"),
            F.count_if(F.col("popularity") > 80).alias("hits"),
        )
    )
    marks = F.concat(F.transform("names", lambda n: F.concat(F.lit("name "), n)), F.array_compact(F.array(F.concat(F.lit("track "), "track_id"))))
    marked = nodes.select("album_name", "node", F.explode(marks).alias("mark"))
    first = marked.groupBy("album_name", "mark").agg(F.min("node").alias("first"))
    groups = connected_groups(marked.join(splittable(first), ["album_name", "mark"]).select("node", "first"), "node", "first")
    members = cut_lineage(nodes.join(groups, "node", "left").withColumn("first_number", F.coalesce("root", "node")))
    artists = members.select("first_number", F.explode("names").alias("name")).groupBy("first_number").agg(F.count_distinct("name").alias("artists"))
    albums = members.groupBy("first_number").agg(
        F.first("album_name").alias("album_name"), F.sum("listings").alias("listings"),
        F.count_distinct("track_id").alias("distinct_tracks"), F.sum("popularity").alias("popularity"),
        F.sum("rated").alias("rated"), F.sum("hits").alias("hit_listings"),
    )
    return albums.join(artists, "first_number", "left").select(
        "first_number", "album_name", "listings", "distinct_tracks", F.coalesce("artists", F.lit(0)).cast("bigint").alias("distinct_artists"),
        F.try_divide(F.col("popularity").cast("double"), F.col("rated")).alias("avg_popularity"), "hit_listings",
    )
