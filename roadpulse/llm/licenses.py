"""License scans by diagonal voting.

Every document is hashed as rolling pairs of words and joined to the places
of those pairs in a set of license notices. Hits of one notice at one offset
(document place minus notice place) lie on a diagonal and vote for a passage
there. Diagonals next to each other are merged, which bridges inserted or
missing words. A merged passage is then verified: it counts when the notice's
places that follow each other in it, each once, cover enough of the notice.

Many notices differ in a word or two, such as those of the Creative Commons.
Of notices found at the same place only the best match counts.

Short license names are notices too, of which every pair has to match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from roadpulse.llm.tables import keep, whole_row

NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Names that state a license wherever their words stand together.
NAMES = (
    ("gpl", "gnu general public license"),
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("mit", "mit license"),
)
#: What the Creative Commons licenses add to "attribution", by label.
COMMONS = {"cc-by": "", "cc-by-sa": "sharealike", "cc-by-nc": "noncommercial", "cc-by-nd": "noderivatives",
           "cc-by-nc-sa": "noncommercial sharealike", "cc-by-nc-nd": "noncommercial noderivatives"}
#: What stands before "general public license" in the GNU licenses, by label.
GNU = {"gpl": "", "lgpl": "lesser", "agpl": "affero"}
#: Opening sentences of widespread license notices.
NOTICES = (
    *[(label, f"this program is free software you can redistribute it and or modify it under the terms of the gnu {kind} "
              "general public license as published by the free software foundation") for label, kind in GNU.items()],
    *[(label, f"this work is licensed under the gnu {kind} general public license version 3") for label, kind in GNU.items()],
    *[(label, f"this work is licensed under a creative commons attribution {terms} 4 0 international license")
      for label, terms in COMMONS.items()],
    ("cc0", "to the extent possible under law the author has waived all copyright and related or neighboring rights to this work"),
    ("apache", "licensed under the apache license version 2 0 the license you may not use this file except in "
               "compliance with the license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
            "associated documentation files to deal in the software without restriction"),
    ("bsl", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and "
            "accompanying documentation covered by this license"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided "
            "that the following conditions are met"),
    ("zlib", "this software is provided as is without any express or implied warranty in no event will the authors be held "
             "liable for any damages arising from the use of this software"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("epl", "this program and the accompanying materials are made available under the terms of the eclipse public license"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
)
#: Words too frequent for a pair of two of them to point at a notice.
FUNCTION_WORDS = frozenset("a and any are as by for in is it may of on or that the this to under with you".split())


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), NOT_WORD), "")


def _pairs(words: str) -> Column:
    return F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1)))


def _in_order(hits: Column) -> Column:
    """How many notice places of (at, -place) hits follow each other in both the document and the notice.

    The longest rising run of places, by keeping the smallest last place of
    the runs of each length. Of several places at one word only one can count.
    """
    def extend(ends: Column, hit: Column) -> Column:
        place = -hit["back"]
        shorter = F.size(F.filter(ends, lambda e: e < place))
        return F.concat(F.slice(ends, F.lit(1), shorter), F.array(place), F.slice(ends, shorter + 2, F.size(ends)))

    return F.size(F.aggregate(F.sort_array(hits), F.array().cast("array<int>"), extend))


def templates(spark: SparkSession, names=NAMES, notices=NOTICES) -> DataFrame:
    """Places of the notices' word pairs: pair, notice, place, label, whole (all pairs must match), pairs."""
    rows = []
    for k, (label, phrase) in enumerate([*names, *notices]):
        words, whole = phrase.split(), k < len(names)
        used = [(i, a, b) for i, (a, b) in enumerate(zip(words, words[1:], strict=False))
                if whole or not {a, b} <= FUNCTION_WORDS]
        rows += [(a, b, k, i, label, whole, len(used)) for i, a, b in used]
    table = spark.createDataFrame(rows, "a string, b string, notice int, place int, label string, whole boolean, pairs int")
    return table.select(F.xxhash64("a", "b").alias("pair"), "notice", "place", "label", "whole", "pairs")


def scan(docs: DataFrame, text: str = "text", carry: list[str] | None = None, names=NAMES, notices=NOTICES,
         cover: float = 0.6, slack: int = 3) -> DataFrame:
    """License passages of every document, one row for each input row.

    ``row`` holds the carried columns, ``n_words`` the word count, ``names``
    the passages of license names and ``notices`` those of longer notices, as
    arrays of (start, label, score); both are null where there are none.
    ``cover`` is the share of a notice's pairs that must be there in order and
    ``slack`` the number of words by which merged diagonals may differ. A null
    or empty text has no words; a repeated row is a document of its own.
    """
    places = templates(docs.sparkSession, names, notices)
    known = [r["pair"] for r in places.select("pair").distinct().collect()]  # of the notices given, never of documents
    body = docs.select(whole_row(docs, carry).alias("row"), _words(F.coalesce(F.col(f"`{text}`"), F.lit(""))).alias("words"))
    hashed = body.select("row", F.size("words").cast("bigint").alias("n_words"), _pairs("words").alias("pairs"))
    seeds = F.filter(F.transform("pairs", lambda p, i: F.when(p.isin(known), F.struct(p.alias("pair"), i.alias("at")))),
                     lambda s: s.isNotNull())
    rows = keep(hashed.select(F.monotonically_increasing_id().alias("id"), "row", "n_words", seeds.alias("seeds")),
                "license-pairs")

    hits = (rows.select("id", F.explode("seeds").alias("s")).join(F.broadcast(places), F.col("s.pair") == places["pair"])
            .select("id", "notice", "label", "whole", "pairs", "place", (F.col("s.at") - F.col("place")).alias("offset")))
    votes = hits.groupBy("id", "notice", "label", "whole", "pairs", "offset").agg(
        F.collect_set("place").alias("places")).withColumn("votes", F.size("places"))
    names_found = votes.where(F.col("whole") & (F.col("votes") == F.col("pairs"))).select(
        "id", "whole", F.struct(F.col("offset").alias("start"), "label", F.lit(1.0).alias("score")).alias("hit"))

    near = Window.partitionBy("id", "notice").orderBy("offset")
    fresh = F.coalesce((F.col("offset") - F.lag("offset").over(near) > slack).cast("int"), F.lit(1))
    placed = F.transform("places", lambda p: F.struct((F.col("offset") + p).alias("at"), (-p).alias("back")))
    merged = (votes.where(~F.col("whole")).withColumn("fresh", fresh).withColumn("passage", F.sum("fresh").over(near))
              .groupBy("id", "notice", "label", "whole", "pairs", "passage")
              .agg(F.flatten(F.collect_list(placed)).alias("hits"), F.max_by("offset", "votes").alias("offset"))
              .withColumn("score", _in_order(F.col("hits")) / F.col("pairs")))
    # Notices that start before an earlier one ends compete for the same place.
    ends = F.array_max(F.transform("hits", lambda h: h["at"]))
    begins = F.array_min(F.transform("hits", lambda h: h["at"]))
    matched = merged.where(F.col("score") >= cover).select("*", begins.alias("begins"), ends.alias("ends"))
    by_place = Window.partitionBy("id").orderBy("begins", "ends", "notice", "passage")
    apart = F.coalesce((F.col("begins") > F.max("ends").over(by_place.rowsBetween(Window.unboundedPreceding, -1))).cast("int"), F.lit(1))
    placed = matched.withColumn("apart", apart).withColumn("place", F.sum("apart").over(by_place))
    best = placed.groupBy("id", "whole", "place").agg(F.max_by(
        F.struct("offset", "label", "score"), F.struct("score", "pairs", "notice")).alias("best")).select("id", "whole", "best.*")
    notices_found = best.select(
        "id", "whole", F.struct(F.greatest("offset", F.lit(0)).alias("start"), "label", "score").alias("hit"))
    found = names_found.unionByName(notices_found).groupBy("id").agg(
        F.collect_list(F.when(F.col("whole"), F.col("hit"))).alias("names"),
        F.collect_list(F.when(~F.col("whole"), F.col("hit"))).alias("notices"))
    return rows.select("id", "row", "n_words").join(found, "id", "left").drop("id")
