"""Copied and slightly edited posts, each with its original.

Two posts are near copies if they share at least four fifths of their words. Each
post becomes a set of words, and equal sets are joined once, however often a text was
copied. Sets that are near copies must share two of the first words of both when these
are ordered from the rarest to the most frequent, so only pairs of those words are
joined. A single word, however rare, would meet ever more posts as these grow in number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakefeeds.functions.text import TOKEN_CHARS
from lakefeeds.functions.timecols import parse_utc_instant
from lakefeeds.operators.discussion import latest_posts
from lakefeeds.session import materialize

# Posts holding a pair of words that are compared first: a copy's original is nearly always among them.
FIRST = 8


def word_sets(pages: DataFrame) -> DataFrame:
    """Posts with a valid creation time as (``post``, ``words``); ``post`` sorts by time, then id."""
    runs = F.regexp_extract_all("text", F.lit(f"([{TOKEN_CHARS}]+)"), F.lit(1))
    return (latest_posts(pages, ["created_at", "text"])
            .select(F.struct(parse_utc_instant("created_at").alias("created"), "id").alias("post"),
                    F.array_sort(F.array_distinct(F.transform(runs, F.lower))).alias("words"))
            .where(F.col("post.created").isNotNull() & (F.size("words") > 0)))


def _postings(sets: DataFrame) -> DataFrame:
    """(pair, post, n, pos) of the rarest words of each set, enough to meet every near copy.

    A near copy of a set of n words shares at least 4n/5 of them, so the two rarest shared
    words are among the n/5 + 2 rarest of each. ``pair`` is a hash of two such words; if they
    are the first shared ones, at most ``n - pos`` words of the set are shared. Pairs that
    one set alone holds are left out, and so are sets of less than four words, which have no
    near copies but equal ones.
    """
    words = sets.where(F.size("words") >= 4).select("post", F.explode("words").alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("sets"))
    ordered = (words.join(counts, "word").groupBy("post")
               .agg(F.array_sort(F.collect_list(F.struct("sets", "word"))).alias("w")))
    n = F.size("w")
    rarest = ordered.select("post", n.alias("n"), F.slice(
        "w.word", 1, n - F.ceil(n * 4 / 5).cast("int") + 2).alias("rare"))
    pairs = (rarest.select("post", "n", "rare", F.posexplode("rare").alias("place", "word"))
             .where(F.col("place") > 0)
             .select("post", "n", (F.col("place") - 1).alias("pos"), "word",
                     F.explode(F.slice("rare", F.lit(1), F.col("place"))).alias("rarer"))
             .select("post", "n", "pos", F.xxhash64("rarer", "word").alias("pair")))
    shared = pairs.groupBy("pair").agg(F.count(F.lit(1)).alias("sets")).where(F.col("sets") > 1)
    return pairs.join(shared.select("pair"), "pair")


def _pairs(later: DataFrame, earlier: DataFrame, bound: str) -> DataFrame:
    """Pairs of a set and one that precedes its ``bound``, if their sizes and the places
    of the shared words allow enough words in common."""
    a, b = later.alias("a"), earlier.alias("b")
    smaller = F.least(F.col("a.n"), F.col("b.n"))
    rest = F.least(F.col("a.n") - F.col("a.pos"), F.col("b.n") - F.col("b.pos"))
    return (a.join(b, (F.col("a.pair") == F.col("b.pair")) & (F.col("b.post") < F.col(f"a.{bound}"))
                   & (5 * smaller >= 4 * F.greatest("a.n", "b.n"))
                   & (9 * rest >= 4 * (F.col("a.n") + F.col("b.n"))))
            .select(F.col("a.post").alias("post"), F.col("b.post").alias("other")).distinct())


def _earliest(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Of each post's pairs, the earliest ``other`` that is a near copy, with the similarity."""
    both = (pairs.join(sets, "post")
            .join(sets.select(F.col("post").alias("other"), F.col("words").alias("others")), "other"))
    shared = F.size(F.array_intersect("words", "others"))
    either = F.size("words") + F.size("others") - shared
    return (both.select("post", "other", shared.alias("shared"), either.alias("either"))
            .where(5 * F.col("shared") >= 4 * F.col("either"))
            .groupBy("post").agg(F.min(F.struct("other", (F.col("shared") / F.col("either"))
                                                .alias("similarity"))).alias("found")))


def copied_posts(pages: DataFrame, first: int = FIRST) -> DataFrame:
    """Posts that have an earlier near copy: ``id``, ``original_id`` and ``similarity``.

    The original is the earliest of all near copies of a post (ties: smaller id).

    A campaign of many variants would give very many pairs. So each set first meets
    only the ``first`` earliest posts that hold one of its pairs of words. Others are joined
    afterwards, and only where they may still be earlier than the copy found so far.
    """
    posts = materialize(word_sets(pages))
    sets = materialize(posts.groupBy("words").agg(F.min("post").alias("post")))
    by_time = Window.partitionBy("pair").orderBy("post")
    postings = materialize(_postings(sets))
    heads = materialize(postings.withColumn("place", F.row_number().over(by_time))
                        .where(F.col("place") <= first))
    quick = materialize(_earliest(_pairs(postings, heads, "post"), sets))
    # The last post met so far of each pair that more posts hold.
    met = heads.where(F.col("place") == first).select("pair", F.col("post").alias("met"))
    bound = F.coalesce("found.other", "post")
    open_ends = (postings.join(met, "pair").join(quick, "post", "left")
                 .withColumn("bound", bound).where(F.col("met") < F.col("bound")))
    rest = postings.join(met, "pair").where(F.col("post") > F.col("met"))
    slow = _earliest(_pairs(open_ends, rest, "bound"), sets)
    found = (quick.unionByName(slow).groupBy("post").agg(F.min("found").alias("found")))
    originals = sets.join(found, "post", "left").select("words", F.col("post").alias("own"), "found")
    own = F.struct(F.col("own").alias("other"), F.lit(1.0).alias("similarity"))
    return (posts.join(originals, "words")
            .select("post", F.coalesce("found", own).alias("found"))
            .where(F.col("post") != F.col("found.other"))
            .select("post.id", F.col("found.other.id").alias("original_id"), "found.similarity"))
