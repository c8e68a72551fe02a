"""Operators over keyword-search result pages and the posts and users they hold.

All are DataFrame -> DataFrame transforms with no I/O, so batch jobs and
streaming queries share them. The page table has one row per fetched page:
``page_id``, ``request_id``, ``query``, ``extract_date``, ``page_no``,
``fetched_at`` and the response body (``data``, ``includes``, ``meta``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakefeeds.functions.text import matches_all_keywords
from lakefeeds.functions.timecols import created_date, parse_utc_instant, weekday_name
from lakefeeds.operators.latest import keep_latest_fetch, latest_fetch_ids
from lakefeeds.schemas import METRIC_NAMES

# Pages kept of one request's cursor chain.
MAX_PAGES = 100

POST_FIELDS = ["author_id", "conversation_id", "created_at", "id", "in_reply_to_user_id", "lang"]
# Element fields a silver post keeps (lang and in_reply_to_user_id are dropped).
SILVER_FIELDS = ["author_id", "conversation_id", "created_at", "id", "public_metrics", "text"]
# Element fields the engagement aggregates read.
ENGAGEMENT_FIELDS = ["author_id", "created_at", "public_metrics"]


# --- which fetch is landed -------------------------------------------------

def landed_requests(pages: DataFrame) -> DataFrame:
    """Per (query, extract_date), the request whose pages were fetched last.

    Ties on ``fetched_at`` go to the larger ``request_id``. Reads only the
    narrow key columns, so the page bodies are never shuffled for this.
    Columns: query, extract_date, request_id, requests.
    """
    return (latest_fetch_ids(pages, ["query", "extract_date"], "request_id", "fetched_at")
            .withColumnRenamed("fetches", "requests"))


def landed_pages(pages: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Pages of the landed request of each (query, extract_date), at most ``max_pages`` each.

    A request id belongs to one (query, extract_date), so dropping the pages
    of superseded requests (reruns, a small set) keeps exactly the landed ones.
    """
    # The newest request is chosen on all its pages, also those beyond the cap.
    return keep_latest_fetch(pages, ["query", "extract_date"], "request_id", "fetched_at",
                             join_on=["request_id"]).where(F.col("page_no") <= max_pages)


def first_requests(pages: DataFrame) -> DataFrame:
    """Per (query, extract_date), the request fetched first (ties: smaller id)."""
    per_request = (pages.groupBy("query", "extract_date", "request_id")
                   .agg(F.min("fetched_at").alias("_t")))
    first = F.min(F.struct(F.col("_t").alias("t"), F.col("request_id").alias("r")))
    return (per_request.groupBy("query", "extract_date").agg(first.alias("_f"))
            .select("query", "extract_date", F.col("_f.r").alias("request_id")))


# --- generators ---------------------------------------------------------------

def explode_posts(pages: DataFrame, keep: list[str] | None = None,
                  fields: list[str] | None = None, with_pos: bool = True) -> DataFrame:
    """One row per element of ``data`` with its 0-based ``pos`` and ``post`` struct.

    Null or empty arrays give no rows; repeated elements give one row each.
    ``keep`` names page columns carried along (default: ``page_id``).
    ``fields`` narrows ``post`` to the named element fields: the array is
    rebuilt from per-field projections, which Parquet nested-column pruning
    can see, so unused fields (long texts above all) are never read.
    """
    keep = keep or ["page_id"]
    arr = F.col("data") if fields is None else F.arrays_zip(
        *[F.col(f"data.{f}").alias(f) for f in fields])
    gen = (F.posexplode(arr).alias("pos", "post") if with_pos
           else F.explode(arr).alias("post"))
    return pages.select(*keep, gen)


def post_columns(post: str = "post", with_flag: bool = False) -> list[Column]:
    """The requested post fields, metrics lifted out of ``public_metrics``."""
    cols = [F.col(f"{post}.{f}").alias(f) for f in POST_FIELDS]
    if with_flag:
        cols.append(F.col(f"{post}.public_metrics").isNotNull().alias("has_metrics"))
    cols += [F.col(f"{post}.public_metrics.{m}").alias(m) for m in METRIC_NAMES]
    cols.append(F.col(f"{post}.text").alias("text"))
    return cols


def explode_post_fields(pages: DataFrame) -> DataFrame:
    """Every field of every post element, nulls kept, with a ``has_metrics`` flag."""
    return explode_posts(pages).select("page_id", "pos", *post_columns(with_flag=True))


def flatten_posts(pages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Silver post rows: author_id, conversation_id, created_at, id, every
    field of ``public_metrics`` (a star expansion) and text, after the
    ``keep`` columns. ``lang`` and ``in_reply_to_user_id`` are left out.
    """
    keep = keep or ["page_id"]
    pos = ["pos"] if "page_id" in keep else []
    exploded = explode_posts(pages, keep, fields=SILVER_FIELDS, with_pos=bool(pos))
    return exploded.select(
        *keep, *pos,
        *[F.col(f"post.{f}").alias(f) for f in ("author_id", "conversation_id", "created_at", "id")],
        F.col("post.public_metrics.*"),
        F.col("post.text").alias("text"))


def flatten_users(pages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per element of ``includes.users``, all its fields (a star
    expansion, so fields a provider adds flow through), no deduplication."""
    keep = keep or ["page_id"]
    pos = ["pos"] if "page_id" in keep else []
    return (pages.select(*keep, F.posexplode("includes.users").alias("pos", "user"))
            .select(*keep, *pos, "user.*"))


def project_requested_fields(pages: DataFrame) -> DataFrame:
    """Posts narrowed to the requested post fields and users to the four user
    fields, in one table with a ``part`` column (``post`` or ``user``).
    """
    posts = explode_posts(pages).select(
        "page_id", F.lit("post").alias("part"), "pos", *post_columns(with_flag=True),
        F.lit(None).cast("string").alias("name"), F.lit(None).cast("string").alias("username"))
    users = (pages.select("page_id", F.posexplode("includes.users").alias("pos", "u"))
             .select("page_id", F.lit("user").alias("part"), "pos",
                     F.lit(None).cast("string").alias("author_id"),
                     F.lit(None).cast("string").alias("conversation_id"),
                     F.col("u.created_at").alias("created_at"), F.col("u.id").alias("id"),
                     F.lit(None).cast("string").alias("in_reply_to_user_id"),
                     F.lit(None).cast("string").alias("lang"),
                     F.lit(None).cast("boolean").alias("has_metrics"),
                     *[F.lit(None).cast("bigint").alias(m) for m in METRIC_NAMES],
                     F.lit(None).cast("string").alias("text"),
                     F.col("u.name").alias("name"), F.col("u.username").alias("username")))
    return posts.unionByName(users)


# --- predicates -----------------------------------------------------------------

def filter_keywords(posts: DataFrame, query: str, text_col: str = "text") -> DataFrame:
    """Posts whose text holds every word of ``query`` as a token, any order, any case."""
    return posts.where(matches_all_keywords(text_col, query))


def filter_time_window(posts: DataFrame, start, end, created_col: str = "created_at") -> DataFrame:
    """Posts created in ``[start, end)``; unparseable ``created_at`` is dropped.

    ``start`` and ``end`` are UTC instants (``datetime`` with tzinfo, or ISO text).
    """
    ts = parse_utc_instant(created_col)
    return posts.where((ts >= _instant(start)) & (ts < _instant(end)))


def _instant(value) -> Column:
    if isinstance(value, Column):
        return value
    return parse_utc_instant(F.lit(value if isinstance(value, str) else value.isoformat()))


def with_created_date(posts: DataFrame, created_col: str = "created_at") -> DataFrame:
    """Adds ``created_date`` and ``weekday`` parsed from the text timestamp."""
    return (posts.withColumn("created_date", created_date(created_col))
            .withColumn("weekday", weekday_name("created_date")))


# --- joins ----------------------------------------------------------------------

def expand_authors(pages: DataFrame) -> DataFrame:
    """Per page, the included user record of each distinct author of its posts.

    When a page lists an id more than once the first element wins. Posts and
    users of a page sit in the same row, so the match runs inside each row
    with array functions: no shuffle and no join, however many pages.
    """
    authors = F.array_distinct(F.filter(F.col("data.author_id"), lambda a: a.isNotNull()))
    users = F.coalesce(F.col("includes.users"), F.array())
    ids = F.array_distinct(F.filter(users.getField("id"),
                                    lambda i: F.array_contains(authors, i)))
    matched = F.transform(ids, lambda i: F.try_element_at(
        F.filter(users, lambda u: u["id"] == i), F.lit(1)))
    return (pages.select("page_id", F.explode(matched).alias("u"))
            .select("page_id", "u.id", "u.name", "u.username", "u.created_at"))


# --- aggregations -----------------------------------------------------------

def with_post_fields(pages: DataFrame, fields: list[str]) -> DataFrame:
    """Pages whose ``data`` elements carry only ``fields``.

    Applied right on a scan, before any join, so that Parquet reads only
    those nested fields of the posts.
    """
    return pages.withColumn("data", F.arrays_zip(*[F.col(f"data.{f}").alias(f) for f in fields]))


def engagement_posts(pages: DataFrame, keep: list[str] | None = None,
                     extra_fields: list[str] | None = None) -> DataFrame:
    """Post rows with only what the engagement aggregates read: author_id,
    created_at and the four metrics (plus ``extra_fields``)."""
    fields = ENGAGEMENT_FIELDS + (extra_fields or [])
    rows = explode_posts(pages, keep or ["query", "extract_date"], fields=fields, with_pos=False)
    return rows.select(
        *(keep or ["query", "extract_date"]), F.col("post.author_id").alias("author_id"),
        F.col("post.created_at").alias("created_at"),
        *[F.col(f"post.public_metrics.{m}").alias(m) for m in METRIC_NAMES],
        *[F.col(f"post.{f}").alias(f) for f in (extra_fields or [])])


def engagement_measures() -> list[Column]:
    """Distinct authors and the four metric sums, as one aggregate list."""
    return [F.count_distinct("author_id").alias("n_tweets"),
            F.sum("like_count").alias("n_likes"),
            F.sum("quote_count").alias("n_quote"),
            F.sum("reply_count").alias("n_reply"),
            F.sum("retweet_count").alias("n_retweet")]


def daily_engagement(posts: DataFrame, by: list[str] | None = None) -> DataFrame:
    """One row per creation date (and ``by`` keys): distinct authors as
    ``n_tweets``, metric sums as ``n_likes``, ``n_quote``, ``n_reply``,
    ``n_retweet``, and the weekday name.

    ``n_tweets`` counts authors, not posts. Repeated posts are summed again;
    nulls are skipped and an all-null sum is null. Invalid dates form a
    null-date group. One aggregate: partial per task, merged after one shuffle
    on (date, author) and one on the date.
    """
    by = by or []
    return (posts.groupBy(*by, created_date("created_at").alias("created_date"))
            .agg(*engagement_measures())
            .withColumn("weekday", weekday_name("created_date")))


def daily_distinct_authors(posts: DataFrame) -> DataFrame:
    """Exact distinct non-null authors per creation date."""
    return (posts.groupBy(created_date("created_at").alias("created_date"))
            .agg(F.count_distinct("author_id").alias("n_tweets")))


def daily_metric_sums(posts: DataFrame) -> DataFrame:
    """Null-skipping metric sums per creation date, repeats counted."""
    return (posts.groupBy(created_date("created_at").alias("created_date"))
            .agg(*engagement_measures()[1:]))


def approx_daily_authors(posts: DataFrame, lg_k: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct authors per creation date.

    The sketch counts small groups exactly and stays within a few percent at
    any volume (2**lg_k registers); it is merged map-side, so no (date, author)
    pairs are shuffled. A date without authors gives 0.
    """
    return (posts.groupBy(created_date("created_at").alias("created_date"))
            .agg(F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("author_id", F.lit(lg_k))),
                            F.lit(0)).cast("double").alias("n_authors_est")))


# --- cursor chains ----------------------------------------------------------

def limit_pages(pages: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Reachable pages of each request's cursor chain, at most ``max_pages``.

    A chain runs from page 1 to the first page whose ``meta`` or
    ``meta.next_token`` is null; a page that was lost does not end it.
    ``truncated`` marks page ``max_pages`` of a chain whose next page is reachable.

    No step sorts a whole chain in one task: the end of each chain is a
    map-side combined aggregate, and applying it is a join on the request.
    """
    p = pages.where(F.col("page_no") >= 1).select(
        "request_id", "page_no", "page_id",
        (F.col("meta").isNull() | F.col("meta.next_token").isNull()).alias("_end"))
    chains = p.groupBy("request_id").agg(
        F.min(F.when(F.col("_end"), F.col("page_no"))).alias("_last"),
        F.max(F.col("page_no") == max_pages + 1).alias("_next"))
    on = F.col("_last").isNull() | (F.col("page_no") <= F.col("_last"))
    goes_on = F.col("_next") & (F.col("_last").isNull() | (F.col("_last") > max_pages))
    return (p.where(F.col("page_no") <= max_pages).join(chains, "request_id").where(on)
            .select("request_id", "page_no", "page_id",
                    ((F.col("page_no") == max_pages) & goes_on).alias("truncated")))


def fetch_summary(pages: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """One row per request: pages and posts received, fetch times, whether
    the chain ended and whether a ``max_pages`` cap would cut it."""
    ends = F.col("meta").isNull() | F.col("meta.next_token").isNull()
    # Fixed-width buffers keep this a hash aggregate over all pages.
    last = F.max_by(ends, F.col("page_no"))
    return (pages.groupBy("request_id", "query", "extract_date")
            .agg(F.count(F.lit(1)).alias("pages"),
                 F.sum(F.coalesce(F.array_size("data"), F.lit(0))).cast("long").alias("posts"),
                 F.min("fetched_at").alias("first_fetched"),
                 F.max("fetched_at").alias("last_fetched"),
                 last.alias("_last"),
                 F.max("page_no").alias("_max_page"))
            .select("request_id", "query", "extract_date", "pages", "posts",
                    "first_fetched", "last_fetched", F.col("_last").alias("complete"),
                    (F.col("_max_page") > max_pages).alias("truncated")))


def landing_summary(pages: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Per (query, extract_date): the landed request, how many requests the
    day had, and the landed request's pages and posts."""
    chosen = landed_requests(pages)
    counts = (pages.where(F.col("page_no") <= max_pages)
              .groupBy("request_id")
              .agg(F.count(F.lit(1)).alias("pages"),
                   F.sum(F.coalesce(F.array_size("data"), F.lit(0))).cast("long").alias("posts")))
    return (chosen.join(counts, "request_id", "left")
            .select("query", "extract_date", "request_id", "requests",
                    F.coalesce("pages", F.lit(0)).alias("pages"),
                    F.coalesce("posts", F.lit(0)).alias("posts")))
