"""Secrets in documents, told apart by how widely each value is owned.

Patterns find candidate values in each text. The hash of a candidate is then
counted over the whole corpus by distinct repositories and owners: a value many
owners hold is a copied example, one that stays with few owners is taken for a
live credential. Access keys need no further sign; a value assigned to a password
or token must not be mere words or repetition, and strings without such a name must
look random. Unnamed random strings are reported only when the count makes them
owner-specific.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from math import log2

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import (ArrayType, BooleanType, IntegerType, StringType, StructField,
                               StructType)

from lakefeeds.session import materialize

# A value held by this many owners is a copied example.
EXAMPLE_OWNERS = 3

ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.I | re.A)
ASSIGNED_WORDS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
RANDOM = re.compile(r"(?<![A-Za-z0-9+_=-])[A-Za-z0-9+_=-]{20,}")
# Words within names such as getToken or user.name.
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Kinds of pattern matches, in the order in which equal starts are listed.
KINDS = ("assign", "access", "hex")

FOUND = ArrayType(StructType([
    StructField("start", IntegerType()), StructField("end", IntegerType()),
    StructField("kind", StringType()), StructField("value", StringType()),
    StructField("likely", BooleanType())]))
ARROW_FOUND = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()),
                                  ("kind", pa.string()), ("value", pa.string()),
                                  ("likely", pa.bool_())]))


def entropy(value: str) -> float:
    """Bits per character, from the value's own characters."""
    return -sum(n / len(value) * log2(n / len(value)) for n in Counter(value).values())


def looks_random(value: str) -> bool:
    """Letters and digits mixed, without the repetition of words or placeholders."""
    return (len(value) >= 16 and entropy(value) >= 3.0 and sum(c.isdigit() for c in value) >= 3
            and any(c.isalpha() for c in value))


def looks_chosen(value: str) -> bool:
    """Neither words nor repetition, for values of any length that are named as secret.

    Short values have less entropy, and many random ones hold few digits or none.
    """
    parts = NAME_PART.findall(value)
    words = not any(c.isdigit() for c in value) and sum(map(len, parts)) >= 4 * len(parts)
    return not words and entropy(value) >= min(3.0, 0.6 * log2(len(value)))


def likely(kind: str, value: str) -> bool:
    """Whether a value is a credential if few owners hold it."""
    return kind == "access" or (looks_chosen if kind == "assign" else looks_random)(value)


def candidates(text: str) -> list[dict]:
    """Candidate secrets of one text; positions count code points."""
    spans = []
    low = text.lower()
    if any(word in low for word in ASSIGNED_WORDS):
        spans += [(m.start(), m.end(), "assign", m[2]) for m in ASSIGNED.finditer(text)
                  if len(m[2]) >= 8]
    spans += [(m.start(), m.end(), "access", m[0]) for m in ACCESS.finditer(text)]
    spans += [(m.start(), m.end(), "hex", m[0]) for m in HEX.finditer(text)]
    covered = [(s, e) for s, e, _, _ in spans]
    spans += [(m.start(), m.end(), "random", m[0]) for m in RANDOM.finditer(text)
              if looks_random(m[0]) and not any(s < m.end() and m.start() < e
                                                for s, e in covered)]
    return [{"start": s, "end": e, "kind": kind, "likely": likely(kind, value),
             "value": hashlib.blake2b(value.encode(), digest_size=16).hexdigest()}
            for s, e, kind, value in spans]


@arrow_udf(FOUND)
def find_candidates(texts: pa.Array) -> pa.Array:
    """Candidate secrets of a text column, values hashed; null texts have none."""
    return pa.array([candidates(t) if t else [] for t in texts.to_pylist()], ARROW_FOUND)


def judge(found: DataFrame, owner: str, repository: str) -> DataFrame:
    """Add ``secrets`` to rows with ``candidates``: each with its owners and verdict.

    ``found`` must be materialised: it is read for the counts and again for the
    rows. Verdicts are ``example`` (held by at least three owners), ``live``
    (fewer owners and a likely credential) and ``plain`` (the rest). Unnamed random
    strings are kept only when live. A null owner or repository counts as one.
    """
    rows = found.withColumn("_row", F.monotonically_increasing_id())
    single = rows.where(F.size("candidates") > 0).select(
        "_row", F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
        F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("repository"),
        F.inline("candidates"))
    holders = (single.groupBy("value", "owner")
               .agg(F.count_distinct("repository").alias("repositories"))
               .groupBy("value").agg(F.count("*").alias("owners"),
                                     F.sum("repositories").alias("repositories")))
    verdict = (F.when(F.col("owners") >= EXAMPLE_OWNERS, "example")
               .when(F.col("likely"), "live").otherwise("plain"))
    judged = (single.select("_row", "start", "end", "kind", "value", "likely")
              .join(holders, "value").withColumn("verdict", verdict)
              .where((F.col("kind") != "random") | (F.col("verdict") == "live"))
              .groupBy("_row").agg(F.sort_array(F.collect_list(F.struct(
                  "start", F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
                  .alias("order"), "end", "kind", "owners", "repositories", "verdict")))
                  .alias("secrets")))
    return rows.join(judged, "_row", "left").drop("_row", "candidates").withColumn(
        "secrets", F.coalesce("secrets", F.array().cast(judged.schema["secrets"].dataType)))


def find_secrets(documents: DataFrame, owner: str = "source",
                 repository: str = "doc_id") -> DataFrame:
    """``doc_id`` and ``secrets`` of every document row, in order of their start.

    Each secret has its span, kind, verdict and the distinct owners and
    repositories of its value. Null and empty texts have no secrets.
    """
    found = documents.select("doc_id", F.col(owner).alias("_owner"),
                             F.col(repository).alias("_repository"),
                             find_candidates("text").alias("candidates"))
    return judge(materialize(found), "_owner", "_repository").select("doc_id", "secrets")


@arrow_udf(StringType())
def blank_out(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Texts with each (start, end) span replaced by a mark; spans may overlap."""
    out = []
    for text, marked in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
        parts, at = [], 0
        for start, end in sorted((s["start"], s["end"]) for s in marked):
            if start >= at:
                parts += [text[at:start], "[secret]"]
            at = max(at, end)
        out.append("".join([*parts, text[at:]]))
    return pa.array(out, pa.string())


def redact_live(documents: DataFrame, owner: str = "source",
                repository: str = "doc_id") -> DataFrame:
    """The same rows and columns with live secrets blanked out of ``text``.

    Only rows with candidates are held back for the corpus-wide count; all
    others pass straight through. Copied examples stay as they are.
    """
    # The table may use any name itself, so its columns travel as one.
    marked = documents.select(F.struct("*").alias("document"), F.col(owner).alias("_owner"),
                              F.col(repository).alias("_repository"), find_candidates("text").alias("candidates"))
    quiet = marked.where(F.size("candidates") == 0).select("document.*")
    judged = judge(materialize(marked.where(F.size("candidates") > 0)), "_owner", "_repository")
    live = F.filter("secrets", lambda s: s["verdict"] == "live")
    text = F.when(F.size(live) > 0, blank_out("document.text", F.transform(
        live, lambda s: F.struct(s["start"], s["end"])))).otherwise(F.col("document.text"))
    return quiet.unionByName(judged.select(F.col("document").withField("text", text).alias("document"))
                             .select("document.*"))


def of_kind(*kinds: str) -> Column:
    """The secrets of the given kinds, from the ``secrets`` column."""
    return F.filter("secrets", lambda s: s["kind"].isin(*kinds))


def listed(secrets: Column) -> Column:
    """Secrets as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(
        ":", s["kind"], s["start"], s["end"])), ",")
