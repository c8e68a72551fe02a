"""Format-preserving pseudonyms for personal numbers, dates and addresses.

A keyed Feistel network permutes each value within its own format: a card number
stays a number of the same length with a right check digit, a date stays a date
and an IP address an IP address. The same value gives the same pseudonym in every
document, so records stay linked, and only the key's holder can map them back.
Everything is built from Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
# 1800-01-01 to 2199-12-31 has 27 * 5411 days.
FIRST_DAY, DAY_FACTORS = "1800-01-01", (27, 5411)

OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
# Kinds in order of preference where two could start at the same place. An address starts
# where its run of characters does, so that a long run is read once; leading dots are kept.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[.-]*+[A-Za-z0-9_%+][A-Za-z0-9._%+-]*+@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    "address": rf"(?<![0-9.])(?:{OCTET}\.){{3}}{OCTET}(?![0-9]|\.[0-9])",
    "date": r"(?<![0-9-])[0-9]{4}-[0-9]{2}-[0-9]{2}(?![0-9-])",
    "phone": r"(?<![0-9])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-]"
             r"[0-9]{4}(?![0-9])",
    "security": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "account": r"(?<![0-9])(?:[0-9]{4}[ -]){3}[0-9]{4}(?![0-9])|(?<![0-9])[0-9]{13,19}(?![0-9])",
}
ANY = "|".join(f"(?:{pattern})" for pattern in PATTERNS.values())


def permute(value: Column, factors: tuple[Column, Column], key: Column, tweak: Column) -> Column:
    """Keyed permutation of the whole numbers below the product of two factors."""
    left, right = (f.cast("long") for f in factors)

    def turn(state: Column, number: Column) -> Column:
        digest = F.sha2(F.concat_ws(":", key, tweak, number, state["b"]).cast("binary"), 256)
        mixed = F.conv(F.substring(digest, 1, 12), 16, 10).cast("long")
        return F.struct(state["b"].alias("a"),
                        F.pmod(state["a"] + mixed, state["left"]).alias("b"),
                        state["right"].alias("left"), state["left"].alias("right"))

    start = F.struct(F.floor(value / right).cast("long").alias("a"),
                     F.pmod(value, right).cast("long").alias("b"),
                     left.alias("left"), right.alias("right"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn,
                       lambda s: s["a"] * s["right"] + s["b"])


def permute_digits(digits: Column, key: Column, tweak: Column) -> Column:
    """Permute a string of 2 to 19 digits among the strings of its length."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half

    def power(count: Column) -> Column:
        return F.rpad(F.lit("1"), count + 1, "0").cast("long")

    def turn(state: Column, number: Column) -> Column:
        digest = F.sha2(F.concat_ws(":", key, tweak, number, state["b"]).cast("binary"), 256)
        mixed = F.conv(F.substring(digest, 1, 12), 16, 10).cast("long")
        new = F.pmod(state["a"].cast("long") + mixed, power(F.length(state["a"])))
        return F.struct(state["b"].alias("a"),
                        F.lpad(new.cast("string"), F.length(state["a"]), "0").alias("b"))

    start = F.struct(F.substring(digits, F.lit(1), half).alias("a"),
                     F.substring(digits, half + 1, rest).alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn,
                       lambda s: F.concat(s["a"], s["b"]))


def check_sum(digits: Column) -> Column:
    """Luhn sum modulo 10, the last digit being the check digit."""
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.when(
        i % 2 == 0, c.cast("int")).otherwise(
            F.floor(c.cast("int") / 5).cast("int") + c.cast("int") * 2 % 10))
    return F.aggregate(doubled, F.lit(0), lambda total, v: total + v) % 10


def _refill(template: Column, digits: Column) -> Column:
    """Put digits in place of the template's, keeping its other characters."""
    def step(state: Column, c: Column) -> Column:
        is_digit = c.between("0", "9")
        return F.struct(
            F.concat(state["out"], F.when(is_digit, F.substring(digits, state["at"], F.lit(1)))
                     .otherwise(c)).alias("out"),
            (state["at"] + is_digit.cast("int")).alias("at"))

    return F.aggregate(F.split(template, ""), F.struct(F.lit("").alias("out"),
                                                       F.lit(1).alias("at")),
                       step, lambda s: s["out"])


def kind_of(value: Column) -> Column:
    """Kind of a matched value; null for what only has its form: an impossible date, or a long
    number with a wrong check digit."""
    kinds = F.lit(None).cast("string")
    for kind in reversed(PATTERNS):
        kinds = F.when(value.rlike(f"^(?:{PATTERNS[kind]})$"), kind).otherwise(kinds)
    day = F.try_to_timestamp(value, F.lit("yyyy-MM-dd")).cast("date")
    known = day.between(F.lit(FIRST_DAY).cast("date"), F.lit("2199-12-31").cast("date"))
    return (F.when((kinds == "date") & ~F.coalesce(known, F.lit(False)), None)
            .when((kinds == "account") & (check_sum(F.regexp_replace(value, "[^0-9]", "")) != 0), None)
            .otherwise(kinds))


def pseudonym(value: Column, kind: Column, key: Column) -> Column:
    """Pseudonym of one matched value of the given kind, in the same format."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    payload = F.left(digits, F.length(digits) - 1)
    swapped = permute_digits(payload, key, F.lit("card"))
    check = (10 - check_sum(F.concat(swapped, F.lit("0")))) % 10
    account = F.concat(swapped, check.cast("string"))
    local = F.concat(F.left(digits, F.length(digits) - 10),
                     permute_digits(F.right(digits, F.lit(10)), key, F.lit("phone")))

    octets = F.split(value, "\\.")
    packed = F.aggregate(octets, F.lit(0).cast("long"), lambda n, o: n * 256 + o.cast("long"))
    moved = permute(packed, (F.lit(65536), F.lit(65536)), key, F.lit("address"))
    address = F.concat_ws(".", *(F.shiftright(moved, n).bitwiseAND(F.lit(255).cast("long"))
                                 for n in (24, 16, 8, 0)))

    first = F.lit(FIRST_DAY).cast("date")
    day = permute(F.date_diff(F.try_to_timestamp(value, F.lit("yyyy-MM-dd")).cast("date"), first)
                  .cast("long"), tuple(map(F.lit, DAY_FACTORS)), key, F.lit("date"))
    mailbox = F.regexp_replace(value, r"\A[.-]+", "")
    name = F.left(F.sha2(F.concat_ws(":", key, F.lit("email"), F.lower(mailbox)).cast("binary"),
                         256), F.lit(12))
    return (F.when(kind == "account", _refill(value, account))
            .when(kind == "phone", _refill(value, local))
            .when(kind == "security", _refill(value, permute_digits(digits, key,
                                                                    F.lit("security"))))
            .when(kind == "address", address)
            .when(kind == "date", F.date_format(F.date_add(first, day.cast("int")),
                                                "yyyy-MM-dd"))
            .when(kind == "email", F.concat(F.regexp_extract(value, r"\A[.-]*", 0), name, F.lit("@"), F.substring_index(value, "@", -1)))
            .otherwise(value))


def pseudonymize(documents: DataFrame, key: str) -> DataFrame:
    """``doc_id``, ``text`` with pseudonyms in place of personal values, and ``kinds``.

    ``kinds`` lists the kind of each replaced value in text order. The rest of a text is
    unchanged, impossible dates and numbers with a wrong check digit included; a null
    text stays null with no kinds.

    The key comes from a table of one row, so that no query plan or event log shows it.
    """
    if not key:
        raise ValueError("pseudonyms need a secret key")
    text = F.col("text")
    secret = documents.sparkSession.createDataFrame([(key,)], "secret string").scalar()
    found = F.when(text.rlike("[0-9]|@"), F.regexp_extract_all("text", F.lit(ANY), F.lit(0)))
    rows = documents.select("doc_id", "text", secret.alias("secret"), F.transform(
        F.coalesce(found, F.array().cast("array<string>")),
        lambda v: F.struct(v.alias("value"), kind_of(v).alias("kind"))).alias("found"))
    replaced = F.transform("found", lambda f: pseudonym(f["value"], f["kind"], F.col("secret")))
    joined = F.array_join(F.zip_with(
        F.split("text", ANY, -1), replaced,
        lambda between, value: F.concat(between, F.coalesce(value, F.lit("")))), "")
    kinds = F.filter(F.transform("found", lambda f: f["kind"]), lambda k: k.isNotNull())
    return rows.select("doc_id", F.when(F.size("found") > 0, joined).otherwise(text)
                       .alias("text"), kinds.alias("kinds"))
