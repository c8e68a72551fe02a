"""Phrases whose words occur together far more often than apart, per language.

Counts live in weighted acyclic automata: arcs carry words, a path from the root spells
a phrase of up to three words, and the weight at its end counts it. Each task builds
automata from the sorted phrases of its texts. They are cut into ranges by their first
two words, and automata of one range are united by summing weights, so no task needs
the phrases of a whole language.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakefeeds.llm.batches import small
from lakefeeds.session import materialize, write_parallelism

# Bytes of text whose phrases one automaton counts before it is sent on.
SHARD = 16 << 20
# Arcs of waiting automata that are united at once.
WAITING = 1 << 21

# A-Z become lower case, a tab a space, and each mark that ends a piece a line feed.
_FROM = bytes(range(65, 91)) + b"\t.,;:!?\x0b\x0c\r"
_TO = bytes(range(97, 123)) + b" " + b"\n" * 9
NORMALISED = bytes.maketrans(_FROM, _TO)


class Automaton(NamedTuple):
    """Arcs by depth, each with its word and weight.

    ``words`` are the labels. The first arcs leave the root. A second arc is given by
    the words of its whole path, a third by the place of the second arc it follows and
    its word; all third arcs end in the same state.
    """

    words: pa.Array
    one: np.ndarray
    one_weight: np.ndarray
    two: np.ndarray
    two_weight: np.ndarray
    three: np.ndarray
    three_weight: np.ndarray


def _words(texts: list[str]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of some texts in order, and the number of the piece that each lies in."""
    raw = np.frombuffer("\n".join(["", *texts, ""]).encode("utf-8", "replace").translate(NORMALISED), np.uint8)
    letter = (raw != 32) & (raw != 10)
    starts = np.flatnonzero(letter[1:] & ~letter[:-1]) + 1
    ends = np.flatnonzero(~letter[1:] & letter[:-1]) + 1
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    words = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(starts), [None, pa.py_buffer(offsets.astype(np.int64)),
                                         pa.py_buffer(raw[letter])])
    return words.dictionary_encode(), np.cumsum(raw == 10)[starts]


def _sums(keys: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct keys, the place of each given key among them, and summed weights."""
    if weights is None:
        found, place, counts = np.unique(keys, return_inverse=True, return_counts=True)
        return found, place, counts
    found, place = np.unique(keys, return_inverse=True)
    summed = np.zeros(len(found), np.int64)
    np.add.at(summed, place, weights)
    return found, place, summed


def build(texts: list[str]) -> Automaton:
    """The automaton of all phrases of one to three words within the pieces of the texts."""
    coded, piece = _words(texts)
    word = coded.indices.to_numpy().astype(np.int64)
    size = max(len(coded.dictionary), 1)
    one, _, one_weight = _sums(word)
    pairs = np.flatnonzero(piece[1:] == piece[:-1])
    two, place, two_weight = _sums(word[pairs] * size + word[pairs + 1])
    at = np.zeros(len(word), np.int64)
    at[pairs] = place
    triples = np.flatnonzero(piece[2:] == piece[:-2])
    three, _, three_weight = _sums(at[triples] * size + word[triples + 2])
    return Automaton(coded.dictionary, one, one_weight, np.stack([two // size, two % size]), two_weight,
                     np.stack([three // size, three % size]), three_weight)


def unite(parts: list[Automaton]) -> Automaton:
    """One automaton with the phrases of all parts and the sums of their weights."""
    if len(parts) == 1:
        return parts[0]
    coded = pa.concat_arrays([p.words for p in parts]).dictionary_encode()
    label = coded.indices.to_numpy().astype(np.int64)
    size = max(len(coded.dictionary), 1)
    words = np.cumsum([0, *(len(p.words) for p in parts)])
    arcs = np.cumsum([0, *(p.two.shape[1] for p in parts)])
    one, _, one_weight = _sums(np.concatenate([label[p.one + w] for p, w in zip(parts, words)]),
                               np.concatenate([p.one_weight for p in parts]))
    first, second = (np.concatenate([label[p.two[i] + w] for p, w in zip(parts, words)]) for i in (0, 1))
    two, place, two_weight = _sums(first * size + second, np.concatenate([p.two_weight for p in parts]))
    after = np.concatenate([place[p.three[0] + a] for p, a in zip(parts, arcs)])
    third = np.concatenate([label[p.three[1] + w] for p, w in zip(parts, words)])
    three, _, three_weight = _sums(after * size + third, np.concatenate([p.three_weight for p in parts]))
    return Automaton(coded.dictionary, one, one_weight, np.stack([two // size, two % size]), two_weight,
                     np.stack([three // size, three % size]), three_weight)


def split(whole: Automaton, ranges: int) -> Iterator[tuple[int, Automaton]]:
    """Cut an automaton by its first two words, which decide on the range of a phrase."""
    mark = np.array([crc32(w) for w in whole.words.to_pylist()], np.int64)
    of_one = mark[whole.one] % ranges
    of_two = (mark[whole.two[0]] * 31 + mark[whole.two[1]]) % ranges
    of_three = of_two[whole.three[0]]
    order = [np.argsort(of, kind="stable") for of in (of_one, of_two, of_three)]
    cuts = [np.searchsorted(of[o], np.arange(ranges + 1))
            for of, o in zip((of_one, of_two, of_three), order, strict=True)]
    place = np.empty(len(of_two), np.int64)
    place[order[1]] = np.arange(len(of_two)) - cuts[1][of_two[order[1]]]
    for r in range(ranges):
        one, two, three = (o[c[r]:c[r + 1]] for o, c in zip(order, cuts, strict=True))
        if not len(one) and not len(two):
            continue
        used, label = np.unique(np.concatenate([whole.one[one], *whole.two[:, two], whole.three[1][three]]),
                                return_inverse=True)
        ends = np.cumsum([len(one), len(two), len(two)])
        first, left, right, last = np.split(label, ends)
        yield r, Automaton(whole.words.take(pa.array(used)), first, whole.one_weight[one],
                           np.stack([left, right]), whole.two_weight[two],
                           np.stack([place[whole.three[0][three]], last]), whole.three_weight[three])


def _packed(part: Automaton) -> dict:
    """An automaton as one row of bytes; a shard's weights fit 32 bits."""
    arcs = [np.asarray(a, np.int32).ravel().tobytes() for a in part[1:]]
    return {"words": b"\n".join(part.words.to_pylist()), **dict(zip(part._fields[1:], arcs, strict=True))}


def _unpacked(row: dict) -> Automaton:
    arcs = {name: np.frombuffer(row[name], np.int32).astype(np.int64) for name in Automaton._fields[1:]}
    for name in ("two", "three"):
        arcs[name] = arcs[name].reshape(2, -1)
    return Automaton(pa.array(row["words"].split(b"\n"), pa.large_binary()), **arcs)


def _frequent(lang: str, whole: Automaton, least: int) -> Iterator[pa.RecordBatch]:
    """The phrases that occur ``least`` times, and the number of all words as an empty phrase."""
    def rows(paths: list[np.ndarray], weights: np.ndarray) -> pa.RecordBatch:
        kept = np.flatnonzero(weights >= least)
        words = [whole.words.take(pa.array(p[kept])) for p in paths]
        phrase = words[0] if len(words) == 1 else pc.binary_join_element_wise(
            *words, pa.scalar(b" ", pa.large_binary()))
        return batch(phrase.cast(pa.large_string()).cast(pa.string()), len(paths), weights[kept])

    def batch(phrase: pa.Array, size: int, weights: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({
            "lang": pa.array([lang] * len(phrase), pa.string()), "phrase": phrase,
            "size": pa.array(np.full(len(phrase), size), pa.int32()), "f": pa.array(weights, pa.int64())})

    yield batch(pa.array([""]), 0, np.array([whole.one_weight.sum()], np.int64))
    yield rows([whole.one], whole.one_weight)
    yield rows(list(whole.two), whole.two_weight)
    yield rows([*whole.two[:, whole.three[0]], whole.three[1]], whole.three_weight)


def count_phrases(documents: DataFrame, least: int, ranges: int) -> DataFrame:
    """(lang, phrase, size, f) of all phrases of one to three words found ``least`` times.

    Rows of size 0 add up to the number of all words of a language.
    """
    fields = ["words", *Automaton._fields[1:]]
    shard_schema = pa.schema([("lang", pa.string()), ("range", pa.int32()),
                              *[(name, pa.binary()) for name in fields]])

    def shards(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small(parts, SHARD):
            for lang in pc.unique(part.column("lang")).to_pylist():
                texts = part.filter(pc.equal(part.column("lang"), lang)).column("text").to_pylist()
                rows = [{"lang": lang, "range": r, **_packed(a)} for r, a in split(build(texts), ranges)]
                for at in range(0, len(rows), 16):
                    yield pa.RecordBatch.from_pylist(rows[at:at + 16], shard_schema)

    def united(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, waiting, arcs = None, [], 0
        for part in parts:
            for row in part.to_pylist():
                if key != (row["lang"], row["range"]):
                    if waiting:
                        yield from _frequent(key[0], unite(waiting), least)
                    key, waiting, arcs = (row["lang"], row["range"]), [], 0
                waiting.append(_unpacked(row))
                arcs += len(waiting[-1].three_weight)
                # The united part doubles before it is sorted again, so work stays near linear.
                if arcs > WAITING and arcs > 2 * len(waiting[0].three_weight):
                    waiting = [unite(waiting)]
                    arcs = len(waiting[0].three_weight)
        if waiting:
            yield from _frequent(key[0], unite(waiting), least)

    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"),
                             F.coalesce("text", F.lit("")).alias("text"))
    columns = ", ".join(f"`{name}` binary" for name in fields)
    return (texts.mapInArrow(shards, f"lang string, `range` int, {columns}")
            .repartition(ranges, "lang", "range").sortWithinPartitions("lang", "range")
            .mapInArrow(united, "lang string, phrase string, size int, f bigint"))


def collocations(documents: DataFrame, least: int = 10, keep: int = 2000, inside: int = 50,
                 ranges: int | None = None) -> DataFrame:
    """The ``keep`` best phrases of two or three words of each language.

    A phrase is cut after its first or second word, and scores how much more often it
    occurs than its parts: a * a / (l * r) in millionths, from the numbers of its own
    occurrences and of its parts. The lowest score of its cuts counts. Phrases found
    less than ``least`` times are left out, and so are those that lie in a longer phrase
    in ``inside`` percent of the cases or more.

    A null text counts as empty and a null language as ``und``; repeated rows count
    again. Columns: lang, rank, phrase, a, l, r, n (words of the language) and score.
    """
    ranges = ranges or write_parallelism(documents.sparkSession)
    counted = materialize(count_phrases(documents, least, ranges))
    total = counted.where("size = 0").groupBy("lang").agg(F.sum("f").alias("n"))
    known = counted.where("size > 0")
    phrases = known.where("size > 1").select("lang", "phrase", "size", F.col("f").alias("a"))
    words = F.split("phrase", " ")
    longer = (phrases.where("size = 3").withColumn("phrase", F.explode(F.array(*[
        F.array_join(F.slice(words, at, 2), " ") for at in (1, 2)])))
        .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    free = (phrases.join(longer, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (100 * F.col("longer") < inside * F.col("a"))))
    cuts = free.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", F.expr("substring_index(phrase, ' ', k)").alias("head"),
        F.expr("substring_index(phrase, ' ', k - size)").alias("tail"))
    parts = known.select("lang", "phrase", "f")
    heads = parts.withColumnsRenamed({"phrase": "head", "f": "l"})
    tails = parts.withColumnsRenamed({"phrase": "tail", "f": "r"})
    # Whole-number division of decimals is exact; products may pass 64 bits.
    score = F.expr("(1000000BD * a * a) div (cast(l as decimal(19, 0)) * r)")
    scored = (cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"])
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= keep)
            .join(total, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r",
                    "n", "cut.score"))
