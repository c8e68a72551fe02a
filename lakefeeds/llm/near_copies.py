"""Near-duplicate documents: an exact Jaccard join over word shingles.

Each text gets a MinHash signature cut into several bands, called trees here. Texts
with equal values in a band lie under one node. All bands have the same length: the
longest at which a pair at the wanted similarity shares a node in some band with the
target probability. Texts under a common node are then compared by their true
shingle sets.

Equal texts are joined first and compared once. A node with very many texts is
cut into blocks that are compared two at a time; a task returns one row per text
with its number of links, never the pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakefeeds.llm.batches import map_columns, texts_of, whole_groups
from lakefeeds.llm.components import components
from lakefeeds.session import materialize

WORDS, SIMILARITY = 5, 0.8
TREES, DEPTH, RECALL = 16, 8, 0.999
# Texts of a trie node that are compared at once.
BLOCK = 512
# Shingles hashed at once, and distinct words kept per worker.
AT_ONCE, KEPT_WORDS = 1 << 18, 150_000
# Bits of a key that place it in the filter which keeps texts without any candidate
# out of the comparison.
SLOT_BITS = 22
MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """Hashes of words by their text."""

    def __missing__(self, word: str) -> int:
        if len(self) >= KEPT_WORDS:
            self.clear()
        self[word] = found = xxhash.xxh3_64_intdigest(word)
        return found


HASHES = WordHashes()


def shingles(words: list[str], size: int = WORDS) -> np.ndarray:
    """Hashes of all runs of ``size`` words; a shorter text is one run."""
    if not words:
        return np.empty(0, np.uint64)
    values = np.fromiter(map(HASHES.__getitem__, words), np.uint64, len(words))
    runs = max(len(values) - size + 1, 1)
    total = np.zeros(runs, np.uint64)
    for i in range(min(size, len(values))):
        total = (total ^ values[i:i + runs]) * MIX
        total ^= total >> np.uint64(29)
    return total


def prefix_length(trees: int, depth: int, similarity: float, recall: float) -> int:
    """Shorten the prefix from full depth until enough similar pairs share a node."""
    while depth > 1 and 1 - (1 - similarity**depth) ** trees < recall:
        depth -= 1
    return depth


def tree_labels(sets: list[np.ndarray], trees: int, depth: int) -> np.ndarray:
    """One label per tree for each shingle set: the hash of its MinHash prefix.

    Sets must not be empty.
    """
    rng = np.random.default_rng(11)
    salts = rng.integers(1, 1 << 63, (trees, depth, 2), np.uint64) | np.uint64(1)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    values = np.concatenate(sets)
    labels = np.empty((len(sets), trees), np.uint64)
    for tree in range(trees):
        label = np.full(len(sets), tree, np.uint64)
        for flip, factor in salts[tree]:
            label = (label ^ np.minimum.reduceat((values ^ flip) * factor, starts)) * MIX
            label ^= label >> np.uint64(31)
        labels[:, tree] = label
    return labels


def key_of(words: list[str]) -> bytes:
    """Identity of a text regardless of case and white space."""
    return hashlib.blake2b(" ".join(words).encode(), digest_size=16).digest()


def split_words(batch: pa.RecordBatch) -> Iterator[list[str]]:
    """Words of each text, one text at a time."""
    return (text.lower().split() for text in texts_of(batch))


def _labelled(depth: int):
    def step(batch):
        texts, keys = texts_of(batch), []
        labels = np.zeros((len(texts), TREES), np.uint64)
        held, sets, size = [], [], 0
        for i, text in enumerate(texts):
            words = text.lower().split()
            keys.append(key_of(words))
            if words:
                held.append(i)
                sets.append(shingles(words))
                size += len(sets[-1])
            if sets and (size > AT_ONCE or i == len(texts) - 1):
                labels[held] = tree_labels(sets, TREES, depth)
                held, sets, size = [], [], 0
        rows = pa.FixedSizeListArray.from_arrays(pa.array(labels.view(np.int64).ravel()), TREES)
        return {"doc_id": batch.column("doc_id"), "key": keys,
                "labels": rows.cast(pa.list_(pa.int64()))}
    return lambda: step


def similar(sets: list[np.ndarray], least: float) -> np.ndarray:
    """Which pairs of shingle sets reach a Jaccard similarity, as a square matrix."""
    sizes = np.array([len(s) for s in sets])
    _, place, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    shared = times[place] > 1
    column = (np.cumsum(times > 1) - 1)[place[shared]]
    owner = owner[shared]
    common = np.zeros((len(sets), len(sets)))
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    width = max(1, (1 << 22) // len(sets))
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [low, low + width])
        present = np.zeros((len(sets), width), np.float32)
        present[owner[a:b], column[a:b] - low] = 1
        common += present @ present.T
    return common >= least * (sizes[:, None] + sizes - common) - 1e-9


def _linked(table: pa.Table, least: float) -> tuple[list, list, list]:
    """Texts of one comparison with links first found here: key, links, root."""
    part, tree = table.column("part").to_numpy(), table.column("tree")[0].as_py()
    labels = np.stack(table.column("labels").to_numpy())
    sets = [np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()]
    near = similar(sets, least)
    np.fill_diagonal(near, False)
    if part.min() != part.max():
        near &= part[:, None] != part
    # A pair that meets in an earlier tree is counted there.
    for earlier in range(tree):
        near &= labels[:, None, earlier] != labels[:, earlier]
    links = near @ table.column("copies").to_numpy()
    root = np.arange(len(sets))
    while True:
        lower = np.minimum(root, np.where(near, root, len(sets)).min(1))
        lower = lower[lower]
        if (lower == root).all():
            break
        root = lower
    keys = table.column("key").to_pylist()
    found = np.flatnonzero(links)
    return ([keys[i] for i in found], links[found].tolist(), [keys[root[i]] for i in found])


def join_texts(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Every document row with the class of near copies it belongs to.

    Returns ``doc_id``, ``key`` (its text regardless of case and spacing), ``class_id``
    (the smallest ``doc_id`` of its class), ``n_links`` (other documents with at
    least the given similarity, equal ones included), ``first_id`` and
    ``first_key`` (the document that stands for the class). Classes join all
    documents connected by links. Null texts count as empty; empty texts equal
    each other and nothing else. Texts under five words are one shingle.
    """
    depth = prefix_length(TREES, DEPTH, similarity, RECALL)
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = materialize(map_columns(rows, "doc_id bigint, key binary, labels array<bigint>",
                                     _labelled(depth)))
    texts = materialize(signed.groupBy("key").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies"),
        F.first("labels").alias("labels")))

    placed = texts.where(F.col("labels")[0] != 0).select(
        "key", "copies", "labels", F.posexplode("labels").alias("tree", "label"))
    mark = F.xxhash64("key")
    nodes = placed.groupBy("tree", "label").agg(
        F.count("*").alias("texts"), F.bit_xor(mark).alias("mark"),
        F.bit_xor(F.xxhash64(mark)).alias("mark2")).where(F.col("texts") > 1)
    # Nodes of several trees with the same texts are compared once, in the first tree.
    nodes = nodes.groupBy("texts", "mark", "mark2").agg(
        F.min(F.struct("tree", "label")).alias("node")).select("texts", "node.*")
    members = materialize(placed.join(nodes, ["tree", "label"]))

    slot = F.shiftright(F.conv(F.hex(F.substring("key", 1, 3)), 16, 10).cast("int"),
                        24 - SLOT_BITS)
    words = members.groupBy(F.shiftright(slot, 5).alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (slot % 32).cast("int")))
        .alias("bits"))
    wanted = np.zeros(1 << SLOT_BITS >> 5, np.int64)
    for row in words.toLocalIterator():
        wanted[row.word] = row.bits
    wanted = wanted.astype(np.uint32)

    def shingled():
        def step(batch):
            keys, sets = [], []
            for words in split_words(batch):
                key = key_of(words)
                slot = int.from_bytes(key[:3], "big") >> (24 - SLOT_BITS)
                if wanted[slot >> 5] >> (slot & 31) & 1:
                    keys.append(key)
                    sets.append(np.unique(shingles(words)).tobytes())
            return {"key": pa.array(keys, pa.binary()), "shingles": pa.array(sets, pa.binary())}
        return step

    sets = map_columns(rows, "key binary, shingles binary", shingled).dropDuplicates(["key"])

    blocks = F.ceil(F.col("texts") / BLOCK).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    compared = (members.withColumn("blocks", blocks)
                .withColumn("part", F.pmod(mark, F.col("blocks")).cast("int"))
                .withColumn("other", other).join(sets, "key")
                .withColumn("unit", F.xxhash64("label", F.least("part", "other"),
                                               F.greatest("part", "other")))
                .select("unit", "tree", "part", "key", "copies", "labels", "shingles"))

    def compare(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(parts, "unit"):
            units = table.column("unit").to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(units)) + 1), len(units)]
            found = [_linked(table.slice(a, b - a), similarity)
                     for a, b in zip(edges, edges[1:], strict=False) if b - a > 1]
            keys, links, roots = ([x for f in found for x in f[i]] for i in range(3))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.binary()), pa.array(links, pa.int64()),
                 pa.array(roots, pa.binary())], names=["key", "links", "root"])

    linked = materialize(compared.repartition("unit").sortWithinPartitions("unit")
                         .mapInArrow(compare, "key binary, links bigint, root binary"))
    joined = components(linked.select(F.col("key").alias("a"), F.col("root").alias("b")))
    totals = linked.groupBy("key").agg(F.sum("links").alias("links"))
    classes = (texts.select("key", "first_id", "copies").join(totals, "key", "left")
               .join(joined.withColumnRenamed("node", "key"), "key", "left")
               .withColumn("root", F.coalesce("root", "key")))
    firsts = classes.groupBy("root").agg(F.min(F.struct(
        F.col("first_id").isNull().alias("unnamed"), "first_id", "key")).alias("first"))
    described = classes.join(firsts, "root").select(
        "key", F.col("first.first_id").alias("first_id"), F.col("first.key").alias("first_key"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return signed.select("doc_id", "key").join(described, "key").select(
        "doc_id", "key", F.col("first_id").alias("class_id"), "n_links", "first_id", "first_key")


def keep_one(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The same columns with one row left of every class of near copies.

    The row with the smallest ``doc_id`` stays; of rows repeated in full, one.
    """
    columns = documents.columns
    # Names that the table does not use.
    first, key, own, copy = (f"{name}{'_' * max(map(len, columns))}" for name in ("id", "key", "own", "copy"))
    kept = join_texts(documents, similarity).select(
        F.col("first_id").alias(first), F.col("first_key").alias(key)).distinct()
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)
    keyed = map_columns(documents, f"{kinds}, {own} binary", lambda: lambda batch: {
        **dict(zip(columns, batch.columns, strict=True)),
        own: [key_of(w) for w in split_words(batch)]})
    found = keyed.join(kept, F.col("doc_id").eqNullSafe(F.col(first)) & (F.col(own) == F.col(key)), "left_semi")
    order = Window.partitionBy("doc_id", own).orderBy("n_chars" if "n_chars" in columns else "doc_id")
    return found.withColumn(copy, F.row_number().over(order)).where(F.col(copy) == 1).select(*columns)
