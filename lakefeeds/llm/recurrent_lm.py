"""A gated recurrent language model that scores whole documents.

The network is a GRU over frequent words, written in numpy. Its output softmax
first picks a class of words and then a word of the class, so a step costs two
short softmaxes. The vocabulary grows with the corpus up to a bound of memory.
Training backpropagates through windows of a few words, and the
state is carried from window to window, in training as in scoring, until a
document ends. Rare words share one output; their own probability comes from
counts over the whole corpus.

All training documents are learnt from once, in rounds of growing size. In a
round every task trains on its own rows from common weights, and the results
are averaged.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakefeeds.llm.batches import AT_ONCE, added_up, map_columns, small, texts_of
from lakefeeds.session import materialize

HIDDEN = 16
# Most outputs of the network. With its
# gradients and averages it then takes some 100 MB per task; a number fits in 16 bits.
OUTPUTS = 1 << 16
# Most documents read side by side, steps between weight updates, and tokens that
# a lane should hold at least, so that small inputs still give many updates.
LANES, WINDOW, LANE_TOKENS = 1024, 16, 2048
# Tokens whose classes are predicted at once: their scores then fit a processor's cache.
PIECE = 1024
# Weights moved at once.
BLOCK = 1 << 14
# Tokens laid out in memory at once; a longer document is laid out alone.
LAID_OUT = 1 << 22
# Share of the training documents (of 15) and learning rate of each round.
ROUNDS = ((1, 0.02), (2, 0.02), (4, 0.01), (8, 0.005))
SMOOTH = 0.1
# Most words whose corpus counts every scoring task holds. The counts of all other
# words are joined to them, which costs more and affects no result.
LISTED = 1 << 18
# Stands for the end of a document; no word is empty.
END = b""


def class_starts(outputs: int) -> np.ndarray:
    """First output of each class. Classes widen with the square root of their words' rank,
    which costs least if words follow Zipf's law: frequent ones have few neighbours."""
    steps = np.arange(math.isqrt(outputs) + 2)
    starts = np.unique((1.65 * steps).astype(int)**2)
    return starts[starts < outputs]


def tokens_of(text: str) -> list[bytes]:
    """Words between ASCII white space with A-Z in lower case, then the end."""
    return [*text.encode().lower().split(), END]


@dataclass
class Vocabulary:
    """Frequent words by rank, and totals over the training tokens."""

    ids: dict[bytes, int]
    counts: np.ndarray
    rare: int
    tokens: int
    kinds: int

    @property
    def rare_kinds(self) -> int:
        return self.kinds - len(self.ids)

    def numbers(self, text: list[bytes]) -> np.ndarray:
        """Outputs of the words of a text."""
        return np.fromiter(map(self.ids.get, text, repeat(self.rare)), np.uint16, len(text))


def count_words(documents: DataFrame, training: Column) -> DataFrame:
    """``word`` and its ``seen`` count over the training documents, ends included."""
    def build():
        def step(batch):
            counts = Counter()
            for text in texts_of(batch):
                counts.update(tokens_of(text))
            return {"word": pa.array(list(counts), pa.binary()), "seen": list(counts.values())}
        return step

    return map_columns(documents.where(training).select("text"), "word binary, seen bigint",
                       build).groupBy("word").agg(F.sum("seen").alias("seen"))


def read_vocabulary(counts: DataFrame) -> Vocabulary:
    """Repeated words get an output each, the most frequent first; all others share one.

    Words seen once are among the others: they show how often new words turn up.
    """
    total = counts.agg(F.coalesce(F.sum("seen"), F.lit(0)), F.count("*")).first()
    top = [(bytes(r.word), r.seen) for r in counts.where((F.length("word") > 0) & (F.col("seen") > 1))
           .orderBy(F.desc("seen"), "word").limit(OUTPUTS - 2).collect()]
    ends = counts.where(F.length("word") == 0).first()
    top.append((END, ends.seen if ends else 0))
    top.sort(key=lambda pair: (-pair[1], pair[0]))
    known = sum(n for _, n in top)
    rare = total[0] - known
    at = sum(n >= rare for _, n in top)
    ids = {word: i + (i >= at) for i, (word, _) in enumerate(top)}
    seen = np.zeros(len(top) + 1)
    for word, n in top:
        seen[ids[word]] = n
    seen[at] = rare
    return Vocabulary(ids, seen, at, total[0], total[1] if total[0] else len(ids))


class Network:
    """Weights as one vector with a named view of each part; single floats are not copied."""

    def __init__(self, weights: np.ndarray, outputs: int):
        self.weights, self.outputs = weights.astype(np.float32, copy=False), outputs
        self.starts = class_starts(outputs)
        h, classes = HIDDEN, len(self.starts)
        at = 0
        for name, shape in (("inputs", (outputs, 3 * h)), ("turn", (h, 3 * h)),
                            ("to_class", (classes, h)), ("class_bias", (classes,)),
                            ("to_word", (outputs, h)), ("word_bias", (outputs,))):
            size = int(np.prod(shape))
            setattr(self, name, self.weights[at:at + size].reshape(shape))
            at += size

    @classmethod
    def size(cls, outputs: int) -> int:
        h = HIDDEN
        return outputs * (4 * h + 1) + len(class_starts(outputs)) * (h + 1) + 3 * h * h

    @classmethod
    def fresh(cls, counts: np.ndarray, seed: int = 3) -> Network:
        """Small random weights with biases that give the words' own frequencies."""
        size = len(counts)
        net = cls(np.random.default_rng(seed).normal(0, 0.1, cls.size(size)), size)
        seen = counts + SMOOTH
        classes = np.add.reduceat(seen, net.starts)
        net.class_bias[:] = np.log(classes / seen.sum())
        net.word_bias[:] = np.log(seen / np.repeat(classes, np.diff([*net.starts, size])))
        return net

    def read(self, inputs, starts, state):
        """States after each step; also what the backward pass needs.

        Units come before lanes, so that each part of a gate is one run of memory.
        """
        h = HIDDEN
        given = np.ascontiguousarray(self.inputs[inputs].transpose(0, 2, 1))
        states = np.empty((len(inputs), h, inputs.shape[1]), np.float32)
        held = []
        for t in range(len(inputs)):
            state = state[:, :inputs.shape[1]]
            if starts[t].any():
                state = np.where(starts[t], np.float32(0), state)
            turned = self.turn.T @ state
            gates = given[t, :2 * h]
            gates += turned[:2 * h]
            # The logistic function, as a hyperbolic tangent of half the sum.
            gates *= 0.5
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            keep, reset, inner = gates[:h], gates[h:], turned[2 * h:]
            new = reset * inner
            new += given[t, 2 * h:]
            np.tanh(new, out=new)
            held.append((state, keep, reset, new, inner))
            state = np.subtract(state, new, out=states[t])
            state *= keep
            state += new
        return states, held

    def predict(self, states, targets, slopes: dict | None = None):
        """Log probability of each target; with ``slopes``, also their gradients."""
        targets = targets.ravel()
        # Short integers are sorted by their digits.
        order = np.argsort(targets.astype(np.uint16), kind="stable")
        near = states.transpose(0, 2, 1).reshape(-1, HIDDEN)[order]
        targets = targets[order]
        group = np.searchsorted(self.starts, targets, "right") - 1
        weight = None if slopes is None else slopes["weight"][order]

        def softmax(low, high, layer, bias, wanted):
            """Log probabilities of the wanted outputs, and the slopes of the scores."""
            # The longer side is one run of memory.
            read = near[low:high]
            scores = layer @ read.T if high - low > len(layer) else (read @ layer.T).T
            scores += bias[:, None]
            scores -= scores.max(0)
            at = wanted, np.arange(high - low)
            found = scores[at]
            chance = np.exp(scores, out=scores)
            total = chance.sum(0)
            found -= np.log(total)
            if weight is not None:
                chance *= weight[low:high] / total
                chance[at] -= weight[low:high]
            return found, chance

        found = np.empty(len(near), np.float32)
        if slopes is not None:
            back = np.empty_like(near)
            for name in ("to_class", "class_bias", "to_word", "word_bias"):
                slopes[name] = np.zeros_like(getattr(self, name))
        for low in range(0, len(near), PIECE):
            high = min(low + PIECE, len(near))
            found[low:high], chance = softmax(low, high, self.to_class, self.class_bias, group[low:high])
            if slopes is not None:
                slopes["to_class"] += chance @ near[low:high]
                slopes["class_bias"] += chance.sum(1)
                back[low:high] = chance.T @ self.to_class
        ends = np.cumsum(np.bincount(group, minlength=len(self.starts)))
        for c, (low, high) in enumerate(zip([0, *ends[:-1]], ends, strict=True)):
            if low == high:
                continue
            begin = self.starts[c]
            words = slice(begin, self.starts[c + 1] if c + 1 < len(self.starts) else None)
            own, chance = softmax(low, high, self.to_word[words], self.word_bias[words],
                                  targets[low:high] - begin)
            found[low:high] += own
            if slopes is not None:
                slopes["to_word"][words] = chance @ near[low:high]
                slopes["word_bias"][words] = chance.sum(1)
                back[low:high] += chance.T @ self.to_word[words]
        chances = np.empty_like(found)
        chances[order] = found
        if slopes is not None:
            slopes["states"] = np.empty_like(back)
            slopes["states"][order] = back
        return chances

    def slope(self, inputs, starts, targets, valid, state):
        """Gradient of a window's mean loss, cut off every ``WINDOW`` steps, and the last state.

        The gradient comes as the words read, their rows of ``inputs``, and all other weights.
        """
        h = HIDDEN
        states, held = self.read(inputs, starts, state)
        slopes = {"weight": (valid / max(valid.sum(), 1)).ravel().astype(np.float32)}
        self.predict(states, targets, slopes)
        back = np.ascontiguousarray(slopes["states"].reshape(*inputs.shape, h).transpose(0, 2, 1))
        given = np.empty((len(inputs), 3 * h, inputs.shape[1]), np.float32)
        turn = np.zeros_like(self.turn)
        later = np.zeros_like(states[0])
        for t in range(len(inputs) - 1, -1, -1):
            before, keep, reset, new, inner = held[t]
            now = back[t]
            now += later
            kept = now * keep
            fresh = np.subtract(now, kept, out=given[t, 2 * h:])
            fresh *= 1 - new * new
            np.multiply(kept * (1 - keep), before - new, out=given[t, :h])
            turned = given[t].copy()
            turned[2 * h:] *= reset
            np.multiply(turned[2 * h:] * (1 - reset), inner, out=turned[h:2 * h])
            given[t, h:2 * h] = turned[h:2 * h]
            turn += before @ turned.T
            later = self.turn @ turned
            later += kept
            if t % WINDOW == 0:
                later[:] = 0
            elif starts[t].any():
                later[:, starts[t]] = 0
        flat = inputs.ravel()
        order = np.argsort(flat.astype(np.uint16), kind="stable")
        words, first = np.unique(flat[order], return_index=True)
        rows = given.transpose(0, 2, 1).reshape(-1, 3 * h)
        into = np.add.reduceat(rows[order], first)
        parts = (turn, *(slopes[k] for k in ("to_class", "class_bias", "to_word",
                                                   "word_bias")))
        return words, into, np.concatenate([p.ravel() for p in parts]), states[-1]


class Pace:
    """Adam's running averages of the gradients; those of a word rest while it is not read."""

    def __init__(self, net: Network):
        self.net, self.steps = net, 0
        self.mean, self.spread = (Network(np.zeros_like(net.weights), net.outputs) for _ in range(2))

    def move(self, words: np.ndarray, into: np.ndarray, rest: np.ndarray, rate: float) -> None:
        """Move the weights against a gradient, cut to a length of one."""
        self.steps += 1
        scale = min(1, 1 / (np.hypot(np.linalg.norm(into), np.linalg.norm(rest)) + 1e-9))
        nets, begin = (self.net, self.mean, self.spread), self.net.inputs.size
        rows = [n.inputs[words] for n in nets]
        self.step(*rows, into * scale, rate)
        for n, row in zip(nets, rows, strict=True):
            n.inputs[words] = row
        self.step(*(n.weights[begin:] for n in nets), rest * scale, rate)

    def step(self, weights, mean, spread, slope, rate) -> None:
        """Update the averages and the weights, a block at a time to need little memory."""
        rows = max(1, BLOCK * len(weights) // max(weights.size, 1))
        vectors = weights, mean, spread, slope
        for at in range(0, len(slope), rows):
            weights, mean, spread, slope = (v[at:at + rows] for v in vectors)
            mean += 0.1 * (slope - mean)
            spread += 0.01 * (slope * slope - spread)
            weights -= rate * (mean / (1 - 0.9**self.steps)) / (
                np.sqrt(spread / (1 - 0.99**self.steps)) + 1e-5)


def lane_count(sizes: list[int]) -> int:
    """Number of lanes for documents of these sizes."""
    return min(LANES, len(sizes), 1 + sum(sizes) // LANE_TOKENS)


def lay_out(sizes: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Lane and first step of each document: lanes filled evenly, the longest first."""
    lanes = [(0, lane) for lane in range(lane_count(sizes))]
    lane, first = np.empty(len(sizes), int), np.empty(len(sizes), int)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        used, chosen = lanes[0]
        lane[i], first[i] = chosen, used
        heapq.heapreplace(lanes, (used + sizes[i], chosen))
    rank = np.empty(len(lanes), int)
    rank[[chosen for _, chosen in sorted(lanes, reverse=True)]] = np.arange(len(lanes))
    return rank[lane], first


def windows(documents: list[np.ndarray], end: int) -> Iterator[tuple]:
    """Windows of (inputs, starts, targets, valid, document) over documents laid in lanes.

    Lanes that have ended are left out. Where few are left, a window has more steps, as its
    cost hardly depends on its width. Lanes are kept one after the other, so memory grows
    with the tokens and not with the longest document times the lanes.
    """
    sizes = np.array([len(d) for d in documents])
    lane, first = lay_out(sizes.tolist())
    order = np.lexsort((first, lane))
    # An end comes before each document: the first, or that of the document before.
    words = np.concatenate([[end], *[documents[i] for i in order]], dtype=documents[0].dtype,
                           casting="unsafe")
    owners = np.repeat(np.array([-1, *order], np.int32), [1, *sizes[order]])
    lengths = np.bincount(lane, sizes).astype(int)
    begins = np.cumsum(lengths) - lengths
    t = 0
    while t < lengths[0]:
        width = int(np.searchsorted(-lengths, -t))
        steps = WINDOW * -(-len(lengths) // width)
        # A window ends where half of its lanes have.
        half = int(lengths[(width + 1) // 2 - 1])
        end_at = min(t + steps, max(half, t + WINDOW), int(lengths[0]))
        step = np.arange(t, end_at)[:, None]
        valid = step < lengths[:width]
        at = np.where(valid, begins[:width] + step, 0)
        owner = np.where(valid, owners[at + 1], -1)
        yield (np.where(valid, words[at], end), valid & (owners[at] != owner),
               np.where(valid, words[at + 1], end), valid, owner)
        t = end_at


def groups(documents: list[np.ndarray]) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Documents in runs of a bounded number of tokens, with the place of each run."""
    begin = total = 0
    for i, ids in enumerate(documents):
        if total and total + len(ids) > LAID_OUT:
            yield begin, documents[begin:i]
            begin, total = i, 0
        total += len(ids)
    if documents:
        yield begin, documents[begin:]


def learn(net: Network, words: Vocabulary, parts: Iterator[pa.RecordBatch], rate: float) -> int:
    """Train on rows of ``text``; returns their number of tokens."""
    pace, seen = Pace(net), 0
    for ids in ([words.numbers(tokens_of(text)) for part in small([batch]) for text in texts_of(part)]
                for batch in parts):
        for _, run in groups(ids):
            state = np.zeros((HIDDEN, len(run)), np.float32)
            full = lane_count([len(i) for i in run]) * WINDOW
            for inputs, starts, targets, valid, _ in windows(run, words.ids[END]):
                *slope, state = net.slope(inputs, starts, targets, valid, state)
                # A narrow window says less, so it moves the weights less.
                pace.move(*slope, rate * valid.sum() / full)
                seen += int(valid.sum())
    return seen


def train(documents: DataFrame, words: Vocabulary, part: Column) -> Network:
    """Learn from rows of ``text``; ``part`` (0..14) deals them out to the rounds.

    A round has as many tasks as its share of the rows asks for: each task sends all weights,
    which stay on disk for a while, and needs many tokens to be worth its updates.
    """
    net = Network.fresh(words.counts)
    low, most = 0, documents.rdd.getNumPartitions()
    for share, rate in ROUNDS:
        common = documents.sparkSession.sparkContext.broadcast(net.weights)

        def weighted(parts, common=common, rate=rate):
            """Tokens learnt from, then the weights times that number, in the weights' own memory."""
            total = np.concatenate([np.zeros(1, np.float32), common.value])
            total[0] = learn(Network(total[1:], len(words.counts)), words, parts, rate)
            total[1:] *= total[0]
            return total

        own = (documents.where(part.between(low, low + share - 1)).select("text")
               .coalesce(max(1, math.ceil(most * share / ROUNDS[-1][0]))))
        total = added_up(own, 1 + len(net.weights), weighted, np.float32)
        common.destroy()
        if total[0]:
            total /= total[0]
            net = Network(total[1:], len(words.counts))
        low += share
    return net


def score_documents(documents: DataFrame, held_out: Column, part: Column) -> DataFrame:
    """Score every document row with a model learnt from those not held out.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (smoothed word frequencies) and
    ``score`` (the model), both log10 probabilities of the text with its end.
    A null text counts as empty and is one end; repeated rows are scored alike.
    Without any training document all words are equally unseen.
    """
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                            held_out.alias("held_out"), part.alias("part"))
    learnt = rows.where(~F.col("held_out"))
    counts = materialize(count_words(learnt, F.lit(True)))
    words = read_vocabulary(counts)
    net = train(learnt, words, F.col("part"))
    weights = net.weights
    everything = words.tokens + SMOOTH * ((words.kinds if words.tokens else 0) + 1)
    rare_tokens = words.counts[words.rare]
    rare_total = rare_tokens + SMOOTH * (words.rare_kinds + 1)
    # Words with known counts: those of the network, then further ones by frequency.
    # The last entry of each table stands for all other words.
    top = counts.where(F.length("word") > 0).orderBy(F.desc("seen"), "word").limit(LISTED).toArrow()
    more = {w: n for w, n in zip(top["word"].to_pylist(), top["seen"].to_pylist(), strict=True)
            if w not in words.ids}
    listed = [*words.ids, *more]
    places = {word: i for i, word in enumerate(listed)}
    outputs = np.array([*words.ids.values(), *[words.rare] * (len(more) + 1)], np.uint16)
    times = np.array([*words.counts[outputs[:len(words.ids)]], *more.values(), 0])
    base = np.log10((times + SMOOTH) / everything)
    own = np.log10((times + SMOOTH) / rare_total)
    own[:len(words.ids)] = 0
    base[-1] = own[-1] = 0

    end, size = words.ids[END], len(words.counts)
    schema = ("row bigint, doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, "
              "base double, score double, word binary, times bigint")

    def score(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net, row = Network(weights, size), TaskContext.get().partitionId() << 33
        for batch in small(parts, 4 * AT_ONCE):
            ids, rare, sums = [], [], []
            for text in (tokens_of(t) for part in small([batch]) for t in texts_of(part)):
                place = np.fromiter(map(places.get, text, repeat(-1)), np.int32, len(text))
                other = np.flatnonzero(place < 0)
                ids.append(outputs[place])
                rare.append(Counter([text[i] for i in other]))
                sums.append((len(text) - len(other), (times[place] > 0).sum(), base[place].sum(),
                             own[place].sum()))
            common, seen, expected, within = np.array(sums).T
            found = np.zeros(len(ids))
            for begin, run in groups(ids):
                state = np.zeros((HIDDEN, len(run)), np.float32)
                for inputs, starts, targets, valid, owner in windows(run, end):
                    states, _ = net.read(inputs, starts, state)
                    state = states[-1]
                    chances = net.predict(states, targets)
                    found[begin:begin + len(run)] += np.bincount(
                        owner[valid], chances[valid.ravel()], len(run))
            # A line per word without a known count; the first, or a listed word's, also
            # holds the sums.
            first = np.cumsum([0, *(max(len(r), 1) for r in rare)])
            lines = np.repeat(np.arange(len(ids)), np.diff(first))

            def once(values, first=first):
                out = np.zeros(first[-1], np.asarray(values).dtype)
                out[first[:-1]] = values
                return out

            yield pa.RecordBatch.from_arrays([
                pa.array(row + lines), batch.column("doc_id").cast(pa.int64()).take(
                    pa.array(lines)),
                batch.column("held_out").take(pa.array(lines)),
                pa.array(once(common.astype(int))), pa.array(once(seen.astype(int))),
                pa.array(once(expected)), pa.array(once(found / np.log(10) + within)),
                pa.array([w for i, r in enumerate(rare)
                          for w in (r or [listed[i % len(listed)]])], pa.binary()),
                pa.array([n for r in rare for n in (r.values() or [0])], pa.int64())],
                names=["row", "doc_id", "held_out", "n_tokens", "n_known", "base", "score", "word",
                       "times"])
            row += len(ids)

    seen = F.coalesce("seen", F.lit(0))
    return (rows.select("doc_id", "text", "held_out").mapInArrow(score, schema)
            .join(counts, "word", "left")
            .groupBy("row").agg(
                F.min("doc_id").alias("doc_id"), F.min("held_out").alias("held_out"),
                F.sum(F.col("n_tokens") + F.col("times")).alias("n_tokens"),
                F.sum(F.col("n_known") + F.when(seen > 0, F.col("times")).otherwise(0))
                .alias("n_known"),
                F.lit(words.tokens).cast("long").alias("train_tokens"),
                F.sum(F.col("base") + F.col("times") * F.log10((seen + SMOOTH) / everything))
                .alias("base_score"),
                F.sum(F.col("score") + F.col("times") * F.log10(
                    (seen + SMOOTH) / float(rare_total))).alias("score"))
            .drop("row"))
