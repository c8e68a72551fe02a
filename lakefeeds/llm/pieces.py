"""SentencePiece BPE encoding that keeps the source position of every piece.

A text is first normalised through the model's compiled character map: at each
position the longest matching rule is applied, and every normalised byte
remembers the source byte it came from. The normalised text is merged into
pieces, whose ends are then projected back through that record, so each id comes
with the byte span of the original text it stands for.

White space only ever opens a piece, so the stretches between spaces are merged
independently and each distinct stretch once per worker. A model whose pieces
hold inner spaces is merged over whole texts.
"""

from __future__ import annotations

import heapq
import re
from array import array
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_format

from lakefeeds.llm.batches import list_column, map_columns, texts_of

SPACE = "▁"
UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 2, 3, 4, 5, 6
UNKNOWN_TEXT = " ⁇ "
# Distinct stretches kept per worker; the store starts afresh beyond this.
KEPT_STRETCHES = 600_000
# Characters up to which scanning all neighbours beats keeping a queue of them.
SHORT = 64
NEVER = float("inf")


class CharacterMap:
    """Longest-prefix rules of a compiled character map (a double-array trie)."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little") if compiled else 0
        self.units = np.frombuffer(compiled[4:4 + size], "<u4").tolist()
        self.results = compiled[4 + size:]

    def longest(self, source: bytes, at: int) -> tuple[bytes, int]:
        """Replacement and source length of the longest rule at ``at`` (length 0: none)."""
        units, node, found, length = self.units, 0, -1, 0
        if not units:
            return b"", 0
        node ^= _offset(units[0])
        for i in range(at, len(source)):
            node ^= source[i]
            unit = units[node]
            if unit & 0x800000FF != source[i]:
                break
            node ^= _offset(unit)
            if unit >> 8 & 1:
                found, length = units[node] & 0x7FFFFFFF, i + 1 - at
        if not length:
            return b"", 0
        return self.results[found:self.results.index(b"\0", found)], length


def _offset(unit: int) -> int:
    return unit >> 10 << ((unit & 512) >> 6)


class Stretches(dict):
    """Merged stretches by their text; new ones are merged when first asked for."""

    def __init__(self, merge):
        super().__init__()
        self.merge = merge

    def __missing__(self, stretch: str) -> bytes:
        found = self.merge(stretch)
        if len(stretch) <= SHORT:
            self[stretch] = found
        return found


class PieceModel:
    """Vocabulary, normaliser and merge rules of one SentencePiece BPE model."""

    def __init__(self, proto: bytes, kept: int = KEPT_STRETCHES):
        self.kept = kept
        model = model_format.ModelProto.FromString(proto)
        spec, self.trainer = model.normalizer_spec, model.trainer_spec
        if self.trainer.model_type != 2 or self.trainer.treat_whitespace_as_suffix:
            raise ValueError("only BPE models with white space as a prefix are supported")
        kinds = [p.type for p in model.pieces]
        if UNUSED in kinds or USER_DEFINED in kinds:
            raise ValueError("models with unused or user-defined pieces are not supported")
        self.ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type == 1}
        self.scores = {p.piece: -p.score for p in model.pieces if p.type == 1}
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(model.pieces)
                      if p.type == BYTE}
        self.unknown = kinds.index(UNKNOWN)
        names = {p.piece: i for i, p in enumerate(model.pieces)}
        self.begin = names[self.trainer.bos_piece]
        self.end = names[self.trainer.eos_piece]
        self.map = CharacterMap(spec.precompiled_charsmap)
        self.prefix, self.squeeze = spec.add_dummy_prefix, spec.remove_extra_whitespaces
        self.plain = not spec.precompiled_charsmap and not self.squeeze
        inner = any(SPACE in p.lstrip(SPACE) for p in self.ids)
        self.stretches = re.compile(".+" if inner else f"{SPACE}*[^{SPACE}]+|{SPACE}+", re.S)
        self.surface = [self._surface(p) for p in model.pieces]
        self.known = Stretches(self._merge)

    def _surface(self, piece) -> bytes:
        if piece.type == BYTE:
            return bytes([int(piece.piece[3:5], 16)])
        if piece.type == CONTROL:
            return b""
        text = UNKNOWN_TEXT if piece.type == UNKNOWN else piece.piece.replace(SPACE, " ")
        return text.encode()

    def normalize(self, text: str) -> tuple[str, np.ndarray]:
        """Normalised text and, per byte of it and its end, the source byte."""
        source = text.encode()
        if not source:
            return "", np.zeros(1, np.int64)
        if self.plain:
            width = np.where(np.frombuffer(source, np.uint8) == 32, 3, 1)
            origin = np.repeat(np.arange(len(source)), width)
            lead = 3 if self.prefix else 0
            return (SPACE * bool(lead) + text.replace(" ", SPACE),
                    np.concatenate([np.zeros(lead, np.int64), origin, [len(source)]]))
        return self._mapped(source)

    def _mapped(self, source: bytes) -> tuple[str, np.ndarray]:
        out, origin, at, open_space = bytearray(), [], 0, self.squeeze
        space = SPACE.encode()
        started = False
        while at < len(source):
            piece, length = self.map.longest(source, at)
            if not length:
                length = 1
                while at + length < len(source) and source[at + length] & 0xC0 == 0x80:
                    length += 1
                piece = source[at:at + length]
            if open_space:
                piece = piece.lstrip(b" ")
            if piece or not self.squeeze:
                if not started and self.prefix:
                    out += space
                    origin += [at] * 3
                started = True
            if piece:
                open_space = self.squeeze and piece.endswith(b" ")
                piece = piece.replace(b" ", space)
                out += piece
                origin += [at] * len(piece)
            at += length
        end = len(source)
        while self.squeeze and out.endswith(space):
            del out[-3:]
            end = origin[len(out)]
            del origin[len(out):]
        return out.decode(), np.array([*origin, end], np.int64)

    def _merged(self, stretch: str) -> list[str]:
        """Merge the best-ranked neighbours, leftmost first, until none is a piece."""
        rank, text = self.scores.get, list(stretch)
        if len(text) > SHORT:
            return self._merged_long(text)
        ranks = [rank(a + b, NEVER) for a, b in pairwise(text)]
        while ranks and (best := min(ranks)) < NEVER:
            i = ranks.index(best)
            text[i] += text.pop(i + 1)
            del ranks[i]
            if i:
                ranks[i - 1] = rank(text[i - 1] + text[i], NEVER)
            if i < len(ranks):
                ranks[i] = rank(text[i] + text[i + 1], NEVER)
        return text

    def _merged_long(self, text: list[str]) -> list[str]:
        """The same merges through a queue, so long stretches take n log n steps."""
        scores = self.scores
        after = list(range(1, len(text) + 1))
        before = list(range(-1, len(text) - 1))
        queue = [(scores[pair], i, pair) for i in range(len(text) - 1)
                 if (pair := text[i] + text[i + 1]) in scores]
        heapq.heapify(queue)
        while queue:
            _, i, pair = heapq.heappop(queue)
            j = after[i]
            if not text[i] or j >= len(text) or text[i] + text[j] != pair:
                continue
            text[i], text[j] = pair, ""
            after[i] = j = after[j]
            if j < len(text):
                before[j] = i
                if (new := pair + text[j]) in scores:
                    heapq.heappush(queue, (scores[new], i, new))
            if (h := before[i]) >= 0 and (new := text[h] + pair) in scores:
                heapq.heappush(queue, (scores[new], h, new))
        return [piece for piece in text if piece]

    def _merge(self, stretch: str) -> bytes:
        """Each id of one stretch followed by the normalised bytes it covers."""
        out = array("I")
        for piece in self._merged(stretch):
            known = self.ids.get(piece)
            size = len(piece.encode())
            if known is not None:
                out.extend((known, size))
            elif self.bytes:
                for byte in piece.encode():
                    out.extend((self.bytes[byte], 1))
            elif out and out[-2] == self.unknown:
                out[-1] += size
            else:
                out.extend((self.unknown, size))
        return out.tobytes()

    def _merge_all(self, text: str) -> np.ndarray:
        """Ids and widths of a normalised text, two columns."""
        if len(self.known) > self.kept:
            self.known.clear()
        packed = b"".join(map(self.known.__getitem__, self.stretches.findall(text)))
        return np.frombuffer(packed, "<u4").reshape(-1, 2)

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids with begin and end marks, and the source byte span of each."""
        normal, origin = self.normalize(text)
        merged = self._merge_all(normal)
        at = origin[np.concatenate([[0], np.cumsum(merged[:, 1], dtype=np.int64)])]
        last = [origin[-1]]
        return (np.concatenate([[self.begin], merged[:, 0], [self.end]]).astype("<u4"),
                np.concatenate([[0], at[:-1], last]), np.concatenate([[0], at[1:], last]))

    def decode(self, ids: list[int]) -> str:
        """Text of the ids, without the space put before the first piece."""
        text = b"".join(map(self.surface.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if self.prefix and text.startswith(" ") else text


@lru_cache(maxsize=2)
def load(proto: bytes, kept: int = KEPT_STRETCHES) -> PieceModel:
    """The model of a serialised file, built once per worker process."""
    return PieceModel(proto, kept)


@lru_cache(maxsize=2)
def _library(proto: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=proto)


def read_model(path: str) -> bytes:
    """Bytes of a vocabulary file on the submitting machine (under a megabyte),
    sent to the tasks with the function that uses them."""
    with open(path, "rb") as file:
        return file.read()


def encode_texts(df: DataFrame, model: bytes, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Encode every text: ``key``, ``ids``, and each id's source bytes ``starts``, ``ends``.

    Rows keep their number and order; repeated rows are encoded alike. A null
    or empty text has only the begin and end marks, whose spans are empty.
    """
    def build():
        pieces = load(model)

        def step(batch):
            ids, starts, ends = zip(*map(pieces.encode, texts_of(batch)), strict=True)
            return {"key": batch.column("key"), "ids": list_column(ids, pa.int32()),
                    "starts": list_column(starts, pa.int64()),
                    "ends": list_column(ends, pa.int64())}
        return step

    rows = df.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return map_columns(rows, f"key {kind}, ids array<int>, starts array<bigint>, "
                             "ends array<bigint>", build).withColumnRenamed("key", key)


def round_trip(df: DataFrame, model: bytes, key: str = "doc_id",
               text: str = "text") -> DataFrame:
    """Encode every text and decode its ids again, in one pass.

    Returns ``key``, ``packed`` (the ids as little-endian unsigned 32-bit integers),
    ``decoded`` and ``covered``, the bytes of the original text that the spans of
    the pieces cover. Nulls and repeated rows are treated as in encode_texts.
    """
    def build():
        pieces = load(model)

        def step(batch):
            packed, decoded, covered = [], [], []
            for source in texts_of(batch):
                ids, starts, ends = pieces.encode(source)
                packed.append(ids.tobytes())
                decoded.append(pieces.decode(ids.tolist()))
                covered.append(int((ends - starts).sum()))
            return {"key": batch.column("key"), "packed": pa.array(packed, pa.binary()),
                    "decoded": pa.array(decoded, pa.string()), "covered": covered}
        return step

    rows = df.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return map_columns(rows, f"key {kind}, packed binary, decoded string, covered bigint",
                       build).withColumnRenamed("key", key)


def count_pieces(df: DataFrame, model: bytes, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """``key`` and ``n_tokens``, the ids of each text with its begin and end marks.

    Only numbers are needed here, no source bytes, so the tokenizer library counts.
    """
    def build():
        library = _library(model)
        return lambda batch: {"key": batch.column("key"), "n_tokens": [
            len(ids) + 2 for ids in library.encode(texts_of(batch), num_threads=1)]}

    rows = df.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return map_columns(rows, f"key {kind}, n_tokens bigint", build).withColumnRenamed("key", key)
