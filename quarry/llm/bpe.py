"""Byte-level BPE: whole texts to token ids and back.

Texts are cut into pieces before any merging, as the usual split pattern for
byte-level vocabularies says: contractions, words, numbers and runs of other
characters, each with one space before it, and white space.  Instead of a
regular expression, a small automaton finds the cuts.  Each character is a
function from the automaton's state to its next one; such functions compose
associatively, so many blocks of text are scanned side by side with array
operations and joined afterwards.  Pieces are then merged pair by pair, lowest
rank first, and remembered, as most of them recur.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.codepoints import LETTER, NUMBER, SPACE, class_table, code_points
from quarry.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.tiktoken"

# Symbols: what a character is, with what its neighbours to the right decide.
# APOS1 and APOS2 begin a contraction of one or two letters; GAP is white space
# before more of it or at the end, LEAD a space and BREAK other white space
# before something else; END parts texts.
_LETTER, _NUMBER, _OTHER, _APOS1, _APOS2, _GAP, _LEAD, _BREAK, _END = range(9)
# States: inside a run of letters, numbers, others or white space, after a
# leading space, at the start of a piece, and with one or two letters of a
# contraction still to come.
_IN_LETTERS, _IN_NUMBERS, _IN_OTHERS, _IN_GAP, _AFTER_LEAD, _FRESH, _ONE_MORE, _TWO_MORE = range(8)


def _automaton() -> tuple[np.ndarray, np.ndarray]:
    """Next state, and whether a piece starts here, for each symbol and state."""
    goes = np.zeros((9, 8), np.intp)
    cuts = np.ones((9, 8), bool)
    goes[:] = np.array([_IN_LETTERS, _IN_NUMBERS, _IN_OTHERS, _ONE_MORE, _TWO_MORE, _IN_GAP, _AFTER_LEAD, _FRESH, _FRESH])[:, None]
    for symbol, state in ((_LETTER, _IN_LETTERS), (_NUMBER, _IN_NUMBERS), (_OTHER, _IN_OTHERS)):
        cuts[symbol, [state, _AFTER_LEAD]] = False
    for symbol in (_APOS1, _APOS2):  # within a run or after a space, an apostrophe is like any other character
        goes[symbol, [_IN_OTHERS, _AFTER_LEAD]] = _IN_OTHERS
        cuts[symbol, [_IN_OTHERS, _AFTER_LEAD]] = False
    cuts[_GAP, _IN_GAP] = False
    goes[_LETTER, [_TWO_MORE, _ONE_MORE]] = [_ONE_MORE, _FRESH]
    cuts[_LETTER, [_TWO_MORE, _ONE_MORE]] = False
    return goes, cuts


_GOES, _CUTS = _automaton()
_NEVER = np.iinfo(np.int64).max


def _symbols(points: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The symbol of each code point; ``ends`` are the positions that part texts."""
    kind = class_table()[points]
    out = np.array([_OTHER, _LETTER, _NUMBER, _GAP], np.uint8)[kind]
    kind[ends] = SPACE
    gaps = np.flatnonzero(out == _GAP)
    gaps = gaps[kind[np.minimum(gaps + 1, len(kind) - 1)] != SPACE]
    out[gaps] = np.where(points[gaps] == 0x20, _LEAD, _BREAK)
    quotes = np.flatnonzero(points == 0x27)
    if len(quotes):
        next1, next2 = (np.where(quotes + k < len(points), points[np.minimum(quotes + k, len(points) - 1)], 0) for k in (1, 2))
        out[quotes[np.isin(next1, [ord(c) for c in "stmd"])]] = _APOS1
        two = ((next1 == ord("r")) | (next1 == ord("v"))) & (next2 == ord("e")) | (next1 == ord("l")) & (next2 == ord("l"))
        out[quotes[two]] = _APOS2
    out[ends] = _END
    return out


def piece_starts(points: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Positions at which pieces start, and the positions in ``ends``, in order."""
    n = len(points)
    size = max(1, int(n**0.5))
    blocks = -(-n // size)
    padded = np.full(blocks * size, _END, np.intp)
    padded[:n] = _symbols(points, ends)
    columns = np.ascontiguousarray(padded.reshape(blocks, size).T) * 8
    goes, cuts = _GOES.ravel(), _CUTS.ravel()
    through = np.tile(np.arange(8), (blocks, 1))  # what a whole block does to each state
    for column in columns:
        through = goes[column[:, None] + through]
    state = np.empty(blocks, np.intp)
    now = _FRESH
    for k, block in enumerate(through.tolist()):
        state[k], now = now, block[now]
    starts = np.empty((size, blocks), bool)
    for k, column in enumerate(columns):
        at = column + state
        starts[k], state = cuts[at], goes[at]
    return np.flatnonzero(starts.T.ravel()[:n])


class Encoder(dict):
    """Packed ids of pieces met before.  ``ranks`` maps token bytes to ids; the lower id merges first."""

    def __init__(self, ranks: dict[bytes, int], remembered: int = 600_000):
        super().__init__()
        self.ranks, self.remembered = ranks, remembered
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = sorted(
            (ranks[token[:k]] << 32 | ranks[token[k:]], both)
            for token, both in ranks.items()
            for k in range(1, len(token))
            if token[:k] in ranks and token[k:] in ranks
        )
        self.pairs, self.merges = (np.array(x, np.int64) for x in zip(*pairs, (_NEVER, _NEVER), strict=True))

    def _merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Id of the token that each pair of ids makes, else ``_NEVER``."""
        pair = left << 32 | right
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.merges[at], _NEVER)

    def _merge_side_by_side(self, raw: list[bytes]) -> list[bytes]:
        """Packed ids of short pieces of bytes: each step merges the best pair of every piece."""
        width, count = max(map(len, raw)) + 1, np.fromiter(map(len, raw), np.int64, len(raw))
        ids = self.of_byte[np.frombuffer(b"".join(x.ljust(width, b"\0") for x in raw), np.uint8)].reshape(-1, width)
        columns = np.arange(width)
        best = np.where(columns[1:] < count[:, None], self._merge_of(ids[:, :-1], ids[:, 1:]), _NEVER)
        best = np.pad(best, ((0, 0), (0, 2)), constant_values=_NEVER)  # of the part here and the next
        done, rows = ids.copy(), np.arange(len(raw))
        while len(rows):
            at = best.argmin(axis=1)
            low = best[np.arange(len(rows)), at]
            if (over := low == _NEVER).any():
                done[rows[over]] = ids[over]
                rows, ids, best, at, low = (x[~over] for x in (rows, ids, best, at, low))
            k = np.arange(len(rows))
            count[rows] -= 1
            ids[:, :-1] = np.where(columns[:-1] > at[:, None], ids[:, 1:], ids[:, :-1])
            best[:, :-1] = np.where(np.arange(width) > at[:, None], best[:, 1:], best[:, :-1])
            ids[k, at] = low
            best[k, at] = np.where(at + 1 < count[rows], self._merge_of(low, ids[k, at + 1]), _NEVER)
            first = at == 0
            before = np.maximum(at - 1, 0)
            best[k, before] = np.where(first, best[k, before], self._merge_of(ids[k, before], low))
        packed = done.astype("<u4").tobytes()
        return [packed[a : a + 4 * n] for a, n in zip(range(0, len(packed), 4 * width), count.tolist())]

    def _merge_long(self, raw: bytes) -> bytes:
        """The same for a piece of any length, with a queue of its pairs."""
        ranks, n = self.ranks, len(raw)
        end, before = list(range(1, n + 1)), list(range(-1, n))  # of the part that starts at each place
        waiting = [(rank, k, k + 2) for k in range(n - 1) if (rank := ranks.get(raw[k : k + 2])) is not None]
        heapq.heapify(waiting)
        while waiting:
            _, k, stop = heapq.heappop(waiting)
            middle = end[k]
            if not middle or middle >= stop or end[middle] != stop:
                continue  # one of the two parts has been merged since
            end[k], end[middle] = stop, 0
            if stop < n:
                before[stop] = k
                if (rank := ranks.get(raw[k : end[stop]])) is not None:
                    heapq.heappush(waiting, (rank, k, end[stop]))
            if k and (rank := ranks.get(raw[(left := before[k]) : stop])) is not None:
                heapq.heappush(waiting, (rank, left, stop))
        ids, k = [], 0
        while k < n:
            ids.append(ranks[raw[k : end[k]]])
            k = end[k]
        return np.array(ids, "<u4").tobytes()

    def learn(self, pieces: set[str]) -> None:
        """Merge pieces that aren't remembered yet."""
        short = defaultdict(list)
        for piece in pieces:
            raw = piece.encode()
            if (whole := self.ranks.get(raw)) is not None:
                self[piece] = whole.to_bytes(4, "little")
            elif len(raw) > 32:
                self[piece] = self._merge_long(raw)
            else:
                short[len(raw) // 6].append((piece, raw))
        for alike in short.values():
            self.update(zip((p for p, _ in alike), self._merge_side_by_side([raw for _, raw in alike])))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of each text; the texts are cut together."""
        joined = "\0".join([*texts, ""])
        ends = np.cumsum([len(t) + 1 for t in texts]) - 1
        starts = piece_starts(code_points(joined), ends)
        last = np.searchsorted(starts, ends).tolist()
        starts = starts.tolist()
        pieces = [joined[a:b] for a, b in zip(starts, [*starts[1:], len(joined)])]
        if len(self) > self.remembered:
            self.clear()
        self.learn({p for p in pieces if p not in self})
        packed = [self[p] for p in pieces]
        out, first = [], 0
        for stop in last:
            out.append(b"".join(packed[first:stop]))
            first = stop + 1
        return out


class Decoder:
    """Bytes of token ids, gathered from all tokens laid end to end."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, k in ranks.items():
            tokens[k] = token
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.starts = np.cumsum(self.lengths) - self.lengths

    def ends(self, ids: np.ndarray) -> np.ndarray:
        """Where each token ends in the UTF-8 text."""
        return np.cumsum(self.lengths[ids])

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> bytes:
        lengths = self.lengths[ids]
        return self.bytes[np.repeat(self.starts[ids] - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)].tobytes()


def load_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file: a token in base64 and its id on each line."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines())
    return {base64.b64decode(parts[0]): int(parts[1]) for parts in lines if parts}


def _chunks(texts: list[str], size: int = 1 << 19) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``size`` characters together."""
    first, total = 0, 0
    for k, text in enumerate(texts):
        total += len(text)
        if total >= size:
            yield first, k + 1
            first, total = k + 1, 0
    if first < len(texts):
        yield first, len(texts)


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of every whole text: (doc_id, ids, ends).

    ``ids`` packs the ids as little-endian unsigned 32-bit integers, as
    training files hold them.  ``ends`` packs, in the same way, where each
    token ends in the UTF-8 text, for decoding any part of it.  Null and empty
    texts have no tokens.  There is a row for each input row, repeated ones too;
    other columns are not looked at.
    """
    # A vocabulary file has a fixed size.  Workers keep what they are sent, and so the pieces they have met.
    shared = docs.sparkSession.sparkContext.broadcast((Encoder(ranks), Decoder(ranks)))
    id_type = docs.schema[doc_id].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = shared.value
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                texts = [t or "" for t in part.column(1).to_pylist()]
                for a, b in _chunks(texts):
                    ids = encoder.encode(texts[a:b])
                    ends = [decoder.ends(np.frombuffer(x, "<u4")).astype("<u4").tobytes() for x in ids]
                    columns = [part.column(0).slice(a, b - a), pa.array(ids, pa.binary()), pa.array(ends, pa.binary())]
                    yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "ids", "ends"])

    return docs.select(F.col(doc_id), F.col(text)).mapInArrow(encode, f"doc_id {id_type}, ids binary, ends binary")


def decode_texts(tokens: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """What :func:`encode_texts` returned, with the UTF-8 bytes of each text as ``decoded``."""
    shared = tokens.sparkSession.sparkContext.broadcast(Decoder(ranks))
    id_type = tokens.schema["doc_id"].dataType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = shared.value
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.slice(at, 200)
                packed = zip(part.column(1).to_pylist(), part.column(2).to_pylist(), strict=True)
                decoded = [decoder.decode(np.frombuffer(i, "<u4"), np.frombuffer(e, "<u4").astype(np.int64)) for i, e in packed]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(decoded, pa.binary())], names=["doc_id", "ids", "ends", "decoded"])

    return tokens.select("doc_id", "ids", "ends").mapInArrow(decode, f"doc_id {id_type}, ids binary, ends binary, decoded binary")


def token_report(spark: SparkSession, sf_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them.

    ``vocabulary`` is a rank file; by default the 50k one in the folder that
    TOKENIZER_DIR names.
    """
    ranks = load_ranks(vocabulary or default_vocabulary())
    decoded = decode_texts(encode_texts(read_table(spark, sf_dir, "documents", ["doc_id", "text"]), ranks), ranks)
    return decoded.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
