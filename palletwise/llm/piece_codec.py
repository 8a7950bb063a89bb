"""Byte-pair encoding and decoding with a SentencePiece model, in vectorised merge rounds.

Texts split into words that no merge can cross, and words again between
characters that no piece holds side by side. The distinct words of a batch lie
side by side in flat numpy arrays of symbols. Each round looks up all
neighbouring pairs at once, takes the best-ranked pair of every word, merges it
from the left and closes the gaps, until no word has a pair left. Words met
before come from a bounded cache.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

SPACE = "▁"
CACHED_WORDS = 200_000
CHUNK_CHARS = 500_000
NONE = np.iinfo(np.int32).max


def _one_mark_each(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


codecs.register_error("mark_each_byte", _one_mark_each)


class PieceCodec:
    """Encoder and decoder for the pieces, scores and byte fallback of one BPE model."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        sp = SentencePieceProcessor(model_proto=model)
        size = sp.get_piece_size()
        special = [sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) for i in range(size)]
        pieces = [sp.id_to_piece(i) for i in range(size)]
        self.unknown = sp.unk_id()
        self.byte_ids = np.array([sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        self.surface = [
            b"" if sp.is_control(i) else bytes([int(p[3:5], 16)]) if sp.is_byte(i) else p.replace(SPACE, " ").encode()
            for i, p in enumerate(pieces)
        ]
        self.surface[self.unknown] = " ⁇ ".encode()
        self.ids = {p: i for i, p in enumerate(pieces) if not special[i]}
        # Characters of pieces that are no pieces themselves still take part in merges.
        for p in list(self.ids):
            for c in p:
                self.ids.setdefault(c, len(self.ids) + size)
        self.lone = {i: c for c, i in self.ids.items() if i >= size}
        self.size = size
        scores = np.array([sp.get_score(i) for i in range(size)])
        ranks = np.unique(-scores, return_inverse=True)[1].astype(np.int32)
        self._pairs(pieces, special, ranks)
        inside = any(SPACE in p.lstrip(SPACE) for p in self.ids)
        newline = any("\n" in p for p in self.ids)
        self.words = re.compile(
            "(?s).+" if inside or newline else f"{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+|\n"
        )
        # Neighbouring characters that no piece holds side by side never merge.
        self.joined = np.unique([ord(a) << 32 | ord(b) for p in self.ids for a, b in zip(p, p[1:])] or [0])
        self.forget()

    def forget(self) -> None:
        """Empty the cache: word -> number, and all words' ids in one array with their starts."""
        self.number: dict[str, int] = {}
        self.flat, self.starts = np.array([], np.int32), np.array([0], np.int64)

    def _pairs(self, pieces: list[str], special: list[bool], ranks: np.ndarray) -> None:
        """Sorted table of the symbol pairs that make a piece, with its id and rank."""
        found = [
            (self.ids[p[:k]], self.ids[p[k:]], i)
            for i, p in enumerate(pieces)
            if not special[i]
            for k in range(1, len(p))
            if p[:k] in self.ids and p[k:] in self.ids
        ]
        left, right, made = np.array(found or [(0, 0, 0)], np.int64).reshape(-1, 3).T
        order = np.argsort(left << 32 | right)
        left, right, made = left[order], right[order], made[order]
        self.keys, self.made, self.rank = left << 32 | right, made.astype(np.int32), ranks[made]
        # A piece may be merged all over a word at once unless it can grow into a better-ranked one.
        grows = np.full(max(self.ids.values(), default=0) + self.size + 1, NONE, np.int64)
        np.minimum.at(grows, left, self.rank)
        np.minimum.at(grows, right, self.rank)
        self.everywhere = np.zeros(len(ranks), bool)
        self.everywhere[self.made] = grows[self.made] > self.rank

    def _look_up(self, symbols: np.ndarray, word: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and piece of the pair that starts at each position `at`; rank NONE where there is none."""
        after = np.minimum(at + 1, len(symbols) - 1)
        left, right = symbols[at], symbols[after]
        key = left << 32 | right
        spot = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        pair = (self.keys[spot] == key) & (left >= 0) & (right >= 0) & (word[at] == word[after]) & (after > at)
        return np.where(pair, self.rank[spot], NONE), self.made[spot]

    def _merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all words in one array, and how many belong to each word."""
        text = "".join(words)
        chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        distinct, at = np.unique(chars, return_inverse=True)
        symbols = np.array([self.ids.get(chr(c), -1 - int(c)) for c in distinct], np.int64)[at]
        ends = np.cumsum([len(w) for w in words])
        pair = chars[:-1].astype(np.int64) << 32 | chars[1:]
        apart = self.joined[np.minimum(np.searchsorted(self.joined, pair), len(self.joined) - 1)] != pair
        apart[ends[:-1] - 1] = True
        word = np.cumsum(np.append(0, apart))
        ends = np.append(word[ends[:-1]], word[-1] + 1)
        done_symbols, done_words = [], []
        rank, made = self._look_up(symbols, word, np.arange(len(symbols)))
        while len(symbols):
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lengths = np.diff(np.append(starts, len(word)))
            best = np.minimum.reduceat(rank, starts)
            active = np.repeat(best != NONE, lengths)
            done_symbols.append(symbols[~active])
            done_words.append(word[~active])
            chosen = np.flatnonzero((rank == np.repeat(best, lengths)) & active)
            if not len(chosen):
                break
            first = np.append(True, word[chosen[1:]] != word[chosen[:-1]])
            # In a run of overlapping pairs every second one merges, from the left.
            run = np.append(True, np.diff(chosen) != 1) | first
            in_run = np.arange(len(chosen)) - np.maximum.accumulate(np.where(run, np.arange(len(chosen)), 0))
            chosen = chosen[first | (self.everywhere[made[chosen]] & (in_run % 2 == 0))]
            symbols[chosen] = made[chosen]
            active[chosen + 1] = False
            new = np.cumsum(active)[chosen] - 1
            symbols, word, rank, made = symbols[active], word[active], rank[active], made[active]
            new = np.concatenate([new, new[new > 0] - 1])
            rank[new], made[new] = self._look_up(symbols, word, new)
        symbols, word = np.concatenate(done_symbols or [symbols]), np.concatenate(done_words or [word])
        order = np.argsort(word, kind="stable")
        symbols, word = symbols[order], word[order]
        ids, lengths = self._fall_back(symbols)
        owner = np.repeat(np.searchsorted(ends, word, side="right"), lengths)
        return ids, np.bincount(owner, minlength=len(words))

    def _fall_back(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids, and their number per symbol, with characters outside the vocabulary as UTF-8 bytes."""
        lengths = np.ones(len(symbols), np.int64)
        odd = np.flatnonzero((symbols < 0) | (symbols >= self.size))
        if not len(odd):
            return symbols.astype(np.int32), lengths
        distinct, at = np.unique(symbols[odd], return_inverse=True)
        chars = [self.lone[s] if s >= 0 else chr(-1 - s) for s in distinct.tolist()]
        spelled = [self.byte_ids[list(c.encode("utf-8", "replace"))] for c in chars]
        lengths[odd] = np.array([len(x) for x in spelled])[at]
        ids = np.repeat(symbols, lengths).astype(np.int32)
        starts = np.cumsum(lengths)[odd] - lengths[odd]
        for k in range(4):
            has = lengths[odd] > k
            ids[starts[has] + k] = np.array([x[min(k, len(x) - 1)] for x in spelled])[at[has]]
        return ids, lengths

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Piece ids of each text; none for NULL or empty texts."""
        return list(chain.from_iterable(self.encode_in_parts(texts)))

    def encode_in_parts(self, texts: list[str | None]) -> Iterator[list[np.ndarray]]:
        """Piece ids of all texts in order, about `CHUNK_CHARS` characters of whole texts at a time."""
        start = chars = 0
        for i, t in enumerate(texts):
            chars += len(t or "")
            if chars > CHUNK_CHARS or i == len(texts) - 1:
                yield self._encode(texts[start : i + 1])
                start, chars = i + 1, 0

    def _encode(self, texts: list[str | None]) -> list[np.ndarray]:
        split = [self.words.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if len(self.number) > CACHED_WORDS:
            self.forget()
        new = list(set().union(*split).difference(self.number))
        if new:
            ids, lengths = self._merge(new)
            self.number.update(zip(new, range(len(self.number), len(self.number) + len(new))))
            self.flat = np.concatenate([self.flat, ids])
            self.starts = np.append(self.starts, self.starts[-1] + np.cumsum(lengths))
        word = np.fromiter(map(self.number.__getitem__, chain.from_iterable(split)), np.int64)
        lengths = self.starts[word + 1] - self.starts[word]
        ends = np.cumsum(lengths)
        ids = self.flat[np.arange(lengths.sum()) + np.repeat(self.starts[word] - ends + lengths, lengths)]
        texts_end = np.append(0, ends)[np.cumsum([len(words) for words in split])]
        return np.split(ids, texts_end[:-1])

    def decode(self, ids: np.ndarray) -> str:
        """Text of piece ids, without the space that encoding puts in front."""
        text = b"".join([self.surface[i] for i in ids]).decode("utf-8", "mark_each_byte")
        return text[1:] if text.startswith(" ") else text


@lru_cache(maxsize=2)
def _codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def encode_batches(batches: Iterator[pd.Series], codec: PieceCodec) -> Iterator[list[np.ndarray]]:
    """Piece ids of a task's texts in small parts.

    The words met are forgotten at the end, since the Python worker that holds
    the codec goes on to other work.
    """
    try:
        for texts in batches:
            yield from codec.encode_in_parts(texts.tolist())
    finally:
        codec.forget()


def encode(docs: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """`docs` with `ids`, the model's piece ids of the whole text (replacing a column of that name).

    NULL and empty texts have no ids. `model` is the content of a model file;
    only BPE models with an identity normaliser are supported.
    """

    @F.pandas_udf("array<int>")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for ids in encode_batches(batches, _codec(model)):
            yield pd.Series(ids, dtype=object)

    return docs.withColumn("ids", run(F.col(text)))


def encode_and_decode(docs: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """`docs` with `ids` and `decoded` as `encode` and `decode` give them, from one pass.

    Both steps share a Python worker, which hands its results on in small parts,
    so a task holds one codec and few ids at a time.
    """

    @F.pandas_udf("ids array<int>, decoded string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = _codec(model)
        for ids in encode_batches(batches, codec):
            yield pd.DataFrame({"ids": pd.Series(ids, dtype=object), "decoded": pd.Series([codec.decode(i) for i in ids], dtype=object)})

    kept = [c for c in docs.columns if c.lower() not in ("ids", "decoded")]
    coded = docs.select(F.struct(*[docs[f"`{c}`"] for c in kept]).alias("row"), run(docs[f"`{text}`"]).alias("coded"))
    return coded.select("row.*", "coded.*")


def decode(encoded: DataFrame, model: bytes, ids: str = "ids") -> DataFrame:
    """`encoded` with `decoded`, the text of its piece ids; empty for NULL or no ids."""

    @F.pandas_udf("string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = _codec(model)
        for rows in batches:
            yield pd.Series([codec.decode(r) if r is not None else "" for r in rows], dtype=object)

    return encoded.withColumn("decoded", run(F.col(ids)))
