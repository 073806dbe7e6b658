"""Byte-level BPE: texts to token ids and back.

Texts are cut into pieces (words, numbers, symbols, white space) by a small
automaton over character classes. Each character stands for a function from
the automaton's state before it to the state after it; composing functions is
associative, so the states of a whole batch come from a blocked prefix scan
over arrays, with no regular expression and no loop over characters. Byte
pairs are then merged within each piece, once per distinct piece.

The pieces are those of the pattern
``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``.
"""

from __future__ import annotations

import base64
import heapq
import os
import unicodedata
from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.llm.work import table

#: Bytes of text handled at once; bounds the working arrays whatever the batch holds.
CHUNK_BYTES = 200_000

#: A worker that remembers the tokens of more distinct pieces than this starts afresh with its next chunk.
CACHED_PIECES = 100_000

#: A piece of more bytes than this is merged by itself, with its pairs in a heap.
LONG_PIECE = 64

#: Above every rank.
NO_RANK = 1 << 40

#: A vocabulary file larger than this is refused: every executor keeps the vocabulary.
MAX_VOCABULARY_BYTES = 64_000_000

# Character classes, then what the scan reads: classes refined by the next characters.
LETTER, NUMBER, OTHER, SPACE, BLANK = range(5)
SHORT, LONG, JOINER, LONE, RUN, BREAK = range(3, 9)
SYMBOLS = 9

# States: what the characters so far leave open.
FRESH, LETTERS, NUMBERS, OTHERS, SPACED, BLANKS, ONE_LEFT, TWO_LEFT = range(8)

#: Letters and numbers added in Unicode 16, for a Python whose character database is older.
NEW_LETTERS = [
    (0x1C89, 0x1C8A), (0xA7CB, 0xA7CD), (0xA7DA, 0xA7DC), (0x105C0, 0x105F3), (0x10D4A, 0x10D65),
    (0x10D6F, 0x10D85), (0x10EC2, 0x10EC4), (0x11380, 0x11389), (0x1138B, 0x1138B), (0x1138E, 0x1138E),
    (0x11390, 0x113B5), (0x113B7, 0x113B7), (0x113D1, 0x113D1), (0x113D3, 0x113D3), (0x11BC0, 0x11BE0),
    (0x13460, 0x143FA), (0x16100, 0x1611D), (0x16D40, 0x16D6C), (0x18CFF, 0x18CFF), (0x1E5D0, 0x1E5ED),
    (0x1E5F0, 0x1E5F0),
]
NEW_NUMBERS = [
    (0x10D40, 0x10D49), (0x116D0, 0x116E3), (0x11BF0, 0x11BF9), (0x16130, 0x16139), (0x16D70, 0x16D79),
    (0x1CCF0, 0x1CCF9), (0x1E5F1, 0x1E5FA),
]


@lru_cache(maxsize=1)
def class_table() -> np.ndarray:
    """Class of every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    classes = np.array([kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], np.uint8)
    for kind, ranges in ((LETTER, NEW_LETTERS), (NUMBER, NEW_NUMBERS)):
        for first, last in ranges:
            classes[first:last + 1] = kind
    white = [*range(0x09, 0x0E), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
    classes[white] = BLANK
    classes[0x20] = SPACE
    return classes


def _automaton() -> tuple[np.ndarray, np.ndarray]:
    """State after and whether a piece starts, by symbol and state before."""
    after = np.zeros((SYMBOLS, 8), np.uint8)
    starts = np.ones((SYMBOLS, 8), bool)
    for symbol, state in ((LETTER, LETTERS), (NUMBER, NUMBERS), (OTHER, OTHERS)):
        after[symbol] = state
        starts[symbol, [state, SPACED]] = False
    after[LETTER, [ONE_LEFT, TWO_LEFT]] = FRESH, ONE_LEFT
    starts[LETTER, [ONE_LEFT, TWO_LEFT]] = False
    for symbol, state in ((SHORT, ONE_LEFT), (LONG, TWO_LEFT)):
        after[symbol] = state
        after[symbol, [OTHERS, SPACED]] = OTHERS
        starts[symbol, [OTHERS, SPACED]] = False
    after[JOINER], after[LONE], after[RUN], after[BREAK] = SPACED, FRESH, BLANKS, FRESH
    starts[RUN, BLANKS] = False
    return after, starts


@lru_cache(maxsize=1)
def _functions() -> tuple[np.ndarray, np.ndarray]:
    """All functions that runs of symbols amount to, and the table that composes two of them.

    The first functions are those of the single symbols, then the one that changes nothing.
    """
    functions = [tuple(map(int, f)) for f in _automaton()[0]] + [tuple(range(8))]
    known: dict[tuple, int] = {}
    for k, f in enumerate(functions):
        known.setdefault(f, k)
    for f in functions:  # grows while it is read
        for g in functions[:SYMBOLS]:
            both = tuple(g[s] for s in f)
            if both not in known:
                known[both] = len(functions)
                functions.append(both)
    compose = np.array([[known[tuple(g[s] for s in f)] for g in functions] for f in functions], np.uint16)
    return np.array(functions, np.uint8), compose


def states_before(symbols: np.ndarray, width: int = 256) -> np.ndarray:
    """The automaton's state before each symbol, by a blocked scan over composed functions."""
    functions, compose = _functions()
    n, size = len(symbols), len(functions)
    blocks = -(-n // width)
    padded = np.full(blocks * width, BREAK, np.uint16)
    padded[:n] = symbols
    columns = np.ascontiguousarray(padded.reshape(blocks, width).T)
    steps = (compose.astype(np.uint16) * size).ravel()
    prefix = np.empty_like(columns)
    reached = np.full(blocks, SYMBOLS * size, np.uint16)  # the function that changes nothing
    for k in range(width):
        prefix[k] = reached
        reached = steps.take(reached + columns[k])
    first = np.empty(blocks, np.uint8)
    state = FRESH
    for b, total in enumerate((reached // size).tolist()):
        first[b] = state
        state = functions[total, state]
    applied = functions.ravel().take((prefix // size).astype(np.uint32) * 8 + first)
    return applied.T.reshape(-1)[:n]


def piece_bounds(points: np.ndarray, breaks: np.ndarray) -> np.ndarray:
    """Indexes in ``points`` (code points) where a piece starts; each text break is one too."""
    classes = class_table().take(points)
    classes[breaks] = BREAK
    following = np.append(classes[1:], BREAK)
    blank = (classes == SPACE) | (classes == BLANK)
    last = blank & (following <= OTHER)
    symbols = np.where(blank, np.where(last, np.where(classes == SPACE, JOINER, LONE), RUN), classes).astype(np.uint8)
    quotes = np.flatnonzero(points == ord("'"))
    next1 = np.append(points, [0, 0])[quotes + 1]
    next2 = np.append(points, [0, 0])[quotes + 2]
    symbols[quotes[np.isin(next1, [ord(c) for c in "stmd"])]] = SHORT
    pair = next1.astype(np.int64) << 21 | next2
    symbols[quotes[np.isin(pair, [ord(a) << 21 | ord(b) for a, b in ("re", "ve", "ll")])]] = LONG
    symbols[breaks] = BREAK
    return np.flatnonzero(_automaton()[1][symbols, states_before(symbols)])


def distinct_pieces(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A number for each piece of ``data``, the same for equal pieces.

    Up to 15 bytes and the length are packed into two integers, which tell
    such pieces apart exactly; longer pieces are compared as they are.
    """
    sizes = ends - starts
    padded = data + bytes(16)
    words = np.ndarray(len(data) + 9, "<u8", padded, strides=(1,))
    masks = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)
    head = words[starts] & masks[np.minimum(sizes, 8)]
    tail = words[starts + 8 * (sizes > 8)] & masks[np.clip(sizes - 8, 0, 7)] | np.minimum(sizes, 16).astype(np.uint64) << np.uint64(56)
    codes, _ = pd.factorize(pd.factorize(head)[0] << 32 | pd.factorize(tail)[0])
    long = np.flatnonzero(sizes > 15)
    known: dict[bytes, int] = {}
    first = codes.max() + 1
    codes[long] = [first + known.setdefault(data[a:b], len(known)) for a, b in zip(starts[long].tolist(), ends[long].tolist())]
    return pd.factorize(codes)[0] if len(long) else codes


class Vocabulary:
    """Token bytes and merge ranks, with the tokens of pieces seen before."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.lengths = np.array([len(t) for t in self.tokens], np.int64)
        self.seen: dict[bytes, tuple[int, ...]] = {}

    @cached_property
    def byte_ids(self) -> np.ndarray:
        """Id of each single byte."""
        return np.array([self.ranks.get(bytes([b]), -1) for b in range(256)], np.int64)

    @cached_property
    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of tokens that make a token, packed and sorted, and the ranks of what they make."""
        ranks = self.ranks
        pairs = sorted((ranks[t[:i]] << 32 | ranks[t[i:]], r) for t, r in ranks.items()
                       for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks)
        return np.array([p for p, _ in pairs] + [np.iinfo(np.int64).max], np.int64), np.array([r for _, r in pairs] + [0], np.int64)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each left and right token make together; ``NO_RANK`` if none."""
        asked = left << 32 | right
        known, ranks = self.pairs
        at = np.searchsorted(known, asked)
        return np.where(known[at] == asked, ranks[at], NO_RANK)

    def learn(self, pieces: list[bytes]) -> None:
        """Merge ``pieces`` and remember their tokens.

        Every round merges, in each piece that has one, the leftmost pair of
        lowest rank; a piece without such a pair is done.
        """
        self.seen.update((p, (self.ranks[p],)) for p in pieces if p in self.ranks)
        self.seen.update((p, self._merged_by_heap(p)) for p in pieces if len(p) > LONG_PIECE and p not in self.ranks)
        names = [p for p in pieces if p not in self.ranks and len(p) <= LONG_PIECE]
        if not names:
            return
        names = np.array(names, object)
        counts = np.array([len(p) for p in names], np.int64)
        parts = self.byte_ids[np.frombuffer(b"".join(names), np.uint8)]
        ranks = np.append(self._rank(parts[:-1], parts[1:]), NO_RANK)
        ranks[np.cumsum(counts) - 1] = NO_RANK
        while len(names):
            starts = np.cumsum(counts) - counts
            lowest = np.minimum.reduceat(ranks, starts)
            done = lowest == NO_RANK
            if done.any():
                over = np.repeat(done, counts)
                tokens = parts[over].tolist()
                ends = np.cumsum(counts[done]).tolist()
                self.seen.update((p, tuple(tokens[i:j])) for p, i, j in zip(names[done], [0, *ends], ends))
                names, counts, lowest, parts, ranks = names[~done], counts[~done], lowest[~done], parts[~over], ranks[~over]
                if not len(names):
                    break
                starts = np.cumsum(counts) - counts
            owners = np.repeat(np.arange(len(counts)), counts)
            at = np.flatnonzero(ranks == lowest[owners])
            at = at[np.append(True, owners[at[1:]] != owners[at[:-1]])]
            parts[at] = lowest
            left = np.ones(len(parts), bool)
            left[at + 1] = False
            counts -= 1
            parts, ranks = parts[left], ranks[left]
            at -= np.arange(len(at))  # each earlier piece has lost one part
            last = np.cumsum(counts) - 1
            following = np.minimum(at + 1, len(parts) - 1)
            ranks[at] = np.where(at == last, NO_RANK, self._rank(parts[at], parts[following]))
            inner = at > last - counts + 1
            ranks[at[inner] - 1] = self._rank(parts[at[inner] - 1], parts[at[inner]])

    def _merged_by_heap(self, piece: bytes) -> tuple[int, ...]:
        """Tokens of a long piece, whose pairs are kept in a heap so that its time is not quadratic."""
        ranks, n = self.ranks, len(piece)
        end = list(range(1, n + 1))  # end of the part that starts here; 0 once merged away
        before = list(range(-1, n - 1))
        pairs = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(piece[i:i + 2])) is not None]
        heapq.heapify(pairs)
        while pairs:
            _, i, stop = heapq.heappop(pairs)
            middle = end[i]
            if not middle or middle >= n or end[middle] != stop:
                continue
            end[i], end[middle] = stop, 0
            if stop < n:
                before[stop] = i
                if (r := ranks.get(piece[i:end[stop]])) is not None:
                    heapq.heappush(pairs, (r, i, end[stop]))
            if i and (r := ranks.get(piece[before[i]:stop])) is not None:
                heapq.heappush(pairs, (r, before[i], stop))
        return tuple(ranks[piece[i:e]] for i, e in enumerate(end) if e)

    def tokens_of(self, data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Ids of the pieces of ``data`` between ``starts`` and ``ends``, one piece after the other."""
        if not len(starts):
            return np.zeros(0, np.int32)
        codes = distinct_pieces(data, starts, ends)
        example = np.zeros(codes.max() + 1, np.int64)
        example[codes] = np.arange(len(codes))
        names = [data[a:b] for a, b in zip(starts[example].tolist(), ends[example].tolist())]
        if len(self.seen) > CACHED_PIECES:
            self.seen.clear()
        self.learn([p for p in names if p not in self.seen])
        found = list(map(self.seen.__getitem__, names))
        counts = np.array(list(map(len, found)), np.int64)
        tokens = np.array(list(chain.from_iterable(found)), np.int32)
        each = counts[codes]
        shift = (np.cumsum(counts) - counts)[codes] - (np.cumsum(each) - each)
        return tokens[np.repeat(shift, each) + np.arange(each.sum())]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all tokens, the byte of its text at which each starts, and where each text's tokens start."""
        joined = "\0".join(texts)
        points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        sizes = np.array([len(t) for t in texts], np.int64)
        breaks = np.cumsum(sizes + 1)[:-1] - 1
        at_byte = np.zeros(len(points) + 1, np.int64)
        np.cumsum(1 + (points >= 0x80) + (points >= 0x800) + (points >= 0x10000), out=at_byte[1:])
        starts = piece_bounds(points, breaks)
        ends = at_byte[np.append(starts[1:], len(points))]
        real = np.ones(len(points), bool)
        real[breaks] = False
        real = real[starts]
        data = joined.encode()
        ids = self.tokens_of(data, at_byte[starts[real]], ends[real])
        begin = np.append(0, np.cumsum(self.lengths[ids]))
        text_begin = np.append(0, np.cumsum(np.diff(np.concatenate([[-1], at_byte[breaks], [len(data)]])) - 1))
        first = np.searchsorted(begin[:-1], text_begin)
        first[-1] = len(ids)
        return ids, begin[:-1] - np.repeat(text_begin[:-1], np.diff(first)), first

    def decode(self, ids: np.ndarray, first: list[int]) -> list[bytes]:
        """Bytes of each text, given where its tokens start in ``ids``; the last entry is their end."""
        return [b"".join(map(self.tokens.__getitem__, ids[a:b].tolist())) for a, b in zip(first, first[1:])]


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks from a file of lines ``base64-of-token rank``, read once where the job is started."""
    if (size := os.path.getsize(path)) > MAX_VOCABULARY_BYTES:
        raise ValueError(f"vocabulary file of {size} bytes; at most {MAX_VOCABULARY_BYTES} are sent to executors")
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


def _chunks(texts: pa.Array) -> Iterator[list[str]]:
    """``texts`` in runs of about ``CHUNK_BYTES`` bytes, null as empty; a longer text is a run by itself."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False))
    begin = 0
    while begin < len(texts):
        done = ends[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(ends, done + CHUNK_BYTES, "right")))
        yield texts.slice(begin, end - begin).fill_null("").to_pylist()
        begin = end


def with_tokens(documents: DataFrame, ranks: dict[bytes, int], text: str = "text", check: bool = False, offsets: bool = True) -> DataFrame:
    """``documents`` with ``tokens``, with ``offsets`` unless they are not wanted, and with ``exact`` if ``check`` is set.

    ``offsets`` has the byte of the UTF-8 text at which each token starts;
    ``exact`` tells whether the tokens, decoded again, are the very text. A
    null or empty text has no tokens. Special tokens are never produced: their
    names in a text are ordinary text. Columns of these names are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(ranks)
    kinds = {"tokens": "array<int>"} | ({"offsets": "array<int>"} if offsets else {}) | ({"exact": "boolean"} if check else {})

    @F.arrow_udf(f"struct<{','.join(f'{name}:{kind}' for name, kind in kinds.items())}>")
    def encode(texts: pa.Array) -> pa.Array:
        vocabulary = _vocabulary(shared)
        # A text has no more tokens than bytes. Room is claimed for so many, but memory is used only for those there are.
        most = int(pc.sum(pc.binary_length(texts)).as_py() or 0)
        ids, begins = np.empty(most, np.int32), np.empty(most if offsets else 0, np.int32)
        exact, firsts, held = [np.zeros(0, bool)], [np.zeros(1, np.int64)], 0
        for chunk in _chunks(texts):
            tokens, begin, first = vocabulary.encode(chunk)
            ids[held:held + len(tokens)] = tokens
            if offsets:
                begins[held:held + len(tokens)] = begin
            if check:
                decoded = vocabulary.decode(tokens, first.tolist())
                exact.append(np.array([d == t.encode() for d, t in zip(decoded, chunk)], bool))
            firsts.append(first[1:] + held)
            held += len(tokens)
        first = pa.array(np.concatenate(firsts).astype(np.int32))
        found = {"tokens": pa.ListArray.from_arrays(first, pa.array(ids[:held]))}
        if offsets:
            found["offsets"] = pa.ListArray.from_arrays(first, pa.array(begins[:held]))
        if check:
            found["exact"] = pa.array(np.concatenate(exact))
        return pa.StructArray.from_arrays(list(found.values()), list(found))

    coded = documents.withColumn("tokens", encode(F.col(text).cast("string")))
    return coded.withColumns({name: F.col(f"tokens.{name}") for name in kinds})


def with_decoded(documents: DataFrame, ranks: dict[bytes, int], tokens: str = "tokens") -> DataFrame:
    """``documents`` with ``decoded``: the bytes that ``tokens`` stand for (null for null; an unknown id is an error)."""
    shared = documents.sparkSession.sparkContext.broadcast(ranks)

    @F.arrow_udf("binary")
    def decode(lists: pa.Array) -> pa.Array:
        vocabulary = _vocabulary(shared)
        ids = lists.flatten().to_numpy(zero_copy_only=False)
        if len(ids) and (ids.min() < 0 or ids.max() >= len(vocabulary.tokens)):
            raise ValueError("a token id is not in the vocabulary")
        ends = np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)).tolist()
        return pa.array(vocabulary.decode(ids, [0, *ends]), pa.binary(), mask=lists.is_null().to_numpy(zero_copy_only=False))

    return documents.withColumn("decoded", decode(tokens))


_LOADED: dict[int, Vocabulary] = {}


def _vocabulary(shared) -> Vocabulary:
    """This worker's vocabulary for a broadcast table of ranks; pieces stay cached between batches."""
    key = id(shared.value)
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = Vocabulary(shared.value)
    return _LOADED[key]


def rank_file(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> str:
    """Path of a rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_digests(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Every document encoded and decoded: token count, digests of the ids and of the decoded bytes, and the byte at which each token starts."""
    ranks = read_ranks(rank_file(folder))
    coded = with_tokens(table(spark, root, "documents").select("doc_id", "text"), ranks)
    return with_decoded(coded.select("doc_id", "tokens", "offsets"), ranks).select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"), "offsets")
