"""Byte-level BPE as a lazily built transducer, with a streaming decoder.

The merge table is never replayed over a text. Each piece of text runs byte by byte
through a deterministic transducer whose states and transitions are made when first
needed. A state holds the tokenisations of the bytes read so far that later bytes can
still choose between; a token is emitted as soon as all of them agree on it, which takes
a lookahead of at most the longest vocabulary entry.
"""

from __future__ import annotations

import base64
import marshal
import zlib
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from shoplake.llm.arrays import flat_text, kept, with_columns

#: Split pattern of the public 50k byte-level vocabularies.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                 r"""|\s+(?!\S)|\s+""")


def parse_ranks(lines: Iterable[bytes]) -> dict[bytes, int]:
    """Vocabulary from rank-file lines ``<base64 token> <rank>``; empty lines are skipped."""
    pairs = (line.split() for line in lines if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


#: Bytes of text, about, that are encoded at once. Splitting a text takes many times its memory.
SLICE_BYTES = 1 << 19

#: Bytes at the start of a piece that one remembered transition covers.
_HEAD = 7


class _State(dict):
    """Transitions by byte, and what they stand for: the tokenisations of the
    bytes since the last emitted token that are still possible.

    ``live`` pairs the bytes since a possible token start with the tokens before it. It is
    read once for each new transition, and so is kept packed, in a third of the memory.
    """

    __slots__ = ("packed", "final")

    def __init__(self, packed, live):
        super().__init__()
        self.packed = packed
        self.final = live[-1][1]

    @property
    def live(self) -> tuple:
        return marshal.loads(self.packed)


class Transducer:
    """Encodes pieces of text, one at a time, by the merge ranks of a vocabulary.

    Merging leaves exactly one token at the end of every prefix of a piece: the one that
    may stand after the last token of what comes before it. So the tokenisations that
    later bytes can choose between are few, and a transition depends on the token
    emitted last only through one test, its guard.

    ``most_states`` bounds memory: beyond it the built states are dropped and built
    again as needed, which never changes a result.
    """

    def __init__(self, ranks: dict[bytes, int], most_states: int = 200_000):
        self.ranks = ranks
        self.most_states = most_states
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.prefixes = {token[:n] for token in ranks for n in range(1, len(token))}
        #: By the number ``left * size + right`` of two tokens; pairs would take thrice the memory.
        self.follows: dict[int, bool] = {}
        self.size = max(self.tokens, default=0) + 1
        self.edges: dict[tuple[bytes, bool], list | None] = {}
        self._reset()

    def _reset(self):
        self.states: dict = {}
        self.start = self._state(((b"", ()),))
        self.heads: dict = {}

    def _state(self, live) -> _State:
        packed = marshal.dumps(live, 2)  # this version packs equal values alike
        state = self.states.get(packed)
        if state is None:
            state = self.states[packed] = _State(packed, live)
        return state

    def _edge(self, token: bytes, right: bool) -> list | None:
        """The parts that stand at one end of a token while it is merged, each with the
        rank of the merge that takes it in; None if merging does not give this token."""
        key = (token, right)
        if key in self.edges:
            return self.edges[key]
        parts, taken = [token[i:i + 1] for i in range(len(token))], []
        while len(parts) > 1:
            rank, i = min((self.ranks.get(a + b, 1 << 60), i)
                          for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 60:
                self.edges[key] = None
                return None
            if i == (len(parts) - 2 if right else 0):
                taken.append((parts[-1 if right else 0], rank))
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        self.edges[key] = [*taken, (token, 1 << 60)]
        return self.edges[key]

    def _may_follow(self, left: int, right: int) -> bool:
        """Whether merging keeps ``right`` as it is directly after ``left`` (-1: nothing)."""
        if len(self.follows) > 2 * self.most_states:
            self.follows.clear()
        after = self._edge(self.tokens[right], False)
        before = self._edge(self.tokens[left], True) if left >= 0 else [(b"", 1 << 60)]
        fits = after is not None and before is not None
        i = j = 0
        while fits and left >= 0:
            (a, a_taken), (b, b_taken) = before[i], after[j]
            joined = self.ranks.get(a + b, 1 << 60)
            if joined < a_taken and joined <= b_taken and joined < 1 << 60:
                fits = False
            elif a_taken == b_taken == 1 << 60:
                break
            elif a_taken <= b_taken:
                i += 1
            else:
                j += 1
        self.follows[left * self.size + right] = fits
        return fits

    def _options(self, state: _State, byte: int) -> tuple:
        """Where a byte can lead: (guard, next state, emitted tokens), first fit counts.

        A guard is a token that has to fit after the token emitted last; -1 always fits.
        """
        added, options = bytes((byte,)), []
        grown = [(pending + added, tokens) for pending, tokens in state.live]
        open_ones = [(text, tokens) for text, tokens in grown if text in self.prefixes]
        for text, tokens in grown:
            token = self.ranks.get(text)
            if token is None or tokens and not self._may_follow(tokens[-1], token):
                continue
            live = [*open_ones, (b"", (*tokens, token))]
            agreed = 0
            for column in zip(*(t for _, t in live)):
                if column.count(column[0]) < len(column):
                    break
                agreed += 1
            following = self._state(tuple((p, t[agreed:]) for p, t in live))
            options.append((-1 if tokens else token, following, live[-1][1][:agreed]))
            if tokens:
                break
        options = state[byte] = tuple(options)
        return options

    def encode_piece(self, piece: bytes) -> list[int]:
        """Token ids of one match of the split pattern."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        if len(self.states) > self.most_states:
            self._reset()
        if 2 * len(self.heads) > self.most_states:
            self.heads.clear()
        head = self.heads.get(piece[:_HEAD])
        if head is None:
            head = self.heads[piece[:_HEAD]] = self._run(self.start, -1, (), piece[:_HEAD])
        state, _, out = self._run(*head, piece[_HEAD:])
        return [*out, *state.final]

    def _run(self, state: _State, last: int, out: tuple, piece: bytes) -> tuple:
        known, size = self.follows, self.size
        for byte in piece:
            for guard, following, emitted in state.get(byte) or self._options(state, byte):
                if guard < 0:
                    break
                fits = known.get(last * size + guard)
                if fits or fits is None and self._may_follow(last, guard):
                    break
            state = following
            if emitted:
                out += emitted
                last = emitted[-1]
        return state, last, out


_LETTER, _NUMBER, _SPACE = 1, 2, 3


@lru_cache(maxsize=1)
def _character_kinds() -> np.ndarray:
    """Kind of every code point: letter, number, white space or (0) anything else."""
    points = np.arange(0x110000, dtype=np.uint32)
    points[0xD800:0xE000] = 0  # surrogates are no characters
    every = points.tobytes().decode("utf-32-le")
    kinds = np.zeros(len(every), np.uint8)
    for kind, pattern in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_SPACE, r"\s+")):
        for run in regex.finditer(pattern, every):
            kinds[run.start():run.end()] = kind
    return kinds


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions where the matches of ``SPLIT_PATTERN`` begin, in many texts at once.

    ``data`` holds the texts' UTF-8 bytes and ``offsets`` where each begins and ends.
    """
    if not len(data):
        return np.zeros(0, np.int64)
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    places = np.flatnonzero((data & 0xC0) != 0x80)
    kinds = _character_kinds()[points]
    n = len(points)
    first = np.zeros(n + 1, np.bool_)
    first[np.searchsorted(places, offsets)] = True
    first[n] = True
    start = np.ones(n, np.bool_)
    np.not_equal(kinds[1:], kinds[:-1], out=start[1:])
    start |= first[:n]
    # White space before another character: its last one stands apart, and a blank joins
    # what follows.
    space = kinds == _SPACE
    before_other = np.zeros(n, np.bool_)
    before_other[:-1] = space[:-1] & ~space[1:] & ~first[1:n]
    start |= before_other
    joins = np.flatnonzero(before_other & (points == 32))
    start[joins + 1] = False
    # An English contraction is a piece of its own where an apostrophe begins one.
    marks = np.flatnonzero((points == 39) & start)
    if len(marks):
        padded = np.concatenate((points, np.zeros(2, np.uint32)))
        one, two = padded[marks + 1], padded[marks + 2]
        one = np.where(first[marks + 1], 0, one)
        two = np.where(first[np.minimum(marks + 2, n)], 0, two)
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = np.zeros(len(marks), np.bool_)
        for a, b in ("re", "ve", "ll"):
            long |= (one == ord(a)) & (two == ord(b))
        start[marks[short | long] + 1] = False
        ends = np.concatenate((marks[short] + 2, marks[long & ~short] + 3))
        start[ends[ends < n]] = True
    return places[start]


class PieceMemo(dict):
    """Ids of pieces as bytes of 32-bit integers, remembered while there is room.

    ``encode_pieces`` takes distinct pieces (bytes) and returns the ids of each.
    """

    def __init__(self, encode_pieces, most: int = 300_000):
        super().__init__()
        self.encode_pieces, self.most = encode_pieces, most

    def encode(self, column) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of an Arrow column in a row, and where each text's begin and end.

        A null or empty text has none.
        """
        data, offsets = flat_text(column)
        starts = piece_starts(data, offsets)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        bounds = np.append(starts, len(data))
        found = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(data)])
        found = found.dictionary_encode()
        distinct = found.dictionary.to_pylist()
        codes = found.indices.to_numpy()
        new = [piece for piece in distinct if piece not in self]
        fresh = dict(zip(new, (array("I", ids).tobytes() for ids in self.encode_pieces(new))))
        ids = [fresh[piece] if piece in fresh else self[piece] for piece in distinct]
        if len(self) + len(fresh) > self.most:
            self.clear()
        self.update((piece, ids) for piece, ids in fresh.items() if len(piece) <= 48)

        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        begins = np.cumsum(lengths) - lengths
        each = lengths[codes]
        ends = np.cumsum(each)
        places = np.repeat(begins[codes] - ends + each, each)
        places += np.arange(len(places))
        text_ends = np.concatenate(([0], ends))[np.searchsorted(starts, offsets)]
        return np.frombuffer(b"".join(ids), np.uint32)[places], text_ends


class Encoder(PieceMemo):
    """Whole texts to token ids by the transducer."""

    def __init__(self, ranks: dict[bytes, int]):
        piece = Transducer(ranks).encode_piece
        super().__init__(lambda new: map(piece, new))


class Decoder:
    """Token ids back to text, a block of ids at a time.

    ``feed`` returns only whole characters: a small state machine follows the UTF-8
    length rules and holds back the bytes of a character that the next ids complete.
    """

    def __init__(self, ranks: dict[bytes, int]):
        ordered = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            ordered[rank] = token
        self.lengths = np.array([len(t) for t in ordered])
        self.starts = np.concatenate(([0], np.cumsum(self.lengths)[:-1]))
        self.data = np.frombuffer(b"".join(ordered), np.uint8)
        self.held = b""

    def token_bytes(self, ids: np.ndarray) -> bytes:
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        if not len(ends):
            return b""
        places = np.repeat(self.starts[ids] - ends + lengths, lengths)
        places += np.arange(ends[-1])
        return self.data[places].tobytes()

    @staticmethod
    def _open_bytes(data: bytes) -> int:
        """How many last bytes belong to a character that is not complete yet."""
        for back in range(1, min(3, len(data)) + 1):
            byte = data[-back]
            if byte < 0x80:
                return 0
            if byte >= 0xC0:
                needed = 2 if byte < 0xE0 else 3 if byte < 0xF0 else 4
                return back if back < needed else 0
        return 0

    def feed(self, ids: np.ndarray) -> bytes:
        """UTF-8 bytes of the characters that these ids complete."""
        data = self.held + self.token_bytes(ids)
        keep = len(data) - self._open_bytes(data)
        self.held = data[keep:]
        return data[:keep]

    def finish(self) -> bytes:
        """Bytes of a character that never got complete."""
        rest, self.held = self.held, b""
        return rest

    def decode(self, ids: np.ndarray, block: int = 1 << 16) -> Iterator[bytes]:
        for at in range(0, len(ids), block):
            yield self.feed(ids[at:at + block])
        yield self.finish()


def _coder(broadcast) -> tuple[Encoder, Decoder]:
    """Encoder and decoder of a broadcast vocabulary file."""
    def build():
        ranks = parse_ranks(broadcast.value.splitlines())
        return Encoder(ranks), Decoder(ranks)

    return kept(("vocabulary", zlib.crc32(broadcast.value)), build)


def read_vocabulary(path: str) -> bytes:
    """A vocabulary file on the machine that starts the job, checked to be small."""
    with open(path, "rb") as file:
        content = file.read(64 << 20)
        if file.read(1):
            raise ValueError(f"{path} is over 64 MiB, too large for a vocabulary")
    return content


def encode_texts(docs: DataFrame, rank_file: str, text: str = "text", ids: str = "token_ids",
                 decoded: str | None = None) -> DataFrame:
    """Add the token ids of each text as an array column.

    With ``decoded`` the ids are also turned back into UTF-8 bytes in a column of that
    name, to check or store beside them. Null and empty texts get an empty array. Texts
    of any length are encoded whole; other columns pass through, but for those that have
    the name of an added one. The rows keep their partitions; nothing is shuffled.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_vocabulary(rank_file))

    def encode(column):
        values, ends = _coder(ranks)[0].encode(column)
        arrays = [pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)),
                                           pa.array(values.view(np.int32)))]
        return arrays + ([_decoded(ranks, values, ends)] if decoded else [])

    added = {ids: T.ArrayType(T.IntegerType())} | ({decoded: T.BinaryType()} if decoded else {})
    return with_columns(docs, text, added, encode, SLICE_BYTES)


def _decoded(ranks, values, ends):
    decoder = _coder(ranks)[1]
    return pa.array([b"".join(decoder.decode(values[a:b])) for a, b in zip(ends, ends[1:])],
                    pa.binary())


def decode_ids(docs: DataFrame, rank_file: str, ids: str = "token_ids",
               out: str = "decoded") -> DataFrame:
    """Add the UTF-8 bytes that each array of token ids stands for; null gives none."""
    ranks = docs.sparkSession.sparkContext.broadcast(read_vocabulary(rank_file))

    def decode(column):
        column = column.cast(pa.list_(pa.int32())).fill_null([])
        return [_decoded(ranks, column.values.to_numpy(), column.offsets.to_numpy())]

    return with_columns(docs, ids, {out: T.BinaryType()}, decode)
