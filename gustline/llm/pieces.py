"""SentencePiece encoding and decoding with a streaming Viterbi search.

The search goes over a text's characters once.  At each boundary it keeps the
best last piece of the text up to there, with a pointer to where that piece
begins.  For a model of merged pairs the best path is the one that the merges
would give, and a path is on it exactly if each two neighbouring pieces stay
apart when they are encoded together; so one path survives at each boundary.
Only as many boundaries are open as the longest piece has characters.  When the
pointers from all of them meet at one boundary, the ids before it are committed
and forgotten.

No piece goes on behind a word, so all paths meet there as well.  Words are
therefore searched by themselves, many side by side, and their ids remembered.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
START = -1
# A boundary that no path leads to.
CLOSED = -2
# Stretches of text, mostly words, whose ids a worker remembers, and their longest length.
REMEMBERED = 500_000
REMEMBERED_LENGTH = 64
# Characters of text whose new words are searched together, unless one text has more.
GROUP_CHARACTERS = 1 << 20
# Pairs of pieces that a worker remembers for words: 2 to this power.
PAIR_BITS = 21


class PieceCodec:
    """Encodes texts into the ids of a SentencePiece model of merged pairs with byte fallback, and decodes them."""

    def __init__(self, model: bytes):
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        every = range(processor.get_piece_size())
        special = {i for i in every if processor.is_control(i) or processor.is_unknown(i)}
        plain = [i for i in every if i not in special and not processor.is_byte(i) and not processor.is_unused(i)]
        self.ids = {processor.id_to_piece(i): i for i in plain}
        self.score = {piece: processor.get_score(i) for piece, i in self.ids.items()}
        self.byte_ids = [processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.longest = max(map(len, self.ids), default=1)
        self.pieces = [processor.id_to_piece(i) for i in every]
        # Every end of a piece, with its id if it is a piece itself, else -1.
        self.tails = {piece[i:]: self.ids.get(piece[i:], -1) for piece in self.ids for i in range(len(piece))}
        self.joined = {piece[i : i + 2] for piece in self.ids for i in range(len(piece) - 1)}
        self.bytes = [b""] * len(every)
        for piece, i in self.ids.items():
            self.bytes[i] = piece.replace(SPACE, " ").encode()
        for b, i in enumerate(self.byte_ids):
            self.bytes[i] = bytes([b])
        # No piece goes on behind a space mark that follows something else, or holds one of the strange characters.
        known = {c for piece in self.ids for c in piece}
        strange = "".join(re.escape(c) for c in map(chr, range(128)) if c not in known)
        self.stretch = re.compile(f"{SPACE}*[^{SPACE}{strange}]+|{SPACE}+|[{strange}]" if strange else f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self.memory = _Memory(self)
        self.apart: dict[int, bool] = {}
        self.words = WordSearch(self)

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text; null counts as empty."""
        group, held = [], 0
        for text in texts:
            group.append(self.stretch.findall(SPACE + text.replace(" ", SPACE)) if text else [])
            held += len(text or "")
            if held >= GROUP_CHARACTERS:
                yield from self._encode_group(group)
                group, held = [], 0
        yield from self._encode_group(group)

    def _encode_group(self, group: list[list[str]]) -> Iterator[np.ndarray]:
        new = {s for stretches in group for s in stretches if s not in self.memory and len(s) <= REMEMBERED_LENGTH}
        if len(self.memory) + len(new) > REMEMBERED:
            self.memory.clear()
            new = {s for stretches in group for s in stretches if len(s) <= REMEMBERED_LENGTH}
        self.memory.update(self.words.search(list(new)))
        for stretches in group:
            yield np.frombuffer(b"".join(map(self.memory.__getitem__, stretches)), np.int32)

    def decode(self, ids) -> str:
        """The text of some ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.bytes.__getitem__, np.asarray(ids).tolist())).decode("utf-8", "replace")[1:]

    def search(self, text: str) -> list[int]:
        """The ids of marked text, by streaming Viterbi."""
        out: list[int] = []
        # For each open boundary, the last piece of the text up to there: its id, or less than 0 for a character without one.
        last: list[int | None] = [START]
        base = 0
        tails, apart = self.tails, self.apart
        for end in range(1, len(text) + 1):
            begin, found = end - 1, None
            while begin >= base and (piece := tails.get(text[begin:end])) is not None:
                if piece >= 0 and (before := last[begin - base]) is not None:
                    pair = (max(before, START) << 32) + piece
                    if (fits := apart.get(pair)) is None:
                        fits = self.stay_apart(pair)
                    if fits:
                        found = piece
                        break
                begin -= 1
            if found is None and text[end - 1] not in self.ids:
                found = -ord(text[end - 1]) - 1  # no piece has this character, so it follows by itself
            last.append(found)
            if end - base >= 4 * self.longest:
                meet = self._meeting(last, base, end)
                if meet > base:
                    out += self._trace(last[: meet - base + 1])
                    last, base = last[meet - base :], meet
        return out + self._trace(last)

    def _length(self, piece: int) -> int:
        return len(self.pieces[piece]) if piece >= 0 else 1

    def _meeting(self, last: list, base: int, end: int) -> int:
        """The last boundary on the paths to all open boundaries."""
        live = {p for p in range(end - self.longest + 1, end + 1) if last[p - base] is not None}
        while len(live) > 1:
            latest = max(live)
            live.remove(latest)
            live.add(max(base, latest - self._length(last[latest - base])))
        return live.pop()

    def _trace(self, last: list) -> list[int]:
        """The ids on the path to the end of ``last``."""
        ids, end = [], len(last) - 1
        while end > 0:
            piece = last[end]
            if piece >= 0:
                ids.append(piece)
            else:
                ids += [self.byte_ids[b] for b in reversed(chr(-piece - 1).encode("utf-8", "surrogatepass"))]
            end -= self._length(piece)
        return ids[::-1]

    def stay_apart(self, pair: int) -> bool:
        """Whether merging the characters of two pieces, best score first, gives just these pieces.

        ``pair`` holds the left id, or START for none, above the right id's 32 bits.
        """
        if (known := self.apart.get(pair)) is not None:
            return known
        pieces = [self.pieces[i] for i in (pair >> 32, pair & 0xFFFFFFFF) if i >= 0]
        parts = list("".join(pieces))
        while True:
            scores = [self.score.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(scores, default=-np.inf)
            if best == -np.inf:
                break
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        if len(self.apart) >= 4 * REMEMBERED:
            self.apart.clear()
        self.apart[pair] = parts == pieces
        return self.apart[pair]


class WordSearch:
    """The same search over many short stretches of text at once, a numpy step for each boundary and length of piece.

    The ends of all pieces form a tree that is read from the last character
    back.  The children of ``node`` lie at ``base[node]`` plus the character's
    number, where ``owner`` says whose place it is.
    """

    def __init__(self, codec: PieceCodec):
        self.codec = codec
        alphabet = sorted(c for c in codec.ids if len(c) == 1)
        self.number = np.zeros(0x110000, np.int32)
        self.number[list(map(ord, alphabet))] = np.arange(1, len(alphabet) + 1)
        tails = ["", *codec.tails]
        node = {tail: i for i, tail in enumerate(tails)}
        children: dict[int, list[tuple[int, int]]] = {}
        for tail, i in node.items():
            if tail:
                children.setdefault(node[tail[1:]], []).append((int(self.number[ord(tail[0])]), i))
        self.piece = np.array([CLOSED, *codec.tails.values()], np.int64)
        self.base = np.zeros(len(tails), np.int64)
        self.owner = np.full(8 * len(tails) + len(alphabet) + 1, -1, np.int64)
        self.child = np.zeros(len(self.owner), np.int64)
        # Nodes with many children come first, while the places are free; any free place will do.
        taken, rng = set(), random.Random(0)
        for parent, below in sorted(children.items(), key=lambda c: -len(c[1])):
            base = rng.randrange(8 * len(tails))
            while any(base + c in taken for c, _ in below):
                base = rng.randrange(8 * len(tails))
            taken.update(base + c for c, _ in below)
            self.base[parent] = base
            for c, i in below:
                self.owner[base + c], self.child[base + c] = parent, i
        self.length = np.array(list(map(len, codec.pieces)), np.int64)
        self.pairs = np.full(1 << PAIR_BITS, -1, np.int64)
        self.apart = np.zeros(1 << PAIR_BITS, bool)

    def search(self, words: list[str]) -> dict[str, bytes]:
        """The ids of each word, as bytes; words with a character that is no piece are left out."""
        words = sorted(filter(None, words), key=len, reverse=True)
        lengths = np.array(list(map(len, words)), np.int64)
        letters = self.number[np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)]
        known = np.ones(len(words), bool)
        known[np.repeat(np.arange(len(words)), lengths)[letters == 0]] = False
        letters, lengths = letters[np.repeat(known, lengths)], lengths[known]
        words = [w for w, k in zip(words, known) if k]
        if not words:
            return {}
        n, starts = len(words), np.cumsum(lengths) - lengths
        last = np.full((lengths[0] + 1, n), CLOSED, np.int64)
        last[0] = START
        for end in range(1, lengths[0] + 1):
            word = np.arange(np.searchsorted(-lengths, -end, "right"))
            node = np.zeros(len(word), np.int64)
            for begin in range(end - 1, -1, -1):
                place = self.base[node] + letters[starts[word] + begin]
                inside = self.owner[place] == node
                word, node = word[inside], self.child[place[inside]]
                if not len(word):
                    break
                piece, before = self.piece[node], last[begin, word]
                fits = (piece >= 0) & (before != CLOSED)
                fits[fits] = self._stay_apart((before[fits] << 32) + piece[fits])
                last[end, word[fits]] = piece[fits]
                word, node = word[~fits], node[~fits]
        return dict(zip(words, self._trace(last, lengths)))

    def _stay_apart(self, pair: np.ndarray) -> np.ndarray:
        place = ((pair.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - PAIR_BITS)).view(np.int64)
        found, missing = self.apart[place], self.pairs[place] != pair
        if missing.any():
            new, which = np.unique(pair[missing], return_inverse=True)
            found[missing] = np.array([self.codec.stay_apart(p) for p in new.tolist()])[which]
            # Of several pairs with one place, the same one must set both columns.
            at, one = np.unique(place[missing], return_index=True)
            self.pairs[at], self.apart[at] = pair[missing][one], found[missing][one]
        return found

    def _trace(self, last: np.ndarray, lengths: np.ndarray) -> Iterator[bytes]:
        """The ids on the path to the end of each word."""
        ids, owners, end, word = [], [], lengths.copy(), np.arange(len(lengths))
        while len(word):
            ids.append(last[end[word], word])
            owners.append(word)
            end[word] -= self.length[ids[-1]]
            word = word[end[word] > 0]
        owner = np.concatenate(owners)[::-1]
        data = np.concatenate(ids)[::-1][np.argsort(owner, kind="stable")].astype(np.int32).tobytes()
        ends = (4 * np.cumsum(np.bincount(owner, minlength=len(lengths)))).tolist()
        return (data[a:b] for a, b in zip([0, *ends], ends))


class _Memory(dict):
    """Ids of stretches, as bytes; those that the search for words left out are found one by one."""

    def __init__(self, codec: PieceCodec):
        self.codec = codec

    def __missing__(self, text: str) -> bytes:
        # Where no piece holds two neighbouring characters, every path has a boundary.
        cuts = [0, *[i for i in range(1, len(text)) if text[i - 1 : i + 1] not in self.codec.joined], len(text)]
        if len(cuts) > 2:
            found = b"".join([self[text[a:b]] for a, b in zip(cuts, cuts[1:])])
        else:
            found = np.array(self.codec.search(text), np.int32).tobytes()
        if len(text) <= REMEMBERED_LENGTH:
            self[text] = found
        return found


@cache
def codec_of(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def encode_pieces(docs: DataFrame, model: bytes, text_col: str = "text", ids_col: str = "piece_ids") -> DataFrame:
    """Add each text's ids as an array; the column replaces one of that name.  Null and empty texts have none."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        ids = list(codec_of(model).encode(t.as_py() for t in texts))
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int32), *ids])))

    return docs.withColumn(ids_col, encode(F.col(text_col)))


def decode_pieces(docs: DataFrame, model: bytes, ids_col: str = "piece_ids", text_col: str = "text") -> DataFrame:
    """Add the text of each array of ids; the column replaces one of that name.

    It is the encoded text, except that space marks (U+2581) become spaces.
    """

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return pa.array([codec_of(model).decode(i) if i is not None else "" for i in (x.values.to_numpy() if x.is_valid else None for x in ids)], pa.string())

    return docs.withColumn(text_col, decode(F.col(ids_col)))
