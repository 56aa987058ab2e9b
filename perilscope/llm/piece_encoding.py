"""Encoding and decoding with a SentencePiece BPE model, by matching all pieces at once.

The distinct words of a batch form one text, indexed by a suffix array.  Binary search gives
the range of suffixes that start with each piece, so every occurrence of every piece is an
edge from one place to another.  The edges are sorted by place and relaxed from left to
right: of the pieces that end at a place, one alone can be the last of the model's encoding
up to there, the one that merging would keep apart from the last piece before it.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from perilscope.llm.tokens import by_bytes, tokenizer_path
from perilscope.sources.inputs import read_input

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
#: A space opens a word, since no piece has one after another character.
WORD = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
NEVER = 1 << 40


def merge(symbols: list[str], ranks: dict[str, int]) -> tuple[list[str], tuple[str, str] | None]:
    """Plain BPE: merges the best-ranked neighbours, leftmost first; also gives the last merge."""
    after = [*range(1, len(symbols)), -1]
    before = [*range(-1, len(symbols) - 1)]
    heap, last = [], None
    symbols = list(symbols)

    def offer(i: int) -> None:
        if i >= 0 and after[i] >= 0 and (rank := ranks.get(symbols[i] + symbols[after[i]])) is not None:
            heapq.heappush(heap, (rank, i, symbols[i], symbols[after[i]]))

    for i in range(len(symbols)):
        offer(i)
    while heap:
        _, i, a, b = heapq.heappop(heap)
        j = after[i] if symbols[i] == a else -1
        if j < 0 or symbols[j] != b:
            continue
        symbols[i], symbols[j], last = a + b, "", (a, b)
        after[i] = after[j]
        if after[j] >= 0:
            before[after[j]] = i
        offer(before[i])
        offer(i)
    return [s for s in symbols if s], last


class PieceEncoder:
    """Ids of a SentencePiece BPE model with byte fallback, identity rules and a leading space.

    ``remembered`` bounds the words whose ids are kept between batches; others are encoded anew.
    """

    def __init__(self, path: str, remembered: int = 800_000):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.pieces = [model.id_to_piece(i) for i in range(size)]
        self.bytes = {int(self.pieces[i][1:-1], 16): i for i in range(size) if model.is_byte(i)}
        plain = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        if any(SPACE in self.pieces[i].lstrip(SPACE) for i in plain):
            raise ValueError(f"{path} has pieces that go on after a space; words can't be encoded alone")
        self.ids = {self.pieces[i]: i for i in plain}
        self.ranks = {self.pieces[i]: int(-model.get_score(i)) for i in plain}
        self.unknown, self.remembered, self.known = size, remembered, {}

        # The merge that makes each piece, and when; characters are there from the start.
        self.left, self.right = np.full(size + 1, -1), np.full(size + 1, -1)
        self.made = np.full(size + 1, -1)
        joined, usable = [], []
        for piece, i in self.ids.items():
            found, last = merge(list(piece), self.ranks)
            if found == [piece]:
                usable.append(i)
                if last:
                    self.left[i], self.right[i], self.made[i] = self.ids[last[0]], self.ids[last[1]], self.ranks[piece]
            for k in range(1, len(piece)):
                a, b = self.ids.get(piece[:k]), self.ids.get(piece[k:])
                if a is not None and b is not None:
                    joined.append((a * (size + 1) + b, self.ranks[piece]))
        joined.sort()
        self.joins, self.join_ranks = (np.array(c, np.int64) for c in zip(*joined, (NEVER, NEVER)))

        # Pieces as rows of symbols, four to a number, for comparison with suffixes.
        letters = sorted({c for p in self.ids for c in p})
        self.width = -(-max(map(len, self.ids)) // 4)
        self.symbols = np.zeros(0x110000, np.int64)
        self.symbols[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)
        self.base = len(letters) + 2
        usable.sort()
        self.usable = np.array(usable)
        self.sizes = np.array([len(self.pieces[i]) for i in usable])
        rows = np.zeros((len(usable), 4 * self.width), np.int64)
        for row, i in zip(rows, usable):
            row[: len(self.pieces[i])] = [self.symbols[ord(c)] for c in self.pieces[i]]
        past = np.where(np.arange(rows.shape[1]) < self.sizes[:, None], rows, self.base - 1)
        self.first, self.past = self._packed(rows), self._packed(past)

    def _packed(self, rows: np.ndarray) -> np.ndarray:
        four = rows.reshape(len(rows), -1, 4)
        return ((four[:, :, 0] * self.base + four[:, :, 1]) * self.base + four[:, :, 2]) * self.base + four[:, :, 3]

    def _edges(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, length and id of every piece at every place of a text of symbols."""
        padded = np.concatenate([text, np.zeros(4 * self.width, np.int64)])
        four = padded[:-3] * self.base**3 + padded[1:-2] * self.base**2 + padded[2:-1] * self.base + padded[3:]
        keys = [four[4 * k : 4 * k + len(text)] for k in range(self.width)]
        suffixes = np.lexsort(keys[::-1])
        ordered = [key[suffixes] for key in keys]

        def search(wanted: np.ndarray, after_equal: bool) -> np.ndarray:
            low, high = np.zeros(len(wanted), np.int64), np.full(len(wanted), len(suffixes))
            while (open_ := low < high).any():
                middle = np.minimum((low + high) // 2, len(suffixes) - 1)
                less, equal = np.zeros(len(wanted), bool), np.ones(len(wanted), bool)
                for k, column in enumerate(ordered):
                    value = column[middle]
                    less |= equal & (value < wanted[:, k])
                    equal &= value == wanted[:, k]
                less |= equal & after_equal
                low, high = np.where(open_ & less, middle + 1, low), np.where(open_ & ~less, middle, high)
            return low

        begin, end = search(self.first, False), search(self.past, True)
        counts = end - begin
        within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        return suffixes[np.repeat(begin, counts) + within], np.repeat(self.sizes, counts), np.repeat(self.usable, counts)

    def _apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging leaves neighbours ``a`` and ``b`` apart.

        Goes back in time, taking apart whichever piece was made later: at no time may the
        two symbols that touch have had a better merge than the one that came next.
        """
        apart, at, limit = np.ones(len(a), bool), np.arange(len(a)), np.full(len(a), 2 * NEVER)
        while len(at):
            key = a * (self.unknown + 1) + b
            place = np.searchsorted(self.joins, key)
            joins = (self.joins[place] == key) & (2 * self.join_ranks[place] < limit)
            apart[at[joins]] = False
            made_a, made_b = self.made[a], self.made[b]
            go = ~joins & ((made_a >= 0) | (made_b >= 0))
            a, b, at, made_a, made_b = a[go], b[go], at[go], made_a[go], made_b[go]
            later = made_a > made_b
            # Of equal merges the left one comes first.
            limit = np.where(later, 2 * made_a, 2 * made_b + 1)
            a, b = np.where(later, self.right[a], a), np.where(later, b, self.left[b])
        return apart

    def _encode_words(self, words: list[str]) -> Iterator[list[int]]:
        lengths = np.array([len(w) for w in words])
        ends = np.cumsum(lengths + 1)  # a place without a symbol parts the words
        begins = ends - lengths - 1
        codes = np.frombuffer("\0".join([*words, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
        text = self.symbols[codes]
        text[ends - 1] = 0
        start, size, piece = self._edges(text)
        alone = np.setdiff1d(np.nonzero(text == 0)[0], ends - 1)
        start, size = np.concatenate([start, alone]), np.concatenate([size, np.ones(len(alone), np.int64)])
        piece = np.concatenate([piece, np.full(len(alone), self.unknown)])
        reach = start + size - np.repeat(begins, lengths + 1)[start]
        order = np.lexsort((start, reach))
        start, size, piece, reach = start[order], size[order], piece[order], reach[order]
        last, back = np.full(len(text) + 1, -1), np.zeros(len(text) + 1, np.int64)
        opening = np.zeros(len(text) + 1, bool)
        opening[begins] = True
        cuts = np.searchsorted(reach, np.arange(1, lengths.max() + 2))
        for a, b in zip(cuts, cuts[1:]):
            s, p = start[a:b], piece[a:b]
            fits = opening[s]
            later = np.nonzero(~fits)[0]
            fits[later] = self._apart(last[s[later]], p[later])
            s, p = s[fits], p[fits]
            last[s + size[a:b][fits]], back[s + size[a:b][fits]] = p, s
        last, back = last.tolist(), back.tolist()
        for begin, end in zip(begins.tolist(), (ends - 1).tolist()):
            found = []
            while end > begin:
                found.append(last[end] if last[end] != self.unknown else -1 - int(codes[back[end]]))
                end = back[end]
            yield found[::-1]

    def _ids(self, words: list[str]) -> dict[str, bytes]:
        found = {}
        # Runs of spaces have merges of equal rank, which have no order in time.
        spaced = [w for w in words if w.startswith(2 * SPACE)]
        for word in spaced:
            found[word] = [self.ids.get(s, -1 - ord(s[0])) for s in merge(list(word), self.ranks)[0]]
        plain = [w for w in words if not w.startswith(2 * SPACE)]
        if plain:
            found.update(zip(plain, self._encode_words(plain)))
        for word, ids in found.items():
            if min(ids) < 0:
                ids = [j for i in ids for j in ([i] if i >= 0 else [self.bytes[b] for b in chr(-1 - i).encode()])]
            found[word] = np.array(ids, "<i4").tobytes()
        return found

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Ids of each text as little-endian 32-bit numbers."""
        split = [WORD.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        fresh = sorted(set().union(*split) - self.known.keys(), key=len)
        found = self._ids(fresh) if fresh else {}
        if len(self.known) + len(found) <= self.remembered:
            self.known.update(found)
        for words in split:
            yield b"".join([self.known.get(w) or found[w] for w in words])

    def decode(self, ids: np.ndarray) -> str:
        """Text of ids: bytes put together again, spaces in place, without the leading one."""
        if not hasattr(self, "parts"):
            self.parts = [p.replace(SPACE, " ").encode() for p in self.pieces]
            for value, i in self.bytes.items():
                self.parts[i] = bytes([value])
        return b"".join([self.parts[i] for i in ids.tolist()])[1:].decode("utf-8", "replace")


_ENCODERS: dict[str, PieceEncoder] = {}


def encoder_for(path: str) -> PieceEncoder:
    """The encoder of a model file, made once in each Python worker."""
    if path not in _ENCODERS:
        _ENCODERS[path] = PieceEncoder(path)
    return _ENCODERS[path]


def encode_pieces(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id, ids, restored``: the ids of every whole text, and whether they decode to it.

    A null or empty text has no ids.  A text that itself holds the character which stands for a
    space in the model isn't restored.  Repeated rows are encoded each.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(path)
        for docs, texts in by_bytes(batches):
            texts = [t.decode() for t in texts]
            data = [np.frombuffer(ids, "<i4") for ids in encoder.encode(texts)]
            ends = np.cumsum([0, *map(len, data)])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(docs, pa.int64()),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(data))),
                    pa.array([encoder.decode(ids) == text for ids, text in zip(data, texts)]),
                ],
                ["doc_id", "ids", "restored"],
            )

    rows = docs.selectExpr("cast(doc_id as long) doc_id", "text")
    return rows.mapInArrow(encode, "doc_id long, ids array<int>, restored boolean")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document."""
    return encode_pieces(read_input(spark, folder, "documents"), tokenizer_path(MODEL))
