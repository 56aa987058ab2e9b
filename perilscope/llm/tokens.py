"""Token ids and token counts of whole texts, by a tokenizer file of the ``tokenizers`` library.

A text is cut at ASCII white space before it is encoded.  That is a safe boundary for
tokenizers whose splitting rule never joins text across white space and drops the white
space itself, such as ``word_bpe_49k.json``; ``WordEncoder`` refuses any other.  Each
distinct word is then encoded once and its ids are put together again for every text
that holds it.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from perilscope.sources.inputs import read_input

WORD_TOKENIZER = "word_bpe_49k.json"
#: Text bytes that are encoded together, however many or few rows hold them.
BATCH_BYTES = 4 << 20
#: Words that are encoded in one call; one call for each would cost more than the encoding.
WORDS_A_TEXT = 500
_PROBE = ("Ab c", "Ab\tc", "Ab \n c", " Ab c ")


def tokenizer_path(name: str = WORD_TOKENIZER, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    """Ids of texts as little-endian unsigned 32-bit bytes, four for each token.

    ``remembered`` bounds the words whose ids stay in memory between batches; words beyond it
    are encoded anew in each batch, with the same result.
    """

    def __init__(self, path: str, remembered: int = 1_200_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        whole = [self.tokenizer.encode(t, add_special_tokens=False).ids for t in _PROBE]
        parts = [i for t in ("Ab", "c") for i in self.tokenizer.encode(t, add_special_tokens=False).ids]
        if any(ids != parts for ids in whole):
            raise ValueError(f"{path} keeps white space in its tokens; texts can't be cut there")
        self.remembered, self.known = remembered, {}

    def _ids(self, words: Iterable[bytes]) -> dict[bytes, bytes]:
        """Ids of each word.  Many words form one text; its offsets tell whose each token is."""
        fresh, found = list(words), {}
        for i in range(0, len(fresh), WORDS_A_TEXT):
            part = fresh[i : i + WORDS_A_TEXT]
            plain = [w.decode("utf-8", "replace") for w in part]
            encoded = self.tokenizer.encode(" ".join(plain), add_special_tokens=False)
            begins = np.cumsum([0] + [len(w) + 1 for w in plain])
            cuts = 4 * np.searchsorted([start for start, _ in encoded.offsets], begins)
            data = np.array(encoded.ids, "<u4").tobytes()
            cuts = cuts.tolist()
            found.update((word, data[a:b]) for word, a, b in zip(part, cuts, cuts[1:]))
        return found

    def encode(self, texts: list[bytes]) -> Iterator[bytes]:
        """Id bytes of each text, given as UTF-8."""
        known = self.known
        looked = []
        fresh = set()
        for text in texts:
            words = text.split()
            ids = list(map(known.get, words))
            missing = [i for i, found in enumerate(ids) if found is None]
            fresh.update([words[i] for i in missing])
            looked.append((ids, [(i, words[i]) for i in missing]))
        found = self._ids(fresh)
        if len(known) + len(found) <= self.remembered:
            known.update(found)
        for ids, missing in looked:
            for i, word in missing:
                ids[i] = found[word]
            yield b"".join(ids)


_ENCODERS: dict[str, WordEncoder] = {}


def encoder_for(path: str) -> WordEncoder:
    """The encoder of a file, loaded once in each Python worker."""
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]


def by_bytes(batches: Iterable[pa.RecordBatch], most: int = BATCH_BYTES) -> Iterator[tuple[list, list[bytes]]]:
    """Ids and UTF-8 texts of Arrow batches of ``doc_id, text``, about ``most`` bytes at a time."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
            data = text.as_py() or b""
            ids.append(doc)
            texts.append(data)
            size += len(data)
            if size >= most:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def pieces(text: bytes, most: int) -> Iterator[bytes]:
    """A text cut before white space into pieces of about ``most`` bytes; a longer word stays whole."""
    start = 0
    while len(text) - start > most:
        end = start + most
        while end < len(text) and text[end] not in b" \t\n\r\x0b\x0c":
            end += 1
        yield text[start:end]
        start = end
    yield text[start:]


def count_tokens(docs: DataFrame, path: str, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every text: ``doc_id, n_bytes, n_tokens, over_limit``.

    Only lengths leave the Python workers.  A null or empty text has no tokens.  Repeated rows
    are counted each, and a missing id stays missing.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(path)
        for ids, texts in by_bytes(batches):
            counts = [
                sum(len(ids) for ids in encoder.encode(list(pieces(t, BATCH_BYTES)))) // 4 if len(t) > BATCH_BYTES else None
                for t in texts
            ]
            short = encoder.encode([t for t, n in zip(texts, counts) if n is None])
            counts = [len(next(short)) // 4 if n is None else n for n in counts]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(ids, pa.int64()),
                    pa.array([len(t) for t in texts], pa.int64()),
                    pa.array(counts, pa.int64()),
                    pa.array([n > limit for n in counts], pa.bool_()),
                ],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    rows = docs.selectExpr("cast(doc_id as long) doc_id", "text")
    return rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, and whether it is over a context of 2048 tokens."""
    return count_tokens(read_input(spark, folder, "documents"), tokenizer_path())
