"""Documents as token ids, packed into training sequences of a fixed length that cost about the same to train on.

Attention makes a document's cost grow by its length and by the square of its length.  Pieces of documents are dealt
in descending length, each to the cheapest sequence that still has room for it.  If none has, the piece is cut to fill
the emptiest one.  Tasks pack their own documents in blocks of bounded size, so no tokens are shuffled.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from quartet.llm.words import NOT_SPACE, slices, split_words

VOCABULARY_FILE = "word_bpe_49k.json"
#: The id behind the last token of every document.
END = 1
#: Tokens per block, unless one slice of texts holds more.
BLOCK = 1 << 20
#: Length at which the quadratic part of the cost equals the linear one: six times a model's width, here 1024.
EVEN_LENGTH = 6 * 1024
#: Words whose ids a task remembers.
REMEMBERED = 1 << 20

_PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def read_vocabulary(path: str | None = None) -> str:
    """The text of a tokenizer file; by default that of ``VOCABULARY_FILE`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as file:
        return file.read()


class Encoder:
    """Token ids of whole texts, by looking up each distinct word once.

    The tokenizer must drop white space and join nothing across it.  Control strings within a text are read as the
    tokenizer reads them.
    """

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self._forget()

    def _forget(self) -> None:
        self.words = np.zeros(0, np.uint64)
        #: Token ids of all known words in a row; word ``i`` has ``sizes[i]`` of them, from ``starts[i]``.
        self.ids = np.array([END], np.uint32)
        self.starts, self.sizes = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _learn(self, words: np.ndarray, spelling: list[str]) -> None:
        found = [x.ids for x in self.tokenizer.encode_batch_fast(spelling, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        starts = len(self.ids) + np.cumsum(sizes) - sizes
        self.ids = np.concatenate([self.ids, np.fromiter((i for x in found for i in x), np.uint32, sizes.sum())])
        known = np.r_[self.words, words]
        order = np.argsort(known)
        self.words = known[order]
        self.starts, self.sizes = np.r_[self.starts, starts][order], np.r_[self.sizes, sizes][order]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, each text closed by ``END``, and where each text begins."""
        text = split_words(texts, NOT_SPACE)
        words, first, place = np.unique(text.hashes, return_index=True, return_inverse=True)
        if len(self.words) > REMEMBERED:
            self._forget()
        before = np.searchsorted(self.words, words)
        new = first[np.searchsorted(self.words, words, "right") == before]
        self._learn(text.hashes[new], [text.data[a:b].tobytes().decode() for a, b in zip(text.starts[new], text.ends[new])])
        known = np.searchsorted(self.words, words)
        # The end of a text is a word of its own: the first of all ids.
        starts = np.insert(self.starts[known][place], text.offsets[1:], 0)
        sizes = np.insert(self.sizes[known][place], text.offsets[1:], 1)
        ends = np.cumsum(sizes)
        ids = self.ids[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]
        return ids, np.r_[0, ends][text.offsets + np.arange(len(text.offsets))]


def pack(lengths: np.ndarray, capacity: int, even_length: int = EVEN_LENGTH) -> np.ndarray:
    """Deals documents of the given lengths to sequences; rows (document, start, length, sequence, offset).

    Sequences hold ``capacity`` tokens.  What is left over fills sequences whose lengths are powers of two, the largest
    first, so that no place stays empty.
    """
    total = int(lengths.sum())
    rest = total % capacity
    rooms = [capacity] * (total // capacity) + [1 << i for i in reversed(range(rest.bit_length())) if rest >> i & 1]
    size, room = np.array(rooms, np.int64), np.array(rooms, np.int64)
    cost = np.zeros(len(rooms))

    whole = lengths // capacity
    docs = np.repeat(np.arange(len(lengths)), whole)
    filled = len(docs)
    starts = (np.arange(filled) - np.repeat(np.cumsum(whole) - whole, whole)) * capacity
    dealt = [np.stack([docs, starts, np.full(filled, capacity), np.arange(filled), np.zeros(filled, np.int64)], 1)]
    room[:filled] = 0

    pieces, tails = [], lengths % capacity
    for doc in np.argsort(-tails, kind="stable")[: np.count_nonzero(tails)].tolist():
        start, left = int(whole[doc] * capacity), int(tails[doc])
        while left:
            fits = room[filled:] >= left
            if fits.any():
                at, length = filled + int(np.where(fits, cost[filled:], np.inf).argmin()), left
            else:
                at = filled + int(room[filled:].argmax())
                length = int(room[at])
            pieces.append((doc, start, length, at, size[at] - room[at]))
            cost[at] += length * (1 + length / even_length)
            room[at] -= length
            start, left = start + length, left - length
    return np.concatenate([*dealt, np.array(pieces, np.int64).reshape(-1, 5)])


def packed_documents(
    docs: DataFrame, capacity: int = 2048, vocabulary: str | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every document's token ids, cut into pieces that fill sequences of ``capacity`` tokens.

    ``vocabulary`` is the text of a tokenizer file (see ``read_vocabulary``).  Returned per piece: the document's id,
    ``start`` (its ids before the piece), ``length``, ``ids`` (unsigned 32-bit, little-endian), ``doc_tokens`` (all of its
    ids, with the one that ends it), ``sequence_id`` and ``offset`` (place in the sequence).

    Null and empty texts consist of the end.  Repeated rows are packed each, other columns don't matter, and an empty
    table gives no pieces.  Sequences depend on how the input is split, so ``docs`` should read stored files: a task
    that is repeated then packs the same rows.
    """
    vocabulary = vocabulary or read_vocabulary()

    def block(ids: list, texts: list[np.ndarray], sequence: int) -> tuple[pa.RecordBatch, int]:
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        pieces = pack(lengths, capacity)
        doc, start, length, at, offset = pieces.T
        data = [texts[d][s : s + n].astype("<u4").tobytes() for d, s, n in zip(doc.tolist(), start.tolist(), length.tolist())]
        columns = [pa.array([ids[d] for d in doc.tolist()], pa.int64()), start, length, pa.array(data, pa.binary())]
        columns += [lengths[doc], sequence + at, offset]
        names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names), sequence + int(at.max()) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        sequence = TaskContext.get().partitionId() << 32
        ids, texts, held = [], [], 0
        for batch in slices(batches):
            flat, bounds = encoder.encode(batch.column("text"))
            ids += batch.column("doc_id").to_pylist()
            texts += np.split(flat, bounds[1:-1])
            held += len(flat)
            if held >= BLOCK:
                packed, sequence = block(ids, texts, sequence)
                yield packed
                ids, texts, held = [], [], 0
        if texts:
            yield block(ids, texts, sequence)[0]

    texts = docs.selectExpr(f"cast(`{id_col}` as long) as doc_id", f"`{text_col}` as text")
    return texts.mapInArrow(run, _PIECES).withColumnRenamed("doc_id", id_col)
