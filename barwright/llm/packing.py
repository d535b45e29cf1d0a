"""Pack tokenized documents into training sequences of a fixed length.

Each partition packs on its own, in one pass and bounded space.  A fixed number
of windows is open.  A document goes whole into the window that it fits best.
If it fits none, its head fills up the fullest window, which is then emitted, and
the rest is placed anew.  At the end the open windows are merged; what is left is
cut into sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from barwright.llm.text import whole

#: Bytes of text that are encoded at a time.
ENCODED = 1 << 22
#: Runs of letters whose ids a Python worker keeps, and how many are encoded as one text.
KEPT_RUNS, LINES = 300_000, 64
#: Bytes of ids that are returned at a time.
RETURNED = 1 << 22
ID_BYTES = 4

#: A word of letters that have one lower-case form each, and the punctuation that may end it.
PLAIN = "^(?P<letters>[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+)(?P<end>[!-&(-/:-@\\[-`{-~]*)$"


class WordIds:
    """Token ids by a tokenizer that lower-cases and drops white space, so that words can be encoded one by one.

    Many texts are encoded together, as columns of words: each word once, and its letters
    only if they are new to the worker.
    """

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(tokenizer)
        # Runs of letters pass through normalizing and splitting unchanged, so they can skip both.
        # Many are encoded as the lines of one text.
        self.letters = Tokenizer(self.tokenizer.model)
        self.letters.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.Split("\n", "isolated"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        ])
        self.line_end = np.array(self.letters.encode("\n", add_special_tokens=False).ids, "uint32")
        self.known, self.ids = pa.array([], pa.string()), pa.array([], IDS)

    def _learned(self, runs: pa.Array) -> pa.Array:
        """The ids of runs of letters that are not known yet."""
        texts = ("\n".join([*runs[i : i + LINES].to_pylist(), ""]) for i in range(0, len(runs), LINES))
        ids = _encoded(self.letters, texts).values.to_numpy()
        # No token of letters ends as a line end does.
        ends = np.flatnonzero(ids == self.line_end[-1]) + 1
        kept = np.isin(ids, self.line_end, invert=True)
        return _lists(np.concatenate([[0], ends - len(self.line_end) * np.arange(1, len(ends) + 1)]), ids[kept])

    def _of_letters(self, runs: pa.Array) -> pa.Array:
        """The ids of different runs of letters."""
        found = pc.index_in(runs, value_set=self.known)
        new = found.is_null()
        places = found.fill_null(0).to_numpy().astype("int64")
        places[new.to_numpy(zero_copy_only=False)] = len(self.known) + np.arange(found.null_count)
        if found.null_count:
            learned = runs.filter(new)
            self.known, self.ids = pa.concat_arrays([self.known, learned]), pa.concat_arrays([self.ids, self._learned(learned)])
        ids = self.ids.take(pa.array(places))
        if len(self.known) > KEPT_RUNS:
            self.known, self.ids = runs, ids
        return ids

    def _of_words(self, words: pa.Array) -> pa.Array:
        """The ids of each word: of its letters, then of its end; or of the whole word if it isn't plain."""
        plain = pc.extract_regex(words, PLAIN)
        whole_word = plain.is_null()
        letters = pc.utf8_lower(pc.struct_field(plain, "letters")).dictionary_encode()
        rest = pc.if_else(whole_word, words, pc.struct_field(plain, "end")).dictionary_encode()
        others = _encoded(self.tokenizer, map(str, rest.dictionary))
        parts = pa.concat_arrays([self._of_letters(letters.dictionary), others, pa.array([[]], IDS)])
        places = np.empty((len(words), 2), "int64")
        places[:, 0] = letters.indices.fill_null(len(parts) - 1)
        places[:, 1] = rest.indices.to_numpy() + len(letters.dictionary)
        ids = parts.take(pa.array(places.ravel()))
        return _lists(ids.offsets.to_numpy()[::2], ids.values)

    def encode_all(self, texts: pa.Array) -> Iterator[bytes]:
        """For each text its ids as little-endian unsigned 32-bit numbers, without special tokens."""
        words = pc.split_pattern(pc.replace_substring(texts.cast(pa.string()), "\n", " "), " ")
        coded = words.flatten().dictionary_encode()
        ids = self._of_words(coded.dictionary).take(coded.indices)
        ends = ids.offsets.to_numpy()[words.offsets.to_numpy()]
        values = ids.values.to_numpy()
        for start, end in zip(ends[:-1].tolist(), ends[1:].tolist()):
            yield values[start:end].astype("<u4", copy=False).tobytes()

    def encode(self, text: str) -> bytes:
        return next(self.encode_all(pa.array([text])))


IDS = pa.large_list(pa.uint32())


def _lists(offsets, values) -> pa.Array:
    return pa.LargeListArray.from_arrays(pa.array(offsets, pa.int64()), pa.array(values, pa.uint32()))


def _encoded(tokenizer, texts: Iterable[str]) -> pa.Array:
    """The ids of each text, one text at a time: the library holds about 100 bytes for every token."""
    ids, ends = array("I"), [0]
    for text in texts:
        ids.extend(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids)
        ends.append(len(ids))
    return _lists(ends, np.array(ids, "uint32"))


def pieces_of(texts: pa.Array, size: int = ENCODED) -> Iterator[pa.Array]:
    """``texts`` in slices of about ``size`` bytes, of one text at least."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
        yield texts.slice(start, stop - start)
        start = stop


@lru_cache(maxsize=2)
def word_ids(tokenizer: str) -> WordIds:
    """One per worker, which loads the tokenizer once for all tasks."""
    return WordIds(tokenizer)


class Packer:
    """Places pieces (document, start, length) into sequences of ``length`` tokens."""

    def __init__(self, length: int, windows: int):
        self.length, self.windows = length, windows
        self.open: list[list] = []  # of each window: its tokens, then its pieces
        self.full: list[list[tuple]] = []

    def add(self, doc, tokens: int) -> None:
        start = 0
        while tokens - start >= self.length:
            self.full.append([(doc, start, self.length)])
            start += self.length
        while left := tokens - start:
            fits = [w for w in self.open if w[0] + left <= self.length]
            if fits:
                window = max(fits, key=lambda w: w[0])
            elif len(self.open) < self.windows:
                self.open.append(window := [0])
            else:
                window = max(self.open, key=lambda w: w[0])
            taken = min(left, self.length - window[0])
            window[0] += taken
            window.append((doc, start, taken))
            start += taken
            if window[0] == self.length:
                self.open.remove(window)
                self.full.append(window[1:])

    def finish(self) -> None:
        """Merge the open windows, the fullest first."""
        pieces = [p for w in sorted(self.open, key=lambda w: -w[0]) for p in w[1:]]
        left = sum(w[0] for w in self.open)
        self.open = []
        while left:
            room = self.length if left >= self.length else 1 << (left.bit_length() - 1)
            left -= room
            self.full.append(sequence := [])
            while room:
                doc, start, length = pieces.pop(0)
                taken = min(room, length)
                room -= taken
                sequence.append((doc, start, taken))
                if taken < length:
                    pieces.insert(0, (doc, start + taken, length - taken))


def pack(docs: DataFrame, tokenizer: str, end_id: int = 1, length: int = 2048, windows: int = 16) -> DataFrame:
    """Every document's tokens, in pieces that lie without gaps in sequences of at most ``length`` tokens.

    ``tokenizer``: the text of a tokenizers file that drops white space.  ``end_id``
    follows each document.  Returns for each piece: doc_id, ``start`` (the
    document's tokens before it), ``length``, ``ids`` (little-endian unsigned 32-bit
    numbers), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.

    A null or empty text is just ``end_id``; repeated rows are packed repeatedly; an
    empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end = end_id.to_bytes(ID_BYTES, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = word_ids(shared.value), Packer(length, windows)
        sequence, kind = TaskContext.get().partitionId() << 33, None

        def emitted() -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            rows = []
            for pieces in packer.full:
                offset = 0
                for (doc_id, ids), start, taken in pieces:
                    part = ids[start * ID_BYTES : (start + taken) * ID_BYTES]
                    rows.append((doc_id, start, taken, part, len(ids) // ID_BYTES, sequence, offset))
                    offset += taken
                sequence += 1
            packer.full = []
            if rows:
                types = [kind, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays(columns, names=NAMES)

        for batch in batches:
            kind = batch.schema.field(0).type
            encoded = chain.from_iterable(map(encoder.encode_all, pieces_of(batch.column(1))))
            for doc_id, ids in zip(batch.column(0), encoded):
                ids += end
                packer.add((doc_id.as_py(), ids), len(ids) // ID_BYTES)
                if len(packer.full) * length * ID_BYTES >= RETURNED:
                    yield from emitted()
        packer.finish()
        yield from emitted()

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", whole("text").alias("text")).mapInArrow(
        run,
        f"doc_id {doc_id}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
    )


NAMES = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
