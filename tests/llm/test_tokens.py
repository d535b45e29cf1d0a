"""Token counts and packing against the tokenizers library."""

import os
import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from barwright.llm import packing, token_counts

ODD = [
    "", " ", "  two  spaces ", "\n\n a\n", "it's we'll 'rex 'r 're !'s 's's", "123 4567, 12a3", "日本語 é́ 😀", "x　　y",
    "<|endoftext|>a <|endoftext|> b", "\x1c a\x85b", "A" * 5000,
]


def file_text(name):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def random_texts(n):
    rng = random.Random(7)
    return ["".join(rng.choice("aeinrst'lvdmTHE  \n\t!.,12éßÄ日") for _ in range(rng.randint(1, 80))) for _ in range(n)]


def test_transducer_counts_as_the_library():
    text = file_text("byte_bpe_50k.json")
    library, own = Tokenizer.from_str(text), token_counts.Transducer(text)
    for x in ODD + random_texts(3000):
        assert own.count(x) == len(library.encode(x, add_special_tokens=False).ids), x


def test_word_ids_equal_the_library():
    text = file_text("word_bpe_49k.json")
    library, own = Tokenizer.from_str(text), packing.WordIds(text)
    for x in ODD + random_texts(3000):
        assert np.frombuffer(own.encode(x), "<u4").tolist() == library.encode(x, add_special_tokens=False).ids, x


def test_encodes_many_texts_together_and_their_letters_once(monkeypatch):
    text = file_text("word_bpe_49k.json")
    library, own = Tokenizer.from_str(text), packing.WordIds(text)
    learned, learn = [], own._learned
    monkeypatch.setattr(own, "_learned", lambda runs: learned.extend(runs.to_pylist()) or learn(runs))
    texts = [*ODD, *random_texts(500), "Word, word. WORD!? (word)", ""]
    for _ in range(2):
        found = [ids for piece in packing.pieces_of(pa.array(texts), 100) for ids in own.encode_all(piece)]
        assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [library.encode(x, add_special_tokens=False).ids for x in texts]
    assert learned.count("word") == 1 and len(learned) == len(set(learned))


def test_hands_the_library_few_words_at_a_time():
    """It holds far more than the ids of all that one call encodes, so a worker's memory depends on this."""

    class Watched:
        def __init__(self, tokenizer):
            self.tokenizer = tokenizer

        def encode_batch_fast(self, texts, **options):
            sizes.append(sum(map(len, texts)))
            return self.tokenizer.encode_batch_fast(texts, **options)

    own, sizes = packing.WordIds(file_text("word_bpe_49k.json")), []
    own.letters, own.tokenizer = Watched(own.letters), Watched(own.tokenizer)
    rng = random.Random(5)
    words = ["".join(rng.choices(letters, k=8)) for letters in ("aeinorst", "0123456789") for _ in range(5000)]
    own.encode(" ".join(words))
    assert sum(sizes) >= 8 * len(set(words)) and max(sizes) <= 1000


def test_counts_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "é!"), (3, "é!")], "doc_id long, text string")
    found = token_counts.count_tokens(docs, file_text("byte_bpe_50k.json")).collect()
    assert sorted((r.doc_id, r.n_bytes) for r in found) == [(1, 0), (2, 0), (3, 3), (3, 3)]
    assert {r.doc_id: r.n_tokens > 0 for r in found} == {1: False, 2: False, 3: True}


@pytest.mark.parametrize("parts", [1, 3])
def test_packing_is_gapless_and_loses_nothing(spark, parts):
    text = file_text("word_bpe_49k.json")
    library = Tokenizer.from_str(text)
    texts = [None, "", "word " * 700, *random_texts(60), "same", "same"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(parts)
    rows = packing.pack(docs, text, end_id=1, length=64, windows=3).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        documents[r.doc_id].append((r.start, bytes(r.ids)))
        sequences[r.sequence_id].append((r.offset, r.length))
        assert len(r.ids) == 4 * r.length
    for i, x in enumerate(texts):
        ids = np.frombuffer(b"".join(ids for _, ids in sorted(documents[i])), "<u4").tolist()
        assert ids == library.encode(x or "", add_special_tokens=False).ids + [1]
    for pieces in sequences.values():
        ends = np.cumsum([n for _, n in sorted(pieces)])
        assert [o for o, _ in sorted(pieces)] == [0, *ends[:-1]]
        assert ends[-1] == 64 or (ends[-1] < 64 and ends[-1] & (ends[-1] - 1) == 0)


def test_packs_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(docs, file_text("word_bpe_49k.json")).collect() == []


def test_best_fit_keeps_documents_whole():
    packer = packing.Packer(10, 2)
    for doc, tokens in (("a", 6), ("b", 7), ("c", 3), ("d", 4)):
        packer.add(doc, tokens)
    assert packer.full == [[("b", 0, 7), ("c", 0, 3)], [("a", 0, 6), ("d", 0, 4)]]
