"""Count tokens with a finite-state transducer compiled from a byte-level BPE tokenizer.

The transducer reads a text character by character.  Each transition carries by
how many the count of tokens changes, as if the text ended there.  A state holds
what later characters can still change: the end of the current word that may
begin a longer token, and the last token before each such beginning.  States and
transitions are compiled when a text first needs them.

A chunk of text that begins with white space leads every state to the same one
by the same count, so its state map is a single number.  Chunks are thus mapped
independently of each other, known maps are looked up, and they compose by
addition, in any grouping.
"""

from __future__ import annotations

import re
import unicodedata
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.llm.text import whole

#: The characters that count as white space in the tokenizer's patterns.
WHITE = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
CHUNKS = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+").findall
IS_WHITE = re.compile(f"[{WHITE}]").match
#: Endings that the tokenizer cuts off after an apostrophe.
ENDINGS = ("'s", "'t", "'m", "'d", "'re", "'ve", "'ll")
#: Chunks, pairs of tokens and states that a worker keeps.
KEPT, KEPT_STATES = 1_000_000, 250_000


def byte_letters() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class Transducer:
    """States are (kind, word, more); kind says how the current word may go on.

    ``letters``, ``numbers``, ``signs``: a run of that class.  ``white``: a run of
    white space, with what its last character added.  ``quote``: an apostrophe that
    may start an ending, with what follows it so far.  ``start``: nothing is open.
    ``word`` is the state of the merges within the current word.
    """

    FRESH = ("", ((0, None, 0),))

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        whole_tokenizer = Tokenizer.from_str(tokenizer)
        self.merges = whole_tokenizer.model
        self.tokens = set(whole_tokenizer.get_vocab(with_added_tokens=False))
        self.beginnings = {token[:i] for token in self.tokens for i in range(1, len(token))}
        self.special = [t.content for t in whole_tokenizer.get_added_tokens_decoder().values()]
        self.cut = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or "(?!)")
        self.letter = byte_letters()
        self.follow: dict[tuple, bool] = {}
        self.chunks: dict[str, int] = {}
        self.forget()

    def forget(self) -> None:
        """Drop the compiled states; they are compiled again when they are needed."""
        self.states: list[tuple] = [("start", self.FRESH, None)]
        self.number: dict[tuple, int] = {self.states[0]: 0}
        self.steps: list[dict[str, tuple[int, int]]] = [{}]

    def _follows(self, last: str | None, token: str) -> bool:
        """Whether the merges leave ``token`` whole, and apart from the token before it."""
        pair = last, token
        if pair not in self.follow:
            if len(self.follow) > KEPT:
                self.follow.clear()
            text = token if last is None else last + token
            self.follow[pair] = [t.value for t in self.merges.tokenize(text)] == [token] if last is None else (
                [t.value for t in self.merges.tokenize(text)] == [last, token]
            )
        return self.follow[pair]

    def _grow(self, word: tuple, character: str) -> tuple[tuple, int]:
        """The word with one more character, and the change of its token count."""
        total = 0
        for byte in character.encode("utf-8", "surrogatepass"):
            text, starts = word
            text += self.letter[byte]
            for length, last, count in starts:  # the longest token that may end here comes first
                token = text[len(text) - length - 1 :]
                if token in self.tokens and self._follows(last, token):
                    break
            change = count + 1
            open_ = [
                (length + 1, last, count - change)
                for length, last, count in starts
                if text[len(text) - length - 1 :] in self.beginnings
            ]
            word = text[len(text) - open_[0][0] :] if open_ else "", (*open_, (0, token, 0))
            total += change
        return word, total

    def _new_word(self, text: str) -> tuple[tuple, int]:
        word, total = self.FRESH, 0
        for character in text:
            word, change = self._grow(word, character)
            total += change
        return word, total

    def _step(self, state: tuple, c: str) -> tuple[tuple, int]:
        kind, word, more = state
        category = unicodedata.category(c)[0]
        new = "white" if IS_WHITE(c) else {"L": "letters", "N": "numbers"}.get(category, "signs")
        if new == "white":
            word, change = self._grow(word if kind == "white" else self.FRESH, c)
            return (new, word, (c, change)), change
        if kind == "white":
            # The run's last character leaves it: a space joins the new word, another stands alone.
            last, added = more
            if last == " ":
                word, change = self._new_word(" " + c)
                return (new, word, None), change - added
            state, change = self._step(self.states[0], c)
            return state, change - added + self._new_word(last)[1]
        if kind == "quote":
            ending = more + c
            if ending in ENDINGS:
                before = self._new_word("'")[1] + (self._new_word(more[1:])[1] if len(more) > 1 else 0)
                return self.states[0], self._new_word(ending)[1] - before
            if more == "'" and any(e.startswith(ending) for e in ENDINGS):
                word, change = self._new_word(c)
                return ("quote", word, ending), change
            kind = "signs" if more == "'" else "letters"
        if kind == new:
            word, change = self._grow(word, c)
            return (new, word, None), change
        word, change = self._new_word(c)
        return ("quote", word, "'") if c == "'" else (new, word, None), change

    def _map(self, chunk: str) -> int:
        """What the chunk adds to the count of any text that it follows."""
        at = total = 0
        for c in chunk:
            step = self.steps[at].get(c)
            if step is None:
                state, change = self._step(self.states[at], c)
                if state not in self.number:
                    self.number[state] = len(self.states)
                    self.states.append(state)
                    self.steps.append({})
                step = self.steps[at][c] = self.number[state], change
            at, change = step
            total += change
        return total

    def count(self, text: str) -> int:
        """The tokens of a text; the strings of special tokens count as one each."""
        if special := self.cut.findall(text):
            return len(special) + sum(map(self.count, self.cut.split(text)))
        chunks = CHUNKS(text)
        if new := set(chunks).difference(self.chunks):
            if len(self.states) > KEPT_STATES:
                self.forget()
            if len(self.chunks) > KEPT:
                self.chunks.clear()
                new = set(chunks)
            for chunk in new:
                self.chunks[chunk] = self._map(chunk)
        return sum(map(self.chunks.__getitem__, chunks))


@lru_cache(maxsize=2)
def transducer(tokenizer: str) -> Transducer:
    """One per worker, so that states and chunks stay known from task to task."""
    return Transducer(tokenizer)


def token_count(tokenizer: str, text: Column) -> Column:
    """The number of tokens of each text of a column, without any that the tokenizer would add.

    ``tokenizer``: the text of a tokenizers file of byte-level BPE.  A null text has 0.
    """
    shared = SparkSession.active().sparkContext.broadcast(tokenizer)

    @F.arrow_udf("long")
    def counted(texts: pa.Array) -> pa.Array:
        count = transducer(shared.value).count
        return pa.array([count(x.as_py()) for x in texts], pa.int64())

    return counted(whole(text))


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of every document's whole text; repeated rows come back repeated."""
    n_bytes = F.octet_length(whole("text")).cast("long")
    return docs.select("doc_id", n_bytes.alias("n_bytes"), token_count(tokenizer, F.col("text")).alias("n_tokens"))
