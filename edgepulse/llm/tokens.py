"""Token ids of whole texts, remembering the words already seen."""

from __future__ import annotations

import os
import re
from functools import cached_property

import numpy as np
from pyspark import Broadcast
from tokenizers import Tokenizer

CACHE_WORDS = 500_000
# Splits where every tokenizer with white-space pre-tokenization splits too.
CHUNK = re.compile(r"[^ \t\n\r\f\v]+")
# The tokenizer's own normalization only lower-cases words of Latin letters and splits off punctuation.
PUNCTUATION = ".,;:!?"


def tokenizer_path(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _byte_letters() -> dict[int, str]:
    """The characters by which byte-level vocabularies write bytes: printable ones as they are, others from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordTokenizer:
    """Encodes texts word by word for a lower-case vocabulary whose tokens never cross white space.

    A word's ids don't depend on its neighbours then, so each distinct word is
    tokenized once and looked up afterwards. Letters and punctuation are separate
    tokens, so words that differ only in punctuation or case share that work too.
    """

    def __init__(self, vocabulary: str, special_as_text: bool = False):
        """``vocabulary`` is the content of a tokenizers JSON file."""
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = special_as_text
        self.known: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {"": b""}
        self.letters = _byte_letters()
        self.coded = [i.to_bytes(2, "little") for i in range(1 << 16)]

    def _part(self, text: str) -> bytes:
        if (ids := self.parts.get(text)) is None:
            spelled = text if text.isascii() else text.encode().decode("latin-1").translate(self.letters)
            ids = self.parts[text] = b"".join([self.coded[t.id] for t in self.tokenizer.model.tokenize(spelled)])
        return ids

    def _word(self, word: str) -> bytes:
        letters = word.rstrip(PUNCTUATION)
        if not letters or letters.isalpha() and max(letters) <= "ÿ" and "ª" not in letters and "º" not in letters and "µ" not in letters:
            low = letters.lower()
            # Both memories share one string for a plain lower-case word.
            return self._part(word if low == word else low) + self._part(word[len(letters) :])
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u2").tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian 16-bit numbers, without special tokens."""
        words, known = CHUNK.findall(text), self.known
        if len(known) > CACHE_WORDS:
            known.clear()
        if len(self.parts) > CACHE_WORDS:
            self.parts = {"": b""}
        try:
            return b"".join([known[w] for w in words])
        except KeyError:
            for w in words:
                if w not in known:
                    known[w] = self._word(w)
            return b"".join([known[w] for w in words])


class TaskTokenizer:
    """A tokenizer for functions that run in Spark tasks.

    Each task builds its own on first use. It goes with the task, so Python workers, which
    Spark keeps for later tasks, hold neither vocabulary nor known words in between.
    """

    def __init__(self, vocabulary: Broadcast, special_as_text: bool = False):
        self.vocabulary, self.special_as_text = vocabulary, special_as_text

    @cached_property
    def words(self) -> WordTokenizer:
        return WordTokenizer(self.vocabulary.value, self.special_as_text)

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian 16-bit numbers, without special tokens."""
        return self.words.encode(text)
