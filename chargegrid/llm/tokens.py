"""Token ids of whole texts with a vocabulary file of the ``tokenizers`` library.

The vocabularies used here never let a token reach over white space, so the
ids of a text are those of its words in order. :class:`TextEncoder` keeps the
ids of words it has seen and asks the tokenizer for new words only, which is
several times faster than encoding every text from scratch.
"""

from __future__ import annotations

import os
import unicodedata
from functools import lru_cache
from pathlib import Path

from tokenizers import Tokenizer

END_ID = 1
#: Special tokens of the vocabularies begin with this.
MARK = "<|"
ID_BYTES = 4


def vocabulary_path(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


def read_vocabulary(path: str | None = None) -> str:
    """The vocabulary file's text, which goes to the executors with the task."""
    return Path(path or vocabulary_path()).read_text(encoding="utf-8")


class TextEncoder:
    """Encodes texts as little-endian unsigned 32-bit ids, an end id last.

    Made for vocabularies whose words end at white space and which lower-case
    text. About ``cache_words`` words are remembered at most: when half as many
    are new, those not met since the last time are forgotten.
    """

    def __init__(self, vocabulary: str, cache_words: int = 400_000):
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._model = self._tokenizer.model.tokenize
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        self._bytes = [i.to_bytes(ID_BYTES, "little") for i in range(self.vocabulary_size)]
        self._letters: dict[str, str] = {}
        self._cache_words = cache_words
        self._cache: dict[bytes, bytes] = {}
        self._earlier: dict[bytes, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text; a null text is empty and has the end id alone."""
        if 2 * len(self._cache) > self._cache_words:
            self._earlier, self._cache = self._cache, {}
        whole = {k: self._whole(text) for k, text in enumerate(texts) if text and MARK in text}
        split = [b"" if k in whole else (text or "").encode() for k, text in enumerate(texts)]
        split = [text.lower().replace(b"\n", b" ").split(b" ") for text in split]
        new = set().union(*split).difference(self._cache)
        again = new.intersection(self._earlier)
        self._cache.update(zip(again, map(self._earlier.__getitem__, again)))
        new -= again
        # Plain words first: nothing but the model has to look at them.
        plain = [word for word in new if word.isalpha()]
        raw, model = self._bytes, self._model
        for word, text in zip(plain, b" ".join(plain).decode().split(" ")):
            self._cache[word] = b"".join([raw[token.id] for token in model(text)])
        for word in new.difference(plain):
            self._cache[word] = self._word(word)
        ids, end = self._cache.__getitem__, self._bytes[END_ID]
        encoded = [b"".join(map(ids, words)) + end for words in split]
        for k, own in whole.items():
            encoded[k] = own + end
        return encoded

    def _whole(self, text: str) -> bytes:
        """The ids of a text that may hold special tokens, which the tokenizer looks for before it changes case."""
        return b"".join([self._bytes[i] for i in self._tokenizer.encode(text, add_special_tokens=False).ids])

    def _word(self, word: bytes) -> bytes:
        if word[-1:] in (b".", b",") and word[-2:-1].isalpha():
            return self._part(word[:-1]) + self._part(word[-1:])
        return self._part(word)

    def _part(self, word: bytes) -> bytes:
        known = self._cache.get(word)
        if known is not None:
            return known
        if word.isalpha():
            ids = [token.id for token in self._model(word.decode())]
        else:
            text = word.decode()
            if text.isalpha() and text == text.lower() and unicodedata.is_normalized("NFC", text):
                # Letters alone are one piece, and nothing is left to normalise.
                ids = [token.id for token in self._model("".join(map(self._letter, text)))]
            else:
                ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        self._cache[word] = b"".join([self._bytes[i] for i in ids])
        return self._cache[word]

    def _letter(self, letter: str) -> str:
        """A letter in the model's own alphabet."""
        if letter not in self._letters:
            self._letters[letter] = self._tokenizer.pre_tokenizer.pre_tokenize_str(letter)[0][0]
        return self._letters[letter]


@lru_cache(maxsize=1)
def encoder(vocabulary: str) -> TextEncoder:
    """One encoder for all tasks of a Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TextEncoder(vocabulary)
