"""Token ids of whole texts with a public tokenizer file.

Some tokenizers drop white space and ignore case, so that a text's ids are those of
its words, one after another. Words repeat far more often than texts do; for such a
tokenizer each word is encoded once and remembered. Whether a file allows this is
tried out when it is loaded; any other tokenizer encodes every text as a whole. So are
texts that spell out an added token such as an end mark, for which case does matter.
"""

from __future__ import annotations

import os
import struct
from functools import lru_cache
from string import ascii_lowercase

from weekline.llm.words import LOWER_ASCII, split_words

_PROBE = "The end,\n\tof ALL 1984 it's (so) naïve. Été*** ça%%% d'où?!"
_SYMBOLS = "!\"#$%&'()*+,-./:;<=>?@[\\]^`{|}~"
#: Letters that stay letters, one each, whatever a tokenizer does to accents and case.
_ACCENTED = "".join(c for c in map(chr, range(0xC0, 0x100)) if c.isalpha())
_LETTERS = ascii_lowercase + _ACCENTED


def _spelling(tokenizer, letter: str) -> str:
    """How the model of a tokenizer sees a letter."""
    if tokenizer.normalizer:
        letter = tokenizer.normalizer.normalize_str(letter)
    if tokenizer.pre_tokenizer:
        letter = "".join(piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(letter))
    return letter


class _WordIds(dict):
    """Ids of words as bytes, encoded when first asked for; starts anew when full."""

    def __init__(self, tokenizer, max_words: int):
        super().__init__()
        self._tokenizer, self._max_words = tokenizer, max_words
        self._model = tokenizer.model
        self._spellings = {ord(c): _spelling(tokenizer, c) for c in _ACCENTED}

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        bare = text.rstrip(_SYMBOLS)
        if len(bare) < len(text) and bare and bare[-1] in _LETTERS:
            ids = self[bare.encode()] + self[text[len(bare) :].encode()]  # after a letter, symbols start a token
        elif word.isalpha():  # ASCII letters are a token run as they stand
            ids = _as_bytes([t.id for t in self._model.tokenize(text)])
        elif not text.strip(_LETTERS):
            ids = _as_bytes([t.id for t in self._model.tokenize(text.translate(self._spellings))])
        else:
            ids = _as_bytes(self._tokenizer.encode(text, add_special_tokens=False).ids)
        if len(self) >= self._max_words:
            self.clear()
        self[word] = ids
        return ids


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit token ids."""

    def __init__(self, path: str, max_words: int = 600_000):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._words = _WordIds(self._tokenizer, max_words)
        self.vocab_size = self._tokenizer.get_vocab_size()
        self.by_word = self._whole(_PROBE) == self._joined(_PROBE)
        added = self._tokenizer.get_added_tokens_decoder().values()
        self._added = [token.content.encode().translate(LOWER_ASCII) for token in added]

    def encode(self, text: str | None) -> bytes:
        """Ids of a text without special tokens; a null text has none."""
        if not text:
            return b""
        return self._joined(text) if self.by_word and not self._spells_added_token(text) else self._whole(text)

    def _spells_added_token(self, text: str) -> bool:
        lowered = text.encode("utf-8", "replace").translate(LOWER_ASCII)
        return any(token in lowered for token in self._added)

    def _whole(self, text: str) -> bytes:
        return _as_bytes(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _joined(self, text: str) -> bytes:
        return b"".join(map(self._words.__getitem__, split_words(text)))


def _as_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=2)
def load_encoder(path: str) -> TextEncoder:
    """The encoder of a tokenizer file, loaded once per Python worker."""
    return TextEncoder(path)
