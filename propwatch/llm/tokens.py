"""Token ids of whole texts, for tokenizers that drop white space."""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

# Words of ASCII and Western European letters, for which lower case and letter class are beyond doubt.
_PLAIN = re.compile("[!-~À-ÖØ-öø-ÿ]+")
_PIECES = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+")


class WordTokenizer:
    """Encodes texts word by word and remembers the ids of each word.

    The tokenizer must be a BPE that lower-cases, drops white space and never joins characters across
    it; then a text's ids are those of its words in order. Most of the library's time goes into
    normalising, which plain words don't need: their pieces go straight to its BPE model. All other
    words, and those with the marks of special tokens, go through the whole tokenizer."""

    def __init__(self, path: str, remembered: int = 1 << 19):
        self.whole, self.remembered, self.ids = Tokenizer.from_file(path), remembered, {}
        self.bytes = ByteLevel(add_prefix_space=False, use_regex=False)

    def _encode(self, word: str) -> bytes:
        if _PLAIN.fullmatch(word) and "<|" not in word:
            pieces = _PIECES.findall(word.lower())
            ids = [t.id for p in pieces for t in self.whole.model.tokenize(
                p if p.isascii() else self.bytes.pre_tokenize_str(p)[0][0])]
        else:
            ids = self.whole.encode(word, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    def encode(self, text: bytes | None) -> bytes:
        """The ids of a UTF-8 text as little-endian unsigned 32-bit numbers; null has none."""
        words = (text or b"").split()
        known = self.ids
        for w in set(words).difference(known):
            known[w] = self._encode(w.decode())
        ids = b"".join(map(known.__getitem__, words))
        if len(known) > self.remembered:
            known.clear()
        return ids


@lru_cache(maxsize=1)
def tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per Python process, kept from task to task."""
    return WordTokenizer(path)
