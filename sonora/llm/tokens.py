"""Token ids of many texts, encoding each distinct word once."""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Encoded words that a worker remembers; it forgets all and goes on when full.
CACHED_WORDS = 100_000

#: Letters whose case and composition need no context, then plain punctuation:
#: the tokenizer splits between both and lower-cases the letters.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?*#$%&|)]*)")


def _byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


class WordEncoder:
    """Encodes texts with a tokenizer that never merges across white space
    and lower-cases words (``word_bpe``), word by word.

    Plain words go straight to the vocabulary's merges; all others through the
    whole tokenizer, so ids equal those of encoding the text at once.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = False
        self.letters = _byte_letters()
        self.parts: dict[str, bytes] = {}

    def _part(self, text: str) -> bytes:
        found = self.parts.get(text)
        if found is None:
            if len(self.parts) >= CACHED_WORDS:
                self.parts.clear()
            letters = text if text.isascii() else "".join(map(self.letters.__getitem__, text.encode()))
            ids = [t.id for t in self.tokenizer.model.tokenize(letters)]
            found = self.parts[text] = np.array(ids, "<u4").tobytes()
        return found

    def words(self, words: list[str]) -> list[bytes]:
        out, others = [], []
        for word in words:
            plain = _PLAIN.fullmatch(word)
            if plain is None:
                others.append(len(out))
                out.append(b"")
            else:
                letters, stop = plain.groups()
                out.append(self._part(letters.lower()) + self._part(stop) if stop else self._part(letters.lower()))
        if others:
            encoded = self.tokenizer.encode_batch_fast([words[i] for i in others], add_special_tokens=False)
            for i, e in zip(others, encoded):
                out[i] = np.array(e.ids, "<u4").tobytes()
        return out

    def texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after the other, and where each text starts in them."""
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        encoded = self.words(words.dictionary.to_pylist())
        flat = np.frombuffer(b"".join(encoded), "<u4")
        size = np.array([len(e) // 4 for e in encoded], np.int64)
        start = np.cumsum(size) - size
        word = words.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(size[word])])
        ids = flat[np.repeat(start[word] - ends[:-1], size[word]) + np.arange(ends[-1])]
        bounds = split.offsets.to_numpy() - split.offsets[0].as_py()
        return ids, ends[bounds]


@lru_cache(maxsize=1)
def encoder(definition: str) -> WordEncoder:
    """The worker's encoder, kept from task to task."""
    return WordEncoder(definition)
