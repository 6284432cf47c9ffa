"""Token ids of whole texts from a vocabulary file of the tokenizers library."""

from __future__ import annotations

import os
import string
import unicodedata
from functools import lru_cache
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

#: Made-up texts on which a tokenizer shows whether it ever joins text across white space,
#: and words on which it shows whether it treats each letter on its own.
PROBES = ["it's a b\nc  d", " lead, 12 34\tÉtude x ", "a\n\nb'll"]
PROBE_WORDS = ["Étude", "naïveté", "straßeñandú", "ÀÍ", "token", "ΣΟΦΟΣ", "Übermut"]
KEPT_PIECES = 450_000


class LetterForms(dict):
    """How a tokenizer writes each letter before it merges letters, found when first asked for."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, letter: int) -> str:
        form = self.tokenizer.normalizer.normalize_str(chr(letter)) if self.tokenizer.normalizer else chr(letter)
        self[letter] = "".join(part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(form))
        return self[letter]


class Numbered(dict):
    """Numbers its keys in the order in which they are first asked for, and lists the new ones."""

    def __init__(self):
        super().__init__()
        self.new: list[bytes] = []

    def __missing__(self, key: bytes) -> int:
        self[key] = number = len(self)
        self.new.append(key)
        return number


@lru_cache(maxsize=2)
def load_tokenizer(vocabulary: str) -> Tokenizer:
    """The tokenizer of a file, read once per worker process."""
    return Tokenizer.from_file(vocabulary)


class TextEncoder:
    """Encodes texts, remembering the ids of stretches between white space.

    Most stretches occur again and again, and looking them up is many times
    faster than encoding them.  In a new one, the word goes straight to the
    merges, without the patterns that split longer texts.  Whether a vocabulary
    allows either is tried first; if not, each text is encoded as a whole.
    """

    def __init__(self, vocabulary: str, end_id: int | None = None):
        """vocabulary: path of the tokenizer's JSON file; end_id is appended to each text."""
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = load_tokenizer(vocabulary)
        self.end = [] if end_id is None else [end_id]
        # Characters that a word's neighbours may have: none that joins it or could belong to a special token.
        special = "".join(t.content for t in self.tokenizer.get_added_tokens_decoder().values())
        self.around = "".join(c for c in string.punctuation + string.digits if c not in special + "'")
        self.letters = LetterForms(self.tokenizer)
        self.merge = self.tokenizer.model.tokenize
        self.by_piece = all(self._whole(p) == [i for w in p.split() for i in self._whole(w)] for p in PROBES)
        self.by_word = self.by_piece and all(self._word(w) == self._whole(w) for w in PROBE_WORDS)
        self._forget()

    def _whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _word(self, word: str) -> list[int]:
        return [t.id for t in self.merge(word.translate(self.letters))]

    def _piece(self, piece: str) -> list[int]:
        if self.by_word and piece.isascii() and piece.isalpha():
            return self._word(piece)
        word = piece.strip(self.around)
        if not self.by_word or not word.isalpha():
            return self._whole(piece)
        if not piece.isascii() and not (word.lower().isalpha() and unicodedata.is_normalized("NFC", word)):
            return self._whole(piece)
        if word == piece:
            return self._word(word)
        before, _, after = piece.partition(word)
        return self._mark(before) + self._word(word) + self._mark(after)

    def _mark(self, mark: str) -> list[int]:
        if mark not in self.marks:
            self.marks[mark] = self._whole(mark)
        return self.marks[mark]

    def _forget(self) -> None:
        self.known = Numbered()
        self.marks: dict[str, list[int]] = {}
        self.starts, self.lengths = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, pieces: list[bytes]) -> None:
        ids = [self._piece(p.decode()) for p in pieces]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        self.starts = np.r_[self.starts, len(self.ids) + np.cumsum(lengths) - lengths]
        self.lengths = np.r_[self.lengths, lengths]
        self.ids = np.r_[self.ids, np.fromiter(chain.from_iterable(ids), np.uint32, int(lengths.sum()))]

    def __call__(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text as unsigned 32-bit numbers; a null text counts as empty."""
        if not self.by_piece:
            return [np.array(self._whole(t or "") + self.end, dtype=np.uint32) for t in texts]
        if len(self.known) > KEPT_PIECES:
            self._forget()
        split = [(t or "").encode().split() for t in texts]
        counts = list(map(len, split))
        at = np.fromiter(map(self.known.__getitem__, chain.from_iterable(split)), np.int64, sum(counts))
        if self.known.new:
            self._learn(self.known.new)
            self.known.new = []
        lengths = self.lengths[at]
        ends = np.cumsum(lengths)
        ids = self.ids[np.repeat(self.starts[at] - (ends - lengths), lengths) + np.arange(int(lengths.sum()))]
        cuts = np.r_[0, ends][np.cumsum(counts)] if counts else []
        end = np.array(self.end, dtype=np.uint32)
        return [np.r_[part, end] for part in np.split(ids, cuts[:-1])] if counts else []
