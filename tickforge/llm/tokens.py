"""Fast batch tokenising for a vocabulary whose tokens never span white space.

The tokenizer splits at white space first, so a text's ids are the ids of its
words one after the other.  A worker tokenises every distinct word once.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickforge.llm.batches import ragged, words_of

VOCABULARY = "word_bpe_49k.json"
END_OF_TEXT = 1
# The table of known words starts anew at this size, so a worker's memory stays bounded.
KNOWN_WORDS = 1_000_000
LAST = r"[a-z0-9\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{12F}\x{131}-\x{17F}]$"


def tokenizer_path(folder: str | None = None) -> str:
    """The vocabulary's file in ``folder``, by default in ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


class WordTokens:
    """Encodes texts; remembers the ids of words from batch to batch."""

    def __init__(self, path: str, end: int = END_OF_TEXT):
        from tokenizers import Tokenizer

        self.tokenizer, self.end = Tokenizer.from_file(path), end
        self._forget()

    def _forget(self) -> None:
        """Keep the closing id alone, in place 0."""
        self.known: dict[str, int] = {}
        self.ids, self.starts = np.array([self.end], np.uint32), np.array([0, 1])

    def _learn(self, words: list[str]) -> None:
        plain = [w.isascii() and w.isalpha() and w.islower() for w in words]
        other = iter(self.tokenizer.encode_batch([w for w, p in zip(words, plain) if not p], add_special_tokens=False))
        # Lower-case letters pass the normaliser and the splitter unchanged, so the model takes them directly.
        found = [[t.id for t in self.tokenizer.model.tokenize(w)] if p else next(other).ids for w, p in zip(words, plain)]
        first = len(self.starts) - 1
        self.known.update(zip(words, range(first, first + len(words))))
        length = np.fromiter(map(len, found), np.int64, len(found))
        self.ids = np.concatenate([self.ids, np.fromiter((i for f in found for i in f), np.uint32, int(length.sum()))])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(length)])

    def _places(self, words: pa.Array) -> np.ndarray:
        """Each word's place in the table of known words."""
        words = words.to_pylist()
        new = dict.fromkeys(w for w in words if w not in self.known)
        if new:
            self._learn(list(new))
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, each text's closed by the end id; and how many each text has.

        A null text has the end id alone.
        """
        if len(self.known) > KNOWN_WORDS:
            self._forget()
        flat, row = words_of(texts)
        coded = flat.dictionary_encode()
        words = coded.dictionary
        # Punctuation that closes a word is a token of its own, so "the", "The" and "the," share one entry.
        # Not so where a special token may stand, nor after any sign but a digit or a Latin letter
        # that normalising leaves a single letter.
        stem = pc.replace_substring_regex(pc.ascii_lower(words), "[[:punct:]]+$", "")
        tail = pc.replace_substring_regex(words, r"^.*?([[:punct:]]*)$", r"\1")
        cut = pc.and_(pc.match_substring_regex(stem, LAST), pc.invert(pc.match_substring(words, "<|")))
        pair = np.stack([self._places(pc.if_else(cut, stem, words)), self._places(pc.if_else(cut, tail, ""))], axis=1)

        n = np.bincount(row, minlength=len(texts))
        place = np.zeros(2 * len(flat) + len(texts), np.int64)
        at = 2 * np.arange(len(flat)) + row
        place[at], place[at + 1] = pair[coded.indices.to_numpy()].T if len(flat) else (0, 0)
        length = np.diff(self.starts)[place]
        ends = np.cumsum(2 * n + 1)
        upto = np.cumsum(length)[ends - 1] if len(texts) else np.zeros(0, np.int64)
        return self.ids[ragged(self.starts[place], length)], np.diff(upto, prepend=0)


_WORKER: dict[str, WordTokens] = {}


def worker_tokens(path: str) -> WordTokens:
    """This Python worker's encoder; Spark reuses workers, and with them the known words."""
    if path not in _WORKER:
        _WORKER[path] = WordTokens(path)
    return _WORKER[path]


def checksum(ids: np.ndarray) -> int:
    """Unsigned CRC-32 of ids as little-endian 32-bit integers."""
    return zlib.crc32(ids.astype("<u4").tobytes())
