"""Fast, exact tokenization of whole texts with a public tokenizer's file.

Tokenizers do not look across the border of two words, so each distinct piece
of text is encoded once and then looked up.

* ``WordEncoder`` is for tokenizers that discard white space: pieces are words.
* ``PieceEncoder`` is for tokenizers that attach one blank to the following
  word: pieces start at a blank that stands alone between two other
  characters.  Texts with white space before a blank are encoded whole.
"""

from __future__ import annotations

import re
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Pieces remembered; the memory is emptied when full, which changes no result.
MAX_PIECES = 400_000
# Longer pieces (encoded data, text without blanks) are rarely met again.
MAX_PIECE_CHARS = 100

_RUN_BEFORE_BLANK = re.compile(r"\s ")
# Words encoded as one text.
JOINED_WORDS = 500


class WordEncoder:
    """Token ids of many texts at once, for tokenizers that mark the ends of words."""

    def __init__(self, path: str, end_mark: str = "</w>"):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(end_mark)]] = True

    def _each(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return np.array([i for ids in found for i in ids], np.uint32), np.array([len(ids) for ids in found], np.int64)

    def _joined(self, words: list[str], parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids and their number for words of so many parts, each of which ends with an end mark."""
        texts = [" ".join(words[i:i + JOINED_WORDS]) for i in range(0, len(words), JOINED_WORDS)]
        ids = np.array([i for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
                        for i in e.ids], np.uint32)
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        # A few letters turn into a letter and a mark, which makes more parts.
        if len(ends) != parts.sum():
            return self._each(words)
        return ids, np.diff(ends[np.cumsum(parts) - 1], prepend=0)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has; none for NULL."""
        split = pc.ascii_split_whitespace(texts.fill_null(""))
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.to_pylist()
        # Letters are one part, letters and a stop or comma two.
        parts = np.array([1 if w.isalpha() else 2 * (w[-1:] in (".", ",") and w[:-1].isalpha()) for w in distinct],
                         np.int64)
        simple = np.flatnonzero(parts)
        others = np.flatnonzero(parts == 0)
        order = np.r_[simple, others]
        ids, sizes = (np.concatenate(x) for x in zip(
            self._joined([distinct[i] for i in simple], parts[simple]),
            self._each([distinct[i] for i in others]), strict=True))
        size, start = np.zeros((2, len(distinct)), np.int64)
        size[order], start[order] = sizes, np.cumsum(sizes) - sizes

        word = words.indices.to_numpy()
        ends = np.r_[0, np.cumsum(size[word])]
        place = np.arange(ends[-1]) + np.repeat(start[word] - ends[:-1], size[word])
        return ids[place], np.diff(ends[split.offsets.to_numpy() - split.offsets[0].as_py()])


class PieceEncoder:
    """Token ids of texts, remembered by piece."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}

    def pieces(self, text: str) -> list[str]:
        """The text's pieces; their token ids in a row are the text's."""
        if _RUN_BEFORE_BLANK.search(text):
            return [text]
        first, *rest = text.split(" ")
        return [first, *[" " + word for word in rest]]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit numbers.

        Nothing is added at the begin or end; NULL is an empty text.
        """
        if len(self.known) > MAX_PIECES:
            self.known.clear()
        batch = [self.pieces(text or "") for text in texts]
        new = list({piece for pieces in batch for piece in pieces}.difference(self.known))
        encodings = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
        self.known.update((piece, np.array(encoding.ids, dtype="<u4").tobytes())
                          for piece, encoding in zip(new, encodings, strict=True))
        ids = self.known.__getitem__
        out = [b"".join(map(ids, pieces)) for pieces in batch]
        for piece in new:
            if len(piece) > MAX_PIECE_CHARS:
                del self.known[piece]
        return out


@cache
def piece_encoder(path: str) -> PieceEncoder:
    """The worker's piece encoder for a tokenizer file, loaded once."""
    return PieceEncoder(path)


@cache
def word_encoder(path: str) -> WordEncoder:
    """The worker's word encoder for a tokenizer file, loaded once."""
    return WordEncoder(path)


def slices(texts: list, max_chars: int = 4_000_000):
    """Index ranges of ``texts`` that hold about ``max_chars`` characters each."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= max_chars:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)
