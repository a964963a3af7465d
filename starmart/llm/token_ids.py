"""Token ids of whole texts by a word-wise tokenizer, one lookup per word.

The tokenizer drops white space and never joins what it separates, so a text's ids are
those of its words in a row.  A task tokenizes each distinct word once.
"""

from __future__ import annotations

from functools import cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Characters of distinct words remembered at once.
REMEMBERED = 6_000_000
# Stands between new words that are tokenized together.
MARK = "\x1f"
# The tokenizer takes longer for each word of a long text, and for a text of its own.
TOGETHER = 64
# A word of letters that ends in these has the ids of the letters, then those of the rest.
PUNCTUATION = ".,;:!?"


def _listed(words: pa.Array) -> list[str]:
    return words.to_numpy(zero_copy_only=False).tolist()


class WordTokenizer:
    """Ids of texts under the tokenizer that ``definition`` (its JSON text) describes."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        marks = self._ids([MARK])[0]
        if len(marks) != 1:
            raise ValueError("the tokenizer must give the separator one id")
        self.mark = marks[0]
        split = self.tokenizer.pre_tokenizer
        self.splits_off_marks = split is not None and all(
            len(split.pre_tokenize_str(f"a{mark}")) == 2 for mark in PUNCTUATION)
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[n for token, n in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        self._forget()

    def _forget(self) -> None:
        self.places: dict[str, int] = {}
        self.new: list[tuple[np.ndarray, np.ndarray]] = []
        self.size = 0
        self.ids = np.zeros(0, np.int32)
        self.ends = np.zeros(1, np.int64)

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: pa.Array) -> None:
        """Remember the ids of ``words``, which are distinct and new."""
        cores = pc.utf8_rtrim(words, PUNCTUATION)
        of_letters, whole = pc.utf8_is_alpha(cores), pc.equal(cores, words)
        plain = pc.and_(of_letters, whole)
        ended = pc.and_(pc.and_not(of_letters, whole), self.splits_off_marks)
        words_ended, cores = _listed(words.filter(ended)), _listed(cores.filter(ended))
        tails = [w[len(core):] for w, core in zip(words_ended, cores)]
        letters = self._unknown(_listed(words.filter(plain)) + cores)
        others = self._unknown(_listed(words.filter(pc.invert(pc.or_(plain, ended)))) + tails)
        alone = [w for w in others if MARK in w]
        marked = [w for w in others if MARK not in w]
        for first in range(0, len(letters), TOGETHER):
            some = letters[first:first + TOGETHER]
            ids = np.array(self._ids([" ".join(some)])[0], np.int32)
            last = np.flatnonzero(self.ends_word[ids])
            if len(last) == len(some):      # so every word has one
                self._found(some, ids, np.diff(last, prepend=-1))
            else:
                marked += some
        for first in range(0, len(marked), TOGETHER):
            some = marked[first:first + TOGETHER]
            ids = np.array(self._ids([f" {MARK} ".join([*some, ""])])[0], np.int32)
            marks = np.flatnonzero(ids == self.mark)
            self._found(some, np.delete(ids, marks), np.diff(marks, prepend=-1) - 1)
        for word, ids in zip(alone, self._ids(alone)):
            self._found([word], np.array(ids, np.int32), np.array([len(ids)]))
        self._remember()
        if words_ended:
            joined = self._of(np.stack([self._places(cores), self._places(tails)], axis=1).ravel())
            self._found(words_ended, joined.flatten().to_numpy(), np.diff(joined.offsets.to_numpy()[::2]))
            self._remember()

    def _places(self, words: list[str]) -> np.ndarray:
        """Where each word is remembered, -1 where it is not."""
        return np.fromiter(map(self.places.get, words, repeat(-1)), np.int64, len(words))

    def _unknown(self, words: list[str]) -> list[str]:
        return [w for w in dict.fromkeys(words) if w not in self.places]

    def _found(self, words: list[str], ids: np.ndarray, lengths: np.ndarray) -> None:
        """Note the ids of ``words`` in a row and how many each word has."""
        self.new.append((ids, lengths))
        self.places.update(zip(words, range(len(self.places), len(self.places) + len(words)), strict=True))
        self.size += len("".join(words))

    def _remember(self) -> None:
        """Add what was noted; the ids of the word at place n end at ``ends[n + 1]``."""
        if self.new:
            ids, lengths = zip(*self.new)
            self.new = []
            self.ids = np.concatenate([self.ids, *ids])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(np.concatenate(lengths), dtype=np.int64)])

    def _of(self, place: np.ndarray) -> pa.LargeListArray:
        return pa.LargeListArray.from_arrays(self.ends, self.ids).take(pa.array(place))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row and the n + 1 offsets of the texts there; null is empty."""
        split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        counts = np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy())])
        words = split.flatten().dictionary_encode()
        distinct = _listed(words.dictionary)
        if self.size > REMEMBERED:
            self._forget()
        place = self._places(distinct)
        if len(new := np.flatnonzero(place < 0)):
            self._learn(words.dictionary.take(pa.array(new)))
            place[new] = self._places([distinct[n] for n in new.tolist()])
        ids = self._of(place[words.indices.to_numpy()])
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[counts]

    def encode_long(self, text: str, part: int) -> np.ndarray:
        """Ids of one long text, taken in parts of about ``part`` characters that end at blanks."""
        found, first = [np.zeros(0, np.int32)], 0
        while first < len(text):
            last = text.find(" ", first + part)
            last = len(text) if last < 0 else last
            found.append(self.encode(pa.array([text[first:last]]))[0])
            first = last
        return np.concatenate(found)


@cache
def word_tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer per Python worker and definition."""
    return WordTokenizer(definition)
