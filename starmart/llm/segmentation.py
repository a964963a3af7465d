"""N-best segmentation of text into the pieces of a SentencePiece vocabulary, and back.

A forward Viterbi pass finds the best score of every prefix.  These scores are exact
heuristics for an A* search that walks backwards from the end and finds the next best
segmentations in order.  No piece crosses from a word into the blank after it, so the
lattice falls into one part per word: the forward pass runs once per distinct word, and
the search only opens the words whose second-best segmentation costs least.

Piece scores are log probabilities by Zipf's law from the vocabulary's order, which
lists merges from frequent to rare.  Characters outside the vocabulary are spelled in
byte pieces, so every text can be restored exactly.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from starmart.llm.tables import text_or_empty, text_slices
from starmart.llm.words import RollingHash

BLANK = 0x20
N_BEST = 2
_BYTE_PENALTY = 10.0
# Longer words are scored one at a time; shorter ones all together, byte by byte.
_LONG_WORD = 256


@dataclass(frozen=True)
class Vocabulary:
    """Bytes and score of every piece by id; blanks stand for the word mark."""

    pieces: list[bytes]
    scores: np.ndarray
    first_byte: int     # id of byte piece 0

    @cached_property
    def ids(self) -> dict[bytes, int]:
        usable = [i for i, p in enumerate(self.pieces)
                  if p and not self.first_byte <= i < self.first_byte + 256]
        return {self.pieces[i]: i for i in usable}

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.array([len(p) for p in self.pieces])

    @cached_property
    def letters(self) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all pieces in a row, and where each piece starts."""
        return (np.frombuffer(b"".join(self.pieces), np.uint8),
                np.cumsum(self.lengths) - self.lengths)

    @cached_property
    def trie(self) -> tuple[np.ndarray, np.ndarray]:
        """Next node by node and byte, and the piece that ends at a node or -1.

        Nodes are the beginnings of pieces.  Those that longer pieces continue come
        first, from the root on, and only they have a row of next nodes.  The last
        node stands for all that begins no piece.
        """
        nodes = {p[:n] for p in self.ids for n in range(1, len(p) + 1)}
        inner = sorted({p[:-1] for p in nodes} | {b""})
        number = {p: i for i, p in enumerate([*inner, *sorted(nodes.difference(inner))])}
        steps = np.full((len(inner), 256), len(number), np.int32)
        for p in nodes:
            steps[number[p[:-1]], p[-1]] = number[p]
        return steps, np.array([self.ids.get(p, -1) for p in number] + [-1], np.int32)


def load_vocabulary(model_file: str) -> Vocabulary:
    """Read the pieces of a SentencePiece model with byte pieces."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    size = model.get_piece_size()
    is_byte = [model.is_byte(i) for i in range(size)]
    first = is_byte.index(True)
    pieces = [b"" if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)
              else bytes([i - first]) if is_byte[i]
              else model.id_to_piece(i).replace("▁", " ").encode() for i in range(size)]
    scores = -np.log(np.arange(1, size + 1) + 2.7) - np.log(np.log(size))
    scores[is_byte] = scores.min() - _BYTE_PENALTY
    return Vocabulary(pieces, scores, first)


def _take(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Indices of the runs [start, start + count), one after the other."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + counts, counts)


def _pieces_from(vocab: Vocabulary, data: np.ndarray, starts: np.ndarray, room: np.ndarray
                 ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """All pieces that begin at ``starts``, by length: (length, rows of starts, pieces).

    A piece has at most ``room`` bytes, which must not rise from one start to the next.
    """
    steps, ids = vocab.trie
    rows, node, length = np.arange(len(starts)), np.zeros(len(starts), np.int32), 1
    while len(rows := rows[:np.searchsorted(rows, np.searchsorted(-room, -length, side="right"))]):
        node = steps[node[:len(rows)], data[starts[rows] + length - 1]]
        piece = ids[node]
        found = np.flatnonzero(piece >= 0)
        yield length, rows[found], piece[found]
        longer = np.flatnonzero(node < len(steps))
        rows, node, length = rows[longer], node[longer], length + 1


class _Lattice:
    """Best and second-best prefix scores of distinct words, and their best segmentation.

    Words are ranked from long to short, and the scores of all prefixes of one size lie
    together, by rank: each step of the forward pass reads and writes only a few runs.
    """

    def __init__(self, vocab: Vocabulary, data: np.ndarray, starts: np.ndarray,
                 ends: np.ndarray) -> None:
        order = np.argsort(starts - ends, kind="stable")        # longest first
        begin, sizes = starts[order], (ends - starts)[order]
        live = np.searchsorted(-sizes, -np.arange(sizes.max(initial=0) + 1), side="right")
        self._column = column = np.cumsum(live) - live
        best, second = np.full(live.sum(), -np.inf), np.full(live.sum(), -np.inf)
        last = np.zeros(len(best), np.int32)
        best[:len(sizes)] = 0
        long = int(np.searchsorted(-sizes, -_LONG_WORD))
        for k in range(long):
            own = column[:sizes[k] + 1] + k
            best[own], second[own], last[own] = self._walk(vocab, data[begin[k]:begin[k] + sizes[k]])
        arcs: dict[int, list] = defaultdict(list)       # by the prefix they lead to
        for end in range(sizes[long] + 1 if long < len(sizes) else 0):
            # Shorter pieces come first: of equal scores, the first one found stays.
            for start, rows, piece in reversed(arcs.pop(end, [])):
                self._relax(*(x[column[end]:] for x in (best, second, last)),
                            best[column[start]:], second[column[start]:], rows, piece,
                            vocab.scores[piece])
            rows = np.arange(long, live[end + 1] if end + 1 < len(live) else 0)
            at = begin[rows] + end
            for length, found, piece in _pieces_from(vocab, data, at, sizes[rows] - end):
                arcs[end + length].append((end, found + long, piece))
            arcs[end + 1].append((end, rows, vocab.first_byte + data[at].astype(np.int32)))
        tail = column[sizes] + np.arange(len(sizes))
        path, owner, left = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)], sizes.copy()
        rows = np.flatnonzero(sizes)
        while len(rows):
            piece = last[column[left[rows]] + rows]
            path.append(piece)
            owner.append(rows)
            left[rows] -= vocab.lengths[piece]
            rows = rows[left[rows] > 0]
        # Entry 0 of the paths is empty, so a word's last piece counts as 1 from its end.
        from_end = np.repeat(np.arange(len(owner)), [len(rows) for rows in owner])
        word = order[np.concatenate(owner)]
        self.counts = np.bincount(word, minlength=len(starts))
        self.first = np.cumsum(self.counts) - self.counts
        self.pieces = np.empty(len(word), np.int32)
        self.pieces[(self.first + self.counts)[word] - from_end] = np.concatenate(path)
        self.scores, self.gaps = np.empty(len(starts)), np.empty(len(starts))
        self.scores[order], self.gaps[order] = best[tail], best[tail] - second[tail]
        self._rank = np.empty(len(starts), np.int64)
        self._rank[order] = np.arange(len(starts))
        self._best = best

    def prefix_scores(self, word: int, size: int) -> np.ndarray:
        """Best scores of the prefixes of 0 to ``size`` bytes, the whole word."""
        return self._best[self._column[:size + 1] + self._rank[word]]

    @staticmethod
    def _walk(vocab: Vocabulary, word: np.ndarray) -> tuple[list[float], list[float], list[int]]:
        """Best and second-best score and last piece of every prefix of one long word.

        All places of all pieces are found first, one piece length at a time.
        """
        starts = np.arange(len(word))
        ends, pieces = [(starts + 1).astype(np.int32)], [vocab.first_byte + word.astype(np.int32)]
        for length, rows, piece in _pieces_from(vocab, word, starts, len(word) - starts):
            ends.append((rows + length).astype(np.int32))
            pieces.append(piece)
        ends, pieces = np.concatenate(ends), np.concatenate(pieces)
        order = np.argsort(ends, kind="stable")
        best, second, last = ([x] * (len(word) + 1) for x in (-np.inf, -np.inf, 0))
        best[0] = 0.0
        for part in np.array_split(order, len(order) // 50_000 + 1):
            piece = pieces[part]
            for end, start, score, p in zip(
                    ends[part].tolist(), (ends[part] - vocab.lengths[piece]).tolist(),
                    vocab.scores[piece].tolist(), piece.tolist(), strict=True):
                first = best[start] + score
                if first > best[end]:
                    second[end] = max(best[end], second[start] + score)
                    best[end], last[end] = first, p
                else:
                    second[end] = max(second[end], first)
        return best, second, last

    @staticmethod
    def _relax(best, second, last, best_before, second_before, rows, piece, score) -> None:
        old, first = best[rows], best_before[rows] + score
        second[rows] = np.maximum(np.minimum(old, first),
                                  np.maximum(second[rows], second_before[rows] + score))
        best[rows] = np.maximum(old, first)
        better = first > old
        last[rows[better]] = piece[better]


def _search(vocab: Vocabulary, word: bytes, forward: np.ndarray, n: int
            ) -> list[tuple[float, tuple[int, ...]]]:
    """The ``n`` best segmentations of one word: A* from its end, guided by ``forward``.

    An entry links its first piece to those behind it.  Its total is that of a whole
    segmentation which no other entry leads to, so no more entries are kept than
    segmentations are still wanted.
    """
    longest = int(vocab.lengths.max())
    agenda = [(-forward[len(word)], len(word), None, 0.0)]
    found = []
    while agenda and len(found) < n:
        total, end, link, behind = agenda.pop(0)
        if end == 0:
            pieces = []
            while link:
                piece, link = link
                pieces.append(piece)
            found.append((-total, tuple(pieces)))
            continue
        arcs = [vocab.first_byte + word[end - 1]]
        arcs += [vocab.ids[word[start:end]] for start in range(max(0, end - longest), end)
                 if word[start:end] in vocab.ids]
        for piece in arcs:
            start, score = end - int(vocab.lengths[piece]), behind + vocab.scores[piece]
            agenda.append((-(forward[start] + score), start, (piece, link), score))
        agenda = heapq.nsmallest(n - len(found), agenda, key=lambda entry: entry[:2])
    return found


def _combine(best: float, options: list[tuple[int, list]], n: int) -> list[tuple[float, dict]]:
    """The ``n`` best choices of one segmentation per word: (score, {word: pieces})."""
    choices = [(best, {})]
    for word, found in options:
        choices = heapq.nlargest(n, [
            (score + other - found[0][0], chosen | ({word: pieces} if k else {}))
            for score, chosen in choices for k, (other, pieces) in enumerate(found)],
            key=lambda x: x[0])
    return choices


def segment_texts(vocab: Vocabulary, data: np.ndarray, offsets: np.ndarray, n: int
                  ) -> tuple[list[np.ndarray], list[float], np.ndarray]:
    """The ``n`` best segmentations of each text, best first.

    Returns all piece arrays, their scores, and the n + 1 offsets of the texts in both.
    An empty text has one segmentation without pieces.
    """
    filled = np.flatnonzero(np.diff(offsets))
    data = np.insert(data, offsets[filled], BLANK)      # every text starts a word
    bounds = offsets + np.concatenate([[0], np.cumsum(np.diff(offsets) > 0)])
    begins = data == BLANK
    begins[1:] &= data[:-1] != BLANK
    begins[bounds[filled]] = True
    starts = np.flatnonzero(begins)
    ends = np.append(starts[1:], len(data))[:len(starts)]
    _, at, word = np.unique(RollingHash(data).ranges(starts, ends),
                            return_index=True, return_inverse=True)
    lattice = _Lattice(vocab, data, starts[at], ends[at])
    counts = lattice.counts[word]
    pieces = lattice.pieces[_take(lattice.first[word], counts)]
    piece_at = np.concatenate([[0], np.cumsum(counts)])
    score_at = np.concatenate([[0], np.cumsum(lattice.scores[word])])
    first = np.searchsorted(starts, bounds)
    searched: dict[int, list] = {}

    out, scores, out_at = [], [], [0]
    for a, b in zip(first[:-1], first[1:], strict=True):
        gaps = lattice.gaps[word[a:b]]
        near = np.argpartition(gaps, n - 2)[:n - 1] if 1 < n <= b - a else np.arange((b - a) * (n > 1))
        options = []
        for k in sorted(near[np.isfinite(gaps[near])] + a):
            w = word[k]
            if w not in searched:
                text = data[starts[at[w]]:ends[at[w]]].tobytes()
                searched[w] = _search(vocab, text, lattice.prefix_scores(w, len(text)), n)
            options.append((k, searched[w]))
        for score, chosen in _combine(score_at[b] - score_at[a], options, n):
            parts, done = [], a
            for k, other in sorted(chosen.items()):
                parts += [pieces[piece_at[done]:piece_at[k]], np.array(other, np.int32)]
                done = k + 1
            parts.append(pieces[piece_at[done]:piece_at[b]])
            out.append(np.concatenate(parts))
            scores.append(float(score))
        out_at.append(len(out))
    return out, scores, np.array(out_at)


def restore_text(vocab: Vocabulary, pieces: np.ndarray) -> bytes:
    """The text that ``pieces`` were made from, without the blank that starts it."""
    letters, starts = vocab.letters
    return letters[_take(starts[pieces], vocab.lengths[pieces])].tobytes()[1:]


def encode_pieces(docs: DataFrame, vocab: Vocabulary, n: int = N_BEST) -> DataFrame:
    """The ``n`` best segmentations of every whole text.

    Returns one row per input row: doc_id, segmentations (score and piece ids, best
    first) and restored, whether each of them decodes to the text again.  Fewer than
    ``n`` are returned where fewer exist; a null text counts as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocab)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = shared.value
        for rows in batches:
            for part, data, offsets in text_slices(rows.column(1)):
                found, scores, at = segment_texts(vocab, data, offsets, n)
                text = data.tobytes()
                restored = [all(restore_text(vocab, p) == text[a:b] for p in found[i:j])
                            for a, b, i, j in zip(offsets[:-1], offsets[1:], at[:-1], at[1:],
                                                  strict=True)]
                ids = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum([len(p) for p in found])]), pa.int32()),
                    pa.array(np.concatenate(found), pa.int32()))
                yield pa.RecordBatch.from_arrays([
                    rows.column(0)[part],
                    pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.StructArray.from_arrays(
                        [pa.array(scores, pa.float64()), ids], names=["score", "pieces"])),
                    pa.array(restored)], names=["doc_id", "segmentations", "restored"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(
        encode, f"doc_id {kind}, segmentations array<struct<score double, pieces array<int>>>,"
                " restored boolean")


def decode_pieces(encoded: DataFrame, vocab: Vocabulary, column: str = "pieces") -> DataFrame:
    """Add ``text``, restored from an array column of piece ids; null pieces give null."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocab)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            texts = [None if p is None else restore_text(shared.value, np.array(p, np.int64)).decode()
                     for p in rows.column(column).to_pylist()]
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.string())],
                                             names=[*rows.schema.names, "text"])

    plain = encoded.drop("text")
    return plain.mapInArrow(decode, StructType(
        [*plain.schema.fields, StructField("text", StringType())]))
