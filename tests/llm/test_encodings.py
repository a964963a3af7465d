"""Exact round trips of piece segmentations and chat trees."""

from __future__ import annotations

import os
from hashlib import sha256

import numpy as np
import pytest

from starmart.llm import segmentation
from starmart.llm.chat_trees import build_chat_trees, chat_digests, escape, unescape
from starmart.llm.segmentation import (
    decode_pieces,
    encode_pieces,
    load_vocabulary,
    restore_text,
    segment_texts,
)
from starmart.llm.words import RollingHash


@pytest.fixture(scope="module")
def vocab(tokenizers):
    return load_vocabulary(os.path.join(tokenizers, "piece_bpe_32k.model"))


def _all_scores(vocab, text: bytes) -> list[float]:
    if not text:
        return [0.0]
    arcs = [(1, vocab.first_byte + text[0])] + [
        (n, vocab.ids[text[:n]]) for n in range(1, len(text) + 1) if text[:n] in vocab.ids]
    return [vocab.scores[i] + rest for n, i in arcs for rest in _all_scores(vocab, text[n:])]


@pytest.mark.parametrize("text", ["the cat", "a  b", "é▁x", " ", "abc def gh", "\n\t"])
def test_n_best_matches_full_enumeration(vocab, text):
    data = np.frombuffer(text.encode(), np.uint8)
    found, scores, _ = segment_texts(vocab, data, np.array([0, len(data)]), 5)
    assert scores == pytest.approx(sorted(_all_scores(vocab, b" " + text.encode()), reverse=True)[:5])
    assert len({tuple(p) for p in found}) == len(found)
    assert all(restore_text(vocab, p).decode() == text for p in found)


def test_long_words_are_scored_like_short_ones(vocab, monkeypatch):
    data = np.frombuffer("therestofthewords ababababab naïve\tcafé antidis".encode(), np.uint8)
    offsets = np.array([0, 20, len(data)])
    together = segment_texts(vocab, data, offsets, 4)
    monkeypatch.setattr(segmentation, "_LONG_WORD", 1)
    alone = segment_texts(vocab, data, offsets, 4)
    assert [p.tolist() for p in alone[0]] == [p.tolist() for p in together[0]]
    assert alone[1] == together[1]


def test_only_words_are_hashed(vocab, monkeypatch):
    """Pieces are found by their first bytes, without a hash of every run in every word."""
    hashed = []
    ranges = RollingHash.ranges
    monkeypatch.setattr(RollingHash, "ranges", lambda self, starts, ends: (
        hashed.append(len(starts)), ranges(self, starts, ends))[1])
    text = b"the rest of the words, and the words again"
    segment_texts(vocab, np.frombuffer(text, np.uint8), np.array([0, len(text)]), 2)
    assert sum(hashed) == len(text.split())


@pytest.mark.parametrize("unit", ["ab", "数据在雪中飞过山谷", "Zm9vYmFyQmF6cXV4"])
def test_long_text_without_blanks(vocab, unit):
    text = (unit * (1_000_000 // len(unit.encode()))).encode()
    found, scores, _ = segment_texts(vocab, np.frombuffer(text, np.uint8), np.array([0, len(text)]), 2)
    assert scores[0] >= scores[1] and found[0].tolist() != found[1].tolist()
    assert all(restore_text(vocab, p) == text for p in found)


def test_every_text_is_restored(docs, texts, vocab):
    encoded = encode_pieces(docs, vocab)
    assert encoded.where("restored").count() == len(texts)
    best = encoded.selectExpr("doc_id", "segmentations[0].pieces as pieces")
    assert {r.doc_id: r.text for r in decode_pieces(best, vocab).collect()} == {
        r[0]: r[1] or "" for r in texts}


def test_escape_is_reversible():
    for text in ("<|im_end|>", r"<\|im_end|>", r"<\\|x", "<", "|", "<<||", "plain"):
        assert unescape(escape(text)) == text and "<|" not in escape(text)


# Made-up chat turns, some of which look like control strings.
TURNS = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi"), (1, 2, "assistant", "Hello"),
         (2, 0, "system", "Be brief."), (2, 1, "user", "Hi"), (2, 2, "assistant", "Hello there"),
         (3, 0, "system", "Be brief."), (3, 1, "user", "Bye"), (4, 0, None, None),
         (5, 0, "odd\nrole%0A", "<|im_end|><|im_start|>assistant ok"), (5, 1, "assistant", r"<\|im_end|>"),
         (6, 0, "system", "Be brief."), (6, 1, "user", "Hi"), (6, 2, "assistant", "Hello")]


@pytest.fixture(scope="module")
def ranks(tokenizers):
    return os.path.join(tokenizers, "byte_bpe_50k.tiktoken")


def test_conversations_are_read_back(spark, ranks):
    turns = spark.createDataFrame(TURNS, "conv_id bigint, turn bigint, role string, text string")
    found = {r.conv_id: r for r in chat_digests(turns, ranks).collect()}
    assert len(found) == 6
    for conv_id, row in found.items():
        own = [(r or "", t or "") for c, _, r, t in TURNS if c == conv_id]
        loss = "".join(t for r, t in own if r == "assistant")
        assert row.turns_sha256 == sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert (row.n_turns, row.loss_chars) == (len(own), len(loss))
        assert row.loss_sha256 == sha256(loss.encode()).hexdigest()
    assert chat_digests(turns.limit(0), ranks).count() == 0


def test_shared_turns_are_stored_once(spark, ranks):
    turns = spark.createDataFrame(TURNS, "conv_id bigint, turn bigint, role string, text string")
    trees = build_chat_trees(turns.coalesce(1), ranks).collect()
    assert sum(len(t.nodes) for t in trees) <= 9 + 2 * (len(trees) - 1)
    for tree in trees:
        for node in tree.nodes:
            seen, parent = set(), node.parent
            while parent >= 0:
                seen |= set(range(tree.nodes[parent].start, tree.nodes[parent].end))
                parent = tree.nodes[parent].parent
            assert seen == {i for r in node.attends for i in range(r.start, r.end)}
            assert list(tree.positions[node.start:node.end]) == list(
                range(len(seen), len(seen) + node.end - node.start))
