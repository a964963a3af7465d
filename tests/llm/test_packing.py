"""Packed sequences keep every limit and lose no token."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from starmart.llm.packing import END_ID, Limits, pack_documents, pack_examples, with_checksums
from starmart.llm.token_ids import WordTokenizer


@pytest.fixture(scope="module")
def definition(tokenizers):
    with open(os.path.join(tokenizers, "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def check_sequences(pieces, limits: Limits, loss_of) -> None:
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append(p)
    for held in sequences.values():
        held.sort(key=lambda p: p.offset)
        ends = np.cumsum([0, *(len(p.ids) for p in held)])
        assert [p.offset for p in held] == ends[:-1].tolist()
        assert ends[-1] == limits.tokens or ends[-1].bit_count() == 1
        assert ends[-1] <= limits.tokens and len(held) <= limits.segments
        assert sum(loss_of(p) for p in held) <= limits.loss_tokens


@pytest.mark.parametrize("limits", [Limits(), Limits(64, 5, 64), Limits(100, 1, 100)])
def test_documents_are_packed_whole(docs, texts, definition, limits):
    pieces = pack_documents(docs, definition, limits).collect()
    check_sequences(pieces, limits, lambda p: len(p.ids))
    plain = Tokenizer.from_str(definition)
    expected = sorted((r[0], [*plain.encode(r[1] or "", add_special_tokens=False).ids, END_ID]) for r in texts)
    by_doc = defaultdict(list)
    for p in sorted(pieces, key=lambda p: p.start):
        by_doc[p.doc_id].append(p)
    copies = defaultdict(int)
    for doc_id, ids in expected:
        copies[doc_id] += 1
    for doc_id, ids in expected:
        assert {p.doc_tokens for p in by_doc[doc_id]} == {len(ids)}
        held = [i for p in by_doc[doc_id] for i in range(p.start, p.start + len(p.ids))]
        assert sorted(held) == sorted(list(range(len(ids))) * copies[doc_id])
        assert all(p.ids == ids[p.start:p.start + len(p.ids)] for p in by_doc[doc_id])


def test_limits_on_loss_hold_for_instruction_data(spark):
    """Made-up prompts and answers: prompts bear no loss, some examples have no answer."""
    rng = random.Random(2)
    rows = []
    for n in range(700):
        prompt, answer = rng.randint(0, 120), rng.choice([0, 3, 30, 300])
        rows.append((n, list(range(prompt + answer)), [False] * prompt + [True] * answer, "x"))
    rows += [(700, None, None, "x"), (701, [], [], "x"), (702, [5, None, 7], [None, True], "x")]
    table = spark.createDataFrame(rows, "doc_id bigint, ids array<int>, loss array<boolean>, start string")
    limits = Limits(tokens=256, segments=8, loss_tokens=100)
    pieces = pack_examples(table.repartition(2), limits).collect()
    masks = {r[0]: r[2] for r in rows}
    check_sequences(pieces, limits, lambda p: sum(
        x or False for x in masks[p.doc_id][p.start:p.start + len(p.ids)]))
    found = defaultdict(list)
    for p in sorted(pieces, key=lambda p: p.start):
        found[p.doc_id] += p.ids
    assert found == {r[0]: [x or 0 for x in r[1]] for r in rows if r[1]}


def test_long_texts_and_odd_words_get_the_tokenizer_s_ids(definition):
    """Made-up words around the separator, special tokens and white space beyond ASCII."""
    text = "it's a\x1fb \x1f <|endoftext|>x  é　z. ÀÉ\n\x85 12,5 " * 50
    words = WordTokenizer(definition)
    expected = Tokenizer.from_str(definition).encode(text, add_special_tokens=False).ids
    assert words.encode(pa.array([text]))[0].tolist() == expected
    assert words.encode_long(text, 100).tolist() == expected


def test_known_words_before_punctuation_are_not_tokenized_again(definition, monkeypatch):
    words = WordTokenizer(definition)
    words.encode(pa.array(["Some plain words . ,"]))
    expected = Tokenizer.from_str(definition).encode("words, plain. Some", add_special_tokens=False).ids
    given = []
    monkeypatch.setattr(words, "_ids", lambda texts: given.extend(texts) or [])
    assert words.encode(pa.array(["words, plain. Some"]))[0].tolist() == expected
    assert not given


def test_checksums_cover_the_ids(docs, definition):
    pieces = pack_documents(docs, definition)
    found = {(r.sequence_id, r.offset): (r.length, r.ids_crc32) for r in with_checksums(pieces).collect()}
    assert found == {(r.sequence_id, r.offset): (len(r.ids), zlib.crc32(np.array(r.ids, "<u4").tobytes()))
                     for r in pieces.collect()}


def test_no_documents(docs, definition):
    assert pack_documents(docs.where("false"), definition).count() == 0
