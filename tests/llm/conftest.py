"""Small tables made up for the tests, with nulls, repeats, odd bytes and clashing columns."""

from __future__ import annotations

import os
import random

import pytest

_SYLLABLES = "the an er on re he in ed nd ha at en es of or nt ea ti to it é ü".split()


def _prose(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(words))


def small_texts() -> list[tuple]:
    rng = random.Random(3)
    base = [_prose(rng, n) for n in (3, 4, 5, 6, 40, 120, 400, 90)]
    edited = base[5].split(" ")
    edited[50] = "changed"
    texts = [*base, base[5], base[5], " ".join(edited), base[6].upper(), base[4] + "\n" + base[7],
             "All rights reserved here.\n" + base[7], "All rights reserved here.\n" + base[4],
             "All rights reserved here.\n" + _prose(rng, 30), None, None, "", " \t\n\x0b\x0c\r ",
             "ab" * 300, "x " * 500, "one\x00two <|im_end|> ▁ \U0001f600", _prose(rng, 9000),
             "# $ % & | < >\n# $ % & | < >\n\n\nword"]
    rows = [(i, t, rng.choice(["en", None, "de"]), "hot" if i % 3 else None) for i, t in enumerate(texts)]
    return rows + rows[4:7]


@pytest.fixture(scope="session")
def texts() -> list[tuple]:
    """Rows (doc_id, text, lang, source); three rows come twice."""
    return small_texts()


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The rows as a table with extra columns named like the operators' own."""
    rows = [(*r, len(r[1] or ""), "extra", 1, 2.0) for r in texts]
    return spark.createDataFrame(
        rows, "doc_id bigint, text string, lang string, source string, n_chars bigint,"
              " kept string, copy int, score double").repartition(3)


@pytest.fixture(scope="session")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]
