"""Conversations as prefix trees: shared first turns are tokenised and stored once.

Conversations are sorted by their turns, which is the depth-first order of the tree of
all conversations.  Successive ones are packed into training sequences of a bounded
length, each a prefix tree of its own.  A node is one turn; it carries the range of its
tokens, and the ranges of its ancestors are what it may attend to besides itself.
Position ids count from the start of the conversation, not of the sequence.

A turn reads ``<|im_start|>role``, a line feed, the text, ``<|im_end|>`` and a line feed.
A control string inside a role or text gets a backslash after its ``<``, and so does one
that already has some, which makes the escape reversible.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import shuffle_partitions, stored

MAX_TOKENS = 16_384
MAX_CONVERSATIONS = 1_000
START, STOP = "<|im_start|>", "<|im_end|>"
# The split rule that belongs to the byte-level vocabulary's rank file.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_RANGE = "struct<start:int,end:int>"
SCHEMA = ("tokens array<int>, positions array<int>, loss array<" + _RANGE + ">, "
          "nodes array<struct<start:int,end:int,parent:int,attends:array<" + _RANGE + ">>>, "
          "leaves array<struct<conv_id:bigint,node:int>>")
DIGEST_SCHEMA = ("conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint,"
                 " loss_sha256 string, formatted_chars bigint")


def escape(text: str) -> str:
    """Mark control strings in ``text`` as ordinary text."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _escape_role(role: str) -> str:
    return escape(role.replace("%", "%25").replace("\n", "%0A"))


def _unescape_role(role: str) -> str:
    return unescape(role).replace("%0A", "\n").replace("%25", "%")


class ChatTokenizer:
    """Byte-level tokens plus one id each for the two control strings."""

    def __init__(self, ranks: bytes) -> None:
        from tiktoken import Encoding

        pairs = {base64.b64decode(token): int(rank)
                 for token, rank in map(bytes.split, ranks.splitlines())}
        self.start, self.stop = len(pairs), len(pairs) + 1
        self._plain = Encoding("chat", pat_str=SPLIT, mergeable_ranks=pairs, special_tokens={})

    def encode(self, text: str) -> list[int]:
        return self._plain.encode_ordinary(text)

    def decode(self, tokens: list[int]) -> str:
        """Formatted text of ``tokens``, control strings included."""
        names = {self.start: START.encode(), self.stop: STOP.encode()}
        return b"".join(names.get(t) or self._plain.decode_single_token_bytes(t)
                        for t in tokens).decode()


@lru_cache(maxsize=1)
def _tokenizer(ranks: bytes) -> ChatTokenizer:
    return ChatTokenizer(ranks)


class _Pack:
    """One training sequence while it is filled."""

    def __init__(self, tokenizer: ChatTokenizer) -> None:
        self.tokenizer = tokenizer
        self.tokens: list[int] = []
        self.positions: list[int] = []
        self.loss: list[tuple] = []
        self.nodes: list[tuple] = []
        self.leaves: list[tuple] = []
        self.path: list[tuple[tuple, int]] = []     # turn and node, from the root

    def add(self, conv_id: int, turns: list[tuple]) -> None:
        shared = sum(1 for _ in takewhile(lambda x: x[0][0] == x[1], zip(self.path, turns)))
        del self.path[shared:]
        for turn in turns[shared:]:
            parent = self.path[-1][1] if self.path else -1
            attends = []
            if parent >= 0:
                start, end, _, above = self.nodes[parent]
                # Adjacent ranges are joined, so a first child adds nothing to its parent's.
                attends = ([*above[:-1], (above[-1][0], end)] if above and above[-1][1] == start
                           else [*above, (start, end)])
            role, text = turn
            start = len(self.tokens)
            at = self.positions[self.nodes[parent][1] - 1] + 1 if parent >= 0 else 0
            self.tokens += [self.tokenizer.start, *self.tokenizer.encode(_escape_role(role) + "\n")]
            said = len(self.tokens)
            self.tokens += self.tokenizer.encode(escape(text))
            if role == "assistant":
                self.loss.append((said, len(self.tokens)))
            self.tokens += [self.tokenizer.stop, *self.tokenizer.encode("\n")]
            self.positions += range(at, at + len(self.tokens) - start)
            self.path.append((turn, len(self.nodes)))
            self.nodes.append((start, len(self.tokens), parent, attends))
        self.leaves.append((conv_id, self.path[-1][1] if self.path else -1))

    def full(self) -> bool:
        return len(self.tokens) >= MAX_TOKENS or len(self.leaves) >= MAX_CONVERSATIONS

    def row(self) -> dict:
        def span(r: tuple) -> dict:
            return {"start": r[0], "end": r[1]}

        return {"tokens": self.tokens, "positions": self.positions,
                "loss": [span(r) for r in self.loss],
                "nodes": [span(x) | {"parent": x[2], "attends": [span(r) for r in x[3]]}
                          for x in self.nodes],
                "leaves": [{"conv_id": c, "node": x} for c, x in self.leaves]}


def _arrow_schema(like: DataFrame) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(like.schema)


def build_chat_trees(turns: DataFrame, ranks_file: str) -> DataFrame:
    """Pack conversations (conv_id, turn, role, text) into prefix-tree sequences.

    Returns one row per sequence: tokens, positions, loss (token ranges of assistant
    texts), nodes (token range, parent and attended ranges) and leaves (the last node of
    every conversation).  Null roles and texts count as empty; rows that repeat a turn
    number stay separate turns, ordered by role and text.  A conversation longer than
    ``MAX_TOKENS`` is kept whole.  A prefix shared by more conversations than fit into a
    sequence is repeated once per sequence.
    """
    spark = turns.sparkSession
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("turns"))
    ordered = (whole.withColumn("path", F.transform("turns", lambda t: F.xxhash64(
                   t["role"], t["text"])))
               .repartitionByRange(shuffle_partitions(spark), "path", "conv_id")
               .sortWithinPartitions("path", "conv_id").drop("path"))
    with open(ranks_file, "rb") as f:
        ranks = spark.sparkContext.broadcast(f.read())
    schema = _arrow_schema(spark.createDataFrame([], SCHEMA))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(ranks.value)
        current = _Pack(tokenizer)
        for rows in batches:
            for conv_id, turns in zip(rows.column(0).to_pylist(), rows.column(1), strict=True):
                current.add(conv_id, [(t["role"], t["text"]) for t in turns.as_py()])
                if current.full():
                    yield pa.RecordBatch.from_pylist([current.row()], schema)
                    current = _Pack(tokenizer)
        if current.leaves:
            yield pa.RecordBatch.from_pylist([current.row()], schema)

    return ordered.mapInArrow(pack, SCHEMA)


def read_conversations(trees: DataFrame, ranks_file: str) -> DataFrame:
    """Read every conversation back from its sequence and digest it.

    Returns conv_id, n_turns, turns_sha256 (role, line feed, text and line feed of each
    turn), loss_chars and loss_sha256 (the text under the loss ranges) and
    formatted_chars (code points of the formatted conversation).
    """
    with open(ranks_file, "rb") as f:
        ranks = trees.sparkSession.sparkContext.broadcast(f.read())

    def digest(tokenizer: ChatTokenizer, row: dict) -> Iterator[dict]:
        tokens, nodes = row["tokens"], row["nodes"]
        formatted = [tokenizer.decode(tokens[x["start"]:x["end"]]) for x in nodes]
        begins = np.array([x["start"] for x in nodes])
        learnt: dict[int, str] = {}
        for r in row["loss"]:
            node = int(np.searchsorted(begins, r["start"], side="right")) - 1
            learnt[node] = unescape(tokenizer.decode(tokens[r["start"]:r["end"]]))
        for leaf in row["leaves"]:
            path, node = [], leaf["node"]
            while node >= 0:
                path.append(node)
                node = nodes[node]["parent"]
            turns, loss, length = sha256(), "", 0
            for node in reversed(path):
                role, text = formatted[node][len(START):-len(STOP) - 1].split("\n", 1)
                turns.update(f"{_unescape_role(role)}\n{unescape(text)}\n".encode())
                loss += learnt.get(node, "")
                length += len(formatted[node])
            yield {"conv_id": leaf["conv_id"], "n_turns": len(path),
                   "turns_sha256": turns.hexdigest(), "loss_chars": len(loss),
                   "loss_sha256": sha256(loss.encode()).hexdigest(), "formatted_chars": length}

    schema = _arrow_schema(trees.sparkSession.createDataFrame([], DIGEST_SCHEMA))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(ranks.value)
        for rows in batches:
            for i in range(len(rows)):
                yield pa.RecordBatch.from_pylist(
                    list(digest(tokenizer, rows.slice(i, 1).to_pylist()[0])), schema)

    return trees.mapInArrow(read, DIGEST_SCHEMA)


def chat_digests(turns: DataFrame, ranks_file: str) -> DataFrame:
    """Format all conversations, store the sequences and read each conversation back."""
    return read_conversations(stored(build_chat_trees(turns, ranks_file), "chat-trees"), ranks_file)
