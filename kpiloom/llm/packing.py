"""Packing token ids into rows of one length for training.

Each task tokenises its documents, cuts those longer than a row and places the
segments best-fit-decreasing: the longest first, each into the open row with the
least room that still holds it, which a segment tree over room sizes finds.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession

# How the byte-level vocabulary splits a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = 50256

# Runs of white space so long that the pattern would run out of stack on them.
LONG_BLANK = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")

SCHEMA = (
    "doc_ids array<bigint>, doc_offsets array<int>, cu_seqlens array<int>, n_tokens int, ids binary, position_ids binary"
)


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def read_ranks(spark: SparkSession, path: str | None = None) -> bytes:
    """The rank file's bytes, to be sent to the tasks; ``path`` may be on any storage Spark reads."""
    path = path or default_ranks()
    path = f"file://{path}" if path.startswith("/") else path
    return bytes(spark.read.format("binaryFile").load(path).first()["content"])


@lru_cache(maxsize=2)
def tokenizer(ranks: bytes) -> tiktoken.Encoding:
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={})


def token_ids(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """The ids of a text. Of a long run of white space all but the last character is one piece, as the pattern has it."""
    parts, start = [], 0
    for run in LONG_BLANK.finditer(text):
        end = run.end() - (run.end() < len(text))
        parts.append(encoding.encode_to_numpy(text[start : run.start()], disallowed_special=()))
        parts.append(np.array(encoding._encode_single_piece(text[run.start() : end])))
        start = end
    return np.concatenate([*parts, encoding.encode_to_numpy(text[start:], disallowed_special=())])


class RoomTree:
    """Open rows by the room left in them; finds the least room of at least a given size."""

    def __init__(self, largest: int):
        self.leaves = 1 << largest.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(self.leaves)]

    def _add(self, room: int, n: int) -> None:
        node = self.leaves + room
        while node:
            self.count[node] += n
            node //= 2

    def put(self, room: int, row: int) -> None:
        self.rows[room].append(row)
        self._add(room, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Removes and returns (room, row), or None if no open row has the room."""
        node = self.leaves + size
        if not self.count[node]:
            while node > 1 and (node % 2 or not self.count[node + 1]):
                node //= 2
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._add(room, -1)
        return room, self.rows[room].pop()


def best_fit_decreasing(sizes: list[int], row_tokens: int) -> list[list[int]]:
    """Which segments share a row; no segment may be longer than a row."""
    tree, rows = RoomTree(row_tokens), []
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        found = tree.take(sizes[i])
        if found is None:
            rows.append([])
            found = row_tokens, len(rows) - 1
        room, row = found
        rows[row].append(i)
        if room > sizes[i]:
            tree.put(room - sizes[i], row)
    return rows


def packed(segments: list[tuple[int | None, int, np.ndarray]], row_tokens: int) -> pd.DataFrame:
    """One record per row from segments of (doc_id, offset in the document, ids)."""
    records = []
    for members in best_fit_decreasing([len(s[2]) for s in segments], row_tokens):
        row = np.full(row_tokens, END_OF_TEXT, "<u2")
        positions = np.zeros(row_tokens, "<u2")
        ends = [0]
        for i in members:
            start, ids = ends[-1], segments[i][2]
            row[start : start + len(ids)] = ids
            positions[start : start + len(ids)] = np.arange(len(ids))
            ends.append(start + len(ids))
        records.append(
            ([segments[i][0] for i in members], [segments[i][1] for i in members], ends, ends[-1], row.tobytes(), positions.tobytes())
        )
    return pd.DataFrame(records, columns=[c.split()[0] for c in SCHEMA.split(", ")])


def pack(docs: DataFrame, ranks: bytes, row_tokens: int = 2048, group_tokens: int = 4_000_000) -> DataFrame:
    """Token rows of ``row_tokens`` ids from the texts of ``docs``.

    Every document ends with the end-of-text id; null and empty texts are that
    id alone. Returns per row the ``doc_ids`` of its segments, their offsets in
    the document's ids, ``cu_seqlens`` (where segments begin, then the end of
    the last), ``n_tokens`` without padding, and two little-endian 16-bit
    vectors: ``ids``, padded with the end-of-text id, and ``position_ids``,
    which restart at 0 with every segment. No token is lost or repeated.

    A task packs whenever it holds ``group_tokens`` tokens, which bounds its
    memory; each time at most about one row's worth of room stays unused.
    """
    if not 0 < row_tokens <= 1 << 16:
        raise ValueError("row_tokens must be between 1 and 65536")

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = tokenizer(ranks)
        segments, held = [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype(object), batch["text"]):
                ids = np.append(token_ids(encoding, text or "").astype("<u2"), np.uint16(END_OF_TEXT))
                doc_id = None if pd.isna(doc_id) else int(doc_id)
                segments += [(doc_id, at, ids[at : at + row_tokens]) for at in range(0, len(ids), row_tokens)]
                held += len(ids)
                if held >= group_tokens:
                    yield packed(segments, row_tokens)
                    segments, held = [], 0
        if segments:
            yield packed(segments, row_tokens)

    return docs.select("doc_id", "text").mapInPandas(rows, SCHEMA)
