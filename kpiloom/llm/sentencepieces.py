"""SentencePiece encoding and decoding, with giant documents encoded in parallel.

A long text is cut into chunks. What happens at a cut is unknown while a chunk
is encoded on its own: the piece that crosses it may reach some characters
into the next chunk. Each chunk therefore yields a transfer matrix. An entry
stands for one reach on entering and one on leaving, and holds the pieces in
between. Matrices combine in the max-plus sense, where joining two entries
scores 0 if their pieces may stand side by side and minus infinity if not, and
the one finite path gives the pieces of every chunk.

The score is not a sum of piece scores because byte-pair models merge greedily:
their encoding is not the best-scoring path, but the only one in which every
two neighbouring pieces are what the model makes of their joint text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyarrow import compute
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StructField, StructType
from sentencepiece import sentencepiece_model_pb2

SPACE_MARK = "▁"
CHUNK_CHARS = 32_768
PHRASE_CHARS = 300
BATCH_ROWS = 500  # how many texts' ids a task hands over at once


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def read_model(spark: SparkSession, path: str | None = None) -> bytes:
    """The model file's bytes, to be sent to the tasks; ``path`` may be on any storage Spark reads."""
    path = path or default_model()
    path = f"file://{path}" if path.startswith("/") else path
    return bytes(spark.read.format("binaryFile").load(path).first()["content"])


class Codec:
    """Encodes and decodes with a byte-pair SentencePiece model."""

    def __init__(self, model: bytes):
        spec = sentencepiece_model_pb2.ModelProto()
        spec.ParseFromString(model)
        if spec.trainer_spec.model_type != spec.trainer_spec.BPE or not spec.trainer_spec.byte_fallback:
            raise ValueError("a byte-pair model with byte fallback is needed")
        self.prefix = " " if spec.normalizer_spec.add_dummy_prefix else ""
        spec.normalizer_spec.add_dummy_prefix = False
        self.encoder = sentencepiece.SentencePieceProcessor(model_proto=spec.SerializeToString())
        self.texts = [p.piece.replace(SPACE_MARK, " ") for p in spec.pieces]
        self.plain = [p.type == p.NORMAL for p in spec.pieces]
        self.known = {t for t, plain in zip(self.texts, self.plain) if plain}
        self.longest = max(map(len, self.known))
        if any(" " in text.lstrip(" ") for text in self.known):
            raise ValueError("pieces must not span several words")
        self.mark = np.array([self.encoder.piece_to_id(f"<0x{b:02X}>") for b in SPACE_MARK.encode()])
        self.bytes = [
            text.encode() if p.type == p.NORMAL else bytes([int(p.piece[3:5], 16)]) if p.type == p.BYTE else b""
            for text, p in zip(self.texts, spec.pieces)
        ]
        self.fit = lru_cache(maxsize=100_000)(self._fit)

    def pieces(self, text: str) -> np.ndarray:
        """Ids of a stretch of text; a literal space mark becomes its bytes, so that decoding returns it."""
        parts = []
        for stretch in text.split(SPACE_MARK):
            if parts:
                parts.append(self.mark)
            parts += [self.encoder.encode(part, out_type="numpy", num_threads=1) for part in self.phrases(stretch)]
        return np.concatenate(parts).astype(np.int32)

    @staticmethod
    def phrases(text: str) -> Iterator[str]:
        """The text in parts of some hundred characters, cut where a word begins; short parts merge faster."""
        start = 0
        while len(text) - start > 2 * PHRASE_CHARS:
            cut = text.find(" ", start + PHRASE_CHARS)
            while cut > 0 and text[cut - 1] == " ":
                cut = text.find(" ", cut + 1)
            if cut < 0:
                break
            yield text[start:cut]
            start = cut
        yield text[start:]

    def text(self, ids: list[int]) -> str:
        """The text that pieces stand for."""
        return b"".join([self.bytes[i] for i in ids]).decode("utf-8", "replace").removeprefix(self.prefix)

    def _fit(self, a: int, b: int) -> bool:
        """Whether two pieces may stand side by side; bytes of unknown characters never merge."""
        if not (self.plain[a] and self.plain[b]):
            return True
        return self.encoder.encode(self.texts[a] + self.texts[b]) == [a, b]

    def reaches(self, text: str, cut: int) -> list[int]:
        """How many characters past a cut the piece that crosses it may end; 0 if it ends there."""
        spans = range(1, self.longest)
        return [0] + [
            n for n in spans
            if cut + n <= len(text)
            and any(text[cut - back : cut + n] in self.known for back in range(1, self.longest - n + 1) if back <= cut)
        ]

    def cuts(self, text: str, chunk_chars: int) -> list[int]:
        """Chunk ends: before the last word of a chunk, or anywhere in a run without spaces."""
        ends, start = [], 0
        while len(text) - start > chunk_chars + self.longest:
            word = text.rfind(" ", start + chunk_chars // 2, start + chunk_chars)
            start = word if word > 0 else start + chunk_chars
            ends.append(start)
        return [*ends, len(text)]

    def transfer(self, text: str, enter: list[int], leave: list[int], cut: int) -> list[dict]:
        """The matrix of the chunk that ends at ``cut`` of ``text``, which runs on past it.

        In a run of one character most entries hold the same stretch, which is encoded once.
        """
        entries, encoded = [], {}
        for i in enter:
            for o in leave:
                stretch = text[i : cut + o]
                if stretch not in encoded:
                    encoded[stretch] = self.pieces(stretch)
                ids = encoded[stretch]
                if not len(ids) or (o and len(self.texts[ids[-1]]) <= o):
                    continue
                entries.append({"enter": i, "leave": o, "ids": ids})
        return entries

    def combine(self, matrices: list[list[dict]]) -> np.ndarray:
        """The ids of the one path through the matrices of consecutive chunks."""
        while len(matrices) > 1:
            pairs = zip(matrices[::2], matrices[1::2])
            joined = [
                [
                    {"enter": a["enter"], "leave": b["leave"], "ids": np.concatenate([a["ids"], b["ids"]])}
                    for a in left for b in right
                    if a["leave"] == b["enter"] and self.fit(int(a["ids"][-1]), int(b["ids"][0]))
                ]
                for left, right in pairs
            ]
            matrices = joined + matrices[len(joined) * 2 :]
        return matrices[0][0]["ids"]


@lru_cache(maxsize=2)
def codec(model: bytes) -> Codec:
    return Codec(model)


def encode(docs: DataFrame, model: bytes, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """``row`` (all columns of ``docs``), ``ids``, the piece ids of ``text``, and ``restored``.

    ``restored`` says whether decoding the ids gives the text back.

    Ids are those of the SentencePiece library, but for a literal U+2581, which
    it would turn into a space. Null texts have null ids, empty ones none.
    Texts over ``chunk_chars`` characters are spread over tasks by chunks.
    """

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        c = codec(model)
        for batch in batches:
            for start in range(0, len(batch), BATCH_ROWS):
                rows = batch.column("row").slice(start, BATCH_ROWS)
                texts = compute.struct_field(rows, "text").to_pylist()
                ids = [None if t is None else c.pieces(c.prefix + t if t else "") for t in texts]
                restored = [i is None or c.text(i.tolist()) == t for i, t in zip(ids, texts)]
                yield pa.RecordBatch.from_arrays(
                    [rows, pa.array(ids, pa.list_(pa.int32())), pa.array(restored)], ["row", "ids", "restored"]
                )

    @F.pandas_udf("array<struct<text:string,cut:int,enter:array<int>,leave:array<int>>>")
    def chunks(texts: pd.Series) -> pd.Series:
        c, result = codec(model), []
        for text in texts:
            text, parts, start, enter = c.prefix + text, [], 0, [0]
            for end in c.cuts(text, chunk_chars):
                leave = c.reaches(text, end) if end < len(text) else [0]
                parts.append(
                    {"text": text[start : end + leave[-1]], "cut": end - start, "enter": enter, "leave": leave}
                )
                start, enter = end, leave
            result.append(parts)
        return pd.Series(result, dtype=object)

    @F.pandas_udf("array<struct<enter:int,leave:int,ids:array<int>>>")
    def matrix(parts: pd.DataFrame) -> pd.Series:
        c = codec(model)
        return pd.Series([c.transfer(p.text, list(p.enter), list(p.leave), p.cut) for p in parts.itertuples()], dtype=object)

    @F.pandas_udf("ids array<int>, restored boolean")
    def path(documents: pd.Series, texts: pd.Series) -> pd.DataFrame:
        c = codec(model)
        ids = [c.combine([list(m["entries"]) for m in d]) for d in documents]
        restored = [c.text(i.tolist()) == t for i, t in zip(ids, texts)]
        return pd.DataFrame({"ids": pd.Series(ids, dtype=object), "restored": restored})

    long = F.coalesce(F.length("text") > chunk_chars, F.lit(False))
    row = F.struct("*").alias("row")
    short = docs.where(~long).select(row)
    added = [StructField("ids", ArrayType(IntegerType())), StructField("restored", BooleanType())]
    short = short.mapInArrow(whole, StructType([*short.schema, *added]))
    giant = docs.where(long).select(F.monotonically_increasing_id().alias("key"), row)
    parts = (
        giant.select("key", F.posexplode(chunks("row.text")).alias("number", "part"))
        .repartition("key", "number")
        .select("key", F.struct("number", matrix("part").alias("entries")).alias("chunk"))
    )
    encoded = parts.groupBy("key").agg(F.array_sort(F.collect_list("chunk")).alias("chunks"))
    joined = giant.join(encoded, "key").select("row", path("chunks", "row.text").alias("e"))
    return short.unionByName(joined.select("row", "e.*"))


def decode(ids: str, model: bytes) -> Column:
    """The text for a column of piece ids; null for null."""

    @F.pandas_udf("string")
    def text(rows: pd.Series) -> pd.Series:
        c = codec(model)
        return pd.Series([None if r is None else c.text(r.tolist()) for r in rows], dtype=object)

    return text(ids)
