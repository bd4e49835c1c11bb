"""Token ids of whole texts by a SentencePiece model, and texts from token ids.

A very long text is encoded in parts.  Parts begin where a single space is
followed by a word: no piece of the vocabulary runs over such a place, and the
model puts a space before every text it is given, so the ids of the parts in
a row are those of the whole text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from chunkwise.llm.text import whole

MODEL = "piece_bpe_32k.model"
PART = 1 << 16
_WORD_START = re.compile(r"(?<=[A-Za-z]) (?=[A-Za-z])")


def load_model(path: str | None = None) -> bytes:
    """The model file's bytes; without a path, the 32k vocabulary in the folder TOKENIZER_DIR names."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL)).read_bytes()


def parts_of(text: str, size: int = PART) -> list[str]:
    """The text in parts of about ``size`` characters, without the space between two parts."""
    parts, at = [], 0
    while len(text) - at > size and (cut := _WORD_START.search(text, at + size)):
        parts.append(text[at:cut.start()])
        at = cut.end()
    return [*parts, text[at:]]


def encode(docs: DataFrame, model: bytes, text_col: str = "text", part: int = PART) -> DataFrame:
    """Add ``tokens``, the ids of the whole text; null and empty texts have none.

    A column that is already called so is replaced.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c != "tokens"]
    given = docs.select(F.struct(*kept).alias("doc"), whole(F.col(text_col)).alias("text"))

    @F.arrow_udf("array<int>")
    def tokens(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = SentencePieceProcessor(model_proto=model)
        for batch in texts:
            found, ends = [np.empty(0, np.int32)], [0]
            for i in range(len(batch)):  # one text at a time: ids as Python numbers take much memory
                text = batch[i].as_py()
                own = [np.array(ids, np.int32) for ids in processor.encode(parts_of(text, part), num_threads=1)] if text else []
                found += own
                ends.append(ends[-1] + sum(map(len, own)))
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(found)))

    return given.select("doc", tokens("text").alias("tokens")).select("doc.*", "tokens")


def decode(encoded: DataFrame, model: bytes, tokens_col: str = "tokens") -> DataFrame:
    """Add ``decoded``, the text that the ids stand for; null stays null."""

    @F.arrow_udf("string")
    def text(ids: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = SentencePieceProcessor(model_proto=model)
        for batch in ids:
            yield pa.array((processor.decode(x.as_py()) if x.is_valid else None for x in batch), pa.string())

    return encoded.withColumn("decoded", text(tokens_col))
