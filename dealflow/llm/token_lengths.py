"""Token counts of whole texts, without keeping any token.

Texts are cut at ASCII white space, where the tokenizers used here never join
tokens.  Each distinct piece is encoded once per worker, in batches of even
bytes; a text's count is the sum over its pieces, so a very long text costs no
more memory than its list of pieces.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

from dealflow.llm.word_arrays import even_slices


class PieceCounter:
    """Counts tokens per piece with the tokenizer in ``path`` and remembers up to ``most`` pieces."""

    def __init__(self, path: str, most: int = 1_000_000, batch_bytes: int = 100_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[bytes, int] = {}
        self.most, self.batch_bytes = most, batch_bytes

    def learn(self, pieces: list[bytes]) -> None:
        """Encode pieces not met before, about ``batch_bytes`` at a time."""
        batch, size = [], 0
        for piece in pieces:
            batch.append(piece)
            size += len(piece)
            if size >= self.batch_bytes:
                self._encode(batch)
                batch, size = [], 0
        self._encode(batch)

    def _encode(self, batch: list[bytes]) -> None:
        found = self.tokenizer.encode_batch_fast([p.decode() for p in batch], add_special_tokens=False)
        self.known.update(zip(batch, map(len, found)))

    def count(self, texts: list[bytes | None]) -> list[int]:
        """Tokens of each text (0 for null)."""
        # Case is folded by the tokenizer itself, but a special token's own spelling must stay.  Pieces beyond
        # ASCII stay too: a capital and its accent may be composed only after folding, which changes the count.
        cut = [[] if not t else t.split() if b"<|" in t else t.lower().split() if t.isascii() else
               [p.lower() if p.isascii() else p for p in t.split()] for t in texts]
        new = {p for pieces in cut for p in pieces if p not in self.known}
        if len(self.known) + len(new) > self.most:
            self.known.clear()
            new = {p for pieces in cut for p in pieces}
        self.learn(list(new))
        return [sum(map(self.known.__getitem__, pieces)) for pieces in cut]


@lru_cache
def counter(path: str) -> PieceCounter:
    """One counter per worker process and tokenizer file."""
    return PieceCounter(path)


def token_lengths(df: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, UTF-8 bytes and tokens of every text, by a lower-casing word tokenizer file.

    Null and empty texts have 0 of both.  Other columns are not read.  Rows
    with equal ids are counted one by one.
    """
    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(tokenizer).count
        for batch in batches:
            for part in even_slices(batch, "text"):
                texts = part.column("text").cast(pa.binary()).to_pylist()
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array([len(t or b"") for t in texts], pa.int64()),
                     pa.array(count(texts), pa.int64())], ["id", "n_bytes", "n_tokens"])

    rows = df.select(df[id_col].alias("id"), df[text_col].alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(lengths, f"id {kind}, n_bytes long, n_tokens long").withColumnRenamed("id", id_col)
