"""BPE encoding with content-defined chunk reuse, and decoding.

Texts are cut where a rolling hash says so, so passages that documents share fall into equal chunks
wherever they stand. A worker encodes a chunk once and reuses its ids. Each join of two chunks is then
encoded again across the cut, in a window that grows until its ids agree at both ends with those already
there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from waferline.llm.batches import slices, texts
from waferline.llm.gear import cut_points
from waferline.llm.tokens import WordIds, tokenizer_path, word_ids

#: Mean words of a chunk, bytes its cuts depend on, chunks a worker remembers.
CHUNK_WORDS, WINDOW, MEMO_CHUNKS = 256, 32, 20_000


def _repaired(words: WordIds, left: bytes, right: bytes, made: bytes, more: bytes) -> tuple[bytes, bytes] | None:
    """The ids ``made`` and ``more`` of two neighbouring chunks after encoding across their join.

    None if no window within the two chunks agrees with them at its ends.
    """
    n = 2
    while True:
        before, after = left.rsplit(None, n), right.split(None, n)
        tail = left[len(before[0]):] if len(before) > n else left
        head = right[:len(right) - len(after[n])] if len(after) > n else right
        window = words.encode((tail + head).decode())
        old_tail, old_head = words.of(tail), words.of(head)
        first, last = words.of(b" ".join(tail.split()[:n // 2])), words.of(b" ".join(head.split()[-(n // 2):]))
        if made.endswith(old_tail) and window.startswith(first) and window.endswith(last):
            return made[:len(made) - len(old_tail)], window + more[len(old_head):]
        if tail == left and head == right:
            return None
        n *= 2


def encode_text(text: bytes, words: WordIds, chunks: dict[bytes, bytes]) -> bytes:
    """Ids of a whole text, packed as unsigned 32-bit numbers; ``chunks`` are those known so far."""
    ids, start, before = [], 0, b""
    for end in cut_points(text, CHUNK_WORDS, WINDOW):
        chunk = text[start:end]
        made = chunks.get(chunk)
        if made is None:
            if len(chunks) >= MEMO_CHUNKS:
                chunks.clear()
            made = chunks[chunk] = words.of(chunk)
        if ids:
            joined = _repaired(words, before, chunk, ids[-1], made)
            if joined is None:
                return words.encode(text.decode())
            ids[-1], made = joined
        ids.append(made)
        start, before = end, chunk
    return b"".join(ids)


def encode(docs: DataFrame, path: str | None = None) -> DataFrame:
    """doc_id and token ids of every whole text, equal to the tokenizer's own (no special tokens
    added). Null and empty texts have no ids; repeated rows are each encoded."""
    path = tokenizer_path(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, chunks = word_ids(path), {}
        for batch in slices(batches):
            packed = [encode_text(t, words, chunks) for t in texts(batch)]
            ends = np.cumsum([0, *(len(p) // 4 for p in packed)]).astype(np.int32)
            ids = pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(packed), np.int32))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), ids], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """Adds ``decoded``, the tokenizer's text for ``ids`` with special tokens written out; null: none.

    A tokenizer without a decoder of its own joins its tokens by blanks, which Arrow does for a whole
    batch at once.
    """
    path = tokenizer_path(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_file(path)
        tokens = pa.array([tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())], pa.string())
        for batch in slices(batches, 200):
            ids = pc.fill_null(batch.column("ids"), pa.scalar([], pa.list_(pa.int32())))
            if tokenizer.decoder is None:
                ends = pc.subtract(ids.offsets, ids.offsets[0])
                found = pc.binary_join(pa.ListArray.from_arrays(ends, tokens.take(ids.flatten())), " ")
            else:
                found = pa.array(tokenizer.decode_batch(ids.to_pylist(), skip_special_tokens=False), pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, found], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, decoded string")


def token_digests(decoded: DataFrame) -> DataFrame:
    """Count and digests of ids and decoded text, to compare encodings without keeping them."""
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
