"""Byte-pair encoding of whole texts through a table of distinct words, and decoding.

Spark splits each text into the words that the tokenizer would split it into. In a task,
every distinct word of a slice of documents is encoded once, and its ids are joined back
to all positions where the word stands. Decoding joins each id to its piece of bytes.
The texts never leave their partition, so encoding needs no shuffle.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Words of byte-level BPE vocabularies: English contractions, letters, digits and other
#: characters, each with at most one space before it, and white space.
WORD = r"(?U)'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

DOCS_AT_ONCE = 512
#: Words a task remembers between slices. Frequent words come early, so the table holds them.
TABLE_SIZE = 100_000


def read_tokenizer(path: str) -> str:
    """The tokenizer file's text, which jobs ship to their tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def special_tokens(tokenizer_json: str) -> list[str]:
    return [t["content"] for t in json.loads(tokenizer_json)["added_tokens"]]


def split_words(text: Column, specials: list[str]) -> Column:
    """The words of a text in order; joined, they are the text. A special token's string is one word."""
    def words(piece: Column) -> Column:
        return F.regexp_extract_all(piece, F.lit(WORD), F.lit(0))

    if not specials:
        return words(text)
    either = "|".join(rf"\Q{s}\E" for s in sorted(specials, key=len, reverse=True))
    pieces = F.transform(F.split(text, f"(?<={either})|(?={either})"),
                         lambda p: F.when(p.isin(specials), F.array(p)).otherwise(words(p)))
    holds = F.lit(False)
    for special in specials:
        holds = holds | F.contains(text, F.lit(special))
    return F.when(holds, F.flatten(pieces)).otherwise(words(text))


@lru_cache(maxsize=2)
def _tokenizer(tokenizer_json: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


def _encode_words(tokenizer: Tokenizer, words: list[str], table: dict[str, list[int]]) -> list[list[int]]:
    """The ids of distinct words, from the table or else encoded now."""
    found = [table.get(w) for w in words]
    missing = [i for i, ids in enumerate(found) if ids is None]
    for start in range(0, len(missing), 5_000):
        part = missing[start:start + 5_000]
        for i, encoded in zip(part, tokenizer.encode_batch_fast([words[i] for i in part], add_special_tokens=False), strict=True):
            found[i] = encoded.ids
    room = TABLE_SIZE - len(table)
    table.update((words[i], found[i]) for i in missing[:max(0, room)])
    return found


def encode(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, ids) of every document, as the tokenizer encodes its whole text.

    A null text counts as empty and has no ids. Repeated rows give repeated results, rows
    without an id keep their null id, and other columns are ignored whatever their names.
    """
    text = F.coalesce(docs[text_col], F.lit(""))
    words = docs.select(docs[id_col].cast("long").alias("doc_id"), split_words(text, special_tokens(tokenizer_json)).alias("words"))
    shipped = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, table = _tokenizer(shipped.value), {}
        for batch in batches:
            for start in range(0, batch.num_rows, DOCS_AT_ONCE):
                part = batch.slice(start, DOCS_AT_ONCE)
                offsets = part.column(1).offsets.to_numpy()
                found = part.column(1).flatten().dictionary_encode()
                ids = _encode_words(tokenizer, found.dictionary.to_pylist(), table)
                lengths = np.fromiter(map(len, ids), np.int64, len(ids))
                flat = np.fromiter(chain.from_iterable(ids), np.int32, lengths.sum())
                position, ends = _spread(found.indices.to_numpy(), lengths)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(pa.array(ends[offsets - offsets[0]], pa.int32()), pa.array(flat[position]))],
                    ["doc_id", "ids"])

    return words.mapInArrow(run, "doc_id long, ids array<int>")


def _spread(words: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For a sequence of words, where each of their ids lies in the table's flat ids, and
    how many ids stand before each word and after the last."""
    starts = np.concatenate(([0], np.cumsum(lengths)))
    counts = lengths[words]
    ends = np.concatenate(([0], np.cumsum(counts)))
    return np.arange(ends[-1]) + np.repeat(starts[words] - ends[:-1], counts), ends


def byte_of_character() -> dict[str, int]:
    """The characters that stand for the 256 bytes in a byte-level vocabulary.

    Printable bytes of Latin-1 stand for themselves; the others take the characters from
    256 on, in order.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def pieces(tokenizer_json: str) -> list[bytes]:
    """The bytes of each id, in order of the ids."""
    described = json.loads(tokenizer_json)
    to_byte = byte_of_character()
    found = {i: bytes(to_byte[c] for c in piece) for piece, i in described["model"]["vocab"].items()
             if all(c in to_byte for c in piece)}
    found |= {t["id"]: t["content"].encode() for t in described["added_tokens"]}
    return [found.get(i, b"") for i in range(max(found) + 1)]


def decode(encoded: DataFrame, tokenizer_json: str) -> DataFrame:
    """(doc_id, ids, text) of every row of (doc_id, ids). Bytes that are no UTF-8 become U+FFFD."""
    shipped = encoded.sparkSession.sparkContext.broadcast(pieces(tokenizer_json))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.array(shipped.value, pa.binary())
        for batch in batches:
            for start in range(0, batch.num_rows, DOCS_AT_ONCE):
                part = batch.slice(start, DOCS_AT_ONCE)
                offsets = part.column(1).offsets
                found = pa.ListArray.from_arrays(pc.subtract(offsets, offsets[0]), table.take(part.column(1).flatten()))
                texts = [t.decode("utf-8", "replace") for t in pc.binary_join(found, b"").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")
