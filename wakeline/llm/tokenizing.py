"""Encode texts as token ids with a given tokenizer and split them into pieces of bounded length."""

import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from wakeline.llm.arrays import release_freed_memory
from wakeline.llm.documents import select_keyed_texts
from wakeline.llm.words import to_utf8_bytes, iter_text_blocks

ID_BYTES = 4
MAX_CACHED_WORDS = 600_000
MAX_CACHED_BYTES = 16 << 20
PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"

_PLAIN_LETTERS = "".join(
    filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)]))
)
_PLAIN_WORD = re.compile(f"([{_PLAIN_LETTERS}]+)([!#$%&*,.:;?]*)")
_PROBE_TEXT = "  The Fox's den,\tit's 1984!\n\nÉté: Straße (x2) don't  stop?! a.b ΟΔΟΣ 漢字 e\u0301 ".encode()


class TextEncoder(dict):
    """Encodes UTF-8 texts as little-endian 32-bit token ids, caching the ids of each word.

    Texts are encoded word by word only if a probe shows that the tokenizer ignores whitespace and case
    and splits off punctuation; plain words are then passed directly to its model. Otherwise each text
    is encoded in a single tokenizer call.
    """

    def __init__(self, definition: str):
        self._tokenizer = _load_tokenizer(definition)
        self._model = self._tokenizer.model
        self._cached_bytes = 0
        self._spelling = {
            ord(letter): self._as_model_reads(letter) for letter in _PLAIN_LETTERS
        }
        self._is_wordwise = self._by_words(_PROBE_TEXT) == self._whole(
            _PROBE_TEXT.decode()
        )

    def encode(self, text: bytes) -> bytes:
        """Return the packed token ids of a text, without adding special tokens."""
        if len(self) > MAX_CACHED_WORDS or self._cached_bytes > MAX_CACHED_BYTES:
            self.clear()
            self._cached_bytes = 0
        return (
            self._by_words(text)
            if self._is_wordwise
            else self._whole(text.decode(errors="replace"))
        )

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode(errors="replace")
        plain_match = _PLAIN_WORD.fullmatch(text)
        if not plain_match:
            ids = self._whole(text)
        elif (normalized := plain_match[1].lower()) != text:
            ids = self[normalized.encode()] + self[plain_match[2].encode()]
        else:
            ids = _pack_ids(
                [
                    token.id
                    for token in self._model.tokenize(
                        normalized.translate(self._spelling)
                    )
                ]
            )
        self[word] = ids
        self._cached_bytes += len(word) + len(ids)
        return ids

    def _as_model_reads(self, letter: str) -> str:
        if self._tokenizer.pre_tokenizer is None:
            return letter
        return "".join(
            piece for piece, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(letter)
        )

    def _by_words(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))

    def _whole(self, text: str) -> bytes:
        return _pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)


def tokenize_documents(
    docs: DataFrame, tokenizer_path: str, eos_token_id: int, max_length: int
) -> DataFrame:
    """Tokenize each row, append `eos_token_id` and split into pieces of at most `max_length` tokens.

    The result follows `PIECE_SCHEMA`: `start` is the piece's token offset in the document, and `ids`
    holds little-endian unsigned 32-bit integers. Null or empty text yields only the EOS token.
    Duplicate rows and rows with a null id are encoded like any other row. The tokenizer file is read
    on the driver and broadcast to the executors.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    eos_bytes = _pack_ids([eos_token_id])
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            "piece": pa.int32(),
            "start": pa.int64(),
            "length": pa.int64(),
            "ids": pa.binary(),
        }
    )

    def split_into_pieces(doc_id: int | None, ids: bytes) -> Iterator[tuple]:
        for piece_index, start in enumerate(range(0, len(ids) // ID_BYTES, max_length)):
            piece_ids = ids[start * ID_BYTES : (start + max_length) * ID_BYTES]
            yield doc_id, piece_index, start, len(piece_ids) // ID_BYTES, piece_ids

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_freed_memory()
        encoder = TextEncoder(definition.value)
        for block in iter_text_blocks(batches):
            rows = zip(block["doc_id"].to_pylist(), to_utf8_bytes(block["text"]))
            pieces = [
                piece
                for doc_id, text in rows
                for piece in split_into_pieces(doc_id, encoder.encode(text) + eos_bytes)
            ]
            yield pa.record_batch(
                [list(column) for column in zip(*pieces)], schema=schema
            )

    return (
        select_keyed_texts(docs)
        .select("doc_id", "text")
        .mapInArrow(encode_batches, PIECE_SCHEMA)
    )


@lru_cache(maxsize=1)
def _load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer shared by all tasks of a worker, since each discarded instance leaks megabytes."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
