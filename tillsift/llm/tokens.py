"""Tokenize documents and split the token ids into pieces that each fit one training sequence."""

import os
import re
import string
import struct
from collections.abc import Iterator, Sequence
from functools import cached_property, lru_cache
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, floor, lit, posexplode, sequence, substr
from tokenizers import Tokenizer

from tillsift.llm.corpus import text_or_empty
from tillsift.llm.workers import ship_package, slice_batches

ID_BYTES = 4
# Each distinct word is looked up once per batch of this size.
TEXT_BATCH_BYTES = 2 << 20

# Each worker caches the first words it sees, which include all the common ones (about 40 MB).
WORD_CACHE_SIZE = 300_000
MAX_CACHED_WORD_LENGTH = 24

# Latin-1 letters, whose normalization does not depend on adjacent characters.
PLAIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
PLAIN_WORD_PATTERN = re.compile(f"([{PLAIN_LETTERS}]+)([.,]?)")


def tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"Name the folder that holds {name}, or set TOKENIZER_DIR to it."
        )
    return Path(directory, name)


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: Path,
    capacity: int,
    eos_id: int,
    by_word: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, the piece's ``start`` and ``length`` in tokens, and its ``ids``
    as little-endian 32-bit integers. ``tokenizer_path`` is a ``tokenizers`` library file, read on
    the driver. If the tokenizer drops whitespace and splits runs of letters from other characters,
    ``by_word`` produces the same ids many times faster by caching tokenized words on each worker.

    Null or empty text yields only ``eos_id``. Duplicate rows and null ids are processed normally,
    empty input returns no rows, and other columns are dropped unless listed in ``keep``.
    """
    ship_package(docs.sparkSession)
    vocabulary = docs.sparkSession.sparkContext.broadcast(
        tokenizer_path.read_text(encoding="utf-8")
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _get_encoder(vocabulary.value)
        encode = encoder.encode_by_word if by_word else encoder.encode_whole
        for batch in slice_batches(batches, TEXT_BATCH_BYTES):
            yield batch.drop_columns("text").append_column("ids", encode(batch["text"]))
        # Release Arrow memory, since the Python worker is reused after this task.
        pa.default_memory_pool().release_unused()

    texts = docs.select(col("doc_id").cast("long"), *keep, text_or_empty())
    tokenized = texts.mapInArrow(
        tokenize, texts.schema[:-1].add("ids", "binary")
    ).select("doc_id", *keep, concat("ids", lit(_pack_ids([eos_id]))).alias("whole"))
    starts = sequence(lit(0), floor(F.length("whole") / ID_BYTES) - 1, lit(capacity))
    ids = substr(
        "whole", (col("start") * ID_BYTES + 1).cast("int"), lit(capacity * ID_BYTES)
    )
    length = floor(F.length(ids) / ID_BYTES).alias("length")
    pieces = tokenized.select("*", posexplode(starts).alias("piece", "start"))
    return pieces.select("doc_id", "piece", "start", length, ids.alias("ids"), *keep)


class _Encoder(dict[bytes, bytes]):
    """A tokenizer wrapper that caches packed token ids by word."""

    def __init__(self, vocabulary: str):
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._marks = {suffix: self._encode(suffix) for suffix in ("", ".", ",")}

    def encode_whole(self, texts: pa.Array) -> pa.Array:
        decoded = (
            text.as_py().decode(errors="replace") for text in texts.cast(pa.binary())
        )
        return pa.array(map(self._encode, decoded), pa.binary())

    def encode_by_word(self, texts: pa.Array) -> pa.Array:
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        unique_words = dict_encoded.dictionary.cast(pa.binary()).to_numpy(
            zero_copy_only=False
        )
        ids = pa.array(list(map(self.__getitem__, unique_words)), pa.binary()).take(
            dict_encoded.indices
        )
        return pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), b"")

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode(errors="replace")
        if match := PLAIN_WORD_PATTERN.fullmatch(text):
            # Fast path: normalization and pre-tokenization cost three times as much as the model,
            # and their output is already known for plain words.
            tokens = self._model.tokenize(match[1].translate(self._spellings))
            ids = _pack_ids([token.id for token in tokens]) + self._marks[match[2]]
        else:
            ids = self._encode(text)
        if len(self) < WORD_CACHE_SIZE and len(word) <= MAX_CACHED_WORD_LENGTH:
            self[word] = ids
        return ids

    @cached_property
    def _spellings(self) -> dict[int, str]:
        """Translation table from each plain letter to its normalized, pre-tokenized form."""
        normalize = self._tokenizer.normalizer.normalize_str
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        return {
            ord(letter): pre_tokenize(normalize(letter))[0][0]
            for letter in PLAIN_LETTERS
        }

    def _encode(self, text: str) -> bytes:
        return _pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)


@lru_cache(maxsize=1)
def _get_encoder(vocabulary: str) -> _Encoder:
    return _Encoder(vocabulary)


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
