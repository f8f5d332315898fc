"""Tokenization with a `tokenizers` vocabulary file, caching the token ids of each distinct word per worker."""

import hashlib
import os
import string
from collections.abc import Callable
from functools import cached_property
from itertools import batched
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from remitflow.errors import RemitflowError
from remitflow.llm.arrays import from_binary, to_binary
from remitflow.session import ship_package

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_TOKENIZER = "word_bpe_49k.json"
ID_TYPE = np.dtype("<u4")
# Larger chunks contain more repeated words, which reduces the number of lookups.
CHUNK_BYTES = 1 << 22

_CACHE_BYTES = 40 << 20
_TEXTS_PER_CALL = 1024
# Synthetic text covering every kind of boundary where `_pretokenize` splits, and some where it must not.
_PROBE_TEXT = "It's one,  two.\n\nThree!? Über\tdéjà 12,5 a.b (x): y; z$$ w%% v&& u** t## \u00a0 日本語 e \u0301 end \r\n"

_LETTER, _OTHER, _MARK, _SPACE, _INSIDE_WIDE_SPACE = range(5)
_BYTE_CLASSES = np.full(256, _OTHER, np.uint8)
_BYTE_CLASSES[list(string.ascii_letters.encode())] = _LETTER
_BYTE_CLASSES[list(b".,;:!?#$%&*")] = _MARK
_BYTE_CLASSES[list(string.whitespace.encode())] = _SPACE
# The second-to-last UTF-8 byte of every non-ASCII whitespace character is one of these.
_BYTE_CLASSES[[0x80, 0x81, 0x9A, 0xC2]] = _INSIDE_WIDE_SPACE


def tokenizer_path(name: str = DEFAULT_TOKENIZER, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise RemitflowError(
            f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}"
        )
    return str(Path(directory) / name)


def tokenizer_version(path: str) -> str:
    """Return a version string built from the vocabulary file's stem and content hash."""
    return (
        f"{Path(path).stem}@{hashlib.sha256(Path(path).read_bytes()).hexdigest()[:12]}"
    )


class Encoder:
    """Produces the same token ids as `Tokenizer.encode(text, add_special_tokens=False)`, several times faster.

    Most tokenizers encode words independently, so texts are pre-tokenized into words whose ids are kept in a bounded
    cache. If that changes the ids of a probe text, the encoder falls back to encoding whole texts. Special token
    strings within a text are encoded as those tokens, matching the `tokenizers` default.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._known = pa.schema(
            {"word": pa.large_binary(), "ids": pa.large_binary()}
        ).empty_table()

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of `texts` and the per-text offsets."""
        if self._treats_words_alone:
            return self._by_word(texts)
        return from_binary(self._encode(texts), ID_TYPE)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _treats_words_alone(self) -> bool:
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = pa.array([" ".join([_PROBE_TEXT, *added_tokens, _PROBE_TEXT])])
        return self._by_word(probe)[0].tobytes() == self._encode(probe)[0].as_py()

    def _encode(self, texts: pa.Array) -> pa.Array:
        batches = batched(
            texts.cast(pa.large_string()).to_numpy(zero_copy_only=False),
            _TEXTS_PER_CALL,
        )
        encodings = (
            encoding
            for batch in batches
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
        )
        return pa.array(
            [pack(f"<{len(encoding)}I", *encoding.ids) for encoding in encodings],
            pa.large_binary(),
        )

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, text_offsets = _pretokenize(texts)
        dictionary_indices = pc.index_in(self._known["word"], words.dictionary)
        cache_hits = dictionary_indices.drop_null().to_numpy()
        cache_misses = np.delete(np.arange(len(words.dictionary)), cache_hits)
        new_entries = words.dictionary.take(cache_misses)
        new_entries = pa.table({"word": new_entries, "ids": self._encode(new_entries)})

        encoded_words = pa.concat_arrays(
            [
                *self._known["ids"].filter(dictionary_indices.is_valid()).chunks,
                *new_entries["ids"].chunks,
            ]
        )
        if new_entries.num_rows and self._known.nbytes < _CACHE_BYTES:
            self._known = pa.concat_tables([self._known, new_entries])
        sort_indices = np.argsort(np.concatenate([cache_hits, cache_misses]))
        ids, word_offsets = from_binary(
            encoded_words.take(sort_indices[words.indices]), ID_TYPE
        )
        return ids, word_offsets[text_offsets]


def _pretokenize(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split before whitespace that follows a word, and between a letter and punctuation. All bytes are preserved."""
    data, offsets = from_binary(texts)
    byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
    is_visible = (data > 0x20) & (data != 0x7F)
    is_visible[1:] &= byte_classes[:-1] != _INSIDE_WIDE_SPACE
    split_points = np.zeros(len(data) + 1, bool)
    split_points[1:-1] = is_visible[:-1] & (byte_classes[1:] == _SPACE) | (
        byte_classes[:-1] == _LETTER
    ) & (byte_classes[1:] == _MARK)
    split_points[offsets] = True
    split_points = np.flatnonzero(split_points)
    return to_binary(data, split_points).dictionary_encode(), np.searchsorted(
        split_points, offsets
    )


def broadcast_encoder(
    spark: SparkSession, path: str
) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Broadcast an `Encoder` and return a function that calls it. Each worker reuses its cache across tasks."""
    ship_package(spark)
    encoder = spark.sparkContext.broadcast(Encoder(path))
    return lambda texts: encoder.value(texts)
