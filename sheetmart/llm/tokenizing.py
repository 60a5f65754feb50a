"""Tokenize text with the ``tokenizers`` library, caching token ids to avoid re-encoding repeated words."""

import codecs
import json
import os
import re
from array import array
from collections.abc import Callable
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from sheetmart.llm.arrays import (
    from_binary_array,
    from_list_array,
    to_binary_array,
    to_list_array,
)
from sheetmart.llm.tasks import cache_per_worker
from sheetmart.llm.words import byte_class, byte_class_mask

# Token ids are little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# Larger chunks have a lower ratio of distinct words, but intermediate arrays take about 12x the chunk size.
ENCODING_CHUNK_BYTES = 2 << 20

_MAX_CACHE_BYTES = 16 << 20
_FRAGMENTS_PER_CALL = 256

_ID_LIST_TYPE = pa.list_(pa.uint32())
_CACHE_SCHEMA = pa.schema({"fragment": pa.string(), "ids": _ID_LIST_TYPE})

_SPACE_OR_NEWLINE = byte_class(rb"[ \n]")
_NEWLINE = byte_class(rb"\n")
_AFTER_WORD = byte_class(rb"[ \n!#$%&*,.:;?]")
# In UTF-8, every non-ASCII whitespace character starts with byte C2, E1, E2 or E3.
_WORD_START = byte_class(rb"[0-9A-Za-z\xC3-\xE0\xE4-\xF4]")

# Pre-tokenizer and normalizer configs for which no token spans a boundary returned by ``_fragment_bounds``.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_BYTE_LEVEL_PRETOKENIZERS = [{**_BYTE_LEVEL, "use_regex": True}]
_SPLIT_PRETOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {**_BYTE_LEVEL, "use_regex": False},
]
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)

# Latin, Greek and Cyrillic letters that the configs above keep together as one word. Excludes the dotted capital I.
_LETTERS = "A-Za-zÀ-ÖØ-öø-įı-ɏΑ-ΡΣ-ωЀ-ҁ"
_PLAIN_WORD_PATTERN = f"^ ?[{_LETTERS}]+$"

# Byte-level models map printable bytes to themselves and all other bytes to code points starting at U+0100.
_UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = "".join(
    chr(256 + _UNPRINTABLE_BYTES.index(byte) if byte in _UNPRINTABLE_BYTES else byte)
    for byte in range(256)
)


class Encoder:
    """Caching equivalent of ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    Texts are split into fragments at known token boundaries, and each fragment's token ids are cached. A fragment
    that is a single plain word skips pre-tokenization and is passed directly to the tokenizer's model. Tokenizers
    with unsupported configs fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._by_fragment = _supports_per_word_encoding(config)
        self._keeps_spaces = _get_pretokenizers(config) == _BYTE_LEVEL_PRETOKENIZERS
        self._lowers = {"type": "Lowercase"} in _get_normalizers(config)
        self._word_ends = _word_ends()
        self._known = _CACHE_SCHEMA.empty_table()

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` appended to each text, and the offsets of each text."""
        data, text_offsets = from_binary_array(texts)
        boundaries = (
            _fragment_bounds(data, text_offsets, self._word_ends)
            if self._by_fragment
            else np.unique(text_offsets)
        )
        fragments = to_binary_array(data, boundaries).dictionary_encode()
        distinct = fragments.dictionary.cast(pa.string())
        encoded = (
            self._remembered(distinct)
            if self._by_fragment
            else self._encode_texts(distinct)
        )
        lookup = pa.concat_arrays([encoded, pa.array([[end_id]], _ID_LIST_TYPE)])
        text_starts = np.searchsorted(boundaries, text_offsets)
        ids, offsets = from_list_array(
            lookup.take(
                np.insert(fragments.indices.to_numpy(), text_starts[1:], len(encoded))
            )
        )
        return (
            ids.astype(ID_TYPE, copy=False),
            offsets[text_starts + np.arange(len(text_starts))],
        )

    def _remembered(self, fragments: pa.Array) -> pa.ListArray:
        """Look up the token ids of distinct fragments in the cache, encoding and caching any misses."""
        if self._known.nbytes > _MAX_CACHE_BYTES:
            # Evict the newer half of the cache, since frequent words tend to be seen first.
            self._known = self._known[: len(self._known) // 2]
        hits = pc.index_in(self._known["fragment"], value_set=fragments)
        positions = [hits.drop_null().to_numpy()]
        id_lists = self._known["ids"].filter(hits.is_valid()).chunks
        misses = np.delete(np.arange(len(fragments)), positions[0])
        is_word = pc.match_substring_regex(
            fragments.take(misses), _PLAIN_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        for indices, encode in (
            (misses[is_word], self._encode_words),
            (misses[~is_word], self._encode_texts),
        ):
            if len(indices):
                uncached = fragments.take(indices)
                positions.append(indices)
                id_lists.append(encode(uncached))
                self._known = pa.concat_tables(
                    [
                        self._known,
                        pa.table([uncached, id_lists[-1]], schema=_CACHE_SCHEMA),
                    ]
                )
        return (
            pa.chunked_array(id_lists, _ID_LIST_TYPE)
            .combine_chunks()
            .take(np.argsort(np.concatenate(positions)))
        )

    def _encode_texts(self, texts: pa.Array) -> pa.ListArray:
        ids = (
            encoding.ids
            for batch in batched(texts.to_pylist(), _FRAGMENTS_PER_CALL)
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
        )
        return pa.array(ids, _ID_LIST_TYPE)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        words = words if self._keeps_spaces else pc.ascii_ltrim(words, " ")
        data, _ = from_binary_array(
            pc.binary_join_element_wise(
                pc.utf8_lower(words) if self._lowers else words, ",", ""
            )
        )
        byte_level_words = codecs.charmap_decode(data[:-1], "strict", _BYTE_TO_UNICODE)[
            0
        ].split(",")
        ids, offsets = array("I"), [0]
        for tokens in map(self._tokenizer.model.tokenize, byte_level_words):
            for token in tokens:
                ids.append(token.id)
            offsets.append(len(ids))
        return to_list_array(np.frombuffer(ids, np.uint32), np.array(offsets))


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str
) -> Callable[[], Encoder]:
    """Return a getter for a per-worker encoder. The file is read on the driver, so executors do not need a copy."""
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    return cache_per_worker(spark, lambda: Encoder(tokenizer_json))


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _fragment_bounds(
    data: bytes, text_offsets: np.ndarray, word_ends: np.ndarray
) -> np.ndarray:
    """Return split offsets: between texts, before a word's leading space, around its leading newline, and after it."""
    is_word_start = byte_class_mask(data, _WORD_START).copy()
    is_word_start[text_offsets[text_offsets < len(data)]] = False
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = byte_class_mask(data, _SPACE_OR_NEWLINE)[:-1] & is_word_start[1:]
    is_boundary[1:-1] |= byte_class_mask(data, _NEWLINE)[:-1] & is_word_start[1:]
    is_boundary[text_offsets] = True
    values = np.frombuffer(data, np.uint8)
    delimiters = np.flatnonzero(byte_class_mask(data, _AFTER_WORD) & ~is_boundary[:-1])
    is_boundary[delimiters] = word_ends[values[delimiters - 2], values[delimiters - 1]]
    return np.flatnonzero(is_boundary)


def _word_ends() -> np.ndarray:
    """Build a lookup table of whether a two-byte sequence ends in a digit or a character from ``_LETTERS``."""
    table = np.zeros((256, 256), bool)
    for character in re.findall(f"[0-9{_LETTERS}]", "".join(map(chr, range(0x800)))):
        table[..., *character.encode()] = True
    return table


def _get_normalizers(config: dict) -> list[dict]:
    normalizer = config["normalizer"]
    return normalizer.get("normalizers", [normalizer]) if normalizer else []


def _get_pretokenizers(config: dict) -> list[dict]:
    pretokenizer = config["pre_tokenizer"] or {}
    return pretokenizer.get("pretokenizers", [pretokenizer])


def _supports_per_word_encoding(config: dict) -> bool:
    return (
        _get_pretokenizers(config) in (_BYTE_LEVEL_PRETOKENIZERS, _SPLIT_PRETOKENIZERS)
        and all(
            normalizer in _LOCAL_NORMALIZERS for normalizer in _get_normalizers(config)
        )
        and not config["model"].get("dropout")
        and all(
            re.fullmatch(r"<[\w|/]+>", token["content"])
            and not (token["lstrip"] or token["rstrip"])
            for token in config["added_tokens"]
        )
    )
