"""Distribute a tokenizer to the executors, and cache token ids so each distinct text fragment is tokenized once.

Token ids are stored as binary values of little-endian unsigned 32-bit integers, the format that trainers memory-map.
"""

import json
import os
import re
import string
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from faultline.llm.batches import (
    chunked_udf,
    from_binary,
    from_lists,
    cache_per_worker,
    to_binary,
)
from faultline.llm.merges import BpeMergeTable, byte_level_alphabet

ID_BYTES = 4
MEMO_BYTES = 16 << 20

# Preprocessing used by tokenizers with end-of-word suffixes: drop whitespace and split letters from other characters.
_WORD_NORMALISERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_WORD_ENDS = '.,;:!?)]"#$%&*'
# Words for which the preprocessing above amounts to lowercasing.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ÿА-я]+$"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def pack_ids(ids: Sequence[int]) -> bytes:
    """Serialise token ids to binary."""
    return np.array(ids, "<u4").tobytes()


def pack_rows(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialise each row of a ragged array of token ids to binary."""
    return to_binary(ids.astype("<u4").view(np.uint8), offsets * ID_BYTES)


def pack_lists(id_lists: list[list[int]]) -> pa.Array:
    """Serialise each list of token ids to binary."""
    return pack_rows(*from_lists(pa.array(id_lists, pa.list_(pa.uint32()))))


class FragmentEncoder:
    """Encodes texts fragment by fragment, with a size-bounded cache of fragments and their token ids."""

    def __init__(self, encode: Callable[[pa.Array], pa.Array]):
        self._encode = encode
        self._known = self._known_ids = pa.array([], pa.binary())

    def __call__(
        self, data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray
    ) -> pa.Array:
        """Encode each text of a ragged byte array. ``split_mask`` flags the bytes that start a new fragment."""
        is_boundary = np.append(split_mask, True)
        is_boundary[offsets] = True
        fragment_offsets = np.flatnonzero(is_boundary)
        fragments = to_binary(data, fragment_offsets).dictionary_encode()
        ids, id_offsets = from_binary(
            self._ids_of(fragments.dictionary).take(fragments.indices)
        )
        return to_binary(ids, id_offsets[np.searchsorted(fragment_offsets, offsets)])

    def _ids_of(self, unique_fragments: pa.Array) -> pa.Array:
        input_indices = pc.index_in(self._known, unique_fragments)
        cache_indices = np.full(len(unique_fragments), -1)
        cache_indices[input_indices.drop_null()] = pc.indices_nonzero(
            input_indices.is_valid()
        )
        misses = unique_fragments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(misses))
        self._known = pa.concat_arrays([self._known, misses])
        self._known_ids = pa.concat_arrays([self._known_ids, self._encode(misses)])
        ids = self._known_ids.take(cache_indices)
        while self._known.nbytes + self._known_ids.nbytes > MEMO_BYTES:
            # Evict the newer half, since the fragments seen first tend to be the most frequent.
            half = len(self._known) // 2
            self._known, self._known_ids = self._known[:half], self._known_ids[:half]
        return ids


def library_encoder(spark: SparkSession, path: str) -> Callable[[Column], Column]:
    """Return a UDF that encodes text to token ids with the tokenizers library, without adding special tokens."""
    encoder = cache_per_worker(spark, LibraryEncoder, Path(path).read_bytes())
    return chunked_udf(lambda texts: encoder()(texts), "binary")


class LibraryEncoder:
    """Encodes valid UTF-8 texts to token ids, per word if the tokenizer supports it, and per text otherwise."""

    def __init__(self, definition: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._encode_fragments = None
        if _supports_word_splitting(config := json.loads(definition)):
            vocabulary = config["model"]["vocab"]
            word_suffix = config["model"]["end_of_word_suffix"]
            self._inner_ids = np.array(
                [vocabulary[char] for char in byte_level_alphabet()]
            )
            self._final_ids = np.array(
                [vocabulary[char + word_suffix] for char in byte_level_alphabet()]
            )
            self._merges = BpeMergeTable(config["model"])
            self._encode_fragments = FragmentEncoder(self._encode_words)

    def __call__(self, texts: pa.Array) -> pa.Array:
        if not self._encode_fragments:
            return self._ask_library(texts)
        data, offsets = from_binary(texts)
        data = np.where(data == ord("\n"), np.uint8(ord(" ")), data)
        split_mask = data == ord(" ")
        split_mask[1:] |= _byte_membership_mask(
            data[:-1], string.ascii_letters
        ) & _byte_membership_mask(data[1:], _WORD_ENDS)
        return self._encode_fragments(data, offsets, split_mask)

    def _encode_words(self, fragments: pa.Array) -> pa.Array:
        """Encode fragments, applying BPE merges directly to plain words since preprocessing dominates library time."""
        words = fragments.view(pa.string())
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        data, offsets = from_binary(
            pc.utf8_lower(pc.ascii_ltrim(words.filter(is_plain), " "))
        )
        ids = self._inner_ids[data]
        ids[offsets[1:] - 1] = self._final_ids[data[offsets[1:] - 1]]
        encoded = pa.concat_arrays(
            [
                pack_rows(*self._merges.apply(ids, offsets)),
                self._ask_library(words.filter(~is_plain)),
            ]
        )
        return encoded.take(
            np.where(
                is_plain, np.cumsum(is_plain), is_plain.sum() + np.cumsum(~is_plain)
            )
            - 1
        )

    def _ask_library(self, texts: pa.Array) -> pa.Array:
        batches = (
            texts[start : start + 1000].to_pylist()
            for start in range(0, len(texts), 1000)
        )
        encode = self._tokenizer.encode_batch_fast
        return pack_lists(
            [
                encoding.ids
                for batch in batches
                for encoding in encode(batch, add_special_tokens=False)
            ]
        )


def _byte_membership_mask(data: np.ndarray, characters: str) -> np.ndarray:
    return np.frombuffer(
        data.tobytes().translate(bytes(chr(byte) in characters for byte in range(256))),
        bool,
    )


def _supports_word_splitting(config: dict) -> bool:
    """Return whether splitting before a space, or between a letter and punctuation, preserves the token ids."""
    model = config["model"]
    return bool(
        (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALISERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _WORD_SPLITTERS
        and (word_suffix := model.get("end_of_word_suffix"))
        and all(
            char + suffix in model["vocab"]
            for char in byte_level_alphabet()
            for suffix in ("", word_suffix)
        )
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        and all(
            re.fullmatch(r"<[\w|/]+>", token["content"])
            for token in config["added_tokens"]
        )
    )
