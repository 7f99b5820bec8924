"""Byte-level BPE tokenization using forced-boundary splitting.

If two bytes are never adjacent in any vocabulary token, no merge can join them, so the text can safely be split
between them. Combined with the pre-tokenizer's regex splits, this produces short fragments, even in text without
spaces. BPE merges are applied independently to each distinct fragment, and the token ids are concatenated.
"""

import json
import re
from collections.abc import Callable
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from faultline.llm.batches import (
    sizes_to_offsets,
    chunked_udf,
    from_binary,
    cache_per_worker,
    to_binary,
)
from faultline.llm.documents import text_or_empty
from faultline.llm.merges import BpeMergeTable, byte_level_alphabet
from faultline.llm.tokenizing import ID_BYTES, FragmentEncoder, pack_ids, pack_rows

# Contraction suffixes that the pre-tokenizer keeps attached to the preceding apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_LETTER, _DIGIT, _OTHER, _SPACE = range(4)


def encode_texts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``token_ids`` (little-endian uint32 values packed into one binary value) and ``n_tokens``.

    The ids match the tokenizers library with no special tokens added; special tokens that appear in the text are
    encoded as their ids. No shuffle is needed. Encoding depends only on each row's full text, so duplicate rows get
    the same ids, other columns may be null, and empty input produces empty output. Null or empty text yields no
    tokens. Existing columns with the same names are overwritten.
    """
    get_codec = _broadcast_codec(docs, tokenizer_file)
    encode_udf = chunked_udf(lambda texts: get_codec().encode(texts), "binary")
    encoded_df = docs.withColumn(
        "token_ids", encode_udf(F.make_valid_utf8(text_or_empty()))
    )
    return encoded_df.withColumn(
        "n_tokens", (F.octet_length("token_ids") / ID_BYTES).cast("bigint")
    )


def decode_ids(df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` text column, overwriting any existing column of that name.

    Special tokens are included in the text, unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD. Null
    decodes to an empty string.
    """
    get_codec = _broadcast_codec(df, tokenizer_file)
    return df.withColumn(
        "decoded",
        chunked_udf(lambda ids: get_codec().decode(ids), "string")(F.col("token_ids")),
    )


def _broadcast_codec(df: DataFrame, tokenizer_file: str) -> Callable[[], "ByteCodec"]:
    tokenizer_json = Path(tokenizer_file).read_bytes()
    _check_supported(json.loads(tokenizer_json))
    return cache_per_worker(df.sparkSession, ByteCodec, tokenizer_json)


class ByteCodec:
    """Batch encoder and decoder built from a tokenizer file's vocabulary and merges."""

    def __init__(self, tokenizer_json: bytes):
        tokenizer = json.loads(tokenizer_json)
        alphabet = {char: byte for byte, char in enumerate(byte_level_alphabet())}
        vocabulary = tokenizer["model"]["vocab"]
        self._merges = BpeMergeTable(tokenizer["model"])
        self._byte_ids = np.array([vocabulary[char] for char in alphabet])
        self._specials = {
            token["content"].encode(): token["id"]
            for token in tokenizer["added_tokens"]
        }
        self._classes: dict[int, int] = {}
        self._encode_fragments = FragmentEncoder(self._merge)

        tokens = {
            id_: bytes(map(alphabet.get, token)) for token, id_ in vocabulary.items()
        }
        self._joinable = np.zeros(1 << 16, bool)
        self._joinable[
            [a << 8 | b for token in tokens.values() for a, b in pairwise(token)]
        ] = True
        tokens |= {id_: content for content, id_ in self._specials.items()}
        self._tokens = pa.array(
            [tokens.get(id_, b"") for id_ in range(max(tokens) + 2)], pa.large_binary()
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as token ids. Input must be valid UTF-8."""
        data, offsets = from_binary(texts)
        special_spans = self._find_specials(data.tobytes(), offsets)
        split_mask = self.forced_cuts(data) | self._word_cuts(
            data, np.append(offsets, special_spans)
        )
        for start, end in special_spans:
            split_mask[start + 1 : end] = False
        return self._encode_fragments(data, offsets, split_mask)

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each row of packed token ids to text."""
        packed, offsets = from_binary(packed_ids)
        data, byte_offsets = from_binary(
            self._tokens.take(np.minimum(packed.view("<u4"), len(self._tokens) - 1))
        )
        contents = to_binary(data, byte_offsets[offsets // ID_BYTES]).to_pylist()
        return pa.array(
            [content.decode(errors="replace") for content in contents], pa.string()
        )

    def forced_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes that never follow their preceding byte in any vocabulary token."""
        split_mask = np.ones(len(data), bool)
        split_mask[1:] = ~self._joinable.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        return split_mask

    def _find_specials(self, content: bytes, offsets: np.ndarray) -> np.ndarray:
        spans = []
        if found_tokens := sorted(
            (token for token in self._specials if token in content),
            key=len,
            reverse=True,
        ):
            pattern = re.compile(b"|".join(map(re.escape, found_tokens)))
            spans = [
                match.span()
                for start, end in pairwise(offsets)
                for match in pattern.finditer(content, start, end)
            ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _word_cuts(self, data: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes that start a pre-token, within text segments delimited by ``boundaries``.

        A pre-token is a contraction, a run of letters, digits or other symbols with an optional leading space, or a
        run of whitespace, excluding its last character if a word follows.
        """
        is_boundary = np.zeros(len(data) + 3, bool)
        is_boundary[boundaries] = True
        byte_classes = self._byte_classes(data)
        split_mask = is_boundary.copy()
        split_mask[1 : len(data)] |= byte_classes[1:] != byte_classes[:-1]

        last_space = np.flatnonzero(
            (byte_classes[:-1] == _SPACE)
            & (byte_classes[1:] != _SPACE)
            & ~is_boundary[1 : len(data)]
        )
        split_mask[last_space + 1] = data[last_space] != ord(" ")
        while (is_continuation_byte := data[last_space] >> 6 == 2).any():
            last_space -= is_continuation_byte
        split_mask[last_space] = True

        apostrophes = np.flatnonzero((data == ord("'")) & split_mask[: len(data)])
        for suffix in CONTRACTIONS:
            starts = apostrophes
            for offset, byte in enumerate(suffix, 1):
                starts = starts[~is_boundary[starts + offset]]
                starts = starts[data[starts + offset] == byte]
            split_mask[starts + 1], split_mask[starts + 1 + len(suffix)] = False, True
        return split_mask[: len(data)]

    def _byte_classes(self, data: np.ndarray) -> np.ndarray:
        """Map each byte to the class of the character it belongs to."""
        byte_classes = np.array(
            [self._class_of(byte % 128) for byte in range(256)], np.uint8
        ).take(data)
        non_ascii_indices = np.flatnonzero(data >= 128)
        code_points = np.frombuffer(
            data[non_ascii_indices].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        unique_code_points, inverse = np.unique(code_points, return_inverse=True)
        char_classes = np.array(
            [self._class_of(code_point) for code_point in unique_code_points.tolist()],
            np.uint8,
        )
        byte_classes[non_ascii_indices] = char_classes[inverse][
            sizes_to_offsets(data[non_ascii_indices] >= 192)[1:] - 1
        ]
        return byte_classes

    def _class_of(self, code_point: int) -> int:
        """Classify and cache a code point using the tokenizers library, whose Unicode version may not be Python's."""
        if code_point not in self._classes:
            pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
            samples = {_LETTER: "a", _DIGIT: "1", _OTHER: "!"}
            matches = (
                char_class
                for char_class, sample in samples.items()
                if len(pre_tokenize(sample + chr(code_point))) == 1
            )
            self._classes[code_point] = next(matches, _SPACE)
        return self._classes[code_point]

    def _merge(self, fragments: pa.Array) -> pa.Array:
        data, offsets = from_binary(fragments)
        ids = pack_rows(*self._merges.apply(self._byte_ids[data], offsets))
        for content, id_ in self._specials.items():
            ids = pc.if_else(pc.equal(fragments, content), pack_ids([id_]), ids)
        return ids


def _check_supported(tokenizer: dict) -> None:
    model = tokenizer["model"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    unsupported_options = [
        tokenizer["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in tokenizer["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        "merges" not in model
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "only plain byte-level BPE tokenizers can be split at forced boundaries"
        )
