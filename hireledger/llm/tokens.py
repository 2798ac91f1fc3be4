"""Encode text as token ids using a tokenizer file from the `tokenizers` library."""

import json
import os
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hireledger.llm.arrays import (
    pack_binary_cells,
    unpack_binary_cells,
    lengths_to_offsets,
    find_run_offsets,
)
from hireledger.llm.columns import map_text_batches

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# The byte-level BPE pre-tokenization regex, and the bytes that its vocabularies store unescaped.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

_SEGMENT_BYTES = 2**15
_BYTES_PER_BATCH = 2**22


class Encoder:
    """Produces the same ids as `tokenizers`, without added special tokens, truncation or padding.

    Plain byte-level BPE never merges across word boundaries, so each distinct word is encoded only once,
    using `tiktoken`, which applies the same merges several times faster. Other tokenizer types, segments
    containing a special token and very long words fall back to `tokenizers`.
    """

    def __init__(self, definition: str):
        self._definition, self._fast = definition, None
        config = json.loads(definition)
        if _is_plain_byte_bpe(config):
            ranks = _build_mergeable_ranks(config)
            self._fast = tiktoken.Encoding(
                "byte_bpe",
                pat_str=_PRETOKENIZE_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={},
            )
            self._special = {
                token["content"].encode(): token["id"]
                for token in config["added_tokens"]
            }
            tokens = ranks | self._special
            self._token_bytes = np.bincount(
                list(tokens.values()), list(map(len, tokens))
            ).astype(np.int32)

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts, returning the concatenated token ids and each text's offsets into them."""
        if self._fast is None:
            ids = [self._encode_slowly(text) for text in texts]
            return np.concatenate(ids), lengths_to_offsets(
                [len(token_ids) for token_ids in ids]
            )
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        is_boundary = _word_start_mask(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pack_binary_cells(data, word_offsets).dictionary_encode()
        ids, token_offsets = unpack_binary_cells(
            self._encode_words(*unpack_binary_cells(words.dictionary, "u1")).take(
                words.indices
            ),
            "u4",
        )
        return ids, token_offsets[np.searchsorted(word_offsets, text_offsets)]

    def _encode_words(self, data: np.ndarray, word_offsets: np.ndarray) -> pa.Array:
        """Return packed token ids per word. Adjacent words are encoded together if the pre-tokenizer splits them."""
        is_boundary = ~_word_start_mask(data)[word_offsets]
        is_boundary[find_run_offsets(word_offsets // _SEGMENT_BYTES)[:-1]] = True
        encoded_segments = (
            self._encode_run(data[start:end].tobytes())
            for start, end in pairwise(word_offsets[is_boundary].tolist())
        )
        ids = np.concatenate([np.empty(0, np.uint32), *encoded_segments])
        return pack_binary_cells(
            ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), word_offsets),
        )

    def _encode_run(self, segment: bytes) -> np.ndarray:
        if len(segment) > 2 * _SEGMENT_BYTES or any(
            token in segment for token in self._special
        ):
            return self._encode_slowly(segment)
        return self._fast.encode_to_numpy(segment.decode(), disallowed_special=())

    def _encode_slowly(self, text: bytes) -> np.ndarray:
        return np.array(
            self._tokenizer.encode(text.decode(), add_special_tokens=False).ids,
            np.uint32,
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def tokenize_column(
    spark: SparkSession, text: Column | str, tokenizer_path: str | None, end_id: int
) -> tuple[Column, str]:
    """Return a binary column of each text's token ids followed by `end_id`, and the NumPy dtype of the ids.

    The tokenizer file defaults to `DEFAULT_TOKENIZER` in `$TOKENIZER_DIR`. It is read on the driver and
    broadcast, so executors do not need a local copy.
    """
    definition = Path(
        tokenizer_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text("utf-8")
    max_token_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
    dtype = "<u2" if max_token_id < 2**16 else "<u4"
    broadcast = spark.sparkContext.broadcast({"definition": definition})

    def encode(texts: list[bytes]) -> pa.Array:
        # Workers reuse broadcast values across tasks, so cache the encoder there.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = Encoder(broadcast.value["definition"])
        ids, offsets = broadcast.value["encoder"].encode(texts)
        return pack_binary_cells(
            np.insert(ids.astype(dtype), offsets[1:], end_id),
            offsets + np.arange(len(offsets)),
        )

    return (
        map_text_batches(encode, "binary", F.make_valid_utf8(text), _BYTES_PER_BATCH),
        dtype,
    )


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    """Mark the UTF-8 byte offsets where a space or newline follows a known non-whitespace character.

    Only visible ASCII characters and U+00C0 to U+07FF are recognized as non-whitespace.
    """
    starts = np.zeros(len(data) + 1, bool)
    starts[1:-1] = (data[:-1] > 0x20) & (data[:-1] < 0x7F)
    starts[2:-1] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    starts[:-1] &= (data == ord(" ")) | (data == ord("\n"))
    return starts


def _is_plain_byte_bpe(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True)
    ):
        return False
    unsupported = [
        model.get(option)
        for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    for token in config["added_tokens"]:
        unsupported += [
            token["lstrip"],
            token["rstrip"],
            token["single_word"],
            set(token["content"]) & set(" \n"),
        ]
    if config["normalizer"] or pre_tokenizer["add_prefix_space"] or any(unsupported):
        return False
    merged_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    regular_tokens = model["vocab"].keys() - {
        token["content"] for token in config["added_tokens"]
    }
    return merged_ids == sorted(set(merged_ids)) and len(regular_tokens) == 256 + len(
        merged_ids
    )


def _build_mergeable_ranks(config: dict) -> dict[bytes, int]:
    escaped_bytes = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    byte_decoder = {256 + index: byte for index, byte in enumerate(escaped_bytes)}
    special_tokens = {token["content"] for token in config["added_tokens"]}
    vocab = config["model"]["vocab"].items()
    return {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in vocab
        if token not in special_tokens
    }
