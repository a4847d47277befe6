"""Batch tokenization with a byte-level BPE vocabulary in the `tokenizers` library's file format.

Token id lists are *packed* into binary values of little-endian uint32, the format that training code reads.
"""

import json
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from haulsight.llm.batches import flatten, unflatten
from haulsight.llm.merges import MergeTable

TOKEN_ID_DTYPE = np.dtype("<u4")

# The two supported pre-tokenization patterns: the first keeps whitespace and the second drops it.
BYTE_BPE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
WORD_BPE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# The (normalizer, pre-tokenizer) config that identifies each pattern in a tokenizer file.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
_WORD_PRE_TOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": WORD_BPE_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_BYTE_BPE_CONFIG = (None, {**_BYTE_LEVEL, "use_regex": True})
_WORD_BPE_CONFIG = (
    {
        "type": "Sequence",
        "normalizers": [{"type": "NFC"}, _WHITESPACE_NORMALIZER, {"type": "Lowercase"}],
    },
    {
        "type": "Sequence",
        "pretokenizers": [_WORD_PRE_TOKENIZER, {**_BYTE_LEVEL, "use_regex": False}],
    },
)

# Possible first bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r \xc2\xe1\xe2\xe3"
# Marks a pre-token as a special token. UTF-8 never uses this byte.
_SPECIAL_TOKEN_MARKER = b"\xff"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"pass the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, otherwise the next unused one after U+00FF."""
    code_points = iter(range(256, 512))
    return [
        chr(byte if chr(byte).isprintable() and byte != ord(" ") else next(code_points))
        for byte in range(256)
    ]


def _gather_and_concat(
    indices: np.ndarray, bounds: np.ndarray, values: pa.Array
) -> pa.LargeBinaryArray:
    """Gather `values` at `indices` and concatenate them within each range defined by `bounds`."""
    data, offsets = flatten(values.take(indices))
    return unflatten(data, offsets[bounds])


class Vocabulary:
    """Lookup tables loaded from a vocabulary file, which only needs to be readable on the driver.

    Special token strings in the input text are encoded as those tokens. Raises `ValueError` unless the file is a
    byte-level BPE with one of the two supported pre-tokenizers. Its truncation and padding settings are ignored.
    """

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        config = json.loads(tokenizer.to_str())
        _check_supported(config)
        vocab = config["model"]["vocab"]
        merges = config["model"]["merges"]
        word_suffix = config["model"]["end_of_word_suffix"] or ""
        specials = {token["content"]: token["id"] for token in config["added_tokens"]}
        byte_chars = _bytes_to_unicode()

        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._words = regex.compile(
            WORD_BPE_PATTERN if config["normalizer"] else BYTE_BPE_PATTERN
        )
        self._special_strings = (
            "|".join(map(regex.escape, sorted(specials, key=len, reverse=True)))
            or r"[^\s\S]"
        )
        self._starts_word = ~np.isin(
            np.arange(256),
            [*_WHITESPACE_LEAD_BYTES, *(token.encode()[0] for token in specials)],
        )
        self._unspell = {ord(char): byte for byte, char in enumerate(byte_chars)}

        self._merges = MergeTable(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in merges]
        )
        self._byte_ids = np.array([vocab[char] for char in byte_chars], TOKEN_ID_DTYPE)
        self._last_byte_ids = np.array(
            [vocab[char + word_suffix] for char in byte_chars], TOKEN_ID_DTYPE
        )
        self._specials = pa.array(
            [_SPECIAL_TOKEN_MARKER + token.encode() for token in specials],
            pa.large_binary(),
        )
        self._special_ids = np.array(list(specials.values()), TOKEN_ID_DTYPE)

        decoded = {
            token_id: self._bytes(token.replace(word_suffix or " ", " "))
            for token, token_id in vocab.items()
        }
        decoded |= {token_id: token.encode() for token, token_id in specials.items()}
        self._texts = pa.array(
            [decoded.get(token_id, b"") for token_id in range(max(decoded) + 2)],
            pa.large_binary(),
        )

    def _bytes(self, token: str) -> bytes:
        return token.translate(self._unspell).encode("latin-1")

    def pre_tokenize(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the distinct pre-tokens, each occurrence's index into them, and the boundaries between texts.

        Texts are first split into chunks at the spaces before words, which are always pre-token boundaries. Only
        the distinct chunks, a small fraction of the total, are then normalized and pre-tokenized.
        """
        data, bounds = flatten(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == ord(" ")) & self._starts_word[data[1:]]
        is_boundary[bounds - 1] = False
        is_boundary[bounds] = True
        chunk_bounds = np.flatnonzero(is_boundary)
        chunks = unflatten(data, chunk_bounds).dictionary_encode()

        split_chunks = self._split(chunks.dictionary.cast(pa.large_string()))
        pre_tokens = pa.array(
            list(chain.from_iterable(split_chunks)), pa.large_binary()
        ).dictionary_encode()
        indices_by_chunk = unflatten(
            pre_tokens.indices.to_numpy(), np.cumsum([0, *map(len, split_chunks)])
        )
        indices_by_text = _gather_and_concat(
            chunks.indices, np.searchsorted(chunk_bounds, bounds), indices_by_chunk
        )
        return pre_tokens.dictionary, *flatten(indices_by_text, TOKEN_ID_DTYPE)

    def _split(self, chunks: pa.Array) -> list[tuple]:
        """Split chunks into pre-tokens, using a regex fast path for Latin text without special tokens.

        Other text falls back to the `tokenizers` library, because Unicode versions differ outside the Latin range.
        """
        fallback_mask = pc.match_substring_regex(
            chunks, r"[^\x00-\x{24F}]|" + self._special_strings
        )
        normalize = str if self._normalizer is None else str.lower
        find_words = self._words.findall
        return [
            tuple(
                self._split_unusual(chunk)
                if needs_fallback
                else find_words(normalize(chunk))
            )
            for chunk, needs_fallback in zip(
                chunks.to_numpy(False), fallback_mask.to_numpy(False).tolist()
            )
        ]

    def _split_unusual(self, chunk: str) -> Iterator[bytes]:
        for i, part in enumerate(regex.split(f"({self._special_strings})", chunk)):
            if i % 2:
                yield _SPECIAL_TOKEN_MARKER + part.encode()
            else:
                normalized = (
                    part
                    if self._normalizer is None
                    else self._normalizer.normalize_str(part)
                )
                yield from (
                    self._bytes(word)
                    for word, _ in self._pre_tokenizer.pre_tokenize_str(normalized)
                )

    def _merged(self, pre_tokens: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
        data, bounds = flatten(pre_tokens)
        starts = bounds[:-1]
        lengths = np.diff(bounds)
        last_idx = bounds[1:] - 1
        symbols = self._byte_ids[data]
        symbols[last_idx] = self._last_byte_ids[data[last_idx]]
        special_idx = (
            pc.index_in(pre_tokens.cast(pa.large_binary()), self._specials)
            .fill_null(-1)
            .to_numpy()
        )
        symbols[starts[special_idx >= 0]] = self._special_ids[
            special_idx[special_idx >= 0]
        ]
        lengths[special_idx >= 0] = 1
        return self._merges.merge(symbols, starts, lengths)

    def count_pieces(self, pre_tokens: pa.Array) -> np.ndarray:
        """Return the number of BPE tokens for each pre-token."""
        counts = np.zeros(len(pre_tokens), np.int64)
        for indices, pieces in self._merged(pre_tokens):
            counts[indices] = pieces.shape[1]
        return counts

    def encode(self, texts: pa.Array) -> pa.LargeBinaryArray:
        """Encode each text as packed token ids. BPE merges run once per distinct pre-token in the batch."""
        pre_tokens, occurrences, bounds = self.pre_tokenize(texts)
        order = [np.empty(0, np.int64)]
        packed = [pa.array([], pa.large_binary())]
        for indices, pieces in self._merged(pre_tokens):
            order.append(indices)
            packed.append(
                unflatten(
                    pieces.astype(TOKEN_ID_DTYPE).ravel(),
                    np.arange(len(indices) + 1) * pieces.shape[1],
                )
            )
        return _gather_and_concat(
            occurrences,
            bounds,
            pa.concat_arrays(packed).take(np.concatenate(order).argsort()),
        )

    def decode(self, packed: pa.Array) -> list[str]:
        """Decode each packed list of token ids to text.

        End-of-word suffixes become spaces, invalid UTF-8 becomes U+FFFD, and unknown ids are skipped.
        """
        ids, bounds = flatten(packed, TOKEN_ID_DTYPE)
        texts = _gather_and_concat(
            np.minimum(ids, len(self._texts) - 1), bounds, self._texts
        )
        return [text.decode(errors="replace") for text in texts.to_pylist()]


def _check_supported(config: dict) -> None:
    model = config["model"]
    if model["type"] != "BPE" or any(
        map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
    ):
        raise ValueError("only plain BPE models are supported")
    if (config["normalizer"], config["pre_tokenizer"]) not in (
        _BYTE_BPE_CONFIG,
        _WORD_BPE_CONFIG,
    ):
        raise ValueError("the file's normalizer and pre-tokenizer are not supported")
    for token in config["added_tokens"]:
        if " " in token["content"] or any(
            map(token.get, ("single_word", "lstrip", "rstrip", "normalized"))
        ):
            raise ValueError(
                f"the added token {token['content']!r} must be matched literally and hold no space"
            )
