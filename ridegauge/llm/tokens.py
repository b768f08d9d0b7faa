"""Encode whole texts as token ids using a `tokenizers` vocabulary file."""

import json
import os
import re
import struct
from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from ridegauge.llm.texts import text_slices

ID_BYTES = 4
_WORD_CACHE_SIZE = 400_000
_PYTHON_BATCH_BYTES = 64 << 10

# Preprocessing a tokenizer must apply before BPE for words to be encoded independently: NFC normalization,
# lowercasing, whitespace removal, and splitting between letters, digits and other symbols.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_SPLITS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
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
_LATIN_WORD = '^(?P<stem>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<signs>[!#$%&)*,.:;?"]*)$'
_SPECIAL_TOKEN = re.compile(r"<\S*")


def read_vocabulary(filename: str, directory: str | None = None) -> str:
    """Read a vocabulary file from `directory` (default `$TOKENIZER_DIR`). Executors do not need the file."""
    return Path(directory or os.environ["TOKENIZER_DIR"], filename).read_text(
        encoding="utf-8"
    )


def text_encoder(vocabulary: str) -> Callable[[pa.Array], pa.Array]:
    """Return a function that encodes texts as little-endian 32-bit token ids, without adding special tokens."""
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode = (
        _WordEncoder(tokenizer)
        if _is_wordwise(tokenizer)
        else partial(_encode_distinct, partial(_encode, tokenizer))
    )
    return lambda texts: encode(texts.cast(pa.string()).fill_null(""))


def pack_ids(ids: Sequence[int]) -> bytes:
    """Pack token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class _WordEncoder:
    """Encodes each distinct word in a batch once, then concatenates the token ids for each text."""

    def __init__(self, tokenizer: Tokenizer):
        pre_tokenize = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=False
        ).pre_tokenize_str
        self._spellings = [
            pre_tokenize(chr(code_point))[0][0] for code_point in range(256)
        ]
        self._merge = tokenizer.model.tokenize
        self._encode_rest = partial(_encode, tokenizer)
        self._known_stems = self._known_ids = pa.array([], pa.binary())

    def __call__(self, texts: pa.Array) -> pa.Array:
        offsets, words = _dictionary_encode_words(texts)
        stems, punctuation = pc.extract_regex(words.dictionary, _LATIN_WORD).flatten()
        stem_ids = self._stem_ids(pc.utf8_lower(stems).fill_null("").cast(pa.binary()))
        remainder_ids = _encode_distinct(
            self._encode_rest, pc.coalesce(punctuation, words.dictionary)
        )
        word_ids = pc.binary_join_element_wise(stem_ids, remainder_ids, b"").take(
            words.indices
        )
        return pc.binary_join(pa.ListArray.from_arrays(offsets, word_ids), b"")

    def _stem_ids(self, stems: pa.Array) -> pa.Array:
        """Encode stems, caching them across batches in two arrays, which use far less memory than a dict."""
        n_cached = len(self._known_stems)
        encoded = pa.concat_arrays([self._known_stems, stems]).dictionary_encode()
        ids = pa.concat_arrays(
            [
                self._known_ids,
                _encode_all(self._encode_stem, encoded.dictionary[n_cached:]),
            ]
        )
        self._known_stems, self._known_ids = (
            encoded.dictionary[:_WORD_CACHE_SIZE],
            ids[:_WORD_CACHE_SIZE],
        )
        pa.default_memory_pool().release_unused()
        return ids.take(encoded.indices[n_cached:])

    def _encode_stem(self, stem: bytes) -> bytes:
        """Apply BPE directly: lowercase Latin stems can skip normalization, which dominates tokenizer runtime."""
        return pack_ids(
            [
                token.id
                for token in self._merge(stem.decode().translate(self._spellings))
            ]
        )


def _dictionary_encode_words(texts: pa.Array) -> tuple[pa.Array, pa.DictionaryArray]:
    """Return the per-text word offsets and a flat, dictionary-encoded array of all words."""
    word_lists = pc.ascii_split_whitespace(texts)
    return word_lists.offsets, word_lists.flatten().dictionary_encode()


def _encode_distinct(encode: Callable[[bytes], bytes], texts: pa.Array) -> pa.Array:
    distinct = texts.cast(pa.binary()).dictionary_encode()
    return _encode_all(encode, distinct.dictionary).take(distinct.indices)


def _encode_all(encode: Callable[[bytes], bytes], texts: pa.Array) -> pa.Array:
    batches = (
        texts[batch_slice].to_numpy(False)
        for batch_slice in text_slices(texts, _PYTHON_BATCH_BYTES)
    )
    return pa.concat_arrays(
        [pa.array(map(encode, batch), pa.binary()) for batch in batches]
    )


def _encode(tokenizer: Tokenizer, text: bytes) -> bytes:
    return pack_ids(
        tokenizer.encode(text.decode(errors="replace"), add_special_tokens=False).ids
    )


def _is_wordwise(tokenizer: Tokenizer) -> bool:
    normalizer, pre_tokenizer = (
        json.loads(stage.__getstate__()) if stage else {}
        for stage in (tokenizer.normalizer, tokenizer.pre_tokenizer)
    )
    return (
        normalizer.get("normalizers") == _WORDWISE_NORMALIZERS
        and pre_tokenizer.get("pretokenizers") == _WORDWISE_SPLITS
        and all(
            _SPECIAL_TOKEN.fullmatch(token.content)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )
