"""Encode text to token ids using a ``tokenizers`` file, with a per-worker cache of word encodings."""

from __future__ import annotations

import re
import weakref
from collections.abc import Callable, Sequence
from pathlib import Path
from string import ascii_lowercase
from struct import pack

from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from filmlake.llm.byte_level import build_fast_encoder
from filmlake.llm.tasks import WORD_CACHE_SIZE, BoundedCache

ID_BYTES = 4

_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x100))))
# Punctuation that cannot start a contraction or a special token.
_PUNCTUATION = '.,;:!?"()*#$%&/-'
_PLAIN_WORD = re.compile(f"([{_LATIN_LETTERS}]+)([{_PUNCTUATION}]*)")
_WHITESPACE_PROBE_TEXT = " It's  two\twords,\n\nor 30\r\nmore.\x0bAnd\x0cmore "


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str, cache_size: int = WORD_CACHE_SIZE
) -> Callable[[bytes], bytes]:
    """Broadcast a tokenizer file and return an encoder for use inside tasks (see `build_text_encoder`).

    The encoder is built lazily and cached on the broadcast value. A Python worker retains that value until it
    switches to another job, so consecutive tasks reuse the same word cache.
    """
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text(encoding="utf-8")}
    )

    def encode(text: bytes) -> bytes:
        if "encoder" not in (worker_state := broadcast.value):
            worker_state["encoder"] = build_text_encoder(
                worker_state["definition"], cache_size
            )
        return worker_state["encoder"](text)

    return encode


def build_text_encoder(
    tokenizer_json: str, cache_size: int = WORD_CACHE_SIZE
) -> Callable[[bytes], bytes]:
    """Build a function that encodes UTF-8 text as little-endian 32-bit token ids, without adding special tokens.

    If the tokenizer defined by ``tokenizer_json`` discards whitespace, words are encoded and cached individually
    and their ids are concatenated. Otherwise the encoder operates on whole texts.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(text: bytes) -> bytes:
        return pack_ids(
            tokenizer.encode(
                text.decode(errors="replace"), add_special_tokens=False
            ).ids
        )

    sample = _WHITESPACE_PROBE_TEXT.encode()
    if encode(sample) != b"".join(map(encode, sample.split())):
        return build_fast_encoder(tokenizer, encode)
    word_cache = _build_word_cache(tokenizer, encode, cache_size)
    return lambda text: b"".join(map(word_cache.__getitem__, text.split()))


def pack_ids(ids: Sequence[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)


def _build_packed_id_table(tokenizer: Tokenizer) -> list[bytes]:
    return [
        pack_ids([token_id])
        for token_id in range(max(tokenizer.get_vocab().values()) + 1)
    ]


def _build_word_cache(
    tokenizer: Tokenizer, encode: Callable[[bytes], bytes], cache_size: int
) -> BoundedCache:
    """Build a cache of token ids by word, with a fast path that passes Latin words directly to the tokenizer's model.

    Normalisation and pre-tokenisation cost more than the model call. They are bypassed only after checking that the
    tokenizer is case-insensitive, normalises each letter independently and splits letters from punctuation. In that
    case ``Word,`` also reuses the cached ids for ``word``.
    """
    if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None:
        return BoundedCache(encode, cache_size)

    def pre_tokenize(text: str) -> list[str]:
        return [
            part
            for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(
                tokenizer.normalizer.normalize_str(text)
            )
        ]

    normalization_table = {
        ord(letter): "".join(pre_tokenize(letter.lower())) for letter in _LATIN_LETTERS
    }
    probe_word = _LATIN_LETTERS + _LATIN_LETTERS[::-1]
    if any(
        pre_tokenize(probe_word + punct)
        != [probe_word.translate(normalization_table), punct]
        for punct in _PUNCTUATION
    ):
        return BoundedCache(encode, cache_size)
    if any(
        set(token.content) <= set(probe_word + _PUNCTUATION)
        for token in tokenizer.get_added_tokens_decoder().values()
    ):
        return BoundedCache(encode, cache_size)
    tokenize = tokenizer.model.tokenize
    packed_id_table = _build_packed_id_table(tokenizer)
    preserves_ascii = ascii_lowercase.translate(normalization_table) == ascii_lowercase

    def encode_word(word: bytes) -> bytes:
        if preserves_ascii and word.isalpha() and word.islower():
            return b"".join(
                [packed_id_table[token.id] for token in tokenize(word.decode())]
            )
        word_match = _PLAIN_WORD.fullmatch(word.decode(errors="replace"))
        if not word_match:
            return encode(word)
        if punct_length := len(word_match[2]):
            return (
                cache_proxy[word[:-punct_length].lower()]
                + cache_proxy[word[-punct_length:]]
            )
        if (lowercase_word := word.lower()) != word:
            return cache_proxy[lowercase_word]
        return b"".join(
            [
                packed_id_table[token.id]
                for token in tokenize(word_match[1].translate(normalization_table))
            ]
        )

    # Use a weak reference so the cache is freed with its encoder, without waiting for the cyclic garbage collector.
    cache = BoundedCache(encode_word, cache_size)
    cache_proxy = weakref.proxy(cache)
    return cache
