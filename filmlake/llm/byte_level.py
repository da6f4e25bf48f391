"""Run a byte-level BPE tokenizer in a third of the time by loading its vocabulary into ``tiktoken``.

``tokenizers`` applies a list of merges, while ``tiktoken`` merges the adjacent pair that yields the lowest token id.
The two are equivalent if token ids follow merge order and each token's bytes encode to that same token. Both
conditions are checked up front.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Callable
from functools import cache
from itertools import pairwise

import tiktoken
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

# The standard pattern minus the slow lookahead that leaves the last whitespace character of a run for the next word.
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"
)
# Text is pre-split at those positions instead. Only Python treats U+001C to U+001F as whitespace.
_BEFORE_LAST_SPACE = re.compile(r"[^\S\x1c-\x1f](?=[^\S\x1c-\x1f][\S\x1c-\x1f])")
_NON_LATIN1 = re.compile(r"[^\x00-\xff]")
# Bytes that map to themselves in a vocabulary. The rest map, in order, to code points starting at U+0100.
_PRINTABLE = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def build_fast_encoder(
    tokenizer: Tokenizer, encode: Callable[[bytes], bytes]
) -> Callable[[bytes], bytes]:
    """Return a faster equivalent of the tokenizer's ``encode`` that falls back to it whenever results might differ."""
    if (ranks := _get_mergeable_ranks(tokenizer)) is None:
        return encode
    encoding = tiktoken.Encoding(
        "byte_level",
        pat_str=_PRETOKENIZE_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]

    def encode_fast(utf8: bytes) -> bytes:
        text = utf8.decode(errors="replace")
        if any(token in text for token in added_tokens) or any(
            map(_is_unicode_version_sensitive, set(_NON_LATIN1.findall(text)))
        ):
            return encode(utf8)
        spans = pairwise(
            [
                0,
                *(match.end() for match in _BEFORE_LAST_SPACE.finditer(text)),
                len(text),
            ]
        )
        return b"".join(
            encoding.encode_to_numpy(text[start:end]).astype("<u4").tobytes()
            for start, end in spans
        )

    return encode_fast


@cache
def _is_unicode_version_sensitive(character: str) -> bool:
    """Return whether libraries built on different Unicode versions could classify the character differently."""
    category = unicodedata.category(character)
    return category == "Cn" or (category[0] in "LN") != (
        unicodedata.ucd_3_2_0.category(character)[0] in "LN"
    )


def _get_mergeable_ranks(tokenizer: Tokenizer) -> dict[bytes, int] | None:
    """Map each token's bytes to its id. Return None if merging by lowest id might not reproduce the tokenizer's ids."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    if tokenizer.normalizer or not (
        isinstance(pre_tokenizer, ByteLevel) and isinstance(model, BPE)
    ):
        return None
    if (
        pre_tokenizer.add_prefix_space
        or not pre_tokenizer.use_regex
        or model.dropout
        or model.ignore_merges
    ):
        return None
    non_printable = (byte for byte in range(0x100) if byte not in _PRINTABLE)
    byte_decoder = {
        **{byte: byte for byte in _PRINTABLE},
        **dict(enumerate(non_printable, start=0x100)),
    }
    merged_tokens = [
        "".join(pair) for pair in json.loads(tokenizer.to_str())["model"]["merges"]
    ]
    ids = {
        text: [token.id for token in model.tokenize(text)]
        for text in (*map(chr, byte_decoder), *merged_tokens)
    }
    if any(encoded != [model.token_to_id(text)] for text, encoded in ids.items()):
        return None
    if any(ids[earlier] >= ids[later] for earlier, later in pairwise(merged_tokens)):
        return None
    return {
        text.translate(byte_decoder).encode("latin-1"): token_id
        for text, (token_id,) in ids.items()
    }
