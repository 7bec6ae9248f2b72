"""Batch tokenization with the ``tokenizers`` library, encoding each distinct word only once."""

import os

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from vouchlens.llm.arrays import to_list_array, lengths_to_offsets
from vouchlens.llm.words import Words, from_utf8_buffers, to_utf8_buffers

_FRAGMENTS_PER_STRING, _STRINGS_PER_CALL = 16, 32
_PUNCTUATION = b".,;:!?"


def encode_texts(texts: pa.Array, tokenizer: Tokenizer) -> pa.ListArray:
    """Encode each text as token IDs, without adding special tokens."""
    # Each task has one core, and every extra thread would hold its own memory.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    if not _uses_byte_level_pretokenizer(tokenizer):
        encodings = (
            tokenizer.encode(text or "", add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return pa.array((encoding.ids for encoding in encodings), pa.list_(pa.int32()))
    fragments = Words.cut(texts, _word_boundaries)
    return fragments.translate(_encode_fragments(fragments.vocabulary, tokenizer))


def _encode_fragments(fragments: pa.Array, tokenizer: Tokenizer) -> pa.ListArray:
    """Encode fragments in batches, then map the token IDs back to fragments by byte offset."""
    data, offsets = to_utf8_buffers(fragments)
    strings = _merge_fragments(data, offsets)
    id_chunks = [np.empty(0, np.int32)]
    for start in range(0, len(strings), _STRINGS_PER_CALL):
        batch = (
            strings.slice(start, _STRINGS_PER_CALL)
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        encoded = tokenizer.encode_batch_fast(
            [batch], is_pretokenized=True, add_special_tokens=False
        )
        id_chunks.append(np.array(encoded[0].ids, np.int32))
    ids = np.concatenate(id_chunks)
    used_ids = np.flatnonzero(np.bincount(ids))
    sizes = np.zeros(ids.max(initial=0) + 1, np.int32)
    # Byte-level tokens use one character per byte, so string length equals byte length.
    sizes[used_ids] = [
        len(tokenizer.id_to_token(token_id)) for token_id in used_ids.tolist()
    ]
    return to_list_array(
        ids, np.diff(np.searchsorted(lengths_to_offsets(sizes[ids]), offsets))
    )


def _merge_fragments(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Concatenate fragments, but only where the tokenizer is guaranteed to split them again."""
    is_split = np.append(~_word_boundaries(data)[offsets[:-1]], True)
    is_split[::_FRAGMENTS_PER_STRING] = True
    return from_utf8_buffers(data, offsets[is_split])


def _uses_byte_level_pretokenizer(tokenizer: Tokenizer) -> bool:
    """Check whether the tokenizer pre-tokenizes raw text with the standard byte-level regex."""
    pre_tokenizer = tokenizer.pre_tokenizer
    delimiters = set(" \t\n\v\f\r" + _PUNCTUATION.decode())
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            token.lstrip
            or token.rstrip
            or not token.content.isascii()
            or delimiters & set(token.content)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the positions where the byte-level regex splits regardless of context.

    Boundaries occur between a visible character and whitespace, between a letter and punctuation,
    and after a line feed that has visible characters on both sides.
    """
    is_visible = (data > 0x20) & (data < 0x7F)
    # Two-byte characters at or above U+00C0 are never whitespace.
    is_two_byte_lead = (data >= 0xC3) & (data <= 0xDF)
    ends_visible = is_visible | _shift_right(is_two_byte_lead)
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_line_feed = data == ord("\n")
    after_visible = _shift_right(ends_visible)
    return (
        after_visible & (is_line_feed | (data == ord(" ")))
        | _shift_right(is_letter) & np.isin(data, list(_PUNCTUATION), kind="sort")
        | _shift_right(after_visible & is_line_feed) & (is_visible | is_two_byte_lead)
    )


def _shift_right(mask: np.ndarray) -> np.ndarray:
    return np.insert(mask, 0, False)[:-1]
