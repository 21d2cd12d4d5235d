"""Tokenize batches of short texts, caching token ids so BPE merges run only once per distinct word."""

import os
import string
from functools import cached_property, lru_cache
from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tokensieve.llm.arrays import (
    byte_mask,
    list_offsets,
    lengths_to_offsets,
    pack_lists,
    pack_strings,
    unpack_strings,
)

CACHE_BYTES = 48 << 20

_IS_LETTER_BYTE = bytes(chr(byte) in string.ascii_letters for byte in range(256))
_IS_PUNCTUATION_BYTE = bytes(chr(byte) in ".,;:!?#*$%&" for byte in range(256))

# Covers every type of word boundary, to detect tokenizers whose tokens span one.
_PROBE_TEXT = "It's a test, of the  words.\nOne\n\nmore: \tA1 22 333!? x; - .\n 'll é  b\nİ 中文. The end.\n"


@lru_cache(maxsize=1)
def cached_tokenizer(definition: str) -> "CachedTokenizer":
    """Return the per-worker tokenizer instance, so its word cache is reused across tasks."""
    # Spark allocates one core per task, but the library defaults to one thread per machine core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return CachedTokenizer(definition)


class CachedTokenizer:
    """Tokenizer with a size-bounded LRU word cache, built from a ``tokenizers`` JSON definition.

    Texts are split only at boundaries that standard BPE pre-tokenizers also use. Tokenizers that do not split at
    those boundaries fall back to encoding whole texts.
    """

    def __init__(self, definition: str, cache_bytes: int = CACHE_BYTES):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache_bytes = cache_bytes
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._idle_batches = np.zeros(0, np.int32)

        self._added = {
            token_id: token.content
            for token_id, token in self._tokenizer.get_added_tokens_decoder().items()
        }
        # In UTF-8, non-ASCII whitespace starts with one of these four lead bytes.
        ambiguous_bytes = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
        ambiguous_bytes += [token.encode()[0] for token in self._added.values()]
        self._begins_word = bytes(byte not in ambiguous_bytes for byte in range(256))
        self._cuts_at_words = self._encode_by_words(pa.array([_PROBE_TEXT]))[
            0
        ].as_py() == self.encode_one(_PROBE_TEXT)

    def encode_one(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's token ids without adding special tokens. Null texts yield empty lists."""
        # Arrow's allocator would otherwise retain several batches' worth of freed memory.
        pa.default_memory_pool().release_unused()
        return (
            self._encode_by_words(texts)
            if self._cuts_at_words
            else self._encode_each(texts.fill_null(""))
        )

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids to text, including special tokens.

        Null lists decode to empty strings. Null and unknown ids are skipped.
        """
        flat_ids, offsets = ids.flatten().fill_null(-1).to_numpy(), list_offsets(ids)
        if not (in_vocab := (flat_ids >= 0) & (flat_ids < len(self._tokens))).all():
            flat_ids, offsets = (
                flat_ids[in_vocab],
                lengths_to_offsets(in_vocab)[offsets],
            )
        if self._tokenizer.decoder is None and not self._tokens.null_count:
            return pc.binary_join(pack_lists(self._tokens.take(flat_ids), offsets), " ")
        sequences = (flat_ids[start:stop].tolist() for start, stop in pairwise(offsets))
        return pa.array(
            [
                self._tokenizer.decode(seq, skip_special_tokens=False)
                for seq in sequences
            ],
            pa.string(),
        )

    @cached_property
    def _tokens(self) -> pa.StringArray:
        return pa.array(
            map(
                self._tokenizer.id_to_token,
                range(max(self._tokenizer.get_vocab().values()) + 1),
            )
        )

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        chunks = [self._ids[:0]]
        for batch in batched(texts.to_numpy(zero_copy_only=False), 64):
            ids = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            chunks.append(
                pack_lists(
                    np.fromiter(chain(*ids), np.int32),
                    lengths_to_offsets(list(map(len, ids))),
                )
            )
        return pa.concat_arrays(chunks)

    def _encode_new(self, words: pa.Array) -> pa.ListArray:
        """Encode uncached words, concatenating them to amortize the per-call overhead.

        An added token is used as the separator because BPE merges never cross one.
        """
        for sep_id, sep_token in self._added.items():
            texts = [
                sep_token.join(batch) + sep_token
                for batch in batched(words.to_numpy(zero_copy_only=False), 128)
            ]
            ids = (
                self._encode_each(pa.array(texts, pa.large_string()))
                .flatten()
                .to_numpy()
            )
            if len(ends := np.flatnonzero(ids == sep_id)) == len(words):
                return pack_lists(
                    ids[ids != sep_id], np.append(0, ends - np.arange(len(ends)))
                )
        return self._encode_each(words)

    def _encode_by_words(self, texts: pa.Array) -> pa.ListArray:
        content, offsets = unpack_strings(texts)
        boundaries = self._word_offsets(content, offsets)
        words = pack_strings(content, boundaries).dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        return pack_lists(
            ids.values, ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)]
        )

    def _word_offsets(self, content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        is_letter, is_punct, is_word_start = (
            byte_mask(content, table)
            for table in (_IS_LETTER_BYTE, _IS_PUNCTUATION_BYTE, self._begins_word)
        )
        is_line_break = (content[:-1] == ord("\n")) & is_word_start[1:]
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[:-2] = (content[:-1] == ord(" ")) & is_word_start[
            1:
        ] | is_line_break
        is_boundary[1:-1] |= is_letter[:-1] & is_punct[1:] | is_line_break
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct words, encoding and caching any misses.

        The batch is smaller than the cache, so the hash table is built on the batch and probed with the cached words.
        """
        batch_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        hit_indices = np.flatnonzero(batch_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices[hit_indices]] = hit_indices
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))

        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_new(new_words.cast(pa.large_string()))]
        )
        self._idle_batches = np.pad(self._idle_batches + 1, (0, len(new_words)))
        self._idle_batches[hit_indices] = 0
        ids = self._ids.take(cache_indices)
        while self._words.nbytes + self._ids.nbytes > self._cache_bytes:
            self._forget_older_half()
        return ids

    def _forget_older_half(self) -> None:
        recent_indices = np.argsort(self._idle_batches, kind="stable")[
            : len(self._words) // 2
        ]
        self._words, self._ids = self._words.take(recent_indices), self._ids.take(
            recent_indices
        )
        self._idle_batches = self._idle_batches[recent_indices]
