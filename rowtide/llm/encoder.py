"""Encode text with a ``tokenizers`` file, caching the token ids of each distinct word."""

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from rowtide.llm.ragged import lengths_to_offsets, pack, unpack

# Per-worker cache limits: the number of words and the bytes per word. Frequent words appear early,
# so no eviction is needed.
MAX_CACHED_WORDS = 700_000
MAX_CACHED_WORD_BYTES = 40
# Number of uncached words concatenated into each tokenizer call.
WORDS_PER_CALL = 200

_SPACE = 0x20
# Leading bytes of UTF-8 characters that are guaranteed not to be whitespace.
_STARTS_WORD = np.zeros(256, bool)
_STARTS_WORD[0x21:0x7F] = _STARTS_WORD[0xC3:0xE1] = _STARTS_WORD[0xE4:0xF5] = True


class Encoder:
    """Caching encoder whose ids exactly match ``Tokenizer.encode(text, add_special_tokens=False)``.

    A byte-level BPE tokenizer starts a new token at every space that precedes a word. Texts can
    therefore be split there and the words looked up in a cache, which is several times faster than
    retokenizing them. Other tokenizer types fall back to encoding whole texts. As in
    ``tokenizers``, a special token that appears literally in a text gets its own id.
    """

    def __init__(self, tokenizer_path: str) -> None:
        self._tokenizer = Tokenizer.from_file(tokenizer_path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cuts_words = _splits_on_word_boundaries(
            json.loads(self._tokenizer.to_str())
        )
        vocabulary = self._tokenizer.get_vocab()
        self.id_count = max(vocabulary.values()) + 1
        # Byte-level token strings have one character per byte.
        self._token_bytes = np.zeros(self.id_count, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        # The cache stays resident in idle workers, and Arrow arrays use a fifth of a dict's memory.
        self._words = self._ids = pa.array([], pa.binary())

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return the uint32 token ids of each text. Texts must be valid UTF-8."""
        if not self._cuts_words:
            return [self._tokenize(text) for text in texts]
        content = np.frombuffer(b"".join(texts), np.uint8)
        text_offsets = lengths_to_offsets(list(map(len, texts)))
        is_boundary = np.zeros(len(content) + 1, bool)
        spaces = np.flatnonzero(content[:-1] == _SPACE)
        is_boundary[spaces] = _STARTS_WORD[content[spaces + 1]]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pack(content, word_offsets).dictionary_encode()
        word_ids = self._look_up(words.dictionary).cast(pa.large_binary())
        pa.default_memory_pool().release_unused()
        ids, id_offsets = unpack(word_ids.take(words.indices), np.uint32)
        return np.split(
            ids, id_offsets[np.searchsorted(word_offsets, text_offsets[1:-1])]
        )

    def _tokenize(self, text: bytes) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )
        return np.array(encoding.ids, np.uint32)

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return serialized token ids for the given distinct words, tokenizing any cache misses."""
        word_indices = pc.index_in(self._words, value_set=words)
        cached_indices = word_indices.drop_null().to_numpy()
        is_new = np.ones(len(words), bool)
        is_new[cached_indices] = False
        content, offsets = unpack(words, np.uint8)
        first_bytes = content[offsets[:-1]]
        second_bytes = content[np.minimum(offsets[:-1] + 1, offsets[1:] - 1)]
        is_batchable = (first_bytes == _SPACE) & _STARTS_WORD[second_bytes]
        batched_indices = np.flatnonzero(is_new & is_batchable)
        unbatched_indices = np.flatnonzero(is_new & ~is_batchable)

        batched_words = words.take(batched_indices)
        batched_ids = self._together(batched_words)
        unbatched_ids = [
            self._tokenize(word).tobytes()
            for word in words.take(unbatched_indices).to_pylist()
        ]
        id_arrays = [
            self._ids.filter(word_indices.is_valid()),
            batched_ids,
            pa.array(unbatched_ids, pa.binary()),
        ]
        self._remember(batched_words, batched_ids)
        return pa.concat_arrays(id_arrays).take(
            np.concatenate(
                (cached_indices, batched_indices, unbatched_indices)
            ).argsort()
        )

    def _together(self, words: pa.Array) -> pa.Array:
        """Tokenize space-prefixed words in concatenated batches, then split the ids by word."""
        content, offsets = unpack(words, np.uint8)
        texts = np.split(content, offsets[WORDS_PER_CALL::WORDS_PER_CALL])
        ids = np.concatenate([self._tokenize(text.tobytes()) for text in texts])
        return pack(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _remember(self, words: pa.Array, ids: pa.Array) -> None:
        if len(self._words) < MAX_CACHED_WORDS:
            is_cacheable = pc.less_equal(pc.binary_length(words), MAX_CACHED_WORD_BYTES)
            self._words = pa.concat_arrays([self._words, words.filter(is_cacheable)])
            self._ids = pa.concat_arrays([self._ids, ids.filter(is_cacheable)])


def _splits_on_word_boundaries(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and model["type"] == "BPE"
        and not any(model[option] for option in unsupported_options)
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(map(_is_single_word_token, config["added_tokens"]))
    )


def _is_single_word_token(added_token: dict) -> bool:
    is_context_sensitive = any(
        added_token[option] for option in ("lstrip", "rstrip", "single_word")
    )
    content = added_token["content"]
    return (
        not is_context_sensitive and content.isascii() and content.split() == [content]
    )


@lru_cache(maxsize=1)
def shared_encoder(tokenizer_path: str) -> Encoder:
    """Return a per-process encoder, so later tasks on the same worker reuse its cache."""
    return Encoder(tokenizer_path)
