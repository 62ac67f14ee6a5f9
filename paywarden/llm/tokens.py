"""Batch tokenization with a word-level cache to avoid tokenizing the same word repeatedly."""

import os
import re
from collections.abc import Iterator
from itertools import batched, chain, pairwise
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from paywarden.llm.words import to_binary_array, from_binary_array, sizes_to_offsets

ID_TYPE = np.dtype("<u4")
CACHED_WORDS, CACHED_WORD_BYTES = 600_000, 32
WORDS_PER_CALL = 64

_CLOSING_PUNCTUATION = ".,;:!?"
# All possible final bytes of a UTF-8 encoded whitespace character.
_WHITESPACE_FINAL_BYTES = bytes(
    {chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()}
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class CachingTokenizer:
    """Produces the same ids as `Tokenizer.encode` without added special tokens, several times faster.

    A byte-level BPE never merges a word with the following space, or a letter with the following punctuation.
    Texts are split at these boundaries, and the ids of short segments are cached. Other tokenizers fall back to
    encoding whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cuts_words = _preserves_word_boundaries(self._tokenizer)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int64)
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return the token ids of each UTF-8 text. Malformed bytes are decoded as the replacement character."""
        decoded = [text.decode(errors="replace") for text in texts]
        if not self._cuts_words:
            return [np.array(ids, ID_TYPE) for ids in self._ids(decoded)]
        texts = [text.encode() for text in decoded]
        joined = b"".join(texts)
        text_offsets = sizes_to_offsets([len(text) for text in texts])
        is_boundary = _word_start_mask(joined)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = to_binary_array(joined, boundaries).dictionary_encode()
        data, offsets = from_binary_array(
            self._looked_up(segments.dictionary).take(segments.indices)
        )
        ends = (
            offsets[np.searchsorted(boundaries, text_offsets[1:])] // ID_TYPE.itemsize
        )
        return np.split(data[: offsets[-1]].view(ID_TYPE), ends)[:-1]

    def _looked_up(self, unique_segments: pa.Array) -> pa.Array:
        """Return each segment's token ids. The cache never evicts, since frequent words tend to be seen early."""
        segments = unique_segments.to_numpy(zero_copy_only=False)
        cached_ids = pa.array(list(map(self._known.get, segments)), pa.large_binary())
        cache_misses = segments[cached_ids.is_null().to_numpy(zero_copy_only=False)]
        new_ids = self._tokenized(cache_misses)
        if len(self._known) < CACHED_WORDS:
            entries = zip(cache_misses, new_ids.to_numpy(zero_copy_only=False))
            self._known.update(
                entry for entry in entries if len(entry[0]) <= CACHED_WORD_BYTES
            )
        return pc.replace_with_mask(cached_ids, cached_ids.is_null(), new_ids)

    def _tokenized(self, segments: np.ndarray) -> pa.Array:
        """Tokenize segments, concatenating them where the tokenizer would split anyway to avoid slow per-word calls."""
        joined = b"".join(segments)
        offsets = sizes_to_offsets(list(map(len, segments)))
        chunk_offsets = offsets[
            ~_word_start_mask(joined)[offsets]
            | (np.arange(len(offsets)) % WORDS_PER_CALL == 0)
        ]
        chunks = [
            joined[start:end].decode()
            for start, end in pairwise(chunk_offsets.tolist())
        ]
        ids = np.fromiter(chain.from_iterable(self._ids(chunks)), ID_TYPE)
        return to_binary_array(
            ids,
            np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)
            * ID_TYPE.itemsize,
        )

    def _ids(self, texts: list[str]) -> Iterator[list[int]]:
        for batch in batched(texts, 256):
            yield from (
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            )


def _preserves_word_boundaries(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    is_plain_byte_level = (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    crosses_boundary = [
        token.lstrip
        or token.rstrip
        or token.single_word
        or re.search(f"[^!-~]|[{_CLOSING_PUNCTUATION}]", token.content)
        for token in tokenizer.get_added_tokens_decoder().values()
    ]
    covers_all_bytes = set("".join(tokenizer.get_vocab())) == set(ByteLevel.alphabet())
    return (
        is_plain_byte_level
        and covers_all_bytes
        and tokenizer.normalizer is None
        and not any(crosses_boundary)
    )


def _word_start_mask(data: bytes) -> np.ndarray:
    def byte_mask(byte_values: bytes) -> np.ndarray:
        return np.frombuffer(
            data.translate(bytes(byte in byte_values for byte in range(256))), bool
        )

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ~byte_mask(_WHITESPACE_FINAL_BYTES)[:-1] & byte_mask(b" ")[1:]
    is_boundary[1:-1] |= (
        byte_mask(ascii_letters.encode())[:-1]
        & byte_mask(_CLOSING_PUNCTUATION.encode())[1:]
    )
    return is_boundary
