"""Text encoding on executors with a pretrained tokenizer from the `tokenizers` library."""

import json
import os
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from ledgerlens.errors import InputError
from ledgerlens.llm.corpus import byte_lengths, slice_by_size
from ledgerlens.llm.ragged import Ragged, sizes_to_offsets

REMEMBERED_SEGMENT_BYTES = 16 << 20
_BYTES_PER_CALL = 1 << 10
_WORDS_PER_CALL = 64
_PLAIN_WORD_PATTERN = r"^[ \n][\pL\pN\pP\pS]+$"
_SPLIT_PUNCTUATION = ".,"

# ASCII whitespace bytes, and the UTF-8 lead bytes of all other whitespace, keyed by sequence length.
_ASCII_WHITESPACE = b"\t\n\v\f\r "
_WHITESPACE_LEAD_BYTES = {2: b"\xc2", 3: b"\xe1\xe2\xe3"}


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise InputError(f"Name the folder that holds {name}, or set TOKENIZER_DIR.")
    return str(Path(directory, name))


class TextEncoder:
    """A tokenizer that is broadcast to executors. It does not add special tokens, pad or truncate.

    The tokenizer file only needs to exist on the driver.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        config |= {"truncation": None, "padding": None, "post_processor": None}
        self.longest_added_token = max(
            (len(token["content"]) for token in config["added_tokens"]), default=0
        )
        self._encodes_words_alone = _encodes_words_alone(config)
        self._settings = spark.sparkContext.broadcast(json.dumps(config))
        self._forget()

    @cached_property
    def tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return Tokenizer.from_str(self._settings.value)

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length of each token, indexed by id. A byte-level vocabulary represents each byte as one character."""
        sizes = {
            token_id: len(token)
            for token, token_id in self.tokenizer.get_vocab().items()
        }
        sizes |= {
            token_id: len(token.content.encode())
            for token_id, token in self.tokenizer.get_added_tokens_decoder().items()
        }
        return np.array([sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)])

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text, identical to the library's output.

        If tokenization never crosses word boundaries, each distinct word is encoded only once.
        """
        if not self._encodes_words_alone:
            return self._encode_each(texts)
        text_bytes = Ragged.of_bytes(texts)
        boundaries = _find_word_boundaries(text_bytes)
        segments = pc.dictionary_encode(
            Ragged(text_bytes.values, boundaries).as_binaries()
        )
        ids = self._recall(segments.dictionary.cast(pa.string())).take(
            segments.indices.to_numpy()
        )
        return Ragged(
            ids.values, ids.offsets[np.searchsorted(boundaries, text_bytes.offsets)]
        )

    def _encode_each(self, texts: pa.Array) -> Ragged:
        values, sizes = [np.zeros(0, "<u4")], []
        for batch_slice in slice_by_size(byte_lengths(texts), _BYTES_PER_CALL):
            strings = texts[batch_slice].to_numpy(zero_copy_only=False).tolist()
            ids = [
                encoding.ids
                for encoding in self.tokenizer.encode_batch_fast(
                    strings, add_special_tokens=False
                )
            ]
            values.append(np.fromiter(chain.from_iterable(ids), "<u4"))
            sizes += map(len, ids)
        return Ragged(np.concatenate(values), sizes_to_offsets(sizes))

    def _encode_words(self, words: pa.Array) -> Ragged:
        """Encode whitespace-prefixed words in concatenated batches to reduce the number of tokenizer calls."""
        word_bytes = Ragged.of_bytes(words)
        batches = Ragged(
            word_bytes.values,
            np.append(word_bytes.offsets[:-1:_WORDS_PER_CALL], word_bytes.offsets[-1]),
        )
        ids = self._encode_each(batches.as_binaries().cast(pa.string())).values
        return Ragged(
            ids,
            np.searchsorted(
                sizes_to_offsets(self._token_bytes[ids]), word_bytes.offsets
            ),
        )

    def _recall(self, segments: pa.Array) -> Ragged:
        if self._known.nbytes > REMEMBERED_SEGMENT_BYTES:
            self._forget()
        cache_indices = np.full(len(segments) + 1, -1)
        cache_indices[
            pc.index_in(self._known, segments).fill_null(len(segments)).to_numpy()
        ] = np.arange(len(self._known))
        cache_misses = np.flatnonzero(cache_indices[:-1] < 0)
        is_word = pc.match_substring_regex(
            segments.take(cache_misses), _PLAIN_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        for indices, encode_fn in (
            (cache_misses[is_word], self._encode_words),
            (cache_misses[~is_word], self._encode_each),
        ):
            cache_indices[indices] = len(self._known) + np.arange(len(indices))
            self._known = pa.concat_arrays([self._known, segments.take(indices)])
            self._known_ids = self._known_ids.followed_by(
                encode_fn(segments.take(indices))
            )
        return self._known_ids.take(cache_indices[:-1])

    def _forget(self) -> None:
        self._known = pa.array([], pa.string())
        self._known_ids = Ragged(np.zeros(0, "<u4"), sizes_to_offsets([]))


def _encodes_words_alone(config: dict) -> bool:
    """Return whether this is plain byte-level BPE, which splits at every offset from `_find_word_boundaries`."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]

    def may_cross_boundary(token: dict) -> bool:
        has_boundary = any(
            char.isspace() or char in _SPLIT_PUNCTUATION for char in token["content"]
        )
        return (
            has_boundary or token["lstrip"] or token["rstrip"] or token["single_word"]
        )

    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not (
            model.get("continuing_subword_prefix")
            or model.get("end_of_word_suffix")
            or model.get("dropout")
        )
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and not any(map(may_cross_boundary, config["added_tokens"]))
    )


def _find_word_boundaries(text_bytes: Ragged) -> np.ndarray:
    """Return the byte offsets at which the texts can safely be split.

    These are text boundaries, ASCII whitespace known not to follow other whitespace, and periods or commas
    after a-z.
    """
    padded = np.concatenate([np.zeros(3, np.uint8), text_bytes.values])
    candidates = np.flatnonzero((padded[3:] <= ord(" ")) & (padded[2:-1] > ord(" ")))
    is_safe = np.isin(text_bytes.values[candidates], list(_ASCII_WHITESPACE))
    for length, lead_bytes in _WHITESPACE_LEAD_BYTES.items():
        is_safe &= ~np.isin(padded[candidates + 3 - length], list(lead_bytes))
    is_boundary = np.zeros(len(text_bytes.values) + 1, bool)
    is_boundary[candidates[is_safe]] = is_boundary[text_bytes.offsets] = True
    for punctuation in _SPLIT_PUNCTUATION.encode():
        is_boundary[:-1] |= (
            (padded[3:] == punctuation)
            & (padded[2:-1] >= ord("a"))
            & (padded[2:-1] <= ord("z"))
        )
    return np.flatnonzero(is_boundary)
