"""Byte-level BPE encoding and decoding, in batched merge rounds.

A task splits a few megabytes of text into words and concatenates the distinct ones into one array
of symbols. Each round merges the lowest-ranked pair of every word and removes finished words from
the array. Ranks are looked up by binary search over the sorted pair keys. No shuffle is required.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, make_valid_utf8
from pyspark.sql.types import StructType

from tapewire.llm.arrays import lengths_to_offsets, find_run_starts
from tapewire.llm.columns import null_to_empty

# Byte-level pre-tokenization splits text into words. Merges never cross word boundaries.
_PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NO_MERGE = np.iinfo(np.int32).max
_CONVERSION_CHUNK_SIZE = 2_000_000


def _build_byte_alphabet() -> list[str]:
    """Return the character for each byte in a vocabulary file. Printable bytes map to themselves."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    substitutes = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in printable else next(substitutes)) for byte in range(0x100)
    ]


def _split_words(text: str) -> list[str]:
    if text.isascii() or "Cn" not in map(unicodedata.category, set(text)):
        return regex.findall(_PRETOKENIZER_PATTERN, text)
    # Regex engines disagree on recently added Unicode characters, so defer to the `tokenizers` engine.
    pre_tokenizer = tokenizers.pre_tokenizers.Split(
        tokenizers.Regex(_PRETOKENIZER_PATTERN), "isolated"
    )
    return [word for word, _ in pre_tokenizer.pre_tokenize_str(text)]


def _is_plain_byte_level(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    unsupported += [
        token[flag]
        for token in spec["added_tokens"]
        for flag in ("single_word", "lstrip", "rstrip")
    ]
    return (
        model["type"] == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(unsupported)
    )


class Vocabulary:
    """Lookup arrays built from a byte-level BPE `tokenizer.json`, about 1 MB per 50,000 ids."""

    def __init__(self, path: str) -> None:
        spec = json.loads(Path(path).read_text("utf-8"))
        if not _is_plain_byte_level(spec):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        vocab = spec["model"]["vocab"]
        alphabet = _build_byte_alphabet()
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.byte_ids = np.array([vocab[char] for char in alphabet], np.int32)

        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in spec["model"]["merges"]
        ]
        keys = np.array(
            [vocab[left] << 32 | vocab[right] for left, right in pairs], np.int64
        )
        self.pair_keys = np.sort(keys)
        self.pair_ranks = keys.argsort().astype(np.int32)
        self.merged_ids = np.array(
            [vocab[left + right] for left, right in pairs], np.int32
        )

        char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
        pieces = {token_id: token.encode() for token, token_id in self.special.items()}
        pieces |= {
            vocab[token]: bytes(map(char_to_byte.get, token))
            for token in vocab
            if token not in self.special
        }
        self.pieces = pa.array(
            [pieces.get(token_id, b"") for token_id in range(max(pieces) + 2)]
        )
        self.joinable = np.zeros((0x100, 0x100), bool)
        self.joinable[
            *zip(*{pair for piece in pieces.values() for pair in pairwise(piece)})
        ] = True

    def _words(self, text: str) -> list[str]:
        special_tokens = sorted(
            (token for token in self.special if token in text), key=len, reverse=True
        )
        if not special_tokens:
            return _split_words(text)
        parts = enumerate(
            regex.split(f"({'|'.join(map(regex.escape, special_tokens))})", text)
        )
        return [
            word
            for i, part in parts
            for word in ([part] if i % 2 else _split_words(part))
        ]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        indices = self.pair_keys.searchsorted(keys) % len(self.pair_keys)
        return np.where(
            self.pair_keys[indices] == keys, self.pair_ranks[indices], _NO_MERGE
        )

    def _merge(self, symbols: np.ndarray, word_ids: np.ndarray) -> pa.ListArray:
        """Apply BPE merges to all words until no word has a mergeable pair."""
        finished = [(symbols[:0], word_ids[:0])]
        ranks = np.full(len(symbols), _NO_MERGE, np.int32)
        changed = np.ones(len(symbols), bool)
        while len(symbols):
            stale_idx = (
                (changed[:-1] | changed[1:]) & (word_ids[:-1] == word_ids[1:])
            ).nonzero()[0]
            ranks[stale_idx] = self._ranks(symbols[stale_idx], symbols[stale_idx + 1])
            word_starts = find_run_starts(word_ids)
            min_ranks = np.minimum.reduceat(ranks, word_starts).repeat(
                np.diff(word_starts, append=len(symbols))
            )
            is_active = min_ranks != _NO_MERGE
            finished.append((symbols[~is_active], word_ids[~is_active]))

            merge_idx = (is_active & (ranks == min_ranks)).nonzero()[0]
            # Pairs overlap in a run of identical symbols, so merge alternate pairs from the left.
            run_starts = find_run_starts(merge_idx - np.arange(len(merge_idx)))
            merge_idx = merge_idx[
                (
                    merge_idx
                    - merge_idx[run_starts].repeat(
                        np.diff(run_starts, append=len(merge_idx))
                    )
                )
                % 2
                == 0
            ]
            changed = np.zeros(len(symbols), bool)
            symbols[merge_idx], ranks[merge_idx] = (
                self.merged_ids[ranks[merge_idx]],
                _NO_MERGE,
            )
            changed[merge_idx], is_active[merge_idx + 1] = True, False
            active_idx = is_active.nonzero()[0]
            symbols = symbols[active_idx]
            word_ids = word_ids[active_idx]
            ranks = ranks[active_idx]
            changed = changed[active_idx]
        tokens, token_word_ids = map(np.concatenate, zip(*finished))
        return pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(token_word_ids)),
            tokens[token_word_ids.argsort(kind="stable")],
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words, splitting at byte pairs found in no token so even long words need few merge rounds."""
        lengths = pc.binary_length(words).to_numpy()
        word_bytes = np.frombuffer(words.buffers()[2], np.uint8, lengths.sum())
        starts = lengths_to_offsets(lengths)[:-1]
        is_segment_start = ~self.joinable[np.roll(word_bytes, 1), word_bytes]
        is_segment_start[starts] = True
        symbols = self.byte_ids[word_bytes]
        segment_ids = is_segment_start.cumsum(dtype=np.int32) - 1
        for token, token_id in self.special.items():
            if (word_idx := words.index(token).as_py()) >= 0:
                symbols[starts[word_idx] : starts[word_idx] + lengths[word_idx]] = [
                    token_id
                ] + [-1] * (lengths[word_idx] - 1)
        segments = self._merge(symbols[symbols >= 0], segment_ids[symbols >= 0])
        word_boundaries = np.append(segment_ids[starts], len(segments))
        return pa.ListArray.from_arrays(
            segments.offsets.take(word_boundaries), segments.values
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        word_lists = [self._words(text) for text in texts.to_pylist()]
        words = pa.array(
            list(chain.from_iterable(word_lists)), pa.string()
        ).dictionary_encode()
        tokens = self._encode_words(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            tokens.offsets.take(lengths_to_offsets([*map(len, word_lists)])),
            tokens.values,
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self.pieces) - 1
        pieces = self.pieces.take(
            np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
        )
        piece_lists = pa.ListArray.from_arrays(
            lengths_to_offsets(ids.value_lengths().to_numpy()), pieces
        )
        texts = pc.binary_join(piece_lists, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def _convert_batches(
    batches: Iterator[pa.RecordBatch], column: str, convert: Callable
) -> Iterator:
    for batch in batches:
        length_fn = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        chunk_starts = find_run_starts(
            lengths_to_offsets(length_fn(batch[column]).to_numpy())[:-1]
            // _CONVERSION_CHUNK_SIZE
        )
        for start, stop in pairwise([*chunk_starts, len(batch)]):
            chunk = batch[start:stop].drop_columns(column)
            for name, values in convert(batch[column][start:stop]).items():
                chunk = chunk.append_column(name, values)
            yield chunk


def _convert_column(
    df: DataFrame, column: str, convert: Callable[[pa.Array], dict], added_schema: str
) -> DataFrame:
    """Replace `column` with the columns in `added_schema`, converting it in bounded chunks."""
    fields = StructType.fromDDL(added_schema).fields
    df = df.drop(*[field.name for field in fields])
    # Rename pass-through columns to their positions, since names containing dots would be misparsed.
    renamed_df = df.toDF(
        *[name if name == column else str(i) for i, name in enumerate(df.columns)]
    )
    schema = StructType(renamed_df.drop(column).schema.fields + fields)
    converted_df = renamed_df.mapInArrow(
        partial(_convert_batches, column=column, convert=convert), schema
    )
    return converted_df.toDF(
        *df.drop(column).columns, *[field.name for field in fields]
    )


def encode(
    docs_df: DataFrame, vocabulary: Vocabulary, *, round_trip: bool = False
) -> DataFrame:
    """Replace each row's `text` with its token `ids`. With `round_trip`, also add the `decoded` text.

    Null and empty texts produce no tokens, and nothing is truncated, padded or added. A special
    token's string in a text is encoded as that token. Existing columns with the output names are
    overwritten; all other columns and duplicate rows are preserved.
    """

    def convert(texts: pa.Array) -> dict[str, pa.Array]:
        ids = vocabulary.encode(texts)
        return (
            {"ids": ids, "decoded": vocabulary.decode(ids)}
            if round_trip
            else {"ids": ids}
        )

    sanitized_df = docs_df.withColumn("text", make_valid_utf8(null_to_empty("text")))
    return _convert_column(
        sanitized_df,
        "text",
        convert,
        "ids array<int>" + ", decoded string" * round_trip,
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace each row's token `ids` with the decoded `text`, including special tokens.

    A null array is treated as empty, null and unknown ids are skipped, and invalid UTF-8 is
    replaced with U+FFFD. Other columns and duplicate rows are preserved.
    """
    sanitized_df = df.withColumn(
        "ids", coalesce(col("ids").try_cast("array<int>"), array())
    )
    return _convert_column(
        sanitized_df, "ids", lambda ids: {"text": vocabulary.decode(ids)}, "text string"
    )
