"""Byte-pair encoding (BPE) and decoding using a ``tokenizer.json`` file.

A short word is stored as a contiguous array of parts, alongside an array of the merge ranks at
their boundaries. Each step scans for the lowest rank, deletes that boundary and recomputes the two
adjacent ranks, until no merge applies. Steps are vectorized across all words with the same number
of parts, one word per matrix row, and a per-task cache avoids re-encoding common words.

Normalization and pre-tokenization depend on Unicode tables, so they are delegated to the
tokenizers library. No shuffle is required.
"""

import heapq
import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fallowkeep.functions.columns import named
from fallowkeep.llm.batches import (
    sizes_to_offsets,
    chunk_by_size,
    frugal,
    concat_ranges,
    chunk_texts,
)
from fallowkeep.llm.rows import restored, to_working_frame

# Scanning is quadratic in word length, so longer words keep their ranks in a heap.
SHORT_WORD_BYTES = 96
MAX_BATCH_BYTES = 1 << 20
MAX_BATCH_SPANS = 12_000
REMEMBERED_BYTES = 2 << 20
MAX_BATCH_IDS = 1 << 20
NO_MERGE = np.iinfo(np.int32).max

ASCII_SPACES = b" \t\n\v\f\r"
# UTF-8 lead bytes of all non-ASCII whitespace characters.
MULTIBYTE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def encode(
    docs: DataFrame,
    tokenizer_path: str,
    text_col: str = "text",
    match_special: bool = True,
) -> DataFrame:
    """Add an ``ids`` column of token ids, without truncating or adding special tokens.

    A null or empty text yields an empty array. Rows are encoded independently, so duplicate rows
    and null document ids are safe.

    Args:
        tokenizer_path: Path to a ``tokenizer.json`` file with a byte-level BPE model.
        match_special: Whether to encode special-token strings as their ids or as ordinary text.
    """
    tokenizer = BpeTokenizer(tokenizer_path, match_special)

    @frugal
    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return tokenizer.encode(batches)

    return docs.withColumn(
        "ids", F.arrow_udf(encode_batches, "array<int>")(named(text_col).cast("string"))
    )


def decode(df: DataFrame, tokenizer_path: str, ids: str = "ids") -> DataFrame:
    """Add a ``decoded`` column with the text of each row's token ids, including special tokens.

    Null and unknown ids are skipped, and a null array yields an empty string. Tokens are joined
    with spaces if the tokenizer defines no decoder. Invalid UTF-8 is replaced with U+FFFD.
    """
    tokenizer = BpeTokenizer(tokenizer_path)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sizes = pc.list_value_length(batch).fill_null(0).to_numpy()
            yield from (
                tokenizer.decode(batch[chunk])
                for chunk in chunk_by_size(sizes, MAX_BATCH_IDS)
            )

    return df.withColumn("decoded", F.arrow_udf(decode_batches, "string")(named(ids)))


def round_trip(
    docs: DataFrame, tokenizer_path: str, text_col: str = "text"
) -> DataFrame:
    """Run ``encode`` and ``decode`` in a single pass to show the text as a model will see it."""
    tokenizer = BpeTokenizer(tokenizer_path)

    @frugal
    def encode_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in tokenizer.encode(batches):
            yield pa.StructArray.from_arrays(
                [ids, tokenizer.decode(ids)], ["ids", "decoded"]
            )

    result = F.arrow_udf(encode_decode, "ids array<int>, decoded string")(
        named(text_col).cast("string")
    )
    output_cols = {"ids": F.col("trip.ids"), "decoded": F.col("trip.decoded")}
    return restored(to_working_frame(docs, trip=result), docs, output_cols)


class MergeRules:
    """Applies a vocabulary's BPE merge rules to words in rank order."""

    def __init__(self, rules: list[list[str]], ids: dict[str, int]) -> None:
        ranks = {
            ids[left] << 32 | ids[right]: rank
            for rank, (left, right) in enumerate(rules)
        }
        ranks[np.iinfo(np.int64).max] = NO_MERGE
        self._rank_of_pair = ranks
        self._pairs = np.array(sorted(ranks), np.int64)
        self._ranks = np.array([ranks[pair] for pair in self._pairs.tolist()], np.int32)
        self._merged = np.array([ids[left + right] for left, right in rules], np.int32)

    def apply(
        self, symbols: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge concatenated words of the given ``sizes``; return tokens and per-word counts."""
        starts = sizes_to_offsets(sizes)[:-1]
        tokens = symbols.copy()
        counts = sizes.copy()
        short = self._short(symbols, starts, sizes)
        long = self._long(symbols, starts, sizes)
        for word_idx, parts in chain(short, long):
            counts[word_idx] = parts.shape[1]
            tokens[starts[word_idx, None] + np.arange(parts.shape[1])] = parts
        return tokens[concat_ranges(starts, counts)], counts

    def _short(
        self, symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> Iterator[tuple]:
        """Merge short words as matrix rows, yielding the indices and parts of finished words.

        Each step shrinks the matrix by one column, and a word is added once the width equals its
        length. ``ranks[w, n]`` is the rank of the boundary before ``parts[w, n]``. The two outer
        boundaries never merge.
        """
        max_width = min(sizes.max(initial=0), SHORT_WORD_BYTES)
        word_idx = np.empty(0, np.int64)
        parts = np.empty((0, max_width), np.int32)
        ranks = np.empty((0, max_width + 1), np.int32)
        for width in range(max_width, 0, -1):
            new_word_idx = np.flatnonzero(sizes == width)
            new_parts = symbols[starts[new_word_idx, None] + np.arange(width)]
            new_ranks = np.full((len(new_word_idx), width + 1), NO_MERGE, np.int32)
            new_ranks[:, 1:-1] = self._rank(new_parts[:, :-1], new_parts[:, 1:])
            word_idx = np.concatenate((word_idx, new_word_idx))
            parts = np.vstack((parts, new_parts))
            ranks = np.vstack((ranks, new_ranks))

            merge_pos = ranks.argmin(axis=1)
            active = merge_pos > 0
            yield word_idx[~active], parts[~active]
            word_idx = word_idx[active]
            parts, ranks = self._delete_boundaries(
                parts[active], ranks[active], merge_pos[active]
            )

    def _delete_boundaries(
        self, parts: np.ndarray, ranks: np.ndarray, merge_pos: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the two parts around each row's ``merge_pos`` and recompute the adjacent ranks."""
        num_rows, width = parts.shape
        parts[np.arange(num_rows), merge_pos - 1] = self._merged[
            ranks[np.arange(num_rows), merge_pos]
        ]
        keep_mask = np.arange(width + 1) != merge_pos[:, None]
        parts = parts[keep_mask[:, :-1]].reshape(num_rows, width - 1)
        ranks = ranks[keep_mask].reshape(num_rows, width)
        for adjacent_pos in (merge_pos - 1, merge_pos):
            rows = np.flatnonzero((adjacent_pos > 0) & (adjacent_pos < width - 1))
            cols = adjacent_pos[rows]
            ranks[rows, cols] = self._rank(parts[rows, cols - 1], parts[rows, cols])
        return parts, ranks

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[indices] == pairs, self._ranks[indices], NO_MERGE)

    def _long(
        self, symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> Iterator[tuple]:
        for word_idx in np.flatnonzero(sizes > SHORT_WORD_BYTES):
            parts = self._merge_by_heap(
                symbols[starts[word_idx] :][: sizes[word_idx]].tolist()
            )
            yield np.array([word_idx]), np.array([parts])

    def _merge_by_heap(self, parts: list[int | None]) -> list[int]:
        """Merge one word of any length using a heap, in the same merge order as ``_short``."""
        end = len(parts)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))

        def get_pair_rank(pos: int) -> int | None:
            if pos < 0 or parts[pos] is None or next_pos[pos] == end:
                return None
            return self._rank_of_pair.get(parts[pos] << 32 | parts[next_pos[pos]])

        heap = sorted(
            (rank, i) for i in range(end) if (rank := get_pair_rank(i)) is not None
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_pair_rank(pos) != rank:
                continue
            parts[pos], parts[next_pos[pos]] = int(self._merged[rank]), None
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for adjacent_pos in (prev_pos[pos], pos):
                if (rank := get_pair_rank(adjacent_pos)) is not None:
                    heapq.heappush(heap, (rank, adjacent_pos))
        return [part for part in parts if part is not None]


class SpanCache:
    """Caches the token ids of the first distinct spans a task sees, which include the common ones.

    Spans that do not fit within ``REMEMBERED_BYTES`` are re-encoded in every call they appear in.
    """

    def __init__(self, encode_spans: Callable[[pa.Array], pa.ListArray]) -> None:
        self._encode = encode_spans
        self._spans = pa.array([], pa.large_binary())
        self._ids = encode_spans(self._spans)

    def ids_of(self, spans: pa.Array) -> pa.ListArray:
        """Return the token ids of each span, encoding each distinct cache miss only once."""
        dict_array = spans.dictionary_encode()
        # The cache is the larger side, so use it to probe the batch's distinct spans.
        matches = (
            pc.index_in(self._spans, dict_array.dictionary).fill_null(-1).to_numpy()
        )
        cache_idx = np.full(len(dict_array.dictionary), -1)
        cache_idx[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = np.flatnonzero(cache_idx < 0)
        cache_idx[misses] = len(self._spans) + np.arange(len(misses))

        uncached = dict_array.dictionary.take(misses)
        chunks = (
            uncached[i : i + MAX_BATCH_SPANS]
            for i in range(0, len(uncached), MAX_BATCH_SPANS)
        )
        ids = pa.concat_arrays([self._ids, *map(self._encode, chunks)])
        all_spans = pa.concat_arrays([self._spans, uncached])
        num_cached = np.count_nonzero(
            pc.binary_length(all_spans).to_numpy().cumsum() <= REMEMBERED_BYTES
        )
        self._spans, self._ids = all_spans[:num_cached], ids[:num_cached]
        return ids.take(cache_idx[dict_array.indices.to_numpy()])


class BpeTokenizer:
    """Byte-level BPE tokenizer for Arrow arrays. An instance is about the size of its file."""

    def __init__(self, path: str, match_special: bool = True) -> None:
        config_json = Path(path).read_text(encoding="utf-8")
        config = json.loads(config_json)
        hf_tokenizer = Tokenizer.from_str(config_json)
        model = _validate_tokenizer_config(config)
        ids = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        rules = [
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        ]
        self._merges = MergeRules(rules, ids)
        self._normalizer = hf_tokenizer.normalizer
        self._pre_tokenizer = hf_tokenizer.pre_tokenizer

        byte_decoder = _unicode_to_bytes()
        self._inner_ids, self._final_ids = np.zeros(
            (2, max(map(ord, byte_decoder)) + 1), np.int32
        )
        for char in byte_decoder:
            self._inner_ids[ord(char)] = ids[char]
            self._final_ids[ord(char)] = ids[char + word_suffix]

        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._special = added_tokens if match_special else {}
        longest_first = sorted(self._special, key=len, reverse=True)
        self._find_special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._opens_word = np.arange(256) > ord(" ")
        self._opens_word[
            [
                *MULTIBYTE_SPACE_LEAD_BYTES,
                *(token.encode()[0] for token in added_tokens),
            ]
        ] = False
        self._require_independent_spans()

        has_decoder = config["decoder"] is not None
        id_to_bytes = {
            token_id: (
                bytes(map(byte_decoder.get, token)) if has_decoder else token.encode()
            )
            for token, token_id in ids.items()
        } | {token_id: token.encode() for token, token_id in added_tokens.items()}
        self._spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.binary()
        )
        self._between_tokens = b"" if has_decoder else b" "

    def encode(self, batches: Iterable[pa.Array]) -> Iterator[pa.ListArray]:
        """Yield the token ids of each text, in chunks of bounded size."""
        cache = SpanCache(self._span_ids)
        for texts in batches:
            for chunk in chunk_texts(texts, MAX_BATCH_BYTES):
                spans = self._spans(texts[chunk])
                span_ids = cache.ids_of(spans.values)
                yield pa.ListArray.from_arrays(
                    span_ids.offsets.take(spans.offsets), span_ids.values
                )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to a string."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self._spellings.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._spellings)))
        )
        offsets = sizes_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        if tokens.null_count:
            offsets = sizes_to_offsets(tokens.is_valid().to_numpy(False))[offsets]
            tokens = tokens.drop_null()
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens), self._between_tokens
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _spans(self, texts: pa.Array) -> pa.ListArray:
        """Split each text before the whitespace that precedes a word, a boundary no token crosses."""
        texts = pa.concat_arrays([texts.fill_null("").cast(pa.large_binary())])
        text_offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
        data = np.frombuffer(texts.buffers()[2], np.uint8, text_offsets[-1])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (
            np.isin(data[:-1], list(ASCII_SPACES)) & self._opens_word[data[1:]]
        )
        is_boundary[text_offsets] = True
        span_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(span_offsets), texts.buffers()[2]]
        spans = pa.Array.from_buffers(pa.large_binary(), len(span_offsets) - 1, buffers)
        return pa.ListArray.from_arrays(
            np.searchsorted(span_offsets, text_offsets), spans
        )

    def _words(self, span: str) -> list[str | int]:
        """Pre-tokenize a span into byte-level words, with special tokens replaced by their ids."""
        words = []
        for i, part in enumerate(self._find_special.split(span)):
            if i % 2:
                words.append(self._special[part])
            else:
                normalized = (
                    self._normalizer.normalize_str(part) if self._normalizer else part
                )
                words += [
                    word for word, _ in self._pre_tokenizer.pre_tokenize_str(normalized)
                ]
        return words

    def _span_ids(self, spans: pa.Array) -> pa.ListArray:
        span_words = [
            self._words(span.decode(errors="replace")) for span in spans.to_numpy(False)
        ]
        words = list(chain.from_iterable(span_words))
        distinct_words = [
            word for word in dict.fromkeys(words) if isinstance(word, str)
        ]
        sizes = np.fromiter(map(len, distinct_words), np.int64, len(distinct_words))
        code_points = np.frombuffer("".join(distinct_words).encode("utf-16-le"), "<u2")
        symbols = self._inner_ids[code_points]
        last_pos = sizes_to_offsets(sizes)[1:] - 1
        symbols[last_pos] = self._final_ids[code_points[last_pos]]
        tokens, counts = self._merges.apply(symbols, sizes)

        special_ids = list(self._special.values())
        merged = pa.ListArray.from_arrays(sizes_to_offsets(counts), tokens)
        lookup = pa.concat_arrays(
            [merged, pa.array([[token] for token in special_ids], merged.type)]
        )
        word_to_idx = {word: i for i, word in enumerate(distinct_words + special_ids)}
        ids_by_word = lookup.take(
            np.fromiter(map(word_to_idx.get, words), np.int64, len(words))
        )
        offsets = sizes_to_offsets(
            np.fromiter(map(len, span_words), np.int64, len(span_words))
        )
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(offsets), ids_by_word.values
        )

    def _require_independent_spans(self) -> None:
        sample = "It's  a test.\n\nOf 123 spans,\tcut \n here " + " ".join(
            self._special
        )
        spans = self._spans(pa.array([sample])).values.to_pylist()
        if self._words(sample) != [
            word for span in spans for word in self._words(span.decode())
        ]:
            raise ValueError(
                "vocabularies whose words reach across white space are not supported"
            )


def _validate_tokenizer_config(config: dict) -> dict:
    """Return the model config, rejecting unsupported options that would silently give wrong ids."""
    model = config["model"]
    decoder = config["decoder"]
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    if (
        model.get("type", "BPE") != "BPE"
        or "ByteLevel" not in json.dumps(config["pre_tokenizer"])
        or any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        or any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
        or (
            config["normalizer"]
            and any(t["normalized"] for t in config["added_tokens"])
        )
        or (decoder and decoder["type"] != "ByteLevel")
    ):
        raise ValueError("only plain byte-level BPE vocabularies are supported")
    return model


def _unicode_to_bytes() -> dict[str, int]:
    """Map each character of the byte-level BPE alphabet to the byte it represents.

    Visible Latin-1 characters represent themselves; the remaining bytes are assigned code points
    starting at U+0100.
    """
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {
        chr(256 + i): b for i, b in enumerate(remapped)
    }
