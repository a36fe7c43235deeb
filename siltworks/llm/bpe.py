"""Vectorized byte-pair encoding (BPE) over ragged arrays.

All distinct pre-tokens in a batch are stored in one flat array. Each iteration merges the
lowest-ranked pair in every pre-token, so the iteration count depends on the longest word rather
than the number of words. Very long words are split into overlapping windows and merged the same
way. Token ids match those of the ``tokenizers`` library.
"""

from __future__ import annotations

import json
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from siltworks.llm.ragged import Ragged, lengths_to_offsets, concat_ranges

# Larger batches have fewer distinct words per byte but use more memory.
BATCH_BYTES = 8 * 1024 * 1024

# Built-in split pattern of the byte-level pre-tokenizer.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Split pattern and normalizers for vocabularies with an end-of-word suffix.
_WORD_END_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_END_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
# Above U+02FF, normalization and character classes may depend on a library's Unicode version.
_NON_LATIN_PATTERN = r"[^\x{0}-\x{2FF}]"
_LATIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"
_MATCHING_OPTIONS = ("single_word", "lstrip", "rstrip")
_NO_MERGE = np.iinfo(np.int32).max
_WORDS_PER_BATCH = 20_000
_LONG_WORD_BYTES = 4096
_WINDOW_STRIDE, _WINDOW_OVERLAP = 384, 128


def _byte_alphabet() -> list[str]:
    """Return the printable character that represents each byte in a byte-level vocabulary."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    unused_code_points = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in printable else next(unused_code_points))
        for byte in range(256)
    ]


class PreTokenizer:
    """Splits text into pre-tokens, which merges never cross. A special token is one pre-token."""

    def __init__(self, config: dict):
        tokenizer = Tokenizer.from_str(json.dumps(config))
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._pattern = regex.compile(_split_pattern(config))
        self._specials = {token["content"] for token in config["added_tokens"]}
        escaped = [
            regex.escape(text) for text in sorted(self._specials, key=len, reverse=True)
        ]
        self._around_specials = regex.compile(f"({'|'.join(escaped) or '(?!)'})")
        self._unusual = "|".join([_NON_LATIN_PATTERN, *escaped])
        self._bytes = {ord(char): byte for byte, char in enumerate(_byte_alphabet())}

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of pre-tokens and each text's offsets into it.

        Most texts are a single plain word, and so one pre-token; these take a vectorized fast path.
        """
        is_word = _matches(texts, _LATIN_WORD_PATTERN)
        words = texts.filter(is_word)
        splits = self._split_each(texts.filter(~is_word))
        if self._normalizer is not None:
            words = pc.utf8_lower(pc.ascii_ltrim(words, " "))
        counts = np.ones(len(texts), np.int64)
        counts[~is_word] = [len(parts) for parts in splits]
        flat_splits = pa.array(list(chain.from_iterable(splits)), words.type)
        pre_tokens = pa.concat_arrays([words, flat_splits])
        positions = np.argsort(np.repeat(~is_word, counts), kind="stable")
        return pre_tokens.take(
            np.argsort(positions, kind="stable")
        ), lengths_to_offsets(counts)

    def _split_each(self, texts: pa.Array) -> list[list[str]]:
        """Split plain Latin text by regex; otherwise use the slower ``tokenizers`` fallback."""
        findall = self._pattern.findall
        lowercase = self._normalizer is not None
        fallback_mask = _matches(texts, self._unusual).tolist()
        return [
            (
                self._split_by_library(text)
                if use_fallback
                else findall(text.lower() if lowercase else text)
            )
            for text, use_fallback in zip(
                texts.to_numpy(zero_copy_only=False), fallback_mask
            )
        ]

    def _split_by_library(self, text: str) -> list[str]:
        pre_tokens = []
        for part in self._around_specials.split(text):
            if part in self._specials:
                pre_tokens.append(part)
                continue
            normalized = (
                part
                if self._normalizer is None
                else self._normalizer.normalize_str(part)
            )
            for pre_token, _ in self._splitter.pre_tokenize_str(normalized):
                pre_tokens.append(
                    pre_token.translate(self._bytes).encode("latin-1").decode()
                )
        return pre_tokens


def _matches(texts: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)


def _split_pattern(config: dict) -> str:
    normalizer = config["normalizer"] or {}
    pre_tokenizer = config["pre_tokenizer"] or {}
    *split_steps, last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    if last_step.get("type") == "ByteLevel" and not last_step["add_prefix_space"]:
        if last_step["use_regex"] and not split_steps and not normalizer:
            return _BYTE_LEVEL_PATTERN
        pattern_matches = [step.get("pattern") for step in split_steps] == [
            {"Regex": _WORD_END_PATTERN}
        ]
        normalizers_match = normalizer.get("normalizers") == _WORD_END_NORMALIZERS
        if pattern_matches and normalizers_match and not last_step["use_regex"]:
            return _WORD_END_PATTERN
    raise ValueError(
        "only byte-level BPE, plain or lower-cased with word ends, is supported"
    )


class BytePairEncoder:
    """BPE encoder loaded from a ``tokenizers`` JSON file on the driver and serialized with tasks.

    No BOS or EOS tokens are added. A special token's string in the input is encoded as that token.
    """

    def __init__(self, path: str | Path):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        added_tokens = config["added_tokens"]
        unsupported = [
            model.get(name) for name in ("dropout", "continuing_subword_prefix")
        ]
        unsupported += [
            token[name] for token in added_tokens for name in _MATCHING_OPTIONS
        ]
        unsupported += [
            regex.search(r"\s|^\w+$", token["content"]) for token in added_tokens
        ]
        if model["type"] != "BPE" or model.get("ignore_merges") or any(unsupported):
            raise ValueError(f"{path} is not a plain BPE vocabulary")
        self._pre_tokenizer = PreTokenizer(config)

        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        self.size = max([*vocab.values(), *(token["id"] for token in added_tokens)]) + 1
        self._specials = pa.array(
            [token["content"] for token in added_tokens], pa.large_string()
        )
        self._special_ids = np.array([token["id"] for token in added_tokens], np.int32)
        self._byte_ids = np.array([vocab[char] for char in _byte_alphabet()], np.int32)
        self._last_byte_ids = np.array(
            [vocab[char + suffix] for char in _byte_alphabet()]
        )

        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        merge_table = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in merges], np.int32
        )
        left, right, self._merged_ids = merge_table.reshape(-1, 3).T
        self._pairs = pd.Index(self._pair_keys(left, right))

        # Merging all occurrences of a pair at once is safe only if no merge enables an earlier one.
        creation_rank = np.full(self.size, -1)
        ranks = np.arange(len(merge_table))
        np.maximum.at(creation_rank, self._merged_ids, ranks)
        if (np.maximum(creation_rank[left], creation_rank[right]) >= ranks).any():
            raise ValueError(
                f"{path} uses a token in a merge before the merge that makes it"
            )

        byte_lengths = [1] * self.size
        for left_id, right_id, merged_id in merge_table.tolist():
            byte_lengths[merged_id] = byte_lengths[left_id] + byte_lengths[right_id]
        self._token_bytes = np.array(byte_lengths, np.int32)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        chunks, tokens = self._encode_chunks(texts)
        return Ragged(tokens.lengths[chunks.values], chunks.bounds).sums()

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text."""
        chunks, tokens = self._encode_chunks(texts)
        token_ids = tokens.take(chunks.values)
        return Ragged(token_ids.values, token_ids.bounds[chunks.bounds])

    def _encode_chunks(self, texts: pa.Array) -> tuple[Ragged, Ragged]:
        """Return each text's indices into the distinct chunks, and each chunk's token ids."""
        chunks, distinct_chunks = _split_and_index_chunks(Ragged.of_texts(texts))
        pre_tokens, offsets = self._pre_tokenizer.split(distinct_chunks)
        pre_tokens = pre_tokens.dictionary_encode()
        words = pre_tokens.dictionary
        merged = [
            self._merge_any(self._symbols(words[start : start + _WORDS_PER_BATCH]))
            for start in range(0, len(words), _WORDS_PER_BATCH)
        ]
        token_ids = _concat_ragged(merged).take(pre_tokens.indices.to_numpy())
        return chunks, Ragged(token_ids.values, token_ids.bounds[offsets])

    def _symbols(self, words: pa.Array) -> Ragged:
        """Return each word's initial symbols: one id per byte, or one id for a special token."""
        word_bytes = Ragged.of_texts(words)
        special_idx = pc.index_in(words, self._specials).fill_null(-1).to_numpy()
        lengths = np.where(special_idx < 0, word_bytes.lengths, 1)
        data = word_bytes.values[concat_ranges(word_bytes.bounds[:-1], lengths)]
        offsets = lengths_to_offsets(lengths)
        symbols = self._byte_ids[data]
        last_idx = offsets[1:] - 1
        symbols[last_idx] = self._last_byte_ids[data[last_idx]]
        symbols[last_idx[special_idx >= 0]] = self._special_ids[
            special_idx[special_idx >= 0]
        ]
        return Ragged(symbols, offsets)

    def _merge_any(self, words: Ragged) -> Ragged:
        """Like :meth:`_merge`, but window long words to avoid a full pass per distinct merge."""
        is_long = words.lengths > _LONG_WORD_BYTES
        if not is_long.any():
            return self._merge(words)
        merged = (
            [] if is_long.all() else [self._merge(words.take(np.flatnonzero(~is_long)))]
        )
        merged += map(
            self._merge_in_windows, words.take(np.flatnonzero(is_long)).sequences()
        )
        return _concat_ragged(merged).take(
            np.argsort(np.argsort(is_long, kind="stable"))
        )

    def _merge_in_windows(self, word: np.ndarray) -> Ragged:
        """Encode one word in overlapping windows and stitch the results together.

        A token sequence is a word's encoding if and only if every adjacent pair is the encoding of
        its own bytes. Two windows can therefore be joined where they have the same token at the
        same offset. If any overlap has no such token, fall back to merging the whole word.
        """
        starts = np.arange(0, len(word) - _WINDOW_OVERLAP, _WINDOW_STRIDE)
        lengths = np.minimum(len(word) - starts, _WINDOW_STRIDE + _WINDOW_OVERLAP)
        tokens = self._merge(
            Ragged(word[concat_ranges(starts, lengths)], lengths_to_offsets(lengths))
        )
        window_idx = np.repeat(np.arange(len(starts)), tokens.lengths)
        offsets = (
            lengths_to_offsets(self._token_bytes[tokens.values])[:-1]
            - window_idx * _WINDOW_OVERLAP
        )

        offset_token_keys, counts = np.unique(
            offsets * self.size + tokens.values, return_counts=True
        )
        shared_offsets = offset_token_keys[counts > 1] // self.size
        _, first_shared_idx = np.unique(
            shared_offsets // _WINDOW_STRIDE, return_index=True
        )
        if len(first_shared_idx) < len(starts) - 1:
            return self._merge(Ragged(word, np.array([0, len(word)])))
        token_ids = tokens.values[
            np.searchsorted(shared_offsets[first_shared_idx], offsets, "right")
            == window_idx
        ]
        return Ragged(token_ids, np.array([0, len(token_ids)]))

    def _merge(self, words: Ragged) -> Ragged:
        """Apply all BPE merges and return the resulting token ids of each word."""
        # Each word ends in a sentinel that never merges. ranks[i] is the rank of pair (i, i + 1).
        sentinel = self.size
        symbols = np.insert(words.values, words.bounds[1:], sentinel)
        ranks = self._ranks(symbols, np.roll(symbols, -1))
        active = np.arange(len(words.lengths))
        finished = []
        results = []
        while len(active):
            ends = np.flatnonzero(symbols == sentinel) + 1
            lengths = np.diff(ends, prepend=0)
            min_ranks = np.minimum.reduceat(ranks, ends - lengths)
            is_done = min_ranks == _NO_MERGE
            target_ranks = np.repeat(np.where(is_done, -1, min_ranks), lengths)
            keep_mask = target_ranks >= 0
            if is_done.any():
                done_symbols = symbols[~keep_mask]
                results.append(
                    Ragged(
                        done_symbols[done_symbols != sentinel],
                        lengths_to_offsets(lengths[is_done] - 1),
                    )
                )
                finished.append(active[is_done])
                active = active[~is_done]

            merge_idx = _drop_overlapping_pairs(np.flatnonzero(ranks == target_ranks))
            symbols[merge_idx], ranks[merge_idx], keep_mask[merge_idx + 1] = (
                self._merged_ids[ranks[merge_idx]],
                -1,
                False,
            )
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            merge_idx = np.flatnonzero(ranks < 0)
            changed_idx = np.concatenate([merge_idx - 1, merge_idx])
            ranks[changed_idx] = self._ranks(
                symbols[changed_idx], symbols[changed_idx + 1]
            )
        return _concat_ragged(results).take(np.argsort(np.concatenate(finished)))

    def _pair_keys(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) * (self.size + 1) + right

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_idx = self._pairs.get_indexer(self._pair_keys(left, right))
        return np.where(pair_idx < 0, _NO_MERGE, pair_idx).astype(np.int32)


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair, from the left, where pairs overlap in a run of identical symbols."""
    run_start = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_start) % 2 == 0]


def _concat_ragged(parts: list[Ragged]) -> Ragged:
    empty = np.zeros(0, np.int32)
    values = np.concatenate([empty, *(part.values for part in parts)])
    return Ragged(
        values,
        lengths_to_offsets(np.concatenate([empty, *(part.lengths for part in parts)])),
    )


def _split_and_index_chunks(texts: Ragged) -> tuple[Ragged, pa.Array]:
    """Split where whitespace begins (always a pre-token boundary); dictionary-encode the chunks."""
    data = texts.values
    space_idx = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    prev1, prev2, prev3 = (data.take(space_idx - lag, mode="clip") for lag in (1, 2, 3))
    # In UTF-8, all non-ASCII whitespace starts with the byte C2, E1, E2 or E3.
    follows_space = (
        (prev1 <= ord(" ")) | (prev2 == 0xC2) | np.isin(prev3, (0xE1, 0xE2, 0xE3))
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_idx[~follows_space]] = is_boundary[texts.bounds] = True
    offsets = np.flatnonzero(is_boundary)
    encoded = Ragged(data, offsets).as_binary().dictionary_encode()
    chunks = Ragged(encoded.indices.to_numpy(), np.searchsorted(offsets, texts.bounds))
    return chunks, encoded.dictionary.view(pa.large_string())
