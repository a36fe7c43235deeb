"""Detect license notices using an exact set-similarity join between text blocks and templates.

Tokens are word bigrams. A block matches a template if it meets the containment threshold for the
template's tokens. The join sorts tokens by ascending corpus frequency and prunes candidates with
the prefix, length and positional filters of Xiao et al., "Efficient Similarity Joins for Near
Duplicate Detection" (2008), none of which introduces false negatives.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltworks.llm.license_notices import PHRASES, TEMPLATES
from siltworks.llm.ragged import Ragged, to_list_array, run_offsets, word_hashes
from siltworks.llm.tasks import Columns, map_texts
from siltworks.llm.text import sanitize_text
from siltworks.scratch import workspace

# (label, text) pairs.
LabeledTexts = Sequence[tuple[str, str]]

_SEPARATORS = "".join(char for char in map(chr, range(128)) if not char.isalnum())
_SCAN_SCHEMA = (
    "n_words long, mentions array<struct<word: long, label: string>>, "
    "blocks array<struct<word: long, tokens: array<int>>>"
)


class _Lexicon:
    """Word and token vocabulary of the phrases and templates. Other tokens never affect overlap."""

    def __init__(self, phrases: LabeledTexts, templates: LabeledTexts):
        texts = pa.array([text for _, text in [*phrases, *templates]], pa.string())
        hashed = word_hashes(texts, _SEPARATORS)
        word_ids, unique_hashes = pd.factorize(hashed.values)
        encoded = Ragged(word_ids, hashed.bounds).sequences()
        self._words = pd.Index(unique_hashes)
        self._phrases = encoded[: len(phrases)]
        encoded_templates = encoded[len(phrases) :]
        self._labels = pa.array([label for label, _ in phrases], pa.string())
        if min(map(len, encoded_templates), default=0) < 2 or not all(
            map(len, self._phrases)
        ):
            raise ValueError(
                "give templates of two words or more, and no phrase without a word"
            )

        bigram_sets = [
            {self._pair(*pair) for pair in pairwise(ids.tolist())}
            for ids in encoded_templates
        ]
        self._tokens = pd.Index(sorted(set().union(*bigram_sets)))
        self.token_count = len(self._tokens)
        self.template_tokens = [
            self._tokens.get_indexer(list(bigrams)).tolist() for bigrams in bigram_sets
        ]
        # Blocks span two strides, so a notice fits in one block even with a few inserted words.
        self._stride = max(map(len, encoded_templates)) * 5 // 4

    def read(self, texts: pa.Array) -> Columns:
        words = word_hashes(texts, _SEPARATORS)
        word_ids = self._words.get_indexer(words.values)
        positions = np.flatnonzero(word_ids >= 0)
        doc_idx = np.searchsorted(words.bounds, positions, "right") - 1
        return {
            "n_words": words.lengths,
            "mentions": self._mentions(
                Ragged(word_ids, words.bounds), positions, doc_idx
            ),
            "blocks": self._blocks(Ragged(word_ids, words.bounds), positions, doc_idx),
        }

    def _pair(
        self, first: np.ndarray | int, second: np.ndarray | int
    ) -> np.ndarray | int:
        # Out-of-vocabulary words have ID -1.
        return first * (len(self._words) + 1) + second + 1

    def _mentions(
        self, words: Ragged, positions: np.ndarray, doc_idx: np.ndarray
    ) -> pa.Array:
        is_phrase_start = np.zeros((len(positions), len(self._phrases)), bool)
        for is_match, phrase in zip(is_phrase_start.T, self._phrases):
            is_match[:] = positions + len(phrase) <= words.bounds[doc_idx + 1]
            for offset, word_id in enumerate(phrase):
                is_match &= (
                    words.values.take(positions + offset, mode="clip") == word_id
                )
        match_idx, phrase_idx = np.nonzero(is_phrase_start)
        columns = [
            positions[match_idx] - words.bounds[doc_idx[match_idx]],
            self._labels.take(phrase_idx),
        ]
        mentions = pa.StructArray.from_arrays(columns, ["word", "label"])
        return to_list_array(
            mentions, np.searchsorted(positions[match_idx], words.bounds)
        )

    def _blocks(
        self, words: Ragged, positions: np.ndarray, doc_idx: np.ndarray
    ) -> pa.Array:
        next_word_ids = words.values.take(positions + 1, mode="clip")
        token_ids = self._tokens.get_indexer(
            self._pair(words.values[positions], next_word_ids)
        )
        is_valid = (token_ids >= 0) & (positions + 1 < words.bounds[doc_idx + 1])
        stride_idx = (positions - words.bounds[doc_idx]) // self._stride
        block_entries = np.column_stack([doc_idx, stride_idx, token_ids])[is_valid]
        prev_block_entries = block_entries[block_entries[:, 1] > 0] - [0, 1, 0]
        doc_idx, block_idx, token_ids = np.unique(
            np.concatenate([block_entries, prev_block_entries]), axis=0
        ).T
        offsets = run_offsets(doc_idx, block_idx)
        columns = [
            block_idx[offsets[:-1]] * self._stride,
            to_list_array(token_ids.astype(np.int32), offsets),
        ]
        blocks = pa.StructArray.from_arrays(columns, ["word", "tokens"])
        return to_list_array(
            blocks, np.searchsorted(doc_idx[offsets[:-1]], np.arange(len(words.bounds)))
        )


def scan_licenses(
    docs: DataFrame,
    templates: LabeledTexts = TEMPLATES,
    phrases: LabeledTexts = PHRASES,
    min_containment: float = 0.8,
) -> DataFrame:
    """Scan each row of ``docs(doc_id, text)`` for license mentions and notices.

    Returns ``doc_id, n_words, mentions, matches``. Words are runs of ASCII letters, digits and
    non-ASCII characters, with A-Z lowercased, and are indexed from 0. ``mentions`` lists the start
    index (``word``) and ``label`` of every phrase occurrence. Blocks are sliding windows of words
    that overlap by half and ignore line breaks. ``matches`` lists the start index (``word``) of
    every block containing at least ``min_containment`` of a template's tokens, along with the
    template's ``label``, its index and the containment score.

    Null or empty text produces zero words and empty lists. Rows are scanned independently, so null
    and duplicate IDs pass through. Other columns are ignored, and empty input produces an empty
    result.
    """
    if not 0 < min_containment <= 1:
        raise ValueError("the containment must be in (0, 1]")
    lexicon = _Lexicon(phrases, templates)
    tokenized = map_texts(
        docs.select("doc_id", sanitize_text().alias("text")), lexicon.read, _SCAN_SCHEMA
    )
    with workspace(docs.sparkSession) as scratch:
        # Materialize row IDs before use, since a task retry could generate different ones.
        docs_with_ids = scratch.spool(
            tokenized.withColumn("row", F.monotonically_increasing_id())
        )
        blocks = docs_with_ids.select("row", F.inline("blocks"))
        block_matches = _match_templates(
            blocks, lexicon, [label for label, _ in templates], min_containment
        )
        match = F.struct("word", "label", "template", "containment")
        doc_matches = block_matches.groupBy("row").agg(
            F.sort_array(F.collect_list(match)).alias("matches")
        )
        scanned = (
            docs_with_ids.drop("blocks").join(doc_matches, "row", "left").drop("row")
        )
        return scratch.result(
            scanned.withColumn("matches", F.coalesce("matches", F.array()))
        )


def _rank_tokens_by_frequency(blocks: DataFrame, token_count: int) -> list[int]:
    """Rank each template token by the number of corpus blocks containing it, rarest first."""
    frequency = np.zeros(token_count, np.int64)
    for token, count in (
        blocks.select(F.explode("tokens")).groupBy("col").count().collect()
    ):
        frequency[token] = count
    return np.argsort(np.argsort(frequency, kind="stable")).tolist()


def _match_templates(
    blocks: DataFrame, lexicon: _Lexicon, labels: Sequence[str], min_containment: float
) -> DataFrame:
    ranks = _rank_tokens_by_frequency(blocks, lexicon.token_count)
    threshold = Fraction(min_containment)
    prefixes = []
    for template_id, (label, tokens) in enumerate(zip(labels, lexicon.template_tokens)):
        token_ranks = sorted(ranks[token] for token in tokens)
        min_overlap = math.ceil(threshold.limit_denominator() * len(token_ranks))
        # Prefix filter: a block with none of these rarest tokens cannot reach the minimum overlap.
        entry = {
            "template": template_id,
            "label": label,
            "wanted": token_ranks,
            "needed": min_overlap,
        }
        prefixes += [
            entry | {"token": token}
            for token in token_ranks[: len(token_ranks) - min_overlap + 1]
        ]
    prefix_index = blocks.sparkSession.createDataFrame(pa.Table.from_pylist(prefixes))

    rank_lookup = F.lit(np.array(ranks, np.int64))
    sorted_ranks = F.sort_array(F.transform("tokens", lambda token: rank_lookup[token]))
    ranked_blocks = blocks.withColumn("tokens", sorted_ranks)
    probes = ranked_blocks.select(
        "*", F.posexplode("tokens").alias("position", "token")
    )
    size, min_overlap, shared_tokens = (
        F.size("tokens"),
        F.col("needed"),
        F.array_intersect("tokens", "wanted"),
    )
    length_filter = size >= min_overlap
    positional_filter = size - F.col("position") >= min_overlap
    # Broadcast the index, whose size depends only on the templates. To avoid duplicates, keep each
    # (block, template) pair only at its rarest shared token.
    candidates = probes.join(F.broadcast(prefix_index), "token").where(
        length_filter & positional_filter
    )
    is_match = (F.size(shared_tokens) >= min_overlap) & (
        F.array_min(shared_tokens) == F.col("token")
    )
    return candidates.where(is_match).withColumn(
        "containment", F.size(shared_tokens) / F.size("wanted")
    )
