"""Test token counting and sequence packing, using the tokenizers library as the reference."""

import json
import random
from collections import Counter, defaultdict
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from siltworks.llm import bpe
from siltworks.llm.bpe import BytePairEncoder
from siltworks.llm.packing import BinTree, pack_sequences, sequences
from siltworks.llm.queries import VOCABULARY_FILE
from siltworks.llm.token_counts import count_tokens
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import sort_rows, get_physical_plan, collect_sorted_rows

TEXT_FRAGMENTS = [
    *(
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "<|",
        "'s",
        "'LL",
        "it's",
        "2024",
    ),
    *(
        " ",
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\u00a0",
        "\u0085",
        "\u2003",
        "\u3000",
        "\x1c",
        "\u200b",
    ),
    *(
        "aaaaaaa",
        "The",
        "...",
        "İ",
        "ΟΔΟΣ",
        "e\u0301",
        "\u0338",
        "ﬁ",
        "½",
        "漢字",
        "한",
        "🚀",
        "\x00",
    ),
]


@pytest.fixture(scope="module")
def encoder(vocabularies):
    return BytePairEncoder(vocabularies / VOCABULARY_FILE)


@pytest.fixture(scope="module")
def library_ids(vocabularies):
    reference = Tokenizer.from_file(str(vocabularies / VOCABULARY_FILE))
    return lambda text: reference.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [VOCABULARY_FILE, "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(vocabularies, name):
    rng = random.Random(6)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12))) for _ in range(3000)
    ]
    texts += [f"a{c}b {c}{c} 1{c}. {c}" for c in map(chr, range(0x400))]
    texts += [
        generate_text(rng, 30_000),
        "z" * 20_001,
        generate_text(rng, 1000).replace(" ", ""),
        "",
    ]
    path = str(vocabularies / name)
    bpe_encoder = BytePairEncoder(path)
    reference = Tokenizer.from_file(path)
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        ids.tolist() for ids in bpe_encoder.encode(pa.array(texts)).sequences()
    ] == expected
    assert bpe_encoder.count(pa.array(texts)[5:]).tolist() == [
        len(ids) for ids in expected[5:]
    ]


@pytest.mark.parametrize("name", [VOCABULARY_FILE, "byte_bpe_50k.json"])
def test_long_word_token_ids_are_independent_of_window_boundaries(
    vocabularies, name, monkeypatch
):
    rng = random.Random(10)
    path = str(vocabularies / name)
    bpe_encoder = BytePairEncoder(path)
    reference = Tokenizer.from_file(path)
    alphabets = [
        ascii_lowercase,
        "ab",
        "=-",
        "!",
        "漢字한é",
        ["ha", "a" * 9, "internationally"],
    ]

    def assert_matches_reference(texts):
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            ids.tolist() for ids in bpe_encoder.encode(pa.array(texts)).sequences()
        ] == expected

    assert_matches_reference(
        ["".join(rng.choices(alphabet, k=9000)) for alphabet in alphabets]
        + ["x" + "a" * 9000]
    )
    # Small windows often tokenize differently near their edges, and some overlaps cannot be spliced.
    monkeypatch.setattr(bpe, "_LONG_WORD_BYTES", 20)
    monkeypatch.setattr(bpe, "_WINDOW_STRIDE", 11)
    monkeypatch.setattr(bpe, "_WINDOW_OVERLAP", 7)
    assert_matches_reference(
        [
            "".join(rng.choices(alphabet, k=n))
            for alphabet in alphabets
            for n in range(70)
        ]
    )


@pytest.mark.parametrize("text", ["", " \n "])
def test_handles_batch_with_no_tokens(encoder, text):
    assert encoder.count(pa.array([text, text])).tolist() == [0, 0]
    assert encoder.encode(pa.array([text])).lengths.tolist() == [0]


def test_rejects_unsupported_tokenizer_config(vocabularies, tmp_path):
    config = json.loads((vocabularies / VOCABULARY_FILE).read_text(encoding="utf-8"))
    (tmp_path / "other.json").write_text(
        json.dumps(config | {"normalizer": {"type": "NFKC"}})
    )
    with pytest.raises(ValueError, match="supported"):
        BytePairEncoder(tmp_path / "other.json")


def test_counts_tokens_for_every_row_without_shuffle(spark, encoder, library_ids):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(random.Random(7), 50_000)]),
        (3, "one"),
        (None, "x y"),
    ]
    counts_df = count_tokens(documents(spark, rows), encoder)
    expected = [
        (n, len((text or "").encode()), len(library_ids(text))) for n, text in rows
    ]
    assert collect_sorted_rows(counts_df) == sort_rows(expected)
    assert "Exchange" not in get_physical_plan(counts_df)


def test_bin_tree_matches_linear_first_fit():
    rng = random.Random(8)
    bins = BinTree(300, 100)
    bin_loads = [0] * 300
    for size in (rng.randint(1, 100) for _ in range(300)):
        expected_bin = next(i for i, load in enumerate(bin_loads) if load + size <= 100)
        assert bins.put(size) == (expected_bin, bin_loads[expected_bin])
        bin_loads[expected_bin] += size


def test_packs_every_token_exactly_once_with_little_padding(
    spark, encoder, library_ids
):
    rng = random.Random(9)
    texts = [*EDGE_CASE_TEXTS, "a " * 63, "a " * 64, generate_text(rng, 3000)]
    texts += [generate_text(rng, rng.choice([1, 2, 5, 10, 30])) for _ in range(600)]
    rows = [*enumerate(texts), *[(10, texts[10])] * 2, (None, "no id")]
    chunks_df = pack_sequences(
        documents(spark, rows), encoder, 2, sequence_tokens=64, group_bytes=40_000
    )

    chunk_counts = Counter()
    ids_by_sequence = defaultdict(list)
    for chunk in sorted(chunks_df.collect(), key=lambda chunk: chunk.offset):
        ids = np.frombuffer(chunk.ids, "<u4").tolist()
        assert (chunk.length, chunk.offset) == (
            len(ids),
            len(ids_by_sequence[chunk.sequence_id]),
        )
        ids_by_sequence[chunk.sequence_id] += ids
        chunk_counts[chunk.doc_id, chunk.start, chunk.doc_tokens, *ids] += 1
    tokenized_docs = [(doc_id, [*library_ids(text), 2]) for doc_id, text in rows]
    assert chunk_counts == Counter(
        (doc_id, start, len(ids), *ids[start : start + 64])
        for doc_id, ids in tokenized_docs
        for start in range(0, len(ids), 64)
    )
    lengths = [len(ids) for ids in ids_by_sequence.values()]
    assert max(lengths) == 64 and sum(lengths) > 0.99 * 64 * len(lengths)
    assert len({sequence_id >> 32 for sequence_id in ids_by_sequence}) > 2

    for sequence in sequences(chunks_df, 9, 64).collect():
        ids = ids_by_sequence.pop(sequence.sequence_id)
        padding = [] if len(ids).bit_count() == 1 else [9] * (64 - len(ids))
        assert np.frombuffer(sequence.ids, "<u4").tolist() == ids + padding
    assert not ids_by_sequence


def test_duplicate_rows_are_distributed_evenly_across_packing_groups(spark, encoder):
    chunks_df = pack_sequences(
        documents(spark, [(1, "the same")] * 2000), encoder, 2, group_bytes=15_000
    )
    group_sizes = Counter(
        sequence_id >> 32
        for (sequence_id,) in collect_sorted_rows(chunks_df, "sequence_id")
    )
    assert len(group_sizes) == 10 and max(group_sizes.values()) < 260
