import random
import re
from itertools import pairwise

import pyarrow as pa
import pyarrow.parquet as pq

from siltworks.llm.license_notices import PHRASES, TEMPLATES
from siltworks.llm.licenses import scan_licenses
from siltworks.llm.queries import document_licenses
from tests.llm.corpus import EDGE_CASE_TEXTS, ascii_lower, documents, generate_text
from tests.support import sort_rows, collect_sorted_rows


def split_license_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def detect_licenses_brute_force(text):
    """Check every phrase at every word offset, and compare every block with every template."""
    words = split_license_words(text)
    templates = [split_license_words(notice) for _, notice in TEMPLATES]
    phrases = [(label, split_license_words(notice)) for label, notice in PHRASES]
    mentions = [
        (offset, label)
        for offset in range(len(words))
        for label, phrase in phrases
        if words[offset : offset + len(phrase)] == phrase
    ]
    stride = max(map(len, templates)) * 5 // 4
    matches = []
    for offset in range(0, len(words), stride):
        block_bigrams = set(pairwise(words[offset : offset + 2 * stride + 1]))
        for index, template_bigrams in enumerate(
            set(pairwise(template)) for template in templates
        ):
            if 5 * len(block_bigrams & template_bigrams) >= 4 * len(template_bigrams):
                containment = len(block_bigrams & template_bigrams) / len(
                    template_bigrams
                )
                matches.append((offset, TEMPLATES[index][0], index, containment))
    return len(words), mentions, sorted(matches)


def test_prefilters_do_not_drop_matches(spark):
    rng = random.Random(17)

    def corrupt_notice(notice):
        """Return the notice with a random fraction of its words dropped."""
        drop_rate = rng.choice([0, 0.05, 0.1, 0.2])
        return rng.choice(" \n").join(
            word for word in notice.split() if rng.random() >= drop_rate
        )

    texts = [
        " ".join(
            f"{generate_text(rng, rng.randrange(50))} {corrupt_notice(notice)}"
            for _, notice in rng.choices(TEMPLATES + PHRASES, k=rng.randrange(4))
        )
        for _ in range(400)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "ends with MIT",
        "license begins",
        "émit license",
        "MIT_LICENSE",
    ]
    texts.append(f"{generate_text(rng, 60_000)} MIT License")
    rows = [*enumerate(texts), (1, texts[1]), (None, texts[2])]
    actual = [
        (
            row.doc_id,
            row.n_words,
            list(map(tuple, row.mentions)),
            list(map(tuple, row.matches)),
        )
        for row in scan_licenses(documents(spark, rows)).collect()
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, *detect_licenses_brute_force(text)) for doc_id, text in rows
    )
    assert sum(match[-1] < 1 for *_, matches in actual for match in matches) > 20


def test_named_and_quoted_licenses_are_labelled(spark, tmp_path):
    texts = [
        None,
        "mit license, apache-license; MIT LICENSE",
        "Licensed under CC BY-NC 4.0. All rights\nreserved.",
        "the GNU Lesser General Public License",
    ]
    table = pa.table({"doc_id": range(len(texts)), "text": texts})
    pq.write_table(table, tmp_path / "documents.parquet")
    assert sorted(collect_sorted_rows(document_licenses(spark, str(tmp_path)))) == [
        (0, 0, 0, None, None, "", "", 0.0),
        (1, 6, 3, 0, 4, "apache,mit", "apache,mit", 1.0),
        (2, 10, 0, None, None, "", "all-rights-reserved,cc-by-nc", 1.0),
        (3, 6, 1, 3, 3, "gpl", "gpl,lgpl", 1.0),
    ]
