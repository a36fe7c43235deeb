"""Per-document token counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltworks.llm.bpe import BATCH_BYTES, BytePairEncoder
from siltworks.llm.tasks import map_texts
from siltworks.llm.text import sanitize_text


def count_tokens(docs: DataFrame, encoder: BytePairEncoder) -> DataFrame:
    """Return ``doc_id, n_bytes, n_tokens`` for each row of ``docs(doc_id, text)``, with no shuffle.

    Text is never truncated, and null text is treated as an empty string. Rows are processed
    independently, so null and duplicate ids pass through. Other columns are ignored, and empty
    input produces an empty result.
    """
    text = sanitize_text()
    texts = docs.select(
        "doc_id", F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text")
    )
    return map_texts(
        texts,
        lambda batch: {"n_tokens": encoder.count(batch)},
        "n_tokens long",
        BATCH_BYTES,
    )
