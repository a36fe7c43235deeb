"""Document quality filters, run as a short-circuit cascade of built-in Spark functions.

A document is rejected by the first rule it fails, and the remaining rules are skipped. Rules are
therefore profiled on a sample and ordered by rejections per unit of cost. The order affects
performance, but never which documents are kept.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siltworks.llm.text import WORD_PATTERN, let, sanitize_text, word_count, split_words

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SAMPLE_DOCUMENTS = 2000

_POSITION_MASK = 2**31 - 1


@dataclass(frozen=True)
class Rule:
    """A quality rule. ``rejects`` is true if non-null text fails; a null result counts as false."""

    name: str
    rejects: Callable[[Column], Column]


def symbol_count(text: Column) -> Column:
    return _count_chars(text, "#*$%&|<>")


def word_chars(words: Column) -> Column:
    return F.length(F.array_join(words, "")).cast("long")


def duplicate_lines(lines: Column) -> Column:
    """Count the elements of ``lines`` that duplicate an earlier line."""
    return (F.size(lines) - F.size(F.array_distinct(lines))).cast("long")


def repeated_words(words: Column) -> Column:
    """Count the words that belong to a trigram occurring more than once.

    Trigram hashes, with the position packed into the low bits, are sorted to find candidate
    duplicates. Only those few are serialized, with the position appended, and compared as strings.
    """

    def trigram_at(pos: Column) -> list[Column]:
        return [words[pos], words[pos + 1], words[pos + 2]]

    def serialize_trigram(hashed: Column) -> Column:
        pos = hashed.bitwiseAND(_POSITION_MASK)
        return F.concat_ws(" ", *trigram_at(pos), pos)

    def get_positions(entry: Column) -> Column:
        start = F.substring_index(entry, " ", -1).cast("int")
        return F.sequence(start, start + 2)

    start_words = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    hashes = F.transform(
        start_words,
        lambda _, pos: F.xxhash64(*trigram_at(pos)).bitwiseAND(~_POSITION_MASK) + pos,
    )
    candidates = _filter_shared_prefixes(
        hashes, lambda hashed: hashed.bitwiseAND(~_POSITION_MASK)
    )
    entries = F.transform(candidates, serialize_trigram)
    repeated = _filter_shared_prefixes(
        entries, lambda entry: F.substring_index(entry, " ", 3)
    )
    return F.size(
        F.array_distinct(F.flatten(F.transform(repeated, get_positions)))
    ).cast("long")


def _filter_shared_prefixes(
    entries: Column, get_prefix: Callable[[Column], Column]
) -> Column:
    """Return the entries that share a prefix with another entry. Sorting makes them adjacent."""

    def find_adjacent_matches(ordered: Column) -> Column:
        def match_previous(entry: Column, index: Column) -> Column:
            previous = F.get(ordered, index - 1)
            return F.when(
                get_prefix(entry) == get_prefix(previous), F.array(previous, entry)
            )

        return F.array_distinct(
            F.flatten(F.array_compact(F.transform(ordered, match_previous)))
        )

    return let(F.sort_array(entries), find_adjacent_matches)


def non_blank_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def _count_chars(text: Column, char_class: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{char_class}]+", "")).cast("long")


def _is_too_short(n_words: Column) -> Column:
    return n_words < MIN_WORDS


def _is_too_repetitive(n_words: Column, n_repeated: Column) -> Column:
    return 100 * n_repeated > MAX_REPEATED_PERCENT * n_words.cast("long")


def _has_excess_repeated_words(text: Column) -> Column:
    return let(
        split_words(text),
        lambda words: _is_too_repetitive(F.size(words), repeated_words(words)),
    )


def _has_excess_symbols(text: Column) -> Column:
    return let(
        symbol_count(text), lambda count: (count > 0) & (count > 0.1 * word_count(text))
    )


def _has_abnormal_word_length(text: Column) -> Column:
    return let(
        split_words(text),
        lambda words: ~F.try_divide(word_chars(words), F.size(words)).between(2, 15),
    )


def _has_too_few_letters(text: Column) -> Column:
    return F.length(F.regexp_replace(text, r"[\p{L}\p{M}\s]+", "")) > 0.4 * F.length(
        text
    )


def _has_excess_uppercase(text: Column) -> Column:
    return _count_chars(text, r"\p{Lu}") > 0.4 * F.length(text)


def _has_excess_duplicate_lines(text: Column) -> Column:
    return let(
        non_blank_lines(text),
        lambda lines: duplicate_lines(lines) > 0.6 * F.size(lines),
    )


def _line_ratio_predicate(pattern: str, max_ratio: float) -> Callable[[Column], Column]:
    def exceeds_ratio(lines: Column) -> Column:
        return F.size(
            F.filter(lines, lambda line: line.rlike(pattern))
        ) > max_ratio * F.size(lines)

    return lambda text: let(non_blank_lines(text), exceeds_ratio)


def blocked_words(blocklist: Collection[str]) -> Rule:
    """Build a rule that rejects text containing any word in ``blocklist`` (case-insensitive)."""
    terms = sorted(word.lower() for word in blocklist)
    return Rule(
        "blocked_words",
        lambda text: F.arrays_overlap(
            F.split(F.lower(text), r"[^\p{L}\p{N}]+"), F.lit(terms)
        ),
    )


BASE_RULES = (
    Rule("too_short", lambda text: _is_too_short(word_count(text))),
    Rule("repeated_words", _has_excess_repeated_words),
)
# Adapted from Rae et al., "Scaling Language Models" (2021), with thresholds loose enough
# for prose in any alphabetic language.
STYLE_RULES = (
    Rule("many_symbols", _has_excess_symbols),
    Rule("odd_word_length", _has_abnormal_word_length),
    Rule("few_letters", _has_too_few_letters),
    Rule("shouting", _has_excess_uppercase),
    Rule("repeated_lines", _has_excess_duplicate_lines),
    Rule("bullet_lines", _line_ratio_predicate(r"^\s*[-*•]\s", 0.9)),
    Rule("cut_off_lines", _line_ratio_predicate(r"(?:\.\.\.|…)\s*$", 0.5)),
)
RULES = BASE_RULES + STYLE_RULES


@dataclass(frozen=True)
class RuleProfile:
    """Profiling results for a sample: runtime per rule and document counts per set of failures."""

    nanoseconds: Mapping[str, int]
    documents: Mapping[frozenset[str], int]

    def best_order(self, rules: Sequence[Rule]) -> list[Rule]:
        """Order rules greedily by the number of remaining documents rejected per unit of cost."""
        ordered, pending, remaining = [], list(rules), dict(self.documents)

        def score_rule(rule: Rule) -> tuple[float, int]:
            cost = max(self.nanoseconds[rule.name], 1)
            rejected = sum(
                count for failures, count in remaining.items() if rule.name in failures
            )
            return rejected / cost, -cost

        while pending:
            best = max(pending, key=score_rule)
            pending.remove(best)
            ordered.append(best)
            remaining = {
                key: count for key, count in remaining.items() if best.name not in key
            }
        return ordered


def profile_rules(
    docs: DataFrame, rules: Sequence[Rule], sample_size: int = SAMPLE_DOCUMENTS
) -> RuleProfile:
    """Run every rule on about ``sample_size`` documents, timing each on the executors."""
    fraction = min(1.0, sample_size / max(docs.count(), 1))
    sample = (
        docs.select("text")
        .sample(fraction, seed=0)
        .select(sanitize_text().alias("text"))
    )

    def nano_time() -> Column:
        return F.reflect(F.lit("java.lang.System"), F.lit("nanoTime")).cast("long")

    def time_rule(rule: Rule) -> Column:
        # Struct fields are evaluated in order, and the lambda prevents subexpression elimination
        # across rules.
        return let(
            F.col("text"),
            lambda text: F.struct(
                nano_time().alias("start"),
                F.when(rule.rejects(text), rule.name).alias("broken"),
                nano_time().alias("end"),
            ),
        )

    trials = F.col("trials")
    durations = [
        F.sum(trials[i]["end"] - trials[i]["start"]) for i in range(len(rules))
    ]
    results = (
        sample.select(F.array(*map(time_rule, rules)).alias("trials"))
        .groupBy(F.array_compact(trials["broken"]).alias("broken"))
        .agg(F.count("*").alias("documents"), F.array(*durations).alias("spent"))
        .collect()
    )
    return RuleProfile(
        {
            rule.name: sum(row.spent[i] for row in results)
            for i, rule in enumerate(rules)
        },
        {frozenset(row.broken): row.documents for row in results},
    )


def first_failed_rule(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_size: int = SAMPLE_DOCUMENTS
) -> Column:
    """Return an expression for the name of the first rule ``text`` fails, or null if all pass.

    The evaluation order is chosen by profiling the rules on a sample of ``docs``.
    """
    if not rules:
        return F.lit(None).cast("string")
    ordered = profile_rules(docs, rules, sample_size).best_order(rules)
    return let(
        sanitize_text(),
        lambda text: F.coalesce(
            *(F.when(rule.rejects(text), rule.name) for rule in ordered)
        ),
    )


def drop_low_quality(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return the rows of ``docs`` whose full ``text`` passes every rule, keeping all columns.

    Null text is treated as an empty string, which the default rules reject. Rows are evaluated
    independently, so ids, duplicates and other columns have no effect. Empty input produces an
    empty result.
    """
    return docs.filter(first_failed_rule(docs, rules).isNull())


def quality_report(
    docs: DataFrame, style_rules: Sequence[Rule] = STYLE_RULES
) -> DataFrame:
    """Return each row's ``doc_id``, quality metrics and pass/fail flags.

    The metrics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words``. The base rules (``base_failed``) are derived from them, so the cascade runs
    only ``style_rules``, on documents that pass the base rules, to compute ``kept``. Edge cases
    are handled as in :func:`drop_low_quality`.
    """
    text = F.col("text")

    def compute_metrics(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            word_chars(words).alias("word_chars"),
            symbol_count(text).alias("n_symbols"),
            let(non_blank_lines(text), duplicate_lines).alias("n_dup_lines"),
            repeated_words(words).alias("n_repeat_words"),
        )

    texts = docs.select("doc_id", sanitize_text().alias("text"))
    metrics = texts.select(
        "*", F.inline(F.transform(F.array(split_words(text)), compute_metrics))
    )
    n_words = F.col("n_words")
    base_failed = _is_too_short(n_words) | _is_too_repetitive(
        n_words, F.col("n_repeat_words")
    )
    passed = ~base_failed & first_failed_rule(docs, style_rules).isNull()
    return metrics.withColumns({"base_failed": base_failed, "kept": passed}).drop(
        "text"
    )
