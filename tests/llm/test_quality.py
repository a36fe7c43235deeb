import random
import re
from collections import Counter

from pyspark.sql import functions as F

from siltworks.llm import quality
from siltworks.llm.quality import RuleProfile, Rule, drop_low_quality, quality_report
from siltworks.llm.queries import document_quality, read_table
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, split_words
from tests.support import sort_rows, get_physical_plan, collect_sorted_rows


def compute_expected_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(11)
    fragments = ["a ", "b ", "a\n", "1 ", "A\t", "#é ", "🚀", "\n", "\r\n"]
    fragments += ["<b>\x0c", "\u00a0", "\x01 "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(150)]
    half_repeated = " ".join(f"w{n % 15 if n < 30 else n}" for n in range(60))
    texts += [
        *EDGE_CASE_TEXTS,
        half_repeated,
        f"{half_repeated} w0 w1 w2",
        generate_text(rng, 100_000),
        "the same\n" * 50_000,
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, half_repeated)]
    report_df = quality_report(documents(spark, rows))
    assert collect_sorted_rows(report_df.drop("kept")) == sort_rows(
        (n, *compute_expected_metrics(text)) for n, text in rows
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(report_df))


def test_each_rule_rejects_only_its_violations_and_keeps_clean_text(spark):
    rng = random.Random(12)
    clean_text = generate_text(rng, 200)
    failing_text_by_rule = {
        "too_short": generate_text(rng, 49),
        "repeated_words": f"{clean_text} {clean_text}",
        "many_symbols": clean_text.replace(" ", " | ", 40),
        "odd_word_length": " ".join(
            generate_text(rng, 8).replace(" ", "") for _ in range(60)
        ),
        "few_letters": " ".join(str(rng.random())[:7] for _ in range(60)),
        "shouting": clean_text.upper(),
        "repeated_lines": clean_text + "\nagain" * 5,
        "bullet_lines": "\n".join(f"- {generate_text(rng, 9)}" for _ in range(9)),
        "cut_off_lines": "\n".join(f"{generate_text(rng, 9)}..." for _ in range(9)),
        "blocked_words": f"{clean_text} Blorp!",
    }
    rules = [*quality.RULES, quality.blocked_words(["blorp"])]
    docs = documents(
        spark,
        [
            *enumerate(failing_text_by_rule.values()),
            (None, clean_text),
            (None, clean_text),
            (20, None),
        ],
    )
    expected_counts = {
        frozenset([name]): 1 + (name == "too_short") for name in failing_text_by_rule
    } | {frozenset(): 2}
    assert quality.profile_rules(docs, rules).documents == expected_counts
    filtered_df = drop_low_quality(docs, rules)
    assert (
        filtered_df.dtypes == docs.dtypes
        and collect_sorted_rows(filtered_df, "text") == [(clean_text,)] * 2
    )


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    rules = [Rule(name, F.isnull) for name in ("dear", "overlapping", "cheap", "idle")]
    profile = RuleProfile(
        {"dear": 100, "overlapping": 20, "cheap": 10, "idle": 1},
        {
            frozenset(["cheap", "overlapping"]): 30,
            frozenset(["dear"]): 50,
            frozenset(): 20,
        },
    )
    ordered_names = [rule.name for rule in profile.best_order(rules)]
    assert ordered_names == ["cheap", "dear", "idle", "overlapping"]


def test_cheap_rule_runs_first_and_short_circuits_expensive_rule(spark):
    def expensive_predicate(text):
        fail_if_evaluated = F.when(
            text == "x trap", F.raise_error("the cascade went on")
        )
        return F.coalesce(
            fail_if_evaluated, quality.repeated_words(F.split(text, " ")) >= 0
        )

    rules = [
        Rule("dear", expensive_predicate),
        Rule("cheap", lambda text: text.startswith("x")),
    ]
    sample_df = documents(
        spark, [(n, f"x {generate_text(random.Random(n), 300)}") for n in range(30)]
    )
    failed_rule_col = quality.first_failed_rule(sample_df, rules)
    assert collect_sorted_rows(
        documents(spark, [(1, "x trap")]).select(failed_rule_col)
    ) == [("cheap",)]


def test_quality_predictions_match_labels(spark, medium_tables):
    labelled_df = document_quality(spark, medium_tables).join(
        read_table(spark, medium_tables, "labels"), "doc_id"
    )
    results = collect_sorted_rows(labelled_df.where("n_words >= 50"), "kept", "quality")
    assert (
        sum(predicted == bool(label) for predicted, label in results)
        >= 0.99 * len(results)
        > 100
    )
