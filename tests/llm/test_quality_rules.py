from collections import Counter

import pytest
from pyspark.sql import functions as F

from larder.errors import ConfigError
from larder.llm import quality_rules, queries
from larder.llm.quality_rules import (
    BASE_POLICY,
    CURRENT_POLICY,
    RULES,
    Policy,
    build_quality_metrics,
)
from larder.llm.text_measures import measure_texts
from larder.queries.inputs import table
from tests.llm.corpus import (
    documents,
    create_dataframe,
    has_passthrough_columns,
    make_edge_case_documents,
    generate_text,
    words_in,
)
from tests.support import assert_rows_equal, connect_duckdb, physical_plan

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

# For each rule, a synthetic text that fails only that rule.
FAILING_TEXT_BY_RULE = {
    "too_short": generate_text(0, 9),
    "repetitive": f"{generate_text(1, 20)} {generate_text(1, 6)}",
    "symbol_heavy": generate_text(2, 20) + " ###",
    "repeated_lines": generate_text(3, 40) + "\nmenu bar" * 3,
    "odd_word_length": generate_text(4, 20).replace("w", "wwwwwwwwwww"),
    "shouting": generate_text(5, 20).upper(),
    "few_letters": " ".join(map(str, range(100, 120))),
    "stuttering": " ".join(f"{word} {word}" for word in generate_text(6, 8).split()),
    "mostly_bullets": "\n".join(f"- {generate_text(n, 6)}" for n in range(4)),
    "trailing_off": generate_text(7, 20) + "...",
    "abusive": f"grr {generate_text(8, 20)} grr",
    "partly_abusive": f"grr {generate_text(10, 5)} grr {generate_text(11, 5)} grr {generate_text(12, 600)}",
}


def brute_force_quality_metrics(doc_id, text):
    words = words_in(text)
    lines = [line for line in (text or "").split("\n") if words_in(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(5)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
    )


@pytest.fixture(scope="module")
def examples(spark):
    return documents(
        spark,
        enumerate(
            [
                *FAILING_TEXT_BY_RULE.values(),
                generate_text(9, 10),
                "SHORT AND LOUD",
                None,
            ]
        ),
    )


@pytest.fixture(scope="module")
def ledger(examples):
    return build_quality_metrics(examples, blocklist=["grr"])


def test_text_metrics_match_brute_force(spark):
    rows = [
        (n, generate_text(n, n, vocabulary=2).replace("wa we", "wa\nw<e"))
        for n in range(80)
    ]
    rows += [
        *make_edge_case_documents(),
        (100, "a\n \n \na\na \r\na\n\n"),
        (101, "x x x x x x"),
    ]
    metrics_df = measure_texts(documents(spark, rows)).select(*BASE_COLUMNS)
    assert_rows_equal(metrics_df, [brute_force_quality_metrics(*row) for row in rows])


def test_each_rule_sets_its_own_bit(ledger):
    rows = quality_rules.apply_policy(ledger).orderBy("doc_id").collect()
    assert [row.failed_rules for row in rows] == [
        *RULES,
        "",
        "too_short,shouting",
        "too_short",
    ]
    assert [row.failed_bits for row in rows[: len(RULES)]] == [
        2**n for n in range(len(RULES))
    ]
    assert [row.doc_id for row in rows if row.kept] == [len(RULES)]


def test_switching_policy_reuses_computed_metrics(examples, ledger):
    accepted_rows = quality_rules.drop_rejected(examples, ledger, BASE_POLICY).collect()
    assert sorted(row.doc_id for row in accepted_rows) == list(
        range(2, 13)
    ) and has_passthrough_columns(accepted_rows)
    comparison_df = quality_rules.compare_policies(
        ledger, BASE_POLICY, CURRENT_POLICY
    ).drop("n_words")
    assert_rows_equal(
        comparison_df,
        [(False, False, 4, 35), (True, False, 10, 4092), (True, True, 1, 0)],
    )
    with pytest.raises(ConfigError):
        Policy(9, ("no_such_rule",)).keeps()


@pytest.mark.parametrize("policy", [BASE_POLICY, CURRENT_POLICY])
def test_ablations_match_effect_of_toggling_each_rule(ledger, policy):
    rows, expected = ledger.collect(), []
    for bit, rule in enumerate(RULES):
        masks = policy.mask, policy.mask ^ 1 << bit
        affected_word_counts = [
            r.n_words
            for r in rows
            if len({not r.failed_bits & mask for mask in masks}) > 1
        ]
        n_failed = sum(row.failed_bits >> bit & 1 for row in rows)
        expected.append(
            (
                rule,
                rule in policy.rules,
                n_failed,
                len(affected_word_counts),
                sum(affected_word_counts),
            )
        )
    assert_rows_equal(quality_rules.compute_rule_ablations(ledger, policy), expected)


def test_blocklist_contains_only_words_specific_to_toxic_documents(spark):
    rows = [(n, f"the text{n} {'grr' if n < 5 else 'nice'}") for n in range(10)]
    rows += [(n, "copied") for n in range(10, 20)]
    labels = [(n, int(not 5 <= n < 10)) for n in range(20)] + [(None, 1), (3, None)]
    labels_df = create_dataframe(spark, labels, "doc_id long, toxic int")
    assert quality_rules.learn_blocklist(documents(spark, rows), labels_df) == ["grr"]


def test_blocklist_is_robust_to_rare_non_toxic_use_and_near_duplicates(spark):
    toxic = [f"{generate_text(n, 30, 10**9)} grr" for n in range(9)]
    toxic += [f"{generate_text('copied', 400, 10**9)} edit{n}" for n in range(12)]
    non_toxic = [f"a dog says grr {generate_text('dog', 30)}", None, ""]
    labels = [(n, int(n < len(toxic))) for n in range(len(toxic + non_toxic))]
    docs_df = documents(spark, enumerate(toxic + non_toxic))
    labels_df = create_dataframe(spark, labels, "doc_id long, toxic int")
    assert quality_rules.learn_blocklist(docs_df, labels_df) == ["grr"]
    assert quality_rules.learn_blocklist(docs_df, labels_df, min_precision=1) == []


def test_min_support_is_lower_for_languages_with_few_toxic_labels(spark):
    # Synthetic texts: "grr" and "pfui" are placeholders for abusive words; "pair" recurs by chance.
    toxic = [("en", "grr pair" if n < 3 else "grr") for n in range(40)]
    toxic += [("de", "und pfui"), ("de", "und pfui"), (None, "once")]
    texts = [*toxic, ("de", "und")]
    rows = [
        (n, lang, f"{text} {generate_text(n, 30, 10**9)}")
        for n, (lang, text) in enumerate(texts)
    ]
    docs_df = create_dataframe(spark, rows, "doc_id long, lang string, text string")
    labels_df = docs_df.select("doc_id", (F.col("doc_id") < len(toxic)).alias("toxic"))
    assert quality_rules.learn_blocklist(docs_df, labels_df) == ["grr", "pfui"]


def test_blocklist_detects_abuse_in_held_out_documents(spark, data_root):
    docs_df, labels_df = (
        table(spark, f"{data_root}/sf0.1", name) for name in ("documents", "labels")
    )
    blocklist = quality_rules.learn_blocklist(
        docs_df, labels_df.filter("pmod(hash(doc_id), 4) > 0")
    )
    held_out_df = labels_df.filter("pmod(hash(doc_id), 4) = 0 AND quality = 1")
    metrics_df = build_quality_metrics(
        docs_df.join(held_out_df, "doc_id", "semi"), blocklist
    ).join(held_out_df, "doc_id")
    passes_policy = Policy(0, ("abusive", "partly_abusive")).keeps().cast("int")
    pass_rates = dict(metrics_df.groupBy("toxic").agg(F.avg(passes_policy)).collect())
    assert pass_rates[0] > 0.995 and pass_rates[1] < 0.07


def test_text_metrics_plan_has_no_python_udf_or_shuffle(spark, sample_dir):
    plan = physical_plan(
        measure_texts(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    )
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))


def test_quality_verdicts_query_matches_brute_force_and_agrees_with_labels(
    spark, sample_dir
):
    connection = connect_duckdb(sample_dir)
    result_df = queries.quality_verdicts(spark, sample_dir)
    texts = connection.sql("SELECT doc_id, text FROM documents").fetchall()
    metrics = [brute_force_quality_metrics(*row) for row in texts]
    expected = [(*row, row[1] < 10 or 100 * row[5] > 20 * row[1]) for row in metrics]
    assert_rows_equal(result_df.select(*BASE_COLUMNS, "base_failed"), expected)

    accepted_by_id = dict(result_df.select("doc_id", "kept").collect())
    labels = connection.sql("SELECT doc_id, quality, toxic FROM labels").fetchall()
    clean_accepted = [
        accepted_by_id[doc_id]
        for doc_id, quality, toxic in labels
        if quality and not toxic
    ]
    low_quality_accepted = [
        accepted_by_id[doc_id] for doc_id, quality, _ in labels if not quality
    ]
    assert (
        sum(clean_accepted) / len(clean_accepted) > 0.95
        and sum(low_quality_accepted) / len(low_quality_accepted) < 0.05
    )
