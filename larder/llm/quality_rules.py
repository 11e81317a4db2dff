"""Rule-based quality filtering, with failures stored as a bitmask.

Text is scanned once to build a metrics table with each document's metrics and one bit per failed
rule. A policy is a bitmask of the rules it enforces, so changing policies, comparing them and
running rule ablations only need the metrics table and never rescan the text. Everything runs in
Spark SQL.
"""

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.errors import ConfigError
from larder.llm.frames import row_key, stage, unwrap_row, wrap_row
from larder.llm.text_measures import measure_texts, minhash_signature
from larder.llm.words import split_words

# Failure condition for each rule. A rule's position is its bit index, so to keep stored metrics
# valid, only append new rules, and add a new rule rather than changing an existing threshold.
RULES = {
    "too_short": "n_words < 10",
    "repetitive": "100 * n_repeat_words > 20 * n_words",
    "symbol_heavy": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 40 * n_lines",
    "odd_word_length": "word_chars NOT BETWEEN 2 * n_words AND 12 * n_words",
    "shouting": "100 * n_capitals > 40 * word_chars",
    "few_letters": "100 * n_non_letters > 50 * word_chars",
    "stuttering": "100 * n_echo_words > 30 * n_words",
    "mostly_bullets": "100 * n_bullet_lines > 90 * n_lines",
    "trailing_off": "100 * n_ellipsis_lines > 30 * n_lines",
    "abusive": "n_blocked_words > 1 AND 100 * n_blocked_words > n_words",
    "partly_abusive": "n_blocked_words > 2 AND 300 * n_blocked_words > n_words",
}


class Policy(NamedTuple):
    """A versioned set of enforced rules. A document that fails any of them is rejected."""

    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        if unknown := set(self.rules) - set(RULES):
            raise ConfigError(f"there are no rules named {sorted(unknown)}")
        return sum(1 << bit for bit, name in enumerate(RULES) if name in self.rules)

    def failures(self) -> Column:
        """Return `failed_bits` masked to the rules this policy enforces."""
        return F.col("failed_bits").bitwiseAND(self.mask)

    def keeps(self) -> Column:
        return self.failures() == 0


BASE_POLICY = Policy(1, ("too_short", "repetitive"))
FORM_POLICY = Policy(
    2,
    (
        *BASE_POLICY.rules,
        *("symbol_heavy", "repeated_lines", "odd_word_length", "shouting"),
        *("few_letters", "stuttering", "mostly_bullets", "trailing_off"),
    ),
)
ABUSE_POLICY = Policy(3, (*FORM_POLICY.rules, "abusive"))
CURRENT_POLICY = Policy(4, (*ABUSE_POLICY.rules, "partly_abusive"))


def build_quality_metrics(
    docs: DataFrame, blocklist: Collection[str] = ()
) -> DataFrame:
    """Evaluate every rule once and materialize the `measure_texts` columns plus `failed_bits`.

    Returns exactly one row per input row, including rows with null or duplicate IDs. Null or
    empty text fails only `too_short`. Other columns are ignored.
    """
    bits = (
        F.when(F.expr(rule), 1 << n).otherwise(0)
        for n, rule in enumerate(RULES.values())
    )
    return stage(
        measure_texts(docs, blocklist).withColumn("failed_bits", sum(bits).cast("long"))
    )


def apply_policy(metrics: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add `kept`, `policy_version` and `failed_rules` (comma-separated, enforced or not)."""
    names = (
        F.when(F.getbit("failed_bits", F.lit(n)) == 1, name)
        for n, name in enumerate(RULES)
    )
    return metrics.withColumns(
        {
            "kept": policy.keeps(),
            "policy_version": F.lit(policy.version),
            "failed_rules": F.concat_ws(",", *names),
        }
    )


def drop_rejected(
    docs: DataFrame, metrics: DataFrame, policy: Policy = CURRENT_POLICY
) -> DataFrame:
    """Filter out documents whose metrics fail the policy, preserving all columns."""
    rejected_keys = stage(metrics.filter(~policy.keeps()).select("key"))
    return unwrap_row(wrap_row(docs, key=row_key()).join(rejected_keys, "key", "anti"))


def compute_rule_ablations(
    metrics: DataFrame, policy: Policy = CURRENT_POLICY
) -> DataFrame:
    """Return `enforced`, `n_failed`, `n_decided` and `words_decided` for each `rule`.

    `n_decided` and `words_decided` cover documents that fail this rule and no other enforced rule:
    those recovered by removing it from the policy, or lost by adding it. Empty input returns an
    empty result.
    """
    bitmask_counts = metrics.groupBy("failed_bits").agg(
        F.count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    )
    rules = bitmask_counts.select(
        "*", F.posexplode(F.lit(list(RULES))).alias("bit", "rule")
    )
    rule_mask = F.expr("shiftleft(1L, bit)")
    fails_rule = F.col("failed_bits").bitwiseAND(rule_mask) != 0
    is_sole_failure = fails_rule & (
        policy.failures().bitwiseAND(F.bitwise_not(rule_mask)) == 0
    )
    return rules.groupBy(
        "rule", F.col("rule").isin(*policy.rules).alias("enforced")
    ).agg(
        F.sum(fails_rule.cast("long") * F.col("n_docs")).alias("n_failed"),
        F.sum(is_sole_failure.cast("long") * F.col("n_docs")).alias("n_decided"),
        F.sum(is_sole_failure.cast("long") * F.col("n_words")).alias("words_decided"),
    )


def compare_policies(metrics: DataFrame, old: Policy, new: Policy) -> DataFrame:
    """Aggregate document counts, word counts and failure bits by `kept_before` and `kept_after`."""
    grouped = metrics.groupBy(
        old.keeps().alias("kept_before"), new.keeps().alias("kept_after")
    )
    return grouped.agg(
        F.count("*").alias("n_docs"),
        F.sum("n_words").alias("n_words"),
        F.bit_or("failed_bits").alias("failed_bits"),
    )


def learn_blocklist(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 8_000,
    min_support: int = 4,
    min_precision: float = 0.8,
    max_words: int = 1_000,
) -> list[str]:
    """Learn a word blocklist for the abuse rules from `labels` (`doc_id`, `toxic`) in any language.

    Fits on a sample of at most `max_documents` labels. A word qualifies if it occurs in at least
    `min_support` toxic texts and at least `min_precision` of the texts containing it are toxic.
    Returns the top `max_words` by support. Exact duplicates and most near-duplicates count once,
    so rare words from a single heavily duplicated text are not blocklisted. Null labels are
    dropped, and the list is empty if there are no labels.

    Languages with few toxic labels need less support: 10% of their toxic texts, with a minimum of
    two. Texts with a null `lang`, or with no such column, are treated as one language.
    """
    valid_labels = labels.select("doc_id", F.col("toxic").cast("boolean")).dropna()
    sample = valid_labels.orderBy(F.xxhash64("doc_id"), "toxic").limit(max_documents)
    lang = F.col("lang") if "lang" in docs.columns else F.lit(None)
    deduped_texts = stage(
        docs.select(
            "doc_id", "text", F.coalesce(lang.cast("string"), F.lit("")).alias("lang")
        )
        .join(F.broadcast(sample), "doc_id")
        .select("toxic", "lang", split_words("text").alias("words"))
        .groupBy("toxic", minhash_signature(F.col("words")).alias("signature"))
        .agg(
            F.max(F.array_distinct("words")).alias("words"), F.max("lang").alias("lang")
        )
    )
    toxic_counts = deduped_texts.groupBy("lang").agg(
        F.count_if("toxic").alias("n_toxic")
    )
    candidates = (
        deduped_texts.select("toxic", "lang", F.explode("words").alias("word"))
        .groupBy("word", "lang")
        .agg(F.count_if("toxic").alias("support"), F.count("*").alias("n_texts"))
        .join(F.broadcast(toxic_counts), "lang")
        .withColumn("is_common", F.expr("support > 1 AND 10 * support >= n_toxic"))
        .groupBy("word")
        .agg(
            F.sum("support").alias("support"),
            F.sum("n_texts").alias("n_texts"),
            F.bool_or("is_common").alias("is_common"),
        )
        .filter(F.col("is_common") | (F.col("support") >= min_support))
        .filter(F.col("support") >= min_precision * F.col("n_texts"))
    )
    return [
        row.word
        for row in candidates.orderBy(F.desc("support"), "word").take(max_words)
    ]
