"""Classify URLs with explicit rules, falling back to gradient-boosted trees.

Spark ML trains the trees on a bounded sample of labelled URLs. They are then compiled to CASE
expressions, so that inference runs in plain Spark SQL.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.errors import ConfigError
from larder.llm.frames import stage, unwrap_row, wrap_row
from larder.llm.url_features import extract_host, lexical_features, path_of
from larder.operators.joins import lookup_join

# Host name keywords that indicate advertising, adult content, gambling, pill selling or spam.
SEED_WORDS = (
    *("ads", "adserver", "tracker"),
    *("adult", "porn", "xxx"),
    *("bets", "betting", "casino", "poker"),
    *("pills", "viagra"),
    *("spam", "warez"),
)

# Statistics are computed for host suffixes of one and two DNS labels.
SUFFIX_LABELS = (1, 2)
N_FOLDS = 5


class Rule(NamedTuple):
    """An `allow` or `block` rule for a host and its subdomains, limited to the prefix `path`."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    """A SQL expression for the log-odds of blocking, and labelled URL counts per host suffix."""

    log_odds: str
    suffixes: DataFrame


def label_by_seed_words(
    urls: DataFrame, seed_words: Sequence[str] = SEED_WORDS
) -> DataFrame:
    """Return each `url` with a weak label, `blocked`: whether any host name token is a seed word.

    Use this when no labelled URLs are available. The words themselves are not features, so the
    model generalises the label to hosts that are only lexically similar.
    """
    host_tokens = F.split(extract_host(F.col("url")), "[^a-z]+")
    return urls.select(
        "url",
        F.exists(host_tokens, lambda token: token.isin(*seed_words)).alias("blocked"),
    )


def train_url_model(
    labelled_urls: DataFrame,
    max_rows: int = 20_000,
    n_trees: int = 12,
    max_depth: int = 4,
    learning_rate: float = 0.3,
    seed: int = 0,
) -> UrlModel:
    """Train a model on `url` and boolean `blocked`, dropping rows where either is null.

    Suffix statistics use all rows; the trees train on a sample of at most `max_rows` distinct rows.
    Training rows get out-of-fold statistics, with folds assigned by host, to avoid target leakage.
    With a single class the model always predicts that class, and with no rows it blocks nothing.
    """
    valid_urls = (
        labelled_urls.select("url", "blocked")
        .dropna()
        .withColumn("host", extract_host(F.col("url")))
    )
    suffix_counts = stage(_count_urls_by_suffix(valid_urls))
    shuffled = valid_urls.distinct().orderBy(F.xxhash64(F.lit(seed), "url"), "blocked")
    sample = stage(shuffled.limit(max_rows))
    n_rows, n_blocked = sample.agg(F.count("*"), F.count_if("blocked")).first()
    if n_blocked in (0, n_rows):
        return UrlModel(
            f"{math.log((n_blocked + 1) / (n_rows - n_blocked + 1))!r}D", suffix_counts
        )

    sample = sample.withColumn("path", path_of(F.col("url")))
    features, feature_names = _with_features(
        sample, suffix_counts, hidden_fold=_assign_fold()
    )
    examples = stage(
        features.select(*feature_names, F.col("blocked").cast("double").alias("label"))
    )
    vectors = VectorAssembler(inputCols=feature_names, outputCol="features").transform(
        examples
    )
    classifier = GBTClassifier(
        maxIter=n_trees, maxDepth=max_depth, stepSize=learning_rate, seed=seed
    )
    # The bounded sample fits in one partition; sorting makes training independent of partitioning.
    model = classifier.fit(
        vectors.coalesce(1).sortWithinPartitions(*feature_names, "label")
    )
    tree_exprs = (
        f"{weight!r}D * {_tree_to_sql(tree._java_obj.rootNode(), feature_names)}"
        for tree, weight in zip(model.trees, model.treeWeights)
    )
    return UrlModel(f"2 * ({' + '.join(tree_exprs)})", suffix_counts)


def filter_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Classify each `url`, adding `host`, `path`, `rule`, `verdict` and `block_probability`.

    The longest matching rule applies, and `block` takes precedence in a tie. If no rule matches,
    `rule` is null and the URL is blocked if its probability exceeds `threshold`. A null URL, or
    one without `://`, has an empty host and path and is classified by the model. All rows and
    columns are preserved, except that output columns replace existing ones of the same name.
    """
    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ConfigError("a rule's verdict is allow or block")
    url = F.col("url")
    wrapped = wrap_row(pages, url=url, host=extract_host(url), path=path_of(url))
    features, _ = _with_features(wrapped, model.suffixes, hidden_fold=F.lit(-1))
    probability = 1 / (1 + F.exp(-F.expr(model.log_odds)))
    scored = features.withColumns(
        {"fitting": _longest_matching_rule(rules), "probability": probability}
    )
    model_verdict = F.when(F.col("probability") > threshold, "block").otherwise("allow")
    return unwrap_row(
        scored,
        host=F.col("host"),
        path=F.col("path"),
        rule=F.col("fitting.rule"),
        verdict=F.coalesce("fitting.verdict", model_verdict),
        block_probability=F.col("probability"),
    )


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    cases = [F.lit(None).cast("struct<rule: string, verdict: string>")]
    for verdict, host, path in sorted(
        rules, key=lambda rule: (len(rule.host + rule.path), rule)
    ):
        is_match = F.concat(F.lit("."), "host").endswith(f".{host}") & F.col(
            "path"
        ).startswith(path)
        result = F.struct(
            F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict")
        )
        cases.append(F.when(is_match, result))
    return F.coalesce(*reversed(cases))


def _assign_fold() -> Column:
    return F.pmod(F.hash("host"), F.lit(N_FOLDS))


def _host_suffix_key(n_labels: int) -> Column:
    return F.concat(F.lit(f"{n_labels}:"), F.substring_index("host", ".", -n_labels))


def _count_urls_by_suffix(df: DataFrame) -> DataFrame:
    """Count labelled (`urls`) and blocked (`blocks`) URLs per suffix, as arrays indexed by fold."""
    fold_conditions = [_assign_fold() == fold for fold in range(N_FOLDS)]
    return (
        df.withColumn(
            "suffix", F.explode(F.array(*map(_host_suffix_key, SUFFIX_LABELS)))
        )
        .groupBy("suffix")
        .agg(
            F.array(*map(F.count_if, fold_conditions)).alias("urls"),
            F.array(
                *(F.count_if(in_fold & F.col("blocked")) for in_fold in fold_conditions)
            ).alias("blocks"),
        )
    )


def _with_features(
    df: DataFrame, suffix_counts: DataFrame, hidden_fold: Column
) -> tuple[DataFrame, list[str]]:
    """Add features from `url`, `host` and `path`; return the DataFrame and the feature names."""

    def sum_out_of_fold(column_name: str) -> Column:
        fold_counts = (
            F.when(hidden_fold != fold, F.col(column_name)[fold])
            for fold in range(N_FOLDS)
        )
        return sum(F.coalesce(count, F.lit(0)) for count in fold_counts)

    lexical = lexical_features(F.col("url"), F.col("host"), F.col("path"))
    suffix_feature_names = []
    for n in SUFFIX_LABELS:
        suffix_features = {
            f"suffix{n}_log_urls": F.log1p(sum_out_of_fold("urls")),
            f"suffix{n}_block_rate": (sum_out_of_fold("blocks") + 1)
            / (sum_out_of_fold("urls") + 2),
        }
        joined = lookup_join(
            df.withColumn("suffix", _host_suffix_key(n)), suffix_counts, "suffix", "url"
        )
        df = joined.withColumns(suffix_features).drop("suffix", "urls", "blocks")
        suffix_feature_names += suffix_features
    return df.withColumns(lexical), [*lexical, *suffix_feature_names]


def _tree_to_sql(node: JavaObject, feature_names: Sequence[str]) -> str:
    if node.getClass().getSimpleName() == "LeafNode":
        return f"{node.prediction()!r}D"
    condition = (
        f"{feature_names[node.split().featureIndex()]} <= {node.split().threshold()!r}D"
    )
    left = _tree_to_sql(node.leftChild(), feature_names)
    right = _tree_to_sql(node.rightChild(), feature_names)
    return f"CASE WHEN {condition} THEN {left} ELSE {right} END"
