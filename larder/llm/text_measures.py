"""Per-row text metrics for the quality rules, computed in Spark SQL."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.frames import row_key
from larder.llm.words import WORD_PATTERN, split_words

REPEAT_WINDOW = 5


def measure_texts(docs: DataFrame, blocklist: Collection[str] = ()) -> DataFrame:
    """Return each row's `doc_id`, its `row_key` as `key`, and these counts (all 0 for null text):

    n_words           words
    word_chars        code points in words
    n_symbols         characters among # * $ % & | < >
    n_dup_lines       non-blank lines that duplicate an earlier line
    n_repeat_words    words covered by repeated 5-grams, including the first occurrence
    n_lines           non-blank lines, split on line feeds
    n_bullet_lines    lines that start with a bullet
    n_ellipsis_lines  lines that end in an ellipsis
    n_capitals        upper-case letters
    n_non_letters     code points in words that are neither letters nor combining marks
    n_echo_words      words equal to the previous word
    n_blocked_words   words that exactly match an entry in `blocklist`
    """
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    # Each array gets its own projection, so that it is computed once rather than per element.
    tokenised = (
        docs.select(
            "doc_id", row_key().alias("key"), F.coalesce(text, F.lit("")).alias("text")
        )
        .withColumn("words", split_words(text))
        .withColumn(
            "lines",
            F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        )
        .withColumn("windows", _sliding_windows(words))
        .withColumn("ranked", _sorted_if_repeated(F.col("windows")))
        .withColumn("starts", _find_repeat_starts(F.col("ranked")))
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": _count_characters(text, r"[#*$%&|<>]"),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_covered_words(F.col("starts")),
        "n_lines": F.size(lines),
        "n_bullet_lines": F.size(F.filter(lines, _is_bullet)),
        "n_ellipsis_lines": F.size(F.filter(lines, _ends_with_ellipsis)),
        "n_capitals": _count_characters(text, r"\p{Lu}"),
        "n_non_letters": _count_characters(text, r"[^\p{L}\p{M}\s]"),
        "n_echo_words": F.size(
            F.filter(words, lambda word, i: word == F.get(words, i - 1))
        ),
        "n_blocked_words": F.size(
            F.filter(words, lambda word: word.isin(list(blocklist)))
        ),
    }
    return tokenised.select(
        "doc_id", "key", *(c.cast("long").alias(name) for name, c in counts.items())
    )


def minhash_signature(words: Column) -> Column:
    """Return the MinHash of the word 5-grams.

    The probability that two texts share it equals the Jaccard similarity of their 5-gram sets.
    """
    hashes = F.transform(_sliding_windows(words), lambda window: F.xxhash64(window))
    return F.coalesce(F.array_min(hashes), F.xxhash64(words))


def _count_characters(text: Column, character_class: str) -> Column:
    return F.length(
        F.array_join(F.regexp_extract_all(text, F.lit(f"{character_class}+"), 0), "")
    )


def _is_bullet(line: Column) -> Column:
    return F.substring(F.ltrim(line), 1, 2).isin("- ", "* ", "• ")


def _ends_with_ellipsis(line: Column) -> Column:
    return F.rtrim(line).endswith("...") | F.rtrim(line).endswith("…")


def _sliding_windows(words: Column) -> Column:
    def build_window(start: Column) -> Column:
        return F.concat_ws(
            " ", *(words[start + offset] for offset in range(REPEAT_WINDOW))
        )

    last_start = F.size(words) - REPEAT_WINDOW
    return F.when(
        last_start > 0, F.transform(F.sequence(F.lit(0), last_start), build_window)
    )


def _sorted_if_repeated(windows: Column) -> Column:
    """Return sorted (window, start) structs, or null to skip the sort if no window repeats."""
    indexed = F.transform(
        windows, lambda w, i: F.struct(w.alias("window"), i.alias("start"))
    )
    return F.when(
        F.size(F.array_distinct(windows)) < F.size(windows), F.sort_array(indexed)
    )


def _find_repeat_starts(sorted_windows: Column) -> Column:
    def is_repeated(entry: Column, i: Column) -> Column:
        return entry["window"].isin(
            F.get(sorted_windows, i - 1)["window"],
            F.get(sorted_windows, i + 1)["window"],
        )

    return F.sort_array(F.filter(sorted_windows, is_repeated)["start"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows at the sorted `starts`, counting overlaps once."""
    window_size = F.lit(REPEAT_WINDOW)
    word_counts = F.transform(
        starts, lambda start, i: F.least(F.get(starts, i + 1) - start, window_size)
    )
    return F.coalesce(
        F.aggregate(word_counts, F.lit(0), lambda acc, x: acc + x), F.lit(0)
    )
