"""Column expressions for parsing URLs and extracting lexical features."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_LETTERS = "abcdefghijklmnopqrstuvwxyz"


def extract_host(url: Column) -> Column:
    """Extract the host, from the first `://` up to `/`, `?` or `#`, with A-Z lower-cased.

    Returns an empty string if the URL is null or has no `://`.
    """
    return F.translate(
        _extract_group(url, _HOST_AND_PATH_PATTERN, 1), _LETTERS.upper(), _LETTERS
    )


def path_of(url: Column) -> Column:
    """Extract the path up to `?` or `#`, or an empty string if the URL is null or has no `://`."""
    return _extract_group(url, _HOST_AND_PATH_PATTERN, 2)


def entropy(text: Column) -> Column:
    """Compute the Shannon entropy of the text's characters, in bits."""
    length = F.greatest(F.length(text), F.lit(1))
    probabilities = F.transform(
        F.array_distinct(F.split(text, "")),
        lambda c: 1 - F.length(F.replace(text, c)) / length,
    )
    return F.aggregate(
        probabilities, F.lit(0.0), lambda acc, p: acc - F.nvl(p * F.log2(p), F.lit(0))
    )


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Return the URL's lexical features, keyed by name. A null URL is treated as empty."""
    url = F.coalesce(url, F.lit(""))
    query = _extract_group(url, r"^[^?#]*\?([^#]*)", 1)
    return {
        "url_length": F.length(url),
        "host_length": F.length(host),
        "path_length": F.length(path),
        "query_length": F.length(query),
        "host_depth": _count_matches(host, r"[^.]+"),
        "path_depth": _count_matches(path, r"[^/]+"),
        "host_hyphens": _count_matches(host, "-"),
        "url_digit_ratio": _digit_ratio(url),
        "host_digit_ratio": _digit_ratio(host),
        "url_entropy": entropy(url),
        "host_entropy": entropy(host),
        "n_parameters": _count_matches(query, r"[^&]+"),
        "n_empty_parameters": _count_matches(query, r"=(&|$)"),
        "extension_length": F.length(_extract_group(path, r"\.(\w+)$", 1)),
    }


def _extract_group(text: Column, pattern: str, group: int) -> Column:
    return F.regexp_extract(F.coalesce(text, F.lit("")), pattern, group)


def _count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def _digit_ratio(text: Column) -> Column:
    return _count_matches(text, "[0-9]") / F.greatest(F.length(text), F.lit(1))
