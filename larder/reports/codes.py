"""Data quality checks for product codes, which the keyed tables match exactly."""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.values import strip_padding
from larder.operators.joins import lookup_join
from larder.operators.quality import add_pushdown_barrier

# Valid lengths of a Global Trade Item Number (GTIN).
BARCODE_LENGTHS = (8, 12, 13, 14)


def find_code_collisions(products: DataFrame, key: str) -> DataFrame:
    """Return the unique codes that collide after stripping surrounding spaces and leading zeros."""
    codes = products.select(key, strip_padding(key).alias("plain_code"))
    variant_counts = codes.groupBy("plain_code").agg(F.count("*").alias("n_spellings"))
    duplicate_codes = variant_counts.filter(F.col("n_spellings") > 1)
    collisions = lookup_join(
        codes, duplicate_codes, "plain_code", spread_by=key, how="inner"
    )
    return collisions.select(key, "plain_code", "n_spellings")


def invalid_barcodes(products: DataFrame, key: str) -> DataFrame:
    """Return the codes that fail GTIN validation, each with the first `reason` that applies.

    A valid GTIN contains only digits, is not all zeros and has one of four lengths. Its check digit
    makes the sum of its digits, weighted 1, 3, 1, 3 from the right, a multiple of ten.
    """
    code = F.col(key)
    max_length = max(BARCODE_LENGTHS)
    padded = F.lpad(code, max_length, "0")
    digits = (
        F.ascii(F.substring(padded, pos, 1)) - ord("0")
        for pos in range(max_length, 0, -1)
    )
    checksum = sum(digit * weight for digit, weight in zip(digits, cycle((1, 3))))
    reason = (
        F.when(~code.rlike(r"\A[0-9]+\z"), "not_digits")
        .when(strip_padding(key) == "", "placeholder")
        .when(~F.length(code).isin(*BARCODE_LENGTHS), "wrong_length")
        .when(checksum % 10 != 0, "wrong_check_digit")
    )
    return add_pushdown_barrier(products.select(key, reason.alias("reason"))).dropna(
        subset="reason"
    )
