import math
import re
from itertools import pairwise

import pytest

from larder.errors import ConfigError
from larder.llm import queries
from larder.llm.license_scan import min_bands_for_recall, scan_licenses
from larder.llm.license_templates import TEMPLATES, Template
from tests.llm.corpus import (
    documents,
    edited,
    has_passthrough_columns,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_rows_equal, connect_duckdb


def shingles(text):
    return list(pairwise(re.findall(r"[^\W_]+", (text or "").lower())))


def compute_max_containment(text, templates):
    """Return the maximum containment of any template in any window, or None if below 0.8."""
    text_shingles, max_containment = shingles(text), 0
    text_set = set(text_shingles)
    for template in templates:
        template_set, window_size = set(template), math.ceil(1.5 * len(template))
        if len(template_set & text_set) / len(template_set) >= 0.8:
            overlaps = (
                len(template_set.intersection(text_shingles[i : i + window_size]))
                for i in range(len(text_shingles))
            )
            max_containment = max(max_containment, max(overlaps) / len(template_set))
    return max_containment if max_containment >= 0.8 else None


def test_each_template_matches_at_any_offset_and_outranks_similar_templates(
    spark, as_if_large
):
    cases = [
        (template, offset) for template in TEMPLATES for offset in (0, 1, 2, 3, 501)
    ]
    rows = [
        (
            n,
            f"{generate_text(n, offset)}\n{template.text.upper()}. {generate_text(-n, offset % 3)}",
        )
        for n, (template, offset) in enumerate(cases)
    ]
    for row in scan_licenses(documents(spark, rows)).collect():
        (name, category, text), start = cases[row.doc_id]
        end = start + len(shingles(text)) + 1
        assert list(map(tuple, row.licenses)) == [(name, category, start, end, 1.0)]


def test_containment_of_edited_notices_matches_brute_force(spark):
    notice = generate_text("notice", 50)
    rows = [
        (
            n,
            f"{generate_text(n, n)} {edited(notice, n, n % 14)} {generate_text(-n, 30)}",
        )
        for n in range(400)
    ]
    actual = scan_licenses(
        documents(spark, rows), [Template("Made-Up", "permissive", notice)]
    )
    expected = [
        (n, compute_max_containment(text, [shingles(notice)])) for n, text in rows
    ]
    assert 50 < sum(containment is None for _, containment in expected) < 350
    assert_rows_equal(
        actual.selectExpr("doc_id", "array_max(licenses.containment)"), expected
    )


def test_edge_case_texts_have_no_matches_and_multiple_notices_are_ordered(spark):
    multi_notice_text = f"All rights reserved. {generate_text(1, 30_000)} Under the “MIT” license; CC\u00a0BY–SA 4.0"
    rows = [
        *make_edge_case_documents(),
        (1, "all rights"),
        (2, "reserved, under the license"),
        (3, multi_notice_text),
    ]
    actual = scan_licenses(documents(spark, rows)).collect()
    assert len(actual) == len(rows) and has_passthrough_columns(actual)
    licenses_by_doc = {
        row.doc_id: [match.license for match in row.licenses]
        for row in actual
        if row.licenses
    }
    assert licenses_by_doc == {
        3: ["LicenseRef-All-Rights-Reserved", "MIT", "CC-BY-SA-4.0"]
    }
    assert scan_licenses(documents(spark, [(1, None)])).first().licenses == []
    assert scan_licenses(documents(spark, [])).collect() == []


def test_band_count_is_minimal_for_target_recall():
    assert (
        0.75 ** min_bands_for_recall(0.9999)
        <= 0.0001
        < 0.75 ** (min_bands_for_recall(0.9999) - 1)
    )


def test_rejects_template_too_short_for_recall_guarantee(spark):
    with pytest.raises(ConfigError):
        scan_licenses(
            documents(spark, []), [Template("MIT", "permissive", "MIT License")]
        )


def test_query_matches_brute_force(spark, sample_dir):
    rows = (
        connect_duckdb(sample_dir).sql("SELECT doc_id, text FROM documents").fetchall()
    )
    templates = [shingles(template.text) for template in TEMPLATES]
    expected = [
        (doc_id, compute_max_containment(text, templates)) for doc_id, text in rows
    ]
    assert any(containment for _, containment in expected)
    result = queries.document_licenses(spark, sample_dir)
    assert_rows_equal(result.select("doc_id", "containment"), expected)
