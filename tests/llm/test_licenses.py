"""Tests for license signatures, their keyword prefilters and the suppression of overlapping matches."""

import re

import pytest
from hypothesis import Phase, find, settings
from hypothesis import strategies as st

from kitline.llm import queries
from kitline.llm.licenses import (
    LicenseSignature,
    scan_licenses,
    load_standard_signatures,
)
from tests.llm.corpus import run_sql_definition, make_documents, write_corpus
from tests.support import assert_same_rows, get_executed_plan, collect_sorted_rows

BASE_COLUMNS = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"]

# Synthetic notices, each mapped to its expected (detected labels, reported labels).
NOTICES = {
    "Licensed under CC BY-NC-SA 4.0.": ("cc-by-nc-sa", "cc-by,cc-by-nc-sa"),
    "the GNU Lesser General\nPublic License, version 2.1": ("lgpl-2.1", "gpl,lgpl-2.1"),
    "This is not licensed under the MIT License.": ("denied", "denied"),
    "// SPDX-License-Identifier: MIT-0": ("mit-0", "mit-0"),
    "See https://www.apache.org/licenses/LICENSE-2.0 or GPLv3.": (
        "apache-2.0,gpl-3.0",
        "apache-2.0,gpl-3.0",
    ),
    "Copyright (c) 2019 Nobody. ALL RIGHTS RESERVED.": (
        "copyright,reserved",
        "copyright,reserved",
    ),
    "Tous droits réservés.": ("reserved", "reserved"),
    "Er kam mit dem Bus; acc by, cc bye, general public licenses": ("", ""),
}


def test_best_match_suppresses_nested_matches(spark):
    scanned = scan_licenses(make_documents(spark, NOTICES)).collect()
    assert {
        row.text: (
            ",".join(detection.label for detection in row.detections),
            row.labels,
        )
        for row in scanned
    } == NOTICES


def test_matches_rank_by_priority_then_length_then_order(spark):
    signatures = [
        LicenseSignature("first", 50, "a b"),
        LicenseSignature("tied", 50, "a b"),
        LicenseSignature("overlapping", 10, "b c"),
        LicenseSignature("short", 50, "e"),
        LicenseSignature("long", 50, "d e ~ g"),
        LicenseSignature("strong inside", 70, "g"),
    ]
    (row,) = scan_licenses(
        make_documents(spark, ["a b c <0> d e føø g"]), signatures
    ).collect()
    expected = [
        (0, 1, "first", 50),
        (1, 2, "overlapping", 10),
        (4, 7, "long", 50),
        (7, 7, "strong inside", 70),
    ]
    assert (row.detections, row.score) == (expected, 0.7)


def test_every_signature_passes_its_keyword_prefilter(spark):
    signatures = load_standard_signatures()
    search_settings = settings(database=None, derandomize=True, phases=[Phase.generate])
    patterns = (
        re.compile(signature.pattern.replace("~", "word"), re.ASCII)
        for signature in signatures
    )
    examples = [
        find(st.from_regex(pattern, fullmatch=True), bool, settings=search_settings)
        for pattern in patterns
    ]
    rows = collect_sorted_rows(
        scan_licenses(make_documents(spark, examples)), "doc_id", "labels"
    )
    assert len(signatures) > 250
    assert [
        signature
        for signature, (_, labels) in zip(signatures, rows)
        if signature.label not in labels.split(",")
    ] == []


@pytest.mark.parametrize(
    "pattern", ["(gpl|lgpl)", "gpl v2|lgpl v3", "licen[cs]e( text)?"]
)
def test_signature_without_required_keyword_raises(pattern):
    with pytest.raises(ValueError, match="needs a word"):
        assert LicenseSignature("any", 50, pattern).keywords


def test_base_phrases_match_sql_definition(spark, medium_plant, tmp_path):
    texts = [
        *NOTICES,
        None,
        "",
        "cc\0by_CC  BY",
        "cc\xa0by",
        "écc by",
        "all rights reſerved",
        "cc by " * 20_000,
    ]
    synthetic_corpus = write_corpus(
        tmp_path, documents={"doc_id": list(range(len(texts))), "text": texts}
    )
    for source in (synthetic_corpus, medium_plant):
        scanned = queries.document_licenses(spark, source)
        assert_same_rows(
            collect_sorted_rows(scanned, *BASE_COLUMNS),
            run_sql_definition(source, "base_license_phrases"),
        )
    assert not re.search("Exchange|Python", get_executed_plan(scanned))
