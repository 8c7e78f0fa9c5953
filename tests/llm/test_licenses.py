import random
import textwrap
from collections import Counter
from itertools import pairwise

import pytest

from flowgauge.llm.license_templates import TEMPLATES
from flowgauge.llm.licenses import LicenseMatcher, normalize_words, scan_licenses
from flowgauge.llm.queries import document_licenses
from tests.llm.support import generate_words, generate_text, table
from tests.support import collect_by_key, load_pandas

MATCHER = LicenseMatcher()


def test_each_template_matches_only_its_own_license_in_wrapped_comment():
    for license_id, template in TEMPLATES:
        comment = textwrap.indent(
            textwrap.fill(template.upper().replace("LICENSE", "LICENCE"), 70), " * "
        )
        text = f"{generate_text(1)}\n{comment}\n{generate_text(2)}"
        assert [(match.license, match.dice) for match in MATCHER.matches(text)] == [
            (license_id, 1.0)
        ]


def test_size_pruning_preserves_all_matches():
    rng, match_count = random.Random(1), 0
    template_bigrams = [
        set(pairwise(normalize_words(template))) for _, template in TEMPLATES
    ]
    for _ in range(1500):
        words, noise = normalize_words(rng.choice(TEMPLATES)[1]), rng.random() / 5
        words = [word for word in words if rng.random() > noise / 2] + generate_words(
            rng, int(2 * noise * len(words))
        )
        bigrams = set(pairwise(words))
        scores = [
            2 * len(bigrams & other) / (len(bigrams) + len(other))
            for other in template_bigrams
        ]
        matches = MATCHER.matches(" ".join(words))
        assert len(matches) == (max(scores) >= 0.8) and all(
            match.dice in scores for match in matches
        )
        match_count += len(matches)
    assert 500 < match_count < 1400


def test_locates_notices_and_ignores_license_mentions():
    text = "😀 Copyright Ann. All rights reserved.\nWe talked about the MIT License.\nReleased under the MIT licence"
    assert [
        (text[match.start : match.end], match.license)
        for match in MATCHER.matches(text)
    ] == [
        ("All rights reserved.", "LicenseRef-All-Rights-Reserved"),
        ("Released under the MIT licence", "MIT"),
    ]


@pytest.mark.parametrize(
    ("notice", "licenses"),
    [
        ("This project is licensed under the MIT License.", ["MIT"]),
        (
            "This library is released under the terms of the BSD 3-Clause license",
            ["BSD-3-Clause"],
        ),
        ("// Distributed under the Boost Software License, Version 1.0.", ["BSL-1.0"]),
        ("This dataset is distributed under CC BY-SA 3.0.", ["CC-BY-SA-3.0"]),
        ("# SPDX-License-Identifier: GPL-2.0-or-later", ["GPL-2.0"]),
        ("This project is licensed under the Imaginary License.", []),
        ("This file is distributed under the terms of the Imaginary License.", []),
        ("This document is released under the terms of the treaty.", []),
    ],
)
def test_matches_common_notice_phrasings(notice, licenses):
    assert [match.license for match in MATCHER.matches(notice)] == licenses


def test_custom_templates_and_tie_breaking(spark):
    templates = [("second", "a b c d e f"), ("first", "a b c d e g")]
    match = (
        scan_licenses(table(spark, [(1, "A, b c d e")]), templates).first().matches[0]
    )
    assert tuple(match) == (0, 10, "first", pytest.approx(8 / 9))


def test_handles_edge_case_rows(spark):
    notice = "Released under the ISC License.\n"
    rows = [
        (1, None),
        (2, ""),
        (None, notice),
        (3, notice),
        (3, notice),
        (4, f"{generate_text(1, 200_000)}\n{notice}"),
    ]
    scanned_df = scan_licenses(table(spark, [*rows, (5, notice * 3000)]))
    actual = Counter(
        (row.doc_id, *row.licenses, len(row.matches)) for row in scanned_df.collect()
    )
    assert actual == {
        (1, 0): 1,
        (2, 0): 1,
        (None, "ISC", 1): 1,
        (3, "ISC", 1): 2,
        (4, "ISC", 1): 1,
        (5, "ISC", 3000): 1,
    }
    assert scan_licenses(table(spark, [])).collect() == []


def test_job_detects_expected_licenses_in_sample_data(spark, larger_data_dir):
    markers = {
        "Apache-2.0": "Apache License, Version 2.0",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "GPL-3.0": "General Public License, version 3",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "under the MIT License",
    }
    actual = collect_by_key(document_licenses(spark, larger_data_dir), "doc_id")
    for doc in load_pandas(larger_data_dir, "documents").itertuples():
        assert actual[doc.doc_id].licenses == [
            license_id for license_id, marker in markers.items() if marker in doc.text
        ]
