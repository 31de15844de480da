"""Tests for license scanning: notice detection, similar licenses and wording differences."""

import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cupel.errors import SettingError
from cupel.llm.license_notices import TRIGGER_KEYWORDS, NOTICE_TEMPLATES
from cupel.llm.licenses import (
    LicenseScanner,
    document_licenses,
    scan_licenses,
    render_default_text,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, given, generate_text
from tests.support import data_dir, make_df, records, collect_sorted

LICENSE_BY_LINE = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": "All-Rights-Reserved",
}
STANDARD_NOTICES = [
    (license_id, render_default_text(template))
    for license_id, template in NOTICE_TEMPLATES
]
MIT_GRANT, BSD_2, BSD_3 = (
    text for _, text in STANDARD_NOTICES if text.startswith(("Permi", "Redist"))
)


@pytest.fixture(scope="module")
def scan():
    return LicenseScanner(
        NOTICE_TEMPLATES, TRIGGER_KEYWORDS, min_saving=0.2, max_difference=0.2
    ).scan


def test_detects_embedded_notices_regardless_of_case_and_line_breaks(scan):
    for seed, (license_id, template) in enumerate(NOTICE_TEMPLATES):
        notice = render_default_text(template).upper().replace(" ", "\n# ", 2)
        text = f"{generate_text(seed, 200)} {notice} {generate_text(-seed, 200)}"
        (finding,) = scan(text)
        assert (finding["license"], finding["differences"]) == (license_id, [])
        assert finding["confirmed"] and finding["saved_bytes"] > 0
        assert text[finding["start"] : finding["end"]] == notice.rstrip(".:")


def test_changed_wording_is_reported_and_changed_terms_are_not_confirmed(scan):
    (cosmetic,) = scan(MIT_GRANT.replace("any person", "any individual"))
    (substantive,) = scan(MIT_GRANT.replace("is hereby", "is not hereby"))
    assert (cosmetic["confirmed"], cosmetic["differences"]) == (
        True,
        ["-person", "+individual"],
    )
    assert (substantive["confirmed"], substantive["differences"]) == (False, ["+not"])
    assert not any(
        f["confirmed"] for f in scan("Licensed under the Apache License, Version 1.1.")
    )


@pytest.mark.parametrize(
    ("text", "differences"),
    [
        ("This software is not licensed under the MIT License.", ["+not"]),
        ("It isn’t, as some say,\nlicensed under the MIT License.", ["+not"]),
        ("NO LONGER\nRELEASED UNDER THE MIT LICENSE", ["+no"]),
        ("Is this licensed under the MIT License?", ["+?"]),
        ("Licensed under the MIT License, except for commercial use.", ["+except"]),
        ("Unlicensed under the MIT License.", None),
        (MIT_GRANT.replace("granted", "denied"), ["-granted", "+denied"]),
        (MIT_GRANT.replace("and/or sell ", ""), ["-and", "-or", "-sell"]),
        (BSD_2.replace("permitted", "prohibited"), ["-permitted", "+prohibited"]),
        (BSD_3.replace("the copyright holder", "anyone except us"), None),
        ("SPDX-License-Identifier: MIT-0", ["+0"]),
        (
            "SPDX-License-Identifier: BSD-3-Clause-No-Nuclear-License",
            ["+no", "+nuclear", "+license"],
        ),
    ],
)
def test_negated_altered_and_extended_notices_are_not_confirmed(
    scan, text, differences
):
    (finding,) = scan(text)
    assert not finding["confirmed"] and differences in (None, finding["differences"])


@pytest.mark.parametrize(
    ("text", "license_id"),
    [
        (
            "There is no warranty. Distributed under the MIT License. Do not call.",
            "MIT",
        ),
        ("The text is available under CC BY-SA 4.0.", "CC-BY-SA-4.0"),
        ("No warranty\nLicensed under MIT License\n\nno support", "MIT"),
        (
            'Licensed under the Apache License, Version 2.0 ("License"); you may not',
            "Apache-2.0",
        ),
        ("# do not edit\n# SPDX-License-Identifier: GPL-2.0-only", "GPL-2.0"),
        (
            re.sub(r"\d\.", "*", BSD_3).replace("the copyright holder", "Made Up"),
            "BSD-3-Clause",
        ),
    ],
)
def test_template_variables_and_adjacent_sentences_do_not_block_confirmation(
    scan, text, license_id
):
    assert [(f["license"], f["confirmed"]) for f in scan(text)] == [(license_id, True)]


def test_scan_matches_brute_force_template_alignment(scan):
    def tokenize(text):
        return re.findall(r"\d+(?:\.\d+)+|[^\W_]+", text.lower())

    def min_edit_distance(template, words):
        row = [0] * (len(words) + 1)
        for expected in template:
            prev_row, row = row, [row[0] + 1]
            for n, word in enumerate(words):
                row.append(
                    min(
                        prev_row[n] + (word != expected),
                        prev_row[n + 1] + 1,
                        row[n] + 1,
                    )
                )
        return min(row)

    rng = random.Random(0)
    templates = [(name, tokenize(text)) for name, text in STANDARD_NOTICES]
    for seed, (_, standard_words) in enumerate(templates * 2):
        notice = list(standard_words)
        for pos in rng.sample(
            range(1, len(notice)), rng.randrange(len(notice) // 5 + 2)
        ):
            notice[pos] = "other"
        words = [
            *generate_text(seed, 8).split(),
            *notice,
            *generate_text(-seed, 8).split(),
        ]
        candidates = [
            (3 * edits - len(template), edits, name)
            for name, template in templates
            if (edits := min_edit_distance(template, words)) <= len(template) // 5
        ]
        best_key = min(candidates, default=())[:2]
        best_matches = {
            (name, not edits)
            for cost, edits, name in candidates
            if (cost, edits) == best_key
        }
        actual = {(f["license"], f["confirmed"]) for f in scan(" ".join(words))}
        if any(word.startswith(TRIGGER_KEYWORDS) for word in notice):
            assert actual <= best_matches and len(actual) == bool(best_matches), notice
        else:
            assert not actual and not any(
                confirmed for _, confirmed in best_matches
            ), notice


def test_ignores_incidental_keywords_and_detects_all_consecutive_notices(scan):
    assert (
        scan("My driving license was released, and the rights of way are all reserved.")
        == []
    )
    assert [
        f["license"]
        for f in scan(
            " ".join(LICENSE_BY_LINE) + " " + " ".join([*LICENSE_BY_LINE] * 19)
        )
    ] == [*LICENSE_BY_LINE.values()] * 20


def test_document_licenses_match_notice_lines_in_sample_data(spark):
    actual = {
        r["doc_id"]: r["licenses"]
        for r in records(document_licenses(spark, data_dir("sf0.01")))
    }
    assert any(actual.values())
    assert actual == {
        doc["doc_id"]: sorted(
            name for line, name in LICENSE_BY_LINE.items() if line in doc["text"]
        )
        for doc in given("documents")
    }


def test_edge_case_texts_and_empty_input(spark):
    texts = [*EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[-2] + "all rights reserved"]
    docs = make_df(spark, list(enumerate(texts)), "n int, text string")
    finding_count = F.size(scan_licenses(col("text")))
    assert [size for _, size in collect_sorted(docs.select("n", finding_count))] == [
        0
    ] * len(EDGE_CASE_TEXTS) + [1]
    assert docs.limit(0).select(finding_count).isEmpty()
    with pytest.raises(SettingError, match="cues"):
        scan_licenses(col("text"), [("Mine", "Do as you please.")])
