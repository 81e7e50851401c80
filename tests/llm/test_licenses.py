import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from halfstar.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    LicenseTemplate,
    standard_templates,
)
from halfstar.llm.licenses import scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    mutate_words,
    generate_words,
    with_conflicting_columns,
)

LIBRARY_HEADER = """
This library is free software; you can redistribute it and/or modify it under the terms of the GNU
Library General Public License as published by the Free Software Foundation; either version 2 of the
License, or (at your option) any later version.
"""


def scan(spark, texts, **options):
    return (
        scan_licenses(documents(spark, enumerate(texts)), **options)
        .orderBy("doc_id")
        .collect()
    )


def test_identifies_each_template_embedded_in_text(spark):
    templates = standard_templates()
    results = scan(
        spark,
        [[*generate_words(1, 9), t.text, *generate_words(2, 9)] for t in templates],
    )
    assert [(row.licenses, row.kind) for row in results] == [
        ([t.license], t.kind) for t in templates
    ]
    starts = [9 + (template.text.split()[0] == "The") for template in templates]
    assert [(m.dice, m.start) for row in results for m in row.matches] == [
        (1, start) for start in starts
    ]


def test_detection_matches_brute_force_dice_over_all_spans(spark):
    rng = random.Random(0)
    template_words = rng.choices("bcde", k=12)
    texts = [rng.choices("bcdef", k=40) for _ in range(150)]

    def compute_dice(words):
        shared_bigrams = Counter(pairwise(words)) & Counter(pairwise(template_words))
        return 2 * shared_bigrams.total() / (len(words) + len(template_words) - 2)

    templates = [LicenseTemplate("made-up", "permissive", " ".join(template_words))]
    results = scan(spark, texts, templates=templates, threshold=0.55)
    assert 20 < sum(bool(row.matches) for row in results) < 130
    for words, row in zip(texts, results, strict=True):
        best_score = max(
            compute_dice(words[start:end]) for start, end in combinations(range(41), 2)
        )
        assert bool(row.matches) == (best_score >= 0.55)
        for match in row.matches:
            assert match.dice == pytest.approx(
                compute_dice(words[match.start : match.end])
            )


def test_tolerates_wording_changes_but_requires_license_name_and_version(spark):
    mit_text = standard_templates()[0].text
    expected = {
        " ".join(mutate_words(mit_text.split(), 0.05, 0)): ["MIT"],
        mit_text.replace("\n", "\n * ").replace('"', "”"): ["MIT"],
        "LICENCED UNDER THE APACHE LICENCE (VERSION 2.0)": ["Apache-2.0"],
        "© 2020. All rights reserved.\nLicensed under CC BY–SA 3.0": [
            "CC-BY-SA-3.0",
            "LicenseRef-All-Rights-Reserved",
        ],
        "Licensed under the GNU General Public License, version 9.": [],
        "Released under the sea, she studied at the MIT.": [],
        mit_text[: len(mit_text) // 3]: [],
    }
    results = scan(spark, expected)
    assert {row.text: row.licenses for row in results} == expected
    assert results[3].kind == "copyleft"


def test_detects_license_and_kind_in_common_notices(spark):
    # Synthetic notices based on common license wording.
    cc_notice = (
        "This work is licensed under {} Creative Commons Attribution{} License.".format
    )
    expected = {
        cc_notice("the", "-ShareAlike 4.0 International"): ("CC-BY-SA-4.0", "copyleft"),
        cc_notice("a", "-NonCommercial-NoDerivs 3.0 Unported"): (
            "CC-BY-NC-ND-3.0",
            "restricted",
        ),
        cc_notice("", "-Non-Commercial-Share Alike 2.5"): (
            "CC-BY-NC-SA-2.5",
            "restricted",
        ),
        cc_notice("a", "-No Derivative Works 3.0 United States"): (
            "CC-BY-ND-3.0",
            "restricted",
        ),
        cc_notice("a", " 4.0 International"): ("CC-BY-4.0", "permissive"),
        "See https://creativecommons.org/licenses/by-nc/4.0/.": (
            "CC-BY-NC-4.0",
            "restricted",
        ),
        "Released under MIT license": ("MIT", "permissive"),
        LIBRARY_HEADER: ("LGPL-2.0", "copyleft"),
        "Copyright 2020 Example Ltd. All rights reserved.": (
            ALL_RIGHTS_RESERVED,
            "proprietary",
        ),
    }
    assert {
        row.text: (*row.licenses, row.kind) for row in scan(spark, expected)
    } == expected


def test_detects_full_licenses_with_changed_holder_minor_edits_or_no_appendix(spark):
    full_templates = [
        template
        for template in standard_templates()
        if len(template.text.split()) > 150
    ]
    assert {"BSD-3-Clause", "CC0-1.0", "LGPL-2.0", "LGPL-3.0"} < {
        t.license for t in full_templates
    }
    # Synthetic modifications of the published license texts.
    transforms = [
        lambda text: "All rights reserved.\n"
        + text.replace("COPYRIGHT HOLDER", "REGENT"),
        lambda text: text.partition("END OF TERMS AND CONDITIONS")[0].replace(
            "\n", "\n# "
        ),
        lambda text: " ".join(mutate_words(text.split(), 0.03, 1)),
    ]
    results = scan(
        spark,
        [
            transform(template.text)
            for transform in transforms
            for template in full_templates
        ],
    )
    for template, row in zip(full_templates * len(transforms), results, strict=True):
        granted_licenses = set(row.licenses) - {ALL_RIGHTS_RESERVED}
        assert (granted_licenses, row.kind) == ({template.license}, template.kind)


def test_breaks_ties_by_template_order(spark):
    tied_templates = [
        LicenseTemplate(name, "permissive", "free for any use") for name in ("Z", "Y")
    ]
    assert scan(spark, ["Free for any use."], templates=tied_templates)[0].licenses == [
        "Z"
    ]


def test_handles_edge_case_rows(spark):
    notices = "Released under the MIT License. " * 2000
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, notices),
        (None, notices),
        (1, "under the " * 9000),
    ]
    results = scan_licenses(
        with_conflicting_columns(documents(spark, rows), "kind")
    ).collect()
    assert_columns_preserved(results)
    assert Counter((len(row.matches), row.kind) for row in results) == {
        (0, None): len(EDGE_CASE_TEXTS) + 1,
        (2000, "permissive"): 2,
    }
