"""Test license detection against brute-force Dice scores over all templates. Copyright holders are fictional."""

from __future__ import annotations

import re
from itertools import product

import pytest

from pitchlake.llm.license_templates import LicenseTemplate, build_default_templates
from pitchlake.llm.licenses import scan_licenses
from pitchlake.llm.queries import document_licenses
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_text_df,
    lower,
    generate_text,
    mutate_words,
)

FULL_TEXTS = {
    template.license: template.text for template in reversed(build_default_templates())
}


def tokenize(text: str) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def bigrams(text: str) -> set[tuple[str, str]]:
    return set(zip(tokenize(text), tokenize(text)[1:]))


@pytest.mark.parametrize("threshold", [0.85, 0.5])
def test_size_filter_keeps_all_templates_meeting_threshold(spark, threshold):
    templates = [
        (template.license, bigrams(template.text))
        for template in build_default_templates()
    ]

    def find_best_match(text: str) -> tuple[float, str]:
        text_grams = bigrams(text)
        neg_dice, name = min(
            (
                -2
                * len(text_grams & template_grams)
                / (len(text_grams) + len(template_grams)),
                name,
            )
            for name, template_grams in templates
        )
        return -neg_dice, name

    normalized_texts = [
        " ".join(tokenize(template.text)) for template in build_default_templates()
    ]
    texts = {
        seed: mutate_words(text, seed % 4 * (1 + len(text) // 200), seed)
        for seed, text in enumerate(normalized_texts)
    }
    actual = collect_by_id(
        scan_licenses(create_text_df(spark, texts), threshold=threshold)
    )
    for doc_id, text in texts.items():
        assert actual[doc_id]["matches"] or find_best_match(text)[0] < threshold
        for match in actual[doc_id]["matches"]:
            assert (match["dice"], match["license"]) == find_best_match(
                text[match["start"] : match["end"]]
            )
            assert match["dice"] >= threshold


def test_detects_licenses_embedded_in_other_text(spark):
    commented_mit = "\n".join(
        f" * {line}\n *" for line in FULL_TEXTS["MIT"].splitlines()
    )
    bsd_with_holder = FULL_TEXTS["BSD-3-Clause"].replace(
        "the copyright holder nor", "Owl and Elk Works nor"
    )
    expected = {
        f"{generate_text(1, 500)}\n/*{commented_mit}/\n{generate_text(2, 60_000)}": [
            "MIT"
        ],
        f"Copyright 2020 Owl and Elk Works. All rights reserved.\n{bsd_with_holder}": [
            "BSD-3-Clause"
        ],
        "Copyright 2020 Owl and Elk Works. All rights reserved.": [
            "LicenseRef-All-Rights-Reserved"
        ],
        FULL_TEXTS["BSD-2-Clause"].upper(): ["BSD-2-Clause"],
        f"{generate_text(3, 40)}. Licensed under CC BY-NC 4.0. {generate_text(4, 40)}": [
            "CC-BY-NC-4.0"
        ],
        "Released under the MIT License.\nReleased under the ISC License.": [
            "ISC",
            "MIT",
        ],
        "The rights of the public are reserved under the general terms of the license to fish.": [],
        "All rights": [],
        "reserved": [],
        **dict.fromkeys(EDGE_CASE_TEXTS, []),
    }
    actual = collect_by_id(
        scan_licenses(create_text_df(spark, dict(enumerate(expected))))
    )
    detected_licenses = [
        [match["license"] for match in actual[doc_id]["matches"]]
        for doc_id in sorted(actual)
    ]
    assert detected_licenses == list(expected.values())


@pytest.mark.parametrize("between", ["\n\nCopyright 2020 Owl and Elk Works\n\n", " "])
def test_detects_all_concatenated_licenses(spark, between):
    def format_license(name: str) -> str:
        return (
            " ".join(tokenize(FULL_TEXTS[name]))
            if between == " "
            else FULL_TEXTS[name].replace(".\n", ".\n\n")
        )

    names = [
        "MIT",
        "ISC",
        "BSD-2-Clause",
        "BSD-3-Clause",
        "Apache-2.0",
        "GPL-3.0",
        "MPL-2.0",
    ]
    licenses_by_doc = dict(enumerate([*product(names, repeat=2), names * 3]))
    texts = {
        doc_id: between.join(map(format_license, licenses))
        for doc_id, licenses in licenses_by_doc.items()
    }
    for doc_id, row in collect_by_id(
        scan_licenses(create_text_df(spark, texts))
    ).items():
        sorted_matches = sorted(row["matches"], key=lambda match: match["start"])
        assert [(match["license"], match["dice"]) for match in sorted_matches] == [
            (name, 1) for name in licenses_by_doc[doc_id]
        ]


def test_custom_template_match_reports_byte_offsets(spark):
    templates = [LicenseTemplate("Club-1", "proprietary", "For club members only")]
    (row,) = collect_by_id(
        scan_licenses(
            create_text_df(spark, {1: "Café\n-- for CLUB members only!"}), templates
        )
    ).values()
    assert row["matches"] == [
        {
            "license": "Club-1",
            "category": "proprietary",
            "dice": 1,
            "start": 9,
            "end": 30,
        }
    ]


def test_document_licenses_detects_sample_notices_without_false_positives(
    spark, sample_dir, sample_texts
):
    notices = {
        "MIT License": "MIT",
        "Apache License": "Apache-2.0",
        "General Public License, version 3": "GPL-3.0",
        "CC BY-NC": "CC-BY-NC-4.0",
        "All rights reserved": "LicenseRef-All-Rights-Reserved",
    }
    for doc_id, row in collect_by_id(document_licenses(spark, sample_dir)).items():
        assert row["license"] == next(
            (
                name
                for phrase, name in notices.items()
                if phrase in sample_texts[doc_id]
            ),
            None,
        )
