"""Tests that the license scanner detects embedded notices and their spans without false positives."""

import json
import re
from random import Random

import pyarrow as pa
import pytest

from tests.compare import sort_rows, collect_sorted_rows
from tests.llm import made_up
from tillhouse.llm import queries
from tillhouse.llm.__main__ import main
from tillhouse.llm.alignment import banded_alignment
from tillhouse.llm.license_templates import MIT_TEXT, STANDARD_TEMPLATES, Template
from tillhouse.llm.licenses import Match, TemplateIndex, scan_licenses

QUERY = queries.license_findings
NOTICES = {
    "All rights reserved": "LicenseRef-All-Rights-Reserved",
    "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0",
    "Licensed under the Apache License, Version 2.0": "Apache-2.0",
    "Released under the MIT License": "MIT",
    "This work is licensed under the GNU General Public License, version 3": "GPL-3.0",
}
INDEX = TemplateIndex(STANDARD_TEMPLATES, min_coverage=0.8)


def scan(text: str) -> list[Match]:
    return INDEX.scan(pa.array([text]))[0]


def test_findings_match_substring_search(corpus, result):
    expected = []
    for doc in made_up.load_documents(corpus):
        text = doc.text or ""
        matches = [
            (text.index(notice), name, notice)
            for notice, name in NOTICES.items()
            if notice in text
        ]
        expected.append(
            (doc.doc_id, sorted(matches), min(matches, default=(None, None))[1])
        )
    findings = (
        (
            row.doc_id,
            [
                (match["start"], match["license"], match["text"])
                for match in json.loads(row.matches)
            ],
            row.license,
        )
        for row in result.collect()
    )
    assert sort_rows(findings) == sort_rows(expected)


def test_cli_writes_one_row_per_document(spark, sample_dir, tmp_path):
    main(
        [
            "license_findings",
            "--data-dir",
            sample_dir,
            "--save",
            str(tmp_path / "findings"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "findings")).count() == len(
        made_up.load_documents(sample_dir)
    )


def test_each_template_matches_only_itself():
    for template_id, template in enumerate(STANDARD_TEMPLATES):
        text = f"{made_up.generate_text(template_id, 30, 'su')}\n{template.text}\n{made_up.generate_text(template_id, 30)}"
        [match] = scan(text)
        assert (match.template, match.coverage, match.text) == (
            template_id,
            1.0,
            text[match.start : match.end],
        )


@pytest.mark.parametrize(
    "text, name",
    [
        ("This project is licensed under the terms of the MIT license.", "MIT"),
        (
            "It is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
            "CC-BY-NC-4.0",
        ),
        (
            "Text is available under the Creative Commons Attribution-ShareAlike License 4.0;",
            "CC-BY-SA-4.0",
        ),
        (
            "Creative Commons Attribution-NonCommercial-NoDerivs 3.0 Unported",
            "CC-BY-NC-ND-3.0",
        ),
        (
            '<a rel="license" href="https://creativecommons.org/licenses/by/4.0/">',
            "CC-BY-4.0",
        ),
        ("User contributions licensed under CC BY-SA 3.0", "CC-BY-SA-3.0"),
        ("Released under a CC BY-SA 4.0 license", "CC-BY-SA-4.0"),
        ("Released under the CC BY-NC-SA 3.0 license", "CC-BY-NC-SA-3.0"),
        ("Released under a CC BY-ND 3.0 license", "CC-BY-ND-3.0"),
        ("Licensed CC BY-NC 4.0", "CC-BY-NC-4.0"),
        ("Available under CC BY 4.0", "CC-BY-4.0"),
        ("Licensed under an MIT license", "MIT"),
    ],
)
def test_detects_common_web_notice_variants(text, name):
    assert [match.license for match in scan(text)] == [name]


def test_scan_of_edited_notices_matches_exhaustive_alignment():
    def tokenize(text: str) -> list[str]:
        return re.findall("[a-z0-9]+", text.lower())

    templates = [
        (tokenize(template.text), set(tokenize(template.key_words)))
        for template in STANDARD_TEMPLATES
    ]

    def align_all(words: list[str]) -> list[tuple]:
        candidates = []
        covered_positions = set()
        selected = []
        for template_id, (expected, keywords) in enumerate(templates):
            if not keywords <= set(words) or len(words) / len(expected) < 0.8:
                continue
            band = min(24, len(expected) // 3)
            for diagonal in range(-len(expected) - band, len(words) + band):
                pairs = banded_alignment(expected, words, diagonal, band)
                if (coverage := len(pairs) / len(expected)) >= 0.8 and keywords <= {
                    expected[row] for row, _ in pairs
                }:
                    candidates.append(
                        (
                            len(expected) - 2 * len(pairs),
                            template_id,
                            pairs[0][1],
                            pairs[-1][1] + 1,
                            coverage,
                        )
                    )
        for _, template_id, start, end, coverage in sorted(candidates):
            if covered_positions.isdisjoint(range(start, end)):
                covered_positions.update(range(start, end))
                selected.append((template_id, coverage, " ".join(words[start:end])))
        return sorted(selected)

    for words in (words for words, _ in templates[::3] if len(words) < 20):
        for i in range(len(words)):
            for inserted, num_deleted in ((["other"], 0), (["other"], 1), ([], 1)):
                edited = words[:i] + inserted + words[i + num_deleted :]
                matches = scan(" ".join(edited))
                assert sorted(
                    (match.template, match.coverage, match.text) for match in matches
                ) == align_all(edited)


def test_detects_long_license_with_every_third_word_replaced():
    words = re.findall(r"\w+", MIT_TEXT)
    text = " ".join("other" if i % 3 == 1 else word for i, word in enumerate(words))
    [[match]] = TemplateIndex(STANDARD_TEMPLATES, min_coverage=0.6).scan(
        pa.array([text])
    )
    assert (match.license, match.coverage) == ("MIT", pytest.approx(2 / 3, abs=0.01))


def test_rewrapped_and_edited_license_has_lower_coverage():
    words = MIT_TEXT.replace('"Software"', "“Software”").swapcase().split()
    words[20:26] = []
    words[60:60] = "and these are some words made up for the test".split()
    words[100] = "changed"
    [match] = scan(
        "\n".join(" * " + " ".join(words[i : i + 7]) for i in range(0, len(words), 7))
    )
    assert (match.license, match.start) == ("MIT", 3) and match.text.endswith(
        "the software"
    )
    assert match.coverage == pytest.approx(1 - 7 / 163)


def test_reports_every_occurrence():
    matches = scan("ÄÖ — " + "All rights reserved. " * 300 + MIT_TEXT)
    assert [(match.start, match.end) for match in matches[:-1]] == [
        (5 + 21 * i, 24 + 21 * i) for i in range(300)
    ]
    assert matches[-1].license == "MIT"


@pytest.mark.parametrize(
    "text",
    [
        "Released under the Other License",
        "This work is licensed under the GNU General Public License, version 9",
        "under the terms of the lease, and with attribution to the creative commons of the village",
        "Creative Commons Attribution-NonCommercial 9.9",
        "Football rights reserved seats for all",
        MIT_TEXT[:300],
    ],
)
def test_no_false_positives_on_similar_text(text):
    assert scan(text) == []


def test_matches_do_not_cross_document_boundaries():
    assert INDEX.scan(pa.array(["All rights", "", " reserved"])) == [[], [], []]


def test_supports_custom_templates(spark):
    template = Template(
        "House", "Nur für den internen Gebrauch bestimmt", key_words="internen"
    )
    docs = made_up.documents(
        spark,
        [
            "Nur für internen Gebrauch bestimmt!",
            "Nur für den externen Gebrauch bestimmt",
        ],
    )
    assert collect_sorted_rows(
        scan_licenses(docs, [template]).select("doc_id", "licenses")
    ) == [(0, ["House"]), (1, [])]
    with pytest.raises(ValueError, match="too short"):
        scan_licenses(docs, [Template("Short", "MIT")])


def test_wide_band_matches_full_alignment_score():
    rng = Random(0)
    for _ in range(200):
        template = rng.choices("abc", k=10)
        words = rng.choices("abc", k=14)
        scores = [[0] * 15 for _ in range(11)]
        for row, expected in enumerate(template, 1):
            for column, word in enumerate(words, 1):
                diagonal_score = scores[row - 1][column - 1] + (
                    2 if word == expected else -1
                )
                scores[row][column] = max(
                    0,
                    diagonal_score,
                    scores[row - 1][column] - 1,
                    scores[row][column - 1] - 1,
                )
        pairs = banded_alignment(template, words, diagonal=0, band=14)
        penalty = sum(
            max(row - prev_row, column - prev_column) - 1
            for (prev_row, prev_column), (row, column) in zip(pairs, pairs[1:])
        )
        assert 2 * len(pairs) - penalty == max(map(max, scores))
