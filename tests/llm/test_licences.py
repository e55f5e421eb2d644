"""Tests for licence scanning: templates embedded in prose, edited texts and size-based pruning."""

import random
import re
import textwrap
from itertools import combinations, pairwise

import pyarrow as pa
import pytest

from ebbwatch.llm.kernels.dice import TemplateIndex
from ebbwatch.llm.licence_templates import load_default_templates
from ebbwatch.llm.licences import scan_licences
from tests.llm import corpus
from tests.llm.corpus import documents

TEMPLATES = load_default_templates()
FULL_TEXTS = {licence: text for licence, text in TEMPLATES if len(text) > 180}


@pytest.fixture(scope="module")
def index():
    return TemplateIndex(TEMPLATES, 0.8)


def scan(index, text):
    return index.scan(pa.array([text])).to_pylist()[0]


def extract_bigrams(text):
    return set(pairwise(re.findall("[a-z0-9]+", text.lower())))


def test_each_template_in_prose_yields_one_exact_match(index):
    rng = random.Random(1)
    for licence, template in TEMPLATES:
        text = f"{corpus.generate_text(rng, 80)} end.\n{template}\nStart {corpus.generate_text(rng, 80)}"
        (match,) = scan(index, text)
        assert (match["licence"], match["dice"]) == (licence, 1)
        assert extract_bigrams(text[match["start"] : match["end"]]) == extract_bigrams(
            template
        )


def test_edited_and_rewrapped_text_has_expected_dice_coefficient(index):
    original = " ".join(FULL_TEXTS["BSD-3-Clause"].split())
    edited = textwrap.fill(
        original.replace("the copyright holder", "Example Ltd").upper(), 50
    )
    (match,) = scan(index, textwrap.indent(edited, " * "))
    left = extract_bigrams(original)
    right = extract_bigrams(edited)
    assert match["licence"] == "BSD-3-Clause"
    assert match["dice"] == pytest.approx(
        2 * len(left & right) / (len(left) + len(right))
    )


@pytest.mark.parametrize(
    "text, licences",
    [
        (FULL_TEXTS["MIT"] + FULL_TEXTS["ISC"], ["MIT", "ISC"]),
        (
            "released under the MIT licence. Licensed under CC BY 4.0",
            ["MIT", "CC-BY-4.0"],
        ),
        ("All rights reserved.\n" * 3, ["LicenseRef-All-Rights-Reserved"] * 3),
        ("The pub is licensed under the terms of the local council.", []),
        ("This work is licensed under the GNU General Public License, version 9.", []),
    ],
)
def test_detects_adjacent_notices_and_ignores_near_misses(index, text, licences):
    assert [match["licence"] for match in scan(index, text)] == licences


# The sentences around the notices are synthetic test data.
@pytest.mark.parametrize(
    "sentence, notice, licence",
    [
        (
            "This project is {} - see the LICENSE file.",
            "licensed under the MIT License",
            "MIT",
        ),
        (
            "This source code is {} found in the LICENSE.",
            "licensed under the MIT license",
            "MIT",
        ),
        (
            "Copyright (c) 2020 The Regents of the University of Example, {}.",
            "all rights reserved",
            "LicenseRef-All-Rights-Reserved",
        ),
    ],
)
def test_detects_notice_inside_longer_sentence(index, sentence, notice, licence):
    text = sentence.format(notice)
    (match,) = scan(index, text)
    assert (match["licence"], match["dice"]) == (licence, 1)
    assert text[match["start"] : match["end"]] == notice


@pytest.mark.parametrize(
    "licence, clause",
    [
        ("AGPL-3.0", "13. Remote Network Interaction"),
        ("Apache-2.0", "3. Grant of Patent License"),
        ("CC0-1.0", "3. Public License Fallback"),
        ("GPL-2.0", "Version 2, June 1991"),
        ("GPL-3.0", "13. Use with the GNU Affero"),
        ("LGPL-2.1", "Version 2.1, February 1999"),
        ("LGPL-3.0", "5. Combined Libraries"),
        ("MPL-2.0", "3.3. Distribution of a Larger Work"),
        ("Unlicense", "free and unencumbered software"),
    ],
)
def test_detects_licence_terms_without_appendix(index, licence, clause):
    (full_text,) = (
        text for name, text in TEMPLATES if name == licence and clause in text
    )
    terms = re.split("END OF TERMS AND CONDITIONS|Exhibit A - ", full_text)[0]
    (match,) = scan(index, terms)
    assert match["licence"] == licence and match["end"] - match["start"] > 0.98 * len(
        terms
    )


def test_long_insertion_does_not_split_match(index):
    words = FULL_TEXTS["MIT"].split()
    # The inserted words are synthetic test data.
    edited = " ".join([*words[:80], *(f"name{i}" for i in range(12)), *words[80:]])
    assert [match["licence"] for match in scan(index, edited)] == ["MIT"]


def test_scan_matches_brute_force_search():
    rng = random.Random(3)
    for _ in range(200):
        template = " ".join(rng.choices("abcd", k=rng.randint(3, 12)))
        text = " ".join(rng.choices("abcde", k=30))
        template_bigrams = extract_bigrams(template)
        candidates, expected = [], []
        for start, last in combinations(range(0, len(text), 2), 2):
            bigrams = extract_bigrams(text[start : last + 1])
            dice = (
                2
                * len(bigrams & template_bigrams)
                / (len(bigrams) + len(template_bigrams))
            )
            if (
                dice >= 0.7
                and extract_bigrams(text[start : start + 3]) <= template_bigrams
            ):
                candidates.append(
                    (-len(bigrams & template_bigrams) * dice**4, start, last + 1, dice)
                )
        for _, start, end, dice in sorted(candidates, key=lambda x: (*x[:2], -x[2])):
            if all(end <= span[0] or span[1] <= start for span in expected):
                expected.append((start, end, dice))
        matches = scan(TemplateIndex([("own", template)], 0.7), text)
        assert [(m["start"], m["end"], m["dice"]) for m in matches] == sorted(expected)


def test_size_bounds_prune_only_templates_that_cannot_match():
    templates = [
        (str(size), " ".join(map(str, range(size + 1)))) for size in range(1, 40)
    ]
    index = TemplateIndex(templates, 0.8)
    for size in range(1, 60):
        expected_sizes = [
            n for n in range(1, 40) if 10 * min(size, n) >= 4 * (size + n)
        ]
        assert list(range(1, 40))[index.candidates(size)] == expected_sizes


def test_scan_licences_handles_edge_case_documents(spark):
    long_text = (
        corpus.generate_text(random.Random(2), 200_000)
        + "\nReleased under the MIT License."
    )
    tied_text = (
        "Licensed under CC0 1.0. Licensed under the Apache License, Version 2.0."
    )
    texts = [*corpus.EDGE_CASE_TEXTS, long_text, tied_text, tied_text]
    docs = corpus.with_clashing_columns(
        documents(spark, ((None, text) for text in texts))
    )
    rows = scan_licences(docs).collect()
    assert [(row.licence, row.dice, row.licences) for row in rows] == [
        *[(None, None, [])] * len(corpus.EDGE_CASE_TEXTS),
        ("MIT", 1, ["MIT"]),
        *[("CC0-1.0", 1, ["Apache-2.0", "CC0-1.0"])] * 2,
    ]
    assert (
        corpus.preserves_colliding_columns(rows)
        and scan_licences(docs.limit(0)).collect() == []
    )
