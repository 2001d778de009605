"""Tests for licence scanning, using real licence texts in synthetic documents and a brute-force reference."""

import random
import re
import textwrap
from itertools import pairwise

import pytest

from tallyray.llm.license_templates import TEMPLATES
from tallyray.llm.licenses import scan_licenses
from tests.llm.corpus import EDGE_CASE_DOCS, documents, random_words
from tests.support import assert_rows


def test_identifies_notices_and_full_license_texts(spark):
    filler = " ".join(random_words(1, 50_000))
    license_texts = dict(reversed(TEMPLATES))
    commented = "\n".join(
        f"# {line}" for line in license_texts["BSD-3-Clause"].splitlines()
    )
    cases = {
        f"Copyright (c) 2020 Somebody\n{license_texts['MIT']}": ["MIT"],
        f"{commented}\n\n{filler}": ["BSD-3-Clause"],
        license_texts["BSD-2-Clause"]: ["BSD-2-Clause"],
        "Hello.\nThis work is licensed under the GNU General Public LICENCE, version 2.": [
            "GPL-2.0"
        ],
        "Licensed under CC BY-NC 4.0.\nReleased under the MIT License.": [
            "CC-BY-NC-4.0",
            "MIT",
        ],
        "© 2021 Some Company. All rights reserved.": ["LicenseRef-All-Rights-Reserved"],
        "She studied at the MIT and lost her license under the bridge.": [],
    }
    rows = scan_licenses(
        documents(spark, [*enumerate(cases), *EDGE_CASE_DOCS])
    ).collect()
    assert len(rows) == len(cases) + len(EDGE_CASE_DOCS)
    for row in rows:
        assert row.licenses == [(name, 1.0) for name in cases.get(row.text, [])]


def test_detects_licenses_in_long_texts_regardless_of_layout(spark):
    prefix = " ".join(random_words(2, 300))
    suffix = " ".join(random_words(3, 300))
    license_texts = dict(reversed(TEMPLATES))
    cases = {}
    for name in ("BSD-2-Clause", "BSD-3-Clause"):
        spaced = re.sub(r"\n(?=\d\. )", "\n\n", license_texts[name])
        cases[f"{spaced}\n{' '.join(random_words(4, 100))}"] = [name]
    for name, template in license_texts.items():
        unwrapped = " ".join(template.split())
        cases[f"{prefix}\n{textwrap.fill(unwrapped, 72)}\n{suffix}"] = [name]
        cases[f"{prefix} {unwrapped} {suffix}"] = [name]
    for names in (
        ["MIT", "BSD-3-Clause", "ISC"],
        ["BSD-3-Clause", "BSD-2-Clause"],
        ["GPL-3.0", "LGPL-3.0", "GPL-2.0"],
    ):
        cases[
            " ".join(
                [
                    prefix,
                    *(word for name in names for word in license_texts[name].split()),
                    suffix,
                ]
            )
        ] = sorted(names)
    rows = (
        scan_licenses(documents(spark, list(enumerate(cases))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.licenses for row in rows] == [
        [(name, 1.0) for name in names] for names in cases.values()
    ]


def test_edited_bsd_3_clause_is_not_matched_as_bsd_2_clause(spark):
    edited = " ".join(
        dict(reversed(TEMPLATES))["BSD-3-Clause"]
        .replace("the copyright holder", "Somebody")
        .split()
    )
    texts = [edited, " ".join([*random_words(2, 300), edited, *random_words(3, 300)])]
    for row in scan_licenses(documents(spark, list(enumerate(texts)))).collect():
        assert [match.license for match in row.licenses] == ["BSD-3-Clause"]
        assert 0.95 < row.licenses[0].dice < 1


def reference_license_matches(text, templates, threshold):
    """Score all windows per template and yield the licence and Dice coefficient of the best non-overlapping ones."""
    bigrams = list(pairwise(text.split()))
    candidates = []
    covered = set()
    for name, template in templates:
        template_bigrams = list(pairwise(template.split()))
        for start in range(max(len(bigrams) - len(template_bigrams), 0) + 1):
            window = bigrams[start : start + len(template_bigrams)]
            n_shared = len(set(window) & set(template_bigrams))
            if (
                n_shared
                and (
                    dice := 2
                    * n_shared
                    / (len(set(window)) + len(set(template_bigrams)))
                )
                >= threshold
            ):
                positions = [
                    i
                    for i, bigram in enumerate(window, start)
                    if bigram in template_bigrams
                ]
                candidates.append(
                    (-n_shared * dice, -dice, name, positions[0], positions[-1])
                )
    for _, neg_dice, name, first, last in sorted(candidates):
        if covered.isdisjoint(span := range(first, last + 1)):
            covered.update(span)
            yield name, -neg_dice


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_size_pruning_preserves_all_matches(spark, threshold):
    rng = random.Random(4)

    def random_line():
        return " ".join(rng.choices("abcd", k=rng.randint(1, 12)))

    def dice(a, b):
        a, b = (set(pairwise(text.split())) for text in (a, b))
        return 2 * len(a & b) / (len(a) + len(b) or 1)

    templates = [(f"L{i % 6}", random_line()) for i in range(9)] + [("wordless", "")]
    rows = [(i, f"{random_line()}\n{random_line()}") for i in range(150)]
    expected = {}
    for doc_id, text in rows:
        for passage in (text, *text.split("\n")):
            neg_dice, name = min(
                (-dice(passage, template), name) for name, template in templates
            )
            if -neg_dice >= threshold:
                expected[doc_id, name] = max(-neg_dice, expected.get((doc_id, name), 0))
        for name, score in reference_license_matches(text, templates, threshold):
            expected[doc_id, name] = max(score, expected.get((doc_id, name), 0))
    matches_df = scan_licenses(documents(spark, rows), templates, threshold).selectExpr(
        "doc_id", "inline(licenses)"
    )
    assert expected
    assert_rows(matches_df, [(*key, score) for key, score in expected.items()])


def test_no_documents_or_no_templates(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
    assert (
        scan_licenses(documents(spark, [(1, "All rights reserved.")]), [])
        .first()
        .licenses
        == []
    )
