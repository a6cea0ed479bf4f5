import random
import re
import textwrap

import pytest

from tastemap.llm.license_templates import default_templates
from tastemap.llm.licenses import scan_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_native_plan,
    documents,
    random_text,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows


def bigrams(text):
    words = re.findall(r"[^\W_]+", text.lower().replace("licenc", "licens"))
    return set(zip(words, words[1:]))


def get_longest_template(license_id):
    return max(
        (text for name, text in default_templates() if name == license_id), key=len
    )


def test_pruned_scan_matches_brute_force(spark):
    templates = [
        (license_id, bigrams(text)) for license_id, text in default_templates()
    ]
    rng = random.Random(1)
    rows, expected = [], []
    # Synthetic data: notices and license texts with some words dropped or replaced.
    for doc_id, (_, text) in enumerate(default_templates()):
        words = [
            rng.choices([word, "", "other"], [22, 1, 1])[0]
            for word in re.findall(r"\w+", text)
        ]
        doc_bigrams = bigrams(" ".join(words))
        neg_dice, _, license_id = min(
            (
                -2 * len(doc_bigrams & template) / (len(doc_bigrams) + len(template)),
                -len(template),
                license_id,
            )
            for license_id, template in templates
        )
        rows.append((doc_id, " ".join(words)))
        expected.append(
            (doc_id, license_id, pytest.approx(-neg_dice), [license_id])
            if -neg_dice >= 0.8
            else (doc_id, None, None, [])
        )
    assert 0.2 < sum(row[1] is None for row in expected) / len(expected) < 0.6
    assert collect_sorted_rows(scan_licenses(documents(spark, rows))) == expected


def test_detects_licenses_in_files_headers_lines_and_sentences(spark):
    header = textwrap.indent(
        get_longest_template("Apache-2.0"), " * ", lambda line: True
    )
    cases = {
        f"Copyright (c) 2020 Somebody\n\n{get_longest_template('MIT')}": ["MIT"],
        get_longest_template("BSD-2-Clause"): ["BSD-2-Clause"],
        get_longest_template("BSD-3-Clause").replace("\n", "\r\n"): ["BSD-3-Clause"],
        f"/*\n{header}\n */\n{random_text(1, 900)}": ["Apache-2.0"],
        f"{random_text(2, 50)}\nLICENCED UNDER CC BY-NC 4.0\n{random_text(3, 50)}": [
            "CC-BY-NC-4.0"
        ],
        f"{random_text(4, 50)}. Licensed under CC BY 4.0. Released under the MIT licence! And more": [
            "CC-BY-4.0",
            "MIT",
        ],
        "The bar is licensed under the town's rules, and all rights of way are reserved.": [],
    }
    result = scan_licenses(documents(spark, list(enumerate(cases))))
    assert [row[3] for row in collect_sorted_rows(result)] == list(cases.values())
    assert_native_plan(result)


def test_detects_multi_paragraph_license_in_longer_file(spark):
    def format_as_paragraphs(license_id, words_per_paragraph):
        words = get_longest_template(license_id).split()
        return "\n\n".join(
            " ".join(words[start : start + words_per_paragraph])
            for start in range(0, len(words), words_per_paragraph)
        )

    cases = [
        (["BSD-2-Clause"], 40),
        (["BSD-3-Clause"], 9),
        (["MIT"], 5),
        (["BSD-2-Clause", "MIT"], 30),
    ]
    texts = [
        "\n\n".join(
            [
                random_text(1, 400),
                *(format_as_paragraphs(license_id, size) for license_id in license_ids),
                random_text(2, 400),
            ]
        )
        for license_ids, size in cases
    ]
    result = scan_licenses(
        documents(
            spark,
            list(enumerate([*texts, "Released under the ISC License.\n\n" * 3000])),
        )
    )
    assert [row[2:] for row in collect_sorted_rows(result)] == [
        *((1.0, license_ids) for license_ids, _ in cases),
        (1.0, ["ISC"]),
    ]
    assert_native_plan(result)


def test_handles_edge_case_rows(spark):
    notice = "Released under the ISC License."
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, notice),
        (20, notice),
        (None, notice),
        (21, f"{random_text(6, 200_000)}\n{notice}"),
    ]
    isc_match = ("ISC", 1.0, ["ISC"])
    expected = [
        (None, *isc_match),
        *((n, None, None, []) for n in range(len(EDGE_CASE_TEXTS))),
        (20, *isc_match),
        (21, *isc_match),
    ]
    assert (
        collect_sorted_rows(
            scan_licenses(with_clashing_columns(documents(spark, rows)))
        )
        == expected
    )


def test_custom_templates_match_at_threshold_and_break_ties_by_name(spark):
    docs = documents(spark, [(1, "a b c d e x"), (2, "a b c d x y")])
    templates = [
        ("second", "a b c d e f"),
        ("first", "A, b, c, d, e, g"),
        ("wordless", ""),
    ]
    assert collect_sorted_rows(scan_licenses(docs, templates)) == [
        (1, "first", 0.8, ["first"]),
        (2, None, None, []),
    ]
    assert collect_sorted_rows(scan_licenses(docs, [])) == [
        (1, None, None, []),
        (2, None, None, []),
    ]


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
