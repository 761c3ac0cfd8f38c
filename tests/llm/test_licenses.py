"""Test license matching against the Dice coefficient of every text-template pair."""

import random
import re
import textwrap
from itertools import pairwise

import pytest

from freshet.llm import license_templates as wording
from freshet.llm.license_templates import TEMPLATES, Template
from freshet.llm.licenses import document_licenses, find_license_matches
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
    replaced,
)
from tests.tables import collect_sorted_rows


def bigrams(text):
    return set(pairwise(re.findall(r"[^\W_]+", text.lower())))


def test_size_pruning_preserves_all_matches(spark):
    rng, texts = random.Random(2), []
    for template in rng.choices(TEMPLATES[:12], k=80):
        words = re.findall(r"\w+", template.text)
        edit_positions = rng.sample(
            range(len(words)), int(len(words) * rng.uniform(0, 0.08))
        )
        # Replace the first word so that the line is only compared as a whole.
        truncated = " ".join(words[: int(len(words) * rng.uniform(0.6, 1.3))])
        texts.append(
            f"{replaced(truncated, 0, *edit_positions)} {generate_text(1, rng.randrange(len(words) // 3))}"
        )
    templates = [
        template._replace(family=template.license) for template in TEMPLATES[:12]
    ]
    expected = sorted(
        (doc_id, template.license, dice)
        for doc_id, doc_bigrams in enumerate(map(bigrams, texts))
        for template in templates
        for template_bigrams in [bigrams(template.text)]
        if (
            dice := 2
            * len(doc_bigrams & template_bigrams)
            / (len(doc_bigrams) + len(template_bigrams))
        )
        >= 0.8
    )
    assert 20 < len({row[0] for row in expected}) < 70
    matches_df = find_license_matches(documents(spark, enumerate(texts)), templates)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(matches_df)
    )
    assert collect_sorted_rows(matches_df) == expected


def test_distinguishes_licenses_in_same_family_when_embedded_and_rewrapped(spark):
    texts = [
        textwrap.fill(
            f"{generate_text(i, 300)} {template.text.upper()} {generate_text(i + 1, 300)}",
            37,
        )
        for i, template in enumerate(TEMPLATES)
    ]
    actual = collect_sorted_rows(document_licenses(documents(spark, enumerate(texts))))
    assert actual == [
        (i, template.license, 1, template.license)
        for i, template in enumerate(TEMPLATES)
    ]


def test_handles_paragraph_matches_ties_and_edge_cases(spark):
    header = replaced(wording.MPL_HEADER, 1).replace(" of ", "\r\n * of ")
    licensed_rows = [
        (
            200,
            f"{generate_text(1, 60_000)}\nReleased under the MIT License.\nAll rights reserved.",
        ),
        *[(201, f"{generate_text(2, 200)}\n\n{header}\n \n{generate_text(3, 200)}")]
        * 2,
    ]
    near_miss_rows = [
        (300, "All rights are wrong. Licensed under the sea."),
        (301, "MIT License plates"),
    ]
    actual = collect_sorted_rows(
        document_licenses(
            documents(spark, make_edge_case_rows() + licensed_rows + near_miss_rows)
        )
    )
    all_rights_reserved = "LicenseRef-All-Rights-Reserved"
    assert [row for row in actual if row[1:] != (None, None, None)] == [
        (200, all_rights_reserved, 1, f"{all_rights_reserved},MIT"),
        (201, "MPL-2.0", pytest.approx(0.94, abs=0.02), "MPL-2.0"),
    ]
    assert len(actual) == len(
        dict(make_edge_case_rows() + licensed_rows + near_miss_rows)
    )


def test_custom_template_matches_at_exact_dice_threshold(spark):
    templates = [
        Template("own", "own", "a b c d e f g"),
        Template("short", "short", "it's"),
    ]
    docs_df = documents(spark, [(1, "c d e f g"), (2, "d e f g")])
    assert collect_sorted_rows(find_license_matches(docs_df, templates)) == [
        (1, "own", 0.8)
    ]


def test_empty_input_returns_no_licenses(spark):
    assert document_licenses(documents(spark, [])).isEmpty()
