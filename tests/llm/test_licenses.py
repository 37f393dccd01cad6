"""Test that the filtered join matches a brute-force comparison of all blocks and templates."""

import random
from fractions import Fraction

import pytest
from pyspark.sql.functions import lit

from stocktake.llm.license_templates import LicenseTemplate
from stocktake.llm.licenses import scan_licenses
from stocktake.llm.queries import document_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    alphanumeric,
    collect_sorted,
    make_documents_from_rows,
    documents,
)
from tests.support import sorted_rows


def reference_matches(text, templates, threshold, stride):
    words, matches = alphanumeric(text), []
    for position in range(len(words)):
        for label, template_text, verbatim in templates:
            template_words = alphanumeric(template_text)
            overlap = set(template_words) & set(words[position : position + 2 * stride])
            containment = Fraction(len(overlap), len(set(template_words)))
            if (
                verbatim
                and words[position : position + len(template_words)] == template_words
            ):
                matches.append((position, label, True, 1.0))
            elif (
                not verbatim
                and position % stride == 0
                and containment >= Fraction(str(threshold))
            ):
                matches.append((position, label, False, float(containment)))
    return matches


@pytest.mark.parametrize("threshold", [0.3, 0.6, 0.8, 1.0])
def test_join_matches_brute_force(spark, threshold):
    rng = random.Random(threshold)

    def random_phrase(length):
        return " ".join(rng.choices("abcdefghijklmnÉ", range(1, 16), k=length))

    templates = [
        LicenseTemplate(f"set{n}", random_phrase(rng.randint(1, 8))) for n in range(12)
    ]
    templates += [
        LicenseTemplate(f"row{n}", random_phrase(n), verbatim=True) for n in (1, 2, 3)
    ]
    templates.append(LicenseTemplate("twice", "n n", verbatim=True))
    texts = [
        random_phrase(rng.randint(0, 70)).upper() for _ in range(80)
    ] + EDGE_CASE_TEXTS
    rows = collect_sorted(
        scan_licenses(documents(spark, texts), templates, threshold, block_words=16)
    )
    assert [row.n_words for row in rows] == [len(alphanumeric(text)) for text in texts]
    for row, text in zip(rows, texts):
        assert list(map(tuple, row.matches)) == reference_matches(
            text, templates, threshold, 8
        )


def test_labels_for_line_wrapped_trailing_and_duplicate_notices(spark, tmp_path):
    # Synthetic documents.
    rows = [
        (0, "word " * 200_000 + "ALL rights\nreserved. Licensed under CC-BY-NC 4.0"),
        (1, "Released under the MIT License."),
        (2, "by cc, all rights"),
        (3, "reserved"),
        (3, "reserved"),
        (None, None),
    ]
    docs = make_documents_from_rows(spark, rows, 1).withColumns(
        {"matches": lit(1), "labels": lit(2)}
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert sorted_rows(document_licenses(spark, str(tmp_path))) == [
        (
            0,
            200_010,
            2,
            200_000,
            200_005,
            "cc-by,reserved",
            "cc-by,cc-by-nc,reserved",
            1.0,
        ),
        (1, 5, 0, None, None, "", "mit", 1.0),
        (2, 4, 0, None, None, "", "", 0.0),
        (3, 1, 0, None, None, "", "", 0.0),
        (3, 1, 0, None, None, "", "", 0.0),
        (None, 0, 0, None, None, "", "", 0.0),
    ]


def test_empty_table_and_invalid_templates(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
    for templates in (
        [],
        [LicenseTemplate("none", "...")],
        [LicenseTemplate("long", "word " * 99)],
    ):
        with pytest.raises(ValueError, match="templates"):
            scan_licenses(documents(spark, []), templates)
