import random
import re

import pytest

from cohortkit.llm.license_templates import LICENSE_TEMPLATES, LicenseTemplate
from cohortkit.llm.licenses import (
    NARROW_WINDOW,
    WIDE_WINDOW,
    LicenseScanRule,
    min_guaranteed_similarity,
    find_licenses,
    label_licenses,
)
from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.making import EDGE_CASE_ROWS, make_documents_df, generate_random_text

MIT_TEXT = max(
    (template.text for template in LICENSE_TEMPLATES if template.license == "MIT"),
    key=len,
)


@pytest.mark.parametrize("width", [NARROW_WINDOW, WIDE_WINDOW])
def test_guaranteed_similarity_is_minimum_over_all_alignments(width):
    def max_jaccard(num_shingles, shift):
        template_windows = [
            set(range(n, min(n + width, num_shingles)))
            for n in range(max(num_shingles - width, 0) + 1)
        ]
        doc_windows = [
            set(range(n, n + width))
            for n in range(-width - shift, num_shingles, width // 2)
        ]
        return max(
            len(a & b) / len(a | b) for a in template_windows for b in doc_windows
        )

    for num_shingles in range(1, 3 * width):
        expected = min(max_jaccard(num_shingles, shift) for shift in range(width))
        assert min_guaranteed_similarity(num_shingles, width) == pytest.approx(expected)


@pytest.mark.parametrize("similarity", [0.25, 0.5, 0.9, 1])
def test_lsh_band_count_bounds_false_negative_rate(similarity):
    assert (1 - similarity**2) ** LicenseScanRule().bands(similarity) <= 1e-4


def test_matches_every_template_at_every_alignment_without_false_positives(
    spark, written_plans
):
    rng = random.Random(0)
    cases = [
        (template, offset)
        for template in LICENSE_TEMPLATES
        for offset in (*range(7), 1198, 2399)
    ]
    rows = [
        (
            doc_id,
            f"{generate_random_text(rng, offset)}\n{template.text.upper()} {generate_random_text(rng, offset % 3 * 20)}",
        )
        for doc_id, (template, offset) in enumerate(cases)
    ]
    expected = [
        (doc_id, template.license, template.terms, 1.0)
        for doc_id, (template, _) in enumerate(cases)
    ]
    assert collect_sorted_rows(
        find_licenses(make_documents_df(spark, rows))
    ) == sort_rows(expected)
    assert not re.search(
        "Python|Arrow|Pandas|CartesianProduct|NestedLoop", "".join(written_plans)
    )


def test_labels_each_row_with_most_restrictive_terms(spark):
    rng = random.Random(1)
    scattered_text = " ".join(
        f"{bigram} {generate_random_text(rng, 80)}"
        for bigram in ("all rights", "rights reserved")
    )
    multi_license_text = (
        "Released under the MIT License. Pictures: CC BY-NC 4.0. Under the MIT License."
    )
    rows = [
        *EDGE_CASE_ROWS,
        (1, multi_license_text),
        (1, multi_license_text),
        (1, "all rights"),
        (2, scattered_text),
        (3, MIT_TEXT.replace("obtaining", "getting")),
        (4, " ".join(MIT_TEXT.split()[:14])),
        (None, f"{generate_random_text(rng, 100_000)} All rights reserved"),
    ]
    unknown_label = ([], "unknown", 0.0)
    assert collect_sorted_rows(
        label_licenses(make_documents_df(spark, rows))
    ) == sort_rows(
        [
            *(
                (doc_id, *unknown_label)
                for doc_id in [*dict(EDGE_CASE_ROWS), 904, 1, 2, 4]
            ),
            *[(1, ["CC-BY-NC-4.0", "MIT"], "noncommercial", 1.0)] * 2,
            (3, ["MIT"], "permissive", 15 / 17),
            (None, ["All-Rights-Reserved"], "reserved", 1.0),
        ]
    )


def test_templates_exceeding_broadcast_limit_are_scanned_in_batches(
    spark, written_plans
):
    owners = list(enumerate(["north", "south", "east"]))
    templates = [
        LicenseTemplate(name, "reserved", f"owned by {name}") for _, name in owners
    ]
    docs_df = make_documents_df(
        spark, [(doc_id, f"owned by {name}") for doc_id, name in owners]
    )
    result_df = find_licenses(docs_df, templates, LicenseScanRule(broadcast_bytes=1))
    assert collect_sorted_rows(result_df.select("doc_id", "license")) == owners
    assert len(written_plans) > 1


def test_empty_input_returns_no_licenses(spark):
    assert label_licenses(make_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "template",
    [LicenseTemplate("x", "reserved", "the end"), LicenseTemplate("x", "?", "b c")],
)
def test_rejects_invalid_templates(spark, template):
    with pytest.raises(ValueError):
        find_licenses(make_documents_df(spark, []), [template])
