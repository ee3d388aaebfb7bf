from itertools import combinations, pairwise

from hypothesis import given
from hypothesis import strategies as st

from landfall.llm import queries
from landfall.llm.alignment import patience_align
from landfall.llm.license_scan import scan_licenses
from landfall.llm.license_templates import TEMPLATES
from tests.llm.corpus import EDGE_CASE_DOCS, make_documents, prose
from tests.llm.license_texts import FULL_LICENSE_TEXTS
from tests.support.compare import assert_same_rows

MIT = " ".join(TEMPLATES[0].text.split()).rstrip(".")
# An identifying phrase for each license line in the sample corpus.
LICENSE_BY_PHRASE = {
    "MIT License": "MIT",
    "Apache License": "Apache-2.0",
    "General Public License": "GPL-3.0",
    "CC BY-NC": "CC-BY-NC-4.0",
    "All rights reserved": "LicenseRef-All-Rights-Reserved",
}


def detect_licenses(table, texts):
    return [
        row.licenses
        for row in sorted(scan_licenses(table(make_documents(texts))).collect())
    ]


@given(st.text("abcde", max_size=25), st.text("abcde", max_size=25))
def test_alignment_is_maximal_common_subsequence(text, template):
    pairs = patience_align(text, template)
    assert all(text[i] == template[j] for i, j in pairs)
    for (i, j), (k, m) in pairwise([(-1, -1), *pairs, (len(text), len(template))]):
        assert i < k and j < m and set(text[i + 1 : k]).isdisjoint(template[j + 1 : m])
    assert len(patience_align(text, text)) == len(text)


@given(st.permutations("abcdefgh"))
def test_alignment_is_optimal_for_unique_words(words):
    subsequences = (subseq for n in range(9) for subseq in combinations(words, n))
    lcs_length = max(
        len(subseq) for subseq in subsequences if list(subseq) == sorted(subseq)
    )
    assert len(patience_align(words, "abcdefgh")) == lcs_length


def test_license_report_detects_corpus_license_lines(spark, corpus_dir, corpus):
    rows = {
        row.doc_id: row for row in queries.license_report(spark, corpus_dir).collect()
    }
    assert len(rows) == len(corpus) and any(row.license for row in rows.values())
    for doc in corpus:
        row = rows[doc.doc_id]
        expected = {
            name for phrase, name in LICENSE_BY_PHRASE.items() if phrase in doc.text
        }
        assert {span.split(":")[0] for span in row.spans.split(",") if span} == expected
        assert row.license in (expected or {None}) and row.coverage == bool(expected)


def test_distinguishes_similar_templates(table):
    texts = [
        f"{prose(1, 50)} {template.text.upper()} {prose(2, 50)}"
        for template in TEMPLATES
    ]
    detected = [
        [match[:2] for match in matches] for matches in detect_licenses(table, texts)
    ]
    assert detected == [[(template.license, 1.0)] for template in TEMPLATES]


def test_spdx_tag_matches_declared_license_or_nothing(table):
    texts = [
        f"// SPDX-License-Identifier: {tag}"
        for tag in ("MIT", "LGPL-2.1-only", "GPL-1.0")
    ]
    detected = [
        [match.license for match in matches]
        for matches in detect_licenses(table, texts)
    ]
    assert detected == [["MIT"], ["LGPL-2.1"], []]


def test_edits_lower_coverage_and_near_misses_do_not_match(table):
    edited = MIT.replace("free of charge", "by Example Ltd").replace("sublicense,", "")
    near_misses = [
        " ".join(sorted(MIT.split())),
        MIT[:250],
        "Released under the Foo License.",
    ]
    [match], *near_miss_matches = detect_licenses(table, [edited, *near_misses])
    assert match.license == "MIT" and 0.9 < match.coverage < 1
    assert near_miss_matches == [[], [], []]


def test_locates_every_occurrence_in_long_text(table):
    text = f"😀İ {'the software of this notice ' * 20_000}{MIT}. {MIT}. All rights reserved"
    [matches] = detect_licenses(table, [text])
    assert [text[m.start : m.end] for m in matches] == [MIT, MIT, "All rights reserved"]


def test_handles_edge_case_rows(odd_docs, table):
    result = scan_licenses(odd_docs).select("doc_id", "licenses", "size")
    assert_same_rows(result, [(doc.doc_id, [], "extra") for doc in EDGE_CASE_DOCS])
    assert scan_licenses(table([])).collect() == []


def test_detects_adjacent_notices_at_every_word_offset(table):
    # These notices are synthetic test data.
    notices = {
        "Code released under the MIT License. Docs released under Creative Commons.": [
            "MIT"
        ],
        "Released under the MIT License.\nLicensed under CC BY-NC 4.0.": [
            "MIT",
            "CC-BY-NC-4.0",
        ],
        "Under the MIT License. Under the MIT License.": ["MIT", "MIT"],
    }
    texts = [
        f"{prose(0, offset)} {notice}" for offset in range(8) for notice in notices
    ]
    detected = [
        [match.license for match in matches]
        for matches in detect_licenses(table, texts)
    ]
    assert detected == [*notices.values()] * 8


def test_matches_notice_with_inserted_clauses(table):
    # These notices are synthetic test data.
    gpl_clause = (
        "General Public License as published by the Free Software Foundation, version 3"
    )
    notices = {
        "under the terms of the MIT License": "MIT",
        f"under the terms of the GNU {gpl_clause}": "GPL-3.0",
        f"under the terms of the GNU Lesser {gpl_clause}": "LGPL-3.0",
        f"under the {prose(1, 35)} Apache License {prose(2, 35)} Version 2.0": "Apache-2.0",
        MIT.replace(",", f", {prose(3, 30)},"): "MIT",
    }
    texts = [
        f"It is available {notice}. See the license under docs." for notice in notices
    ]
    for text, matches, (notice, name) in zip(
        texts, detect_licenses(table, texts), notices.items()
    ):
        assert [(*m[:2], text[m.start : m.end]) for m in matches] == [
            (name, 1.0, notice)
        ]


def test_does_not_merge_scattered_words_or_adjacent_notices(table):
    # These texts are synthetic test data.
    cc_prefix = "Creative Commons Attribution"
    cases = {
        "We met under the old bridge. Then we drove to MIT. Nobody had brought a license.": [],
        f"under the {prose(1, 300)} MIT License": [],
        "All citizens have rights that are reserved to them.": [],
        "SPDX-License-Identifier: Zlib\nWritten at MIT": [],
        "under the MIT License or the Apache License, Version 2.0": [
            "MIT",
            "Apache-2.0",
        ],
        "under the GNU General Public License, version 3, see section 2": ["GPL-3.0"],
        f"{cc_prefix}-NonCommercial 3.0, {cc_prefix}-ShareAlike 4.0": [
            "CC-BY-NC-3.0",
            "CC-BY-SA-4.0",
        ],
    }
    detected = [
        [match.license for match in matches]
        for matches in detect_licenses(table, list(cases))
    ]
    assert detected == list(cases.values())


def test_detects_license_name_after_partial_match(table):
    # These notices are synthetic test data.
    texts = [
        "under MIT license. The MIT License",
        "under the Apache 2.0 License. Version 2.0",
    ]
    detected = [
        [match.license for match in matches]
        for matches in detect_licenses(table, texts)
    ]
    assert detected == [["MIT"], ["Apache-2.0"]]


def test_match_spans_full_license_text(table):
    texts = [
        f"{prose(1, 20)}.\n{full_text}.\n{prose(2, 20)}"
        for full_text in FULL_LICENSE_TEXTS.values()
    ]
    for text, matches, (name, full_text) in zip(
        texts, detect_licenses(table, texts), FULL_LICENSE_TEXTS.items()
    ):
        assert [(*m[:2], text[m.start : m.end]) for m in matches] == [
            (name, 1.0, full_text)
        ]


def test_edited_disclaimer_lowers_coverage(table):
    # This edit is synthetic test data.
    [[match]] = detect_licenses(
        table, [FULL_LICENSE_TEXTS["MIT"].replace(" AND NONINFRINGEMENT", "")]
    )
    assert match.license == "MIT" and 0.95 < match.coverage < 1
