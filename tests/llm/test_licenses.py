"""Tests that license detection tolerates only cosmetic changes. Copyright holder names are fictional."""

from __future__ import annotations

import textwrap

import pytest

from eventweir.llm import queries
from eventweir.llm.license_catalog import (
    ALL_RIGHTS_RESERVED,
    LICENSE_TEXTS,
    read_licenses,
)
from eventweir.llm.licenses import scan_licenses
from tests.llm.texts import EDGE_CASE_TEXTS, TextGenerator, documents, read_texts
from tests.support import create_df, collect_rows

MIT, BSD = (
    (LICENSE_TEXTS / f"{name}.txt").read_text() for name in ("MIT", "BSD-3-Clause")
)
NOTICES = {
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "All rights reserved.": ALL_RIGHTS_RESERVED,
}


def run_license_scan(spark, texts, catalog_df=None) -> list[tuple]:
    result_df = scan_licenses(documents(spark, texts), catalog_df).orderBy("doc_id")
    return collect_rows(result_df.select("whole_text_license", "licenses"))


def test_ignores_case_layout_copyright_lines_and_spelling_variants(spark):
    variants = [
        MIT.upper(),
        f"The MIT Licence (MIT)\r\n\r\nCopyright (c) 2019-2024 Example Works Ltd.\r\n© Jo Doe\r\n\r\n{MIT}",
        textwrap.indent(textwrap.fill(MIT, 31, break_long_words=False), " * "),
        MIT.replace("sublicense", "sub-licence")
        .replace("HOLDERS", "OWNERS")
        .replace('"', "“")
        .replace(" and ", " & "),
    ]
    renumbered = BSD.replace("1.", "*").replace("2.", "(b)").replace("3.", "iii.")
    with_copyright = (
        f"Copyright 2001 Example Works.\nAll rights reserved.\n\n{renumbered}"
    )
    assert [row[0] for row in run_license_scan(spark, [*variants, with_copyright])] == [
        "MIT"
    ] * 4 + ["BSD-3-Clause"]


def test_substantive_changes_do_not_match(spark):
    modified_texts = [
        MIT.replace("is hereby", "is not hereby"),
        MIT[:-30],
        f"{MIT} Except in Ruritania.",
    ]
    assert run_license_scan(spark, [*modified_texts, *EDGE_CASE_TEXTS]) == [
        (None, [])
    ] * (len(modified_texts) + len(EDGE_CASE_TEXTS))


def test_detects_notices_anywhere_in_long_text(spark):
    prose = TextGenerator(7).prose(5_000)
    text = f"{prose}\nRELEASED under the mit licence\n{prose}\n\nLicensed under\nCC BY-SA 4.0!"
    assert run_license_scan(spark, [text]) == [(None, ["CC-BY-SA-4.0", "MIT"])]


def test_detects_full_text_of_long_licenses(spark):
    names = "Apache-2.0 CC0-1.0 GFDL-1.2 GFDL-1.3 GPL-2.0 GPL-3.0 LGPL-2.1 LGPL-3.0 MPL-1.1 MPL-2.0".split()
    texts = [(LICENSE_TEXTS / f"{name}.full.txt").read_text() for name in names]
    without_appendix = texts[0].partition("APPENDIX: How")[0]
    assert [row[0] for row in run_license_scan(spark, [*texts, without_appendix])] == [
        *names,
        "Apache-2.0",
    ]


def test_detects_multi_paragraph_licenses_embedded_in_text(spark):
    header, gpl = (
        (LICENSE_TEXTS / f"{name}.txt").read_text()
        for name in ("Apache-2.0", "GPL-3.0.full")
    )
    prose = TextGenerator(29).prose(5)
    with_copyright = f"Copyright 2001 Example Works.\nAll rights reserved.\n{BSD}"
    snippets = [
        MIT,
        MIT.replace("\n", "\n\n"),
        textwrap.indent(header, "# "),
        gpl,
        with_copyright,
    ]
    snippets += [
        MIT.replace("shall be", "shall not be"),
        f"{MIT.strip()} Except in Ruritania.",
    ]
    expected = [
        ["MIT"],
        ["MIT"],
        ["Apache-2.0"],
        ["GPL-3.0"],
        ["BSD-3-Clause", ALL_RIGHTS_RESERVED],
        [],
        [],
    ]
    assert run_license_scan(
        spark, [f"{prose}\n\n{snippet}\n\n{prose}" for snippet in snippets]
    ) == [(None, ids) for ids in expected]


def test_supports_custom_license_catalog(spark, tmp_path):
    (tmp_path / "Sharing-1.0.txt").write_text("Share it whilst you may.\n")
    extra_rows = [
        ("Alias", "share it while you may"),
        (None, "one"),
        ("Blank", " "),
        ("Null", None),
    ]
    catalog_df = read_licenses(spark, str(tmp_path)).union(
        create_df(spark, "license string, text string", extra_rows)
    )
    assert run_license_scan(
        spark, ["SHARE IT, WHILE YOU MAY", "one", "", MIT], catalog_df
    ) == [
        ("Alias", ["Alias", "Sharing-1.0"]),
        *[(None, [])] * 3,
    ]


@pytest.mark.parametrize("node", ["Python", "Pandas", "Arrow", "ExistingRDD"])
def test_scan_runs_entirely_in_jvm(spark, sample_dir, capsys, node):
    queries.document_licenses(spark, sample_dir).explain()
    assert node not in capsys.readouterr().out


def test_job_detects_notices_in_sample_data(spark, larger_dir):
    expected = {
        doc_id: sorted({NOTICES[line] for line in text.split("\n") if line in NOTICES})
        for doc_id, text in read_texts(larger_dir).items()
    }
    actual = dict(
        collect_rows(
            queries.document_licenses(spark, larger_dir).select("doc_id", "licenses")
        )
    )
    assert any(expected.values()) and actual == expected
