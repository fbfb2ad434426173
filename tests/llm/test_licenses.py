import re
import textwrap
from pathlib import Path

import pytest

from postlens.llm import known_licenses, plans
from postlens.llm.licenses import read_catalog, scan_licenses
from tests.llm.corpora import EDGE_CASE_ROWS, documents, normalize_rows
from tests.support import get_physical_plan, rows_of

SYSTEM_LICENSES = Path("/usr/share/common-licenses")


def test_matching_ignores_formatting_but_not_wording(spark):
    mit = known_licenses.MIT
    bsd = known_licenses.LICENSE_TEXTS["BSD-3-Clause"]
    # The copyright holders are fictional.
    cases = {
        mit: "MIT",
        f"The MIT Licence\r\n\r\nCopyright (c) 2019 Ana Ilse\r\n{mit.upper()}": "MIT",
        textwrap.indent(
            f"© Ana\n{textwrap.fill(' '.join(mit.split()), 17)}", " * "
        ): "MIT",
        mit.replace("sublicense", "sub-licence")
        .replace('"', "“")
        .replace(" and ", " & "): "MIT",
        "Copyright 2001 Ana\nAll rights reserved.\n"
        + re.sub(r"\d\.", "*", bsd): "BSD-3-Clause",
        bsd.replace("copyright holder", "copyright\nowner"): "BSD-3-Clause",
        known_licenses.LICENSE_TEXTS["Apache-2.0"].replace(
            "http:", "https:"
        ): "Apache-2.0",
        "Licensed under a GPL-3.0 licence": "GPL-3.0",
        mit.replace("free of charge", "for a charge"): None,
        mit + "The Software shall be used for good.": None,
    }
    actual = rows_of(
        scan_licenses(documents(spark, enumerate(cases))), "doc_id", "text_license"
    )
    assert actual == list(enumerate(cases.values()))


def test_identifies_every_default_catalog_entry(spark):
    license_ids, texts = zip(*rows_of(known_licenses.default_catalog(spark)))
    actual = rows_of(
        scan_licenses(documents(spark, enumerate(texts))), "doc_id", "text_license"
    )
    assert actual == list(enumerate(license_ids))


@pytest.mark.skipif(
    not SYSTEM_LICENSES.is_dir(), reason="the system ships no licence texts"
)
def test_identifies_long_licenses_with_and_without_appendix(spark):
    license_by_file = {
        "Apache-2.0": "Apache-2.0",
        "GPL-3": "GPL-3.0",
        "MPL-2.0": "MPL-2.0",
    }
    cases = []
    for file_name, license_id in license_by_file.items():
        text = (SYSTEM_LICENSES / file_name).read_text()
        terms, end_marker, _ = text.partition("END OF TERMS AND CONDITIONS")
        # The copyright holder is fictional.
        filled_template = text.replace(
            "[yyyy] [name of copyright owner]", "2019 Ana Ilse"
        ).upper()
        cases += [
            (variant, license_id)
            for variant in (text, terms + end_marker, filled_template)
        ]
        cases.append((text.replace(" not ", " ", 1), None))
    texts, expected = zip(*cases)
    actual = rows_of(
        scan_licenses(documents(spark, enumerate(texts))), "doc_id", "text_license"
    )
    assert actual == list(enumerate(expected))


def test_reads_catalog_from_directory(spark, tmp_path):
    # The license is fictional.
    (tmp_path / "Kindness-1.0.txt").write_text("Share alike,\nand say thanks.\n")
    docs_df = documents(spark, [(1, "SHARE ALIKE & SAY THANKS"), (2, "Share alike")])
    result_df = scan_licenses(docs_df, read_catalog(spark, str(tmp_path)))
    assert rows_of(result_df, "doc_id", "text_license") == [
        (1, "Kindness-1.0"),
        (2, None),
    ]


def test_handles_nulls_blanks_and_ties_in_catalog(spark):
    rows = [
        ("b", "Share alike!"),
        ("a", "share-alike"),
        (None, "one"),
        ("c", None),
        ("d", "..."),
    ]
    catalog_df = spark.createDataFrame(rows, "license STRING, text STRING")
    docs_df = documents(
        spark,
        [*EDGE_CASE_ROWS, (20, "SHARE ALIKE"), (21, "Hello.\nShare alike.\nBye.")],
    )
    expected = [
        (20, "a", ["a"]),
        (21, None, ["a"]),
        *((doc_id, None, []) for doc_id, _ in normalize_rows(EDGE_CASE_ROWS)),
    ]
    actual = rows_of(
        scan_licenses(docs_df, catalog_df), "doc_id", "text_license", "licenses"
    )
    assert actual == sorted(expected, key=lambda row: row[0])


def test_detects_sample_notices_without_python_udfs(spark, sample_dir, sample_rows):
    notices = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
        "Released under the MIT License.": "MIT",
    }

    def normalize_line(line):
        return re.sub(r"\W", "", line.lower())

    def find_license_ids(text):
        lines = set(map(normalize_line, text.split("\n")))
        return ",".join(
            license_id
            for notice, license_id in notices.items()
            if normalize_line(notice) in lines
        )

    report_df = plans.scan_licenses(spark, sample_dir)
    assert not re.search("Python|Arrow", get_physical_plan(report_df))
    expected = sorted((doc_id, find_license_ids(text)) for doc_id, text in sample_rows)
    assert rows_of(report_df, "doc_id", "licenses") == expected
    assert any(license_ids for _, license_ids in expected)


def test_handles_empty_input(no_docs):
    assert scan_licenses(no_docs).count() == 0
