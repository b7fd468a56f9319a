"""Reference tables of known license texts and notices, with the columns `license` (an SPDX ID) and `text`."""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import product
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, from_json, lit, split

LICENSE_TEXTS = Path(__file__).with_name("license_texts")
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Notices follow the template "<subject> <verb> <preposition> <license name> <suffix>".
_NOTICE_SUBJECTS = (
    "",
    "This work is",
    "This project is",
    "This software is",
    "This file is",
    "Content is",
)
_NOTICE_VERBS = ("licensed", "released", "distributed", "available")
_NOTICE_PREPOSITIONS = ("under", "under the", "under a", "under the terms of the")
_NOTICE_SUFFIXES = ("", "License")

_PLAIN_IDS = ("MIT", "ISC", "0BSD", "BSD-2-Clause", "BSD-3-Clause", "Zlib", "Unlicense")
# Each entry is (SPDX ID prefix, full license name, versions).
_VERSIONED_LICENSES = (
    ("Apache", "Apache License", ("1.1", "2.0")),
    ("MPL", "Mozilla Public License", ("1.1", "2.0")),
    ("EPL", "Eclipse Public License", ("1.0", "2.0")),
    ("GPL", "GNU General Public License", ("2.0", "3.0")),
    ("LGPL", "GNU Lesser General Public License", ("2.1", "3.0")),
    ("AGPL", "GNU Affero General Public License", ("3.0",)),
    ("GFDL", "GNU Free Documentation License", ("1.2", "1.3")),
    ("CC0", "Creative Commons Zero", ("1.0",)),
)
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}
_CC_VARIANTS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_VERSIONS = {"3.0": "Unported", "4.0": "International"}


def common_licenses(spark: SparkSession) -> DataFrame:
    """Return the built-in catalog of full license texts, standard headers and one-sentence notices.

    Short texts are included with and without a title. Long texts already have a title and are included with and
    without their appendix.
    """
    names_df = _literal_table(spark, list(_iter_license_names()))
    prefixes = explode(
        split(
            lit(
                "|".join(
                    map(
                        " ".join,
                        product(_NOTICE_SUBJECTS, _NOTICE_VERBS, _NOTICE_PREPOSITIONS),
                    )
                )
            ),
            r"\|",
        )
    )
    notices_df = names_df.withColumn("opening", prefixes).withColumn(
        "ending", explode(lit(list(_NOTICE_SUFFIXES)))
    )
    notices_df = notices_df.selectExpr(
        "license", "concat_ws(' ', opening, text, ending) AS text"
    )
    return _literal_table(
        spark, [*_iter_license_texts(), (ALL_RIGHTS_RESERVED, "All rights reserved.")]
    ).unionByName(notices_df)


def read_licenses(spark: SparkSession, directory: str) -> DataFrame:
    """Read licenses from a directory with one `<id>.txt` file per license, such as the SPDX license list."""
    files_df = spark.read.text(directory, wholetext=True)
    return files_df.selectExpr(
        r"regexp_replace(_metadata.file_name, '[.]txt$', '') AS license",
        "value AS text",
    )


def _iter_license_names() -> Iterator[tuple[str, str]]:
    yield from zip(_PLAIN_IDS, _PLAIN_IDS)
    for id_prefix, full_name, versions in _VERSIONED_LICENSES:
        for version, name, version_prefix in product(
            versions, (id_prefix, full_name), ("", "v", "version")
        ):
            for version_number in dict.fromkeys([version, version.removesuffix(".0")]):
                yield f"{id_prefix}-{version}", f"{name} {version_prefix} {version_number}"
    for variant, (version, scope) in product(_CC_VARIANTS, _CC_VERSIONS.items()):
        full_name = "Creative Commons " + "-".join(
            _CC_TERMS[term] for term in variant.split("-")
        )
        for name in (
            f"CC {variant} {version}",
            f"{full_name} {version}",
            f"{full_name} {version} {scope}",
        ):
            yield f"CC-{variant}-{version}", name


def _iter_license_texts() -> Iterator[tuple[str, str]]:
    for path in sorted(LICENSE_TEXTS.glob("*.txt")):
        license_id, text = path.stem.removesuffix(".full"), path.read_text(
            encoding="utf-8"
        )
        if license_id != path.stem:
            terms, end_marker, _ = text.partition("END OF TERMS AND CONDITIONS")
            yield from (
                (license_id, variant)
                for variant in dict.fromkeys([text, terms + end_marker, terms])
            )
            continue
        for title in (
            "",
            f"{license_id} License",
            f"The {license_id} License",
            f"The {license_id} License ({license_id})",
        ):
            yield license_id, f"{title}\n\n{text}"


def _literal_table(spark: SparkSession, rows: list[tuple[str, str]]) -> DataFrame:
    pairs = explode(from_json(lit(json.dumps(rows)), "array<array<string>>"))
    return (
        spark.range(1, numPartitions=1)
        .select(pairs)
        .selectExpr("col[0] AS license", "col[1] AS text")
    )
