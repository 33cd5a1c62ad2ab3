"""Test license scanning against reference SQL that checks every word position, and on synthetic notices."""

import re
from importlib.resources import files

import duckdb
import pytest

from tallyweir.llm.license_templates import Template
from tallyweir.llm.licenses import scan_licenses
from tallyweir.llm.queries import document_licenses
from tests.llm.support import collect_by_id, make_documents_df, with_conflicting_columns
from tests.support import physical_plan

LICENSE_CASES = {
    None: "",
    "": "",
    "license license MIT": "",
    "MIT_License; cc-BY cc by\nmit licensed, émit license": "cc-by,mit",
    "GNU Lesser General Public License": "lgpl",
    "the GNU General Public License as published; either version 2 of the License": "gpl,gpl-2.0",
    "either version 3 of the License": "",
    "Permission is hereby granted, free of charge.": "",
    "Permission is hereby granted, free of charge. This permission notice shall be included.": "mit",
    "the MIT license " * 30_000
    + "Apache License, Version 2.0": "apache,apache-2.0,mit",
}


@pytest.fixture(scope="module")
def notices_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("notices")
    docs_df = with_conflicting_columns(
        make_documents_df(spark, enumerate(LICENSE_CASES)), "labels", "places", "_words"
    )
    docs_df.write.parquet(str(data_dir / "documents.parquet"))
    return str(data_dir)


@pytest.mark.parametrize("data", ["sample_dir", "notices_dir"])
def test_indexed_scan_matches_reference_sql(request, spark, data):
    data_dir = request.getfixturevalue(data)
    with duckdb.connect() as connection:
        connection.register(
            "documents", spark.read.parquet(f"{data_dir}/documents.parquet").toArrow()
        )
        expected = connection.sql(
            files("tallyweir.llm").joinpath("license_mentions.sql").read_text()
        ).fetchall()
    actual = [
        row
        for _, row in sorted(collect_by_id(document_licenses(spark, data_dir)).items())
    ]
    assert [row[:6] for row in actual] == sorted(expected)
    assert all(0 < row.score <= 1 if row.labels else row.score == 0 for row in actual)
    if data == "notices_dir":
        assert [row.labels for row in actual] == list(LICENSE_CASES.values())


def test_custom_templates_find_overlapping_matches_and_supporting_phrases_increase_score(
    spark,
):
    templates = [Template("echo", ("La la",), ("encore",))]
    rows = [
        (None, "la la la"),
        (None, "la la la"),
        (1, "encore la la"),
        (2, "la encore"),
    ]
    scanned_df = scan_licenses(make_documents_df(spark, rows), templates)
    first, duplicate, supported, incomplete = scanned_df.collect()
    assert first.places == duplicate.places == [(0, "la la"), (1, "la la")]
    assert 0 == incomplete.score < first.score < supported.score == 1
    assert not re.search("Exchange|Python|Arrow", physical_plan(scanned_df))


def test_empty_input_returns_no_rows(spark):
    assert (
        scan_licenses(
            make_documents_df(spark, []), [Template("mit", ("mit license",))]
        ).collect()
        == []
    )
