import os

from shopfloor.llm import licenses
from shopfloor.llm.license_notices import NOTICES


def test_notices_are_found_where_they_stand(spark):
    grant = next(text for name, text in NOTICES if name == "MIT" and len(text) > 100)
    altered = grant.replace("free of charge", "at no charge whatsoever").replace("merge, ", "")
    rows = [(1, "Some words before. Released under the MIT License! And after."), (2, f"é é\n{altered}\nend"), (3, grant[:300]),
            (4, None), (5, ""), (6, "Licensed under CC BY-NC 4.0.\nLicensed under CC BY-NC 4.0."), (7, "released under the")]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id bigint, text string"), NOTICES).collect()
    texts = dict(rows)
    spans = {(r.doc_id, r.license, texts[r.doc_id].encode()[r.start_byte:r.end_byte].decode()) for r in found}
    assert spans == {(1, "MIT", "Released under the MIT License"), (2, "MIT", altered[:-1]), (6, "CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0")}
    assert sum(r.doc_id == 6 for r in found) == 2, found
    assert all(r.coverage == 1 for r in found if r.doc_id != 2) and all(0.9 < r.coverage < 1 for r in found if r.doc_id == 2)


def test_every_landed_notice_line_is_found(spark, data_dir):
    documents = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    found = {(r.doc_id, r.license) for r in licenses.scan_licenses(documents, NOTICES).collect()}
    short = [(name, text) for name, text in NOTICES if len(text) < 80]
    expected = {(r.doc_id, name) for r in documents.collect() for name, text in short if text in r.text}
    granted = {doc_id for doc_id, name in expected if name != "proprietary"}
    assert expected and found == {(doc_id, name) for doc_id, name in expected if name != "proprietary" or doc_id not in granted}


def test_reserved_rights_do_not_make_free_software_proprietary(spark):
    grants = [(name, text) for name, text in NOTICES if len(text) > 300 and name in ("MIT", "BSD-2-Clause", "BSD-3-Clause")]
    rows = [(i, f"Copyright (c) 2020 The Authors. All rights reserved.\n\n{text}") for i, (_, text) in enumerate(grants)]
    rows.append((99, "Copyright (c) 2020 The Authors. All rights reserved."))
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id bigint, text string"), NOTICES).collect()
    assert {(r.doc_id, r.license) for r in found} == {(i, name) for i, (name, _) in enumerate(grants)} | {(99, "proprietary")}


def test_odd_rows(odd_documents, no_documents):
    assert licenses.scan_licenses(odd_documents, NOTICES).count() == 0
    assert licenses.scan_licenses(no_documents, NOTICES).count() == 0


def test_siblings_are_told_apart(spark):
    bsd = next(text for name, text in NOTICES if name == "BSD-2-Clause" and len(text) > 100)
    third = ("Neither the name of the University nor the names of its contributors may be used to endorse or promote products "
             "derived from this software without specific prior written permission.")
    lesser = ("This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
              "Public License as published by the Free Software Foundation; either version {} of the License, or (at your option) "
              "any later version.")
    cases = [("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."), ("LGPL-2.1", lesser.format("2.1")),
             ("LGPL-3.0", lesser.format("3")), ("GPL-2.0", lesser.format("2").replace("Lesser ", "")),
             ("GPL-3.0", lesser.format("3").replace("Lesser ", "")), ("AGPL-3.0", lesser.format("3").replace("Lesser", "Affero")),
             ("BSD-2-Clause", bsd), ("BSD-3-Clause", f"{bsd} {third}"), ("CC-BY-SA-4.0", "Attribution-ShareAlike 4.0 International"),
             ("CC-BY-ND-4.0", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."),
             ("ISC", next(text for name, text in NOTICES if name == "ISC"))]
    rows = [(i, f"Some words. {text} More words.") for i, (_, text) in enumerate(cases)]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id bigint, text string"), NOTICES).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(i, name) for i, (name, _) in enumerate(cases)]
