"""License phrases against a direct version, and approximate notices."""

from __future__ import annotations

import re

from snapledger.llm.license_scan import NOTICES, PHRASES, scan_licenses
from tests.llm.rows import frame, odd_rows, prose, with_clashing_columns


def expected(doc_id, text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
              if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return (doc_id, len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places})))


def test_phrases_equal_a_direct_version(spark):
    out = scan_licenses(with_clashing_columns(frame(spark)))
    got = [tuple(r) for r in out.select("doc_id", "n_words", "n_base", "first_word", "last_word",
                                        "base_labels").collect()]
    assert sorted(got, key=str) == sorted((expected(r[0], r[1]) for r in odd_rows()), key=str)


def test_edited_notices_are_found_and_prose_is_not(spark):
    notice = NOTICES["gpl-3"][0].split()
    edited = notice[:9] + ["really"] + notice[9:20] + notice[22:]
    rows = [(1, f"{prose(1, 50)} {' '.join(edited)} {prose(2, 50)}", None, None, None),
            (2, prose(3, 500), None, None, None), (3, " ".join(notice[:8]), None, None, None)]
    got = {r["doc_id"]: r for r in scan_licenses(frame(spark, rows)).collect()}
    assert got[1]["labels"] == "gpl-3" and 0.6 <= got[1]["score"] < 1
    assert got[1]["spans"][0]["first"] == 50
    assert got[2]["labels"] == got[3]["labels"] == "" and got[2]["score"] == 0


def test_notices_of_similar_licenses_are_told_apart(spark):
    gpl = NOTICES["gpl-3"][0]
    cases = [
        (gpl, "gpl-3"), (gpl.replace("version 3", "version 2"), ""),
        (gpl.replace("gnu general", "gnu lesser general"), ""),
        ("licensed under the GNU General Public License v3", "gpl-3"),
        ("licensed under the GNU General Public License v2", ""),
        ("This work is licensed under a Creative Commons Attribution 4.0 International License",
         ""),
        ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International "
         "License", ""),
        ("This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 "
         "International License", "cc-by-nc"),
        ("This work is licensed under a Creative Commons Attribution-Non-Commercial 4.0 "
         "International License", "cc-by-nc"),
        ("licensed under the Apache License, version 1.1", ""),
        ("licensed under the Apache License, version 2.0", "apache-2")]
    rows = [(i, f"2 3 {prose(i, 50)} {text}. {prose(100 + i, 50)} 2 3 noncommercial",
             None, None, None) for i, (text, _) in enumerate(cases)]
    got = {r["doc_id"]: r["labels"] for r in scan_licenses(frame(spark, rows)).collect()}
    assert got == {i: label for i, (_, label) in enumerate(cases)}


def test_empty_table(spark):
    assert scan_licenses(frame(spark, [])).count() == 0
