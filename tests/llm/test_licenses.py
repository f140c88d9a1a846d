"""Licence notices in short and in wrapped form, on texts made up for the test."""

from __future__ import annotations

import pytest

from matchstats.llm import licenses


@pytest.fixture(scope="module")
def families_of(spark):
    model = licenses.train_license_model(spark)

    def find(texts: list[str]) -> list[list[str]]:
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
        return [r.families for r in licenses.find_licenses(docs, model).orderBy("doc_id").collect()]
    return find


def test_short_notices_on_a_line_of_their_own(families_of):
    short = {"All rights reserved.": ["reserved"], "CC BY 4.0": ["cc-by"], "CC BY-SA 4.0": ["cc-by-sa"], "CC BY-NC 4.0": ["cc-by-nc"],
             "CC0": ["public-domain"], "Redistribution and use in source and binary forms": ["bsd"]}
    assert families_of([f"Some text.\n{line}\nMore text." for line in short]) == list(short.values())


def test_every_known_notice_is_found(families_of):
    known = [(text, [family]) for family, texts in licenses.NOTICES.items() for text in texts]
    assert families_of([text for text, _ in known]) == [families for _, families in known]


def test_other_uses_of_the_words_are_no_notices(families_of):
    assert families_of(["All seats were reserved by noon.", "He has the right to reserve all rooms.", "Send it in cc by noon.",
                        "The file is part of the public record."]) == [[]] * 4


def test_notices_wrapped_over_several_comment_lines(families_of):
    bsd = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions
are met:"""
    gpl = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version."""
    texts = [notice if sign is None else "\n".join(sign + line for line in ["", *notice.split("\n"), "", "import os"])
             for notice in (bsd, gpl) for sign in (None, "# ", " * ", "// ")]
    assert families_of(texts) == [["bsd"]] * 4 + [["gpl"]] * 4


def test_a_notice_on_one_line_is_listed_once(spark):
    docs = spark.createDataFrame([(1, "Some text.\nReleased under the MIT License.\nMore text.")], "doc_id int, text string")
    notices = licenses.find_licenses(docs, licenses.train_license_model(spark)).first().notices
    assert [n.text for n in notices] == ["Released under the MIT License."]
