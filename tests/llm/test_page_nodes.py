"""Reading pages that leave out tags, made up for the test."""

from __future__ import annotations

import pytest

from matchstats.llm.page_nodes import read_page


@pytest.mark.parametrize("start", ["</head><body>", "<body>", "", "<noscript><img src=x></noscript><body>"])
def test_text_after_a_head_without_end_tag_is_read(start):
    page = f"<html><head><title>No</title><meta charset=utf-8><style>p {{}}</style>\n{start}<article><p>First.<p>Second.</article></html>"
    assert [text for node in read_page(page) for _, text in node.pieces] == ["First.", "Second."]


def test_plain_text_ends_a_head():
    assert [text for node in read_page("<head><title>No</title>Some text.") for _, text in node.pieces] == ["Some text."]
