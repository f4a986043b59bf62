"""Tests for line template mining. The boilerplate lines, names and addresses are synthetic."""

import random
from itertools import combinations

from ledgerlens.llm import line_templates, queries
from ledgerlens.llm.line_templates import WILDCARD, LineDeduplicator
from tests.llm.samples import make_documents_df, generate_text


def make_page(page_id: int) -> tuple[list[str], list[str]]:
    """Return all lines of a page and the subset that is not boilerplate."""
    name = "".join(chr(ord("a") + int(digit)) for digit in f"{page_id:03}")
    content_lines = [
        generate_text(page_id, 25),
        "",
        f"{page_id} {page_id + 1}.5",
        f"It was {name}",
        f"Posted by {generate_text(page_id + 500, 7)}",
    ]
    byline = f"Posted by {name} in the forum about {name[::-1]}s today"
    footer = [
        f"2021-03-{page_id} \tvisit from {name}@example.org",
        "All rights reserved.",
    ]
    return [
        byline,
        *content_lines[:2],
        "All rights reserved.",
        *content_lines[2:],
        *footer,
    ], content_lines


def make_pages_df(spark, num_pages):
    return make_documents_df(
        spark,
        [(page_id, "\n".join(make_page(page_id)[0])) for page_id in range(num_pages)],
    )


def test_split_leaf_has_no_mergeable_templates(spark, monkeypatch):
    monkeypatch.setattr(line_templates, "RUN_LINES", 16)
    rng = random.Random(1)
    texts = [
        " ".join(["Posted by", *rng.choices("abcdefghijkl", k=5)]) for _ in range(300)
    ]
    parsed_rows = (
        LineDeduplicator()._parse(make_documents_df(spark, enumerate(texts))).collect()
    )
    assert len(parsed_rows) == len(texts)
    for row in parsed_rows:
        assert all(
            token in (word, WILDCARD)
            for token, word in zip(row.template.split(), texts[row.key.id].split())
        )
    for template_a, template_b in combinations(
        {row.template for row in parsed_rows}, 2
    ):
        assert (
            sum(
                a == b != WILDCARD
                for a, b in zip(template_a.split(), template_b.split())
            )
            < 5
        )
