"""Removed spans match a brute-force comparison of all paragraphs and word windows."""

from __future__ import annotations

import random
import re
from itertools import combinations, groupby

import pytest

from stationlake.llm.substring_dedup import remove_repeated_spans
from tests.llm.corpus import (
    make_documents,
    replace_random_words,
    rows_with_ids,
    reference_components,
    edge_case_rows,
    random_text,
    reference_shingles,
)

RNG = random.Random(2)
PASSAGE = random_text(RNG, 50)
PARAGRAPH = random_text(RNG, 120)
SHORT = random_text(RNG, 49)
EDITED_PARAGRAPH = " ".join(
    "new" if n in (40, 80) else word for n, word in enumerate(PARAGRAPH.split())
)
HANDCRAFTED_DOCS = {
    1: f"{random_text(RNG, 40)} {PASSAGE} one\n{PARAGRAPH}\n{SHORT}",
    2: f"twéé {PASSAGE.replace('k', 'K')} two",
    3: PASSAGE.replace(" ", "\n"),
    4: f"before\n{EDITED_PARAGRAPH}\nafter",
    5: f"{SHORT}\n{SHORT}",
}
BEFORE, AFTER, UNTOUCHED = (
    random_text(random.Random(n_words), n_words) for n_words in (30, 40, 200)
)
SHARED_ID = 6
SHARED_ID_TEXTS = [
    f"{PASSAGE} {AFTER}",
    f"{BEFORE} {PASSAGE}",
    EDITED_PARAGRAPH,
    UNTOUCHED,
]


def make_overlapping_documents():
    """Yield documents combining overlapping slices of a text with near-duplicate paragraphs."""
    source = random_text(RNG, 400).split()
    paragraph = random_text(RNG, 200)
    for _ in range(40):
        start = RNG.randrange(350)
        excerpt = " ".join(source[start : start + RNG.randint(30, 110)])
        parts = [
            excerpt,
            random_text(RNG, 20),
            replace_random_words(RNG, paragraph, RNG.randint(0, 9)),
        ]
        yield RNG.choice([" ", "\n", "\r\n\r\n"]).join(RNG.sample(parts, 3))


def reference_removed_positions(rows):
    """Return the set of byte positions to remove from each document."""
    removed = {}
    first_doc_by_hash = {}
    paragraphs = {}
    for doc_id, text in sorted(set(rows)):
        data, removed[doc_id] = text.encode().lower(), set()
        matches = list(re.finditer(rb"\S+", data))
        words = [match[0] for match in matches]
        for i in range(len(words) - 49):
            if (
                first_doc_by_hash.setdefault(hash(tuple(words[i : i + 50])), doc_id)
                < doc_id
            ):
                removed[doc_id].update(range(matches[i].start(), matches[i + 49].end()))
        for line in re.finditer(rb"\S[^\n]*\S", data):
            if len(line[0].split()) >= 50:
                paragraphs[doc_id, *line.span()] = reference_shingles(
                    line[0].split(), 5
                )
    edges = [
        (left, right)
        for (left, a), (right, b) in combinations(paragraphs.items(), 2)
        if 5 * len(a & b) >= 4 * (len(a) + len(b) - len(a & b))
    ]
    for (doc_id, start, end), canonical in reference_components(
        paragraphs, edges
    ).items():
        if canonical[0] < doc_id:
            removed[doc_id].update(range(start, end))
    return removed


@pytest.fixture(scope="module")
def run(spark):
    rows = [
        *HANDCRAFTED_DOCS.items(),
        *enumerate(make_overlapping_documents(), 100),
        *edge_case_rows(),
    ]
    docs = make_documents(
        spark, [*rows, *((SHARED_ID, text) for text in SHARED_ID_TEXTS)]
    )
    cleaned = remove_repeated_spans(docs)
    assert sorted(cleaned.columns) == sorted(docs.columns)
    cleaned_rows = cleaned.toArrow().to_pylist()
    shared_id_rows = [row for row in cleaned_rows if row["doc_id"] == SHARED_ID]
    return (
        rows,
        [row for row in cleaned_rows if row["doc_id"] != SHARED_ID],
        shared_id_rows,
    )


def test_duplicate_spans_are_kept_only_in_first_document(run):
    rows_by_id = {row["doc_id"]: row for row in run[1]}
    texts = [rows_by_id[doc_id]["text"] for doc_id in HANDCRAFTED_DOCS]
    assert texts == [
        HANDCRAFTED_DOCS[1],
        "twéé  two",
        "",
        "before\n\nafter",
        HANDCRAFTED_DOCS[5],
    ]
    assert rows_by_id[2]["removed"] == [
        {"start": 7, "end": 7 + len(PASSAGE.encode()), "kept_in": 1}
    ]


def test_spans_and_texts_match_reference(run):
    rows, cleaned, _ = run
    expected = reference_removed_positions(rows_with_ids(rows))
    texts = dict(rows)
    assert len(cleaned) == len(rows)
    for row in cleaned:
        positions, text = expected.get(row["doc_id"], set()), texts[row["doc_id"]]
        runs = [
            [pos for _, pos in group]
            for _, group in groupby(enumerate(sorted(positions)), gap)
        ]
        spans = [(span["start"], span["end"]) for span in row["removed"]]
        assert spans == [(run[0], run[-1] + 1) for run in runs]
        if positions:
            text = bytes(
                b for pos, b in enumerate(text.encode()) if pos not in positions
            ).decode()
        assert (row["text"], row["start"]) == (text, "extra")


def gap(numbered_position):
    return numbered_position[1] - numbered_position[0]


def test_spans_are_removed_per_text_when_ids_are_shared(run):
    texts = sorted(row["text"] for row in run[2])
    assert texts == sorted([f" {AFTER}", f"{BEFORE} ", "", UNTOUCHED])


def test_handles_empty_input(spark):
    assert remove_repeated_spans(make_documents(spark, [])).isEmpty()
