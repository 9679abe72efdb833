"""Tests for line and passage deduplication against a brute-force reference. All text is synthetic."""

import random
import unicodedata
from itertools import groupby

import pytest

from stationflow.llm import queries, repeats
from tests.building import make_df, collect_sorted
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_documents,
    make_edge_case_rows,
    generate_text,
    split_words,
)


def _get_cleaned_texts(docs, **kwargs) -> list[str | None]:
    return [
        text
        for _, text in collect_sorted(
            repeats.find_duplicate_spans(docs, **kwargs), "document.doc_id", "text"
        )
    ]


@pytest.mark.parametrize("session", ["spark", "choppy_spark"])
@pytest.mark.parametrize(
    ("unit", "separator"), [("line", "\n"), ("paragraph", "\n \n")]
)
def test_keeps_only_the_first_occurrence_of_each_unit(
    request, session, unit, separator
):
    rng = random.Random(1)
    unit_pool = [
        generate_text(n, rng.randint(1, 30), line_words=4 * (unit == "paragraph"))
        + " ﬁn"
        for n in range(60)
    ]
    perturbations = [
        str,
        str.upper,
        lambda text: text.replace(" ", " \t "),
        lambda text: text.replace("ﬁ", "fi"),
    ]
    texts = [
        [
            rng.choice(perturbations)(rng.choice(unit_pool))
            for _ in range(rng.randint(1, 6))
        ]
        for _ in range(40)
    ]

    def normalise(text: str) -> str:
        return unicodedata.normalize("NFKC", " ".join(split_words(text))).lower()

    seen, expected = set(), []
    for units in texts:
        expected.append(
            [
                text
                for text in units
                if normalise(text) not in seen and not seen.add(normalise(text))
            ]
        )
    docs = make_documents(
        request.getfixturevalue(session), map(separator.join, texts)
    ).repartition(3)
    assert _get_cleaned_texts(docs, unit=unit, min_words=1, within_units=False) == [
        separator.join(units) for units in expected
    ]


@pytest.mark.parametrize("session", ["spark", "choppy_spark"])
def test_detects_fifty_word_duplicate_passages_at_any_offset(request, session):
    passages = [
        " ".join(f"p{n}w{i}" + "\n" * (i == n) for i in range(50)) for n in range(60)
    ]
    contexts = [
        [generate_text((n, side), 5 + n % 17).replace(" ", f"{n} ") for side in "ab"]
        for n in range(120)
    ]
    texts = [
        f"{prefix} {passages[n % 60]} {suffix}"
        for n, (prefix, suffix) in enumerate(contexts)
    ]

    cleaned = _get_cleaned_texts(
        make_documents(request.getfixturevalue(session), texts).repartition(4)
    )

    assert cleaned[:60] == texts[:60]
    for text, (prefix, suffix) in zip(cleaned[60:], contexts[60:]):
        assert text.startswith(prefix) and text.endswith(suffix)
        assert sum(word.startswith("p") for word in split_words(text)) <= 20


def test_fully_removes_inline_duplicates_of_at_least_thirty_words(spark):
    passages = {n: " ".join(f"p{n}w{i}" for i in range(n)) for n in range(25, 70)}
    first, second = (
        [f"{side}{n} {passage} {side}{n}" for n, passage in passages.items()]
        for side in "ab"
    )
    expected = [text if n < 30 else f"b{n} b{n}" for n, text in zip(passages, second)]
    assert (
        _get_cleaned_texts(make_documents(spark, first + second).repartition(4))
        == first + expected
    )


@pytest.mark.parametrize("session", ["spark", "choppy_spark"])
def test_overlapping_passages_across_documents_match_brute_force(request, session):
    rng = random.Random(2)
    source_words = [f"w{i}" for i in range(1500)] + ["to", "and", "fro"] * 30
    texts, expected, seen = [], [], set()
    for n in range(60):
        words, duplicate_positions = [f"own{n}"], set()
        for start in rng.choices(range(len(source_words)), k=3):
            words += source_words[start : start + rng.randint(10, 70)]
        for i in range(len(words) - 15):
            if (ngram := tuple(words[i : i + 16])) in seen:
                duplicate_positions.update(range(i, i + 16))
            seen.add(ngram)
        runs = [
            list(run)
            for _, run in groupby(range(len(words)), duplicate_positions.__contains__)
        ]
        texts.append(" ".join(words))
        expected.append(
            " ".join(
                words[i]
                for run in runs
                for i in run
                if i not in duplicate_positions or len(run) < 30
            )
        )
    docs = make_documents(request.getfixturevalue(session), texts)
    assert _get_cleaned_texts(docs.union(docs).repartition(3)) == [
        text for text in expected for _ in range(2)
    ]


def test_texts_sharing_only_a_short_line_are_unchanged(spark):
    texts = [
        f"{generate_text(n, 200, line_words=40)}\nAll rights reserved."
        for n in range(30)
    ]
    assert _get_cleaned_texts(make_documents(spark, texts)) == texts


@pytest.mark.parametrize("within_units", [True, False])
def test_short_text_is_removed_only_if_fully_duplicated(spark, within_units):
    originals = [
        "one",
        generate_text("brief", 12, line_words=5),
        generate_text("longer", 29),
    ]
    partial_duplicates = ["one\nafter", "before\none", "one\nbetween\none"]
    docs = make_documents(
        spark,
        originals + [f" {text.upper()}\n" for text in originals] + partial_duplicates,
    )
    assert (
        _get_cleaned_texts(docs, within_units=within_units)
        == originals + [""] * 3 + partial_duplicates
    )


def test_detects_duplicates_megabytes_apart_within_a_batch(spark):
    passage = generate_text("far apart", 60)
    fillers = [
        " ".join(f"{n}-{i}".ljust(200, "x") for i in range(5_000)) for n in range(10)
    ]
    docs = make_documents(
        spark, [f"{filler}\n{passage}" for filler in fillers]
    ).coalesce(1)
    result = repeats.find_duplicate_spans(docs)
    assert collect_sorted(result, "document.doc_id", "n_removed_words") == [
        (n, 60 * (n > 0)) for n in range(10)
    ]


def test_within_document_dedup_keeps_first_occurrence_and_line_breaks(spark):
    line = generate_text("twice", 40)
    assert _get_cleaned_texts(
        make_documents(spark, [f"{line}\nbetween\n{line}\n\nend"])
    ) == [f"{line}\nbetween\n\nend"]


def test_removed_spans_are_code_point_offsets_into_the_original_text(spark, odd_dir):
    result = queries.repeated_passages(spark, odd_dir).collect()
    assert len(result) == len(make_edge_case_rows())
    for row in result:
        removed_positions = {i for start, end in row.removed for i in range(start, end)}
        originals = [
            text for doc_id, text, *_ in make_edge_case_rows() if doc_id == row.doc_id
        ]
        [original] = {
            text
            for text in originals
            if row.text == (text and _remove_positions(text, removed_positions))
        }
        assert row.n_removed_words == len(split_words(original)) - len(
            split_words(row.text)
        )
    assert {row.doc_id: row.text for row in result if row.removed} == {
        30: "",
        39: "go on",
    }


def _remove_positions(text: str, positions: set[int]) -> str:
    return "".join(char for i, char in enumerate(text) if i not in positions)


def test_span_removal_updates_n_chars_and_drops_fully_duplicated_documents(spark):
    passage = generate_text("shared", 60, "cc")
    rows = [
        (0, passage, "x", "s", 1),
        (1, passage),
        (2, f"😀 ü\n{passage}", "y", "t", 99),
        (3, None),
        (4, ""),
    ]
    assert collect_sorted(
        repeats.remove_duplicate_spans(
            repeats.find_duplicate_spans(make_df(spark, DOCUMENTS_SCHEMA, rows))
        )
    ) == [
        (0, passage, "x", "s", 1),
        (2, "😀 ü", "y", "t", 3),
        (3, None, None, None, None),
        (4, "", None, None, None),
    ]
