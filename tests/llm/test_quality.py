"""Tests for quality metrics against a brute-force reference, and for compression bands on deliberately corrupted text."""

import base64
import random
from collections import Counter

import pytest
import zstandard

from stationflow.llm import quality, queries
from tests.building import collect_sorted
from tests.llm.corpus import (
    make_documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    split_words,
    write_corpus,
)


def _reference_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = (text or "").split("\n")
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        sum(
            bool(split_words(line)) and line in lines[:i]
            for i, line in enumerate(lines)
        ),
        n_repeat_words,
        len(words) < 50 or 100 * n_repeat_words > 50 * len(words),
    )


def test_counts_match_brute_force(spark, tmp_path):
    rng = random.Random(4)
    random_texts = [
        "".join(rng.choices(["a ", "b ", "é", "<#", "\n", "\r\n", "\x1c", " "], k=n))
        for n in range(300)
    ]
    rows = [
        *make_edge_case_rows(),
        *((n, text, None, None) for n, text in enumerate(random_texts)),
    ]
    result = queries.quality_verdicts(spark, write_corpus(tmp_path, rows)).collect()
    assert sort_rows(row[:7] for row in result) == sort_rows(
        (doc_id, *_reference_counts(text)) for doc_id, text, *_ in rows
    )
    assert all(
        row.kept == (row.reason is None) and not (row.kept and row.base_failed)
        for row in result
    )


def test_each_rule_reports_its_rejection_reason(spark):
    rng = random.Random(5)
    noise = " ".join(base64.b64encode(rng.randbytes(45)).decode() for _ in range(100))
    log_text = " ".join(
        f"request-accepted-by-the-gateway-number-{n}" for n in range(150)
    )
    unique_words = [
        f"{word}{n}"
        for n, word in enumerate(split_words(generate_text("half", 75, "bb")))
    ]
    expected_reasons = {
        generate_text("short", 49, "bb"): "few_words",
        " ".join(unique_words[:74] + unique_words[:25]): "repeated_words",
        " ".join(unique_words + unique_words[:25]): None,
        log_text: "repetitive",
        noise: "incompressible",
        f"{log_text} {noise}": "odd_chunks",
        **{
            generate_text(n_words, n_words, "bb"): None
            for n_words in (50, 200, 2000, 20_000)
        },
    }
    result = collect_sorted(
        quality.check_quality(make_documents(spark, expected_reasons)),
        "doc_id",
        "reason",
    )
    assert [reason for _, reason in result] == list(expected_reasons.values())


def test_compression_thresholds_depend_on_text_length(spark):
    bands = [quality.CompressionBand(0, 0, 1), quality.CompressionBand(1000, 0.9, 1)]
    result = quality.check_quality(
        make_documents(spark, [generate_text(1, 60), generate_text(2, 600)]), bands
    )
    assert collect_sorted(result, "doc_id", "reason") == [(0, None), (1, "repetitive")]


def test_band_calibration_is_robust_to_duplicates_and_rare_scripts(spark):
    def generate_noisy_text(seed: int, n_words: int) -> str:
        return generate_text(seed, n_words, "bb").replace(" ", "***** ")

    clean = [
        *(generate_text(n, round(100 * 2 ** (n / 150)), "bb") for n in range(450)),
        generate_text("rare", 250, "cc"),
    ]
    noisy = [
        generate_noisy_text(1, 120),
        generate_noisy_text(2, 280),
        *[generate_noisy_text(3, 180)] * 300,
    ]
    docs = make_documents(spark, clean + noisy)
    result = collect_sorted(quality.check_quality(docs), "doc_id", "reason")
    assert [reason for _, reason in result] == [None] * len(clean) + [
        "repetitive"
    ] * len(noisy)
    assert collect_sorted(
        quality.check_quality(docs, spreads=None), "bool_and(kept)"
    ) == [(True,)]


def _add_symbol_noise(text: str) -> str:
    # Synthetic noise pattern for the tests.
    return text.replace(" ", "***** ")


@pytest.mark.parametrize(("n_words", "n_copies"), [(20_000, 1), (20_000, 300), (55, 1)])
def test_length_outlier_uses_the_band_of_the_nearest_lengths(spark, n_words, n_copies):
    typical_texts = [
        generate_text(n, round(100 * 2 ** (n / 75)), "bb") for n in range(450)
    ]
    outlier = generate_text("lone", n_words, "bb")
    for text, expected_reason in (outlier, None), (
        _add_symbol_noise(outlier),
        "repetitive",
    ):
        result = collect_sorted(
            quality.check_quality(
                make_documents(spark, typical_texts + [text] * n_copies)
            ),
            "doc_id",
            "reason",
        )
        assert [reason for _, reason in result] == [None] * len(typical_texts) + [
            expected_reason
        ] * n_copies


@pytest.mark.parametrize("n_rows", [18, 200])
def test_small_corpus_gets_narrow_bands_at_every_length(spark, n_rows):
    noisy = [
        _add_symbol_noise(generate_text("junk", n_words, "bb"))
        for n_words in (100, 700, 5000)
    ]
    clean = [
        generate_text(n, round(60 * 2 ** (7 * n / n_rows)), "bb")
        for n in range(n_rows - len(noisy))
    ]
    result = collect_sorted(
        quality.check_quality(make_documents(spark, clean + noisy)), "doc_id", "reason"
    )
    assert [reason for _, reason in result] == [None] * len(clean) + [
        "repetitive"
    ] * len(noisy)


def test_chunks_cover_the_entire_text(spark):
    data = generate_text("chunks", 500).encode()[:2500]
    [metrics] = quality.measure_quality(
        make_documents(spark, [data.decode()])
    ).collect()
    parts = data, data[:1024], data[1024:2048], data[-1024:]
    expected = [len(zstandard.compress(part)) / len(part) for part in parts]
    assert [metrics.ratio, *metrics.chunk_ratios] == pytest.approx(expected)


def test_high_quality_sample_documents_pass_compression_bands(spark, sample_dir):
    high_quality_df = queries.read_table(spark, sample_dir, "labels").filter(
        "quality = 1"
    )
    result = queries.quality_verdicts(spark, sample_dir).join(high_quality_df, "doc_id")
    assert collect_sorted(
        result, "count(*) > 300", "bool_and(kept OR base_failed)"
    ) == [(True, True)]


def test_compression_bands_reject_most_low_quality_documents_that_pass_base_rules(
    spark, sample_dir
):
    low_quality_df = queries.read_table(spark, sample_dir, "labels").filter(
        "quality = 0"
    )
    result = (
        queries.quality_verdicts(spark, sample_dir)
        .join(low_quality_df, "doc_id")
        .filter("NOT base_failed")
    )
    assert collect_sorted(result, "count(*) > 20", "avg(int(kept)) < 0.5") == [
        (True, True)
    ]
