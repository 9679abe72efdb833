"""Tests for each pipeline stage and for every query on empty input. All text, including the toxic term, is synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from stationflow.llm import queries
from stationflow.sources.scratch import materialize
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    make_edge_case_rows,
    generate_text,
    write_corpus,
)
from tests.llm.test_packing import assert_round_trip

PASSAGE = generate_text("passage", 80, "cc")
TOXIC_DOC_IDS = range(200, 220)
EXPECTED_SCHEMAS = {
    queries.document_languages: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    queries.repeated_passages: "doc_id:bigint,n_removed_words:bigint",
    queries.shuffled_shards: "doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int,slot:bigint,"
    "grown_shard:int",
    queries.source_mix: "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint",
    queries.near_duplicates: "doc_id:bigint,fingerprint:string,component_id:bigint",
    queries.toxicity_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    queries.quality_verdicts: "doc_id:bigint,n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,"
    "n_repeat_words:bigint,base_failed:boolean,kept:boolean",
    queries.packed_sequences: "doc_id:bigint,start:bigint,length:bigint,ids_crc32:bigint,doc_tokens:bigint,"
    "sequence_id:bigint,offset:bigint",
    queries.likelihood_scores: "doc_id:bigint,held_out:boolean,n_tokens:bigint,n_known:bigint,train_tokens:bigint,"
    "base_score:double,score:double",
    corpus_pipeline.run: "doc_id:bigint,start:bigint,length:bigint",
}


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory) -> dict[str, list]:
    """Return each stage's output rows for a corpus of edge cases, toxic and clean texts, and a duplicated passage."""
    toxic_rows = [
        (
            n,
            " zorgle ".join(generate_text((n, part), 20) for part in range(5)),
            "aa",
            "s0",
        )
        for n in TOXIC_DOC_IDS
    ]
    clean_rows = [(n, generate_text(n, 100), "aa", "s1") for n in range(100, 160)]
    passage_rows = [
        (n, f"{generate_text(n, 200)} {PASSAGE} {generate_text(-n, 200)}", "aa", "s2")
        for n in (300, 301)
    ]
    labels = [(n, int(n in TOXIC_DOC_IDS)) for n, *_ in [*toxic_rows, *clean_rows]]
    data_dir = write_corpus(
        tmp_path_factory.mktemp("pipeline"),
        [*make_edge_case_rows(), *toxic_rows, *clean_rows, *passage_rows],
        labels,
    )
    docs = queries.read_documents(spark, data_dir)
    results = {"input": docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, data_dir))
        results[name] = docs.collect()
    return results


def _count_dropped_ids(before: list, after: list) -> Counter:
    return Counter(row.doc_id for row in before) - Counter(row.doc_id for row in after)


def test_stages_preserve_input_columns_despite_name_collisions(stages):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert all(
            row.__fields__ == stages["input"][0].__fields__ for row in stages[name]
        )
        assert {row[5:] for row in stages[name]} == {tuple(CLASHING_COLUMNS)}
        assert all(
            row.n_chars == (None if row.text is None else len(row.text))
            for row in stages[name]
        )


def test_toxicity_stage_drops_only_toxic_documents(stages):
    assert _count_dropped_ids(stages["input"], stages["toxicity"]) == Counter(
        TOXIC_DOC_IDS
    )


def test_near_dedup_drops_duplicates_and_keeps_one_empty_text(stages):
    assert _count_dropped_ids(
        stages["toxicity"], stages["simhash_near_dedup"]
    ) == Counter([3, 30, 32, 33, None])


def test_substring_dedup_keeps_only_the_first_occurrence_of_a_passage(stages):
    assert [
        row.doc_id
        for row in stages["substring_dedup"]
        if PASSAGE[150:250] in (row.text or "")
    ] == [300]
    assert {
        row.doc_id
        for row in set(stages["simhash_near_dedup"]) - set(stages["substring_dedup"])
    } == {39, 301}


def test_mixing_upsamples_rows_and_every_copy_is_packed(stages):
    copies = Counter(stages["source_mixing"])
    assert set(copies) <= set(stages["substring_dedup"]) and max(copies.values()) == 2
    assert_round_trip(stages["packing"], stages["source_mixing"])


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS, ids=lambda query: query.__name__)
def test_empty_input_returns_no_rows_with_expected_schema(spark, empty_dir, query):
    result = query(spark, empty_dir)
    assert (
        result.schema.simpleString().startswith(f"struct<{EXPECTED_SCHEMAS[query]}")
        and result.collect() == []
    )
