"""Pipeline from raw documents to packed training sequences, built on the operators in :mod:`stationflow.llm`.

Every stage takes a Spark session, the previous stage's output and the directory of input tables. All stages except the
last preserve the input columns, regardless of their names. Empty input produces empty output at every stage.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from stationflow.llm import mixing, packing, queries, repeats, simhash, toxicity
from stationflow.session import build_session
from stationflow.sources.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``.

    Null text is scored as empty, and duplicate rows get the same score. If no input document is labelled toxic, all
    documents are kept.
    """
    return toxicity.drop_toxic(
        docs, queries.train_toxicity_model(docs, sf_dir), queries.TOXICITY_THRESHOLD
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster. Null and empty texts form one cluster."""
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_DIFFERING_BITS
    )


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines and spans, dropping documents left with no words. Null and empty texts pass through."""
    return repeats.remove_duplicate_spans(repeats.find_duplicate_spans(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to twice, preserving its id. Null counts as a source, and texts with no words are excluded."""
    return mixing.apply_mix_plan(queries.build_mix_plan(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row and return the sequence segments with their token ids. Null text yields only the EOS token."""
    return queries.build_packed_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeats),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing intermediate Parquet to the checkpoint directory."""
    docs = queries.read_documents(spark, sf_dir)
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)


def main() -> None:
    parser = ArgumentParser(
        description="Turn a folder's documents into padded training sequences."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    options = parser.parse_args()
    packing.assemble_sequences(run(build_session(), options.tables)).write.parquet(
        options.output
    )


if __name__ == "__main__":
    main()
