"""Queries that run the operators with production settings, given a Spark session and a data directory.

The directory holds ``documents.parquet`` (``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``) and
``labels.parquet`` (``doc_id``, ``toxic``). Models are trained on the rows outside a held-out fold and applied to all rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.llm import (
    language,
    mixing,
    packing,
    quality,
    repeats,
    scoring,
    sharding,
    simhash,
    toxicity,
)
from stationflow.llm.columns import doc_id, is_held_out
from stationflow.llm.encoding import TokenEncoder, get_tokenizer_path
from stationflow.llm.lattice import PieceModel
from stationflow.toolkit.parallel import repartition_small_scan
from stationflow.toolkit.ranking import with_row_number

CLASSIFIER_FOLDS, SCORING_FOLDS = 4, 7
TOXICITY_THRESHOLD = 0.3
SHINGLE_WORDS, MAX_DIFFERING_BITS = 4, 4
N_SHARDS = 16
SOURCE_WEIGHTS = (5, 2, 1)
MIX_RATIO = 1.5
MAX_COPIES = 2
PACKING_TOKENIZER = "word_bpe_49k.json"
END_ID = 2
SEQUENCE_TOKENS = 4096
SCORING_VOCABULARY = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents with enough partitions to keep every core busy."""
    return repartition_small_scan(
        read_table(spark, data_dir, "documents"), "doc_id", "text"
    )


def train_toxicity_model(docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity model on the labels in ``data_dir``, excluding the held-out fold."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return toxicity.fit_toxicity_model(
        docs, labels.filter(~is_held_out(CLASSIFIER_FOLDS))
    )


def build_mix_plan(docs: DataFrame) -> DataFrame:
    """Build the mix plan, assigning weights round-robin to the sources in code point order, nulls last."""
    sources = with_row_number(
        docs.select("source", mixing.source_sort_key()).distinct(), "place", [], ["key"]
    )
    weight = F.lit(list(SOURCE_WEIGHTS))[
        ((F.col("place") - 1) % len(SOURCE_WEIGHTS)).cast("int")
    ]
    return mixing.plan_mix(
        docs, sources.select("source", weight.alias("weight")), MIX_RATIO, MAX_COPIES
    )


def build_packed_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents into training sequences and return each piece with its token ids and their CRC-32."""
    encoder = TokenEncoder(
        docs.sparkSession, get_tokenizer_path(PACKING_TOKENIZER), END_ID, by_word=True
    )
    pieces = packing.pack_documents(docs, encoder, SEQUENCE_TOKENS)
    return pieces.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "padding",
        "ids",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language, and whether the prediction is rejected for low similarity."""
    docs = read_documents(spark, data_dir)
    held_out = is_held_out(CLASSIFIER_FOLDS)
    predictions = language.identify_languages(
        docs, language.fit_language_model(docs.filter(~held_out))
    )
    prediction_columns = F.col("nearest").alias("lang_pred"), F.col("similarity").alias(
        "score"
    )
    return predictions.select("doc_id", held_out, *prediction_columns, "rejected")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without the lines and passages seen earlier in the corpus, and the removed spans."""
    deduplicated = repeats.find_duplicate_spans(read_documents(spark, data_dir))
    return deduplicated.select("document.doc_id", "n_removed_words", "removed", "text")


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, with its size in bytes plus one and the CRC-32 of its text."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return sharding.shuffle_into_shards(
        read_table(spark, data_dir, "documents"), N_SHARDS
    ).select(
        doc_id(),
        (F.octet_length(text_bytes).cast("bigint") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, counting copies, with its source's size and target."""
    plan = build_mix_plan(read_documents(spark, data_dir))
    return plan.selectExpr(
        "document.doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_documents(spark, data_dir), SHINGLE_WORDS, MAX_DIFFERING_BITS
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and predicted label."""
    docs = read_documents(spark, data_dir)
    scores = toxicity.score_toxicity(docs, train_toxicity_model(docs, data_dir))
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", is_held_out(CLASSIFIER_FOLDS), "score", predicted)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and compression ratio, whether it is kept, and any rejection reason."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    results = quality.check_quality(read_documents(spark, data_dir))
    return results.select(
        "doc_id", *count_columns, "base_failed", "kept", "reason", "ratio"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return build_packed_pieces(read_documents(spark, data_dir)).drop("ids")


def likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the subword lattice and under the word unigram baseline."""
    docs = read_documents(spark, data_dir)
    held_out = is_held_out(SCORING_FOLDS)
    model = scoring.fit_corpus_model(
        docs.filter(~held_out),
        PieceModel.from_file(get_tokenizer_path(SCORING_VOCABULARY)),
    )
    scores = scoring.score_documents(docs, model)
    return scores.select("doc_id", held_out, *scores.columns[1:])
