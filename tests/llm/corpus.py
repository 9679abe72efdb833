"""Helpers for building small test corpora. All text is synthetic: random syllables and deliberate edge cases."""

import random
import re
import zlib
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.building import make_df

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
SYLLABLES = {
    "aa": "ka ti mo ru ne sa ki to ma ri no su".split(),
    "bb": "sch ein ung ach keit ver über ß tz pf ei lich".split(),
    "cc": "да ни ко ля ре ст ов ый же пу ми ха".split(),
}
# Column names that the operators use internally, added to inputs to test for name collisions.
CLASHING_COLUMNS = """document rank text_hash key size lot rate copies target weight count source_size fingerprint component
    first number block offset row word score held_out removed repeats cut toxic tier start length ids""".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def is_held_out(doc_id: int | None, n_folds: int) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % n_folds == 2


def generate_text(
    seed: object, n_words: int, lang: str = "aa", line_words: int = 0
) -> str:
    """Generate random words with occasional full stops, ``line_words`` per line (0 for a single line)."""
    rng = random.Random(str(seed))
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    words = [word + "." * (rng.random() < 0.1) for word in words]
    step = line_words or n_words
    return "\n".join(" ".join(words[i : i + step]) for i in range(0, n_words, step))


def make_edge_case_rows() -> list[tuple]:
    """Return ``(doc_id, text, lang, source)`` rows covering nulls, empty and long texts, and duplicate IDs and rows."""
    base_rows = [
        (n, generate_text(n, 40 + 9 * n, lang, 25), lang, f"s{n % 4}")
        for n, lang in enumerate(["aa", "bb"] * 12)
    ]
    return [
        *base_rows,
        base_rows[3],
        (5, generate_text("same id", 70), "aa", "s1"),
        (30, base_rows[8][1], "aa", "s2"),
        (31, None, "aa", "s0"),
        (32, "", "bb", "hollow"),
        (33, " \t\r\n\x0b\x0c ", None, None),
        (34, "12 345 #$% ...", "aa", "s0"),
        (
            35,
            "Ärger İst ΟΔΟΣ 😀 é ́x 漢字。▁ a\x00b\x1cc <|endoftext|> It's",
            None,
            "Ünïcode",
        ),
        (36, "one", "aa", None),
        (37, generate_text("long", 30_000, "bb", 400), "bb", "s3"),
        (38, "xy" * 3_000, "aa", "s3"),
        (39, "go on\n" * 200, "aa", "s3"),
        (-7, generate_text("negative", 64), "aa", ""),
        (2**62, generate_text("large", 64), "aa", "s1"),
        (None, generate_text("no id", 55), "aa", "s2"),
        (None, None, None, None),
    ]


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    return make_df(spark, DOCUMENTS_SCHEMA, enumerate(texts))


def write_corpus(
    output_dir: Path, rows: Sequence[tuple], labels: Sequence[tuple] = ()
) -> str:
    """Write ``(doc_id, text, lang, source)`` rows, with all ``CLASHING_COLUMNS`` added, and their labels to Parquet."""
    types = {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
    columns = {
        name: pa.array([row[i] for row in rows], dtype)
        for i, (name, dtype) in enumerate(types.items())
    }
    columns["n_chars"] = pa.array(
        [None if row[1] is None else len(row[1]) for row in rows], pa.int64()
    )
    columns |= {
        name: pa.array([name] * len(rows), pa.string()) for name in CLASHING_COLUMNS
    }
    pq.write_table(pa.table(columns), output_dir / "documents.parquet")
    label_columns = [
        pa.array([row[i] for row in labels], dtype)
        for i, dtype in enumerate([pa.int64(), pa.int32()])
    ]
    pq.write_table(
        pa.table(label_columns, ["doc_id", "toxic"]), output_dir / "labels.parquet"
    )
    return str(output_dir)


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, in the same order as :func:`tests.building.collect_sorted`."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
