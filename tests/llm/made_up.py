"""Synthetic documents and embeddings for tests, including edge cases and deliberately malformed records."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.made_up import INFINITY, NAN
from tillhouse.sources.tables import create_local_dataframe

SYLLABLES = {
    "ka": ["ka", "ki", "mo", "ru", "shi", "to", "na", "e"],
    "su": ["jä", "lä", "kki", "nen", "ssa", "uo", "ta", "e"],
    "zb": ["zb", "ów", "prz", "czy", "sta", "ło", "na", "ie"],
}

# Column names used by the operators. The synthetic tables include them with dummy values to expose name collisions.
CONFLICTING_COLUMN_NAMES = """
    base_failed chunks component component_id content copies count digest failure_bits fingerprint first hashes held_out
    ids is_query kept key lang_pred length matches measured member n_tokens n_words node offset piece rank rejected row
    score serial shard size slot start ticket vector verdict word
""".split()

# Fragments most likely to expose bugs in normalization, split patterns and special-token handling.
EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\v\f\x00\x1c\x1f\x85\xa0     　​﻿",
    *[
        "  ",
        " \n ",
        "\r\n",
        "'s",
        "'ll",
        "'",
        "!!",
        "...",
        "1",
        "2024",
        "½",
        "A",
        "b",
        "The",
        "tion",
        "İ",
        "ΟΔΟΣ",
        "ß",
    ],
    *[
        "é",
        "́",
        "가",
        "日本語",
        "😀",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|endof",
        "</w>",
    ],
    *[*",-=×ÀÉÿµ\u0338", "Größe", "aaaaaaa", "s", "RE"],
    *[" "] * 8,
]


class Doc(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = None


def generate_text(seed: int, num_words: int, lang: str = "ka") -> str:
    """Generate seeded random sentences in a synthetic language."""
    rng = random.Random(seed)
    tokens = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(num_words)
    )
    return "".join(
        token + rng.choices([" ", ", ", ". ", ".\n"], [20, 1, 1, 1])[0]
        for token in tokens
    ).capitalize()


def generate_edge_case_texts(count: int, max_fragments: int) -> list[str]:
    rng = random.Random(count)
    return [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, max_fragments)))
        for _ in range(count)
    ]


def generate_edge_case_documents() -> list[Doc]:
    languages = list(SYLLABLES) * 20
    passage = generate_text(100, 900)
    long_text = generate_text(101, 30_000)
    labelled = [
        (generate_text(seed, 25 + 5 * seed, lang), lang)
        for seed, lang in enumerate(languages)
    ]
    unlabelled = [
        *[
            None,
            None,
            "",
            "",
            " \t\r\n",
            "one",
            "ONE two",
            "one TWO three",
            "12 34 -- 56",
            "</s> <unk> <s>",
        ],
        *[
            "x" * 70_000,
            "я" * 3000,
            "same " * 500,
            "a b c\n" * 40,
            "\n".join(["line one\r", "line one", "", " "] * 9),
        ],
        *[
            long_text,
            long_text + " end",
            passage,
            f"{generate_text(102, 50)} {passage}",
            f"{passage}\n{passage.upper()}",
        ],
        *[
            f"{generate_text(103, 40)}\nReleased under the MIT License.\n{generate_text(104, 40)}",
            *generate_edge_case_texts(25, 900),
        ],
    ]
    texts = [
        *labelled,
        *((text, None) for text in unlabelled),
        (None, "ka"),
        ("", "su"),
        *[labelled[7]] * 60,
    ]
    docs = [Doc(doc_id, text, lang) for doc_id, (text, lang) in enumerate(texts)]
    null_id_docs = [
        Doc(None, generate_text(105, 60), "ka"),
        Doc(None, labelled[3][0], "ka"),
        Doc(None, None),
        Doc(None, passage),
    ]
    return [
        *docs,
        *null_id_docs,
        *null_id_docs,
        *[docs[5]] * 30,
        Doc(6, generate_text(106, 70)),
        Doc(-3, passage),
        Doc(2**62, "far"),
    ]


def generate_edge_case_embeddings() -> list[tuple]:
    rng = random.Random(0)
    valid = [
        (vec_id, [rng.gauss(0, 0.3) for _ in range(6)]) for vec_id in range(1, 200)
    ]
    duplicates = [(vec_id, valid[49][1]) for vec_id in range(1000, 1101)]
    invalid = [
        (250, None),
        (300, [1.0, None]),
        (350, [NAN] * 6),
        (351, [INFINITY] * 6),
        (None, [9.0] * 6),
    ]
    edge_cases = [
        (0, [0.0] * 6),
        (-50, [-0.001] * 6),
        (400, []),
        (450, [0.5, 0.5]),
        (500, [3e5] * 7),
    ]
    return [*valid, *duplicates, *invalid, *edge_cases, valid[99], valid[10]]


def write_corpus(
    output_dir: Path, docs: Sequence[Doc], embeddings: Sequence[tuple] = ()
) -> str:
    tables = {
        "documents": (
            docs,
            {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()},
        ),
        "embeddings": (
            embeddings,
            {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())},
        ),
    }
    for name, (rows, schema) in tables.items():
        columns = {
            column: pa.array([row[i] for row in rows], schema[column])
            for i, column in enumerate(schema)
        }
        conflicting_columns = dict.fromkeys(
            CONFLICTING_COLUMN_NAMES, pa.array(["clash"] * len(rows), pa.string())
        )
        table = pa.table(columns | conflicting_columns)
        path = output_dir / f"{name}.parquet"
        path.mkdir()
        for part in range(3):
            pq.write_table(
                table.take(pa.array(range(part, len(rows), 3), pa.int64())),
                path / f"{part}.parquet",
            )
    return str(output_dir)


def load_documents(data_dir: str) -> list[Doc]:
    return [
        Doc(**row)
        for row in pq.read_table(
            f"{data_dir}/documents.parquet", columns=list(Doc._fields)
        ).to_pylist()
    ]


def documents(spark: SparkSession, docs: Iterable[Doc | str | None]) -> DataFrame:
    """Create a documents DataFrame. Plain strings and nulls get their zero-based index as ``doc_id``."""
    rows = (
        doc if isinstance(doc, Doc) else Doc(doc_id, doc)
        for doc_id, doc in enumerate(docs)
    )
    return create_local_dataframe(
        spark, rows, "doc_id bigint, text string, lang string"
    )
