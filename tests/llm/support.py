"""Synthetic documents and helpers for testing the corpus operators."""

import random
import re

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, lit

from tests.support import create_df

# Names that the operators use for their intermediate and output columns.
CLASHING_NAMES = """
    row doc lines kept cleaned content run slice blob witness versions place findings draw rate
    n_copies copy shuffle_key size start score label fingerprint component first mask block tokens
    words token_ids line_id payload record_id refers_to class_id n_lines_removed keep_id
    target_share encoded n_tokens round_trips
""".split()

# Synthetic edge cases: null, blank, one word, irregular spacing, case, Unicode and control codes.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "word",
    "Two WORDS",
    "  spaced   out \n\n lines\r\nwith\ttabs  ",
    "ÉCOLE İstanbul ΣΊΣΥΦΟΣ straße no break",
    "漢字かな交じり文 😀😀 𝒳 é",
    "nul\x00byte <s> </s> \x1f",
]


def generate_text(seed: int, n_words: int, vocabulary: int = 3000) -> str:
    """Generate text from synthetic words with skewed frequencies, mixed with English stop words."""
    rng = random.Random(seed)
    syllables = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "and", "is", "a"])
        word_id = int(vocabulary ** rng.random())
        return "".join(syllables[word_id // 15**position % 15] for position in range(3))

    return " ".join(generate_word() for _ in range(n_words))


def make_edge_case_rows() -> list[tuple]:
    """Return (doc_id, text) rows with nulls, a very long text, duplicate ids and duplicate rows."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_text(900, 30_000)], 900))
    duplicate = (950, generate_text(950, 40))
    return [
        *rows,
        duplicate,
        duplicate,
        (950, generate_text(951, 40)),
        (None, generate_text(952, 40)),
        (None, None),
    ]


def documents(spark, rows: list[tuple], partitions: int = 3) -> DataFrame:
    """Build a DataFrame from (doc_id, text) rows, adding columns that expose name collisions."""
    extra_columns = {name: lit("extra") for name in CLASHING_NAMES}
    extra_columns["odd.name"] = create_map(lit(1), lit(2))
    docs = create_df(spark, rows, "doc_id bigint, text string")
    return docs.repartition(partitions).withColumns(extra_columns)


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(*(table[name].to_pylist() for name in columns)))


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_lowercase(text: str | None) -> list[str]:
    return words((text or "").encode().lower().decode())


def uses_python_workers(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|Pandas|InArrow", plan))
