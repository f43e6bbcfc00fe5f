"""Small test corpora and helpers to build them. All text is synthetic."""

import random
import re
import string

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import create_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
TABLE_SCHEMAS = {
    "documents": DOCUMENT_SCHEMA,
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
}

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "size",
    "count",
    "kept",
    "score",
    "lines",
    "dropped",
    "spans",
    "draw",
    "data",
    "host",
    "verdict",
    "n_words",
    "component_id",
    "step",
    "tiles",
    "target",
    "a.b",
)

_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: int, n_words: int) -> str:
    """Generate random text that shares no word 5-gram with text from other seeds."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdklmnrst" for vowel in "aeiou"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words in the text."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame from the texts, with IDs starting at 0."""
    rows = [
        (index, text, "en", "web", len(text or "")) for index, text in enumerate(texts)
    ]
    return create_df(spark, DOCUMENT_SCHEMA, rows)


def lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_MAP)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def read_texts(corpus_dir: str, table_name: str = "documents") -> list[tuple]:
    """Read (ID, text) pairs from a corpus table."""
    table = pq.read_table(f"{corpus_dir}/{table_name}.parquet")
    return list(zip(table[0].to_pylist(), table["text"].to_pylist()))


def collect_by_id(df: DataFrame) -> dict:
    return {row[0]: row for row in df.collect()}


_EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "ONE",
    "Émile",
    "émile",
    "two words",
    "two\u00a0words\x85\x1c",
    "nul\x00 in\x00\x00 words 😀 #*$%&|<>",
    "12345 67890",
    "a " * 3000,
    "b" * 5000,
    "line\nline\n line\n\n\nline\r\n \n \n",
    "CC BY cc-by, Cc_bY. ALL RIGHTS\nRESERVED! General Public Licensed, general public license",
    generate_text(1, 60_000),
    generate_text(1, 200) + " " + generate_text(2, 200) + " " + generate_text(1, 100),
    *[generate_text(3, 150)] * 15,
    *(
        replace_random_words(generate_text(4, 200), seed, seed % 9)
        for seed in range(20)
    ),
    *(
        f"{generate_text(seed, 60)}\n{' ' * (seed % 3)}Menu É\t\n\nmenu é"
        for seed in range(10, 20)
    ),
    *(f"in nine\n{generate_text(seed, 60)}\nin nine\nMENU É" for seed in range(20, 29)),
]
_SOURCES = ["hot", "hot", "hot", None, "", "Zeta", "é", "😀", "\uffff"]
_URLS = [
    None,
    "",
    "example.com/en/",
    "://",
    "https://example.com",
    "https://EXAMPLE.Com/en/a?x=://net/es/",
    "https://example.com/EN/",
    "https://www.example.com/en/",
    "https://a.www.example.com/en/#x",
    "https://badexample.com/en/",
    "https://example.com:8080/en/",
    "https://x.net?/es/",
    "ftp://net/fr/\n",
    "http://É.net/es/",
    "http://internet/es/",
    "http://" + "a." * 5000 + "net/es/" + "b" * 5000,
]

EDGE_CASE_TABLES = {
    "documents": [
        (
            1000 - 7 * index,
            text,
            ["en", "de", None][index % 3],
            _SOURCES[index % 9],
            None,
        )
        for index, text in enumerate(_EDGE_CASE_TEXTS)
    ],
    "pages": [
        (index, url, [None, "", "<p>"][index % 3])
        for index, url in enumerate(_URLS * 2)
    ],
    "benchmark": [
        (0, None),
        (1, ""),
        (None, generate_text(3, 30)),
        (2, generate_text(10, 30)),
        (2, generate_text(10, 30)),
    ],
}
