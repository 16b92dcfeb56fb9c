"""Helpers for building small test corpora. All languages and texts are synthetic."""

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

SYLLABLES = {
    "aa": "th er an in ou st ing ed wh ly ble nd".split(),
    "bb": "ción os ñ ra que ez ll ado ja ue mi í".split(),
    "cc": "sch ung ü pf keit ge tz ä ein ver ß ie".split(),
    "dd": "ko ta mu xi wy zo ka ju vy qo fu by".split(),
}

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = (
    "count score kept digest size rank row shard slot position row_number cluster n_tokens piece "
    "component_id keep_id rejected words label host path bad site item_id weight _salt docs ids"
).split()

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: object, n_words: int, lang: str = "aa") -> str:
    """Generate deterministic text in one language. About a third of the words are very common."""
    rng = random.Random(f"{seed}")
    syllables = SYLLABLES[lang]
    syllable_counts = rng.choices([1, 3, 4], k=n_words)
    return " ".join(
        "".join(rng.choices(syllables, k=count)) for count in syllable_counts
    )


def replace_words(text: str, positions: Iterable[int], tag: object) -> str:
    """Replace the words at the given positions with tokens unique to the tag and position."""
    words = text.split()
    for position in positions:
        words[position] = f"edit{tag}x{position}"
    return " ".join(words)


def words_of(text: str | None) -> list[str]:
    """Tokenize text on ASCII whitespace, lowercasing only ASCII letters."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_TO_LOWER))


def make_document(doc_id, text, lang="aa", source="web") -> tuple:
    """Build a row matching DOCUMENTS_SCHEMA."""
    return (doc_id, text, lang, source, text and len(text) or None)


NULL_TEXT, EMPTY, BLANK, NO_LETTER, LONG, UNUSUAL, REPEATED, TWO_VERSIONS = range(
    9001, 9009
)

EDGE_CASE_DOCUMENTS = [
    make_document(NULL_TEXT, None, None, None),
    make_document(EMPTY, "", source=""),
    make_document(BLANK, " \t\r\n\x0b\x0c"),
    make_document(NO_LETTER, "12 345 ... !?"),
    make_document(LONG, generate_text("long", 160_000)),
    make_document(UNUSUAL, "İ K ÉCOLE École \x00a\x00 𝒳😀 " + "w" * 3_000, None),
    *[make_document(REPEATED, generate_text("repeated", 30))] * 3,
    make_document(TWO_VERSIONS, "an " + generate_text("older", 20)),
    make_document(TWO_VERSIONS, "th " + generate_text("newer", 20)),
    make_document(None, generate_text("nameless", 20)),
    make_document(-(2**63), generate_text("least", 20), source=None),
    make_document(2**63 - 1, generate_text("greatest", 20), source=None),
]


def get_texts_by_id(rows: Iterable[tuple]) -> dict[int, str]:
    """Map each non-null id to its lexicographically greatest text, treating null text as empty."""
    pairs = sorted(
        (doc_id, text or "") for doc_id, text, *_ in rows if doc_id is not None
    )
    return dict(pairs)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("other") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition documents DataFrame with extra columns that operators must ignore."""
    return with_conflicting_columns(
        create_df(spark, rows, DOCUMENTS_SCHEMA).repartition(3)
    )


def collect_by_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by the first column, asserting that the keys are unique."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}
