"""Small test corpora and shared helpers. All text is synthetic."""

import os
import random

import pyarrow as pa
import tokenizers
from pyspark.sql import DataFrame, SparkSession

# Names that collide with columns the operators use internally.
CONFLICTING_COLUMN_NAMES = [
    *"at block component digest found id kept row score seed shard size toxic words".split(),
    *"n_tokens spans license lines whole own item_id a.b".split(),
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "?!",
    "one",
    "  Two   spaces\tand\r\nbreaks \n here ",
    "It's <s> and <|endoftext|>, isn't it?!",
    "naïve ▁café▁ ▁ é ́x ΟΔΟΣ. İstanbul  ﬁn  end　 x",
    "漢字とかなの文。次の文です",
    "😀 emoji 👩‍🔬 and a NUL \0 too",
    "x" * 20_000,
]


def generate_text(
    seed: int, n_words: int, syllables: str = "ka lo mi ru ten sha vo pli ne dur"
) -> str:
    """Generate sentences of random words, deterministically for a given seed."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    words = (
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def replaced(text: str, *positions: int, mark: str = "zz") -> str:
    """Replace the word at each given position with ``mark`` followed by that position."""
    return " ".join(
        f"{mark}{i}" if i in positions else word for i, word in enumerate(text.split())
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows with edge-case texts, a long text, duplicate rows and ids, and a null id."""
    extra_rows = [
        (100, generate_text(1, 60_000)),
        (101, "twice"),
        (101, "twice"),
        (102, "b"),
        (102, "a"),
    ]
    return [
        *enumerate(EDGE_CASE_TEXTS),
        *extra_rows,
        (None, "no id"),
        (-(2**62), "far below"),
    ]


def documents(spark: SparkSession, rows, key: str = "doc_id") -> DataFrame:
    """Build a multi-partition DataFrame of (id, text) rows plus columns with conflicting names."""
    rows = list(rows)
    columns = {
        key: pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
    }
    extra_columns = {
        name: pa.array([name] * len(rows), pa.string())
        for name in CONFLICTING_COLUMN_NAMES
    }
    return spark.createDataFrame(pa.table(extra_columns | columns)).repartition(3)


def sort_by_id_and_text(rows) -> list[tuple]:
    """Sort rows by id (nulls first), then by text."""
    return sorted(rows, key=lambda row: (row[0] is not None, row[0], row[1] or ""))


def get_tokenizer_path(name: str) -> str:
    """Return the path of a file in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def get_reference_token_ids(name: str, texts: list[str | None]) -> list[list[int]]:
    """Encode each full text with the tokenizers library and return its token ids."""
    tokenizer = tokenizers.Tokenizer.from_file(get_tokenizer_path(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
