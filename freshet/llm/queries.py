"""Table-level queries over the corpus operators. Each takes a session and a folder of tables.

Tokenizer files are read from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.
Some queries have a brute-force DuckDB equivalent that serves as a reference in tests.
"""

import os

from pyspark.sql import DataFrame, SparkSession

from freshet.llm import (
    decontamination,
    embedding_duplicates,
    language,
    licenses,
    near_duplicates,
    packing,
    secret_scan,
    token_counts,
    token_files,
    toxicity,
)
from freshet.llm.words import LETTERS_AND_DIGITS, UNSPACED_SCRIPTS
from freshet.session import new_scratch_path

CONTEXT_TOKENS = 4096

_COUNTING_TOKENIZER = "piece_bpe_32k.model"
_TRAINING_TOKENIZER = "word_bpe_49k.json"

_LANGUAGE_HOLDOUT_FILTER = "crc32(string(doc_id)) % 4 <=> 2"
_TOXICITY_HOLDOUT_FILTER = "crc32(string(doc_id)) % 5 <=> 0"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _resolve_tokenizer_path(name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _ngrams_sql(table: str, key: str, n_words: int) -> str:
    """Build DuckDB SQL for each ``word``, its position (``place``) and the n-gram it starts."""
    spaced_text = rf"regexp_replace(lower(text), '[{UNSPACED_SCRIPTS}]', ' \0 ', 'g')"
    lead_exprs = ", ".join(f"lead(word, {n}) OVER in_text" for n in range(n_words))
    return f"""
        SELECT *, concat_ws(' ', {lead_exprs}) AS gram
        FROM (SELECT {key}, len(words) AS n_words, unnest(words) AS word,
                     generate_subscripts(words, 1) AS place
              FROM (SELECT {key}, regexp_extract_all({spaced_text}, '[{LETTERS_AND_DIGITS}]+') AS words
                    FROM {table}))
        WINDOW in_text AS (PARTITION BY {key} ORDER BY place)"""


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, flagging the one to keep in each cluster."""
    return near_duplicates.cluster_near_duplicates(
        read_table(spark, folder, "documents")
    )


NEAR_DUPLICATE_CLASSES_SQL = f"""
    WITH RECURSIVE
    texts AS (SELECT coalesce(text, '') AS text, min(doc_id) AS node FROM documents GROUP BY 1),
    counts AS (
        SELECT node, gram, count(*) AS n_uses, count(*) OVER (PARTITION BY gram) AS n_texts
        FROM ({_ngrams_sql("texts", "node", 5)})
        WHERE place <= greatest(n_words - 4, 1) GROUP BY node, gram),
    weights AS (
        SELECT node, gram, weight, sum(weight) OVER (PARTITION BY node) AS total
        FROM (SELECT *, n_uses * (1 - ln(n_texts) / (SELECT 2 * ln(count(*) + 1) FROM texts))
                        AS weight
              FROM counts)),
    links AS (
        SELECT x.node AS a, y.node AS b FROM weights x JOIN weights y USING (gram) GROUP BY 1, 2
        HAVING 1.8 * sum(least(x.weight, y.weight)) >= 0.8 * max(x.total + y.total) - 1e-9),
    reached(node, other) AS (
        SELECT node, node FROM texts UNION SELECT node, b FROM reached JOIN links ON other = a)
    SELECT doc_id, min(other) AS class_id, doc_id = min(other) AS kept
    FROM documents JOIN texts ON coalesce(documents.text, '') = texts.text JOIN reached USING (node)
    GROUP BY doc_id"""


def document_token_counts(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, flagging documents that exceed the context length."""
    docs = read_table(spark, folder, "documents")
    counts = token_counts.count_tokens(
        docs, _resolve_tokenizer_path(_COUNTING_TOKENIZER, tokenizer_dir)
    )
    return counts.selectExpr("*", f"n_tokens > {CONTEXT_TOKENS} AS over_limit")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that overlap the benchmark and count the items each one matches."""
    return decontamination.flag_contaminated(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


# Every overlap contains an exact 4-gram match, regardless of where words were substituted.
BENCHMARK_CONTAMINATION_SQL = f"""
    WITH
    docs AS ({_ngrams_sql("documents", "doc_id", 4)}),
    items AS (FROM ({_ngrams_sql("benchmark", "item_id", 4)}) WHERE n_words >= 5),
    alignments AS (
        SELECT DISTINCT doc_id, item_id, docs.place - items.place AS shift
        FROM docs JOIN items USING (gram)),
    windows AS (
        SELECT docs.doc_id, item_id, items.n_words, count(*) OVER latest AS width,
               sum((docs.word <> items.word)::INT) OVER latest AS n_replaced
        FROM alignments JOIN items USING (item_id)
        JOIN docs ON docs.doc_id = alignments.doc_id AND docs.place = items.place + shift
        WINDOW latest AS (
            PARTITION BY docs.doc_id, item_id, shift ORDER BY items.place ROWS 12 PRECEDING)),
    found AS (
        SELECT doc_id, item_id FROM windows
        WHERE width = least(n_words, 13)
          AND n_replaced <= (n_words >= 8)::INT + (n_words >= 13)::INT)
    SELECT doc_id, count(item_id) > 0 AS contaminated, count(DISTINCT item_id) AS n_items
    FROM documents LEFT JOIN found USING (doc_id) GROUP BY doc_id"""


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """List secrets per document as ``kind:start:end``, with counts and a digest of base kinds."""
    base_kinds = "assign", "access", "hex"

    def format_spans_sql(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    return secret_scan.find_secrets(read_table(spark, folder, "documents")).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in base_kinds
        ),
        f"sha2({format_spans_sql(f'filter(spans, s -> s.kind IN {base_kinds})')}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
    )


def embedding_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster embeddings by similarity per label, with link counts, components and a keep flag."""
    return embedding_duplicates.cluster_embeddings(
        read_table(spark, folder, "embeddings")
    )


EMBEDDING_DUPLICATE_CLASSES_SQL = """
    WITH RECURSIVE
    vectors AS MATERIALIZED (
        SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
        WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
          AND list_bool_or([x <> 0 FOR x IN embedding])),
    links AS (
        SELECT x.vec_id AS a, y.vec_id AS b FROM vectors x JOIN vectors y USING (label)
        WHERE a <> b AND if(len(x.v) = len(y.v), list_cosine_similarity(x.v, y.v), 0) >= 0.93),
    reached(vec_id, other) AS (
        SELECT vec_id, vec_id FROM embeddings
        UNION SELECT vec_id, b FROM reached JOIN links ON other = a)
    SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id) AS n_links,
           min(other) AS component_id, vec_id = min(other) AS kept
    FROM reached GROUP BY vec_id"""


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the licences declared in each document, if any."""
    return licenses.document_licenses(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% holdout set."""
    docs = read_table(spark, folder, "documents")
    model = language.train_language_model(
        docs.filter(f"NOT ({_LANGUAGE_HOLDOUT_FILTER})")
    )
    return language.identify_languages(docs, model).selectExpr(
        "doc_id", f"{_LANGUAGE_HOLDOUT_FILTER} AS held_out", "lang_pred", "score"
    )


def fit_toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labels in ``folder``, excluding the 20% holdout set."""
    labels = read_table(spark, folder, "labels").filter(
        f"NOT ({_TOXICITY_HOLDOUT_FILTER})"
    )
    return toxicity.train_toxicity_model(read_table(spark, folder, "documents"), labels)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's toxicity probability, training without the 20% holdout set."""
    docs = read_table(spark, folder, "documents")
    return toxicity.score_toxicity(docs, fit_toxicity_model(spark, folder)).selectExpr(
        "doc_id",
        f"{_TOXICITY_HOLDOUT_FILTER} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
    )


def training_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents to the context length, returning each piece with its ``ids`` and checksum."""
    tokenizer_path = _resolve_tokenizer_path(_TRAINING_TOKENIZER, tokenizer_dir)
    return packing.pack_documents(
        docs, tokenizer_path, end_id=2, window=CONTEXT_TOKENS
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "* EXCEPT (doc_id, start, length)",
    )


def packed_sequences(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return training_pieces(read_table(spark, folder, "documents"), tokenizer_dir).drop(
        "ids"
    )


def token_file_index(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files and read back each document's offset, length and checksum."""
    output_path = new_scratch_path(spark, "tokens")
    tokenizer_path = _resolve_tokenizer_path(_TRAINING_TOKENIZER, tokenizer_dir)
    docs = read_table(spark, folder, "documents")
    token_files.write_token_files(docs, output_path, tokenizer_path, end_id=1)
    return token_files.read_token_files(spark, output_path).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )
