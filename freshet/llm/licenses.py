"""License detection in pure Spark SQL, using the Dice coefficient over sets of word bigrams.

A license is usually a small part of a document, so matching is done on passages: each line, each
paragraph, the full text, and each span that starts with a template's first words and has the same
word count as that template. Only matches are shuffled.
"""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from freshet.functions import exprs, let
from freshet.llm.batches import CLEAN_TEXT_SQL
from freshet.llm.license_templates import TEMPLATES, Template
from freshet.llm.words import LETTERS_AND_DIGITS

_OPENING_WORDS = 3
# Floating-point tolerance, so that a size or coefficient exactly at its bound is not dropped.
_EPSILON = 1e-9


def find_license_matches(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, threshold: float = 0.8
) -> DataFrame:
    """Return ``doc_id``, ``license`` and the best ``dice`` for matches at or above ``threshold``.

    Matching ignores case, punctuation and line wrapping. Only the best-matching license in each
    family is returned, including ties. Texts with fewer than two words never match. Rows with the
    same id, including null, are treated as one document. The templates are broadcast.
    """
    if not templates or not 0 < threshold <= 1:
        raise ValueError(
            "a scan needs templates, and a threshold above 0 and at most 1"
        )
    templates_df = _known(docs.sparkSession, templates)
    template_rows = templates_df.collect()
    # Two sets can reach the threshold only if their intersection is at least this fraction of each.
    min_overlap = f"{threshold / (2 - threshold) - _EPSILON}D"

    vocabulary = ", ".join(
        sorted({f"'{bigram}'" for row in template_rows for bigram in row.wanted})
    )
    has_min_overlap = f"size(filter(own, bigram -> bigram IN ({vocabulary}))) >= {min_overlap} * size(own)"
    # Filter within the row to avoid computing bigrams twice for non-candidate passages.
    candidate_passages = f"""filter({_passages_sql(template_rows)},
        passage -> contains(passage, ' ') AND {let("own", _bigrams_sql("passage"), has_min_overlap)})"""
    passages = docs.selectExpr(
        "doc_id",
        f"explode(transform({candidate_passages}, passage -> {_bigrams_sql('passage')})) AS found",
    )
    size_range = f"sequence(int(ceil({min_overlap} * size(wanted))), int(size(wanted) / {min_overlap}))"
    templates_by_size = templates_df.selectExpr(
        "template", f"explode({size_range}) AS size"
    )
    dice = "2 * size(array_intersect(found, wanted)) / (size(found) + size(wanted))"
    return (
        passages.withColumn("size", F.size("found"))
        .join(F.broadcast(templates_by_size), "size")
        .join(F.broadcast(templates_df), "template")
        .selectExpr("doc_id", "family", "license", f"{dice} AS dice")
        .filter(F.col("dice") >= threshold - _EPSILON)
        .groupBy("doc_id", "family", "license")
        .agg(*exprs("max(dice) AS dice"))
        .selectExpr("*", "max(dice) OVER (PARTITION BY doc_id, family) AS closest")
        .filter("dice = closest")
        .select("doc_id", "license", "dice")
    )


def document_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, threshold: float = 0.8
) -> DataFrame:
    """Return the best ``license``, its ``dice`` score and all matched ``licenses`` per ``doc_id``.

    Ties are broken alphabetically by license id, and ``licenses`` is a sorted, comma-separated
    list. All three columns are null for documents with no match.
    """
    matches = find_license_matches(docs, templates, threshold)
    return (
        matches.unionByName(docs.select("doc_id"), allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            *exprs(
                "min_by(license, (-dice, license)) FILTER (WHERE dice IS NOT NULL) AS license",
                "max(dice) AS dice",
                "listagg(license, ',') WITHIN GROUP (ORDER BY license) AS licenses",
            )
        )
    )


def _known(spark: SparkSession, templates: Sequence[Template]) -> DataFrame:
    """Return each ``template`` index with its normalized ``words`` and bigrams (``wanted``)."""
    template_array = F.from_json(
        F.lit(json.dumps(list(templates))), "ARRAY<ARRAY<STRING>>"
    )
    words = f"trim(regexp_replace(lower(fields[2]), r'[^{LETTERS_AND_DIGITS}]+', ' '))"
    return (
        spark.range(1, numPartitions=1)
        .select(F.posexplode(template_array).alias("template", "fields"))
        .selectExpr(
            "template",
            "fields[0] AS license",
            "fields[1] AS family",
            f"{words} AS words",
        )
        .selectExpr("*", f"{_bigrams_sql('words')} AS wanted")
    )


def _bigrams_sql(words: str) -> str:
    """Build SQL for the distinct word bigrams of a single-space-delimited string."""
    bigrams = (
        "transform(slice(each, 2, size(each)), (word, n) -> concat(each[n], ' ', word))"
    )
    return let("each", f"split({words}, ' ')", f"array_distinct({bigrams})")


def _passages_sql(templates: list[Row]) -> str:
    """Build SQL for the distinct passages of ``text``, each as single-space-delimited words."""
    lengths_by_prefix = {}
    for template in templates:
        words = template.words.split(" ")
        lengths_by_prefix.setdefault(" ".join(words[:_OPENING_WORDS]), set()).add(
            len(words)
        )
    spans = []
    for prefix, lengths in lengths_by_prefix.items():
        prefix_matches = f"regexp_extract_all(whole, ' (?=({prefix}(?: .{{0,{32 * max(lengths)}}})))')"
        truncated = ", ".join(
            f"trim(substring_index(rest, ' ', {length}))" for length in sorted(lengths)
        )
        prefix_spans = (
            f"flatten(transform({prefix_matches}, rest -> array({truncated})))"
        )
        spans.append(f"if(contains(whole, '{prefix}'), {prefix_spans}, array())")

    normalized = (
        f"regexp_replace(lower({CLEAN_TEXT_SQL}), r'[^{LETTERS_AND_DIGITS}\\n]+', ' ')"
    )
    lines = f"transform(split({normalized}, '\\n'), line -> trim(line))"
    # Blank lines leave a run of spaces when the lines are joined.
    paragraphs = """if(array_contains(lines, ''),
        transform(split(array_join(lines, ' '), '  +'), paragraph -> trim(paragraph)), array())"""
    full_text = "concat(' ', array_join(array_remove(lines, ''), ' '), ' ')"
    passages = f"concat(lines, {paragraphs}, array(trim(whole)), {', '.join(spans)})"
    return let("lines", lines, let("whole", full_text, f"array_distinct({passages})"))
