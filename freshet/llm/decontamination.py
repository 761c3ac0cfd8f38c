"""Detect benchmark passages in training text, allowing word substitutions, in pure Spark SQL.

A spaced seed hashes the words at the 1s of a mask and ignores those at the 0s. The masks are chosen
so that, wherever the substitutions fall in a window, at least one mask avoids them all (Kucherov,
Noé and Roytberg, 2005). Joining on seeds therefore finds every overlap, and each candidate is then
verified against its surrounding words.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshet.functions import exprs, let
from freshet.llm.batches import CLEAN_TEXT_SQL
from freshet.llm.words import split_words_sql
from freshet.operators.joins import can_broadcast, salted_lookup_join
from freshet.session import materialize


class MatchRule(NamedTuple):
    """Substitution limit and lossless seed masks for items of at least ``min_words`` words."""

    min_words: int
    substitutions: int
    masks: tuple[str, ...]


WINDOW = 13
RULES = (
    MatchRule(WINDOW, 2, ("11101111", "1101110011", "11010010111")),
    MatchRule(8, 1, ("111111", "1101111", "1111011")),
    MatchRule(5, 0, ("11111",)),
)

# A seed and its context take 300 bytes. Above this count, use a shuffle join instead.
MAX_BROADCAST_SEEDS = 100_000
# The Bloom filter uses one 64-bit word per two seeds, capped at 32 MB.
MAX_FILTER_WORDS = 1 << 22

_MARGIN = WINDOW - 1


def find_benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return one row per ``doc_id`` and benchmark ``item_id`` whose ``text`` overlaps.

    An overlap is 13 consecutive words of an item with at most two substitutions. Shorter items must
    match in full, with up to one substitution for 8 to 12 words and none for 5 to 7. Null items and
    those under 5 words are inconclusive and never match. Case and punctuation are ignored.

    The overlaps span the document's zero-based word positions ``first_word`` to ``end_word``
    (exclusive), and ``n_substitutions`` is that of the closest match. Rows with the same id,
    including null, are grouped together.
    """
    items = _hash_words(benchmark, "item_id")
    seeds = materialize(
        reduce(DataFrame.union, (_build_item_seeds(items, rule) for rule in RULES))
    )
    seed_counts = dict(seeds.groupBy("allowed").count().collect())
    rules = [rule for rule in RULES if rule.substitutions in seed_counts] or RULES[-1:]

    probes = _build_seeds(
        _hash_words(docs, "doc_id"), [mask for rule in rules for mask in rule.masks]
    )
    if sum(seed_counts.values()) <= MAX_BROADCAST_SEEDS:
        hits = probes.join(F.broadcast(seeds), "seed")
    else:
        # Salt the join to handle skew: a benchmark phrase may occur in a large share of documents.
        candidates = materialize(
            _apply_bloom_filter(probes, seeds, sum(seed_counts.values()))
        )
        hits = salted_lookup_join(candidates, seeds, "seed", "doc_id, at").filter(
            "width IS NOT NULL"
        )
    windows = hits.selectExpr(
        "doc_id", "item_id", "width", f"inline({_matching_windows_sql()})"
    )
    return windows.groupBy("doc_id", "item_id").agg(
        *exprs(
            "min(first_word) AS first_word",
            "max(first_word + width) AS end_word",
            "min(n_substitutions) AS n_substitutions",
        )
    )


def flag_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return a ``contaminated`` flag and the matched item count (``n_items``) per ``doc_id``."""
    overlaps = find_benchmark_overlaps(docs, benchmark).selectExpr(
        "doc_id", "1 AS n_items"
    )
    grouped = overlaps.union(docs.selectExpr("doc_id", "0")).groupBy("doc_id")
    return grouped.agg(
        *exprs("sum(n_items) > 0 AS contaminated", "sum(n_items) AS n_items")
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop rows whose ``doc_id`` has a benchmark overlap, preserving all columns."""
    contaminated = materialize(
        find_benchmark_overlaps(docs, benchmark).selectExpr("doc_id AS id").distinct()
    )
    if can_broadcast(contaminated.count()):
        contaminated = F.broadcast(contaminated)
    return docs.join(
        contaminated, docs["doc_id"].eqNullSafe(contaminated["id"]), "left_anti"
    )


def _hash_words(df: DataFrame, key: str) -> DataFrame:
    """Hash each word, padding both ends with nulls so every word has a full context window."""
    padding = f"array_repeat(bigint(NULL), {_MARGIN})"
    hashes = f"transform({split_words_sql(CLEAN_TEXT_SQL)}, word -> xxhash64(word))"
    return df.selectExpr(key, f"concat({padding}, {hashes}, {padding}) AS words")


def _build_seeds(df: DataFrame, masks: list[str]) -> DataFrame:
    """Build a ``seed`` per mask and word position (``at``), with the surrounding ``context``."""
    seeds = []
    for mask in masks:
        word_exprs = [
            f"words[at + {_MARGIN + n}]" for n, bit in enumerate(mask) if bit == "1"
        ]
        seeds.append(f"xxhash64({int(mask, 2)}, {', '.join(word_exprs)})")
    last_position = f"greatest(size(words) - {2 * _MARGIN + min(map(len, masks))}, 0)"
    return (
        df.selectExpr("*", f"explode(sequence(0, {last_position})) AS at")
        .selectExpr("*", f"explode(array({', '.join(seeds)})) AS seed")
        .selectExpr(
            "* EXCEPT (words)", f"slice(words, at + 1, {2 * _MARGIN + 1}) AS context"
        )
    )


def _build_item_seeds(items: DataFrame, rule: MatchRule) -> DataFrame:
    """Build seeds for the items for which ``rule`` is the first whose ``min_words`` they meet."""
    n_words = f"size(words) - {2 * _MARGIN}"
    for earlier_rule in RULES[: RULES.index(rule)]:
        items = items.filter(f"{n_words} < {earlier_rule.min_words}")
    items = items.filter(f"{n_words} >= {rule.min_words}").selectExpr(
        "*", f"least({n_words}, {WINDOW}) AS width", f"{rule.substitutions} AS allowed"
    )
    seeds = _build_seeds(items, list(rule.masks)).withColumnRenamed(
        "context", "item_context"
    )
    return seeds.drop("at").distinct()


def _apply_bloom_filter(probes: DataFrame, seeds: DataFrame, n_seeds: int) -> DataFrame:
    """Prefilter probes with a Bloom filter of the seeds. A few false positives may remain."""
    slot = (
        f"pmod(seed & 4294967295L, {min(n_seeds // 2 + 1, MAX_FILTER_WORDS)}) AS slot"
    )
    bits = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {n}) & 63))" for n in range(32, 62, 6)
    )
    bloom = seeds.groupBy(F.expr(slot)).agg(*exprs(f"bit_or({bits}) AS set_bits"))
    joined = probes.selectExpr("*", slot).join(F.broadcast(bloom), "slot")
    return joined.filter(f"({bits}) & ~set_bits = 0").select(*probes.columns)


def _matching_windows_sql() -> str:
    """Return SQL for the windows around a hit that fit both texts and the substitution limit."""
    # One character per aligned word: = for a match, x for a mismatch, a space outside either text.
    alignment = "zip_with(context, item_context, (a, b) -> nvl2(a = b, if(a = b, '=', 'x'), ' '))"
    window = "substr(marks, n + 1, width)"
    n_substitutions = f"length(replace({window}, '=', ''))"
    match_offsets = f"""filter(
        sequence({WINDOW} - width, {_MARGIN}),
        n -> NOT contains({window}, ' ') AND {n_substitutions} <= allowed)"""
    matches = f"""transform({match_offsets},
        n -> struct(at + n - {_MARGIN} AS first_word, {n_substitutions} AS n_substitutions))"""
    return let("marks", f"array_join({alignment}, '')", matches)
