"""Mine the top collocations per language using best-first branch and bound.

A phrase that occurs ``a`` times in ``n`` words scores the minimum of ``1000*a*n / (l*r)`` over its
split points, where ``l`` and ``r`` are the prefix and suffix counts. A suffix occurs wherever the
full phrase does, so ``r >= a`` and the score is at most ``1000*n / l`` for the count ``l`` of any
proper prefix. This gives an admissible *upper bound* for every extension of that prefix.

The *frontier* is initialized with the frequent words. Each round selects the phrases with the
highest bounds, then scores them and extends them by one word in a single corpus scan. A phrase is
pruned only when its bound is below the top-k score threshold for its language; phrases that could
still tie are retained. Frequent words have the lowest bounds, so the phrases that are most
expensive to count are pruned first.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame

from liftgate.distributed.checkpoints import checkpoint
from liftgate.functions.sql import with_columns, double, aggregate_by
from liftgate.llm.phrase_counts import EncodedCorpus, max_phrases_per_trie
from liftgate.llm.scratch import ScratchDirectory

# Each round selects phrases until their occurrences reach a fraction of the language's word count.
# The fraction doubles each round from FIRST_SHARE up to LAST_SHARE. MIN_OCCURRENCES is the smallest
# budget that justifies a corpus scan. All three affect only search order and cost, not results.
FIRST_SHARE, LAST_SHARE = 1 / 16, 1 / 2
MIN_OCCURRENCES = 1_000_000

_NODE_COLUMNS = ("lang", "n", "words", "phrase", "a", "prefix_counts", "bound")
_RESULT_COLUMNS = ("lang", "phrase", "a", "l", "r", "n", "score")


class SearchRound(NamedTuple):
    """The phrases ``expanded`` in a search round and the ``best`` phrases found so far."""

    expanded: DataFrame
    best: DataFrame


def mine_phrases(
    docs: DataFrame, top: int = 2000, min_count: int = 100, max_words: int = 5
) -> DataFrame:
    """Return the ``top`` highest-scoring phrases for each ``lang``.

    Candidates have 2 to ``max_words`` words and occur at least ``min_count`` times. Texts are
    lowercased (A-Z only) and split at ``.,;:!?`` and line breaks, which phrases never span. Words
    are delimited by spaces and tabs, and overlapping occurrences are all counted. A phrase is
    excluded if it only occurs within a single longer candidate.

    Returns ``lang``, a 1-based ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and the exact
    ``score``, rounded down. If split points tie, the first is used. Score ties are broken by
    descending frequency, then by UTF-8 byte order.

    Null languages are treated as ``und`` and null texts as empty. Texts are never truncated, rows
    are not deduplicated, and other columns are ignored. Empty input and languages without
    candidates produce no rows.
    """
    if top < 1 or min_count < 1 or max_words < 2:
        raise ValueError(
            "top and min_count must be at least 1, and max_words at least 2"
        )
    with ScratchDirectory(docs.sparkSession) as scratch:
        *_, final_round = search_rounds(docs, top, min_count, max_words, scratch)
        numeric_exprs = [
            f"bigint({name}) AS {name}" for name in ("rank", *_RESULT_COLUMNS[2:])
        ]
        phrase_expr = "string(phrase) AS phrase"
        return checkpoint(
            final_round.best.selectExpr(
                "lang", numeric_exprs[0], phrase_expr, *numeric_exprs[1:]
            )
        )


def search_rounds(
    docs: DataFrame, top: int, min_count: int, max_words: int, scratch: ScratchDirectory
) -> Iterator[SearchRound]:
    """Yield the search state initially and after each round. The last holds the final result."""
    texts = docs.selectExpr("text", "coalesce(string(lang), 'und') AS lang")
    corpus = EncodedCorpus.of(texts, min_count, scratch)
    frontier = with_columns(
        corpus.vocabulary,
        words="array(word)",
        phrase="spelling",
        a="count",
        prefix_counts="CAST(array() AS array<long>)",
        bound=_split_score("1", "count", "1"),
    ).select(*_NODE_COLUMNS)
    empty_df = frontier.filter("false")
    best = with_columns(empty_df, l="a", r="a", score="bound", rank="1").select(
        *_RESULT_COLUMNS, "rank"
    )
    yield SearchRound(empty_df, best)
    for round_index in count():
        if (frontier_size := frontier.count()) == 0:
            return
        share = min(FIRST_SHARE * 2 ** min(round_index, 64), LAST_SHARE)
        batch = scratch.table(
            _select_top_candidates(
                frontier, share, max_phrases_per_trie(max_words), frontier_size
            )
        )
        context_counts = scratch.table(corpus.count_around(batch, max_words, min_count))
        rank_expr = (
            "row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase)"
        )
        ranked = with_columns(
            best.select(*_RESULT_COLUMNS).union(_score_phrases(batch, context_counts)),
            rank=rank_expr,
        )
        best = scratch.table(ranked.filter(f"rank <= {top}"))
        yield SearchRound(batch, best)
        unexpanded = frontier.join(batch, "words", "left_anti").select(*_NODE_COLUMNS)
        thresholds = best.filter(f"rank = {top}").selectExpr("lang", "score AS bar")
        candidates = unexpanded.union(
            _children(batch, context_counts, corpus.vocabulary, max_words)
        )
        next_frontier = candidates.join(thresholds, "lang", "left").filter(
            "bound >= coalesce(bar, 0)"
        )
        frontier = scratch.table(next_frontier.select(*_NODE_COLUMNS))


def _split_score(phrase_count: str, left_count: str, right_count: str) -> str:
    """Build the SQL expression for a split's score, with enough precision for 10^17 words."""
    to_decimal = "CAST({} AS decimal(38, 0))".format
    return f"({to_decimal(phrase_count)} * n * 1000) DIV ({to_decimal(left_count)} * {right_count})"


def _select_top_candidates(
    frontier: DataFrame, share: float, limit: int, frontier_size: int
) -> DataFrame:
    """Select the phrases with the highest bounds per language, up to ``limit`` in total.

    Bounds are grouped into buckets a few percent wide to avoid sorting each language's frontier.
    """
    bucketed = with_columns(frontier, level="int(log2(bound + 1) * 16)")
    buckets = with_columns(
        aggregate_by(bucketed, ["lang", "level"], size="sum(a)"),
        before="sum(size) OVER (PARTITION BY lang ORDER BY level DESC) - size",
    )
    selected = bucketed.join(buckets, ["lang", "level"])
    selected = selected.filter(
        f"before < greatest(n * {double(share)}, {MIN_OCCURRENCES})"
    )
    if frontier_size > limit and (num_selected := selected.count()) > limit:
        prioritized = with_columns(
            selected, place="(before + size * (pmod(xxhash64(words), 1e9) / 1e9)) / n"
        )
        (cutoff,) = prioritized.approxQuantile(
            "place", [limit / num_selected], limit / num_selected / 8
        )
        selected = prioritized.filter(f"place <= {double(cutoff)}").limit(limit)
    return selected.select(*_NODE_COLUMNS)


def _score_phrases(batch: DataFrame, context_counts: DataFrame) -> DataFrame:
    """Score phrases by their lowest-scoring split, dropping any always next to the same word.

    Checking one-word extensions is sufficient: if any longer candidate contains every occurrence
    of a phrase, so does a candidate that is one word longer.
    """
    extensions = context_counts.filter("side != 'alone' AND word > 0").selectExpr(
        "words", "count AS a"
    )
    closed_phrases = batch.join(extensions, ["words", "a"], "left_anti")
    splits = closed_phrases.selectExpr("*", "posexplode(prefix_counts) AS (cut, l)")
    suffix_counts = context_counts.filter("side = 'alone'").selectExpr(
        "words AS rest", "count AS r"
    )
    split_counts = with_columns(splits, rest="slice(words, cut + 2, size(words))").join(
        suffix_counts, "rest"
    )
    min_split_expr = f"min(struct({_split_score('a', 'l', 'r')} AS score, cut, l, r))"
    phrases = aggregate_by(
        split_counts, ["lang", "phrase", "a", "n"], weakest=min_split_expr
    )
    return phrases.select("*", "weakest.*").select(*_RESULT_COLUMNS)


def _children(
    batch: DataFrame, context_counts: DataFrame, vocabulary: DataFrame, max_words: int
) -> DataFrame:
    """Return frequent one-word extensions. At ``max_words``, the last split also caps the bound."""
    next_words = context_counts.filter("side = 'after'").selectExpr(
        "words", "word", "count AS longer"
    )
    extensions = next_words.join(vocabulary.select("word", "spelling", "count"), "word")
    last_split_score = _split_score("longer", "a", "count")
    return with_columns(
        batch.join(extensions, "words"),
        words="array_append(words, word)",
        phrase="concat(phrase, X'20', spelling)",
        a="longer",
        prefix_counts="array_append(prefix_counts, a)",
        bound=f"IF(size(words) + 1 < {max_words}, bound, least(bound, {last_split_score}))",
    ).select(*_NODE_COLUMNS)
