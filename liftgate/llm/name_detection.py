"""Detect personal names in Spark SQL without requiring a name dictionary.

A *candidate* is a sequence of capitalized words. It is scored on its own form, its surrounding
context and corpus-level statistics for its words: a word that often appears in lowercase is a
common word, one that mostly follows "the" or "in" is a thing or place, and one that is greeted or
quoted elsewhere counts as a person here too. Candidates scoring at least ``MIN_NAME_SCORE`` are
classified as names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from liftgate.functions.sql import with_columns, aggregate_by, text
from liftgate.llm import names
from liftgate.llm.entities import NAME_WORD, WORD_END, WORD_START, any_of
from liftgate.llm.scratch import ScratchDirectory

MIN_NAME_SCORE = 3

# Number of context characters inspected on each side of a candidate.
CONTEXT_CHARS = 32

_TITLE = "|".join(names.TITLES.values())
_GIVEN_NAMES = " ".join(style.given for style in names.NAME_STYLES.values())
_PARTICLE = any_of(names.PARTICLES)
_STOP_WORD = any_of(
    f"{names.FUNCTION_WORDS} {names.CALENDAR_WORDS} {names.CUES_BEFORE}"
)
_AFTER_TITLE = f"(?<={WORD_START}(?:{_TITLE}) )"
_WORD = (
    f"(?!(?:{_TITLE}){WORD_END})(?:(?!(?iu:{_STOP_WORD}){WORD_END})|{_AFTER_TITLE})"
    f"(?:{NAME_WORD}){WORD_END}"
)
_NEXT_WORD = rf" (?:\p{{Lu}}\. |{_PARTICLE} )*+{_WORD}"
_INVERTED_GIVEN_NAME = rf", {any_of(_GIVEN_NAMES)}{WORD_END}(?! \p{{L}})"
_CUE_AFTER = rf",? {any_of(names.CUES_AFTER)}{WORD_END}"

# Matches mid-sentence positions, where capitalization is not explained by a sentence start.
IN_SENTENCE = (
    r"(?<=[\p{L}\p{N},;:–—-] | & |\(|,\n)|(?<=\p{Lu}\p{L}{1,3}\. )" + _AFTER_TITLE
)

# A sentence-initial word is considered only if followed by a capitalized word or a cue. Quantifiers
# are possessive because Java's regex engine would otherwise use stack space for each word.
_CANDIDATE = (
    rf"(?=\p{{Lu}}){WORD_START}"
    rf"(?:{IN_SENTENCE}|(?=[\p{{L}}'’-]++(?:,? (?:{_PARTICLE} )*+\p{{Lu}}|{_CUE_AFTER})))"
    rf"(?:\p{{Lu}}\. )*+{_WORD}(?:{_INVERTED_GIVEN_NAME}|(?:{_NEXT_WORD})*+)"
)


def _preceded_by(pattern: str) -> str:
    return f"before RLIKE {text(rf'{WORD_START}(?:{pattern})\z')}"


def _preceded_by_title(titles: str) -> str:
    return _preceded_by(f"(?:{titles}) (?:{_PARTICLE} )*")


_HEADLINE_WORD = rf"(?=\p{{Lu}}\p{{Ll}})(?iu:{any_of(names.FUNCTION_WORDS)})"

# Features derived from a candidate's text (``run``) and its ``before`` and ``after`` context.
_FEATURE_EXPRESSIONS = {
    "is_titled": _preceded_by_title(_TITLE),
    "gender": f"int({_preceded_by_title(names.TITLES['female'])}) - int({_preceded_by_title(names.TITLES['male'])})",
    "is_addressed": _preceded_by(rf"(?iu:{any_of(names.CUES_BEFORE)})[,:]?\s+"),
    "is_linked": _preceded_by(f"(?iu:{any_of(names.CONNECTORS_BEFORE)}) "),
    "acts": f"after RLIKE {text(f'^{_CUE_AFTER}')}",
    "is_thing": _preceded_by(f"(?iu:{any_of(names.NON_PERSON_CUES_BEFORE)}) ")
    + " AND NOT is_titled",
    "is_institution": f"run RLIKE {text(f'(?iu)(?:^| ){any_of(names.INSTITUTIONS)}(?: |$)')}",
    "has_plain_ending": f"run RLIKE {text(rf'\p{{L}}{{4}}{any_of(names.COMMON_WORD_SUFFIXES)}\b')}",
    "in_headline": f"after RLIKE {text(f'^ {_HEADLINE_WORD} ')} OR "
    + _preceded_by(rf"\p{{L}}+ {_HEADLINE_WORD} "),
    "opens_sentence": f"NOT before RLIKE {text(rf'(?:{IN_SENTENCE})\z')}",
}

# Score contribution of each SQL condition on a candidate's features and ``words``.
FEATURE_WEIGHTS = {
    "is_titled": 9,
    "is_addressed": 2,
    "acts": 2,
    "is_linked": 1,
    "exists(words, w -> w.is_listed)": 2,
    "size(words) > 1": 1,
    r"run RLIKE r'\p{Lu}\. '": 1,
    "exists(words, w -> NOT w.is_ordinary)": 1,
    "size(words) > 1 AND forall(words, w -> NOT w.is_ordinary)": 1,
    "exists(words, w -> w.is_known_person)": 1,
    "forall(words, w -> w.is_ordinary)": -1,
    "run = upper(run)": -1,
    "has_plain_ending": -1,
    "is_thing OR forall(words, w -> w.is_known_thing)": -2,
    "in_headline": -3,
    "size(words) > 4": -2,
    r"run RLIKE r'\p{IsLatin}' AND run RLIKE r'[\p{L}&&\P{IsLatin}]'": -3,
    "is_institution": -5,
}


def candidates_sql() -> str:
    """Build SQL that extracts candidates from ``text`` as (``run``, ``before``, ``after``) structs."""
    struct_sql = (
        f"named_struct('run', run, 'before', right(gaps[n], {CONTEXT_CHARS}), "
        f"'after', left(gaps[n + 1], {CONTEXT_CHARS}))"
    )
    gaps_sql = f"array(split(IF(size(runs) > 0, text, ''), {text(_CANDIDATE)}))"
    with_context_sql = (
        f"transform({gaps_sql}, gaps -> transform(runs, (run, n) -> {struct_sql}))[0]"
    )
    return f"transform(array(regexp_extract_all(text, {text(_CANDIDATE)}, 0)), runs -> {with_context_sql})[0]"


def count_spellings(docs: DataFrame) -> DataFrame:
    """Compute each ``spelling``'s document frequency (``texts``), ignoring email and URL parts."""
    word_pattern = r"\p{Lu}\p{L}++|(?<!\S)\p{Ll}{2,}+(?![\p{L}\d@_]|\.\S)"
    spellings_sql = f"explode(array_distinct(regexp_extract_all(text, {text(word_pattern)}, 0))) AS spelling"
    return aggregate_by(docs.selectExpr(spellings_sql), ["spelling"], texts="count(*)")


def find_names(
    candidates_df: DataFrame, spelling_counts_df: DataFrame, scratch: ScratchDirectory
) -> DataFrame:
    """Score the ``candidates`` of each ``row`` and return the words of those classified as names.

    ``names`` are to be replaced everywhere in the row's text. ``ordinary_names``, such as Brown, are
    also common words and are not replaced when they appear alone at the start of a sentence.
    ``female`` and ``male`` hold given names that follow a gendered title.
    """
    exploded_df = candidates_df.selectExpr(
        "row", "posexplode(candidates) AS (number, candidate)"
    )
    feature_exprs = [f"{sql} AS {name}" for name, sql in _FEATURE_EXPRESSIONS.items()]
    flattened_df = exploded_df.select("row", "number", "candidate.*")
    features_df = scratch.table(
        flattened_df.selectExpr("* EXCEPT (before, after)", *feature_exprs)
    )
    explode_words_sql = (
        f"posexplode(regexp_extract_all(run, {text(NAME_WORD)}, 0)) AS (place, word)"
    )
    words_df = with_columns(
        features_df.selectExpr("* EXCEPT (run)", explode_words_sql),
        spelling="lower(word)",
    )
    word_struct_sql = (
        "struct(place, word, is_listed, is_ordinary, is_known_person, is_known_thing)"
    )
    enriched_df = words_df.join(
        scratch.table(_word_evidence(words_df, spelling_counts_df)), "spelling"
    )
    grouped_df = aggregate_by(
        enriched_df,
        ["row", "number"],
        words=f"sort_array(collect_list({word_struct_sql}))",
    )
    # Drop a sentence-initial common word from the name, since its position explains the capital.
    name_words_sql = (
        "filter(words, w -> NOT (opens_sentence AND w.place = 0 AND w.is_ordinary))"
    )
    score_sql = " + ".join(
        f"IF({condition}, {weight}, 0)" for condition, weight in FEATURE_WEIGHTS.items()
    )
    joined_df = with_columns(
        features_df.join(grouped_df, ["row", "number"]), words=name_words_sql
    )
    accepted_df = joined_df.filter(f"{score_sql} >= {MIN_NAME_SCORE}").selectExpr(
        "row", "IF(size(words) > 1, gender, 0) AS gender", "inline(words)"
    )
    case_variants_sql = (
        "collect_set(IF(is_ordinary, NULL, array(word, upper(word), initcap(word))))"
    )
    format_given_names_sql = (
        "collect_set(word) FILTER (WHERE gender = {} AND place = 0)".format
    )
    return aggregate_by(
        accepted_df,
        ["row"],
        names=f"array_distinct(flatten({case_variants_sql}))",
        ordinary_names="collect_set(word) FILTER (WHERE is_ordinary)",
        **{
            gender: format_given_names_sql(code)
            for gender, code in names.GENDERS.items()
        },
    )


def _word_evidence(words_df: DataFrame, spelling_counts_df: DataFrame) -> DataFrame:
    """Compute corpus-level features for each candidate word, keyed by lowercase ``spelling``."""
    usage_counts_df = aggregate_by(
        words_df,
        ["spelling"],
        in_candidates="count(*)",
        as_person="count_if(is_titled OR is_addressed OR acts)",
        as_thing="count_if(is_thing OR is_institution)",
    )
    return usage_counts_df.join(spelling_counts_df, "spelling", "left").selectExpr(
        "spelling",
        f"spelling IN ({', '.join(map(text, _GIVEN_NAMES.lower().split()))}) AS is_listed",
        "NOT is_listed AND 2 * coalesce(texts, 0) >= in_candidates AS is_ordinary",
        "NOT is_ordinary AND as_person > 1 AND 4 * as_person >= in_candidates AS is_known_person",
        "2 * as_thing >= in_candidates AS is_known_thing",
    )
