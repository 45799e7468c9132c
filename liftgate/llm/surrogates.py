"""Pseudonymize PII with keyed surrogates, using only built-in Spark functions.

1. Detect names with :mod:`liftgate.llm.name_detection` and other entity types by format. A single
   regex then extracts each text's mentions, which are normalized to canonical identities.
2. Generate a surrogate for each distinct identity from a keyed hash. Retry if it collides with a
   real identity, a capitalized word in the corpus or another surrogate.
3. Join the surrogates back to the mentions, match their formatting and substitute them in the text.

The scanned rows are checkpointed, so rows without mentions are never shuffled.
"""

from __future__ import annotations

from functools import reduce
from hashlib import sha256
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftgate.distributed.checkpoints import checkpoint
from liftgate.functions.sql import (
    pushdown_barrier,
    with_columns,
    struct,
    aggregate_by,
    text,
)
from liftgate.llm.columns import unique_column_name
from liftgate.llm.entities import STRUCTURED_ENTITY_TYPES, PERSON, WORD_END, WORD_START
from liftgate.llm.name_detection import (
    IN_SENTENCE,
    candidates_sql,
    count_spellings,
    find_names,
)
from liftgate.llm.scratch import ScratchDirectory

# After this many consecutive collisions, an entity's surrogate may grow by one length increment.
ATTEMPTS_PER_SLACK = 3

_ENTITY_KEYS = ["kind", "identity"]
_NAME_LISTS = ("names", "ordinary_names", "female", "male")

# No entity type starts with a plain lowercase word in running text, so the lookahead skips those.
_STRUCTURED_PII_PATTERN = r"(?!(?<=[^=:]\s)\p{{Ll}}++[,.]?\s)(?:{})".format(
    "|".join(f"{kind.context}(?:{kind.pattern})" for kind in STRUCTURED_ENTITY_TYPES)
)


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Replace names, contacts, birth dates, accounts and secrets in ``text`` with surrogates.

    An entity maps to the same surrogate across all spellings and documents, and that value never
    equals another entity's identity or surrogate. Names preserve script and gender. Other types
    preserve length, separators and check digits, and grow only when a format runs out of unused
    values. A name is detected from context in any cased script, and its words are then matched
    throughout that text. An uncommon given name's gender is the majority vote of its titles.

    Surrogates are deterministic for a given ``key`` and corpus. Keep the key and any query plans
    containing its digest secret: they can be used to confirm a guess at an original value.

    Adds ``n_entities`` and ``entities``, an array of ``(kind, replacement)`` structs in text order.
    Null and empty texts, and texts without entities, are unchanged. Returns one row per input row,
    including duplicates, and never truncates text. Empty input produces empty output.
    """
    if not key:
        raise ValueError("key must not be empty")
    scan_col = unique_column_name(docs, "found")
    change_col = unique_column_name(docs, "change")
    with ScratchDirectory(docs.sparkSession) as scratch:
        scanned_df, spellings = _scan_mentions(docs, scan_col, scratch)
        mentions = scratch.table(
            _resolve_identities(scanned_df.select(f"{scan_col}.*"))
        )
        entities = scratch.table(
            aggregate_by(mentions, _ENTITY_KEYS, gender="int(sign(sum(gender)))")
        )
        capitalized_df = spellings.filter("spelling != lower(spelling)")
        reserved_df = scratch.table(
            capitalized_df.selectExpr("initcap(spelling) AS surrogate")
        )
        surrogates = scratch.table(
            assign_surrogates(entities, reserved_df, key, scratch)
        )
        matched_df = mentions.join(surrogates.drop("gender"), _ENTITY_KEYS)
        replacements = with_columns(matched_df, replacement=_case_by_kind("spelling"))
        sorted_entities_sql = "sort_array(collect_list(struct(place, struct(kind, replacement) AS entity)))"
        entities_per_row = aggregate_by(
            replacements, ["row"], entities=f"{sorted_entities_sql}.entity"
        )
        changes = scratch.result(
            entities_per_row.selectExpr(f"struct(*) AS {change_col}")
        )

    n_entities = f"bigint(coalesce(array_size({scan_col}.mentions), 0))"
    pii_df = scanned_df.filter(f"{n_entities} > 0")
    split_sql = f"split(text, {_mention_pattern(scan_col)})"
    segments_sql = f"zip_with({split_sql}, {change_col}.entities, (gap, e) -> concat_ws('', gap, e.replacement))"
    replaced_df = with_columns(
        pii_df.join(changes, pii_df[scan_col].row == changes[change_col].row),
        text=f"array_join({segments_sql}, '')",
        entities=f"{change_col}.entities",
    )
    clean_df = with_columns(scanned_df.filter(f"{n_entities} = 0"), entities="array()")
    return with_columns(
        replaced_df.drop(change_col).union(clean_df), n_entities=n_entities
    ).drop(scan_col)


def find_mentions(docs: DataFrame, column: str = "found") -> DataFrame:
    """Add a struct column with a ``row`` id, the words of detected ``names``, and ``mentions``.

    The struct also includes the other arrays from :func:`liftgate.llm.name_detection.find_names`.
    """
    with ScratchDirectory(docs.sparkSession) as scratch:
        return _scan_mentions(docs, column, scratch)[0]


def _scan_mentions(
    docs: DataFrame, column: str, scratch: ScratchDirectory
) -> tuple[DataFrame, DataFrame]:
    """Return the :func:`find_mentions` result and the spelling counts for the whole corpus."""
    prefilter_fields = {
        "row": "monotonically_increasing_id()",
        "candidates": candidates_sql(),
        "is_formatted": f"text RLIKE {text(f'{WORD_START}(?:{_STRUCTURED_PII_PATTERN}){WORD_END}')}",
    }
    flagged_df = checkpoint(with_columns(docs, **{column: struct(prefilter_fields)}))
    is_candidate = f"({column}.is_formatted OR size({column}.candidates) > 0) IS TRUE"
    spellings = scratch.table(count_spellings(flagged_df))
    candidates = flagged_df.filter(is_candidate)
    names_col = unique_column_name(flagged_df, "own")
    names = scratch.table(
        find_names(candidates.select(f"{column}.*"), spellings, scratch)
    )
    join_condition = F.expr(f"{column}.row = {names_col}.row")
    joined_df = candidates.join(
        names.selectExpr(f"struct(*) AS {names_col}"), join_condition, "left"
    )

    id_field = {"row": f"{column}.row"}
    empty_array = "CAST(array() AS array<string>)"
    fields = id_field | {
        name: f"coalesce({names_col}.{name}, {empty_array})" for name in _NAME_LISTS
    }
    fields["mentions"] = f"regexp_extract_all(text, {_mention_pattern(names_col)}, 0)"
    scanned_df = checkpoint(
        with_columns(joined_df, **{column: struct(fields)}).drop(names_col)
    )
    empty_struct = struct(dict.fromkeys(fields, empty_array) | id_field)
    return (
        scanned_df.union(
            with_columns(
                flagged_df.filter(f"NOT {is_candidate}"), **{column: empty_struct}
            )
        ),
        spellings,
    )


def _resolve_identities(scanned_df: DataFrame) -> DataFrame:
    """Explode to one row per mention with its row id, position, kind, identity and gender."""
    mentions = scanned_df.selectExpr("*", "posexplode(mentions) AS (place, mention)")
    *pattern_kinds, secret_kind = STRUCTURED_ENTITY_TYPES
    cases = " ".join(
        f"WHEN mention RLIKE {text(f'^(?:{kind.pattern})$')} THEN '{kind.name}'"
        for kind in pattern_kinds
    )
    is_name = (
        "array_contains(names, mention) OR array_contains(ordinary_names, mention)"
    )
    fallback_sql = f"IF({is_name}, '{PERSON.name}', '{secret_kind.name}')"
    classified_df = mentions.selectExpr(
        "row",
        "place",
        "mention",
        f"CASE {cases} ELSE {fallback_sql} END AS kind",
        "int(array_contains(female, mention)) - int(array_contains(male, mention)) AS gender",
    )
    return with_columns(classified_df, identity=_case_by_kind("identity"))


def assign_surrogates(
    entities: DataFrame, reserved_df: DataFrame, key: str, scratch: ScratchDirectory
) -> DataFrame:
    """Assign a unique ``surrogate`` to each distinct ``(kind, identity)``.

    A surrogate never equals a real identity or a value in ``reserved_df``. When entities collide on
    an unused value, the lowest seed gets it. Each retry covers only the entities still unassigned.
    """
    digest = sha256(key.encode()).hexdigest()
    pending_df = entities
    used_df = reserved_df.union(entities.select("identity"))
    assigned_dfs = []
    for attempt in count():
        seeded_df = with_columns(
            pending_df,
            seed=f"sha2(concat_ws(':', '{digest}', '{attempt}', kind, identity), 256)",
            slack=str(attempt // ATTEMPTS_PER_SLACK),
        )
        candidates = seeded_df.selectExpr(
            "*", pushdown_barrier(surrogate=_case_by_kind("surrogate"))
        )
        # Values already in use have a null seed, so they sort ahead of any colliding candidate.
        combined_df = candidates.unionByName(used_df, allowMissingColumns=True)
        ranked_df = with_columns(
            combined_df,
            won="row_number() OVER (PARTITION BY surrogate ORDER BY seed) = 1",
        )
        attempt_df = scratch.table(
            ranked_df.filter("seed IS NOT NULL").drop("seed", "slack")
        )
        assigned_dfs.append(attempt_df.filter("won").drop("won"))
        pending_df = attempt_df.filter("NOT won").select(*entities.columns)
        if pending_df.count() == 0:
            return reduce(DataFrame.unionByName, assigned_dfs)
        used_df = used_df.union(assigned_dfs[-1].select("surrogate"))


def _mention_pattern(names_col: str) -> str:
    """Build SQL for a regex matching all mentions, using the name arrays in struct ``names_col``.

    Names are sorted in descending order so a compound name like Anna-Lena precedes its prefix.
    """
    names, ordinary_names = (
        f"sort_array({names_col}.{name}, false)" for name in _NAME_LISTS[:2]
    )
    context_guard = text(
        rf"(?:{IN_SENTENCE}|(?<=\p{{Lu}}\. )|(?=\p{{L}}++,? \p{{Lu}}))(?:"
    )
    guarded_names = (
        f"{context_guard} || nullif(array_join({ordinary_names}, '|'), '') || ')'"
    )
    alternatives = (
        f"concat_ws('|', {text(_STRUCTURED_PII_PATTERN)}, {names}, {guarded_names})"
    )
    return f"{text(f'{WORD_START}(?:')} || {alternatives} || {text(f'){WORD_END}')}"


def _case_by_kind(field: str) -> str:
    kinds = (*STRUCTURED_ENTITY_TYPES, PERSON)
    cases = (f"WHEN '{kind.name}' THEN {getattr(kind, field)}" for kind in kinds)
    return f"CASE kind {' '.join(cases)} END"
