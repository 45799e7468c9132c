"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

_WORDS = r"regexp_extract_all({}, '[^\x20\x09-\x0D]+')"
_ALPHANUMERIC_WORDS = r"regexp_extract_all({}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
_TEXT = "coalesce(text, '')"
_LOWERED = (
    f"translate({_TEXT}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

# All quality_verdicts columns except `kept`.
QUALITY_COUNTS = f"""
WITH texts AS (SELECT doc_id, {_TEXT} AS body, {_WORDS.format(_TEXT)} AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER following AS phrase FROM words
    WINDOW following AS (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY count(*) OVER following = 5
),
repeated AS (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(5) AS steps(step)
    GROUP BY doc_id
),
counted AS (
    SELECT *,
        list_filter(string_split(body, chr(10)), lambda l: len({_WORDS.format("l")}) > 0) AS lines
    FROM texts LEFT JOIN covered USING (doc_id)
)
SELECT doc_id, len(words) AS n_words,
    coalesce(length(array_to_string(words, '')), 0) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM counted
"""

REPEATED_SPAN_REMOVAL = f"""
WITH texts AS (SELECT doc_id, {_WORDS.format(_TEXT)} AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER following AS phrase FROM words
    WINDOW following AS (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
    QUALIFY count(*) OVER following = 13
),
repeated AS (SELECT * FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY phrase)),
removed AS (SELECT doc_id, place + step AS place FROM repeated, range(13) AS steps(step)),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS remaining
    FROM words ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(remaining, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""

BENCHMARK_CONTAMINATION = f"""
WITH texts AS (SELECT doc_id, {_ALPHANUMERIC_WORDS.format(_LOWERED)} AS words FROM documents),
items AS (
    SELECT DISTINCT item_id, {_ALPHANUMERIC_WORDS.format(_LOWERED)} AS words FROM benchmark
),
numbered AS (SELECT *, row_number() OVER () AS item, least(len(words), 10) AS size FROM items),
item_windows AS (
    SELECT item, item_id, size, item_place,
        array_to_string(words[item_place:item_place + size - 1], ' ') AS phrase
    FROM (SELECT *, unnest(range(1, len(words) - size + 2)) AS item_place FROM numbered)
    WHERE size > 0
),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
ahead AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS coming
    FROM words
),
windows AS (
    SELECT doc_id, place, size, array_to_string(coming[1:size], ' ') AS phrase
    FROM ahead, (SELECT DISTINCT size FROM item_windows)
),
hits AS (
    SELECT *, place - row_number() OVER (
        PARTITION BY doc_id, item, place - item_place ORDER BY place) AS run
    FROM windows JOIN item_windows USING (size, phrase)
),
matches AS (
    SELECT doc_id, item_id, min(place) AS first, count(*) + size - 1 AS length
    FROM hits GROUP BY doc_id, item, item_id, size, place - item_place, run
),
found AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS item_ids,
        max(length) AS longest
    FROM (SELECT *, unnest(range(first, first + length)) AS place FROM matches) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(item_ids, '')) AS items_sha256, longest IS NOT NULL AS contaminated,
    coalesce(longest, 0) AS longest_match
FROM texts LEFT JOIN found USING (doc_id)
"""

# All near_duplicate_groups columns except the partner, which may be any linked document.
NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE texts AS (SELECT doc_id, {_WORDS.format(_LOWERED)} AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER following AS shingle FROM words
    WINDOW following AS (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
    QUALIFY count(*) OVER following = 3 OR place = 1
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id, b.doc_id AS partner FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, partner FROM reached JOIN links ON links.doc_id = reached.other
),
sizes AS (SELECT DISTINCT doc_id, size FROM sized)
SELECT doc_id, coalesce(min(size), 0) AS n_shingles, min(other) AS component_id
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id
"""

STRONGEST_PHRASES = rf"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (SELECT lang, unnest(regexp_split_to_array({_LOWERED}, '[.,;:!?\x0A-\x0D]')) AS piece
          FROM documents)
),
places AS (SELECT lang, words, unnest(range(1, len(words) + 1)) AS place FROM pieces),
counts AS (
    SELECT lang, words[place : place + size - 1] AS words, count(*) AS f
    FROM places, range(1, 6) AS sizes(size) WHERE place + size - 1 <= len(places.words)
    GROUP BY ALL
),
totals AS (SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE len(words) = 1 GROUP BY lang),
candidates AS (SELECT * FROM counts WHERE len(words) > 1 AND f >= 100),
inside AS (
    SELECT lang, words[first : last] AS part, max(f) AS most
    FROM candidates, range(1, 5) AS firsts(first), range(2, 6) AS lasts(last)
    WHERE first < last AND last <= len(words) AND last - first + 1 < len(words) GROUP BY ALL
),
cuts AS (
    SELECT c.lang, array_to_string(c.words, ' ') AS phrase, c.f AS a, head.f AS l, rest.f AS r, n,
        (1000::HUGEINT * c.f * n // (head.f::HUGEINT * rest.f))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS cut FROM candidates) c
    JOIN totals USING (lang)
    JOIN counts head ON head.lang = c.lang AND head.words = c.words[1 : cut]
    JOIN counts rest ON rest.lang = c.lang AND rest.words = c.words[cut + 1 : len(c.words)]
    LEFT JOIN inside ON inside.lang = c.lang AND part = c.words
    WHERE coalesce(most, 0) < c.f
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, cut) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM cuts QUALIFY rank <= 2000
"""
