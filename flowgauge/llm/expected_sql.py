"""DuckDB reference queries for the corpus jobs whose expected output can be expressed in SQL."""

from flowgauge.llm.quality import STOP_WORDS

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_STOP_WORDS = ", ".join(
    f"'{word}', '{word.capitalize()}'" for word in sorted(STOP_WORDS)
)


def _ngram_ctes(ngram_size: int) -> str:
    return f"""
    split AS (SELECT doc_id, coalesce(text, '') AS text, {_WORDS} AS words FROM documents),
    placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
    windows AS (
        SELECT doc_id, place, word,
            CASE WHEN count(*) OVER ahead = {ngram_size} THEN string_agg(word, ' ') OVER ahead END AS phrase
        FROM placed
        WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {ngram_size - 1} FOLLOWING))"""


DOCUMENT_QUALITY = rf"""
WITH {_ngram_ctes(3)},
marked AS (SELECT *, count(phrase) OVER (PARTITION BY doc_id, phrase) > 1 AS repeated FROM windows),
covered AS (
    SELECT doc_id, word, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 2 PRECEDING) AS hit
    FROM marked),
by_word AS (
    SELECT doc_id, sum(length(word)) AS chars, count_if(hit) AS repeats, count_if(word IN ({_STOP_WORDS})) AS stops
    FROM covered GROUP BY doc_id),
counted AS (
    SELECT doc_id, len(words) AS n_words, coalesce(chars, 0)::BIGINT AS word_chars, stops,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, coalesce(repeats, 0)::BIGINT AS n_repeat_words,
        [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines
    FROM split LEFT JOIN by_word USING (doc_id)),
judged AS (
    SELECT *, concat_ws(',',
        CASE WHEN n_words < 50 THEN 'too_short' END,
        CASE WHEN 2 * n_repeat_words > n_words THEN 'repeated_phrases' END,
        CASE WHEN word_chars NOT BETWEEN 3 * n_words AND 10 * n_words THEN 'word_length' END,
        CASE WHEN 10 * n_symbols > n_words THEN 'symbols' END,
        CASE WHEN 100 * stops < 2 * n_words THEN 'few_stop_words' END,
        CASE WHEN 100 * n_dup_lines > 35 * len(lines) THEN 'repeated_lines' END,
        CASE WHEN 10 * len([1 FOR line IN lines IF regexp_matches(line, '^\s*[-*•‣◦]\s')]) > 9 * len(lines)
            THEN 'bullet_lines' END,
        CASE WHEN 10 * len([1 FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)\s*$')]) > 3 * len(lines)
            THEN 'ellipsis_lines' END) AS broken_rules
    FROM counted)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed, broken_rules = '' AS kept, broken_rules
FROM judged
"""

REPEATED_PASSAGES = f"""
WITH {_ngram_ctes(13)},
marked AS (SELECT *, phrase IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY phrase) AS copied FROM windows),
covered AS (
    SELECT *, bool_or(copied) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed FROM marked)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""
