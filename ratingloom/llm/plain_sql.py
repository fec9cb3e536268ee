"""Naive DuckDB reference implementations used to test the exact corpus queries."""

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_ALPHABET = "abcdefghijklmnopqrstuvwxyz"

BACKOFF_SCORES_SQL = f"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(lower(text), {_WORD_PATTERN}) AS words FROM documents
), tokens AS (
    SELECT doc_id, place, [lag(word, 2) OVER in_text, lag(word) OVER in_text, word] AS latest
    FROM (SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts)
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
), ngrams AS (
    SELECT doc_id, place, size, latest[4 - size:3]::VARCHAR AS ngram, latest[4 - size:2]::VARCHAR AS context
    FROM tokens, range(4) sizes(size)
    WHERE size <= place
), counts AS (
    SELECT doc_id, ngram, sum(count(*)) OVER (PARTITION BY ngram) - count(*) AS elsewhere
    FROM ngrams
    GROUP BY doc_id, ngram
), scores AS (
    SELECT n.doc_id, least(place, 3) - max(size) AS backoffs, max(size) = 0 AS is_unknown,
           arg_max(if(size = 0, 1 / greatest(own.elsewhere, 1), own.elsewhere / given.elsewhere), size) AS frequency
    FROM ngrams n
    JOIN counts own ON own.doc_id = n.doc_id AND own.ngram = n.ngram
    JOIN counts given ON given.doc_id = n.doc_id AND given.ngram = n.context
    WHERE size = 0 OR own.elsewhere > 0
    GROUP BY n.doc_id, place
)
SELECT doc_id, count(frequency) AS n_words, coalesce(sum(backoffs), 0)::BIGINT AS n_backoffs,
       count(*) FILTER (is_unknown) AS n_unknown, coalesce(sum(log10(frequency * 0.4 ** backoffs)), 0) AS log10_score,
       10 ** (-log10_score / nullif(n_words, 0)) AS perplexity
FROM documents LEFT JOIN scores USING (doc_id)
GROUP BY doc_id
"""

DOCUMENT_DUPLICATES_SQL = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(translate(text, upper('{_ALPHABET}'), '{_ALPHABET}'), {_WORD_PATTERN}) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[place:place + 4], ' ') AS shingle
    FROM (SELECT *, unnest(generate_series(1, greatest(len(words) - 4, 1))) AS place FROM texts WHERE len(words) > 0)
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY one, other, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reachable AS (
    SELECT doc_id, doc_id AS one FROM documents
    UNION
    SELECT doc_id, other FROM reachable JOIN links USING (one)
)
SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = r.doc_id) AS n_shingles, min(one) AS component_id,
       doc_id = min(one) AS kept
FROM reachable r
GROUP BY doc_id
"""

DOCUMENTS_WITHOUT_REPEATS_SQL = r"""
WITH lines AS (
    SELECT *, count(*) FILTER (bare <> '') OVER (PARTITION BY doc_id ORDER BY number) AS place
    FROM (SELECT doc_id, generate_subscripts(parts, 1) AS number, unnest(parts) AS line,
                 regexp_replace(unnest(parts), '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS bare
          FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents))
), runs AS (
    SELECT doc_id, place, size,
           list(bare) OVER (PARTITION BY doc_id, size ORDER BY place ROWS BETWEEN CURRENT ROW AND size - 1 FOLLOWING)
               AS run
    FROM lines, range(1, 4) sizes(size)
    WHERE bare <> ''
), shared AS (
    SELECT bare FROM lines GROUP BY bare HAVING count(DISTINCT doc_id) > 1
), repeats AS (
    SELECT doc_id, place, size
    FROM runs
    WHERE len(run) = size
      AND (size = 3 OR length(array_to_string(run, '')) >= 200 OR size = 1 AND run[1] IN (SELECT bare FROM shared))
    QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1
), cut AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (gone IS NULL), '') AS rest,
           count(gone) AS removed
    FROM lines
    LEFT JOIN (SELECT DISTINCT doc_id, unnest(range(place, place + size)) AS place, true AS gone FROM repeats)
        USING (doc_id, place)
    GROUP BY doc_id
    HAVING removed > 0
)
SELECT documents.* REPLACE (coalesce(rest, text) AS text, coalesce(length(rest), n_chars) AS n_chars),
       coalesce(removed, 0) AS n_removed_lines
FROM documents LEFT JOIN cut USING (doc_id)
"""
