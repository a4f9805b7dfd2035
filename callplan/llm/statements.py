"""Independent reference implementations of some of the corpus queries, in DuckDB SQL."""

NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(if(len(words) = 1, [(words[1], NULL)], list_zip(words[:-2], words[2:]))) AS shingle
    FROM worded
), sizes AS (
    SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id
), common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS size FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common.size >= 80 * (a.size + b.size - common.size)
), reached AS (
    SELECT doc_id, doc_id AS target FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links ON target = one
)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(target) AS component_id, doc_id = min(target) AS kept
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id
"""

REPEATED_LINES_SQL = r"""
WITH split AS (
    SELECT doc_id, string_split(text, chr(10)) AS lines FROM documents WHERE text <> ''
), lines AS (
    SELECT doc_id, unnest(lines) AS line, unnest(range(len(lines))) AS line_no FROM split
), windows AS (
    SELECT doc_id, line_no AS first_no, max(line_no) OVER three AS last_no, list(line) OVER three AS content
    FROM lines WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    WINDOW three AS (PARTITION BY doc_id ORDER BY line_no ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
), later AS (
    FROM windows WHERE len(content) = 3 QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, first_no) > 1
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(first_no, last_no + 1)) AS line_no, true AS gone FROM later
)
SELECT doc_id, count(line) AS n_lines, count(gone) AS n_removed_lines,
    coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (gone IS NULL), left(any_value(text), 0)) AS text
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN removed USING (doc_id, line_no) GROUP BY doc_id
"""

BENCHMARK_OVERLAP_SQL = r"""
WITH worded AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), runs AS (
    SELECT doc_id, item_id, n_words, place,
        list(word) OVER (PARTITION BY doc_id, item_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM (SELECT doc_id, item_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place
        FROM worded)
), windows AS (
    SELECT item_id, run FROM runs WHERE item_id IS NOT NULL AND len(run) = least(10, n_words)
), candidates AS (
    SELECT doc_id, place, run[:unnest((SELECT list(DISTINCT len(run)) FROM windows))] AS run
    FROM runs WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM (SELECT doc_id, item_id, unnest(range(place, place + len(run))) AS place
        FROM candidates JOIN windows USING (run))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, items IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL
"""
