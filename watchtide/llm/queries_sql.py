"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

LINE_DEDUP = r"""
WITH texts AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM texts),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines),
marked AS (SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM marked GROUP BY doc_id"""

QUALITY_VERDICTS = r"""
WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT doc_id, place,
        list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS run
    FROM placed),
repeated AS (SELECT doc_id, place FROM windows WHERE len(run) = 8 QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1),
covered AS (SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(8) steps(step) GROUP BY doc_id),
measured AS (
    SELECT doc_id, source, len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
        n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
        base_failed OR 100 * n_symbols > 30 * n_words OR 2 * n_dup_lines > len(lines) AS failed
    FROM texts LEFT JOIN covered USING (doc_id)),
hosts AS (
    SELECT source, count(*) AS size, count(*) FILTER (failed) AS failures
    FROM measured WHERE source IS NOT NULL GROUP BY source),
moments AS (SELECT avg(failures / size) AS m, var_pop(failures / size) AS v, avg(1 / size) AS noise FROM hosts),
prior AS (
    SELECT m, v - m * (1 - m) * noise AS excess,
        if(excess <= 0, 1000, least(greatest((m * (1 - m) - v) / excess, 2), 1000)) AS strength
    FROM moments),
rates AS (SELECT source, (failures + strength * m) / (size + strength) AS host_failure_rate FROM hosts, prior)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    NOT failed AND coalesce(host_failure_rate, 0) <= 0.5 AS kept, failed, host_failure_rate
FROM measured LEFT JOIN rates USING (source)"""
