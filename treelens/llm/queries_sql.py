"""Independent DuckDB reference implementations of the parts of the corpus queries expressible in SQL."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

TEXT_COUNTS = rf"""
    WITH texts AS (
        SELECT doc_id, coalesce(text, '') AS content, {_WORDS} AS words,
            list_filter(string_split(content, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
        FROM documents),
    numbered AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
    windows AS (
        SELECT doc_id, place,
            list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS five
        FROM numbered QUALIFY len(five) = 5),
    repeated AS (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1),
    covered AS (SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(5) AS steps(step) GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(content, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(content, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n, 0) AS n_repeat_words,
        n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
    FROM texts LEFT JOIN covered USING (doc_id)"""

# Allocate words by weight, cap each source at 3x its size, and redistribute the excess until none exceeds its cap.
SOURCE_TARGETS = f"""
    WITH RECURSIVE sized AS (SELECT doc_id, source, len({_WORDS}) AS size FROM documents),
    sources AS (
        SELECT source, sum(size)::BIGINT AS source_size,
            [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
        FROM sized GROUP BY source),
    sharing AS (
        SELECT *, 0 AS step, sum(source_size) OVER () * weight / sum(weight) OVER () AS target FROM sources
        UNION ALL
        SELECT source, source_size, weight, step + 1,
            IF(target >= 3 * source_size, 3 * source_size,
               target + sum(greatest(target - 3 * source_size, 0)) OVER () * weight
                   / sum(weight) FILTER (target < 3 * source_size) OVER ())
        FROM sharing QUALIFY bool_or(target > 3 * source_size) OVER ())
    SELECT doc_id, size, source_size, target
    FROM sized JOIN (FROM sharing QUALIFY step = max(step) OVER ()) AS final
        ON sized.source IS NOT DISTINCT FROM final.source"""

MATCHING_URL_RULES = """
    WITH rules(verdict, rule_host, rule_path) AS (VALUES
        ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
        ('allow', 'com', '/fr/'), ('block', 'com', '/de/')),
    parts AS (
        SELECT page_id,
            split_part(split_part(IF(contains(url, '://'), url[strpos(url, '://') + 3:], ''), '#', 1), '?', 1) AS rest,
            translate(split_part(rest, '/', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
            rest[length(host) + 1:] AS path
        FROM pages)
    SELECT page_id, host, path, arg_max(rule_host || rule_path, length(rule_host || rule_path)) AS rule
    FROM parts LEFT JOIN rules ON (host = rule_host OR suffix(host, '.' || rule_host)) AND prefix(path, rule_path)
    GROUP BY ALL"""
