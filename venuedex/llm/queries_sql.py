"""DuckDB statements that give the same rows as the queries of the same names, by brute force."""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id AND len(q.vector) = len(c.vector)
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 10
"""

REPEATED_PASSAGES = r"""
WITH words AS (
    SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents)
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead AS size
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), repeats AS (
    SELECT doc_id, place, word, size = 35 AND count(*) OVER (PARTITION BY passage) > 1 AS starts_repeat FROM windows
), judged AS (
    SELECT *, bool_or(starts_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS is_removed
    FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (is_removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""

_LOWER_CASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_LOWER_CASE_WORDS = (
    rf"regexp_extract_all({_LOWER_CASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_CONTAMINATION = f"""
WITH docs AS (
    SELECT doc_id, {_LOWER_CASE_WORDS} AS words FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item_id, {_LOWER_CASE_WORDS} AS words, least(len(words), 13) AS size FROM benchmark
), phrases AS (
    SELECT item_id, size,
        unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM items
    WHERE size > 0
), passages AS (
    SELECT doc_id, unnest(range(1, len(words) - size + 2)) AS place,
        unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM (SELECT *, unnest((SELECT list(DISTINCT size) FROM phrases)) AS size FROM docs)
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + size)) AS hit FROM passages JOIN phrases USING (phrase)
)
SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM docs) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""

FILTER_INTERACTIONS = r"""
WITH RECURSIVE orders(filter_order) AS (
    SELECT ''
    UNION ALL
    SELECT filter_order || letter FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) l(letter)
    WHERE NOT contains(filter_order, letter)
), docs AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part, quality, toxic, concat(
        IF(len(words) < 200, 'A', ''),
        IF(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
        IF(100 * len(regexp_extract_all(body, '[A-Z]')) > 2 * length(body), 'C', ''),
        IF(regexp_matches(body, '[#$%&*|]'), 'D', ''),
        IF(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')) AS failures
    FROM docs LEFT JOIN labels USING (doc_id)
), applied AS (
    SELECT *, filter_order[step] AS letter,
        coalesce(list_min([place FOR place IN range(1, 6) IF contains(failures, filter_order[place])]), 6) AS gone_at
    FROM judged, orders, range(1, 6) s(step)
    WHERE length(filter_order) = 5
)
SELECT part, filter_order, step::INT AS step,
    count(*) FILTER (gone_at > step) AS kept,
    count(*) FILTER (gone_at = step) AS removed,
    count(*) FILTER (gone_at < step AND contains(failures, letter)) AS redundant,
    count(*) FILTER (failures = letter) AS unique_fails,
    count(*) FILTER (gone_at = step AND quality = 1) AS good_lost,
    count(*) FILTER (gone_at = step AND toxic = 1) AS toxic_lost,
    (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley,
    letter AS filter
FROM applied
GROUP BY part, filter_order, step, letter
"""

FREQUENT_COLLOCATIONS = rf"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(cut, '[^\x20\x09]+') AS piece
    FROM (SELECT lang, unnest(regexp_split_to_array({_LOWER_CASE_TEXT}, '[.,;:!?\x0A-\x0D]')) AS cut FROM documents)
), occurrences AS (
    SELECT lang, unnest([piece[i:i + size - 1] FOR i IN range(1, len(piece) - size + 2)]) AS words
    FROM pieces, range(1, 6) s(size)
), frequent AS (
    SELECT lang, words, array_to_string(words, ' ') AS phrase, count(*) AS a FROM occurrences
    GROUP BY ALL
    HAVING a >= 100
), cuts AS (
    SELECT p.lang, p.phrase, p.a, l.a AS l, r.a AS r, n,
        (1000::HUGEINT * p.a * n // (l.a::HUGEINT * r.a))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM frequent) p
        JOIN (SELECT lang, sum(len(piece))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
        JOIN frequent l ON l.lang = p.lang AND l.words = p.words[:k]
        JOIN frequent r ON r.lang = p.lang AND r.words = p.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY p.lang, p.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, * EXCLUDE (lang)
FROM cuts c
WHERE NOT EXISTS (
    FROM frequent f
    WHERE f.lang = c.lang AND f.a >= c.a AND f.phrase != c.phrase
        AND contains(' ' || f.phrase || ' ', ' ' || c.phrase || ' '))
QUALIFY rank <= 2000
"""

SIMILAR_DOCUMENTS = rf"""
WITH RECURSIVE sets AS (
    SELECT doc_id, range(1, IF(len(words) = 0, 1, greatest(len(words) - 2, 2))) AS starts,
        list_sort(list_distinct([concat_ws(' ', words[i], words[i + 1], words[i + 2], words[i + 3]) FOR i IN starts]))
            AS shingles
    FROM (SELECT doc_id, regexp_extract_all({_LOWER_CASE_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents)
), postings AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT x.doc_id AS a, y.doc_id AS b FROM postings x JOIN postings y USING (shingle)
    GROUP BY a, b, x.size, y.size
    HAVING 100 * count(*) >= 85 * (x.size + y.size - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, len(shingles) AS n_shingles, component_id,
    IF(len(shingles) = 0, doc_id, min(doc_id) OVER (PARTITION BY shingles)) AS representative_id
FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
"""
