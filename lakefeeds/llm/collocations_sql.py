"""DuckDB SQL that states which collocations a table of documents holds."""

COLLOCATIONS_SQL = r"""
WITH pieces AS (
  SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[.,;:!?\x0A-\x0D]')) AS piece
  FROM documents
), texts AS (
  SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS w FROM pieces
), found AS (
  SELECT lang, 1 AS size, unnest(w) AS phrase FROM texts
  UNION ALL
  SELECT lang, 2, unnest(list_transform(range(1, len(w)), lambda i: w[i] || ' ' || w[i + 1])) FROM texts
  UNION ALL
  SELECT lang, 3, unnest(list_transform(range(1, len(w) - 1),
                                        lambda i: w[i] || ' ' || w[i + 1] || ' ' || w[i + 2])) FROM texts
), counts AS (
  SELECT lang, size, phrase, count(*) AS f FROM found GROUP BY ALL
), totals AS (
  SELECT lang, CAST(sum(f) AS BIGINT) AS n FROM counts WHERE size = 1 GROUP BY lang
), candidates AS (
  SELECT *, string_split(phrase, ' ') AS w FROM counts WHERE size > 1 AND f >= 10
), cuts AS (
  SELECT lang, phrase, f, k, array_to_string(w[1:k], ' ') AS head, array_to_string(w[k + 1:], ' ') AS tail
  FROM candidates, (SELECT unnest([1, 2]) AS k) WHERE k < size
), scored AS (
  SELECT c.*, l.f AS l, r.f AS r,
         CAST((CAST(1000000 AS HUGEINT) * c.f * c.f) // (CAST(l.f AS HUGEINT) * r.f) AS BIGINT) AS score
  FROM cuts c JOIN counts l ON l.lang = c.lang AND l.phrase = head
              JOIN counts r ON r.lang = c.lang AND r.phrase = tail
  QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
), longer AS (
  SELECT lang, array_to_string(w[i:i + 1], ' ') AS phrase, max(f) AS f
  FROM candidates, (SELECT unnest([1, 2]) AS i) WHERE size = 3 GROUP BY ALL
)
SELECT s.lang, row_number() OVER (PARTITION BY s.lang ORDER BY score DESC, s.f DESC, s.phrase) AS rank,
       s.phrase, s.f AS a, l, r, n, score
FROM scored s JOIN totals USING (lang) LEFT JOIN longer o ON o.lang = s.lang AND o.phrase = s.phrase
WHERE o.f IS NULL OR 100 * o.f < 50 * s.f
QUALIFY rank <= 2000
"""
