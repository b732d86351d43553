kinds AS (
    SELECT *,
           CASE WHEN starts_with(text, '%') THEN 'comment'
                WHEN regexp_full_match(text, '[ \t]*') THEN 'blank'
                WHEN regexp_full_match(text, '\*[A-Za-z][^\x{85}\x{2028}\x{2029}]*') THEN 'header'
                ELSE 'data' END AS kind,
           if(kind = 'header', lower(regexp_extract(text, '[A-Za-z]+')), NULL) AS keyword
    FROM lines
),
counts AS (
    SELECT file_id, count(*) AS n_headers, min(pos) AS count_pos,
           try_cast(regexp_extract(arg_min(text, pos), '^\*[A-Za-z]+[ \t]+([0-9]+)$', 1) AS BIGINT)
               AS n
    FROM kinds WHERE keyword = 'vertices' GROUP BY file_id
),
numbered AS (
    SELECT *, row_number() OVER w AS line_no,
           if(kind = 'comment', NULL, count(*) FILTER (kind <> 'comment') OVER w) AS record_no,
           count(keyword) OVER w AS section_no
    FROM kinds WINDOW w AS (PARTITION BY file_id ORDER BY pos)
),
located AS (
    SELECT l.*, h.keyword AS section, h.pos AS header_pos, h.line_no AS header_line_no,
           CASE WHEN l.kind <> 'data' THEN NULL
                WHEN h.keyword = 'vertices' THEN 'vertex'
                WHEN h.keyword IN ('arcs', 'edges') THEN 'pair'
                WHEN h.keyword IN ('arcslist', 'edgeslist') THEN 'list' END AS shape,
           regexp_extract_all(l.text, '[^ \t\v\f]+') AS tokens
    FROM numbered l
    LEFT JOIN (FROM numbered WHERE kind = 'header') h USING (file_id, section_no)
),
shaped AS (
    SELECT *, [try_cast(t AS BIGINT) FOR t IN tokens] AS ids,
           regexp_full_match(text, '[ \t]*\d+[ \t]+\d+([ \t]+-?(\d+\.?\d*|\.\d+))?[ \t]*')
               AND ids[1] IS NOT NULL AND ids[2] IS NOT NULL AS like_pair,
           CASE shape
               WHEN 'vertex' THEN regexp_full_match(text, '[ \t]*\d+[ \t]+".*".*') AND utf8
                   AND NOT regexp_matches(text, '[\x{85}\x{2028}\x{2029}]') AND ids[1] IS NOT NULL
               WHEN 'pair' THEN like_pair AND NOT contains(text, '-')
               WHEN 'list' THEN len(tokens) < 2 OR (list_count(ids) = len(ids)
                   AND list_bool_and([regexp_full_match(t, '[+-]?\d+') FOR t IN tokens]))
           END AS well_formed
    FROM located
),
parsed AS (
    SELECT *, CASE
        WHEN keyword NOT IN ('vertices', 'arcs', 'edges', 'arcslist', 'edgeslist')
            THEN 'UNKNOWN_SECTION'
        WHEN keyword = 'vertices' AND pos > count_pos THEN 'REPEATED_VERTICES'
        WHEN keyword = 'vertices' AND n IS NULL THEN 'BAD_VERTEX_COUNT'
        WHEN kind = 'data' AND section IS NULL THEN 'ORPHAN_LINE'
        WHEN shape = 'vertex' AND NOT well_formed THEN 'BAD_VERTEX'
        WHEN shape = 'pair' AND like_pair AND try_cast(tokens[3] AS DOUBLE) < 0
            THEN 'NEGATIVE_WEIGHT'
        WHEN NOT well_formed THEN 'BAD_EDGE'
        WHEN shape = 'vertex' AND n >= 0 AND ids[1] NOT BETWEEN 1 AND n THEN 'VERTEX_RANGE'
        WHEN shape = 'pair' AND (count_pos IS NULL OR pos < count_pos OR (n >= 0
            AND (ids[1] NOT BETWEEN 1 AND n OR ids[2] NOT BETWEEN 1 AND n))) THEN 'ENDPOINT_RANGE'
        END AS fault
    FROM shaped LEFT JOIN counts USING (file_id)
),
declared AS (
    SELECT file_id, pos, ids[1] AS id, regexp_extract(text, '"(.*)"', 1) AS name, fault
    FROM parsed WHERE shape = 'vertex' AND well_formed
),
raw_edges AS (
    SELECT file_id, pos, 1::BIGINT AS item_no, section, section_no, shape, fault,
           ids[1] AS src, ids[2] AS dst, coalesce(try_cast(tokens[3] AS DOUBLE), 1) AS exitw,
           len(tokens) = 3 AS weighted
    FROM parsed WHERE shape = 'pair' AND well_formed
    UNION ALL
    SELECT file_id, pos, generate_subscripts(ids[2:], 1), section, section_no, shape, fault,
           ids[1], unnest(ids[2:]), 1, false
    FROM parsed WHERE shape = 'list' AND well_formed
),
violations AS (
    SELECT file_id, pos, line_no, record_no, text, fault AS code, 'error' AS severity,
           NULL::BIGINT AS vertex_id,
           CASE WHEN fault NOT LIKE '%_RANGE' THEN NULL
                WHEN pos > count_pos AND ids[1] BETWEEN 1 AND n THEN ids[2]
                ELSE ids[1] END AS bad_id
    FROM parsed WHERE fault IS NOT NULL
    UNION ALL
    SELECT file_id, NULL, NULL, NULL, NULL, 'MISSING_VERTICES', 'error', NULL, NULL
    FROM all_files ANTI JOIN counts USING (file_id)
    UNION ALL
    SELECT file_id, NULL, NULL, NULL, NULL, 'DUPLICATE_VERTEX', 'error', id, id
    FROM declared GROUP BY file_id, id HAVING count(*) > 1
    UNION ALL
    SELECT file_id, pos, line_no, record_no, text, 'ENDPOINT_RANGE', 'warning', NULL,
           [one FOR one IN ids IF one NOT BETWEEN 1 AND n][1]
    FROM parsed
    WHERE shape = 'list' AND well_formed AND len(ids) > 1
      AND n >= 0 AND (list_min(ids) < 1 OR list_max(ids) > n)
),
first_errors AS (
    FROM violations WHERE severity = 'error'
    QUALIFY row_number() OVER (
        PARTITION BY file_id ORDER BY line_no NULLS LAST, vertex_id NULLS FIRST) = 1
),
valid AS (SELECT file_id, n FROM counts ANTI JOIN first_errors USING (file_id)),
vertices AS (
    SELECT file_id, id, coalesce(name, id::VARCHAR) AS name, id AS module
    FROM (SELECT file_id, unnest(generate_series(1, n)) AS id FROM valid)
    LEFT JOIN declared USING (file_id, id)
),
edges AS (
    SELECT file_id, src, dst, sum(exitw) AS exitw
    FROM raw_edges SEMI JOIN valid USING (file_id) GROUP BY ALL
),
totals AS (
    SELECT file_id, n AS n_vertices, count(src) AS n_edges, coalesce(sum(exitw), 0) AS total_weight
    FROM valid LEFT JOIN edges USING (file_id) GROUP BY ALL
)
