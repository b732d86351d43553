uploads AS (SELECT DISTINCT * FROM net_uploads),
-- Each byte becomes two hex digits and a space, so that patterns can work on bytes.
spelled AS (
    SELECT upload_id,
           regexp_replace(regexp_replace(hex(content), '..', '\0 ', 'g'), '^EF BB BF ', '') AS bytes
    FROM uploads
),
cut AS (SELECT upload_id, regexp_split_to_array(bytes, '0D 0A |0D |0A ') AS pieces FROM spelled),
pieces AS (
    SELECT upload_id, unnest(pieces) AS bytes, generate_subscripts(pieces, 1) AS pos,
           len(pieces) AS n_pieces
    FROM cut
),
-- The well-formed byte sequences of UTF-8, from table 3-7 of the Unicode standard.
checked AS (
    SELECT *, regexp_full_match(bytes, replace(
        '([0-7]. |(C[2-9A-F]|D.) ~|E0 [AB]. ~|E[1-9ABCEF] ~~|ED [89]. ~'
        || '|F0 [9AB]. ~~|F[1-3] ~~~|F4 8. ~~)*', '~', '[89AB]. ')) AS utf8
    FROM pieces
    WHERE pos < n_pieces OR bytes <> ''
),
lines AS (
    SELECT upload_id AS file_id, pos, utf8, length(bytes) // 3 AS n_bytes,
           decode(unhex(replace(
               if(utf8, bytes, regexp_replace(bytes, '[89A-F]. ', '3F ', 'g')), ' ', ''))) AS text
    FROM checked
),
all_files AS (SELECT upload_id AS file_id FROM uploads),
-- include parsed_networks
