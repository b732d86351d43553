-- include stored_graph
,
links AS (SELECT src AS lo, dst AS hi FROM neighbours WHERE src < dst),
triangles AS (
    SELECT a.lo AS x, a.hi AS y, b.hi AS z
    FROM links a JOIN links b ON b.lo = a.hi SEMI JOIN links c ON c.lo = a.lo AND c.hi = b.hi
)
