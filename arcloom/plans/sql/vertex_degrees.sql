WITH
-- include stored_graph
SELECT id, name,
       (SELECT count(*) FROM sound WHERE src = id) AS out_degree,
       (SELECT count(*) FROM sound WHERE dst = id) AS in_degree,
       coalesce((SELECT sum(exitw) FROM sound WHERE src = id), 0) AS out_weight,
       coalesce((SELECT sum(exitw) FROM sound WHERE dst = id), 0) AS in_weight,
       degree AS n_neighbours
FROM graph_vertices JOIN degrees USING (id)
