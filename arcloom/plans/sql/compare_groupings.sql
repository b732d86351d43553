WITH members AS (
    SELECT module, topic, count(*) OVER () AS n,
           count(*) OVER (PARTITION BY module) AS in_module,
           count(*) OVER (PARTITION BY topic) AS in_topic,
           count(*) OVER (PARTITION BY module, topic) AS in_both
    FROM graph_vertices JOIN vertex_labels USING (id) WHERE topic IS NOT NULL
),
totals AS (
    SELECT bool_and(in_both = in_module AND in_both = in_topic) AS equal,
           avg(ln(in_both * n / (in_module * in_topic))) AS information,
           avg(ln(n / in_module) + ln(n / in_topic)) / 2 AS entropy,
           sum(in_module - 1) / 2 AS m, sum(in_topic - 1) / 2 AS t, sum(in_both - 1) / 2 AS b,
           m * t / (sum(n - 1) / 2) AS e
    FROM members
)
SELECT DISTINCT ON (module) module, in_module AS n_labelled, topic, in_both / in_module AS purity,
       (SELECT if(equal, 1, information / entropy) FROM totals) AS nmi,
       (SELECT if(equal, 1, (b - e) / ((m + t) / 2 - e)) FROM totals) AS ari
FROM members ORDER BY module, in_both DESC, topic
