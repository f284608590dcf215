WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([symbol_a, symbol_b]) AS one_end, unnest([symbol_b, symbol_a]) AS other_end
    FROM {{linked_symbols}}
), reachable (symbol, reached) AS (
    SELECT symbol, symbol FROM {{closes}}
    UNION
    SELECT symbol, other_end FROM reachable JOIN links ON one_end = reached
)
SELECT symbol, min(reached) AS cluster_symbol, count(*) AS cluster_size,
       (SELECT count(*) FROM links WHERE one_end = symbol) AS n_links
FROM reachable
GROUP BY symbol
