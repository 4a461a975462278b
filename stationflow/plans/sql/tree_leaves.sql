-- Every leaf as the box of rows that reach it: per feature, bounds and whether nulls get there.
WITH RECURSIVE boxes AS (
    SELECT model_id, tree, node_no, repeat(['-inf'::DOUBLE], 17) AS low,
        repeat(['inf'::DOUBLE], 17) AS high, repeat([true], 17) AS gaps
    FROM tree_nodes
    WHERE node_no = 0
    UNION ALL
    SELECT model_id, tree, if(go_left, left_child, right_child),
        list_transform(low, lambda x, i: if(i = feature AND NOT go_left, greatest(x, threshold), x)),
        list_transform(high, lambda x, i: if(i = feature AND go_left, least(x, threshold), x)),
        list_transform(gaps, lambda x, i: x AND (i <> feature OR go_left = missing_left))
    FROM boxes
    JOIN (SELECT *, unnest([true, false]) AS go_left FROM tree_nodes) USING (model_id, tree, node_no)
    WHERE feature IS NOT NULL
)
SELECT model_id, leaf_value,
    low[1] AS low1, high[1] AS high1,
    low[2] AS low2, high[2] AS high2,
    low[3] AS low3, high[3] AS high3,
    low[4] AS low4, high[4] AS high4,
    low[5] AS low5, high[5] AS high5,
    low[6] AS low6, high[6] AS high6,
    low[7] AS low7, high[7] AS high7,
    low[8] AS low8, high[8] AS high8,
    low[9] AS low9, high[9] AS high9,
    low[10] AS low10, high[10] AS high10,
    low[11] AS low11, high[11] AS high11, gaps[11] AS gaps11,
    low[12] AS low12, high[12] AS high12, gaps[12] AS gaps12,
    low[13] AS low13, high[13] AS high13, gaps[13] AS gaps13,
    low[14] AS low14, high[14] AS high14, gaps[14] AS gaps14,
    low[15] AS low15, high[15] AS high15, gaps[15] AS gaps15,
    low[16] AS low16, high[16] AS high16,
    low[17] AS low17, high[17] AS high17
FROM boxes
JOIN tree_nodes USING (model_id, tree, node_no)
WHERE feature IS NULL
