WITH shipments AS (
    SELECT unnest(['product', 'supplier', 'logistics']) AS entity_type,
           unnest([l_partkey::VARCHAR, l_suppkey::VARCHAR, o_orderpriority]) AS entity_id,
           unnest([p_name, s_name, NULL]) AS name,
           l_extendedprice::DECIMAL(20, 2) * (1 - l_discount::DECIMAL(3, 2)) AS takings,
           takings - l_quantity::DECIMAL(8, 2) * p_retailprice::DECIMAL(9, 2) AS gain,
           l_returnflag,
           CASE WHEN l_shipdate::DATE >= o_orderdate::DATE THEN l_shipdate::DATE - o_orderdate::DATE END AS lead_days
    FROM lineitem
    LEFT JOIN orders ON l_orderkey = o_orderkey
    LEFT JOIN part ON l_partkey = p_partkey
    LEFT JOIN supplier ON l_suppkey = s_suppkey
),
figures AS (
    SELECT entity_type, entity_id, coalesce(nullif(trim(name, ' '), ''), entity_id) AS entity_name, count(*) AS shipments,
           count(gain) AS priced_shipments, count(l_returnflag) AS inspected_shipments, count(lead_days) AS timed_shipments,
           round(sum(takings), 2)::DECIMAL(22, 2) AS revenue, round(sum(gain), 2)::DECIMAL(22, 2) AS profit,
           100 * sum(gain)::DOUBLE / nullif(sum(takings) FILTER (gain IS NOT NULL), 0)::DOUBLE AS margin_pct,
           100 * count(*) FILTER (l_returnflag = 'R') / nullif(inspected_shipments, 0) AS defect_pct,
           100 * count(*) FILTER (lead_days <= 90) / nullif(timed_shipments, 0) AS on_time_pct,
           avg(lead_days) AS avg_delivery_days
    FROM shipments
    WHERE entity_id IS NOT NULL
    GROUP BY 1, 2, 3
),
scored AS (
    SELECT *, [IF(score < 0, 0, IF(score > 100, 100, score))
               FOR score IN [100 * margin_pct / 40, 100 * (10 - defect_pct) / 10, 100 * (on_time_pct - 50) / 50]] AS scores
    FROM figures
)
SELECT * EXCLUDE (scores), scores[1] AS profitability_score, scores[2] AS quality_score, scores[3] AS delivery_score,
       list_avg(scores) AS overall_score, 'DCBAA'[1 + floor(round(overall_score, 6) / 25)::INT] AS grade
FROM scored
