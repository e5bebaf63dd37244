WITH demand_history AS (
    SELECT p_brand AS category, o_orderdate::DATE AS order_date,
        coalesce(sum(TRY_CAST(trunc(l_quantity) AS BIGINT)), 0) AS quantity
    FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN part ON l_partkey = p_partkey
    WHERE p_brand IS NOT NULL AND o_orderdate IS NOT NULL
    GROUP BY ALL
)
SELECT * FROM ($top_inventory_plan)
