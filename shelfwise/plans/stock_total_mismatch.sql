-- Current stock lines whose total differs from the sum of its parts.
WITH {current_lines},
m AS (SELECT country, chain, period,
             CASE WHEN store_units IS NOT NULL AND dc_units IS NOT NULL AND transit_units IS NOT NULL
                   AND total_units IS NOT NULL AND total_units <> store_units + dc_units + transit_units
                  THEN abs(total_units - (store_units + dc_units + transit_units)) END AS gap
      FROM cur_stock)
SELECT country, chain, period, count(*) AS lines, count(gap) AS mismatched,
       CAST(max(gap) AS DECIMAL(20,4)) AS max_gap
FROM m GROUP BY ALL HAVING count(gap) > 0
