-- In-store units of the chosen stock per chain and day of the month.
WITH {current_lines},
{stock_choice}
SELECT country, CAST(date_trunc('month', stock_date) AS DATE) AS month, chain,
       CAST(sum(store_units) FILTER (WHERE day(stock_date) = 1) AS DECIMAL(20,4)) AS d01, CAST(sum(store_units) FILTER (WHERE day(stock_date) = 2) AS DECIMAL(20,4)) AS d02,
       CAST(sum(store_units) FILTER (WHERE day(stock_date) = 3) AS DECIMAL(20,4)) AS d03, CAST(sum(store_units) FILTER (WHERE day(stock_date) = 4) AS DECIMAL(20,4)) AS d04,
       CAST(sum(store_units) FILTER (WHERE day(stock_date) = 5) AS DECIMAL(20,4)) AS d05, CAST(sum(store_units) FILTER (WHERE day(stock_date) = 6) AS DECIMAL(20,4)) AS d06,
       CAST(sum(store_units) FILTER (WHERE day(stock_date) = 7) AS DECIMAL(20,4)) AS d07, CAST(sum(store_units) FILTER (WHERE day(stock_date) = 8) AS DECIMAL(20,4)) AS d08,
       CAST(sum(store_units) FILTER (WHERE day(stock_date) = 9) AS DECIMAL(20,4)) AS d09, CAST(sum(store_units) FILTER (WHERE day(stock_date) = 10) AS DECIMAL(20,4)) AS d10,
       CAST(sum(store_units) FILTER (WHERE day(stock_date) = 11) AS DECIMAL(20,4)) AS d11, CAST(sum(store_units) FILTER (WHERE day(stock_date) = 12) AS DECIMAL(20,4)) AS d12,
       CAST(sum(store_units) FILTER (WHERE day(stock_date) = 13) AS DECIMAL(20,4)) AS d13, CAST(sum(store_units) FILTER (WHERE day(stock_date) = 14) AS DECIMAL(20,4)) AS d14,
       CAST(sum(store_units) FILTER (WHERE day(stock_date) = 15) AS DECIMAL(20,4)) AS d15, CAST(sum(store_units) FILTER (WHERE day(stock_date) = 16) AS DECIMAL(20,4)) AS d16,
       CAST(sum(store_units) FILTER (WHERE day(stock_date) = 17) AS DECIMAL(20,4)) AS d17, CAST(sum(store_units) FILTER (WHERE day(stock_date) = 18) AS DECIMAL(20,4)) AS d18,
       CAST(sum(store_units) FILTER (WHERE day(stock_date) = 19) AS DECIMAL(20,4)) AS d19, CAST(sum(store_units) FILTER (WHERE day(stock_date) = 20) AS DECIMAL(20,4)) AS d20,
       CAST(sum(store_units) FILTER (WHERE day(stock_date) = 21) AS DECIMAL(20,4)) AS d21, CAST(sum(store_units) FILTER (WHERE day(stock_date) = 22) AS DECIMAL(20,4)) AS d22,
       CAST(sum(store_units) FILTER (WHERE day(stock_date) = 23) AS DECIMAL(20,4)) AS d23, CAST(sum(store_units) FILTER (WHERE day(stock_date) = 24) AS DECIMAL(20,4)) AS d24,
       CAST(sum(store_units) FILTER (WHERE day(stock_date) = 25) AS DECIMAL(20,4)) AS d25, CAST(sum(store_units) FILTER (WHERE day(stock_date) = 26) AS DECIMAL(20,4)) AS d26,
       CAST(sum(store_units) FILTER (WHERE day(stock_date) = 27) AS DECIMAL(20,4)) AS d27, CAST(sum(store_units) FILTER (WHERE day(stock_date) = 28) AS DECIMAL(20,4)) AS d28,
       CAST(sum(store_units) FILTER (WHERE day(stock_date) = 29) AS DECIMAL(20,4)) AS d29, CAST(sum(store_units) FILTER (WHERE day(stock_date) = 30) AS DECIMAL(20,4)) AS d30,
       CAST(sum(store_units) FILTER (WHERE day(stock_date) = 31) AS DECIMAL(20,4)) AS d31
FROM chosen_stock GROUP BY ALL
