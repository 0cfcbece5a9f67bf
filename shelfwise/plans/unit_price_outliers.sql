-- Barcode-weeks whose price strays more than half from the barcode's median weekly price.
WITH {current_lines},
l AS (SELECT country, week_end, units, amount, {norm_barcode} AS barcode FROM cur_sales),
w AS (SELECT country, barcode, week_end, sum(amount)::DOUBLE / sum(units)::DOUBLE AS price
      FROM l WHERE barcode IS NOT NULL AND units > 0 AND amount IS NOT NULL GROUP BY ALL),
m AS (SELECT country, barcode, median(price) AS median_price FROM w GROUP BY ALL)
SELECT country, barcode, week_end, price, median_price FROM w JOIN m USING (country, barcode)
WHERE abs(price - median_price) > 0.5 * median_price
