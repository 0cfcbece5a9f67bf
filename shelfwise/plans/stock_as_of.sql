-- The stock lines standing for each country, chain and sales week.
WITH {current_lines}, {stock_choice}
SELECT country, week_end, chain, stock_date, sub_chain, store_name, barcode,
       store_units, dc_units, transit_units, total_units
FROM chosen_stock
