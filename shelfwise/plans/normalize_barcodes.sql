-- Every raw barcode text with its normalized digits.
SELECT raw_barcode, {norm_barcode_raw} AS barcode FROM (
  SELECT barcode AS raw_barcode FROM sellout_extract UNION
  SELECT barcode FROM stock_extract UNION SELECT barcode FROM product_master)
WHERE raw_barcode IS NOT NULL
