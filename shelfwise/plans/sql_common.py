"""Shared SQL fragments for the reference SQL of the extract jobs.

The reference SQL states, in plain SQL over the same tables registered as
views, what a job returns.  Tests run it on DuckDB and compare.  The
fragments below define the current lines of each extract and the stock
selection rule once, as common table expressions.
"""

# Current sales and stock lines (latest file per country-period), parsed.
CURRENT_LINES = r"""
sales_files AS (
  SELECT country, period, file_name FROM (
    SELECT country, period, file_name,
           row_number() OVER (PARTITION BY country, period
                              ORDER BY landed_at DESC, file_name DESC) AS rn
    FROM (SELECT country, period, file_name, max(landed_at) AS landed_at
          FROM sellout_extract GROUP BY ALL))
  WHERE rn = 1),
stock_files AS (
  SELECT country, period, file_name FROM (
    SELECT country, period, file_name,
           row_number() OVER (PARTITION BY country, period
                              ORDER BY landed_at DESC, file_name DESC) AS rn
    FROM (SELECT country, period, file_name, max(landed_at) AS landed_at
          FROM stock_extract GROUP BY ALL))
  WHERE rn = 1),
cur_sales AS (
  SELECT x.country, x.chain, x.sub_chain, x.store_name, x.barcode,
         CAST(try_strptime(string_split(x.week_label, ' ')[3], '%d-%m-%Y') AS DATE) AS week_start,
         CAST(try_strptime(string_split(x.week_label, ' ')[-1], '%d-%m-%Y') AS DATE) AS week_end,
         TRY_CAST(replace(x.units, ',', '') AS DECIMAL(20,4)) AS units,
         TRY_CAST(replace(x.amount, ',', '') AS DECIMAL(20,4)) AS amount
  FROM sellout_extract x JOIN sales_files f USING (country, period, file_name)),
cur_stock AS (
  SELECT x.country, x.chain, x.sub_chain, x.store_name, x.barcode, x.period,
         CAST(try_strptime(x.stock_date, '%d-%m-%Y') AS DATE) AS stock_date,
         TRY_CAST(replace(x.store_units, ',', '') AS DECIMAL(20,4)) AS store_units,
         TRY_CAST(replace(x.dc_units, ',', '') AS DECIMAL(20,4)) AS dc_units,
         TRY_CAST(replace(x.transit_units, ',', '') AS DECIMAL(20,4)) AS transit_units,
         TRY_CAST(replace(x.total_units, ',', '') AS DECIMAL(20,4)) AS total_units
  FROM stock_extract x JOIN stock_files f USING (country, period, file_name))"""

# The stock look-back: per country, week and chain, the snapshot standing for
# the week.  Needs CURRENT_LINES before it.
STOCK_CHOICE = r"""
weeks AS (
  SELECT DISTINCT country, week_start, week_end FROM cur_sales
  WHERE week_start IS NOT NULL AND week_end IS NOT NULL),
stock_in_week AS (
  SELECT s.*, w.week_end FROM cur_stock s
  JOIN weeks w ON s.country = w.country AND s.stock_date BETWEEN w.week_start AND w.week_end),
end_chains AS (
  SELECT DISTINCT country, week_end, chain FROM stock_in_week WHERE stock_date = week_end),
sold AS (SELECT DISTINCT country, week_end, chain FROM cur_sales WHERE week_end IS NOT NULL),
back AS (
  SELECT country, week_end, chain, max(stock_date) AS stock_date FROM stock_in_week
  WHERE stock_date BETWEEN week_end - 6 AND week_end - 1 GROUP BY ALL),
choice AS (
  SELECT country, week_end, chain, week_end AS stock_date FROM end_chains
  UNION ALL
  SELECT b.country, b.week_end, b.chain, b.stock_date FROM back b
  JOIN sold s ON s.country = b.country AND s.week_end = b.week_end
             AND s.chain IS NOT DISTINCT FROM b.chain
  WHERE NOT EXISTS (SELECT 1 FROM end_chains e WHERE e.country = b.country
                    AND e.week_end = b.week_end AND e.chain IS NOT DISTINCT FROM b.chain)),
chosen_stock AS (
  SELECT s.* FROM stock_in_week s JOIN choice c
    ON s.country = c.country AND s.week_end = c.week_end
   AND s.chain IS NOT DISTINCT FROM c.chain AND s.stock_date = c.stock_date)"""

# Barcode text to canonical digits (null when not a barcode).
def normalized(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '[0-9]+(\\.0*)?') THEN "
            f"coalesce(nullif(ltrim(regexp_extract({col}, '^[0-9]+'), '0'), ''), '0') END")


def reference_sql(name: str) -> str:
    """The reference SQL of job ``name`` (``<name>.sql`` beside the jobs),
    with the shared fragments filled in."""
    import os
    here = os.path.dirname(__file__)
    path = os.path.join(here, f"{name}.sql")
    if not os.path.exists(path):
        path = os.path.join(os.path.dirname(here), "streaming", f"{name}.sql")
    with open(path, encoding="utf-8") as fh:
        text = fh.read()
    def job(name: str) -> str:
        with open(os.path.join(here, f"{name}.sql"), encoding="utf-8") as fh:
            return "".join(l for l in fh if not l.startswith("--")).strip()

    audit = job("audit_stores")
    text = text.replace("{compare}", job("compare_inventory_snapshots"))
    text = text.replace("{refreshed_history}", job("refresh_history_from_extracts"))
    text = text.replace("{weekly_fact}", job("weekly_fact"))
    week_cols = ",\n       ".join(
        f"CAST(max(b.v) FILTER (WHERE b.iso_week = {w}) AS DECIMAL(20,4)) AS w{w:02d}"
        for w in range(1, 27))
    text = text.replace("{week_cols}", week_cols)
    for key, value in {
        "{audit}": audit.replace("WITH ", "", 1).replace("\nSELECT sheet_row", ",\naudit AS (\nSELECT sheet_row", 1) + ")",
        "{current_lines}": CURRENT_LINES.strip(),
        "{stock_choice}": STOCK_CHOICE.strip(),
        "{norm_pm}": normalized("barcode"),
        "{norm_l}": normalized("l.barcode"),
        "{norm_barcode}": normalized("barcode"),
        "{norm_barcode_raw}": normalized("raw_barcode"),
    }.items():
        text = text.replace(key, value)
    return text
