-- Each distinct week label with its bounds, ISO label and reporting week.
WITH l AS (
  SELECT DISTINCT week_label,
         CAST(try_strptime(string_split(week_label, ' ')[3], '%d-%m-%Y') AS DATE) AS week_start,
         CAST(try_strptime(string_split(week_label, ' ')[-1], '%d-%m-%Y') AS DATE) AS week_end
  FROM sellout_extract WHERE week_label IS NOT NULL)
SELECT week_label, week_start, week_end,
       CASE WHEN week_end IS NOT NULL THEN printf('%d-W%02d', isoyear(week_end), week(week_end)) END AS iso_label,
       CAST(isoyear(week_end + 7) AS INTEGER) AS business_year,
       CAST(week(week_end + 7) AS INTEGER) AS business_week
FROM l
