-- The two ISO weeks a load started on each calendar day fetches.
SELECT time_id, day,
       printf('%d-W%02d', isoyear(day - 21), week(day - 21)) AS week_3,
       printf('%d-W%02d', isoyear(day - 14), week(day - 14)) AS week_2
FROM calendar_days
