-- The readable values of texts.date, each with its calendar day.
SELECT date,
       try_cast(ymd.y || '-' || coalesce(nullif(ymd.m, ''), '1')
                      || '-' || coalesce(nullif(ymd.d, ''), '1') AS DATE) AS day
FROM (
    SELECT DISTINCT date,
           regexp_extract(date, '(?s)^\s*(\d{4})(?:-(\d\d?)(?:-(\d\d?)(?:[ T].*)?)?)?\s*$',
                          ['y', 'm', 'd']) AS ymd
    FROM texts
)
WHERE day IS NOT NULL AND ymd.y NOT IN ('', '0000')
